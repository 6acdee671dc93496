"""Products bought together, with one basket far larger than a block."""

from __future__ import annotations

from collections import Counter

from tideline.operators.baskets import bought_together


def test_one_huge_basket(spark):
    baskets = {1: range(300), 2: range(0, 300, 3), 3: [5, 6], 4: [5], 5: [5, 7, 9], 6: []}
    rows = [(t, p) for t, products in baskets.items() for p in products] + [(3, 5)]
    got = bought_together(spark.createDataFrame(rows, "transactionno long, productno long"), n=3, block=40).collect()
    shared = Counter((a, b) for products in baskets.values() for a in products for b in products if a != b)
    held = Counter(p for products in baskets.values() for p in products)
    want = []
    for a in range(300):
        best = sorted((-n, b) for (x, b), n in shared.items() if x == a)[:3]
        want += [(a, i, b, -n, -n / held[a]) for i, (n, b) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == want
