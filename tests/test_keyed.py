"""Per-key ordered scans split a hot key over several ranges and still match a plain window."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tideline.operators.keyed import PART_COL, min_over_greater, numbered_with_next, split_by_key_order


def skewed(spark):
    # Made-up rows: key 1 holds most of them, as a hot source row would.
    rows = [(1, i, f"e{(i * 7919) % 1000:04d}") for i in range(3000)]
    rows += [(k, i, f"e{(k * 31 + i) % 97:04d}") for k in range(2, 200) for i in range(5)]
    rows += rows[:50]  # repeats
    return spark.createDataFrame(rows, "k long, o long, enq string")


def test_hot_key_is_split_over_ranges(spark):
    split = split_by_key_order(skewed(spark), "k", "o", parts=8)
    ranges = split.filter("k = 1").select(PART_COL).distinct().count()
    assert ranges > 1


def test_numbering_matches_a_plain_window(spark):
    df = skewed(spark).select("k", "o").distinct()
    got = numbered_with_next(df, "k", "o", "o").select("k", "o", "_n", "_next")
    w = Window.partitionBy("k").orderBy("o")
    exp = df.select("k", "o", F.row_number().over(w).alias("_n"), F.lead("o").over(w).alias("_next"))
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0


def test_min_over_greater_matches_brute_force(spark):
    df = skewed(spark)
    got = {(r["k"], r["o"], r["enq"]): r["_greater_min"] for r in min_over_greater(df, "k", "o", "enq").collect()}
    rows = [tuple(r) for r in df.collect()]
    by_key = {}
    for k, o, e in rows:
        by_key.setdefault(k, []).append((o, e))
    for (k, o, e), m in got.items():
        greater = [e2 for o2, e2 in by_key[k] if o2 > o]
        assert m == (min(greater) if greater else None)
