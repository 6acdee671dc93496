"""Differences between a table and its copy: planted ones are found, and few other rows are moved."""

from __future__ import annotations

import pytest

from tideline.operators.comparison import count_by_status, differing_rows

SCHEMA = "id long, name string, price double, quantity long"


@pytest.mark.parametrize("most", [1 << 16, 2])
def test_planted_differences(spark, most):
    rows = {i: (i, None if i % 7 == 0 else f"n{i % 5}", i / 4, i % 3) for i in range(20_000)}
    copy = dict(rows)
    del copy[3]
    copy[-1] = (-1, "new", 1.0, 1)
    copy[7] = (7, "", 7 / 4, 1)
    copy[8] = (8, "n3", None, None)
    copy[9], copy[10] = (9, *rows[10][1:]), (10, *rows[9][1:])  # swapped values
    found, compared = differing_rows(
        spark.createDataFrame(list(rows.values()), SCHEMA), spark.createDataFrame(list(copy.values()), SCHEMA), most=most)
    every = ["name", "price", "quantity"]
    assert sorted(map(tuple, found.collect())) == [
        (-1, "extra", None), (3, "missing", None), (7, "differs", ["name"]), (8, "differs", ["price", "quantity"]),
        (9, "differs", every), (10, "differs", every)]
    counts = count_by_status(found, compared).first().asDict()
    moved = counts.pop("moved_rows")
    assert counts == {"source_rows": 20_000, "copy_rows": 20_000, "missing": 1, "extra": 1, "differs": 4}
    assert 10 <= moved <= (12 if most > 2 else 200)


def test_equal_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, None, 0.5, 1), (2, "a", None, None)], SCHEMA)
    for source, copy, want in ((rows, rows, 0), (rows, rows.limit(0), 2), (rows.limit(0), rows, 2), (rows.limit(0), rows.limit(0), 0)):
        assert differing_rows(source, copy)[0].count() == want
