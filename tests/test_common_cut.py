"""Replicas of several tables move to a new common moment together, however the changes are cut into batches."""

from __future__ import annotations

import json

from tideline.streaming.common_cut import CommonCutStore

SCHEMA = "before string, after string, source struct<schema:string,table:string,ts_ms:long,lsn:long>, op string, PartitionId long"


def _change(table, ts, op, key, value=None, partition=0):
    row = json.dumps({"id": key, "value": value})
    return (row if op == "d" else None, None if op == "d" else row, ("public", table, ts, ts), op, partition)


def test_tables_switch_together_and_late_changes_count(spark, scratch):
    tables = spark.createDataFrame([("public.a", True, ["id"]), ("public.b", True, ["id"]), ("public.c", False, ["id"])],
                                   "table_name string, included boolean, key_columns array<string>")
    store = CommonCutStore(spark, scratch, max_sets=2)

    def add(number, *rows):
        return store.append(spark.createDataFrame(list(rows), SCHEMA), tables, number).ts_ms

    def seen():
        return sorted((r["table_name"][-1], *r["key"], json.loads(r["row"])["value"]) for r in store.replicas().collect())

    assert store.replicas().count() == 0
    assert add(0, _change("a", 10, "c", 1, "old"), _change("a", 50, "u", 1, "new"), _change("b", 20, "c", 1, "b"), _change("c", 5, "c", 1)) == 20
    before = store.current()
    assert seen() == [("a", "1", "old"), ("b", "1", "b")]
    # A delete and an insert that arrive late, before the cut, apply at once; what is after it waits.
    assert add(1, _change("a", 15, "c", 2, "late"), _change("a", 60, "d", 2), _change("b", 40, "u", 1, "b2")) == 40
    assert seen() == [("a", "1", "old"), ("a", "2", "late"), ("b", "1", "b2")]
    assert add(1, _change("b", 99, "d", 1)) == 40  # the same batch again
    # A new partition that lags behind doesn't move the cut back, and holds it from then on.
    assert add(2, _change("b", 30, "c", 3, "lag", partition=1), _change("b", 90, "d", 1)) == 40
    assert seen() == [("a", "1", "old"), ("a", "2", "late"), ("b", "1", "b2"), ("b", "3", "lag")]
    assert add(3, _change("b", 95, "c", 4, "x", partition=1)) == 60
    assert seen() == [("a", "1", "new"), ("b", "1", "b2"), ("b", "3", "lag")]
    assert {r["row"] for r in store.replicas(before).collect()} == {json.dumps({"id": 1, "value": v}) for v in ("old", "b")}
