"""The flow from growing JSON landing files: lines in any number of batches, restarts, new columns."""

from __future__ import annotations

import json
import os

from tideline.sources.landing import known_schema
from tideline.streaming import lines as lines_module
from tideline.streaming.flow import start_line_flow
from tideline.streaming.lines import LineIngest

LINES = "file_path string, line_no int, text string"
INCLUDE = ["public.order_lines"]


def record(op, key, ts, country="A", **extra):
    """A made-up envelope as JSON text."""
    after = None if op == "d" else {"id": key, "transactionno": 1, "date": "1/2/2025", "productno": 10, "productname": "MUG",
                                    "price": 2.5, "quantity": 3, "customerno": 7, "country": country, **extra}
    return json.dumps({"before": {"id": key} if op == "d" else None, "after": after, "op": op,
                       "source": {"ts_ms": ts, "lsn": ts, "schema": "public", "table": "order_lines"}})


def land(spark, folder, number, rows):
    spark.createDataFrame(rows, LINES).coalesce(1).write.parquet(f"{folder}/{number}")


def run(spark, scratch):
    lines = spark.readStream.schema(LINES).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(f"{scratch}/in")
    *queries, store = start_line_flow(lines, INCLUDE, f"{scratch}/work", database="lines_test")
    for query in queries:
        query.awaitTermination()
    return store


def published(spark):
    return {r["id"]: r["country"] for r in spark.table("lines_test.silver").collect()}


def test_growing_files_to_published_tables(spark, scratch, monkeypatch):
    monkeypatch.setattr(lines_module, "FORMS_MERGED", 2)  # so that four batches merge them twice
    # The middle and the end of an array file come before its first line; another file is cut off.
    land(spark, f"{scratch}/in", 0, [("array", 2, record("c", 2, 10) + ","), ("plain", 1, record("c", 1, 10)), ("plain", 2, '{"op": "c", "aft')])
    land(spark, f"{scratch}/in", 1, [("array", 3, record("u", 1, 20, "B") + "]"), ("plain", 3, ""), ("plain", 4, '{"after": {"id": 5}}')])
    run(spark, scratch)
    assert published(spark) == {"1": "A"}
    land(spark, f"{scratch}/in", 2, [("array", 1, "[" + record("c", 3, 10) + ",")])
    run(spark, scratch)
    assert published(spark) == {"1": "B", "2": "A", "3": "A"}
    # A column that nobody declared, and a delete; the last record has text in a number field.
    land(spark, f"{scratch}/in", 3, [("plain", 5, record("c", 6, 10, colour="red")), ("array2", 1, "[" + record("d", 2, 30) + "]"),
                                     ("plain", 6, record("u", 3, 20, quantity="C12"))])
    store = run(spark, scratch)
    assert published(spark) == {"1": "B", "3": "A", "6": "A"}
    assert known_schema(spark, f"{scratch}/work/lines/records", "jsonl", f"{scratch}/work/landing_schema")["after"].dataType.fieldNames()[-1] == "colour"
    assert spark.table("lines_test.bronze").count() == 7 and "colour" not in spark.table("lines_test.bronze").columns
    assert [tuple(r) for r in spark.table("lines_test.gold").collect()] == [(10, 9, 22.5)]
    before = store.versions()
    run(spark, scratch)  # nothing new
    assert store.versions() == before and spark.table("lines_test.bronze").count() == 7
    counts = spark.read.parquet(f"{scratch}/work/lines/set_apart_counts").groupBy("reason").sum("records").collect()
    assert {r[0]: r[1] for r in counts} == {"not_json": 1, "no_op": 1}
    apart = spark.read.parquet(f"{scratch}/work/lines/set_apart").select("file_path", "line_no", "record").collect()
    assert {tuple(r) for r in apart} == {("plain", 2, '{"op": "c", "aft'), ("plain", 4, '{"after": {"id": 5}}')}


def test_retried_batch_of_lines_adds_nothing(spark, scratch):
    take = LineIngest(spark, f"{scratch}/lines")
    batch = spark.createDataFrame([("f", 1, record("c", 1, 10))], LINES)
    take(batch, 0)
    files = os.listdir(f"{scratch}/lines/records/batch=0")
    take(batch, 0)
    assert os.listdir(f"{scratch}/lines/records/batch=0") == files
    assert spark.read.text(f"{scratch}/lines/records").count() == 1
