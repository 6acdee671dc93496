"""Landing formats give the same bronze; bad records are set apart; the schema evolves."""

from __future__ import annotations

import time
import json
import os

from pyspark.sql import functions as F

from tideline.operators.changes import latest_per_key, live_rows
from tideline.operators.envelope import flatten_envelope
from tideline.operators.quality import change_rules, expect_or_drop
from tideline.operators.reports import sales_report
from tideline.schemas import JSON_LANDING_SCHEMA, ROW_TYPE, envelope_schema
from tideline.sources import landing

from helpers import rows_of


def sample_records():
    """Seven sales lines as they are entered at a garden shop's till (made up for this test)."""
    lines = [  # product number and name, price, quantity, customer, country
        (801, "TROWEL", 4.5, 2, 71, "Ireland"), (802, "WATERING CAN", 12.0, 1, 71, "Ireland"),
        (803, "SEED TRAY", 0.75, 20, None, "Ireland"), (801, "TROWEL", 4.5, 1, 72, "Norway"),
        (804, "TWINE", 2.25, 4, 73, "Norway"), (803, "SEED TRAY", 0.75, -5, 73, "Norway"),
        (801, "TROWEL", 4.0, 10, 74, "Portugal"),
    ]
    start = 1748850000000  # 2025-06-02 07:40:00 UTC, one line every 1,250 ms
    return [{
        "before": None,
        "after": {"id": n, "transactionno": 9000 + (customer or 0), "date": "6/2/2025", "productno": product,
                  "productname": name, "price": price, "quantity": quantity, "customerno": customer, "country": country},
        "source": {"version": "2.5", "connector": "pgsql", "name": "till", "ts_ms": start + 1250 * n, "snapshot": "false",
                   "db": "garden", "schema": "public", "table": "order_lines", "txId": 40 + n, "lsn": 7000 + 8 * n, "xmin": None},
        "op": "c", "ts_ms": start + 1250 * n + 30, "transaction": None,
        "EventProcessedUtcTime": "2025-06-02T08:00:00.0000000Z", "PartitionId": 0,
        "EventEnqueuedUtcTime": "2025-06-02T07:41:00.0000000Z",
    } for n, (product, name, price, quantity, customer, country) in enumerate(lines, start=1)]


def write_formats(folder, records):
    os.makedirs(f"{folder}/jsonl")
    os.makedirs(f"{folder}/array")
    with open(f"{folder}/jsonl/a.json", "w") as f:
        f.write("\n".join(json.dumps(r) for r in records) + "\n")
    with open(f"{folder}/array/a.json", "w") as f:
        f.write("[" + ",\n".join(json.dumps(r) for r in records) + "]\n")


def bronze_of(df):
    return flatten_envelope(df).drop("EventEnqueuedUtcTime")


def test_formats_give_the_same_bronze_and_report(spark, scratch):
    records = sample_records()
    write_formats(scratch, records)
    jl = landing.read_landing(spark, f"{scratch}/jsonl", "jsonl")
    arr = landing.read_landing(spark, f"{scratch}/array", "json_array")
    arr.write.parquet(f"{scratch}/parquet")
    pq = landing.read_landing(spark, f"{scratch}/parquet", "parquet", schema=JSON_LANDING_SCHEMA)
    a, b, c = rows_of(bronze_of(jl)), rows_of(bronze_of(arr)), rows_of(bronze_of(pq))
    assert len(a) == 7 and a == b == c
    times = sorted(r[0] for r in bronze_of(jl).select(F.date_format("operation_date", "yyyy-MM-dd HH:mm:ss.SSS")).collect())
    assert times[0] == "2025-06-02 07:40:01.250" and times[-1] == "2025-06-02 07:40:08.750"
    bronze = flatten_envelope(jl)
    gold = sorted((r[0], r[1], round(r[2], 2)) for r in
                  sales_report(live_rows(latest_per_key(expect_or_drop(bronze, change_rules())))).collect())
    assert gold == [(801, 13, 53.5), (802, 1, 12.0), (803, 15, 11.25), (804, 4, 9.0)]


def test_wrong_format_loses_rows_silently(spark, scratch):
    write_formats(scratch, sample_records())
    # Line mode on an array file or array mode on a lines file drops records: the format is explicit.
    assert landing.read_landing(spark, f"{scratch}/jsonl", "json_array").count() < 7


def lines_df(spark, files):
    rows = []
    for path, lines in files.items():
        rows += [(path, i + 1, t) for i, t in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, line_no int, text string")


def test_records_from_lines_and_parse_errors(spark):
    recs = sample_records()
    mistyped = json.dumps(dict(recs[1], after=dict(recs[1]["after"], transactionno="C12")))
    no_op = json.dumps({k: v for k, v in recs[2].items() if k != "op"})
    # Made-up damaged records: text in a number field, no operation, a truncated line.
    files = {
        "lines.json": [json.dumps(recs[0]), mistyped, no_op, json.dumps(recs[3])[:40], ""],
        "array.json": ["[" + json.dumps(recs[4]) + ",", json.dumps(recs[5]) + ",", json.dumps(recs[6]) + "]"],
    }
    parsed = landing.parse_records(landing.landing_records(lines_df(spark, files)))
    changes, errors = landing.split_records(parsed)
    assert sorted(tuple(r) for r in errors.collect()) == [("lines.json", 3, "no_op"), ("lines.json", 4, "not_json")]
    got = {(r["file_path"], r["line_no"]): r["after"]["transactionno"] for r in changes.collect()}
    assert len(got) == 5
    assert got[("lines.json", 2)] is None  # text in a number field reads as null
    assert got[("array.json", 1)] == 9073


def test_schema_inference_and_drift(spark):
    recs = sample_records()
    newer = dict(recs[0], after=dict(recs[0]["after"], discount=0.5, transactionno="C1"))
    files = {"a.json": [json.dumps(r) for r in recs[:3]], "b.json": [json.dumps(newer)]}
    records = landing.landing_records(lines_df(spark, files))
    types = {r["path"]: r["type"] for r in landing.infer_landing_schema(records).collect()}
    assert types["after.discount"] == "DOUBLE"
    assert types["after.transactionno"] == "STRING"
    assert types["after.price"] == "DOUBLE" and types["after.id"] == "BIGINT"
    assert types["before"] == "STRING"  # null in every record, no same field under after
    assert types["source.xmin"] == "STRING"
    drift = sorted(tuple(r) for r in landing.schema_drift(records).collect())
    assert drift == [("b.json", "after.discount", "new_field", 1), ("b.json", "after.transactionno", "type_mismatch", 1)]


def test_merge_schemas_appends_new_fields():
    seen = envelope_schema(JSON_LANDING_SCHEMA["after"].dataType)
    merged = landing.merge_schemas(envelope_schema(ROW_TYPE), seen)
    assert merged["after"].dataType.fieldNames()[-1] == "discount"
    assert merged["after"].dataType.fieldNames()[:9] == ROW_TYPE.fieldNames()


def test_json_landing_streams_into_bronze_once(spark, scratch):
    from tideline.schemas import BRONZE_SCHEMA
    from tideline.streaming.bronze import ingest_landing

    records = sample_records()
    write_formats(scratch, records[:4])
    for fmt, folder in (("jsonl", "jsonl"), ("json_array", "array")):
        bronze, ck = f"{scratch}/bronze-{fmt}", f"{scratch}/ckpt-{fmt}"
        ingest_landing(spark, f"{scratch}/{folder}", fmt, ["public.order_lines"], bronze, ck, run=1)
        ingest_landing(spark, f"{scratch}/{folder}", fmt, ["public.order_lines"], bronze, ck, run=2)
        assert spark.read.schema(BRONZE_SCHEMA).parquet(bronze).count() == 4
    with open(f"{scratch}/jsonl/b.json", "w") as f:
        f.write("\n".join(json.dumps(r) for r in records[4:]) + "\n")
    ingest_landing(spark, f"{scratch}/jsonl", "jsonl", ["public.order_lines"], f"{scratch}/bronze-jsonl",
                   f"{scratch}/ckpt-jsonl", run=3)
    ids = sorted(r["id"] for r in spark.read.schema(BRONZE_SCHEMA).parquet(f"{scratch}/bronze-jsonl").collect())
    assert ids == [str(i) for i in range(1, 8)]


def test_bad_json_records_in_files(spark, scratch):
    from tideline.schemas import BRONZE_SCHEMA
    from tideline.streaming.bronze import ingest_landing, ingest_log

    recs = sample_records()
    mistyped = json.dumps(dict(recs[1], after=dict(recs[1]["after"], transactionno="C12")))
    # Made-up damaged input: a mistyped number, a truncated record and a record without op.
    lines = [json.dumps(recs[0]), mistyped, json.dumps(recs[2])[:50], json.dumps({k: v for k, v in recs[3].items() if k != "op"})]
    os.makedirs(f"{scratch}/jsonl")
    with open(f"{scratch}/jsonl/a.json", "w") as f:
        f.write("\n".join(lines) + "\n")
    os.makedirs(f"{scratch}/array")
    with open(f"{scratch}/array/a.json", "w") as f:
        f.write("[" + json.dumps(recs[0]) + ",\n" + mistyped + "]\n")
    arr = landing.read_landing(spark, f"{scratch}/array", "json_array")
    assert sorted((r["after"]["id"], r["after"]["transactionno"]) for r in arr.collect()) == [(1, 9071), (2, None)]
    ingest_landing(spark, f"{scratch}/jsonl", "jsonl", ["public.order_lines"], f"{scratch}/bronze", f"{scratch}/ck")
    bronze = spark.read.schema(BRONZE_SCHEMA).parquet(f"{scratch}/bronze")
    assert sorted((r["id"], r["transactionno"]) for r in bronze.collect()) == [("1", 9071), ("2", None)]
    (log,) = ingest_log(spark, f"{scratch}/ck").collect()
    assert (log["rows"], log["no_op"]) == (2, 2)


def test_new_source_column_is_picked_up_at_restart(spark, scratch):
    from tideline.sources.landing import files_schema

    recs = sample_records()
    os.makedirs(f"{scratch}/jsonl")
    with open(f"{scratch}/jsonl/a.json", "w") as f:
        f.write(json.dumps(dict(recs[0], after=dict(recs[0]["after"], gift_wrap=True))) + "\n")
    seen = files_schema(spark, f"{scratch}/jsonl", "jsonl")
    merged = landing.merge_schemas(envelope_schema(ROW_TYPE), seen)
    assert "gift_wrap" in merged["after"].dataType.fieldNames()
    df = landing.read_landing(spark, f"{scratch}/jsonl", "jsonl", evolve=True)
    assert df.select("after.gift_wrap").collect()[0][0] is True


def test_line_ends_and_text_after_an_object(spark):
    from tideline.functions.columns import is_json_object

    # Made-up texts around one small object.
    texts = ['{"a":1}', '{"a":1}\r', ' {"a":[1,2]} ', '{"a":1}{"b":2}', '{"a":1} x', '{"a":1', "[1]", "3", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"] for r in df.filter(is_json_object("t")).collect()}
    assert got == {0, 1, 2}


def test_undeclared_fields_are_found_in_the_records(spark):
    texts = ['{"op":"c","after":{"id":1}}', '{"op":"c","after":{"id":2,"colour":"red","weight":1.5}}', '{"op":"c","after":{"id":']
    records = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "file_path string, line_no int, record string")
    schema = landing.merge_schemas(envelope_schema(), landing.records_schema(records))
    parsed = landing.parse_records(records, schema).filter("_readable").orderBy("line_no")
    assert [tuple(r) for r in parsed.select("after.id", "after.colour", "after.weight").collect()] == [
        (1, None, None), (2, "red", 1.5)]
    assert landing.records_schema(records.limit(0)).fields == []


def test_known_schema_grows_and_inspects_only_new_files(spark, scratch):
    folder = f"{scratch}/landing"
    os.makedirs(folder)

    def put(name, text, modified):
        with open(f"{folder}/{name}", "w") as f:
            f.write(text)
        os.utime(f"{folder}/{name}", (modified, modified))

    now = time.time()
    put("a.json", '{"op":"c","after":{"id":1,"colour":"red"}}\n', now - 5000)
    first = landing.known_schema(spark, folder, "jsonl", f"{scratch}/schema")
    assert "colour" in first["after"].dataType.fieldNames()
    assert landing.known_schema(spark, folder, "jsonl", f"{scratch}/schema") == first
    os.remove(f"{folder}/a.json")  # what it held stays known, without another look
    put("late.json", '{"op":"c","after":{"id":2,"unseen":1}}\n', now - 5000)  # copied in with an old date
    put("b.json", '{"op":"c","after":{"id":3,"size":7}}\n', now + 5)
    fields = landing.known_schema(spark, folder, "jsonl", f"{scratch}/schema")["after"].dataType.fieldNames()
    assert fields[-3:] == ["colour", "size", "unseen"]


def test_set_apart_records_are_counted(spark, scratch, sf_small):
    from tideline.plans import landing_jobs

    landing_jobs.ingest_json_lines(spark, sf_small, scratch)
    before = rows_of(spark.read.parquet(f"{scratch}/records").groupBy("batch").count())
    landing_jobs.ingest_json_lines(spark, sf_small, scratch)  # a restart reads no file again
    assert rows_of(spark.read.parquet(f"{scratch}/records").groupBy("batch").count()) == before
    errors = landing_jobs.landing_parse_errors(spark, sf_small).groupBy("file_path", "reason").count()
    assert rows_of(spark.read.parquet(f"{scratch}/set_apart_counts")) == rows_of(errors)
