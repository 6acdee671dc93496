"""Streaming jobs over input tables that are folders of several files."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from tideline.plans import landing_jobs, stream_jobs

from helpers import changes_df, envelope, row, rows_of

HOUR = 3_600_000

EXPECTED = [
    (stream_jobs.cdc_sales_report_stream, ["productno", "total_quantity_sold", "total_sales_value"], [(10, 6, 15.0), (11, 3, 7.5)]),
    (stream_jobs.changes_per_hour_by_op, ["window_start", "op", "changes"], [(datetime(1970, 1, 1, h), "c", 1) for h in (1, 2, 3)]),
    (stream_jobs.continuous_json_flow, ["id", "productno"], [("1", 10), ("2", 10), ("3", 11)]),
    (landing_jobs.json_landing_sales_report, ["productno", "total_quantity_sold", "total_sales_value"], [(10, 6, 15.0), (11, 3, 7.5)]),
    (landing_jobs.json_landing_to_bronze, ["id", "productno"], [("1", 10), ("2", 10), ("3", 11)]),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Three made-up changes, as landed envelopes and as lines of two JSON files."""
    folder = str(tmp_path_factory.mktemp("tables"))
    changes = changes_df(spark, [envelope("c", k, k * HOUR, after=row(k, productno=10 + k // 3)) for k in (1, 2, 3)])
    texts = [json.dumps(r.asDict(recursive=True)) for r in changes.collect()]
    lines = [("a.json", 1, texts[0]), ("a.json", 2, texts[1]), ("b.json", 1, f"[{texts[2]}]")]
    changes.repartition(3).write.parquet(f"{folder}/shop_changes.parquet")
    spark.createDataFrame(lines, "file_path string, line_no int, text string").repartition(3).write.parquet(f"{folder}/landing_lines.parquet")
    spark.createDataFrame([("public.order_lines", True)], "table_name string, included boolean").write.parquet(f"{folder}/capture_tables.parquet")
    return folder


@pytest.mark.parametrize("job,columns,rows", EXPECTED, ids=[e[0].__name__ for e in EXPECTED])
def test_tables_of_several_files(spark, tables, job, columns, rows):
    assert rows_of(job(spark, tables).select(*columns)) == rows
