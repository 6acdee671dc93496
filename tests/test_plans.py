"""Physical plans: filters reach the scan, columns are pruned, no Python in the hot path."""

from __future__ import annotations

from tideline.operators.changes import latest_per_key, live_rows
from tideline.operators.quality import change_rules, expect_or_drop
from tideline.operators.reports import sales_report
from tideline.plans.inputs import captured_bronze


def plan_of(df) -> str:
    """The formatted physical plan, as `df.explain("formatted")` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_report_plan_prunes_and_stays_in_the_jvm(spark, sf_small):
    bronze = captured_bronze(spark, sf_small)
    gold = sales_report(live_rows(latest_per_key(expect_or_drop(bronze, change_rules()))))
    plan = plan_of(gold)
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # The include-list test on nested source fields is pushed into the Parquet scan.
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")][0]
    assert "EqualTo(source.table,order_lines)" in pushed and "IsNotNull(source.ts_ms)" in pushed
    # Transport fields that the report never uses are not read.
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "EventProcessedUtcTime" not in schema and "landing_file" not in schema
    assert "before:struct<id:bigint>" in schema


def test_winner_per_key_is_a_partial_then_final_aggregate(spark, sf_small):
    state = latest_per_key(expect_or_drop(captured_bronze(spark, sf_small), change_rules()))
    plan = plan_of(state)
    # Each task reduces its rows to one per key before the shuffle (hot keys included).
    assert plan.count("partial_max") >= 1 or "SortAggregate" in plan
    assert "Window" not in plan


def test_catalog_helpers(spark, scratch):
    from tideline.operators.envelope import exclude_columns
    from tideline.schemas import GOLD_COLUMNS
    from tideline.tables import describe_published, preview_table, publish_table, stage_temporary

    rows = [(i, i * 2, float(i)) for i in range(150)]
    df = spark.createDataFrame(rows, "productno long, total_quantity_sold long, total_sales_value double")
    df.write.parquet(f"{scratch}/gold")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS catalog_test LOCATION '{scratch}/db'")
    publish_table(spark, "catalog_test.gold", f"{scratch}/gold", GOLD_COLUMNS, None, "test report",
                  {"quality": "gold"})
    assert preview_table(spark, "catalog_test.gold", 100).count() == 100
    props = {r["key"]: r["value"] for r in spark.sql("SHOW TBLPROPERTIES catalog_test.gold").collect()}
    assert props["quality"] == "gold"
    described = [tuple(r) for r in describe_published(spark, {"gold": "catalog_test.gold"}).collect()]
    assert described[0] == ("gold", 1, "productno", "BIGINT", False)
    staged = stage_temporary(exclude_columns(df, "total_sales_value"), "staged_report")
    assert spark.table("staged_report").columns == ["productno", "total_quantity_sold"] == staged.columns


def test_recommended_settings_leave_explicit_values(spark):
    from tideline.session import apply_recommended_settings

    before = spark.conf.get("spark.sql.adaptive.enabled")
    apply_recommended_settings(spark)
    assert spark.conf.get("spark.sql.adaptive.enabled") == before
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
