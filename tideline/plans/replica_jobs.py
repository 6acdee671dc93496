"""Jobs over the current replica: the flagship report and its batch variants.

The replica is the newest valid change of every key of the included source
tables, with deleted keys left out. Read-only jobs compute it in one
partial-then-final aggregation over the landed changes; the flagship job runs
the full layered flow and writes every layer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.baskets import bought_together
from tideline.operators.changes import apply_changes, latest_per_key
from tideline.operators.comparison import count_by_status, differing_rows
from tideline.operators.quality import change_rules, expect_or_drop
from tideline.operators.reports import (
    product_name_variants as _product_name_variants,
    quantity_by_product as _quantity_by_product,
    sales_by_country as _sales_by_country,
    sales_by_customer as _sales_by_customer,
    monthly_sales_trend as _monthly_sales_trend,
    sales_by_transaction as _sales_by_transaction,
    sales_report,
    top_products_by_sales as _top_products_by_sales,
)
from tideline.plans.flow import FlowTables, build_silver, run_batch_flow, write_bronze
from tideline.plans.inputs import captured_bronze, read_input
from tideline.schemas import SILVER_SCHEMA
from tideline.session import new_work_dir
from tideline.tables import describe_published, read_layer


def merge_state_of(spark: SparkSession, data_dir: str, delete_mode: str = "default") -> DataFrame:
    """The merge state (winner per key, tombstones included) of all captured changes."""
    bronze = captured_bronze(spark, data_dir, delete_mode)
    return latest_per_key(expect_or_drop(bronze, change_rules(delete_mode)))


def replica(spark: SparkSession, data_dir: str, delete_mode: str = "default") -> DataFrame:
    """The current replica (silver columns) computed from the landed changes, nothing written."""
    bronze = captured_bronze(spark, data_dir, delete_mode)
    return apply_changes(expect_or_drop(bronze, change_rules(delete_mode)))


def cdc_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch flow: bronze, validated changes, silver, then units and value per product."""
    tables = FlowTables(new_work_dir(spark, "cdc_sales_report"))
    return run_batch_flow(spark, captured_bronze(spark, data_dir), tables)


def cdc_sales_report_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flow with the key read from the after image only, so deletes never apply."""
    tables = FlowTables(new_work_dir(spark, "cdc_sales_report_literal"), suffix="_literal")
    bronze = captured_bronze(spark, data_dir, "after_only")
    return run_batch_flow(spark, bronze, tables, delete_mode="after_only")


def publish_layer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the flow, publish its layers in the catalog, and list their declared columns."""
    tables = FlowTables(new_work_dir(spark, "publish_layer_tables"), database="shop_published")
    run_batch_flow(spark, captured_bronze(spark, data_dir), tables)
    layers = {layer: tables.name(layer) for layer in ("bronze", "silver", "gold")}
    return describe_published(spark, layers)


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze written from the landed changes, then validated and applied into a silver version."""
    tables = FlowTables(new_work_dir(spark, "bronze_to_silver"))
    write_bronze(captured_bronze(spark, data_dir), tables)
    path = build_silver(spark, tables)
    return read_layer(spark, path, SILVER_SCHEMA)


def quantity_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net units per product over the current replica."""
    return _quantity_by_product(replica(spark, data_dir))


def sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sales_by_country(replica(spark, data_dir))


def sales_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sales_by_customer(replica(spark, data_dir))


def sales_by_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sales_by_transaction(replica(spark, data_dir))


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per calendar month of the current replica."""
    return _monthly_sales_trend(replica(spark, data_dir))


def top_products_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _top_products_by_sales(sales_report(replica(spark, data_dir)), 10)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products most often found in the same transactions as each product."""
    return bought_together(replica(spark, data_dir))


def replica_source_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in which the replica differs from the source table at the end of the capture.

    The differences and their counts are kept as two tables, `differences` and `counts`, in the run's folder.
    """
    folder = new_work_dir(spark, "replica_source_check")
    source = read_input(spark, data_dir, "source_rows_end")
    live = replica(spark, data_dir)
    live.select(*[F.col(f.name).cast(f.dataType) for f in source.schema]).write.parquet(f"{folder}/replica")
    found, compared = differing_rows(source, spark.read.schema(source.schema).parquet(f"{folder}/replica"))
    found.write.parquet(f"{folder}/differences")
    differences = spark.read.schema(found.schema).parquet(f"{folder}/differences")
    count_by_status(differences, compared).write.parquet(f"{folder}/counts")
    return differences


def product_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return _product_name_variants(replica(spark, data_dir))


def preview_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any 100 rows of the current replica."""
    return replica(spark, data_dir).limit(100)


def replica_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored merge state: one row per validly changed key with its winning sequence and deleted flag."""
    s = merge_state_of(spark, data_dir)
    return s.select(
        "id", "deleted", s["operation_date"].alias("sequence"), s["_lsn"].alias("lsn"), "op",
        "transactionno", "date", "productno", "productname", "price", "customerno", "quantity", "country",
    )
