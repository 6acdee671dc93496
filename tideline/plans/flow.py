"""The batch flow: landed changes to bronze, validated changes, silver replica and gold report.

Each layer is written and read back, which cuts the lineage at every layer:
a lost executor recomputes from the last written table, not from the landing
files.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tideline.operators.changes import latest_per_key, live_rows
from tideline.operators.quality import all_pass, change_rules
from tideline.operators.reports import sales_report
from tideline.schemas import (
    BRONZE_COLUMN_NAMES,
    BRONZE_COLUMNS,
    BRONZE_COMMENT,
    BRONZE_SCHEMA,
    GOLD_COLUMNS,
    GOLD_COMMENT,
    GOLD_SCHEMA,
    SILVER_COLUMNS,
    SILVER_COMMENT,
    SILVER_SCHEMA,
)
from tideline.session import use_utc
from tideline.tables import publish_table, read_layer, version_path, write_partitioned


@dataclass
class FlowTables:
    """Where one run of the flow keeps its layers, and their catalog names."""

    work_dir: str
    database: str = "shop"
    suffix: str = ""
    rejected: dict = field(default_factory=dict)

    @property
    def bronze(self) -> str:
        return f"{self.work_dir}/bronze"

    @property
    def silver_root(self) -> str:
        return f"{self.work_dir}/silver"

    @property
    def gold_root(self) -> str:
        return f"{self.work_dir}/gold"

    @property
    def expectations_root(self) -> str:
        """Rule failure counts of each silver build (one row per rule)."""
        return f"{self.work_dir}/expectations"

    def name(self, layer: str) -> str:
        return f"{self.database}.{layer}{self.suffix}"


def rule_observation(delete_mode: str) -> tuple[Observation, list]:
    rules = change_rules(delete_mode)
    aggs = [F.count(F.lit(1)).alias("checked"), F.count_if(~all_pass(rules)).alias("rejected")]
    aggs += [F.count_if(~F.coalesce(p, F.lit(False))).alias(n) for n, p in rules]
    return Observation("change_rules"), aggs


def write_bronze(bronze_changes: DataFrame, tables: FlowTables) -> None:
    """Append flattened changes to bronze, laid out by country."""
    write_partitioned(bronze_changes.select(*BRONZE_COLUMN_NAMES), tables.bronze, "country", "append")


def build_silver(
    spark: SparkSession, tables: FlowTables, delete_mode: str = "default", version: int = 0
) -> str:
    """Validate bronze and write the replica as a new silver version; returns its path.

    Rule failures are counted by an observation on the same scan that feeds
    the merge, so validation costs no extra pass.
    """
    bronze = read_layer(spark, tables.bronze, BRONZE_SCHEMA)
    obs, aggs = rule_observation(delete_mode)
    rules = change_rules(delete_mode)
    observed = bronze.observe(obs, *aggs)
    valid = observed.filter(all_pass(rules))
    silver = live_rows(latest_per_key(valid))
    path = version_path(tables.silver_root, version)
    write_partitioned(silver, path, "country", "overwrite")
    tables.rejected = dict(obs.get)
    counts = [(name, tables.rejected["checked"], tables.rejected[name], tables.rejected["rejected"])
              for name, _ in rules]
    spark.createDataFrame(counts, "rule string, checked long, failed long, rejected long").coalesce(1).write.mode(
        "overwrite"
    ).parquet(version_path(tables.expectations_root, version))
    return path


def build_gold(spark: SparkSession, silver_path: str, tables: FlowTables, version: int = 0) -> str:
    """Recompute the report from a complete silver version; returns the new gold version's path."""
    silver = read_layer(spark, silver_path, SILVER_SCHEMA)
    path = version_path(tables.gold_root, version)
    sales_report(silver).write.mode("overwrite").parquet(path)
    return path


def publish_layers(spark: SparkSession, tables: FlowTables, silver_path: str, gold_path: str) -> None:
    """Register bronze, silver and gold in the catalog with types, comments and layer tags."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {tables.database} LOCATION '{tables.work_dir}/catalog'"
    )
    publish_table(spark, tables.name("bronze"), tables.bronze, BRONZE_COLUMNS, "country",
                  BRONZE_COMMENT, {"quality": "bronze"})
    publish_table(spark, tables.name("silver"), silver_path, SILVER_COLUMNS, "country",
                  SILVER_COMMENT, {"quality": "silver"})
    publish_table(spark, tables.name("gold"), gold_path, GOLD_COLUMNS, None,
                  GOLD_COMMENT, {"quality": "gold", "reset_allowed": "false"})


def run_batch_flow(
    spark: SparkSession,
    bronze_changes: DataFrame,
    tables: FlowTables,
    delete_mode: str = "default",
    publish: bool = True,
) -> DataFrame:
    """Bronze, silver and gold from flattened changes; returns the gold table as written."""
    use_utc(spark)
    write_bronze(bronze_changes, tables)
    silver_path = build_silver(spark, tables, delete_mode)
    gold_path = build_gold(spark, silver_path, tables)
    if publish:
        publish_layers(spark, tables, silver_path, gold_path)
    return read_layer(spark, gold_path, GOLD_SCHEMA)
