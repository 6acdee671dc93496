"""Catalog names over what the streams have written."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from tideline.schemas import BRONZE_COLUMNS, BRONZE_COMMENT, GOLD_COMMENT, GOLD_SCHEMA, SILVER_COMMENT
from tideline.streaming.store import ReplicaStore, Version
from tideline.tables import committed, make_folder, publish_table, publish_view


class CatalogPublisher:
    """Points the catalog's silver and gold views at a complete version, and keeps bronze by name up to date.

    Each view is switched in one step. `bronze_path` is the folder that the bronze stream writes.
    """

    def __init__(self, spark: SparkSession, store: ReplicaStore, database: str, bronze_path: str | None = None):
        self.spark, self.store, self.database, self.bronze_path = spark, store, database, bronze_path
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{store.root}/catalog'")
        if bronze_path:
            # Each folder has a table of its own, so that `bronze` too can be switched in one step.
            self.bronze = f"{database}.bronze_{hashlib.sha256(bronze_path.encode()).hexdigest()[:12]}"
            make_folder(spark, bronze_path)
            if not spark.catalog.tableExists(self.bronze):
                publish_table(spark, self.bronze, bronze_path, BRONZE_COLUMNS, "country", BRONZE_COMMENT, {"quality": "bronze"})
            self.refresh_bronze()
            columns = ", ".join(c[0] for c in BRONZE_COLUMNS)
            publish_view(spark, f"{database}.bronze", f"SELECT {columns} FROM {self.bronze}", BRONZE_COMMENT, {"quality": "bronze"})

    def __call__(self, version: Version) -> None:
        publish_view(self.spark, f"{self.database}.silver", self.store.silver_query(version), SILVER_COMMENT, {"quality": "silver"})
        report = self.store.report_path(version.number)
        if committed(self.spark, report):
            columns = ", ".join(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in GOLD_SCHEMA)
            publish_view(self.spark, f"{self.database}.gold", f"SELECT {columns} FROM parquet.`{report}`", GOLD_COMMENT,
                         {"quality": "gold", "reset_allowed": "false"})
        self.refresh_bronze()

    def refresh_bronze(self) -> None:
        """Make files that have reached the bronze folder since, new countries included, visible by name."""
        if self.bronze_path:
            if any(c.isPartition for c in self.spark.catalog.listColumns(self.bronze)):
                self.spark.sql(f"ALTER TABLE {self.bronze} RECOVER PARTITIONS")
            self.spark.sql(f"REFRESH TABLE {self.bronze}")
