"""Reading the input tables and deriving the captured changes from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideline.operators.envelope import flatten_envelope, included_tables, select_tables
from tideline.session import use_utc


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """An input table `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def include_list(spark: SparkSession, data_dir: str) -> list[str]:
    return included_tables(read_input(spark, data_dir, "capture_tables"))


def included_topics(spark: SparkSession, data_dir: str) -> list[str]:
    return included_tables(read_input(spark, data_dir, "capture_tables"), column="topic")


def captured_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed envelopes of the tables on the capture include list."""
    use_utc(spark)
    return select_tables(read_input(spark, data_dir, "shop_changes"), include_list(spark, data_dir))


def captured_bronze(spark: SparkSession, data_dir: str, delete_mode: str = "default", *extra: str) -> DataFrame:
    """Captured changes flattened to the bronze columns (nothing written)."""
    return flatten_envelope(captured_changes(spark, data_dir), delete_mode, *extra)


def stream_input(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    """An input table read as a file stream, whether it is one file or a folder of part files."""
    # The brackets match just this name. Spark takes a path without a pattern for a folder, and fails on a single file.
    return spark.readStream.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]")
