"""Jobs over raw JSON landing files given as text lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.columns import change_key
from tideline.operators.envelope import flatten_envelope, select_tables
from tideline.plans.flow import FlowTables, run_batch_flow
from tideline.plans.inputs import include_list, read_input, stream_input
from tideline.schemas import BRONZE_COLUMN_NAMES, BRONZE_SCHEMA, envelope_schema
from tideline.session import new_work_dir, use_utc
from tideline.sources import landing
from tideline.tables import read_layer, write_partitioned


def parsed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return landing.parse_records(landing.landing_records(read_input(spark, data_dir, "landing_lines")))


def scan_landing_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable landing records as typed change envelopes, one row per record."""
    parsed = parsed_landing(spark, data_dir).filter("_readable")
    return parsed.select(
        "file_path", "line_no", "op", change_key().alias("id"),
        F.col("source.table").alias("source_table"), F.col("source.ts_ms").alias("source_ts_ms"),
        F.col("source.lsn").alias("lsn"), "after", "EventEnqueuedUtcTime", "EventProcessedUtcTime",
    )


def landing_parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing records that cannot become changes, with file, line and reason."""
    return landing.split_records(parsed_landing(spark, data_dir))[1]


def ingest_json_lines(spark: SparkSession, data_dir: str, work: str) -> DataFrame:
    """Landing records as flattened changes, each file read once under a checkpoint.

    Records that cannot become changes go to `<work>/set_apart` with file, line and
    reason, and their numbers per file and reason to `<work>/set_apart_counts`.
    """
    use_utc(spark)
    lines = stream_input(spark, data_dir, "landing_lines", read_input(spark, data_dir, "landing_lines").schema)
    landing.start_record_ingest(lines, f"{work}/records", f"{work}/checkpoints/records").awaitTermination()
    changes, errors = landing.split_records(spark.read.parquet(f"{work}/records"))
    errors.write.mode("overwrite").parquet(f"{work}/set_apart")
    counts = spark.read.parquet(f"{work}/set_apart").groupBy("file_path", "reason").agg(F.count("*").alias("records"))
    counts.write.mode("overwrite").parquet(f"{work}/set_apart_counts")
    return flatten_envelope(select_tables(changes, include_list(spark, data_dir)))


def json_landing_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw JSON landing records into the bronze table."""
    work = new_work_dir(spark, "json_landing_to_bronze")
    write_partitioned(ingest_json_lines(spark, data_dir, work).select(*BRONZE_COLUMN_NAMES), f"{work}/bronze",
                      mode="overwrite")
    return read_layer(spark, f"{work}/bronze", BRONZE_SCHEMA)


def json_landing_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole flow from raw JSON landing records to units and sales value per product."""
    tables = FlowTables(new_work_dir(spark, "json_landing_sales_report"), suffix="_json")
    return run_batch_flow(spark, ingest_json_lines(spark, data_dir, tables.work_dir), tables)


def infer_landing_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type of every leaf field path seen in the landing records."""
    return landing.infer_landing_schema(landing.landing_records(read_input(spark, data_dir, "landing_lines")))


def evolve_landing_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records read with all fields ever seen: the discount the source added, null for older records."""
    use_utc(spark)
    records = landing.landing_records(read_input(spark, data_dir, "landing_lines"))
    schema = landing.merge_schemas(envelope_schema(), landing.records_schema(records))
    parsed = landing.parse_records(records, schema).filter("_readable")

    def discount(image: str) -> Column:
        there = "discount" in schema[image].dataType.fieldNames()
        return (F.col(f"{image}.discount") if there else F.lit(None)).try_cast("double").alias(f"{image}_discount")

    return parsed.select("file_path", "line_no", change_key().alias("id"), discount("after"), discount("before"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: undeclared fields and values of the wrong JSON type."""
    return landing.schema_drift(landing.landing_records(read_input(spark, data_dir, "landing_lines")))
