"""Jobs that audit the captured changes: volumes, latency, ties, late arrivals, rule failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.columns import change_key
from tideline.operators import audits
from tideline.operators.changes import latest_per_key, live_rows
from tideline.operators.envelope import flatten_envelope, included_tables
from tideline.operators.envelope import select_tables as _select_tables
from tideline.operators.quality import change_rules, expect_or_drop, expectation_report as _report
from tideline.operators.quality import rejections_by, split_valid
from tideline.plans.inputs import captured_bronze, captured_changes, read_input
from tideline.session import new_work_dir, use_utc
from tideline.sources.snapshot import snapshot_to_changes as _snapshot_to_changes
from tideline.tables import write_partitioned

# Snapshot time of the source table copy, epoch milliseconds (start of the capture window).
SNAPSHOT_MS = 1748736000000


def changes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_input(spark, data_dir, "shop_changes")


def most_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 source rows by number of captured changes."""
    return audits.most_changed_rows(captured_changes(spark, data_dir), 20)


def sequence_ties_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose current version was decided by a commit-time tie."""
    return audits.sequence_ties(expect_or_drop(captured_bronze(spark, data_dir), change_rules()))


def late_arrivals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, valid changes enqueued after a newer change of the same key."""
    return audits.late_arrivals(expect_or_drop(captured_bronze(spark, data_dir), change_rules()))


def deduplicate_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redelivered copies collapsed to one change with first arrival and copy count.

    The distinct changes are aggregated once and stored; the report and a
    deduplicated bronze (first copy of every captured change, laid out by
    country) are both read from that table.
    """
    work = new_work_dir(spark, "deduplicate_envelopes")
    audits.distinct_changes(changes_table(spark, data_dir)).write.mode("overwrite").parquet(f"{work}/changes")
    stored = spark.read.parquet(f"{work}/changes")
    captured = _select_tables(stored, included_tables(read_input(spark, data_dir, "capture_tables")))
    write_partitioned(flatten_envelope(captured), f"{work}/bronze")
    return audits.deduplication_report(stored)


def changes_by_table_and_op(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes and distinct keys per source table and operation."""
    return audits.changes_by_table_and_op(changes_table(spark, data_dir))


def capture_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per commit hour: commit-to-enqueue and enqueue-to-landing times."""
    return audits.capture_latency(changes_table(spark, data_dir))


def capture_latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per commit day: approximate p50, p95 and p99 of commit-to-enqueue latency."""
    return audits.capture_latency_quantiles(changes_table(spark, data_dir))


def distinct_keys_changed_per_day_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per commit day: changes and an approximate count of distinct keys changed."""
    return audits.distinct_keys_per_day(captured_changes(spark, data_dir))


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per landing file with envelope count and arrival times."""
    return audits.landing_inventory(changes_table(spark, data_dir))


def expectation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures per named quality rule, in one pass over the captured changes."""
    return _report(captured_bronze(spark, data_dir), change_rules())


def quarantine_invalid_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected changes with the rules they failed, written to a quarantine table beside bronze."""
    work = new_work_dir(spark, "quarantine_invalid_changes")
    bronze = captured_bronze(spark, data_dir, "default", "landing_file")
    valid, rejected = split_valid(bronze, change_rules())
    quarantine = rejected.select(
        "landing_file", "id", "op",
        F.unix_millis("operation_date").alias("source_ts_ms"),
        F.col("_lsn").alias("lsn"),
        "failed_rules",
    )
    quarantine.write.mode("append").parquet(f"{work}/quarantine")
    write_partitioned(valid.drop("landing_file"), f"{work}/bronze")
    return spark.read.parquet(f"{work}/quarantine")


def rejected_changes_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file and quality rule: captured changes that fail the rule, to trace bad files."""
    bronze = captured_bronze(spark, data_dir, "default", "landing_file")
    return rejections_by(bronze, change_rules(), "landing_file")


def select_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of the tables on the capture include list."""
    return captured_changes(spark, data_dir).select(
        change_key().alias("id"),
        "op",
        F.col("source.table").alias("source_table"),
        F.col("source.ts_ms").alias("source_ts_ms"),
        F.col("source.lsn").alias("lsn"),
        "landing_file",
    )


def snapshot_to_changes(spark: SparkSession, data_dir: str, snapshot_ms: int = SNAPSHOT_MS) -> DataFrame:
    """Every row of the source table copy as a snapshot-read change."""
    env = _snapshot_to_changes(read_input(spark, data_dir, "source_rows"), snapshot_ms, "order_lines")
    return env.select(
        F.col("after.id").alias("id"), "op", "before", "after",
        F.col("source.ts_ms").alias("source_ts_ms"), F.col("source.table").alias("source_table"),
    )


def snapshot_then_changes_replica(spark: SparkSession, data_dir: str, snapshot_ms: int = SNAPSHOT_MS) -> DataFrame:
    """A replica started from the table copy and brought current with the captured changes."""
    use_utc(spark)
    env = _snapshot_to_changes(read_input(spark, data_dir, "source_rows"), snapshot_ms, "order_lines")
    snap = flatten_envelope(env.withColumn("EventEnqueuedUtcTime", F.lit(None).cast("string")))
    changes = snap.unionByName(captured_bronze(spark, data_dir))
    return live_rows(latest_per_key(expect_or_drop(changes, change_rules())))


def snapshot_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows the snapshot missed, reads without a source row, and rows that differ."""
    reads = captured_changes(spark, data_dir).filter((F.col("op") == "r") & F.col("after.id").isNotNull())
    return audits.snapshot_completeness(read_input(spark, data_dir, "source_rows"), reads)


