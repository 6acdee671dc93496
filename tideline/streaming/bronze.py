"""Landing to bronze as a checkpointed stream.

Bronze is written by Spark's file sink: its commit log makes every landing
file land in bronze exactly once, even when a batch fails between writing
its files and committing. A second, light query over the same landing
folder keeps an ingest log of rows per landing file and run, for audits of
what each run took.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tideline.functions.columns import source_table_name
from tideline.operators.envelope import flatten_envelope, select_tables
from tideline.schemas import BRONZE_COLUMN_NAMES
from tideline.sources.landing import known_schema, read_landing
from tideline.tables import MAX_RECORDS_PER_FILE

FILES_PER_BATCH = 10_000
"""Landing files per micro-batch of an ingest run. Spark lists the files of a batch in one job, whose result
(about 3 KB a file) goes to the driver, so a long backlog is taken in several batches."""


def start_bronze_stream(
    landing: DataFrame,
    include: Iterable[str],
    bronze_path: str,
    checkpoint: str,
    delete_mode: str = "default",
    trigger: dict | None = None,
    name: str | None = None,
    require_op: bool = False,
) -> StreamingQuery:
    """Append captured changes from a streaming landing DataFrame to bronze, laid out by country.

    With `require_op`, records without an operation (truncated or malformed
    JSON records read as all-null rows) are kept out of bronze; the ingest
    log counts them per file.
    """
    captured = select_tables(landing, include)
    if require_op:
        captured = captured.filter(F.col("op").isNotNull())
    bronze = flatten_envelope(captured, delete_mode).select(*BRONZE_COLUMN_NAMES)
    # Ranges of (country, key hash) hold about the same number of rows each: a
    # dominant country is written by its share of all tasks, small countries
    # share one, and a batch has at most as many files as there are tasks and
    # countries. Adaptive execution merges ranges that are small in bytes.
    bronze = bronze.repartitionByRange("country", F.hash("id"))
    w = (
        bronze.writeStream.format("parquet")
        .option("path", bronze_path)
        .option("checkpointLocation", checkpoint)
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy("country")
        .outputMode("append")
    )
    if name:
        w = w.queryName(name)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def start_ingest_log(
    landing: DataFrame,
    include: Iterable[str],
    log_path: str,
    checkpoint: str,
    run: int,
    trigger: dict | None = None,
    require_op: bool = False,
) -> StreamingQuery:
    """Record, per micro-batch, how many rows each landing file gave bronze, and in which run.

    `rows` counts the rows appended to bronze (same filter as the bronze
    stream); `no_op` counts records without an operation.

    Each batch overwrites its own folder `batch=<id>`, so a retried batch
    rewrites the same rows instead of adding to them.
    """
    names = list(include)
    captured = source_table_name().isin(names)
    if require_op:
        captured = captured & F.col("op").isNotNull()
    rows = landing.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.coalesce(captured, F.lit(False)).alias("captured"),
        F.col("op").isNull().alias("no_op"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("file_path").agg(
            F.count_if("captured").alias("rows"), F.count_if("no_op").alias("no_op")
        ).withColumn("run", F.lit(run))
        counts.write.mode("overwrite").parquet(f"{log_path}/batch={batch_id}")

    return (
        rows.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def ingest_landing(
    spark: SparkSession,
    landing_dir: str,
    fmt: str,
    include: Iterable[str],
    bronze_path: str,
    checkpoint_dir: str,
    run: int = 1,
    max_files_per_trigger: int | None = None,
) -> None:
    """Take every landing file not yet ingested into bronze, then stop (one run of the ingest).

    A restart with the same checkpoint takes only files that landed since.
    JSON landing is read with the declared schema widened by fields found in
    the files at start, so a column the source added is picked up at the next
    restart, which inspects only files that landed since; bronze keeps its
    declared columns. JSON records without an operation are kept out of bronze
    and counted in the ingest log. A batch holds at most `max_files_per_trigger`
    files (default: `FILES_PER_BATCH`).
    """
    names = list(include)
    max_files_per_trigger = max_files_per_trigger or FILES_PER_BATCH
    schema = None if fmt == "parquet" else known_schema(spark, landing_dir, fmt, f"{checkpoint_dir}/schema")
    q1 = start_bronze_stream(
        read_landing(spark, landing_dir, fmt, streaming=True, max_files_per_trigger=max_files_per_trigger,
                     schema=schema),
        names, bronze_path, f"{checkpoint_dir}/bronze", require_op=fmt != "parquet",
    )
    q2 = start_ingest_log(
        read_landing(spark, landing_dir, fmt, streaming=True, max_files_per_trigger=max_files_per_trigger,
                     schema=schema),
        names, f"{checkpoint_dir}/ingest_log", f"{checkpoint_dir}/ingest_log_ckpt", run,
        require_op=fmt != "parquet",
    )
    q1.awaitTermination()
    q2.awaitTermination()


def ingest_log(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Rows per landing file and run, as recorded by `ingest_landing`."""
    return spark.read.parquet(f"{checkpoint_dir}/ingest_log")
