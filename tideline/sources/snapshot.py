"""Turn a copy of a source table into snapshot-read change envelopes.

A replica can start from a table copy instead of replaying the log from the
beginning: every row becomes an `op = 'r'` change stamped with the snapshot
time. The time must be taken before the table is read, so a stale snapshot
row can never outrank a real change committed while the copy was made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.schemas import BRONZE_COLUMN_NAMES, ROW_FIELD_NAMES, ROW_FIELDS, ROW_TYPE, SOURCE_TYPE


def snapshot_to_changes(
    rows: DataFrame,
    snapshot_ms: int,
    table: str,
    schema: str = "public",
    db: str | None = None,
    server: str | None = None,
) -> DataFrame:
    """Envelopes (before, after, source, op, ts_ms, transaction) for every row of a table copy.

    No row is added, dropped or changed. Log position and transaction id are
    unknown for a copy and stay null, so any logged change at the same
    instant outranks the copy.
    """
    after = F.struct(*[F.col(n).cast(t.dataType) for n, t in zip(ROW_FIELD_NAMES, ROW_TYPE.fields)])
    source = F.struct(
        F.lit(None).cast("string").alias("version"),
        F.lit("snapshot").alias("connector"),
        F.lit(server).cast("string").alias("name"),
        F.lit(snapshot_ms).cast("bigint").alias("ts_ms"),
        F.lit("true").alias("snapshot"),
        F.lit(db).cast("string").alias("db"),
        F.lit(schema).alias("schema"),
        F.lit(table).alias("table"),
        F.lit(None).cast("bigint").alias("txId"),
        F.lit(None).cast("bigint").alias("lsn"),
        F.lit(None).cast("bigint").alias("xmin"),
    ).cast(SOURCE_TYPE)
    return rows.select(
        F.lit(None).cast(ROW_TYPE).alias("before"),
        after.cast(ROW_TYPE).alias("after"),
        source.alias("source"),
        F.lit("r").alias("op"),
        F.lit(snapshot_ms).cast("bigint").alias("ts_ms"),
        F.lit(None).cast("string").alias("transaction"),
    )


def chunks_to_bronze(chunks: DataFrame) -> DataFrame:
    """Bronze rows for source rows that were read in chunks while changes went on.

    Each row counts as a snapshot read at its chunk's low mark (`low_ts_ms`, `low_lsn`), the log position
    noted before the chunk was read. The row may be newer than that, but every change that could have made it
    so is in the log after the mark and outranks it. So chunks and changes can be merged in any order, and
    repeatedly.
    """
    text = ("id", "customerno")
    columns = [F.col(n).cast("string" if n in text else t).alias(n) for n, t in ROW_FIELDS]
    return chunks.select(
        *columns, F.lit("r").alias("op"), F.timestamp_millis("low_ts_ms").alias("operation_date"),
        F.lit(None).cast("string").alias("EventEnqueuedUtcTime"), F.col("low_lsn").alias("_lsn"),
    ).select(*BRONZE_COLUMN_NAMES)
