"""Streaming counts of captured changes per commit hour and operation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tideline.functions.columns import epoch_ms_to_timestamp


def hourly_change_counts(changes: DataFrame) -> DataFrame:
    """Changes per one-hour window of commit time and operation (null operation its own group).

    No watermark: a change that arrives hours late still updates its commit
    hour. The state is one row per hour and operation, so it grows with the
    length of the capture, not with the number of changes.
    """
    ts = F.col("source.ts_ms")
    rows = changes.filter(ts.isNotNull()).select(epoch_ms_to_timestamp(ts).alias("commit"), "op")
    return rows.groupBy(F.window("commit", "1 hour").alias("w"), "op").agg(F.count(F.lit(1)).alias("changes"))


def start_hourly_counts(changes: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the hourly counts as a table: each batch writes the complete, updated result as a new version.

    The output is small (hours times operations), so writing it whole per
    batch keeps readers on complete versions.
    """
    counts = hourly_change_counts(changes).select(
        F.col("w.start").alias("window_start"), "op", "changes"
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_root}/v={batch_id}")

    return (
        counts.writeStream.outputMode("complete").foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
