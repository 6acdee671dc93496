"""Message-topic records: decode, set apart non-changes, compact, and audit offsets and heartbeats.

Input is any DataFrame with the columns of Spark's Kafka source (`key`,
`value` as binary, `topic`, `partition`, `offset`, `timestamp`), batch or
streaming. Keys and values are JSON without an embedded schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.columns import epoch_ms_to_timestamp, format_iso_utc, is_json_object
from tideline.schemas import MESSAGE_VALUE_SCHEMA

HEARTBEAT_PREFIX = "__capture-heartbeat."


def decode_messages(records: DataFrame) -> DataFrame:
    """Records with the key's id and the value parsed into a typed envelope (`env`).

    A null value, or one that is not a complete JSON object, gives a null
    envelope. A number field holding text reads as null; the rest survives.
    """
    value = F.col("value").cast("string")
    readable = value.isNotNull() & is_json_object(value)
    env = F.when(readable, F.from_json(value, MESSAGE_VALUE_SCHEMA, {"mode": "PERMISSIVE"}))
    key_id = F.from_json(F.col("key").cast("string"), "id bigint", {"mode": "PERMISSIVE"})["id"]
    return records.select("*", key_id.alias("key_id"), readable.alias("_readable"), env.alias("env"))


def non_change_reason() -> F.Column:
    """Why a decoded record is not a row change: heartbeat, tombstone, unreadable or no_op."""
    return (
        F.when(F.col("topic").startswith(HEARTBEAT_PREFIX), F.lit("heartbeat"))
        .when(F.col("value").isNull(), F.lit("tombstone"))
        .when(~F.col("_readable"), F.lit("unreadable"))
        .when(F.col("env.op").isNull(), F.lit("no_op"))
    )


def split_non_changes(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(row changes, set-apart records with a reason)."""
    reason = non_change_reason()
    changes = decoded.filter(reason.isNull())
    set_apart = decoded.filter(reason.isNotNull()).withColumn("reason", reason)
    return changes, set_apart


def changes_to_envelopes(changes: DataFrame) -> DataFrame:
    """Row-change records as landed envelopes, stamped with enqueue time and partition.

    `EventProcessedUtcTime` is the landing time and is set when written.
    """
    return changes.select(
        "topic", "offset", "key_id",
        F.col("env.before").alias("before"), F.col("env.after").alias("after"),
        F.col("env.source").alias("source"), F.col("env.op").alias("op"),
        F.col("env.ts_ms").alias("ts_ms"), F.col("env.transaction").alias("transaction"),
        format_iso_utc("timestamp").alias("EventEnqueuedUtcTime"),
        F.col("partition").cast("bigint").alias("PartitionId"),
    )


def compacted_records(records: DataFrame) -> DataFrame:
    """The records log compaction keeps: the last one per topic and key, tombstoned keys dropped.

    One partial-then-final aggregation on (topic, key): each task keeps only
    its newest record per key before the shuffle, so a hot key costs one row
    per task. The result has the input's columns.
    """
    cols = [c for c in records.columns if c not in ("topic", "key")]
    last = records.filter(F.col("key").isNotNull()).groupBy("topic", "key").agg(
        F.max(F.struct("offset", "partition", *[c for c in cols if c not in ("offset", "partition")])).alias("_last")
    )
    return last.filter(F.col("_last.value").isNotNull()).select("topic", "key", "_last.*").select(*records.columns)


def compact_changelog(records: DataFrame) -> DataFrame:
    """The topic shrunk to the last record per key, as text: (topic, key_text, offset, value_text)."""
    return compacted_records(records).select(
        "topic",
        F.col("key").cast("string").alias("key_text"),
        "offset",
        F.col("value").cast("string").alias("value_text"),
    )


def offset_gaps(records: DataFrame) -> DataFrame:
    """Per topic partition: first and last offset, records, and offsets missing in between."""
    distinct = records.select("topic", "partition", "offset").distinct().groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("_distinct")
    )
    g = records.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"),
    )
    return g.join(distinct, ["topic", "partition"]).select(
        "topic", "partition", "first_offset", "last_offset", "records",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("_distinct")).alias("missing"),
    )


def heartbeat_gaps(records: DataFrame, gap_ms: int = 15_000, bucket_ms: int = 86_400_000) -> DataFrame:
    """Periods longer than `gap_ms` between consecutive heartbeat times.

    Heartbeat times are bucketed (a day per bucket by default): gaps inside a
    bucket come from a window per bucket, and gaps across buckets from the
    first and last time of each bucket, a table with one row per bucket. No
    task ever sees more than one bucket of heartbeats.
    """
    value = F.col("value").cast("string")
    ts = F.get_json_object(value, "$.ts_ms")
    hb = records.filter(F.col("topic").startswith(HEARTBEAT_PREFIX) & value.isNotNull() & is_json_object(value))
    times = hb.select(ts.try_cast("bigint").alias("t")).filter(F.col("t").isNotNull()).distinct()
    times = times.withColumn("b", F.floor(F.col("t") / bucket_ms))
    inside = times.select(
        "t", F.lag("t").over(Window.partitionBy("b").orderBy("t")).alias("prev")
    )
    edges = times.groupBy("b").agg(F.min("t").alias("lo"), F.max("t").alias("hi"))
    across = edges.select(F.col("lo").alias("t"), F.lag("hi").over(Window.orderBy("b")).alias("prev"))
    pairs = inside.unionByName(across).filter(F.col("prev").isNotNull() & (F.col("t") - F.col("prev") > gap_ms))
    return pairs.select(
        epoch_ms_to_timestamp("prev").alias("gap_start"),
        epoch_ms_to_timestamp("t").alias("gap_end"),
        (F.col("t") - F.col("prev")).alias("gap_ms"),
    )
