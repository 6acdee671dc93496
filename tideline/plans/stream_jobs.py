"""Streaming jobs: the flow run continuously, replica maintenance, topic ingest and rebuilds.

Input tables are read as file streams from the input folder; every query is
checkpointed under the session's shared checkpoint folder and runs with an
available-now trigger, so each job processes everything present and stops.
The same functions run continuously with a processing-time trigger.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.functions.columns import change_key, format_iso_utc, source_table_name
from tideline.operators.changes import latest_per_key, live_rows
from tideline.operators.envelope import flatten_envelope, select_tables
from tideline.operators.feed import report_changes_by_file
from tideline.operators.quality import change_rules, expect_or_drop
from tideline.plans.history_jobs import instant, stored_sequences
from tideline.plans.inputs import captured_bronze, include_list, included_topics, read_input, stream_input
from tideline.schemas import (
    BRONZE_COLUMNS,
    BRONZE_COMMENT,
    BRONZE_SCHEMA,
    JSON_LANDING_SCHEMA,
    LANDED_ENVELOPE_SCHEMA,
    ROW_TYPE,
    SILVER_SCHEMA,
)
from tideline.session import new_work_dir, use_utc
from tideline.sources import messages as msg
from tideline.sources.landing import land_changes
from tideline.sources.snapshot import chunks_to_bronze
from tideline.streaming.bronze import start_bronze_stream
from tideline.streaming.common_cut import CommonCutStore
from tideline.streaming.counts import start_hourly_counts
from tideline.streaming.flow import start_line_flow
from tideline.streaming.publish import CatalogPublisher
from tideline.streaming.replica import ReplicaMerge, start_replica_stream
from tideline.streaming.store import ReplicaStore
from tideline.tables import committed_versions, publish_table, read_layer, read_table_stream, version_path

# Bronze files per silver micro-batch when the replica stream catches up on a backlog.
SILVER_FILES_PER_BATCH = 256


MESSAGE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)


def run_stream_flow(
    spark: SparkSession,
    data_dir: str,
    work: str,
    refresh_gold: bool = True,
    database: str = "shop_stream",
    publish: bool = True,
) -> ReplicaStore:
    """Landing to bronze (stream 1), then bronze to silver and gold per micro-batch (stream 2).

    Bronze, and each completed silver and gold version, are published under
    `database` in the catalog.
    """
    use_utc(spark)
    include = include_list(spark, data_dir)
    landing = stream_input(spark, data_dir, "shop_changes", LANDED_ENVELOPE_SCHEMA)
    start_bronze_stream(landing, include, f"{work}/bronze", f"{work}/checkpoints/bronze").awaitTermination()
    store = ReplicaStore(spark, f"{work}/replica")
    publisher = CatalogPublisher(spark, store, database, f"{work}/bronze") if publish else None
    merge = ReplicaMerge(store, refresh_gold=refresh_gold, quarantine_path=f"{work}/quarantine", on_publish=publisher)
    bronze_stream = read_table_stream(spark, f"{work}/bronze", BRONZE_SCHEMA, SILVER_FILES_PER_BATCH)
    start_replica_stream(bronze_stream, merge, f"{work}/checkpoints/silver").awaitTermination()
    return store


def cdc_sales_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flow run as two checkpointed streams; the stored report after all input."""
    store = run_stream_flow(spark, data_dir, new_work_dir(spark, "cdc_sales_report_stream"))
    return store.gold()


def silver_replica_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replica kept current per micro-batch of validated changes; the stored replica after all input."""
    use_utc(spark)
    work = new_work_dir(spark, "silver_replica_stream")
    include = include_list(spark, data_dir)
    landing = stream_input(spark, data_dir, "shop_changes", LANDED_ENVELOPE_SCHEMA)
    changes = flatten_envelope(select_tables(landing, include))
    store = ReplicaStore(spark, f"{work}/replica")
    merge = ReplicaMerge(store, refresh_gold=False, quarantine_path=f"{work}/quarantine")
    start_replica_stream(changes, merge, f"{work}/checkpoints/silver").awaitTermination()
    return store.silver()


def purge_running_replica(
    spark: SparkSession, data_dir: str, purged_at: str = "2025-06-10", horizon: str = "2025-06-09T00:00:00Z"
) -> DataFrame:
    """The merge state of a replica whose old tombstones were dropped between two stretches of its change stream.

    Changes landed before `purged_at` are applied, keys deleted before `horizon` are forgotten, and
    the stream goes on with the rest. The store notes what it has taken, so no change is lost or taken
    twice, whenever the purge runs.
    """
    use_utc(spark)
    work = new_work_dir(spark, "purge_running_replica")
    changes = select_tables(stream_input(spark, data_dir, "shop_changes", LANDED_ENVELOPE_SCHEMA), include_list(spark, data_dir))
    store = ReplicaStore(spark, f"{work}/replica")
    merge = ReplicaMerge(store, refresh_gold=False)
    early = F.col("EventProcessedUtcTime") < purged_at
    start_replica_stream(flatten_envelope(changes.where(early)), merge, f"{work}/checkpoints/before").awaitTermination()
    store.purge(instant(horizon))
    start_replica_stream(flatten_envelope(changes.where(~early)), merge, f"{work}/checkpoints/after").awaitTermination()
    return stored_sequences(store.state())


def backfill_running_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """A replica filled with existing source rows, chunk by chunk, while its change stream runs.

    Two streams share the store, each with a checkpoint of its own: one applies changes, the other chunks. A
    stopped backfill goes on with the chunks it hasn't taken.
    """
    use_utc(spark)
    work = new_work_dir(spark, "backfill_running_replica")
    changes = select_tables(stream_input(spark, data_dir, "shop_changes", LANDED_ENVELOPE_SCHEMA), include_list(spark, data_dir))
    chunks = stream_input(spark, data_dir, "table_chunks", read_input(spark, data_dir, "table_chunks").schema)
    store = ReplicaStore(spark, f"{work}/replica")
    streams = [
        start_replica_stream(rows, ReplicaMerge(store, refresh_gold=False), f"{work}/checkpoints/{name}")
        for name, rows in (("changes", flatten_envelope(changes)), ("chunks", chunks_to_bronze(chunks)))
    ]
    for stream in streams:
        stream.awaitTermination()
    return store.silver()


def continuous_json_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole flow from growing JSON landing files; the published replica, read by name."""
    use_utc(spark)
    lines = stream_input(spark, data_dir, "landing_lines", read_input(spark, data_dir, "landing_lines").schema)
    work = new_work_dir(spark, "continuous_json_flow")
    *streams, _ = start_line_flow(lines, include_list(spark, data_dir), work)
    for stream in streams:
        stream.awaitTermination()
    return spark.table("shop_lines.silver")


def landing_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed Parquet envelopes appended to bronze under a checkpoint, and bronze published."""
    use_utc(spark)
    work = new_work_dir(spark, "landing_to_bronze")
    include = include_list(spark, data_dir)
    landing = stream_input(spark, data_dir, "shop_changes", LANDED_ENVELOPE_SCHEMA)
    start_bronze_stream(landing, include, f"{work}/bronze", f"{work}/checkpoints/bronze").awaitTermination()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS shop_ingest LOCATION '{work}/catalog'")
    publish_table(spark, "shop_ingest.bronze", f"{work}/bronze", BRONZE_COLUMNS, "country",
                  BRONZE_COMMENT, {"quality": "bronze"})
    return read_layer(spark, f"{work}/bronze", BRONZE_SCHEMA)


def full_refresh_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """An ordinary run, then a replay of all landing data into fresh bronze, silver and checkpoints.

    The protected report keeps its rows during the rebuild (the replay does
    not refresh it); once the rebuilt silver is complete the catalog switches
    to it and the report is recomputed from it. Until then the old bronze and
    silver stay in place and readable.
    """
    root = new_work_dir(spark, "full_refresh_rebuild")
    run_stream_flow(spark, data_dir, f"{root}/run-1", database="shop_refresh")
    rebuilt = run_stream_flow(spark, data_dir, f"{root}/run-2", refresh_gold=False, publish=False)
    # The rebuilt layers are complete: switch the catalog from the old bronze and silver to them, then the report.
    rebuilt.write_report(rebuilt.current())
    CatalogPublisher(spark, rebuilt, "shop_refresh", f"{root}/run-2/bronze")(rebuilt.current())
    return rebuilt.silver()


def changes_per_hour_by_op(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming count of captured changes per commit hour and operation; the stored table."""
    use_utc(spark)
    work = new_work_dir(spark, "changes_per_hour_by_op")
    landing = stream_input(spark, data_dir, "shop_changes", LANDED_ENVELOPE_SCHEMA)
    changes = select_tables(landing, include_list(spark, data_dir))
    start_hourly_counts(changes, f"{work}/counts", f"{work}/checkpoints/counts").awaitTermination()
    latest = committed_versions(spark, f"{work}/counts")[-1]
    return spark.read.parquet(version_path(f"{work}/counts", latest))


def report_changes_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose report totals changed after each landing file is applied, with the new totals."""
    bronze = captured_bronze(spark, data_dir, "default", "landing_file", "EventProcessedUtcTime")
    return report_changes_by_file(expect_or_drop(bronze, change_rules()))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records parsed into typed change envelopes, none dropped."""
    d = msg.decode_messages(read_input(spark, data_dir, "shop_messages"))
    return d.select(
        "topic", "partition", "offset", F.col("timestamp").alias("enqueued"), "key_id",
        F.col("env.op").alias("op"), F.col("env.source.table").alias("source_table"),
        F.col("env.source.ts_ms").alias("source_ts_ms"), F.col("env.source.lsn").alias("lsn"),
        F.col("env.after").alias("after"), F.col("env.before").alias("before"),
    )


def split_non_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heartbeats, tombstones and unreadable records set apart with a reason, in a quarantine folder."""
    work = new_work_dir(spark, "split_non_changes")
    _, set_apart = msg.split_non_changes(msg.decode_messages(read_input(spark, data_dir, "shop_messages")))
    set_apart.drop("env", "_readable").write.mode("overwrite").parquet(f"{work}/quarantine")
    stored = spark.read.parquet(f"{work}/quarantine")
    stored.groupBy("reason").count().write.mode("overwrite").parquet(f"{work}/counts")
    return stored.select("topic", "partition", "offset", "reason")


def compact_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic shrunk to the last record per key; tombstoned keys dropped."""
    return msg.compact_changelog(read_input(spark, data_dir, "shop_messages"))


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: offset range, records and missing offsets."""
    return msg.offset_gaps(read_input(spark, data_dir, "shop_messages"))


def heartbeat_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of more than 15 s without a connector heartbeat."""
    use_utc(spark)
    return msg.heartbeat_gaps(read_input(spark, data_dir, "shop_messages"))


def topic_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change records copied from the topic to JSON landing files under a checkpoint.

    Heartbeats, tombstones, unreadable values and other topics are left out
    and counted by reason, per micro-batch.
    """
    use_utc(spark)
    work = new_work_dir(spark, "topic_to_landing")
    topics = included_topics(spark, data_dir)
    decoded = msg.decode_messages(stream_input(spark, data_dir, "shop_messages", MESSAGE_SCHEMA))
    reason = F.when(~F.col("topic").isin(topics) & msg.non_change_reason().isNull(), F.lit("other_topic")) \
        .otherwise(msg.non_change_reason())
    reasoned = decoded.withColumn("_reason", reason)
    kept = reasoned.filter(F.col("_reason").isNull())
    env = msg.changes_to_envelopes(kept).withColumn(
        "EventProcessedUtcTime", format_iso_utc(F.current_timestamp())
    )
    query = land_changes(env, f"{work}/landing", f"{work}/checkpoints/landing")
    query.awaitTermination()

    # Counts per batch, under a checkpoint of their own: right after any number of batches and restarts.
    def count_left_out(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(F.col("_reason").alias("reason")).agg(F.count("*").alias("records"))
        counts.coalesce(1).write.mode("overwrite").parquet(f"{work}/left_out/batch={batch_id}")

    (
        reasoned.filter(F.col("_reason").isNotNull()).writeStream.foreachBatch(count_left_out)
        .option("checkpointLocation", f"{work}/checkpoints/left_out").trigger(availableNow=True).start().awaitTermination()
    )
    schema = T.StructType(
        JSON_LANDING_SCHEMA.fields
        + [T.StructField("topic", T.StringType()), T.StructField("offset", T.LongType()),
           T.StructField("key_id", T.LongType())]
    )
    landed = spark.read.schema(schema).json(f"{work}/landing")
    return landed.select(
        "topic", "offset", "op", change_key().alias("id"), F.col("source.ts_ms").alias("source_ts_ms"),
        F.col("source.lsn").alias("lsn"), "after", "before", "EventEnqueuedUtcTime", "PartitionId",
        "EventProcessedUtcTime",
    )


def messages_to_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replica kept current straight from the change topic, one state version per micro-batch."""
    use_utc(spark)
    work = new_work_dir(spark, "messages_to_replica")
    topics = included_topics(spark, data_dir)
    store = ReplicaStore(spark, f"{work}/replica")
    merge = ReplicaMerge(store, refresh_gold=False, quarantine_path=f"{work}/rejected")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = msg.decode_messages(batch).persist()
        changes, set_apart = msg.split_non_changes(decoded)
        set_apart.select("topic", "partition", "offset", "key", "value", "reason").write.mode(
            "overwrite"
        ).parquet(f"{work}/set_apart/batch={batch_id}")
        env = msg.changes_to_envelopes(changes.filter(F.col("topic").isin(topics)))
        merge(flatten_envelope(env), batch_id)
        decoded.unpersist()

    source = stream_input(spark, data_dir, "shop_messages", MESSAGE_SCHEMA)
    (
        source.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", f"{work}/checkpoints/messages")
        .trigger(availableNow=True).start().awaitTermination()
    )
    return store.silver()


def topic_state(records: DataFrame, topics: list[str]) -> DataFrame:
    """Merge state (winner per key) of the row changes in a batch of topic records."""
    changes, _ = msg.split_non_changes(msg.decode_messages(records))
    env = msg.changes_to_envelopes(changes.filter(F.col("topic").isin(topics)))
    return latest_per_key(expect_or_drop(flatten_envelope(env), change_rules()))


def compaction_replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose replica rebuilt from the compacted topic differs from the replica of the full topic.

    Compaction keeps the last record per key by offset, not by commit order,
    so a change delivered late, or a delete followed by an older update, can
    leave a compacted topic that replays to a different row. Status: `lost`
    (live from the full topic only), `revived` (live from the compacted topic
    only) or `stale` (live in both with different values).
    """
    use_utc(spark)
    topics = included_topics(spark, data_dir)
    records = read_input(spark, data_dir, "shop_messages")
    full = live_rows(topic_state(records, topics))
    compacted = live_rows(topic_state(msg.compacted_records(records), topics))
    row = [c for c in SILVER_SCHEMA.fieldNames() if c != "id"]
    j = full.select("id", F.struct(*row).alias("f")).join(
        compacted.select("id", F.struct(*row).alias("c")), "id", "full_outer"
    )
    status = (
        F.when(F.col("c").isNull(), F.lit("lost"))
        .when(F.col("f").isNull(), F.lit("revived"))
        .when(~F.col("f").eqNullSafe(F.col("c")), F.lit("stale"))
    )
    return j.select("id", status.alias("status")).filter(F.col("status").isNotNull())


def replicate_all_included_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """One replica per included source table, keyed by that table's own primary key columns.

    All tables are handled in one pass over the change log: each row's key is
    built with its own table's key columns and the winner is taken per (table,
    key). The key is returned as JSON text; changes whose key has a null column
    belong to no row and are left out. An included table that can't be keyed
    (no key columns, or some that its rows lack) gives one row that names the `problem`.
    """
    use_utc(spark)
    listed = read_input(spark, data_dir, "capture_tables").filter("included").select("table_name", "key_columns")
    return replicate_tables(read_input(spark, data_dir, "shop_changes"), listed)


def replicate_tables(changes: DataFrame, tables: DataFrame) -> DataFrame:
    """Replicas of `tables` (table_name, key_columns) from landed envelopes."""
    values = [c for c in SILVER_SCHEMA.fieldNames() if c != "id"]
    columns = F.array(*[F.lit(c) for c in ROW_TYPE.fieldNames()])
    usable = F.coalesce(
        (F.size("key_columns") > 0) & (F.size(F.array_except("key_columns", columns)) == 0), F.lit(False))
    unkeyed = tables.filter(~usable).select(
        "table_name", F.lit(None).cast("string").alias("key"),
        *[F.lit(None).cast(SILVER_SCHEMA[c].dataType).alias(c) for c in values],
        F.when(F.coalesce(F.size("key_columns"), F.lit(0)) > 0, "its rows lack key columns").otherwise("no key columns").alias("problem"),
    )
    specs = [(r["table_name"], list(r["key_columns"])) for r in tables.filter(usable).collect()]
    if not specs:
        return unkeyed
    name, key = source_table_name(), F.lit(None).cast("string")
    for table, keys in specs:
        parts = [F.coalesce(F.col(f"after.{k}"), F.col(f"before.{k}")) for k in keys]
        complete = reduce(lambda a, b: a & b, [p.isNotNull() for p in parts])
        key = F.when((name == table) & complete, F.to_json(F.struct(*[p.alias(k) for p, k in zip(parts, keys)]))).otherwise(key)
    keyed = (
        select_tables(changes, [t for t, _ in specs])
        .withColumn("_key", key).withColumn("_table", name).filter(F.col("_key").isNotNull())
    )
    bronze = flatten_envelope(keyed, "default", "_key", "_table")
    bronze = bronze.withColumn("id", F.to_json(F.struct(F.col("_table").alias("t"), F.col("_key").alias("k"))))
    winners = latest_per_key(expect_or_drop(bronze.drop("_key", "_table"), change_rules()))
    rows = live_rows(winners).withColumn("_tk", F.from_json("id", "t string, k string"))
    return rows.select(
        F.col("_tk.t").alias("table_name"), F.col("_tk.k").alias("key"), *values,
        F.lit(None).cast("string").alias("problem"),
    ).union(unkeyed)


def consistent_cut_replicas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicas of all included tables of the second database as of the latest moment that all have reached."""
    use_utc(spark)
    folder = new_work_dir(spark, "consistent_cut_replicas")
    tables = read_input(spark, data_dir, "db_tables")
    store = CommonCutStore(spark, f"{folder}/store")
    changes = stream_input(spark, data_dir, "db_changes", read_input(spark, data_dir, "db_changes").schema)
    (
        changes.writeStream.foreachBatch(lambda batch, number: store.append(batch, tables, number))
        .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    )
    return store.replicas()
