"""Audits and operational reports over the captured changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.columns import change_key, epoch_ms_to_timestamp, iso_utc_to_timestamp
from tideline.functions.ordering import change_order
from tideline.operators.changes import latest_per_key
from tideline.operators.keyed import min_over_greater


def most_changed_rows(changes: DataFrame, n: int = 20) -> DataFrame:
    """The n keys with the most changes, ranked; ties go to the smaller key.

    Counting is a partial-then-final aggregation; the top-n keeps n rows per
    task before the final merge.
    """
    counts = (
        changes.select(change_key().alias("key"))
        .filter(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("changes"))
    )
    top = counts.orderBy(F.col("changes").desc(), F.col("key").asc()).limit(n)
    w = Window.orderBy(F.col("changes").desc(), F.col("key").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        F.col("key").cast("string").alias("id"),
        "changes",
    )


def sequence_ties(valid: DataFrame) -> DataFrame:
    """Keys whose winning change shares its commit time with other distinct changes."""
    winners = latest_per_key(valid).select(
        "id", F.col("operation_date").alias("ts"), F.col("op").alias("winner_op"),
        F.col("_lsn").alias("winner_lsn"),
    )
    combos = (
        valid.select("id", F.col("operation_date").alias("ts"), "op", "_lsn", change_order()["after"].alias("a"))
        .distinct()
        .groupBy("id", "ts")
        .agg(F.count(F.lit(1)).alias("tied"))
        .filter(F.col("tied") > 1)
    )
    return winners.join(combos, ["id", "ts"]).select("id", "winner_op", "winner_lsn", "tied")


def late_arrivals(valid: DataFrame) -> DataFrame:
    """Per commit day: valid changes, and those enqueued after a change that outranks them.

    A change is late when some change of its key with a strictly greater order
    was enqueued strictly earlier. Exact repeats are collapsed with a count
    first; the minimum enqueue time over strictly greater changes is a per-key
    ordered scan that splits hot keys over several tasks (see `keyed`).
    """
    rows = valid.groupBy(
        "id", change_order().alias("o"), "EventEnqueuedUtcTime",
        F.to_date("operation_date").alias("day"),
    ).agg(F.count(F.lit(1)).alias("n"))
    flagged = min_over_greater(rows, "id", "o", "EventEnqueuedUtcTime")
    late = F.col("_greater_min").isNotNull() & (F.col("EventEnqueuedUtcTime") > F.col("_greater_min"))
    return flagged.groupBy("day").agg(
        F.sum("n").cast("bigint").alias("changes"),
        F.sum(F.when(late, F.col("n")).otherwise(0)).cast("bigint").alias("late"),
    )


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One envelope per distinct change (before, after, source, op), with first arrival and copy count.

    Transport fields are ignored; `EventEnqueuedUtcTime` becomes the earliest
    among the copies.
    """
    return changes.groupBy("before", "after", "source", "op").agg(
        F.min("EventEnqueuedUtcTime").alias("EventEnqueuedUtcTime"), F.count(F.lit(1)).alias("copies")
    )


def deduplication_report(distinct: DataFrame) -> DataFrame:
    """Key, operation, origin and copy count of each distinct change."""
    return distinct.select(
        change_key().alias("id"),
        "op",
        F.col("source.table").alias("source_table"),
        F.col("source.ts_ms").alias("source_ts_ms"),
        F.col("source.lsn").alias("lsn"),
        F.col("EventEnqueuedUtcTime").alias("first_enqueued"),
        "copies",
    )


def deduplicate_envelopes(changes: DataFrame) -> DataFrame:
    """One row per distinct change, with first arrival and number of copies."""
    return deduplication_report(distinct_changes(changes))


def changes_by_table_and_op(changes: DataFrame) -> DataFrame:
    """Changes and distinct keys per source table and operation."""
    return changes.groupBy(F.col("source.table").alias("source_table"), "op").agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct(change_key()).alias("keys")
    )


def _latency_columns(changes: DataFrame) -> DataFrame:
    enq = iso_utc_to_timestamp("EventEnqueuedUtcTime")
    proc = iso_utc_to_timestamp("EventProcessedUtcTime")
    ts = F.col("source.ts_ms")
    return changes.filter(ts.isNotNull()).select(
        epoch_ms_to_timestamp(ts).alias("commit"),
        ((F.unix_micros(enq) - ts * 1000) / 1000.0).alias("enqueue_ms"),
        ((F.unix_micros(proc) - F.unix_micros(enq)) / 1000.0).alias("landing_ms"),
    )


def capture_latency(changes: DataFrame) -> DataFrame:
    """Per commit hour: changes, mean and maximum commit-to-enqueue and enqueue-to-landing times."""
    lat = _latency_columns(changes)
    return lat.groupBy(F.date_trunc("hour", "commit").alias("hour")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.avg("enqueue_ms").alias("avg_enqueue_ms"),
        F.max("enqueue_ms").alias("max_enqueue_ms"),
        F.avg("landing_ms").alias("avg_landing_ms"),
        F.max("landing_ms").alias("max_landing_ms"),
    )


def capture_latency_quantiles(changes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per commit day: exact count and approximate p50, p95, p99 of commit-to-enqueue latency.

    The quantile sketch has a rank error of at most n / accuracy and is merged
    across tasks, so no day's values are ever gathered in one place.
    """
    lat = _latency_columns(changes)
    q = F.percentile_approx("enqueue_ms", [0.5, 0.95, 0.99], accuracy)
    g = lat.groupBy(F.to_date("commit").alias("day")).agg(
        F.count(F.lit(1)).alias("changes"), q.alias("q")
    )
    return g.select("day", "changes", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99"))


def distinct_keys_per_day(changes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per commit day: exact change count and a HyperLogLog++ estimate of distinct keys."""
    key = change_key()
    ts = F.col("source.ts_ms")
    rows = changes.filter(ts.isNotNull() & key.isNotNull())
    return rows.groupBy(F.to_date(epoch_ms_to_timestamp(ts)).alias("day")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.approx_count_distinct(key, rsd).cast("bigint").alias("approx_keys"),
    )


def landing_inventory(changes: DataFrame) -> DataFrame:
    """One row per landing file: envelopes, first and last enqueue time, processing time."""
    return changes.groupBy("landing_file").agg(
        F.count(F.lit(1)).alias("envelopes"),
        F.min("EventEnqueuedUtcTime").alias("first_enqueued"),
        F.max("EventEnqueuedUtcTime").alias("last_enqueued"),
        F.max("EventProcessedUtcTime").alias("processed"),
    )


def snapshot_completeness(source_rows: DataFrame, snapshot_reads: DataFrame) -> DataFrame:
    """Ids the snapshot missed, reads with no source row, and rows no read reproduces exactly.

    One full outer join on id, then an aggregation that reuses the join's
    partitioning; a row matches when all nine values are equal, nulls equal.
    """
    row_cols = ["id", "transactionno", "date", "productno", "productname", "price", "quantity",
                "customerno", "country"]
    s = source_rows.select(F.col("id"), F.struct(*row_cols).alias("srow"))
    r = snapshot_reads.select(F.col("after.id").alias("id"), F.col("after").alias("arow")).distinct()
    j = s.join(r, "id", "full_outer")
    g = j.groupBy("id").agg(
        F.max(F.col("srow").isNotNull()).alias("has_source"),
        F.max(F.col("arow").isNotNull()).alias("has_read"),
        F.max(F.coalesce(F.col("arow").eqNullSafe(F.col("srow")), F.lit(False))).alias("matched"),
    )
    status = (
        F.when(~F.col("has_read"), F.lit("missing"))
        .when(~F.col("has_source"), F.lit("unknown"))
        .when(~F.col("matched"), F.lit("differs"))
    )
    return g.select("id", status.alias("status")).filter(F.col("status").isNotNull())
