"""Time travel over the append-only change log: past replicas, version history, net changes.

Bronze keeps every change with its commit time, so any past state of the
replica can be rebuilt by ranking only the changes committed by then.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.columns import is_delete
from tideline.functions.ordering import change_order
from tideline.operators.changes import latest_per_key, live_rows, winner_struct
from tideline.operators.keyed import numbered_with_next

AFTER_OUT = ("transactionno", "date", "productno", "productname", "price", "customerno", "quantity", "country")


def replica_as_of(valid: DataFrame, instant) -> DataFrame:
    """The replica as it stood at `instant`: only changes committed at or before it are ranked."""
    return live_rows(latest_per_key(valid.filter(F.col("operation_date") <= F.lit(instant))))


def _after_values(w: str, deleted):
    """Silver-typed after values from a winner struct column, null when deleted."""
    cols = []
    for name in AFTER_OUT:
        c = F.col(f"{w}.o.after.{name}")
        if name == "customerno":
            c = c.cast("string")
        cols.append(F.when(deleted, F.lit(None)).otherwise(c).alias(name))
    return cols


def net_changes_between(valid: DataFrame, t1, t2) -> DataFrame:
    """Net effect per key between two instants: insert, delete or update, with values at t2.

    Both past states come from one aggregation with two conditional maxima,
    so the log is shuffled once.
    """
    order = winner_struct()
    g = valid.filter(F.col("operation_date") <= F.lit(t2)).groupBy("id").agg(
        F.max(F.when(F.col("operation_date") <= F.lit(t1), order)).alias("w1"),
        F.max(order).alias("w2"),
    )
    live1 = F.col("w1").isNotNull() & ~is_delete(F.col("w1.o.op"))
    live2 = F.col("w2").isNotNull() & ~is_delete(F.col("w2.o.op"))
    differs = ~F.col("w1.o.after").eqNullSafe(F.col("w2.o.after"))
    change = (
        F.when(live2 & ~live1, F.lit("insert"))
        .when(live1 & ~live2, F.lit("delete"))
        .when(live1 & live2 & differs, F.lit("update"))
    )
    out = g.select("id", change.alias("change"), *_after_values("w2", ~live2))
    return out.filter(F.col("change").isNotNull())


def live_rows_by_day(valid: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Live rows and total units of the replica at the end of each day from first_day to last_day.

    Each key contributes a change of (live, units) on the days its winning
    change moves; the daily totals are running sums of those deltas. Keys are
    shuffled once, with at most one row per key and day, so a hot key
    costs no more than the number of days.
    """
    day = F.greatest(F.to_date("operation_date"), F.lit(first_day))
    per_day = (
        valid.filter(F.to_date("operation_date") <= F.lit(last_day))
        .groupBy("id", day.alias("day"))
        .agg(F.max(winner_struct()).alias("w"))
    )
    live = F.when(is_delete(F.col("w.o.op")), F.lit(0)).otherwise(F.lit(1))
    qty = F.when(is_delete(F.col("w.o.op")), F.lit(0)).otherwise(F.col("w.o.after.quantity"))
    by_key = Window.partitionBy("id").orderBy("day")
    deltas = per_day.select(
        "day",
        (live - F.coalesce(F.lag(live).over(by_key), F.lit(0))).alias("d_rows"),
        (qty - F.coalesce(F.lag(qty).over(by_key), F.lit(0))).alias("d_qty"),
    ).groupBy("day").agg(F.sum("d_rows").alias("d_rows"), F.sum("d_qty").alias("d_qty"))
    days = valid.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first_day), F.lit(last_day), F.expr("interval 1 day"))).alias("day")
    )
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.join(deltas, "day", "left").select(
        "day",
        F.coalesce(F.sum("d_rows").over(running), F.lit(0)).cast("bigint").alias("live_rows"),
        F.coalesce(F.sum("d_qty").over(running), F.lit(0)).cast("bigint").alias("total_quantity"),
    )


def row_history(valid: DataFrame) -> DataFrame:
    """Every distinct change of every key as a numbered version with its validity interval.

    Versions are numbered in change order. The numbering is a per-key ordered
    scan that splits hot keys over several tasks (see `keyed`).
    """
    cols = ["id", "op", "operation_date", "_lsn", "transactionno", "date", "productno", "productname",
            "price", "customerno", "quantity", "country"]
    distinct = valid.select(*cols).distinct().withColumn("_o", change_order())
    numbered = numbered_with_next(distinct, "id", "_o", "operation_date")
    return numbered.select(
        "id",
        F.col("_n").cast("int").alias("version"),
        "op",
        F.col("operation_date").alias("valid_from"),
        F.col("_next").alias("valid_to"),
        *AFTER_OUT,
    )


def changed_since(state: DataFrame, watermark) -> DataFrame:
    """Keys whose winning change committed at or after the watermark, deletes included."""
    return state.filter(F.col("operation_date") >= F.lit(watermark)).select(
        "id", "deleted", "operation_date", *AFTER_OUT
    )
