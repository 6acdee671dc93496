"""Sequenced upsert and delete: keep the newest change per key, in batch or per micro-batch.

The merge state holds one row per key ever validly changed: the payload of
its winning change, the winning sequence (commit time, log position,
operation) and a deleted flag. Deleted keys stay as tombstones, so a late,
older change can never revive them. Picking the winner is a `max` over the
change-order struct: associative, commutative and idempotent, so any cut of
the input into batches, any arrival order and any repeats give the same state.

The aggregation is partial-then-final: each map task first reduces its rows
to one per key, so a hot key that owns a large share of all changes sends
one row per task through the shuffle, not all of its changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.functions.columns import is_delete
from tideline.functions.ordering import change_order
from tideline.schemas import SILVER_COLUMN_NAMES

STATE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("deleted", T.BooleanType()),
        T.StructField("operation_date", T.TimestampType()),
        T.StructField("_lsn", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("transactionno", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("productno", T.LongType()),
        T.StructField("productname", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("customerno", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("EventEnqueuedUtcTime", T.StringType()),
    ]
)
STATE_COLUMN_NAMES = tuple(STATE_SCHEMA.fieldNames())


def winner_struct():
    """Change order plus the enqueue time, which only separates exact redeliveries."""
    return F.struct(
        change_order().alias("o"), F.col("EventEnqueuedUtcTime").alias("enq")
    )


def winning_changes(changes: DataFrame, key: str = "id") -> DataFrame:
    """The winning change of every key, as one comparable column: id, change."""
    return changes.groupBy(F.col(key).alias("id")).agg(F.max(winner_struct()).alias("change"))


def merged_changes(winners: DataFrame) -> DataFrame:
    """The winner per key among winners of several sets of changes."""
    return winners.groupBy("id").agg(F.max("change").alias("change"))


def state_columns(winners: DataFrame) -> DataFrame:
    """Winning changes as merge state (STATE_COLUMN_NAMES).

    Deleted keys are kept with their winning sequence and null attributes.
    """
    deleted = is_delete("change.o.op")

    def attribute(name: str):
        return F.when(~deleted, F.col(f"change.o.after.{name}")).alias(name)

    return winners.select(
        "id",
        deleted.alias("deleted"),
        F.col("change.o.seq").alias("operation_date"),
        F.col("change.o.lsn").alias("_lsn"),
        F.col("change.o.op").alias("op"),
        attribute("transactionno"),
        attribute("date"),
        attribute("productno"),
        attribute("productname"),
        attribute("price"),
        attribute("customerno").cast("string").alias("customerno"),
        attribute("quantity"),
        attribute("country"),
        F.col("change.enq").alias("EventEnqueuedUtcTime"),
    )


def latest_per_key(changes: DataFrame, key: str = "id") -> DataFrame:
    """Merge state from bronze-shaped valid changes: the winning change of every key.

    Input needs the bronze columns (id ... _lsn); output has STATE_COLUMN_NAMES.
    """
    return state_columns(winning_changes(changes, key))


def live_rows(state: DataFrame) -> DataFrame:
    """The replica: live keys of the merge state, with the silver columns."""
    return state.filter(~F.col("deleted")).select(*SILVER_COLUMN_NAMES)


def apply_changes(valid: DataFrame) -> DataFrame:
    """Current replica from validated bronze changes: upserts, deletes and out-of-order changes applied."""
    return live_rows(latest_per_key(valid))


def merge_state(state: DataFrame, batch: DataFrame) -> DataFrame:
    """New merge state after one batch of validated changes.

    Only keys touched by the batch are re-ranked. Untouched state rows are
    separated with an anti join on the batch's keys (small keys are broadcast
    by adaptive execution at run time), so they are written back without
    passing through the aggregation.
    """
    batch_state = latest_per_key(batch)
    keys = batch_state.select("id")
    untouched = state.join(keys, "id", "left_anti")
    touched = state.join(keys, "id", "left_semi")
    merged = latest_per_key(touched.select(*STATE_COLUMN_NAMES).unionByName(batch_state))
    return untouched.select(*STATE_COLUMN_NAMES).unionByName(merged)
