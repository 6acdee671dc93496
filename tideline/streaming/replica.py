"""Per-micro-batch merge of validated changes into a stored replica, and the report after it.

The store (`tideline.streaming.store`) takes each batch as a small change set and notes
which batches of which stream it has, so that

* a retried batch changes nothing and is only published again;
* a stream with a new checkpoint, whose batches count from 0 again, goes on
  from the newest version, as do several streams that share a store;
* readers of the catalog views never see a half-written version.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

from tideline.operators.quality import change_rules, expectation_report, split_valid
from tideline.schemas import BRONZE_SCHEMA
from tideline.streaming.store import ReplicaStore, Version


class ReplicaMerge:
    """`foreachBatch` callable that merges each batch of bronze changes into the store.

    Rejected changes of each batch go to `quarantine_path/batch=<stream>.<number>` with the
    rules they failed, and per-rule counts to `<quarantine_path>_counts`.
    `refresh_gold` brings the report up to date after each batch; `on_publish(version)`
    is called once a version is complete (to point catalog views at it).
    """

    def __init__(
        self,
        store: ReplicaStore,
        delete_mode: str = "default",
        refresh_gold: bool = True,
        quarantine_path: str | None = None,
        on_publish: Callable[[Version], None] | None = None,
    ):
        self.store = store
        self.name = uuid.uuid4().hex  # stands for the stream when batches are passed in directly
        self.rules = change_rules(delete_mode)
        self.refresh_gold = refresh_gold
        self.quarantine_path = quarantine_path
        self.on_publish = on_publish

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store
        stream = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId") or self.name
        if not store.applied(stream, batch_id):
            changes = batch.select(*BRONZE_SCHEMA.fieldNames()).persist()
            valid, rejected = split_valid(changes, self.rules)
            if self.quarantine_path:
                name = f"batch={stream}.{batch_id}"
                rejected.write.mode("overwrite").parquet(f"{self.quarantine_path}/{name}")
                expectation_report(changes, self.rules).write.mode("overwrite").parquet(f"{self.quarantine_path}_counts/{name}")
            store.append(valid, stream, batch_id)
            changes.unpersist()
        version = store.current()
        if self.refresh_gold:
            store.write_report(version)
        if self.on_publish is not None:
            self.on_publish(version)


def start_replica_stream(
    changes: DataFrame,
    merge: ReplicaMerge,
    checkpoint: str,
    trigger: dict | None = None,
):
    """Run the merge over a stream of bronze-shaped changes, one state version per micro-batch."""
    return (
        changes.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
