"""Replicas of many tables, published as of one common moment.

Each table's changes arrive at their own pace, so the newest states of two tables can belong to different times: an
order is there, its customer isn't yet. Here all tables are read as of the cut, the latest commit time that every
table has reached in every partition of its topic. Changes after the cut are stored and wait for a later one.

A batch is written as one change set, whatever the size of the replicas. A version is a small file that names the
cut and the sets; it is created in one step, so all tables switch together. The cut never moves back. A table
that gets no changes any more holds the cut where it is.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.columns import is_delete, is_json_object, op_rank, source_table_name
from tideline.tables import child_names, create_once, read_text

MAX_SETS = 8
"""Change sets beyond which they are merged into one."""

CHANGE_SCHEMA = "table_name string, key array<string>, change struct<ts:bigint,lsn:bigint,rank:int,after:string,op:string>"


@dataclass(frozen=True)
class Cut:
    """What readers see at one moment. `reached` has the latest commit time by table and partition."""

    number: int = 0
    ts_ms: int | None = None
    sets: list[str] = field(default_factory=list)
    reached: dict[str, int] = field(default_factory=dict)
    batch: int = -1


def keyed_changes(changes: DataFrame) -> DataFrame:
    """Usable changes (CHANGE_SCHEMA) of envelopes whose row images are JSON text and that have their table's `key_columns`.

    Left out are changes without operation, those but deletes whose after image isn't a complete JSON object, and
    those that lack a key value.
    """
    image = F.coalesce("after", "before")
    key = F.transform("key_columns", lambda c: F.call_function("get_json_object", image, F.concat(F.lit("$['"), c, F.lit("']"))))
    change = F.struct(F.col("source.ts_ms").alias("ts"), F.col("source.lsn").alias("lsn"), op_rank().alias("rank"), "after", "op")
    usable = F.col("op").isNotNull() & (is_delete() | is_json_object("after"))
    return changes.where(usable).select("table_name", key.alias("key"), change.alias("change")).where(
        ~F.exists("key", lambda v: v.isNull()))


def winners(changes: DataFrame) -> DataFrame:
    """The greatest change per table and key: by commit time, log position, operation, then after image."""
    return changes.groupBy("table_name", "key").agg(F.max("change").alias("change"))


class CommonCutStore:
    """Changes of many tables under one root, readable as of their common cut. One writer at a time."""

    def __init__(self, spark: SparkSession, root: str, max_sets: int = MAX_SETS):
        self.spark, self.root, self.max_sets = spark, root.rstrip("/"), max_sets

    def current(self) -> Cut:
        numbers = [int(n[:-5]) for n in child_names(self.spark, f"{self.root}/cuts") if n[:-5].isdigit()]
        return Cut(**json.loads(read_text(self.spark, f"{self.root}/cuts/{max(numbers)}.json"))) if numbers else Cut()

    def _changes(self, sets: list[str]) -> DataFrame:
        if not sets:
            return self.spark.createDataFrame([], CHANGE_SCHEMA)
        return self.spark.read.schema(CHANGE_SCHEMA).parquet(*[f"{self.root}/sets/{s}" for s in sets])

    def _write(self, changes: DataFrame, cut: int | None) -> str:
        """Store what later cuts can need: the winners up to this one, and every change after it."""
        name, settled = uuid.uuid4().hex, F.coalesce(F.col("change.ts") <= F.lit(cut), F.lit(False))
        winners(changes.where(settled)).union(changes.where(~settled)).write.parquet(f"{self.root}/sets/{name}")
        return name

    def append(self, envelopes: DataFrame, tables: DataFrame, batch: int) -> Cut:
        """Add a batch of envelopes of the included `tables` (table_name, included, key_columns) and move the cut.

        A batch applied before changes nothing. Raises RuntimeError if another writer was first.
        """
        base = self.current()
        if batch <= base.batch:
            return base
        # One row per source table, set by whoever configures the capture.
        keyed = F.broadcast(tables.where("included AND size(key_columns) > 0").select("table_name", "key_columns"))
        rows = envelopes.where("source.ts_ms IS NOT NULL").withColumn("table_name", source_table_name()).join(keyed, "table_name")
        latest = rows.groupBy("table_name", "PartitionId").agg(F.max("source.ts_ms").alias("ts")).collect()
        reached = dict(base.reached)
        for r in latest:
            place = f"{r['table_name']}/{r['PartitionId']}"
            reached[place] = max(r["ts"], reached.get(place, r["ts"]))
        ts = max([min(reached.values(), default=None), base.ts_ms], key=lambda t: -1 if t is None else t)
        sets = [*base.sets, self._write(keyed_changes(rows), ts)]
        if len(sets) > self.max_sets:
            sets = [self._write(self._changes(sets), ts)]
        new = Cut(base.number + 1, ts, sets, reached, batch)
        if not create_once(self.spark, f"{self.root}/cuts/{new.number}.json", json.dumps(asdict(new))):
            raise RuntimeError(f"another writer has moved the cut of {self.root}")
        return new

    def replicas(self, cut: Cut | None = None) -> DataFrame:
        """The live rows of all tables as of the cut: table_name, key, row (as in the change, JSON text), cut."""
        cut = cut or self.current()
        settled = self._changes(cut.sets).where(F.col("change.ts") <= F.lit(cut.ts_ms))
        return winners(settled).where(~is_delete("change.op")).select(
            "table_name", "key", F.col("change.after").alias("row"), F.timestamp_millis(F.lit(cut.ts_ms).cast("long")).alias("cut"))
