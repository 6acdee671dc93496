"""The stored replica: small change sets per key bucket, merged on read and compacted now and then.

Every applied batch adds one change set, its winning change per key, split into
buckets by a hash of the key. A version lists, per bucket, the sets that make it up. So a
batch writes as much as it holds, whatever the size of the replica, and reading takes the
greatest change per key over the sets of a bucket. A bucket with many sets is compacted
into one; buckets that a batch doesn't touch keep their files.

Which version is current is decided in one step: version n + 1 is a small file that is created
only if it doesn't exist. A writer that comes second builds on the newer version instead, so
writers that share a store never lose each other's changes. A version also notes the last batch
of each stream, so a retried batch isn't applied twice.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.changes import live_rows, merged_changes, state_columns, winning_changes
from tideline.operators.reports import combined_totals, product_totals
from tideline.schemas import BRONZE_SCHEMA, GOLD_SCHEMA
from tideline.tables import child_names, committed, create_once, read_text, remove_written, version_path, write_partitioned

BUCKETS = 16
"""Key buckets of a new store. A large replica wants more: about one per GB."""

VERSIONS_LISTED = 1000
"""Version files that stay. A writer so far behind when it commits could otherwise take a number that was in use."""

MAX_SETS = 8
"""Change sets of a bucket beyond which it is compacted."""


@dataclass(frozen=True)
class Version:
    """What the replica is made of at one moment."""

    number: int = 0
    parent: int | None = None
    buckets: int = BUCKETS
    sets: dict[str, list[str]] = field(default_factory=dict)  # by bucket, oldest first
    batches: dict[str, int] = field(default_factory=dict)  # the last batch applied, by stream

    def parts(self) -> set[tuple[str, str]]:
        return {(bucket, name) for bucket, names in self.sets.items() for name in names}


class ReplicaStore:
    """Versions of a replica and its report under one root."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS, max_sets: int = MAX_SETS, keep_versions: int = 3):
        self.spark, self.root = spark, root.rstrip("/")
        self.buckets, self.max_sets, self.keep_versions = buckets, max_sets, max(2, keep_versions)
        self.written: set[tuple[str, str]] = set()  # (bucket, set) by this object
        self.used: set[tuple[str, str]] = set()  # of these, what a version has used
        self.committed: list[int] = []
        self.reports: list[int] = []

    def versions(self) -> list[int]:
        """Numbers of the latest versions, ascending. The newest `keep_versions` can be read."""
        return sorted(int(n[:-5]) for n in child_names(self.spark, f"{self.root}/versions") if n[:-5].isdigit())

    def current(self) -> Version:
        """The newest version; an empty one for a new store."""
        for _ in range(10):
            numbers = self.versions()
            if not numbers:
                return Version(buckets=self.buckets)
            version = self.version(numbers[-1])
            if version is not None:
                return version
        raise RuntimeError(f"versions of {self.root} vanish while they are read")

    def version(self, number: int) -> Version | None:
        text = read_text(self.spark, f"{self.root}/versions/{number}.json")
        return None if text is None else Version(**json.loads(text))

    def _commit(self, change: Callable[[Version], Version | None]) -> Version:
        """Apply `change` to the newest version, again on a newer one if another writer was first."""
        while True:
            base = self.current()
            changed = change(base)
            if changed is None:
                return base
            new = replace(changed, number=base.number + 1, parent=base.number or None)
            if create_once(self.spark, f"{self.root}/versions/{new.number}.json", json.dumps(asdict(new))):
                self.committed.append(new.number)
                self._expire(new)
                return new
            time.sleep(0.05)

    def _write(self, changes: DataFrame, buckets: int) -> dict[str, str]:
        """Store winning changes (id, change) as a new set, sorted by key: the set's name for each bucket it holds."""
        name = uuid.uuid4().hex
        path = f"{self.root}/sets/{name}"
        bucketed = changes.withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)))
        write_partitioned(bucketed, path, "bucket", "overwrite", order_by=("bucket", "id"))
        held = {n.split("=")[1]: name for n in child_names(self.spark, path) if n.startswith("bucket=")}
        self.written |= {(bucket, name) for bucket in held}
        return held

    def applied(self, stream: str, batch_id: int) -> bool:
        return self.current().batches.get(stream, -1) >= batch_id

    def append(self, valid: DataFrame, stream: str, batch_id: int) -> Version:
        """Apply validated changes as one batch of a stream; a batch applied before changes nothing."""
        base = self.current()
        if base.batches.get(stream, -1) >= batch_id:
            return base
        held = self._write(winning_changes(valid), base.buckets)

        def add(v: Version) -> Version | None:
            if v.batches.get(stream, -1) >= batch_id:
                return None
            sets = v.sets | {b: [*v.sets.get(b, []), name] for b, name in held.items()}
            return replace(v, sets=sets, batches=v.batches | {stream: batch_id})

        version = self._commit(add)
        full = [b for b, names in version.sets.items() if len(names) > self.max_sets]
        return self._rewrite(version, full) if full else version

    def _rewrite(self, version: Version, buckets: Iterable[str], keep=None) -> Version:
        """Merge the sets of some buckets into one, keeping the changes that `keep` holds for.

        Sets that arrive meanwhile stay. A bucket that another writer rewrote meanwhile is left as it is
        when compacting; when changes are to go, it is tried again.
        """
        chosen = {b: version.sets[b] for b in buckets}
        rows = merged_changes(self._read(chosen))
        held = self._write(rows if keep is None else rows.where(keep), version.buckets)
        missed: set[str] = set()

        def swap(v: Version) -> Version | None:
            missed.clear()
            sets = dict(v.sets)
            for b, old in chosen.items():
                if v.sets.get(b, [])[:len(old)] != old:
                    missed.add(b)
                    continue
                sets[b] = [held[b]] * (b in held) + v.sets[b][len(old):]
            return None if len(missed) == len(chosen) else replace(v, sets={b: names for b, names in sets.items() if names})

        new = self._commit(swap)
        for b in missed & held.keys():
            remove_written(self.spark, f"{self.root}/sets/{held[b]}/bucket={b}")
            self.written.discard((b, held[b]))
        again = [b for b in missed if b in new.sets]
        return self._rewrite(new, again, keep) if keep is not None and again else new

    def purge(self, horizon) -> Version:
        """Forget keys whose newest change is a delete committed before `horizon`.

        Only buckets that hold such keys are rewritten. A forgotten key starts anew with its next change, however old.
        """
        version = self.current()
        old = F.col("change.o.op").eqNullSafe("d") & (F.col("change.o.seq") < F.lit(horizon))
        bucket = F.pmod(F.xxhash64("id"), F.lit(version.buckets)).cast("string")
        found = merged_changes(self._read(version.sets)).where(old).select(bucket.alias("b")).distinct() if version.sets else None
        buckets = [r["b"] for r in found.collect()] if found is not None else []
        return self._rewrite(version, buckets, ~old) if buckets else version

    def _paths(self, sets: dict[str, list[str]]) -> list[str]:
        return [f"{self.root}/sets/{name}/bucket={b}" for b, names in sets.items() for name in names]

    def _read(self, sets: dict[str, list[str]]) -> DataFrame:
        schema = winning_changes(self.spark.createDataFrame([], BRONZE_SCHEMA)).schema
        paths = self._paths(sets)
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def state(self, version: Version | int | None = None) -> DataFrame:
        """One row per key ever validly changed and not purged, deleted ones included."""
        version = version if isinstance(version, Version) else self.current() if version is None else self.version(version)
        alone = {b: names for b, names in version.sets.items() if len(names) == 1}
        several = {b: names for b, names in version.sets.items() if len(names) > 1}
        # Compacted buckets have one change per key already.
        return state_columns(self._read(alone).unionByName(merged_changes(self._read(several))))

    def silver(self, version: Version | int | None = None) -> DataFrame:
        """The live rows."""
        return live_rows(self.state(version))

    def silver_query(self, version: Version) -> str:
        """SQL that reads the live rows of a version, for a catalog view."""
        if not version.sets:
            return "SELECT " + ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
                                         for f in self.silver(version).schema) + " WHERE false"
        columns = [f"CAST(change.o.after.customerno AS STRING) AS {c}" if c == "customerno" else f"change.o.op AS {c}" if c == "op"
                   else c if c == "id" else f"change.o.after.{c} AS {c}" for c in self.silver(version).columns]
        parts = []
        for several, select, group in ((False, "change", ""), (True, "max(change) AS change", " GROUP BY id")):
            folders: dict[str, list[str]] = {}
            for bucket, names in version.sets.items():
                for name in names if (len(names) > 1) == several else []:
                    folders.setdefault(name, []).append(bucket)
            if folders:
                chosen = ",".join(f"{name}/bucket={{{','.join(buckets)}}}" for name, buckets in folders.items())
                parts.append(f"SELECT id, {select} FROM parquet.`{self.root}/sets/{{{chosen}}}`{group}")
        return f"SELECT {', '.join(columns)} FROM ({' UNION ALL '.join(parts)}) WHERE NOT change.o.op <=> 'd'"

    def report_path(self, number: int) -> str:
        return version_path(f"{self.root}/gold", number)

    def write_report(self, version: Version) -> None:
        """Store the report of a version, unless it is there: units and value per product.

        The report before it is brought up to date from what has changed since. Without one, all live rows count.
        """
        path = self.report_path(version.number)
        if committed(self.spark, path):
            return
        older = [n for n in self._reports() if version.number - self.keep_versions < n < version.number]
        before = self.version(older[-1]) if older else None
        if before is None:
            report = combined_totals(product_totals(self.silver(version)))
        else:
            report = combined_totals(self.spark.read.parquet(self.report_path(before.number)), *self._difference(before, version))
        report.write.mode("overwrite").parquet(path)
        self.reports.append(version.number)
        while len(self.reports) > self.keep_versions:
            remove_written(self.spark, self.report_path(self.reports.pop(0)))

    def _difference(self, before: Version, after: Version) -> tuple[DataFrame, DataFrame]:
        """Totals of the rows that went and of those that came between two versions."""
        added, touched = {}, {}
        for bucket, names in after.sets.items():
            old = before.sets.get(bucket, [])
            if names != old:
                touched[bucket] = old
                added[bucket] = names[len(old):] if names[:len(old)] == old else names  # all of it, once compacted
        new = merged_changes(self._read(added))
        old = merged_changes(self._read(touched).join(new.select("id"), "id", "left_semi"))
        now = merged_changes(old.union(new))
        return product_totals(live_rows(state_columns(old)), -1), product_totals(live_rows(state_columns(now)))

    def _reports(self) -> list[int]:
        """Numbers of the versions whose report is complete, ascending."""
        numbers = sorted(int(n[2:]) for n in child_names(self.spark, f"{self.root}/gold") if n.startswith("v="))
        return [n for n in numbers if committed(self.spark, self.report_path(n))]

    def gold(self) -> DataFrame:
        """The newest report."""
        return self.spark.read.schema(GOLD_SCHEMA).parquet(self.report_path(self._reports()[-1]))

    def _expire(self, newest: Version) -> None:
        """Remove versions and sets that this store object wrote itself and that none of the newest versions uses.

        What an earlier run or another writer wrote stays.
        """
        while self.committed and self.committed[0] <= newest.number - VERSIONS_LISTED:
            remove_written(self.spark, f"{self.root}/versions/{self.committed.pop(0)}.json")
        oldest = max(1, newest.number - self.keep_versions + 1)
        needed = set(newest.parts())
        for number in range(oldest, newest.number):
            version = self.version(number)
            needed |= version.parts() if version else set()
        self.used |= needed & self.written
        for bucket, name in self.used - needed:
            remove_written(self.spark, f"{self.root}/sets/{name}/bucket={bucket}")
            self.written.discard((bucket, name))
        self.used &= needed
