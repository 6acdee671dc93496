"""Streams: micro-batch cuts, restarts and retried batches give the batch result."""

from __future__ import annotations

import datetime as dt
import os
import random
import threading

import pytest
from pyspark.sql import functions as F

from tideline.operators.changes import latest_per_key, live_rows
from tideline.operators.envelope import flatten_envelope, select_tables
from tideline.operators.quality import change_rules, expect_or_drop
from tideline.schemas import BRONZE_SCHEMA
from tideline.sources.landing import read_landing
from tideline.streaming import bronze as bronze_module
from tideline.streaming.bronze import ingest_landing, ingest_log
from tideline.streaming.counts import start_hourly_counts
from tideline.streaming.replica import ReplicaMerge, start_replica_stream
from tideline.streaming import store as store_module
from tideline.streaming.publish import CatalogPublisher
from tideline.streaming.store import ReplicaStore
from tideline.tables import committed_versions

from helpers import changes_df, envelope, row, rows_of

INCLUDE = ["public.order_lines"]


def log_events():
    """A made-up change log whose files arrive out of commit order."""
    return [
        [envelope("c", 1, 10), envelope("c", 2, 10, after=row(2, country="A")), envelope("c", 3, 10)],
        [envelope("u", 1, 30, after=row(1, quantity=30)), envelope("d", 3, 20)],
        [envelope("u", 1, 20, after=row(1, quantity=20)), envelope("u", 2, 25, after=row(2, country="B"))],
        [envelope("u", 3, 15, after=row(3, quantity=15)), envelope("c", 4, 5), envelope("c", 4, 5)],
    ]


def land(spark, folder, files, start=0):
    for i, envs in enumerate(files, start=start):
        changes_df(spark, envs).coalesce(1).write.parquet(f"{folder}/file-{i:03d}")


def batch_replica(spark, files):
    envs = [e for f in files for e in f]
    bronze = flatten_envelope(select_tables(changes_df(spark, envs), INCLUDE))
    return live_rows(latest_per_key(expect_or_drop(bronze, change_rules())))


def run_replica(spark, landing_dir, root, files_per_batch=1):
    src = read_landing(spark, landing_dir, "parquet", streaming=True, max_files_per_trigger=files_per_batch)
    changes = flatten_envelope(select_tables(src, INCLUDE))
    store = ReplicaStore(spark, f"{root}/replica")
    start_replica_stream(changes, ReplicaMerge(store), f"{root}/ckpt").awaitTermination()
    return store


def test_stream_equals_batch_across_restart(spark, scratch):
    files = log_events()
    land(spark, f"{scratch}/landing", files[:2])
    store = run_replica(spark, f"{scratch}/landing", scratch)
    before = store.versions()
    store = run_replica(spark, f"{scratch}/landing", scratch)  # restart, no new files
    assert store.versions() == before
    land(spark, f"{scratch}/landing", files[2:], start=2)
    store = run_replica(spark, f"{scratch}/landing", scratch)
    assert rows_of(store.silver()) == rows_of(batch_replica(spark, files))
    gold = rows_of(store.gold())
    assert gold == [(10, 36, 90.0)]  # keys 1 (quantity 30), 2 (3) and 4 (3) stay live


def test_moved_key_has_no_stale_copy(spark, scratch):
    files = log_events()
    land(spark, f"{scratch}/landing", files)
    store = run_replica(spark, f"{scratch}/landing", scratch)
    CatalogPublisher(spark, store, "moved_key")(store.current())
    for silver in (store.silver(), spark.table("moved_key.silver")):
        rows = silver.select("id", "country").collect()
        assert len({r["id"] for r in rows}) == len(rows) and "A" not in {r["country"] for r in rows}


def test_retried_batch_leaves_the_same_state(spark, scratch):
    store = ReplicaStore(spark, f"{scratch}/replica")
    merge = ReplicaMerge(store)
    b0 = flatten_envelope(changes_df(spark, log_events()[0])).select(*BRONZE_SCHEMA.fieldNames())
    b1 = flatten_envelope(changes_df(spark, log_events()[1])).select(*BRONZE_SCHEMA.fieldNames())
    merge(b0, 0)
    merge(b1, 1)
    first = rows_of(store.state(2))
    merge(b1, 1)  # the same batch delivered again after a failure
    assert rows_of(store.state(2)) == first
    assert store.versions() == [1, 2]
    deleted = [r for r in store.state(2).collect() if r["deleted"]]
    assert [(r["id"], r["op"]) for r in deleted] == [("3", "d")]  # tombstone keeps its sequence


def test_ingest_takes_each_file_once(spark, scratch):
    files = log_events()
    land(spark, f"{scratch}/landing", files[:2])
    ck, bronze = f"{scratch}/ckpt", f"{scratch}/bronze"
    ingest_landing(spark, f"{scratch}/landing", "parquet", INCLUDE, bronze, ck, run=1)
    ingest_landing(spark, f"{scratch}/landing", "parquet", INCLUDE, bronze, ck, run=2)
    assert spark.read.schema(BRONZE_SCHEMA).parquet(bronze).count() == 5
    land(spark, f"{scratch}/landing", files[2:], start=2)
    ingest_landing(spark, f"{scratch}/landing", "parquet", INCLUDE, bronze, ck, run=3)
    assert spark.read.schema(BRONZE_SCHEMA).parquet(bronze).count() == 10
    runs = sorted(ingest_log(spark, ck).groupBy("run").agg(F.sum("rows")).collect())
    assert [(r[0], r[1]) for r in runs] == [(1, 5), (3, 5)]


def test_ingest_takes_a_backlog_in_several_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr(bronze_module, "FILES_PER_BATCH", 2, raising=False)
    land(spark, f"{scratch}/landing", [[envelope("c", k, k)] for k in range(5)])
    ingest_landing(spark, f"{scratch}/landing", "parquet", INCLUDE, f"{scratch}/bronze", f"{scratch}/ckpt")
    batches = ingest_log(spark, f"{scratch}/ckpt").groupBy("batch").agg(F.countDistinct("file_path"), F.sum("rows")).collect()
    assert sorted(tuple(b) for b in batches) == [(0, 2, 2), (1, 2, 2), (2, 1, 1)]
    assert {r["id"] for r in spark.read.schema(BRONZE_SCHEMA).parquet(f"{scratch}/bronze").collect()} == set("01234")


def test_hourly_counts_take_late_rows_into_their_hour(spark, scratch):
    hour = 1748736000000
    land(spark, f"{scratch}/landing", [[envelope("c", 1, hour + 10), envelope("u", 1, hour + 3_600_000)],
                                       [envelope("u", 2, hour + 20)]])
    src = read_landing(spark, f"{scratch}/landing", "parquet", streaming=True, max_files_per_trigger=1)
    start_hourly_counts(src, f"{scratch}/counts", f"{scratch}/ckpt").awaitTermination()
    last = committed_versions(spark, f"{scratch}/counts")[-1]
    got = sorted((str(r[0]), r[1], r[2]) for r in spark.read.parquet(f"{scratch}/counts/v={last}").collect())
    assert got == [("2025-06-01 00:00:00", "c", 1), ("2025-06-01 00:00:00", "u", 1), ("2025-06-01 01:00:00", "u", 1)]


def test_continuous_flow_refreshes_the_report_as_files_land(spark, scratch):
    from tideline.streaming.flow import start_flow

    files = log_events()
    land(spark, f"{scratch}/landing", files[:2])
    qb, qs, store = start_flow(spark, f"{scratch}/landing", "parquet", INCLUDE, f"{scratch}/work",
                               trigger={"processingTime": "1 second"}, files_per_batch=1)
    try:
        qb.processAllAvailable()
        qs.processAllAvailable()
        land(spark, f"{scratch}/landing", files[2:], start=2)
        qb.processAllAvailable()
        qs.processAllAvailable()
    finally:
        qb.stop()
        qs.stop()
    assert rows_of(store.silver()) == rows_of(batch_replica(spark, files))
    assert rows_of(store.gold()) == [(10, 36, 90.0)]


def test_rule_counts_are_stored_per_batch(spark, scratch):
    store = ReplicaStore(spark, f"{scratch}/replica")
    merge = ReplicaMerge(store, quarantine_path=f"{scratch}/quarantine")
    batch = flatten_envelope(changes_df(spark, [envelope("c", 1, 1), envelope("u", 1, 2, after=row(1, price=None))]))
    merge(batch.select(*BRONZE_SCHEMA.fieldNames()), 0)
    counts = {r["rule"]: (r["checked"], r["failed"]) for r in spark.read.parquet(f"{scratch}/quarantine_counts").collect()}
    assert counts["valid_price"] == (2, 1) and counts["valid_id"] == (2, 0)
    (rejected,) = spark.read.parquet(f"{scratch}/quarantine").collect()
    assert list(rejected["failed_rules"]) == ["valid_price"]


def test_failure_between_write_and_commit_leaves_no_duplicates(spark, scratch):
    from tideline.streaming.flow import start_flow

    files = log_events()
    land(spark, f"{scratch}/landing", files)
    work = f"{scratch}/work"
    qb, qs, store = start_flow(spark, f"{scratch}/landing", "parquet", INCLUDE, work, files_per_batch=2)
    qb.awaitTermination()
    qs.awaitTermination()
    bronze_rows = spark.read.schema(BRONZE_SCHEMA).parquet(f"{work}/bronze").count()
    silver = rows_of(store.silver())
    # Simulate a crash after the last batch wrote its output but before its commit was recorded.
    for query in ("bronze", "silver"):
        commits = f"{work}/checkpoints/{query}/commits"
        last = max(int(n) for n in os.listdir(commits) if n.isdigit())
        os.remove(f"{commits}/{last}")
        if os.path.exists(f"{commits}/.{last}.crc"):
            os.remove(f"{commits}/.{last}.crc")
    qb, qs, store = start_flow(spark, f"{scratch}/landing", "parquet", INCLUDE, work, files_per_batch=2)
    qb.awaitTermination()
    qs.awaitTermination()
    assert spark.read.schema(BRONZE_SCHEMA).parquet(f"{work}/bronze").count() == bronze_rows == 10
    assert rows_of(store.silver()) == silver == rows_of(batch_replica(spark, files))


def test_full_refresh_switches_layers_and_recomputes_gold(spark, sf_small):
    from tideline.plans import replica_jobs, stream_jobs

    rebuilt = stream_jobs.full_refresh_rebuild(spark, sf_small)
    for layer in ("bronze", "silver", "gold"):
        files = spark.table(f"shop_refresh.{layer}").inputFiles()
        assert files and all("/run-2/" in f for f in files)
    assert rows_of(spark.table("shop_refresh.silver").select(*rebuilt.columns)) == rows_of(rebuilt)
    report = rows_of(replica_jobs.cdc_sales_report(spark, sf_small))
    assert rows_of(spark.table("shop_refresh.gold")) == report


def apply(merge, spark, envelopes, batch_id):
    merge(flatten_envelope(changes_df(spark, envelopes)).select(*BRONZE_SCHEMA.fieldNames()), batch_id)


def parts_on_disk(store):
    return {(bucket.split("=")[1], name) for name in os.listdir(f"{store.root}/sets")
            for bucket in os.listdir(f"{store.root}/sets/{name}") if bucket.startswith("bucket=")}


def test_store_expires_what_no_recent_version_uses(spark, scratch):
    store = ReplicaStore(spark, f"{scratch}/replica", buckets=2, max_sets=1, keep_versions=2)
    merge = ReplicaMerge(store)
    for i, envs in enumerate(log_events()):
        apply(merge, spark, envs, i)
    last = store.versions()[-1]
    assert parts_on_disk(store) == store.version(last).parts() | store.version(last - 1).parts()
    assert all(len(names) == 1 for names in store.current().sets.values())
    assert sum(n.startswith("v=") for n in os.listdir(f"{store.root}/gold")) <= 2
    assert rows_of(store.silver()) == rows_of(batch_replica(spark, log_events()))


def test_small_batch_touches_only_its_buckets(spark, scratch):
    store = ReplicaStore(spark, f"{scratch}/replica", buckets=8, max_sets=2)
    merge = ReplicaMerge(store)
    apply(merge, spark, [envelope("c", i, 10) for i in range(200)], 0)
    before = store.current().sets
    for n in range(4):  # more changes of one row than its bucket may have sets
        apply(merge, spark, [envelope("u", 7, 20 + n, after=row(7, quantity=n))], n + 1)
    after = store.current().sets
    assert len(before) == 8 and sum(before[b] != after[b] for b in before) == 1
    assert store.silver().where("quantity <> 3").count() == 0 and store.silver().count() == 200


def test_streams_that_share_a_store_lose_nothing(spark, scratch, monkeypatch):
    """One stream fails in the middle of a batch, another commits, then the first one retries."""
    first, second = (ReplicaMerge(ReplicaStore(spark, f"{scratch}/replica")) for _ in range(2))
    apply(first, spark, [envelope("c", 1, 10)], 0)
    with monkeypatch.context() as m:
        m.setattr(first.store, "_commit", lambda change: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            apply(first, spark, [envelope("c", 2, 10)], 1)
    apply(second, spark, [envelope("c", 3, 10)], 0)
    apply(first, spark, [envelope("c", 2, 10)], 1)

    # The second stream commits just as the first one is about to.
    create, once = store_module.create_once, [True]

    def create_late(session, path, text):
        if once:
            once.clear()
            apply(second, spark, [envelope("c", 4, 10)], 1)
        return create(session, path, text)

    monkeypatch.setattr(store_module, "create_once", create_late)
    apply(first, spark, [envelope("c", 5, 10)], 2)
    assert sorted(r["id"] for r in first.store.silver().collect()) == ["1", "2", "3", "4", "5"]
    assert [first.store.version(n).parent for n in first.store.versions()] == [None, 1, 2, 3, 4]


def test_purge_keeps_changes_that_arrive_meanwhile(spark, scratch, monkeypatch):
    day = dt.datetime.fromtimestamp(1, dt.timezone.utc)
    store = ReplicaStore(spark, f"{scratch}/replica", buckets=1)
    merge, other = ReplicaMerge(store), ReplicaMerge(ReplicaStore(spark, f"{scratch}/replica", max_sets=1))
    apply(merge, spark, [envelope("c", 1, 10), envelope("c", 2, 10), envelope("c", 3, 10)], 0)
    apply(merge, spark, [envelope("d", 1, 500), envelope("d", 2, 5000)], 1)
    write, once = store._write, [True]

    def write_late(*args):
        if once:
            once.clear()
            apply(other, spark, [envelope("c", 4, 10)], 0)  # compacts the bucket that is being purged
        return write(*args)

    monkeypatch.setattr(store, "_write", write_late)
    store.purge(day)
    assert sorted((r["id"], r["deleted"]) for r in store.state().collect()) == [("2", True), ("3", False), ("4", False)]
    apply(merge, spark, [envelope("u", 1, 20), envelope("u", 2, 20)], 2)  # an old change revives the forgotten key only
    assert sorted(r["id"] for r in store.silver().collect()) == ["1", "3", "4"]
    assert store.purge(day).number == store.current().number


def test_report_kept_from_changes_equals_a_full_one(spark, scratch):
    r = random.Random(5)
    store = ReplicaStore(spark, f"{scratch}/replica", buckets=2, max_sets=3)
    merge = ReplicaMerge(store)
    for n in range(9):  # made-up changes in any order: products change, rows go and come back, old changes arrive late
        events = [envelope(r.choice("cuud"), key := r.randrange(12), r.randrange(100), after=row(
            key, productno=r.randrange(4), price=r.choice([0.1, 0.2, 19.99, 1 / 3]), quantity=r.choice([-2, 1, 3, 10**12])))
            for _ in range(r.randrange(1, 6))]
        apply(merge, spark, events, n)
        value = F.sum(F.col("price").cast("decimal(28,10)") * F.col("quantity").cast("decimal(19,0)")).cast("double")
        full = store.silver().groupBy("productno").agg(F.sum("quantity"), value)
        assert sorted(map(tuple, store.gold().collect())) == sorted(map(tuple, full.collect()))


def test_readers_by_name_never_meet_a_gap(spark, scratch):
    from tideline.streaming.flow import start_flow

    files = log_events()
    land(spark, f"{scratch}/landing", files[:1])
    *queries, store = start_flow(spark, f"{scratch}/landing", "parquet", INCLUDE, f"{scratch}/work",
                                 trigger={"processingTime": "1 second"}, files_per_batch=1, database="shop_polled")
    stop, seen, failures = threading.Event(), [], []

    def poll():
        while not stop.is_set():
            try:
                seen.append(tuple(spark.table(f"shop_polled.{t}").count() for t in ("bronze", "silver", "gold")))
            except Exception as e:  # whatever a reader could meet counts
                failures.append(e)

    reader = threading.Thread(target=poll)
    try:
        for query in queries:
            query.processAllAvailable()
        reader.start()
        for i, envs in enumerate(files[1:] + [[envelope("c", 9, 9, after=row(9, country="New land"))]], start=1):
            land(spark, f"{scratch}/landing", [envs], start=i)
            for query in queries:
                query.processAllAvailable()
        assert spark.table("shop_polled.bronze").where("country = 'New land'").count() == 1
        assert spark.table("shop_polled.bronze").count() == sum(map(len, files)) + 1
    finally:
        stop.set()
        reader.join()
        for query in queries:
            query.stop()
    assert seen and not failures and all(all(counts) for counts in seen)
    assert rows_of(spark.table("shop_polled.silver")) == rows_of(store.silver())


def test_new_checkpoint_over_an_existing_store_loses_no_change(spark, scratch):
    """Batches of a renewed stream count from 0 again, and yet every change reaches the replica."""
    events = log_events()
    store = ReplicaStore(spark, f"{scratch}/replica")
    for run, files in enumerate((events[:2], events[2:])):
        for n, envs in enumerate(files):
            flatten_envelope(changes_df(spark, envs)).select(*BRONZE_SCHEMA.fieldNames()).coalesce(1).write.mode(
                "append").parquet(f"{scratch}/bronze-{run}")
        changes = spark.readStream.schema(BRONZE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/bronze-{run}")
        start_replica_stream(changes, ReplicaMerge(store), f"{scratch}/checkpoint-{run}").awaitTermination()
    assert rows_of(store.silver()) == rows_of(batch_replica(spark, events))


def test_published_table_has_no_rows_of_an_older_version(spark, scratch):
    from tideline.schemas import SILVER_COLUMNS
    from tideline.tables import publish_table, write_partitioned

    # Made-up move: the only row of country B goes to country A.
    for i, country in enumerate(("B", "A")):
        live = batch_replica(spark, [[envelope("c", 1, 1, after=row(1, country=country))]])
        write_partitioned(live, f"{scratch}/silver/v={i}")
        publish_table(spark, "moved.silver", f"{scratch}/silver/v={i}", SILVER_COLUMNS, "country")
    assert [r["country"] for r in spark.table("moved.silver").collect()] == ["A"]


def test_dominant_country_is_written_by_most_tasks(spark, scratch):
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",  # so that a few rows count as much data
             "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    before = {name: spark.conf.get(name) for name in small}
    for name, value in small.items():
        spark.conf.set(name, value)
    try:
        files, total = _files_of_a_dominant_country(spark, scratch)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert files["A"] >= tasks - 2
    assert sum(files.values()) <= tasks + len(files)
    assert total == 2000


def _files_of_a_dominant_country(spark, scratch):
    envs = [envelope("c", i, 10, after=row(i, country="A" if i % 10 else f"B{i % 3}")) for i in range(1, 2001)]
    land(spark, f"{scratch}/landing", [envs])
    ingest_landing(spark, f"{scratch}/landing", "parquet", INCLUDE, f"{scratch}/bronze", f"{scratch}/ckpt")
    written = spark.read.parquet(f"{scratch}/bronze").select("country", F.col("_metadata.file_path").alias("file"))
    files = {r["country"]: r["n"] for r in written.groupBy("country").agg(F.countDistinct("file").alias("n")).collect()}
    return files, written.count()


def test_continuous_flow_publishes_its_tables(spark, scratch):
    from tideline.streaming.flow import start_flow

    files = log_events()
    for taken in (files[:2], files[2:]):  # the second run is a restart, and moves row 2 from country A to B
        land(spark, f"{scratch}/landing", taken, start=0 if taken == files[:2] else 2)
        queries = start_flow(spark, f"{scratch}/landing", "parquet", INCLUDE, f"{scratch}/work", database="shop_named")
        for query in queries[:2]:
            query.awaitTermination()
    silver = spark.table("shop_named.silver")
    assert rows_of(silver.select("id", "country", "quantity")) == rows_of(
        batch_replica(spark, files).select("id", "country", "quantity"))
    assert spark.table("shop_named.bronze").count() == sum(map(len, files))
    assert spark.table("shop_named.gold").agg(F.sum("total_quantity_sold")).head()[0] == silver.agg(F.sum("quantity")).head()[0]
