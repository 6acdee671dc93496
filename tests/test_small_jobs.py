"""Jobs without reference SQL, and time zones."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tideline.functions.columns import normalize_to_utc
from tideline.plans import replica_jobs, stream_jobs
from tideline.plans.inputs import included_topics, read_input

from helpers import rows_of


def test_preview_shows_rows_of_the_replica(spark, sf_small):
    some = rows_of(replica_jobs.preview_replica(spark, sf_small))
    assert len(some) == 100 and set(some) <= set(rows_of(replica_jobs.bronze_to_silver(spark, sf_small)))


def test_topic_reaches_landing_without_other_records(spark, sf_small):
    topics, want = included_topics(spark, sf_small), {}
    for r in read_input(spark, sf_small, "shop_messages").collect():
        try:
            value = json.loads(r["value"] or b"null")
        except ValueError:
            continue
        if isinstance(value, dict) and value.get("op") and r["topic"] in topics:
            want[r["topic"], r["partition"], r["offset"]] = (value["op"], value["source"]["lsn"])
    landed = stream_jobs.topic_to_landing(spark, sf_small).collect()
    assert {(r["topic"], r["PartitionId"], r["offset"]): (r["op"], r["lsn"]) for r in landed} == want
    assert len(landed) == len(want)
    assert all(r["EventEnqueuedUtcTime"].endswith("Z") and r["EventProcessedUtcTime"].endswith("Z") for r in landed)


def test_local_times_become_utc(spark):
    row = spark.sql("SELECT TIMESTAMP '2025-07-01 12:00:00' AS summer, TIMESTAMP '2025-01-01 12:00:00' AS winter")
    got = row.select(*[F.hour(normalize_to_utc(c, "Europe/London")) for c in row.columns]).head()
    assert tuple(got) == (11, 12)
