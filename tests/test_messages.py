"""Topic records: reasons for setting apart, compaction and heartbeat gaps."""

from __future__ import annotations

import datetime as dt
import json

from tideline.sources import messages as msg

SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
T0 = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def enc(text):
    return None if text is None else bytearray(text.encode())


def rec(offset, key, value, topic="src.public.order_lines"):
    """One topic record; keys, values and topics in these tests are made up."""
    return (enc(key), enc(value), topic, 0, offset, T0, 0)


def test_split_reasons(spark):
    change = json.dumps({"op": "c", "after": {"id": 1, "transactionno": "C9"}, "source": {"ts_ms": 5}})
    rows = [
        rec(0, '{"id":1}', change),
        rec(1, '{"serverName":"x"}', '{"ts_ms":1}', topic="__capture-heartbeat.x"),
        rec(2, '{"id":1}', None),
        rec(3, '{"id":2}', '{"op":"c","after":{"id":'),  # deliberately truncated value, made up
        rec(4, '{"id":3}', '{"after":{"id":3}}'),
    ]
    decoded = msg.decode_messages(spark.createDataFrame(rows, SCHEMA))
    changes, apart = msg.split_non_changes(decoded)
    assert sorted((r["offset"], r["reason"]) for r in apart.collect()) == [
        (1, "heartbeat"), (2, "tombstone"), (3, "unreadable"), (4, "no_op")
    ]
    (c,) = changes.collect()
    assert c["key_id"] == 1 and c["env"]["after"]["id"] == 1 and c["env"]["after"]["transactionno"] is None


def test_compaction_keeps_last_and_drops_tombstoned_keys(spark):
    rows = [rec(0, '{"id":1}', "a"), rec(1, '{"id":1}', "b"), rec(2, '{"id":2}', "c"), rec(3, '{"id":2}', None)]
    out = msg.compact_changelog(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r["key_text"], r["offset"], r["value_text"]) for r in out] == [('{"id":1}', 1, "b")]


def test_heartbeat_gaps_match_brute_force_across_buckets(spark):
    # Made-up heartbeat times: regular 5 s beats with gaps, one straddling a bucket edge.
    times = [0, 5000, 10000, 40000, 45000, 86_395_000, 86_410_000, 86_415_000, 86_450_000]
    times = [1748736000000 + t for t in times]
    rows = [rec(i, '{"serverName":"x"}', json.dumps({"ts_ms": t}), topic="__capture-heartbeat.x")
            for i, t in enumerate(times + times[:2])]
    got = sorted(r["gap_ms"] for r in msg.heartbeat_gaps(spark.createDataFrame(rows, SCHEMA)).collect())
    expect = sorted(b - a for a, b in zip(times, times[1:]) if b - a > 15000)
    assert got == expect


def test_offset_gaps(spark):
    rows = [rec(o, '{"id":1}', "v") for o in (3, 4, 4, 7)]
    (r,) = msg.offset_gaps(spark.createDataFrame(rows, SCHEMA)).collect()
    assert (r["first_offset"], r["last_offset"], r["records"], r["missing"]) == (3, 7, 4, 2)
