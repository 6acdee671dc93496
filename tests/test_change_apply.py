"""Edge cases of the sequenced upsert/delete, in one batch and one event per micro-batch."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tideline.operators.changes import STATE_COLUMN_NAMES, STATE_SCHEMA, latest_per_key, live_rows, merge_state
from tideline.operators.envelope import flatten_envelope, select_tables
from tideline.operators.quality import change_rules, expect_or_drop, expectation_report
from tideline.operators.reports import sales_report

from helpers import changes_df, envelope, row

INCLUDE = ["public.order_lines"]


def replica(spark, envs, mode="default"):
    bronze = flatten_envelope(select_tables(changes_df(spark, envs), INCLUDE), mode)
    return live_rows(latest_per_key(expect_or_drop(bronze, change_rules(mode))))


def replica_one_by_one(spark, envs, mode="default"):
    state = spark.createDataFrame([], STATE_SCHEMA)
    for e in envs:
        bronze = flatten_envelope(select_tables(changes_df(spark, [e]), INCLUDE), mode)
        state = merge_state(state, expect_or_drop(bronze, change_rules(mode))).select(*STATE_COLUMN_NAMES)
        state = state.checkpoint()
    return live_rows(state)


def ids_ops(df):
    return sorted((r["id"], r["op"], r["quantity"], r["country"], r["customerno"]) for r in df.collect())


CASES = [
    # name, events, expected default (id, op, quantity, country, customer), expected after_only
    ("update", [envelope("c", 1, 1), envelope("u", 1, 2, after=row(1, quantity=7))],
     [("1", "u", 7, "United Kingdom", "100")], [("1", "u", 7, "United Kingdom", "100")]),
    ("late older change", [envelope("u", 1, 2, after=row(1, quantity=7)), envelope("c", 1, 1)],
     [("1", "u", 7, "United Kingdom", "100")], [("1", "u", 7, "United Kingdom", "100")]),
    ("redelivery", [envelope("c", 1, 1), envelope("c", 1, 1)],
     [("1", "c", 3, "United Kingdom", "100")], [("1", "c", 3, "United Kingdom", "100")]),
    ("timestamp tie", [envelope("u", 1, 2, 21, after=row(1, quantity=21)), envelope("u", 1, 2, 20, after=row(1, quantity=20))],
     [("1", "u", 21, "United Kingdom", "100")], [("1", "u", 21, "United Kingdom", "100")]),
    ("delete", [envelope("c", 1, 1), envelope("d", 1, 2)], [], [("1", "c", 3, "United Kingdom", "100")]),
    ("late change after delete", [envelope("d", 1, 3), envelope("u", 1, 2, after=row(1, quantity=9))],
     [], [("1", "u", 9, "United Kingdom", "100")]),
    ("re-insert", [envelope("c", 1, 1), envelope("d", 1, 2), envelope("c", 1, 3, after=row(1, quantity=5))],
     [("1", "c", 5, "United Kingdom", "100")], [("1", "c", 5, "United Kingdom", "100")]),
    ("delete of unknown key", [envelope("d", 1, 1)], [], []),
    ("delete with full before", [envelope("c", 1, 1), envelope("d", 1, 2, before=row(1))],
     [], [("1", "c", 3, "United Kingdom", "100")]),
    ("invalid update", [envelope("c", 1, 1), envelope("u", 1, 2, after=row(1, price=None))],
     [("1", "c", 3, "United Kingdom", "100")], [("1", "c", 3, "United Kingdom", "100")]),
    ("null customer", [envelope("c", 1, 1), envelope("u", 1, 2, after=row(1, customerno=None))],
     [("1", "u", 3, "United Kingdom", None)], [("1", "u", 3, "United Kingdom", None)]),
    ("negative quantity", [envelope("c", 1, 1, after=row(1, quantity=-3))],
     [("1", "c", -3, "United Kingdom", "100")], [("1", "c", -3, "United Kingdom", "100")]),
    ("null sequence", [envelope("c", 1, None)], [], []),
    ("leaves a country", [envelope("c", 1, 1, after=row(1, country="A")), envelope("u", 1, 2, after=row(1, country="B"))],
     [("1", "u", 3, "B", "100")], [("1", "u", 3, "B", "100")]),
    ("empty country", [envelope("c", 1, 1, after=row(1, country=""))], [], []),
]


@pytest.mark.parametrize("name,events,expected,expected_literal", CASES, ids=[c[0] for c in CASES])
def test_edge_cases(spark, name, events, expected, expected_literal):
    assert ids_ops(replica(spark, events)) == expected
    assert ids_ops(replica(spark, events, "after_only")) == expected_literal
    assert ids_ops(replica_one_by_one(spark, events)) == expected


def test_last_row_leaves_a_product(spark):
    events = [envelope("c", 1, 1, after=row(1, productno=10)), envelope("u", 1, 2, after=row(1, productno=20))]
    gold = sorted(tuple(r) for r in sales_report(replica(spark, events)).collect())
    assert gold == [(20, 3, 7.5)]


def test_other_tables_are_ignored(spark):
    events = [envelope("c", 1, 1), envelope("c", 2, 1, table="order_returns")]
    assert [r["id"] for r in replica(spark, events).collect()] == ["1"]


def test_expectation_counts_add_up(spark):
    events = [
        envelope("c", 1, 1), envelope("u", 1, 2, after=row(1, price=None, date=None)), envelope("c", 2, None),
        envelope(None, 3, 1), envelope("d", 4, 2),
    ]
    bronze = flatten_envelope(changes_df(spark, events))
    rep = {r["rule"]: (r["checked"], r["failed"], r["rejected"]) for r in expectation_report(bronze, change_rules()).collect()}
    assert len(rep) == 10
    assert rep["valid_price"] == (5, 1, 3)
    assert rep["valid_date"][1] == 1
    assert rep["valid_sequence"][1] == 1
    assert rep["valid_op"][1] == 1
    assert rep["valid_country"][1] == 0
    valid = expect_or_drop(bronze, change_rules()).count()
    assert valid + rep["valid_op"][2] == 5


def test_winner_is_independent_of_batching_and_order(spark):
    # Hypothesis-style property over a fixed shuffled log: cuts and order do not matter.
    import random

    rnd = random.Random(7)
    events = []
    for key in range(1, 6):
        for ts in range(1, 6):
            op = rnd.choice(["c", "u", "d", "r"])
            events.append(envelope(op, key, ts, lsn=rnd.choice([None, 1, 2]),
                                   after=None if op == "d" else row(key, quantity=rnd.randint(-3, 9))))
    events += events[:7]
    expected = ids_ops(replica(spark, events))
    for seed in (1, 2):
        rnd.seed(seed)
        shuffled = events[:]
        rnd.shuffle(shuffled)
        state = spark.createDataFrame([], STATE_SCHEMA)
        for i in range(0, len(shuffled), 9):
            bronze = flatten_envelope(select_tables(changes_df(spark, shuffled[i:i + 9]), INCLUDE))
            state = merge_state(state, expect_or_drop(bronze, change_rules())).select(*STATE_COLUMN_NAMES).checkpoint()
        assert ids_ops(live_rows(state)) == expected


def test_operation_date_is_exact_to_the_millisecond(spark):
    events = [envelope("c", 1, 1706320010879), envelope("c", 2, 1099511627775)]
    bronze = flatten_envelope(changes_df(spark, events))
    got = sorted(r[0] for r in bronze.select(F.unix_millis("operation_date")).collect())
    assert got == [1099511627775, 1706320010879]


def test_include_list_of_any_length(spark):
    import tideline.operators.envelope as envelope_ops

    # Made-up connector table list.
    tables = spark.createDataFrame(
        [("public.order_lines", True), ("public.order_returns", False)], "table_name string, included boolean"
    )
    events = [envelope("c", 1, 1), envelope("c", 2, 1, table="order_returns")]
    by_join = select_tables(changes_df(spark, events), tables)
    assert [r["after"]["id"] for r in by_join.collect()] == [1]
    assert envelope_ops.included_tables(tables) == ["public.order_lines"]
    many = spark.range(12_000).selectExpr("concat('public.t', id) AS table_name", "true AS included").union(tables)
    names = envelope_ops.included_tables(many)
    assert len(names) == 12_001
    assert [r["after"]["id"] for r in select_tables(changes_df(spark, events), names).collect()] == [1]


def test_replicas_by_each_tables_own_key(spark):
    from tideline.plans.stream_jobs import replicate_tables

    # Made-up tables: a key of two columns, one key column that rows lack, and no key.
    tables = spark.createDataFrame(
        [("public.order_lines", ["transactionno", "productno"]), ("public.stock", ["warehouse"]), ("public.log", None)],
        "table_name string, key_columns array<string>")
    events = [
        envelope("c", 1, 1, after=row(1, transactionno=5, productno=7, quantity=1)),
        envelope("u", 2, 2, after=row(2, transactionno=5, productno=7, quantity=9)),
        envelope("c", 3, 3, after=row(3, transactionno=5, productno=None)),
    ]
    got = {(r["table_name"], r["key"], r["quantity"], r["problem"]) for r in replicate_tables(changes_df(spark, events), tables).collect()}
    assert got == {("public.order_lines", '{"transactionno":5,"productno":7}', 9, None),
                   ("public.stock", None, None, "its rows lack key columns"), ("public.log", None, None, "no key columns")}
