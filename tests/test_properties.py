"""Property: any order, repetition or cut of a change log into batches gives the same replica."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tideline.operators.changes import STATE_COLUMN_NAMES, STATE_SCHEMA, latest_per_key, live_rows, merge_state
from tideline.operators.envelope import flatten_envelope
from tideline.operators.quality import change_rules, expect_or_drop, split_valid

from helpers import changes_df, envelope, row

change = st.tuples(
    st.integers(1, 4),                              # key
    st.sampled_from(["c", "u", "d", "r", None]),    # operation
    st.one_of(st.none(), st.integers(1, 4)),        # commit time
    st.one_of(st.none(), st.integers(1, 2)),        # log position
    st.integers(-2, 3),                             # quantity
    st.booleans(),                                  # price missing (an invalid change)
)


def to_envelope(c):
    key, op, ts, lsn, qty, no_price = c
    after = None if op == "d" else row(key, quantity=qty, price=None if no_price else 2.0)
    return envelope(op, key, ts, lsn, after=after)


def replica_rows(df):
    return sorted(tuple(r) for r in df.collect())


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(log=st.lists(change, min_size=1, max_size=12), data=st.data())
def test_replica_is_order_and_batch_independent(spark, log, data):
    envs = [to_envelope(c) for c in log]
    rules = change_rules()
    expected = replica_rows(live_rows(latest_per_key(expect_or_drop(flatten_envelope(changes_df(spark, envs)), rules))))

    shuffled = data.draw(st.permutations(envs))
    repeats = data.draw(st.lists(st.sampled_from(envs), max_size=3))
    stream = list(shuffled) + repeats
    cut = data.draw(st.integers(max(1, len(stream) // 4), max(1, len(stream))))
    state = spark.createDataFrame([], STATE_SCHEMA)
    for i in range(0, len(stream), cut):
        bronze = flatten_envelope(changes_df(spark, stream[i:i + cut]))
        # Each batch's state is checkpointed, as a stream stores it, which keeps plans flat.
        state = merge_state(state, expect_or_drop(bronze, rules)).select(*STATE_COLUMN_NAMES).checkpoint()
    assert replica_rows(live_rows(state)) == expected

    valid, rejected = split_valid(flatten_envelope(changes_df(spark, envs)), rules)
    assert valid.count() + rejected.count() == len(envs)
