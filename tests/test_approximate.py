"""Approximate reports stay within their stated error against exact DuckDB answers."""

from __future__ import annotations

import os

import duckdb

from tideline.plans import audit_jobs

from conftest import data_root


def test_latency_quantiles_within_rank_error(spark):
    sf = os.path.join(data_root(), "sf0.01")
    got = {r["day"]: r for r in audit_jobs.capture_latency_quantiles_approx(spark, sf).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    vals = con.execute(f"""
      SELECT CAST(epoch_ms(source.ts_ms) AS DATE) AS day,
        list((epoch_us(strptime(substr(EventEnqueuedUtcTime, 1, 26), '%Y-%m-%dT%H:%M:%S.%f'))
              - source.ts_ms * 1000) / 1000.0) AS v
      FROM read_parquet('{sf}/shop_changes.parquet') WHERE source.ts_ms IS NOT NULL GROUP BY 1""").fetchall()
    assert len(vals) == len(got)
    for day, v in vals:
        v = sorted(v)
        r = got[day]
        n = len(v)
        assert r["changes"] == n
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            value = r[name]
            ranks = [i + 1 for i, x in enumerate(v) if x == value]
            assert ranks, f"{name} is not a value of {day}"
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_distinct_keys_within_five_percent(spark):
    sf = os.path.join(data_root(), "sf0.01")
    got = {r["day"]: r for r in audit_jobs.distinct_keys_changed_per_day_approx(spark, sf).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    exact = con.execute(f"""
      SELECT CAST(epoch_ms(source.ts_ms) AS DATE), count(*), count(DISTINCT coalesce(after.id, before.id))
      FROM read_parquet('{sf}/shop_changes.parquet')
      WHERE source.schema || '.' || source."table" = 'public.order_lines'
        AND source.ts_ms IS NOT NULL AND coalesce(after.id, before.id) IS NOT NULL GROUP BY 1""").fetchall()
    assert len(exact) == len(got)
    for day, n, keys in exact:
        assert got[day]["changes"] == n
        assert abs(got[day]["approx_keys"] - keys) <= 0.05 * keys
