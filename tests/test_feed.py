"""The per-file report feed equals a brute-force replay: the report after every file, diffed."""

from __future__ import annotations

import duckdb

from tideline.plans import stream_jobs
from tideline.plans.replica_sql import RANK_ORDER

REPLAY_SQL = f"""
WITH ch AS (
  SELECT coalesce(after.id, before.id) AS key, op, source.ts_ms AS ts, source.lsn AS lsn, after,
         CASE op WHEN 'd' THEN 4 WHEN 'u' THEN 3 WHEN 'c' THEN 2 WHEN 'r' THEN 1 ELSE 0 END AS oprank,
         EventProcessedUtcTime AS p, landing_file AS f
  FROM shop_changes
  WHERE source.schema || '.' || source."table" IN (SELECT table_name FROM capture_tables WHERE included)),
valid AS (SELECT * FROM ch WHERE op IS NOT NULL AND key IS NOT NULL AND ts IS NOT NULL
  AND (op = 'd' OR (after.transactionno IS NOT NULL AND after.date IS NOT NULL AND after.productno IS NOT NULL
       AND after.productname IS NOT NULL AND after.price IS NOT NULL AND after.quantity IS NOT NULL
       AND after.country IS NOT NULL AND after.country <> ''))),
files AS (SELECT p, f, row_number() OVER (ORDER BY p, f) AS i FROM (SELECT DISTINCT p, f FROM valid)),
vi AS (SELECT valid.*, files.i AS ci FROM valid JOIN files USING (p, f)),
upto AS (SELECT files.i, files.p, files.f, vi.* EXCLUDE (p, f) FROM files JOIN vi ON vi.ci <= files.i),
ranked AS (SELECT *, row_number() OVER (PARTITION BY i, key {RANK_ORDER}) AS rn FROM upto),
rep AS (SELECT i, after.productno AS productno, sum(after.quantity) AS q, sum(after.price * after.quantity) AS v
        FROM ranked WHERE rn = 1 AND op <> 'd' GROUP BY 1, 2),
pairs AS (SELECT files.i, files.p, files.f, prods.productno FROM files, (SELECT DISTINCT productno FROM rep) prods),
cmp AS (SELECT pairs.*, coalesce(now.q, 0) AS q, coalesce(now.v, 0) AS v,
               coalesce(before.q, 0) AS q0, coalesce(before.v, 0) AS v0
        FROM pairs LEFT JOIN rep now ON now.i = pairs.i AND now.productno = pairs.productno
        LEFT JOIN rep before ON before.i = pairs.i - 1 AND before.productno = pairs.productno)
SELECT f, p, productno, CAST(q AS BIGINT), v FROM cmp WHERE q <> q0 OR abs(v - v0) > 1e-6"""


def test_feed_matches_replay(spark, sf_small):
    got = sorted((r[0], r[1], r[2], r[3], round(r[4] or 0.0, 4)) for r in
                 stream_jobs.report_changes_feed(spark, sf_small).collect())
    con = duckdb.connect()
    for t in ("shop_changes", "capture_tables"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_small}/{t}.parquet')")
    exp = sorted((r[0], r[1], r[2], r[3], round(r[4], 4)) for r in con.execute(REPLAY_SQL).fetchall())
    assert len(got) == len(exp)
    assert got == exp
