"""Reference SQL (DuckDB dialect) for the audit jobs."""

from tideline.plans.replica_sql import CHANGES_CTE, winners_cte

INCLUDED = """source.schema || '.' || source."table" IN
  (SELECT table_name FROM capture_tables WHERE included)"""

MOST_CHANGED_ROWS_SQL = f"""WITH c AS (
  SELECT coalesce(after.id, before.id) AS key, count(*) AS changes FROM shop_changes
  WHERE {INCLUDED} AND coalesce(after.id, before.id) IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY changes DESC, key) AS INTEGER) AS rank,
       CAST(key AS VARCHAR) AS id, changes
FROM c ORDER BY changes DESC, key LIMIT 20"""

SEQUENCE_TIES_SQL = f"""WITH {winners_cte()},
combos AS (SELECT key, ts, count(*) AS tied FROM (SELECT DISTINCT key, ts, op, lsn, after FROM valid) GROUP BY key, ts)
SELECT CAST(w.key AS VARCHAR) AS id, w.op AS winner_op, w.lsn AS winner_lsn, c.tied
FROM winners w JOIN combos c ON c.key = w.key AND c.ts = w.ts WHERE c.tied > 1"""

LATE_ARRIVALS_SQL = f"""WITH {CHANGES_CTE},
g AS (SELECT key, ts, lsn, oprank, after, min(enq) AS menq FROM valid GROUP BY ALL),
s AS (SELECT v.ts, v.enq, (SELECT min(g.menq) FROM g WHERE g.key = v.key AND (
        g.ts > v.ts OR (g.ts = v.ts AND (coalesce(g.lsn, -9223372036854775808) > coalesce(v.lsn, -9223372036854775808)
          OR (g.lsn IS NOT DISTINCT FROM v.lsn AND (g.oprank > v.oprank
             OR (g.oprank = v.oprank AND g.after IS DISTINCT FROM v.after AND g.after > v.after))))))
      ) AS later_min FROM valid v)
SELECT CAST(epoch_ms(ts) AS DATE) AS day, count(*) AS changes,
       count(*) FILTER (WHERE later_min IS NOT NULL AND enq > later_min) AS late
FROM s GROUP BY 1"""

DEDUPLICATE_ENVELOPES_SQL = """SELECT coalesce(after.id, before.id) AS id, op, source."table" AS source_table,
  source.ts_ms AS source_ts_ms, source.lsn AS lsn, min(EventEnqueuedUtcTime) AS first_enqueued,
  count(*) AS copies
FROM shop_changes GROUP BY before, after, source, op"""

CHANGES_BY_TABLE_AND_OP_SQL = """SELECT source."table" AS source_table, op, count(*) AS changes,
  count(DISTINCT coalesce(after.id, before.id)) AS keys FROM shop_changes GROUP BY 1, 2"""

LATENCY_CTE = """lat AS (
  SELECT epoch_ms(source.ts_ms) AS commit,
    (epoch_us(strptime(substr(EventEnqueuedUtcTime, 1, 26), '%Y-%m-%dT%H:%M:%S.%f')) - source.ts_ms * 1000) / 1000.0 AS enqueue_ms,
    (epoch_us(strptime(substr(EventProcessedUtcTime, 1, 26), '%Y-%m-%dT%H:%M:%S.%f'))
     - epoch_us(strptime(substr(EventEnqueuedUtcTime, 1, 26), '%Y-%m-%dT%H:%M:%S.%f'))) / 1000.0 AS landing_ms
  FROM shop_changes WHERE source.ts_ms IS NOT NULL)"""

CAPTURE_LATENCY_SQL = f"""WITH {LATENCY_CTE}
SELECT date_trunc('hour', commit) AS hour, count(*) AS changes, avg(enqueue_ms) AS avg_enqueue_ms,
  max(enqueue_ms) AS max_enqueue_ms, avg(landing_ms) AS avg_landing_ms, max(landing_ms) AS max_landing_ms
FROM lat GROUP BY 1"""

LANDING_INVENTORY_SQL = """SELECT landing_file, count(*) AS envelopes, min(EventEnqueuedUtcTime) AS first_enqueued,
  max(EventEnqueuedUtcTime) AS last_enqueued, max(EventProcessedUtcTime) AS processed
FROM shop_changes GROUP BY landing_file"""

RULES_CTE = f"""{CHANGES_CTE},
rules AS (
  SELECT ch.*, [
    CASE WHEN op IS NULL THEN 'valid_op' END,
    CASE WHEN ts IS NULL THEN 'valid_sequence' END,
    CASE WHEN key IS NULL THEN 'valid_id' END,
    CASE WHEN op IS DISTINCT FROM 'd' AND after.transactionno IS NULL THEN 'valid_transactionno' END,
    CASE WHEN op IS DISTINCT FROM 'd' AND after.date IS NULL THEN 'valid_date' END,
    CASE WHEN op IS DISTINCT FROM 'd' AND after.productno IS NULL THEN 'valid_productno' END,
    CASE WHEN op IS DISTINCT FROM 'd' AND after.productname IS NULL THEN 'valid_productname' END,
    CASE WHEN op IS DISTINCT FROM 'd' AND after.price IS NULL THEN 'valid_price' END,
    CASE WHEN op IS DISTINCT FROM 'd' AND after.quantity IS NULL THEN 'valid_quantity' END,
    CASE WHEN op IS DISTINCT FROM 'd' AND (after.country IS NULL OR after.country = '') THEN 'valid_country' END
  ] AS checks FROM ch)"""

EXPECTATION_REPORT_SQL = f"""WITH {RULES_CTE},
names AS (SELECT unnest(['valid_op','valid_sequence','valid_id','valid_transactionno','valid_date',
  'valid_productno','valid_productname','valid_price','valid_quantity','valid_country']) AS rule)
SELECT rule, (SELECT count(*) FROM rules) AS checked,
  (SELECT count(*) FROM rules WHERE list_contains(checks, names.rule)) AS failed,
  (SELECT count(*) FROM rules WHERE len(list_filter(checks, lambda x: x IS NOT NULL)) > 0) AS rejected
FROM names"""

QUARANTINE_SQL = f"""WITH {RULES_CTE.replace("after, EventEnqueuedUtcTime AS enq,", "after, EventEnqueuedUtcTime AS enq, landing_file,")}
SELECT landing_file, CAST(key AS VARCHAR) AS id, op, ts AS source_ts_ms, lsn,
       list_filter(checks, lambda x: x IS NOT NULL) AS failed_rules
FROM rules WHERE len(list_filter(checks, lambda x: x IS NOT NULL)) > 0"""

SELECT_TABLES_SQL = f"""SELECT coalesce(after.id, before.id) AS id, op, source."table" AS source_table,
  source.ts_ms AS source_ts_ms, source.lsn AS lsn, landing_file FROM shop_changes WHERE {INCLUDED}"""

SNAPSHOT_TO_CHANGES_SQL = """SELECT id, 'r' AS op, NULL AS before,
  {'id': id, 'transactionno': transactionno, 'date': date, 'productno': productno,
   'productname': productname, 'price': price, 'quantity': quantity, 'customerno': customerno,
   'country': country} AS after,
  1748736000000 AS source_ts_ms, 'order_lines' AS source_table FROM source_rows"""

SNAPSHOT_THEN_CHANGES_SQL = winners_cte().replace(
    "FROM shop_changes\n  WHERE",
    """FROM (SELECT before, after, source, op, EventEnqueuedUtcTime FROM shop_changes UNION ALL
        SELECT NULL, {'id': id, 'transactionno': transactionno, 'date': date, 'productno': productno,
         'productname': productname, 'price': price, 'quantity': quantity, 'customerno': customerno,
         'country': country},
         {'version': NULL, 'connector': NULL, 'name': NULL, 'ts_ms': 1748736000000, 'snapshot': 'true',
          'db': NULL, 'schema': 'public', 'table': 'order_lines', 'txId': NULL, 'lsn': NULL, 'xmin': NULL},
         'r', NULL FROM source_rows) sc
  WHERE""",
)
SNAPSHOT_THEN_CHANGES_SQL = f"WITH {SNAPSHOT_THEN_CHANGES_SQL} SELECT * FROM silver"

SNAPSHOT_COMPLETENESS_SQL = f"""WITH reads AS (
  SELECT DISTINCT after.id AS id, after AS a FROM shop_changes
  WHERE op = 'r' AND {INCLUDED} AND after.id IS NOT NULL),
src AS (SELECT id, {{'id': id, 'transactionno': transactionno, 'date': date, 'productno': productno,
   'productname': productname, 'price': price, 'quantity': quantity, 'customerno': customerno,
   'country': country}} AS s FROM source_rows),
j AS (SELECT coalesce(src.id, reads.id) AS id, src.s, reads.a FROM src FULL OUTER JOIN reads ON src.id = reads.id),
g AS (SELECT id, bool_or(s IS NOT NULL) AS hs, bool_or(a IS NOT NULL) AS hr,
             bool_or(a IS NOT DISTINCT FROM s) AS m FROM j GROUP BY id)
SELECT id, CASE WHEN NOT hr THEN 'missing' WHEN NOT hs THEN 'unknown' WHEN NOT m THEN 'differs' END AS status
FROM g WHERE NOT hr OR NOT hs OR NOT m"""

REJECTED_CHANGES_BY_FILE_SQL = f"""WITH {RULES_CTE.replace("after, EventEnqueuedUtcTime AS enq,", "after, EventEnqueuedUtcTime AS enq, landing_file,")},
f AS (SELECT landing_file, unnest(list_filter(checks, lambda x: x IS NOT NULL)) AS rule FROM rules)
SELECT landing_file, rule, count(*) AS rejected FROM f GROUP BY 1, 2"""
