"""Reference SQL (DuckDB dialect) for the streaming and message-topic jobs.

Streaming jobs are checked against the batch statement of what they must
store once all input is processed.
"""

from tideline.plans.landing_sql import num, row, txt
from tideline.plans.replica_sql import RANK_ORDER, SALES_REPORT_SQL, SILVER_REPLICA_SQL, winners_cte

CDC_SALES_REPORT_STREAM_SQL = SALES_REPORT_SQL
SILVER_REPLICA_STREAM_SQL = SILVER_REPLICA_SQL
FULL_REFRESH_REBUILD_SQL = SILVER_REPLICA_SQL

INCLUDED = """source.schema || '.' || source."table" IN
  (SELECT table_name FROM capture_tables WHERE included)"""

LANDING_TO_BRONZE_SQL = f"""SELECT CAST(coalesce(after.id, before.id) AS VARCHAR) AS id,
  after.transactionno AS transactionno, after.date AS date, after.productno AS productno,
  after.productname AS productname, after.price AS price, CAST(after.customerno AS VARCHAR) AS customerno,
  after.quantity AS quantity, CASE WHEN after.country = '' THEN NULL ELSE after.country END AS country,
  op, epoch_ms(source.ts_ms) AS operation_date, EventEnqueuedUtcTime, source.lsn AS _lsn
FROM shop_changes WHERE {INCLUDED}"""

CHANGES_PER_HOUR_SQL = f"""SELECT date_trunc('hour', epoch_ms(source.ts_ms)) AS window_start, op, count(*) AS changes
FROM shop_changes WHERE {INCLUDED} AND source.ts_ms IS NOT NULL GROUP BY 1, 2"""

# Topic records decoded: key id, readable flag and the parsed value fields.
DECODED_CTE = """
m AS (SELECT *, decode(key) AS k, decode(value) AS js FROM shop_messages),
d AS (SELECT *, coalesce(CASE WHEN js IS NOT NULL AND json_valid(js) THEN json_type(js) = 'OBJECT' END, false) AS ok,
        CASE WHEN k IS NOT NULL AND json_valid(k) AND json_type(k) = 'OBJECT'
             THEN CASE WHEN json_type(k, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(k, '$.id') AS BIGINT) END
        END AS key_id
      FROM m)"""


def _parsed(expr: str) -> str:
    return f"CASE WHEN ok THEN {expr} END"


DECODE_MESSAGES_SQL = f"""WITH {DECODED_CTE}
SELECT topic, partition, "offset", timestamp AS enqueued, key_id,
  {_parsed(txt('op'))} AS op, {_parsed(txt('source.table'))} AS source_table,
  {_parsed(num('source.ts_ms'))} AS source_ts_ms, {_parsed(num('source.lsn'))} AS lsn,
  {_parsed(row('after'))} AS after, {_parsed(row('before'))} AS before
FROM d"""

SPLIT_NON_CHANGES_SQL = f"""WITH {DECODED_CTE},
r AS (SELECT topic, partition, "offset",
  CASE WHEN starts_with(topic, '__capture-heartbeat.') THEN 'heartbeat'
       WHEN value IS NULL THEN 'tombstone'
       WHEN NOT ok THEN 'unreadable'
       WHEN {_parsed(txt('op'))} IS NULL THEN 'no_op' END AS reason FROM d)
SELECT * FROM r WHERE reason IS NOT NULL"""

COMPACT_CHANGELOG_SQL = """WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY topic, key ORDER BY "offset" DESC, partition DESC) AS rn
  FROM shop_messages WHERE key IS NOT NULL)
SELECT topic, decode(key) AS key_text, "offset", decode(value) AS value_text
FROM r WHERE rn = 1 AND value IS NOT NULL"""

OFFSET_GAP_AUDIT_SQL = """SELECT topic, partition, min("offset") AS first_offset, max("offset") AS last_offset,
  count(*) AS records, max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
FROM shop_messages GROUP BY 1, 2"""

HEARTBEAT_GAPS_SQL = f"""WITH {DECODED_CTE},
h AS (SELECT DISTINCT CASE WHEN ok AND json_type(js, '$.ts_ms') IN ('BIGINT', 'UBIGINT')
                           THEN CAST(json_extract_string(js, '$.ts_ms') AS BIGINT) END AS t
      FROM d WHERE starts_with(topic, '__capture-heartbeat.')),
p AS (SELECT t, lag(t) OVER (ORDER BY t) AS prev FROM h WHERE t IS NOT NULL)
SELECT epoch_ms(prev) AS gap_start, epoch_ms(t) AS gap_end, t - prev AS gap_ms FROM p WHERE t - prev > 15000"""

MESSAGES_TO_REPLICA_SQL = f"""WITH {DECODED_CTE},
e AS (SELECT {txt('op')} AS op, {row('after')} AS after, {row('before')} AS before,
        {num('source.ts_ms')} AS ts, {num('source.lsn')} AS lsn
      FROM d WHERE ok AND topic IN (SELECT topic FROM capture_tables WHERE included)
        AND NOT starts_with(topic, '__capture-heartbeat.')),
v AS (SELECT *, coalesce(after.id, before.id) AS key,
        CASE op WHEN 'd' THEN 4 WHEN 'u' THEN 3 WHEN 'c' THEN 2 WHEN 'r' THEN 1 ELSE 0 END AS oprank
      FROM e WHERE op IS NOT NULL),
valid AS (SELECT * FROM v WHERE key IS NOT NULL AND ts IS NOT NULL
        AND (op = 'd' OR (after.transactionno IS NOT NULL AND after.date IS NOT NULL
             AND after.productno IS NOT NULL AND after.productname IS NOT NULL AND after.price IS NOT NULL
             AND after.quantity IS NOT NULL AND after.country IS NOT NULL AND after.country <> ''))),
w AS (SELECT *, row_number() OVER (PARTITION BY key {RANK_ORDER}) AS rn FROM valid)
SELECT CAST(key AS VARCHAR) AS id, after.transactionno AS transactionno, after.date AS date,
       after.productno AS productno, after.productname AS productname, after.price AS price,
       CAST(after.customerno AS VARCHAR) AS customerno, after.quantity AS quantity, after.country AS country, op
FROM w WHERE rn = 1 AND op <> 'd'"""

REPLICATE_ALL_INCLUDED_TABLES_SQL = f"""WITH s AS ({SILVER_REPLICA_SQL})
SELECT 'public.order_lines' AS table_name, '{{"id":' || id || '}}' AS key, transactionno, date, productno,
       productname, price, customerno, quantity, country, op, NULL AS problem FROM s
UNION ALL BY NAME SELECT table_name, 'no key columns' AS problem FROM capture_tables
WHERE included AND coalesce(len(key_columns), 0) = 0
UNION ALL BY NAME SELECT table_name, 'its rows lack key columns' AS problem FROM capture_tables
WHERE included AND len(key_columns) > 0 AND NOT list_has_all(['id', 'transactionno', 'date', 'productno',
  'productname', 'price', 'quantity', 'customerno', 'country'], key_columns)"""

COMPACTED_MESSAGES = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY topic, key
      ORDER BY "offset" DESC, partition DESC) AS rn FROM shop_messages WHERE key IS NOT NULL)
    WHERE rn = 1 AND value IS NOT NULL)"""

COMPACTION_REPLAY_AUDIT_SQL = f"""WITH full_r AS ({MESSAGES_TO_REPLICA_SQL}),
comp_r AS ({MESSAGES_TO_REPLICA_SQL.replace("FROM shop_messages)", "FROM " + COMPACTED_MESSAGES + " cm)", 1)}),
j AS (SELECT coalesce(f.id, c.id) AS id, f.id IS NOT NULL AS hf, c.id IS NOT NULL AS hc,
        (f.transactionno, f.date, f.productno, f.productname, f.price, f.customerno, f.quantity, f.country, f.op)
        IS NOT DISTINCT FROM
        (c.transactionno, c.date, c.productno, c.productname, c.price, c.customerno, c.quantity, c.country, c.op) AS same
      FROM full_r f FULL OUTER JOIN comp_r c ON f.id = c.id)
SELECT id, CASE WHEN NOT hc THEN 'lost' WHEN NOT hf THEN 'revived' ELSE 'stale' END AS status
FROM j WHERE NOT hc OR NOT hf OR NOT same"""

# Chunk rows count as snapshot reads at their chunk's low mark.
BACKFILL_RUNNING_REPLICA_SQL = "WITH " + winners_cte().replace(
    "FROM shop_changes\n  WHERE",
    """FROM (SELECT before, after, source, op, EventEnqueuedUtcTime FROM shop_changes UNION ALL
        SELECT NULL, {'id': id, 'transactionno': transactionno, 'date': date, 'productno': productno,
         'productname': productname, 'price': price, 'quantity': quantity, 'customerno': customerno,
         'country': country},
         {'version': NULL, 'connector': NULL, 'name': NULL, 'ts_ms': low_ts_ms, 'snapshot': 'true',
          'db': NULL, 'schema': 'public', 'table': 'order_lines', 'txId': NULL, 'lsn': low_lsn, 'xmin': NULL},
         'r', NULL FROM table_chunks) sc
  WHERE""",
) + " SELECT * FROM silver"

CONSISTENT_CUT_REPLICAS_SQL = """WITH ch AS (
  SELECT t.table_name, t.key_columns, c.PartitionId, c.op, c.source.ts_ms AS ts, c.source.lsn AS lsn, c.after,
         coalesce(c.after, c.before) AS image
  FROM db_changes c JOIN db_tables t ON c.source.schema || '.' || c.source."table" = t.table_name
  WHERE t.included AND len(t.key_columns) > 0 AND c.source.ts_ms IS NOT NULL),
cut AS (SELECT min(ts) AS ts FROM (SELECT max(ts) AS ts FROM ch GROUP BY table_name, PartitionId)),
usable AS (
  SELECT *, list_transform(key_columns, lambda k: json_extract_string(image, '$."' || k || '"')) AS key
  FROM ch WHERE ts <= (SELECT ts FROM cut) AND op IS NOT NULL AND json_valid(image)
    AND (op = 'd' OR json_type(CASE WHEN json_valid(after) THEN after END) = 'OBJECT')),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, key ORDER BY ts DESC, lsn DESC NULLS LAST,
    CASE op WHEN 'd' THEN 4 WHEN 'u' THEN 3 WHEN 'c' THEN 2 WHEN 'r' THEN 1 ELSE 0 END DESC, after DESC NULLS LAST) AS n
  FROM usable WHERE len(list_filter(key, lambda v: v IS NULL)) = 0)
SELECT table_name, key, after AS "row", make_timestamp((SELECT ts FROM cut) * 1000) AS cut FROM ranked WHERE n = 1 AND op <> 'd'"""
