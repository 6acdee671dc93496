"""Reference SQL (DuckDB dialect) for the history jobs, restated with explicit windows."""

from tideline.plans.replica_sql import CHANGES_CTE, RANK_ORDER, winners_cte

# Instants of the history jobs' default parameters, in epoch milliseconds (UTC).
MS_2025_06_05 = 1749081600000
MS_2025_06_08 = 1749340800000
MS_2025_06_10 = 1749513600000
MS_2025_06_12 = 1749686400000

REPLICA_AS_OF_SQL = f"WITH {winners_cte(f'ts <= {MS_2025_06_08}')} SELECT * FROM silver"

SALES_REPORT_AS_OF_SQL = f"""WITH {winners_cte(f'ts <= {MS_2025_06_08}')}
SELECT productno, CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
       sum(price * quantity) AS total_sales_value FROM silver GROUP BY productno"""

ASC_ORDER = RANK_ORDER.replace(" DESC NULLS LAST", " ASC NULLS FIRST").replace(" DESC", " ASC")

ROW_HISTORY_SQL = f"""WITH {CHANGES_CTE},
d AS (SELECT DISTINCT key, op, ts, lsn, oprank, after FROM valid)
SELECT CAST(key AS VARCHAR) AS id,
       CAST(row_number() OVER (PARTITION BY key {ASC_ORDER}) AS INTEGER) AS version,
       op, epoch_ms(ts) AS valid_from,
       lead(epoch_ms(ts)) OVER (PARTITION BY key {ASC_ORDER}) AS valid_to,
       after.transactionno AS transactionno, after.date AS date, after.productno AS productno,
       after.productname AS productname, after.price AS price,
       CAST(after.customerno AS VARCHAR) AS customerno, after.quantity AS quantity,
       after.country AS country
FROM d"""

NET_CHANGES_BETWEEN_SQL = f"""WITH {CHANGES_CTE},
r1 AS (SELECT *, row_number() OVER (PARTITION BY key {RANK_ORDER}) AS rn FROM valid WHERE ts <= {MS_2025_06_05}),
r2 AS (SELECT *, row_number() OVER (PARTITION BY key {RANK_ORDER}) AS rn FROM valid WHERE ts <= {MS_2025_06_10}),
w1 AS (SELECT key, after FROM r1 WHERE rn = 1 AND op <> 'd'),
w2 AS (SELECT key, after FROM r2 WHERE rn = 1 AND op <> 'd'),
j AS (SELECT coalesce(w1.key, w2.key) AS key, w1.after AS a1, w2.after AS a2,
             w1.key IS NOT NULL AS l1, w2.key IS NOT NULL AS l2
      FROM w1 FULL OUTER JOIN w2 ON w1.key = w2.key),
c AS (SELECT *, CASE WHEN l2 AND NOT l1 THEN 'insert' WHEN l1 AND NOT l2 THEN 'delete'
                     WHEN a1 IS DISTINCT FROM a2 THEN 'update' END AS change FROM j)
SELECT CAST(key AS VARCHAR) AS id, change, a2.transactionno AS transactionno, a2.date AS date,
       a2.productno AS productno, a2.productname AS productname, a2.price AS price,
       CAST(a2.customerno AS VARCHAR) AS customerno, a2.quantity AS quantity, a2.country AS country
FROM c WHERE change IS NOT NULL"""

LIVE_ROWS_BY_DAY_SQL = f"""WITH {CHANGES_CTE},
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-06-01', DATE '2025-06-15', INTERVAL 1 DAY) t(d)),
dv AS (SELECT days.day, valid.* FROM days JOIN valid
       ON valid.ts < epoch_ms(CAST(days.day + INTERVAL 1 DAY AS TIMESTAMP))),
r AS (SELECT *, row_number() OVER (PARTITION BY day, key {RANK_ORDER}) AS rn FROM dv)
SELECT days.day, count(r.key) AS live_rows, CAST(coalesce(sum(r.after.quantity), 0) AS BIGINT) AS total_quantity
FROM days LEFT JOIN r ON r.day = days.day AND r.rn = 1 AND r.op <> 'd'
GROUP BY days.day"""

SILVER_CHANGED_SINCE_SQL = f"""WITH {winners_cte()}
SELECT CAST(key AS VARCHAR) AS id, op = 'd' AS deleted, epoch_ms(ts) AS operation_date,
       CASE WHEN op <> 'd' THEN after.transactionno END AS transactionno,
       CASE WHEN op <> 'd' THEN after.date END AS date,
       CASE WHEN op <> 'd' THEN after.productno END AS productno,
       CASE WHEN op <> 'd' THEN after.productname END AS productname,
       CASE WHEN op <> 'd' THEN after.price END AS price,
       CASE WHEN op <> 'd' THEN CAST(after.customerno AS VARCHAR) END AS customerno,
       CASE WHEN op <> 'd' THEN after.quantity END AS quantity,
       CASE WHEN op <> 'd' THEN after.country END AS country
FROM winners WHERE ts >= {MS_2025_06_12}"""

PURGE_TOMBSTONES_SQL = f"""WITH {winners_cte()}
SELECT CAST(key AS VARCHAR) AS id, op = 'd' AS deleted, epoch_ms(ts) AS sequence, lsn
FROM winners WHERE op <> 'd' OR ts >= {MS_2025_06_10}"""

# Changes before the cut decide which keys are forgotten; a forgotten key goes on with later arrivals only.
PURGE_RUNNING_REPLICA_SQL = f"""WITH {CHANGES_CTE.replace("SELECT coalesce", "SELECT EventProcessedUtcTime < '2025-06-10' AS early, coalesce")},
first_part AS (SELECT *, row_number() OVER (PARTITION BY key {RANK_ORDER}) AS rn FROM valid WHERE early),
forgotten AS (SELECT key FROM first_part WHERE rn = 1 AND op = 'd' AND ts < epoch_ms(TIMESTAMP '2025-06-09')),
r AS (SELECT *, row_number() OVER (PARTITION BY key {RANK_ORDER}) AS rn FROM valid
      WHERE NOT (early AND key IN (SELECT key FROM forgotten)))
SELECT CAST(key AS VARCHAR) AS id, op = 'd' AS deleted, epoch_ms(ts) AS sequence, lsn FROM r WHERE rn = 1"""

TABLE_SCHEMA_HISTORY_SQL = """WITH ch AS (
  SELECT source.schema || '.' || source."table" AS table_name, source.ts_ms AS ts, after FROM db_changes
  WHERE source.schema || '.' || source."table" IN (SELECT table_name FROM db_tables WHERE included)
    AND source.ts_ms IS NOT NULL AND json_valid(after)),
fields AS (SELECT table_name, ts, j.key AS column_name, j.type FROM ch, json_each(ch.after) AS j WHERE json_type(after) = 'OBJECT')
SELECT table_name, column_name,
       CASE WHEN type IN ('UBIGINT', 'BIGINT', 'HUGEINT') THEN 'BIGINT' WHEN type = 'VARCHAR' THEN 'STRING'
            WHEN type IN ('OBJECT', 'ARRAY') THEN 'NESTED' ELSE type END AS type,
       epoch_ms(min(ts)) AS first_seen, epoch_ms(max(ts)) AS last_seen, count(*) AS changes
FROM fields GROUP BY ALL"""
