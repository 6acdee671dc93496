"""Reference SQL (DuckDB dialect) for the replica and the reports over it.

These statements restate the change rules with explicit window ranking over
the raw landed envelopes, independently of the DataFrame operators, and are
used to test them. Tables are referred to by their input names.
"""

# Captured changes of included tables, flattened, with their validity.
CHANGES_CTE = """
inc AS (SELECT table_name FROM capture_tables WHERE included),
ch AS (
  SELECT coalesce(after.id, before.id) AS key, op, source.ts_ms AS ts, source.lsn AS lsn,
         after, EventEnqueuedUtcTime AS enq,
         CASE op WHEN 'd' THEN 4 WHEN 'u' THEN 3 WHEN 'c' THEN 2 WHEN 'r' THEN 1 ELSE 0 END AS oprank
  FROM shop_changes
  WHERE source.schema || '.' || source."table" IN (SELECT table_name FROM inc)
),
valid AS (
  SELECT * FROM ch
  WHERE op IS NOT NULL AND key IS NOT NULL AND ts IS NOT NULL
    AND (op = 'd' OR (after.transactionno IS NOT NULL AND after.date IS NOT NULL
         AND after.productno IS NOT NULL AND after.productname IS NOT NULL
         AND after.price IS NOT NULL AND after.quantity IS NOT NULL
         AND after.country IS NOT NULL AND after.country <> ''))
)"""

# Rank valid changes per key, greatest first, in the change order.
RANK_ORDER = """ORDER BY ts DESC, lsn DESC NULLS LAST, oprank DESC,
  after.id DESC NULLS LAST, after.transactionno DESC NULLS LAST, after.date DESC NULLS LAST,
  after.productno DESC NULLS LAST, after.productname DESC NULLS LAST, after.price DESC NULLS LAST,
  after.quantity DESC NULLS LAST, after.customerno DESC NULLS LAST, after.country DESC NULLS LAST"""


def winners_cte(where: str = "TRUE") -> str:
    """CHANGES_CTE plus the winner per key among valid changes matching `where`, and the silver rows."""
    return CHANGES_CTE + f""",
ranked AS (SELECT *, row_number() OVER (PARTITION BY key {RANK_ORDER}) AS rn FROM valid WHERE {where}),
winners AS (SELECT * FROM ranked WHERE rn = 1),
silver AS (
  SELECT CAST(key AS VARCHAR) AS id, after.transactionno AS transactionno, after.date AS date,
         after.productno AS productno, after.productname AS productname, after.price AS price,
         CAST(after.customerno AS VARCHAR) AS customerno, after.quantity AS quantity,
         after.country AS country, op
  FROM winners WHERE op <> 'd'
)"""


WINNERS_CTE = winners_cte()

SILVER_REPLICA_SQL = f"WITH {WINNERS_CTE} SELECT * FROM silver"

SALES_REPORT_SQL = f"""WITH {WINNERS_CTE}
SELECT productno, CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
       sum(price * quantity) AS total_sales_value
FROM silver GROUP BY productno"""

QUANTITY_BY_PRODUCT_SQL = f"""WITH {WINNERS_CTE}
SELECT productno, CAST(sum(quantity) AS BIGINT) AS total_quantity_sold FROM silver GROUP BY productno"""

SALES_REPORT_LITERAL_SQL = f"""WITH {CHANGES_CTE.replace("coalesce(after.id, before.id)", "after.id")},
lv AS (SELECT * FROM valid WHERE after IS NOT NULL AND after.transactionno IS NOT NULL
       AND after.date IS NOT NULL AND after.productno IS NOT NULL AND after.productname IS NOT NULL
       AND after.price IS NOT NULL AND after.quantity IS NOT NULL AND after.country IS NOT NULL
       AND after.country <> ''),
ranked AS (SELECT *, row_number() OVER (PARTITION BY key {RANK_ORDER}) AS rn FROM lv)
SELECT after.productno AS productno, CAST(sum(after.quantity) AS BIGINT) AS total_quantity_sold,
       sum(after.price * after.quantity) AS total_sales_value
FROM ranked WHERE rn = 1 GROUP BY after.productno"""

REPLICA_STATE_SQL = f"""WITH {WINNERS_CTE}
SELECT CAST(key AS VARCHAR) AS id, op = 'd' AS deleted, epoch_ms(ts) AS sequence, lsn, op,
       CASE WHEN op <> 'd' THEN after.transactionno END AS transactionno,
       CASE WHEN op <> 'd' THEN after.date END AS date,
       CASE WHEN op <> 'd' THEN after.productno END AS productno,
       CASE WHEN op <> 'd' THEN after.productname END AS productname,
       CASE WHEN op <> 'd' THEN after.price END AS price,
       CASE WHEN op <> 'd' THEN CAST(after.customerno AS VARCHAR) END AS customerno,
       CASE WHEN op <> 'd' THEN after.quantity END AS quantity,
       CASE WHEN op <> 'd' THEN after.country END AS country
FROM winners"""

SALES_BY_COUNTRY_SQL = f"""WITH {WINNERS_CTE}
SELECT country, count(*) AS live_rows, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       sum(price * quantity) AS total_sales_value FROM silver GROUP BY country"""

SALES_BY_CUSTOMER_SQL = f"""WITH {WINNERS_CTE}
SELECT customerno, count(DISTINCT transactionno) AS transactions,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       sum(price * quantity) AS total_sales_value FROM silver GROUP BY customerno"""

SALES_BY_TRANSACTION_SQL = f"""WITH {WINNERS_CTE}
SELECT transactionno, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       sum(price * quantity) AS total_sales_value FROM silver GROUP BY transactionno"""

MONTHLY_SALES_TREND_SQL = f"""WITH {WINNERS_CTE},
dated AS (SELECT *, CAST(date_trunc('month', coalesce(try_strptime(date, '%m/%d/%Y'), try_strptime(date, '%Y-%m-%d'))) AS DATE)
          AS month FROM silver),
firsts AS (SELECT customerno, min(month) AS month FROM dated WHERE customerno IS NOT NULL GROUP BY customerno)
SELECT d.month, count(DISTINCT transactionno) AS transactions, count(DISTINCT customerno) AS customers,
       (SELECT count(*) FROM firsts f WHERE f.month = d.month) AS new_customers,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, sum(price * quantity) AS total_sales_value
FROM dated d GROUP BY d.month"""

TOP_PRODUCTS_SQL = f"""WITH {WINNERS_CTE},
rep AS (SELECT productno, CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
               sum(price * quantity) AS v FROM silver GROUP BY productno)
SELECT CAST(row_number() OVER (ORDER BY v DESC, productno) AS INTEGER) AS rank, productno,
       total_quantity_sold, v AS total_sales_value
FROM rep ORDER BY v DESC, productno LIMIT 10"""


PUBLISH_LAYER_TABLES_SQL = """SELECT * FROM (VALUES
  ('bronze', 1, 'id', 'STRING', false), ('bronze', 2, 'transactionno', 'BIGINT', false),
  ('bronze', 3, 'date', 'STRING', false), ('bronze', 4, 'productno', 'BIGINT', false),
  ('bronze', 5, 'productname', 'STRING', false), ('bronze', 6, 'price', 'DOUBLE', false),
  ('bronze', 7, 'customerno', 'STRING', false), ('bronze', 8, 'quantity', 'BIGINT', false),
  ('bronze', 9, 'country', 'STRING', true), ('bronze', 10, 'op', 'STRING', false),
  ('bronze', 11, 'operation_date', 'TIMESTAMP', false), ('bronze', 12, 'EventEnqueuedUtcTime', 'STRING', false),
  ('bronze', 13, '_lsn', 'BIGINT', false),
  ('silver', 1, 'id', 'STRING', false), ('silver', 2, 'transactionno', 'BIGINT', false),
  ('silver', 3, 'date', 'STRING', false), ('silver', 4, 'productno', 'BIGINT', false),
  ('silver', 5, 'productname', 'STRING', false), ('silver', 6, 'price', 'DOUBLE', false),
  ('silver', 7, 'customerno', 'STRING', false), ('silver', 8, 'quantity', 'BIGINT', false),
  ('silver', 9, 'country', 'STRING', true), ('silver', 10, 'op', 'STRING', false),
  ('gold', 1, 'productno', 'BIGINT', false), ('gold', 2, 'total_quantity_sold', 'BIGINT', false),
  ('gold', 3, 'total_sales_value', 'DOUBLE', false)
) AS t(layer, position, column_name, data_type, is_partition)
WHERE (SELECT count(*) FROM capture_tables) >= 0"""

PRODUCT_NAME_VARIANTS_SQL = f"""WITH {WINNERS_CTE},
p AS (SELECT productno, count(DISTINCT productname) AS spellings,
        count(DISTINCT upper(trim(regexp_replace(productname, '\\s+', ' ', 'g')))) AS normalized
      FROM silver GROUP BY 1)
SELECT * FROM p WHERE spellings > 1"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""WITH {WINNERS_CTE},
items AS (SELECT DISTINCT transactionno, productno FROM silver),
held AS (SELECT productno, count(*) AS held FROM items GROUP BY 1),
pairs AS (SELECT a.productno, b.productno AS partner, count(*) AS baskets
          FROM items a JOIN items b ON a.transactionno = b.transactionno AND a.productno <> b.productno GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY productno ORDER BY baskets DESC, partner) AS rank FROM pairs)
SELECT productno, rank, partner, baskets, baskets / held AS share FROM r JOIN held USING (productno) WHERE rank <= 10"""

_COMPARED = ("transactionno", "date", "productno", "productname", "price", "quantity", "customerno", "country")

REPLICA_SOURCE_CHECK_SQL = f"""WITH {WINNERS_CTE},
kept AS (SELECT key AS id, after FROM winners WHERE op <> 'd'),
both_sides AS (
  SELECT coalesce(s.id, k.id) AS id, s.id IS NULL AS no_source, k.id IS NULL AS no_replica,
         list_filter([{", ".join(f"CASE WHEN s.{c} IS DISTINCT FROM k.after.{c} THEN '{c}' END" for c in _COMPARED)}],
                     lambda x: x IS NOT NULL) AS differing
  FROM source_rows_end s FULL JOIN kept k ON s.id = k.id
)
SELECT id, CASE WHEN no_replica THEN 'missing' WHEN no_source THEN 'extra' ELSE 'differs' END AS status,
       CASE WHEN NOT no_replica AND NOT no_source THEN differing END AS differing
FROM both_sides WHERE no_replica OR no_source OR len(differing) > 0"""
