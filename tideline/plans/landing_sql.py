"""Reference SQL (DuckDB dialect) for the JSON landing jobs, using DuckDB's JSON functions."""

from tideline.plans.replica_sql import RANK_ORDER

# Records of landing lines, readable flag, and the fields the jobs use.
RECORDS_CTE = r"""
f AS (SELECT file_path, arg_min(text, line_no) AS first FROM landing_lines GROUP BY 1),
r AS (SELECT l.file_path, l.line_no,
        CASE WHEN f.first LIKE '[%' THEN regexp_replace(regexp_replace(l.text, '^\s*\[', ''), '[,\]]\s*$', '')
             ELSE l.text END AS rec
      FROM landing_lines l JOIN f USING (file_path) WHERE trim(l.text) <> ''),
p AS (SELECT *, coalesce(CASE WHEN json_valid(rec) THEN json_type(rec) = 'OBJECT' END, false) AS ok FROM r),
j AS (SELECT file_path, line_no, rec AS js FROM p WHERE ok)"""


def num(path: str, typ: str = "BIGINT") -> str:
    """A number field; text or other non-numbers read as null."""
    kinds = "('BIGINT','UBIGINT')" if typ == "BIGINT" else "('BIGINT','UBIGINT','DOUBLE')"
    return (f"CASE WHEN json_type(js, '$.{path}') IN {kinds} "
            f"THEN CAST(json_extract_string(js, '$.{path}') AS {typ}) END")


def txt(path: str) -> str:
    return f"json_extract_string(js, '$.{path}')"


def row(prefix: str) -> str:
    return (f"CASE WHEN json_type(js, '$.{prefix}') = 'OBJECT' THEN {{'id': {num(prefix + '.id')}, "
            f"'transactionno': {num(prefix + '.transactionno')}, 'date': {txt(prefix + '.date')}, "
            f"'productno': {num(prefix + '.productno')}, 'productname': {txt(prefix + '.productname')}, "
            f"'price': {num(prefix + '.price', 'DOUBLE')}, 'quantity': {num(prefix + '.quantity')}, "
            f"'customerno': {num(prefix + '.customerno')}, 'country': {txt(prefix + '.country')}, "
            f"'discount': {num(prefix + '.discount', 'DOUBLE')}}} END")


ENVELOPES_CTE = RECORDS_CTE + f""",
e AS (SELECT file_path, line_no, {txt('op')} AS op, {row('after')} AS after, {row('before')} AS before,
        {txt('source.schema')} AS src_schema, {txt('source.table')} AS src_table,
        {num('source.ts_ms')} AS ts, {num('source.lsn')} AS lsn,
        {txt('EventEnqueuedUtcTime')} AS enq, {txt('EventProcessedUtcTime')} AS processed
      FROM j)"""

SCAN_LANDING_JSON_SQL = f"""WITH {ENVELOPES_CTE}
SELECT file_path, line_no, op, coalesce(after.id, before.id) AS id, src_table AS source_table,
       ts AS source_ts_ms, lsn, after, enq AS EventEnqueuedUtcTime, processed AS EventProcessedUtcTime
FROM e"""

LANDING_PARSE_ERRORS_SQL = f"""WITH {RECORDS_CTE}
SELECT file_path, line_no, CASE WHEN NOT ok THEN 'not_json' ELSE 'no_op' END AS reason
FROM p WHERE NOT ok OR json_extract_string(rec, '$.op') IS NULL"""

EVOLVE_LANDING_SCHEMA_SQL = f"""WITH {ENVELOPES_CTE}
SELECT file_path, line_no, coalesce(after.id, before.id) AS id, after.discount AS after_discount,
       before.discount AS before_discount FROM e"""

INCLUDED_ENVELOPES = ENVELOPES_CTE + """,
ch AS (SELECT *, coalesce(after.id, before.id) AS key FROM e
       WHERE op IS NOT NULL AND src_schema || '.' || src_table IN
             (SELECT table_name FROM capture_tables WHERE included))"""

JSON_LANDING_TO_BRONZE_SQL = f"""WITH {INCLUDED_ENVELOPES}
SELECT CAST(key AS VARCHAR) AS id, after.transactionno AS transactionno, after.date AS date,
       after.productno AS productno, after.productname AS productname, after.price AS price,
       CAST(after.customerno AS VARCHAR) AS customerno, after.quantity AS quantity,
       CASE WHEN after.country = '' THEN NULL ELSE after.country END AS country, op,
       epoch_ms(ts) AS operation_date, enq AS EventEnqueuedUtcTime, lsn AS _lsn
FROM ch"""

# The newest valid change of each key.
JSON_WINNERS_CTE = f"""{INCLUDED_ENVELOPES},
v AS (SELECT *, CASE op WHEN 'd' THEN 4 WHEN 'u' THEN 3 WHEN 'c' THEN 2 WHEN 'r' THEN 1 ELSE 0 END AS oprank,
             struct_extract(after, 'id') AS aid
      FROM ch WHERE key IS NOT NULL AND ts IS NOT NULL
        AND (op = 'd' OR (after.transactionno IS NOT NULL AND after.date IS NOT NULL
             AND after.productno IS NOT NULL AND after.productname IS NOT NULL AND after.price IS NOT NULL
             AND after.quantity IS NOT NULL AND after.country IS NOT NULL AND after.country <> ''))),
w AS (SELECT *, row_number() OVER (PARTITION BY key {RANK_ORDER}) AS rn FROM v)"""

JSON_LANDING_SALES_REPORT_SQL = f"""WITH {JSON_WINNERS_CTE}
SELECT after.productno AS productno, CAST(sum(after.quantity) AS BIGINT) AS total_quantity_sold,
       sum(after.price * after.quantity) AS total_sales_value
FROM w WHERE rn = 1 AND op <> 'd' GROUP BY 1"""

CONTINUOUS_JSON_FLOW_SQL = f"""WITH {JSON_WINNERS_CTE}
SELECT CAST(key AS VARCHAR) AS id, after.transactionno AS transactionno, after.date AS date, after.productno AS productno,
       after.productname AS productname, after.price AS price, CAST(after.customerno AS VARCHAR) AS customerno,
       after.quantity AS quantity, after.country AS country, op
FROM w WHERE rn = 1 AND op <> 'd'"""

# Leaf values of every readable record: (file_path, line_no, path, JSON type).
LEAVES_CTE = RECORDS_CTE + """,
t AS (SELECT j.file_path, j.line_no, substr(jt.fullkey, 3) AS path, jt.type
      FROM j, json_tree(j.js) AS jt WHERE jt.fullkey <> '$' AND jt.type <> 'OBJECT')"""

INFER_LANDING_SCHEMA_SQL = f"""WITH {LEAVES_CTE},
k AS (SELECT path, bool_or(type IN ('VARCHAR', 'ARRAY')) AS s, bool_or(type = 'DOUBLE') AS d,
             bool_or(type IN ('BIGINT', 'UBIGINT')) AS i, bool_or(type = 'BOOLEAN') AS b
      FROM t GROUP BY path),
typed AS (SELECT path, CASE WHEN s THEN 'STRING' WHEN d THEN 'DOUBLE' WHEN i THEN 'BIGINT'
                            WHEN b THEN 'BOOLEAN' END AS type FROM k),
parents AS (SELECT DISTINCT regexp_extract(path, '^(.*)\\.[^.]+$', 1) AS parent FROM typed),
leaves AS (SELECT * FROM typed WHERE path NOT IN (SELECT parent FROM parents))
SELECT l.path, coalesce(l.type, CASE WHEN l.path LIKE '%.%' THEN a.type END, 'STRING') AS type
FROM leaves l LEFT JOIN leaves a ON a.path = 'after.' || regexp_replace(l.path, '^[^.]+\\.', '')"""

# Declared leaf types of the landing envelope.
DECLARED_LEAVES = (
    [(f"{side}.{name}", typ) for side in ("before", "after") for name, typ in (
        ("id", "BIGINT"), ("transactionno", "BIGINT"), ("date", "STRING"), ("productno", "BIGINT"),
        ("productname", "STRING"), ("price", "DOUBLE"), ("quantity", "BIGINT"), ("customerno", "BIGINT"),
        ("country", "STRING"))]
    + [(f"source.{name}", "STRING") for name in ("version", "connector", "name", "snapshot", "db", "schema", "table")]
    + [(f"source.{name}", "BIGINT") for name in ("ts_ms", "txId", "lsn", "xmin")]
    + [("op", "STRING"), ("transaction", "STRING"), ("EventProcessedUtcTime", "STRING"),
       ("EventEnqueuedUtcTime", "STRING"), ("ts_ms", "BIGINT"), ("PartitionId", "BIGINT")]
)

SCHEMA_DRIFT_SQL = f"""WITH {LEAVES_CTE},
decl(path, dtype) AS (VALUES {", ".join(f"('{p}', '{t}')" for p, t in DECLARED_LEAVES)}),
x AS (SELECT t.file_path, t.path, CASE
        WHEN decl.dtype IS NULL AND NOT (t.path IN ('before', 'after', 'source') AND t.type = 'NULL') THEN 'new_field'
        WHEN decl.dtype IN ('BIGINT', 'DOUBLE') AND t.type = 'VARCHAR' THEN 'type_mismatch'
        WHEN decl.dtype = 'STRING' AND t.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'type_mismatch' END AS issue
      FROM t LEFT JOIN decl ON decl.path = t.path)
SELECT file_path, path, issue, count(*) AS records FROM x WHERE issue IS NOT NULL GROUP BY 1, 2, 3"""
