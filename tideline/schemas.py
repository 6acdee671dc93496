"""Declared schemas of the change envelope and of the bronze, silver and gold tables.

Landing files are never read with a per-file guessed schema: every reader in
this package passes one of the schemas below, so a file with a missing or
extra field cannot change the column types of a running stream.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Row image of the captured source table, in the connector's field order.
ROW_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("id", T.LongType()),
    ("transactionno", T.LongType()),
    ("date", T.StringType()),
    ("productno", T.LongType()),
    ("productname", T.StringType()),
    ("price", T.DoubleType()),
    ("quantity", T.LongType()),
    ("customerno", T.LongType()),
    ("country", T.StringType()),
)
ROW_FIELD_NAMES: tuple[str, ...] = tuple(name for name, _ in ROW_FIELDS)

ROW_TYPE = T.StructType([T.StructField(n, t) for n, t in ROW_FIELDS])

# Row image once the source table gained the optional `discount` column.
ROW_TYPE_WITH_DISCOUNT = T.StructType(
    [T.StructField(n, t) for n, t in ROW_FIELDS] + [T.StructField("discount", T.DoubleType())]
)

SOURCE_TYPE = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("connector", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("snapshot", T.StringType()),
        T.StructField("db", T.StringType()),
        T.StructField("schema", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("txId", T.LongType()),
        T.StructField("lsn", T.LongType()),
        T.StructField("xmin", T.LongType()),
    ]
)

# Fields the landing job adds to every envelope.
LANDING_FIELDS = (
    T.StructField("EventProcessedUtcTime", T.StringType()),
    T.StructField("PartitionId", T.LongType()),
    T.StructField("EventEnqueuedUtcTime", T.StringType()),
)


def envelope_schema(row_type: T.StructType = ROW_TYPE, landed: bool = True) -> T.StructType:
    """The change envelope: row images, origin metadata, operation and, when landed, transport fields."""
    fields = [
        T.StructField("before", row_type),
        T.StructField("after", row_type),
        T.StructField("source", SOURCE_TYPE),
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("transaction", T.StringType()),
    ]
    if landed:
        fields.extend(LANDING_FIELDS)
    return T.StructType(fields)


# Envelopes as landed in Parquet, plus the path of the landing file that held them.
LANDED_ENVELOPE_SCHEMA = T.StructType(
    envelope_schema().fields + [T.StructField("landing_file", T.StringType())]
)

# Message value on the change topic (no transport fields), and a landed JSON record.
MESSAGE_VALUE_SCHEMA = envelope_schema(ROW_TYPE_WITH_DISCOUNT, landed=False)
JSON_LANDING_SCHEMA = envelope_schema(ROW_TYPE_WITH_DISCOUNT, landed=True)

# Columns of the bronze table: (name, type, comment). Bronze and the validated
# stream share them; silver keeps the first ten.
BRONZE_COLUMNS: tuple[tuple[str, T.DataType, str], ...] = (
    ("id", T.StringType(), "Primary key of the source row, as decimal text"),
    ("transactionno", T.LongType(), "Transaction (invoice) number"),
    ("date", T.StringType(), "Transaction date as written by the source, unparsed"),
    ("productno", T.LongType(), "Product number"),
    ("productname", T.StringType(), "Product name as stored by the source"),
    ("price", T.DoubleType(), "Unit price in pounds sterling"),
    ("customerno", T.StringType(), "Customer number as decimal text; null for guests"),
    ("quantity", T.LongType(), "Units on the line; negative for returns"),
    ("country", T.StringType(), "Country of the customer; the layout column"),
    ("op", T.StringType(), "Change operation: r snapshot read, c create, u update, d delete"),
    ("operation_date", T.TimestampType(), "Commit time of the change at the source (UTC)"),
    ("EventEnqueuedUtcTime", T.StringType(), "Time the change message was enqueued (ISO-8601 UTC)"),
    ("_lsn", T.LongType(), "Log position of the change at the source; breaks commit-time ties"),
)
BRONZE_COLUMN_NAMES = tuple(c[0] for c in BRONZE_COLUMNS)
SILVER_COLUMNS = BRONZE_COLUMNS[:10]
SILVER_COLUMN_NAMES = tuple(c[0] for c in SILVER_COLUMNS)

GOLD_COLUMNS: tuple[tuple[str, T.DataType, str], ...] = (
    ("productno", T.LongType(), "Product number"),
    ("total_quantity_sold", T.LongType(), "Net units over the live replica rows of the product"),
    ("total_sales_value", T.DoubleType(), "Net value, sum of price times quantity"),
)

BRONZE_COMMENT = "Append-only history of captured changes, one row per change"
SILVER_COMMENT = "Current replica of the source table, one row per live key"
GOLD_COMMENT = "Units and sales value per product over the current replica"


def struct_of(columns) -> T.StructType:
    """A StructType from (name, type, comment) triples, with the comment kept as field metadata."""
    return T.StructType(
        [T.StructField(n, t, True, {"comment": c}) for n, t, c in columns]
    )


BRONZE_SCHEMA = struct_of(BRONZE_COLUMNS)
SILVER_SCHEMA = struct_of(SILVER_COLUMNS)
GOLD_SCHEMA = struct_of(GOLD_COLUMNS)
