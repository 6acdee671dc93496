"""Envelope operators: keep captured tables, flatten envelopes to the bronze columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.columns import change_key, epoch_ms_to_timestamp, source_table_name
from tideline.schemas import BRONZE_COLUMNS

def included_tables(capture_tables: DataFrame, column: str = "table_name") -> list[str]:
    """Names (or topics) of the tables on the capture include list.

    The list is connector configuration, one name per source table. It is fetched
    whole, whatever its length, so that the filter reaches the Parquet scan.
    """
    chosen = capture_tables.filter(F.col("included") & F.col(column).isNotNull()).select(column).distinct()
    return sorted(r[0] for r in chosen.collect())


def select_tables(
    changes: DataFrame, include: Iterable[str] | DataFrame, source: str = "source"
) -> DataFrame:
    """Keep changes whose `source.schema + '.' + source.table` is on the include list.

    With a list of names the test is a literal IN over nested columns, which
    Parquet can prune by; with a DataFrame of names (column `table_name`) it is
    a left-semi join, sized at run time by adaptive execution.
    """
    name = source_table_name(source)
    if isinstance(include, DataFrame):
        names = include.filter(F.col("included")).select(F.col("table_name").alias("_tbl"))
        return changes.join(names, name == F.col("_tbl"), "left_semi")
    names = list(include)
    if not names:
        return changes.limit(0)
    # The concatenation cannot be pushed into the scan; the plain IN tests on
    # the nested fields can, and they admit a superset of the exact test.
    schemas = sorted({n.split(".", 1)[0] for n in names if "." in n})
    tables = sorted({n.split(".", 1)[1] for n in names if "." in n})
    prefilter = F.col(f"{source}.schema").isin(schemas) & F.col(f"{source}.table").isin(tables)
    return changes.filter(prefilter & name.isin(names))


def bronze_columns(
    after: str = "after",
    before: str = "before",
    source: str = "source",
    delete_mode: str = "default",
) -> list[Column]:
    """Column expressions that flatten one envelope into the thirteen bronze columns."""
    a = after
    return [
        change_key(delete_mode, after, before).cast("string").alias("id"),
        F.col(f"{a}.transactionno").alias("transactionno"),
        F.col(f"{a}.date").alias("date"),
        F.col(f"{a}.productno").alias("productno"),
        F.col(f"{a}.productname").alias("productname"),
        F.col(f"{a}.price").alias("price"),
        F.col(f"{a}.customerno").cast("string").alias("customerno"),
        F.col(f"{a}.quantity").alias("quantity"),
        # Parquet partitioning reads an empty string back as null, so batch and
        # stream would disagree; an empty country is made null here.
        F.when(F.col(f"{a}.country") == "", F.lit(None).cast("string"))
        .otherwise(F.col(f"{a}.country"))
        .alias("country"),
        F.col("op").alias("op"),
        epoch_ms_to_timestamp(F.col(f"{source}.ts_ms")).alias("operation_date"),
        F.col("EventEnqueuedUtcTime").alias("EventEnqueuedUtcTime"),
        F.col(f"{source}.lsn").alias("_lsn"),
    ]


def flatten_envelope(changes: DataFrame, delete_mode: str = "default", *extra: str) -> DataFrame:
    """Lift the nested envelope into the bronze columns; `extra` columns are carried along."""
    cols = bronze_columns(delete_mode=delete_mode)
    out = changes.select(*cols, *[F.col(c) for c in extra])
    return out.select(*[c[0] for c in BRONZE_COLUMNS], *extra)


def exclude_columns(df: DataFrame, *cols: str) -> DataFrame:
    """Every column but the listed ones."""
    return df.drop(*cols)
