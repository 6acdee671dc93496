"""Aggregate reports over the current replica.

All are one hash aggregation with partial sums on the map side, so the
shuffle carries one row per group per task whatever the skew of the group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.columns import line_value


def quantity_by_product(silver: DataFrame) -> DataFrame:
    """Net units per product."""
    return silver.groupBy("productno").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity_sold")
    )


def sales_report(silver: DataFrame) -> DataFrame:
    """Net units and net sales value per product; products with no live rows are absent."""
    return silver.groupBy("productno").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity_sold"),
        F.sum(line_value()).cast("double").alias("total_sales_value"),
    )


def product_totals(live: DataFrame, sign: int = 1) -> DataFrame:
    """Live rows, units and value per product, value in exact decimals (six places a row): sums that can be taken back.

    With `sign` -1 the totals are those to take off a report when these rows go.
    """
    value = F.col("price").cast("decimal(28,10)") * F.col("quantity").cast("decimal(19,0)")
    return live.groupBy("productno").agg(
        F.sum(F.lit(sign)).alias("live_rows"), F.sum(F.col("quantity") * sign).alias("total_quantity_sold"),
        F.sum(value * sign).cast("decimal(38,6)").alias("value"))


def combined_totals(*parts: DataFrame) -> DataFrame:
    """Totals of several parts as one report with the columns of `sales_report` besides; products without live rows go."""
    columns = ("live_rows", "total_quantity_sold", "value")
    total = reduce(DataFrame.unionByName, (p.select("productno", *columns) for p in parts)).groupBy("productno").agg(
        *[F.sum(c).cast("decimal(38,6)" if c == "value" else "bigint").alias(c) for c in columns])
    return total.where("live_rows > 0").withColumn("total_sales_value", F.col("value").cast("double"))


def sales_by_country(silver: DataFrame) -> DataFrame:
    """Rows, units and value per country exactly as stored."""
    return silver.groupBy("country").agg(
        F.count(F.lit(1)).alias("live_rows"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum(line_value()).cast("double").alias("total_sales_value"),
    )


def sales_by_customer(silver: DataFrame) -> DataFrame:
    """Distinct transactions, units and value per customer; guests (null customer) form one row."""
    return silver.groupBy("customerno").agg(
        F.count_distinct("transactionno").alias("transactions"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum(line_value()).cast("double").alias("total_sales_value"),
    )


def sales_by_transaction(silver: DataFrame) -> DataFrame:
    """Invoice totals: lines, units and value per transaction."""
    return silver.groupBy("transactionno").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum(line_value()).cast("double").alias("total_sales_value"),
    )


def monthly_sales_trend(silver: DataFrame) -> DataFrame:
    """Transactions, customers, first-time customers, units and value per calendar month.

    Dates are written M/D/YYYY or YYYY-MM-DD; any other text counts under a null
    month. A customer is new in the earliest month they bought in.
    """
    iso = F.regexp_replace("date", r"^(\d{1,2})/(\d{1,2})/(\d{4})$", "$3-$1-$2")
    day = F.when(iso.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"), iso).try_cast("date")
    rows = silver.withColumn("month", F.trunc(day, "month"))
    months = rows.groupBy("month").agg(
        F.count_distinct("transactionno").alias("transactions"),
        F.count_distinct("customerno").alias("customers"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum(line_value()).cast("double").alias("total_sales_value"),
    )
    first = rows.where("customerno IS NOT NULL").groupBy("customerno").agg(F.min("month").alias("month"))
    new = first.where("month IS NOT NULL").groupBy("month").agg(F.count("*").alias("new_customers"))
    return months.join(new, "month", "left").select(
        "month", "transactions", "customers", F.coalesce("new_customers", F.lit(0)).alias("new_customers"),
        "total_quantity", "total_sales_value")


def top_products_by_sales(report: DataFrame, n: int = 10) -> DataFrame:
    """The n products with the greatest sales value, ranked; ties go to the lower product number.

    A global top-n: Spark keeps n rows per task (TakeOrderedAndProject) before
    the single final merge, so no task ever holds more than n rows per input.
    """
    top = report.orderBy(F.col("total_sales_value").desc(), F.col("productno").asc()).limit(n)
    w = Window.orderBy(F.col("total_sales_value").desc(), F.col("productno").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "productno",
        "total_quantity_sold",
        "total_sales_value",
    )


def normalized_name(c):
    """White-space runs collapsed to one space, trimmed, upper-cased."""
    return F.upper(F.trim(F.regexp_replace(c, r"\s+", " ")))


def product_name_variants(silver: DataFrame) -> DataFrame:
    """Products whose live rows spell the name more than one way, with the count after normalising.

    Two-level aggregation: distinct (product, spelling) pairs first, so a hot
    product is reduced on the map side before its pairs are counted.
    """
    pairs = silver.select(
        "productno", F.col("productname").alias("name"), normalized_name(F.col("productname")).alias("norm")
    ).distinct()
    out = pairs.groupBy("productno").agg(
        F.count("name").alias("spellings"), F.count_distinct("norm").alias("normalized")
    )
    return out.filter(F.col("spellings") > 1)
