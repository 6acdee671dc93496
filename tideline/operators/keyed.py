"""Ordered scans per key that stay parallel when one key owns a large share of the rows.

A window partitioned by key sends all rows of a key to one task. Here the
rows are range-partitioned on (key, order) instead, so a hot key's rows are
split over consecutive ranges, each a separate task. Work is done per
(range, key); what crosses range boundaries is reconciled through a table of
one row per key and range, whose size per key is bounded by the number of
ranges, not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.session import ensure_checkpoint_dir

PART_COL = "_range"


def split_by_key_order(df: DataFrame, key: str, order: str, parts: int | None = None) -> DataFrame:
    """Range-partition on (key, order) and tag every row with the index of its range.

    Rows equal in (key, order) always share a range, and ranges are ordered,
    so every row of a key in a later range is strictly greater in `order`.
    The range index depends on the sampled range bounds, so the tagged rows
    are checkpointed to the session's shared checkpoint folder: every later
    use, including recomputation after a lost executor, sees the same ranges.
    """
    n = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(df.sparkSession)
    tagged = df.repartitionByRange(n, F.col(key), F.col(order)).withColumn(PART_COL, F.spark_partition_id())
    return tagged.checkpoint(eager=True)


def numbered_with_next(df: DataFrame, key: str, order: str, time_col: str) -> DataFrame:
    """Rows numbered from 1 per key in `order`, with `_next` = `time_col` of the following row.

    Numbers and the following row continue across ranges: each range adds the
    row counts of the key's earlier ranges, and its last row takes the first
    time of the key's next range.
    """
    split = split_by_key_order(df, key, order)
    local_w = Window.partitionBy(PART_COL, key).orderBy(order)
    local = split.select(
        "*",
        F.row_number().over(local_w).alias("_local_n"),
        F.lead(time_col).over(local_w).alias("_local_next"),
    )
    spans = local.groupBy(key, PART_COL).agg(
        F.count(F.lit(1)).alias("_rows"), F.min(time_col).alias("_first")
    )
    by_range = Window.partitionBy(key).orderBy(PART_COL)
    spans = spans.select(
        key, PART_COL,
        F.coalesce(F.sum("_rows").over(by_range.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lead("_first").over(by_range).alias("_next_range_first"),
    )
    out = local.join(spans, [key, PART_COL])
    return out.select(
        *[c for c in df.columns],
        (F.col("_local_n") + F.col("_before")).alias("_n"),
        F.coalesce(F.col("_local_next"), F.col("_next_range_first")).alias("_next"),
    )


def min_over_greater(df: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """Adds `_greater_min`: the least `value` among rows of the same key with a strictly greater order."""
    split = split_by_key_order(df, key, order)
    desc_w = Window.partitionBy(PART_COL, key).orderBy(F.col(order).desc())
    ranked = split.withColumn("_r", F.dense_rank().over(desc_w))
    strictly = Window.partitionBy(PART_COL, key).orderBy("_r").rangeBetween(Window.unboundedPreceding, -1)
    local = ranked.withColumn("_local_min", F.min(value).over(strictly))
    spans = local.groupBy(key, PART_COL).agg(F.min(value).alias("_m"))
    later = Window.partitionBy(key).orderBy(F.col(PART_COL).desc()).rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(key, PART_COL, F.min("_m").over(later).alias("_later_ranges_min"))
    out = local.join(spans, [key, PART_COL])
    greater_min: Column = F.least(F.col("_local_min"), F.col("_later_ranges_min"))
    return out.select(*[c for c in df.columns], greater_min.alias("_greater_min"))


def _prefix(df: DataFrame, key: str, order: str, values: list[str], how: str, inclusive: bool) -> DataFrame:
    """Running max or sum of `values` per key in `order` (rows unique per key and order).

    Adds `_prefix_<value>` for each value: the aggregate over the key's rows
    up to the current one (`inclusive`) or strictly before it.
    """
    fn = F.max if how == "max" else F.sum
    split = split_by_key_order(df, key, order)
    end = Window.currentRow if inclusive else -1
    local_w = Window.partitionBy(PART_COL, key).orderBy(order).rowsBetween(Window.unboundedPreceding, end)
    local = split.select("*", *[fn(v).over(local_w).alias(f"_local_{v}") for v in values])
    spans = local.groupBy(key, PART_COL).agg(*[fn(v).alias(f"_span_{v}") for v in values])
    earlier = Window.partitionBy(key).orderBy(PART_COL).rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(key, PART_COL, *[fn(f"_span_{v}").over(earlier).alias(f"_earlier_{v}") for v in values])
    out = local.join(spans, [key, PART_COL])
    combined = []
    for v in values:
        lo, ea = F.col(f"_local_{v}"), F.col(f"_earlier_{v}")
        if how == "max":
            combined.append(F.greatest(lo, ea).alias(f"_prefix_{v}"))
        else:
            combined.append(
                F.when(lo.isNull() & ea.isNull(), F.lit(None)).otherwise(
                    F.coalesce(lo, F.lit(0)) + F.coalesce(ea, F.lit(0))
                ).alias(f"_prefix_{v}")
            )
    return out.select(*[c for c in df.columns], *combined)


def max_before(df: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """Adds `_prefix_<value>`: the greatest value over the key's rows strictly before each row."""
    return _prefix(df, key, order, [value], "max", inclusive=False)


def running_sums(df: DataFrame, key: str, order: str, values: list[str]) -> DataFrame:
    """Adds `_prefix_<value>` for each value: the key's running sum up to and including each row."""
    return _prefix(df, key, order, values, "sum", inclusive=True)
