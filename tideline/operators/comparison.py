"""Finding the rows in which a copy of a table differs from it, without moving the rows that agree.

Rows are grouped by leading bits of a hash of their key. Per group, the hashes of both tables' rows are
combined so that equal rows cancel out; what remains marks a group that holds a difference. Each level looks
at smaller groups, and only within those that differed before. At the end just the rows of the
smallest differing groups meet in a shuffle and are compared value by value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.session import ensure_checkpoint_dir

BITS = 12
"""Bits of the key's hash that each level adds, which parts a group into 4,096."""

LEVELS = 3

MOST_GROUPS = 1 << 16
"""Differing groups (one number each) that are sent to every task. Where more differ, no smaller ones are sought."""


def _group(key: str, level: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 64 - BITS * level)


def differing_rows(source: DataFrame, copy: DataFrame, key: str = "id", levels: int = LEVELS,
                   most: int = MOST_GROUPS) -> tuple[DataFrame, dict[str, int]]:
    """The rows in which `copy` differs from `source`, and how many rows were compared.

    `key` is unique and never null in both tables; `copy` has all columns of `source` with the same types. Nulls
    equal nulls. The first result has one row per differing key: the key, status ('missing' in the copy, 'extra'
    in the copy, or 'differs') and differing (names of the columns that differ, in the order of `source`, null
    unless status is 'differs'). The second holds source_rows, copy_rows, and moved_rows, which had to be
    compared value by value.
    """
    ensure_checkpoint_dir(source.sparkSession)
    values = [c for c in source.columns if c != key]
    marks = [F.col(c) for c in source.columns] + [F.col(c).isNull() for c in values]
    # Two hashes: rows that differ pass as equal only if both agree by chance.
    rows = source.select(F.lit(1).alias("side"), *source.columns).union(copy.select(F.lit(-1), *source.columns))
    hashed = rows.select("side", key, F.xxhash64(*marks).alias("h1"), F.xxhash64(F.lit("second"), *marks).alias("h2"))
    differs = "h1 != 0 OR h2 != 0 OR side != 0"
    counts, chosen, depth = {}, None, 0
    for level in range(1, levels + 1):
        inside = hashed if chosen is None else hashed.join(F.broadcast(chosen), _group(key, depth) == F.col("group"), "left_semi")
        groups = inside.groupBy(_group(key, level).alias("group")).agg(
            F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"), F.sum("side").alias("side"),
            F.count_if(F.col("side") > 0).alias("source_rows"), F.count_if(F.col("side") < 0).alias("copy_rows"))
        if level == 1:
            groups = groups.checkpoint()
            counts = groups.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("source_rows", "copy_rows")]).first().asDict()
        found = groups.where(differs).select("group", (F.col("source_rows") + F.col("copy_rows")).alias("rows")).checkpoint()
        if level > 1 and found.limit(most + 1).count() > most:
            break
        chosen, depth = found.select("group"), level
        counts["moved_rows"] = found.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    both = (
        rows.join(F.broadcast(chosen), _group(key, depth) == F.col("group"), "left_semi")
        .groupBy(key).agg(*[F.max(F.when(F.col("side") == side, F.struct(F.lit(1), *values))).alias(name)
                            for name, side in (("ours", 1), ("theirs", -1))])
    )
    unequal = F.array_compact(F.array(*[F.when(~F.col(f"ours.{c}").eqNullSafe(F.col(f"theirs.{c}")), F.lit(c)) for c in values]))
    status = (F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "extra")
              .when(F.size(unequal) > 0, "differs"))
    differences = both.select(key, status.alias("status"), F.when(status == "differs", unequal).alias("differing"))
    return differences.where("status IS NOT NULL"), counts


def count_by_status(differences: DataFrame, compared: dict[str, int]) -> DataFrame:
    """One row that sums a comparison up: the rows compared, and how many are missing, extra or differ."""
    found = differences.agg(*[F.count_if(F.col("status") == s).alias(s) for s in ("missing", "extra", "differs")])
    return found.select(*[F.lit(n).cast("long").alias(c) for c, n in compared.items()], "*")
