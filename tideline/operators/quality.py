"""Named quality rules over bronze-shaped changes: drop, count and quarantine.

A rule is a name and a boolean column; a null result counts as a failure. The
eight rules of the sales table require its attributes to be present. In the
default delete mode a delete is exempt from the attribute rules, because its
after image is empty by design; the operation, key and commit time are always
required, since a change without them cannot be ordered or applied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.columns import is_delete

Rule = tuple[str, Column]

ATTRIBUTE_COLUMNS = ("transactionno", "date", "productno", "productname", "price", "quantity")


def change_rules(delete_mode: str = "default") -> list[Rule]:
    """The ten rules, in report order: op, sequence, key, then the seven attribute rules."""
    exempt = is_delete("op") if delete_mode == "default" else F.lit(False)
    rules: list[Rule] = [
        ("valid_op", F.col("op").isNotNull()),
        ("valid_sequence", F.col("operation_date").isNotNull()),
        ("valid_id", F.col("id").isNotNull()),
    ]
    for c in ATTRIBUTE_COLUMNS:
        rules.append((f"valid_{c}", exempt | F.col(c).isNotNull()))
    # Bronze already turned an empty country into null.
    rules.append(("valid_country", exempt | (F.col("country").isNotNull() & (F.col("country") != ""))))
    return rules


def _passes(pred: Column) -> Column:
    return F.coalesce(pred, F.lit(False))


def all_pass(rules: Sequence[Rule]) -> Column:
    cond = F.lit(True)
    for _, pred in rules:
        cond = cond & _passes(pred)
    return cond


def expect_or_drop(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Keep only rows that pass every rule."""
    return df.filter(all_pass(rules))


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Array of the names of the rules a row fails, in rule order; empty when it passes."""
    return F.array_compact(
        F.array(*[F.when(~_passes(pred), F.lit(name)) for name, pred in rules])
    )


def expectation_report(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Per rule: rows checked, rows failing it, and rows failing any rule — in one pass.

    One aggregate with a conditional count per rule (partial sums before a
    single-row shuffle), then unpivoted to one row per rule.
    """
    aggs = [F.count(F.lit(1)).alias("checked"), F.count_if(~all_pass(rules)).alias("rejected")]
    aggs += [F.count_if(~_passes(pred)).alias(f"f{i}") for i, (_, pred) in enumerate(rules)]
    counts = df.agg(*aggs)
    stack = ", ".join(f"'{name}', f{i}" for i, (name, _) in enumerate(rules))
    return counts.selectExpr(
        f"stack({len(rules)}, {stack}) as (rule, failed)", "checked", "rejected"
    ).select(
        "rule",
        F.col("checked").cast("bigint").alias("checked"),
        F.col("failed").cast("bigint").alias("failed"),
        F.col("rejected").cast("bigint").alias("rejected"),
    )


def split_valid(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with a `failed_rules` array); together they are the input."""
    flagged = df.withColumn("failed_rules", failed_rules(rules))
    valid = flagged.filter(F.size("failed_rules") == 0).drop("failed_rules")
    rejected = flagged.filter(F.size("failed_rules") > 0)
    return valid, rejected


def rejections_by(df: DataFrame, rules: Sequence[Rule], *keys: str) -> DataFrame:
    """Rows failing each rule, per group of `keys` (for example the landing file); groups with none absent."""
    failed = df.select(*keys, F.explode(failed_rules(rules)).alias("rule"))
    return failed.groupBy(*keys, "rule").agg(F.count(F.lit(1)).alias("rejected"))
