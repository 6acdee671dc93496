"""Intermediate tables on shared storage, and joins with sides of unknown size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.session import new_work_dir

SMALL_ROWS = 50_000
"""Narrow rows (a few numbers or a short name each) that may be copied to every task."""


_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
"""Whether Spark removes the shuffle files of a query when the query has ended."""


def stored(df: DataFrame, job: str, release: bool = False) -> DataFrame:
    """`df` written to a fresh folder under the shared checkpoint folder, and read back.

    This cuts the lineage: a lost executor costs a new read, and later branches
    see the same rows without computing them again. With `release`, the shuffle
    files of the write, which nothing reads any more, go at once.
    """
    path = new_work_dir(df.sparkSession, job)
    conf = df.sparkSession.conf
    before = conf.get(_REMOVE_SHUFFLES, "false")
    try:
        if release:
            conf.set(_REMOVE_SHUFFLES, "true")
        df.write.parquet(path)
    finally:
        conf.set(_REMOVE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(side: DataFrame, rows: int = SMALL_ROWS) -> DataFrame:
    """`side`, marked for broadcasting if it holds at most `rows` rows.

    Call it on a stored side of narrow rows: it is counted up to `rows`. A
    larger one is left to a shuffled join, whose skewed partitions adaptive
    execution splits.
    """
    return F.broadcast(side) if side.limit(rows + 1).count() <= rows else side
