"""Products found in the same transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.session import ensure_checkpoint_dir

BLOCK = 500
"""Products of a basket that are paired with each other at once."""


def bought_together(live: DataFrame, n: int = 10, block: int = BLOCK) -> DataFrame:
    """Per product, the `n` others that share the most baskets with it: productno, rank, partner, baskets, share.

    A basket is the set of products of a transaction's live rows. `share` is the part of all baskets with the
    product that hold the partner too. Ties go to the lower product number; products that share no basket are absent.

    A large basket has as many pairs as the square of its size. It is cut into blocks, and the pairs of each two
    blocks are a row of their own until they have been dealt out, so that many tasks share the work.
    """
    ensure_checkpoint_dir(live.sparkSession)
    items = live.select("transactionno", "productno").distinct().checkpoint()
    sizes = items.groupBy("transactionno").agg(F.count("*").alias("size")).where("size > 1")
    part = F.pmod(F.xxhash64("productno"), F.ceil(F.col("size") / block)).alias("part")
    parts = items.join(sizes, "transactionno").groupBy("transactionno", part).agg(F.collect_list("productno").alias("products"))
    others = parts.select("transactionno", F.col("part").alias("other_part"), F.col("products").alias("others"))
    blocks = parts.join(others, "transactionno").where("part <= other_part").repartition("transactionno", "part", "other_part")
    pairs = (
        blocks.select((F.col("part") == F.col("other_part")).alias("same"), F.explode("products").alias("a"), "others")
        .select("same", "a", F.explode("others").alias("b")).where("NOT same OR a < b")
        .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.count("*").alias("baskets"))
    )
    both = pairs.select(F.explode(F.array(F.struct("a", "b", "baskets"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "baskets"))).alias("p"))
    place = F.row_number().over(Window.partitionBy("productno").orderBy(F.desc("baskets"), "partner"))
    best = both.select(F.col("p.a").alias("productno"), F.col("p.b").alias("partner"), "p.baskets").withColumn("rank", place).where(F.col("rank") <= n)
    held = items.groupBy("productno").agg(F.count("*").alias("held"))
    return best.join(held, "productno").select("productno", "rank", "partner", "baskets", (F.col("baskets") / F.col("held")).alias("share"))
