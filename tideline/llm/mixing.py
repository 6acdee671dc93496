"""Mixing sources to target weights by repeating and thinning documents.

Words are added up per source, each source gets a target from its weight, and
target over size is the source's repetition rate. A document is emitted
floor(rate) times, plus once more when a hash of it falls below the fraction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.storage import small_side, stored
from tideline.llm.text import count_spaced_words, whole

TRIALS = 32
"""Hash seeds tried per source; the one whose draw comes nearest to the target is used."""


def source_targets(sizes: DataFrame, weights: Sequence[int], most: int) -> DataFrame:
    """Target words of each source (source, source_size, target).

    `sizes` has one row per source (source, source_size). Sources in code-point
    order, null last, take the weights in turn and share the total by weight. No
    target exceeds `most` times its source's size; what is cut off is
    shared among the others, again by weight. With sources ordered by cap per
    weight, the capped ones come first, and the share per unit of weight is the
    largest that any number of capped sources leaves for the rest.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    weighed = (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn))
        .withColumn("cap", F.col("source_size") * most)
    )
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (
        weighed.withColumn("share", left / sharing)
        .withColumn("share", F.max("share").over(everything))
        .select("source", "source_size",
                F.least(F.col("share") * F.col("weight"), F.col("cap").cast("double")).alias("target"))
    )


def _draw(seed: int | Column) -> Column:
    """A number from 0 up to 1 that depends on the document and the seed alone."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.shiftrightunsigned(F.xxhash64(seed, F.col("key")), 11) / F.lit(float(1 << 53))


def mixing_rates(docs: DataFrame, weights: Sequence[int], most: int, trials: int) -> DataFrame:
    """Repetition rate and hash seed of each source: source, source_size, target, rate, seed.

    `docs` has a row per document: source, size and key (a hash of the document).
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    rates = source_targets(sizes, weights, most).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    rates = stored(rates, "mixing-rates")
    of = small_side(rates.select(F.col("source").alias("of"), "rate"))
    part = F.col("rate") - F.floor("rate")
    drawn = (
        docs.join(of, docs["source"].eqNullSafe(of["of"]))
        .groupBy("of")
        .agg(*[F.sum(F.when(_draw(k) < part, F.col("size")).otherwise(0)).alias(f"t{k}") for k in range(trials)])
    )
    wanted = F.col("target") - F.floor("rate") * F.col("source_size")
    best = F.array_min(F.array(*[F.struct(F.abs(F.col(f"t{k}") - wanted).alias("off"), F.lit(k).alias("seed"))
                                 for k in range(trials)]))
    return (
        rates.join(drawn, rates["source"].eqNullSafe(drawn["of"]))
        .select("source", "source_size", "target", "rate", best["seed"].alias("seed"))
    )


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id",
                weights: Sequence[int] = (1, 2, 3), most: int = 3, trials: int = TRIALS) -> DataFrame:
    """How often the mix takes each document.

    Returns a row per row of `docs`: doc (all its columns, as a struct), size
    (words between ASCII white space), source_size, target (of its source) and
    copies (0 to `most`). Null texts have size 0; documents of a source without
    words are taken 0 times; null sources form one source. Rows equal in id and
    text are taken alike. The same input gives the same mix on every run.
    """
    sized = docs.select(
        F.struct("*").alias("doc"),
        F.col(source).alias("source"),
        count_spaced_words(F.col(text)).alias("size"),
        F.xxhash64(F.col(doc_id), whole(F.col(text))).alias("key"),
    )
    rates = mixing_rates(stored(sized.select("source", "size", "key"), "mixing-sizes"), weights, most, trials)
    rates = small_side(stored(rates.withColumnRenamed("source", "of"), "mixing-seeds"))
    once_more = (_draw(F.col("seed")) < F.col("rate") - F.floor("rate")).cast("int")
    return (
        sized.join(rates, sized["source"].eqNullSafe(rates["of"]))
        .select("doc", "size", "source_size", "target", (F.floor("rate") + once_more).cast("int").alias("copies"))
    )


def repeated_documents(mix: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its own columns."""
    return mix.select(F.explode(F.expr("array_repeat(doc, copies)")).alias("doc")).select("doc.*")
