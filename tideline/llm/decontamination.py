"""Finding benchmark passages in documents with a prefix-filtered join.

A window is a run of words of a benchmark item. A place in a document can hold
the window only if it holds every word of it, so it is enough to look where the
window's rarest word stands. Words are ordered by how often the documents
have them, each window is joined on its rarest word alone, and what is found is
compared word by word, at the one place where the window would have to begin.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.storage import stored
from tideline.llm.text import plain_words, whole

BLOCK = 50_000
"""Windows that are copied to every task at once; more are joined in several blocks."""


def item_windows(items: DataFrame, size: int, text: str, item_id: str) -> DataFrame:
    """Distinct windows of each item: item_id, window (its words). A shorter item is one window."""
    words = items.select(F.col(item_id).cast("string").alias("item_id"), plain_words(F.col(text)).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (
        words.where(F.size("words") > 0).select("item_id", "words", F.explode(starts).alias("start"))
        .select("item_id", F.slice("words", F.col("start"), size).alias("window")).distinct()
    )


def rarest_words(windows: DataFrame, words: DataFrame) -> DataFrame:
    """`windows` with their rarest word among `words` (one row per word of the documents) and its offset."""
    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    counts = words.join(F.broadcast(vocabulary), "word", "left_semi").groupBy("word").count()
    ranked = (
        windows.select("item_id", "window", F.posexplode("window").alias("offset", "word"))
        .join(counts, "word", "left")
        .groupBy("item_id", "window")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "word", "offset")).alias("rarest"))
    )
    # A window with a word that no document has is nowhere.
    return ranked.where("rarest.n > 0").select("item_id", "window", "rarest.word", "rarest.offset")


def find_benchmark_passages(docs: DataFrame, items: DataFrame, size: int = 13, share: int = 20,
                            text: str = "text", doc_id: str = "doc_id",
                            item_text: str = "text", item_id: str = "item_id") -> DataFrame:
    """How much of each document is made of benchmark windows.

    Returns a row per row of `docs`: doc (all its columns, as a struct), n_words,
    n_hit (words inside any window of `size` words found in it), items (ids
    of the items they belong to, as sorted strings) and contaminated (at
    least one word in `share` is hit). Null texts have no words, and items
    without words are nowhere; items with a null id count for hits but
    aren't listed.
    """
    rows = docs.select(
        F.struct("*").alias("doc"),
        F.xxhash64(F.col(doc_id), whole(F.col(text))).alias("row"),
        F.col(text).alias("text"),
    )
    words = rows.select("row", plain_words(F.col("text")).alias("words"))
    windows = stored(item_windows(items, size, item_text, item_id), "benchmark-windows")
    blocks = -(-windows.count() // BLOCK)
    found = []
    for block in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        rare = stored(rarest_words(part, words.select(F.explode("words").alias("word"))), "benchmark-rare-words")
        start = F.col("place") - F.col("offset")
        found.append(
            words.select("row", "words", F.posexplode("words").alias("place", "word"))
            .join(F.broadcast(rare), "word")
            .where((start >= 0) & (start + F.size("window") <= F.size("words")))
            .where(F.slice("words", start + 1, F.size("window")) == F.col("window"))
            .select("row", "item_id", start.alias("start"), F.size("window").alias("length"))
        )
    sized = rows.select("doc", "row", F.size(plain_words(F.col("text"))).cast("long").alias("n_words"))
    if not found:
        none = F.array().cast("array<string>")
        return sized.select("doc", "n_words", F.lit(0).cast("long").alias("n_hit"), none.alias("items"),
                            F.lit(False).alias("contaminated"))
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))
    hits = (
        reduce(DataFrame.union, found).groupBy("row")
        .agg(F.collect_set(F.struct("start", "length")).alias("spans"), F.collect_set("item_id").alias("found"))
        .select(F.col("row").alias("hit_row"), F.size(F.array_distinct(covered)).cast("long").alias("hit"),
                F.array_sort("found").alias("found"))
    )
    hits = stored(hits, "benchmark-hits")
    n_hit = F.coalesce("hit", F.lit(0))
    return sized.join(hits, sized["row"] == hits["hit_row"], "left").select(
        "doc", "n_words", n_hit.alias("n_hit"),
        F.coalesce("found", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit * share >= F.col("n_words"))).alias("contaminated"))
