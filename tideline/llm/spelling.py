"""Groups of spelling variants: each frequent word gathers the rarer ones a letter away.

Two words are near if one letter inserted, deleted or replaced turns one into the
other. A word has hundreds of such neighbours, nearly all of them no words, so each
is looked up in a Bloom filter of the vocabulary first, in every task. Only those
that pass are joined with the vocabulary, which also finds out the few that pass by chance.

A word's key is the exclusive or of one random number per letter and place. The key of a
neighbour thus follows from the word's own in a step or two, for all neighbours at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.storage import stored
from tideline.llm.workers import ship_package

LETTERS = "".join(map(chr, [*range(0x61, 0x7B), *range(0xC0, 0x100)]))
"""a-z and U+00C0 to U+00FF."""

FILTER_BLOCKS = 1 << 21
"""Blocks of 64 bits in all filters together, at most. Beyond that more neighbours pass by chance."""

WORDS_PER_BLOCK = 3
BITS = 4
"""Bits that a word sets in its block."""

LONGEST = 48
"""Longer words share one filter."""

CELLS = 1 << 14
"""Letters whose neighbours are looked up at once."""


def _mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit number for each number."""
    x = (x + np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _letter_keys(letters: np.ndarray, places: np.ndarray) -> np.ndarray:
    """One number per letter and place."""
    return _mix(_mix(places.astype(np.uint64)) + letters.astype(np.uint64))


def _letters_of(word: str) -> np.ndarray:
    return np.frombuffer(word.encode("utf-32-le"), dtype=np.uint32)


def key_of(word: str) -> int:
    letters = _letters_of(word)
    return int(np.bitwise_xor.reduce(_letter_keys(letters, np.arange(len(letters)))).astype(np.int64))


def neighbour_keys(word: np.ndarray, key: int, letters: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Length and keys of words one letter away: without a letter, or with a later one of `letters` in its place.

    The other neighbours find this word in the same way. Long words come in parts.
    """
    n, key = len(word), np.array(key).astype(np.uint64)
    places = np.arange(n)
    # Letters after the deleted one move up by a place.
    stay, moved = _letter_keys(word, places), np.append(_letter_keys(word[1:], places[:-1]), np.uint64(0))
    before = np.append(np.uint64(0), np.bitwise_xor.accumulate(stay)[:-1])
    after = np.bitwise_xor.accumulate(moved[::-1])[::-1]
    yield n - 1, (before ^ after)[np.append(word[1:] != word[:-1], True)]  # of equal letters in a row, the last
    for i in range(0, n, CELLS):
        own, some = word[i:i + CELLS], places[i:i + CELLS]
        changed = key ^ stay[i:i + CELLS, None] ^ _letter_keys(letters, some[:, None])
        yield n, changed[letters > own[:, None]]


class WordFilters:
    """One blocked Bloom filter per word length."""

    def __init__(self, blocks: dict[int, np.ndarray]):
        self.blocks = blocks

    def holds(self, length: int, keys: np.ndarray) -> np.ndarray:
        """Whether a word of that length may have the key: surely if one has, else by chance."""
        blocks = self.blocks.get(min(length, LONGEST))
        if blocks is None:
            return np.zeros(len(keys), dtype=bool)
        found = blocks[((keys >> np.uint64(32)) % np.uint64(len(blocks))).astype(np.int64)]
        held = np.ones(len(keys), dtype=bool)
        for i in range(BITS):
            held &= (found >> (keys >> np.uint64(6 * i) & np.uint64(63)) & np.uint64(1)).astype(bool)
        return held


def _filters(words: DataFrame) -> WordFilters:
    """Filters of a table of words (length, key), built by Spark and fetched: at most FILTER_BLOCKS rows."""
    shard = F.least("length", F.lit(LONGEST))
    sizes = {r["shard"]: r["n"] for r in words.groupBy(shard.alias("shard")).agg(F.count("*").alias("n")).collect()}
    share = min(1.0, FILTER_BLOCKS * WORDS_PER_BLOCK / max(1, sum(sizes.values())))
    blocks = {length: max(1, math.floor(n * share / WORDS_PER_BLOCK)) for length, n in sizes.items()}
    if not blocks:
        return WordFilters({})
    n_blocks = F.create_map(*[F.lit(x) for pair in blocks.items() for x in pair])[F.col("shard")]
    mask = F.lit(0)
    for i in range(BITS):
        mask = mask.bitwiseOR(F.expr(f"shiftleft(1L, int(shiftrightunsigned(key, {6 * i}) & 63))"))
    rows = words.select(shard.alias("shard"), "key", mask.alias("mask")).groupBy(
        "shard", (F.shiftrightunsigned("key", 32) % n_blocks).alias("block")).agg(F.bit_or("mask").alias("mask")).toArrow()
    shards, at, masks = (rows[c].to_numpy() for c in ("shard", "block", "mask"))
    filters = {}
    for length, n in blocks.items():
        filters[length] = np.zeros(n, dtype=np.uint64)
        filters[length][at[shards == length]] = masks[shards == length].view(np.uint64)
    return WordFilters(filters)


def letter_runs(text: Column) -> Column:
    """The maximal runs of letters (A-Z in lower case, and LETTERS) of a text; none for a null one."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, f"[^{LETTERS}]+"), "")


def group_variants(words: DataFrame, least_length: int = 6, least_count: int = 5, factor: int = 5,
                   word: str = "word") -> DataFrame:
    """The form that each word is a variant of: word, n, n_near, form, form_n, root.

    `words` has a row per occurrence. Words of at least `least_length` letters that occur `least_count`
    times take part, with `n` occurrences and `n_near` near words. `form` is the near word that occurs
    most often (ties: the first by code points), if at least `factor` times as often, else null.
    `root` is where the forms end that begin at the word: the word itself if it has none.

    Words are made of LETTERS; null, empty and other ones take no part.
    """
    ship_package(words.sparkSession)
    if factor < 2:
        raise ValueError("factor must be at least 2, or forms could run in circles")
    counted = (
        words.where((F.length(word) >= least_length) & F.col(word).rlike(f"^[{LETTERS}]+$"))
        .groupBy(F.col(word).alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
    )

    def with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_pydict({"word": batch.column(0), "n": batch.column(1),
                                              "length": pa.array(map(len, texts), pa.int32()), "key": pa.array(map(key_of, texts), pa.int64())})

    vocabulary = stored(counted.mapInArrow(with_keys, "word string, n long, length int, key long"), "spelling-words")
    filters = words.sparkSession.sparkContext.broadcast(_filters(vocabulary))
    letters = _letters_of(LETTERS)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start, batch in ((i, b) for b in batches for i in range(0, b.num_rows, 1000)):
            own, found = [], []
            for text, key in zip(*(c.to_pylist() for c in batch.slice(start, 1000).columns)):
                for length, keys in neighbour_keys(_letters_of(text), key, letters):
                    found.append(keys[filters.value.holds(length, keys)].view(np.int64))
                    own.append(np.full(len(found[-1]), key))
            yield pa.RecordBatch.from_pydict({"key": np.concatenate(own), "near_key": np.concatenate(found)})

    # Looking up takes long for few bytes, so the words are dealt out to more tasks than their files would give.
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    passed = vocabulary.select("word", "key").repartition(tasks, "key").mapInArrow(look_up, "key long, near_key long").distinct()
    near = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("key").alias("near_key"))
    pairs = stored(
        passed.join(near, "near_key").join(vocabulary, "key").where(F.levenshtein("word", "near", 1) == 1)
        .select("word", "n", "near", "near_n"), "spelling-pairs")
    both = pairs.union(pairs.select("near", "near_n", "word", "n"))
    # The least of these has the most occurrences and, among equals, comes first.
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form")))
    forms = both.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.n") >= factor * F.col("n")
    linked = stored(vocabulary.join(forms, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.form")).alias("form"),
        F.when(is_form, -F.col("best.n")).alias("form_n")), "spelling-forms")

    # A form occurs `factor` times as often as its variant, so the largest count limits how many follow each other.
    most = linked.agg(F.max("n")).head()[0] or 1
    steps = math.ceil(math.log2(max(1.0, math.log(most, factor)) + 1))
    roots = linked.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(steps):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")
    return linked.join(roots, "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
