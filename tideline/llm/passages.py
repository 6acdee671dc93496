"""Removing passages that repeat across documents, by hashing runs of sentences.

From each sentence on, and up to each sentence, the shortest run that has at
least three sentences and 25 words is hashed. Equal runs anywhere in the
corpus are repeats of one passage; its first place keeps the text and the sentences of
all other places go. Taking runs in both directions covers a repeated passage
to its very ends.

Long sentences are cut into parts that count as sentences. The words themselves
decide where: before each word whose hash is the smallest among some neighbours.
So a passage is cut alike wherever in a sentence it begins, but for a few words at its ends.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.storage import stored
from tideline.llm.text import whole
from tideline.llm.workers import ship_package

LONGEST = 24
"""Words in a sentence up to which it stays whole; longer ones are cut, so that a run never needs one mark to be found."""

NEIGHBOURS = 8
"""Words in a row of which one begins a new part, and so the most words of a part. A passage within
long sentences is found from 3 times as many words on beyond those of a run."""

_SENTENCE = re.compile(r"[^.!?。！？\n]+[.!?。！？\n]*|[.!?。！？\n]+")
_WORD = re.compile(r"\s*\S+(?:\s+\Z)?")
_BASE = 0x9E3779B97F4A7C15
"""An odd 64-bit number (the golden ratio's fraction) whose powers weigh the sentences of a run."""

_INVERSE = pow(_BASE, -1, 1 << 64)


def _cuts(words: list[str], ends: np.ndarray) -> np.ndarray:
    """Places of the words that begin a part: sentence starts, and the smallest hash of any neighbours in one sentence."""
    places = np.arange(len(words), dtype=np.uint64)
    low = np.uint64(0xFFFFFFFF)
    # Half a hash, then the place, so that the last of equal words counts.
    smallest = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) & ~low | low - places
    reach = 1
    while reach < NEIGHBOURS:
        step = min(reach, NEIGHBOURS - reach)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        reach += step
    inside = np.arange(len(smallest)) + NEIGHBOURS <= np.repeat(ends, np.diff(ends, prepend=0))[:len(smallest)]
    return np.unique(np.concatenate(((low - (smallest[inside] & low)).astype(np.int64), [0], ends)))


def sentences(text: str) -> list[tuple[str, int]]:
    """The sentences, which joined give the text, and their numbers of words. Long ones are in parts."""
    every = [(sentence, len(sentence.split())) for sentence in _SENTENCE.findall(text)]
    long = [(sentence, n) for sentence, n in every if n > LONGEST]
    if not long:
        return every
    ends = np.cumsum([n for _, n in long])
    cuts = iter(_cuts([w for sentence, _ in long for w in sentence.lower().split()], ends).tolist())
    out, start, first = [], next(cuts), 0
    for sentence, n in every:
        if n <= LONGEST:
            out.append((sentence, n))
            continue
        words = _WORD.findall(sentence)
        while start < first + n:
            end = next(cuts)
            out.append(("".join(words[start - first:end - first]), end - start))
            start = end
        first += n
    return out


def runs(parts: list[tuple[str, int]], least: int, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First sentence, end (exclusive) and two independent hashes of each shortest run, in both directions."""
    n = len(parts)
    before = np.concatenate(([0], np.cumsum([w for _, w in parts])))
    i = np.arange(n)
    ends = np.maximum(np.searchsorted(before, before[:-1] + words), i + least)
    forward = ends <= n
    starts = np.minimum(np.searchsorted(before, before[1:] - words, side="right") - 1, i + 1 - least)
    backward = starts >= 0
    spans = np.unique(np.concatenate((i[forward] * (n + 1) + ends[forward], starts[backward] * (n + 1) + i[backward] + 1)))
    start, end = spans // (n + 1), spans % (n + 1)
    digests = b"".join(xxhash.xxh3_128_digest(" ".join(s.lower().split())) for s, _ in parts)
    hashes = np.frombuffer(digests, ">u8").astype(np.uint64).reshape(n, 2)
    up, down = (np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(n, b, np.uint64)))) for b in (_BASE, _INVERSE))
    # Sums of hash * base^place, divided by base^start: equal runs have equal values wherever they stand.
    sums = np.concatenate((np.zeros((1, 2), np.uint64), np.cumsum(hashes * up[:n, None], axis=0)))
    spans = (sums[end] - sums[start]) * down[start, None] + (end - start).astype(np.uint64)[:, None]
    return start, end, spans[:, 0], spans[:, 1] >> np.uint64(32)


def repeats(every: DataFrame) -> DataFrame:
    """Per row, the spans of sentences that stand elsewhere before: row, removed.

    `every` holds a stored run per row: span and check (its hashes), doc_id, row, start, end. Most runs
    are unique, so their hashes alone are counted first, and only runs with a repeated one go on.
    Two runs are equal if 96 bits of hash agree.
    """
    repeated = stored(every.groupBy("span").count().where("count > 1").select("span"), "repeated-spans", release=True)
    found = stored(every.join(repeated, "span"), "repeated-runs", release=True)
    place = F.struct("doc_id", "row", "start")
    # Stored, so that the join below is one that Spark can split where a run is very frequent.
    first = stored(found.groupBy("span", "check").agg(F.min(place).alias("first"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"), "first-places", release=True)
    return stored(
        found.join(first, ["span", "check"]).where(place != F.col("first"))
        .groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("removed")), "repeated-passages", release=True)


def remove_repeated_passages(docs: DataFrame, least: int = 3, words: int = 25,
                             text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Each document without the passages that already stand elsewhere.

    A passage stays where doc_id (then its place) is smallest. Runs are equal if
    their sentences have the same words but for case and white space. Returns
    doc_id, text (what is kept), n_sentences, n_removed. A null text counts as
    empty. Rows equal in id and text are one document, each row returned; null
    ids come first.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), whole(F.col(text)).alias("text")).withColumn(
        "row", F.xxhash64("doc_id", "text"))

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                found = [runs(sentences(t), least, words) if t else (np.empty(0, np.int64),) * 4
                         for t in part.column("text").to_pylist()]
                each = np.repeat(np.arange(len(found)), [len(start) for start, *_ in found])
                start, end, span, check = (np.concatenate(c) for c in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(span.astype(np.uint64).view(np.int64)), pa.array(check.astype(np.uint32).view(np.int32)), part.column("doc_id").take(pa.array(each)),
                     part.column("row").take(pa.array(each)), pa.array(start, pa.int32()), pa.array(end, pa.int32())],
                    names=["span", "check", "doc_id", "row", "start", "end"])

    every = stored(rows.mapInArrow(spans, "span long, check int, doc_id long, row long, start int, end int"), "passage-runs")
    removed = repeats(every)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                texts, totals, gone = [], [], []
                for t, covers in zip(part.column("text").to_pylist(), part.column("removed").to_pylist()):
                    parts = sentences(t)
                    keep = np.ones(len(parts), dtype=bool)
                    for c in covers or ():
                        keep[c["start"]:c["end"]] = False
                    texts.append("".join(s for (s, _), k in zip(parts, keep) if k) if covers else t)
                    totals.append(len(parts))
                    gone.append(int(len(parts) - keep.sum()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(texts, pa.string()), pa.array(totals, pa.int64()), pa.array(gone, pa.int64())],
                    names=["doc_id", "text", "n_sentences", "n_removed"])

    return rows.join(removed, "row", "left").select("doc_id", "text", "removed").mapInArrow(
        cut, "doc_id long, text string, n_sentences long, n_removed long")
