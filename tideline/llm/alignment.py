"""How the tokens of two tokenizers correspond, over a whole corpus.

Both tokenizers cut the same bytes. Wherever both end a token, a group ends; within a
group, two tokens are linked if their bytes overlap. How often two ids are linked in the
corpus tells which token of one vocabulary stands for which of the other.

Most groups are one token on either side with the same bytes. Those pairs are known from
the vocabularies alone, so each task counts them in a vector as long as the
vocabulary; only the other pairs go through a shuffle.

Neither tokenizer joins a space to the character before it, so texts are cut there
and each distinct piece is aligned once per worker.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tideline.llm.storage import stored
from tideline.llm.tokenizing import Encoder, _cuts_at_spaces, byte_characters
from tideline.llm.workers import ship_package

FREQUENT = 500_000
"""Pairs with more than this share (1 in so many) of all links are known to every task: fewer than this number."""

REMEMBERED = 400_000
"""Distinct pieces of text a worker remembers; it starts anew beyond that."""

REMEMBERED_CHARS = 20_000_000

_CUT = re.compile(r"(?<=\S) (?!\Z)")
_SPACE_AFTER_SPACE = re.compile(r" (?<=\s )")

N_A, N_B, N_GROUPS, N_LINKS, N_BAD, N_BEST, COUNTS = range(7)


def _byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level token stands for."""
    return {c: b for b, c in enumerate(byte_characters())}


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each stretch, strung together."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


class PairCounts:
    """Corpus-wide counts that every task may hold: of same-bytes pairs, of frequent pairs, and the highest per B id."""

    def __init__(self, same: np.ndarray, keys: np.ndarray, counts: np.ndarray, best: np.ndarray):
        order = np.argsort(keys)
        self.same, self.keys, self.counts, self.best = same, keys[order], counts[order], best


class Aligner:
    """Aligns pieces of text and remembers them by number; with `counts`, their links are rated too."""

    def __init__(self, spec_a: str, model_b: bytes, counts: PairCounts | None = None):
        self.encoder = Encoder(spec_a, special_as_text=True)
        self.a = self.encoder.tokenizer
        self.b = SentencePieceProcessor(model_proto=model_b)
        byte = _byte_of_character()
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.bytes_a[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.lengths_a, self.lengths_b = (np.array(list(map(len, x))) for x in (self.bytes_a, self.bytes_b))
        by_bytes = {x: i for i, x in enumerate(self.bytes_b)}
        self.same = np.array([by_bytes.get(x, -1) for x in self.bytes_a])
        # A piece with a space after another character could join what this module cuts.
        self.by_piece = _cuts_at_spaces(spec_a) and not any("▁" in p.lstrip("▁") for p in pieces)
        self.counts = counts
        if counts is not None:
            ids = [str(i) for i in range(max(len(self.bytes_a), len(pieces)))]
            self.written = [i + mark for mark in ",|;" for i in ids]
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.characters = 0
        self.values = np.zeros((0, 7), dtype=np.int64)
        self.links = np.zeros(0, dtype=np.int64)  # A id * B's vocabulary size + B id
        self.rare = np.zeros(0, dtype=np.int64)
        self.n_rare = np.zeros(0, dtype=np.int64)
        self.texts: list[str] = []

    def full(self) -> bool:
        return len(self.known) > REMEMBERED or self.characters > REMEMBERED_CHARS

    def number(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the pieces of all texts, strung together, and how many each text has."""
        if self.by_piece and not any(t[:1] == " " or t[-1:] == " " or _SPACE_AFTER_SPACE.search(t) for t in texts):
            split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")  # the same, but faster
        else:
            split = pa.array([_CUT.split(t) if self.by_piece else [t] for t in texts], pa.list_(pa.large_string()))
        all_pieces = split.flatten().dictionary_encode()
        pieces = all_pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        numbers = np.fromiter(map(self.known.get, pieces, repeat(-1)), np.int64, len(pieces))
        missing = np.flatnonzero(numbers < 0).tolist()
        new = [pieces[i] for i in missing]
        # Pieces that end in white space can't be followed by another one.
        joined = [p for p in new if self.by_piece and p and not p[-1].isspace()]
        words = [p for p in joined if not p[0].isspace()]
        spaced = [p for p in joined if p[0].isspace()]
        runs = [(x[i:i + 4096], x is words) for x in (words, spaced) for i in range(0, len(x), 4096)]
        runs += [([p], False) for p in set(new).difference(joined)]
        learnt = [part for run in runs for part in self._align(*run)]
        if learnt:
            values, links, rare, n_rare = ([x[k] for x in learnt] for k in range(4))
            self.values = np.concatenate([self.values, *values])
            self.links = np.concatenate([self.links, *links])
            self.rare = np.concatenate([self.rare, *rare])
            self.n_rare = np.concatenate([self.n_rare, *n_rare])
            for piece in [p for run, _ in runs for p in run]:
                self.known[piece] = len(self.known)
                self.characters += len(piece)
            numbers[missing] = [self.known[pieces[i]] for i in missing]
        return numbers[all_pieces.indices.to_numpy()], pc.list_value_length(split).to_numpy().astype(np.int64)

    def _align(self, pieces: list[str], words: bool) -> list[tuple]:
        """Aligns distinct pieces in one go; `words` says that none begins or ends with white space."""
        text = " " + " ".join(pieces)
        if words:
            a = np.frombuffer(b"".join(self.encoder.after_spaces(pieces)), self.encoder.dtype).tolist()
        else:
            a = self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids
        b = self.b.encode(text[1:])
        raw = text.encode()
        if not b"".join(map(self.bytes_a.__getitem__, a)) == raw == b"".join(map(self.bytes_b.__getitem__, b)):
            if len(pieces) > 1:
                half = len(pieces) // 2
                return self._align(pieces[:half], words) + self._align(pieces[half:], words)
            none = np.zeros(0, dtype=np.int64)
            if self.counts is not None:
                self.texts.append("")
            return [(np.array([[0, 0, 0, 0, 1, 0, 0]]), none, none, np.zeros(1, dtype=np.int64))]
        n, a, b = len(pieces), np.array(a), np.array(b)
        ends = np.cumsum([1 + len(p.encode()) for p in pieces])
        ends_a, ends_b = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])
        both = np.intersect1d(ends_a, ends_b, assume_unique=True)
        of_a, of_b, of_group = (np.searchsorted(ends, e) for e in (ends_a, ends_b, both))
        first = np.searchsorted(ends_b, ends_a - self.lengths_a[a], side="right")
        n_links = np.searchsorted(ends_b, ends_a) - first + 1
        links = np.repeat(a, n_links) * len(self.bytes_b) + b[_ragged(first, n_links)]
        of_link = np.repeat(of_a, n_links)
        values = np.zeros((n, 7), dtype=np.int64)
        for column, of in ((N_A, of_a), (N_B, of_b), (N_GROUPS, of_group), (N_LINKS, of_link)):
            values[:, column] = np.bincount(of, minlength=n)
        rare, n_rare = links[:0], np.zeros(n, dtype=np.int64)
        if self.counts is not None:
            count = self._count(links)
            known = count > 0
            best = known & (count == self.counts.best[links % len(self.bytes_b)])
            np.add.at(values[:, N_BEST], of_link, best)
            np.add.at(values[:, COUNTS], of_link, count)
            rare, n_rare = links[~known], np.bincount(of_link[~known], minlength=n)
            self._write(a, b, np.searchsorted(both, ends_a), np.searchsorted(both, ends_b), of_a, of_b, n)
        return [(values, links if self.counts is None else links[:0], rare, n_rare)]

    def _count(self, links: np.ndarray) -> np.ndarray:
        """The corpus-wide count of each link, 0 for those of rare pairs."""
        c, width = self.counts, len(self.bytes_b)
        count = np.where(self.same[links // width] == links % width, c.same[links // width], 0)
        if len(c.keys):
            at = np.minimum(np.searchsorted(c.keys, links), len(c.keys) - 1)
            count = np.where(c.keys[at] == links, c.counts[at], count)
        return count

    def _write(self, a, b, group_a, group_b, of_a, of_b, n: int) -> None:
        """The groups of each piece as text: A ids, a bar, B ids, a semicolon."""
        places = np.concatenate([np.arange(len(a)) + np.searchsorted(group_b, group_a),
                                 np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")])
        size = len(self.written) // 3
        codes = np.concatenate([a + size * np.append(group_a[1:] != group_a[:-1], True),
                                b + 2 * size * np.append(group_b[1:] != group_b[:-1], True)])
        tokens = np.empty(len(places), dtype=np.int64)
        tokens[places] = codes
        tokens = [self.written[t] for t in tokens.tolist()]
        ends = np.cumsum(np.bincount(of_a, minlength=n) + np.bincount(of_b, minlength=n)).tolist()
        self.texts += ["".join(tokens[i:j]) for i, j in zip([0, *ends], ends)]


_aligners: dict[str, Aligner] = {}


def _aligner(key: str, *parts) -> Aligner:
    """The worker's aligner for one run; it lasts as long as the worker."""
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(*parts)
    return _aligners[key]


def _parts(batch: pa.RecordBatch, size: int = 1024) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, size) for i in range(0, batch.num_rows, size))


def align_tokenizers(docs: DataFrame, spec_a: str, model_b: bytes, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Alignment of each whole text under a byte-level tokenizer (A) and a sentencepiece model (B).

    `spec_a` is the text of a `tokenizers` file, `model_b` the bytes of a model file. A reads the
    text after a space, as B does by itself; neither adds special tokens. Returns doc_id,
    n_a, n_b (tokens), n_groups, n_links, n_best (links whose pair is the most frequent one of its
    B id in the corpus, ties included), count_sum (corpus-wide counts of the pairs, summed over
    the links) and groups (`a1,a2|b1;a3|b2,b3` by its SHA-256, hexadecimal).

    Texts that are null, empty, or not given back by the tokens of both have no tokens: zeros and
    an empty `groups`. Repeated rows and null ids each give a row.
    """
    spark = docs.sparkSession
    ship_package(spark)
    run = uuid.uuid4().hex
    models = spark.sparkContext.broadcast((spec_a, model_b))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(run, *models.value)
        width, seen = len(aligner.bytes_b), np.zeros(0)

        def counted() -> Iterator[pa.RecordBatch]:
            times = np.repeat(seen, aligner.values[:len(seen), N_LINKS])
            links = aligner.links[:len(times)]
            links, times = links[times > 0], times[times > 0]
            regular = aligner.same[links // width] == links % width
            vector = np.bincount(links[regular] // width, times[regular], len(aligner.same)).astype(np.int64)
            keys, at = np.unique(links[~regular], return_inverse=True)
            others = np.bincount(at, times[~regular], len(keys)).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"vector": [vector], "pair": pa.array([None], pa.int64()), "n": pa.array([None], pa.int64())})
            for i in range(0, len(keys), 100_000):
                some = keys[i:i + 100_000]
                yield pa.RecordBatch.from_pydict({"vector": pa.nulls(len(some), pa.list_(pa.int64())),
                                                  "pair": some, "n": others[i:i + 100_000]})

        for batch in batches:
            for part in _parts(batch):
                if aligner.full():
                    yield from counted()
                    aligner.forget()
                    seen = np.zeros(0)
                texts = [t for t in part.column(0).to_pylist() if t]
                if texts:
                    pieces, lengths = aligner.number(texts)
                    bad = np.add.reduceat(aligner.values[pieces, N_BAD], np.cumsum(lengths) - lengths) > 0
                    more = np.bincount(pieces[~np.repeat(bad, lengths)], minlength=len(aligner.values)).astype(float)
                    more[:len(seen)] += seen
                    seen = more
        yield from counted()

    counts = stored(docs.select(text).mapInArrow(count, "vector array<long>, pair long, n long"), "alignment-counts")
    width, size = SentencePieceProcessor(model_proto=model_b).vocab_size(), Tokenizer.from_str(spec_a).get_vocab_size()
    # At most one row per id of a vocabulary each, and fewer than FREQUENT pairs.
    vector = counts.where("vector IS NOT NULL").select(F.posexplode("vector").alias("a", "n")).where("n > 0").groupBy("a").agg(
        F.sum("n").alias("n")).toArrow()
    same = np.zeros(size, dtype=np.int64)
    same[vector["a"].to_numpy()] = vector["n"].to_numpy()
    pairs = stored(counts.where("pair IS NOT NULL").groupBy("pair").agg(F.sum("n").alias("n")), "alignment-pairs")
    highest = pairs.groupBy((F.col("pair") % width).alias("b")).agg(F.max("n").alias("n")).toArrow()
    best = np.zeros(width, dtype=np.int64)
    best[highest["b"].to_numpy()] = highest["n"].to_numpy()
    same_b = Aligner(spec_a, model_b).same
    np.maximum.at(best, same_b[same_b >= 0], same[same_b >= 0])
    links = pairs.agg(F.coalesce(F.sum("n"), F.lit(0))).head()[0]
    is_frequent = F.col("n") > links / FREQUENT
    frequent = pairs.where(is_frequent).toArrow()
    known = spark.sparkContext.broadcast(
        PairCounts(same, frequent["pair"].to_numpy(), frequent["n"].to_numpy(), best))

    schema = ("row binary, doc_id {}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
              "groups string, rare array<long>").format(docs.schema[doc_id].dataType.simpleString())

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(run + "-rated", *models.value, known.value)
        for batch in batches:
            for part in _parts(batch):
                if aligner.full():
                    aligner.forget()
                texts = part.column(1).to_pylist()
                pieces, lengths = aligner.number([t or "" for t in texts])
                starts = np.cumsum(lengths) - lengths
                values = np.add.reduceat(aligner.values[pieces], starts)
                empty = (values[:, N_BAD] > 0) | np.array([not t for t in texts])
                values[empty] = 0
                written = list(map(aligner.texts.__getitem__, pieces.tolist()))
                groups = ["" if none else hashlib.sha256("".join(written[i:i + n])[:-1].encode()).hexdigest()
                          for none, i, n in zip(empty.tolist(), starts.tolist(), lengths.tolist())]
                n_rare = aligner.n_rare[pieces] * ~np.repeat(empty, lengths)
                first = np.cumsum(aligner.n_rare) - aligner.n_rare
                rare = aligner.rare[_ragged(first[pieces], n_rare)]
                offsets = np.append(0, np.cumsum(np.add.reduceat(n_rare, starts)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([uuid.uuid4().bytes for _ in texts]), part.column(0),
                     *(pa.array(values[:, k]) for k in (N_A, N_B, N_GROUPS, N_LINKS, N_BEST, COUNTS)), pa.array(groups),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(rare))],
                    names=["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups", "rare"])

    rows = stored(docs.select(doc_id, text).mapInArrow(align, schema), "alignment-rows")
    tops = spark.createDataFrame(pa.table({"b": np.arange(width), "top": best}))
    rated = pairs.where(~is_frequent).join(F.broadcast(tops), F.col("pair") % width == F.col("b"))
    added = (
        rows.select("row", F.explode("rare").alias("pair")).join(rated, "pair").groupBy("row")
        .agg(F.sum("n").alias("more"), F.count_if(F.col("n") == F.col("top")).alias("more_best"))
    )
    return rows.drop("rare").join(added, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups")
