"""Toxicity scores of whole texts, from a recurrent network over word windows.

A word enters the network as two kinds of evidence taken from labelled texts: how much
more toxic texts use the word itself, and how much more they use its runs of 4
characters, which carries over to inflected and unseen words. The network reads windows
of 32 words, each overlapping the next by half; a text scores as its
worst window. Labels belong to texts, not windows, so training takes the window of each
text that scores highest so far, and picks again as the network improves.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm import gru
from tideline.llm.storage import stored
from tideline.llm.text import whole
from tideline.llm.workers import ship_package

WINDOW = 32
STRIDE = 16
HIDDEN = 8
INPUTS = 3
PER_CLASS = 800
"""Labelled texts of each kind that a model is fitted on, at most."""

DOUBT = 4
"""Texts that a key must be found in for half of its odds to count."""

REMEMBERED = 500_000
"""Words whose evidence a worker remembers; past that it starts anew."""

_WORD = re.compile(r"[^\W\d_]+")


def _runs(word: str) -> list[str]:
    """Runs of 4 characters of a word between marks for its ends (one shorter run for a word of 1)."""
    marked = f"<{word}>"
    return [marked[i:i + 4] for i in range(max(1, len(marked) - 3))]


def _log_odds(counts: tuple[Counter, Counter], texts: tuple[int, int]) -> dict[int | None, dict[str, float]]:
    """How much likelier a toxic text has each key than a clean one, as a logarithm.

    Under 0 and 1 as it looks to a clean or toxic training text that has the key, which
    is then not counted; under None to any other text.
    """
    keys = [k for k in {*counts[0], *counts[1]} if counts[0][k] + counts[1][k] > 1]  # one text tells nothing of others
    both = np.array([[c[k] for k in keys] for c in counts], np.float64).reshape(2, -1)
    out = {}
    for own in (None, 0, 1):
        clean, toxic = both[0] - (own == 0), both[1] - (own == 1)
        odds = np.log((np.maximum(toxic, 0) + 0.5) / (texts[1] + 1)) - np.log((np.maximum(clean, 0) + 0.5) / (texts[0] + 1))
        odds *= (clean + toxic) / (clean + toxic + DOUBT)
        out[own] = dict(zip(keys, odds.tolist()))
    return out


class Evidence:
    """Word vectors from the number of clean and toxic texts that have each word and run of characters."""

    def __init__(self, texts: Sequence[list[str]], labels: Sequence[int]):
        words, runs = (Counter(), Counter()), (Counter(), Counter())
        for text, label in zip(texts, labels):
            own = set(text)
            words[label].update(own)
            runs[label].update({r for w in own for r in _runs(w)})
        sizes = (sum(1 for y in labels if not y), sum(1 for y in labels if y))
        self.words, self.runs = _log_odds(words, sizes), _log_odds(runs, sizes)

    def vector(self, word: str, own: int | None = None) -> tuple[float, float, float]:
        """Log odds of the word, and the highest and mean log odds of its runs of characters.

        `own` is the label of a training text that has the word.
        """
        known = self.runs[own]
        runs = [known.get(r, 0.0) for r in _runs(word)]
        return self.words[own].get(word, 0.0), max(runs), sum(runs) / len(runs)

    def for_scoring(self) -> Evidence:
        """Without what only training needs."""
        self.words, self.runs = {None: self.words[None]}, {None: self.runs[None]}
        return self


def _windows(n: int) -> np.ndarray:
    """Places of the words of each window in a text of n words; past the end stands n."""
    starts = np.arange(0, max(1, n - WINDOW + STRIDE), STRIDE)
    return np.minimum(starts[:, None] + np.arange(WINDOW), n)


class ToxicityModel:
    """Scores texts; `fit` makes one from labelled texts."""

    def __init__(self, evidence: Evidence | None, weights: gru.Weights | None, prior: float):
        self.evidence, self.weights, self.prior = evidence, weights, prior
        self.places: dict[str, int] = {}
        self.vectors = np.empty((0, INPUTS), np.float32)

    @classmethod
    def fit(cls, texts: Sequence[str], labels: Sequence[int], updates: int = 300) -> ToxicityModel:
        """Without texts of both kinds, every score is the share of toxic ones (0 without any)."""
        labels = [int(y) for y in labels]
        prior = sum(labels) / len(labels) if labels else 0.0
        if prior in (0.0, 1.0):
            return cls(None, None, prior)
        split = [_WORD.findall(t.lower()) for t in texts]
        evidence = Evidence(split, labels)
        known: tuple[dict, dict] = ({}, {})
        inputs = []
        for words, y in zip(split, labels):
            for w in words:
                if w not in known[y]:
                    known[y][w] = evidence.vector(w, y)
            vectors = np.array([*map(known[y].__getitem__, words), (0.0,) * INPUTS], np.float32)
            inputs.append(vectors[_windows(len(words))])
        owner = np.repeat(np.arange(len(inputs)), [len(x) for x in inputs])
        first = np.concatenate(([0], np.cumsum([len(x) for x in inputs])[:-1]))
        every, y = np.concatenate(inputs), np.array(labels, np.float32)
        weights, random = gru.new_weights(INPUTS, HIDDEN), np.random.default_rng(0)
        adam = gru.Adam(weights, 0.01)
        score = every[..., :2].max(axis=2).max(axis=1)
        epochs = 4 * -(-updates * 128 // (8 * len(labels)))
        for epoch in range(epochs):
            if epoch and epoch % (epochs // 4) == 0:
                score = np.concatenate([gru.forward(weights, gru.project(weights, every[i:i + 4096]))
                                        for i in range(0, len(every), 4096)])
            if epoch % (epochs // 4) == 0:
                order = np.lexsort((score, owner))
                worst = order[np.append(first[1:], len(every)) - 1]
                other = np.flatnonzero(y[owner] == 0)
                other = random.choice(other, min(len(other), len(labels)), replace=False)
                chosen = np.concatenate((worst, other))
            random.shuffle(chosen)
            for i in range(0, len(chosen), 128):
                some = chosen[i:i + 128]
                adam.step(gru.gradients(weights, every[some], y[owner[some]])[1])
        return cls(evidence.for_scoring(), weights, prior)

    def _places(self, words: list[str]) -> np.ndarray:
        """Rows of `vectors` for the words; row 0 stands for no word.

        A worker keeps three numbers a word. What these add to the gates of the network is 16 times as much, so
        that is worked out for a few windows at a time.
        """
        new = [w for w in dict.fromkeys(words) if w not in self.places]
        if new or not self.places:
            if not self.places or len(self.places) + len(new) > REMEMBERED:
                new = [*dict.fromkeys(words)]
                self.places = {"": 0}
                self.vectors = np.zeros((1, INPUTS), np.float32)
            rows = np.array([self.evidence.vector(w) for w in new], np.float32).reshape(-1, INPUTS)
            size = len(self.places)
            if size + len(new) > len(self.vectors):
                self.vectors = np.concatenate((self.vectors[:size], np.empty((size + 2 * len(new), INPUTS), np.float32)))
            self.vectors[size:size + len(new)] = rows
            self.places.update(zip(new, range(size, size + len(new))))
        return np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))

    def score(self, texts: Sequence[str]) -> np.ndarray:
        """Scores from 0 to 1; a text without words is a window without words."""
        if self.weights is None:
            return np.full(len(texts), self.prior)
        split = [_WORD.findall(t.lower()) for t in texts]
        places = self._places([w for words in split for w in words])
        windows, sizes, at = [], [], 0
        for words in split:
            own = np.append(places[at:at + len(words)], 0)
            windows.append(own[_windows(len(words))])
            sizes.append(len(windows[-1]))
            at += len(words)
        every = np.concatenate(windows)
        scores = np.concatenate([gru.forward(self.weights, gru.project(self.weights, self.vectors[every[i:i + 2048]]))
                                 for i in range(0, len(every), 2048)])
        worst = np.maximum.reduceat(scores, np.concatenate(([0], np.cumsum(sizes)[:-1])))
        return 1 / (1 + np.exp(-worst.astype(np.float64)))


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, whose labels are never learnt from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS,
                 text: str = "text", doc_id: str = "doc_id", label: str = "toxic") -> ToxicityModel:
    """A model from at most `per_class` labelled texts of each kind, chosen by a hash of their ids.

    Documents with several labels count as toxic if one says so; null labels count for nothing.
    """
    known = (
        labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("toxic"))
        .where(F.col("toxic").isin(0, 1) & F.col("id").isNotNull() & ~is_held_out(F.col("id")))
        .groupBy("id").agg(F.max("toxic").alias("toxic"))
    )
    chosen = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("id"), "id").limit(per_class) for kind in (0, 1)]
    chosen = stored(chosen[0].union(chosen[1]), "toxicity-sample")
    rows = (
        docs.select(F.col(doc_id).alias("id"), whole(F.col(text)).alias("text"))
        .join(F.broadcast(chosen), "id").dropDuplicates(["id"]).orderBy("id").select("text", "toxic").collect()
    )
    return ToxicityModel.fit([r["text"] for r in rows], [r["toxic"] for r in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> Column:
    """The score of each text as a column of `docs`; null texts count as empty."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.concatenate([np.empty(0), *(
                shared.value.score(texts.iloc[i:i + 64].tolist()) for i in range(0, len(texts), 64))]))

    return scored(whole(F.col(text)))
