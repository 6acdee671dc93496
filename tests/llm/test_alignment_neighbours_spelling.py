"""Token alignment, nearest neighbours and spelling variants against plain Python, over rows with odd values."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tideline.llm import alignment, spelling
from tideline.llm.alignment import align_tokenizers
from tideline.llm.neighbours import VantageTree, nearest_neighbours
from tideline.llm.spelling import group_variants, letter_runs
from tideline.llm.tokenizing import read_tokenizer

# Invented texts.
TEXTS = [
    "The unbelievable cat's hat.", "The unbelievable cat's hat.", None, "", " ", "  two  spaces ", "a\t\n b\r\n ", "\x1c x\x00y",
    "▁ stands for a space", "<s> <|endoftext|> <0x41> </s>", "naïve ﬁne 東京 🙂 Ελλάδα", "x" * 30_000, "word " * 3_000, "nbsp  here",
]


def aligned(texts, spec, model):
    """Groups and links of each text, found token by token; None without tokens."""
    a, b = Tokenizer.from_str(spec), SentencePieceProcessor(model_proto=model)
    a.encode_special_tokens = True
    byte = alignment._byte_of_character()
    for text in texts:
        if not text:
            yield None
            continue
        tokens_a = [(i, bytes(byte[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
        tokens_b = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                    for i in b.encode(text)]
        if any(b"".join(t for _, t in tokens) != (" " + text).encode() for tokens in (tokens_a, tokens_b)):
            yield None
            continue
        links, groups, left, right, i, j, end_a, end_b = [], [], [], [], 0, 0, 0, 0
        while i < len(tokens_a) and j < len(tokens_b):
            (x, bytes_a), (y, bytes_b) = tokens_a[i], tokens_b[j]
            links.append((x, y))
            stop_a, stop_b = end_a + len(bytes_a), end_b + len(bytes_b)
            if stop_a <= stop_b:
                i, end_a, left = i + 1, stop_a, [*left, str(x)]
            if stop_b <= stop_a:
                j, end_b, right = j + 1, stop_b, [*right, str(y)]
            if stop_a == stop_b:
                groups.append(",".join(left) + "|" + ",".join(right))
                left, right = [], []
        yield len(tokens_a), len(tokens_b), groups, links


@pytest.mark.parametrize("frequent", [alignment.FREQUENT, 3])  # at 3, nearly all pairs are joined instead of held in memory
def test_alignment(spark, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as f, open(f"{folder}/piece_bpe_32k.model", "rb") as g:
        spec, model = f.read(), g.read()
    want, count, best = list(aligned(TEXTS, spec, model)), Counter(), Counter()
    assert [t for t, w in zip(TEXTS, want) if w is None] == [None, "", TEXTS[8]]
    count.update(link for w in want if w for link in w[3])
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    rows = [(i if i else None, t, "rare", 1) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pair string, row int").repartition(3)
    got = {r["doc_id"] or 0: tuple(r)[1:] for r in align_tokenizers(docs, spec, model).collect()}
    for i, w in enumerate(want):
        assert got[i] == ((0, 0, 0, 0, 0, 0, "") if w is None else (
            w[0], w[1], len(w[2]), len(w[3]), sum(count[x] == best[x[1]] for x in w[3]), sum(count[x] for x in w[3]),
            hashlib.sha256(";".join(w[2]).encode()).hexdigest()))
    assert align_tokenizers(docs.limit(0), spec, model).count() == 0


def nearest(rows, queries, k):
    """Every query's neighbours by comparing it with all vectors."""
    good = [(i, np.array(v, float)) for i, v in rows
            if i is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    for q, v in good:
        if q in queries:
            found = sorted((float(np.sqrt(((v - w) ** 2).sum())), i) for i, w in good if i != q and len(w) == len(v))[:k]
            yield from ((q, n, i, round(d, 9)) for n, (d, i) in enumerate(found, 1))


def test_alignment_encodes_a_word_once_whatever_signs_follow_it():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        aligner = alignment.Aligner(read_tokenizer(None, "byte_bpe_50k.json"), f.read())
    texts = ["a word word. word, (word)", " word  word. ", "<|endoftext|> word<|endoftext|>"]
    pieces, lengths = aligner.number(texts)
    assert [w for w in aligner.encoder.bases if w.startswith("word") and "<" not in w] == ["word"]
    wanted = [len(aligner.a.encode(" " + t, add_special_tokens=False).ids) for t in texts]
    assert np.add.reduceat(aligner.values[pieces, alignment.N_A], np.cumsum(lengths) - lengths).tolist() == wanted


def test_neighbours(spark):
    r = np.random.default_rng(1)
    rows = [(i, r.normal(size=6).tolist()) for i in range(700)]
    rows += [(i, [1.0, 0, 0, 0, 0, 0]) for i in range(1200, 700, -1)]  # many equal vectors
    rows += [(i, [float(i % 7 - 3), 1.0, 0, 0, 0, 0]) for i in range(1300, 1400)]  # equal distances
    nan, inf = float("nan"), float("inf")
    rows += [(2000, None), (2001, []), (2002, [0.0] * 6), (2003, [1.0, None, 0, 0, 0, 0]), (2004, [nan] * 6), (2005, [inf] * 6),
             (None, [1.0] * 6), (2006, [1.0, 2.0]), (2007, [1.5, 2.0]), (2008, [5.0])]
    queries = {5, 90, 705, 1200, 1303, 2000, 2002, 2004, 2006, 2008}
    typed = [(i, v and [x if x is None else float(x) for x in v], 1) for i, v in rows]
    df = spark.createDataFrame(typed, "vec_id long, embedding array<double>, score int").repartition(3)
    got = nearest_neighbours(df, df.where(df["vec_id"].isin(list(queries)))).collect()
    assert sorted((*x[:3], round(x[3], 9)) for x in map(tuple, got)) == sorted(nearest(rows, queries, 10))
    assert nearest_neighbours(df.limit(0), df).count() == nearest_neighbours(df, df.limit(0)).count() == 0


def test_relaxed_search_leaves_out_more():
    x = np.random.default_rng(2).normal(size=(4000, 3))
    tree, exact = VantageTree.build(x), np.sqrt(((x[:50, None] - x) ** 2).sum(-1))
    want = np.sort(exact, axis=1)[:, :10]
    assert np.allclose(np.sort(tree.search(x[:50], 10)[0], axis=1), want)
    relaxed = np.sort(tree.search(x[:50], 10, relax=3.0)[0], axis=1)
    assert (relaxed >= want - 1e-12).all() and 0.7 < np.isclose(relaxed, want).mean() < 1


@pytest.mark.parametrize("blocks", [spelling.FILTER_BLOCKS, 2])  # with 2 the filters let nearly everything pass
def test_spelling_variants(spark, monkeypatch, blocks):
    monkeypatch.setattr(spelling, "FILTER_BLOCKS", blocks)
    long = "z" * 2000
    counts = {"harbour": 700, "harbor": 120, "harbur": 20, "harbxur": 5, "hharbour": 6, "barbour": 700, "farbour": 4, "éclairs": 30,
              "eclairs": 6, "tunnel": 9, "tunnels": 9, "tunel": 60, long: 5, long + "z": 30, "lonely": 8, "o'clock": 90}
    words = [(w, 1) for w, n in counts.items() for _ in range(n)] + [(None, 1), ("", 1)]
    rows = group_variants(spark.createDataFrame(words, "word string, n int")).collect()
    c = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6 and "'" not in w}

    def near(a, b):
        if abs(len(a) - len(b)) > 1 or a == b:
            return False
        start = len(os.path.commonprefix([a, b]))
        return a[start + (len(a) >= len(b)):] == b[start + (len(b) >= len(a)):]

    want = {}
    for w, n in c.items():
        around = sorted((-m, x) for x, m in c.items() if near(w, x))
        form = around[0][1] if around and -around[0][0] >= 5 * n else None
        want[w] = (n, len(around), form, c.get(form))
    assert {r["word"]: tuple(r)[1:5] for r in rows} == want
    roots = {r["word"]: r["root"] for r in rows}
    assert roots["harbxur"] == roots["harbur"] == roots["harbor"] == "harbour" and roots["lonely"] == "lonely"
    assert group_variants(spark.createDataFrame([], "word string")).count() == 0


def test_letter_runs(spark):
    df = spark.createDataFrame([("Don't PANIC, Élan-vital 3x",), (None,), ("12",)], "t string")
    assert [r[0] for r in df.select(letter_runs(df["t"])).collect()] == [["don", "t", "panic", "Élan", "vital", "x"], [], []]
