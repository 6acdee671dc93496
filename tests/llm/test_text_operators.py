"""Operators on whole texts against plain Python, over rows with odd values."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest

from tideline.llm.decontamination import find_benchmark_passages
from tideline.llm.elias_fano import EliasFano
from tideline.llm.exact_dedup import BASES, PRIMES, combine, deduplicate, fingerprint
from tideline.llm.license_rules import BASE_PHRASES, ROOTS, rules_by_keyword
from tideline.llm.license_scan import scan_licenses
from tideline.llm.mixing import mix_sources, repeated_documents
from tideline.llm.token_counts import count_tokens
from tideline.llm.token_files import read_token_files, write_token_files
from tideline.llm.tokenizing import Encoder, encoder, read_tokenizer

# Invented texts; extra columns carry names that the operators use themselves.
LONG = "Word after word. " * 9000
TEXTS = [
    "Same text, twice.", "same TEXT, twice.", "Same text, twice!", None, "", "  \t\n ", "Écart écart ÉCART", "écart écart ÉCART",
    "Licensed under the Apache License, Version 2.0. CC-BY cc by", "GNU Lesser General Public License v3", "mit license",
    "a b c d e f g h i j k l m n o p q", LONG, LONG + "x", "x  y   z\n\n <|endoftext|> ok",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "s" if i % 3 else None, i, "k", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, row long, key string, size int").repartition(3)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def test_chunks_combine_to_the_hash_of_the_whole():
    text = bytes(range(256)) * 5
    whole = fingerprint(text)
    assert whole == fingerprint(text, chunk=64)
    for k, (base, prime) in enumerate(zip(BASES, PRIMES)):
        assert combine(fingerprint(text[:100])[k], fingerprint(text[100:])[k], len(text) - 100, base, prime) == whole[k]


@pytest.mark.parametrize("primes", [PRIMES, (2, 3)])  # tiny primes make different texts collide
def test_exact_groups(docs, primes):
    groups = {}
    for i, t in enumerate(TEXTS):
        groups.setdefault(lower(t), []).append(i)
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in deduplicate(docs, primes=primes, chunk=1024).collect()}
    assert got == {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}


def test_licenses(docs):
    got = {r["doc_id"]: r for r in scan_licenses(docs).collect()}
    assert {i: r["n_words"] for i, r in got.items()} == {i: len(words(t)) for i, t in enumerate(TEXTS)}
    both = got[8]
    assert (both["n_base"], both["first_word"], both["last_word"], both["base_labels"]) == (3, 3, 10, "apache,cc-by")
    assert got[9]["labels"] == "lgpl" and got[9]["base_labels"] == ""  # the longer name covers what lies in it
    assert got[10]["labels"] == "mit" and 0 < got[10]["score"] <= 1
    assert got[0]["labels"] == "" and got[0]["score"] == 0 and got[0]["first_word"] is None


def matches(pattern):
    """All texts that a licence rule matches, with 3 for every number."""
    todo, out = {pattern.removeprefix("(?<![^ ])").replace(r"\d+", "3")}, set()
    while todo:
        p = todo.pop()
        m = re.search(r"\(\?:([^()]*)\)(\??)|([^()])(\?)|\[(.)[^]]*\]", p)
        if m is None:
            out.add(p)
            continue
        options = m[1].split("|") if m[1] is not None else [m[3] or m[5]]
        todo |= {p[:m.start()] + o + p[m.end():] for o in options + [""] * bool(m[2] or m[4])}
    return out


def test_license_keywords_are_in_every_match():
    for keyword, rules in rules_by_keyword().items():
        for rule in rules:
            for text in matches(rule.pattern):
                assert re.fullmatch(rule.pattern, text) and keyword in text
                assert any(root in text for root in ROOTS)
    assert all(any(root in phrase for root in ROOTS) for phrase, _ in BASE_PHRASES)


def test_each_license_rule_labels_its_match_alone(spark):
    rows = {(text, rule.label) for rules in rules_by_keyword().values() for rule in rules
            for text in (min(matches(rule.pattern), key=len), max(matches(rule.pattern), key=len))}
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(sorted(rows))], "doc_id long, text string, label string")
    got = scan_licenses(docs).join(docs, "doc_id").collect()
    assert not [r["text"] for r in got if r["label"] not in r["labels"].split(",") or r["score"] < 0.5]
    tags = spark.createDataFrame([(0, "SPDX-License-Identifier: MPL-2.0"), (1, "// SPDX-License-Identifier: MIT-0"),
                                  (2, "Released under the GNU GPL v3"), (3, "distributed under MIT"), (4, "GNU LGPL 2.1")], "doc_id long, text string")
    assert {r["doc_id"]: (r["labels"], r["score"]) for r in scan_licenses(tags).collect()} == {
        0: ("mpl", 1.0), 1: ("mit-0", 1.0), 2: ("gpl", 0.95), 3: ("mit", 0.9), 4: ("lgpl", 0.7)}


def test_benchmark_windows(spark, docs):
    items = spark.createDataFrame(
        [(10, "C d e f G"), (9, "same text"), (8, "not there at all"), (7, None), (6, "word after word word")], "item_id long, text string")
    got = {r["doc"]["doc_id"]: (r["n_hit"], r["items"], r["contaminated"]) for r in find_benchmark_passages(docs, items, size=4).collect()}
    assert got[11] == (5, ["10"], True)
    assert got[0] == got[1] == got[2] == (2, ["9"], True)
    assert {i for i, g in got.items() if g[0]} == {0, 1, 2, 11, 12, 13} and len(got) == len(TEXTS)
    none = find_benchmark_passages(docs, items.limit(0)).collect()
    assert len(none) == len(TEXTS) and not any(r["n_hit"] for r in none)


def test_mix_reaches_its_targets(spark):
    rows = [(i, "w " * (1 + i % 40), "abc"[min(i % 7, 2)]) for i in range(2000)] + [(None, None, None)]
    made = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mix_sources(made)
    got = mix.collect()
    taken, target = {}, {}
    for r in got:
        taken[r["doc"]["source"]] = taken.get(r["doc"]["source"], 0) + r["copies"] * r["size"]
        target[r["doc"]["source"]] = r["target"]
        assert 0 <= r["copies"] <= 3
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in got))
    for source, words_taken in taken.items():
        assert words_taken == pytest.approx(target[source], rel=0.02)
    assert repeated_documents(mix).columns == made.columns
    assert repeated_documents(mix).count() == sum(r["copies"] for r in got)


def test_token_counts_and_files_match_the_tokenizer(spark, docs, scratch):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        spec = f.read()
    ids = [Tokenizer.from_str(spec).encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    for _ in range(2):  # the second time every count comes from the cache
        got = {r["doc_id"]: r["n_tokens"] for r in count_tokens(docs, spec, f"{scratch}/counts").collect()}
        assert got == {i: len(x) for i, x in enumerate(ids)}
    assert spark.read.parquet(f"{scratch}/counts").count() == len({t or "" for t in TEXTS})
    write_token_files(docs, spec, f"{scratch}/files", end_id=2, block=500)
    start, wanted = 0, {}
    for i, x in enumerate(ids):
        wanted[i] = (start, len(x) + 1, zlib.crc32(np.array([*x, 2], "<u4").tobytes()))
        start += len(x) + 1
    got = {r["doc_id"]: (r["start"], r["n_tokens"], r["ids_crc32"]) for r in read_token_files(spark, f"{scratch}/files").collect()}
    assert got == wanted
    pieces = [" ", "  ", "\n", "it's", "'ll", ",", " a", "b.", "é", "日本", "\x1c", "\x85", "<|endoftext|>", "7"]
    r = np.random.default_rng(0)
    odd = ["".join(r.choice(pieces, r.integers(0, 12))) for _ in range(3000)]
    e = encoder(spec)
    assert e.encode(odd) == e._whole(odd)


def test_a_word_is_encoded_once_whatever_signs_follow_it():
    e = Encoder(read_tokenizer(None, "byte_bpe_50k.json"))
    texts = ["a word word. word%%% word&&& word's** word<|endoftext|> word<|endoftext|>)"]
    assert e.encode(texts) == e._whole(texts)
    assert sorted(w for w in e.bases if w[0] == "w") == ["word", "word's", "word<|endoftext|>", "word<|endoftext|>)"]


def test_words_of_letters_skip_the_cut_into_words():
    e = Encoder(read_tokenizer(None, "byte_bpe_50k.json"))
    texts, seen, whole = ["a word, été naïve. it's x9", "one Größe two x  ﬁ ª"], [], e._whole
    e._whole = lambda some: seen.extend(some) or whole(some)
    found = [bytes(x) for x in e.encode(texts)]
    assert not any(w in t for t in seen for w in ("word", "été", "naïve", "Größe", "two")) and any("it's" in t for t in seen)
    assert found == whole(texts)


def test_elias_fano_gives_back_every_number():
    r = np.random.default_rng(1)
    for n, top in ((1, 0), (5, 10**9), (700, 3), (3000, 10**6)):
        numbers = np.sort(r.integers(0, top + 1, n))
        packed = EliasFano.encode(numbers)
        assert packed.decode().tolist() == numbers.tolist() == [packed.select(i) for i in range(n)]


def test_empty_table(docs):
    none = docs.limit(0)
    assert deduplicate(none).count() == scan_licenses(none).count() == mix_sources(none).count() == 0
