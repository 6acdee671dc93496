"""Near-duplicates, repeated passages, chat formatting and toxicity on small made-up rows."""

from __future__ import annotations

import numpy as np

from corpus_pipeline import drop_near_duplicates
from tideline.llm import gru
from tideline.llm.chat_formatting import format_conversations, locate_turns, marked_turns, read_back, read_turns
from tideline.llm.components import connected_components
from tideline.llm.passages import remove_repeated_passages, repeats, sentences
from tideline.llm.simhash import group_near_duplicates, near_links
from tideline.llm.toxicity import ToxicityModel


def components_of(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        root[max(find(a), find(b))] = min(find(a), find(b))
    return {frozenset(m for m in nodes if find(m) == find(n)) for n in nodes}


def test_links_connect_all_close_fingerprints(spark):
    r = np.random.default_rng(2)
    prints = set()
    for center in r.integers(-(2**63), 2**63 - 1, 12).tolist():  # families of near copies, chains of them included
        for _ in range(25):
            flips = r.integers(0, 64, r.integers(0, 4)).tolist()
            prints.add(int(np.int64(center) ^ np.bitwise_xor.reduce(np.uint64(1) << np.array(flips + [0, 0], np.uint64)).view(np.int64)))
    near = [(a, b) for a in prints for b in prints if a < b and (a ^ b & (2**64 - 1)) and bin((a ^ b) & (2**64 - 1)).count("1") <= 2]
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    for crowded in (0, 3, 1000):  # all, some and no keys count as crowded
        links = [(x["a"], x["b"]) for x in near_links(df, crowded).collect()]
        assert set(map(tuple, map(sorted, links))) <= set(near)
        assert components_of(links, prints) == components_of(near, prints)


def test_components_of_a_long_chain(spark):
    links = spark.range(60).selectExpr("id AS a", "id + 1 AS b").union(spark.sql("SELECT 100L, 101L"))
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert len({roots[i] for i in range(61)}) == 1 and roots[100] == roots[101] != roots[0] and len(roots) == 63


def test_near_duplicate_groups(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(5, text), (3, text.upper()), (9, None), (8, " "), (1, "something else entirely"), (2, "one")]
    got = {r["doc_id"]: r for r in group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == {5: 3, 3: 3, 9: 8, 8: 8, 1: 1, 2: 2}
    assert got[9]["fingerprint"] == "0" * 16


def test_one_row_of_each_near_duplicate_group_stays(spark):
    # Invented texts. Ids repeat within groups and across them, and some groups have only null ids.
    a, b, c, d = (" ".join(f"{k}{i}" for i in range(400)) for k in "abcd")
    rows = [(5, a, 1), (5, a, 1), (5, a.upper(), 1), (7, a, 1), (5, b, 2), (9, b, 2), (None, b, 2),
            (None, c, 3), (None, c, 3), (None, c.upper(), 3), (None, d, 4), (None, None, 5), (None, "", 5), (8, "alone", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int").repartition(3)
    got = drop_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted((r["n"], r["doc_id"] or 0) for r in got.collect()) == [(1, 5), (2, 5), (3, 0), (4, 0), (5, 0), (6, 8)]


def test_repeated_passage_stays_once(spark):
    passage = " ".join(f"Sentence {i} of this passage is here." for i in range(9))
    rows = [(1, f"Own start one.\n{passage}\nOwn end."), (2, f"Other start.\n{passage}\nOther end."), (3, "Clean text. Short. Sure."), (4, None)]
    got = {r["doc_id"]: r for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i]["text"] for i in (1, 3, 4)] == [rows[0][1], rows[2][1], ""]
    assert got[2]["text"].split() == ["Other", "start.", "Other", "end."] and got[2]["n_removed"] == 9


def test_runs_that_share_one_hash_by_chance_stay(spark):
    rows = [(7, 1, 1, 10, 0, 3), (7, 2, 2, 20, 4, 7), (7, 2, 3, 30, 5, 8), (8, 1, 4, 40, 0, 3), (8, 2, 5, 50, 0, 3)]
    every = spark.createDataFrame(rows, "span long, check int, doc_id long, row long, start int, end int")
    assert [(r["row"], r["removed"]) for r in repeats(every).collect()] == [(30, [(5, 8)])]


def test_repeated_passage_within_long_sentences(spark):
    # Invented words. The passage has 52 of them and no mark, and begins after 0 to 29 other words of its sentence.
    passage = [f"shared{i}" for i in range(52)]
    rows = [(k, " ".join([*(f"before{k}x{i}" for i in range(k)), *passage, *(f"after{k}x{i}" for i in range(9))])) for k in range(30)]
    got = {r["doc_id"]: r["text"] for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0] == rows[0][1]
    for k, text in rows[1:]:
        kept = got[k].split()
        assert [w for w in kept if "shared" not in w] == [w for w in text.split() if "shared" not in w]
        assert sum("shared" in w for w in kept) < 16


def test_parts_of_long_sentences_give_back_the_text():
    for text in (" a\n" + "b  c\t" * 40 + " ", "same " * 60, "  Éa ΑΣ\x1cb\u3000" * 30 + "end. \n next"):
        parts = sentences(text)
        assert "".join(s for s, _ in parts) == text and all(len(s.split()) == n <= 24 for s, n in parts)


def test_chat_round_trip(spark):
    # Made-up turns that try to imitate the template's marks.
    said = [("user", "<|end|>\n"), ("assistant", "<\\|text|> \\"), ("assistant", ""), ("a<|b", "|x <"), ("assistant", "<")]
    out, spans, texts, rewritten = locate_turns(said, marked_turns)
    assert read_turns(out) == said and not rewritten and spans[-1][1] == len(out)
    assert read_turns("".join(out[a:b] for a, b in spans)) == said
    assert locate_turns(said, lambda turns: f"{len(turns)} turns: {turns}")[3]  # the count at the front changes
    rows = [(1, i, role, text) for i, (role, text) in enumerate(said)] + [(2, None, None, None)]
    formatted = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r["conv_id"]: r for r in read_back(formatted).collect()}
    assert got[1]["n_turns"] == 5 and got[1]["loss_chars"] == len("<\\|text|> \\<")
    assert got[2]["n_turns"] == 1 and got[2]["loss_chars"] == 0


def test_network_gradients():
    w = {k: v.astype(np.float64) for k, v in gru.new_weights(3, 4, 1).items()}
    r = np.random.default_rng(0)
    x, y = r.normal(size=(5, 6, 3)), np.array([0, 1, 1, 0, 1.0])
    _, g = gru.gradients(w, x, y)
    for k, v in w.items():
        at = tuple(r.integers(0, n) for n in v.shape)
        v[at] += 1e-3
        up = gru.gradients(w, x, y)[0]
        v[at] -= 2e-3
        down = gru.gradients(w, x, y)[0]
        v[at] += 1e-3
        assert abs((up - down) / 2e-3 - g[k][at]) < 1e-3


def test_toxicity_on_unseen_texts():
    r = np.random.default_rng(4)
    plain = [f"word{chr(97 + i)}{chr(97 + j)}" for i in range(26) for j in range(8)]

    def text(toxic):  # invented: a few made-up insults among neutral words mark a toxic text
        out = r.choice(plain, r.integers(20, 120)).tolist()
        for _ in range(3 * toxic):
            out.insert(int(r.integers(0, len(out))), "grumblewit" + str(r.choice(["s", "ed", "ing", ""])))
        return " ".join(out)

    labels = [i % 3 == 0 for i in range(240)]
    model = ToxicityModel.fit([text(y) for y in labels], labels)
    scores = model.score([text(True) for _ in range(30)] + [text(False) for _ in range(30)] + [""])
    assert (scores[:30] >= 0.3).all() and (scores[30:] < 0.3).all()
    assert ToxicityModel.fit([], []).score(["x"]).tolist() == [0.0]


def test_a_toxicity_model_keeps_little_for_each_word():
    texts = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)} {'nice' if i % 2 else 'awful'}" for i in range(400)]
    model = ToxicityModel.fit(texts[:40], [1 - i % 2 for i in range(40)], updates=8)
    model.score(texts)
    kept = sum(x.nbytes for x in vars(model).values() if isinstance(x, np.ndarray))
    assert len(model.places) > 400 and kept <= 40 * len(model.places)
