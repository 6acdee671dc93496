"""Scanning documents for licences with ordered signature rules.

Each text is brought to words parted by single spaces. A keyword decides
which rules are tried at all. Every match is a detection: an interval of words
with a label and a priority. A detection inside an interval of the same or a higher
priority is dropped, so `licensed under the gnu lesser general public license` counts
once. All of this happens within a row: no rows are moved.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.license_rules import BASE_PHRASES, FORMS, ROOTS, rules_by_keyword
from tideline.llm.text import NOT_PLAIN, lower_ascii

RULES = "array<struct<keyword:string,rules:array<struct<pattern:string,label:string,priority:int,confidence:double>>>>"

LEVELS = 1 + max(priority for priority, _, _ in FORMS)


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(words: Column, pattern: Column) -> Column:
    """First word and end (exclusive) of each match of `pattern`, which takes the space after each of its words."""
    found = F.regexp_extract_all(words, pattern, F.lit(0))
    gaps = F.slice(F.split(words, pattern), 1, F.size(found))
    steps = F.zip_with(gaps, found, lambda gap, match: F.struct(_spaces(gap).alias("gap"), _spaces(match).alias("length")))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,stop:int>>").alias("out"))

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        stop = start + step["length"]
        place = F.struct(start.alias("start"), stop.alias("stop"))
        return F.struct(stop.alias("at"), F.concat(state["out"], F.array(place)).alias("out"))

    return F.aggregate(steps, nothing, add, lambda state: state["out"])


def _detections(words: Column) -> Column:
    """Matches of all rules whose keyword the text holds, those that start first and reach farthest in front."""
    groups = [{"keyword": keyword, "rules": [r._asdict() for r in rules]} for keyword, rules in rules_by_keyword().items()]
    groups = F.from_json(F.lit(json.dumps(groups)), RULES)
    rules = F.flatten(F.transform(F.filter(groups, lambda g: F.contains(words, g["keyword"])), lambda g: g["rules"]))
    matches = F.transform(rules, lambda r: F.transform(_places(words, r["pattern"]), lambda p: F.struct(
        p["start"].alias("start"), (-p["stop"]).alias("before"), r["priority"].alias("priority"),
        r["label"].alias("label"), r["confidence"].alias("confidence"))))
    return F.array_sort(F.flatten(matches))


def _kept(detections: Column) -> Column:
    """Distinct labels of the detections that no other covers, and the highest confidence among them.

    `reach` has, for each priority, how far detections of it have reached so far.
    """
    nothing = F.struct(F.array(*[F.lit(0)] * LEVELS).alias("reach"), F.array().cast("array<string>").alias("labels"),
                       F.lit(0.0).alias("score"))

    def add(state: Column, d: Column) -> Column:
        stop = -d["before"]
        covered = F.array_max(F.slice(state["reach"], 1, d["priority"] + 1)) >= stop
        reach = F.transform(state["reach"], lambda v, i: F.when(i == d["priority"], F.greatest(v, stop)).otherwise(v))
        return F.when(covered, state).otherwise(F.struct(
            reach.alias("reach"), F.array_union(state["labels"], F.array(d["label"])).alias("labels"),
            F.greatest(state["score"], d["confidence"]).alias("score")))

    return F.aggregate(detections, nothing, add)


def _base_places(words: Column, phrase: str, label: str) -> Column:
    places = _places(words, F.lit(rf"(?<![^ ]){phrase} "))
    return F.transform(places, lambda p: F.struct(p["start"].alias("start"), F.lit(label).alias("label")))


def scan_licenses(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Licences named in each whole text.

    Returns a row per row of `docs`: doc_id, n_words, n_base (places of the base
    phrases), first_word and last_word (where the first and last of these begin,
    counted from 0; null without any), base_labels and labels (those of the base
    phrases, and of all signatures; distinct, sorted, comma-joined) and score (0 to 1, how
    surely the text states a licence). Null texts have no words. Letters A-Z
    match in either case.
    """
    parted = F.regexp_replace(lower_ascii(F.col(text)), NOT_PLAIN, " ")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.ltrim(F.concat(parted, F.lit(" "))).alias("words"))
    # One space stands after each word, and none before the first.
    rows = rows.select("doc_id", F.regexp_replace("words", "  $", " ").alias("words"))
    words = F.col("words")
    worth = F.lit(False)
    for root in ROOTS:
        worth = worth | F.contains(words, F.lit(root))
    base = F.flatten(F.array(*[_base_places(words, phrase, label) for phrase, label in BASE_PHRASES]))
    rows = rows.select(
        "doc_id", _spaces(words).cast("long").alias("n_words"),
        F.when(worth, F.struct(base.alias("base"), _kept(_detections(words)).alias("kept"))).alias("found"))
    starts = F.transform("found.base", lambda b: b["start"].cast("long"))
    base_labels = F.coalesce(F.transform("found.base", lambda b: b["label"]), F.array().cast("array<string>"))
    labels = F.coalesce("found.kept.labels", F.array().cast("array<string>"))
    return rows.select(
        "doc_id", "n_words", F.coalesce(F.size(starts), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.concat_ws(",", F.array_sort(F.array_distinct(base_labels))).alias("base_labels"),
        F.concat_ws(",", F.array_sort(F.array_union(base_labels, labels))).alias("labels"),
        F.coalesce("found.kept.score", F.lit(0.0)).alias("score"))
