"""Formatting conversations with a template that is treated as a black box.

A template is any function from a list of turns to a text. Rendering the first
1, 2, 3... turns and comparing each output with the one before shows where a turn
lies, without knowing the template. If an output doesn't begin with the one before,
the template rewrites history (it may drop or reword old turns), and such a
conversation is flagged: its earlier spans can't be trusted for training.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from hashlib import sha256
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.workers import ship_package

Turn = tuple[str, str]
"""Role and text."""

Template = Callable[[Sequence[Turn]], str]

_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    r"""Texts may hold `<|`, which begins every mark of the template: `<|` becomes `<\|`, `<\|` becomes `<\\|`."""
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def marked_turns(turns: Sequence[Turn]) -> str:
    """The template used by default."""
    return "".join(f"<|turn|>{escape(role)}<|text|>{escape(text)}<|end|>\n" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that `marked_turns` wrote."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def locate_turns(turns: Sequence[Turn], template: Template) -> tuple[str, list[tuple[int, int]], list[tuple[int, int]], bool]:
    """Output of the template; for each turn where it lies and where its text lies; whether history was rewritten.

    The text of a turn begins where outputs for two different one-letter texts
    first differ, and is as long as it makes the output longer than an empty text does.
    """
    spans, texts, rewritten, before = [], [], False, template([])
    for k, (role, _) in enumerate(turns):
        done = turns[:k]
        out = template(turns[:k + 1])
        if out.startswith(before):
            start = len(before)
        else:
            rewritten, start = True, len(commonprefix([before, out]))
        a, b, empty = (template([*done, (role, probe)]) for probe in ("a", "b", ""))
        at = len(commonprefix([a, b]))
        spans.append((start, len(out)))
        texts.append((at, at + len(out) - len(empty)))
        before = out
    return before, spans, texts, rewritten


FORMATTED = ("conv_id long, formatted string, roles array<string>, turn_starts array<long>, turn_ends array<long>, "
             "loss_starts array<long>, loss_ends array<long>, rewrites_history boolean")
_ARROW = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("roles", pa.list_(pa.string())),
                    *[(c, pa.list_(pa.int64())) for c in ("turn_starts", "turn_ends", "loss_starts", "loss_ends")],
                    ("rewrites_history", pa.bool_())])
_READ = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                   ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def format_conversations(turns: DataFrame, template: Template = marked_turns,
                         trained_roles: Sequence[str] = ("assistant",)) -> DataFrame:
    """One formatted text per conversation, with the span of each turn and the loss mask.

    `turns` has conv_id, turn, role and text. Rows are taken in the order of
    turn, then role and text where turns are equal or repeated; null turns come
    first, null roles and texts count as empty. Returns conv_id, formatted,
    roles, turn_starts and turn_ends, loss_starts and loss_ends (the texts of
    `trained_roles`; all spans in characters) and rewrites_history. A
    conversation becomes one row, so it must fit a row; each turn renders the
    turns before it once more.
    """
    ship_package(turns.sparkSession)
    trained = frozenset(trained_roles)

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                said = [(t["role"], t["text"]) for t in r["turns"]]
                out, spans, texts, rewritten = locate_turns(said, template)
                loss = [t for t, (role, _) in zip(texts, said) if role in trained]
                rows.append((r["conv_id"], out, [role for role, _ in said], [a for a, _ in spans], [b for _, b in spans],
                             [a for a, _ in loss], [b for _, b in loss], rewritten))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)], schema=_ARROW)

    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.mapInArrow(render, FORMATTED)


def read_back(formatted: DataFrame) -> DataFrame:
    """What conversations formatted with `marked_turns` say, as read from the formatted text alone.

    Returns conv_id, n_turns, turns_sha256 (of role, newline, text, newline per
    turn), loss_chars and loss_sha256 (of all text under the loss mask, joined)
    and formatted_chars.
    """
    ship_package(formatted.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                text = r["formatted"]
                turns = read_turns(text)
                loss = "".join(unescape(text[a:b]) for a, b in zip(r["loss_starts"], r["loss_ends"]))
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                rows.append((r["conv_id"], len(turns), sha256(said.encode()).hexdigest(), len(loss),
                             sha256(loss.encode()).hexdigest(), len(text)))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), _READ.types)], schema=_READ)

    return formatted.select("conv_id", "formatted", "loss_starts", "loss_ends").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
