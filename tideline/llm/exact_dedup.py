"""Exact deduplication by composable polynomial fingerprints.

The bytes b1..bn of a text are the digits of a number in a large base, taken
modulo a prime. Chunks are hashed side by side and combined by shifting the left
part by the length of the right one, so that a huge text needs no pass in
order, and one stored in pieces can be hashed where each piece lies. Texts with
equal fingerprints are then compared chunk by chunk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.storage import small_side, stored
from tideline.llm.text import whole
from tideline.llm.workers import ship_package

CHUNK = 1 << 16
"""Bytes hashed at once and compared at once."""

HELD = 1 << 24
"""Bytes of pieces a task gathers before it hands them on."""

PRIMES = (2147483647, 2147483629)
"""Moduli of the two halves of a fingerprint: the largest primes below 2 to the 31st."""

BASES = (1664525, 22695477)
"""The base of each half."""


def _powers(base: int, prime: int, n: int) -> np.ndarray:
    """base ** (n - 1), ..., base, 1 modulo prime."""
    p = [1]
    for _ in range(n - 1):
        p.append(p[-1] * base % prime)
    return np.array(p[::-1], dtype=np.uint64)


_tables: dict[tuple[int, int, int], np.ndarray] = {}


def combine(left: int, right: int, right_length: int, base: int, prime: int) -> int:
    """Hash of two neighbouring parts joined, from their hashes and the length of the right one."""
    return (left * pow(base, right_length, prime) + right) % prime


def fingerprint(text: bytes, primes: tuple[int, ...] = PRIMES, chunk: int = CHUNK) -> tuple[int, ...]:
    """The polynomial hash of `text` under each prime."""
    digits = np.frombuffer(text, dtype=np.uint8).astype(np.uint64)
    full = len(digits) // chunk * chunk
    out = []
    for base, prime in zip(BASES, primes):
        if (base, prime, chunk) not in _tables:
            _tables[base, prime, chunk] = _powers(base, prime, chunk)
        table = _tables[base, prime, chunk]
        h = 0
        for part in digits[:full].reshape(-1, chunk) @ table:
            h = combine(h, int(part) % prime, chunk, base, prime)
        rest = digits[full:]
        out.append(combine(h, int(rest @ table[chunk - len(rest):]) % prime, len(rest), base, prime))
    return tuple(out)


def deduplicate(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                primes: tuple[int, int] = PRIMES, chunk: int = CHUNK) -> DataFrame:
    """The group of equal texts each document belongs to, and the one that stays.

    Texts are equal when they have the same bytes after A-Z are put in lower
    case; a null text counts as empty. Returns a row per row of `docs`: doc_id,
    keep_id (largest id of its group), group_size, kept, text_sha256 (of the
    text in lower case). Rows that repeat an id and text count as members
    each and are marked alike. A null id is kept only if its group has no other.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(doc_id).alias("doc_id"), whole(F.col(text)).cast("binary").alias("text"))

    @F.pandas_udf("n_bytes long, a long, b long, sha256 string")
    def hashed(texts: pd.Series) -> pd.DataFrame:
        out = []
        for t in texts:
            low = t.lower()
            out.append((len(low), *fingerprint(low, primes, chunk), hashlib.sha256(low).hexdigest()))
        return pd.DataFrame(out, columns=["n_bytes", "a", "b", "sha256"])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        held = 0
        for batch in batches:
            for t in batch.column("text"):
                low = t.as_py().lower()
                key = (len(low), *fingerprint(low, primes, chunk))
                for place, start in enumerate(range(0, len(low), chunk)):
                    found.append((*key, place, low[start:start + chunk]))
                    held += chunk if start else len(low)
                    if held > HELD:
                        yield _piece_batch(found)
                        found, held = [], 0
        if found:
            yield _piece_batch(found)

    prints = stored(rows.select("doc_id", hashed("text").alias("h")).select("doc_id", "h.*"), "fingerprints")
    same = ["n_bytes", "a", "b"]

    # Every distinct piece behind a fingerprint, copies merging before the shuffle. Two pieces in one place are a collision.
    collided = (
        rows.select("text").mapInArrow(pieces, "n_bytes long, a long, b long, place long, piece binary")
        .distinct().groupBy(*same, "place").count().where("count > 1")
        .select(*same, F.lit(True).alias("collided")).distinct()
    )
    collided = small_side(stored(collided, "fingerprint-collisions"))
    members = prints.join(collided, same, "left").withColumn(
        "part", F.when(F.col("collided"), F.col("sha256")).otherwise(""))
    group = [*same, "part"]
    groups = members.groupBy(*group).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return members.join(groups, group).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("sha256").alias("text_sha256"))


def _piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["n_bytes", "a", "b", "place", "piece"]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)
