"""Near-duplicate documents by SimHash, found through Golay-code keys.

A fingerprint is cut into three segments. Of two fingerprints that differ in two
bits at most, some pair of segments differs in one bit at most; and codewords of
close segments meet (see `golay`). So each fingerprint is stored under the codeword
indices of each pair of segments, and looked up under those of its neighbours.
What meets there is compared bit by bit.

Where a key gathers many fingerprints, as a large family of near copies does,
comparing all pairs would grow with the square of the family. Two
fingerprints differ in two bits at most exactly if some 64-bit string lies within one
bit of both, so those fingerprints are linked through these strings instead, each
of which at most 65 fingerprints share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm import golay
from tideline.llm.components import connected_components
from tideline.llm.storage import small_side, stored
from tideline.llm.text import whole
from tideline.llm.workers import ship_package

SEGMENTS = ((0, 21), (21, 21), (42, 22))
"""First bit and number of bits of each segment."""

PAIRS = ((0, 1), (0, 2), (1, 2))

CROWDED = 32
"""Fingerprints under one key up to which they are compared pair by pair."""

DISTANCE = 2
"""The largest number of differing bits for which these keys find every link."""


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of a text: a bit is set if it is set in over half of the shingles' hashes."""
    words = text.lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle + 1)
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, last, 4096):
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), 42)
                           for i in range(start, min(start + 4096, last))], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > last, bitorder="little").view("<i8")[0])


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each fingerprint and pair of segments: its own key, and the keys to look it up under."""
    for batch in batches:
        for start in range(0, batch.num_rows, 4096):
            prints = batch.column("fingerprint").to_numpy(zero_copy_only=False)[start:start + 4096]
            words = [golay.keys((prints.view(np.uint64) >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.int64))
                     for at, n in SEGMENTS]
            for number, (i, j) in enumerate(PAIRS):
                near = np.concatenate((words[i] << 12 | words[j][:, :1], words[i][:, :1] << 12 | words[j][:, 1:]), axis=1)
                near |= number << 24
                own = near[:, 0].copy()
                near.sort(axis=1)
                new = np.concatenate((np.ones((len(near), 1), bool), near[:, 1:] != near[:, :-1]), axis=1)
                row, _ = np.nonzero(new)
                yield pa.RecordBatch.from_arrays([
                    pa.array(near[new]), pa.array(prints[row]), pa.array(near[new] == own[row]),
                ], names=["key", "fingerprint", "own"])


def _within_one_bit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    flips = np.concatenate((np.zeros(1, np.uint64), np.uint64(1) << np.arange(64, dtype=np.uint64))).view(np.int64)
    for batch in batches:
        prints = batch.column("fingerprint").to_numpy(zero_copy_only=False)
        yield pa.RecordBatch.from_arrays([
            pa.array((prints[:, None] ^ flips).ravel()), pa.array(np.repeat(prints, 65)),
        ], names=["near", "fingerprint"])


def near_links(prints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints differing in two bits at most.

    Every link is true. Not every close pair is listed, but each is connected.
    """
    keyed = stored(prints.select("fingerprint").mapInArrow(_keyed, "key long, fingerprint long, own boolean"), "simhash-keys")
    own = keyed.where("own").select("key", F.col("fingerprint").alias("a"))
    full = small_side(stored(own.groupBy("key").count().where(F.col("count") > crowded).select("key"), "simhash-crowded"))
    sparse = own.join(full, "key", "left_anti")
    looked_up = keyed.select("key", F.col("fingerprint").alias("b"))
    compared = sparse.join(
        looked_up, (sparse["key"] == looked_up["key"]) & (F.col("a") < F.col("b"))
        & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= DISTANCE)).select("a", "b")
    through = (
        keyed.join(full, "key", "left_semi").select("fingerprint").distinct()
        .mapInArrow(_within_one_bit, "near long, fingerprint long")
        .groupBy("near").agg(F.collect_list("fingerprint").alias("all")).where("size(all) > 1")
        .select(F.array_min("all").alias("a"), F.explode("all").alias("b")).where("a <> b")
    )
    return compared.union(through)


def _hashed(text: Column, shingle: int = 3) -> Column:
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return hashed(whole(text).cast("binary"))


def _rooted(prints: DataFrame) -> DataFrame:
    """Distinct fingerprints and their other columns, with `root`, one fingerprint of the group."""
    roots = connected_components(near_links(prints))
    return prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        *(prints[c] for c in prints.columns), F.coalesce("root", "fingerprint").alias("root"))


def group_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = DISTANCE,
                          text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Near-duplicate group of each document: doc_id, fingerprint (16 hex digits), component_id.

    Words are runs of characters between ASCII white space, A-Z in lower case.
    Documents whose fingerprints differ in `distance` bits or fewer are linked;
    component_id is the smallest doc_id that links lead to, itself included. Texts
    without words (null ones too) have fingerprint zero and are linked like
    others. component_id is null only in groups of null ids alone.
    """
    if distance != DISTANCE:
        raise ValueError(f"the keys are made for a distance of {DISTANCE} bits")
    ship_package(docs.sparkSession)
    rows = stored(docs.select(F.col(doc_id).alias("doc_id"), _hashed(F.col(text), shingle).alias("fingerprint")), "simhash")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "simhash-distinct")
    rooted = _rooted(prints)
    smallest = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    groups = stored(rooted.join(smallest, "root").select("fingerprint", "component_id"), "simhash-groups")
    return rows.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row of `docs` from each group of near-duplicates: the smallest id, then the smallest hash of the text.

    Ids may repeat or be null; null ones come last. Of rows equal in id and text, any one stays.
    """
    ship_package(docs.sparkSession)
    text_hash = F.xxhash64(whole(F.col(text)))
    rows = stored(docs.select(
        F.col(doc_id).alias("id"), text_hash.alias("text_hash"), _hashed(F.col(text)).alias("fingerprint")), "simhash")
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash", "n")
    prints = stored(
        rows.groupBy("fingerprint", "id", "text_hash").agg(F.count("*").alias("n"))
        .groupBy("fingerprint").agg(F.min(place).alias("first")), "simhash-distinct")
    stay = stored(_rooted(prints).groupBy("root").agg(F.min("first").alias("first")).select("first.*"), "simhash-stay")
    keyed = docs.select(F.struct("*").alias("doc"), F.col(doc_id).alias("id"), text_hash.alias("text_hash"))

    def among(chosen: DataFrame) -> DataFrame:
        return keyed.join(chosen, keyed["id"].eqNullSafe(chosen["id"]) & (keyed["text_hash"] == chosen["text_hash"]), "left_semi")

    # Only rows that have equals must meet again.
    equals = among(small_side(stay.where("n > 1"))).dropDuplicates(["id", "text_hash"])
    return among(stay.where("n = 1")).union(equals).select("doc.*")
