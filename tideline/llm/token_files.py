"""Token ids on disk: one array of ids per block, with Elias-Fano document boundaries.

Documents in id order are encoded, an end token closes each, and their ids are
strung together in blocks. A block is one row of a Parquet table, so that Spark
commits each block once, whatever is lost or retried, on any store it can write:

    shard, block   place of the block in the whole order
    doc_ids        ids of its documents, in order
    ids            token ids, little-endian numbers of `width` bytes
    width          2 if the vocabulary fits, else 4
    n_ids          number of token ids
    low_bits, high, low, samples   where each document ends, as an Elias-Fano list
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.llm.elias_fano import EliasFano
from tideline.llm.storage import small_side, stored
from tideline.llm.text import whole
from tideline.llm.tokenizing import TEXTS, encoder
from tideline.llm.workers import ship_package

BLOCK = 1 << 18
"""Token ids after which a block is closed; a longer document has a block of its own."""

BLOCK_SCHEMA = ("shard int, block int, doc_ids array<long>, ids binary, width int, n_ids long, "
                "low_bits int, high binary, low binary, samples binary")
_BLOCK_ARROW = pa.schema([
    ("shard", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("ids", pa.binary()),
    ("width", pa.int32()), ("n_ids", pa.int64()), ("low_bits", pa.int32()), ("high", pa.binary()),
    ("low", pa.binary()), ("samples", pa.binary()),
])


def _block(shard: int, number: int, doc_ids: list, parts: list[bytes], width: int) -> pa.RecordBatch:
    ends = np.cumsum([len(p) // width for p in parts])
    e = EliasFano.encode(ends)
    row = [shard, number, doc_ids, b"".join(parts), width, int(ends[-1]), e.low_bits, e.high, e.low, e.samples]
    return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _BLOCK_ARROW)], schema=_BLOCK_ARROW)


def write_token_files(docs: DataFrame, spec: str, path: str, end_id: int, block: int = BLOCK,
                      text: str = "text", doc_id: str = "doc_id") -> None:
    """Encode all documents in ascending id order and write their blocks to the folder `path`.

    `spec` is the text of a `tokenizers` file; `end_id` closes each document, and
    no other special token is added. Null texts count as empty. Null ids come
    first; rows with the same id follow each other in the order of a hash of their text.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        e = encoder(shared.value)
        end, width, shard = np.array([end_id], e.dtype).tobytes(), e.dtype.itemsize, TaskContext.get().partitionId()
        doc_ids, parts, held, number = [], [], 0, 0
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS):
                part = batch.slice(start, TEXTS)
                for i, ids in zip(part.column("doc_id").to_pylist(), e.encode(part.column("text").to_pylist())):
                    if parts and held + len(ids) > block * width:
                        yield _block(shard, number, doc_ids, parts, width)
                        doc_ids, parts, held, number = [], [], 0, number + 1
                    doc_ids.append(i)
                    parts.append(ids + end)
                    held += len(ids) + width
        if parts:
            yield _block(shard, number, doc_ids, parts, width)

    rows = docs.select(F.col(doc_id).alias("doc_id"), whole(F.col(text)).alias("text"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(encode, BLOCK_SCHEMA).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """What the files hold, per document: doc_id, start, n_tokens, ids_crc32.

    `start` is the number of ids of all documents before it; `n_tokens` includes
    the end token; the checksum is over the ids as little-endian 32-bit numbers.
    """
    ship_package(spark)
    blocks = spark.read.parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    # One row per write task meets in this window; blocks within a shard are summed on their own.
    before = F.coalesce(F.sum("n_ids").over(
        Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = shards.select("shard", before.alias("shard_start"))
    within = F.coalesce(F.sum("n_ids").over(
        Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = blocks.select("shard", "block", within.alias("block_start")).join(shards, "shard").select(
        "shard", "block", (F.col("shard_start") + F.col("block_start")).alias("start"))
    starts = small_side(stored(starts, "token-block-starts"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                ends = EliasFano(len(r["doc_ids"]), r["low_bits"], r["high"], r["low"], r["samples"]).decode()
                begins = np.concatenate(([0], ends[:-1]))
                ids = np.frombuffer(r["ids"], f"<u{r['width']}").astype("<u4")
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(begins.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(r["doc_ids"], pa.int64()), pa.array(begins + r["start"]), pa.array(ends - begins),
                     pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return blocks.join(starts, ["shard", "block"]).select(
        "start", "doc_ids", "ids", "width", "low_bits", "high", "low", "samples",
    ).mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
