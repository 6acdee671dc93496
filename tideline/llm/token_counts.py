"""Token counts through a cache keyed by content and tokenizer digests.

Counting is pure: the same text under the same tokenizer always has the same
number of tokens. Counts are therefore stored once per distinct text and
tokenizer version, and later runs encode only what the cache has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from tideline.llm.text import whole
from tideline.llm.tokenizing import TEXTS, encoder, tokenizer_digest
from tideline.llm.workers import ship_package

CACHE_SCHEMA = StructType([
    StructField("tokenizer", StringType()),
    StructField("content", BinaryType()),
    StructField("n_tokens", LongType()),
])


def cached_counts(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """Stored counts of one tokenizer version: content, n_tokens. An absent cache is empty.

    Two runs that add the same text at the same time store it twice; one is read.
    """
    # The folder is looked up through Hadoop, so that any store Spark can write serves as a cache.
    path = spark._jvm.org.apache.hadoop.fs.Path(cache)
    there = path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)
    rows = spark.read.schema(CACHE_SCHEMA).parquet(cache) if there else spark.createDataFrame([], CACHE_SCHEMA)
    return rows.where(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, spec: str, cache: str, limit: int = 512,
                 text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Token count of each whole text: doc_id, n_bytes, n_tokens, over_limit (more than `limit`).

    `spec` is the text of a `tokenizers` file; no begin, end or other special
    tokens are added. `cache` is a folder of counts that this call extends. Null
    texts count as empty, with no tokens; repeated rows each get their count.
    """
    spark = docs.sparkSession
    ship_package(spark)
    version = tokenizer_digest(spec)
    shared = spark.sparkContext.broadcast(spec)
    digest = F.unhex(F.sha2(whole(F.col(text)).cast("binary"), 256))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        e = encoder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS):
                part = batch.slice(start, TEXTS)
                counts = [len(ids) // e.dtype.itemsize for ids in e.encode(part.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([version] * len(counts)), part.column("content"), pa.array(counts, pa.int64())],
                    names=CACHE_SCHEMA.names)

    texts = docs.select(digest.alias("content"), whole(F.col(text)).alias("text"))
    misses = texts.join(cached_counts(spark, cache, version), "content", "left_anti").distinct()
    misses.mapInArrow(count, CACHE_SCHEMA).write.mode("append").parquet(cache)

    rows = docs.select(F.col(doc_id).alias("doc_id"), digest.alias("content"),
                       F.octet_length(whole(F.col(text))).cast("long").alias("n_bytes"))
    return rows.join(cached_counts(spark, cache, version), "content").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
