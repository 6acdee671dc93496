"""The corpus operators applied to a folder of tables, one function per job.

Each job reads whole tables from `<folder>/<table>.parquet` and returns one row
per document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.alignment import align_tokenizers
from tideline.llm.decontamination import find_benchmark_passages
from tideline.llm.exact_dedup import deduplicate
from tideline.llm.license_scan import scan_licenses
from tideline.llm.mixing import mix_sources
from tideline.llm.neighbours import nearest_neighbours
from tideline.llm.passages import remove_repeated_passages
from tideline.llm.simhash import group_near_duplicates
from tideline.llm.token_counts import count_tokens
from tideline.llm.token_files import read_token_files, write_token_files
from tideline.llm.tokenizing import read_tokenizer
from tideline.llm.toxicity import fit_toxicity, is_held_out, score_toxicity
from tideline.session import new_work_dir

TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2
"""Token id that closes a document in token files."""

TOXIC = 0.3
"""Score from which a document counts as toxic."""


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in each document."""
    return scan_licenses(_table(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts and the one of each that stays."""
    return deduplicate(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, by a model fitted on three quarters of the labels."""
    docs = _table(spark, folder, "documents")
    model = fit_toxicity(docs, _table(spark, folder, "labels"))
    return docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score_toxicity(docs, model).alias("score")).select(
        "*", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document. The cache lasts for this run; pass `count_tokens` a lasting folder to reuse counts."""
    return count_tokens(_table(spark, folder, "documents"), read_tokenizer(None, TOKENIZER), new_work_dir(spark, "token-counts"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return group_near_duplicates(_table(spark, folder, "documents"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files and returns what these hold of each."""
    path = new_work_dir(spark, "token-files")
    write_token_files(_table(spark, folder, "documents"), read_tokenizer(None, TOKENIZER), path, END_ID)
    return read_token_files(spark, path)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is made of benchmark passages."""
    found = find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    mix = mix_sources(_table(spark, folder, "documents"))
    return mix.select("doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def unrepeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the passages that an earlier one already has."""
    return remove_repeated_passages(_table(spark, folder, "documents"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL), "rb") as f:
        model = f.read()
    rows = align_tokenizers(_table(spark, folder, "documents"), read_tokenizer(None, TOKENIZER), model)
    return rows.withColumnRenamed("groups", "groups_sha256")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
