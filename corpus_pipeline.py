"""From raw documents to token files: what a training run reads.

Toxic documents go, one document stays of each group of near-duplicates, documents
with benchmark passages go, sources are mixed by weight, and the rest is written as
token ids. Each stage reads what the one before it has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.decontamination import find_benchmark_passages
from tideline.llm.jobs import END_ID, TOKENIZER, TOXIC
from tideline.llm.mixing import mix_sources, repeated_documents
from tideline.llm.simhash import keep_one_of_each_group
from tideline.llm.storage import stored
from tideline.llm.token_files import read_token_files, write_token_files
from tideline.llm.tokenizing import read_tokenizer
from tideline.llm.toxicity import fit_toxicity, score_toxicity
from tideline.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(score_toxicity(docs, model) < TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    return keep_one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth."""
    found = find_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where(~F.col("contaminated")).select("doc.*")


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned so that each source has its share of the words."""
    return repeated_documents(mix_sources(docs))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of all documents, and what these hold of each."""
    path = new_work_dir(spark, "token-files")
    write_token_files(docs, read_tokenizer(None, TOKENIZER), path, END_ID)
    return read_token_files(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing", mix_by_weight),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of `sf_dir`, each written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
