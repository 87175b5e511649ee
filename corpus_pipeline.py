"""From raw documents to training sequences, one stage after the other.

Each stage takes (spark, docs, sf_dir) and returns what it keeps of ``docs``, with the same
columns; the last returns the packed sequences. ``run`` writes every result as Parquet below
the cluster's shared folder and reads it again for the next stage, so a lost executor costs
one stage at most.

Documents are kept and dropped by ``doc_id``: rows that share an id stay or go together, and
rows without one stay. Null texts are empty, and empty texts are judged like others. Further
columns pass through all stages but the last; empty tables give empty results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.decontamination import contaminated, match_benchmark
from eventlens.llm.packing import pack_documents
from eventlens.llm.quality_ranking import THRESHOLD, rank_documents
from eventlens.llm.secrets import mask_secrets_in
from eventlens.llm.similarity_join import near_duplicate_groups
from eventlens.session import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the threshold learned from the labels."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    poor = rank_documents(docs, labels).filter(F.col("score") < THRESHOLD)
    return docs.join(poor.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-duplicate documents, keep the one with the smallest id."""
    copies = near_duplicate_groups(docs).filter("doc_id != component_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a notable part of themselves from the benchmark."""
    found = match_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    hit = found.filter(contaminated())
    return docs.join(hit.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mask_all_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark; all documents stay."""
    masked = mask_secrets_in(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secrets", mask_all_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
