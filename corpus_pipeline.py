"""Prepares a document corpus for training: from raw documents to packed token sequences.

Each stage works on all documents that the one before it kept, and its result is written before
the next one starts, so a lost stage is repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martkit.llm import decontamination, minhash, packing, surrogates, toxicity
from martkit.session import new_run_id, output_root
from martkit.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity models don't reject."""
    return toxicity.remove_toxic(docs, toxicity.labelled_examples(docs, read_table(spark, sf_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return minhash.keep_one_of_each(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark; those made up mostly of them go."""
    return decontamination.remove_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))


def replace_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with surrogates in place of personal data."""
    return surrogates.replace_personal_data(docs, surrogates.DEMO_SECRET)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, placed in training sequences."""
    return packing.packed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", cut_benchmark_passages),
    ("personal_data", replace_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``; each stage's table is kept under a folder of this run."""
    folder = f"{output_root(spark)}/corpus/{new_run_id()}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
