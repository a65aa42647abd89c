"""From raw documents to token ids: quality rules, near-duplicates, repeated passages, benchmark passages, encoding.

Every stage takes what the one before kept, as a table in the shared folder, so
a lost executor costs one stage's work at most and no stage is computed twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metagame.llm import benchmark_passages, quality_lines, repeated_passages, simhash, tree_encoding
from metagame.llm.token_tables import read_tokenizer
from metagame.session import scratch_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and the lines that a source repeats in the others."""
    return _measured(quality_lines.apply_quality_rules(docs), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group."""
    return simhash.keep_firsts(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has, and drop documents of which nothing is left."""
    cut = repeated_passages.remove_repeats(docs, scratch_folder(spark, "passages")).where("n_words > n_removed")
    return _measured(cut, docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are contaminated with passages of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = benchmark_passages.find_benchmark(docs, benchmark, scratch_folder(spark, "benchmark"))
    return found.where("not contaminated").select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with the text that they decode to."""
    return tree_encoding.encode(docs, read_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


def _measured(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Bring `n_chars` in line with texts that have changed."""
    return (docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in columns else docs).select(columns)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("benchmark_passages", drop_benchmark_documents),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each writes its result to the shared checkpoint folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
