"""Corpus jobs over the tables `documents`, `pages` and `benchmark` of a folder, as functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metagame.llm import benchmark_passages, collocations, credentials, language_model, prefix_counts, quality_lines, repeated_passages, simhash, token_files, tree_encoding, url_rules
from metagame.llm.token_tables import read_tokenizer
from metagame.session import scratch_folder

#: Hosts with their subdomains, beginnings of paths, and what becomes of their urls.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(spark: SparkSession, file: str) -> str:
    return read_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], file))


def token_stream_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids as sequence files and list each document as read back from them."""
    index = token_files.write_token_files(
        _table(spark, folder, "documents"), _tokenizer(spark, "byte_bpe_50k.json"), scratch_folder(spark, "token-files")
    )
    return token_files.read_documents(index)


def encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return tree_encoding.encode_digests(_table(spark, folder, "documents"), _tokenizer(spark, "byte_bpe_50k.json"))


def token_counts(spark: SparkSession, folder: str, limit: int = 2048) -> DataFrame:
    """Token count of every document, whether it is over the limit, and how much of it fits."""
    counted = prefix_counts.prefix_counts(_table(spark, folder, "documents"), _tokenizer(spark, "word_bpe_49k.json"))
    n_tokens = prefix_counts.token_total(F.col("counts"))
    return counted.select(
        "doc_id",
        "n_bytes",
        n_tokens.alias("n_tokens"),
        (n_tokens > limit).alias("over_limit"),
        prefix_counts.bytes_within(F.col("ends"), F.col("counts"), limit).alias("bytes_within_limit"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    return quality_lines.quality_rules(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents")).select(
        "doc_id", simhash.hexadecimal(F.col("fingerprint")).alias("fingerprint"), "component_id"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page's url by the rules, or by those of the addresses that the pages' own links make its aliases."""
    pages = _table(spark, folder, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return url_rules.judge_urls(pages.select("page_id", "url"), rules, url_rules.page_links(pages)).select("page_id", "host", "path", "rule", "verdict")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model learnt from six sevenths of them, chosen by a checksum of doc_id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = language_model.fit(docs.where(~held_out), scratch_folder(spark, "language-model"))
    return language_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def repeat_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat an earlier passage, and a digest of the others."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    words = F.array_join(F.filter(F.split(F.coalesce("text", F.lit("")), quality_lines.SPACES), lambda w: w != ""), " ")
    return repeated_passages.remove_repeats(docs, scratch_folder(spark, "passages")).select(
        "doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in passages of the benchmark, and of which items."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = benchmark_passages.find_benchmark(docs, _table(spark, folder, "benchmark"), scratch_folder(spark, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        "contaminated",
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts and a digest of the certain ones, and the places of all."""
    found = credentials.find_credentials(_table(spark, folder, "documents"))

    def number(kind: str) -> Column:
        return F.size(F.filter("certain", lambda x: x["kind"] == credentials.KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(number, ("assign", "access", "hex")),
        F.sha2(credentials.listed(F.col("certain")), 256).alias("base_sha256"),
        credentials.listed(F.array_sort(F.concat("certain", "linked"))).alias("spans"),
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of every language whose words belong together most."""
    return collocations.collocations(_table(spark, folder, "documents"))
