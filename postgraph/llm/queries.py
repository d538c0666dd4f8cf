"""Jobs of (spark, tables folder) -> DataFrame over the stored documents and pages."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from postgraph.llm import (decontamination, language_model, personal_data, quality_rules, secret_scan,
                           shingle_join, source_mixing, token_codes, token_counts, toxicity,
                           url_filter)
from postgraph.sources.tables import read_table


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a tokenizer's vocabulary; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def judged_quality(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are good enough to train on, by rules learned from labels."""
    docs = read_table(spark, root, "documents")
    rules = quality_rules.fit_rules(docs, read_table(spark, root, "labels"))
    return quality_rules.judge_quality(docs, rules)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat passages of the benchmark, and how much of them does."""
    return decontamination.find_contamination(read_table(spark, root, "documents"),
                                              read_table(spark, root, "benchmark"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in the written token files."""
    return token_codes.tokenize_to_files(read_table(spark, root, "documents"), tokenizer_file(), end_id=2)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that are copies of each other but for a few words."""
    return shingle_join.near_duplicate_groups(read_table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, learned from labelled ones."""
    docs = read_table(spark, root, "documents")
    return toxicity.score_documents(docs, toxicity.fit(docs, read_table(spark, root, "labels")))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How probable each document is under a model of the other documents."""
    return language_model.score_texts(read_table(spark, root, "documents"))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Which pages the lists of language sections and of junk URLs let through."""
    pages = read_table(spark, root, "pages")
    rules = spark.createDataFrame(url_filter.LANGUAGE_SECTIONS, "rule string, verdict string")
    return url_filter.judge_urls(pages, rules, url_filter.junk_urls(pages))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document a training mix takes."""
    return source_mixing.mix_sources(read_table(spark, root, "documents"))


def token_counts_with_redactions(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each document as stored and with personal data and keys replaced."""
    return token_counts.count_with_redactions(read_table(spark, root, "documents"),
                                              tokenizer_file("byte_bpe_50k.tiktoken"))


def found_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where documents hold credentials."""
    return secret_scan.scan_secrets(read_table(spark, root, "documents"))


def found_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where documents hold personal data."""
    return personal_data.find_personal_data(read_table(spark, root, "documents"))
