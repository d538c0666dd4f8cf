"""Turn raw documents into training data: clean, unique, uncontaminated, mixed and tokenized.

``run(spark, folder)`` applies ``STAGES`` in order.  Each stage takes the session,
the documents kept so far and the folder of tables.  Its result is stored under
``spark.checkpoint.dir`` and read again by the next stage, so a lost executor
repeats part of one stage at most.  All stages but the last return documents with
their original columns; the last one returns their places in the token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postgraph.llm import decontamination, shingle_join, source_mixing, token_codes, toxicity
from postgraph.llm.queries import tokenizer_file
from postgraph.session import run_folder
from postgraph.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    model = toxicity.fit(docs, read_table(spark, root, "labels"))
    return docs.where(toxicity.toxicity("text", model) < 0.5)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return shingle_join.keep_one_of_each_group(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that do not give away benchmark questions or answers."""
    found = decontamination.contamination("text", read_table(spark, root, "benchmark"))
    judged = docs.select(F.struct(*docs.columns).alias("row"), found.alias("found"))
    contaminated = decontamination.is_contaminated(F.col("found.n_hit"), F.col("found.n_words"))
    return judged.where(~contaminated).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in their target shares by source; a row repeats as often as it is taken."""
    return source_mixing.take_mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token files of the mixed documents, and where each document lies in them."""
    return token_codes.tokenize_to_files(docs, tokenizer_file(), end_id=2)


STAGES = [
    ("remove toxic documents", remove_toxic),
    ("remove near duplicates", remove_near_duplicates),
    ("remove benchmark passages", remove_benchmark_passages),
    ("mix sources", mix_sources),
    ("write token files", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, root, "documents")
    folder = run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
