"""Readers of the stored input tables.

Every job takes the folder that holds the tables (one Parquet dataset per
table, ``<root>/<name>.parquet``) and reads only the columns it needs, so the
scan prunes columns and pushes filters into Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_COLUMNS = ["kafka_partition", "kafka_offset", "topic", "received_at", "value"]
ARCHIVE_COLUMNS = ["source_file", "line_no", "line"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def spread_for_parsing(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores when the scan yields fewer partitions.

    JSON parsing is the costliest step of every job.  A log stored in a few
    large unsplittable files would otherwise be parsed by a few tasks; a
    round-robin spread of the raw text costs one light shuffle.  A log of
    many files already has enough partitions and is left alone.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan as it is.
        return df
    if partitions < cores:
        return df.repartition(cores)
    return df


def read_post_messages(spark: SparkSession, root: str) -> DataFrame:
    """The broker message log: partition, offset, topic, arrival time and JSON text."""
    return spread_for_parsing(read_table(spark, root, "post_messages").select(*MESSAGE_COLUMNS))


def read_post_archive(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the older collector's text files, as stored rows."""
    return read_table(spark, root, "post_archive").select(*ARCHIVE_COLUMNS)


def read_language_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Language codes with release status and display name, unchanged."""
    return read_table(spark, root, "languages").select("code", "status", "name")


def read_stopwords(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stopwords").select("language", "word").distinct()


def read_lexicon(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lexicon").select("form", "lemma")


def read_suffix_rules(spark: SparkSession, root: str) -> DataFrame:
    return (read_table(spark, root, "suffix_rules")
            .select("language", "suffix", "replacement", F.col("min_stem").cast("int"))
            .distinct())
