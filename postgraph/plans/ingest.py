"""Jobs over the broker message log: validation, flat posts and their projections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postgraph.operators import posts as P
from postgraph.sources import tables


def messages(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_post_messages(spark, root)


def flat_posts(spark: SparkSession, root: str) -> DataFrame:
    """One post row per valid delivery (redeliveries kept)."""
    return P.flatten_posts(messages(spark, root))


def posts(spark: SparkSession, root: str) -> DataFrame:
    """The deduplicated post table."""
    return P.dedup_posts(flat_posts(spark, root))


def parse_posts(spark: SparkSession, root: str) -> DataFrame:
    return P.parse_posts(messages(spark, root))


def split_valid_posts(spark: SparkSession, root: str) -> DataFrame:
    return P.split_valid_posts(messages(spark, root))


def resolve_reposts(spark: SparkSession, root: str) -> DataFrame:
    return P.resolve_reposts(messages(spark, root))


def resolve_full_text(spark: SparkSession, root: str) -> DataFrame:
    return P.resolve_full_text(messages(spark, root))


def extract_mentions(spark: SparkSession, root: str) -> DataFrame:
    return P.extract_mentions(messages(spark, root))


def extract_hashtags(spark: SparkSession, root: str) -> DataFrame:
    return P.extract_hashtags(messages(spark, root))


def extract_urls(spark: SparkSession, root: str) -> DataFrame:
    return P.extract_urls(messages(spark, root))


def flatten_posts(spark: SparkSession, root: str) -> DataFrame:
    return flat_posts(spark, root)


def dedup_posts(spark: SparkSession, root: str) -> DataFrame:
    return posts(spark, root)


def read_language_lookup(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_language_lookup(spark, root)


def filter_keywords(spark: SparkSession, root: str, words=("vaccine", "vacuna"),
                    match: str = "any") -> DataFrame:
    return P.filter_keywords(posts(spark, root), list(words), match)


def sample_posts(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    sampled = P.sample_posts(flat_posts(spark, root), fraction, seed)
    return sampled.select("status_id", "tweet_id", "timestamp_ms")
