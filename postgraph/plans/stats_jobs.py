"""Jobs that describe the collection: sizes, languages, reposts and content reuse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postgraph.operators import cascades
from postgraph.operators import graph as G
from postgraph.operators import posts as P
from postgraph.operators import stats as St
from postgraph.plans import ingest
from postgraph.session import cut_lineage
from postgraph.sources import tables


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    flat = cut_lineage(ingest.flat_posts(spark, root))
    return St.dataset_summary(flat.distinct(), G.user_vertices(flat),
                              G.weighted_edges(G.mention_edges(flat)))


def language_distribution(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return St.language_distribution(ingest.posts(spark, root), k)


def language_names(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return St.language_names(St.language_distribution(ingest.posts(spark, root), k),
                             tables.read_language_lookup(spark, root))


def repost_distribution(spark: SparkSession, root: str) -> DataFrame:
    return St.repost_distribution(ingest.posts(spark, root))


def post_instance_counts(spark: SparkSession, root: str) -> DataFrame:
    return St.post_instance_counts(ingest.posts(spark, root))


def post_instance_histogram(spark: SparkSession, root: str) -> DataFrame:
    return St.trimmed_histogram(St.post_instance_counts(ingest.posts(spark, root)), "count",
                                0.05, 0.975)


def approx_user_counts(spark: SparkSession, root: str) -> DataFrame:
    return St.approx_user_counts(ingest.flat_posts(spark, root))


def language_corpus(spark: SparkSession, root: str) -> DataFrame:
    return P.language_corpus(ingest.posts(spark, root))


def repost_cascades(spark: SparkSession, root: str) -> DataFrame:
    return cascades.repost_cascades(ingest.messages(spark, root))


def daily_activity(spark: SparkSession, root: str) -> DataFrame:
    return St.daily_activity(ingest.posts(spark, root))
