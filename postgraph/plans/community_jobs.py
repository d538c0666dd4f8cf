"""Jobs that find communities of users and show what each of them favours."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postgraph.operators import communities as C
from postgraph.operators import enrich as En
from postgraph.operators import topics as Tp
from postgraph.plans import topic_jobs
from postgraph.plans.embedding_jobs import GraphParts
from postgraph.session import run_folder


def _stored_communities(graph: GraphParts, out: str) -> DataFrame:
    C.find_communities(graph.edges, graph.vertices).write.mode("overwrite").parquet(f"{out}/communities")
    return graph.flat.sparkSession.read.parquet(f"{out}/communities")


def user_communities(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each user's community; stored with its users per language and per topic."""
    out = out or run_folder(spark, "user_communities")
    graph = GraphParts(spark, root)
    stored = _stored_communities(graph, out)
    community = stored.select("id", "community")

    languages = En.user_language(graph.vertices, graph.mentions)
    (community.join(languages, "id").groupBy("community", "language").agg(F.count(F.lit(1)).alias("users"))
     .write.mode("overwrite").parquet(f"{out}/languages"))

    posts, topics = graph.flat.distinct(), topic_jobs.TopicRun(spark, root).post_topics().drop("text_id")
    authors = [Tp.user_topic(posts, topics, language, k).select(
        F.lit(language).alias("language"), F.lit(k).alias("k"), F.col("user_name").alias("id"),
        F.col("topic_mode").alias("topic")) for language in topic_jobs.LANGUAGES for k in topic_jobs.TOPIC_COUNTS]
    (community.join(reduce(DataFrame.unionByName, authors), "id").groupBy("community", "language", "k", "topic")
     .agg(F.count(F.lit(1)).alias("users")).write.mode("overwrite").parquet(f"{out}/topics"))
    return stored


def community_interests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """How many posts each community has on each topic in every hour of event time.

    A post counts for the community of its author, a repost for that of the user who
    reposts.  Posts without an author's name have the community NULL.  The communities
    and the topics' top terms are stored beside the result.
    """
    out = out or run_folder(spark, "community_interests")
    graph = GraphParts(spark, root)
    authors = _stored_communities(graph, out).select(F.col("id").alias("user_name"), "community")
    run = topic_jobs.TopicRun(spark, root)
    run.top_terms(5).write.mode("overwrite").parquet(f"{out}/topic_terms")
    posts = graph.flat.where(F.col("language").isin(*topic_jobs.LANGUAGES)).distinct().join(authors, "user_name", "left")
    Tp.topic_trends(posts, run.post_topics(), "community").write.mode("overwrite").parquet(f"{out}/interests")
    return spark.read.parquet(f"{out}/interests")
