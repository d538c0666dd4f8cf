"""Jobs that walk the mention graph, embed users and label them for plotting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postgraph.operators import embeddings as Em
from postgraph.operators import enrich as En
from postgraph.operators import graph as G
from postgraph.operators import topics as Tp
from postgraph.operators import walks as W
from postgraph.plans import graph_jobs, ingest
from postgraph.session import run_folder, store

WALK_SEED = 11


class GraphParts:
    """Flat posts, vertices, mention edges and weighted edges from one parse of the log."""

    def __init__(self, spark: SparkSession, root: str):
        self.flat = store(ingest.flat_posts(spark, root))
        self.vertices = store(G.user_vertices(self.flat))
        self.mentions = G.mention_edges(self.flat)
        self.edges = store(G.weighted_edges(self.mentions))
        self._transitions = None

    @property
    def transitions(self) -> DataFrame:
        if self._transitions is None:
            self._transitions = store(W.walk_transitions(self.edges))
        return self._transitions


def walk_transitions(spark: SparkSession, root: str, weighted: bool = True) -> DataFrame:
    return W.walk_transitions(graph_jobs.edges(spark, root), weighted)


def walks(spark: SparkSession, root: str, seed: int = WALK_SEED) -> DataFrame:
    parts = GraphParts(spark, root)
    return W.random_walks(parts.vertices, parts.transitions, 5, 20, seed)


def random_walks(spark: SparkSession, root: str) -> DataFrame:
    return walks(spark, root)


def nontrivial_walks(spark: SparkSession, root: str) -> DataFrame:
    return W.nontrivial_walks(walks(spark, root))


def walk_summary(spark: SparkSession, root: str) -> DataFrame:
    return W.walk_summary(W.nontrivial_walks(walks(spark, root)))


def vertex_embeddings(spark: SparkSession, root: str) -> DataFrame:
    usable = store(W.nontrivial_walks(walks(spark, root)))
    return Em.vertex_embeddings(usable)


def project_embeddings(spark: SparkSession, root: str) -> DataFrame:
    return Em.project_embeddings(store(vertex_embeddings(spark, root)))


def language_vertices(spark: SparkSession, root: str, language: str = "en") -> DataFrame:
    return En.language_vertices(ingest.posts(spark, root), language)


def language_walk_embeddings(spark: SparkSession, parts: GraphParts, language: str,
                             seed: int = WALK_SEED) -> DataFrame:
    """Walks from the authors of one language across the whole graph, embedded."""
    starts = En.language_vertices(parts.flat, language).join(parts.vertices, "id", "left_semi")
    usable = store(W.nontrivial_walks(W.random_walks(starts, parts.transitions, 5, 20, seed)))
    return Em.vertex_embeddings(usable)


def language_embeddings(spark: SparkSession, root: str, language: str = "en") -> DataFrame:
    return language_walk_embeddings(spark, GraphParts(spark, root), language)


def user_language(spark: SparkSession, root: str) -> DataFrame:
    flat = store(ingest.flat_posts(spark, root))
    return En.user_language(G.user_vertices(flat), G.mention_edges(flat))


def graph_metrics(parts: GraphParts):
    """Language, clustering coefficient, PageRank and triangles of every user."""
    triangles = store(G.triangle_counts(parts.edges, parts.vertices))
    languages = En.user_language(parts.vertices, parts.mentions)
    coefficients = G.clustering_coefficients(parts.edges, triangles)
    ranks = G.pagerank(parts.edges, parts.vertices)
    return languages, coefficients, ranks, triangles


def user_embedding_map(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Walks, 20-d vectors, 2-D points with graph metrics, and the plot grids, all stored."""
    out = out or run_folder(spark, "user_embedding_map")
    parts = GraphParts(spark, root)
    all_walks = W.random_walks(parts.vertices, parts.transitions, 5, 20, WALK_SEED)
    all_walks.write.mode("overwrite").parquet(f"{out}/walks")
    usable = W.nontrivial_walks(spark.read.parquet(f"{out}/walks"))
    Em.vertex_embeddings(usable).write.mode("overwrite").parquet(f"{out}/vectors")
    points = Em.project_embeddings(spark.read.parquet(f"{out}/vectors"))
    labelled = En.embedding_attributes(points, *graph_metrics(parts))
    labelled.write.mode("overwrite").parquet(f"{out}/points")
    stored = spark.read.parquet(f"{out}/points")
    En.embedding_group_grid(stored, "language").write.mode("overwrite").parquet(f"{out}/language_grid")
    for metric in ("pagerank", "coefficient", "triangles"):
        En.embedding_metric_grid(stored, metric).write.mode("overwrite").parquet(
            f"{out}/{metric}_grid")
    return stored


def topic_embedding_map(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per language: embed its authors by walks over the whole graph, label with topics."""
    from postgraph.plans import topic_jobs
    out = out or run_folder(spark, "topic_embedding_map")
    run = topic_jobs.TopicRun(spark, root)
    run.post_topics().drop("text_id").write.mode("overwrite").parquet(f"{out}/post_topics")
    topics = spark.read.parquet(f"{out}/post_topics")
    graph = GraphParts(spark, root)
    everyone = graph.flat.distinct()
    for language in topic_jobs.LANGUAGES:
        vectors = store(language_walk_embeddings(spark, graph, language))
        points = Em.project_embeddings(vectors)
        by_k = [Tp.user_topic(everyone, topics, language, k)
                .select(F.col("user_name").alias("id"), F.col("topic_first").alias("topic"))
                for k in topic_jobs.TOPIC_COUNTS]
        labelled = En.embedding_topics(points, *by_k)
        labelled.select(F.lit(language).alias("language"), "*").write.mode("overwrite").parquet(
            f"{out}/points/language={language}")
    stored = spark.read.parquet(f"{out}/points")
    return stored.select("language", "id", "x", "y", "topic10", "topic20")
