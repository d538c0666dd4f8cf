"""Jobs that build the user mention graph from the message log and measure it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postgraph.operators import graph as G
from postgraph.operators import growth
from postgraph.operators import stats as St
from postgraph.plans import ingest
from postgraph.session import store


def vertices(spark: SparkSession, root: str) -> DataFrame:
    # Distinct names of the undeduplicated rows equal those of the distinct posts,
    # so the post-level distinct (a shuffle of whole rows) is skipped.
    return G.user_vertices(ingest.flat_posts(spark, root))


def mentions(spark: SparkSession, root: str) -> DataFrame:
    # The edge distinct subsumes the post distinct.
    return G.mention_edges(ingest.flat_posts(spark, root))


def edges(spark: SparkSession, root: str) -> DataFrame:
    return G.weighted_edges(mentions(spark, root))


def user_vertices(spark: SparkSession, root: str) -> DataFrame:
    return vertices(spark, root)


def mention_edges(spark: SparkSession, root: str) -> DataFrame:
    return mentions(spark, root)


def weighted_edges(spark: SparkSession, root: str) -> DataFrame:
    return edges(spark, root)


def hashtag_vertices(spark: SparkSession, root: str) -> DataFrame:
    return G.hashtag_vertices(ingest.flat_posts(spark, root))


def hashtag_edges(spark: SparkSession, root: str) -> DataFrame:
    return G.hashtag_edges(ingest.posts(spark, root))


def in_degrees(spark: SparkSession, root: str) -> DataFrame:
    return G.in_degrees(edges(spark, root))


def out_degrees(spark: SparkSession, root: str) -> DataFrame:
    return G.out_degrees(edges(spark, root))


def degrees(spark: SparkSession, root: str) -> DataFrame:
    return G.degrees(edges(spark, root))


def top_mentioned_users(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Which users are mentioned or reposted by the most distinct other users?"""
    return G.top_by_out_degree(edges(spark, root), k)


def degree_histograms(spark: SparkSession, root: str) -> DataFrame:
    e = store(edges(spark, root))
    parts = []
    for direction, table, col in (("in", G.in_degrees(e), "in_degree"),
                                  ("out", G.out_degrees(e), "out_degree")):
        h = St.trimmed_histogram(table, col, lower=0.05, upper=0.95)
        parts.append(h.select(F.lit(direction).alias("direction"), "*"))
    return parts[0].unionByName(parts[1])


def approx_degree_percentiles(spark: SparkSession, root: str) -> DataFrame:
    e = edges(spark, root)
    parts = []
    for direction, table, col in (("in", G.in_degrees(e), "in_degree"),
                                  ("out", G.out_degrees(e), "out_degree")):
        p = St.approx_percentiles(table, col)
        parts.append(p.select(F.lit(direction).alias("direction"), "q",
                              F.col("value").cast("bigint").alias("value")))
    return parts[0].unionByName(parts[1])


def triangle_counts(spark: SparkSession, root: str) -> DataFrame:
    v, e = graph(spark, root)
    return G.triangle_counts(e, v)


def triangle_total(spark: SparkSession, root: str) -> DataFrame:
    return G.triangle_total(triangle_counts(spark, root))


def connected_components(spark: SparkSession, root: str) -> DataFrame:
    v, e = graph(spark, root)
    return G.connected_components(e, v)


def component_count(spark: SparkSession, root: str) -> DataFrame:
    return G.component_count(connected_components(spark, root))


def largest_components(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return G.largest_components(connected_components(spark, root), k)


def two_hop_paths(spark: SparkSession, root: str) -> DataFrame:
    return G.two_hop_paths(edges(spark, root))


def two_hop_path_counts(spark: SparkSession, root: str) -> DataFrame:
    return G.two_hop_path_counts(edges(spark, root))


def two_hop_reach(spark: SparkSession, root: str) -> DataFrame:
    return G.two_hop_reach(edges(spark, root))


def two_hop_histogram(spark: SparkSession, root: str) -> DataFrame:
    return St.trimmed_histogram(two_hop_path_counts(spark, root), "paths", 0.05, 0.975)


def ego_networks(spark: SparkSession, root: str) -> DataFrame:
    v, e = graph(spark, root)
    return G.ego_networks(e, v, G.triangle_counts(e, v))


def clustering_coefficients(spark: SparkSession, root: str) -> DataFrame:
    v, e = graph(spark, root)
    return G.clustering_coefficients(e, G.triangle_counts(e, v))


def coefficient_histogram(spark: SparkSession, root: str) -> DataFrame:
    return St.trimmed_histogram(clustering_coefficients(spark, root), "coefficient", 0.0, 1.0)


def graph(spark: SparkSession, root: str):
    """(vertices, weighted edges) from one parse of the message log."""
    flat = store(ingest.flat_posts(spark, root))
    return G.user_vertices(flat), G.weighted_edges(G.mention_edges(flat))


def pagerank(spark: SparkSession, root: str) -> DataFrame:
    v, e = graph(spark, root)
    return G.pagerank(e, v)


def pagerank_reversed(spark: SparkSession, root: str) -> DataFrame:
    v, e = graph(spark, root)
    return G.pagerank(e, v, reverse=True)


def hashtag_graph_measures(spark: SparkSession, root: str) -> DataFrame:
    posts = store(ingest.posts(spark, root).select("hashtags"))
    return G.hashtag_measures(store(G.hashtag_vertices(posts)), G.hashtag_edges(posts))


def graph_growth(spark: SparkSession, root: str) -> DataFrame:
    """Users, edges, triangles and components of the mention graph after each hour."""
    # Repeated deliveries of a post add nothing to the graph, so they need not be removed.
    return growth.graph_growth(ingest.flat_posts(spark, root))
