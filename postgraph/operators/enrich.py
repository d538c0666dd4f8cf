"""Labels for plotted users: languages, graph metrics, topics, and the grids behind plots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def user_language(vertices: DataFrame, mentions: DataFrame) -> DataFrame:
    """Language of the earliest post that mentions each user (time, tweet id, language).

    Users nobody mentions get NULL.  The per-user minimum combines map-side,
    so a user mentioned by millions of posts is no hot spot.
    """
    order = F.struct("timestamp_ms", "tweet_id", F.col("language").isNull(), "language")
    first = mentions.groupBy(F.col("src").alias("id")).agg(
        F.min_by("language", order).alias("language"))
    return vertices.join(first, "id", "left").select("id", "language")


def language_vertices(posts: DataFrame, language: str = "en") -> DataFrame:
    """Authors of at least one post in ``language``."""
    return posts.where(F.col("language") == language).select(
        F.col("user_name").alias("id")).distinct()


def embedding_attributes(points: DataFrame, languages: DataFrame, coefficients: DataFrame,
                         ranks: DataFrame, triangles: DataFrame) -> DataFrame:
    """Each point with its language, clustering coefficient, PageRank and triangles."""
    return (points.select("id", "x", "y")
            .join(languages.select("id", "language"), "id", "left")
            .join(coefficients.select("id", "coefficient"), "id", "left")
            .join(ranks.select("id", "pagerank"), "id", "left")
            .join(triangles.select("id", "triangles"), "id", "left")
            .select("id", "x", "y", "language", "coefficient", "pagerank", "triangles"))


def embedding_topics(points: DataFrame, topics10: DataFrame, topics20: DataFrame) -> DataFrame:
    """Points labelled with their topic at k = 10 and k = 20; users lacking either dropped.

    ``topicsK`` has columns (id, topic).
    """
    return (points.select("id", "x", "y")
            .join(topics10.select("id", F.col("topic").alias("topic10")), "id")
            .join(topics20.select("id", F.col("topic").alias("topic20")), "id")
            .select("id", "x", "y", "topic10", "topic20"))


def _cells(points: DataFrame, cells: int):
    """Cell expressions over [min, max] of x and y (scalars from one aggregate)."""
    mnx, mxx, mny, mxy = points.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()

    def cell(c, lo, hi):
        if lo is None or lo == hi:
            return F.lit(0)
        width = (hi - lo) / cells
        return F.least(F.floor((F.col(c) - F.lit(lo)) / F.lit(width)), F.lit(cells - 1)).cast("int")

    return cell("x", mnx, mxx).alias("cell_x"), cell("y", mny, mxy).alias("cell_y")


def embedding_group_grid(points: DataFrame, by: str = "language", cells: int = 10) -> DataFrame:
    """Point counts per grid cell and group; points without a group are left out."""
    labelled = points.where(F.col(by).isNotNull())
    cx, cy = _cells(labelled, cells)
    return labelled.groupBy(cx, cy, F.col(by).alias("group")).agg(F.count(F.lit(1)).alias("count"))


def embedding_metric_grid(points: DataFrame, metric: str = "pagerank", cells: int = 10) -> DataFrame:
    """Point count and mean metric per grid cell; points without the metric left out."""
    measured = points.where(F.col(metric).isNotNull())
    cx, cy = _cells(measured, cells)
    return measured.groupBy(cx, cy).agg(F.count(F.lit(1)).alias("count"),
                                        F.avg(F.col(metric).cast("double")).alias("mean"))
