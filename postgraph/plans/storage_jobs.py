"""Jobs that read, store, compact, export and replay data, and the stored graph builds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postgraph.operators import graph as G
from postgraph.operators import posts as P
from postgraph.operators import stats as St
from postgraph.plans import graph_jobs, ingest
from postgraph.session import run_folder, store
from postgraph.sources import archive, export, replay, tables


def ingest_post_archive(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Type the archive's record lines into a post table; quarantine the rest."""
    out = out or run_folder(spark, "ingest_post_archive")
    return archive.ingest_archive(tables.read_post_archive(spark, root), out)


def compact_post_archive(spark: SparkSession, root: str, files: int = 12,
                         out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "compact_post_archive")
    return archive.compact_archive(tables.read_post_archive(spark, root), f"{out}/lines", files)


def export_post_rows(spark: SparkSession, root: str, files: int = 2,
                     out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "export_post_rows")
    export.write_post_rows(ingest.posts(spark, root), f"{out}/posts", files)
    return export.read_post_rows(spark, f"{out}/posts")


def replay_posts_to_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "replay_posts_to_stream")
    replay.publish_messages(tables.read_post_messages(spark, root), f"{out}/messages")
    return replay.read_published(spark, f"{out}/messages").select("seq", "received_at", "value")


def build_user_graph(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store vertices, mention edges and weighted edges; return the stored weighted edges."""
    out = out or run_folder(spark, "build_user_graph")
    flat = store(ingest.flat_posts(spark, root))
    G.user_vertices(flat).write.mode("overwrite").parquet(f"{out}/vertices")
    G.mention_edges(flat).write.mode("overwrite").parquet(f"{out}/mention_edges")
    mentions = spark.read.parquet(f"{out}/mention_edges")
    G.weighted_edges(mentions).write.mode("overwrite").parquet(f"{out}/edges")
    return spark.read.parquet(f"{out}/edges")


def archive_mention_graph(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Weighted mention graph of the archived records, stored with its vertices."""
    out = out or run_folder(spark, "archive_mention_graph")
    posts = archive.ingest_archive(tables.read_post_archive(spark, root), f"{out}/archive")
    G.user_vertices(posts).write.mode("overwrite").parquet(f"{out}/vertices")
    G.weighted_edges(G.mention_edges(posts)).write.mode("overwrite").parquet(f"{out}/edges")
    return spark.read.parquet(f"{out}/edges")


def archive_graph_analysis_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Measure every user of the archived graph like ``graph_analysis_report``, to compare the two."""
    out = out or run_folder(spark, "archive_graph_analysis_report")
    posts = archive.ingest_archive(tables.read_post_archive(spark, root), f"{out}/archive")
    return measure_users(posts, out)


def merge_user_graphs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One weighted graph of archived and live posts; a post that both hold counts once."""
    out = out or run_folder(spark, "merge_user_graphs")
    live = store(ingest.flat_posts(spark, root))
    archived = archive.ingest_archive(tables.read_post_archive(spark, root), f"{out}/archive")
    G.user_vertices(live).union(G.user_vertices(archived)).distinct().write.mode("overwrite").parquet(f"{out}/vertices")
    G.merged_edges(G.mention_edges(live), G.mention_edges(archived)).write.mode("overwrite").parquet(f"{out}/edges")
    return spark.read.parquet(f"{out}/edges")


def purge_deleted_posts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the posts again without those that delete notices name, and without their reposts."""
    out = out or run_folder(spark, "purge_deleted_posts")
    deleted = P.deleted_ids(ingest.messages(spark, root))
    P.purge_posts(ingest.posts(spark, root), deleted).write.mode("overwrite").parquet(f"{out}/posts")
    return spark.read.parquet(f"{out}/posts")


def graph_analysis_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Measure every user of the live mention graph."""
    return measure_users(store(ingest.flat_posts(spark, root)), out or run_folder(spark, "graph_analysis_report"))


def measure_users(flat: DataFrame, out: str) -> DataFrame:
    """Every user's degrees, triangles, component, two-hop counts, clustering and PageRank.

    Stores the per-user table and a one-row summary (collection sizes with the
    triangle and component totals); returns the stored per-user table.
    """
    names, edges = G.number_graph(store(G.user_vertices(flat)), store(G.weighted_edges(G.mention_edges(flat))))
    vertices = names.select("id")
    triangles = store(G.triangle_counts(edges, vertices))
    components = store(G.connected_components(edges, vertices))
    ranks = G.pagerank(edges, vertices)
    # Each measure contributes rows (id, its columns); one aggregation by id
    # lines them up, so the table costs one shuffle instead of a join per measure.
    parts = [
        vertices,
        G.in_degrees(edges).select("id", "in_degree"),
        G.out_degrees(edges).select("id", "out_degree"),
        triangles.select("id", "triangles"),
        components.select("id", "component"),
        G.two_hop_path_counts(edges),
        G.two_hop_reach(edges),
        G.clustering_coefficients(edges, triangles).select("id", "coefficient"),
        ranks.select("id", "pagerank"),
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    zero = F.lit(0).cast("bigint")
    metrics = (stacked.groupBy("id").agg(*[F.max(c).alias(c) for c in (
        "in_degree", "out_degree", "triangles", "component", "paths", "reach", "coefficient",
        "pagerank")])
        .join(vertices, "id", "left_semi")
        .select("id",
                F.coalesce("in_degree", zero).alias("in_degree"),
                F.coalesce("out_degree", zero).alias("out_degree"),
                "triangles", "component",
                F.coalesce("paths", zero).alias("paths"),
                F.coalesce("reach", zero).alias("reach"),
                "coefficient", "pagerank"))
    metrics = store(G.name_vertices(store(metrics), names, "component", "id"))
    (metrics.join(names, "id").select(F.col("name").alias("id"), *metrics.columns[1:])
     .write.mode("overwrite").parquet(f"{out}/user_metrics"))
    summary = St.dataset_summary(flat.distinct(), vertices, edges)
    totals = G.triangle_total(triangles).unionByName(
        G.component_count(components).withColumnRenamed("n_components", "n_triangles"))
    n_tri, n_comp = [r[0] for r in totals.collect()]
    (summary.withColumn("n_triangles", F.lit(n_tri).cast("bigint"))
     .withColumn("n_components", F.lit(n_comp).cast("bigint"))
     .write.mode("overwrite").parquet(f"{out}/summary"))
    return flat.sparkSession.read.parquet(f"{out}/user_metrics")
