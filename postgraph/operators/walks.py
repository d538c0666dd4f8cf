"""Repeatable random walks over the mention graph (DeepWalk-style, first order).

A walker at vertex u with total out-weight W draws a slot
``pmod(xxhash64(seed, start, walk_no, step), W)`` and follows the edge whose
cumulative range [lo, hi) holds it.  The draw depends only on the walker and
the step, so walks do not change with partitioning or reruns, and walkers
that meet stay separate.

Each edge is expanded into one row per unit of weight (``slots``), so a step
is a plain equi-join on (vertex, slot) that touches exactly one row however
many out-edges the vertex has; hubs cost nothing extra.  Walkers that reach
a vertex without out-edges retire.  Each step stores the vertex every walker has
reached; paths are put together once, at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postgraph.session import store


def walk_transitions(edges: DataFrame, weighted: bool = True, prefix_len: int = 2) -> DataFrame:
    """Out-edges per source in dst order with cumulative weight ranges [lo, hi).

    Running sums are taken in two levels, per (src, dst prefix) group and then
    over the groups of a source, so no task has to hold all edges of a hub.
    """
    w = F.col("weight").cast("bigint") if weighted else F.lit(1).cast("bigint")
    e = edges.select("src", "dst", w.alias("w"), F.substring("dst", 1, prefix_len).alias("bucket"))
    groups = e.groupBy("src", "bucket").agg(F.sum("w").alias("bw"))
    by_src = Window.partitionBy("src")
    groups = groups.select(
        "src", "bucket",
        F.coalesce(F.sum("bw").over(by_src.orderBy("bucket").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("base"),
        F.sum("bw").over(by_src).alias("total"))
    inner = Window.partitionBy("src", "bucket").orderBy("dst").rowsBetween(
        Window.unboundedPreceding, -1)
    lo_in = F.coalesce(F.sum("w").over(inner), F.lit(0))
    ranged = e.select("src", "bucket", "dst", "w", lo_in.alias("lo_in")).join(groups, ["src", "bucket"])
    lo = (F.col("base") + F.col("lo_in")).cast("bigint")
    return ranged.select("src", "dst", lo.alias("lo"), (lo + F.col("w")).cast("bigint").alias("hi"),
                         F.col("total").cast("bigint").alias("total"))


def transition_slots(transitions: DataFrame) -> DataFrame:
    """One row per unit of weight: (src, slot) -> dst, with dst's own total weight."""
    totals = transitions.select(F.col("src").alias("dst"), F.col("total").alias("dst_total")).distinct()
    slots = transitions.select("src", "dst", F.explode(F.sequence(
        F.col("lo"), F.col("hi") - 1)).alias("slot"))
    return slots.join(totals, "dst", "left").select("src", "slot", "dst", "dst_total")


def random_walks(starts: DataFrame, transitions: DataFrame, num_walks: int = 5, length: int = 20,
                 seed: int = 0) -> DataFrame:
    """``num_walks`` walks of at most ``length`` vertices from every start vertex.

    ``starts`` has a column ``id``.  Returns (start, walk_no, path).
    """
    slots = store(transition_slots(transitions)).withColumnRenamed("src", "cur")
    totals = transitions.select(F.col("src").alias("start"), "total").distinct()
    reached = store(starts.select(F.col("id").alias("start")).distinct()
                    .select("start", F.explode(F.sequence(F.lit(0), F.lit(num_walks - 1))).alias("walk_no"))
                    .join(totals, "start", "left")
                    .select("start", "walk_no", F.lit(0).alias("step"), F.col("start").alias("cur"), "total"))
    steps = reached
    for step in range(1, length):
        draw = F.pmod(F.xxhash64(F.lit(int(seed)), F.col("start"), F.col("walk_no"), F.lit(step)),
                      F.col("total"))
        reached = store(reached.where(F.col("total").isNotNull()).withColumn("slot", draw)
                        .join(slots, ["cur", "slot"])
                        .select("start", "walk_no", F.lit(step).alias("step"), F.col("dst").alias("cur"),
                                F.col("dst_total").alias("total")))
        steps = steps.unionByName(reached)
    path = F.sort_array(F.collect_list(F.struct("step", "cur")))["cur"]
    return steps.groupBy("start", "walk_no").agg(path.alias("path"))


def nontrivial_walks(walks: DataFrame) -> DataFrame:
    """Walks that left their start vertex."""
    return walks.where(F.size("path") > 1)


def vertex_occurrences(walks: DataFrame) -> DataFrame:
    return walks.select(F.explode("path").alias("id")).groupBy("id").agg(
        F.count(F.lit(1)).alias("occurrences"))


def walk_summary(walks: DataFrame, min_count: int = 5) -> DataFrame:
    """Usable walks and vertices seen often enough to be embedded."""
    n_walks = walks.agg(F.count(F.lit(1)).alias("v")).withColumn("k", F.lit("n_walks"))
    n_emb = (vertex_occurrences(walks).where(F.col("occurrences") >= min_count)
             .agg(F.count(F.lit(1)).alias("v")).withColumn("k", F.lit("n_embedded")))
    long = n_walks.unionByName(n_emb)
    return long.agg(*[F.max(F.when(F.col("k") == k, F.col("v"))).cast("bigint").alias(k)
                      for k in ("n_walks", "n_embedded")])
