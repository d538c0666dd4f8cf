"""Communities of users who interact mainly with each other, by modularity.

Modularity is the sum over communities of L/m - (D/2m)^2, with m all edges, L the
edges inside a community and D the sum of its vertices' degrees.  It is raised in
levels.  On each level, vertices move to the neighbouring community that gains most;
half of them at a time, chosen by a hash, so that neighbours do not swap places for
ever.  Then every community becomes one vertex of the next level's smaller graph.

Each step is a few joins and aggregations over stored edges.  A hub's edges are cut into
parts, and ties go to the smallest name, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postgraph.operators.graph import HUB_EDGES, connected_components, find_hubs, per_edge, undirected_edges
from postgraph.session import store

#: Rounds of moves on each level, and levels, at most.  Both usually stop earlier.
ROUNDS = 10
LEVELS = 10


def _best_moves(links: DataFrame, placed: DataFrame, ends: float, hubs: DataFrame | None) -> DataFrame:
    """(u, degree, own, best): the community that each vertex gains most by joining.

    ``links`` has u, v and w in both directions, without loops.  ``placed`` has u, degree
    and own, the vertex's present community.  ``ends`` is twice the number of edges.
    """
    of_neighbour = placed.select(F.col("u").alias("v"), F.col("own").alias("community"))
    near = per_edge(links, of_neighbour, "v", "u", hubs).groupBy("u", "community").agg(F.sum("w").alias("w"))
    # Staying is an option as well, even without a neighbour there.
    near = near.unionByName(placed.select("u", F.col("own").alias("community"), F.lit(0).cast("bigint").alias("w")))
    totals = placed.groupBy(F.col("own").alias("community")).agg(F.sum("degree").alias("total"))
    options = (near.groupBy("u", "community").agg(F.sum("w").alias("w"))
               .join(totals, "community").join(placed, "u"))
    others = F.col("total") - F.when(F.col("community") == F.col("own"), F.col("degree")).otherwise(0)
    gain = F.col("w") - F.col("degree") * others / F.lit(ends)
    # On a tie a vertex stays, or else takes the smallest name.
    order = F.struct((-gain).alias("loss"), (F.col("community") != F.col("own")).alias("moves"), "community")
    return options.groupBy("u").agg(F.first("degree").alias("degree"), F.first("own").alias("own"),
                                    F.min(order)["community"].alias("best"))


def _settle(links: DataFrame, degrees: DataFrame, ends: float, rounds: int, hubs: DataFrame | None) -> DataFrame:
    """(u, degree, own) after moves within one level, starting from every vertex alone."""
    placed = degrees.withColumn("own", F.col("u"))
    for number in range(rounds):
        best = store(_best_moves(links, placed, ends, hubs))
        if best.where("best != own").isEmpty():
            break
        turn = F.pmod(F.xxhash64("u", F.lit(number)), F.lit(2)) == 0
        placed = best.select("u", "degree", F.when(turn, F.col("best")).otherwise(F.col("own")).alias("own"))
    return placed


def _keep_better(found: DataFrame, edges: DataFrame, components: DataFrame, m: int) -> DataFrame:
    """Give each component its communities, or one for all where that has the higher modularity."""
    of = store(found.join(components, "id"))
    ends = edges.select(F.col("a").alias("id"), "b").join(of, "id").select(
        F.col("b").alias("id"), F.col("community").alias("other")).join(of, "id")
    inside = F.count_if(F.col("community") == F.col("other"))
    # A community's degrees sum to the ends of edges it holds.
    per_end = ends.select("component", F.explode(F.array("community", "other")).alias("community"))
    split = per_end.groupBy("component", "community").agg(F.count(F.lit(1)).alias("d")).groupBy("component").agg(
        F.sum(F.col("d").cast("double") * F.col("d")).alias("squares"), F.sum("d").alias("all"))
    scores = ends.groupBy("component").agg(inside.alias("inside"), F.count(F.lit(1)).alias("edges")).join(split, "component")
    apart = F.col("inside") - F.col("squares") / (4.0 * m)
    together = F.col("edges") - F.col("all").cast("double") * F.col("all") / (4.0 * m)
    whole = scores.where(together >= apart).select("component", F.lit(True).alias("whole"))
    return of.join(whole, "component", "left").select(
        "id", F.when(F.col("whole"), F.col("component")).otherwise(F.col("community")).alias("community"))


def find_communities(edges: DataFrame, vertices: DataFrame, rounds: int = ROUNDS, levels: int = LEVELS,
                     hub_edges: int = HUB_EDGES) -> DataFrame:
    """(id, community, size): every vertex with the smallest id of its community.

    Edges count once whatever their direction and weight.  No community spans two
    components, and a vertex without edges is alone.
    """
    simple = store(undirected_edges(edges))
    m = simple.count()
    members = vertices.select("id", F.col("id").alias("node"))
    links = simple.select(F.col("a").alias("u"), F.col("b").alias("v")).union(simple.select("b", "a")).withColumn(
        "w", F.lit(1).cast("bigint"))
    for _ in range(levels if m else 0):
        links = store(links)
        degrees = store(links.groupBy("u").agg(F.sum("w").alias("degree"), F.count(F.lit(1)).alias("n")))
        hubs = find_hubs(degrees, "u", "n", hub_edges)
        placed = _settle(links.where("u != v"), degrees.drop("n"), 2.0 * m, rounds, hubs)
        if placed.where("own != u").isEmpty():
            break
        joined = placed.select(F.col("u").alias("node"), "own")
        members = store(members.join(joined, "node", "left").select("id", F.coalesce("own", "node").alias("node")))
        # Edges within a community become a loop of its vertex, which counts in its degree.
        for end, other in (("u", "v"), ("v", "u")):
            to = placed.select(F.col("u").alias(end), F.col("own").alias("new"))
            links = per_edge(links, to, end, other, hubs).drop(end).withColumnRenamed("new", end)
        links = links.groupBy("u", "v").agg(F.sum("w").alias("w"))
    found = members.select("id", F.col("node").alias("community"))
    if m:
        found = _keep_better(found, simple, connected_components(edges, vertices), m)
    found = store(found)
    named = found.groupBy("community").agg(F.min("id").alias("name"), F.count(F.lit(1)).alias("size"))
    return found.join(named, "community").select("id", F.col("name").alias("community"), "size")
