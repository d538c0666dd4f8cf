"""The user mention graph and its measures, as joins and aggregations.

Vertices are screen names.  A mention edge runs from the mentioned user to
the author.  ``weighted_edges`` (loop-free, one row per ordered pair) is the
graph every measure runs on; measures ignore the weight unless they say so.

Scale notes
-----------
* Hub vertices (a viral author mentioned by a tenth of all posts) are hot
  keys.  Aggregations keyed on a vertex combine map-side before the shuffle;
  joins that give every edge a value of its vertex cut a hub's edges into
  parts of bounded size and copy the hub's one row to each (``per_edge``).
* Triangles orient every edge from lower to higher (degree, id) before
  forming wedges, so a vertex's out-list is at most sqrt(2m) long however big
  the hub (Suri and Vassilvitskii, 2011).
* Two-hop path counts are derived from degrees.  Distinct ends are listed only
  for vertices in the middle of few paths, and counted in groups behind hubs.
* Jobs that take many measures first number the vertices in the order of their names
  (``number_graph``).  Numbers are smaller to shuffle and faster to compare than names,
  and the smallest number of a group still belongs to its smallest name.
* Iterative algorithms (components, PageRank) store their tables between rounds
  as Parquet in the shared folder, which is smaller than a checkpoint and computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postgraph import schemas
from postgraph.operators.ordering import number_rows
from postgraph.session import store

#: Edges of one vertex that a task may get in a join; a hub's edges are cut into parts of about this size.
HUB_EDGES = 100_000
#: Rows of a per-vertex table that may be broadcast; larger tables are joined by shuffle.
BROADCAST_VERTICES = 100_000
#: Two-hop paths through one vertex up to which their ends are listed to count distinct ones.
LISTED_PATHS = 10_000
#: Two-hop paths that one task should write, and ends in one row of the lists it uses.
TASK_PATHS = 4_000_000
LISTED_ENDS = 1_000
#: Groups of ends that one task matches with the routes leading to them.
GROUPS_AT_ONCE = 1_000


# ---------------------------------------------------------------------------
# Joins along edges


def find_hubs(counts: DataFrame, key: str, count: str, most: int = HUB_EDGES) -> DataFrame | None:
    """(hub, parts) of the vertices with more than ``most`` edges, or None without any.

    ``counts`` holds the number of edges of each vertex.  There are at most
    (edges / most) hubs, so their table is broadcast.
    """
    hubs = store(counts.where(F.col(count) > most)
                       .select(F.col(key).alias("hub"), F.ceil(F.col(count) / most).cast("int").alias("parts")))
    return None if hubs.isEmpty() else hubs


def per_edge(edges: DataFrame, rows: DataFrame, key: str, other: str, hubs: DataFrame | None,
             how: str = "inner") -> DataFrame:
    """Join ``rows`` (one for each value of ``key``) to the edges of their vertex.

    A hub's edges are dealt out by their ``other`` end, and its row is copied to every part.
    """
    if hubs is None:
        return edges.join(rows, key, how)
    hubs = F.broadcast(hubs)
    dealt = (edges.join(hubs, F.col(key) == F.col("hub"), "left")
             .withColumn("part", F.coalesce(F.pmod(F.xxhash64(other), F.col("parts")).cast("int"), F.lit(0))).drop("hub", "parts"))
    parts = F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)
    copied = (rows.join(hubs, F.col(key) == F.col("hub"), "left")
              .withColumn("part", F.explode(parts)).drop("hub", "parts"))
    return dealt.join(copied, [key, "part"], how).drop("part")


def number_graph(vertices: DataFrame, edges: DataFrame,
                 hub_edges: int = HUB_EDGES) -> tuple[DataFrame, DataFrame]:
    """(names, edges): a number for each vertex, ascending with its name, and the edges between numbers.

    ``names`` has id, the number, and name.  Other columns of the edges stay.
    """
    names = store(number_rows(vertices.select(F.col("id").alias("name")), [F.col("name")], name="id"))
    hubs = find_hubs(degrees(edges), "id", "degree", hub_edges)
    for end, other in (("src", "dst"), ("dst", "src")):
        numbers = names.select(F.col("name").alias(end), F.col("id").alias("number"))
        edges = per_edge(edges, numbers, end, other, hubs).drop(end).withColumnRenamed("number", end)
    return names, store(edges)


def name_vertices(rows: DataFrame, names: DataFrame, column: str, other: str, hub_edges: int = HUB_EDGES) -> DataFrame:
    """Replace the numbers in ``column`` by names; a number in many rows is dealt out by ``other``."""
    hubs = find_hubs(rows.groupBy(column).agg(F.count(F.lit(1)).alias("n")), column, "n", hub_edges)
    named = per_edge(rows, names.select(F.col("id").alias(column), "name"), column, other, hubs)
    return named.select(*(F.col("name").alias(c) if c == column else F.col(c) for c in rows.columns))


# ---------------------------------------------------------------------------
# Construction


def user_vertices(posts: DataFrame) -> DataFrame:
    """Every author and every mentioned user (screen names, compared exactly)."""
    names = F.explode(F.concat(F.array(F.col("user_name")), F.col("user_mentions")))
    return posts.select(names.alias("id")).where(F.col("id").isNotNull()).distinct()


def mention_edges(posts: DataFrame) -> DataFrame:
    """One edge per mention, mentioned user -> author, whole-row distinct.

    A name repeated inside one post is collapsed in-row first, so fewer rows
    reach the shuffle of the distinct.  Self-loops stay.
    """
    src = F.explode(F.array_distinct(F.col("user_mentions")))
    return (posts.select(src.alias("src"), F.col("user_name").alias("dst"),
                         *schemas.MENTION_EDGE_COLUMNS[2:])
            .where(F.col("src").isNotNull())
            .distinct())


def weighted_edges(mentions: DataFrame) -> DataFrame:
    """Loop-free edges, one per ordered pair, weight = number of mention edges."""
    return (mentions.where(F.col("src") != F.col("dst"))
            .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight")))


def merged_edges(live: DataFrame, archived: DataFrame) -> DataFrame:
    """Weights of each ordered pair in either set of mention edges, and over both together.

    An edge that agrees in all its columns is the same edge and counts once in ``weight``.
    """
    both = live.withColumn("live", F.lit(1)).unionByName(archived.withColumn("live", F.lit(0)))
    edges = (both.where(F.col("src") != F.col("dst")).groupBy(*schemas.MENTION_EDGE_COLUMNS)
             .agg(F.max("live").alias("live"), F.max(1 - F.col("live")).alias("archived")))
    return edges.groupBy("src", "dst").agg(
        F.sum("live").cast("bigint").alias("live_weight"), F.sum("archived").cast("bigint").alias("archive_weight"),
        F.count(F.lit(1)).alias("weight"))


def hashtag_vertices(posts: DataFrame) -> DataFrame:
    """Distinct hashtags, case-sensitive."""
    return (posts.select(F.explode("hashtags").alias("id"))
            .where(F.col("id").isNotNull()).distinct())


def hashtag_pairs(posts: DataFrame) -> DataFrame:
    """Co-occurring tag pairs of each post with their number of position choices.

    For tags a < b occurring m and n times in a post, the ordered choices of
    positions (i, j) with h_i < h_j that give (a, b) number m * n.  Counting
    each distinct tag once keeps one row per distinct pair of a post's tags,
    formed inside the row, so nothing is shuffled until pairs are summed.
    """
    tags = F.col("hashtags")
    counted = F.transform(F.array_distinct(F.filter(tags, lambda t: t.isNotNull())),
                          lambda t: F.struct(t.alias("tag"),
                                             F.size(F.filter(tags, lambda u: u == t)).alias("n")))
    pairs = F.flatten(F.transform(counted, lambda x: F.transform(
        F.filter(counted, lambda y: x["tag"] < y["tag"]),
        lambda y: F.struct(x["tag"].alias("src"), y["tag"].alias("dst"),
                           (x["n"] * y["n"]).cast("bigint").alias("n")))))
    return posts.where(F.size(tags) > 1).select(F.inline(pairs))


def hashtag_edges(posts: DataFrame) -> DataFrame:
    """Undirected tag co-occurrence counts, stored as (smaller, larger) tag."""
    return hashtag_pairs(posts).groupBy("src", "dst").agg(F.sum("n").cast("bigint").alias("weight"))


def reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"),
                        *[c for c in edges.columns if c not in ("src", "dst")])


# ---------------------------------------------------------------------------
# Degrees


def in_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("dst").alias("id")).agg(
        F.count(F.lit(1)).alias("in_degree"), F.sum("weight").cast("bigint").alias("in_weight"))


def out_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("src").alias("id")).agg(
        F.count(F.lit(1)).alias("out_degree"), F.sum("weight").cast("bigint").alias("out_weight"))


def degrees(edges: DataFrame) -> DataFrame:
    """In plus out degree; a mutual pair counts twice."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))


def top_by_out_degree(edges: DataFrame, k: int = 20) -> DataFrame:
    """The k users mentioned by the most distinct others, ties by id, with rank."""
    top = out_degrees(edges).orderBy(F.col("out_degree").desc(), F.col("id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("out_degree").desc(), F.col("id")))
    return top.select("id", "out_degree", "out_weight", rank.cast("int").alias("rank"))


# ---------------------------------------------------------------------------
# Undirected structure: neighbours, triangles, clustering


def undirected_edges(edges: DataFrame) -> DataFrame:
    """Each unordered pair {a, b} (a < b) once, whatever the direction or count."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
            .distinct())


def neighbour_counts(edges: DataFrame) -> DataFrame:
    """Distinct neighbours of every vertex with at least one edge."""
    und = undirected_edges(edges)
    ends = und.select(F.explode(F.array("a", "b")).alias("id"))
    return ends.groupBy("id").agg(F.count(F.lit(1)).alias("neighbours"))


def _oriented_edges(edges: DataFrame, hub_edges: int = HUB_EDGES) -> DataFrame:
    """Undirected edges pointed from lower to higher (degree, id)."""
    und = store(undirected_edges(edges))
    deg = store(neighbour_counts(und.select(F.col("a").alias("src"), F.col("b").alias("dst"))))
    hubs = find_hubs(deg, "id", "neighbours", hub_edges)
    da = deg.select(F.col("id").alias("a"), F.col("neighbours").alias("da"))
    db = deg.select(F.col("id").alias("b"), F.col("neighbours").alias("db"))
    j = per_edge(per_edge(und, da, "a", "b", hubs), db, "b", "a", hubs)
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    return j.select(
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("v"),
        F.when(a_first, F.col("db")).otherwise(F.col("da")).alias("dv"))


def triangle_list(edges: DataFrame) -> DataFrame:
    """Each triangle once, as (u, v, w) in increasing (degree, id) order."""
    o = store(_oriented_edges(edges))
    first = o.select("u", F.col("v"), F.col("dv"))
    second = o.select("u", F.col("v").alias("w"), F.col("dv").alias("dw"))
    wedges = (first.join(second, "u")
              .where((F.col("dv") < F.col("dw"))
                     | ((F.col("dv") == F.col("dw")) & (F.col("v") < F.col("w"))))
              .select("u", "v", "w"))
    closing = o.select(F.col("u").alias("v"), F.col("v").alias("w"))
    return wedges.join(closing, ["v", "w"]).select("u", "v", "w")


def triangle_counts(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Triangles through every vertex, direction ignored; 0 for vertices without any."""
    per_vertex = (triangle_list(edges).select(F.explode(F.array("u", "v", "w")).alias("id"))
                  .groupBy("id").agg(F.count(F.lit(1)).alias("triangles")))
    return (vertices.join(per_vertex, "id", "left")
            .select("id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")))


def triangle_total(triangles: DataFrame) -> DataFrame:
    return triangles.agg((F.coalesce(F.sum("triangles"), F.lit(0)) / 3).cast("bigint")
                         .alias("n_triangles"))


def ego_networks(edges: DataFrame, vertices: DataFrame, triangles: DataFrame) -> DataFrame:
    """Size of each one-hop neighbourhood and the links inside it (= triangles)."""
    nb = neighbour_counts(edges)
    return (vertices.join(nb, "id", "left").join(triangles, "id", "left")
            .select("id", F.coalesce("neighbours", F.lit(0)).cast("bigint").alias("neighbours"),
                    F.coalesce("triangles", F.lit(0)).cast("bigint").alias("neighbour_links")))


def clustering_coefficients(edges: DataFrame, triangles: DataFrame) -> DataFrame:
    """Local clustering, standard and legacy formulas, for vertices with an edge.

    ``coefficient`` = 2T / (k (k - 1)) over k distinct neighbours (NULL below 2).
    ``legacy_coefficient`` = T / (d (d - 2)) with d = in + out degree, the
    formula older reports used: NULL at d = 2 and 0.0 when T = 0.
    """
    k = neighbour_counts(edges)
    d = degrees(edges)
    t = F.col("triangles").cast("double")
    kk = F.col("neighbours").cast("double")
    dd = F.col("degree").cast("double")
    return (d.join(k, "id").join(triangles, "id", "left")
            .select("id",
                    F.when(F.col("neighbours") >= 2, 2.0 * t / (kk * (kk - 1.0))).alias("coefficient"),
                    F.when(F.col("degree") == 2, F.lit(None).cast("double"))
                    .when(F.col("triangles") == 0, F.lit(0.0))
                    .otherwise(t / (dd * (dd - 2.0))).alias("legacy_coefficient")))


# ---------------------------------------------------------------------------
# Two-hop paths


def two_hop_paths(edges: DataFrame, task_paths: int = TASK_PATHS) -> DataFrame:
    """Every directed path a -> b -> c (a = c included).

    Around a hub most of the paths differ in one end only.  Each edge on the side of b
    with more edges is listed with all ends on the other side, a short list that repeats.
    Column formats store such rows in a fraction of the space of any other order.
    """
    edges = store(edges.select("src", "dst"))
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("dst").alias("b"), F.col("src").alias("end"), F.lit(True).alias("before")),
        F.struct(F.col("src").alias("b"), F.col("dst").alias("end"), F.lit(False).alias("before")))))
    sides = ends.groupBy("b").agg(F.count_if("before").alias("n_in"), F.count_if(~F.col("before")).alias("n_out"))
    junctions = store(sides.where("n_in > 0 and n_out > 0").select(
        "b", (F.col("n_in") > F.col("n_out")).alias("many_in"), F.greatest("n_in", "n_out").alias("most"),
        F.least("n_in", "n_out").alias("least")))
    hubs = find_hubs(junctions, "b", "most")
    # Few edges make many paths, so tasks are cut by the number of paths they write.
    n_paths = F.col("most") * F.col("least")
    parts = F.ceil(n_paths / task_paths)
    tasks = (junctions.agg(F.sum(n_paths)).first()[0] or 0) // task_paths + 1
    sided = per_edge(ends, junctions, "b", "end", hubs)
    longer = sided.where(F.col("before") == F.col("many_in")).select(
        "b", F.pmod(F.xxhash64("end"), parts).alias("part"), "end")
    # Encoders pack values by eights, so lists of whole eights repeat byte by byte; the rest follows separately.
    piece = F.pmod(F.xxhash64("end"), F.ceil(F.col("least") / LISTED_ENDS))
    eights = F.size("ends") - F.size("ends") % 8
    shorter = (sided.where(F.col("before") != F.col("many_in"))
               .groupBy("b", "many_in", parts.alias("parts"), piece.alias("piece")).agg(F.collect_list("end").alias("ends"))
               .select("b", "many_in", "parts", F.explode(F.array(
                   F.slice("ends", F.lit(1), eights), F.slice("ends", eights + 1, F.size("ends") % 8))).alias("others"))
               .where(F.size("others") > 0)
               .select("b", "many_in", "others", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part")))
    # A merge join takes one list at a time along all edges.
    paths = shorter.repartition(tasks, "b", "part").hint("merge").join(
        longer.repartition(tasks, "b", "part"), ["b", "part"]).select(
        "b", "many_in", "end", F.explode("others").alias("other"))
    return paths.select(F.when(F.col("many_in"), F.col("end")).otherwise(F.col("other")).alias("a"), "b",
                        F.when(F.col("many_in"), F.col("other")).otherwise(F.col("end")).alias("c"))


def two_hop_path_counts(edges: DataFrame) -> DataFrame:
    """Paths a -> b -> c with a != c per start a, without listing them.

    paths(a) = sum over out-neighbours b of (outdeg(b) - [b -> a exists]).
    """
    e = edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    outdeg = edges.groupBy(F.col("src").alias("b")).agg(F.count(F.lit(1)).alias("ob"))
    back = edges.select(F.col("dst").alias("a"), F.col("src").alias("b"), F.lit(1).alias("mutual"))
    per_b = (e.join(outdeg, "b").join(back, ["a", "b"], "left")
             .select("a", (F.col("ob") - F.coalesce("mutual", F.lit(0))).alias("n")))
    return (per_b.groupBy(F.col("a").alias("id")).agg(F.sum("n").cast("bigint").alias("paths"))
            .where(F.col("paths") > 0))


def ends_behind(routes: DataFrame, groups: DataFrame) -> DataFrame:
    """(route, n): the ends in all groups that share a junction with the route.

    ``routes`` has route and to, ``groups`` has group, from and their size n; to and from are
    lists of junctions.  A route and a group often share several.  The pair counts at the
    smallest of them, so pairs are summed where they meet instead of being made distinct.
    """
    # Groups are dealt out in small parts, since each may meet most routes.
    met = groups.repartition(groups.count() // GROUPS_AT_ONCE + 1, "group").select(
        "n", "from", F.explode("from").alias("junction"))
    leading = routes.select("route", "to", F.explode("to").alias("junction"))
    if routes.count() <= BROADCAST_VERTICES:
        leading = F.broadcast(leading)
    return (met.join(leading, "junction").where(F.array_min(F.array_intersect("to", "from")) == F.col("junction"))
            .groupBy("route").agg(F.sum("n").alias("n")))


def two_hop_reach(edges: DataFrame, listed_paths: int = LISTED_PATHS) -> DataFrame:
    """Distinct vertices reachable in exactly two steps (other than the start).

    Paths through most vertices are listed and their ends counted.  A vertex in the middle
    of more than ``listed_paths`` paths is a junction.  Ends behind junctions are counted in
    groups: all ends behind the same junctions are one group with a size, and all starts
    that lead to the same junctions reach the same groups.
    """
    e = store(edges.select("src", "dst"))
    ends = e.select(F.inline(F.array(F.struct(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                                     F.struct(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i")))))
    degree = store(ends.groupBy("id").agg(F.sum("o").alias("o"), F.sum("i").alias("i")))
    # A junction has more than 2 * sqrt(listed_paths) edges, so there are few.
    junctions = store(degree.where(F.col("o") * F.col("i") > listed_paths)
                            .select("id", F.monotonically_increasing_id().alias("junction")))
    first, second = e.toDF("a", "b"), e.toDF("b", "c")
    if junctions.isEmpty():
        listed = first.join(second, "b").where("a != c")
        return listed.select("a", "c").distinct().groupBy(F.col("a").alias("id")).agg(F.count(F.lit(1)).alias("reach"))

    middle = F.broadcast(junctions.withColumnRenamed("id", "b"))
    through = F.array_sort(F.collect_list("junction"))
    starts = store(first.join(middle, "b").groupBy("a").agg(through.alias("to")))
    behind = store(second.join(middle, "b").groupBy("c").agg(through.alias("from")))
    met = F.coalesce(F.arrays_overlap("to", "from"), F.lit(False))

    groups = store(behind.groupBy("from").agg(F.count(F.lit(1)).alias("n"))
                         .select("from", "n", F.monotonically_increasing_id().alias("group")))
    routes = store(starts.select("to").distinct().select("to", F.monotonically_increasing_id().alias("route")))
    reached = ends_behind(routes, groups)
    # A start may lie behind its own junctions.
    grouped = (starts.join(routes.join(reached, "route"), "to").join(behind.withColumnRenamed("c", "a"), "a", "left")
               .select("a", (F.col("n") - F.when(met, 1).otherwise(0)).alias("n")))

    hubs = find_hubs(degree.select("id", F.greatest("o", "i").alias("n")), "id", "n")
    first = per_edge(first.join(middle, "b", "left_anti"), starts, "a", "b", hubs, "left")
    second = per_edge(second.join(middle, "b", "left_anti"), behind, "c", "b", hubs, "left")
    listed = first.join(second, "b").where((F.col("a") != F.col("c")) & ~met).select("a", "c").distinct()
    return (grouped.unionByName(listed.groupBy("a").agg(F.count(F.lit(1)).alias("n")))
            .groupBy(F.col("a").alias("id")).agg(F.sum("n").cast("bigint").alias("reach")).where("reach > 0"))


# ---------------------------------------------------------------------------
# Connected components (large-star / small-star, Kiveris et al. 2014)


def _symmetric(pairs: DataFrame) -> DataFrame:
    return (pairs.select(F.col("a").alias("u"), F.col("b").alias("v"))
            .unionByName(pairs.select(F.col("b").alias("u"), F.col("a").alias("v"))))


def _stars(sym: DataFrame) -> DataFrame:
    """Each vertex's smallest neighbour (low), its smaller neighbours and its neighbours."""
    return sym.groupBy("u").agg(
        F.min("v").alias("low"), F.count_if(F.col("v") < F.col("u")).alias("smaller"), F.count(F.lit(1)).alias("n"))


def _with_star(sym: DataFrame, stars: DataFrame, small: bool, hub_edges: int) -> DataFrame:
    """Add each row's star; a small graph's stars are broadcast, and hubs are cut otherwise."""
    if small:
        return sym.join(F.broadcast(stars), "u")
    return per_edge(sym, stars, "u", "v", find_hubs(stars, "u", "n", hub_edges))


def _gather(pairs: DataFrame, stars: DataFrame, small: bool, hub_edges: int) -> DataFrame:
    """One round: large-star, then small-star.  Each adds no edge and shortens paths."""
    low = F.least("u", "low")
    # Duplicates are harmless here: the distinct below removes them.
    larger = store(_with_star(_symmetric(pairs).where(F.col("v") > F.col("u")), stars, small, hub_edges)
                         .select(F.col("v").alias("a"), low.alias("b")))
    lower = _symmetric(larger).where(F.col("v") < F.col("u"))
    own = store(_stars(lower))
    moved = _with_star(lower, own, small, hub_edges).where(F.col("v") != F.col("low"))
    return (moved.select(F.col("v").alias("a"), F.col("low").alias("b"))
            .unionByName(own.select(F.col("u").alias("a"), F.col("low").alias("b"))).distinct())


def connected_components(edges: DataFrame, vertices: DataFrame, max_rounds: int = 64,
                         hub_edges: int = HUB_EDGES) -> DataFrame:
    """Weak components; the label is the smallest id of the component.

    Alternates large-star and small-star until every component is a star around its
    smallest id, which takes O(log^2 n) rounds; each round is checkpointed.  The
    smallest ids become hubs of their components, so their edges are cut into parts.
    """
    pairs = store(undirected_edges(edges))
    for _ in range(max_rounds):
        small = pairs.count() <= BROADCAST_VERTICES // 2
        if small:
            pairs = pairs.coalesce(1)
        stars = store(_stars(_symmetric(pairs)))
        # In a finished star, a vertex with a smaller neighbour has no other.
        if stars.where("smaller > 0 AND n > 1").isEmpty():
            break
        pairs = store(_gather(pairs, stars, small, hub_edges))
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    labels = stars.select(F.col("u").alias("id"), F.least("u", "low").alias("component"))
    return (vertices.join(labels, "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))


def component_count(components: DataFrame) -> DataFrame:
    return components.agg(F.count_distinct("component").alias("n_components"))


def largest_components(components: DataFrame, k: int = 5) -> DataFrame:
    """The k biggest components (ties by label) with their share of all vertices."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("count"))
    top = sizes.orderBy(F.col("count").desc(), F.col("component")).limit(k)
    total = components.count()
    return top.select("component", "count", (F.col("count") / F.lit(float(total))).alias("share"))


# ---------------------------------------------------------------------------
# PageRank


def pagerank(edges: DataFrame, vertices: DataFrame, reset: float = 0.15, max_iter: int = 10,
             reverse: bool = False, checkpoint_every: int = 3, hub_edges: int = HUB_EDGES) -> DataFrame:
    """Fixed-iteration unweighted PageRank.

    Every rank starts at 1; each round r(v) = reset + (1 - reset) * sum of
    r(u) / outdeg(u) over edges u -> v.  Rank held by vertices without
    out-edges is not redistributed.  Ranks are finally scaled to sum to |V|.

    Only the incoming sums are carried between rounds: a vertex without
    in-edges always has rank ``reset``, so a round is one join of the edge
    table with the previous sums and one aggregation by destination.  The
    vertex table is joined once, at the end.
    """
    e = edges.select("src", "dst")
    if reverse:
        e = reverse_edges(e)
    e = e.where(F.col("src") != F.col("dst")).distinct()
    e = store(e)
    outdeg = store(e.groupBy("src").agg(F.count(F.lit(1)).alias("deg")))
    hubs = find_hubs(outdeg, "src", "deg", hub_edges)
    share = store(per_edge(e, outdeg, "src", "dst", hubs).select("src", "dst", (1.0 / F.col("deg")).alias("w")))
    damp = F.lit(1.0 - reset)
    sums = share.groupBy(F.col("dst").alias("id")).agg(F.sum("w").alias("s"))
    for i in range(1, max_iter):
        if i % checkpoint_every == 0:
            sums = store(sums)
        prev = sums.select(F.col("id").alias("src"), "s")
        rank = F.lit(reset) + damp * F.coalesce(F.col("s"), F.lit(0.0))
        sums = (per_edge(share, prev, "src", "dst", hubs, "left")
                .groupBy(F.col("dst").alias("id")).agg(F.sum(rank * F.col("w")).alias("s")))
    ranks = store(vertices.select("id").join(sums, "id", "left").select(
        "id", (F.lit(reset) + damp * F.coalesce(F.col("s"), F.lit(0.0))).alias("r")))
    n, total = ranks.agg(F.count(F.lit(1)), F.sum("r")).first()
    scale = float(n) / total if total else 1.0
    return ranks.select("id", (F.col("r") * F.lit(scale)).alias("pagerank"))


# ---------------------------------------------------------------------------
# Hashtag graph


def hashtag_measures(tags: DataFrame, pairs: DataFrame) -> DataFrame:
    """Degree, component and PageRank of every hashtag; pairs count in both directions."""
    pairs = store(pairs.select("src", "dst"))
    both = pairs.unionByName(reverse_edges(pairs))
    shared = both.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("degree"))
    return (connected_components(pairs, tags).join(pagerank(both, tags), "id").join(shared, "id", "left")
            .select("id", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"), "component", "pagerank"))
