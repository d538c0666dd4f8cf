"""How the mention graph grows: its size and structure after each hour of event time.

Users, edges and triangles only ever appear, so each has a first hour and running totals
give the rest.  Components merge instead.  They are found for up to a day of hours at
once, on one copy of the graph for each hour.  What a day leaves connected then becomes
one vertex of the next day's graph, so earlier edges are not copied again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postgraph.operators.graph import connected_components, number_graph, triangle_list
from postgraph.operators.stats import event_hour
from postgraph.session import store

HOUR = 3_600_000
#: Hours whose components are found together.
HOURS_AT_ONCE = 24


def _triangle_hours(pairs: DataFrame) -> DataFrame:
    """(hour) in which the last edge of each triangle appeared."""
    found = triangle_list(pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    for x, y in (("u", "v"), ("u", "w"), ("v", "w")):
        side = pairs.select("a", "b", F.col("hour").alias(x + y))
        found = found.join(side, (F.least(x, y) == side.a) & (F.greatest(x, y) == side.b)).drop("a", "b")
    return found.select(F.greatest("uv", "uw", "vw").alias("hour"))


def component_growth(vertices: DataFrame, pairs: DataFrame, hours: list[int],
                     hours_at_once: int = HOURS_AT_ONCE) -> DataFrame:
    """(hour, components, largest) after each of the ascending ``hours``.

    ``vertices`` has id, a number from 0 on, and ``pairs`` has a and b, both with the hour
    they appeared in.
    """
    # In the copy of the graph for the n-th hour, a vertex has the number n * width + id.
    width = F.lit((vertices.agg(F.max("id")).first()[0] or 0) + 1)
    # ``merged`` maps each earlier vertex to the one that stands for its component.
    merged = vertices.limit(0).select("id", F.col("id").alias("root"))
    result = None
    for start in range(0, len(hours), hours_at_once):
        block = hours[start:start + hours_at_once]
        inside = F.col("hour").between(block[0], block[-1])
        first = F.array_position(F.array(*map(F.lit, block)), F.col("hour"))
        later = F.explode(F.sequence(first, F.lit(len(block)).cast("bigint"))).alias("n")

        new = vertices.where(inside).select("id", F.col("id").alias("root"), "hour")
        known = store(merged.withColumn("hour", F.lit(block[0])).unionByName(new))
        sizes = known.groupBy("root").agg(F.count(F.lit(1)).alias("size"), F.min("hour").alias("hour"))
        copies = store(sizes.select("root", "size", later).select((F.col("n") * width + F.col("root")).alias("id"), "size"))
        links = pairs.where(inside)
        for end in ("a", "b"):
            links = links.join(known.select(F.col("id").alias(end), F.col("root").alias(f"{end}_root")), end)
        links = links.select("a_root", "b_root", later).select(
            (F.col("n") * width + F.col("a_root")).alias("src"), (F.col("n") * width + F.col("b_root")).alias("dst"))

        number = ((F.col("component") - F.col("component") % width) / width).cast("int")
        found = store(connected_components(links, copies.select("id")))
        grown = (found.join(copies, "id").groupBy("component").agg(F.sum("size").alias("size"))
                 .groupBy(F.element_at(F.array(*map(F.lit, block)), number).alias("hour"))
                 .agg(F.count(F.lit(1)).alias("components"), F.max("size").alias("largest")))
        result = grown if result is None else result.unionByName(grown)
        last = found.where(F.col("id") >= len(block) * width).select(
            (F.col("id") % width).alias("root"), (F.col("component") % width).alias("new"))
        merged = known.join(last, "root").select("id", F.col("new").alias("root"))
    return result


def graph_growth(posts: DataFrame, hours_at_once: int = HOURS_AT_ONCE) -> DataFrame:
    """(hour, users, edges, triangles, components, largest) after each hour with a post.

    A post counts from the hour of its own time on, however late it arrived.  Posts
    without a valid time are left out.  ``edges`` counts ordered pairs of different users.
    """
    timed = store(posts.select("user_name", "user_mentions", (F.unix_millis(event_hour()) / HOUR).cast("bigint").alias("hour"))
                  .where("hour IS NOT NULL"))
    hours = [r.hour for r in timed.select("hour").distinct().orderBy("hour").collect()]
    appeared = F.min("hour").alias("hour")
    names = F.explode(F.concat(F.array("user_name"), "user_mentions"))
    vertices = store(timed.select(names.alias("id"), "hour").where("id IS NOT NULL").groupBy("id").agg(appeared))
    edges = store(timed.select(F.explode("user_mentions").alias("src"), F.col("user_name").alias("dst"), "hour")
                  .where("src != dst").groupBy("src", "dst").agg(appeared))
    names, edges = number_graph(vertices, edges)
    vertices = store(names.join(vertices.withColumnRenamed("id", "name"), "name").select("id", "hour"))
    pairs = store(edges.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).agg(appeared))

    table = timed.select("hour").distinct()
    for name, rows in (("users", vertices), ("edges", edges), ("triangles", _triangle_hours(pairs))):
        table = table.join(rows.groupBy("hour").agg(F.count(F.lit(1)).alias(name)), "hour", "left")
    # One row per hour is left here, so a single task can sum them up.
    so_far = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    totals = [F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in ("users", "edges", "triangles")]
    table = table.select("hour", *totals)
    if not hours:
        table = table.withColumns({"components": F.lit(0).cast("bigint"), "largest": F.lit(0).cast("bigint")})
    else:
        table = table.join(component_growth(vertices, pairs, hours, hours_at_once), "hour", "left")
    return table.select(F.timestamp_millis(F.col("hour") * HOUR).alias("hour"), "users", "edges", "triangles",
                        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("components", "largest")))
