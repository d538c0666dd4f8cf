"""Growth of the mention graph and interests of communities, on made-up posts and by their laws."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from postgraph.operators import growth
from postgraph.operators import topics as Tp
from postgraph.plans import community_jobs, graph_jobs
from tests import graphs as brute

HOUR = 3_600_000
START = 1773446400000  # 2026-03-14 00:00 UTC
POST = "user_name string, user_mentions array<string>, timestamp_ms long"


def measured(posts):
    """The row of each hour, from the graph of all posts up to its end."""
    rows = []
    timed = [(u, m, t // HOUR) for u, m, t in posts if t is not None and t < 1 << 50]
    for hour in sorted({h for _, _, h in timed}):
        known = [(u, m or []) for u, m, h in timed if h <= hour]
        users = {x for u, m in known for x in [u, *m] if x is not None}
        edges = {(x, u) for u, m in known for x in m if None not in (x, u) and x != u}
        sizes = Counter(brute.components(users, edges).values())
        rows.append((len(users), len(edges), sum(brute.triangles(users, edges).values()) // 3,
                     len(sizes), max(sizes.values(), default=0)))
    return rows


@pytest.mark.parametrize("hours_at_once", [24, 3])
def test_every_hour_has_the_measures_of_its_graph(spark, hours_at_once):
    draw = random.Random(3)
    name = lambda: f"u{int(draw.random() ** 2 * 40)}"
    posts = [(name(), [name() for _ in range(draw.choice([0, 0, 1, 2]))], START + draw.randrange(8) * HOUR + draw.randrange(HOUR))
             for _ in range(60)]
    posts += [("late", ["u1"], None), ("odd", ["u2"], 1 << 60), ("u1", [None, "u1"], START), posts[0],
              ("end", [], START + 30 * HOUR)]
    got = growth.graph_growth(spark.createDataFrame(posts, POST), hours_at_once).orderBy("hour").collect()
    assert [tuple(r)[1:] for r in got] == measured(posts)
    assert growth.graph_growth(spark.createDataFrame([], POST)).count() == 0


def test_last_hour_is_the_whole_graph(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    last = graph_jobs.graph_growth(spark, root).orderBy(F.desc("hour")).first()
    assert last.users == graph_jobs.user_vertices(spark, root).count()
    assert last.edges == graph_jobs.weighted_edges(spark, root).count()
    assert last.triangles == graph_jobs.triangle_total(spark, root).first().n_triangles
    assert last.components == graph_jobs.component_count(spark, root).first().n_components


def test_trends_of_groups_add_up(spark):
    posts = spark.createDataFrame(
        [("en", "1", "rain", START, "a"), ("en", "1", "rain", START, "b"), ("en", "2", "sun", START, "b"),
         ("en", "2", "sun", None, None)],
        "language string, tweet_id string, text string, timestamp_ms long, community string")
    topics = posts.select("language", "tweet_id", F.xxhash64("text").alias("text_id"), F.lit(10).alias("k"),
                          F.when(F.col("text") == "rain", 3).alias("topic")).distinct()
    got = {(r.community, r.topic, r.hour is None): (r.posts, r.share)
           for r in Tp.topic_trends(posts, topics, "community").collect()}
    assert got == {("a", 3, False): (1, 1.0), ("b", 3, False): (1, 0.5), ("b", None, False): (1, 0.5),
                   (None, None, True): (1, 1.0)}


def test_interests_cover_all_posts_and_are_stored_with_their_communities(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    got = community_jobs.community_interests(spark, root, scratch)
    assert got.columns == ["community", "language", "k", "hour", "topic", "posts", "share"]
    posts, shares = Counter(), defaultdict(float)
    for r in got.collect():
        posts[r.language, r.k] += r.posts
        shares[r.community, r.language, r.k, r.hour] += r.share
    expected = graph_jobs.ingest.posts(spark, root).groupBy("language").count()
    for language, n in expected.where("language IN ('en', 'es')").collect():
        assert posts[language, 10] == posts[language, 20] == n
    assert all(abs(total - 1) < 1e-9 for total in shares.values())
    stored = {r.community for r in spark.read.parquet(f"{scratch}/communities").collect()}
    assert {community for community, *_ in shares} <= stored
    assert spark.read.parquet(f"{scratch}/topic_terms").count() > 0
