import random
import re
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postgraph.operators import graph as G
from postgraph.operators import graph_sql as S
from postgraph.plans import graph_jobs, stats_jobs
from tests import graphs as brute
from tests.oracle import assert_same, duck

SQL_CASES = [
    "user_vertices", "mention_edges", "weighted_edges", "hashtag_vertices", "hashtag_edges",
    "in_degrees", "out_degrees", "degrees", "top_mentioned_users", "triangle_counts",
    "triangle_total", "two_hop_paths", "two_hop_path_counts", "two_hop_reach", "ego_networks",
    "clustering_coefficients", "connected_components", "component_count", "largest_components",
    "pagerank", "pagerank_reversed", "two_hop_histogram", "coefficient_histogram",
    "degree_histograms",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", SQL_CASES)
def test_matches_reference_sql(spark, data_dir, scale, name):
    root = f"{data_dir}/{scale}"
    assert_same(getattr(graph_jobs, name)(spark, root), duck(root), getattr(S, name.upper()))


@pytest.mark.parametrize("name", ["dataset_summary", "language_distribution", "language_names",
                                  "repost_distribution", "post_instance_counts",
                                  "post_instance_histogram"])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_statistics_match_reference_sql(spark, data_dir, name, scale):
    root = f"{data_dir}/{scale}"
    assert_same(getattr(stats_jobs, name)(spark, root), duck(root), getattr(S, name.upper()))


def _graph(spark, mentions, n_vertices):
    ment = spark.createDataFrame([(a, b, i) for i, (a, b) in enumerate(mentions)],
                                 "src string, dst string, timestamp_ms bigint")
    vertices = spark.createDataFrame([(str(i),) for i in range(1, n_vertices + 1)], "id string")
    return G.weighted_edges(ment), vertices


WORKED = [("1", "2"), ("1", "2"), ("2", "1"), ("1", "3"), ("2", "3"), ("2", "4"), ("3", "4"),
          ("4", "5"), ("5", "5"), ("6", "7")]


def test_worked_example(spark):
    e, v = _graph(spark, WORKED, 8)
    assert e.count() == 8
    tri = G.triangle_counts(e, v)
    assert dict(tri.collect()) == {"1": 1, "2": 2, "3": 2, "4": 1, "5": 0, "6": 0, "7": 0, "8": 0}
    comp = dict(G.connected_components(e, v).collect())
    assert comp == {"1": "1", "2": "1", "3": "1", "4": "1", "5": "1", "6": "6", "7": "6", "8": "8"}
    assert dict(G.two_hop_path_counts(e).collect()) == {"1": 3, "2": 3, "3": 1}
    assert dict(G.two_hop_reach(e).collect()) == {"1": 2, "2": 3, "3": 1}
    coef = {r.id: (r.coefficient, r.legacy_coefficient)
            for r in G.clustering_coefficients(e, tri).collect()}
    assert coef["1"] == (1.0, pytest.approx(1 / 3)) and coef["5"] == (None, 0.0)
    assert coef["2"][0] == pytest.approx(2 / 3) and coef["2"][1] == pytest.approx(0.25)
    assert "8" not in coef
    pr = dict(G.pagerank(e, v).collect())
    want = {"1": 0.730494, "2": 0.811124, "3": 1.040990, "4": 1.615552, "5": 1.874422,
            "6": 0.500628, "7": 0.926162, "8": 0.500628}
    assert {k: round(x, 6) for k, x in pr.items()} == want
    assert dict(G.in_degrees(e).select("id", "in_degree").collect())["3"] == 2
    assert dict(G.degrees(e).collect())["2"] == 4


def test_directed_cycle_chain_star_and_empty(spark):
    e, v = _graph(spark, [("1", "2"), ("2", "3"), ("3", "1")], 3)
    tri = G.triangle_counts(e, v)
    for r in G.clustering_coefficients(e, tri).collect():
        assert r.coefficient == 1.0 and r.legacy_coefficient is None
    chain = [(str(i), str(i + 1)) for i in range(1, 40)]
    e, v = _graph(spark, chain, 40)
    assert {c for _, c in G.connected_components(e, v).collect()} == {"1"}
    star = [("1", str(i)) for i in range(2, 30)]
    e, v = _graph(spark, star, 29)
    assert dict(G.triangle_counts(e, v).collect())["1"] == 0
    e, v = _graph(spark, [], 3)
    assert sorted(G.connected_components(e, v).collect()) == [("1", "1"), ("2", "2"), ("3", "3")]
    assert G.triangle_total(G.triangle_counts(e, v)).first().n_triangles == 0


def test_reach_through_a_hub_does_not_list_its_paths(spark):
    """20,000 users on either side of a hub make 400 million paths, far too many to list here."""
    side = spark.range(20_000)
    edges = side.selectExpr("concat('a', id) AS src", "'hub' AS dst").union(
        side.selectExpr("'hub'", "concat('c', id)")).union(
        spark.createDataFrame([("hub", "a0"), ("a0", "x"), ("x", "c0"), ("x", "new")], "src string, dst string"))
    reach = G.two_hop_reach(edges)
    assert reach.where("id NOT IN ('a0', 'hub')").select("reach").distinct().collect() == [(20_001,)]
    # Its own place behind the hub does not count, and c0 counts once.
    assert dict(reach.where("id IN ('a0', 'hub')").collect()) == {"a0": 20_001, "hub": 1}


def test_hashtag_pairs_case_and_repeats(spark):
    posts = spark.createDataFrame([(["b", "a", "A"],), (["x", "x", "y"],), (["solo"],), (None,)],
                                  "hashtags array<string>")
    got = {(r.src, r.dst): r.weight for r in G.hashtag_edges(posts).collect()}
    assert got == {("A", "a"): 1, ("A", "b"): 1, ("a", "b"): 1, ("x", "y"): 2}


edges_strategy = st.lists(st.tuples(st.integers(0, 11), st.integers(0, 11)), max_size=40)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(edges_strategy)
def test_measures_match_brute_force(spark, pairs):
    names = [(f"v{a:02d}", f"v{b:02d}") for a, b in pairs]
    vertex_ids = sorted({x for p in names for x in p} | {"v99"})
    ment = spark.createDataFrame([(a, b, i) for i, (a, b) in enumerate(names)],
                                 "src string, dst string, timestamp_ms bigint")
    e = G.weighted_edges(ment)
    v = spark.createDataFrame([(x,) for x in vertex_ids], "id string")
    loop_free = [(a, b) for a, b in names if a != b]
    assert dict(G.triangle_counts(e, v).collect()) == brute.triangles(vertex_ids, loop_free)
    assert dict(G.connected_components(e, v).collect()) == brute.components(vertex_ids, loop_free)
    paths, reach = brute.two_hop(set(loop_free))
    assert dict(G.two_hop_path_counts(e).collect()) == paths
    assert dict(G.two_hop_reach(e).collect()) == reach
    assert dict(G.two_hop_reach(e, listed_paths=3).collect()) == reach
    pr = dict(G.pagerank(e, v).collect())
    want = brute.pagerank(vertex_ids, set(loop_free))
    assert all(abs(pr[k] - want[k]) < 1e-9 for k in vertex_ids)


def test_routes_and_groups_are_summed_where_they_meet(spark):
    draw = random.Random(5)
    routes = [(i, sorted(draw.sample(range(9), draw.randint(1, 5)))) for i in range(30)]
    groups = [(i, sorted(draw.sample(range(9), draw.randint(1, 5))), draw.randint(1, 7)) for i in range(40)]
    found = G.ends_behind(spark.createDataFrame(routes, "route long, to array<long>"),
                          spark.createDataFrame(groups, "group long, from array<long>, n long"))
    assert dict(found.collect()) == {r: sum(n for _, behind, n in groups if set(to) & set(behind)) for r, to in routes}
    # Pairs may be many times more than edges, so no step may shuffle them.
    assert not re.search(r"keys=\[[^\]]*group#", found._jdf.queryExecution().executedPlan().toString())


@pytest.mark.parametrize("hub_edges", [2, 1000])
def test_numbers_follow_the_order_of_names(spark, hub_edges):
    names = ["b", "B", "a_1", "é", "a1", "alone"]
    edges = [("b", "B", 2), ("b", "a_1", 1), ("b", "é", 3), ("a1", "b", 1)]
    table, numbered = G.number_graph(spark.createDataFrame([(n,) for n in names], "id string"),
                                     spark.createDataFrame(edges, "src string, dst string, weight long"), hub_edges)
    name = {r.id: r.name for r in table.collect()}
    assert [name[i] for i in range(6)] == sorted(names, key=str.encode)
    assert sorted((name[r.src], name[r.dst], r.weight) for r in numbered.collect()) == sorted(edges)
    back = G.name_vertices(numbered, table, "src", "dst", hub_edges)
    assert sorted((r.src, name[r.dst]) for r in back.collect()) == sorted(e[:2] for e in edges)


def test_two_hop_paths_through_a_hub_take_little_space(spark, scratch):
    into = spark.range(50).select(F.concat(F.lit("in"), "id").alias("src"), F.lit("hub").alias("dst"))
    out_of = spark.range(20_000).select(F.lit("hub").alias("src"), F.concat(F.lit("out"), "id").alias("dst"))
    G.two_hop_paths(into.union(out_of)).write.parquet(f"{scratch}/paths")
    stored = spark.read.parquet(f"{scratch}/paths")
    assert stored.count() == stored.distinct().count() == 1_000_000
    assert sum(p.stat().st_size for p in Path(scratch, "paths").glob("*.parquet")) < 500_000


@pytest.mark.parametrize("task_paths", [1, 7, 1000])
def test_two_hop_paths_do_not_depend_on_tasks(spark, task_paths):
    rng = random.Random(5)
    pairs = {(rng.choice("abc") if rng.random() < 0.4 else str(rng.randrange(30)), rng.choice("abcdefgh")) for _ in range(90)}
    paths = G.two_hop_paths(spark.createDataFrame(sorted(pairs), "src string, dst string"), task_paths)
    assert sorted(map(tuple, paths.collect())) == sorted((a, b, d) for a, b in pairs for c, d in pairs if b == c)
