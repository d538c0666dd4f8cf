"""Communities: separated cliques, and the laws that every result keeps."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from postgraph.operators import communities as C
from postgraph.operators import graph as G
from postgraph.plans import graph_jobs
from tests import graphs as brute


def modularity(edges, community):
    simple = {frozenset(e) for e in edges if e[0] != e[1]}
    inside, degree = Counter(), Counter()
    for a, b in map(tuple, simple):
        inside[community[a]] += community[a] == community[b]
        degree[community[a]] += 1
        degree[community[b]] += 1
    m = len(simple)
    return sum(inside[c] / m - (degree[c] / (2 * m)) ** 2 for c in degree)


def found(spark, edges, vertices, **options):
    e = spark.createDataFrame(edges, "src string, dst string")
    v = spark.createDataFrame([(x,) for x in vertices], "id string")
    return {r.id: (r.community, r.size) for r in C.find_communities(e, v, **options).collect()}


@pytest.mark.parametrize("hub_edges", [C.HUB_EDGES, 4])
def test_two_joined_cliques_come_apart(spark, hub_edges):
    groups = [[f"{side}{i}" for i in range(10)] for side in "ab"]
    edges = [pair for group in groups for pair in combinations(group, 2)] + [("a3", "b7"), ("b7", "a3"), ("a1", "a1")]
    got = found(spark, edges, groups[0] + groups[1] + ["alone"], hub_edges=hub_edges)
    assert got == {v: (f"{v[0]}0", 10) for g in groups for v in g} | {"alone": ("alone", 1)}
    assert found(spark, edges[::-1], (groups[0] + groups[1] + ["alone"])[::-1], hub_edges=hub_edges) == got


def test_no_edges(spark):
    assert found(spark, [], ["b", "a"]) == {"a": ("a", 1), "b": ("b", 1)}
    assert found(spark, [("a", "a")], ["a"]) == {"a": ("a", 1)}
    assert found(spark, [], []) == {}


def test_laws_on_the_mention_graph(spark, data_dir):
    vertices, edges = graph_jobs.graph(spark, f"{data_dir}/sf0.001")
    pairs = [(r.src, r.dst) for r in edges.select("src", "dst").collect()]
    names = [r.id for r in vertices.collect()]
    got = {r.id: (r.community, r.size) for r in C.find_communities(edges, vertices).collect()}
    members = defaultdict(list)
    for name, (community, _) in got.items():
        members[community].append(name)
    assert sorted(got) == sorted(names)
    assert all(min(m) == c and got[c][1] == len(m) for c, m in members.items())
    component = brute.components(names, pairs)
    assert all(component[name] == component[community] for name, (community, _) in got.items())
    assert modularity(pairs, {k: v[0] for k, v in got.items()}) > modularity(pairs, component)


@pytest.mark.parametrize("hub_edges", [3, 1000])
def test_measures_do_not_depend_on_how_hubs_are_cut(spark, hub_edges):
    """One hub with most edges, joined to a ring and to a component of two."""
    edges = [("hub", f"v{i:02}") for i in range(40)] + [(f"v{i:02}", f"v{(i + 1) % 40:02}") for i in range(0, 40, 3)]
    edges += [("x", "y"), ("v00", "hub")]
    names = sorted({v for e in edges for v in e} | {"z"})
    e, v = spark.createDataFrame(edges, "src string, dst string"), spark.createDataFrame([(n,) for n in names], "id string")
    ranks = dict(G.pagerank(e, v, hub_edges=hub_edges).collect())
    assert ranks == pytest.approx(brute.pagerank(names, edges))
    G_BROADCAST, G.BROADCAST_VERTICES = G.BROADCAST_VERTICES, 0
    try:
        assert dict(G.connected_components(e, v, hub_edges=hub_edges).collect()) == brute.components(names, edges)
    finally:
        G.BROADCAST_VERTICES = G_BROADCAST


def test_a_hubs_edges_meet_copies_of_its_row(spark):
    edges = spark.range(1000).selectExpr("'hub' AS src", "concat('v', id) AS dst").union(
        spark.createDataFrame([("small", "v1")], "src string, dst string"))
    rows = spark.createDataFrame([("hub", 1), ("small", 2)], "src string, value int")
    hubs = G.find_hubs(edges.groupBy("src").count(), "src", "count", most=100)
    assert [tuple(r) for r in hubs.collect()] == [("hub", 10)]
    joined = G.per_edge(edges, rows, "src", "dst", hubs)
    assert Counter(r.value for r in joined.collect()) == {1: 1000, 2: 1}
    assert "part" in joined._jdf.queryExecution().executedPlan().toString()
