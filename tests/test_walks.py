from collections import Counter

import numpy as np
import pyarrow as pa

from postgraph.operators import embeddings as Em
from postgraph.operators import graph_sql as S
from postgraph.operators import walks as W
from postgraph.plans import embedding_jobs
from tests.oracle import assert_same, duck


def test_transitions_match_reference_sql(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    assert_same(embedding_jobs.walk_transitions(spark, root), duck(root), S.WALK_TRANSITIONS)
    assert_same(embedding_jobs.user_language(spark, root), duck(root), S.USER_LANGUAGE)
    assert_same(embedding_jobs.language_vertices(spark, root), duck(root), S.LANGUAGE_VERTICES)


def _edges(spark, pairs):
    return spark.createDataFrame([(a, b, w) for a, b, w in pairs], "src string, dst string, weight long")


def test_transition_ranges_tile_and_unweighted(spark):
    e = _edges(spark, [("a", "b", 2), ("a", "c", 3), ("a", "ab", 1), ("b", "c", 1)])
    t = {(r.src, r.dst): (r.lo, r.hi, r.total) for r in W.walk_transitions(e).collect()}
    assert t == {("a", "ab"): (0, 1, 6), ("a", "b"): (1, 3, 6), ("a", "c"): (3, 6, 6),
                 ("b", "c"): (0, 1, 1)}
    u = {(r.src, r.dst): (r.lo, r.hi) for r in W.walk_transitions(e, weighted=False).collect()}
    assert u[("a", "c")] == (2, 3)
    one = {(r.src, r.dst): (r.lo, r.hi) for r in W.walk_transitions(e, prefix_len=1).collect()}
    assert one == {k: v[:2] for k, v in t.items()}


def test_walk_laws(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    walks = embedding_jobs.walks(spark, root, seed=4).collect()
    edges = {(r.src, r.dst) for r in embedding_jobs.graph_jobs.edges(spark, root).collect()}
    vertices = [r.id for r in embedding_jobs.graph_jobs.vertices(spark, root).collect()]
    per_start = Counter(w.start for w in walks)
    assert set(per_start) == set(vertices) and set(per_start.values()) == {5}
    has_out = {a for a, _ in edges}
    for w in walks:
        assert w.path[0] == w.start and len(w.path) <= 20
        assert all((a, b) in edges for a, b in zip(w.path, w.path[1:]))
        if len(w.path) < 20:
            assert w.path[-1] not in has_out
    again = embedding_jobs.walks(spark, root, seed=4).repartition(3).collect()
    assert sorted(map(tuple, walks)) == sorted(map(tuple, again))
    nontrivial = W.nontrivial_walks(spark.createDataFrame(walks))
    assert {r.start for r in nontrivial.collect()} == has_out


def test_step_frequencies_follow_weights(spark):
    e = _edges(spark, [("s", "x", 1), ("s", "y", 3)])
    starts = spark.createDataFrame([("s",)], "id string")
    walks = W.random_walks(starts, W.walk_transitions(e), num_walks=4000, length=2, seed=1)
    counts = Counter(r.path[1] for r in walks.collect())
    assert abs(counts["y"] / 4000 - 0.75) < 0.03


def _cliques(spark, size=8):
    left = [f"a{i}" for i in range(size)]
    right = [f"b{i}" for i in range(size)]
    pairs = [(x, y, 1) for grp in (left, right) for x in grp for y in grp if x != y]
    pairs += [("a0", "b0", 1), ("b0", "a0", 1)]
    return _edges(spark, pairs), left, right


def test_embeddings_separate_two_cliques(spark):
    e, left, right = _cliques(spark)
    v = spark.createDataFrame([(x,) for x in left + right], "id string")
    walks = W.nontrivial_walks(W.random_walks(v, W.walk_transitions(e), num_walks=40, length=20,
                                              seed=2))
    vec = {r.id: np.array(r.vector) for r in
           Em.vertex_embeddings(walks, size=20, seed=42).collect()}
    assert all(len(x) == 20 and np.isfinite(x).all() for x in vec.values())

    def cos(a, b):
        return float(a @ b / (np.linalg.norm(a) * np.linalg.norm(b)))

    within = np.mean([cos(vec[x], vec[y]) for g in (left, right) for x in g for y in g if x != y])
    across = np.mean([cos(vec[x], vec[y]) for x in left for y in right])
    assert within > across + 0.3


def test_vectors_reproduce_the_information_of_pairs(spark):
    """With as many dimensions as vertices the factors give back the whole matrix, up to signs of its parts."""
    rng = np.random.default_rng(3)
    paths = [[f"v{i}" for i in rng.integers(0, 6, rng.integers(2, 9))] for _ in range(60)]
    walks = spark.createDataFrame([(p,) for p in paths], "path array<string>")
    counts = np.zeros((6, 6))
    for path in paths:
        at = [int(v[1:]) for v in path]
        for i, a in enumerate(at):
            for j, b in enumerate(at):
                if 0 < abs(i - j) <= 3:
                    counts[a, b] += (4 - abs(i - j)) / 3
    total = counts.sum(axis=0)
    with np.errstate(divide="ignore"):
        matrix = np.maximum(np.log(counts * counts.sum() / np.outer(total, total)), 0)
    got = {r.id: r.vector for r in Em.vertex_embeddings(walks, size=6, window=3, min_count=1).collect()}
    v = np.array([got[f"v{i}"] for i in range(6)])
    values, axes = np.linalg.eigh(matrix)
    assert np.allclose(v @ v.T, axes * np.abs(values) @ axes.T, atol=1e-6)


def test_vectors_do_not_depend_on_how_the_matrix_is_cut(spark):
    rng = np.random.default_rng(5)
    paths = [[f"v{i}" for i in rng.zipf(1.5, 12) % 30] for _ in range(150)]
    walks = spark.createDataFrame([(p,) for p in paths], "path array<string>")
    whole = {r.id: r.vector for r in Em.vertex_embeddings(walks, size=4).collect()}
    cut = {r.id: r.vector for r in Em.vertex_embeddings(walks, size=4, part_rows=3, hub_edges=10).collect()}
    assert set(cut) == set(whole) and np.abs(np.array(list(whole.values()))).max() > 0.1
    assert all(np.allclose(cut[v], whole[v], atol=1e-4) for v in whole)


def test_vectors_are_sent_a_few_times_however_many_there_are():
    # Twenty steps of five walks from every vertex, and pairs within five steps.
    assert [Em.group_count(n, 5 * 20 * 5 * n) for n in (10_000, 100_000, 1_000_000)] == [3, 3, 5]
    # A vertex without company on the walks costs no more than its group.
    assert Em.group_count(5_000_000, 0) == 5


def test_multiplying_a_matrix_in_blocks():
    entries = pa.table({"a": pa.array([0, 0, 3], pa.int32()), "b": pa.array([0, 3, 5], pa.int32()),
                        "weight": pa.array(np.exp([1.0, 2.0, 3.0]), pa.float32())})
    vectors = pa.table({"row": pa.array([5, 0, 3], pa.int32()), "base": pa.array([0.0] * 3, pa.float32()),
                        "q": pa.array([[1.0, 0.0], [10.0, 1.0], [100.0, 0.0]], pa.list_(pa.float32()))})
    got = {r["row"]: r["y"] for r in Em._multiply_block(entries, vectors).to_pylist()}
    want = {0: [210.0, 1.0], 3: [23.0, 2.0], 5: [300.0, 0.0]}
    assert got.keys() == want.keys() and all(np.allclose(got[v], want[v]) for v in want)


def test_embeddings_without_walks_or_company(spark):
    none = spark.createDataFrame([], "path array<string>")
    assert Em.vertex_embeddings(none).collect() == []
    lonely = spark.createDataFrame([(["a"] * 6,)], "path array<string>")
    assert [(r.id, r.vector) for r in Em.vertex_embeddings(lonely, size=3).collect()] == [("a", [0.0] * 3)]


def test_projection_keeps_a_plane(spark):
    rng = np.random.default_rng(3)
    basis = np.linalg.qr(rng.normal(size=(20, 2)))[0].T
    coords = rng.normal(size=(50, 2)) * [3.0, 1.0]
    pts = coords @ basis + 0.5
    df = spark.createDataFrame([(str(i), [float(x) for x in p]) for i, p in enumerate(pts)],
                               "id string, vector array<double>")
    got = {r.id: np.array([r.x, r.y]) for r in Em.project_embeddings(df).collect()}
    xs = np.array([got[str(i)] for i in range(50)])
    assert abs(xs[:, 0].mean()) < 1e-9 and abs(xs[:, 1].mean()) < 1e-9
    assert xs[:, 0].var() >= xs[:, 1].var()
    d_in = np.linalg.norm(pts[:, None] - pts[None], axis=-1)
    d_out = np.linalg.norm(xs[:, None] - xs[None], axis=-1)
    assert np.allclose(d_in, d_out, rtol=1e-6, atol=1e-9)


def test_walk_summary_counts(spark):
    walks = spark.createDataFrame([("a", 0, ["a", "b"]), ("b", 0, ["b", "a", "b", "a", "b", "a"])],
                                  "start string, walk_no int, path array<string>")
    r = W.walk_summary(walks, min_count=4).first()
    assert (r.n_walks, r.n_embedded) == (2, 2)
    assert W.walk_summary(walks, min_count=5).first().n_embedded == 0
