"""Vertex embeddings from walks and their 2-D projection (PCA).

Skip-gram with negative sampling implicitly factorises the matrix of pointwise
mutual information between words and their contexts (Levy and Goldberg, 2014).
Here that matrix is counted from the walks and factorised directly, by randomised
subspace iteration: a random block of columns is multiplied by the matrix and made
orthogonal a few times.  Vectors stay distributed; only (size x size) matrices reach
the driver.

Vertices are numbered and dealt into a few groups.  A block of the matrix holds the
entries between two groups and stays where it is.  A multiplication sends each vector
once to every block of its group, not to every entry.  Blocks have a bounded number of
entries, so the number of groups grows with the square root of the walks.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postgraph.operators.graph import HUB_EDGES, find_hubs, per_edge
from postgraph.operators.ordering import number_rows
from postgraph.session import store

#: Vertices of one group.
PART_ROWS = 1_000_000
#: Pairs on walks that make up one block of the matrix, which one task multiplies at once.
BLOCK_PAIRS = 50_000_000
#: Groups of vertices at least, so that several tasks share the work.
LEAST_GROUPS = 3


def context_pairs(walks: DataFrame, window: int = 5) -> DataFrame:
    """(a, b, w), a <= b: how often vertices stand within ``window`` steps, near ones weighing more."""
    path = F.col("path")

    def pairs_at(distance: int) -> Column:
        n = F.greatest(F.size(path) - distance, F.lit(0))
        ends = F.arrays_zip(F.slice(path, 1, n).alias("a"), F.slice(path, 1 + distance, n).alias("b"))
        weight = F.lit((window + 1 - distance) / window).alias("w")
        return F.transform(ends, lambda e: F.struct(
            F.least(e["a"], e["b"]).alias("a"), F.greatest(e["a"], e["b"]).alias("b"), weight))

    at_distance = [pairs_at(d) for d in range(1, window + 1)]
    return walks.select(F.inline(F.concat(*at_distance))).groupBy("a", "b").agg(F.sum("w").alias("w"))


def _times(vector: str, matrix: np.ndarray) -> Column:
    """The row vector in an array column times a small matrix."""
    columns = F.array(*[F.array(*map(F.lit, c)) for c in matrix.T.tolist()])
    return F.transform(columns, lambda c: F.aggregate(
        F.zip_with(vector, c, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x))


def _principal(block: DataFrame, power: float) -> np.ndarray:
    """The rotation of a block of columns to its principal axes, each divided by its length to a power."""
    products = F.flatten(F.transform("y", lambda a: F.transform("y", lambda b: a * b)))
    gram = block.agg(Summarizer.sum(array_to_vector(products)).alias("gram")).first().gram.toArray()
    squares, axes = np.linalg.eigh(gram.reshape(int(len(gram) ** 0.5), -1))
    squares, axes = squares[::-1], axes[:, ::-1]
    axes = axes * np.where(axes[np.abs(axes).argmax(axis=0), range(len(axes))] < 0, -1.0, 1.0)
    real = squares > 1e-12 * squares[0]
    return axes * np.where(real, np.where(real, squares, 1.0) ** (-power / 2), 0.0)


def group_count(vertices: int, pairs: int, part_rows: int = PART_ROWS) -> int:
    """Groups of vertices, which is also how often a multiplication sends each vector.

    g groups have about g * g / 2 blocks between them.
    """
    return max(LEAST_GROUPS, ceil(vertices / part_rows), ceil((2 * pairs / BLOCK_PAIRS) ** 0.5))


def _multiply_block(entries: pa.Table, vectors: pa.Table) -> pa.Table:
    """(row, y): what one block of the matrix, times the vectors q of its rows, adds to these rows.

    An entry (a, b, weight) stands for (b, a) as well.  ``base`` is the logarithm of a
    vertex's total weight, relative to the root of all weight together.
    """
    if not entries.num_rows or not vectors.num_rows:
        return pa.table({"row": pa.array([], pa.int32()), "y": pa.array([], pa.list_(pa.float32()))})
    rows = vectors["row"].to_numpy()
    place = np.zeros(rows.max() + 1, np.int32)
    place[rows] = np.arange(len(rows))
    a, b = place[entries["a"].to_numpy()], place[entries["b"].to_numpy()]
    base = vectors["base"].to_numpy()
    m = np.maximum(np.log(entries["weight"].to_numpy()) - base[a] - base[b], 0.0)
    mirrored = np.where(a == b, 0.0, m)
    q = vectors["q"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    y = np.empty(q.shape, np.float32)
    for i in range(q.shape[1]):
        column = np.ascontiguousarray(q[:, i])
        y[:, i] = np.bincount(a, m * column[b], len(rows)) + np.bincount(b, mirrored * column[a], len(rows))
    ends = np.arange(len(rows) + 1, dtype=np.int32) * q.shape[1]
    return pa.table({"row": rows, "y": pa.ListArray.from_arrays(ends, y.ravel())})


def _number_vertices(walks: DataFrame, window: int, min_count: int) -> DataFrame:
    """(id, occurrences, total, row): vertices of the walks by number, those seen often enough first.

    ``total`` is the weight of all contexts of a vertex, which depends only on where it stands.
    """
    def weight_at(distance: int) -> Column:
        neighbours = (F.col("pos") >= distance).cast("int") + (F.col("pos") + distance < F.col("n")).cast("int")
        return neighbours * F.lit((window + 1 - distance) / window)

    weight = reduce(Column.__add__, map(weight_at, range(1, window + 1)))
    seen = walks.select(F.size("path").alias("n"), F.posexplode("path").alias("pos", "id")).groupBy("id").agg(
        F.count(F.lit(1)).alias("occurrences"), F.sum(weight).alias("total"))
    return store(number_rows(seen, [F.col("occurrences") < min_count, F.col("id")], name="row")
                 .withColumn("row", F.col("row").cast("int")))


def _numbered_walks(walks: DataFrame, vertices: DataFrame, hub_edges: int) -> DataFrame:
    """The walks' paths with numbers instead of names."""
    steps = walks.select("path", F.monotonically_increasing_id().alias("walk")).select(
        "walk", F.posexplode("path").alias("pos", "id"))
    hubs = find_hubs(vertices, "id", "occurrences", hub_edges)
    numbered = per_edge(steps, vertices.select("id", "row"), "id", "walk", hubs)
    path = F.sort_array(F.collect_list(F.struct("pos", "row")))["row"]
    return numbered.groupBy("walk").agg(path.alias("path")).select("path")


def vertex_embeddings(walks: DataFrame, size: int = 20, window: int = 5, min_count: int = 5,
                      seed: int = 42, rounds: int = 4, part_rows: int = PART_ROWS,
                      hub_edges: int = HUB_EDGES) -> DataFrame:
    """A vector for each vertex, so that vertices with the same company on walks lie close.

    Vertices seen fewer than ``min_count`` times get no vector and are no context.
    One that keeps no particular company gets zeros.
    """
    vertices = _number_vertices(walks, window, min_count)
    kept = vertices.where(F.col("occurrences") >= min_count)
    n, everything = kept.agg(F.count(F.lit(1)), F.sum("total")).first()
    if not n:
        return kept.select("id", F.array_repeat(F.lit(0.0), size).alias("vector"))
    steps = vertices.agg(F.sum("occurrences")).first()[0]
    groups = group_count(n, window * steps, part_rows)

    def block_of(one: Column, other: Column) -> Column:
        return (F.least(one, other) * groups + F.greatest(one, other)).alias("block")

    group_a, group_b, group = (F.col(c) % groups for c in ("a", "b", "row"))
    spark = walks.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    matrix = (context_pairs(_numbered_walks(walks, vertices, hub_edges), window).where((F.col("a") < n) & (F.col("b") < n))
              .select(block_of(group_a, group_b), "a", "b",
                      F.when(F.col("a") == F.col("b"), 2 * F.col("w")).otherwise(F.col("w")).cast("float").alias("weight"))
              .repartition(tasks, "block").persist(StorageLevel.DISK_ONLY))
    base = (F.log("total") - F.lit(log(everything or 1.0) / 2)).cast("float").alias("base")

    def multiplied(vectors: DataFrame) -> DataFrame:
        """(row, base, y): the matrix times the vectors (row, base, q)."""
        blocks = F.explode(F.array(*(block_of(group, F.lit(i)) for i in range(groups)))).alias("block")
        sums = [F.sum(F.col("y")[i]).alias(f"y{i}") for i in range(size)]
        products = matrix.groupBy("block").cogroup(vectors.select(blocks, "row", "base", "q").groupBy("block")).applyInArrow(
            _multiply_block, "row int, y array<float>")
        # Rows are sent as they are, since sums of a few of them would be larger.
        y = products.repartition("row").groupBy("row").agg(*sums).select(
            "row", F.array(*[f"y{i}" for i in range(size)]).cast("array<float>").alias("y"))
        return store(y).withColumn("y", F.col("y").cast("array<double>"))

    # Numbers between -1 and 1 that depend on the vertex alone.
    random = [F.pmod(F.xxhash64("id", F.lit(seed), F.lit(i)), F.lit(1 << 30)) / float(1 << 29) - 1.0
              for i in range(size)]
    bases = kept.select("row", base)
    block = multiplied(kept.select("row", base, F.array(*random).cast("array<float>").alias("q")))
    for _ in range(rounds):
        basis = block.select("row", _times("y", _principal(block, 1.0)).cast("array<float>").alias("q"))
        block = multiplied(basis.join(bases, "row"))
    matrix.unpersist()
    # Columns are as long as their singular values; vectors take the square root of these.
    turn = _principal(block, 0.5)
    return kept.select("id", "row").join(block, "row", "left").select(
        "id", F.coalesce(_times("y", turn), F.array_repeat(F.lit(0.0), size)).alias("vector"))


def project_embeddings(vectors: DataFrame, dims: int = 2) -> DataFrame:
    """Coordinates of the mean-centred vectors on the first principal axes.

    The covariance matrix (size x size) is aggregated across the cluster;
    the vectors themselves stay distributed.
    """
    v = vectors.select("id", array_to_vector("vector").alias("_v"))
    centred = StandardScaler(withMean=True, withStd=False, inputCol="_v",
                             outputCol="_c").fit(v).transform(v)
    projected = PCA(k=dims, inputCol="_c", outputCol="_p").fit(centred).transform(centred)
    arr = vector_to_array("_p")
    names = ["x", "y", "z"][:dims] if dims <= 3 else [f"c{i}" for i in range(dims)]
    return projected.select("id", *[arr[i].alias(n) for i, n in enumerate(names)])
