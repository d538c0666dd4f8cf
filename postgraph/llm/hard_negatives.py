"""Hard negatives: rows of other labels that score almost as high as an anchor's positives.

An anchor's positives are its nearest rows of the same label by inner product.  For
each of them, the negatives are the highest-scoring rows of other labels within a
window below the positive's score, so true matches with a wrong label stay out.

The search is exact and uses an inverted multi-index.  Vectors are cut into two
halves, each half has a codebook, and a pair of codewords is a cell.  A query's score
with any row of a cell is at most the sum of its two half scores, each codeword's own
score plus its radius times the query's length.  A heap walks the cells in descending
order of that sum (multi-sequence search), and a query is done when the next cell
cannot reach into its window above the rows it has.

Tasks hold a slice of the rows at a time and keep the best for each query; Spark
merges the slices' results.  Queries are handed to the tasks in blocks of bounded
size.  Every anchor can meet every row, so the work grows with their product unless
the vectors form clusters that the bounds can tell apart.

Defined cases: rows with a null id or label, a null vector or a null or non-finite
component take no part; of rows that share an id, the one with the smallest label and
vector counts; shorter vectors are padded with zeros; components become whole numbers,
clipped to 2^26 either way; an anchor without positives or a window without rows gives
no rows; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postgraph.session import cut_lineage

#: Vectors that the codebooks are fitted on, at most; all vectors are indexed.
SAMPLE_VECTORS = 16_384
#: Codewords of each half.
CODEWORDS = 16
#: Queries that are sent to all tasks at a time.
BLOCK_QUERIES = 32_768
#: Queries whose scores with a cell are computed together.
QUERY_BATCH = 512
#: Rows that a task indexes at a time, and rows of cells that are scored together.
SLICE_ROWS = 16_384
SCORED_ROWS = 1_024

_LIMIT = 1 << 26
#: Stands for no score; it can be negated, unlike the smallest integer.
_NONE = -np.iinfo(np.int64).max


# ---------------------------------------------------------------------------
# Vectors of whole numbers


def _matrix(packed: pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Vectors of 32-bit numbers as doubles; shorter ones end in zeros."""
    out = np.zeros((len(packed), dimension))
    for row, value in zip(out, packed.to_pylist()):
        row[:len(value) // 4] = np.frombuffer(value, "<i4")
    return out


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, vector) of the rows that take part, one for each id."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [np.clip(np.floor(scale * np.array(v, np.float64)), -_LIMIT, _LIMIT).astype("<i4").tobytes()
                       for v in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(vectors, pa.binary())],
                ["vec_id", "label", "vector"])

    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    taking_part = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (taking_part.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
            .mapInArrow(pack, "vec_id long, label long, vector binary").repartition(parts, "vec_id")
            .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"))


# ---------------------------------------------------------------------------
# Inverted multi-index of one slice of rows


def fit_codebooks(sample: np.ndarray, codewords: int = CODEWORDS, rounds: int = 10, seed: int = 7) -> list[np.ndarray]:
    """Centres of each half of the vectors, by k-means."""
    books = []
    for half in np.array_split(sample, 2, axis=1):
        centres = np.random.default_rng(seed).permutation(half)[:codewords]
        for _ in range(rounds):
            nearest = _nearest(half, centres)
            centres = np.array([half[nearest == k].mean(axis=0) if (nearest == k).any() else centre
                                for k, centre in enumerate(centres)])
        books.append(centres)
    return books


def _nearest(half: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * half @ centres.T).argmin(axis=1)


class MultiIndex:
    """Rows of a slice by cell, with the radius of every codeword in either half."""

    def __init__(self, vectors: np.ndarray, books: list[np.ndarray]):
        codes, self.books, self.radii = [], books, []
        for half, centres in zip(np.array_split(vectors, 2, axis=1), books):
            code = _nearest(half, centres)
            distance = np.sqrt(((half - centres[code]) ** 2).sum(axis=1))
            radius = np.full(len(centres), -np.inf)
            np.maximum.at(radius, code, distance)
            codes.append(code)
            self.radii.append(radius)
        cell = codes[0] * len(books[1]) + codes[1]
        self.order = np.argsort(cell, kind="stable")
        self.starts = np.searchsorted(cell[self.order], np.arange(len(books[0]) * len(books[1]) + 1))

    def half_bounds(self, queries: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each half, the lowest and highest score of every query with each codeword's rows."""
        bounds = []
        for half, centres, radius in zip(np.array_split(queries, 2, axis=1), self.books, self.radii):
            score = half @ centres.T
            reach = np.sqrt((half ** 2).sum(axis=1))[:, None] * np.maximum(radius, 0) + 1  # 1 covers rounding
            bounds.append((score - reach, np.where(radius < 0, -np.inf, score + reach)))
        return bounds

    def cells(self, first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """(bound, i, j) of all pairs of codewords in descending order of first[i] + second[j]."""
        a, b = np.argsort(-first), np.argsort(-second)
        heap, seen = [(-(first[a[0]] + second[b[0]]), 0, 0)], {(0, 0)}
        while heap:
            bound, x, y = heapq.heappop(heap)
            yield -bound, int(a[x]), int(b[y])
            for at in ((x + 1, y), (x, y + 1)):
                if at[0] < len(a) and at[1] < len(b) and at not in seen:
                    seen.add(at)
                    heapq.heappush(heap, (-(first[a[at[0]]] + second[b[at[1]]]), *at))

    def rows(self, i: int, j: int) -> np.ndarray:
        cell = i * len(self.books[1]) + j
        return self.order[self.starts[cell]:self.starts[cell + 1]]


@dataclass
class Queries:
    """Query vectors, and for each of them windows of scores: lowest and highest."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def batch(self, a: int, b: int) -> Queries:
        return Queries(*(getattr(self, name)[a:b] for name in ("ids", "labels", "vectors", "low", "high")))


class Best:
    """The first ``wanted`` rows of each query's windows: higher scores first, then smaller ids."""

    def __init__(self, queries: Queries, wanted: int):
        self.queries, self.wanted = queries, wanted
        self.scores = np.full((*queries.low.shape, wanted), _NONE)
        self.ids = np.full(self.scores.shape, np.iinfo(np.int64).max)

    def least(self) -> np.ndarray:
        """The lowest score that can still enter each window."""
        return np.maximum(self.scores[:, :, -1], self.queries.low)

    def offer(self, chosen: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in scores of the chosen queries (rows) with the rows ``ids`` (columns)."""
        least = self.least()[chosen]
        for window in range(least.shape[1]):
            fits = (scores >= least[:, window, None]) & (scores <= self.queries.high[chosen, window, None])
            query, row = np.nonzero(fits)
            if not len(query):
                continue
            touched, place = np.unique(query, return_inverse=True)
            own = chosen[touched]
            owner = np.concatenate((place, np.repeat(np.arange(len(own)), self.wanted)))
            score = np.concatenate((scores[query, row], self.scores[own, window].ravel()))
            name = np.concatenate((ids[row], self.ids[own, window].ravel()))
            order = np.lexsort((name, -score, owner))
            first = np.searchsorted(owner[order], np.arange(len(own)))
            kept = order[first[:, None] + np.arange(self.wanted)]
            self.scores[own, window], self.ids[own, window] = score[kept], name[kept]


def _scores(queries: np.ndarray, rows: np.ndarray, largest: float) -> np.ndarray:
    """Exact inner products of whole numbers; ``largest`` bounds every partial sum."""
    kind = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64
    return (queries.astype(kind) @ rows.astype(kind).T).astype(np.int64)


def search(index: MultiIndex, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, best: Best,
           same_label: bool) -> None:
    """Add the slice's rows that belong in the queries' windows."""
    queries = best.queries
    (low1, high1), (low2, high2) = index.half_bounds(queries.vectors)
    norms = [np.sqrt((v ** 2).sum(axis=1)).max(initial=0) for v in (queries.vectors, vectors)]
    waiting: list[np.ndarray] = []
    active = np.zeros(len(queries.ids), bool)

    def score() -> None:
        rows, chosen = np.concatenate(waiting), np.flatnonzero(active)
        found = _scores(queries.vectors[chosen], vectors[rows], norms[0] * norms[1] + 1)
        fits = (queries.labels[chosen, None] == labels[rows]) == same_label
        fits &= queries.ids[chosen, None] != ids[rows]
        best.offer(chosen, np.where(fits, found, _NONE), ids[rows])

    least, most = best.least().min(axis=1), queries.high.max(axis=1)
    for bound, i, j in index.cells(high1.max(axis=0), high2.max(axis=0)):
        if bound < least.min():
            break
        rows = index.rows(i, j)
        reaches = (high1[:, i] + high2[:, j] >= least) & (low1[:, i] + low2[:, j] <= most)
        if not len(rows) or not reaches.any():
            continue
        waiting.append(rows)
        active |= reaches
        if sum(map(len, waiting)) >= SCORED_ROWS:
            score()
            waiting, active = [], np.zeros(len(active), bool)
            least = best.least().min(axis=1)
    if waiting:
        score()


# ---------------------------------------------------------------------------
# Distributed steps


def _best_rows(rows: DataFrame, queries: DataFrame, windows: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
               wanted: int, same_label: bool, books: list[np.ndarray], dimension: int) -> DataFrame:
    """(anchor_id, window, score, vec_id): the best rows of every query's windows.

    ``windows`` gives the windows' lowest and highest scores from a block of queries.
    """
    spark = rows.sparkSession
    blocks = -(-queries.count() // BLOCK_QUERIES)
    found = None
    for number in range(blocks):
        block = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow()
        own = Queries(block["vec_id"].to_numpy(), block["label"].to_numpy(),
                      _matrix(block["vector"], dimension), *windows(block))
        shared = spark.sparkContext.broadcast((own, books))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            queries, books = shared.value
            kept = [Best(queries.batch(a, a + QUERY_BATCH), wanted) for a in range(0, len(queries.ids), QUERY_BATCH)]
            for table in _slices(batches):
                ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
                vectors = _matrix(table["vector"], dimension)
                index = MultiIndex(vectors, books)
                for best in kept:
                    search(index, ids, labels, vectors, best, same_label)
            for best in kept:
                query, window, rank = np.nonzero(best.scores > _NONE)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(best.queries.ids[query]), pa.array(window.astype(np.int32)),
                     pa.array(best.scores[query, window, rank]), pa.array(best.ids[query, window, rank])],
                    ["anchor_id", "window", "score", "vec_id"])

        part = rows.mapInArrow(run, "anchor_id long, window int, score long, vec_id long")
        found = part if found is None else found.union(part)
    if found is None:
        return spark.createDataFrame([], "anchor_id long, window int, score long, vec_id long, rank int")
    first = Window.partitionBy("anchor_id", "window").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= wanted)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= SLICE_ROWS:
            yield pa.Table.from_batches(held)
            held = []
    if sum(map(len, held)):
        yield pa.Table.from_batches(held)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        percent: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``rows`` has vec_id, embedding and label; ``is_anchor`` is a condition on vec_id or
    label.  Negatives score between the two percentages of their positive's score.
    """
    indexed = cut_lineage(whole_vectors(rows, scale))
    anchors = indexed.where(is_anchor)
    sample = indexed.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).select("vector").toArrow()
    dimension = max((indexed.agg(F.max(F.octet_length("vector"))).first()[0] or 0) // 4, 2)
    books = fit_codebooks(_matrix(sample["vector"], dimension)) if len(sample) else []

    def all_scores(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.full((len(block), 1), _NONE + 1), np.full((len(block), 1), np.iinfo(np.int64).max)

    def below_positives(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        scores = block["scores"].to_pylist()
        low, high = np.ones((len(scores), positives), np.int64), np.zeros((len(scores), positives), np.int64)
        for row, own in enumerate(scores):
            low[row, :len(own)] = [-(-percent[0] * score // 100) for score in own]
            high[row, :len(own)] = [percent[1] * score // 100 for score in own]
        return low, high

    nearest = cut_lineage(_best_rows(indexed, anchors, all_scores, positives, True, books, dimension))
    ranked = nearest.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("found"))
    queries = cut_lineage(anchors.join(ranked, F.col("vec_id") == F.col("anchor_id")).select(
        "vec_id", "label", "vector", F.transform("found", lambda f: f["score"]).alias("scores")))
    hard = _best_rows(indexed, queries, below_positives, negatives, False, books, dimension)
    chosen = nearest.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
                            (F.col("rank") - 1).alias("window"))
    return hard.join(chosen, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
