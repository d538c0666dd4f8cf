"""Language-model scores by deleted interpolation of word pairs and single words.

A word's probability mixes three estimates: how often it followed the word
before, how often it occurs at all, and a uniform share for unseen words.  How
far to trust the first depends on how often the word before was seen, so each
range of that frequency has its own mixture weights.  They are learned by
expectation-maximisation on a part of the training texts, from counts that leave
this part out.

The model is never in one place.  Each block of documents asks for the counts of
its own words and pairs: packed arrays go to the task that owns a range of them,
which adds up the counts of all blocks and answers each.

Defined cases: null and empty texts are the end token alone; repeated rows count
each time; a document without an id is scored but not learned from; an empty
table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postgraph.llm.word_hashes import WHITESPACE, byte_set, combine, split_words, text_slices
from postgraph.session import run_folder

_SPACES = byte_set(WHITESPACE)
_START, _END = np.uint64(1), np.uint64(2)
_PAIR_BYTES = 5
_BUCKETS = 48
#: Bytes of text in a block, about; a longer text is a block of its own.
BLOCK_BYTES = 6 << 20
_WORDS, _PAIRS = 0, 1

#: Parts of the training texts by crc32(doc_id) mod 10: 0 is not learned from, and
#: the mixture weights are learned on 1 with counts from the others.
HELD_OUT, TUNING = 0, 1


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes with an end token for each text, the token before each, and text offsets."""
    tokens, lengths = [], []
    for texts in text_slices(column):
        words = split_words(texts, _SPACES, lower=True)
        tokens.append(np.insert(words.hashes, words.offsets[1:], _END))
        lengths.append(words.counts + 1)
    if not tokens:
        return np.empty(0, np.uint64), np.empty(0, np.uint64), np.zeros(1, np.int64)
    tokens, offsets = np.concatenate(tokens), np.concatenate(([0], np.cumsum(np.concatenate(lengths))))
    before = np.roll(tokens, 1)
    before[offsets[:-1]] = _START
    return tokens, before, offsets


def _by_part(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different keys ordered by part, where each part begins, and the place of every key."""
    distinct, place = np.unique(keys, return_inverse=True)
    order = np.argsort(distinct % np.uint64(parts), kind="stable")
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.arange(len(order))
    distinct = distinct[order]
    return distinct, np.searchsorted(distinct % np.uint64(parts), np.arange(parts + 1)), ranks[place]


def _pack(keys: np.ndarray, parts: int, kind: int) -> bytes:
    """Words keep all 64 bits; pairs keep 40 bits besides their part, enough to tell them apart."""
    if kind == _WORDS:
        return keys.tobytes()
    return (keys // np.uint64(parts)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_PAIR_BYTES].tobytes()


def _unpack(data: bytes, kind: int) -> np.ndarray:
    if kind == _WORDS:
        return np.frombuffer(data, "<u8")
    raw = np.frombuffer(data, np.uint8).reshape(-1, _PAIR_BYTES)
    wide = np.zeros((len(raw), 8), np.uint8)
    wide[:, :_PAIR_BYTES] = raw
    return wide.view("<u8")[:, 0]


def _with_blocks(docs: DataFrame) -> DataFrame:
    """Rows with the number of their block; a block holds only tuning texts or none.

    A block is a stretch of a partition, so ``docs`` must read the same each time,
    as a stored table does.
    """
    def number(batches):
        task, block = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(2)), 0).to_numpy(False).astype(np.int64))
            cuts = np.flatnonzero(np.diff(sizes // BLOCK_BYTES)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(sizes)]):
                rows = batch.slice(a, b - a)
                tuning = np.asarray(rows.column(1)) == TUNING
                yield pa.RecordBatch.from_arrays([pa.array(task + block + tuning.astype(np.int64)), *rows.columns],
                                                 ["block", *rows.schema.names])
                block += 2

    part = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10, F.lit(-1)).cast("int")
    return (docs.select(F.col("doc_id").cast("long"), part.alias("part_of_ten"), "text")
            .mapInArrow(number, "block long, doc_id long, part_of_ten int, text string"))


def _requests(blocks: DataFrame, parts: int) -> DataFrame:
    """Each block's words and pairs with their training counts, packed by part."""
    def ask(batches):
        for batch in batches:
            numbers = np.asarray(batch.column(0))
            for block in np.unique(numbers):
                rows = batch.filter(pa.array(numbers == block))
                tokens, before, offsets = _tokens(rows.column(2))
                learned = np.repeat(np.asarray(rows.column(1)) > HELD_OUT, np.diff(offsets))
                for kind, keys in ((_WORDS, tokens), (_PAIRS, combine(before, tokens))):
                    distinct, starts, place = _by_part(keys, parts)
                    counts = np.bincount(place[learned], minlength=len(distinct)).astype("<u4")
                    spans = [(p, a, b) for p, (a, b) in enumerate(zip(starts, starts[1:])) if a < b]
                    yield pa.RecordBatch.from_pydict({
                        "kind": pa.array([kind] * len(spans), pa.int32()),
                        "part": pa.array([p for p, _, _ in spans], pa.int32()),
                        "block": pa.array([block] * len(spans), pa.int64()),
                        "keys": pa.array([_pack(distinct[a:b], parts, kind) for _, a, b in spans], pa.binary()),
                        "counts": pa.array([counts[a:b].tobytes() for _, a, b in spans], pa.binary())})

    return (blocks.select("block", "part_of_ten", "text")
            .mapInArrow(ask, "kind int, part int, block long, keys binary, counts binary"))


def _answer(table: pa.Table) -> pa.Table:
    """Corpus counts for every block that asked about this part, and the part's totals."""
    kind, part = table["kind"][0].as_py(), table["part"][0].as_py()
    blocks = table["block"].to_numpy()
    keys = [_unpack(k.as_py(), kind) for k in table["keys"]]
    counts = np.concatenate([np.frombuffer(c.as_py(), "<u4") for c in table["counts"]])
    sizes = np.array([len(k) for k in keys])
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(place, counts, len(distinct))
    tuning = np.repeat(blocks & 1 == 1, sizes)
    rest = total - np.bincount(place[tuning], counts[tuning], len(distinct))
    ends = np.cumsum(sizes)
    answers = [(int(b), total[place[e - n:e]].astype("<u4").tobytes(),
                rest[place[e - n:e]].astype("<u4").tobytes() if b & 1 else None)
               for b, n, e in zip(blocks, sizes, ends)]
    answers.append((None, None, None))
    n = len(answers)
    sums = [int(total.sum()), int((total > 0).sum()), int(rest.sum()), int((rest > 0).sum())]
    return pa.table({"kind": pa.array([kind] * n, pa.int32()), "part": pa.array([part] * n, pa.int32()),
                     "block": pa.array([a[0] for a in answers], pa.int64()),
                     "counts": pa.array([a[1] for a in answers], pa.binary()),
                     "rest": pa.array([a[2] for a in answers], pa.binary()),
                     "sums": pa.array([None] * (n - 1) + [sums], pa.list_(pa.int64()))})


@dataclass(frozen=True)
class Totals:
    """Tokens and different tokens of the counts in use."""

    tokens: int
    types: int


def _estimates(docs: pa.Table, answers: pa.Table, column: str, parts: int, totals: Totals):
    """Per token: its count, the count of the word before, and the three estimates."""
    tokens, before, offsets = _tokens(docs["text"])
    found = []
    for kind, keys in ((_WORDS, tokens), (_PAIRS, combine(before, tokens))):
        distinct, _, place = _by_part(keys, parts)
        mine = answers.filter(pa.array(answers["kind"].to_numpy() == kind)).sort_by("part")
        counts = np.frombuffer(b"".join(c.as_py() for c in mine[column]), "<u4")
        if len(counts) != len(distinct):
            raise RuntimeError("the documents read differently the second time; store them as a table first")
        found.append(counts[place].astype(np.float64))
    count, pair = found
    context = np.roll(count, 1)
    # As many texts start as end.
    context[offsets[:-1]] = count[offsets[1:] - 1]
    follow = np.divide(pair, context, out=np.zeros_like(pair), where=context > 0)
    return offsets, count, context, (follow, count / max(totals.tokens, 1), 1 / (totals.types + 1))


def _bucket(context: np.ndarray) -> np.ndarray:
    """Range of context frequencies: 0, 1, 2-3, 4-7 and so on."""
    return np.minimum(np.frexp(context)[1], _BUCKETS - 1)


def learn_weights(bucket: np.ndarray, estimates: np.ndarray, n: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Mixture weights of each bucket by expectation-maximisation.

    ``estimates`` has a column for each of the three models and ``n`` says how
    often a row occurs.  A bucket with few tokens leans on the weights of all.
    """
    def fit(rows: np.ndarray, prior: np.ndarray, strength: float) -> np.ndarray:
        weights = prior
        for _ in range(rounds):
            share = estimates[rows] * weights
            share /= share.sum(axis=1, keepdims=True)
            new = (share * n[rows, None]).sum(axis=0) + strength * prior
            weights = new / new.sum()
        return weights

    start = np.array([0.5, 0.4, 0.1])
    overall = fit(np.arange(len(n)), start, 1.0) if len(n) else start
    return np.stack([fit(np.flatnonzero(bucket == b), overall, 20.0) for b in range(_BUCKETS)])


def _tuning_table(blocks: DataFrame, answers: DataFrame, parts: int, totals: Totals) -> DataFrame:
    """How often tuning tokens have each combination of bucket and (rounded) estimates."""
    def tally(docs: pa.Table, given: pa.Table) -> pa.Table:
        _, _, context, (follow, single, uniform) = _estimates(docs, given, "rest", parts, totals)
        steps = [np.where(p > 0, np.round(4 * np.log2(np.maximum(p, 1e-300) / uniform)), -999).astype(np.int64)
                 for p in (follow, single)]
        keys = (_bucket(context) * 4096 + steps[0] + 1024) * 4096 + steps[1] + 1024
        values, counts = np.unique(keys, return_counts=True)
        return pa.table({"key": values, "n": counts})

    return (blocks.where(F.col("part_of_ten") == TUNING).groupBy("block")
            .cogroup(answers.where("rest IS NOT NULL").groupBy("block"))
            .applyInArrow(tally, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")))


def fit_weights(tallied: DataFrame) -> np.ndarray:
    """Weights from the tuning table, whose size is bounded by its rounding."""
    rows = tallied.orderBy("key").toPandas()
    keys = rows["key"].to_numpy(np.int64)
    steps = np.stack([keys // 4096 % 4096 - 1024, keys % 4096 - 1024], 1)
    ratios = np.where(steps > -999, 2.0 ** (steps / 4), 0.0)
    return learn_weights(keys // 4096 // 4096, np.hstack([ratios, np.ones((len(keys), 1))]),
                         rows["n"].to_numpy(float))


def score_texts(docs: DataFrame) -> DataFrame:
    """Learn from ``docs`` and score each of them: log10 probabilities of whole texts."""
    spark = docs.sparkSession
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = _with_blocks(docs)
    path = f"{run_folder(spark, 'language_model')}/counts"
    (_requests(blocks, parts).groupBy("kind", "part")
     .applyInArrow(_answer, "kind int, part int, block long, counts binary, rest binary, sums array<long>")
     .write.option("compression", "zstd").parquet(path))
    stored = spark.read.parquet(path)
    sums = stored.where(f"sums IS NOT NULL AND kind = {_WORDS}").agg(
        *(F.coalesce(F.sum(F.col("sums")[i]), F.lit(0)) for i in range(4))).first()
    totals, rest = Totals(sums[0], sums[1]), Totals(sums[2], sums[3])
    answers = stored.where("block IS NOT NULL").drop("sums")
    weights = fit_weights(_tuning_table(blocks, answers, parts, rest))

    def score(rows: pa.Table, given: pa.Table) -> pa.Table:
        offsets, count, context, estimates = _estimates(rows, given, "counts", parts, totals)
        mixture = weights[_bucket(context)]
        model = np.log10(sum(mixture[:, i] * p for i, p in enumerate(estimates)))
        base = np.log10((count + 0.1) / (totals.tokens + 0.1 * (totals.types + 1)))
        n = len(rows)
        return pa.table({
            "doc_id": rows["doc_id"],
            "held_out": pa.array(rows["part_of_ten"].to_numpy() == HELD_OUT),
            "n_tokens": np.diff(offsets),
            "n_known": np.add.reduceat((count > 0).astype(np.int64), offsets[:-1]),
            "train_tokens": np.full(n, totals.tokens, np.int64),
            "base_score": np.add.reduceat(base, offsets[:-1]),
            "score": np.add.reduceat(model, offsets[:-1]),
        })

    return (blocks.groupBy("block").cogroup(answers.drop("rest").groupBy("block"))
            .applyInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, "
                                 "train_tokens long, base_score double, score double"))
