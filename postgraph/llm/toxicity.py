"""Toxicity scores from a string kernel that tolerates gaps and inserted characters.

Two words are alike if they share many subsequences of three characters; each
gap between the characters makes a match count less.  A support vector machine
learns from labelled texts which words are insults: a toxic text must hold at
least one, a clean text none.  Words are compared with a fixed number of landmark
words (the Nyström method), and since the kernel is a product of subsequence
weights, the fitted machine folds into one weight for each subsequence.

A text scores as its worst word, turned into a probability by a logistic curve.
Defined cases: null, empty and white-space texts score as the cleanest text;
equal texts score alike; without toxic or without clean labels every text scores
the share of toxic labels (0 without any labels).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from postgraph.llm.word_hashes import WHITESPACE, Texts, byte_set, mix, split_words, text_slices

#: Labelled texts of each class to learn from, at most; the lowest hashes of doc_id are taken.
TRAINING_ROWS_PER_CLASS = 1200
LANDMARKS = 400

_BUCKETS = 1 << 18
_DECAY = 0.7
_MAX_SPAN = 4
_STEPS = [(a, span) for span in range(2, _MAX_SPAN + 1) for a in range(1, span)]
_SPACES = byte_set(WHITESPACE)
_FLOOR = -5.0


@dataclass
class WordCells:
    """Words as symbols in a row, each between a start and an end mark."""

    symbols: np.ndarray
    word: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> "WordCells":
        lengths = ends - starts + 2
        word = np.repeat(np.arange(len(starts)), lengths)
        first = np.cumsum(lengths) - lengths
        place = np.arange(len(word)) - first[word]
        inner = (place > 0) & (place < lengths[word] - 1)
        symbols = np.where(place == 0, 1, 2).astype(np.uint64)
        letters = data[(starts[word] + place - 1)[inner]].astype(np.uint64)
        letters[(letters >= 65) & (letters <= 90)] += np.uint64(32)
        # With its lead byte dropped, an accented Latin letter is one symbol; fold its case.
        letters[(letters >= 0x80) & (letters <= 0x9E)] += np.uint64(32)
        symbols[inner] = letters
        keep = symbols < 0xC0
        symbols, word = symbols[keep], word[keep]
        cells = np.bincount(word, minlength=len(starts))
        norms = sum((span - 1) * _DECAY ** (2 * (span - 2)) * np.maximum(cells - span, 0)
                    for span in range(2, _MAX_SPAN + 1))
        return cls(symbols, word, np.sqrt(np.maximum(norms, 1e-9)))

    def subsequences(self):
        """(word, bucket of the subsequence, weight) for every distance between its characters."""
        for middle, span in _STEPS:
            n = len(self.symbols) - span
            if n <= 0:
                continue
            whole = np.flatnonzero(self.word[:n] == self.word[span:])
            key = (self.symbols[whole] << np.uint64(16) | self.symbols[whole + middle] << np.uint64(8)
                   | self.symbols[whole + span])
            bucket = (mix(key) >> np.uint64(46)).astype(np.int64)
            yield self.word[whole], bucket, _DECAY ** (span - 2)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Kernel machine output of each word under folded subsequence weights."""
        out = np.zeros(len(self.norms))
        for word, bucket, weight in self.subsequences():
            out += weight * np.bincount(word, weights[bucket], minlength=len(out))
        return out / self.norms

    def features(self, buckets: np.ndarray) -> np.ndarray:
        """Normalised weights of the given subsequences, a row for each word."""
        out = np.zeros(len(self.norms) * len(buckets))
        for word, bucket, weight in self.subsequences():
            column = np.minimum(np.searchsorted(buckets, bucket), len(buckets) - 1)
            known = buckets[column] == bucket
            out += weight * np.bincount(word[known] * len(buckets) + column[known], minlength=len(out))
        return out.reshape(len(self.norms), len(buckets)) / self.norms[:, None]


def _words_of(words: list[bytes]) -> WordCells:
    ends = np.cumsum([len(w) for w in words])
    return WordCells.of(np.frombuffer(b"".join(words), np.uint8), ends - [len(w) for w in words], ends)


def _train_svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, rounds: int = 30) -> np.ndarray:
    """Linear machine with squared hinge loss and balanced classes, by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    balance = np.where(y > 0, 0.5 / (y > 0).sum(), 0.5 / (y < 0).sum())
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        inside = y * (x @ w) < 1
        active, c = x[inside], balance[inside]
        new = np.linalg.solve(penalty * np.eye(len(w)) + active.T * c @ active, active.T @ (c * y[inside]))
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _logistic(scores: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a weighted logistic regression on one score."""
    x = np.stack([scores, np.ones_like(scores)], 1)
    w = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T * (weight * p * (1 - p)) @ x + 1e-4 * weight.sum() * np.eye(2),
                               x.T @ (weight * (toxic - p)) - 1e-4 * weight.sum() * w)
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), float(w[1])


@dataclass(frozen=True)
class ToxicityModel:
    """Subsequence weights, and the curve from a text's worst word to a probability."""

    weights: np.ndarray | None
    slope: float
    offset: float

    def worst_words(self, texts: Texts) -> np.ndarray:
        """The highest word score of each text; every different word is scored once."""
        words = split_words(texts, _SPACES, lower=True)
        out = np.full(len(texts), _FLOOR)
        if len(words.hashes):
            _, first, place = np.unique(words.hashes, return_index=True, return_inverse=True)
            scores = WordCells.of(texts.data, words.starts[first], words.ends[first]).scores(self.weights)
            filled = np.flatnonzero(words.counts)
            out[filled] = np.maximum.reduceat(scores[place], words.offsets[filled])
        return out

    def probabilities(self, column: pa.Array) -> np.ndarray:
        if self.weights is None:
            return np.full(len(column), self.offset)
        worst = np.concatenate([self.worst_words(texts) for texts in text_slices(column)] or [np.empty(0)])
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.offset, -30, 30)))


def train(texts: list[str | None], toxic: np.ndarray, toxic_share: float | None = None,
          landmarks: int = LANDMARKS, rounds: int = 5) -> ToxicityModel:
    """Fit the model; ``toxic_share`` is the rate among all labels if the sample differs."""
    share = float(toxic.mean()) if len(toxic) else 0.0
    toxic_share = share if toxic_share is None else toxic_share
    if share in (0.0, 1.0):
        return ToxicityModel(None, 0.0, toxic_share)
    number: dict[bytes, int] = {}
    members = []
    for text in texts:
        own = {number.setdefault(word, len(number)) for word in (text or "").lower().encode().split()}
        members.append(np.array(sorted(own), np.int64) if own else None)
    vocabulary = list(number)
    bad, good = (np.zeros(len(vocabulary)) for _ in range(2))
    for own, label in zip(members, toxic):
        if own is not None:
            (bad if label else good)[own] += 1
    # How much more often toxic texts have a word: the first guess of what makes them toxic.
    odds = np.log((bad + 0.1) / toxic.sum()) - np.log((good + 0.5) / (~toxic).sum())
    telling = np.argsort(-odds * np.sqrt(bad), kind="stable")[:landmarks // 2]
    common = np.argsort(-(bad + good), kind="stable")[:landmarks // 4]
    spread = np.linspace(0, len(vocabulary) - 1, landmarks // 4).astype(int)
    chosen = np.unique(np.concatenate([telling, common, spread]))
    landmark_words = _words_of([vocabulary[i] for i in chosen])
    used = np.unique(np.concatenate([bucket for _, bucket, _ in landmark_words.subsequences()]))
    marks = landmark_words.features(used)
    values, vectors = np.linalg.eigh(marks @ marks.T)
    solid = values > 1e-6 * values.max()
    to_landmarks = vectors[:, solid] / np.sqrt(values[solid])
    scores, weights = odds, np.zeros(_BUCKETS)
    clean_words: set[int] = set(common.tolist()) | set(spread.tolist())
    clean_words = {i for i in clean_words if good[i]}
    for _ in range(rounds):
        worst = [own[np.argmax(scores[own])] if own is not None else -1 for own in members]
        insults = sorted({int(i) for i, label in zip(worst, toxic) if label and i >= 0 and not good[i]})
        clean_words |= {int(i) for i, label in zip(worst, toxic) if not label and i >= 0}
        if not insults or not clean_words:
            break
        rows = insults + sorted(clean_words)
        near = np.vstack([_words_of([vocabulary[i] for i in rows[k:k + 200]]).features(used) @ marks.T
                          for k in range(0, len(rows), 200)])
        y = np.where(np.arange(len(rows)) < len(insults), 1.0, -1.0)
        machine = _train_svm(near @ to_landmarks, y)
        weights = np.zeros(_BUCKETS)
        weights[used] = (to_landmarks @ machine[:-1]) @ marks
        scores = machine[-1] + np.concatenate([_words_of(vocabulary[k:k + 20_000]).scores(weights)
                                               for k in range(0, len(vocabulary), 20_000)])
    model = ToxicityModel(weights, 1.0, 0.0)
    worst = np.concatenate([model.worst_words(part) for part in text_slices(pa.array(texts, pa.string()))])
    weight = np.where(toxic, toxic_share / share, (1 - toxic_share) / (1 - share))
    slope, offset = _logistic(worst, toxic.astype(float), weight)
    return ToxicityModel(weights, slope, offset)


def is_held_out(doc_id: Column) -> Column:
    """A fifth of the documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, per_class: int = TRAINING_ROWS_PER_CLASS) -> ToxicityModel:
    """Learn from at most ``per_class`` toxic and as many clean labelled documents."""
    usable = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()
                           & ~is_held_out(F.col("doc_id")))
              .groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic")))
    counts = {row["toxic"]: row["count"] for row in usable.groupBy("toxic").count().collect()}
    parts = [usable.where(F.col("toxic") == flag).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
             for flag in (True, False)]
    # Bounded by twice per_class, so the broadcast and the rows sent to the driver are too.
    sample = (docs.select("doc_id", "text").join(F.broadcast(parts[0].unionByName(parts[1])), "doc_id")
              .select("doc_id", "text", "toxic").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")]))
    share = counts.get(True, 0) / max(sum(counts.values()), 1)
    return train(sample["text"].to_pylist(), sample["toxic"].to_numpy().astype(bool), share)


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Probability that a text is toxic, from its characters alone."""
    @F.arrow_udf(returnType=DoubleType())
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(column), pa.float64())

    return score(text)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document with its score and the prediction at one half."""
    return (docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                        toxicity("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
