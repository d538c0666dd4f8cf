"""Quality rules: an ordered list of threshold rules learned from labelled documents.

Each document is summed up by a few counts.  From a bounded sample of labelled
documents, sequential covering learns when a document is poor: it grows a
conjunction of thresholds one by one, prunes it on rows kept aside, removes the
rows it covers, and repeats.  The result is a readable decision list that Spark
evaluates as one conditional expression.

Defined cases: null and empty texts have zero words and fail the base rule;
repeated rows are judged alike; an empty table gives an empty result; without
poor documents among the labels the list is empty and only the base rule judges.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from postgraph.llm.word_hashes import (WHITESPACE, Texts, byte_set, combine, repeated, split_words,
                                       sums, text_slices)

#: Labelled documents to learn from, at most; the lowest hashes of doc_id are taken.
TRAINING_ROWS = 8000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks",
          "n_lines"]
#: What the rules test, as SQL over the counts.
MEASURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_words_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines_share": "n_dup_lines / greatest(n_lines, 1)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "capitals_share": "n_upper / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
}

_SPACES = byte_set(WHITESPACE)
_LINE_ENDS = byte_set(b"\n")
_SYMBOLS = byte_set(b"#*$%&|<>")
_CAPITALS = byte_set(bytes(range(65, 91)))
_MARKS = byte_set(b"!?")


def _repeated_window_words(words, width: int = 3) -> np.ndarray:
    """Words per document inside windows that occur twice or more in that document."""
    n = len(words.hashes)
    if n < width:
        return np.zeros(len(words.offsets) - 1, np.int64)
    documents = words.documents
    keys = combine(documents[:n - width + 1], *(words.hashes[i:n - width + 1 + i] for i in range(width)))
    whole = np.flatnonzero(documents[:n - width + 1] == documents[width - 1:])
    found = whole[repeated(keys[whole])]
    covered = np.zeros(n, bool)
    for i in range(width):
        covered[found + i] = True
    return sums(covered, words.offsets)


def _duplicate_lines(texts: Texts, word_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word, and how many of them equal an earlier line, per document."""
    lines = split_words(texts, _LINE_ENDS, lower=False)
    with_word = np.searchsorted(word_starts, lines.ends) > np.searchsorted(word_starts, lines.starts)
    documents = lines.documents[with_word]
    counts = np.bincount(documents, minlength=len(texts))
    _, first = np.unique(combine(documents, lines.hashes[with_word]), return_index=True)
    return counts, counts - np.bincount(documents[first], minlength=len(texts))


def count_slice(texts: Texts) -> dict[str, np.ndarray]:
    words = split_words(texts, _SPACES, lower=False)
    n_lines, n_dup_lines = _duplicate_lines(texts, words.starts)
    characters = ((texts.data & 0xC0) != 0x80) & ~_SPACES[texts.data]
    return {
        "n_words": words.counts,
        "word_chars": texts.per_document(characters),
        "n_symbols": texts.per_document(_SYMBOLS[texts.data]),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _repeated_window_words(words),
        "n_upper": texts.per_document(_CAPITALS[texts.data]),
        "n_marks": texts.per_document(_MARKS[texts.data]),
        "n_lines": n_lines,
    }


@F.arrow_udf(returnType=StructType([StructField(name, LongType()) for name in COUNTS]))
def text_counts(text: pa.Array) -> pa.Array:
    """The counts of ``COUNTS`` for each text, as a struct."""
    parts = [count_slice(texts) for texts in text_slices(text)]
    columns = [np.concatenate([part[name] for part in parts] or [np.empty(0)]).astype(np.int64)
               for name in COUNTS]
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=COUNTS)


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.measure]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"({MEASURES[self.measure]}) {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def _covers(rule: Rule, table: dict[str, np.ndarray], n: int) -> np.ndarray:
    out = np.ones(n, bool)
    for condition in rule:
        out &= condition.holds(table)
    return out


def _between_classes(condition: Condition, values: np.ndarray, alive: np.ndarray,
                     poor: np.ndarray) -> Condition:
    """Move a threshold halfway towards the poor rows it covers, away from good ones."""
    covered = values[alive & poor & condition.holds({condition.measure: values})]
    near = np.quantile(covered, 0.05 if condition.above else 0.95)
    return Condition(condition.measure, condition.above, float((condition.threshold + near) / 2))


def _grow(table, poor: np.ndarray, max_conditions: int) -> Rule:
    """Add the threshold with the largest information gain until no good document is covered."""
    rule: Rule = ()
    alive = np.ones(len(poor), bool)
    while len(rule) < max_conditions and (alive & ~poor).any():
        p, n = (alive & poor).sum(), alive.sum()
        best, best_gain = None, 1e-9
        for measure, values in table.items():
            for threshold in np.unique(np.quantile(values[alive], np.linspace(0.01, 0.99, 60))):
                for above in (True, False):
                    condition = Condition(measure, above, float(threshold))
                    held = alive & condition.holds(table)
                    hits = (held & poor).sum()
                    if hits and (gain := hits * (np.log2(hits / held.sum()) - np.log2(p / n))) > best_gain:
                        best, best_gain = condition, gain
        if best is None:
            break
        best = _between_classes(best, table[best.measure], alive, poor)
        rule += (best,)
        alive &= best.holds(table)
    return rule


def _prune(rule: Rule, table, poor: np.ndarray) -> Rule:
    """The leading conditions that judge the rows kept aside best."""
    def worth(candidate: Rule) -> float:
        held = _covers(candidate, table, len(poor))
        right = (held & poor).sum()
        return (2 * right - held.sum()) / max(held.sum(), 1)
    return max((rule[:k] for k in range(len(rule), 0, -1)), key=worth, default=())


def learn_rules(table: dict[str, np.ndarray], poor: np.ndarray, min_precision: float = 0.9,
                max_rules: int = 12, max_conditions: int = 4, min_covered: int = 5) -> list[Rule]:
    """A decision list for ``poor`` over named measures, by sequential covering.

    Two thirds of the rows grow rules and every third one prunes them.  A rule
    must reach ``min_precision`` on all rows that are left, else learning ends.
    """
    rules: list[Rule] = []
    left = np.ones(len(poor), bool)
    aside = np.arange(len(poor)) % 3 == 2
    while len(rules) < max_rules:
        grow, keep = left & ~aside, left & aside
        if not poor[grow].any():
            break
        rule = _grow({k: v[grow] for k, v in table.items()}, poor[grow], max_conditions)
        rule = _prune(rule, {k: v[keep] for k, v in table.items()}, poor[keep])
        held = left & _covers(rule, table, len(poor))
        if not rule or held.sum() < min_covered or (held & poor).sum() < min_precision * held.sum():
            break
        rules.append(rule)
        left &= ~held
    return rules


def training_counts(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> DataFrame:
    """Counts and quality label of a bounded sample of labelled documents."""
    sample = (labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id")
              .agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    # Bounded by max_rows, so the broadcast is too.
    return (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .select("doc_id", "quality", text_counts("text").alias("counts"))
            .select("doc_id", "quality", "counts.*"))


def fit_rules(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> list[Rule]:
    """Learn the decision list from at most ``max_rows`` labelled documents."""
    measured = training_counts(docs, labels, max_rows).select(
        "doc_id", "quality", *(F.expr(sql).cast("double").alias(name) for name, sql in MEASURES.items()))
    rows = measured.orderBy(F.xxhash64("doc_id"), *MEASURES).toPandas()
    return learn_rules({name: rows[name].to_numpy() for name in MEASURES},
                       rows["quality"].to_numpy() == 0)


def first_matching_rule(rules: list[Rule]) -> Column:
    """1-based number of the first rule that a row of counts meets; null if none."""
    chosen = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        chosen = F.when(F.expr(" AND ".join(map(str, rule))), F.lit(number)).otherwise(chosen)
    return chosen


def judge_quality(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Counts, base verdict, matched rule and final verdict of every document."""
    counted = (docs.select("doc_id", text_counts("text").alias("counts"))
               .select("doc_id", "counts.*"))
    failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return (counted.withColumn("base_failed", failed)
            .withColumn("rejecting_rule", first_matching_rule(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rejecting_rule").isNull()))
