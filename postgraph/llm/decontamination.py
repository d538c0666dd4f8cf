"""Benchmark decontamination: find test questions and answers inside documents.

Texts are normalised to words of letters and digits.  A run of 13 words of a benchmark
item (the whole item if it is shorter) inside a document marks its words there.  Any
such run holds a whole block of 7 words, if items are cut into blocks of 7.  Only these
blocks are patterns of an Aho-Corasick automaton, whose alphabet is the benchmark's own
words.  A document is scanned once, a symbol per word.  Each hit is then compared with
the 6 words that the item has on either side, and its word positions map back to
characters of the original text.

A large benchmark is cut into parts, so that a worker holds one automaton of bounded
size at a time.  Each slice of documents passes all parts, and their hits are united.

Defined cases: null and empty texts have no words and are clean; an item without
words has no pattern; repeated items and rows count once per id and per row; an
item without an id marks words but is not listed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from postgraph.llm.word_hashes import Texts, Words, byte_set, split_words, sums, text_slices

WINDOW = 13
#: Characters of the benchmark behind one automaton, about 700,000 words.
PART_CHARACTERS = 4_000_000
#: Characters of the whole benchmark, which every worker is sent.
MAX_CHARACTERS = 100_000_000
#: Slices of documents, of about 1 MB, that pass a part before the next part is built.
SLICES_PER_PART = 32

#: ASCII letters and digits and every byte of a non-ASCII character belong to words.
SEPARATORS = byte_set(bytes(b for b in range(128) if not chr(b).isalnum()))

RESULT = StructType([
    StructField("n_words", LongType()),
    StructField("n_hit", LongType()),
    StructField("n_items", LongType()),
    StructField("items_sha256", StringType()),
    StructField("spans", ArrayType(StructType([StructField("start", LongType()),
                                               StructField("end", LongType())]))),
])

_OTHER_WORD = 1


class BenchmarkIndex:
    """The automaton over all blocks of some items, and what surrounds each block there."""

    def __init__(self, item_ids: list, texts: list[str | None], window: int = WINDOW):
        column = pa.array(texts, pa.string())
        items = [words.hashes[a:b] for part in text_slices(column)
                 for words in [split_words(part, SEPARATORS, lower=True)]
                 for a, b in zip(words.offsets, words.offsets[1:])]
        self.vocabulary = np.unique(np.concatenate(items or [np.empty(0, np.uint64)]))
        # Symbols 0 and 1 are not words, and the range of UTF-16 surrogates is no text.
        symbols = np.arange(2, len(self.vocabulary) + 2)
        self.symbols = np.where(symbols >= 0xD800, symbols + 0x800, symbols).astype(np.uint32)
        if len(self.symbols) and self.symbols[-1] > 0x10FFFF:
            raise ValueError("these items have more than 1.1 million different words; use smaller parts")
        found: dict[str, dict[tuple[str, str, int], set]] = {}
        for item_id, hashes in zip(item_ids, items):
            text, _ = self.encode(hashes)
            needed = min(window, len(text))
            block = (window + 1) // 2 if len(text) >= window else len(text)
            for i in range(0, len(text) - block + 1, block or 1) if text else ():
                around = (text[max(i + block - needed, 0):i], text[i + block:i + needed], needed)
                found.setdefault(text[i:i + block], {}).setdefault(around, set()).add(item_id)
        self.automaton = ahocorasick.Automaton()
        for pattern, places in found.items():
            self.automaton.add_word(pattern, (len(pattern), list(places.items())))
        if found:
            self.automaton.make_automaton()
        self.shortest = min((needed for places in found.values() for _, _, needed in places), default=0)

    def encode(self, hashes: np.ndarray) -> tuple[str, np.ndarray]:
        """A character for each word, and whether the benchmark has the word."""
        if not len(self.vocabulary):
            return "", np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == hashes
        symbols = np.where(known, self.symbols[at], _OTHER_WORD).astype("<u4")
        return symbols.tobytes().decode("utf-32-le"), known

    def matches(self, words: Words) -> Iterator[tuple[int, int, set]]:
        """First word, end and items of every run of words that the items have as well."""
        if not self.shortest or not len(words.hashes):
            return
        text, known = self.encode(words.hashes)
        # Any other word sends the automaton back to its root, so only stretches of
        # the benchmark's words that are long enough for a window need scanning.
        edges = np.zeros(len(known) + 1, bool)
        edges[words.offsets] = True
        edges[1:-1] |= known[1:] != known[:-1]
        cuts = np.flatnonzero(edges)
        long_enough = known[cuts[:-1]] & (np.diff(cuts) >= self.shortest)
        for first, last in zip(cuts[:-1][long_enough].tolist(), cuts[1:][long_enough].tolist()):
            stretch = text[first:last]
            for at, (length, places) in self.automaton.iter(stretch):
                end = at + 1
                start = end - length
                for (before, after, needed), ids in places:
                    left = _common(reversed(before), reversed(stretch[max(start - len(before), 0):start]))
                    right = _common(after, stretch[end:end + len(after)])
                    if left + length + right >= needed:
                        yield first + start - left, first + end + right, ids


def _common(a: Iterable[str], b: Iterable[str]) -> int:
    """How many symbols two texts share before they first differ."""
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def scan_texts(column: pa.Array, indexes: Callable[[], Iterable[BenchmarkIndex]],
               slices_at_once: int = 1) -> Iterator[tuple]:
    """Result fields of each text; ``indexes`` gives all parts anew for every group of slices."""
    slices = text_slices(column)
    while group := [(texts, split_words(texts, SEPARATORS, lower=True), [])
                    for texts in islice(slices, slices_at_once)]:
        for index in indexes():
            for _, words, found in group:
                found.extend(index.matches(words))
        for texts, words, found in group:
            yield from _summaries(texts, words, found)


def _summaries(texts: Texts, words: Words, found: list[tuple[int, int, set]]) -> Iterator[tuple]:
    edges = np.zeros(len(words.hashes) + 1, np.int64)
    items: dict[int, set] = {}
    for start, end, ids in found:
        edges[start] += 1
        edges[end] -= 1
        document = int(np.searchsorted(words.offsets, start, "right")) - 1
        items.setdefault(document, set()).update(ids)
    hit = np.cumsum(edges[:-1]) > 0
    for document, n_hit in enumerate(sums(hit, words.offsets)):
        ids = sorted(str(i) for i in items.get(document, ()) if i is not None)
        yield (int(words.counts[document]), int(n_hit), len(ids),
               hashlib.sha256(",".join(ids).encode()).hexdigest(),
               _spans(texts, words, hit, document) if n_hit else [])


def _spans(texts: Texts, words: Words, hit: np.ndarray, document: int) -> list[dict]:
    """Hit stretches as positions in characters of the original text, end exclusive."""
    first, last = words.offsets[document:document + 2]
    change = np.flatnonzero(np.diff(np.concatenate(([0], hit[first:last].astype(np.int8), [0]))))
    start = texts.offsets[document]
    character = np.cumsum((texts.data[start:texts.offsets[document + 1]] & 0xC0) != 0x80)
    return [{"start": int(character[words.starts[first + a] - start]) - 1,
             "end": int(character[words.ends[first + b - 1] - 1 - start])}
            for a, b in zip(change[::2], change[1::2])]


def parts_of(items: list[tuple], characters: int = PART_CHARACTERS) -> list[list[tuple]]:
    """Items in parts of at most so many characters, or of a single longer item."""
    parts, size = [[]], 0
    for item in items:
        length = len(item[1] or "")
        if parts[-1] and size + length > characters:
            parts.append([])
            size = 0
        parts[-1].append(item)
        size += length
    return parts


def contamination(text: Column | str, benchmark: DataFrame, window: int = WINDOW,
                  part_characters: int = PART_CHARACTERS) -> Column:
    """A struct column with hit words, matching items and spans of each text."""
    rows = benchmark.select("item_id", "text").distinct()
    size = rows.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    if size > MAX_CHARACTERS:
        raise ValueError(f"the benchmark has {size} characters, but workers are sent at most {MAX_CHARACTERS}")
    shared = benchmark.sparkSession.sparkContext.broadcast(
        parts_of([tuple(row) for row in rows.collect()], part_characters))
    kept: list[BenchmarkIndex] = []

    def indexes() -> Iterator[BenchmarkIndex]:
        for part in shared.value:
            yield BenchmarkIndex([i for i, _ in part], [t for _, t in part], window)

    @F.arrow_udf(returnType=RESULT)
    def scan(column: pa.Array) -> pa.Array:
        several = len(shared.value) > 1
        if not several and not kept:  # built once by each worker process
            kept.extend(indexes())
        found = scan_texts(column, indexes, SLICES_PER_PART) if several else scan_texts(column, lambda: kept)
        names = RESULT.fieldNames()
        return pa.array([dict(zip(names, row)) for row in found], pa.struct([
            ("n_words", pa.int64()), ("n_hit", pa.int64()), ("n_items", pa.int64()),
            ("items_sha256", pa.string()),
            ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]))

    return scan(text)


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least a twentieth of the words, and at least one, belongs to benchmark windows."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: hit words, matching items, their spans and the verdict."""
    found = docs.select("doc_id", contamination("text", benchmark).alias("found"))
    return (found.select("doc_id", "found.*")
            .withColumn("contaminated", is_contaminated(F.col("n_hit"), F.col("n_words"))))
