"""Words of Arrow text columns as 64-bit hashes, computed for whole batches at once.

Splitting text into Python strings costs far more than the analysis that
follows.  Here the bytes of many documents are one numpy array: words are runs
of bytes outside a separator set, and a word's hash comes from prefix sums of a
polynomial over its bytes.  Separators must be ASCII, so UTF-8 text needs no
decoding.  Two different words share a hash with a chance of about 2^-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space and the control characters from tab to carriage return.
WHITESPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
#: Bytes of text handled at once; a longer document is a slice of its own.
SLICE_BYTES = 1 << 20
#: Documents handled at once, so that a position in a slice fits 16 bits.
SLICE_DOCUMENTS = 1 << 16

_BASE = 0x9E3779B97F4A7C15 | 5
_powers = np.empty(0, np.uint64)
_inverses = np.empty(0, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def combine(*columns: np.ndarray) -> np.ndarray:
    """One hash for each row of several hash columns; their order matters."""
    out = np.full(len(columns[0]), 0x2545F4914F6CDD1D, np.uint64)
    for column in columns:
        out = mix(out * np.uint64(0xD1342543DE82EF95) + column.astype(np.uint64, copy=False))
    return out


def byte_set(members: bytes) -> np.ndarray:
    """A lookup table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[np.frombuffer(members, np.uint8)] = True
    return table


def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))
    if lower:
        values[65:91] = values[97:123]
    return values


_VALUES = {lower: _byte_values(lower) for lower in (False, True)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, SLICE_BYTES)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers, _inverses = tables
    return _powers[:n], _inverses[:n]


@dataclass
class Texts:
    """Consecutive documents: their UTF-8 bytes, and where each starts and ends."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_document(self, flags: np.ndarray) -> np.ndarray:
        """Number of true bytes in each document."""
        return sums(flags, self.offsets)


@dataclass
class Words:
    """Words of several documents: hash, first byte, end byte; offsets is per document."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def documents(self) -> np.ndarray:
        """The document of each word, as a position in the slice."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of the values between consecutive offsets; empty ranges give 0."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    total = np.concatenate(([0], np.cumsum(values, dtype=kind)))
    return total[offsets[1:]] - total[offsets[:-1]]


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The documents of a text column in slices of bounded size; null is empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type)
    _, raw_offsets, raw = column.buffers()
    offsets = np.frombuffer(raw_offsets, np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1
        last = min(max(last, first + 1), first + SLICE_DOCUMENTS, len(column))
        yield Texts(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def split_words(texts: Texts, separators: np.ndarray, lower: bool) -> Words:
    """Runs of bytes outside ``separators``; ``lower`` folds A-Z before hashing."""
    data, n = texts.data, len(texts.data)
    if n == 0:
        none = np.empty(0, np.int64)
        return Words(np.empty(0, np.uint64), none, none, np.zeros(len(texts) + 1, np.int64))
    inside = ~separators[data]
    before, after = np.empty(n, bool), np.empty(n, bool)
    before[0], before[1:] = False, inside[:-1]
    after[-1], after[:-1] = False, inside[1:]
    edges = texts.offsets[(texts.offsets > 0) & (texts.offsets < n)]
    before[edges], after[edges - 1] = False, False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    powers, inverses = _power_tables(n)
    total = np.empty(n + 1, np.uint64)
    total[0] = 0
    np.cumsum(_VALUES[lower][data] * powers, out=total[1:])
    hashes = mix((total[ends] - total[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))
    return Words(hashes, starts, ends, np.searchsorted(starts, texts.offsets))


def repeated(keys: np.ndarray) -> np.ndarray:
    """True where a key occurs more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def distinct(keys: np.ndarray) -> np.ndarray:
    """The different keys in ascending order."""
    keys = np.sort(keys)
    return keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys
