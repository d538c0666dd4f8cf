"""Near-duplicate documents: an exact self-join on the Jaccard similarity of word shingles.

Two sets of sizes a and b with a similarity of at least 3/4 differ in at most
(a + b) / 7 elements.  So the universe of shingles is cut into more segments
than that, and linked sets agree in a whole segment (pigeonhole).  Each set
indexes just enough of its segments:

1. Sets are banded by size, and a set is indexed in its own band and, if it can
   have larger partners there, in the next one.
2. Shingles of very many documents, such as a shared passage, are left out, which
   changes no bound.  A set indexes its first non-empty segments, one more than
   it may differ in.  A set with too few of them indexes them all, and again with
   its frequent shingles.
3. If even those are too few, it adds the neighbourhood of each segment (the
   segment without one shingle), which allows for two differences each, and as a
   last resort every single shingle.

Sets that share a segment are candidates.  Small parity sketches rule out most
of them, and the exact similarity decides the rest: first against the central
member of each segment's list, then between members that are still in different
groups, so large groups of copies never form all pairs.  Long lists are cut into
slices of bounded size, and every comparison that is left between two slices is a
task's work of its own.  Members of one list that are never linked, such as
documents that share half their text, do need all pairs of sketches.

Defined cases: a text of fewer words than a shingle is one shingle; null and empty
texts have no shingles and stand alone; repeated rows and ids are copies of each
other if their texts match; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from postgraph.llm.word_hashes import (WHITESPACE, Texts, byte_set, combine, distinct, mix,
                                       split_words, text_slices)
from postgraph.operators.graph import connected_components
from postgraph.session import cut_lineage

SHINGLE_WORDS = 5
#: A shingle of more than this share of the documents is frequent.  All documents
#: together have at most (shingles per document) / share such shingles.
FREQUENT_SHARE = 1 / 2000
#: Signatures that a task gathers before it hands them on.
CHUNK_SIGNATURES = 2_000_000
#: Members of a list that are compared at a time, about; longer lists are cut into random slices.
SLICE_MEMBERS = 2048
#: Sketches whose buckets are counted at a time, each taking a byte per bucket.
_COUNTED_SKETCHES = 64
#: Lists that a set remembers, so that pairs which share many lists meet in few of them.
REMEMBERED_LISTS = 8
#: Ids that may be broadcast to filter documents; more are joined by shuffle.
MAX_BROADCAST_IDS = 5_000_000

_SPACES = byte_set(WHITESPACE)
_HASH_BITS = np.uint64(48)
_HASH_MASK = np.uint64((1 << 48) - 1)
_SIGNATURE_BYTES = 5
_FILTER_BITS = 1 << 24


class ShingleSets:
    """Distinct 48-bit shingle hashes of consecutive documents, sorted within each."""

    def __init__(self, texts: Texts, width: int = SHINGLE_WORDS):
        words = split_words(texts, _SPACES, lower=True)
        n, documents = len(words.hashes), words.documents
        windows = max(n - width + 1, 0)
        whole = np.flatnonzero(documents[:windows] == documents[n - windows:])
        hashes = combine(*(words.hashes[whole + i] for i in range(width)))
        owners = documents[whole]
        short = np.flatnonzero((words.counts > 0) & (words.counts < width))
        if len(short):
            alone = [combine(*(words.hashes[i:i + 1] for i in range(*words.offsets[d:d + 2])))[0] for d in short]
            hashes = np.concatenate([hashes, np.array(alone, np.uint64)])
            owners = np.concatenate([owners, short])
        keys = distinct(owners.astype(np.uint64) << _HASH_BITS | hashes >> np.uint64(16))
        self.owners = (keys >> _HASH_BITS).astype(np.int64)
        self.hashes = keys & _HASH_MASK
        self.offsets = np.searchsorted(self.owners, np.arange(len(texts) + 1))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def identities(self) -> np.ndarray:
        """A 63-bit id of each whole set; equal sets share it."""
        total = np.concatenate(([np.uint64(0)], np.cumsum(mix(self.hashes), dtype=np.uint64)))
        own = total[self.offsets[1:]] - total[self.offsets[:-1]]
        return (combine(own, self.sizes) >> np.uint64(1)).astype(np.int64)

    def sketches(self, buckets: int = 4) -> list[bytes]:
        """For each set, in which of n buckets an odd number of shingles falls.

        n is a power of two of at least ``buckets`` times the set's size and 64.  Two
        sketches differ in no more buckets than the sets do in shingles, and in few less
        if there are many buckets.
        """
        bits = np.maximum(64, buckets << np.ceil(np.log2(np.maximum(self.sizes, 1))).astype(np.int64))
        ends = np.cumsum(bits)
        cell = (ends - bits)[self.owners] + (mix(self.hashes) & (bits[self.owners] - 1).astype(np.uint64)).astype(np.int64)
        packed = np.packbits(np.bincount(cell, minlength=int(bits.sum())) & 1 > 0, bitorder="little").tobytes()
        return [packed[(e - b) // 8:e // 8] for b, e in zip(bits, ends)]

    def without(self, frequent: np.ndarray) -> "ShingleSets":
        """The same documents without the given (sorted) shingles."""
        if not len(frequent):
            return self
        at = np.minimum(np.searchsorted(frequent, self.hashes), len(frequent) - 1)
        keep = frequent[at] != self.hashes
        return self.subset(keep)

    def subset(self, keep: np.ndarray) -> "ShingleSets":
        out = object.__new__(ShingleSets)
        out.owners, out.hashes = self.owners[keep], self.hashes[keep]
        out.offsets = np.searchsorted(out.owners, np.arange(len(self.offsets)))
        return out


def size_bands(largest: int) -> np.ndarray:
    """First size of each band; a linked pair lies in one band or two neighbouring ones."""
    edges = [1]
    while edges[-1] <= largest:
        edges.append(4 * edges[-1] // 3 + 1)
    return np.array(edges + [4 * edges[-1] // 3 + 1, 16 * edges[-1] // 9 + 3], np.int64)


def _segments(sets: ShingleSets, segments: np.ndarray, tag: np.ndarray):
    """(document, signature, shingles) of every non-empty segment, in segment order."""
    first = np.cumsum(segments) - segments
    place = (sets.hashes & np.uint64(0xFFFFFFFF)) * segments.astype(np.uint64)[sets.owners] >> np.uint64(32)
    cell = first[sets.owners] + place.astype(np.int64)
    total = int(segments.sum())
    counts = np.bincount(cell, minlength=total)
    # Sums of 40-bit values stay exact in doubles for up to 8192 shingles a segment.
    content = np.bincount(cell, (mix(sets.hashes) >> np.uint64(24)).astype(np.float64), minlength=total)
    filled = np.flatnonzero(counts)
    owner = np.repeat(np.arange(len(segments)), segments)[filled]
    signature = combine(tag[owner], filled - first[owner], content[filled].astype(np.uint64))
    return owner, signature, counts[filled]


def _neighbourhoods(sets: ShingleSets, document: int, segments: int, tag: int, budget: int):
    """Signatures of a document whose segments alone are too few: see step 3 above."""
    own = sets.hashes[sets.offsets[document]:sets.offsets[document + 1]]
    place = ((own & np.uint64(0xFFFFFFFF)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
    parts = [own[place == p] for p in np.unique(place)]
    out, credit = [], 0
    for number, part in zip(np.unique(place), parts):
        content = int(mix(part).sum(dtype=np.uint64))
        variants = [content] + [content - int(x) & (1 << 64) - 1 for x in mix(part) if len(part) > 1]
        out.append(combine(np.full(len(variants), tag + 1), np.full(len(variants), number),
                           np.array(variants, np.uint64)))
        credit += min(len(part), 2)
    if credit < budget:
        out.append(combine(np.full(len(own), tag + 2), own))
    return np.concatenate(out)


def signatures(sets: ShingleSets, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(document, signature) pairs such that linked documents share at least one."""
    sizes = sets.sizes
    edges = size_bands(int(sizes.max(initial=1)))
    band = np.searchsorted(edges, sizes, "right") - 1
    rare = sets.without(frequent)
    documents, found = [], []
    for step in (0, 1):
        largest_partner = 4 * sizes // 3
        target = band + step
        active = (sizes > 0) & ((step == 0) | (largest_partner >= edges[target]))
        last = edges[target + 1] - 1
        budget = (sizes + np.minimum(last, largest_partner)) // 7 + 1
        segments = np.where(active, last // 3 + 4, 0)
        tag = target * 8
        short = active
        for level, shingles in enumerate((rare, sets)):
            chosen = shingles.subset(short[shingles.owners])
            owner, signature, _ = _segments(chosen, np.where(short, segments, 0), tag + 4 * level)
            filled = np.bincount(owner, minlength=len(sizes))
            rank = np.arange(len(owner)) - (np.cumsum(filled) - filled)[owner]
            enough = filled >= budget
            keep = ~enough[owner] | (rank < budget[owner])
            documents.append(owner[keep])
            found.append(signature[keep])
            short = short & ~enough
        for document in np.flatnonzero(short):
            more = _neighbourhoods(sets, document, int(segments[document]), int(tag[document]) + 4,
                                   int(budget[document]))
            documents.append(np.full(len(more), document))
            found.append(more)
    return np.concatenate(documents), np.concatenate(found)


# ---------------------------------------------------------------------------
# Distributed steps


def describe_sets(docs: DataFrame) -> DataFrame:
    """Rows of documents and of locally frequent shingles.

    A document has doc_id, text_id (a hash of its text), n_shingles, set_id, a sketch and
    an outline, which is a quarter of the sketch.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def frequent(hashes: list[np.ndarray]) -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(hashes or [np.empty(0, np.uint64)]), return_counts=True)
            often = counts >= 4
            none = pa.nulls(int(often.sum()), pa.int64())
            return pa.RecordBatch.from_arrays(
                [none, none, none, none, *[pa.nulls(len(none), pa.binary())] * 2,
                 pa.array(values[often].astype(np.int64)), pa.array(counts[often])], names)

        names = ["doc_id", "text_id", "n_shingles", "set_id", "sketch", "outline", "shingle", "documents"]
        gathered, size = [], 0
        for batch in batches:
            for texts in text_slices(batch.column(2)):
                sets = ShingleSets(texts)
                none = pa.nulls(len(texts), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(texts.first, len(texts)) for i in (0, 1)), pa.array(sets.sizes),
                     pa.array(sets.identities()), *(pa.array(sets.sketches(n), pa.binary()) for n in (4, 1)),
                     none, none], names)
                gathered.append(sets.hashes)
                size += len(sets.hashes)
                if size > CHUNK_SIGNATURES:
                    yield frequent(gathered)
                    gathered, size = [], 0
        yield frequent(gathered)

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text"), "text").mapInArrow(
        describe, "doc_id long, text_id long, n_shingles long, set_id long, sketch binary, outline binary, "
                  "shingle long, documents long")


def _frequent_shingles(described: DataFrame, share: float) -> np.ndarray:
    """Shingles of more than ``share`` of all documents, sorted; see FREQUENT_SHARE for the bound."""
    n = described.where("set_id IS NOT NULL").count()
    rows = (described.where("shingle IS NOT NULL").groupBy("shingle").agg(F.sum("documents").alias("n"))
            .where(F.col("n") > max(share * n, 8)).select("shingle").toPandas())
    return np.sort(rows["shingle"].to_numpy(np.uint64))


def shared_segments(docs: DataFrame, frequent: np.ndarray, parts: int) -> DataFrame:
    """Lists of different sets that share a segment: (list_id, set_id, n), n being the list's length.

    Signatures travel as packed arrays, one for each task and range of
    signatures, which takes a tenth of the bytes of a row each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pack(chunk: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
            owners, found = (np.concatenate(columns) for columns in zip(*chunk))
            part = (found % np.uint64(parts)).astype(np.uint16 if parts < 1 << 16 else np.int64)
            order = np.lexsort((owners, part))
            part, owners = part[order], owners[order]
            codes = (found[order] // np.uint64(parts)).astype("<u8").view(np.uint8).reshape(-1, 8)
            cuts = np.flatnonzero(np.diff(part)) + 1
            rows = {"part": [], "codes": [], "sets": [], "counts": []}
            for a, b in zip([0, *cuts], [*cuts, len(part)]):
                new = np.flatnonzero(np.diff(owners[a:b], prepend=-1))
                rows["part"].append(int(part[a]))
                rows["codes"].append(codes[a:b, :_SIGNATURE_BYTES].tobytes())
                rows["sets"].append(owners[a:b][new].tobytes())
                rows["counts"].append(np.diff(new, append=b - a).astype("<u4").tobytes())
            return pa.RecordBatch.from_arrays(
                [pa.array(rows["part"], pa.int32())] + [pa.array(rows[k], pa.binary())
                                                        for k in ("codes", "sets", "counts")], list(rows))

        chunk, size = [], 0
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                sets = ShingleSets(texts)
                documents, found = signatures(sets, shared.value)
                if len(found):
                    chunk.append((sets.identities()[documents], found))
                    size += len(found)
                if size > CHUNK_SIGNATURES:
                    yield pack(chunk)
                    chunk, size = [], 0
        if chunk:
            yield pack(chunk)

    def match(table: pa.Table) -> pa.Table:
        codes, owners = [], []
        for packed, sets, counts in zip(*(table.column(c) for c in ("codes", "sets", "counts"))):
            raw = np.frombuffer(packed.as_py(), np.uint8).reshape(-1, _SIGNATURE_BYTES)
            wide = np.zeros((len(raw), 8), np.uint8)
            wide[:, :_SIGNATURE_BYTES] = raw
            codes.append(wide.view("<u8")[:, 0])
            owners.append(np.repeat(np.frombuffer(sets.as_py(), np.int64),
                                    np.frombuffer(counts.as_py(), "<u4")))
        code, owner = np.concatenate(codes), np.concatenate(owners)
        order = np.argsort(code)
        same = code[order][1:] == code[order][:-1]
        kept = order[np.concatenate((same, [False])) | np.concatenate(([False], same))]
        order = kept[np.lexsort((owner[kept], code[kept]))]
        code, owner = code[order], owner[order]
        new = np.ones(len(code), bool)
        new[1:] = (code[1:] != code[:-1]) | (owner[1:] != owner[:-1])
        code, owner = code[new], owner[new]
        starts = np.flatnonzero(np.concatenate(([True], code[1:] != code[:-1]))) if len(code) else np.empty(0, int)
        offsets = np.append(starts, len(code))
        total = np.concatenate(([np.uint64(0)], np.cumsum(mix(owner.astype(np.uint64)), dtype=np.uint64)))
        list_id = total[offsets[1:]] - total[offsets[:-1]]
        lengths = np.diff(offsets)
        _, first = np.unique(list_id, return_index=True)
        wanted = np.zeros(len(list_id), bool)
        wanted[first] = True
        wanted &= lengths > 1
        rows = np.repeat(wanted, lengths)
        return pa.table({"list_id": np.repeat(list_id.astype(np.int64), lengths)[rows], "set_id": owner[rows],
                         "n": np.repeat(lengths, lengths)[rows]})

    packed = docs.select("text").mapInArrow(index, "part int, codes binary, sets binary, counts binary")
    return (packed.groupBy("part").applyInArrow(match, "list_id long, set_id long, n long")
            .distinct())


def _set_filter(sets: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that holds the given set ids, for skipping other documents."""
    words = (sets.select(F.pmod("set_id", F.lit(_FILTER_BITS)).alias("place"))
             .groupBy(F.expr("place div 32").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, CAST(place % 32 AS INT)))").alias("bits")).toPandas())
    out = np.zeros(_FILTER_BITS // 32, np.uint32)
    out[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return out


def shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(set_id, shingles) of the wanted sets, one row each; shingles are packed 48-bit hashes."""
    shared = docs.sparkSession.sparkContext.broadcast(_set_filter(wanted))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                sets = ShingleSets(texts)
                ids = sets.identities()
                place = ids % _FILTER_BITS
                hit = shared.value[place >> 5] >> (place & 31).astype(np.uint32) & 1 > 0
                _, first = np.unique(ids, return_index=True)
                rows = [i for i in first if hit[i] and sets.offsets[i] < sets.offsets[i + 1]]
                packed = sets.hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[rows], pa.int64()),
                     pa.array([packed[sets.offsets[i]:sets.offsets[i + 1]].tobytes() for i in rows], pa.binary())],
                    ["set_id", "shingles"])

    return (docs.select("text").mapInArrow(pick, "set_id long, shingles binary")
            .groupBy("set_id").agg(F.first("shingles").alias("shingles")))


def _unpack(packed: pa.Scalar) -> np.ndarray:
    raw = np.frombuffer(packed.as_py(), np.uint8).reshape(-1, 6)
    wide = np.zeros((len(raw), 8), np.uint8)
    wide[:, :6] = raw
    return wide.view("<u8")[:, 0]


@F.arrow_udf(returnType=BooleanType())
def _linked(a: pa.Array, b: pa.Array) -> pa.Array:
    """Whether 100 * intersection >= 75 * union."""
    out = []
    for x, y in zip(a, b):
        x, y = _unpack(x), _unpack(y)
        common = 0
        if 4 * min(len(x), len(y)) >= 3 * max(len(x), len(y)):
            both = np.sort(np.concatenate((x, y)))
            common = int((both[1:] == both[:-1]).sum())
        out.append(100 * common >= 75 * (len(x) + len(y) - common))
    return pa.array(out, pa.bool_())


class SketchedList:
    """Members of one list or slice, with sketches folded to a common number of buckets."""

    def __init__(self, sketches: list[np.ndarray], sizes: np.ndarray):
        width = min(map(len, sketches))
        # Half of the buckets: each takes in the one half the range away.
        self.sketches = np.stack([np.bitwise_xor.reduce(s.reshape(-1, width)) for s in sketches])
        self.sizes = sizes

    def may_link(self, member: int, others: np.ndarray, nearest: int | None = None) -> np.ndarray:
        """Those others whose sketch differs in no more buckets than linked sets do in shingles."""
        apart = np.bitwise_count(self.sketches[others] ^ self.sketches[member]).sum(axis=1)
        found = np.flatnonzero(apart <= (self.sizes[others] + self.sizes[member]) // 7)
        return others[found if nearest is None else found[np.argsort(apart[found], kind="stable")[:nearest]]]

    def centre(self) -> int:
        """The member closest to the majority in every bucket, such as the original of many copies."""
        packed = self.sketches.view(np.uint8)
        counts = sum(np.unpackbits(packed[i:i + _COUNTED_SKETCHES], axis=1).sum(axis=0, dtype=np.int64)
                     for i in range(0, len(packed), _COUNTED_SKETCHES))
        majority = np.packbits(2 * counts > len(packed)).view(np.uint64)
        return int(np.bitwise_count(self.sketches ^ majority).sum(axis=1).argmin())


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups and where each group starts, from batches sorted by ``keys``."""
    def starts(table: pa.Table) -> np.ndarray:
        new = np.zeros(len(table), bool)
        new[:1] = True
        for key in keys:
            new[1:] |= np.diff(table[key].to_numpy()) != 0
        return np.flatnonzero(new)

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        first = int(starts(pa.Table.from_batches([batch]))[-1])
        goes_on = not first and held and all(held[-1][k][-1] == batch[k][0] for k in keys)
        if not goes_on:
            done = held + ([batch.slice(0, first)] if first else [])
            if done:
                table = pa.Table.from_batches(done)
                yield table, starts(table)
            held, batch = [], batch.slice(first)
        held.append(batch)
    if held:
        table = pa.Table.from_batches(held)
        yield table, starts(table)


def _compare(members: DataFrame, keys: list[str], meet: Callable[[dict], list[tuple]], names: list[str],
             parts: int) -> DataFrame:
    """Rows of ``names`` that ``meet`` finds among the members of each group of equal ``keys``.

    ``meet`` takes the group's columns and gives tuples of arrays or numbers.  Groups
    are spread over tasks one by one, and a task reads them one after the other.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in _whole_groups(batches, keys):
            columns = {c: table[c].to_pylist() if c == "first_lists" else
                       [np.frombuffer(s.as_py(), "<u8") for s in table[c]] if c == "sketch" else table[c].to_numpy()
                       for c in table.column_names}
            found = [np.stack(np.broadcast_arrays(*map(np.atleast_1d, row)), 1)
                     for a, b in zip(starts, [*starts[1:], len(table)])
                     for row in meet({name: column[a:b] for name, column in columns.items()})]
            if found:
                rows = np.concatenate(found)
                yield pa.RecordBatch.from_arrays([pa.array(rows[:, i], pa.int64()) for i in range(len(names))], names)

    return (members.repartition(parts, *keys).sortWithinPartitions(*keys, "set_id")
            .mapInArrow(run, ", ".join(f"{name} long" for name in names)))


def _ordered(member: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.minimum(others, member), np.maximum(others, member)


def _slice(seed: int, slices: str) -> str:
    return f"pmod(xxhash64(set_id, {seed}), {slices})"


def meet_centres(lists: DataFrame, sketched: DataFrame, parts: int, most: int = SLICE_MEMBERS) -> DataFrame:
    """Pairs (src, dst) of central members with those that ask, unless sketches rule them out.

    ``lists`` has list_id, set_id, n and asks.  Each slice of a list has its own
    centre, and the centres of a list's slices meet as a list again.  So a large
    group comes together without one member that all others are compared with.
    """
    def meet(of: dict) -> list[tuple]:
        asks, ids = of["asks"], of["set_id"]
        if not asks.any():
            return []
        members = SketchedList(of["sketch"], of["n_shingles"])
        centre = members.centre() if len(ids) > 2 else 0
        near = members.may_link(centre, np.flatnonzero(asks & (np.arange(len(ids)) != centre)))
        upper = [(ids[centre], ids[centre], of["list_id"][0], of["slices"][0])] if of["slices"][0] > 1 else []
        return [(*_ordered(ids[centre], ids[near]), 0, 0), *upper]

    pairs = None
    while True:
        members = (lists.join(sketched, "set_id").withColumn("slices", F.expr(f"ceil(n / {most})"))
                   .withColumn("slice", F.expr(_slice(1, "slices"))))
        met = cut_lineage(_compare(members, ["list_id", "slice"], meet, ["src", "dst", "list_id", "n"], parts))
        found = met.where("n = 0").select("src", "dst")
        pairs = found if pairs is None else pairs.union(found)
        lists = met.where("n > 0").select("list_id", F.col("src").alias("set_id"), "n", F.lit(True).alias("asks"))
        if lists.isEmpty():
            return pairs.distinct()


def meet_nearest(apart: DataFrame, sketched: DataFrame, parts: int, most: int = SLICE_MEMBERS) -> DataFrame:
    """Pairs (src, dst) of members with the two nearest ones of other components in their slice.

    ``apart`` is the result of ``_between_components``.  Members of a slice's largest
    component do not ask, so large groups are never paired with themselves.
    """
    def meet(of: dict) -> list[tuple]:
        own, ids = of["component"], of["set_id"]
        _, place, counts = np.unique(own, return_inverse=True, return_counts=True)
        asking = np.flatnonzero((place != counts.argmax()) & of["asks"])
        if not len(asking):
            return []
        members = SketchedList(of["sketch"], of["n_shingles"])
        return [_ordered(ids[i], ids[members.may_link(i, np.flatnonzero(own != own[i]), 2)]) for i in asking]

    # Other slices than those that have met their centres.
    members = _ask_once(apart).join(sketched, "set_id").withColumn("slice", F.expr(_slice(2, f"ceil(n / {most})")))
    return _compare(members, ["list_id", "slice"], meet, ["src", "dst"], parts).distinct()


def meet_all(apart: DataFrame, sketched: DataFrame, parts: int, most: int = SLICE_MEMBERS) -> DataFrame:
    """All pairs (src, dst) of list members in different components that sketches do not rule out.

    A list's members outside its largest component fill the slices 0 to outer - 1, and
    the others the slices from outer on.  Each outer slice meets itself and all later
    ones, each time as a group of its own.  A pair is left to the first list that both
    members remember.
    """
    def meet(of: dict) -> list[tuple]:
        own, ids, remembered, list_id = of["component"], of["set_id"], of["first_lists"], of["list_id"][0]
        members = SketchedList(of["sketch"], of["n_shingles"])
        left, right = (np.flatnonzero(of["slice"] == of[side][0]) for side in ("a", "b"))
        within, found = of["a"][0] == of["b"][0], []
        for i in left:
            near = members.may_link(i, right[(own[right] != own[i]) & ((right > i) | (not within))])
            if len(near):
                earlier = {x for x in remembered[i] if x < list_id}
                near = near[[earlier.isdisjoint(remembered[j]) for j in near]]
                found.append(_ordered(ids[i], ids[near]))
        return found

    members = (apart.join(_remember_lists(sketched, apart), "set_id")
               .withColumn("outer", F.expr(f"ceil((n - n_main) / {most})"))
               .withColumn("slices", F.expr(f"outer + ceil(n_main / {most})"))
               .withColumn("slice", F.expr(f"IF(component = main, outer + {_slice(3, 'slices - outer')}, "
                                           f"{_slice(3, 'outer')})"))
               .withColumn("met", F.explode(F.expr("""concat(
                   transform(sequence(0L, least(slice, outer - 1)), a -> struct(a AS a, slice AS b)),
                   IF(slice < outer, transform(sequence(least(slice + 1, slices - 1), slices - 1),
                                               b -> struct(slice AS a, b AS b)), array()))""")))
               .select("list_id", "set_id", "component", "n_shingles", "sketch", "first_lists", "slice", "met.*"))
    return _compare(members, ["list_id", "a", "b"], meet, ["src", "dst"], parts).distinct()


def _remember_lists(sketched: DataFrame, lists: DataFrame) -> DataFrame:
    """Add to each listed set its lists with the smallest ids, up to ``REMEMBERED_LISTS``."""
    own = lists.groupBy("set_id").agg(F.sort_array(F.collect_list("list_id")).alias("all"))
    return sketched.join(own.select("set_id", F.slice("all", 1, REMEMBERED_LISTS).alias("first_lists")), "set_id")


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("src").alias("id")).union(pairs.select("dst")).distinct()


@F.arrow_udf(returnType=BooleanType())
def _sketches_allow(a: pa.Array, b: pa.Array, sizes: pa.Array) -> pa.Array:
    """Whether two sketches differ in no more buckets than linked sets do in shingles."""
    out = []
    for x, y, size in zip(a, b, sizes):
        pair = SketchedList([np.frombuffer(s.as_py(), "<u8") for s in (x, y)], np.array([0, size.as_py()]))
        out.append(len(pair.may_link(0, np.array([1]))) > 0)
    return pa.array(out, pa.bool_())


def sharpen(pairs: DataFrame, described: DataFrame) -> DataFrame:
    """The pairs (src, dst) that whole sketches do not rule out either."""
    ends = cut_lineage(_ends(pairs).withColumnRenamed("id", "set_id"))
    ends = F.broadcast(ends) if ends.count() <= MAX_BROADCAST_IDS // 5 else ends
    full = cut_lineage(described.join(ends, "set_id", "left_semi")
                       .groupBy("set_id").agg(F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")))
    left, right = (full.select(F.col("set_id").alias(end), F.col("n").alias(f"n_{end}"), F.col("sketch").alias(f"of_{end}"))
                   for end in ("src", "dst"))
    return cut_lineage(pairs.join(left, "src").join(right, "dst").where(
        _sketches_allow("of_src", "of_dst", F.col("n_src") + F.col("n_dst"))).select("src", "dst"))


def verify(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The candidate pairs (src, dst) whose exact similarity reaches the threshold."""
    sets = cut_lineage(shingle_sets(docs, _ends(pairs).withColumnRenamed("id", "set_id")))
    left = sets.select(F.col("set_id").alias("src"), F.col("shingles").alias("a"))
    right = sets.select(F.col("set_id").alias("dst"), F.col("shingles").alias("b"))
    return cut_lineage(pairs.join(left, "src").join(right, "dst").where(_linked("a", "b")).select("src", "dst"))


def _between_components(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """Lists whose members are still in different components.

    Adds each member's component, the list's largest one (main) and its members there (n_main).
    """
    placed = cut_lineage(lists.join(groups.withColumnRenamed("id", "set_id"), "set_id", "left")
                         .withColumn("component", F.coalesce("component", "set_id")))
    largest = (placed.groupBy("list_id", "component").agg(F.count(F.lit(1)).alias("n_main"))
               .groupBy("list_id").agg(F.max(F.struct("n_main", F.col("component").alias("main"))).alias("largest"),
                                       F.count(F.lit(1)).alias("components"))
               .where("components > 1").select("list_id", "largest.*"))
    return placed.join(largest, "list_id")


def _ask_once(lists: DataFrame) -> DataFrame:
    """Mark each set's largest list as the one where it asks; drop lists where none does.

    The members of a large group share hundreds of lists, and one of them is
    enough to bring most of the group together.
    """
    largest = cut_lineage(lists.groupBy("set_id").agg(F.max(F.struct("n", "list_id")).alias("largest"))
                          .select("set_id", F.col("largest.list_id").alias("list_id"), F.lit(True).alias("asks")))
    return (lists.join(largest.select("list_id").distinct(), "list_id", "left_semi")
            .join(largest, ["list_id", "set_id"], "left").withColumn("asks", F.coalesce("asks", F.lit(False))))


def _labelled(docs: DataFrame, frequent_share: float) -> DataFrame:
    """(doc_id, text_id, n_shingles, label) of every document; texts without words have no label."""
    spark = docs.sparkSession
    described = cut_lineage(describe_sets(docs))
    documents = described.where("set_id IS NOT NULL").select("doc_id", "text_id", "n_shingles", "set_id")
    frequent = _frequent_shingles(described, frequent_share)
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    lists = cut_lineage(shared_segments(docs, frequent, parts))
    # List members travel with their outlines; whole sketches meet only for the pairs that are left.
    outlined = cut_lineage(described.where("n_shingles > 0").groupBy("set_id").agg(
        F.first("n_shingles").alias("n_shingles"), F.first("outline").alias("sketch")))

    # First each set meets the centre of one list, then the nearest members of another
    # component, and last whatever is still apart, until every candidate is decided.
    tested = cut_lineage(meet_centres(_ask_once(lists), outlined, parts))
    links = verify(sharpen(tested, described), docs)
    groups = cut_lineage(connected_components(links, _ends(links)))
    for meet in (meet_nearest, meet_all):
        apart = cut_lineage(_between_components(lists, groups))
        more = cut_lineage(meet(apart, outlined, parts).join(tested, ["src", "dst"], "left_anti"))
        if more.isEmpty():
            continue
        tested, links = tested.union(more), links.union(verify(sharpen(more, described), docs))
        groups = cut_lineage(connected_components(links, _ends(links)))

    return cut_lineage(
        documents.join(groups.withColumnRenamed("id", "set_id"), "set_id", "left")
        .select("doc_id", "text_id", "n_shingles",
                F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id")).alias("label")))


def near_duplicate_groups(docs: DataFrame, frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest doc_id linked to it)."""
    labelled = _labelled(docs, frequent_share)
    smallest = cut_lineage(labelled.where("label IS NOT NULL").groupBy("label")
                           .agg(F.min("doc_id").alias("component_id")))
    return (labelled.join(smallest, "label", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_of_each_group(docs: DataFrame, frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one with the smallest doc_id.

    Rows are told apart by id and text together, so a text that shares its id with a
    copy stays, and copies without an id go.  Rows without an id come last in their group.
    Rows that repeat both id and text become one.  Few rows to drop are broadcast, more
    than ``MAX_BROADCAST_IDS`` are joined by shuffle.
    """
    labelled = _labelled(docs, frequent_share)
    row = F.struct(F.isnull("doc_id").alias("last"), "doc_id", "text_id")
    first = cut_lineage(labelled.where("label IS NOT NULL").groupBy("label").agg(F.min(row).alias("kept")))
    dropped = labelled.join(first, "label").where(row != F.col("kept")).select("doc_id", "text_id").distinct()
    repeated = labelled.groupBy("doc_id", "text_id").count().where("count > 1").select("doc_id", "text_id")

    def among(rows: DataFrame, some: DataFrame, how: str) -> DataFrame:
        same = F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_text") == F.col("text_id"))
        some = cut_lineage(some)
        return rows.join(F.broadcast(some) if some.count() <= MAX_BROADCAST_IDS else some, same, how)

    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("_id"),
                       F.xxhash64("text").alias("_text"))
    kept = among(rows, dropped, "left_anti")
    repeats = among(kept, repeated, "left_semi").dropDuplicates(["_id", "_text"])
    return among(kept, repeated, "left_anti").unionByName(repeats).select("row.*")
