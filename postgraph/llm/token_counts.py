"""Token counts that follow edits without encoding a document again.

A text is cut into segments at white space after a word, where its tokens are
independent, and a tree keeps the sums of their lengths and token counts.  An edit
encodes only the segments it touches, with the neighbours whose border it may have
changed, and updates the sums above them.

Defined cases: null and empty texts have no tokens; a text without white space is
one segment; equal texts count alike; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

#: Characters of a segment, at least, where white space allows.
SEGMENT_CHARACTERS = 256
#: How the tokenizer cuts text before merging: no piece has white space after its first word.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_WORD_END = re.compile(r"\S(?=[ \n])")

#: Personal data and keys that are replaced before training.
REDACTIONS = {
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+": "[mail]",
    r"\b\d{1,3}(?:\.\d{1,3}){3}\b": "[address]",
    r"\b\d(?:[ -]?\d){12,18}\b": "[number]",
    r"\b(?:AKIA[A-Z0-9]{16,}|[0-9a-f]{24,})\b": "[key]",
}


class TokenTree:
    """Segments of a text under a binary tree of (characters, tokens) sums."""

    def __init__(self, text: str, count: Callable[[str], int], segment: int = SEGMENT_CHARACTERS):
        self.count = count
        self.segment = segment
        self.encoded = 0
        self.parts = self._cut(text)
        self._build([self._measure(part) for part in self.parts])

    def _cut(self, text: str) -> list[str]:
        cuts = [0]
        while (found := _WORD_END.search(text, cuts[-1] + self.segment)) is not None:
            cuts.append(found.end())
        return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]

    def _build(self, leaves: list[tuple[int, int]]) -> None:
        self.size = 1 << (len(leaves) - 1).bit_length()
        self.sums = [(0, 0)] * self.size + leaves + [(0, 0)] * (self.size - len(leaves))
        for node in range(self.size - 1, 0, -1):
            self._add_up(node)

    def _measure(self, part: str) -> tuple[int, int]:
        self.encoded += len(part)
        return len(part), self.count(part)

    def _add_up(self, node: int) -> None:
        (a, b), (c, d) = self.sums[2 * node:2 * node + 2]
        self.sums[node] = a + c, b + d

    @property
    def tokens(self) -> int:
        return self.sums[1][1]

    def text(self) -> str:
        return "".join(self.parts)

    def _segment_at(self, position: int) -> tuple[int, int]:
        """The segment that holds the character at a position, and where it starts."""
        node, start = 1, 0
        while node < self.size:
            node *= 2
            if position >= start + self.sums[node][0]:
                start += self.sums[node][0]
                node += 1
        return node - self.size, start

    def _set(self, i: int, part: str) -> None:
        self.parts[i] = part
        node = self.size + i
        self.sums[node] = self._measure(part) if part else (0, 0)
        while node := node // 2:
            self._add_up(node)

    def replace(self, start: int, end: int, new: str) -> None:
        """Replace the characters from ``start`` to ``end`` (exclusive)."""
        total = self.sums[1][0]
        if not 0 <= start <= end <= total:
            raise IndexError((start, end))
        if not total:
            self._put(0, len(self.parts) - 1, new)
            return
        # One character of context on each side keeps the outer borders as they are.
        first, offset = self._segment_at(max(start - 1, 0))
        last, _ = self._segment_at(min(end, total - 1))
        region = "".join(self.parts[first:last + 1])
        self._put(first, last, region[:start - offset] + new + region[end - offset:])

    def _put(self, first: int, last: int, region: str) -> None:
        """Cut a region again and put it in the place of the segments from ``first`` to ``last``."""
        parts = self._cut(region)
        places = last + 1 - first
        if len(parts) <= places:
            for i, part in enumerate(parts + [""] * (places - len(parts)), first):
                if part or self.parts[i]:
                    self._set(i, part)
            return
        leaves = self.sums[self.size:self.size + len(self.parts)]
        leaves[first:last + 1] = map(self._measure, parts)
        self.parts[first:last + 1] = parts
        self._build(leaves)


@lru_cache(maxsize=2)
def token_counter(ranks_file: str) -> Callable[[str], int]:
    """Counts tokens under a file of byte-pair ranks; one for each worker process."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


def edits(text: str, replacements: Iterable[tuple[re.Pattern, str]]) -> list[tuple[int, int, str]]:
    """Non-overlapping replacements in the order of the text."""
    found = sorted((m.start(), m.end(), new) for pattern, new in replacements for m in pattern.finditer(text))
    kept, reach = [], 0
    for start, end, new in found:
        if start >= reach:
            kept.append((start, end, new))
            reach = end
    return kept


def join_close_edits(text: str, found: list[tuple[int, int, str]],
                     gap: int = SEGMENT_CHARACTERS) -> Iterator[tuple[int, int, str]]:
    """Edits from the end of the text to its start, those less than ``gap`` characters apart as one.

    They touch the same segments, which would otherwise be encoded again for each of them.
    """
    group: list[tuple[int, int, str]] = []

    def joined() -> tuple[int, int, str]:
        ends = [end for _, end, _ in group]
        between = [text[end:start] for end, (start, _, _) in zip(ends, group[1:])] + [""]
        return group[0][0], ends[-1], "".join(new + kept for (_, _, new), kept in zip(group, between))

    for edit in reversed(found):
        if group and group[-1][0] - edit[1] >= gap:
            group.reverse()
            yield joined()
            group = []
        group.append(edit)
    if group:
        group.reverse()
        yield joined()


_COUNTS = ["n_tokens", "n_edits", "n_tokens_after", "n_segments", "reencoded_chars"]


def count_with_redactions(docs: DataFrame, ranks_file: str, redactions: dict[str, str] | None = None) -> DataFrame:
    """Tokens of every whole text, before and after its redactions, and what these cost to count."""
    patterns = dict(REDACTIONS if redactions is None else redactions)

    @F.arrow_udf(returnType=StructType([StructField(name, LongType()) for name in _COUNTS]))
    def count(column: pa.Array) -> pa.Array:
        compiled = [(re.compile(p), new) for p, new in patterns.items()]
        counter, rows = token_counter(ranks_file), []
        for value in column:
            text = value.as_py() or ""
            tree = TokenTree(text, counter)
            before, first_pass, found = tree.tokens, tree.encoded, edits(text, compiled)
            for edit in join_close_edits(text, found):
                tree.replace(*edit)
            rows.append((before, len(found), tree.tokens, len(tree.parts), tree.encoded - first_pass))
        columns = list(zip(*rows)) or [[] for _ in _COUNTS]
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=_COUNTS)

    return docs.select("doc_id", count("text").alias("counts")).select("doc_id", "counts.*")
