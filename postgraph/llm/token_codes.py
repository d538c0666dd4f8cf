"""Token ids as files of directly addressable codes.

Documents are put in ascending doc_id order and their ids written in blocks.  A
block splits each id into 8-bit chunks: the first level holds the low chunk of
every id, the next one the following chunk of those ids that need it, and so on.
Bitmaps tell which ids go on, and a rank directory (ones before every 512th
bit) tells where they go on, so any token is read without decoding its block.

Blocks are rows of a Parquet dataset, which names the documents of each block.
Defined cases: null and empty texts hold the end id alone; documents with one
doc_id stay separate and are ordered by text; an empty table gives no blocks.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postgraph.llm.word_tokens import word_tokens
from postgraph.session import run_folder

#: Tokens in a block, about; a longer document is a block of its own.
BLOCK_TOKENS = 1 << 20

_RANK_BYTES = 64
_MAGIC = b"DAC1"


def encode_ids(ids: np.ndarray) -> bytes:
    """Unsigned 32-bit ids as one block."""
    values, levels = ids.astype(np.uint32), []
    while len(values):
        more = values > 0xFF
        bitmap = np.packbits(more, bitorder="little")
        ones = np.concatenate(([0], np.cumsum(np.bitwise_count(bitmap), dtype=np.uint32)))
        levels.append(struct.pack("<I", len(values)) + ones[:-1:_RANK_BYTES].astype("<u4").tobytes()
                      + bitmap.tobytes() + values.astype(np.uint8).tobytes())
        values = values[more] >> np.uint32(8)
    return _MAGIC + struct.pack("<I", len(levels)) + b"".join(levels)


class TokenBlock:
    """Reads single tokens, ranges or all tokens of an encoded block."""

    def __init__(self, data: bytes):
        if data[:4] != _MAGIC:
            raise ValueError("not a block of token codes")
        self.levels, at = [], 8
        for _ in range(struct.unpack_from("<I", data, 4)[0]):
            n = struct.unpack_from("<I", data, at)[0]
            n_bitmap = (n + 7) // 8
            n_ranks = (n_bitmap + _RANK_BYTES - 1) // _RANK_BYTES
            ranks = np.frombuffer(data, "<u4", n_ranks, at + 4)
            at += 4 + 4 * n_ranks
            bitmap = np.frombuffer(data, np.uint8, n_bitmap, at)
            chunks = np.frombuffer(data, np.uint8, n, at + n_bitmap)
            at += n_bitmap + n
            self.levels.append((ranks, bitmap, chunks))

    def __len__(self) -> int:
        return len(self.levels[0][2]) if self.levels else 0

    def __getitem__(self, position: int) -> int:
        """The token at a position; reads one chunk and one directory entry a level."""
        if not 0 <= position < len(self):
            raise IndexError(position)
        value = shift = 0
        for ranks, bitmap, chunks in self.levels:
            value |= int(chunks[position]) << shift
            byte, bit = divmod(position, 8)
            if not bitmap[byte] >> bit & 1:
                break
            entry = byte // _RANK_BYTES
            position = (int(ranks[entry]) + int(np.bitwise_count(bitmap[entry * _RANK_BYTES:byte]).sum())
                        + (int(bitmap[byte]) & (1 << bit) - 1).bit_count())
            shift += 8
        return value

    def tokens(self) -> np.ndarray:
        """All ids of the block."""
        values = np.empty(0, np.uint32)
        for _, bitmap, chunks in reversed(self.levels):
            level = chunks.astype(np.uint32)
            level[np.unpackbits(bitmap, count=len(chunks), bitorder="little").astype(bool)] |= values << 8
            values = level
        return values


_BLOCK_SCHEMA = pa.schema([("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
                           ("n_tokens", pa.int64()), ("codes", pa.binary())])


def _block(doc_ids: list, parts: list[bytes]) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(parts), "<u4")
    ends = np.cumsum([len(part) // 4 for part in parts])
    return pa.RecordBatch.from_arrays(
        [pa.array([doc_ids], _BLOCK_SCHEMA.types[0]), pa.array([ends], _BLOCK_SCHEMA.types[1]),
         pa.array([len(ids)], pa.int64()), pa.array([encode_ids(ids)], pa.binary())], schema=_BLOCK_SCHEMA)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      block_tokens: int = BLOCK_TOKENS) -> None:
    """Encode every whole text, end it with ``end_id``, and write blocks in doc_id order."""
    end = struct.pack("<I", end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(tokenizer_file)
        doc_ids, parts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                parts.append(words.encode(text.as_py() or "") + end)
                size += len(parts[-1]) // 4
                if size >= block_tokens:
                    yield _block(doc_ids, parts)
                    doc_ids, parts, size = [], [], 0
        if parts:
            yield _block(doc_ids, parts)

    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    (ordered.mapInArrow(encode, "doc_ids array<long>, ends array<long>, n_tokens long, codes binary")
     .withColumn("part", F.spark_partition_id())
     .withColumn("block", F.monotonically_increasing_id())
     .write.option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The blocks with ``start``, the number of tokens in all blocks before.

    Running totals are taken within each written part and over one row for each
    part, so no task sees all blocks.
    """
    blocks = spark.read.parquet(path)
    sizes = blocks.select("part", "block", "n_tokens")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = (sizes.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0)).alias("_part_start")))
    starts = (sizes.join(parts, "part")
              .select("block", (F.col("_part_start") + F.coalesce(
                  F.sum("n_tokens").over(before.partitionBy("part").orderBy("block")), F.lit(0))).alias("start")))
    return blocks.join(starts, "block")


def document_tokens(blocks: DataFrame) -> DataFrame:
    """Place, length and checksum of each document's ids, from decoded blocks."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = TokenBlock(row["codes"]).tokens().astype("<u4").tobytes()
                ends = np.array(row["ends"])
                starts = np.concatenate(([0], ends[:-1]))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array(starts + row["start"]),
                    "n_tokens": pa.array(ends - starts),
                    "ids_crc32": pa.array([zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts, ends)],
                                          pa.int64()),
                })
    return (blocks.select("doc_ids", "ends", "codes", "start")
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def tokenize_to_files(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write the token files of ``docs`` to a new shared folder and read them back."""
    path = f"{run_folder(docs.sparkSession, 'token_codes')}/blocks"
    write_token_files(docs, path, tokenizer_file, end_id)
    return document_tokens(read_token_files(docs.sparkSession, path))
