"""The streaming collector jobs run over the stored message log until it is drained."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from postgraph.session import run_folder
from postgraph.sources import tables
from postgraph.streaming import collector as C

#: Stored bytes that one trigger of the collector takes (one file at least).  A trigger's posts go to a few
#: files, so this bounds what the task behind each of them has to read.
BYTES_PER_TRIGGER = 256 << 20


def log_stream(spark: SparkSession, root: str, options: dict | None = None) -> DataFrame:
    """The stored message log as a stream: a folder of files, or a single file."""
    path = tables.table_path(root, "post_messages")
    if "://" not in path and os.path.isfile(path):
        folder, name = os.path.split(path)
        return C.message_stream(spark, folder, options=options, file_glob=name)
    return C.message_stream(spark, path, options=options)


def _run(spark: SparkSession, root: str, job: str, start, out: str | None, options: dict | None = None):
    out = out or run_folder(spark, job)
    stream = log_stream(spark, root, options)
    query = start(stream, f"{out}/store", f"{out}/checkpoint")
    query.awaitTermination()
    return f"{out}/store"


def ingest_post_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    store = _run(spark, root, "ingest_post_stream", C.ingest_post_stream, out,
                 {"maxBytesPerTrigger": BYTES_PER_TRIGGER})
    return C.read_batches(spark, f"{store}/posts")


def stream_user_graph(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    store = _run(spark, root, "stream_user_graph", C.stream_user_graph, out)
    return C.read_batches(spark, f"{store}/edges")


def stream_hashtag_graph(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    store = _run(spark, root, "stream_hashtag_graph", C.stream_hashtag_graph, out)
    return C.hashtag_graph_from_store(spark, store)


def stream_batch_stats(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    store = _run(spark, root, "stream_batch_stats", C.stream_batch_stats, out)
    return C.read_batches(spark, f"{store}/metrics")


def stream_graph_merge(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    store = _run(spark, root, "stream_graph_merge", C.stream_graph_merge, out)
    return C.merged_graph(spark, store)


def stream_top_hashtags(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    store = _run(spark, root, "stream_top_hashtags", C.stream_top_hashtags, out)
    return C.current_top_hashtags(spark, store)
