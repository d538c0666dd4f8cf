"""The collector as Structured Streaming jobs.

Every job reads the message log as a stream, judges and flattens each
micro-batch with the same column expressions as the batch jobs, and writes
its outputs with ``foreachBatch``.  Each trigger's output goes to a folder
named by its batch id and is written in overwrite mode, so a trigger that is
replayed after a failure replaces its own output instead of duplicating it;
with the checkpoint, a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postgraph import schemas
from postgraph.operators import graph as G
from postgraph.operators import posts as P
from postgraph.operators.stats import event_hour

BATCH_PARTITION = "batch"
#: What one trigger takes at most, so that a long backlog drains in many bounded steps.
FILES_PER_TRIGGER = 100
OFFSETS_PER_TRIGGER = 5_000_000
#: First and last millisecond of the years 1 to 9999, which a timestamp can hold.
EVENT_TIME_RANGE_MS = (-62_135_596_800_000, 253_402_300_799_999)


def message_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                   options: dict | None = None, max_files_per_trigger: int = FILES_PER_TRIGGER,
                   file_glob: str | None = None) -> DataFrame:
    """The message log as a stream: (kafka_partition, kafka_offset, topic, received_at, value).

    ``fmt='kafka'`` subscribes to a broker (``source`` is the topic and
    ``options`` carry the servers; needs the Spark Kafka connector).  Any
    file format reads a folder or file of stored messages with the declared
    log schema from the folder ``source`` (only files matching ``file_glob``
    when given), at most ``max_files_per_trigger`` at a time, or about as many bytes as
    ``maxBytesPerTrigger`` in ``options`` says instead.  A broker hands over
    ``OFFSETS_PER_TRIGGER`` messages at a time unless ``options`` say otherwise.
    """
    options = dict(options or {})
    if fmt == "kafka":
        options = {"maxOffsetsPerTrigger": OFFSETS_PER_TRIGGER} | options
        raw = (spark.readStream.format("kafka").option("subscribe", source).options(**options).load())
        return raw.select(F.col("partition").alias("kafka_partition"),
                          F.col("offset").alias("kafka_offset"), "topic",
                          F.col("timestamp").alias("received_at"),
                          F.col("value").cast("string").alias("value"))
    if "maxBytesPerTrigger" not in options:
        options = {"maxFilesPerTrigger": max_files_per_trigger} | options
    reader = spark.readStream.schema(schemas.MESSAGE_LOG).format(fmt).options(**options)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.load(source).select(*[f.name for f in schemas.MESSAGE_LOG.fields])


def batch_folder(base: str, batch_id: int) -> str:
    return f"{base}/{BATCH_PARTITION}={batch_id:010d}"


def read_batches(spark: SparkSession, base: str) -> DataFrame:
    """Everything written per trigger under ``base``, without the batch column."""
    return spark.read.parquet(base).drop(BATCH_PARTITION)


def _start(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
           trigger: dict | None, name: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    trig = trigger if trigger is not None else {"availableNow": True}
    return writer.trigger(**trig).start()


def ingest_post_stream(stream: DataFrame, out: str, checkpoint: str, files_per_trigger: int = 2,
                       trigger: dict | None = None) -> StreamingQuery:
    """Append the flat posts of every trigger to ``out/posts``; rejects to ``out/quarantine``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        judged = P.classify_messages(batch).persist()
        try:
            (P.select_post_fields(judged.where("valid"), schemas.POST_COLUMNS)
             .repartition(files_per_trigger)
             .write.mode("overwrite").parquet(batch_folder(f"{out}/posts", batch_id)))
            (judged.where(~F.col("valid")).select("kafka_partition", "kafka_offset", "value", "reason")
             .write.mode("overwrite").parquet(batch_folder(f"{out}/quarantine", batch_id)))
        finally:
            judged.unpersist()

    return _start(stream, handle, checkpoint, trigger, "ingest_post_stream")


def stream_user_graph(stream: DataFrame, out: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Append each trigger's user vertices and mention edges (no cross-trigger dedup)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        flat = P.flatten_posts(batch).persist()
        try:
            names = F.explode(F.concat(F.array("user_name"), "user_mentions")).alias("id")
            flat.select(names).write.mode("overwrite").parquet(
                batch_folder(f"{out}/vertices", batch_id))
            (flat.select(F.explode("user_mentions").alias("src"), F.col("user_name").alias("dst"),
                         *schemas.MENTION_EDGE_COLUMNS[2:])
             .write.mode("overwrite").parquet(batch_folder(f"{out}/edges", batch_id)))
        finally:
            flat.unpersist()

    return _start(stream, handle, checkpoint, trigger, "stream_user_graph")


def stream_hashtag_graph(stream: DataFrame, out: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Append each trigger's hashtags and its tag-pair counts."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        flat = P.flatten_posts(batch).persist()
        try:
            flat.select(F.explode("hashtags").alias("id")).write.mode("overwrite").parquet(
                batch_folder(f"{out}/tags", batch_id))
            G.hashtag_edges(flat).write.mode("overwrite").parquet(
                batch_folder(f"{out}/pairs", batch_id))
        finally:
            flat.unpersist()

    return _start(stream, handle, checkpoint, trigger, "stream_hashtag_graph")


def hashtag_graph_from_store(spark: SparkSession, out: str) -> DataFrame:
    pairs = read_batches(spark, f"{out}/pairs")
    return pairs.groupBy("src", "dst").agg(F.sum("weight").cast("bigint").alias("weight"))


def stream_batch_stats(stream: DataFrame, out: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """One metrics row per trigger: messages, valid, rejected and a sample status id."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        judged = P.classify_messages(batch)
        stats = judged.agg(
            F.count(F.lit(1)).alias("messages"),
            F.count(F.when(F.col("valid"), 1)).alias("valid"),
            F.count(F.when(~F.col("valid"), 1)).alias("rejected"),
            F.min(F.when(F.col("valid"), F.col("msg")["id_str"])).alias("sample_status_id"))
        (stats.where(F.col("messages") > 0)
         .select(F.lit(batch_id).cast("bigint").alias("batch_id"), "*")
         .coalesce(1).write.mode("overwrite").parquet(batch_folder(f"{out}/metrics", batch_id)))

    return _start(stream, handle, checkpoint, trigger, "stream_batch_stats")


def stream_graph_merge(stream: DataFrame, out: str, checkpoint: str, lateness: str = "1 day",
                       trigger: dict | None = None) -> StreamingQuery:
    """Keep per-day weighted mention edges current, each post and edge counted once.

    Redelivered posts are dropped by ``status_id`` and repeated edges by a digest
    of their full value, so the state holds no texts, while they are within ``lateness`` of the newest event time;
    each trigger stores its new (day, src, dst) counts, summed on read by
    :func:`merged_graph`.  Posts dated outside the years 1 to 9999 belong to no
    day and are left out; such a date would also end the wait for late posts.
    """
    flat = (P.flatten_posts(stream)
            .where(F.col("timestamp_ms").between(*EVENT_TIME_RANGE_MS))
            .withColumn("event_time", F.timestamp_millis("timestamp_ms")))
    unique_posts = (flat.withWatermark("event_time", lateness)
                    .dropDuplicatesWithinWatermark(["status_id"]))
    edge = F.struct(*schemas.MENTION_EDGE_COLUMNS)
    edges = (unique_posts.select(F.explode(F.array_distinct("user_mentions")).alias("src"),
                                 F.col("user_name").alias("dst"), *schemas.MENTION_EDGE_COLUMNS[2:], "event_time")
             .where(F.col("src").isNotNull() & (F.col("src") != F.col("dst")))
             .select("src", "dst", "event_time",
                     F.unhex(F.sha2(F.to_json(edge, {"ignoreNullFields": "false"}), 256)).alias("edge_digest"))
             .dropDuplicatesWithinWatermark(["edge_digest"]))

    def handle(batch: DataFrame, batch_id: int) -> None:
        day = F.to_date(F.col("event_time")).alias("day")
        (batch.groupBy(day, "src", "dst").agg(F.count(F.lit(1)).alias("weight"))
         .write.mode("overwrite").parquet(batch_folder(f"{out}/deltas", batch_id)))

    return _start(edges, handle, checkpoint, trigger, "stream_graph_merge")


def merged_graph(spark: SparkSession, out: str) -> DataFrame:
    deltas = read_batches(spark, f"{out}/deltas")
    return deltas.groupBy("day", "src", "dst").agg(F.sum("weight").cast("bigint").alias("weight"))


def top_hashtags(entries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tags of each hour with the most posts, ties by tag."""
    counts = entries.groupBy("hour", "tag").agg(F.count_distinct("status_id").alias("posts"),
                                                F.count_distinct("user_name").alias("authors"))
    rank = F.row_number().over(Window.partitionBy("hour").orderBy(F.col("posts").desc(), "tag"))
    return counts.withColumn("rank", rank).where(F.col("rank") <= k).select("hour", "rank", "tag", "posts", "authors")


def stream_top_hashtags(stream: DataFrame, out: str, checkpoint: str, k: int = 10,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep the most used hashtags of each hour of event time current.

    Each trigger stores who used which tag in which post, and lists the hours it
    touched again from all that is stored of them.  So repeated and late messages of
    any age count right.  :func:`current_top_hashtags` reads the newest list of each hour.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tags = F.explode(F.array_distinct("hashtags")).alias("tag")
        (P.flatten_posts(batch).select(event_hour().alias("hour"), tags, "status_id", "user_name")
         .where("hour IS NOT NULL AND tag IS NOT NULL").distinct()
         .write.mode("overwrite").parquet(batch_folder(f"{out}/entries", batch_id)))
        hours = spark.read.parquet(batch_folder(f"{out}/entries", batch_id)).select("hour").distinct()
        # Comparing with a short list of hours lets the scan skip what lies outside of them.
        touched = F.col("hour").isin([row.hour for row in hours.collect()])
        (top_hashtags(read_batches(spark, f"{out}/entries").where(touched), k)
         .write.mode("overwrite").parquet(batch_folder(f"{out}/lists", batch_id)))

    return _start(stream, handle, checkpoint, trigger, "stream_top_hashtags")


def current_top_hashtags(spark: SparkSession, out: str) -> DataFrame:
    lists = spark.read.parquet(f"{out}/lists")
    newest = F.max(BATCH_PARTITION).over(Window.partitionBy("hour"))
    return (lists.withColumn("newest", newest).where(F.col("newest") == F.col(BATCH_PARTITION))
            .select("hour", "rank", "tag", "posts", "authors"))
