"""Publishing stored messages again as a stream, in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postgraph.operators.ordering import number_rows

REPLAY_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])


# Text formats keep milliseconds only unless told otherwise.
MICROSECONDS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def number_in_arrival_order(messages: DataFrame) -> DataFrame:
    """Add ``seq``, the 0-based position by (received_at, kafka_partition, kafka_offset).

    The numbering is distributed: see :func:`postgraph.operators.ordering.number_rows`.
    """
    order = [F.col("received_at"), F.col("kafka_partition"), F.col("kafka_offset")]
    numbered = number_rows(messages, order, name="seq")
    return numbered.select("seq", *messages.columns)


def publish_messages(messages: DataFrame, path_or_topic: str, fmt: str = "json",
                     options: dict | None = None) -> None:
    """Send every message once, numbered in arrival order.

    ``fmt='kafka'`` writes key = seq and value = the message to a topic (needs
    the Spark Kafka connector); any file format writes a folder offline.
    """
    numbered = number_in_arrival_order(messages)
    if fmt == "kafka":
        (numbered.select(F.col("seq").cast("string").alias("key"), "value")
         .write.format("kafka").options(**(options or {})).option("topic", path_or_topic).save())
        return
    numbered.write.mode("overwrite").format(fmt).options(**MICROSECONDS | (options or {})).save(path_or_topic)


def read_published(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    return spark.read.schema(REPLAY_SCHEMA).options(**MICROSECONDS).format(fmt).load(path)
