"""Declared schemas of the message JSON and of the tables the jobs produce.

The message schema names only the fields the jobs read, so the JSON parser
skips everything else (``favorite_count``, numeric ``id`` values beyond 2^53,
...).  Ids are always read from their ``id_str`` twins.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
B = T.BooleanType()
L = T.LongType()

ENTITIES = T.StructType([
    T.StructField("user_mentions", T.ArrayType(T.StructType([
        T.StructField("screen_name", S), T.StructField("id_str", S)]))),
    T.StructField("hashtags", T.ArrayType(T.StructType([T.StructField("text", S)]))),
    T.StructField("urls", T.ArrayType(T.StructType([T.StructField("expanded_url", S)]))),
])

EXTENDED = T.StructType([T.StructField("full_text", S), T.StructField("entities", ENTITIES)])

USER = T.StructType([
    T.StructField("id_str", S), T.StructField("screen_name", S), T.StructField("location", S)])

# The part of a post that a repost carries inside ``retweeted_status``.
CONTENT_FIELDS = [
    T.StructField("user", USER),
    T.StructField("id_str", S),
    T.StructField("text", S),
    T.StructField("truncated", B),
    T.StructField("entities", ENTITIES),
    T.StructField("extended_tweet", EXTENDED),
]
CONTENT = T.StructType(CONTENT_FIELDS)

# One broker message.  ``delete`` and ``limit`` mark service notices; as strings
# they hold the raw JSON text of whatever object the notice carries.
MESSAGE = T.StructType(CONTENT_FIELDS + [
    T.StructField("timestamp_ms", S),
    T.StructField("lang", S),
    T.StructField("retweeted_status", CONTENT),
    T.StructField("delete", S),
    T.StructField("limit", S),
])

# Broker message log as stored or streamed.
MESSAGE_LOG = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", L),
    T.StructField("topic", S),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", S),
])

STRINGS = T.ArrayType(S)

POST = T.StructType([
    T.StructField("status_id", S),
    T.StructField("user_id", S),
    T.StructField("user_name", S),
    T.StructField("location", S),
    T.StructField("timestamp_ms", L),
    T.StructField("tweet_id", S),
    T.StructField("retweet", B),
    T.StructField("text", S),
    T.StructField("language", S),
    T.StructField("user_mention_ids", STRINGS),
    T.StructField("user_mentions", STRINGS),
    T.StructField("hashtags", STRINGS),
    T.StructField("urls", STRINGS),
])
POST_COLUMNS = [f.name for f in POST.fields]

MENTION_EDGE_COLUMNS = ["src", "dst", "timestamp_ms", "tweet_id", "retweet", "text",
                        "language", "hashtags", "urls"]

ARCHIVE_POST = T.StructType([
    T.StructField("user_name", S),
    T.StructField("location", S),
    T.StructField("timestamp_ms", L),
    T.StructField("tweet_id", S),
    T.StructField("retweet", B),
    T.StructField("text", S),
    T.StructField("language", S),
    T.StructField("user_mentions", STRINGS),
    T.StructField("hashtags", STRINGS),
    T.StructField("urls", STRINGS),
])
ARCHIVE_POST_COLUMNS = [f.name for f in ARCHIVE_POST.fields]
