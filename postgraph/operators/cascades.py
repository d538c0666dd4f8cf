"""How reposted posts spread: who wrote them, who passed them on, and how fast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postgraph import schemas
from postgraph.operators import posts as P
from postgraph.session import store

_MINUTE = 60_000


def reposts_with_authors(messages: DataFrame) -> DataFrame:
    """Flat posts of valid reposts, with the ``author`` of the post that each one carries."""
    author = F.col("msg")["retweeted_status"]["user"]["screen_name"]
    valid = P.valid_messages(messages).withColumn("author", author)
    return P.select_post_fields(valid, schemas.POST_COLUMNS, ["author"]).where("retweet AND tweet_id IS NOT NULL")


def half_times(reposts: DataFrame) -> DataFrame:
    """(tweet_id, half_ms): when half of a post's reposts, rounded up, had been made.

    A viral post may have a third of all reposts, so these are counted by minute
    first, and only the minute that holds the middle one is counted by millisecond.
    """
    timed = reposts.where("timestamp_ms IS NOT NULL").select(
        "tweet_id", "timestamp_ms", F.floor(F.col("timestamp_ms") / _MINUTE).alias("minute"))
    post = Window.partitionBy("tweet_id")
    minutes = timed.groupBy("tweet_id", "minute").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(post.orderBy("minute")) - F.col("n")
    middle = (minutes.select("tweet_id", "minute", "n", before.alias("before"),
                             F.ceil(F.sum("n").over(post) / 2).alias("half"))
              .where("before < half AND half <= before + n")
              .select("tweet_id", "minute", (F.col("half") - F.col("before")).alias("place")))
    inside = (timed.groupBy("tweet_id", "minute", "timestamp_ms").agg(F.count(F.lit(1)).alias("n"))
              .join(middle, ["tweet_id", "minute"]))
    reached = inside.withColumn("so_far", F.sum("n").over(post.orderBy("timestamp_ms"))).where("so_far >= place")
    return reached.groupBy("tweet_id").agg(F.min("timestamp_ms").alias("half_ms"))


def repost_cascades(messages: DataFrame) -> DataFrame:
    """One row per reposted post: its author, reposts, distinct reposters, and first, middle and last repost.

    Where messages name different authors, the first in binary order counts.
    """
    found = store(reposts_with_authors(messages))
    authors = found.groupBy("tweet_id").agg(F.min("author").alias("author"))
    reposts = store(found.drop("author").distinct().select("tweet_id", "user_name", "timestamp_ms"))
    spread = reposts.groupBy("tweet_id").agg(
        F.count(F.lit(1)).alias("reposts"), F.count_distinct("user_name").alias("reposters"),
        F.min("timestamp_ms").alias("first_ms"), F.max("timestamp_ms").alias("last_ms"))
    return (spread.join(authors, "tweet_id").join(half_times(reposts), "tweet_id", "left")
            .select("tweet_id", "author", "reposts", "reposters", "first_ms", "half_ms", "last_ms"))
