"""Counts, distributions and histogram data over posts and graph measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postgraph.operators.ordering import running_total
from postgraph.session import cut_lineage

HISTOGRAM_SCHEMA = "bin int, lo double, hi double, count bigint"


def dataset_summary(posts: DataFrame, vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """One row: posts, users, weighted edges, distinct hashtags and posts per user."""
    parts = [
        posts.agg(F.count(F.lit(1)).alias("v")).withColumn("k", F.lit("n_tweets")),
        vertices.agg(F.count(F.lit(1)).alias("v")).withColumn("k", F.lit("n_users")),
        edges.agg(F.count(F.lit(1)).alias("v")).withColumn("k", F.lit("n_edges")),
        posts.select(F.explode("hashtags").alias("h")).agg(F.count_distinct("h").alias("v"))
        .withColumn("k", F.lit("n_hashtags")),
    ]
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    pick = {k: F.max(F.when(F.col("k") == k, F.col("v"))).cast("bigint").alias(k)
            for k in ("n_tweets", "n_users", "n_edges", "n_hashtags")}
    wide = long.agg(*pick.values())
    return wide.withColumn("posts_per_user",
                           F.try_divide(F.col("n_tweets").cast("double"), F.col("n_users")))


def language_distribution(posts: DataFrame, k: int = 20) -> DataFrame:
    """The k most used languages (NULL is a language of its own), ties by code."""
    return (posts.groupBy("language").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("language").asc_nulls_last()).limit(k))


def language_names(distribution: DataFrame, lookup: DataFrame) -> DataFrame:
    """Adds the display name of each code; 'Not available' when the lookup lacks it."""
    names = lookup.select(F.col("code").alias("language"), "name")
    return (distribution.join(names, "language", "left")
            .select("language", "count", F.coalesce("name", F.lit("Not available")).alias("name"))
            .orderBy(F.col("count").desc(), F.col("language").asc_nulls_last()))


def repost_distribution(posts: DataFrame) -> DataFrame:
    return posts.groupBy("retweet").agg(F.count(F.lit(1)).alias("count"))


#: First and last millisecond of the years 1 to 9999.
_TIME_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def event_hour(milliseconds: str = "timestamp_ms") -> Column:
    """Start of the UTC hour of an event time; NULL outside the years 1 to 9999."""
    hour = F.floor(F.col(milliseconds) / 3_600_000) * 3_600_000
    return F.when(F.col(milliseconds).between(*_TIME_RANGE), F.timestamp_millis(hour))


def daily_activity(posts: DataFrame) -> DataFrame:
    """Posts, reposts and distinct authors for each hour of event time."""
    return posts.groupBy(event_hour().alias("hour")).agg(
        F.count(F.lit(1)).alias("posts"), F.count_if("retweet").alias("reposts"),
        F.count_distinct("user_name").alias("authors"))


def post_instance_counts(posts: DataFrame) -> DataFrame:
    """How often each content id occurs (the original and every repost)."""
    return (posts.groupBy("tweet_id").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("tweet_id")))


def trimmed_histogram(values: DataFrame, column: str, lower: float = 0.0, upper: float = 1.0,
                      bins: int = 20) -> DataFrame:
    """Equal-width histogram of the values kept after trimming by rank.

    With the n values sorted descending, 0-based positions
    bround((1 - upper) n) <= i < bround((1 - lower) n) are kept.  The kept
    range [min, max] is cut into ``bins`` equal bins (the maximum falls in the
    last one; a single value v uses [v - 0.5, v + 0.5]).  All bins are
    returned, empty ones with count 0.

    Positions come from running totals over the distinct values, so equal values
    are neither sorted nor sent to one task; without trimming there is no such step.
    """
    spark = values.sparkSession
    counts = (values.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
              .groupBy("x").agg(F.count(F.lit(1)).alias("c")))
    n = counts.agg(F.sum("c")).first()[0] or 0
    lo_i = F.bround(F.lit(1.0 - upper) * F.lit(float(n)), 0)
    hi_i = F.bround(F.lit(1.0 - lower) * F.lit(float(n)), 0)
    first, stop = spark.range(1).select(lo_i, hi_i).first()
    if stop <= first:
        return spark.createDataFrame([], HISTOGRAM_SCHEMA)
    if first <= 0 and stop >= n:
        kept = counts.select("x", F.col("c").alias("k"))
    else:
        # Equal values take the positions from ``i`` to ``i + c``.
        ranked = running_total(counts, [F.col("x").desc()], "c", "i")
        inside = F.least(F.col("i") + F.col("c"), F.lit(stop)) - F.greatest(F.col("i"), F.lit(first))
        kept = cut_lineage(ranked.select("x", inside.cast("bigint").alias("k")).where("k > 0"))
    mn, mx = kept.agg(F.min("x"), F.max("x")).first()
    if mn == mx:
        start, width = mn - 0.5, 1.0 / bins
    else:
        start, width = mn, (mx - mn) / bins
    b = F.least(F.floor((F.col("x") - F.lit(start)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    per_bin = kept.groupBy(b.alias("bin")).agg(F.sum("k").alias("count"))
    edges = spark.range(bins).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(start) + F.col("id") * F.lit(width)).alias("lo"),
        (F.lit(start) + (F.col("id") + 1) * F.lit(width)).alias("hi"))
    return (edges.join(per_bin, "bin", "left")
            .select("bin", "lo", "hi", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
            .orderBy("bin"))


def approx_percentiles(values: DataFrame, column: str, quantiles=(0.5, 0.9, 0.99),
                       accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles (rank error about n / accuracy) as (q, value) rows."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    est = values.agg(F.percentile_approx(column, qs, accuracy).alias("v"))
    return est.select(F.inline(F.arrays_zip(qs.alias("q"), F.col("v").alias("value"))))


def approx_user_counts(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct authors and mentioned users per language (HyperLogLog++)."""
    rows = posts.select("language", "user_name", F.explode_outer("user_mentions").alias("m"))
    return rows.groupBy("language").agg(
        F.approx_count_distinct("user_name", rsd).alias("authors"),
        F.approx_count_distinct("m", rsd).alias("mentioned"))


def empty(spark, schema: str | T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)
