"""Exact row numbers in a global order, computed without a single-task window.

A window ``row_number()`` over a whole table (or over one of a few keys, such
as a language) sorts every row in one task.  Here the table is sorted with a
range-partitioned sort instead, so each task sorts one slice.  Row ids inside
a sorted slice are consecutive, so a row's position is its id within the
slice plus the size of the earlier slices (of the same key), taken from a
table with one row per (slice, key).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from postgraph.session import cut_lineage


def _sorted_slices(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The rows in order, with consecutive ids (``_mid``) within each sorted slice (``_slice``)."""
    ordered = cut_lineage(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    return ordered.withColumn("_slice", F.shiftright(F.col("_mid"), 33))


def running_total(df: DataFrame, order: Sequence[Column], amount: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all rows that come earlier in ``order``."""
    ordered = _sorted_slices(df, order)

    def earlier(window: WindowSpec, column: str) -> Column:
        total = F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
        return F.coalesce(total, F.lit(0))

    # One row per sorted slice.
    starts = ordered.groupBy("_slice").agg(F.sum(amount).alias("_sum")).select(
        "_slice", earlier(Window.orderBy("_slice"), "_sum").alias("_start"))
    within = earlier(Window.partitionBy("_slice").orderBy("_mid"), amount)
    return (ordered.withColumn("_within", within).join(F.broadcast(starts), "_slice")
            .select(*df.columns, (F.col("_start") + F.col("_within")).alias(name)))


def number_rows(df: DataFrame, order: Sequence[Column], partition_by: Sequence[str] = (),
                name: str = "row_number") -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order`` within ``partition_by``."""
    keys = [F.col(c) for c in partition_by]
    ordered = _sorted_slices(df, [*keys, *order])
    sizes = ordered.groupBy("_slice", *partition_by).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    earlier = Window.partitionBy(*partition_by).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = sizes.select("_slice", *partition_by, "_first",
                          F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    # One row per (sorted slice, key): bounded by the number of slices times keys.
    numbered = ordered.join(F.broadcast(starts), ["_slice", *partition_by])
    position = F.col("_start") + F.col("_mid") - F.col("_first")
    return numbered.select(*df.columns, position.alias(name))
