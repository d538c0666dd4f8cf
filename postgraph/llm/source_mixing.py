"""Mix sources to target weights by Pareto order sampling.

Each source gets a share of all words by its weight, but at most ``MAX_COPIES``
times its own size; what it cannot fill goes to the others by weight.  A source wants
copies of its documents in proportion to a preference, by default half as many of short
ones, and what the limit of copies cuts off goes to its other documents.  The whole copies
of a document are certain, and the rest is its chance of one more.  Documents are ranked by random odds divided by
inclusion odds, and the lowest ranks are taken until the target is met, which
fixes the size of the sample while every document keeps its own chance.  A few documents
taken or put back out of turn close the gap, which matters where documents are large.

The last rank taken is found by a histogram of ranks and one sorted histogram bin
for each source, so no task sorts a source.  Decisions then need one small table
of sources and no shuffle of texts.

Defined cases: null text has no words and null source is a source, ordered last;
repeated rows are taken alike; a source without words gets nothing; ties in rank are
taken together; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postgraph.session import cut_lineage

MAX_COPIES = 3
#: Documents that a source takes or puts back out of turn to come near its target, at most.
FILL_ROUNDS = 12
#: Histogram bins of ranks: the bin that holds the last rank taken is sorted by one task.
RANK_BINS = 1 << 16
#: How much a document is wanted within its source: texts under 50 words have little context to learn from.
PREFERENCE = "IF(size < 50, 0.5D, 1.0D)"
#: Sources whose table may be broadcast to the documents; more are joined by shuffle.
MAX_BROADCAST_SOURCES = 100_000


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """(source, source_size, target): weights repeat over the sources in code point order.

    Sources are filled in the order in which they reach their limit; the first one
    that its share of the remaining words does not fill sets the level for the rest.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*map(F.lit, weights))
    limits = (sources
              .withColumn("weight", F.element_at(cycle, (F.row_number().over(by_name) - 1) % len(weights) + 1))
              .withColumn("limit", MAX_COPIES * F.col("source_size"))
              .withColumn("full_at", F.col("limit") / F.col("weight")))
    filled = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.sum("limit").over(filled) + F.col("limit"))
             / (F.sum("weight").over(everything) - F.sum("weight").over(filled) + F.col("weight")))
    levels = limits.withColumn("level", level)
    common = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "source", "level"))).over(everything)
    return levels.select("source", "source_size",
                         F.least(F.col("limit").cast("double"), common["level"] * F.col("weight")).alias("target"))


def _rank(copies: Column, seed: int) -> Column:
    """Random odds over inclusion odds, mapped to 0..1; documents without a chance rank 1."""
    u = (F.pmod(F.xxhash64("doc_id", "source", "size", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    chance = copies - F.floor(copies)
    # a / (a + b) orders like a / b, where a = u (1 - chance) and b = (1 - u) chance.
    return F.when(chance <= 0, F.lit(1.0)).otherwise(
        u * (1 - chance) / (u * (1 - chance) + (1 - u) * chance))


def _copies(preference: str) -> Column:
    """Copies wanted of a document, by its preference and the scale of its source."""
    wanted = F.round(F.col("scale") * F.expr(preference), 9)
    return F.least(F.coalesce(wanted, F.lit(0.0)), F.lit(float(MAX_COPIES)))


def _scales(sized: DataFrame, targets: DataFrame, preference: str) -> DataFrame:
    """(s, scale): copies per unit of preference with which a source meets its target.

    Documents that are wanted most reach the limit of copies first; the first level
    of preference that does not reach it sets the scale.
    """
    levels = (_with_source(sized, targets).groupBy("source", F.expr(preference).cast("double").alias("p"))
              .agg(F.sum("size").alias("n"), F.first("target").alias("target")).where("p > 0 AND n > 0"))
    source = Window.partitionBy("source")
    so_far = source.orderBy(F.col("p").desc())
    full = MAX_COPIES * (F.sum("n").over(so_far) - F.col("n"))
    wanted = F.col("p") * F.col("n")
    rest = F.sum(wanted).over(source) - F.sum(wanted).over(so_far) + wanted
    scaled = levels.withColumn("scale", (F.col("target") - full) / rest)
    first_unfilled = F.max(F.when(F.col("scale") * F.col("p") <= MAX_COPIES, F.struct("p", "scale")))["scale"]
    return scaled.groupBy(F.col("source").alias("s")).agg(
        F.coalesce(first_unfilled, MAX_COPIES / F.min("p")).alias("scale"))


def plan_mix(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3), preference: str = PREFERENCE,
             seed: int = 17) -> DataFrame:
    """One row per source: its target and the last rank that gets one more copy.

    ``sized`` has doc_id, source and size.  ``preference`` is SQL over its columns,
    at least 0 and of few different values: documents with twice the value are wanted twice as often.
    """
    targets = cut_lineage(source_targets(sized, weights))
    targets = cut_lineage(targets.join(_scales(sized, targets, preference),
                                       F.col("source").eqNullSafe(F.col("s")), "left").drop("s"))
    ranked = (_with_source(sized, targets).withColumn("copies", _copies(preference))
              .withColumn("rank", _rank(F.col("copies"), seed))
              .withColumn("bin", F.floor(F.col("rank") * RANK_BINS)))
    bins = ranked.groupBy("source", "bin").agg(
        F.sum(F.when(F.col("rank") < 1, F.col("size")).otherwise(0)).alias("n"),
        F.sum(F.floor("copies") * F.col("size")).alias("certain"), F.first("target").alias("target"))
    source = Window.partitionBy("source")
    missing = F.col("target") - F.sum("certain").over(source)
    before = F.sum("n").over(source.orderBy("bin")) - F.col("n")
    bins = bins.select("source", "bin", "n", missing.alias("missing"), before.alias("before"))
    last_bin = cut_lineage(bins.where("before < missing AND n > 0").groupBy("source").agg(
        F.max(F.struct("bin", "missing", "before")).alias("last")).select("source", "last.*"))
    inside = ranked.select("source", "bin", "rank", "size").join(
        last_bin.withColumnRenamed("source", "s").withColumnRenamed("bin", "b"),
        F.col("source").eqNullSafe(F.col("s")) & (F.col("bin") == F.col("b")))
    so_far = F.col("before") + F.sum("size").over(source.orderBy("rank"))
    fits = F.col("so_far") <= F.col("missing")
    last_rank = cut_lineage(
        inside.withColumn("so_far", so_far).groupBy("source")
        .agg(F.coalesce(F.max(F.when(fits, F.col("rank"))), F.first("bin") / RANK_BINS - 1e-15).alias("last_rank"),
             (F.first("missing") - F.coalesce(F.max(F.when(fits, F.col("so_far"))), F.first("before"))).alias("gap")))
    filled = _fill_gaps(ranked.drop("target"), last_rank)
    return (targets.join(filled.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left")
            .select("source", "source_size", "scale", "target",
                    F.coalesce("last_rank", F.lit(-1.0)).alias("last_rank"),
                    F.coalesce("exchanged", F.array().cast("array<double>")).alias("exchanged")))


def _once_more() -> Column:
    """Whether a document gives one more copy: by its rank, unless it was exchanged."""
    return (F.col("rank") <= F.col("last_rank")) != F.array_contains("exchanged", F.col("rank"))


def _fill_gaps(ranked: DataFrame, last_rank: DataFrame) -> DataFrame:
    """(source, last_rank, exchanged): documents taken or put back out of turn to meet each target.

    The next document in rank would exceed the target.  So in each round a source takes or
    puts back the one document that brings it closest, until none brings it closer.
    """
    filled = last_rank.withColumn("exchanged", F.array().cast("array<double>"))
    for _ in range(FILL_ROUNDS):
        left = F.col("gap") - F.when(_once_more(), -F.col("size")).otherwise(F.col("size"))
        found = cut_lineage(
            _with_source(ranked, filled).where("rank < 1").withColumn("left", left).where("abs(left) < abs(gap)")
            .groupBy("source").agg(F.min(F.struct(F.abs("left").alias("off"), "rank", "left")).alias("next"))
            .select(F.col("source").alias("s"), "next"))
        if found.isEmpty():
            break
        rank = F.array("next.rank")
        exchanged = F.array_union(F.array_except("exchanged", rank), F.array_except(rank, "exchanged"))
        filled = cut_lineage(filled.join(found, F.col("source").eqNullSafe(F.col("s")), "left").select(
            "source", "last_rank", F.coalesce("next.left", "gap").alias("gap"),
            F.when(F.col("next").isNull(), F.col("exchanged")).otherwise(exchanged).alias("exchanged")))
    return filled.drop("gap")


def _with_source(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the columns of each document's source; texts stay where they are if sources are few."""
    sources = sources.withColumnRenamed("source", "_source")
    if sources.count() <= MAX_BROADCAST_SOURCES:
        sources = F.broadcast(sources)
    return docs.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def _decide(sized: DataFrame, plan: DataFrame, preference: str, seed: int) -> DataFrame:
    copies, rank = _copies(preference), _rank(_copies(preference), seed)
    return (_with_source(sized, plan).withColumn("rank", rank)
            .withColumn("copies", (F.floor(copies) + _once_more().cast("int")).cast("int")))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), preference: str = PREFERENCE,
                seed: int = 17) -> DataFrame:
    """One row per document: its size, its source's size and target, and the words taken of it."""
    sized = cut_lineage(docs.select("doc_id", "source", word_count().alias("size")))
    plan = cut_lineage(plan_mix(sized, weights, preference, seed))
    return _decide(sized, plan, preference, seed).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def take_mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), preference: str = PREFERENCE,
             seed: int = 17) -> DataFrame:
    """The mixed documents themselves, each row as often as it was taken."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "source", word_count().alias("size"))
    plan = cut_lineage(plan_mix(cut_lineage(rows.select("doc_id", "source", "size")), weights, preference, seed))
    return (_decide(rows, plan, preference, seed).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))
