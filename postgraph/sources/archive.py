"""The older collector's text archive: reading, typing, quarantining and compacting.

Each post was written as 10 fields joined by two tabs, lists joined by
commas, nothing escaped.  A line is a record only when it splits into exactly
10 fields with an integer time and a True/False repost flag; everything else
(empty lines, pieces of texts that held a newline, lines with extra fields)
goes to quarantine with its file and line number.
"""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postgraph import schemas
from postgraph.functions.messages import is_integer_text
from postgraph.operators.ordering import number_rows
from postgraph.session import cut_lineage

FIELD_SEPARATOR = "\t\t"
NULL_MARKER = "None"


#: Blocks of files whose first line numbers may be broadcast to the lines.
MAX_BROADCAST_BLOCKS = 100_000


def _below(prefix: str) -> Column:
    """The scanned file's path below an absolute prefix, without escapes."""
    # A plus is itself in a path, but a space to url_decode.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    folder = urlsplit(prefix).path if "://" in prefix else prefix
    start = f"/{folder.strip('/')}/".replace("//", "/")
    return F.substring(path, F.locate(start, path) + len(start), F.length(path))


def read_archive_files(spark: SparkSession, prefix: str) -> DataFrame:
    """Every line of the ``part-`` files under ``prefix``, as (source_file, line_no, line).

    Files of any size are read: a large one is split into blocks that different tasks
    read, and a line's number is its place in its block plus the lines of the file's
    earlier blocks.  Only a newline ends a line.  Files whose names start with ``.`` or
    ``_`` are skipped.
    """
    # Row ids are consecutive within a block, because one task reads it from start to end.
    lines = cut_lineage(
        spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*part-*")
        .option("lineSep", "\n").text(prefix)
        .select(_below(prefix).alias("source_file"), F.col("_metadata.file_block_start").alias("block"),
                F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"))
        ).where(~F.element_at(F.split("source_file", "/"), -1).rlike("^[._]"))
    earlier = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = cut_lineage(
        lines.groupBy("source_file", "block").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
        .select("source_file", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift")))
    if blocks.count() <= MAX_BROADCAST_BLOCKS:
        blocks = F.broadcast(blocks)
    return lines.join(blocks, ["source_file", "block"]).select(
        "source_file", (F.col("id") + F.col("shift")).alias("line_no"), "line")


def _fields(line: Column) -> Column:
    return F.split(line, FIELD_SEPARATOR, -1)


def _is_record(fields: Column) -> Column:
    return ((F.size(fields) == 10)
            & F.coalesce(is_integer_text(F.get(fields, 2)), F.lit(False))
            & F.get(fields, 4).isin("True", "False"))


def _list(field: Column, none_is_null: bool) -> Column:
    items = F.split(field, ",", -1)
    if none_is_null:
        return F.when(field != NULL_MARKER, items)
    return F.when(field == "", F.array().cast("array<string>")).otherwise(items)


def parse_archive_lines(lines: DataFrame) -> DataFrame:
    """Type every line; adds ``is_record`` and the 10 post columns (NULL for rejects)."""
    f = F.col("_f")
    typed = {
        "user_name": F.get(f, 0),
        "location": F.when(F.get(f, 1) != NULL_MARKER, F.get(f, 1)),
        "timestamp_ms": F.get(f, 2).try_cast("bigint"),
        "tweet_id": F.get(f, 3),
        "retweet": F.get(f, 4) == "True",
        "text": F.get(f, 5),
        "language": F.get(f, 6),
        "user_mentions": _list(F.get(f, 7), False),
        "hashtags": _list(F.get(f, 8), True),
        "urls": _list(F.get(f, 9), True),
    }
    staged = lines.withColumn("_f", _fields(F.col("line")))
    ok = _is_record(f)
    return staged.select("*", ok.alias("is_record"),
                         *[F.when(ok, c).alias(n) for n, c in typed.items()]).drop("_f")


def archive_posts(lines: DataFrame) -> DataFrame:
    """The typed posts of the record lines (a line written twice gives two rows)."""
    return parse_archive_lines(lines).where("is_record").select(*schemas.ARCHIVE_POST_COLUMNS)


def archive_rejects(lines: DataFrame) -> DataFrame:
    return parse_archive_lines(lines).where(~F.col("is_record")).select(
        "source_file", "line_no", "line")


def ingest_archive(lines: DataFrame, out: str) -> DataFrame:
    """Store typed posts under ``out/posts`` and rejected lines under ``out/quarantine``."""
    spark = lines.sparkSession
    parsed = parse_archive_lines(lines)
    parsed.where("is_record").select(*schemas.ARCHIVE_POST_COLUMNS) \
        .write.mode("overwrite").parquet(f"{out}/posts")
    parsed.where(~F.col("is_record")).select("source_file", "line_no", "line") \
        .write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/posts")


def compact_archive(lines: DataFrame, dst: str, files: int = 12) -> DataFrame:
    """Rewrite the lines as exactly ``files`` Parquet files (fewer only for fewer lines).

    Lines are numbered in the order of their files and dealt out in turn, so no
    file stays empty.
    """
    numbered = number_rows(lines, [F.col("source_file"), F.col("line_no")], name="_n")
    (numbered.repartitionById(files, (F.col("_n") % files).cast("int")).drop("_n")
     .write.mode("overwrite").parquet(dst))
    return lines.sparkSession.read.parquet(dst)
