"""Posts as delimited text files that read back to exactly the same rows.

Every field is written as text, quoted, with quotes escaped, so tab runs,
quotes and commas survive.  Lists are written as JSON arrays.  Line breaks are
written as ``\\n`` and ``\\r`` and a backslash as ``\\s``, so each row is one line
and many tasks can read one file.  NULL is the bare marker ``\\N``, so NULL, the
empty string, the text ``\\N``, ``[]`` and a NULL list all stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postgraph import schemas

NULL_MARKER = "\\N"

# What stands for a character in a field.  The backslash comes first when writing and last when reading.
ESCAPES = [("\\", "\\s"), ("\n", "\\n"), ("\r", "\\r")]

# Spark's own NULL marker must never match an encoded field; a dash never
# follows a backslash there.
NEVER_A_FIELD = "\\-"

CSV_OPTIONS = {
    "sep": "\t",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "emptyValue": "",
    "nullValue": NEVER_A_FIELD,
    "header": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _encode(c: Column, data_type: T.DataType) -> Column:
    text = F.to_json(c) if isinstance(data_type, T.ArrayType) else c.cast("string")
    for plain, escaped in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return F.coalesce(text, F.lit(NULL_MARKER))


def _decode(c: Column, data_type: T.DataType) -> Column:
    text = F.when(c != NULL_MARKER, c)
    for plain, escaped in reversed(ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    if isinstance(data_type, T.ArrayType):
        return F.from_json(text, data_type)
    return text.cast(data_type)


def write_post_rows(posts: DataFrame, path: str, files: int = 2) -> None:
    """Write ``files`` text files of quoted, tab-separated post rows."""
    cols = [_encode(F.col(f.name), f.dataType).alias(f.name) for f in schemas.POST.fields]
    posts.select(*cols).repartition(files).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_post_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read files written by :func:`write_post_rows` back with the declared schema."""
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schemas.POST.fields])
    raw = spark.read.schema(text_schema).options(**CSV_OPTIONS).csv(path)
    return raw.select(*[_decode(F.col(f.name), f.dataType).alias(f.name) for f in schemas.POST.fields])
