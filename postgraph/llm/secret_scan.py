"""Secret scan: strong matches by pattern, weak ones only where their counterparts are near.

Assignments to password-like names, cloud access identifiers and long hexadecimal
strings are reported wherever they occur.  A random-looking string or a network
address alone is no secret.  But a key has several parts, so such a weak candidate
is reported if a part that completes it lies within ``SCOPE`` characters: a random
string next to an access identifier, an address next to an assigned secret or an
identifier.  Parts are linked by a join on scope-sized intervals of each text.

Defined cases: null and empty texts have no spans; repeated rows are scanned alike;
overlapping kinds are all reported; positions count characters (code points), end
exclusive; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postgraph.session import cut_lineage

#: Characters between the parts of one credential, at most.
SCOPE = 256

_ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
           r"""([A-Za-z0-9+/_.=-]+)""")
#: Strong kinds in the order in which they are reported: pattern, group that must be long enough, its length.
STRONG = {
    "assign": (_ASSIGN, 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Weak kinds: pattern, and the strong kinds that complete them.
WEAK = {
    "key": (r"(?<![A-Za-z0-9+/=_-])(?=[a-z+/]*[A-Z0-9])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{32,}={0,2}",
            ("access",)),
    "endpoint": (r"""[a-z]{2,12}://[^\s"'<>|]+""", ("assign", "access")),
}

_SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _spans(text: Column, found: Column, groups: Column, pattern: str, kind: str, rank: int,
           least: int) -> Column:
    """Positions of all matches, from the lengths of the matches and of the text between them."""
    between = F.transform(F.split(text, pattern, -1), lambda part: F.length(part))
    pieces = F.arrays_zip(between.alias("gap"), F.transform(found, lambda m: F.length(m)).alias("size"),
                          F.transform(groups, lambda m: F.length(m)).alias("inner"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(state: Column, piece: Column) -> Column:
        begin = state["at"] + piece["gap"]
        end = begin + F.coalesce(piece["size"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(piece["inner"] >= least, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    return F.when(F.size(found) > 0, F.aggregate(pieces, start, add)["spans"]).otherwise(
        F.array().cast(_SPANS))


def _find(docs: DataFrame) -> DataFrame:
    """Each document with its strong and weak spans."""
    kinds = {**STRONG, **{kind: (pattern, 0, 1) for kind, (pattern, _) in WEAK.items()}}
    text = F.coalesce("text", F.lit(""))
    matched = docs.select("doc_id", text.alias("text"), *(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias(kind)
        for kind, (pattern, _, _) in kinds.items()))

    def spans(names) -> Column:
        parts = []
        for kind in names:
            pattern, group, least = kinds[kind]
            inner = F.regexp_extract_all("text", F.lit(pattern), F.lit(group)) if group else F.col(kind)
            parts.append(_spans(F.col("text"), F.col(kind), inner, pattern, kind, list(kinds).index(kind), least))
        return F.concat(*parts)

    return matched.select("doc_id", spans(STRONG).alias("strong"), spans(WEAK).alias("weak"))


def _linked(found: DataFrame, scope: int) -> DataFrame:
    """(row, linked): weak spans with a completing part in scope.

    Each part is entered in all intervals that it touches, and a strong one also in
    both neighbours, so a weak part meets only what is near it in its own text.
    """
    weak = (found.select("row", F.explode("weak").alias("weak"))
            .withColumn("interval", F.explode(F.sequence(F.expr(f"weak.start div {scope}"),
                                                         F.expr(f"weak.end div {scope}")))))
    strong = (found.where(F.size("weak") > 0).select("row", F.explode("strong").alias("strong"))
              .withColumn("interval", F.explode(F.sequence(F.expr(f"strong.start div {scope} - 1"),
                                                           F.expr(f"strong.end div {scope} + 1")))))
    completes = F.lit(False)
    for kind, (_, partners) in WEAK.items():
        completes = completes | ((F.col("weak.kind") == kind) & F.col("strong.kind").isin(*partners))
    near = ((F.col("weak.start") - F.col("strong.end") <= scope)
            & (F.col("strong.start") - F.col("weak.end") <= scope))
    apart = (F.col("weak.start") >= F.col("strong.end")) | (F.col("strong.start") >= F.col("weak.end"))
    return (weak.join(strong, ["row", "interval"]).where(completes & near & apart)
            .groupBy("row").agg(F.collect_set("weak").alias("linked")))


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end by start, then kind."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """One row per document: counts of strong kinds, their digest, and all reported spans."""
    found = cut_lineage(_find(docs).withColumn("row", F.monotonically_increasing_id()))
    counts = [F.expr(f"size(filter(strong, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}")
              for kind in STRONG]
    return (found.join(_linked(found, scope), "row", "left")
            .select("doc_id", *counts, F.sha2(_listed(F.col("strong")), 256).alias("base_sha256"),
                    _listed(F.concat("strong", F.coalesce("linked", F.array().cast(_SPANS)))).alias("spans")))
