"""Personal data in texts: strict patterns, and looser ones judged by a model that labels itself.

Strict patterns with checks (``STRICT``) find e-mail addresses, network addresses, card
numbers and phone numbers, and whatever they find is reported.  They miss data that is
written loosely or runs into other digits.  Looser patterns (``LOOSE``) propose such
spans, and no one has labelled those.  So simple labelers vote on each proposal: its
form (check digits, lengths), lists of known prefixes and domains, cue words before it,
and the characters beside it.  Expectation-maximisation estimates how reliable each
labeler is from how they agree, with proposals that a strict span confirms as known
cases.  The resulting probabilities train the final classifier, a logistic regression
on the votes and on the span's shape.

Both fits run on counts of vote and shape patterns: a table of at most a few thousand
rows, whatever the number of documents.

Defined cases: null and empty texts have no spans; repeated rows are scanned alike;
strict spans of different kinds may overlap, but a loose span that touches a strict one
is not reported again; positions count characters (code points), end exclusive; an
empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postgraph.session import cut_lineage

_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Kinds in the order in which they are reported: pattern, and the check in SQL of a match m with its digits d.
STRICT = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "true"),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+", rf"m RLIKE '^{_OCTET}([.]{_OCTET}){{3}}$'"),
    "card": (r"[0-9](?:[\x20-]?[0-9]){12,}+", "length(d) <= 19 AND luhn_check(d)"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", "length(d) BETWEEN 9 AND 15"),
}
#: Looser forms: words for signs in addresses, card numbers beside other digits, phone numbers by groups.
#: Those with a check that never fails for the kind must pass it.
LOOSE = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++\x20?(?:@|[\[({]at[\])}])\x20?[a-z0-9-]++"
             r"(?:\x20?(?:\.|[\[({]dot[\])}])\x20?[a-z0-9-]++)++",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])(?:[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{13,19})(?![0-9])",
    "phone": r"(?<![0-9])(?:\+[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[\x20.-][0-9]{2,4}){1,3}(?![0-9])",
}
LOOSE_CHECKS = {"email": "true", "ip": "true", "card": "luhn_check(d)", "phone": "true"}
#: Votes of each labeler by kind, in SQL over the match m, its digits d and the text before and after it:
#: when it says yes, and when it says no.
LABELERS = {
    "form": {
        "email": ("m RLIKE '(@|[Aa][Tt]).*[A-Za-z]{2,6}$'", "m RLIKE '[0-9-]$'"),
        "ip": (rf"replace(replace(m, '['), ']') RLIKE '^{_OCTET}([.]{_OCTET}){{3}}$'", "true"),
        "card": ("length(d) IN (15, 16)", "true"),
        "phone": ("length(d) BETWEEN 9 AND 15 AND m RLIKE '^[+(]'", "length(d) < 9 OR length(d) > 15"),
    },
    # Common top-level domains, reserved address blocks, card issuers' first digits, calling codes.
    "list": {
        "email": ("lower(m) RLIKE '(com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$'", "false"),
        "ip": ("NOT m RLIKE '^(0|127|255|2[2-4][0-9])[^0-9]'", "true"),
        "card": ("d RLIKE '^(4|5[1-5]|2[2-7]|3[47]|6)'", "true"),
        "phone": (r"m RLIKE '^[+](1|7|20|27|3[0-469]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])'", "NOT m RLIKE '^[+(]'"),
    },
    # Words that announce a kind, in English, German, French and Spanish, and words that announce something else.
    "cue": {
        "email": ("before RLIKE '(?i)(mail|contact|write to|kontakt|correo)[^a-z]*$'", "false"),
        "ip": ("before RLIKE '(?i)(ip|address|host|server|client|adresse)[^a-z]*$'", "before RLIKE '(?i)(version|section)[^a-z]*$'"),
        "card": ("before RLIKE '(?i)(card|visa|mastercard|credit|karte|carte|tarjeta)[^a-z]*$'",
                 "before RLIKE '(?i)(isbn|token|order|invoice|id|key)[^a-z]*$'"),
        "phone": ("before RLIKE '(?i)(phone|tel|call|mobile|fax|telefon|appelez)[^a-z]*$'",
                  "before RLIKE '(?i)(isbn|date|page|order|version|since)[^a-z]*$'"),
    },
    "beside": dict.fromkeys(STRICT, (r"before RLIKE '(^|[\\s:;,(|<])$' AND after RLIKE '^($|[\\s:;,.)|>!?])'",
                                     r"before RLIKE '[A-Za-z0-9_=/\"]$' OR after RLIKE '^[A-Za-z0-9_/]'")),
}
#: Properties of a span that the classifier sees besides the votes.
SHAPE = {"spaced": r"m LIKE '% %'", "grouped": r"m RLIKE '[()-]'", "bracketed": r"m RLIKE '[\\[{]|\\(at'", "long": "length(m) > 24"}

_BEFORE, _AFTER = 40, 2
_SPANS = "array<struct<rank:int,start:int,end:int,kind:string,strict:boolean>>"


# ---------------------------------------------------------------------------
# Proposals


def _matches(text: Column, pattern: str, kind: str, strict: bool) -> Column:
    """All matches with the length of the text since the last one, and what stands beside them."""
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def match(m: Column, i: Column) -> Column:
        gap, rest = F.get(between, i), F.get(between, i + 1)
        return F.struct(F.lit(kind).alias("kind"), F.lit(strict).alias("strict"), i.alias("number"),
                        F.length(gap).alias("gap"), m.alias("m"), F.right(gap, F.lit(_BEFORE)).alias("before"),
                        F.left(rest, F.lit(_AFTER)).alias("after"))

    return F.transform(found, match)


def _placed(found: DataFrame) -> DataFrame:
    """One row per match: row, kind, strict, start, end, its text m, digits d, before and after."""
    earlier = Window.partitionBy("row", "kind", "strict").orderBy("number")
    end = F.sum(F.col("gap") + F.length("m")).over(earlier).cast("int")
    return (found.select("row", F.explode("matches").alias("match")).select("row", "match.*")
            .withColumn("end", end).withColumn("start", F.col("end") - F.length("m"))
            .withColumn("d", F.regexp_replace("m", "[^0-9]", "")).drop("gap", "number"))


def _by_kind(rules: dict[str, str]) -> Column:
    chosen = F.lit(None).cast("boolean")
    for kind, rule in rules.items():
        chosen = F.when(F.col("kind") == kind, F.expr(rule)).otherwise(chosen)
    return F.coalesce(chosen, F.lit(False))


def _touches_strict(*within: str) -> Column:
    """Whether a strict span overlaps this one, from the nearest ones on either side."""
    order = Window.partitionBy(*within).orderBy("start")
    until = F.max(F.when(F.col("strict"), F.col("end"))).over(order.rangeBetween(Window.unboundedPreceding, 0))
    onwards = F.min(F.when(F.col("strict"), F.col("start"))).over(order.rangeBetween(0, Window.unboundedFollowing))
    return F.coalesce(until > F.col("start"), F.lit(False)) | F.coalesce(onwards < F.col("end"), F.lit(False))


def propose(found: DataFrame) -> DataFrame:
    """Strict spans, and loose ones with their votes (-1, 0, 1), shape, and whether they are known."""
    checks = {kind: check for kind, (_, check) in STRICT.items()}
    placed = _placed(found).where((F.col("strict") & _by_kind(checks)) | (~F.col("strict") & _by_kind(LOOSE_CHECKS)))
    votes = [F.when(_by_kind({k: yes for k, (yes, _) in rules.items()}), 1)
             .when(_by_kind({k: no for k, (_, no) in rules.items()}), -1).otherwise(0).alias(f"vote_{name}")
             for name, rules in LABELERS.items()]
    shape = [F.coalesce(F.expr(rule), F.lit(False)).cast("int").alias(f"shape_{name}") for name, rule in SHAPE.items()]
    return placed.select("row", "kind", "strict", "start", "end", *votes, *shape,
                         _touches_strict("row", "kind").alias("known"), _touches_strict("row").alias("covered"))


# ---------------------------------------------------------------------------
# Models over counts of patterns


def estimate_truth(patterns: list[dict], rounds: int = 25) -> list[float]:
    """The probability that each pattern of votes is personal data.

    ``patterns`` have kind, n, known and one vote for each labeler.  Every labeler has
    its own chances of each vote for true and for false proposals of a kind; known
    patterns are true throughout, and the rest start from the majority of votes.
    """
    names = [f"vote_{name}" for name in LABELERS]
    truth = [1.0 if p["known"] else 1 / (1 + math.exp(-2.0 * sum(p[v] for v in names))) for p in patterns]
    for _ in range(rounds):
        weight: dict[tuple, float] = {}
        for p, t in zip(patterns, truth):
            for side, share in ((True, t), (False, 1 - t)):
                for key in [(p["kind"], side), *((p["kind"], side, v, p[v]) for v in names)]:
                    weight[key] = weight.get(key, 0.0) + share * p["n"]

        def log_chance(p: dict, side: bool) -> float:
            total = weight.get((p["kind"], side), 0.0)
            # Before any evidence, a labeler agrees with the truth in three of four votes.
            prior = {True: (0.5, 1.0, 2.5), False: (2.5, 1.0, 0.5)}[side]
            return math.log(total + 1) + sum(
                math.log((weight.get((p["kind"], side, v, p[v]), 0.0) + prior[p[v] + 1]) / (total + 4)) for v in names)

        truth = [1.0 if p["known"] else 1 / (1 + math.exp(min(log_chance(p, False) - log_chance(p, True), 500.0)))
                 for p in patterns]
    return truth


def fit_classifier(patterns: list[dict], truth: list[float], rounds: int = 300, rate: float = 0.5) -> dict[str, float]:
    """Weights of a logistic regression on votes, shape and kind, with the probabilities as labels."""
    inputs = [name for name in (patterns[0] if patterns else {}) if name.startswith(("vote_", "shape_"))]
    rows = [({name: p[name] for name in inputs if p[name]} | {f"kind_{p['kind']}": 1, "always": 1}, math.sqrt(p["n"]), t)
            for p, t in zip(patterns, truth)]
    weights: dict[str, float] = {"always": 0.0}
    total = sum(n for _, n, _ in rows)
    for _ in range(rounds):
        slope: dict[str, float] = {}
        for features, n, t in rows:
            score = sum(weights.get(name, 0.0) * value for name, value in features.items())
            error = n * (t - 1 / (1 + math.exp(-max(min(score, 30.0), -30.0))))
            for name, value in features.items():
                slope[name] = slope.get(name, 0.0) + error * value
        for name, value in slope.items():
            weights[name] = weights.get(name, 0.0) * (1 - 1e-3) + rate * value / total
    return weights


def _score(weights: dict[str, float]) -> Column:
    terms = [F.lit(weights["always"])]
    for name, weight in weights.items():
        if name.startswith("kind_"):
            terms.append(F.when(F.col("kind") == name[5:], weight).otherwise(0.0))
        elif name != "always":
            terms.append(F.col(name) * weight)
    return sum(terms[1:], terms[0])


# ---------------------------------------------------------------------------


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end by kind as listed, then start."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: counts of strict kinds, their digest, and all reported spans."""
    text = F.coalesce("text", F.lit(""))
    patterns = [(pattern, kind, True) for kind, (pattern, _) in STRICT.items()]
    patterns += [(pattern, kind, False) for kind, pattern in LOOSE.items()]
    found = cut_lineage(docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                                    F.concat(*(_matches(text, *pattern) for pattern in patterns)).alias("matches")))
    proposed = cut_lineage(propose(found.where(F.size("matches") > 0)))
    inputs = [name for name in proposed.columns if name.startswith(("vote_", "shape_"))]
    counted = [row.asDict() for row in proposed.where(~F.col("strict")).groupBy("kind", "known", *inputs)
               .agg(F.count(F.lit(1)).alias("n")).orderBy("kind", "known", *inputs).collect()]
    weights = fit_classifier(counted, estimate_truth(counted))

    rank = F.array_position(F.array(*map(F.lit, STRICT)), F.col("kind")).cast("int").alias("rank")
    reported = (proposed.where(F.col("strict") | (~F.col("covered") & (_score(weights) > 0)))
                .groupBy("row").agg(F.collect_list(F.struct(rank, "start", "end", "kind", "strict")).alias("spans")))
    spans = F.coalesce("spans", F.array().cast(_SPANS))
    strict = F.filter(spans, lambda s: s["strict"])

    def count(kind: str) -> Column:
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", "row").join(reported, "row", "left").select(
        "doc_id", *map(count, STRICT), F.sha2(_listed(strict), 256).alias("base_sha256"), _listed(spans).alias("spans"))
