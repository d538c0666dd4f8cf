"""URL filter: listed hosts, paths and whole URLs, found through a blocked Bloom filter.

An entry like ``example.com/de/`` covers the host, its subdomains and every path
that starts with the entry's; the longest entry that covers a URL decides.  Where
none does, a list of blocked URLs decides, compared in canonical form.  Each URL
yields the few keys that an entry covering it could have.  A Bloom filter of
bounded size, one 64-bit word for each block, drops almost all keys that are not
listed, and a join on the exact keys removes the rest.

Defined cases: a null URL, or one without ``://``, has an empty host and path and
is covered by nothing; repeated rows are judged alike; extra columns are ignored;
an empty list leaves the default verdict; of entries listed twice the lower verdict
in code point order counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postgraph.session import cut_lineage

#: Blocks of the filter, at most: 16 MB to broadcast.  Longer lists pass more keys to the exact join.
MAX_BLOCKS = 1 << 20
_ENTRIES_PER_BLOCK = 5
_PROBES = 4

#: The shortest rule set in use: whole top-level domains and language sections.
LANGUAGE_SECTIONS = (("net/", "block"), ("example.net/en/", "allow"),
                     ("example.com/de/", "block"), ("org/fr/", "allow"))
#: Words between dots and hyphens of a host that sells or tracks instead of informing.
JUNK_WORDS = ("casino", "bets", "pills", "adult", "ads", "spam")
#: Marks of text that machines left behind instead of words; & is escaped in HTML.
_NOISE = r"[*#%$]{3}|(&amp;){3}"
_MARKUP = r"(?s)<script.*?</script>|<style.*?</style>|<[^>]*>"
_TRACKING = r"^(utm_[^=]*|gclid|fbclid|msclkid|mc_eid)(=|$)"
#: Starts the key of a whole URL; no host or path contains it.
_WHOLE = "?"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL, up to its query or fragment."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit("")), F.coalesce(path, F.lit(""))


def canonical_url(url: Column) -> Column:
    """A URL without scheme, user, port, www., closing slash, fragment and tracking; parameters sorted."""
    host, path = split_url(url)
    host = F.regexp_replace(F.regexp_replace(host, r"^.*@|\.?(:[0-9]*)?$", ""), r"^www\.", "")
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(_TRACKING))), "&")
    return F.concat(host, F.regexp_replace(path, "/+$", ""), F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(""))


def junk_urls(pages: DataFrame, words: tuple[str, ...] = JUNK_WORDS, noise: float = 0.15) -> DataFrame:
    """Canonical URLs (url) of junk pages.

    A page is junk if its host is named by one of the words, or if its text has at least
    ``noise`` runs of symbols per word.  Every other spelling of its URL is listed with it,
    whatever the page was when fetched by that spelling.
    """
    host, _ = split_url(F.col("url"))
    text = F.regexp_replace("html", _MARKUP, " ")
    runs = F.regexp_count(text, F.lit(_NOISE))
    noisy = (runs > 0) & (runs >= noise * F.regexp_count(text, F.lit(r"\S+")))
    named = F.arrays_overlap(F.split(host, r"[.:-]"), F.array(*map(F.lit, words)))
    return (pages.where((F.instr("url", "://") > 0) & (named | noisy))
            .select(canonical_url(F.col("url")).alias("url")).distinct())


def _probe(key: Column, blocks: int) -> tuple[Column, Column]:
    """The block of a key and its bits there."""
    bits = F.xxhash64(key, F.lit("bits"))
    mask = F.lit(0).cast("long")
    for i in range(_PROBES):
        place = F.shiftright(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return F.pmod(F.xxhash64(key), F.lit(blocks)), mask


def bloom_filter(entries: DataFrame, blocks: int) -> DataFrame:
    """(block, bits) of the column ``rule``."""
    block, mask = _probe(F.col("rule"), blocks)
    return entries.groupBy(block.alias("block")).agg(F.bit_or(mask).alias("bits"))


def possible_rules(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """The keys of all entries that could cover a URL: host suffixes with path prefixes."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = F.filter(F.array(*map(F.lit, path_lengths)), lambda n: n <= F.length(path))
    return F.flatten(F.transform(suffixes, lambda suffix: F.transform(
        fitting, lambda n: F.concat(suffix, F.substring(path, F.lit(1), n)))))


def judge_urls(pages: DataFrame, rules: DataFrame, blocked: DataFrame | None = None,
               default: str = "allow") -> DataFrame:
    """One row per page: host, path, the rule that decides (or null) and the verdict.

    ``rules`` has the columns ``rule`` (host/path) and ``verdict``; ``blocked`` has
    canonical URLs (``url``) to block where no rule decides.
    """
    rules = rules.where("rule IS NOT NULL").groupBy("rule").agg(F.min("verdict").alias("verdict"))
    # Path prefixes are few in number of lengths, whatever the length of the list.
    lengths = sorted(r[0] for r in rules.select(
        (F.length("rule") - F.instr("rule", "/") + 1).alias("n")).distinct().collect())
    if blocked is not None:
        rules = cut_lineage(rules.union(blocked.where("url IS NOT NULL").distinct().select(
            F.concat(F.lit(_WHOLE), "url"), F.lit("block"))))
    blocks = min(rules.count() // _ENTRIES_PER_BLOCK + 1, MAX_BLOCKS)
    host, path = split_url(F.col("url"))
    split = cut_lineage(pages.select("page_id", host.alias("host"), path.alias("path"),
                                     F.concat(F.lit(_WHOLE), canonical_url(F.col("url"))).alias("whole"))
                        .withColumn("row", F.monotonically_increasing_id()))
    possible = F.array("whole")
    if lengths:
        possible = F.concat(possible, possible_rules(F.col("host"), F.col("path"), lengths))
    keys = split.select("row", F.explode(possible).alias("rule"))
    block, mask = _probe(F.col("rule"), blocks)
    hits = (keys.withColumns({"block": block, "mask": mask})
            .join(F.broadcast(bloom_filter(rules, blocks)), "block")
            .where(F.col("bits").bitwiseAND(F.col("mask")) == F.col("mask"))
            .select("row", "rule"))
    covers = ~F.col("rule").startswith(_WHOLE)
    decided = (hits.join(rules, "rule").groupBy("row")
               .agg(F.max(F.struct(covers.alias("covers"), F.length("rule").alias("n"), "rule", "verdict")).alias("best")))
    return (split.join(decided, "row", "left")
            .select("page_id", "host", "path", F.when(F.col("best.covers"), F.col("best.rule")).alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
