"""From broker messages to typed post rows.

One ``from_json`` pass with a declared schema turns each message into a
struct; every later step is a projection or filter over that struct, so the
whole ingestion is a single narrow stage with no Python worker and no
shuffle.  Only :func:`dedup_posts` shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postgraph import schemas
from postgraph.functions import messages as m
from postgraph.session import cut_lineage

REASONS = ("bad_json", "not_a_post", "missing_user", "missing_timestamp", "missing_extended")


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``msg`` (the parsed struct) and ``parsed`` (value is one JSON object).

    The struct is produced by a one-element generator.  As a plain projection,
    the optimizer would substitute ``from_json`` into every filter pushed
    below it and parse each message again; a generated column is computed
    once and later filters read it.
    """
    parts = F.explode(F.array(m.parse_message(F.col("value")))).alias("parts")
    return (messages.select(*messages.columns, parts)
            .withColumn("parsed", m.is_json_object(F.col("value"), F.col("parts")))
            .withColumn("msg", F.when(F.col("parsed"), F.get("parts", F.lit(0))))
            .drop("parts"))


def _reason(value: Column, msg: Column, parsed: Column) -> Column:
    notice = m.has_top_level_key(value, msg, "delete") | m.has_top_level_key(value, msg, "limit")
    return (F.when(~parsed, F.lit("bad_json"))
            .when(notice | msg["id_str"].isNull(), F.lit("not_a_post"))
            .when(msg["user"]["screen_name"].isNull(), F.lit("missing_user"))
            .when(~F.coalesce(m.is_integer_text(msg["timestamp_ms"]), F.lit(False)),
                  F.lit("missing_timestamp"))
            .when(m.missing_extended(msg) | m.missing_extended(m.content(msg)),
                  F.lit("missing_extended")))


def classify_messages(messages: DataFrame) -> DataFrame:
    """Parse and judge every message: adds ``msg``, ``parsed``, ``reason`` and ``valid``."""
    parsed = parse_messages(messages)
    return (parsed.withColumn("reason", _reason(F.col("value"), F.col("msg"), F.col("parsed")))
            .withColumn("valid", F.col("reason").isNull()))


def parse_posts(messages: DataFrame) -> DataFrame:
    """Every message with its broker position and the key fields of its parsed form."""
    msg = F.col("msg")
    content = m.content(msg)
    return parse_messages(messages).select(
        "kafka_partition", "kafka_offset", "parsed",
        msg["id_str"].alias("status_id"),
        m.is_repost(msg).alias("is_repost"),
        msg["truncated"].alias("outer_truncated"),
        content["id_str"].alias("content_id"),
        content["truncated"].alias("content_truncated"))


def split_valid_posts(messages: DataFrame) -> DataFrame:
    """One verdict per message: valid, or the first reason it cannot be used."""
    return classify_messages(messages).select("kafka_partition", "kafka_offset", "valid", "reason")


def valid_messages(messages: DataFrame) -> DataFrame:
    """Parsed messages that can be flattened (column ``msg``)."""
    return classify_messages(messages).where("valid")


def rejected_messages(messages: DataFrame) -> DataFrame:
    """The quarantine: raw messages that cannot be used, with their reason."""
    return (classify_messages(messages).where(~F.col("valid"))
            .select("kafka_partition", "kafka_offset", "value", "reason"))


def _post_fields(msg: Column) -> dict[str, Column]:
    content = m.content(msg)
    outer_entities = m.entities(msg)
    content_entities = m.entities(content)
    return {
        "status_id": msg["id_str"],
        "user_id": msg["user"]["id_str"],
        "user_name": msg["user"]["screen_name"],
        "location": msg["user"]["location"],
        "timestamp_ms": msg["timestamp_ms"].try_cast("bigint"),
        "tweet_id": content["id_str"],
        "retweet": m.is_repost(msg),
        "text": m.full_text(content),
        "language": msg["lang"],
        "user_mention_ids": m.listed(outer_entities["user_mentions"], "id_str"),
        "user_mentions": m.listed(outer_entities["user_mentions"], "screen_name"),
        "hashtags": m.listed_or_null(content_entities["hashtags"], "text"),
        "urls": m.listed_or_null(content_entities["urls"], "expanded_url"),
    }


def select_post_fields(valid: DataFrame, names: Sequence[str],
                       keep: Sequence[str] = ()) -> DataFrame:
    fields = _post_fields(F.col("msg"))
    return valid.select(*keep, *[fields[n].alias(n) for n in names])


def resolve_reposts(messages: DataFrame) -> DataFrame:
    return select_post_fields(valid_messages(messages), ["status_id", "retweet", "tweet_id"])


def resolve_full_text(messages: DataFrame) -> DataFrame:
    return select_post_fields(valid_messages(messages), ["status_id", "text"])


def extract_mentions(messages: DataFrame) -> DataFrame:
    return select_post_fields(valid_messages(messages),
                              ["status_id", "user_mentions", "user_mention_ids"])


def extract_hashtags(messages: DataFrame) -> DataFrame:
    return select_post_fields(valid_messages(messages), ["status_id", "hashtags"])


def extract_urls(messages: DataFrame) -> DataFrame:
    return select_post_fields(valid_messages(messages), ["status_id", "urls"])


def flatten_posts(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One flat post row per valid message delivery (duplicates kept).

    ``keep`` carries message columns (such as broker positions) alongside.
    """
    return select_post_fields(valid_messages(messages), schemas.POST_COLUMNS, keep)


def dedup_posts(posts: DataFrame) -> DataFrame:
    """Whole-row distinct: a redelivered message collapses, reposts stay apart."""
    return posts.distinct()


#: Deleted ids that may be broadcast to the posts; more are joined by shuffle.
MAX_BROADCAST_DELETED = 1_000_000


def deleted_ids(messages: DataFrame) -> DataFrame:
    """Ids that delete notices name, each once; only text counts as an id."""
    notices = parse_messages(messages.where(F.contains("value", F.lit('"delete"')))).where("parsed")
    named = F.try_variant_get(F.try_parse_json(F.col("msg")["delete"]), "$.status.id_str", "variant")
    return (notices.select(F.when(F.schema_of_variant(named) == "STRING", named.cast("string")).alias("id"))
            .where("id IS NOT NULL").distinct())


def purge_posts(posts: DataFrame, deleted: DataFrame) -> DataFrame:
    """Posts whose own id and content id are both not deleted; deleting an original removes its reposts."""
    deleted = cut_lineage(deleted)
    if deleted.count() <= MAX_BROADCAST_DELETED:
        deleted = F.broadcast(deleted)
    for key in ("status_id", "tweet_id"):
        posts = posts.join(deleted, F.col(key) == F.col("id"), "left_anti")
    return posts


def posts_from_messages(messages: DataFrame) -> DataFrame:
    """The deduplicated post table most analyses start from."""
    return dedup_posts(flatten_posts(messages))


def _words(text: Column) -> Column:
    """Maximal runs of Unicode letters and digits, lower-cased."""
    return F.split(F.lower(text), r"[^\p{L}\p{N}]+")


def filter_keywords(posts: DataFrame, words: Sequence[str], match: str = "any") -> DataFrame:
    """Posts holding a tracked word (any, or all of them), ignoring case.

    Words are whole runs of letters and digits, so ``vaccines`` does not
    match ``vaccine`` and ``#VaccineDay`` is the word ``vaccineday``.
    """
    if match not in ("any", "all"):
        raise ValueError("match must be 'any' or 'all'")
    tracked = F.array_distinct(F.array(*[F.lower(F.lit(w)) for w in words]))
    found = _words(F.col("text"))
    if match == "any":
        keep = F.arrays_overlap(found, tracked)
    else:
        keep = F.size(F.array_except(tracked, found)) == 0
    return posts.where(F.coalesce(keep, F.lit(False)))


def sample_posts(posts: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Keep each status id with probability ``fraction``, decided by a hash of (seed, id).

    The decision depends on nothing else, so redeliveries, reruns and replays
    of the stream agree, whatever the partitioning.
    """
    u = F.pmod(F.xxhash64(F.lit(int(seed)), F.col("status_id")), F.lit(1 << 53)) / float(1 << 53)
    return posts.where(u < F.lit(float(fraction)))


def language_corpus(posts: DataFrame, languages: Sequence[str] = ("en", "es")) -> DataFrame:
    """One document per distinct (tweet_id, text, language) in the given languages.

    Reposts of a post carry the same triple, so the map-side partial
    aggregation of ``distinct`` collapses a viral post before the shuffle.
    """
    return (posts.where(F.col("language").isin(*languages))
            .select("tweet_id", "text", "language").distinct())
