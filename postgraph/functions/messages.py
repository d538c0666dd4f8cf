"""Column expressions over a parsed message struct.

``msg`` below is a struct of the type :data:`postgraph.schemas.MESSAGE`.  *Outer* is the message itself; *content*
is ``retweeted_status`` for a repost and the outer message otherwise.  Each has
its own ``truncated`` flag that selects its own ``extended_tweet``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postgraph import schemas

# JSON whitespace before the opening brace of an object.
_OBJECT_START = r"^[ \t\r\n]*\{"
# Follows each message in the array it is parsed in; it is missing or displaced if
# the message closes the array itself or holds more than one value.
_END_MARK = "end of message"

_TEXT_FIELDS = ("id_str", "text", "full_text", "screen_name", "location", "timestamp_ms", "lang", "expanded_url")
# The key of a text field whose value is no text and not null.  A quote inside a JSON
# string is escaped, so this can only match a key.
_MISTYPED_KEY = rf'"(?:{"|".join(_TEXT_FIELDS)})"(?=[ \t\r\n]*+:[ \t\r\n]*+[^" \t\r\nn])'


def parse_message(value: Column) -> Column:
    """Parse JSON text as ``[message, end mark]``, each of the declared message struct.

    Mistyped fields become NULL.  The parser would turn any value of a text field into
    text, so keys of such values are blanked first.  It stops after the first complete
    value, so only as part of an array does a message show what trails it.
    """
    typed = F.regexp_replace(value, _MISTYPED_KEY, '""')
    marked = F.concat(F.lit("["), typed, F.lit(f',{{"id_str":"{_END_MARK}"}}]'))
    return F.from_json(marked, T.ArrayType(schemas.MESSAGE),
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def is_json_object(value: Column, parts: Column) -> Column:
    """True when ``value`` is one well-formed JSON object, given its parsed ``parts``."""
    return flag(value.rlike(_OBJECT_START) & (F.size(parts) == 2) & (F.get(parts, F.lit(1))["id_str"] == _END_MARK))


def has_top_level_key(value: Column, msg: Column, key: str) -> Column:
    """Whether the object has ``key`` at top level, even with a JSON null value."""
    present = msg[key].isNotNull()
    return present | F.when(value.contains(f'"{key}"'),
                            F.coalesce(F.array_contains(F.json_object_keys(value), key),
                                       F.lit(False))).otherwise(F.lit(False))


def flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def is_repost(msg: Column) -> Column:
    return msg["retweeted_status"].isNotNull()


def outer_content(msg: Column) -> Column:
    return F.struct(*[msg[f.name].alias(f.name) for f in schemas.CONTENT_FIELDS])


def content(msg: Column) -> Column:
    """The post a message carries: the reposted one, else the message itself."""
    return F.when(is_repost(msg), msg["retweeted_status"]).otherwise(outer_content(msg))


def full_text(c: Column) -> Column:
    return F.when(flag(c["truncated"]), c["extended_tweet"]["full_text"]).otherwise(c["text"])


def entities(c: Column) -> Column:
    return F.when(flag(c["truncated"]), c["extended_tweet"]["entities"]).otherwise(c["entities"])


def missing_extended(c: Column) -> Column:
    return flag(c["truncated"]) & c["extended_tweet"]["full_text"].isNull()


def listed(items: Column, field: str) -> Column:
    """Field of every entry, in order; ``[]`` when there is none.

    Reading a field of an array of structs yields the array of that field,
    which (unlike a lambda) stays inside whole-stage code generation.
    """
    return F.coalesce(items[field], F.array().cast("array<string>"))


def listed_or_null(items: Column, field: str) -> Column:
    """Field of every entry, in order; NULL when there is none."""
    values = items[field]
    return F.when(F.size(values) > 0, values)


def is_integer_text(c: Column) -> Column:
    return c.rlike(r"\A-?[0-9]+\z") & c.try_cast("bigint").isNotNull()
