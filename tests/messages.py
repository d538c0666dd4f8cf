"""Builders of made-up broker messages for tests (all ids, names and texts are invented)."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from postgraph import schemas


def entities(mentions=(), tags=(), urls=()):
    return {"user_mentions": [{"screen_name": m, "id_str": f"id-{m}"} for m in mentions],
            "hashtags": [{"text": t} for t in tags],
            "urls": [{"expanded_url": u} for u in urls]}


def post(status_id, user="alice", ts=1773446400000, text="hello", lang="en", mentions=(),
         tags=(), urls=(), truncated=False, full_text=None, ext=None, repost=None, **extra):
    msg = {"id_str": status_id, "text": text, "truncated": truncated, "lang": lang,
           "timestamp_ms": str(ts),
           "user": {"id_str": f"uid-{user}", "screen_name": user, "location": None},
           "entities": entities(mentions, tags, urls)}
    if truncated and full_text is not None:
        msg["extended_tweet"] = {"full_text": full_text, "entities": ext or entities()}
    if repost is not None:
        msg["retweeted_status"] = repost
    msg.update(extra)
    return msg


def content(status_id, text="original", tags=(), urls=(), mentions=(), truncated=False,
            full_text=None, ext=None):
    c = {"id_str": status_id, "text": text, "truncated": truncated,
         "entities": entities(mentions, tags, urls)}
    if truncated and full_text is not None:
        c["extended_tweet"] = {"full_text": full_text, "entities": ext or entities()}
    return c


def log(spark, values):
    """A message log DataFrame from dicts (JSON-encoded) or raw strings."""
    rows = []
    for i, v in enumerate(values):
        text = v if (v is None or isinstance(v, str)) else json.dumps(v, ensure_ascii=False)
        rows.append((0, i, "post_stream", datetime(2026, 3, 14, tzinfo=timezone.utc), text))
    return spark.createDataFrame(rows, schemas.MESSAGE_LOG)
