"""Spread of reposts and hourly hashtags on made-up messages, against plain definitions."""

import random
from collections import defaultdict
from datetime import datetime, timezone

from postgraph.operators import cascades
from postgraph.operators import posts as P
from postgraph.streaming import collector as C
from tests.messages import content, log, post

START = 1773446400000  # 2026-03-14 00:00 UTC


def test_cascades_match_a_plain_count(spark):
    rng = random.Random(4)
    values = []
    for i in range(300):
        carried = content(f"c{rng.choice([0, 0, 0, 1, 2, 3])}")
        if i % 5:
            carried["user"] = {"screen_name": rng.choice(["Writer", "writer"]), "id_str": "w"}
        values.append(post(str(i), user=f"u{rng.randrange(40)}", ts=START + rng.randrange(200_000), repost=carried))
    values += [post("o1"), post("c0"), post("x", repost=content("lone"))] + values[:50]
    expected = defaultdict(lambda: [set(), []])
    for v in {v["id_str"]: v for v in values if "retweeted_status" in v}.values():
        names, rows = expected[v["retweeted_status"]["id_str"]]
        names.add(v["retweeted_status"].get("user", {}).get("screen_name"))
        rows.append((int(v["timestamp_ms"]), v["user"]["screen_name"]))
    rng.shuffle(values)
    got = {r.tweet_id: tuple(r)[1:] for r in cascades.repost_cascades(log(spark, values)).collect()}
    assert got == {
        key: (min(names - {None}, default=None), len(rows), len({u for _, u in rows}),
              min(rows)[0], sorted(rows)[(len(rows) + 1) // 2 - 1][0], max(rows)[0])
        for key, (names, rows) in expected.items()}


def test_hourly_hashtags_stay_current_over_triggers(spark, scratch):
    rng = random.Random(5)
    tags = [f"t{i}" for i in range(14)] + ["T1", None]
    values = [post(str(i), user=f"u{rng.randrange(9)}", ts=START + rng.randrange(3 * 3_600_000),
                   tags=rng.choices(tags, k=rng.randrange(4))) for i in range(240)]
    values += values[::7] + [post("far", ts=10**17, tags=["t1"]), post("none")]
    rng.shuffle(values)
    for i in range(3):
        log(spark, values[i::3]).coalesce(1).write.parquet(f"{scratch}/log/part={i}")
    stream = C.message_stream(spark, f"{scratch}/log/*", max_files_per_trigger=1)
    C.stream_top_hashtags(stream, f"{scratch}/store", f"{scratch}/checkpoint").awaitTermination()
    seen = defaultdict(lambda: (set(), set()))
    for r in P.flatten_posts(log(spark, values)).collect():
        for tag in set(r.hashtags or []) - {None}:
            if r.status_id != "far":
                posts, authors = seen[r.timestamp_ms // 3_600_000, tag]
                posts.add(r.status_id)
                authors.add(r.user_name)
    expected = []
    for hour in {h for h, _ in seen}:
        ranked = sorted((-len(p), tag, len(a)) for (h, tag), (p, a) in seen.items() if h == hour)[:10]
        at = datetime.fromtimestamp(hour * 3600, timezone.utc).replace(tzinfo=None)
        expected += [(at, i, tag, -n, a) for i, (n, tag, a) in enumerate(ranked, 1)]
    got = C.current_top_hashtags(spark, f"{scratch}/store")
    texts = got.selectExpr("date_format(hour, 'yyyy-MM-dd HH:mm') AS hour", "rank", "tag", "posts", "authors")
    assert sorted(map(tuple, texts.collect())) == sorted((f"{e[0]:%Y-%m-%d %H:%M}", *e[1:]) for e in expected)
