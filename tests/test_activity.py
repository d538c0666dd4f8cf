"""Deletions, hourly activity and hashtag measures on made-up messages with known results."""

from datetime import datetime
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from postgraph.operators import graph as G
from postgraph.operators import posts as P
from postgraph.operators import stats as St
from postgraph.operators import text as Tx
from postgraph.operators import topics as Tp
from postgraph.plans import stats_jobs
from tests import graphs as brute
from tests.messages import content, log, post

HOUR = 3_600_000
START = 1773446400000  # 2026-03-14 00:00 UTC


def test_deleting_a_post_removes_its_reposts_and_nothing_else(spark):
    def notice(identifier):
        return {"delete": {"status": {"id_str": identifier}, "timestamp_ms": "1"}}

    values = [notice("1"), post("1"), post("2", repost=content("1")), post("3"), post("4", repost=content("3")),
              post("5", repost=content("3")), post("6", text='the word "delete" alone'), post("7"), post("8"),
              notice("4"), notice("4"), notice("99"), notice(7), {"delete": None}, {"delete": {"status": "8"}},
              '{"delete": {"status": {"id_str": "8"}}', '[{"delete": {"status": {"id_str": "8"}}}]', "", None]
    messages = log(spark, values)
    deleted, posts = P.deleted_ids(messages), P.posts_from_messages(messages)
    assert sorted(r.id for r in deleted.collect()) == ["1", "4", "99"]
    left = P.purge_posts(posts, deleted)
    assert left.columns == posts.columns
    assert sorted(r.status_id for r in left.collect()) == ["3", "5", "6", "7", "8"]
    assert P.purge_posts(left, P.deleted_ids(messages.orderBy(F.desc("kafka_offset")))).count() == 5


def test_activity_by_hour_of_event_time(spark):
    posts = P.posts_from_messages(log(spark, [
        post("1", "ann", START), post("1", "ann", START), post("2", "ann", START + HOUR - 1),
        post("3", "Ann", START + HOUR, repost=content("1")), post("4", "bob", -1), post("5", "bob", 10 ** 17)]))
    got = {r.hour: (r.posts, r.reposts, r.authors) for r in St.daily_activity(posts).collect()}
    assert got == {datetime(2026, 3, 14, 0): (2, 0, 1), datetime(2026, 3, 14, 1): (1, 1, 1),
                   datetime(1969, 12, 31, 23): (1, 0, 1), None: (1, 0, 1)}


def test_activity_adds_up_to_the_posts(spark, data_dir):
    root = f"{data_dir}/odd"
    total = stats_jobs.daily_activity(spark, root).agg(F.sum("posts"), F.sum("reposts")).first()
    reposts = dict(stats_jobs.repost_distribution(spark, root).collect())
    assert tuple(total) == (sum(reposts.values()), reposts[True])


def test_hashtag_measures(spark):
    tags = [["a", "b", "c"], ["c", "d"], ["e", "E"], ["f"], ["a", "b"], None]
    posts = spark.createDataFrame([(t,) for t in tags], "hashtags array<string>")
    pairs = [p for t in tags if t for p in combinations(t, 2)]
    both, names = pairs + [p[::-1] for p in pairs], sorted({x for t in tags if t for x in t})
    got = {r.id: r for r in G.hashtag_measures(G.hashtag_vertices(posts), G.hashtag_edges(posts)).collect()}
    assert {k: r.component for k, r in got.items()} == brute.components(names, pairs)
    assert {k: r.degree for k, r in got.items()} == {k: len(brute.undirected(pairs)[k]) for k in names}
    assert {k: r.pagerank for k, r in got.items()} == pytest.approx(brute.pagerank(names, both))


def test_two_texts_of_one_post_are_two_documents(spark):
    rows = [("1", "en", 1, ["rain", "sun"]), ("1", "en", 2, ["rain"]), ("2", "en", 3, ["sun", "sun"])]
    documents = spark.createDataFrame(rows, "tweet_id string, language string, text_id long, tokens array<string>")
    vocabulary = Tx.build_vocabulary(documents).collect()
    assert {(r.term, r["count"], r.doc_freq) for r in vocabulary} == {("rain", 2, 2), ("sun", 3, 2)}


def test_trends_count_reposts_at_their_own_time(spark):
    posts = P.posts_from_messages(log(spark, [
        post("1", ts=START, text="rain"), post("2", ts=START + HOUR, repost=content("1", text="rain")),
        post("3", ts=START + HOUR, text="edited", id_str="1"), post("4", ts=START, text="none"), post("5", text="x", lang="fr")]))
    topics = posts.where("language = 'en'").select("language", "tweet_id", F.xxhash64("text").alias("text_id"), F.expr(
        "CASE text WHEN 'rain' THEN 4 WHEN 'edited' THEN 7 END").alias("topic"), F.lit(10).alias("k")).distinct()
    got = {(r.hour.hour, r.topic): (r.posts, r.share) for r in Tp.topic_trends(posts, topics).collect()}
    assert got == {(0, 4): (1, 0.5), (0, None): (1, 0.5), (1, 4): (1, 0.5), (1, 7): (1, 0.5)}
