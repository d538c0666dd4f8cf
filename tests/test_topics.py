import random

from pyspark.sql import functions as F

from postgraph.operators import text as Tx
from postgraph.operators import topics as Tp


def _planted(spark, n=120):
    # Two made-up vocabularies that never share a word.
    a = [f"alpha{i}" for i in range(12)]
    b = [f"beta{i}" for i in range(12)]
    rng = random.Random(5)
    rows = []
    for i in range(n):
        words = a if i % 2 == 0 else b
        rows.append((f"{i:04d}", "en", [rng.choice(words) for _ in range(30)]))
    return spark.createDataFrame(rows, "tweet_id string, language string, tokens array<string>")


def test_two_planted_groups_are_separated(spark):
    docs = _planted(spark)
    vocab = Tx.build_vocabulary(docs)
    tm = Tp.fit_topic_model(docs, vocab, "en", 2, max_iter=40, seed=123,
                            optimizer="em")
    dist = Tp.topic_distributions(tm, docs)
    topics = {r.tweet_id: r.topic for r in Tp.dominant_topic(dist).collect()}
    even = {topics[t] for t in topics if int(t) % 2 == 0}
    odd = {topics[t] for t in topics if int(t) % 2 == 1}
    assert len(even) == 1 and len(odd) == 1 and even != odd
    for r in dist.collect():
        assert abs(sum(r.distribution) - 1.0) < 1e-6 and min(r.distribution) >= 0
    words = Tp.describe_topics(tm, vocab, 5).collect()
    assert {w.term[:4] for w in words if w.topic == 0} in ({"alph"}, {"beta"})
    ranks = sorted(((w.topic, w.rank, w.weight) for w in words))
    for (t1, r1, w1), (t2, r2, w2) in zip(ranks, ranks[1:]):
        if t1 == t2:
            assert w1 >= w2


def test_same_seed_same_model_and_empty_documents(spark):
    docs = _planted(spark, 40).unionByName(
        spark.createDataFrame([("9999", "en", [])], "tweet_id string, language string, tokens array<string>"))
    vocab = Tx.build_vocabulary(docs)
    w1 = Tp.fit_topics_table(Tp.fit_topic_model(docs, vocab, "en", 3)).orderBy(
        "topic", "term_index").collect()
    w2 = Tp.fit_topics_table(Tp.fit_topic_model(docs, vocab, "en", 3)).orderBy(
        "topic", "term_index").collect()
    assert [r.weight for r in w1] == [r.weight for r in w2]
    assert all(r.weight > 0 for r in w1)
    tm = Tp.fit_topic_model(docs, vocab, "en", 3)
    dist = Tp.topic_distributions(tm, docs)
    empty = dist.where(F.col("tweet_id") == "9999").first()
    assert empty.distribution is None
    assert Tp.dominant_topic(dist).where(F.col("tweet_id") == "9999").first().topic is None


def test_dominant_topic_first_on_ties(spark):
    d = spark.createDataFrame([("en", 3, "1", [0.2, 0.4, 0.4]), ("en", 3, "2", [0.0, 0.0, 0.0]),
                               ("en", 3, "3", None)],
                              "language string, k int, tweet_id string, distribution array<double>")
    assert {r.tweet_id: r.topic for r in Tp.dominant_topic(d).collect()} == {"1": 1, "2": None, "3": None}


def test_user_topic_first_and_mode(spark):
    posts = spark.createDataFrame(
        [("s1", "ann", "t1", 3, "en"), ("s2", "ann", "t2", 1, "en"), ("s3", "ann", "t3", 2, "en"),
         ("s4", "ann", "t4", 4, "en"), ("s5", "bob", "t1", 1, "es")],
        "status_id string, user_name string, tweet_id string, timestamp_ms long, language string")
    topics = spark.createDataFrame(
        [("en", 10, "t1", 5), ("en", 10, "t2", 7), ("en", 10, "t3", 5), ("en", 10, "t4", 7)],
        "language string, k int, tweet_id string, topic int")
    r = Tp.user_topic(posts, topics, "en", 10).collect()
    assert [(x.user_name, x.topic_first, x.topic_mode) for x in r] == [("ann", 7, 5)]
