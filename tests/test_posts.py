import json

import pytest

from postgraph.operators import posts as P
from postgraph.operators import posts_sql as S
from postgraph.plans import ingest
from tests.messages import content, log, post
from tests.oracle import assert_same, duck

CASES = [
    (ingest.parse_posts, S.PARSED_MESSAGES),
    (ingest.split_valid_posts, S.MESSAGE_VERDICTS),
    (ingest.resolve_reposts, S.REPOST_RESOLUTION),
    (ingest.resolve_full_text, S.FULL_TEXTS),
    (ingest.extract_mentions, S.MENTION_LISTS),
    (ingest.extract_hashtags, S.HASHTAG_LISTS),
    (ingest.extract_urls, S.URL_LISTS),
    (ingest.flatten_posts, S.FLAT_POSTS),
    (ingest.dedup_posts, S.DISTINCT_POSTS),
    (ingest.filter_keywords, S.KEYWORD_POSTS),
    (ingest.read_language_lookup, S.LANGUAGE_LOOKUP),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, scale, job, sql):
    root = f"{data_dir}/{scale}"
    assert_same(job(spark, root), duck(root), sql)


def _one(spark, message):
    rows = P.flatten_posts(log(spark, [message])).collect()
    assert len(rows) == 1
    return rows[0]


def test_original_short_and_truncated(spark):
    short = _one(spark, post("1", text="short", tags=["a"], urls=["http://x.example/1"]))
    assert (short.tweet_id, short.text, short.hashtags, short.urls, short.retweet) == \
        ("1", "short", ["a"], ["http://x.example/1"], False)
    long = _one(spark, post("2", text="cut…", truncated=True, full_text="the whole text",
                            tags=["decoy"], ext={"hashtags": [{"text": "real"}], "urls": [],
                                                 "user_mentions": [{"screen_name": "bob",
                                                                    "id_str": "9"}]}))
    assert (long.text, long.hashtags, long.user_mentions, long.user_mention_ids) == \
        ("the whole text", ["real"], ["bob"], ["9"])


def test_repost_takes_content_but_outer_author_and_mentions(spark):
    inner = content("100", text="orig", tags=["inner"], urls=["http://in.example"])
    r = _one(spark, post("5", user="carol", text="RT decoy", tags=["outer"], mentions=["dave"],
                         lang="es", repost=inner))
    assert (r.tweet_id, r.text, r.hashtags, r.urls) == ("100", "orig", ["inner"], ["http://in.example"])
    assert (r.status_id, r.user_name, r.language, r.user_mentions, r.retweet) == \
        ("5", "carol", "es", ["dave"], True)
    t = _one(spark, post("6", repost=content("101", text="c…", truncated=True, full_text="full inner",
                                             ext={"hashtags": [{"text": "x"}], "urls": [],
                                                  "user_mentions": []})))
    assert (t.text, t.hashtags) == ("full inner", ["x"])


def test_empty_entities_and_explicit_null_repost(spark):
    r = _one(spark, post("7", retweeted_status=None))
    assert r.retweet is False and r.tweet_id == "7"
    assert r.user_mentions == [] and r.user_mention_ids == []
    assert r.hashtags is None and r.urls is None


def test_every_reject_reason(spark):
    msgs = [
        None, "{broken", "[1, 2]",
        {"delete": {"status": {"id_str": "1"}}, "timestamp_ms": "1"},
        {"limit": {"track": 3}},
        {"delete": None, "id_str": "8", "user": {"screen_name": "a"}, "timestamp_ms": "1"},
        {"text": "no id"},
        post("9", user=None) | {"user": None},
        post("10") | {"timestamp_ms": "12ab"},
        post("11", truncated=True),
        post("12", repost=content("13", truncated=True)),
        post("14"),
    ]
    got = {r.kafka_offset: r.reason for r in P.split_valid_posts(log(spark, msgs)).collect()}
    assert [got[i] for i in range(len(msgs))] == [
        "bad_json", "bad_json", "bad_json", "not_a_post", "not_a_post", "not_a_post",
        "not_a_post", "missing_user", "missing_timestamp", "missing_extended",
        "missing_extended", None]


def test_only_one_whole_json_object_is_a_message(spark):
    # Deliberately malformed variants of a made-up post.
    good = json.dumps(post("1"))
    bad = [good + " xyz", good + good, good + "}", good + "] xyz", good + "," + good, good + "] " + good,
           good.replace('"', "'"), good[:-5], "", '"text"']
    fine = [good, f" \n{good} \n", json.dumps(post("2", truncated="mistyped"))]
    parsed = [r.parsed for r in P.parse_posts(log(spark, bad + fine)).orderBy("kafka_offset").collect()]
    assert parsed == [False] * len(bad) + [True] * len(fine)
    ends_in_newline = post("3", ts="1773446400000\n")
    assert P.split_valid_posts(log(spark, [ends_in_newline])).first().reason == "missing_timestamp"


def test_text_is_kept_exactly_and_redelivery_collapses(spark):
    text = 'line one\nline "two"\t\tcomma, ¡hola! 😂'
    m = post("20", text=text)
    flat = P.flatten_posts(log(spark, [m, m]))
    assert flat.count() == 2
    rows = P.dedup_posts(flat).collect()
    assert len(rows) == 1 and rows[0].text == text


def test_filter_keywords_whole_words_any_and_all(spark):
    msgs = [post("1", text="Get the VACCINE now"), post("2", text="vaccines work"),
            post("3", text="#VaccineDay vacuna y vaccine"), post("4", text="nothing")]
    posts = P.dedup_posts(P.flatten_posts(log(spark, msgs)))
    anyw = {r.status_id for r in P.filter_keywords(posts, ["Vaccine", "vacuna"]).collect()}
    allw = {r.status_id for r in P.filter_keywords(posts, ["vaccine", "vacuna"], "all").collect()}
    assert anyw == {"1", "3"} and allw == {"3"}
    twice = P.filter_keywords(P.filter_keywords(posts, ["vaccine"]), ["vaccine"])
    assert twice.count() == P.filter_keywords(posts, ["vaccine"]).count()


def test_sample_is_stable_and_near_fraction(spark, data_dir):
    flat = ingest.flat_posts(spark, f"{data_dir}/sf0.1")
    a = {r.status_id for r in P.sample_posts(flat, 0.1, seed=3).collect()}
    b = {r.status_id for r in P.sample_posts(flat.repartition(7), 0.1, seed=3).collect()}
    assert a == b
    n = flat.select("status_id").distinct().count()
    assert abs(len(a) - 0.1 * n) <= 4 * (n * 0.1 * 0.9) ** 0.5


def test_numbers_that_json_lacks_make_a_message_unparseable(spark):
    plain = json.dumps(post("1"))
    values = [plain] + [plain[:-1] + f', "x": {x}}}' for x in ("1.5e3", "NaN", "Infinity", "-Infinity", '"NaN"')]
    verdicts = P.split_valid_posts(log(spark, values)).orderBy("kafka_offset").collect()
    assert [r.reason for r in verdicts] == [None, None, "bad_json", "bad_json", "bad_json", None]


def test_only_text_counts_in_text_fields(spark):
    # Made-up posts with values of the wrong type.
    odd = [post("1") | {"lang": {"x": 1}}, post("2") | {"timestamp_ms": 1773446400000},
           post("3") | {"id_str": 17}, post("4") | {"user": {"screen_name": 42, "id_str": "u"}},
           post("5", text='says "lang": 5 and "text" : [1]', tags=("a",)),
           post("6") | {"entities": {"user_mentions": [{"screen_name": True, "id_str": "m"}],
                                     "hashtags": [{"text": ["x"]}, {"text": "y"}], "urls": []}},
           post("7") | {"user": {"screen_name": "a", "location": 3.5}}]
    reasons = {r.kafka_offset: r.reason for r in P.split_valid_posts(log(spark, odd)).collect()}
    assert [reasons[i] for i in range(7)] == [None, "missing_timestamp", "not_a_post", "missing_user", None, None, None]
    rows = {r.status_id: r for r in P.flatten_posts(log(spark, odd)).collect()}
    assert rows["1"].language is None and rows["7"].location is None
    assert rows["5"].text == 'says "lang": 5 and "text" : [1]' and rows["5"].hashtags == ["a"]
    assert rows["6"].user_mentions == [None] and rows["6"].hashtags == [None, "y"]
