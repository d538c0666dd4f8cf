import pytest
from pyspark.sql import functions as F

from postgraph.operators import text as Tx
from postgraph.operators import text_sql as S
from postgraph.plans import topic_jobs
from tests.oracle import assert_same, duck

SQL_CASES = [
    ("strip_links", "STRIPPED_LINKS"), ("strip_entities", "STRIPPED_ENTITIES"),
    ("tokenize", "TOKENS"), ("remove_stopwords", "TOKENS_WITHOUT_STOPWORDS"),
    ("lemmatize_corpus", "LEMMATIZED_TOKENS"), ("stem_corpus", "STEMMED_TOKENS"),
    ("term_counts", "TERM_COUNTS"), ("corpus_stopwords", "DOMAIN_STOPWORDS"),
    ("prune_tokens", "PRUNED_TOKENS"), ("build_vocabulary", "VOCABULARY"),
    ("count_vectors", "COUNT_VECTORS"), ("corpus_summary", "CORPUS_SUMMARY"),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_reference_sql(spark, data_dir, scale, job, sql):
    root = f"{data_dir}/{scale}"
    assert_same(getattr(topic_jobs, job)(spark, root), duck(root), getattr(S, sql))


@pytest.mark.parametrize("job,sql", [("prune_tokens", "PRUNED_TOKENS"),
                                     ("build_vocabulary", "VOCABULARY"),
                                     ("corpus_summary", "CORPUS_SUMMARY")])
def test_low_threshold_selects_domain_stopwords(spark, data_dir, job, sql):
    root = f"{data_dir}/sf0.01"
    stops = topic_jobs.corpus_stopwords(spark, root, threshold=40)
    assert stops.count() > 0
    want = getattr(S, sql).replace("WHERE count > 4000", "WHERE count > 40")
    assert_same(getattr(topic_jobs, job)(spark, root, threshold=40), duck(root), want)


def _clean(spark, texts):
    corpus = spark.createDataFrame([(str(i), t, "en") for i, t in enumerate(texts)],
                                   "tweet_id string, text string, language string")
    toks = Tx.tokenize(Tx.strip_entities(Tx.strip_links(corpus)))
    return [r.tokens for r in toks.orderBy(F.col("tweet_id").cast("int")).collect()]


def test_hand_worked_tokens(spark):
    assert _clean(spark, [
        "Stay HOME https://example.org/a?b=1 now!",
        "@ana hi @news_desk",
        "#Covid-19 don't",
        "me@example.org",
        "¡Hola! ¿Qué “tal”?",
        "¡ sí",
    ]) == [["stay", "home", "now"], ["hi", "desk"], ["covid", "19", "don", "t"],
           ["meexample", "org"], ["hola", "¿qué", "tal"], ["sí"]]


def test_link_is_replaced_whole(spark):
    corpus = spark.createDataFrame(
        [("1", "see https://a.example/x and https://a.example/x/longer too", "en")],
        "tweet_id string, text string, language string")
    assert Tx.strip_links(corpus).first().text == "see ,  and ,  too"


def test_stopwords_lemmas_and_stems(spark):
    corpus = spark.createDataFrame(
        [("1", "en", ["the", "wolves", "the", "ran"]), ("2", "es", ["los", "casas", "cantando"]),
         ("3", "en", [])], "tweet_id string, language string, tokens array<string>")
    stop = spark.createDataFrame([("en", "the"), ("es", "los")], "language string, word string")
    lex = spark.createDataFrame([("wolves", "wolf")], "form string, lemma string")
    rules = spark.createDataFrame([("es", "s", "", 3), ("es", "as", "", 3), ("es", "ando", "", 2)],
                                  "language string, suffix string, replacement string, min_stem int")
    kept = Tx.remove_stopwords(corpus, stop)
    got = {r.tweet_id: r.tokens for r in kept.collect()}
    assert got == {"1": ["wolves", "ran"], "2": ["casas", "cantando"], "3": []}
    assert {r.tweet_id: r.tokens for r in Tx.lemmatize_corpus(kept, lex).collect()} == \
        {"1": ["wolf", "ran"], "3": []}
    assert Tx.stem_corpus(kept, rules).first().tokens == ["cas", "cant"]


def test_texts_of_one_post_stay_separate_documents(spark):
    rows = [("1", "en", ["the", "cat"]), ("1", "en", ["the", "dog", "the"]), ("1", "en", ["the", "cat"]),
            ("2", "en", []), ("2", "en", None), ("3", "es", ["el", "casa"])]
    toks = spark.createDataFrame(rows, "tweet_id string, language string, tokens array<string>")
    stop = spark.createDataFrame([("en", "the"), ("es", "el")], "language string, word string")
    got = sorted(tuple(r) for r in Tx.remove_stopwords(toks, stop).collect())
    assert got == [("1", "en", ["cat"]), ("1", "en", ["cat"]), ("1", "en", ["dog"]),
                   ("2", "en", []), ("2", "en", []), ("3", "es", ["casa"])]


def test_distributed_numbering_matches_a_window(spark):
    from pyspark.sql import Window

    from postgraph.operators.ordering import number_rows

    rows = [(lang, f"t{i:03d}", (i * 7) % 13) for lang in ("en", "es") for i in range(200)]
    df = spark.createDataFrame(rows, "language string, term string, count long").repartition(6)
    got = number_rows(df, [F.col("count").desc(), F.col("term")], ["language"], "pos")
    w = Window.partitionBy("language").orderBy(F.col("count").desc(), F.col("term"))
    want = df.withColumn("pos", F.row_number().over(w) - 1)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
