"""Jobs that prepare English and Spanish post text and model its topics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postgraph.operators import posts as P
from postgraph.operators import text as Tx
from postgraph.operators import topics as Tp
from postgraph.plans import ingest
from postgraph.session import cut_lineage, run_folder
from postgraph.sources import tables

TOPIC_COUNTS = (10, 20)
LANGUAGES = ("en", "es")


def corpus(spark: SparkSession, root: str) -> DataFrame:
    return P.language_corpus(ingest.posts(spark, root), LANGUAGES)


def strip_links(spark: SparkSession, root: str) -> DataFrame:
    return Tx.strip_links(corpus(spark, root))


def strip_entities(spark: SparkSession, root: str) -> DataFrame:
    return Tx.strip_entities(Tx.strip_links(corpus(spark, root)))


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    return Tx.tokenize(strip_entities(spark, root))


def remove_stopwords(spark: SparkSession, root: str) -> DataFrame:
    return Tx.remove_stopwords(tokenize(spark, root), tables.read_stopwords(spark, root))


def lemmatize_corpus(spark: SparkSession, root: str) -> DataFrame:
    return Tx.lemmatize_corpus(remove_stopwords(spark, root), tables.read_lexicon(spark, root)) \
        .select("tweet_id", "language", "tokens")


def stem_corpus(spark: SparkSession, root: str, mode: str = "es") -> DataFrame:
    return Tx.stem_corpus(remove_stopwords(spark, root), tables.read_suffix_rules(spark, root), mode)


def prepared(spark: SparkSession, root: str) -> DataFrame:
    # The corpus is stored once, since both languages and the stem lookup read it.
    documents = cut_lineage(corpus(spark, root).withColumn(Tx.TEXT_ID, F.xxhash64("text")))
    return Tx.prepared_corpus(documents, tables.read_stopwords(spark, root),
                              tables.read_lexicon(spark, root), tables.read_suffix_rules(spark, root))


def term_counts(spark: SparkSession, root: str) -> DataFrame:
    return Tx.term_counts(prepared(spark, root))


def corpus_stopwords(spark: SparkSession, root: str, threshold: int = 4000) -> DataFrame:
    return Tx.corpus_stopwords(term_counts(spark, root), threshold)


def pruned(spark: SparkSession, root: str, threshold: int = 4000) -> DataFrame:
    prep = cut_lineage(prepared(spark, root))
    return Tx.prune_tokens(prep, Tx.corpus_stopwords(Tx.term_counts(prep), threshold))


def prune_tokens(spark: SparkSession, root: str, threshold: int = 4000) -> DataFrame:
    return pruned(spark, root, threshold).select("tweet_id", "language", "tokens")


def build_vocabulary(spark: SparkSession, root: str, threshold: int = 4000) -> DataFrame:
    return Tx.build_vocabulary(pruned(spark, root, threshold))


def count_vectors(spark: SparkSession, root: str, threshold: int = 4000) -> DataFrame:
    pr = cut_lineage(pruned(spark, root, threshold))
    return Tx.count_vectors(pr, Tx.build_vocabulary(pr))


def corpus_summary(spark: SparkSession, root: str, threshold: int = 4000) -> DataFrame:
    prep = cut_lineage(prepared(spark, root))
    stops = Tx.corpus_stopwords(Tx.term_counts(prep), threshold)
    vocab = Tx.build_vocabulary(Tx.prune_tokens(prep, stops))
    return Tx.corpus_summary(corpus(spark, root), stops, vocab, LANGUAGES)


class TopicRun:
    """The prepared corpus, vocabulary, vectors and fitted models of one run."""

    def __init__(self, spark: SparkSession, root: str, threshold: int = 4000,
                 topic_counts=TOPIC_COUNTS, languages=LANGUAGES, max_iter: int = 5,
                 seed: int = 123):
        self.pruned = cut_lineage(pruned(spark, root, threshold))
        self.vocabulary = cut_lineage(Tx.build_vocabulary(self.pruned))
        self.spark = spark
        present = {r.language for r in self.vocabulary.select("language").distinct().collect()}
        self.models = []
        # Documents of a language without vocabulary have no model and no topics.
        self.without_model = [(lang, k) for lang in languages if lang not in present for k in topic_counts]
        for lang in languages:
            if lang not in present:
                continue
            cv = Tp.vectorizer_for(self.vocabulary, lang)
            docs = cut_lineage(cv.transform(self.pruned.where(F.col("language") == lang)))
            self.models += [Tp.fit_topic_model(self.pruned, self.vocabulary, lang, k, max_iter, seed,
                                               vectorizer=cv, docs=docs) for k in topic_counts]

    def _union(self, parts, schema: str = "") -> DataFrame:
        """The rows of all parts; without any, an empty table of ``schema``."""
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], schema)

    def topic_weights(self) -> DataFrame:
        return self._union([Tp.fit_topics_table(m) for m in self.models],
                           "language string, k int, topic int, term_index int, weight double")

    def top_terms(self, n: int = 5) -> DataFrame:
        return self._union([Tp.describe_topics(m, self.vocabulary, n) for m in self.models],
                           "language string, k int, topic int, rank int, term string, weight double")

    def distributions(self) -> DataFrame:
        """Topic mixtures of all documents, named by language, tweet_id and text_id."""
        return self._union([Tp.topic_distributions(m, self.pruned) for m in self.models]
                           + [self.pruned.where(F.col("language") == lang).select(
                               "language", F.lit(k).alias("k"), "tweet_id", Tx.TEXT_ID,
                               F.lit(None).cast("array<double>").alias("distribution"))
                              for lang, k in self.without_model])

    def post_topics(self) -> DataFrame:
        return Tp.dominant_topic(self.distributions())


def fit_topics(spark: SparkSession, root: str) -> DataFrame:
    return TopicRun(spark, root).topic_weights()


def describe_topics(spark: SparkSession, root: str) -> DataFrame:
    return TopicRun(spark, root).top_terms(5)


def topic_distributions(spark: SparkSession, root: str) -> DataFrame:
    return TopicRun(spark, root).distributions().select("language", "k", "tweet_id", "distribution")


def topic_modelling_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Fit per-language models at k = 10 and 20 and store words, post and author topics.

    Returns the stored topic of every document, NULL for a document left
    without vocabulary terms.
    """
    out = out or run_folder(spark, "topic_modelling_report")
    run = TopicRun(spark, root)
    run.top_terms(5).write.mode("overwrite").parquet(f"{out}/topic_terms")
    topics = run.post_topics().drop(Tx.TEXT_ID)
    topics.write.mode("overwrite").parquet(f"{out}/post_topics")
    stored = spark.read.parquet(f"{out}/post_topics")
    everyone = ingest.posts(spark, root)
    authors = [Tp.user_topic(everyone, stored, lang, k).select(
        F.lit(lang).alias("language"), F.lit(k).alias("k"), "*")
        for lang in LANGUAGES for k in TOPIC_COUNTS]
    run._union(authors).write.mode("overwrite").parquet(f"{out}/author_topics")
    return stored


def topic_trends(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """How many posts each topic has in every hour; stored with the topics' top terms."""
    out = out or run_folder(spark, "topic_trends")
    run = TopicRun(spark, root)
    run.top_terms(5).write.mode("overwrite").parquet(f"{out}/topic_terms")
    Tp.topic_trends(ingest.posts(spark, root), run.post_topics()).write.mode("overwrite").parquet(f"{out}/hourly_topics")
    return spark.read.parquet(f"{out}/hourly_topics")
