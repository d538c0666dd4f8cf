"""Topic models per language with Spark ML's LDA, and topic assignments.

The vocabulary is capped (262,144 terms per language), so the term list the
vectoriser needs and the topic-term matrix the model holds stay bounded
whatever the corpus size; documents stay distributed throughout.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postgraph.operators.stats import event_hour
from postgraph.operators.text import document_key


@dataclass
class TopicModel:
    language: str
    k: int
    model: LDAModel
    vectorizer: CountVectorizerModel


def vectorizer_for(vocabulary: DataFrame, language: str) -> CountVectorizerModel:
    terms = [r.term for r in vocabulary.where(F.col("language") == language)
             .orderBy("term_index").select("term").collect()]
    if not terms:
        raise ValueError(f"empty vocabulary for language {language!r}")
    return CountVectorizerModel.from_vocabulary(terms, inputCol="tokens", outputCol="features")


def fit_topic_model(pruned: DataFrame, vocabulary: DataFrame, language: str, k: int,
                    max_iter: int = 5, seed: int = 123, vectorizer: CountVectorizerModel | None = None,
                    docs: DataFrame | None = None, **lda_params) -> TopicModel:
    """Fit LDA on one language's documents (other settings at Spark's defaults).

    ``vectorizer`` and ``docs`` (its output) may be passed in to share them
    between models of the same language.
    """
    cv = vectorizer or vectorizer_for(vocabulary, language)
    if docs is None:
        docs = cv.transform(pruned.where(F.col("language") == language))
    lda = LDA(k=k, maxIter=max_iter, seed=seed, featuresCol="features", **lda_params)
    return TopicModel(language, k, lda.fit(docs), cv)


def topic_terms(tm: TopicModel, n: int | None = None) -> DataFrame:
    """Topic-term weights (each topic normalised to sum to 1), the best ``n`` per topic.

    With ``n`` None every vocabulary term is returned.
    """
    size = tm.model.vocabSize() if n is None else n
    d = tm.model.describeTopics(size)
    rows = d.select("topic", F.posexplode(F.arrays_zip(
        F.col("termIndices").alias("term_index"), F.col("termWeights").alias("weight"))))
    return rows.select(F.lit(tm.language).alias("language"), F.lit(tm.k).alias("k"),
                       F.col("topic").cast("int").alias("topic"),
                       (F.col("pos") + 1).cast("int").alias("rank"),
                       F.col("col.term_index").cast("int").alias("term_index"),
                       F.col("col.weight").alias("weight"))


def fit_topics_table(tm: TopicModel) -> DataFrame:
    return topic_terms(tm).select("language", "k", "topic", "term_index", "weight")


def describe_topics(tm: TopicModel, vocabulary: DataFrame, n: int = 5) -> DataFrame:
    """The n heaviest words of every topic, ties by term index."""
    vocab = vocabulary.where(F.col("language") == tm.language).select("term_index", "term")
    return (topic_terms(tm, n).join(F.broadcast(vocab), "term_index")
            .select("language", "k", "topic", "rank", "term", "weight"))


def topic_distributions(tm: TopicModel, pruned: DataFrame) -> DataFrame:
    """Each document's topic mixture under its own language's model.

    A document without any term of the vocabulary gets a NULL mixture.
    """
    docs = tm.vectorizer.transform(pruned.where(F.col("language") == tm.language))
    mixture = vector_to_array("topicDistribution")
    # Spark gives a document without terms a mixture of zeros.
    known = F.exists(mixture, lambda weight: weight > 0)
    return tm.model.transform(docs).select(
        *(c for c in document_key(pruned) if c != "language"), F.lit(tm.language).alias("language"),
        F.lit(tm.k).alias("k"), F.when(known, mixture).alias("distribution"))


def dominant_topic(distributions: DataFrame) -> DataFrame:
    """Zero-based position of the largest weight (first on ties); NULL if all are 0."""
    d = F.col("distribution")
    top = F.array_max(d)
    topic = F.when(top > 0, (F.array_position(d, top) - 1).cast("int"))
    return distributions.select("language", "k", *(c for c in document_key(distributions) if c != "language"),
                                topic.alias("topic"))


def topic_trends(posts: DataFrame, topics: DataFrame, *groups: str) -> DataFrame:
    """Posts of each topic per language, k and hour of event time, and their share of the hour.

    ``topics`` names a document by tweet_id, language and text_id.  A post counts at its
    own time with the topic of its own document, so reposts count when they were made.
    ``groups`` are columns of the posts to tell apart as well.
    """
    own = posts.select(*groups, "language", "tweet_id", F.xxhash64("text").alias("text_id"), event_hour().alias("hour"))
    # Posts of one document and hour are counted first, so a viral post joins as a few rows.
    hourly = own.groupBy(*own.columns).agg(F.count(F.lit(1)).alias("posts"))
    document = [F.col(f"p.{c}").eqNullSafe(F.col(f"t.{c}")) for c in ("language", "tweet_id", "text_id")]
    counted = (hourly.alias("p").join(topics.alias("t"), document)
               .groupBy(*(f"p.{c}" for c in groups), "p.language", "k", "hour", "topic")
               .agg(F.sum("posts").alias("posts")))
    everything = F.sum("posts").over(Window.partitionBy(*groups, "language", "k", "hour"))
    return counted.withColumn("share", F.col("posts") / everything)


def user_topic(posts: DataFrame, topics: DataFrame, language: str = "en", k: int = 10) -> DataFrame:
    """One topic per author from the posts they wrote or reposted in ``language``.

    ``topic_first`` is the topic of the earliest post (time, then tweet id, then
    status id); ``topic_mode`` the most frequent, smallest on ties.
    """
    t = topics.where((F.col("language") == language) & (F.col("k") == k) & F.col("topic").isNotNull())
    p = posts.where(F.col("language") == language).select("user_name", "tweet_id", "timestamp_ms",
                                                          "status_id")
    j = p.join(t.select("tweet_id", "topic"), "tweet_id")
    first = j.groupBy("user_name").agg(F.min_by("topic", F.struct(
        "timestamp_ms", "tweet_id", "status_id")).alias("topic_first"))
    counts = j.groupBy("user_name", "topic").agg(F.count(F.lit(1)).alias("n"))
    mode = counts.groupBy("user_name").agg(
        F.max_by("topic", F.struct(F.col("n"), (-F.col("topic")).alias("t"))).alias("topic_mode"))
    return first.join(mode, "user_name").select("user_name", "topic_first", "topic_mode")
