"""Preparing post text for topic models.

Documents flow through: links stripped, punctuation and mentions stripped,
tokens, stop words removed, English lemmatised / Spanish stemmed, domain stop
words and one-character tokens pruned, then a vocabulary and term counts.

Token lookups (stop words, lexicon, stems, domain stop words) take documents
apart into tokens with their positions, join them on (language, token) and
gather each document again in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postgraph.functions import text as tx
from postgraph.operators.ordering import number_rows

DOC_KEY = ["tweet_id", "language"]
#: Hash of a document's text: tells apart documents that share a tweet id and language.
TEXT_ID = "text_id"

# Most terms a per-language vocabulary keeps.
MAX_VOCABULARY = 262_144


def document_key(corpus: DataFrame) -> list[str]:
    """The columns that name a document; its text's hash is one of them where it is carried."""
    return DOC_KEY + [c for c in (TEXT_ID,) if c in corpus.columns]


def strip_links(corpus: DataFrame) -> DataFrame:
    return corpus.select(*document_key(corpus), tx.strip_links(F.col("text")).alias("text"))


def strip_entities(corpus: DataFrame) -> DataFrame:
    return corpus.select(*document_key(corpus), tx.strip_entities(F.col("text")).alias("text"))


def tokenize(corpus: DataFrame) -> DataFrame:
    return corpus.select(*document_key(corpus), tx.tokens(F.col("text")).alias("tokens"))


def lookup_language(language: Column) -> Column:
    """Stop-word list a document uses: Spanish for 'es', English for all others."""
    return F.when(language == "es", F.lit("es")).otherwise(F.lit("en"))


def _spread(corpus: DataFrame) -> DataFrame:
    """One row per token: the document's columns, ``_doc``, ``_pos`` and ``_tok`` (NULL if it has none)."""
    others = [c for c in corpus.columns if c != "tokens"]
    return corpus.select(*others, F.xxhash64("tokens").alias("_doc"),
                         F.posexplode_outer("tokens").alias("_pos", "_tok"))


def _replace(spread: DataFrame, mapping: DataFrame, key: Column, drop: bool = False) -> DataFrame:
    """Replace or drop the tokens that ``mapping`` lists; a dropped token leaves a NULL."""
    listed = mapping.select(F.col("language").alias("_lk"), F.col("term").alias("_term"),
                            F.col("replacement").alias("_new"), F.lit(True).alias("_hit"))
    joined = spread.withColumn("_key", key).join(
        listed, (F.col("_key") == F.col("_lk")) & (F.col("_tok") == F.col("_term")), "left")
    changed = F.lit(None).cast("string") if drop else F.col("_new")
    return joined.select(*(c for c in spread.columns if c != "_tok"),
                         F.when(F.col("_hit"), changed).otherwise(F.col("_tok")).alias("_tok"))


def _gather(spread: DataFrame) -> DataFrame:
    """Documents again, each as often as before, with the kept tokens in order.

    Documents of one key with different tokens stay apart by their hash; equal
    ones are counted by their first token.
    """
    others = [c for c in spread.columns if c not in ("_doc", "_pos", "_tok")]
    entry = F.when(F.col("_tok").isNotNull(), F.struct("_pos", "_tok"))
    grouped = spread.groupBy(*others, "_doc").agg(
        F.array_sort(F.collect_set(entry)).alias("_e"),
        F.count_if(F.coalesce("_pos", F.lit(0)) == 0).cast("int").alias("_n"))
    return (grouped.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n"))))
            .select(*others, F.col("_e")["_tok"].alias("tokens")))


def map_tokens(corpus: DataFrame, mapping: DataFrame, key: Column, drop: bool = False) -> DataFrame:
    """Rewrite each document's tokens through a (language, term, replacement) lookup.

    ``key`` gives the lookup language of a document.  With ``drop`` the listed
    terms are removed; otherwise they are replaced and other tokens kept.
    Order and repeats of the kept tokens are preserved.  Tokens are joined with
    the lookup, whatever its size, so Spark broadcasts small ones by itself.
    """
    return _gather(_replace(_spread(corpus), mapping, key, drop))


def _stopword_mapping(stopwords: DataFrame) -> DataFrame:
    return stopwords.select("language", F.col("word").alias("term"),
                            F.lit(None).cast("string").alias("replacement")).distinct()


def _lemma_mapping(lexicon: DataFrame) -> DataFrame:
    # Every lexicon entry is English.  The language is tied to a column rather
    # than a bare literal so the optimizer keeps the lookup an equi-join.
    language = F.when(F.col("form").isNotNull(), F.lit("en"))
    return lexicon.select(language.alias("language"), F.col("form").alias("term"),
                          F.col("lemma").alias("replacement"))


def _stem_mapping(spread: DataFrame, rules: DataFrame) -> DataFrame:
    """Stems of the different terms in use: the longest rule suffix that fits is replaced."""
    rules = rules.select("language", "suffix", "replacement", "min_stem").distinct()
    terms = spread.where("_tok IS NOT NULL").select("language", F.col("_tok").alias("term")).distinct()
    ends = terms.select("language", "term", F.explode(F.transform(
        F.sequence(F.lit(0), F.length("term")), lambda i: F.substring("term", i + 1, F.length("term")))).alias("suffix"))
    fit = (ends.join(rules, ["language", "suffix"])
           .where(F.length("term") - F.length("suffix") >= F.col("min_stem")))
    best = fit.groupBy("language", "term").agg(
        F.max_by(F.struct("suffix", "replacement"), F.length("suffix")).alias("b"))
    return best.select("language", "term", F.concat(
        F.substring("term", F.lit(1), F.length("term") - F.length(F.col("b")["suffix"])),
        F.col("b")["replacement"]).alias("replacement"))


def remove_stopwords(corpus: DataFrame, stopwords: DataFrame) -> DataFrame:
    return map_tokens(corpus, _stopword_mapping(stopwords), lookup_language(F.col("language")), drop=True)


def lemmatize_corpus(corpus: DataFrame, lexicon: DataFrame) -> DataFrame:
    """English documents with every lexicon form replaced by its lemma."""
    return map_tokens(corpus.where(F.col("language") == "en"), _lemma_mapping(lexicon), F.col("language"))


def stem_corpus(corpus: DataFrame, rules: DataFrame, mode: str = "es") -> DataFrame:
    """Stem Spanish documents (and English ones when ``mode='stem'``) by suffix rules.

    Of the rules whose suffix ends the token and leaves at least ``min_stem``
    characters, the longest suffix is replaced by its replacement, once.
    """
    langs = ["es", "en"] if mode == "stem" else ["es"]
    spread = _spread(corpus.where(F.col("language").isin(*langs)).select("tweet_id", "language", "tokens"))
    return _gather(_replace(spread, _stem_mapping(spread, rules), F.col("language")))


def prepared_corpus(corpus: DataFrame, stopwords: DataFrame, lexicon: DataFrame,
                    rules: DataFrame) -> DataFrame:
    """Tokens after stop words, lemmas (English) and stems (Spanish).

    Documents are taken apart once, pass all lookups, and are put together once.
    """
    spread = _replace(_spread(tokenize(strip_entities(strip_links(corpus)))), _stopword_mapping(stopwords),
                      lookup_language(F.col("language")), drop=True)
    english = _replace(spread.where(F.col("language") == "en"), _lemma_mapping(lexicon), F.col("language"))
    spanish = spread.where(F.col("language") == "es")
    return _gather(english.unionByName(_replace(spanish, _stem_mapping(spanish, rules), F.col("language"))))


def term_counts(prepared: DataFrame) -> DataFrame:
    """Occurrences of each term per language (repeats inside a document counted)."""
    return (prepared.select("language", F.explode("tokens").alias("term"))
            .groupBy("language", "term").agg(F.count(F.lit(1)).alias("count")))


def corpus_stopwords(counts: DataFrame, threshold: int = 4000) -> DataFrame:
    return counts.where(F.col("count") > threshold).select("language", "term")


def prune_tokens(prepared: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Drop domain stop words and one-character tokens; emptied documents stay."""
    mapping = stopwords.select("language", "term", F.lit(None).cast("string").alias("replacement"))
    pruned = map_tokens(prepared, mapping, F.col("language"), drop=True)
    return pruned.withColumn("tokens", F.filter("tokens", lambda t: F.length(t) != 1)) \
                 .select(*document_key(prepared), "tokens")


def build_vocabulary(pruned: DataFrame, min_df: int = 2, max_size: int = MAX_VOCABULARY) -> DataFrame:
    """Terms in at least ``min_df`` documents, most frequent first, ties by term.

    Terms are numbered by a distributed sort per language (no single task
    ranks a whole language), and the first ``max_size`` are kept.
    """
    key = document_key(pruned)
    per_doc = (pruned.select(*key, F.explode("tokens").alias("term"))
               .groupBy(*key, "term").agg(F.count(F.lit(1)).alias("n")))
    stats = (per_doc.groupBy("language", "term")
             .agg(F.sum("n").cast("bigint").alias("count"), F.count(F.lit(1)).alias("doc_freq"))
             .where(F.col("doc_freq") >= min_df))
    ranked = number_rows(stats, [F.col("count").desc(), F.col("term")], ["language"], "position")
    return (ranked.where(F.col("position") < max_size)
            .select("language", F.col("position").cast("int").alias("term_index"), "term", "count",
                    "doc_freq"))


def count_vectors(pruned: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Long-form sparse counts: one row per (language, document, vocabulary term)."""
    per_doc = (pruned.select(*DOC_KEY, F.explode("tokens").alias("term"))
               .groupBy(*DOC_KEY, "term").agg(F.count(F.lit(1)).alias("count")))
    # The vocabulary is capped at MAX_VOCABULARY terms per language.
    vocab = F.broadcast(vocabulary.select("language", "term", "term_index"))
    return per_doc.join(vocab, ["language", "term"]).select(
        "language", "tweet_id", "term_index", "count")


def corpus_summary(corpus: DataFrame, stopwords: DataFrame, vocabulary: DataFrame,
                   languages=("en", "es")) -> DataFrame:
    spark = corpus.sparkSession
    langs = spark.createDataFrame([(lang,) for lang in languages], "language string")
    docs = corpus.groupBy("language").agg(F.count(F.lit(1)).alias("n_docs"))
    stops = stopwords.groupBy("language").agg(F.count(F.lit(1)).alias("n_stopwords"))
    vocab = vocabulary.groupBy("language").agg(F.count(F.lit(1)).alias("vocab_size"))
    out = langs.join(docs, "language", "left").join(stops, "language", "left") \
               .join(vocab, "language", "left")
    return out.select("language", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                    for c in ("n_docs", "n_stopwords", "vocab_size")])
