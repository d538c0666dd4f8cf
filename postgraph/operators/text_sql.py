"""Reference SQL (DuckDB dialect) for the text-preparation operators."""

from postgraph.operators.posts_sql import POSTS_CTE

TEXT_CTE = POSTS_CTE + r""",
corpus AS (SELECT DISTINCT tweet_id, text, language FROM posts WHERE language IN ('en', 'es')),
linkless AS (
  SELECT tweet_id, language,
         regexp_replace(text, 'https?://[\p{L}\p{N}_:#@%/;$()~?+,\-.<=\\&]*', ', ', 'g') AS text
  FROM corpus
),
entityless AS (
  SELECT tweet_id, language, array_to_string(list_filter(
           regexp_split_to_array(regexp_replace(text, '[!-/:-?\[-`{-~]', ' ', 'g'),
                                 '[\p{Z}\t-\r\x{1C}-\x{1F}\x{85}]+'),
           lambda w: w <> '' AND NOT starts_with(w, '@')), ' ') AS text
  FROM linkless
),
tokenized AS (
  SELECT tweet_id, language, list_filter(list_transform(
           list_filter(regexp_split_to_array(text, '[\p{Z}\t-\r\x{1C}-\x{1F}\x{85}]+'),
                       lambda w: w <> ''),
           lambda w: regexp_replace(lower(w), '[@“”¡]', '', 'g')), lambda w: w <> '') AS tokens
  FROM entityless
),
stoplists AS (SELECT language, list(DISTINCT word) AS sw FROM stopwords GROUP BY language),
unstopped AS (
  SELECT t.tweet_id, t.language,
         list_filter(t.tokens, lambda x: NOT list_contains(coalesce(s.sw, []::VARCHAR[]), x)) AS tokens
  FROM tokenized t
  LEFT JOIN stoplists s ON s.language = CASE WHEN t.language = 'es' THEN 'es' ELSE 'en' END
),
positions AS (
  SELECT tweet_id, language, unnest(tokens) AS tok, generate_subscripts(tokens, 1) AS pos
  FROM unstopped
),
lemmatized AS (
  SELECT p.tweet_id, p.language, list(coalesce(l.lemma, p.tok) ORDER BY p.pos) AS tokens
  FROM positions p LEFT JOIN lexicon l ON l.form = p.tok
  WHERE p.language = 'en' GROUP BY p.tweet_id, p.language
  UNION ALL
  SELECT tweet_id, language, tokens FROM unstopped WHERE language = 'en' AND len(tokens) = 0
),
rules AS (SELECT DISTINCT language, suffix, replacement, min_stem FROM suffix_rules),
stem_choice AS (
  SELECT p.tweet_id, p.language, p.pos, p.tok,
         arg_max(left(p.tok, length(p.tok) - length(r.suffix)) || r.replacement, length(r.suffix))
           AS stem
  FROM positions p JOIN rules r
    ON r.language = p.language AND ends_with(p.tok, r.suffix)
   AND length(p.tok) - length(r.suffix) >= r.min_stem
  WHERE p.language = 'es'
  GROUP BY ALL
),
stemmed AS (
  SELECT p.tweet_id, p.language, list(coalesce(s.stem, p.tok) ORDER BY p.pos) AS tokens
  FROM positions p LEFT JOIN stem_choice s
    ON s.tweet_id = p.tweet_id AND s.language = p.language AND s.pos = p.pos
  WHERE p.language = 'es' GROUP BY p.tweet_id, p.language
  UNION ALL
  SELECT tweet_id, language, tokens FROM unstopped WHERE language = 'es' AND len(tokens) = 0
),
prepared AS (SELECT * FROM lemmatized UNION ALL SELECT * FROM stemmed),
term_counts AS (
  SELECT language, term, count(*)::BIGINT AS count
  FROM (SELECT language, unnest(tokens) AS term FROM prepared) GROUP BY language, term
),
domain_stops AS (SELECT language, term FROM term_counts WHERE count > 4000),
stoplists2 AS (SELECT language, list(term) AS sw FROM domain_stops GROUP BY language),
pruned AS (
  SELECT p.tweet_id, p.language,
         list_filter(p.tokens, lambda x: NOT list_contains(coalesce(s.sw, []::VARCHAR[]), x)
                                      AND length(x) <> 1) AS tokens
  FROM prepared p LEFT JOIN stoplists2 s ON s.language = p.language
),
doc_terms AS (
  SELECT language, tweet_id, term, count(*)::BIGINT AS n
  FROM (SELECT language, tweet_id, unnest(tokens) AS term FROM pruned) GROUP BY ALL
),
vocabulary AS (
  SELECT language, (row_number() OVER (PARTITION BY language ORDER BY count DESC, term) - 1)::INTEGER
           AS term_index, term, count, doc_freq
  FROM (SELECT language, term, sum(n)::BIGINT AS count, count(*)::BIGINT AS doc_freq
        FROM doc_terms GROUP BY language, term HAVING count(*) >= 2)
  QUALIFY term_index < 262144
)"""


def _q(body: str) -> str:
    return "WITH " + TEXT_CTE + "\n" + body


STRIPPED_LINKS = _q("SELECT tweet_id, language, text FROM linkless")
STRIPPED_ENTITIES = _q("SELECT tweet_id, language, text FROM entityless")
TOKENS = _q("SELECT tweet_id, language, tokens FROM tokenized")
TOKENS_WITHOUT_STOPWORDS = _q("SELECT tweet_id, language, tokens FROM unstopped")
LEMMATIZED_TOKENS = _q("SELECT tweet_id, language, tokens FROM lemmatized")
STEMMED_TOKENS = _q("SELECT tweet_id, language, tokens FROM stemmed")
TERM_COUNTS = _q("SELECT language, term, count FROM term_counts")
DOMAIN_STOPWORDS = _q("SELECT language, term FROM domain_stops")
PRUNED_TOKENS = _q("SELECT tweet_id, language, tokens FROM pruned")
VOCABULARY = _q("SELECT language, term_index, term, count, doc_freq FROM vocabulary")
COUNT_VECTORS = _q("""
SELECT d.language, d.tweet_id, v.term_index, d.n AS count
FROM doc_terms d JOIN vocabulary v ON v.language = d.language AND v.term = d.term""")
CORPUS_SUMMARY = _q("""
SELECT l.language,
       (SELECT count(*) FROM corpus c WHERE c.language = l.language)::BIGINT AS n_docs,
       (SELECT count(*) FROM domain_stops s WHERE s.language = l.language)::BIGINT AS n_stopwords,
       (SELECT count(*) FROM vocabulary v WHERE v.language = l.language)::BIGINT AS vocab_size
FROM (VALUES ('en'), ('es')) l(language)""")
