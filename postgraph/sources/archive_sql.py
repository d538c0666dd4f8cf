"""Reference SQL (DuckDB dialect) for the archive, replay and collector outputs."""

from postgraph.operators.graph_sql import GRAPH_CTE
from postgraph.operators.posts_sql import FLAT_POSTS_CTE

ARCHIVE_CTE = r"""
split AS (
  SELECT source_file, line_no, line, string_split(line, chr(9) || chr(9)) AS f FROM post_archive
),
records AS (
  SELECT * FROM split
  WHERE len(f) = 10 AND regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
    AND f[5] IN ('True', 'False')
),
archive_posts AS (
  SELECT f[1] AS user_name, CASE WHEN f[2] <> 'None' THEN f[2] END AS location,
         CAST(f[3] AS BIGINT) AS timestamp_ms, f[4] AS tweet_id, f[5] = 'True' AS retweet,
         f[6] AS text, f[7] AS language,
         CASE WHEN f[8] = '' THEN []::VARCHAR[] ELSE string_split(f[8], ',') END AS user_mentions,
         CASE WHEN f[9] <> 'None' THEN string_split(f[9], ',') END AS hashtags,
         CASE WHEN f[10] <> 'None' THEN string_split(f[10], ',') END AS urls
  FROM records
)"""

ARCHIVE_POSTS = "WITH " + ARCHIVE_CTE + "\nSELECT * FROM archive_posts"

ARCHIVE_MENTION_GRAPH = "WITH " + ARCHIVE_CTE + r""",
distinct_posts AS (SELECT DISTINCT * FROM archive_posts),
edges AS (
  SELECT DISTINCT m AS src, user_name AS dst, timestamp_ms, tweet_id, retweet, text, language,
         hashtags, urls
  FROM (SELECT *, unnest(list_distinct(user_mentions)) AS m FROM distinct_posts) WHERE m IS NOT NULL
)
SELECT src, dst, count(*)::BIGINT AS weight FROM edges WHERE src <> dst GROUP BY src, dst"""

ARCHIVE_LINES = "SELECT source_file, line_no, line FROM post_archive"

REPLAYED_MESSAGES = """
SELECT (row_number() OVER (ORDER BY received_at, kafka_partition, kafka_offset) - 1)::BIGINT AS seq,
       CAST(received_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS received_at, value
FROM post_messages"""

STREAMED_MENTION_EDGES = "WITH " + FLAT_POSTS_CTE + """
SELECT m AS src, user_name AS dst, timestamp_ms, tweet_id, retweet, text, language, hashtags, urls
FROM (SELECT *, unnest(user_mentions) AS m FROM flat)"""

STREAMED_HASHTAG_GRAPH = "WITH " + FLAT_POSTS_CTE + """,
tagged AS (SELECT row_number() OVER () AS pid, hashtags FROM flat WHERE hashtags IS NOT NULL),
tags AS (SELECT pid, unnest(hashtags) AS h FROM tagged)
SELECT x.h AS src, y.h AS dst, count(*)::BIGINT AS weight
FROM tags x JOIN tags y ON x.pid = y.pid AND x.h < y.h GROUP BY 1, 2"""

DAILY_MENTION_GRAPH = "WITH RECURSIVE " + GRAPH_CTE + """
SELECT CAST(make_timestamp(timestamp_ms * 1000) AS DATE) AS day, src, dst, count(*)::BIGINT AS weight
FROM mentions WHERE src <> dst GROUP BY ALL"""
