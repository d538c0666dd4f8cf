"""Reference SQL (DuckDB dialect) for the message and post operators.

Each constant is a complete query over the stored tables, registered as views
under their table names.  The tests run it beside the Spark operator and
compare the rows; the SQL reads the JSON with DuckDB's own functions, so the
two sides share no parsing logic.
"""

# Every message with its parsed JSON (NULL unless it is one well-formed object),
# its verdict and the content it carries.
JUDGED_MESSAGES_CTE = r"""
raw AS (
  SELECT kafka_partition, kafka_offset, value,
         CASE WHEN value IS NOT NULL AND json_valid(value)
                   AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j
  FROM post_messages
),
shaped AS (
  SELECT *, j IS NOT NULL AS parsed,
         coalesce(json_type(j, '$.retweeted_status') = 'OBJECT', false) AS is_repost,
         coalesce(json_type(j, '$.truncated') = 'BOOLEAN'
                  AND json_extract_string(j, '$.truncated') = 'true', false) AS outer_trunc
  FROM raw
),
content AS (
  SELECT *, CASE WHEN is_repost THEN json_extract(j, '$.retweeted_status') ELSE j END AS c
  FROM shaped
),
flags AS (
  SELECT *,
         coalesce(json_type(c, '$.truncated') = 'BOOLEAN'
                  AND json_extract_string(c, '$.truncated') = 'true', false) AS content_trunc,
         json_extract_string(j, '$.timestamp_ms') AS ts_text
  FROM content
),
judged AS (
  SELECT *,
    CASE
      WHEN NOT parsed THEN 'bad_json'
      WHEN json_exists(j, '$.delete') OR json_exists(j, '$.limit')
           OR json_extract_string(j, '$.id_str') IS NULL THEN 'not_a_post'
      WHEN json_type(j, '$.user') IS DISTINCT FROM 'OBJECT'
           OR json_extract_string(j, '$.user.screen_name') IS NULL THEN 'missing_user'
      WHEN ts_text IS NULL OR NOT regexp_full_match(ts_text, '-?[0-9]+')
           OR TRY_CAST(ts_text AS BIGINT) IS NULL THEN 'missing_timestamp'
      WHEN (outer_trunc AND json_extract_string(j, '$.extended_tweet.full_text') IS NULL)
        OR (content_trunc AND json_extract_string(c, '$.extended_tweet.full_text') IS NULL)
        THEN 'missing_extended'
    END AS reason
  FROM flags
)"""

# Flat post rows of the valid messages, one per delivery.
FLAT_POSTS_CTE = JUDGED_MESSAGES_CTE + r""",
valid AS (
  SELECT *,
    CASE WHEN outer_trunc THEN json_extract(j, '$.extended_tweet.entities')
         ELSE json_extract(j, '$.entities') END AS oe,
    CASE WHEN content_trunc THEN json_extract(c, '$.extended_tweet.entities')
         ELSE json_extract(c, '$.entities') END AS ce
  FROM judged WHERE reason IS NULL
),
flat AS (
  SELECT
    json_extract_string(j, '$.id_str') AS status_id,
    json_extract_string(j, '$.user.id_str') AS user_id,
    json_extract_string(j, '$.user.screen_name') AS user_name,
    json_extract_string(j, '$.user.location') AS location,
    CAST(ts_text AS BIGINT) AS timestamp_ms,
    json_extract_string(c, '$.id_str') AS tweet_id,
    is_repost AS retweet,
    CASE WHEN content_trunc THEN json_extract_string(c, '$.extended_tweet.full_text')
         ELSE json_extract_string(c, '$.text') END AS text,
    json_extract_string(j, '$.lang') AS language,
    CASE WHEN json_type(oe, '$.user_mentions') = 'ARRAY'
         THEN list_transform(json_extract(oe, '$.user_mentions[*]'),
                             lambda x: json_extract_string(x, '$.id_str'))
         ELSE []::VARCHAR[] END AS user_mention_ids,
    CASE WHEN json_type(oe, '$.user_mentions') = 'ARRAY'
         THEN list_transform(json_extract(oe, '$.user_mentions[*]'),
                             lambda x: json_extract_string(x, '$.screen_name'))
         ELSE []::VARCHAR[] END AS user_mentions,
    CASE WHEN json_type(ce, '$.hashtags') = 'ARRAY' AND json_array_length(ce, '$.hashtags') > 0
         THEN list_transform(json_extract(ce, '$.hashtags[*]'),
                             lambda x: json_extract_string(x, '$.text')) END AS hashtags,
    CASE WHEN json_type(ce, '$.urls') = 'ARRAY' AND json_array_length(ce, '$.urls') > 0
         THEN list_transform(json_extract(ce, '$.urls[*]'),
                             lambda x: json_extract_string(x, '$.expanded_url')) END AS urls
  FROM valid
)"""

# The deduplicated post table.
POSTS_CTE = FLAT_POSTS_CTE + r""",
posts AS (SELECT DISTINCT * FROM flat)"""

PARSED_MESSAGES = "WITH " + JUDGED_MESSAGES_CTE + r"""
SELECT kafka_partition, kafka_offset, parsed,
       json_extract_string(j, '$.id_str') AS status_id,
       is_repost,
       CASE WHEN json_type(j, '$.truncated') = 'BOOLEAN'
            THEN json_extract_string(j, '$.truncated') = 'true' END AS outer_truncated,
       json_extract_string(c, '$.id_str') AS content_id,
       CASE WHEN json_type(c, '$.truncated') = 'BOOLEAN'
            THEN json_extract_string(c, '$.truncated') = 'true' END AS content_truncated
FROM judged"""

MESSAGE_VERDICTS = "WITH " + JUDGED_MESSAGES_CTE + r"""
SELECT kafka_partition, kafka_offset, reason IS NULL AS valid, reason FROM judged"""

FLAT_POSTS = "WITH " + FLAT_POSTS_CTE + "\nSELECT * FROM flat"

DISTINCT_POSTS = "WITH " + POSTS_CTE + "\nSELECT * FROM posts"

REPOST_RESOLUTION = "WITH " + FLAT_POSTS_CTE + "\nSELECT status_id, retweet, tweet_id FROM flat"

FULL_TEXTS = "WITH " + FLAT_POSTS_CTE + "\nSELECT status_id, text FROM flat"

MENTION_LISTS = ("WITH " + FLAT_POSTS_CTE
                 + "\nSELECT status_id, user_mentions, user_mention_ids FROM flat")

HASHTAG_LISTS = "WITH " + FLAT_POSTS_CTE + "\nSELECT status_id, hashtags FROM flat"

URL_LISTS = "WITH " + FLAT_POSTS_CTE + "\nSELECT status_id, urls FROM flat"

KEYWORD_POSTS = "WITH " + POSTS_CTE + r"""
SELECT * FROM posts
WHERE list_has_any(regexp_split_to_array(lower(text), '[^\p{L}\p{N}]+'), ['vaccine', 'vacuna'])"""

LANGUAGE_CORPUS = "WITH " + POSTS_CTE + r"""
SELECT DISTINCT tweet_id, text, language FROM posts WHERE language IN ('en', 'es')"""

LANGUAGE_LOOKUP = "SELECT code, status, name FROM languages"
