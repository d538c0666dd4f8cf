"""Reference SQL (DuckDB dialect) for the graph and statistics operators.

Built on the post table of :mod:`postgraph.operators.posts_sql`; the graph
algorithms are written the plain way (transitive closure, unrolled
iterations), which is exact and small enough for test-scale tables.
"""

from postgraph.operators.posts_sql import POSTS_CTE

GRAPH_CTE = POSTS_CTE + r""",
vertices AS (
  SELECT DISTINCT id FROM (
    SELECT user_name AS id FROM posts
    UNION ALL SELECT unnest(user_mentions) AS id FROM posts) WHERE id IS NOT NULL
),
mentions AS (
  SELECT DISTINCT m AS src, user_name AS dst, timestamp_ms, tweet_id, retweet, text, language,
         hashtags, urls
  FROM (SELECT *, unnest(user_mentions) AS m FROM posts) WHERE m IS NOT NULL
),
edges AS (
  SELECT src, dst, count(*)::BIGINT AS weight FROM mentions WHERE src <> dst GROUP BY src, dst
),
und AS (
  SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM edges
),
nbrs AS (
  SELECT id, count(*)::BIGINT AS neighbours FROM (
    SELECT a AS id FROM und UNION ALL SELECT b AS id FROM und) GROUP BY id
),
tri_list AS (
  SELECT x.a AS u, x.b AS v, y.b AS w
  FROM und x JOIN und y ON x.a = y.a AND x.b < y.b
  JOIN und z ON z.a = x.b AND z.b = y.b
),
tri AS (
  SELECT v.id, coalesce(t.n, 0)::BIGINT AS triangles FROM vertices v LEFT JOIN (
    SELECT id, count(*) AS n FROM (
      SELECT u AS id FROM tri_list UNION ALL SELECT v FROM tri_list UNION ALL SELECT w FROM tri_list)
    GROUP BY id) t ON t.id = v.id
),
indeg AS (SELECT dst AS id, count(*)::BIGINT AS in_degree, sum(weight)::BIGINT AS in_weight
          FROM edges GROUP BY dst),
outdeg AS (SELECT src AS id, count(*)::BIGINT AS out_degree, sum(weight)::BIGINT AS out_weight
           FROM edges GROUP BY src),
deg AS (SELECT id, count(*)::BIGINT AS degree FROM (
          SELECT src AS id FROM edges UNION ALL SELECT dst FROM edges) GROUP BY id),
paths AS (SELECT e1.src AS a, e1.dst AS b, e2.dst AS c FROM edges e1 JOIN edges e2 ON e1.dst = e2.src),
path_counts AS (SELECT a AS id, count(*)::BIGINT AS paths FROM paths WHERE a <> c GROUP BY a),
reach AS (SELECT a AS id, count(DISTINCT c)::BIGINT AS reach FROM paths WHERE a <> c GROUP BY a),
coef AS (
  SELECT d.id,
    CASE WHEN n.neighbours >= 2 THEN 2.0 * t.triangles / (n.neighbours * (n.neighbours - 1.0)) END
      AS coefficient,
    CASE WHEN d.degree = 2 THEN NULL WHEN t.triangles = 0 THEN 0.0
         ELSE t.triangles / (d.degree * (d.degree - 2.0)) END AS legacy_coefficient
  FROM deg d JOIN nbrs n ON n.id = d.id JOIN tri t ON t.id = d.id
)"""

COMPONENTS_CTE = GRAPH_CTE + r""",
sym AS (SELECT a AS u, b AS v FROM und UNION ALL SELECT b, a FROM und),
closure(id, r) AS (
  SELECT id, id FROM vertices
  UNION
  SELECT sym.v, closure.r FROM closure JOIN sym ON closure.id = sym.u
),
components AS (SELECT id, min(r) AS component FROM closure GROUP BY id)"""


def _with(cte: str, body: str) -> str:
    return "WITH RECURSIVE " + cte + "\n" + body


USER_VERTICES = _with(GRAPH_CTE, "SELECT id FROM vertices")
MENTION_EDGES = _with(GRAPH_CTE, "SELECT * FROM mentions")
WEIGHTED_EDGES = _with(GRAPH_CTE, "SELECT * FROM edges")
HASHTAG_VERTICES = _with(GRAPH_CTE, """
SELECT DISTINCT h AS id FROM (SELECT unnest(hashtags) AS h FROM posts) WHERE h IS NOT NULL""")
HASHTAG_EDGES = _with(GRAPH_CTE + """,
tagged AS (SELECT row_number() OVER () AS pid, hashtags FROM posts WHERE hashtags IS NOT NULL),
tags AS (SELECT pid, unnest(hashtags) AS h FROM tagged)""", """
SELECT x.h AS src, y.h AS dst, count(*)::BIGINT AS weight
FROM tags x JOIN tags y ON x.pid = y.pid AND x.h < y.h
GROUP BY 1, 2""")
IN_DEGREES = _with(GRAPH_CTE, "SELECT * FROM indeg")
OUT_DEGREES = _with(GRAPH_CTE, "SELECT * FROM outdeg")
DEGREES = _with(GRAPH_CTE, "SELECT * FROM deg")
TOP_MENTIONED_USERS = _with(GRAPH_CTE, """
SELECT id, out_degree, out_weight,
       (row_number() OVER (ORDER BY out_degree DESC, id))::INTEGER AS rank
FROM outdeg ORDER BY out_degree DESC, id LIMIT 20""")
TRIANGLE_COUNTS = _with(GRAPH_CTE, "SELECT * FROM tri")
TRIANGLE_TOTAL = _with(GRAPH_CTE, "SELECT (count(*))::BIGINT AS n_triangles FROM tri_list")
TWO_HOP_PATHS = _with(GRAPH_CTE, "SELECT a, b, c FROM paths")
TWO_HOP_PATH_COUNTS = _with(GRAPH_CTE, "SELECT * FROM path_counts")
TWO_HOP_REACH = _with(GRAPH_CTE, "SELECT * FROM reach")
EGO_NETWORKS = _with(GRAPH_CTE, """
SELECT v.id, coalesce(n.neighbours, 0)::BIGINT AS neighbours, t.triangles AS neighbour_links
FROM vertices v LEFT JOIN nbrs n ON n.id = v.id JOIN tri t ON t.id = v.id""")
CLUSTERING_COEFFICIENTS = _with(GRAPH_CTE, "SELECT * FROM coef")
CONNECTED_COMPONENTS = _with(COMPONENTS_CTE, "SELECT id, component FROM components")
COMPONENT_COUNT = _with(COMPONENTS_CTE,
                        "SELECT count(DISTINCT component)::BIGINT AS n_components FROM components")
LARGEST_COMPONENTS = _with(COMPONENTS_CTE, """
SELECT component, count(*)::BIGINT AS count, count(*) / (SELECT count(*) FROM vertices) AS share
FROM components GROUP BY component ORDER BY count DESC, component LIMIT 5""")


def _pagerank(reverse: bool) -> str:
    s, d = ("dst", "src") if reverse else ("src", "dst")
    return _with(GRAPH_CTE + f""",
pe AS (SELECT {s} AS s, {d} AS d FROM edges),
od AS (SELECT s, count(*) AS deg FROM pe GROUP BY s),
pr(it, id, r) AS (
  SELECT 0, id, 1.0::DOUBLE FROM vertices
  UNION ALL
  SELECT p.it + 1, v.id, 0.15 + 0.85 * coalesce(
     (SELECT sum(q.r / od.deg) FROM pe JOIN od ON od.s = pe.s
      JOIN pr q ON q.id = pe.s AND q.it = p.it WHERE pe.d = v.id), 0)
  FROM (SELECT DISTINCT it FROM pr) p, vertices v WHERE p.it < 10
)""", """
SELECT id, r * (SELECT count(*) FROM vertices) / (SELECT sum(r) FROM pr WHERE it = 10) AS pagerank
FROM pr WHERE it = 10""")


PAGERANK = _pagerank(False)
PAGERANK_REVERSED = _pagerank(True)


def _hist_ctes(p: str, values_sql: str, lower: float, upper: float, bins: int = 20) -> str:
    """Trimmed-histogram steps over ``values_sql`` (one column x), names prefixed by ``p``."""
    return f""",
{p}vals AS ({values_sql}),
{p}ord AS (SELECT x, (row_number() OVER (ORDER BY x DESC) - 1) AS i, count(*) OVER () AS n
           FROM {p}vals),
{p}kept AS (SELECT x FROM {p}ord
            WHERE i >= round_even((1 - {upper!r}::DOUBLE) * n, 0)
              AND i < round_even((1 - {lower!r}::DOUBLE) * n, 0)),
{p}rng AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
                  CASE WHEN min(x) = max(x) THEN 1.0 / {bins} ELSE (max(x) - min(x)) / {bins} END AS w
           FROM {p}kept HAVING count(*) > 0),
{p}binned AS (SELECT least(floor((x - lo) / w), {bins - 1})::INTEGER AS bin FROM {p}kept, {p}rng)"""


def _hist_select(p: str, label: str = "", bins: int = 20) -> str:
    return f"""
SELECT {label} b.i::INTEGER AS bin, lo + b.i * w AS lo, lo + (b.i + 1) * w AS hi,
       (SELECT count(*) FROM {p}binned WHERE {p}binned.bin = b.i)::BIGINT AS count
FROM {p}rng, range({bins}) b(i)"""


POST_INSTANCE_COUNTS = _with(GRAPH_CTE, """
SELECT tweet_id, count(*)::BIGINT AS count FROM posts GROUP BY tweet_id""")
POST_INSTANCE_HISTOGRAM = _with(GRAPH_CTE + _hist_ctes(
    "h_", "SELECT count(*)::DOUBLE AS x FROM posts GROUP BY tweet_id", 0.05, 0.975), _hist_select("h_"))
TWO_HOP_HISTOGRAM = _with(GRAPH_CTE + _hist_ctes(
    "h_", "SELECT paths::DOUBLE AS x FROM path_counts", 0.05, 0.975), _hist_select("h_"))
COEFFICIENT_HISTOGRAM = _with(GRAPH_CTE + _hist_ctes(
    "h_", "SELECT coefficient AS x FROM coef WHERE coefficient IS NOT NULL", 0.0, 1.0),
    _hist_select("h_"))
DEGREE_HISTOGRAMS = _with(
    GRAPH_CTE + _hist_ctes("hi_", "SELECT in_degree::DOUBLE AS x FROM indeg", 0.05, 0.95)
    + _hist_ctes("ho_", "SELECT out_degree::DOUBLE AS x FROM outdeg", 0.05, 0.95),
    _hist_select("hi_", "'in' AS direction,") + "\nUNION ALL" + _hist_select("ho_", "'out',"))

DATASET_SUMMARY = _with(GRAPH_CTE, """
SELECT (SELECT count(*) FROM posts)::BIGINT AS n_tweets,
       (SELECT count(*) FROM vertices)::BIGINT AS n_users,
       (SELECT count(*) FROM edges)::BIGINT AS n_edges,
       (SELECT count(DISTINCT h) FROM (SELECT unnest(hashtags) AS h FROM posts))::BIGINT AS n_hashtags,
       (SELECT count(*) FROM posts) / (SELECT count(*) FROM vertices) AS posts_per_user""")
LANGUAGE_DISTRIBUTION = _with(GRAPH_CTE, """
SELECT language, count(*)::BIGINT AS count FROM posts GROUP BY language
ORDER BY count DESC, language ASC NULLS LAST LIMIT 20""")
LANGUAGE_NAMES = _with(GRAPH_CTE, """
SELECT d.language, d.count, coalesce(l.name, 'Not available') AS name FROM (
  SELECT language, count(*)::BIGINT AS count FROM posts GROUP BY language
  ORDER BY count DESC, language ASC NULLS LAST LIMIT 20) d
LEFT JOIN languages l ON l.code = d.language""")
REPOST_DISTRIBUTION = _with(GRAPH_CTE, """
SELECT retweet, count(*)::BIGINT AS count FROM posts GROUP BY retweet""")

WALK_TRANSITIONS = _with(GRAPH_CTE, """
SELECT src, dst,
       (coalesce(sum(weight) OVER (PARTITION BY src ORDER BY dst
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))::BIGINT AS lo,
       (sum(weight) OVER (PARTITION BY src ORDER BY dst
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS hi,
       (sum(weight) OVER (PARTITION BY src))::BIGINT AS total
FROM edges""")
USER_LANGUAGE = _with(GRAPH_CTE, """
SELECT v.id, f.language FROM vertices v LEFT JOIN (
  SELECT src AS id, language,
         row_number() OVER (PARTITION BY src ORDER BY timestamp_ms, tweet_id, language NULLS LAST) AS r
  FROM mentions) f ON f.id = v.id AND f.r = 1""")
LANGUAGE_VERTICES = _with(GRAPH_CTE, """
SELECT DISTINCT user_name AS id FROM posts WHERE language = 'en'""")
