"""Reference SQL (DuckDB dialect) for the jobs in ``kindred.plans.stores`` and what else works on several tables."""

from kindred.plans.posts_sql import POST_MS_SQL, POST_STORE_MERGE_SQL
from kindred.plans.vocabulary_sql import (
    BEST_MATCH_PER_USER_SQL, OVERLAP_SCORES_SQL, USER_VOCAB_UPSERT_SQL, VOCAB_CTE, WEIGHTED_TERM_COUNTS_SQL, token_list_sql,
)

# Terms counted for each author and UTC day.
_DAILY_COUNTS = f"""WITH stops AS (SELECT list(term) AS words FROM stop_terms WHERE term IS NOT NULL),
eng AS (
  SELECT {POST_MS_SQL} // 86400000 AS day, "user".id_str AS uid, "user".description AS udesc, text
  FROM posts WHERE lang = 'en' AND text IS NOT NULL AND "user".id_str IS NOT NULL),
terms AS (SELECT day, uid, unnest({token_list_sql("udesc", "text", "s.words")}) AS word FROM eng, stops s WHERE day IS NOT NULL),
counts AS (
  SELECT day, uid, word, count(*) AS tf FROM terms
  WHERE NOT starts_with(word, 'tco') AND length(word) >= 2 GROUP BY day, uid, word),
"""

DAILY_INDEX_BACKFILL_SQL = f"""
{_DAILY_COUNTS.strip()}
edges AS (SELECT * FROM counts QUALIFY row_number() OVER (PARTITION BY day, uid ORDER BY tf DESC, word) <= 100),
by_user AS (SELECT * FROM edges QUALIFY day = max(day) OVER (PARTITION BY uid)),
by_word AS (SELECT * FROM edges QUALIFY day = max(day) OVER (PARTITION BY word))
SELECT 'user_vocab' AS store, uid AS name, string_agg(word, '|' ORDER BY word) AS members FROM by_user GROUP BY uid
UNION ALL SELECT 'vocab_user', word, string_agg(uid, '|' ORDER BY uid) FROM by_word GROUP BY word
"""

VOCAB_HISTORY_SQL = f"""
{_DAILY_COUNTS.strip()}
days AS (SELECT DISTINCT uid, day FROM eng WHERE day IS NOT NULL),
so_far AS (SELECT d.uid, d.day, word, sum(tf) AS tf FROM days d JOIN counts c ON c.uid = d.uid AND c.day <= d.day GROUP BY ALL),
top AS (SELECT * FROM so_far QUALIFY row_number() OVER (PARTITION BY uid, day ORDER BY tf DESC, word) <= 100)
SELECT uid, DATE '1970-01-01' + CAST(day AS INTEGER) AS day, string_agg(word, '|' ORDER BY word) AS words FROM top GROUP BY uid, day
"""

STORED_INDEX_REQUESTS_SQL = f"""
WITH {VOCAB_CTE.strip()},
requests AS (
  SELECT DISTINCT request_id, kind, CASE kind WHEN 'word' THEN lower(trim(value, ' ')) ELSE trim(value, ' ') END AS name
  FROM lookups WHERE kind IN ('screen_name', 'word') AND value IS NOT NULL),
best AS (
  SELECT a."user", b."user" AS other, count(*) AS score
  FROM old_pairs a JOIN old_pairs b ON a.word = b.word AND a."user" <> b."user" GROUP BY a."user", b."user"
  QUALIFY row_number() OVER (PARTITION BY a."user" ORDER BY count(*) DESC, b."user") = 1)
SELECT request_id, kind, name,
       CASE kind WHEN 'word' THEN (SELECT string_agg("user", '|' ORDER BY "user") FROM old_pairs WHERE word = name)
                 ELSE (SELECT string_agg(word, '|' ORDER BY word) FROM old_pairs WHERE "user" = name) END AS found,
       b.other, b.score
FROM requests LEFT JOIN best b ON kind = 'screen_name' AND b."user" = name
"""

DAILY_VOCAB_HANDOVER_SQL = rf"""
SELECT "user" || ',' || coalesce(words, '\N') AS value FROM ({USER_VOCAB_UPSERT_SQL})
WHERE NOT regexp_matches("user" || coalesce(words, ''), '[,\r\n]')
"""

DELETED_POSTS_PURGE_SQL = """
WITH feed AS MATERIALIZED (
  SELECT CASE WHEN json_valid(value) THEN value END AS value FROM post_messages),
ids AS (
  SELECT CASE WHEN json_type(value, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(value->>'$.id' AS BIGINT) END AS id,
         CASE WHEN json_type(value, '$.delete.status.id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(value->>'$.delete.status.id' AS BIGINT) END AS gone
  FROM feed)
SELECT gone AS id, (SELECT count(*) FROM posts p WHERE p.id = gone) AS dump_rows,
       (SELECT count(*) FROM ids i WHERE i.id = g.gone) AS feed_rows
FROM (SELECT DISTINCT gone FROM ids WHERE gone IS NOT NULL) g
"""

FEED_ROUND_TRIP_SQL = """
SELECT "user".screen_name AS "user", CAST(timestamp_ms AS BIGINT) AS timestamp, text AS tweet FROM posts
WHERE text IS NOT NULL AND lang = 'en' AND "user".screen_name IS NOT NULL
  AND regexp_full_match(coalesce(timestamp_ms, ''), '[0-9]+')
QUALIFY row_number() OVER (PARTITION BY "user".screen_name ORDER BY CAST(timestamp_ms AS BIGINT) DESC, text DESC) = 1
"""

WEIGHTED_BEST_MATCH_SQL = f"""
WITH top AS (
  SELECT * FROM ({WEIGHTED_TERM_COUNTS_SQL}) QUALIFY row_number() OVER (PARTITION BY uid ORDER BY weight DESC, word) <= 100),
scores AS (
  SELECT a.uid AS "user", b.uid AS other, sum(least(a.weight, b.weight)) AS score
  FROM top a JOIN top b ON a.word = b.word AND a.uid <> b.uid GROUP BY a.uid, b.uid)
SELECT * FROM scores QUALIFY row_number() OVER (PARTITION BY "user" ORDER BY score DESC, other) = 1
"""

# The merged post store in the shape of the raw dump.
_BOTH_DAYS = f"""
WITH posts AS (
  SELECT 'en' AS lang, tid AS id_str, tweet AS text,
         {{'id_str': uid, 'screen_name': uname, 'description': udesc}} AS "user"
  FROM ({POST_STORE_MERGE_SQL})
)
"""

DAILY_MATCH_UPDATE_SQL = f"{_BOTH_DAYS}SELECT * FROM ({BEST_MATCH_PER_USER_SQL})"

DAILY_OVERLAP_UPDATE_SQL = f"{_BOTH_DAYS}SELECT * FROM ({OVERLAP_SCORES_SQL})"
