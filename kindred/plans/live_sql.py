"""Reference SQL (DuckDB dialect) for the live-feed jobs in ``kindred.plans.live``.

Streaming results are final results after all messages, so each is stated
as a batch query over the whole message table.
"""

from kindred.plans.vocabulary_sql import USER_WORD_EDGES_SQL, VOCAB_CTE, token_list_sql

_MESSAGE_CTES = r"""
msgs AS (
  SELECT "partition", "offset", "timestamp" AS arrival, value,
         CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_obj
  FROM post_messages
),
parsed AS (
  SELECT *,
    CASE WHEN is_obj THEN value->>'$.text' END AS text,
    CASE WHEN is_obj THEN value->>'$.lang' END AS lang,
    CASE WHEN is_obj THEN value->>'$.timestamp_ms' END AS timestamp_ms,
    CASE WHEN is_obj THEN value->>'$.user.screen_name' END AS screen_name,
    CASE WHEN is_obj THEN value->>'$.user.id_str' END AS uid,
    CASE WHEN is_obj THEN value->>'$.user.description' END AS udesc,
    CASE WHEN is_obj THEN value->>'$.id_str' END AS id_str,
    CASE WHEN is_obj THEN value->>'$.created_at' END AS created_at,
    CASE WHEN is_obj AND json_type(value, '$.id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(value->>'$.id' AS BIGINT) END AS id
  FROM msgs
),
reasons AS (
  SELECT *, CASE
      WHEN NOT is_obj THEN 'malformed'
      WHEN text IS NULL THEN 'no_text'
      WHEN lang IS DISTINCT FROM 'en' THEN 'language'
      WHEN screen_name IS NULL THEN 'no_user'
      WHEN NOT regexp_full_match(coalesce(timestamp_ms, ''), '[0-9]+')
           OR TRY_CAST(timestamp_ms AS BIGINT) IS NULL THEN 'bad_time' END AS reason
  FROM parsed
),
valid AS (
  SELECT *, screen_name AS "user", CAST(timestamp_ms AS BIGINT) AS ts, text AS tweet
  FROM reasons WHERE reason IS NULL
)
"""


def _with(select: str) -> str:
    return "WITH " + _MESSAGE_CTES.strip() + "\n" + select.strip()


STREAM_MESSAGE_PARSE_SQL = _with(
    """SELECT "partition", "offset", id, id_str, lang, timestamp_ms, text, uid, screen_name FROM parsed"""
)

HAS_TEXT_MESSAGES_SQL = _with(
    """SELECT "partition", "offset" FROM msgs WHERE is_obj AND list_contains(json_keys(value), 'text')"""
)

MESSAGE_QUARANTINE_SQL = _with(
    """SELECT "partition", "offset", reason FROM reasons WHERE reason IS NOT NULL"""
)

STREAM_EXTRACT_ROWS_SQL = _with(
    """SELECT "partition", "offset", "user", ts AS "timestamp", tweet FROM valid"""
)

REALTIME_LATEST_POST_SQL = _with(
    """SELECT "user", ts AS "timestamp", tweet FROM valid
       QUALIFY row_number() OVER (PARTITION BY "user" ORDER BY ts DESC, tweet DESC) = 1"""
)

STREAM_USER_COUNTS_SQL = _with(
    """SELECT "user", count(*) AS messages, max(ts) AS last_timestamp FROM valid GROUP BY "user" """
)

STREAM_DEDUP_REPLAYS_SQL = _with(
    """SELECT "user", ts AS "timestamp", tweet, count(*) AS copies FROM valid GROUP BY 1, 2, 3"""
)

STREAM_POST_STORE_SQL = _with(
    """SELECT id_str AS tid, created_at AS time, text AS tweet, udesc, uid, screen_name AS uname
       FROM valid WHERE id_str IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY id_str ORDER BY created_at DESC NULLS LAST,
         text DESC NULLS LAST, udesc DESC NULLS LAST, uid DESC NULLS LAST,
         screen_name DESC NULLS LAST) = 1"""
)

STREAM_ARRIVAL_LAG_SQL = _with(
    """SELECT date_trunc('hour', arrival AT TIME ZONE 'UTC') AS hour,
              count(*) AS messages,
              count(*) FILTER (WHERE reason IS NULL) AS valid,
              count(*) FILTER (WHERE reason IS NULL
                               AND epoch_ms(arrival) - TRY_CAST(timestamp_ms AS BIGINT) > 3600000) AS late,
              max(epoch_ms(arrival) - TRY_CAST(timestamp_ms AS BIGINT)) FILTER (WHERE reason IS NULL) AS max_lag_ms
       FROM reasons GROUP BY 1"""
)

STREAM_TERM_COUNTS_SQL = _with(
    ", stops AS (SELECT list(term) AS words FROM stop_terms WHERE term IS NOT NULL)\n"
    "SELECT uid, word, count(*) AS tf FROM (\n"
    "  SELECT uid, unnest(" + token_list_sql("udesc", "text", "s.words") + ") AS word\n"
    "  FROM valid, stops s WHERE uid IS NOT NULL)\n"
    "WHERE NOT starts_with(word, 'tco') AND length(word) >= 2 GROUP BY uid, word"
)

STREAM_REALTIME_MATCHES_SQL = (
    "WITH edges AS (" + USER_WORD_EDGES_SQL + "),\n" + _MESSAGE_CTES.strip() + ",\n"
    "stops AS (SELECT list(term) AS words FROM stop_terms WHERE term IS NOT NULL),\n"
    "latest AS (\n"
    "  SELECT \"user\", tweet, uid AS author FROM valid\n"
    "  QUALIFY row_number() OVER (PARTITION BY \"user\" ORDER BY ts DESC, tweet DESC, uid DESC NULLS LAST) = 1),\n"
    "terms AS (\n"
    "  SELECT DISTINCT \"user\", author, word FROM (\n"
    "    SELECT \"user\", author, unnest(" + token_list_sql("NULL", "tweet", "s.words") + ") AS word\n"
    "    FROM latest, stops s)\n"
    "  WHERE NOT starts_with(word, 'tco') AND length(word) >= 2),\n"
    "scores AS (\n"
    "  SELECT t.\"user\", e.uid AS other, count(*) AS score FROM terms t JOIN edges e ON e.word = t.word\n"
    "  WHERE t.author IS NULL OR e.uid <> t.author GROUP BY 1, 2)\n"
    "SELECT \"user\", other, score FROM scores\n"
    "QUALIFY row_number() OVER (PARTITION BY \"user\" ORDER BY score DESC, other) = 1"
)

STREAM_USER_VOCAB_SQL = _with(
    ", stops AS (SELECT list(term) AS words FROM stop_terms WHERE term IS NOT NULL),\n"
    "counts AS (\n"
    "  SELECT uid, word, count(*) AS tf FROM (\n"
    "    SELECT uid, unnest(" + token_list_sql("udesc", "text", "s.words") + ") AS word\n"
    "    FROM valid, stops s WHERE uid IS NOT NULL)\n"
    "  WHERE NOT starts_with(word, 'tco') AND length(word) >= 2 GROUP BY uid, word)\n"
    "SELECT uid, word, tf FROM counts\n"
    "QUALIFY row_number() OVER (PARTITION BY uid ORDER BY tf DESC, word) <= 100"
)

STREAM_ACTIVE_MATCHES_SQL = "WITH " + VOCAB_CTE.strip() + ",\n" + _MESSAGE_CTES.strip() + """,
active AS (SELECT DISTINCT DATE '1970-01-01' + CAST(ts // 86400000 AS INTEGER) AS day, "user" FROM valid),
words AS (SELECT day, "user", word FROM active JOIN old_pairs USING ("user"))
SELECT a.day, a."user", b."user" AS other, count(*) AS score
FROM words a JOIN words b ON a.day = b.day AND a.word = b.word AND a."user" <> b."user"
GROUP BY a.day, a."user", b."user"
QUALIFY row_number() OVER (PARTITION BY a.day, a."user" ORDER BY count(*) DESC, b."user") = 1
"""
