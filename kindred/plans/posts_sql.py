"""Reference SQL (DuckDB dialect) for the post-dump jobs in ``kindred.plans.posts``."""

# Post time in epoch milliseconds: digits-only timestamp_ms, else created_at.
POST_MS_SQL = r"""
CASE WHEN regexp_full_match(coalesce(timestamp_ms, ''), '[0-9]+')
          AND TRY_CAST(timestamp_ms AS BIGINT) IS NOT NULL
     THEN CAST(timestamp_ms AS BIGINT)
     ELSE epoch_ms(coalesce(
            CASE WHEN regexp_full_match(created_at, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}')
                 THEN try_strptime(created_at, '%a %b %d %H:%M:%S +0000 %Y') END,
            CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                 THEN try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') END))
END
"""

_TIMED = f"timed AS (SELECT *, {POST_MS_SQL} AS ms FROM posts)"


def _timed(select: str) -> str:
    return "WITH " + _TIMED + "\n" + select.strip()


POST_DEDUP_SQL = """
SELECT id, max(id_str) AS id_str, max(created_at) AS created_at, max(lang) AS lang,
       max(text) AS text, max("user".id_str) AS uid, count(*) AS copies
FROM posts GROUP BY id
"""

LATEST_PROFILE_PER_USER_SQL = _timed("""
SELECT "user".id_str AS uid, "user".screen_name AS screen_name, "user".description AS description,
       "user".followers_count AS followers_count, ms AS as_of
FROM timed WHERE "user".id_str IS NOT NULL AND ms IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY "user".id_str ORDER BY ms DESC, id DESC,
  "user".screen_name DESC NULLS LAST, "user".description DESC NULLS LAST,
  "user".followers_count DESC NULLS LAST) = 1
""")

SCREEN_NAME_HISTORY_SQL = _timed("""
SELECT "user".id_str AS uid, "user".screen_name AS screen_name, min(ms) AS first_ms,
       max(ms) AS last_ms, count(*) AS posts
FROM timed
WHERE "user".id_str IS NOT NULL AND "user".screen_name IS NOT NULL AND ms IS NOT NULL
GROUP BY 1, 2
""")

DAILY_LANGUAGE_MIX_SQL = _timed("""
SELECT CAST(make_timestamp(ms * 1000) AS DATE) AS day, lang, count(*) AS posts
FROM timed WHERE ms IS NOT NULL GROUP BY 1, 2
""")

USER_ACTIVITY_SUMMARY_SQL = _timed("""
SELECT "user".id_str AS uid, count(*) AS posts, count(*) FILTER (WHERE lang = 'en') AS english_posts,
       count(DISTINCT CAST(make_timestamp(ms * 1000) AS DATE)) AS active_days,
       min(ms) AS first_ms, max(ms) AS last_ms
FROM timed WHERE "user".id_str IS NOT NULL GROUP BY 1
""")

HASHTAG_DAILY_COUNTS_SQL = _timed("""
SELECT day, lower(h.text) AS tag, count(*) AS uses FROM (
  SELECT CAST(make_timestamp(ms * 1000) AS DATE) AS day, unnest(entities.hashtags) AS h
  FROM timed WHERE ms IS NOT NULL)
WHERE h.text IS NOT NULL GROUP BY 1, 2
""")

MENTION_COUNTS_SQL = """
SELECT m.screen_name AS screen_name, count(*) AS mentions, count(DISTINCT uid) AS mentioners FROM (
  SELECT "user".id_str AS uid, unnest(entities.user_mentions) AS m FROM posts)
WHERE m.screen_name IS NOT NULL GROUP BY 1
"""

TOP_RETWEETED_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY reposts DESC, screen_name) AS INTEGER) AS rank,
       screen_name, reposts, max_count
FROM (SELECT retweeted_status."user".screen_name AS screen_name, count(*) AS reposts,
             max(retweeted_status.retweet_count) AS max_count
      FROM posts WHERE retweeted_status."user".screen_name IS NOT NULL GROUP BY 1)
QUALIFY rank <= 100
"""

REPLY_PAIRS_SQL = """
SELECT "user".id_str AS uid, in_reply_to_screen_name AS reply_to, count(*) AS replies
FROM posts WHERE "user".id_str IS NOT NULL AND in_reply_to_screen_name IS NOT NULL GROUP BY 1, 2
"""

BBOX_POSTS_SQL = """
SELECT id, lon, lat FROM posts
WHERE lon IS NOT NULL AND lat IS NOT NULL AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
"""

LOCATED_POST_GRID_SQL = """
SELECT cell_lon, cell_lat, count(*) AS posts, count(DISTINCT uid) AS users FROM (
  SELECT CAST(CASE WHEN lon = 180 THEN 170 ELSE floor(lon / 10) * 10 END AS INTEGER) AS cell_lon,
         CAST(CASE WHEN lat = 90 THEN 80 ELSE floor(lat / 10) * 10 END AS INTEGER) AS cell_lat,
         "user".id_str AS uid
  FROM posts
  WHERE lon IS NOT NULL AND lat IS NOT NULL AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90)
GROUP BY 1, 2
"""

POST_TIME_PARSE_SQL = _timed("""
SELECT id, ms, make_timestamp(ms * 1000) AS ts FROM timed
""")

POSTS_QUARANTINE_SQL = _timed("""
, tagged AS (
  SELECT *, CASE
      WHEN text IS NULL OR regexp_full_match(text, '\\s*') THEN 'no_text'
      WHEN "user" IS NULL OR "user".id_str IS NULL THEN 'no_user'
      WHEN ms IS NULL THEN 'bad_time' END AS reason
  FROM timed)
SELECT id, reason, count(*) AS n FROM tagged WHERE reason IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT id, 'repeat' AS reason, CAST(sum(c - 1) AS BIGINT) AS n FROM (
  SELECT *, count(*) AS c FROM (SELECT * EXCLUDE (reason, ms) FROM tagged WHERE reason IS NULL)
  GROUP BY ALL)
WHERE c > 1 GROUP BY id
""")

POST_INFO_LOAD_SQL = """
SELECT id_str AS tid, created_at AS time, text AS tweet, "user".description AS udesc,
       "user".id_str AS uid, "user".screen_name AS uname
FROM posts WHERE lang = 'en' AND id_str IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_str ORDER BY created_at DESC NULLS LAST,
  text DESC NULLS LAST, "user".description DESC NULLS LAST, "user".id_str DESC NULLS LAST,
  "user".screen_name DESC NULLS LAST) = 1
"""

POST_STORE_MERGE_SQL = f"""
WITH stored AS ({POST_INFO_LOAD_SQL}),
incoming AS ({POST_INFO_LOAD_SQL.replace("FROM posts", "FROM next_posts")})
SELECT * FROM incoming UNION ALL SELECT * FROM stored WHERE tid NOT IN (SELECT tid FROM incoming)
"""
