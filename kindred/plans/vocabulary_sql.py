"""Reference SQL (DuckDB dialect) for the vocabulary and matching jobs.

Each constant is one SELECT over views named after the input tables
(``posts``, ``stop_terms``, ``lookups``) and states what the matching
Spark job returns. Tests run these in DuckDB and compare results. The
tokenizer is the same lookaround-free pattern chain as
``kindred.functions.text``.
"""

def token_list_sql(desc: str, text: str, stops: str) -> str:
    """DuckDB expression: ordered tokens of ``desc`` + ' ' + ``text`` (steps 1 to 11)."""
    clean = (
        f"lower(regexp_replace(regexp_replace(coalesce({desc}, '') || ' ' || {text}, "
        r"'[^\x01-\x7E]', '', 'g'), '^https?://[^ ]+', ''))"
    )
    words = (
        "regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(" + clean + ", "
        r"""'[;@#$%&?!()\[\]{}<>"]|\.\.\.|--', ' ', 'g'), """
        r"'[:,]([^0-9]|$)', ' \1', 'g'), "
        r"""'([^'' ])(n''t|''ll|''re|''ve|''s|''m|''d)\b', '\1 \2', 'g'), """
        r"'\b(?:(can)(not)|(gon|wan)(na)|(got)(ta)|(gim|lem)(me))\b', '\1\3\5\7 \2\4\6\8', 'g'), "
        r"'[!-/:-@\[-`{-~]', '', 'g')"
    )
    return (
        f"list_filter(string_split_regex({words}, " + r"'[\x01-\x20]+'), "
        f"lambda t: t <> '' AND NOT list_contains({stops}, t))"
    )


# English posts, their cleaned text and their word string (steps 1 to 9).
_TOKEN_CTES = r"""
stops AS (SELECT list(term) AS words FROM stop_terms WHERE term IS NOT NULL),
eng AS (
  SELECT "user".id_str AS uid, id_str AS tid, "user".screen_name AS uname,
         "user".description AS udesc, text
  FROM posts
  WHERE lang = 'en' AND text IS NOT NULL AND "user".id_str IS NOT NULL
),
cleaned AS (
  SELECT *, lower(regexp_replace(regexp_replace(coalesce(udesc, '') || ' ' || text,
           '[^\x01-\x7E]', '', 'g'), '^https?://[^ ]+', '')) AS clean
  FROM eng
),
worded AS (
  SELECT *, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(clean,
           '[;@#$%&?!()\[\]{}<>"]|\.\.\.|--', ' ', 'g'),
           '[:,]([^0-9]|$)', ' \1', 'g'),
           '([^'' ])(n''t|''ll|''re|''ve|''s|''m|''d)\b', '\1 \2', 'g'),
           '\b(?:(can)(not)|(gon|wan)(na)|(got)(ta)|(gim|lem)(me))\b', '\1\3\5\7 \2\4\6\8', 'g'),
           '[!-/:-@\[-`{-~]', '', 'g') AS words_text
  FROM cleaned
),
tokenized AS (
  SELECT w.*, list_filter(string_split_regex(words_text, '[\x01-\x20]+'),
                          lambda t: t <> '' AND NOT list_contains(s.words, t)) AS tokens
  FROM worded w, stops s
),
occurrences AS (
  SELECT uid, uname, word FROM (SELECT uid, uname, unnest(tokens) AS word FROM tokenized)
  WHERE NOT starts_with(word, 'tco') AND length(word) >= 2
),
counts AS (SELECT uid, word, count(*) AS tf FROM occurrences GROUP BY uid, word),
edges AS (
  SELECT uid, word, tf FROM (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY tf DESC, word) AS r FROM counts)
  WHERE r <= 100
),
pair_scores AS (
  SELECT a.uid AS "user", b.uid AS other, count(*) AS score
  FROM edges a JOIN edges b ON a.word = b.word AND a.uid <> b.uid
  GROUP BY a.uid, b.uid
),
best AS (
  SELECT "user", other, score FROM (
    SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY score DESC, other) AS r
    FROM pair_scores)
  WHERE r = 1
),
name_counts AS (
  SELECT uname, word, count(*) AS tf FROM occurrences WHERE uname IS NOT NULL GROUP BY uname, word
),
name_edges AS (
  SELECT uname AS "user", word FROM (
    SELECT *, row_number() OVER (PARTITION BY uname ORDER BY tf DESC, word) AS r FROM name_counts)
  WHERE r <= 100
)
"""

# Yesterday's vocabulary file parsed into (user, words).
VOCAB_CTE = r"""
vocab AS (
  SELECT f[1] AS "user", CASE WHEN len(f) >= 2 AND f[2] NOT IN ('', '\N') THEN f[2] END AS words
  FROM (SELECT string_split(regexp_replace(value, '\r$', ''), ',') AS f FROM vocab_lines)
),
old_pairs AS (
  SELECT DISTINCT "user", word FROM (
    SELECT "user", unnest(list_filter(string_split(words, '|'), lambda w: w <> '')) AS word
    FROM vocab WHERE words IS NOT NULL)
)
"""


def _with(select: str) -> str:
    return "WITH " + _TOKEN_CTES.strip() + "\n" + select.strip()


PARED_POSTS_SQL = """
SELECT "user".id_str AS uid, id_str AS tid, text AS tweet, "user".screen_name AS uname,
       "user".description AS udesc
FROM posts WHERE lang = 'en'
"""

CLEAN_TEXT_SQL = _with("SELECT uid, tid, clean FROM cleaned")

POST_TOKENS_SQL = _with("SELECT uid, tid, tokens FROM tokenized")

TERM_OCCURRENCES_SQL = _with("SELECT uid, word FROM occurrences")

USER_TERM_COUNTS_SQL = _with("SELECT uid, word, tf FROM counts")

USER_TOKEN_BAGS_SQL = _with(
    "SELECT uid, list_sort(flatten(list(tokens))) AS tokens FROM tokenized GROUP BY uid"
)

USER_WORD_EDGES_SQL = _with("SELECT uid, word, tf FROM edges")

FORWARD_INDEX_SQL = _with(
    """SELECT uid AS "user", string_agg(word, '|' ORDER BY word) AS words FROM edges GROUP BY uid"""
)

INVERTED_INDEX_SQL = _with(
    "SELECT word, string_agg(uid, '|' ORDER BY uid) AS users FROM edges GROUP BY word"
)

INDEX_PREVIEW_SQL = _with(
    """SELECT CAST(row_number() OVER (ORDER BY "user") AS INTEGER) AS rank, "user", words FROM (
         SELECT uid AS "user", string_agg(word, '|' ORDER BY word) AS words FROM edges GROUP BY uid
         ORDER BY "user" LIMIT 20)"""
)

VOCAB_SIZE_HISTOGRAM_SQL = _with(
    """SELECT CAST(n AS INTEGER) AS size, count(*) AS users
       FROM (SELECT uid, count(*) AS n FROM edges GROUP BY uid) GROUP BY n"""
)

WORD_POPULARITY_TOP_SQL = _with(
    """SELECT CAST(row_number() OVER (ORDER BY users DESC, word) AS INTEGER) AS rank, word, users
       FROM (SELECT word, count(*) AS users FROM edges GROUP BY word)
       QUALIFY rank <= 100"""
)

POST_BIGRAMS_SQL = _with(
    """SELECT uid, bigram, count(*) AS n FROM (
         SELECT uid, unnest(list_transform(list_zip(terms[1:len(terms) - 1], terms[2:]),
                                           lambda p: p[1] || ' ' || p[2])) AS bigram
         FROM (SELECT uid, list_filter(tokens, lambda t: NOT starts_with(t, 'tco') AND length(t) >= 2) AS terms
               FROM tokenized)
         WHERE len(terms) >= 2)
       GROUP BY uid, bigram"""
)

USER_VOCAB_LOOKUP_SQL = _with(
    """SELECT r.request_id, r."user", f.words
       FROM (SELECT DISTINCT ON (request_id) request_id, trim(value, ' ') AS "user"
             FROM lookups WHERE kind = 'user' AND value IS NOT NULL) r
       LEFT JOIN (SELECT uid, string_agg(word, '|' ORDER BY word) AS words FROM edges GROUP BY uid) f
         ON f.uid = r."user" """
)

WORD_USERS_LOOKUP_SQL = _with(
    """SELECT r.request_id, r.word, i.users
       FROM (SELECT DISTINCT ON (request_id) request_id, lower(trim(value, ' ')) AS word
             FROM lookups WHERE kind = 'word' AND value IS NOT NULL) r
       LEFT JOIN (SELECT word, string_agg(uid, '|' ORDER BY uid) AS users FROM edges GROUP BY word) i
         ON i.word = r.word"""
)

OVERLAP_SCORES_SQL = _with("""SELECT "user", other, score FROM pair_scores""")

BEST_MATCH_PER_USER_SQL = _with("""SELECT "user", other, score FROM best""")

BEST_MATCH_SHARED_WORDS_SQL = _with(
    """SELECT b."user", b.other, b.score, string_agg(x.word, '|' ORDER BY x.word) AS shared
       FROM best b JOIN edges x ON x.uid = b."user" JOIN edges y ON y.uid = b.other AND y.word = x.word
       GROUP BY b."user", b.other, b.score"""
)

TOP_K_MATCHES_SQL = _with(
    """SELECT "user", CAST(r AS INTEGER) AS rank, other, score FROM (
         SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY score DESC, other) AS r
         FROM pair_scores) WHERE r <= 5"""
)

MUTUAL_BEST_MATCHES_SQL = _with(
    """SELECT a."user" AS user_a, a.other AS user_b, a.score
       FROM best a JOIN best b ON a.other = b."user" AND b.other = a."user"
       WHERE a."user" < a.other"""
)

MATCH_SCORE_HISTOGRAM_SQL = _with("SELECT score, count(*) AS users FROM best GROUP BY score")

LOOKUP_MATCH_REQUESTS_SQL = _with(
    """SELECT r.request_id, r."user", b.other, b.score,
              (SELECT string_agg(x.word, '|' ORDER BY x.word) FROM edges x JOIN edges y
                 ON y.word = x.word WHERE x.uid = b."user" AND y.uid = b.other) AS shared
       FROM (SELECT DISTINCT ON (request_id) request_id, trim(value, ' ') AS "user"
             FROM lookups WHERE kind = 'user' AND value IS NOT NULL) r
       JOIN best b ON b."user" = r."user" """
)


def _with_vocab(select: str) -> str:
    return "WITH " + _TOKEN_CTES.strip() + ",\n" + VOCAB_CTE.strip() + "\n" + select.strip()


VOCAB_TEXT_SCAN_SQL = "WITH " + VOCAB_CTE.strip() + """\nSELECT "user", words FROM vocab"""

DAILY_ACTIVE_VOCAB_SQL = "WITH " + VOCAB_CTE.strip() + """
SELECT v."user", v.words FROM vocab v JOIN posts t ON v."user" = t."user".screen_name"""

USER_VOCAB_UPSERT_SQL = _with_vocab(
    """, new_rows AS (
         SELECT "user", string_agg(word, '|' ORDER BY word) AS words FROM name_edges GROUP BY "user")
       SELECT "user", words FROM new_rows
       UNION ALL
       SELECT "user", max(words) FROM vocab WHERE "user" NOT IN (SELECT "user" FROM new_rows) GROUP BY "user" """
)

VOCAB_USER_UPSERT_SQL = _with_vocab(
    """, new_rows AS (
         SELECT word, string_agg("user", '|' ORDER BY "user") AS users FROM name_edges GROUP BY word)
       SELECT word, users FROM new_rows
       UNION ALL
       SELECT word, string_agg("user", '|' ORDER BY "user") FROM old_pairs
       WHERE word NOT IN (SELECT word FROM new_rows) GROUP BY word"""
)

VOCAB_DRIFT_SQL = _with_vocab(
    """, users AS (SELECT "user" FROM vocab UNION SELECT "user" FROM name_edges),
       both_sides AS (
         SELECT coalesce(y."user", t."user") AS "user", y.word AS yw, t.word AS tw
         FROM old_pairs y FULL OUTER JOIN name_edges t ON y."user" = t."user" AND y.word = t.word)
       SELECT u."user",
              count(b.tw) FILTER (WHERE b.yw IS NULL) AS added,
              count(b.yw) FILTER (WHERE b.tw IS NULL) AS removed,
              count(b.yw) FILTER (WHERE b.tw IS NOT NULL) AS kept
       FROM users u LEFT JOIN both_sides b ON b."user" = u."user"
       GROUP BY u."user" """
)

WEIGHTED_TERM_COUNTS_SQL = (
    "WITH " + _TOKEN_CTES.strip() + ",\n"
    "sides AS (\n"
    "  SELECT uid, 2.0 AS w, unnest(" + token_list_sql("udesc", "''", "s.words") + ") AS word\n"
    "  FROM eng, stops s\n"
    "  UNION ALL\n"
    "  SELECT uid, 1.0 AS w, unnest(" + token_list_sql("NULL", "text", "s.words") + ") AS word\n"
    "  FROM eng, stops s)\n"
    "SELECT uid, word, CAST(sum(w) AS DOUBLE) AS weight FROM sides\n"
    "WHERE NOT starts_with(word, 'tco') AND length(word) >= 2 GROUP BY uid, word"
)

APPROX_USERS_PER_WORD_SQL = _with("SELECT word, count(*) AS users FROM edges GROUP BY word")

APPROX_TOP_WORDS_SQL = _with(
    """SELECT word, n FROM (SELECT word, count(*) AS n FROM occurrences GROUP BY word)
       ORDER BY n DESC, word LIMIT 100"""
)

CONSISTENT_INDEX_REFRESH_SQL = _with_vocab(
    """, merged AS (
         SELECT "user", word FROM name_edges
         UNION ALL
         SELECT "user", word FROM old_pairs WHERE "user" NOT IN (SELECT "user" FROM name_edges))
       SELECT word, string_agg("user", '|' ORDER BY "user") AS users FROM merged GROUP BY word"""
)

STORED_INDEX_AUDIT_SQL = f"""
WITH by_user AS (
  SELECT DISTINCT "user", unnest(list_filter(string_split(words, '|'), lambda w: w <> '')) AS word FROM ({USER_VOCAB_UPSERT_SQL})),
by_word AS ({_with_vocab("""SELECT "user", word FROM name_edges
  UNION ALL SELECT "user", word FROM old_pairs WHERE word NOT IN (SELECT word FROM name_edges)""")})
SELECT *, 'user_vocab' AS held_by FROM (SELECT "user", word FROM by_user EXCEPT SELECT "user", word FROM by_word)
UNION ALL SELECT *, 'vocab_user' FROM (SELECT "user", word FROM by_word EXCEPT SELECT "user", word FROM by_user)
"""

NEW_CONTACT_MATCHES_SQL = f"""
WITH names AS (SELECT DISTINCT "user".id_str AS uid, "user".screen_name AS name FROM posts),
named AS (
  SELECT "user".id_str AS uid, in_reply_to_screen_name AS name FROM posts
  UNION SELECT uid, m.screen_name FROM (SELECT "user".id_str AS uid, unnest(entities.user_mentions) AS m FROM posts)),
touch AS (SELECT a.uid AS a, b.uid AS b FROM named a JOIN names b ON a.name = b.name)
SELECT "user", other, score FROM ({OVERLAP_SCORES_SQL}) s
WHERE NOT EXISTS (FROM touch WHERE a = s."user" AND b = s.other) AND NOT EXISTS (FROM touch WHERE b = s."user" AND a = s.other)
QUALIFY row_number() OVER (PARTITION BY "user" ORDER BY score DESC, other) = 1
"""
