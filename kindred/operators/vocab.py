"""Vocabularies: tokens, term counts, each user's top terms and both indexes.

The central table is the edge table ``(uid, word, tf)``: one row per word kept
in a user's vocabulary. Every index and every match derives from it.

Skew: one author may write a large share of all rows. Term counting groups
on ``(uid, word)`` with map-side partial aggregation, so a busy author's rows
spread over many keys; the per-user top-k is a window whose row limit Spark
also applies before the shuffle, so at most ``k`` rows per user leave each
map task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kindred.functions import text as T
from kindred.session import bounded_collect

SEP = "|"
DEFAULT_TOP_K = 100
MAX_STOP_WORDS = 100_000


def load_stop_words(stop_terms: DataFrame, column: str = "term") -> list[str]:
    """All stop words of a stop-word table, as a list for hash-set lookups."""
    rows = bounded_collect(stop_terms.select(column).where(F.col(column).isNotNull()), MAX_STOP_WORDS, "stop-word table")
    return sorted({r[0] for r in rows})


def post_tokens(posts: DataFrame, stop_words: Iterable[str], desc_col: str = "user.description",
                text_col: str = "text", url_mode: str = "leading") -> DataFrame:
    """``(uid, tid, tokens)``: each post's ordered tokens, duplicates kept."""
    return posts.select(
        F.col("user.id_str").alias("uid"),
        F.col("id_str").alias("tid"),
        T.tokens(F.col(desc_col), F.col(text_col), stop_words, url_mode).alias("tokens"),
    )


def explode_terms(df: DataFrame, token_source, stop_words: Iterable[str], keys: list[str]) -> DataFrame:
    """One row per term occurrence: explode raw tokens, then filter on flat rows.

    Filtering after the explode keeps the predicates in generated code (the
    stop-word test is a hash-set lookup) instead of per-array lambdas.
    ``explode_outer`` is used on purpose: for an inner ``explode`` the
    optimizer infers a ``size(tokens) > 0`` filter that would evaluate the
    whole cleaning chain a second time; the one null row an empty list gives
    fails the non-empty test below.
    """
    words = list(stop_words)
    w = F.col("word")
    return (
        df.select(*keys, F.explode_outer(token_source).alias("word"))
        .where(T.keep_token(w, words) & T.is_term(w))
    )


def term_occurrences(posts: DataFrame, stop_words: Iterable[str], url_mode: str = "leading") -> DataFrame:
    """``(uid, word)`` per term occurrence of each English post."""
    src = T.raw_tokens(F.col("user.description"), F.col("text"), url_mode)
    return explode_terms(posts.select(F.col("user.id_str").alias("uid"), src.alias("raw")), F.col("raw"),
                         stop_words, ["uid"])


def term_counts(occurrences: DataFrame, key: str = "uid") -> DataFrame:
    """``(key, word, tf)`` with ``tf`` the number of occurrences."""
    return occurrences.groupBy(key, "word").agg(F.count(F.lit(1)).alias("tf"))


def top_terms(counts: DataFrame, k: int = DEFAULT_TOP_K, key: str = "uid",
              partition_cols: list[str] | None = None) -> DataFrame:
    """Each key's ``k`` most frequent words, ties by word ascending (byte order)."""
    parts = (partition_cols or []) + [key]
    w = Window.partitionBy(*parts).orderBy(F.col("tf").desc(), F.col("word").asc())
    return (
        counts.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= k)
        .drop("_rank")
    )


def user_word_edges(posts: DataFrame, stop_words: Iterable[str], k: int = DEFAULT_TOP_K,
                    key_col: str = "user.id_str", key: str = "uid") -> DataFrame:
    """The user representation: ``(key, word, tf)`` for each user's top ``k`` terms.

    ``posts`` are English posts; ``key_col`` picks the user key (the id, or
    the screen name for indexes keyed by name). Users without terms emit none.
    """
    src = T.raw_tokens(F.col("user.description"), F.col("text"))
    keyed = posts.select(F.col(key_col).alias(key), src.alias("raw")).where(F.col(key).isNotNull())
    occ = explode_terms(keyed, F.col("raw"), stop_words, [key])
    return top_terms(term_counts(occ, key), k, key)


def sorted_join(values, sep: str = SEP):
    """Aggregate expression: distinct-free values sorted ascending and joined."""
    return F.array_join(F.array_sort(F.collect_list(values)), sep)


def forward_index(edges: DataFrame, key: str = "uid") -> DataFrame:
    """``(user, words)``: each user's words sorted and pipe-joined (at most k per user)."""
    return edges.groupBy(F.col(key).alias("user")).agg(sorted_join(F.col("word")).alias("words"))


def inverted_index(edges: DataFrame, key: str = "uid", prefix_len: int = 3) -> DataFrame:
    """``(word, users)``: each word's users sorted as strings and pipe-joined.

    A popular word can be held by a large share of all users, so the sort is
    done in two levels: users are first grouped by ``(word, key prefix)`` and
    sorted inside those ranges in parallel; the word's row then concatenates
    the already sorted ranges in prefix order. String order is preserved
    because a prefix never sorts after a longer string it starts.
    """
    parts = (
        edges.groupBy("word", F.substring(F.col(key), 1, prefix_len).alias("_p"))
        .agg(sorted_join(F.col(key)).alias("_part"))
    )
    return parts.groupBy("word").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("_p", "_part"))), lambda s: s["_part"]),
            SEP,
        ).alias("users")
    )


def user_token_bags(tokens: DataFrame) -> DataFrame:
    """``(uid, tokens)``: all tokens of a user's posts sorted ascending, duplicates kept.

    Tokens are first counted per ``(uid, token)`` with map-side partial
    aggregation, so what is gathered per user grows with their distinct
    tokens, not with how much they post; the sorted list is expanded from
    those counts. Users whose posts have no tokens get an empty list.
    """
    flat = tokens.select("uid", F.explode_outer("tokens").alias("t"))
    counted = flat.groupBy("uid", "t").agg(F.count(F.lit(1)).alias("n"))
    bags = counted.groupBy("uid").agg(
        F.array_sort(F.collect_list(F.when(F.col("t").isNotNull(), F.struct("t", "n")))).alias("_c")
    )
    return bags.select(
        "uid",
        F.flatten(F.transform("_c", lambda x: F.array_repeat(x["t"], x["n"].cast("int")))).alias("tokens"),
    )


def post_bigrams(posts: DataFrame, stop_words: Iterable[str]) -> DataFrame:
    """``(uid, bigram, n)``: consecutive term pairs within each composed post."""
    toks = T.tokens(F.col("user.description"), F.col("text"), stop_words)
    pairs = posts.select(
        F.col("user.id_str").alias("uid"), F.explode_outer(T.bigrams(T.terms(toks))).alias("bigram")
    ).where(F.col("bigram").isNotNull())
    return pairs.groupBy("uid", "bigram").agg(F.count(F.lit(1)).alias("n"))


def weighted_term_counts(posts: DataFrame, stop_words: Iterable[str], desc_weight: float = 2.0,
                         post_weight: float = 1.0) -> DataFrame:
    """``(uid, word, weight)``: description and post words counted with their own weights.

    Description tokens come from the description alone (a leading link in it
    is removed as in the composed text); post tokens from the text alone.
    """
    uid = F.col("user.id_str").alias("uid")
    desc = T.raw_tokens(F.col("user.description"), F.lit(""))
    post = T.raw_tokens(F.lit(None).cast("string"), F.col("text"))
    sides = posts.select(
        uid,
        F.array(
            F.struct(F.lit(float(desc_weight)).alias("w"), desc.alias("raw")),
            F.struct(F.lit(float(post_weight)).alias("w"), post.alias("raw")),
        ).alias("sides"),
    ).select("uid", F.inline("sides"))
    words = list(stop_words)
    occ = sides.select("uid", "w", F.explode_outer("raw").alias("word")).where(
        T.keep_token(F.col("word"), words) & T.is_term(F.col("word"))
    )
    return (
        occ.groupBy("uid", "word").agg(F.sum("w").alias("weight")).where(F.col("weight") > 0)
    )
