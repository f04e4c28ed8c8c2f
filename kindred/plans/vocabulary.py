"""Vocabulary jobs: tokens, term counts, the daily index build and index queries.

Every function takes ``(spark, data_dir)`` and returns a DataFrame. The
English posts are rows with language exactly ``en``, a text and an author id;
repeated rows count each time, and the author's description is composed in
front of every post.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kindred.functions import text as T
from kindred.operators import history as H
from kindred.operators import posts as P
from kindred.operators import vocab as V
from kindred.operators.upsert import merge_into
from kindred.sources import tables
from kindred.session import work_dir

TOP_K = V.DEFAULT_TOP_K
PREVIEW_ROWS = 20
POPULAR_WORDS = 100


def english(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.english_posts(tables.posts(spark, data_dir))


def stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    return V.load_stop_words(tables.stop_terms(spark, data_dir))


def edges(spark: SparkSession, data_dir: str, key_col: str = "user.id_str") -> DataFrame:
    """``(uid, word, tf)``: each user's top-100 terms over their English posts."""
    return V.user_word_edges(english(spark, data_dir), stop_words(spark, data_dir), TOP_K, key_col)


def screen_name_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same vocabulary keyed by the author's screen name (null names dropped)."""
    return edges(spark, data_dir, key_col="user.screen_name")


def pared_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.pare_posts(tables.posts(spark, data_dir))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return english(spark, data_dir).select(
        F.col("user.id_str").alias("uid"),
        F.col("id_str").alias("tid"),
        T.clean_text(F.col("user.description"), F.col("text")).alias("clean"),
    )


def post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.post_tokens(english(spark, data_dir), stop_words(spark, data_dir))


def term_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.term_occurrences(english(spark, data_dir), stop_words(spark, data_dir))


def user_token_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.user_token_bags(post_tokens(spark, data_dir))


def user_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.term_counts(term_occurrences(spark, data_dir))


def post_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.post_bigrams(english(spark, data_dir), stop_words(spark, data_dir))


def weighted_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.weighted_term_counts(english(spark, data_dir), stop_words(spark, data_dir), 2.0, 1.0)


def build_daily_index(spark: SparkSession, raw_posts: DataFrame, stops: list[str], out_dir: str) -> dict[str, str]:
    """The daily batch job: English posts to stored edges and both indexes.

    Writes today's ``edges`` (uid, word, tf) and merges ``user_vocab`` (user,
    words) and ``vocab_user`` (word, users) into the indexes under ``out_dir``,
    where today's rows replace stored ones by key. Returns the paths.
    """
    paths = {name: f"{out_dir}/{name}" for name in ("edges", "user_vocab", "vocab_user")}
    V.user_word_edges(P.english_posts(raw_posts), stops, TOP_K).write.mode("overwrite").parquet(paths["edges"])
    edges = spark.read.parquet(paths["edges"])
    merge_into(V.forward_index(edges), paths["user_vocab"], ["user"])
    merge_into(V.inverted_index(edges), paths["vocab_user"], ["word"])
    return paths


def vocab_index_daily_build(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "daily-index")
    paths = build_daily_index(spark, tables.posts(spark, data_dir), stop_words(spark, data_dir), out)
    return spark.read.parquet(paths["edges"]).select("uid", "word", F.col("tf").cast("bigint"))


def forward_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.forward_index(edges(spark, data_dir))


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.inverted_index(edges(spark, data_dir))


def vocab_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's vocabulary at the end of every day they posted on: ``(uid, day, words)``."""
    return H.vocab_history(english(spark, data_dir), stop_words(spark, data_dir), TOP_K)


def index_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twenty forward-index rows in user order (a top-k, so the limit is the feature)."""
    first = forward_index(spark, data_dir).orderBy("user").limit(PREVIEW_ROWS)
    w = Window.orderBy("user")
    return first.select(F.row_number().over(w).cast("int").alias("rank"), "user", "words")


def vocab_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    sizes = edges(spark, data_dir).groupBy("uid").agg(F.count(F.lit(1)).cast("int").alias("size"))
    return sizes.groupBy("size").agg(F.count(F.lit(1)).alias("users"))


def word_popularity_top(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = edges(spark, data_dir).groupBy("word").agg(F.count(F.lit(1)).alias("users"))
    top = counts.orderBy(F.col("users").desc(), F.col("word").asc()).limit(POPULAR_WORDS)
    w = Window.orderBy(F.col("users").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "users")


def user_vocab_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs = tables.requests(spark, data_dir, "user").select("request_id", F.trim("value").alias("user"))
    # Only the posts of requested users are tokenized.
    asked = reqs.select(F.col("user").alias("asked")).distinct()
    posts = english(spark, data_dir)
    posts = posts.join(asked, F.col("user.id_str") == F.col("asked"), "left_semi")
    found = V.forward_index(V.user_word_edges(posts, stop_words(spark, data_dir), TOP_K))
    return reqs.join(found, "user", "left").select("request_id", "user", "words")


def word_users_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs = tables.requests(spark, data_dir, "word").select(
        "request_id", F.lower(F.trim("value")).alias("word")
    )
    # Lists are only built for requested words.
    found = V.inverted_index(edges(spark, data_dir).join(reqs.select("word").distinct(), "word", "left_semi"))
    return reqs.join(found, "word", "left").select("request_id", "word", "users")
