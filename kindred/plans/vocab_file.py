"""Jobs around yesterday's vocabulary file, keyed by screen name.

Today's vocabulary for these jobs is the daily top-100 build keyed by the
author's screen name instead of the user id, so it lines up with the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.operators import vocab as V
from kindred.operators.upsert import upsert
from kindred.plans.vocabulary import screen_name_edges
from kindred.session import stored, work_dir
from kindred.sources import tables
from kindred.sources.schemas import TYPED_AUTHOR, TYPED_POST_SCHEMA
from kindred.sources.vocab_text import parse_vocab_lines, word_pieces

# A very active author's posts make a skewed join, which adaptive execution splits.
ACTIVE_VOCAB_SQL = """
SELECT v.`user`, v.words
FROM tweets t JOIN user_vocab v ON v.`user` = t.`user`.screen_name
"""


def vocab_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_vocab_lines(tables.vocab_lines(spark, data_dir))


def to_typed_posts(raw: DataFrame) -> DataFrame:
    """Raw posts narrowed to the typed daily post table."""
    cols = []
    for field in TYPED_POST_SCHEMA.fields:
        if field.name == "user":
            author = F.struct(*[F.col(f"user.{n}").alias(n) for n in TYPED_AUTHOR.fieldNames()])
            cols.append(F.when(F.col("user").isNotNull(), author).alias("user"))
        else:
            cols.append(F.col(field.name))
    return raw.select(*cols)


def load_daily_tables(spark: SparkSession, raw_posts: DataFrame, vocab: DataFrame, out_dir: str) -> dict[str, str]:
    """Load today's posts (typed schema) and yesterday's vocabulary, replacing earlier loads."""
    paths = {"tweets": f"{out_dir}/tweets", "user_vocab": f"{out_dir}/user_vocab"}
    to_typed_posts(raw_posts).write.mode("overwrite").parquet(paths["tweets"])
    vocab.write.mode("overwrite").parquet(paths["user_vocab"])
    return paths


def active_vocab(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Yesterday's vocabulary rows of users who posted today, one per matching post (SQL)."""
    spark.read.schema(TYPED_POST_SCHEMA).parquet(paths["tweets"]).createOrReplaceTempView("tweets")
    spark.read.parquet(paths["user_vocab"]).createOrReplaceTempView("user_vocab")
    return spark.sql(ACTIVE_VOCAB_SQL)


def daily_active_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "daily-sql")
    paths = load_daily_tables(spark, tables.posts(spark, data_dir), vocab_text_scan(spark, data_dir), out)
    return active_vocab(spark, paths)


def existing_forward(vocab: DataFrame) -> DataFrame:
    """One row per user of the file: its greatest words (null lowest)."""
    return vocab.groupBy("user").agg(F.max("words").alias("words"))


def existing_inverted(vocab: DataFrame) -> DataFrame:
    """``(word, user)`` pairs of the file, distinct."""
    return (
        vocab.where(F.col("words").isNotNull())
        .select("user", F.explode(word_pieces()).alias("word"))
        .distinct()
    )


def todays_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.forward_index(screen_name_edges(spark, data_dir))


def _write_new(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    path = work_dir(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def user_vocab_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Today's screen-name forward index replaces yesterday's row per user."""
    merged = upsert(existing_forward(vocab_text_scan(spark, data_dir)), todays_forward(spark, data_dir), ["user"])
    return _write_new(spark, merged, "user-vocab")


def vocab_user_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Today's inverted index replaces a word's whole user list; other words keep theirs."""
    old_pairs = existing_inverted(vocab_text_scan(spark, data_dir))
    old = old_pairs.groupBy("word").agg(V.sorted_join(F.col("user")).alias("users"))
    new = V.inverted_index(screen_name_edges(spark, data_dir), key="uid")
    return _write_new(spark, upsert(old, new, ["word"]), "vocab-user")


def vocab_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words added, removed and kept per user between the file and today."""
    vocab = vocab_text_scan(spark, data_dir)
    before = existing_inverted(vocab).select("user", "word", F.lit(1).alias("y"))
    after = screen_name_edges(spark, data_dir).select(F.col("uid").alias("user"), "word", F.lit(1).alias("t"))
    both = before.join(after, ["user", "word"], "full_outer")
    counts = both.groupBy("user").agg(
        F.count(F.when(F.col("t").isNotNull() & F.col("y").isNull(), 1)).alias("added"),
        F.count(F.when(F.col("y").isNotNull() & F.col("t").isNull(), 1)).alias("removed"),
        F.count(F.when(F.col("y").isNotNull() & F.col("t").isNotNull(), 1)).alias("kept"),
    )
    users = vocab.select("user").union(after.select("user")).distinct()
    zero = F.lit(0).cast("bigint")
    return users.join(counts, "user", "left").select(
        "user",
        F.coalesce("added", zero).alias("added"),
        F.coalesce("removed", zero).alias("removed"),
        F.coalesce("kept", zero).alias("kept"),
    )


def consistent_index_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the inverted index so it stays the transpose of the forward index.

    Today's screen-name vocabulary replaces a user's whole word set, users
    absent today keep yesterday's words, and every word's user list is
    rebuilt from those merged per-user vocabularies. Unlike the whole-list
    replacement of ``vocab_user_upsert``, yesterday's users of a word seen
    today are kept when they did not post today.
    """
    old_pairs = existing_inverted(vocab_text_scan(spark, data_dir)).select("user", "word")
    today = screen_name_edges(spark, data_dir).select(F.col("uid").alias("user"), "word")
    merged = upsert(old_pairs, today, ["user"])
    return _write_new(spark, V.inverted_index(merged, key="user"), "inverted-refresh")


def stored_index_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-word pairs that only one of the two stored indexes holds after the daily upserts: ``(user, word, held_by)``.

    Replacing a word's whole user list drops users who keep the word in their own
    row, and replacing a user's row leaves them in the lists of words that they no longer have.
    """
    vocab = vocab_text_scan(spark, data_dir)
    today = stored(screen_name_edges(spark, data_dir).select(F.col("uid").alias("user"), "word"), "name-edges")
    merged = upsert(existing_forward(vocab), V.forward_index(today, key="user"), ["user"])
    by_user = merged.select("user", F.explode(word_pieces()).alias("word")).distinct()
    by_word = upsert(existing_inverted(vocab), today, ["word"])
    held = by_user.withColumn("held_by", F.lit("user_vocab")).unionByName(by_word.withColumn("held_by", F.lit("vocab_user")))
    pairs = held.groupBy("user", "word").agg(F.count(F.lit(1)).alias("n"), F.max("held_by").alias("held_by"))
    return pairs.where("n = 1").select("user", "word", "held_by")
