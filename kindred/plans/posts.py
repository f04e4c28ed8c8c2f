"""Jobs over the raw post dump: cleaning, profiles, activity and simple reports.

The post time of a row is its ``timestamp_ms`` when made only of digits, else
its ``created_at`` in classic or ISO form (UTC), else null; see
``kindred.functions.time``. Repeated rows count each time unless a job
says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kindred.functions.time import utc_date
from kindred.operators import posts as P
from kindred.operators import quarantine as Q
from kindred.operators.upsert import PART, greatest_per_key, merge_into, read_keyed
from kindred.session import work_dir
from kindred.sources import tables
from kindred.sources.schemas import RECORD_FIELDS

TOP_REPOSTED = 100
GRID_DEGREES = 10


def _timed(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.with_post_time(tables.posts(spark, data_dir))


def post_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post id; each field is the greatest value among the id's copies."""
    raw = tables.posts(spark, data_dir)
    return raw.groupBy("id").agg(
        F.max("id_str").alias("id_str"),
        F.max("created_at").alias("created_at"),
        F.max("lang").alias("lang"),
        F.max("text").alias("text"),
        F.max("user.id_str").alias("uid"),
        F.count(F.lit(1)).alias("copies"),
    )


def latest_profile_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's snapshot from their latest post (ties: greatest id, then profile fields)."""
    rows = _timed(spark, data_dir).where(F.col("user.id_str").isNotNull() & F.col("ms").isNotNull())
    latest = rows.groupBy(F.col("user.id_str").alias("uid")).agg(
        F.max(
            F.struct(
                F.col("ms"), F.col("id"), F.col("user.screen_name").alias("screen_name"),
                F.col("user.description").alias("description"),
                F.col("user.followers_count").alias("followers_count"),
            )
        ).alias("s")
    )
    return latest.select(
        "uid", "s.screen_name", "s.description", "s.followers_count", F.col("s.ms").alias("as_of")
    )


def screen_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _timed(spark, data_dir).where(
        F.col("user.id_str").isNotNull() & F.col("user.screen_name").isNotNull() & F.col("ms").isNotNull()
    )
    return rows.groupBy(
        F.col("user.id_str").alias("uid"), F.col("user.screen_name").alias("screen_name")
    ).agg(F.min("ms").alias("first_ms"), F.max("ms").alias("last_ms"), F.count(F.lit(1)).alias("posts"))


def daily_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _timed(spark, data_dir).where(F.col("ms").isNotNull())
    return rows.groupBy(utc_date(F.col("ms")).alias("day"), "lang").agg(F.count(F.lit(1)).alias("posts"))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _timed(spark, data_dir).where(F.col("user.id_str").isNotNull())
    return rows.groupBy(F.col("user.id_str").alias("uid")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(F.col("lang") == F.lit(P.ENGLISH), F.lit(1))).alias("english_posts"),
        F.count_distinct(utc_date(F.col("ms"))).alias("active_days"),
        F.min("ms").alias("first_ms"),
        F.max("ms").alias("last_ms"),
    )


def hashtag_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _timed(spark, data_dir).where(F.col("ms").isNotNull())
    tags = rows.select(utc_date(F.col("ms")).alias("day"), F.explode("entities.hashtags").alias("h"))
    return (
        tags.where(F.col("h.text").isNotNull())
        .groupBy("day", F.lower(F.col("h.text")).alias("tag"))
        .agg(F.count(F.lit(1)).alias("uses"))
    )


def mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.posts(spark, data_dir)
    m = raw.select(F.col("user.id_str").alias("uid"), F.explode("entities.user_mentions").alias("m"))
    return (
        m.where(F.col("m.screen_name").isNotNull())
        .groupBy(F.col("m.screen_name").alias("screen_name"))
        .agg(F.count(F.lit(1)).alias("mentions"), F.count_distinct("uid").alias("mentioners"))
    )


def top_retweeted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most reposted accounts (a top-k report, so the limit is the feature)."""
    raw = tables.posts(spark, data_dir)
    name = F.col("retweeted_status.user.screen_name")
    counts = raw.where(name.isNotNull()).groupBy(name.alias("screen_name")).agg(
        F.count(F.lit(1)).alias("reposts"), F.max("retweeted_status.retweet_count").alias("max_count")
    )
    order = [F.col("reposts").desc(), F.col("screen_name").asc()]
    top = counts.orderBy(*order).limit(TOP_REPOSTED)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "screen_name", "reposts", "max_count",
    )


def reply_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.posts(spark, data_dir)
    uid, to = F.col("user.id_str"), F.col("in_reply_to_screen_name")
    return raw.where(uid.isNotNull() & to.isNotNull()).groupBy(uid.alias("uid"), to.alias("reply_to")).agg(
        F.count(F.lit(1)).alias("replies")
    )


def bbox_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.filter_bbox(tables.posts(spark, data_dir), P.WORLD_BOX).select("id", "lon", "lat")


def located_post_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    west, south, east, north = P.WORLD_BOX
    inside = P.filter_bbox(tables.posts(spark, data_dir), P.WORLD_BOX)
    cells = inside.select(
        P.grid_cell(F.col("lon"), GRID_DEGREES, east).alias("cell_lon"),
        P.grid_cell(F.col("lat"), GRID_DEGREES, north).alias("cell_lat"),
        F.col("user.id_str").alias("uid"),
    )
    return cells.groupBy("cell_lon", "cell_lat").agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("uid").alias("users")
    )


def post_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.post_times(tables.posts(spark, data_dir))


def posts_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the dump: clean rows and rejected rows (with reason) go to their own tables."""
    out = work_dir(spark, "posts-validation")
    paths = Q.split_posts(tables.posts(spark, data_dir), out)
    return Q.reason_counts(spark.read.parquet(paths["quarantine"]))


def post_info_rows(raw: DataFrame) -> DataFrame:
    """Pared English posts with their time, one row per post id (greatest tuple wins)."""
    rows = P.filter_language(raw).where(F.col("id_str").isNotNull()).select(
        F.col("id_str").alias("tid"),
        F.col("created_at").alias("time"),
        F.col("text").alias("tweet"),
        F.col("user.description").alias("udesc"),
        F.col("user.id_str").alias("uid"),
        F.col("user.screen_name").alias("uname"),
    )
    return greatest_per_key(rows, ["tid"], ["time", "tweet", "udesc", "uid", "uname"])


def load_post_info(raw: DataFrame, store: str) -> None:
    """Merge a dump's pared posts into the post store at ``store``: they replace stored posts with their ``tid``."""
    merge_into(post_info_rows(raw), store, ["tid"])


def post_info_load(spark: SparkSession, data_dir: str) -> DataFrame:
    store, dump = work_dir(spark, "post-info"), tables.posts(spark, data_dir)
    load_post_info(dump, store)
    return read_keyed(spark, store, post_info_rows(dump).schema).drop(PART)


def post_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post store after two days' dumps: posts crawled again replace their stored copy."""
    store = work_dir(spark, "post-store")
    for dump in (tables.posts(spark, data_dir), tables.next_posts(spark, data_dir)):
        load_post_info(dump, store)
    return read_keyed(spark, store, post_info_rows(dump).schema).drop(PART)


def publish_feed(raw: DataFrame, target: str, fmt: str = "text", options: dict | None = None) -> None:
    """Send every post that has text as one unkeyed JSON message.

    ``fmt='kafka'`` with ``topic``/``kafka.bootstrap.servers`` options writes
    to a broker topic; the default writes a folder of text files, one message
    per line.
    """
    messages = P.feed_messages(raw, RECORD_FIELDS)
    if fmt == "kafka":
        messages.select("value").write.format("kafka").options(**(options or {})).save()
    else:
        messages.select("value").write.mode("overwrite").text(target)


def sent_messages(values: DataFrame) -> DataFrame:
    """``(id, value)`` of published messages."""
    return values.select(F.from_json("value", "id BIGINT").getField("id").alias("id"), "value")


def feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "feed")
    publish_feed(tables.posts(spark, data_dir), out)
    return sent_messages(spark.read.text(out))
