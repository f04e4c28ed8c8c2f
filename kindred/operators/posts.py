"""Row-level operators over raw posts: language filters, paring, time, boxes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.functions.time import millis_to_timestamp, post_time_millis

ENGLISH = "en"

# The whole globe as west, south, east, north.
WORLD_BOX = (-180.0, -90.0, 180.0, 90.0)


def filter_language(df: DataFrame, lang: str = ENGLISH, column: str = "lang") -> DataFrame:
    """Exact, case-sensitive language equality (``en-gb`` and ``EN`` are not ``en``)."""
    return df.where(F.col(column) == F.lit(lang))


def english_posts(raw: DataFrame) -> DataFrame:
    """English posts that can be tokenized: text and author id present."""
    return filter_language(raw).where(F.col("text").isNotNull() & F.col("user.id_str").isNotNull())


def pared_columns() -> list[Column]:
    return [
        F.col("user.id_str").alias("uid"),
        F.col("id_str").alias("tid"),
        F.col("text").alias("tweet"),
        F.col("user.screen_name").alias("uname"),
        F.col("user.description").alias("udesc"),
    ]


def pare_posts(raw: DataFrame, lang: str = ENGLISH) -> DataFrame:
    """Flatten raw posts to ``(uid, tid, tweet, uname, udesc)`` for one language."""
    return filter_language(raw, lang).select(*pared_columns())


PARE_POSTS_SQL = (
    "SELECT `user`.id_str AS uid, id_str AS tid, text AS tweet, "
    "`user`.screen_name AS uname, `user`.description AS udesc "
    "FROM {view} WHERE lang = 'en'"
)


def pare_posts_sql(raw: DataFrame, view: str = "tweet") -> DataFrame:
    """The same selection written as SQL over a view named after the raw table."""
    raw.createOrReplaceTempView(view)
    return raw.sparkSession.sql(PARE_POSTS_SQL.format(view=view))


def with_post_time(raw: DataFrame, name: str = "ms") -> DataFrame:
    """Add the post time in epoch milliseconds (null when it does not parse)."""
    return raw.withColumn(name, post_time_millis(F.col("timestamp_ms"), F.col("created_at")))


def post_times(raw: DataFrame) -> DataFrame:
    """``(id, ms, ts)`` for every raw row, repeats kept."""
    ms = post_time_millis(F.col("timestamp_ms"), F.col("created_at"))
    return raw.select("id", ms.alias("ms")).withColumn("ts", millis_to_timestamp(F.col("ms")))


def filter_bbox(df: DataFrame, box: tuple[float, float, float, float] = WORLD_BOX) -> DataFrame:
    """Keep located rows inside ``west, south, east, north``, edges included."""
    west, south, east, north = box
    return df.where(F.col("lon").between(west, east) & F.col("lat").between(south, north))


def grid_cell(value: Column, size: int, upper: float) -> Column:
    """Lower corner of a ``size``-degree cell; the closing edge joins the last cell."""
    cell = (F.floor(value / size) * size).cast("int")
    return F.when(value == F.lit(upper), F.lit(int(upper) - size)).otherwise(cell)


def users_in_touch(raw: DataFrame) -> DataFrame:
    """``(user, other)``, both ways round: one of them has mentioned or replied to a name that the other has posted under.

    Posts in all languages count. A name that several users have had stands for each of them.
    """
    posts = raw.where("user.id_str IS NOT NULL")
    uid = F.col("user.id_str")
    names = posts.select(uid.alias("other"), F.col("user.screen_name").alias("name")).where("name IS NOT NULL").distinct()
    mentioned = F.coalesce(F.col("entities.user_mentions.screen_name"), F.array().cast("array<string>"))
    named = posts.select(uid.alias("user"), F.explode(F.concat(mentioned, F.array("in_reply_to_screen_name"))).alias("name"))
    pairs = named.where("name IS NOT NULL").distinct().join(names, "name").select("user", "other").where("user <> other")
    return pairs.union(pairs.select("other", "user")).distinct()


def feed_messages(raw: DataFrame, record_fields: list[str]) -> DataFrame:
    """One unkeyed JSON message per post that has text."""
    return raw.where(F.col("text").isNotNull()).select(
        "id", F.to_json(F.struct(*[F.col(c) for c in record_fields])).alias("value")
    )
