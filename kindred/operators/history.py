"""How vocabularies develop from day to day."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kindred.functions import text as T
from kindred.functions.time import post_time_millis, utc_date
from kindred.operators import vocab as V
from kindred.session import stored

# A user's days are gone through in one row for each span of so many calendar days.
SPAN_DAYS = 128
NO_WORDS = "array<struct<less: bigint, word: string>>"


def _merged(before: Column, now: Column, k: int) -> Column:
    """The ``k`` best words of ``before`` and ``now``, where a word that is in both has its count from ``now``.

    Both are sorted and have ``(less, word)`` entries, where ``less`` is the negative count so
    far. Counts only grow, so what falls out of the best of some days can't be among the best of more days
    unless it is counted again.
    """
    unchanged = F.filter(before, lambda entry: ~F.array_contains(now["word"], entry["word"]))
    return F.slice(F.sort_array(F.concat(now, unchanged)), 1, k)


def _day_by_day(before: Column, k: int) -> Column:
    """``(day, top)`` at the end of each of the ``days`` of a span, after an entry for what was there ``before``."""
    start = F.array(F.struct(F.lit(None).cast("date").alias("day"), before.alias("top")))

    def add(tops: Column, today: Column) -> Column:
        top = _merged(F.element_at(tops, -1)["top"], today["top"], k)
        return F.concat(tops, F.array(F.struct(today["day"].alias("day"), top.alias("top"))))

    return F.aggregate("days", start, add)


def _before_spans(spans: DataFrame, k: int) -> DataFrame | None:
    """``(uid, span, before)``: the ``k`` best words of all earlier spans, for users with several; None if nobody has.

    Each round takes in twice as many earlier spans.
    """
    mine = Window.partitionBy("uid")
    numbered = spans.select("uid", "span").withColumn("i", F.row_number().over(mine.orderBy("span")))
    numbered = stored(numbered.withColumn("last", F.max("i").over(mine)).where("last > 1"), "numbered-spans")
    longest = numbered.agg(F.max("i")).first()[0]
    if longest is None:
        return None
    top = F.element_at(_day_by_day(F.array().cast(NO_WORDS), k), -1)["top"].alias("top")
    tops = stored(spans.join(numbered.where("i < last"), ["uid", "span"]).select("uid", "i", top), "span-vocabularies")
    step = 1
    while step < longest - 1:
        earlier = tops.select("uid", (F.col("i") + step).alias("i"), F.col("top").alias("before"))
        best = F.coalesce(_merged(F.col("before"), F.col("top"), k), "top").alias("top")
        tops = stored(tops.join(earlier, ["uid", "i"], "left").select("uid", "i", best), "running-vocabularies")
        step *= 2
    before = tops.select("uid", (F.col("i") + 1).alias("i"), F.col("top").alias("before"))
    return numbered.join(before, ["uid", "i"]).select("uid", "span", "before")


def vocab_history(posts: DataFrame, stop_words: Iterable[str], k: int = V.DEFAULT_TOP_K, span_days: int = SPAN_DAYS) -> DataFrame:
    """``(uid, day, words)``: each user's ``k`` most frequent words over all posts up to the end of each day they posted on.

    ``posts`` are English posts; those without a time are left out, and so are days
    before a user's first word. No user's posts or words are gathered in one task: a day adds
    at most ``k`` words, and at most ``span_days`` days are gone through together, starting from the best words before them.
    """
    day = utc_date(post_time_millis(F.col("timestamp_ms"), F.col("created_at"))).alias("day")
    uid = F.col("user.id_str").alias("uid")
    raw = posts.select(uid, day, T.raw_tokens(F.col("user.description"), F.col("text")).alias("raw"))
    terms = V.explode_terms(raw, F.col("raw"), stop_words, ["uid", "day"])
    # A row without a word keeps days on which a user posted no terms.
    posted = terms.unionByName(posts.select(uid, day, F.lit(None).cast("string").alias("word"))).where("day IS NOT NULL")
    counts = posted.groupBy("uid", "day", "word").agg(F.count("word").alias("n"))
    so_far = counts.withColumn("tf", F.sum("n").over(Window.partitionBy("uid", "word").orderBy("day")))
    entry = F.when(F.col("word").isNotNull(), F.struct((-F.col("tf")).alias("less"), "word"))
    changed = V.top_terms(so_far, k, "uid", ["day"]).groupBy("uid", "day").agg(F.sort_array(F.collect_list(entry)).alias("top"))

    span = F.floor(F.unix_date("day") / F.lit(span_days)).alias("span")
    spans = stored(changed.groupBy("uid", span).agg(F.sort_array(F.collect_list(F.struct("day", "top"))).alias("days")), "daily-vocabularies")
    before = _before_spans(spans, k)
    none = F.array().cast(NO_WORDS)
    if before is not None:
        spans, none = spans.join(before, ["uid", "span"], "left"), F.coalesce("before", none)
    history = spans.select("uid", F.explode_outer(_day_by_day(none, k)).alias("at")).where("at.day IS NOT NULL AND size(at.top) > 0")
    return history.select("uid", "at.day", F.array_join(F.sort_array("at.top.word"), V.SEP).alias("words"))
