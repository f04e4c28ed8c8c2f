"""Structured Streaming jobs over the live feed and the archive drop folder.

Every job takes a streaming DataFrame (a broker topic in production, a file
folder offline) and an output folder, and returns the started query.
What is known about a key lives in Spark's own keyed state, either of a
streaming aggregation or of a stateful processor. Each micro-batch emits the
rows of the keys that it changed and writes them to a folder of its own, so a
repeated batch replaces just what it wrote before, and the current row of a key
is that of the latest batch. Results do not depend on micro-batch boundaries, and a
restart from the checkpoint neither loses nor doubles anything. No watermark
is used: per-user state lives for ever, like the keyed table that it feeds.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as ST
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from kindred.functions import text as T
from kindred.functions.time import utc_date, utc_hour
from kindred.operators import matching as M
from kindred.operators import vocab as V
from kindred.session import stored
from kindred.sources.schemas import MESSAGE_SCHEMA
from kindred.streaming import messages as MS

LATE_AFTER_MS = 3_600_000
DEFAULT_INTERVAL = "5 seconds"


def message_stream(spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The live feed as ``(topic, partition, offset, timestamp, value)``.

    ``fmt='kafka'`` subscribes to a topic (``options`` carry ``subscribe`` and
    ``kafka.bootstrap.servers``); otherwise a folder of message files is
    read as they arrive. Lines of text files (``fmt='text'``) only have a ``value``.
    """
    if fmt == "kafka":
        raw = spark.readStream.format("kafka").options(**(options or {})).load()
        return raw.select("topic", "partition", "offset", "timestamp", F.col("value").cast("string").alias("value"))
    reader = spark.readStream.schema("value string" if fmt == "text" else MESSAGE_SCHEMA).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.format(fmt).load(path)


def _trigger(writer, interval: str | None):
    return writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


def _start_with_provider(writer, spark: SparkSession, provider: str | None) -> StreamingQuery:
    """Start a query with its own state store provider, leaving the session's setting as it was.

    A streaming query copies the session configuration when it is created,
    so the provider is set just for that moment.
    """
    if provider is None:
        return writer.start()
    before = spark.conf.get(PROVIDER_CONF, None)
    spark.conf.set(PROVIDER_CONF, provider)
    try:
        return writer.start()
    finally:
        if before is None:
            spark.conf.unset(PROVIDER_CONF)
        else:
            spark.conf.set(PROVIDER_CONF, before)


def start_upserts(changed: DataFrame, path: str, checkpoint: str, interval: str | None = DEFAULT_INTERVAL,
                  transform: Callable[[DataFrame], DataFrame] | None = None,
                  state_store: str | None = ROCKSDB_PROVIDER) -> StreamingQuery:
    """Write the rows that each micro-batch changes to ``<path>/batch=<number>``; see :func:`current_rows`.

    ``changed`` is a stateful stream with one row for each changed key. Its state (one
    entry per key, kept for ever) lives in RocksDB by default, off the JVM
    heap; pass ``state_store=None`` to keep the session's provider. A checkpoint must
    always be resumed with the provider it was started with.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform else batch
        rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    writer = changed.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _start_with_provider(_trigger(writer, interval), changed.sparkSession, state_store)


def current_rows(spark: SparkSession, path: str, keys: list[str], schema: ST.StructType,
                 before: int | None = None) -> DataFrame:
    """One row per key: the one that the latest micro-batch wrote, or the latest one ``before`` a given batch.

    ``schema`` is that of the written rows.
    """
    try:
        written = spark.read.schema(ST.StructType([*schema.fields, ST.StructField("batch", ST.LongType())])).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)  # no message has arrived yet
    if before is not None:
        written = written.where(F.col("batch") < before)
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = written.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("row"))
    return latest.select(*keys, "row.*")


def start_append(rows: DataFrame, path: str, checkpoint: str, interval: str | None = DEFAULT_INTERVAL,
                 partition_by: list[str] | None = None) -> StreamingQuery:
    """Append rows to a Parquet folder with the exactly-once file sink."""
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", path).option(
        "checkpointLocation", checkpoint
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _trigger(writer, interval).start()


def latest_posts(messages: DataFrame) -> DataFrame:
    """Per user, the valid message with the greatest ``(timestamp, tweet)``, and its author id."""
    valid = MS.valid_messages(messages)
    best = valid.groupBy("user").agg(
        F.max(F.struct("timestamp", "tweet", F.col("rec.user.id_str").alias("author"))).alias("p")
    )
    return best.select("user", "p.timestamp", "p.tweet", "p.author")


def user_counts(messages: DataFrame) -> DataFrame:
    valid = MS.valid_messages(messages)
    return valid.groupBy("user").agg(
        F.count(F.lit(1)).alias("messages"), F.max("timestamp").alias("last_timestamp")
    )


def distinct_posts(messages: DataFrame) -> DataFrame:
    valid = MS.valid_messages(messages)
    return valid.groupBy("user", "timestamp", "tweet").agg(F.count(F.lit(1)).alias("copies"))


def post_store_rows(messages: DataFrame) -> DataFrame:
    """Per post id, the valid message whose ``(time, tweet, udesc, uid, uname)`` is greatest."""
    valid = MS.valid_messages(messages).where(F.col("rec.id_str").isNotNull())
    best = valid.groupBy(F.col("rec.id_str").alias("tid")).agg(
        F.max(
            F.struct(
                F.col("rec.created_at").alias("time"), F.col("rec.text").alias("tweet"),
                F.col("rec.user.description").alias("udesc"), F.col("rec.user.id_str").alias("uid"),
                F.col("rec.user.screen_name").alias("uname"),
            )
        ).alias("p")
    )
    return best.select("tid", "p.time", "p.tweet", "p.udesc", "p.uid", "p.uname")


def author_terms(messages: DataFrame, stop_words: list[str]) -> DataFrame:
    """``(uid, word)`` for each term of every valid message that carries an author id."""
    valid = MS.valid_messages(messages).where(F.col("rec.user.id_str").isNotNull())
    src = T.raw_tokens(F.col("rec.user.description"), F.col("rec.text"))
    keyed = valid.select(F.col("rec.user.id_str").alias("uid"), src.alias("raw"))
    return V.explode_terms(keyed, F.col("raw"), stop_words, ["uid"])


def term_counts(messages: DataFrame, stop_words: list[str]) -> DataFrame:
    """Running ``(uid, word, tf)`` of :func:`author_terms`."""
    return V.term_counts(author_terms(messages, stop_words))


def arrival_lag(messages: DataFrame) -> DataFrame:
    """Per UTC arrival hour: messages, valid, late valid and the largest posting-to-arrival delay."""
    parsed = MS.parse_messages(messages)
    valid = MS.is_valid(parsed)
    ts = F.when(valid, F.col("rec.timestamp_ms").try_cast("bigint"))
    lag = F.unix_millis(F.col("arrival")) - ts
    return parsed.groupBy(utc_hour(F.col("arrival")).alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(valid, F.lit(1))).alias("valid"),
        F.count(F.when(valid & (lag > F.lit(LATE_AFTER_MS)), F.lit(1))).alias("late"),
        F.max(lag).alias("max_lag_ms"),
    )


def match_latest_posts(latest: DataFrame, edges: DataFrame, stop_words: list[str],
                       prepared: tuple[DataFrame, DataFrame, DataFrame] | None = None) -> DataFrame:
    """Best stored user for each latest post: most of the post's distinct terms in their vocabulary.

    The author's own id is excluded. Users without any candidate get a row
    with null ``other`` so an upsert clears an earlier match.
    """
    toks = T.raw_tokens(F.lit(None).cast("string"), F.col("tweet"))
    terms = V.explode_terms(latest.select("user", "author", toks.alias("raw")), F.col("raw"), stop_words,
                            ["user", "author"]).distinct()
    authors = latest.select("user", F.col("author").alias("name"))
    best = M.nearest_to(terms.select("user", "word"), edges, own=authors, prepared=prepared)
    return latest.select("user").join(best, "user", "left")


def active_users(messages: DataFrame) -> DataFrame:
    """``(day, user)`` once for every UTC date that a user's valid messages were written on."""
    active = MS.valid_messages(messages).select(utc_date(F.col("timestamp")).alias("day"), "user")
    return active.where("day IS NOT NULL").dropDuplicates(["day", "user"])


ACTIVE_MATCH_SCHEMA = ST.StructType().add("day", "date").add("user", "string").add("other", "string").add("score", "long")


def start_active_matches(messages: DataFrame, vocab: DataFrame, path: str, checkpoint: str,
                         interval: str | None = DEFAULT_INTERVAL) -> StreamingQuery:
    """Match users who are active on the same day by their stored ``vocab`` rows ``(user, word)``.

    Read the result with ``current_rows(spark, f"{path}/matches", ["day", "user"], ACTIVE_MATCH_SCHEMA)``.
    A micro-batch only looks at the days on which it brings new users, and there compares
    known users with the new ones alone. It reads only what earlier batches wrote,
    so one that is repeated gives the same rows.
    """

    def on_day(name: str) -> Column:
        return F.struct("day", F.col(name).alias("name"))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{path}/active/batch={batch_id}")
        schema = ST.StructType([*batch.schema.fields, ST.StructField("batch", ST.LongType())])
        active = spark.read.schema(schema).parquet(f"{path}/active").where(F.col("batch") <= batch_id)
        new = active.where(F.col("batch") == batch_id)
        days = new.select("day").distinct()
        words = active.join(days, "day", "left_semi").join(vocab, "user").select(on_day("user").alias("uid"), on_day("word").alias("word"))
        known = current_rows(spark, f"{path}/matches", ["day", "user"], ACTIVE_MATCH_SCHEMA, before=batch_id)
        known = known.join(days, "day", "left_semi").select(on_day("user").alias("user"), on_day("other").alias("other"), "score")
        best = M.updated_matches(known, stored(words, "active-vocabularies"), new.select(on_day("user").alias("uid")), apart="day")
        changed = best.join(known, best.columns, "left_anti")
        rows = changed.select("user.day", F.col("user.name").alias("user"), F.col("other.name").alias("other"), "score")
        rows.write.mode("overwrite").parquet(f"{path}/matches/batch={batch_id}")

    writer = active_users(messages).writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _start_with_provider(_trigger(writer, interval), messages.sparkSession, ROCKSDB_PROVIDER)


def start_publish(posts: DataFrame, target: str, checkpoint: str, fmt: str = "text",
                  options: dict | None = None, interval: str | None = DEFAULT_INTERVAL) -> StreamingQuery:
    """Publish every streamed post that has text as one unkeyed JSON message.

    ``fmt='kafka'`` writes to a topic (``options`` carry ``topic`` and
    ``kafka.bootstrap.servers``); the default appends text files, one
    message per line, with the exactly-once file sink.
    """
    from kindred.operators.posts import feed_messages
    from kindred.sources.schemas import RECORD_FIELDS

    messages = feed_messages(posts, [c for c in RECORD_FIELDS if c in posts.columns]).select("value")
    writer = messages.writeStream.option("checkpointLocation", checkpoint).options(**(options or {}))
    if fmt == "kafka":
        writer = writer.format("kafka")
    else:
        writer = writer.format(fmt).option("path", target)
    return _trigger(writer, interval).start()


class TopWords(StatefulProcessor):
    """Keeps each author's word counts and emits their ``k`` most frequent words when new ones arrive.

    An author's counts are one value, read and written once in a micro-batch, because
    every access to the state costs about as much for one word as for all of them.
    """

    def __init__(self, k: int):
        self.k = k

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.counts = handle.getValueState("counts", "words array<string>, tfs array<bigint>")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        known = self.counts.get()
        tf = Counter(dict(zip(*known)) if known else {})
        for part in rows:
            tf.update(part["word"])
        self.counts.update((list(tf.keys()), list(tf.values())))
        best = sorted(tf.items(), key=lambda item: (-item[1], item[0]))[: self.k]
        yield pd.DataFrame({"uid": [key[0]], "words": [[w for w, _ in best]], "tfs": [[n for _, n in best]]})

    def close(self) -> None:
        pass


def live_vocab(messages: DataFrame, stop_words: list[str], k: int = V.DEFAULT_TOP_K) -> DataFrame:
    """``(uid, words, tfs)``: the ``k`` most frequent words of each author with new messages."""
    words = author_terms(messages, stop_words)
    return words.groupBy("uid").transformWithStateInPandas(
        TopWords(k), "uid string, words array<string>, tfs array<bigint>", "update", "None"
    )


def vocab_rows(vocab: DataFrame) -> DataFrame:
    """``(uid, word, tf)`` rows of a live vocabulary."""
    return vocab.select("uid", F.inline(F.arrays_zip("words", "tfs"))).withColumnsRenamed({"words": "word", "tfs": "tf"})
