"""Live-feed jobs: message parsing and validation, and the streaming queries.

The message table is read as a file stream; every streaming job runs with an
``availableNow`` trigger here, drains what has arrived, checkpoints, and
returns its output table. The same job functions take a broker topic and a
processing-time trigger in production (see ``kindred.streaming.jobs``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kindred.operators import matching as M
from kindred.operators.upsert import write_table
from kindred.plans.archive import land_archive, landed_view, read_landed
from kindred.plans.posts import publish_feed, sent_messages
from kindred.plans.vocab_file import existing_inverted, vocab_text_scan
from kindred.plans.vocabulary import edges, stop_words
from kindred.session import stored, work_dir
from kindred.sources import tables
from kindred.sources.schemas import ARCHIVE_FILE_SCHEMA, MESSAGE_SCHEMA, RAW_POST_SCHEMA
from kindred.streaming import jobs as J
from kindred.streaming import messages as MS


# A micro-batch takes files until they have this size. So their number does not grow with the number of files.
BATCH_BYTES = 512 << 20


def _table_stream(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    """A table of the data folder, one file or a folder of part files, read as a file stream.

    A file stream takes a single file only by a pattern; this one matches just the table.
    """
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES).parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]")


def _message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table_stream(spark, data_dir, "post_messages", MESSAGE_SCHEMA)


def stream_message_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return MS.message_fields(tables.post_messages(spark, data_dir))


def has_text_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return MS.with_text(tables.post_messages(spark, data_dir)).select("partition", "offset")


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected messages with their first failing reason to a quarantine table."""
    path = work_dir(spark, "message-quarantine")
    write_table(MS.quarantine(tables.post_messages(spark, data_dir)), path)
    return spark.read.parquet(path).select("partition", "offset", "reason")


def _run_upserts(spark: SparkSession, data_dir: str, name: str, build, keys: list[str], transform=None,
                 schema: StructType | None = None) -> DataFrame:
    """Drain the messages into a keyed table and return it; ``schema`` is that of ``transform``'s rows."""
    out = work_dir(spark, name)
    rows = build(_message_stream(spark, data_dir))
    J.start_upserts(rows, f"{out}/table", f"{out}/checkpoint", interval=None, transform=transform).awaitTermination()
    return J.current_rows(spark, f"{out}/table", keys, schema or rows.schema)


def stream_extract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "extract-rows")
    rows = MS.extract_rows(_message_stream(spark, data_dir))
    q = J.start_append(rows, f"{out}/rows", f"{out}/checkpoint", interval=None)
    q.awaitTermination()
    return spark.read.schema(rows.schema).parquet(f"{out}/rows")


def realtime_latest_post(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _run_upserts(spark, data_dir, "latest-post", J.latest_posts, ["user"])
    return rows.select("user", "timestamp", "tweet")


def feed_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the posts to a folder, subscribe to it as a stream and keep each user's latest English post."""
    out = work_dir(spark, "feed-round-trip")
    publish_feed(tables.posts(spark, data_dir), f"{out}/feed")
    latest = J.latest_posts(J.message_stream(spark, f"{out}/feed", "text"))
    J.start_upserts(latest, f"{out}/latest", f"{out}/checkpoint", interval=None).awaitTermination()
    return J.current_rows(spark, f"{out}/latest", ["user"], latest.schema).select("user", "timestamp", "tweet")


def continuous_feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the post dumps of two days as they arrive, one micro-batch each, and return all messages sent.

    The second start finds nothing new: what was sent stays sent once.
    """
    out = work_dir(spark, "continuous-feed")
    dumps = spark.readStream.schema(RAW_POST_SCHEMA).option("maxFilesPerTrigger", 1).parquet(
        f"{data_dir.rstrip('/')}/{{posts,next_posts}}.parque[t]"
    )
    for _ in range(2):
        J.start_publish(dumps, f"{out}/feed", f"{out}/checkpoint", interval=None).awaitTermination()
    return sent_messages(spark.read.schema("value string").text(f"{out}/feed"))


def stream_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_upserts(spark, data_dir, "user-counts", J.user_counts, ["user"])


def stream_dedup_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_upserts(spark, data_dir, "distinct-posts", J.distinct_posts, ["user", "timestamp", "tweet"])


def stream_post_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_upserts(spark, data_dir, "post-store", J.post_store_rows, ["tid"])


def stream_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    stops = stop_words(spark, data_dir)
    return _run_upserts(spark, data_dir, "term-counts", lambda s: J.term_counts(s, stops), ["uid", "word"])


def stream_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_upserts(spark, data_dir, "arrival-lag", J.arrival_lag, ["hour"])


def stream_user_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each live author's top-100 vocabulary, maintained from the message stream."""
    stops = stop_words(spark, data_dir)
    return J.vocab_rows(_run_upserts(spark, data_dir, "live-vocab", lambda s: J.live_vocab(s, stops), ["uid"]))


def stream_realtime_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each live user's latest post matched against the stored batch vocabularies.

    The vocabularies are static: they are built and
    stored once before the stream starts, and every micro-batch only joins
    its changed latest posts against them.
    """
    stops = stop_words(spark, data_dir)
    static_edges = stored(edges(spark, data_dir).select("uid", "word"), "batch-vocab")
    prepared = M.prepared_vocabularies(static_edges)

    def match_batch(batch: DataFrame) -> DataFrame:
        return J.match_latest_posts(batch, static_edges, stops, prepared)

    rows = _run_upserts(spark, data_dir, "live-matches", J.latest_posts, ["user"], transform=match_batch,
                        schema=StructType.fromDDL("user string, other string, score bigint"))
    return rows.where(F.col("other").isNotNull()).select("user", "other", F.col("score").cast("bigint"))


def stream_active_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live users matched with others who post on the same day, by yesterday's stored vocabularies."""
    out = work_dir(spark, "active-matches")
    vocab = stored(existing_inverted(vocab_text_scan(spark, data_dir)), "stored-vocabularies")
    J.start_active_matches(_message_stream(spark, data_dir), vocab, out, f"{out}/checkpoint", interval=None).awaitTermination()
    return J.current_rows(spark, f"{out}/matches", ["day", "user"], J.ACTIVE_MATCH_SCHEMA)


def archive_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land archive files as they arrive; each file is processed exactly once across restarts."""
    out = work_dir(spark, "archive-stream")
    files = _table_stream(spark, data_dir, "archive_files", ARCHIVE_FILE_SCHEMA)

    def land(batch: DataFrame, batch_id: int) -> None:
        land_archive(batch, out, batch_id)

    q = (
        files.writeStream.option("checkpointLocation", f"{out}/checkpoint")
        .foreachBatch(land).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return landed_view(read_landed(spark, f"{out}/landed"))
