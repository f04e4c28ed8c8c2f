"""Streaming jobs: results do not depend on micro-batch boundaries and survive restarts."""

import json
import os
import uuid
from types import SimpleNamespace

import pandas as pd
from pyspark.sql import functions as F

from kindred.sources.schemas import MESSAGE_SCHEMA
from kindred.streaming import jobs as J


def _write_batches(spark, messages, folder, parts):
    """Write messages ordered by offset as ``parts`` files, one micro-batch each."""
    ordered = messages.orderBy("partition", "offset").collect()
    size = max(1, -(-len(ordered) // parts))
    for i in range(parts):
        chunk = ordered[i * size:(i + 1) * size]
        if chunk:
            spark.createDataFrame(chunk, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/part-{i:03d}")


def _stream(spark, folder):
    return (spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def _run(spark, build, folder, out, keys):
    """The keyed table after all messages in ``folder``."""
    rows = build(_stream(spark, folder))
    J.start_upserts(rows, f"{out}/table", f"{out}/checkpoint", interval=None).awaitTermination()
    return J.current_rows(spark, f"{out}/table", keys, rows.schema)


def test_latest_post_independent_of_batches_and_restart(spark, sf001, scratch_dir):
    messages = spark.read.parquet(f"{sf001}/post_messages.parquet")
    batch = {tuple(r) for r in J.latest_posts(messages).select("user", "timestamp", "tweet").collect()}
    src = os.path.join(scratch_dir, "src")
    _write_batches(spark, messages, src + "/a", 3)
    out = os.path.join(scratch_dir, "out")
    table = _run(spark, J.latest_posts, src, out, ["user"])
    first = {tuple(r) for r in table.select("user", "timestamp", "tweet").collect()}
    # A restart sees files that arrived meanwhile and resumes from the checkpoint.
    _write_batches(spark, messages, src + "/b", 2)
    table = _run(spark, J.latest_posts, src, out, ["user"])
    second = {tuple(r) for r in table.select("user", "timestamp", "tweet").collect()}
    assert first == batch
    assert second == batch  # replays of every message change nothing


def test_counts_are_not_doubled_by_restart(spark, sf001, scratch_dir):
    messages = spark.read.parquet(f"{sf001}/post_messages.parquet")
    batch = {tuple(r) for r in J.user_counts(messages).collect()}
    src = os.path.join(scratch_dir, "src")
    _write_batches(spark, messages, src, 4)
    out = os.path.join(scratch_dir, "out")
    _run(spark, J.user_counts, src, out, ["user"])
    table = _run(spark, J.user_counts, src, out, ["user"])  # nothing new: no change
    assert {tuple(r) for r in table.select("user", "messages", "last_timestamp").collect()} == batch


def _msg(user, lang, ts, text):
    # Invented feed messages, made up for the test.
    return json.dumps({"text": text, "lang": lang, "timestamp_ms": ts, "user": {"screen_name": user}})


def test_golden_latest_post_case(spark, scratch_dir):
    batches = [
        [_msg("ann", "en", "1440000002000", "new"), '{"delete": {}}', _msg("dee", "fr", "1440000002000", "salut")],
        [_msg("ann", "en", "1440000001000", "old"), "{bad", _msg("bob", "en", "soon", "hi")],
        [_msg("ann", "en", "1440000003000", "newer")],
    ]
    src = os.path.join(scratch_dir, "src")
    out = os.path.join(scratch_dir, "out")
    offset = 0
    for i, values in enumerate(batches):
        rows = []
        for v in values:
            rows.append(("feed", 0, offset, None, v))
            offset += 1
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{src}/b{i}")
        table = _run(spark, J.latest_posts, src, out, ["user"])
        got = {r.user: (r.timestamp, r.tweet) for r in table.collect()}
        if i == 0:
            assert got == {"ann": (1440000002000, "new")}
        if i == 1:
            assert got == {"ann": (1440000002000, "new")}
    assert got == {"ann": (1440000003000, "newer")}


def test_live_vocabulary_over_batches_and_restart_equals_batch_top_terms(spark, sf001, scratch_dir):
    from kindred.operators import vocab as V

    stops = V.load_stop_words(spark.read.parquet(f"{sf001}/stop_terms.parquet"))
    messages = spark.read.parquet(f"{sf001}/post_messages.parquet")
    src, out = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    first = messages.where("offset % 3 > 0")
    for part, arrived in ((first, first), (messages.where("offset % 3 = 0"), messages)):
        _write_batches(spark, part, f"{src}/{uuid.uuid4().hex}", 2)
        got = J.vocab_rows(_run(spark, lambda s: J.live_vocab(s, stops, 20), src, out, ["uid"]))
        want = V.top_terms(J.term_counts(arrived, stops), 20)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_live_vocabulary_uses_the_state_once_for_all_words_of_an_author():
    class State:
        value, calls = None, 0

        def get(self):
            self.calls += 1
            return self.value

        def update(self, value):
            self.calls += 1
            self.value = value

    state = State()
    top = J.TopWords(2)
    top.init(SimpleNamespace(getValueState=lambda name, schema: state))
    for words, want in ((["b", "a", "c", "b"], [["b", "a"], [2, 1]]), (["c", "c", "d"], [["c", "b"], [3, 2]])):
        (rows,) = top.handleInputRows(("ann",), iter([pd.DataFrame({"word": words})]), None)
        assert [rows["words"][0], rows["tfs"][0]] == want
    assert state.calls == 4


def test_publisher_neither_loses_nor_repeats_posts(spark, sf001, scratch_dir):
    from kindred.plans import posts as PP
    from kindred.sources.schemas import RAW_POST_SCHEMA

    posts = spark.read.schema(RAW_POST_SCHEMA).parquet(f"{sf001}/posts.parquet")
    arriving, feed, place = (os.path.join(scratch_dir, n) for n in ("arriving", "feed", "place"))

    def publish():
        stream = spark.readStream.schema(RAW_POST_SCHEMA).option("maxFilesPerTrigger", 1).parquet(arriving)
        J.start_publish(stream, feed, place, interval=None).awaitTermination()
        return sorted(r.value for r in spark.read.text(feed).collect())

    halves = [posts.where("hash(id) % 2 = 0"), posts.where("hash(id) % 2 <> 0")]
    halves[0].repartition(2).write.parquet(arriving)
    first = publish()
    assert publish() == first  # a start without new posts
    halves[1].write.mode("append").parquet(arriving)
    want = sorted(r.value for r in PP.feed_publish(spark, sf001).collect())
    assert len(first) < len(want)
    assert publish() == want


def test_arrival_lag_over_several_batches_equals_batch(spark, sf001, scratch_dir):
    messages = spark.read.parquet(f"{sf001}/post_messages.parquet")
    want = {tuple(r) for r in J.arrival_lag(messages).collect()}
    src = os.path.join(scratch_dir, "src")
    _write_batches(spark, messages, src, 4)
    table = _run(spark, J.arrival_lag, src, os.path.join(scratch_dir, "out"), ["hour"])
    got = {tuple(r) for r in table.select("hour", "messages", "valid", "late", "max_lag_ms").collect()}
    assert got == want


def test_streams_read_folders_and_feeds_without_valid_messages(spark, sf001, scratch_dir):
    from kindred.plans import live

    messages = spark.read.parquet(os.path.join(sf001, "post_messages.parquet"))
    parts, empty = os.path.join(scratch_dir, "parts"), os.path.join(scratch_dir, "empty")
    messages.repartition(3).write.parquet(f"{parts}/post_messages.parquet")
    messages.where("value LIKE '{\"delete%'").write.parquet(f"{empty}/post_messages.parquet")
    for job in (live.stream_user_counts, live.stream_extract_rows, live.realtime_latest_post):
        assert sorted(job(spark, parts).collect()) == sorted(job(spark, sf001).collect())
        assert job(spark, empty).count() == 0


def test_long_digit_times_are_kept(spark):
    from kindred.functions import time as TM

    df = spark.createDataFrame([("9300000000000000",), ("12x",), ("1440000000000",)], "t string")
    ms = TM.epoch_millis_text(F.col("t"))
    got = df.select(ms, TM.millis_to_timestamp(ms).isNotNull(), TM.utc_date(ms).isNotNull()).collect()
    assert [tuple(r) for r in got] == [(9300000000000000, False, False), (None, False, False), (1440000000000, True, True)]


def test_continuous_feed_holds_both_days_once(spark, sf001):
    from kindred.plans import live, posts
    from kindred.sources import tables

    sent = live.continuous_feed_publish(spark, sf001).collect()
    first = {r.value for r in posts.feed_publish(spark, sf001).collect()}
    both = [d(spark, sf001).where("text IS NOT NULL").select("id").collect() for d in (tables.posts, tables.next_posts)]
    assert sorted(repr(r.id) for r in sent) == sorted(repr(r.id) for day in both for r in day)
    assert first <= {r.value for r in sent}


def test_active_users_are_matched_over_batches_and_a_restart(spark, scratch_dir):
    day = 86_400_000
    held = {"ann": "pqr", "bob": "pq", "cat": "pqr", "dan": "r", "eve": "z"}
    vocab = spark.createDataFrame([(u, w) for u, words in held.items() for w in words], "user string, word string")
    batches = [[("ann", 1), ("bob", 1), ("eve", 1)], [("dan", 2), ("cat", 1), ("bob", 1), ("new", 1)], [("ann", 2), ("cat", 2)]]
    src, out = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    seen = set()
    # The first two batches arrive together; the last one after a stop.
    for number, batch in enumerate(batches):
        rows = [("feed", 0, 10 * number + i, None, _msg(u, "en", str(d * day + i), "hi")) for i, (u, d) in enumerate(batch)]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{src}/b{number}")
        seen |= set(batch)
        if number == 0:
            continue
        J.start_active_matches(_stream(spark, src), vocab, out, f"{out}/checkpoint", interval=None).awaitTermination()
        table = J.current_rows(spark, f"{out}/matches", ["day", "user"], J.ACTIVE_MATCH_SCHEMA)
        want = {}
        for user, d in seen:
            scores = [(-len(set(held.get(user, "")) & set(held.get(o, ""))), o) for o, e in seen if e == d and o != user]
            if scores and min(scores)[0] < 0:
                want[d, user] = (min(scores)[1], -min(scores)[0])
        assert {(r.day.day - 1, r.user): (r.other, r.score) for r in table.collect()} == want
    assert want[1, "ann"] == ("cat", 3) and want[2, "dan"] == ("ann", 1)
