"""Stored tables over several days and sources."""

import datetime
import json
import os
import random
from collections import Counter

from pyspark.sql import functions as F

from kindred.operators import history
from kindred.operators.history import vocab_history
from kindred.operators.lookup import look_up, write_sorted
from kindred.operators.upsert import merge_into
from kindred.sources.schemas import RAW_POST_SCHEMA

DAY = 86_400_000
EPOCH = datetime.date(1970, 1, 1).toordinal()


def make_posts(spark, rows):
    """Invented posts, made up for the tests: (id, day, author, text)."""
    data = [{"id": i, "id_str": str(i), "timestamp_ms": str(day * DAY), "lang": "en", "text": text, "user": {"id_str": uid}}
            for i, day, uid, text in rows]
    return spark.createDataFrame(data, RAW_POST_SCHEMA)


ROWS = [
    (1, 1, "a", "apples pears"), (2, 1, "b", "pears plums"), (3, 2, "a", "plums"), (4, 2, "c", "apples"),
    (5, 3, "c", "grapes apples"), (6, 3, "d", "x"),
]


def test_merge_writes_only_partitions_with_loaded_keys(spark, scratch_dir):
    path, schema = f"{scratch_dir}/table", "k int, v string"

    def load(rows, removed=None):
        gone = spark.createDataFrame([(k,) for k in removed], "k int") if removed else None
        merge_into(spark.createDataFrame(rows, schema), path, ["k"], gone)
        files = {os.path.join(folder, f) for folder, _, names in os.walk(path) for f in names if f.endswith(".parquet")}
        return {(r.k, r.v) for r in spark.read.parquet(path).collect()}, files

    first, files = load([(k, "old") for k in range(60)])
    assert len(first) == 60
    second, later = load([(7, "new"), (7, "newer"), (99, "new")], removed=[8])
    assert second == {(k, "old") for k in range(60) if k not in (7, 8)} | {(7, "new"), (7, "newer"), (99, "new")}
    assert len({os.path.dirname(f) for f in files - later}) <= 3
    assert load([(7, "new"), (7, "newer"), (99, "new")])[0] == second
    # Also where a partition loses its last row.
    assert load([(5, "new")], removed=range(100))[0] == {(5, "new")}


def test_a_lookup_reads_a_small_part_of_an_index(spark, scratch_dir):
    rows = spark.range(200_000).select(F.sha2(F.col("id").cast("string"), 256).alias("word"), F.sha2(F.hex("id"), 512).alias("users"))
    index = write_sorted(rows, f"{scratch_dir}/index", "word", row_group_bytes=1 << 20)
    names = rows.where("users < '0001' ").limit(9).select("word").union(spark.createDataFrame([("absent",), (None,)], "word string"))
    found = look_up(index, "word", names)
    assert {r.word for r in found.collect()} == {r.word for r in names.collect()} - {"absent", None}
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 100_000
    many = rows.limit(150).select("word")
    assert look_up(index, "word", many).count() == 150


def test_history_is_the_vocabulary_of_all_posts_so_far(spark):
    rng = random.Random(7)
    rows = [(i, 1 + i // 4, "ab"[rng.random() < 0.2], " ".join(f"w{int(12 * rng.random() ** 2)}a" for _ in range(3))) for i in range(50)]
    rows += [(98, 1, "c", "x"), (99, 3, "c", "late"), (100, 5, "c", "x")]
    got = {(r.uid, r.day.toordinal() - EPOCH): r.words for r in vocab_history(make_posts(spark, rows), [], k=3).collect()}
    want = {}
    for day, uid in {row[1:3] for row in rows}:
        counts = Counter(w for _, d, u, text in rows if u == uid and d <= day for w in text.split() if len(w) > 1)
        if counts:
            want[uid, day] = "|".join(sorted(sorted(counts, key=lambda w: (-counts[w], w))[:3]))
    assert got == want and ("c", 1) not in got and got["c", 5] == "late"


def test_history_goes_through_all_days_of_a_span_at_once(spark, monkeypatch):
    tables = []
    monkeypatch.setattr(history, "stored", lambda df, purpose: tables.append(purpose) or df.localCheckpoint())
    rows = [(i, 1 + i, "a", f"w{i * i % 11}a w{i % 5}a") for i in range(30)]
    posts = make_posts(spark, rows)
    whole = {tuple(r) for r in vocab_history(posts, [], k=3, span_days=64).collect()}
    assert len(whole) == 30 and len(tables) == 2
    assert {tuple(r) for r in vocab_history(posts, [], k=3, span_days=4).collect()} == whole
