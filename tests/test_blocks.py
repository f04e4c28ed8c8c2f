"""Comparing vocabularies in blocks, and micro-batches of many small files."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from kindred.operators import blocks as B
from kindred.operators import matching as M
from kindred.plans import live
from kindred.session import work_dir


def _tables(rng, users, weighted):
    vocab = {u: {w: rng.choice([1.0, 2.0, 70_000.0]) for w in rng.sample(range(40), rng.randrange(1, 12))} for u in range(users)}
    words = pa.array([list(v) for v in vocab.values()], pa.list_(pa.int64()))
    weights = {"weights": pa.array([list(v.values()) for v in vocab.values()])} if weighted else {}
    ids = pa.array(range(users), pa.int64())
    asked = pa.table({"user": ids, "words": words, "never": pa.array([[u] for u in vocab], pa.list_(pa.int64())), "least": np.ones(users, np.int32), **weights})
    return vocab, asked, pa.table({"uid": ids, "other": ids, "words": words, **weights})


def test_blocks_give_the_same_scores_with_and_without_rows_for_common_words():
    rng = random.Random(4)
    for weighted in (False, True):
        vocab, asked, others = _tables(rng, 60, weighted)
        want = {}
        for a, mine in vocab.items():
            for b, theirs in vocab.items():
                score = sum(min(mine[w], theirs[w]) if weighted else 1 for w in mine.keys() & theirs.keys())
                if a != b and score:
                    want[a, b] = score
        best = {a: sorted((-s, y) for (x, y), s in want.items() if x == a)[:3] for a in vocab}
        for common in (0, 5, None, 1_000):
            rows = B._compare(asked, others, None, common).to_pylist()
            assert {(r["user"], r["other"]): r["score"] for r in rows} == want
            top = B._compare(asked, others, 3, common).to_pylist()
            assert sorted((r["user"], -r["score"], r["other"]) for r in top) == sorted((a, *b) for a in best for b in best[a])


def test_overlaps_of_chosen_users_have_both_directions(spark):
    rng = random.Random(6)
    edges = spark.createDataFrame(sorted({(str(rng.randrange(20)), f"w{rng.randrange(30)}") for _ in range(90)}), "uid string, word string")
    chosen = ["3", "4", "11"]
    got = sorted(tuple(r) for r in M.overlaps_of(edges, spark.createDataFrame([(c,) for c in chosen], "uid string")).collect())
    either = F.col("user").isin(chosen) | F.col("other").isin(chosen)
    assert got == sorted(tuple(r) for r in M.overlap_scores(edges).where(either).collect())


def test_users_only_meet_others_of_their_part(spark):
    rng = random.Random(8)
    held = {u: (u % 3, rng.sample(range(12), 4)) for u in range(40)}
    users = spark.createDataFrame([(u, part, words) for u, (part, words) in held.items()], "uid long, part int, words array<long>")
    got = B.compared(M._as_asked(users), M._as_others(users), block_users=5).collect()
    scores = {(a, b): len(set(held[a][1]) & set(held[b][1])) for a in held for b in held if a != b and held[a][0] == held[b][0]}
    assert sorted(map(tuple, got)) == sorted((a, b, s) for (a, b), s in scores.items() if s)


def test_rows_that_leave_tasks_do_not_grow_with_the_number_of_blocks(spark):
    rng = random.Random(9)
    held = {u: [0, *rng.sample(range(1, 30), 6)] for u in range(90)}
    apart = {(u, v) for u in held for v in rng.sample(range(90), 5)}
    users = spark.createDataFrame(list(held.items()), "uid long, words array<long>")
    barred = spark.createDataFrame(sorted(apart), "user long, uid long")
    found = B.compared(M._as_asked(users), M._as_others(users), 2, barred, block_users=3)
    best = {}
    for row in found.collect():
        best.setdefault(row.user, []).append((-row.score, row.other))
    assert max(map(len, best.values())) <= 2 * 8
    scores = {u: sorted((-len(set(held[u]) & set(held[v])), v) for v in held if v != u and (u, v) not in apart) for u in held}
    assert {u: sorted(rows)[:2] for u, rows in best.items()} == {u: rows[:2] for u, rows in scores.items()}


def test_small_files_share_a_micro_batch(spark):
    out = work_dir(spark, "small-files")
    spark.range(6).repartition(6).write.parquet(f"{out}/numbers.parquet")
    sizes = []
    stream = live._table_stream(spark, out, "numbers", "id long").writeStream.option("checkpointLocation", f"{out}/checkpoint")
    stream.foreachBatch(lambda batch, _: sizes.append(batch.count())).trigger(availableNow=True).start().awaitTermination()
    assert sizes == [6]
