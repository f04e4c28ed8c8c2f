"""Matching, indexes and graph jobs against brute force on small built inputs."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kindred.operators import graph as G
from kindred.operators import matching as M
from kindred.operators import vocab as V
from kindred.operators.upsert import upsert


def brute_scores(edges):
    vocab = defaultdict(set)
    for u, w in edges:
        vocab[u].add(w)
    out = {}
    for a, b in itertools.permutations(vocab, 2):
        s = len(vocab[a] & vocab[b])
        if s:
            out[(a, b)] = s
    return out


def brute_best(scores):
    best = {}
    for (a, b), s in scores.items():
        cur = best.get(a)
        if cur is None or s > cur[1] or (s == cur[1] and b < cur[0]):
            best[a] = (b, s)
    return best


edge_lists = st.lists(
    st.tuples(st.sampled_from([str(i) for i in range(1, 13)]), st.sampled_from(list("abcdefgh"))),
    min_size=1, max_size=60, unique=True,
)


@settings(max_examples=15, deadline=None)
@given(edge_lists, st.sampled_from([1, 2, 3, 1024]))
def test_overlap_equals_brute_force_for_any_block_size(spark, edges, block):
    df = spark.createDataFrame(edges, "uid string, word string")
    got = {(r.user, r.other): r.score for r in M.overlap_scores(df, block_size=block).collect()}
    want = brute_scores(edges)
    assert got == want
    for (a, b), s in got.items():
        assert got[(b, a)] == s


@settings(max_examples=10, deadline=None)
@given(edge_lists, st.sampled_from([1, 2, 1024]))
def test_best_and_chosen_matches_agree(spark, edges, block):
    df = spark.createDataFrame(edges, "uid string, word string")
    best = {r.user: (r.other, r.score) for r in M.best_matches(M.overlap_scores(df, block_size=block)).collect()}
    assert best == brute_best(brute_scores(edges))
    chosen = df.select(F.col("uid").alias("user"), "word")
    again = {r.user: (r.other, r.score)
             for r in M.best_matches(M.overlap_with(chosen, df, block_size=block)).collect()}
    assert again == best


def test_shared_words_hold_exactly_score_words(spark):
    edges = [("1", "a"), ("1", "b"), ("1", "c"), ("2", "a"), ("2", "b"), ("3", "c"), ("3", "z")]
    df = spark.createDataFrame(edges, "uid string, word string")
    best = M.best_matches(M.overlap_scores(df))
    rows = {r.user: (r.other, r.score, r.shared) for r in M.shared_words(best, df).collect()}
    assert rows == {"1": ("2", 2, "a|b"), "2": ("1", 2, "a|b"), "3": ("1", 1, "c")}


def test_indexes_are_transposes_and_capped(spark):
    rng = random.Random(3)
    counts = [(str(u), f"w{rng.randrange(150)}", rng.randrange(1, 9)) for u in range(20) for _ in range(130)]
    df = spark.createDataFrame(counts, "uid string, word string, tf long").groupBy("uid", "word").agg(
        F.sum("tf").alias("tf")
    )
    edges = V.top_terms(df, 100)
    per_user = Counter(r.uid for r in edges.collect())
    assert max(per_user.values()) <= 100
    fwd = {(r.user, w) for r in V.forward_index(edges).collect() for w in r.words.split("|")}
    inv = {(u, r.word) for r in V.inverted_index(edges, prefix_len=1).collect() for u in r.users.split("|")}
    assert fwd == inv == {(r.uid, r.word) for r in edges.collect()}
    for r in V.inverted_index(edges, prefix_len=1).collect():
        users = r.users.split("|")
        assert users == sorted(users)


def test_top_terms_ties_by_word(spark):
    df = spark.createDataFrame([("u", "b", 2), ("u", "a", 2), ("u", "c", 3), ("u", "d", 1)],
                               "uid string, word string, tf long")
    assert [r.word for r in V.top_terms(df, 2).orderBy(F.col("tf").desc(), "word").collect()] == ["c", "a"]


def test_upsert_replaces_by_key_and_is_idempotent(spark):
    old = spark.createDataFrame([("a", "x"), ("b", "y")], "user string, words string")
    new = spark.createDataFrame([("b", "z"), ("c", "w")], "user string, words string")
    once = upsert(old, new, ["user"])
    assert sorted(once.collect()) == sorted(upsert(once, new, ["user"]).collect())
    assert {r.user: r.words for r in once.collect()} == {"a": "x", "b": "z", "c": "w"}


def brute_components(best):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in best.items():
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    return {x: min(g) for g in groups.values() for x in g}


def brute_rank(best, d=0.85, iters=400):
    nodes = sorted(set(best) | set(best.values()))
    n = len(nodes)
    r = {v: 1.0 / n for v in nodes}
    for _ in range(iters):
        nxt = {v: (1 - d) / n for v in nodes}
        for u, v in best.items():
            nxt[v] += d * r[u]
        r = nxt
    return r


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_graph_jobs_match_brute_force(spark, seed):
    rng = random.Random(seed)
    edges = list({(str(rng.randrange(40)), f"w{rng.randrange(25)}") for _ in range(160)})
    df = spark.createDataFrame(edges, "uid string, word string")
    best_df = M.best_matches(M.overlap_scores(df))
    best = {r.user: r.other for r in best_df.collect()}
    comps = {r.user: r.component for r in G.components(best_df).collect()}
    assert comps == brute_components(best)
    assert all(sum(1 for v in comps.values() if v == c) >= 2 for c in comps.values())
    ranks = {r.user: r.rank for r in G.damped_rank(best_df).collect()}
    want = brute_rank(best)
    assert set(ranks) == set(want)
    assert abs(sum(ranks.values()) - 1.0) < 1e-9
    for k, v in want.items():
        assert abs(ranks[k] - v) < 1e-9


@settings(max_examples=8, deadline=None)
@given(edge_lists, st.sampled_from([1, 2, 5, 50]), st.sampled_from([1, 3]), st.sampled_from([1, 2]))
def test_nearest_users_equal_full_ranking(spark, edges, rare, k, block):
    df = spark.createDataFrame(edges, "uid string, word string")
    want = {(r.user, r.rank, r.other, r.score)
            for r in M.top_k_matches(M.overlap_scores(df, block_size=block), k).collect()}
    got = {tuple(r) for r in M.nearest_users(df, k, rare_holders=rare, block_size=block).collect()}
    assert got == want


def test_search_from_a_bound_finds_all_who_reach_it_and_reads_fewer_pairs(spark):
    rng = random.Random(8)
    # Low word numbers are common, as in real vocabularies.
    edges = sorted({(str(u), f"w{int(60 * rng.random() ** 3)}") for u in range(80) for _ in range(25)})
    df = spark.createDataFrame(edges, "uid string, word string")
    ids = M.ordered_ids(df)
    users, ranks = M.vocabularies(df, ids)
    scores = brute_scores(edges)
    for least in (0, 1, 4, 9):
        asked = users.where(F.size("words") >= least).withColumn("least", F.lit(least))
        found = M.with_names(M.matches_from(asked, users, ranks, 16), ids).collect()
        got = {(r.user, r.other): r.score for r in found}
        assert got.items() <= scores.items()
        assert {p for p, s in scores.items() if s >= max(least, 1)} <= set(got)
        if least == 9:
            assert len(got) < len(scores) / 2


def test_word_held_by_every_user(spark):
    rng = random.Random(11)
    edges = list({(str(rng.randrange(300)), f"w{rng.randrange(200)}") for _ in range(900)} | {(str(u), "all") for u in range(300)})
    df = spark.createDataFrame(edges, "uid string, word string")
    scores = brute_scores(edges)
    assert {(r.user, r.other): r.score for r in M.overlap_scores(df, block_size=16).collect()} == scores
    best = {r.user: (r.other, r.score) for r in M.nearest_users(df, 1, block_size=16).collect()}
    assert best == brute_best(scores)


def test_overlap_on_ids_equals_brute_force(spark):
    rng = random.Random(5)
    edges = list({(str(rng.randrange(1, 60)), f"w{rng.randrange(30)}") for _ in range(300)})
    df = spark.createDataFrame(edges, "uid string, word string")
    got = {(r.user, r.other): r.score for r in M.overlap_scores_by_id(df, block_size=4).collect()}
    assert got == brute_scores(edges)
