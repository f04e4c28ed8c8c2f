"""Approximate reports, models, the vocabulary file parser and a small end-to-end case."""

import math
import os

import pyarrow as pa
import pytest

from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from kindred.functions.time import post_time_millis
from kindred.operators.grams import gram_features
from kindred.operators import models as ML
from kindred.operators import posts as P
from kindred.operators import vocab as V
from kindred.operators import matching as M
from kindred.plans import  models, vocabulary
from kindred.sources.vocab_text import parse_vocab_lines

STOPS = V.T.CUSTOM_STOP_WORDS + ["the", "and", "of", "i", "a"]


def test_vocab_line_cases(spark):
    lines = ["a,x|y", "b,p,q", "c", "d,\\N", "h,", "e,w\r", " AB,z"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = [tuple(r) for r in parse_vocab_lines(df).collect()]
    assert got == [("a", "x|y"), ("b", "p"), ("c", None), ("d", None), ("h", None), ("e", "w"), (" AB", "z")]


def _posts(spark, rows):
    # Invented posts, made up for the test: (tid, uid, uname, udesc, tweet, lang)
    data = [(int(t), t, lang, tw, {"id_str": u, "screen_name": n, "description": d})
            for t, u, n, d, tw, lang in rows]
    return spark.createDataFrame(
        data, "id long, id_str string, lang string, text string, "
              "user struct<id_str: string, screen_name: string, description: string>")


def test_end_to_end_small_case(spark):
    rows = [
        ("1", "10", "ann", "Data nerd", "spark streaming rocks", "en"),
        ("2", "10", "ann", "Data nerd", "RT spark http://t.co/a1", "en"),
        ("3", "20", "bob", None, "spark and data pipelines", "en"),
        ("4", "30", "cy", "cats", "streaming cats x", "en"),
        ("5", "40", "dee", None, "spark donnees", "fr"),
        ("6", "50", "eve", None, "the and of", "en"),
        ("7", "60", "fay", None, "gardening", "en"),
    ]
    posts = P.english_posts(_posts(spark, rows))
    edges = V.user_word_edges(posts, STOPS)
    counts = {(r.uid, r.word): r.tf for r in edges.collect()}
    assert counts == {("10", "data"): 2, ("10", "nerd"): 2, ("10", "spark"): 2, ("10", "rocks"): 1,
                      ("10", "streaming"): 1, ("20", "data"): 1, ("20", "pipelines"): 1, ("20", "spark"): 1,
                      ("30", "cats"): 2, ("30", "streaming"): 1, ("60", "gardening"): 1}
    fwd = {r.user: r.words for r in V.forward_index(edges).collect()}
    assert fwd["10"] == "data|nerd|rocks|spark|streaming" and fwd["60"] == "gardening"
    best = {r.user: (r.other, r.score) for r in M.best_matches(M.overlap_scores(edges)).collect()}
    assert best == {"10": ("20", 2), "20": ("10", 2), "30": ("10", 1)}
    two = {r.word for r in V.user_word_edges(posts, STOPS, k=2).where("uid = '10'").collect()}
    assert two == {"data", "nerd"}


def test_post_time_forms(spark):
    df = spark.createDataFrame(
        [("1440000002000", None), (None, "Wed Aug 26 13:08:45 +0000 2015"), ("x1", "2015-08-26T13:08:45Z"),
         ("", "Wed Aug 26 13:08:45 +0100 2015"), (None, None), ("99999999999999999999", None)],
        "timestamp_ms string, created_at string")
    got = [r.ms for r in df.select(post_time_millis(F.col("timestamp_ms"), F.col("created_at")).alias("ms")).collect()]
    assert got == [1440000002000, 1440594525000, 1440594525000, None, None, None]


def test_language_guess_accuracy(spark, sf01):
    raw = spark.read.parquet(os.path.join(sf01, "posts.parquet")).select("id", "lang", "text")
    pred = models.language_guess(spark, sf01)
    labelled = raw.where(F.col("lang").isin(ML.LANGUAGES) & (F.trim("text") != "")).dropDuplicates(["id"])
    j = labelled.join(pred.dropDuplicates(["id"]), "id")
    r = j.agg(
        F.avg((F.col("lang") == F.col("predicted")).cast("double")).alias("all"),
        F.avg(F.when(ML.is_holdout(F.col("id")), (F.col("lang") == F.col("predicted")).cast("double"))).alias("held"),
    ).first()
    assert r.all >= 0.9 and r.held >= 0.9
    assert {x.predicted for x in pred.select("predicted").distinct().collect()} <= set(ML.LANGUAGES)


def test_topics_and_clusters_cover_every_user(spark, sf001):
    users = {r.uid for r in vocabulary.edges(spark, sf001).select("uid").distinct().collect()}
    mix = models.user_topic_model(spark, sf001).collect()
    assert {r.uid for r in mix} == users
    assert all(math.isclose(sum(r.mixture), 1.0, rel_tol=1e-6) for r in mix)
    clusters = models.user_interest_clusters(spark, sf001).collect()
    assert {r.uid for r in clusters} == users


def test_feed_messages_round_trip(spark, odd, scratch_dir):
    from kindred.plans import posts as PP
    from kindred.sources.schemas import RECORD_FIELDS, RECORD_SCHEMA

    raw = spark.read.parquet(os.path.join(odd, "posts.parquet"))
    target = os.path.join(scratch_dir, "feed")
    PP.publish_feed(raw, target)
    sent = spark.read.text(target).select(F.from_json("value", RECORD_SCHEMA).alias("r")).select("r.*")
    want = raw.where(F.col("text").isNotNull()).select(*RECORD_FIELDS)
    assert sorted(map(repr, sent.collect())) == sorted(map(repr, want.collect()))


def test_pared_posts_in_sql_equal_the_dataframe_form(spark, odd):
    from kindred.operators import posts as P
    from kindred.sources import tables

    raw = tables.posts(spark, odd)
    assert sorted(map(repr, P.pare_posts_sql(raw).collect())) == sorted(map(repr, P.pare_posts(raw).collect()))


def test_grams_of_many_texts_have_the_features_of_single_ones(spark):
    # Invented texts, made up for the test, with characters of one to four bytes.
    texts = ["left out", " añ€𝒳𝒳𝒳é 1 ", " a ", " ab cd "]
    single, size = HashingTF(numFeatures=ML.HASH_FEATURES), ML.HASH_FEATURES
    found, firsts = gram_features(pa.array(texts).slice(1), size)
    for n, features in enumerate(found, 1):
        assert features.tolist() == [single.indexOf(t[i : i + n]) if i + n <= len(t) else size for t in texts[1:] for i in range(len(t))]
    assert firsts.tolist() == [0, len(texts[1]), len(texts[1]) + len(texts[2])]


def test_language_model_is_fitted_to_one_row_for_each_language(spark):
    texts = spark.createDataFrame([("en", " the "), ("en", " a the "), ("fr", " le ")], "lang string, text string")
    counts = ML.gram_counts(texts)
    labels, model = ML.language_model(counts)
    assert labels == ["en", "fr"] and model.numFeatures == ML.HASH_FEATURES
    the = HashingTF(numFeatures=ML.HASH_FEATURES).indexOf("the")
    assert {(r.lang, r.n) for r in counts.where(F.col("feature") == the).collect()} == {("en", 2)}
    assert [round(math.exp(p), 3) for p in model.pi.toArray()] == [round(2.1 / 3.2, 3), round(1.1 / 3.2, 3)]
