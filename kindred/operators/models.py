"""Models over posts and vocabularies, trained and applied with Spark MLlib.

- Language guessing: character unigram-to-trigram counts, hashed into a
  fixed feature space, with multinomial naive Bayes. Training is one
  aggregation pass over the labelled posts, which leaves one row of counts for
  each language; prediction is a map.
- Topic model: LDA over each user's vocabulary (the top-term edges, term
  counts as weights), hashed into a fixed feature space.
- Interest clusters: k-means over L2-normalised TF-IDF vectors of the same
  user vocabularies.

User vectors are built from at most ``k`` edges per user, so no single
user's document grows with their activity.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.clustering import LDA, KMeans
from pyspark.ml.feature import HashingTF, IDF, Normalizer, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.operators.grams import gram_features
from kindred.session import stored

LANGUAGES = ["en", "es", "fr", "de", "ja"]
HASH_FEATURES = 1 << 18
# A feature that every text has once more, so languages with short texts aren't at a disadvantage.
WHOLE_TEXT = 42
SLICE_TEXTS = 1024
HOLDOUT_BUCKETS = 10
TOPIC_FEATURES = 1 << 13
TOPICS = 8
CLUSTERS = 8
SEED = 7


def is_holdout(id_col) -> F.Column:
    """One tenth of post ids, chosen by hash, never used for training."""
    return F.pmod(F.xxhash64(id_col), F.lit(HOLDOUT_BUCKETS)) == F.lit(0)


def gram_counts(texts: DataFrame, features: int = HASH_FEATURES) -> DataFrame:
    """``(lang, feature, n)``: how often each feature occurs in the texts ``(lang, text)`` of a language.

    The row of the feature ``features`` has the number of texts.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                mine = batch.filter(pc.equal(batch["lang"], lang))
                total = totals.setdefault(lang, np.zeros(features + 1, np.int64))
                found = np.concatenate(gram_features(mine["text"], features)[0])
                total[:features] += np.bincount(found, minlength=features + 1)[:features]
                total[[WHOLE_TEXT, features]] += mine.num_rows
        for lang, total in totals.items():
            held = np.flatnonzero(total)
            yield pa.record_batch({"lang": pa.array([lang] * len(held)), "feature": held, "n": total[held]})

    counts = texts.select("lang", "text").mapInArrow(count, "lang string, feature bigint, n bigint")
    return counts.groupBy("lang", "feature").agg(F.sum("n").alias("n"))


def language_model(counts: DataFrame, features: int = HASH_FEATURES) -> tuple[list[str], NaiveBayesModel]:
    """Languages, the most frequent first, and the model fitted to their :func:`gram_counts`.

    Naive Bayes needs only the sum of a language's texts, so their mean stands for all of them, with their number as its weight.
    """
    counts = stored(counts, "language-features")
    sizes = counts.where(F.col("feature") == features).select("lang", F.col("n").cast("double").alias("weight"))
    labels = [r.lang for r in sizes.orderBy(F.col("weight").desc(), "lang").collect()]

    @F.udf(VectorUDT())
    def mean(entries, weight):
        return Vectors.sparse(features, [(e.feature, e.n / weight) for e in entries])

    entries = counts.where(F.col("feature") < features).groupBy("lang").agg(F.collect_list(F.struct("feature", "n")).alias("entries"))
    means = entries.join(sizes, "lang").select("lang", "weight", mean("entries", "weight").alias("features"))
    indexed = StringIndexerModel.from_labels(labels, inputCol="lang", outputCol="label").transform(means)
    return labels, NaiveBayes(modelType="multinomial", smoothing=0.1, weightCol="weight").fit(indexed)


def _in_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Small enough for the arrays over their characters to stay in a core's cache."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_TEXTS):
            yield batch.slice(start, SLICE_TEXTS)


def guess_languages(posts: DataFrame, languages: list[str] = LANGUAGES) -> DataFrame:
    """``(id, predicted)`` for every post with a non-blank text.

    Trains on posts labelled with one of ``languages`` outside the holdout
    and predicts every post, including unlabelled and odd-label ones.
    """
    texts = posts.where(F.col("text").isNotNull() & ~F.col("text").rlike(r"^\s*\z"))
    # Spaces mark where words begin and end.
    texts = texts.select("id", "lang", F.lower(F.concat(F.lit(" "), "text", F.lit(" "))).alias("text"))
    labels, model = language_model(gram_counts(texts.where(F.col("lang").isin(languages) & ~is_holdout(F.col("id")))))
    # The last row is for no feature.
    chances = np.vstack([model.theta.toArray().T, np.zeros(len(labels))])
    always = model.pi.toArray() + chances[WHOLE_TEXT]

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(labels)
        for batch in _in_slices(batches):
            (one, two, three), firsts = gram_features(batch["text"], len(chances) - 1)
            scores = np.add.reduceat(chances[one] + chances[two] + chances[three], firsts) + always
            yield pa.record_batch({"id": batch["id"], "predicted": names.take(pa.array(scores.argmax(axis=1)))})

    return texts.select("id", "text").mapInArrow(predict, f"id {texts.schema['id'].dataType.simpleString()}, predicted string")


def user_vectors(edges: DataFrame, features: int = TOPIC_FEATURES, weight: str = "tf") -> DataFrame:
    """``(uid, features)``: hashed counts of all words of every user.

    A word counts once and once more for each doubling of its weight, so a
    single frequent word does not hide the others.
    """
    doublings = F.floor(F.log2(F.greatest(F.col(weight).cast("double"), F.lit(1.0)))).cast("int") + 1
    words = edges.select("uid", F.array_repeat("word", doublings).alias("w")).groupBy("uid").agg(
        F.flatten(F.collect_list("w")).alias("words")
    )
    return HashingTF(inputCol="words", outputCol="features", numFeatures=features).transform(words).select("uid", "features")


def topic_mixtures(edges: DataFrame, topics: int = TOPICS, features: int = TOPIC_FEATURES) -> DataFrame:
    """``(uid, topic, mixture)``: each user's dominant topic and full topic mixture."""
    vectors = user_vectors(edges, features).persist()
    model = LDA(k=topics, maxIter=20, seed=SEED, optimizer="online", featuresCol="features").fit(vectors)
    mix = model.transform(vectors).select("uid", vector_to_array("topicDistribution").alias("mixture"))
    return mix.select(
        "uid",
        (F.array_position(F.col("mixture"), F.array_max("mixture")) - 1).cast("int").alias("topic"),
        "mixture",
    )


def interest_clusters(edges: DataFrame, clusters: int = CLUSTERS, features: int = TOPIC_FEATURES) -> DataFrame:
    """``(uid, cluster)``: k-means groups of users by TF-IDF weighted vocabularies."""
    vectors = user_vectors(edges, features).persist()
    weighted = IDF(inputCol="features", outputCol="tfidf").fit(vectors).transform(vectors)
    normed = Normalizer(inputCol="tfidf", outputCol="unit").transform(weighted)
    model = KMeans(k=clusters, seed=SEED, featuresCol="unit", maxIter=30).fit(normed)
    return model.transform(normed).select("uid", F.col("prediction").cast("int").alias("cluster"))
