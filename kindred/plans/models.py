"""Model jobs: language guessing, user topic mixtures and interest clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kindred.operators import models as ML
from kindred.sources import tables


def language_guess(spark: SparkSession, data_dir: str) -> DataFrame:
    return ML.guess_languages(tables.posts(spark, data_dir))


def _weighted_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges with their term counts, checkpointed once (the models read them several times)."""
    from kindred.operators.graph import ensure_checkpoint_dir
    from kindred.plans.vocabulary import edges

    e = edges(spark, data_dir)
    ensure_checkpoint_dir(e)
    return e.checkpoint()


def user_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return ML.topic_mixtures(_weighted_edges(spark, data_dir))


def user_interest_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return ML.interest_clusters(_weighted_edges(spark, data_dir))
