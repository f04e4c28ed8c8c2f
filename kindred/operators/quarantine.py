"""Validation with quarantine tables: every rejected row is kept with its first failing reason."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.functions.time import post_time_millis

BLANK = r"^\s*\z"


def first_reason(checks: list[tuple[str, Column]]) -> Column:
    """The name of the first check whose condition holds, else null."""
    expr = None
    for name, failed in reversed(checks):
        failed = F.coalesce(failed, F.lit(False))
        expr = F.when(failed, F.lit(name)) if expr is None else F.when(failed, F.lit(name)).otherwise(expr)
    return expr


def post_reason(df: DataFrame) -> Column:
    """Row-level reasons of a raw post, in order: no_text, no_user, bad_time."""
    text = F.col("text")
    return first_reason([
        ("no_text", text.isNull() | text.rlike(BLANK)),
        ("no_user", F.col("user").isNull() | F.col("user.id_str").isNull()),
        ("bad_time", post_time_millis(F.col("timestamp_ms"), F.col("created_at")).isNull()),
    ])


def split_posts(raw: DataFrame, out_dir: str) -> dict[str, str]:
    """Write clean rows to ``clean`` and rejected rows with ``reason`` to ``quarantine``.

    Rows failing a row-level check are rejected with that reason. Among the
    rows that pass, rows identical in every column collapse to one clean row
    and every further copy is rejected as ``repeat``. Grouping on all
    columns aggregates partially before the shuffle, so a row repeated very
    often never gathers its copies in one task. Both tables come from one grouping.
    """
    cols = raw.columns
    tagged = raw.withColumn("reason", post_reason(raw))
    rejected = tagged.where(F.col("reason").isNotNull())
    passing = tagged.where(F.col("reason").isNull()).drop("reason")
    grouped = passing.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")).persist(StorageLevel.DISK_ONLY)
    clean = grouped.drop("_copies")
    repeats = grouped.where(F.col("_copies") > 1).select(
        *cols, F.explode(F.sequence(F.lit(2), F.col("_copies"))).alias("_copy")
    ).drop("_copy").withColumn("reason", F.lit("repeat"))
    paths = {"clean": f"{out_dir}/clean", "quarantine": f"{out_dir}/quarantine"}
    clean.write.mode("overwrite").parquet(paths["clean"])
    rejected.unionByName(repeats).write.mode("overwrite").parquet(paths["quarantine"])
    grouped.unpersist()
    return paths


def reason_counts(quarantine: DataFrame, key: str = "id") -> DataFrame:
    """``(key, reason, n)`` over a quarantine table."""
    return quarantine.groupBy(key, "reason").agg(F.count(F.lit(1)).alias("n"))
