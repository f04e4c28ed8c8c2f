"""Readers for the input tables of a data folder (one Parquet table per name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.session import read_table, spread
from kindred.sources.schemas import RAW_POST_SCHEMA


def posts(spark: SparkSession, data_dir: str, name: str = "posts") -> DataFrame:
    """The raw post dump under the declared raw post schema."""
    return spread(spark.read.schema(RAW_POST_SCHEMA).parquet(f"{data_dir.rstrip('/')}/{name}.parquet"))


def next_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dump of the following day."""
    return posts(spark, data_dir, "next_posts")


def post_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_messages")


def archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archive_files")


def bundle_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tar archives as numbered blocks of bytes."""
    return read_table(spark, data_dir, "bundle_blocks")


def vocab_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vocab_lines")


def stop_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_terms")


def lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lookups")


def requests(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Distinct lookup requests of one kind with a value: ``(request_id, value)``.

    Rows sharing a request id are copies, so one row per id is kept.
    """
    return (
        lookups(spark, data_dir)
        .where((F.col("kind") == F.lit(kind)) & F.col("value").isNotNull())
        .select("request_id", "value")
        .dropDuplicates(["request_id"])
    )


def read_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines with a schema inferred from the data (an extra pass over the input)."""
    return spark.read.option("mode", "PERMISSIVE").json(path)


def read_json_typed(spark: SparkSession, path: str, schema=RAW_POST_SCHEMA) -> DataFrame:
    """JSON lines under a declared schema: absent fields are null, unknown fields ignored."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def binary_listing(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Every file below ``root`` as ``(path, modification_time, length, content)``.

    ``path`` is relative to ``root`` (so archive layouts like
    ``tree/YYYY/MM/DD/HH/MM.json.bz2`` keep their meaning); ``glob``
    filters file names (for example ``*bz2``). Like every Spark file
    listing it skips names starting with ``_`` or ``.``.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(root)
    prefix = root.rstrip("/") + "/"
    rel = F.regexp_replace(F.col("path"), r"^(file:)?/*", "/")
    base = F.regexp_replace(F.lit(prefix), r"^(file:)?/*", "/")
    return files.select(
        F.when(F.startswith(rel, base), F.substring(rel, F.length(base) + 1, 1 << 30)).otherwise(F.col("path")).alias("path"),
        F.col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )
