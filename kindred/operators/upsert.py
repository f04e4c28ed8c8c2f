"""Keyed upserts and idempotent table writes on plain files.

Parquet has no ``MERGE``, and overwriting a path that the same query reads
destroys the input before it is read. An upsert is therefore a pure
transform (anti-join plus union), whose result is stored before it takes the
place of the rows that it was made from.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindred.session import stored

# The partition column of tables that are loaded by key, and how many partitions they have.
PART = "part"
PARTITIONS = 16


def upsert(existing: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``new`` replace rows of ``existing`` with the same key."""
    return existing.join(new.select(*keys), keys, "left_anti").unionByName(new)


def greatest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row whose ``order`` tuple is greatest (nulls lowest).

    Expressed as a ``max`` over a struct so it aggregates partially on the
    map side and a hot key never gathers its rows into one list.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others if c not in order])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in others])


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> str:
    """Write Parquet; with partitions, only the partitions present are replaced."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)
    return path


def _existing(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        return spark.read.schema(T.StructType([*schema.fields, T.StructField(PART, T.IntegerType())])).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_keyed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table that :func:`merge_into` keeps at ``path``; no rows before its first load."""
    found = _existing(spark, path, schema)
    return spark.createDataFrame([], schema).withColumn(PART, F.lit(0)) if found is None else found


def merge_into(new: DataFrame, path: str, keys: list[str], removed: DataFrame | None = None,
               partitions: int = PARTITIONS) -> None:
    """Rows of ``new`` replace all rows with the same keys in the table at ``path``; keys of ``removed`` go too.

    The table is partitioned by a hash of its keys. Only partitions that a key falls
    into are read and written, all others keep their files. ``partitions`` must
    stay the same for all loads of a table, and keys must not be null. A load that breaks
    off can run again: each partition is either as before or complete.
    """
    spark = new.sparkSession
    part = F.pmod(F.xxhash64(*keys), F.lit(partitions)).cast("int").alias(PART)
    old = _existing(spark, path, new.schema)
    if old is None:
        write_table(new.select("*", part).repartition(PART), path, [PART])
        return
    rows = stored(new.select("*", part), "incoming")
    gone = rows.select(PART, *keys)
    if removed is not None:
        gone = stored(gone.unionByName(removed.select(part, *keys)), "replaced-keys")
    touched = [r[0] for r in gone.select(PART).distinct().collect()]  # at most ``partitions`` numbers
    merged = stored(old.where(F.col(PART).isin(touched)).join(gone, [PART, *keys], "left_anti").unionByName(rows), "merged")
    write_table(merged.repartition(PART), path, [PART])
    # Spark leaves a partition alone when no row is written to it.
    for number in set(touched) - {r[0] for r in merged.select(PART).distinct().collect()}:
        merged.drop(PART).limit(0).write.mode("overwrite").parquet(f"{path}/{PART}={number}")
