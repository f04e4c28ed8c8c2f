"""Small helpers for operators that work on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from kindred.session import work_dir


def report(df: DataFrame, key: str, text: str, schema: str, measure: Callable[[pa.Array], list]) -> DataFrame:
    """One row per input row: its ``key`` and what ``measure`` finds in its ``text``.

    ``measure`` takes a string array and returns one array per field of ``schema``.
    """
    key_field = T.StructField(key, df.schema[key].dataType)
    fields = T.StructType([key_field, *T._parse_datatype_string(schema).fields])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, measure(batch.column(1)))], fields.names)

    return df.select(key, text).mapInArrow(rows, fields)


def change(df: DataFrame, edit: Callable[[pa.RecordBatch], pa.RecordBatch]) -> DataFrame:
    """The rows that ``edit`` makes of each batch, with the columns of ``df``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield edit(batch)

    return df.mapInArrow(rows, df.schema)


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as a table in the shared work folder and read it from there.

    What was computed is not computed again by later steps or lost with an executor.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
