"""JSON record parsing that never fails the job.

A value counts as a JSON object when its outermost element parses as an
object; truncated text, arrays, scalars and empty strings do not. Fields are
read under the declared record schema with ``id`` as text, so a mistyped id
cannot null the other fields; the integer id is parsed on its own and is
null unless the value holds a JSON integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindred.sources.schemas import RECORD_SCHEMA

# The record schema with a text id: other fields survive a mistyped id.
TOLERANT_RECORD_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType()) if f.name == "id" else f for f in RECORD_SCHEMA.fields]
)
ID_SCHEMA = T.StructType([T.StructField("id", T.LongType())])


def object_keys(value: Column) -> Column:
    """Top-level keys, or null when ``value`` is not a JSON object."""
    return F.json_object_keys(value)


def is_json_object(value: Column) -> Column:
    return F.coalesce(object_keys(value).isNotNull(), F.lit(False))


def has_key(value: Column, key: str) -> Column:
    return F.coalesce(F.array_contains(object_keys(value), F.lit(key)), F.lit(False))


def parse_record(value: Column) -> Column:
    """The record struct (text id), or null when ``value`` is not a JSON object."""
    return F.when(is_json_object(value), F.from_json(value, TOLERANT_RECORD_SCHEMA))


def integer_id(value: Column) -> Column:
    """The ``id`` field when it is a JSON integer that fits 64 bits, else null."""
    return F.when(is_json_object(value), F.from_json(value, ID_SCHEMA).getField("id"))


def record_columns(value: Column, rec: str = "_rec") -> list[Column]:
    """Typed record columns from a parsed struct column ``rec`` (see :func:`parse_record`)."""
    cols = []
    for f in RECORD_SCHEMA.fields:
        if f.name == "id":
            cols.append(integer_id(value).alias("id"))
        else:
            cols.append(F.col(f"{rec}.{f.name}").alias(f.name))
    return cols
