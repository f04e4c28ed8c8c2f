"""Indexes sorted by key, of which a lookup reads only a small part."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Readers skip whole row groups, so these are smaller than in tables that are read in full.
ROW_GROUP_BYTES = 8 << 20
# Up to so many names are compared with each row group's statistics; more of them are joined.
MAX_NAMES = 100


def write_sorted(index: DataFrame, path: str, key: str, row_group_bytes: int = ROW_GROUP_BYTES) -> DataFrame:
    """Write ``index`` in order of ``key``, with a Bloom filter of the keys in each row group, and read it from there."""
    ordered = index.repartitionByRange(key).sortWithinPartitions(key)
    bloom = f"parquet.bloom.filter.enabled#{key}"
    ordered.write.option("parquet.block.size", row_group_bytes).option(bloom, "true").parquet(path)
    return index.sparkSession.read.schema(index.schema).parquet(path)


def look_up(index: DataFrame, key: str, names: DataFrame) -> DataFrame:
    """Rows of ``index`` whose ``key`` is in ``names``, a table with that column alone. Null names find nothing."""
    names = names.where(F.col(key).isNotNull()).distinct()
    few = [row[0] for row in names.limit(MAX_NAMES + 1).collect()]
    if len(few) > MAX_NAMES:
        return index.join(names, key, "left_semi")
    return index.where(reduce(or_, [F.col(key) == F.lit(name) for name in few], F.lit(False)))
