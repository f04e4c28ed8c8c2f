"""Session helpers: table loading, the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spread(spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")))


# A scan with at most this many splits is small (each split is bounded by
# spark.sql.files.maxPartitionBytes or one row group), so shuffling it is cheap.
SMALL_SCAN_SPLITS = 8


def spread(df: DataFrame) -> DataFrame:
    """Spread a small scan that yields fewer splits than the cluster has cores.

    A table stored as one or a few row groups would otherwise push every
    following narrow step (tokenizing, parsing) through that many tasks. Only
    scans of at most ``SMALL_SCAN_SPLITS`` splits are spread; anything larger
    already has parallelism of its own and is never shuffled just for it.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    if splits < target and splits <= SMALL_SCAN_SPLITS:
        return df.repartition(target)
    return df


def _checkpoint_root(spark: SparkSession) -> str | None:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint folder.

    Jobs that write tables (stores, landed files, streaming checkpoints) put
    them here. The root is ``spark.checkpoint.dir`` (or the context's
    checkpoint folder). Only a local-mode session without either gets a
    private temporary root, which is then registered as the checkpoint folder
    so later calls agree. Each call returns a new sub-folder, so reruns never
    write over earlier output.
    """
    root = _checkpoint_root(spark)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; configure a shared folder for job output"
            )
        root = tempfile.mkdtemp(prefix="kindred-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return _join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the shared work folder and read it from there.

    Later steps do not compute it again, an executor's loss does not lose it,
    and the optimizer knows its size.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _join(root: str, name: str) -> str:
    return root.rstrip("/") + "/" + name


def bounded_collect(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a small dimension table, refusing when it exceeds ``max_rows``.

    Only used for lists that are parameters by nature (stop words), never
    for data that grows with the input.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} holds more than {max_rows} rows; refusing to collect it")
    return rows
