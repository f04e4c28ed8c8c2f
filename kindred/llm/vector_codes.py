"""Vectors compressed to one byte for each of their parts.

Vectors are cut into equal parts, and each part position gets a codebook of
typical parts, found by k-means. A vector's code names the nearest entry of
each codebook.

Most parts keep their entry from one round to the next, and bounds show it
without measuring distances: every part remembers how far its own entry was and how
near any other one, with the round in which that was measured. The codebooks
of all rounds are kept, so a bound is corrected by how far entries really are from
where they were in that round. Adding up their steps in between would give a
looser bound, as steps partly cancel each other out. Only parts that the bounds leave
open are compared with the whole codebook.

All values are integers, so results are exact and the same in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.llm.batches import store

# Components are multiplied by this and rounded down.
SCALE = 256
# Scaled components beyond this are cut to it, so that squared distances fit 64 bits.
LIMIT = 1 << 25
# Whole numbers up to this are exact as floats.
EXACT = 1 << 53
# What rounding can add to a bound that is a square root.
SLACK = 1e-9

STATE = "vector array<int>, entry binary, near array<double>, near_round array<int>, far array<double>, far_round array<int>"


def squared_distances(parts: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Distances of each part to each entry, squared, as whole numbers."""
    largest = max(np.abs(parts).max(initial=0), np.abs(codebook).max(initial=0))
    if 4 * parts.shape[1] * int(largest) ** 2 < EXACT:
        a, b = parts.astype(np.float64), codebook.astype(np.float64)
        return ((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)).astype(np.int64)
    return np.stack([((parts - entry) ** 2).sum(1) for entry in codebook], axis=1)


class Bounds:
    """What is known about the nearest entries of many vectors' parts; one row a vector, one column a part."""

    def __init__(self, entry, near, near_round, far, far_round):
        self.entry, self.near, self.near_round, self.far, self.far_round = entry, near, near_round, far, far_round

    @classmethod
    def unknown(cls, rows: int, parts: int) -> Bounds:
        shape = rows, parts
        zeros, whole = np.zeros(shape), np.zeros(shape, dtype=np.int32)
        return cls(np.zeros(shape, dtype=np.uint8), zeros + np.inf, whole, zeros.copy(), whole.copy())


def assign(vectors: np.ndarray, history: np.ndarray, known: Bounds) -> int:
    """Bring ``known`` up to date with the last codebooks of ``history``; return how many parts were compared in full.

    ``vectors`` has the axes vector, part and position, ``history`` round, part,
    entry and position. Of equally near entries the first counts.
    """
    now, rescanned = len(history) - 1, 0
    for p in range(vectors.shape[1]):
        codebook, parts = history[now, p], vectors[:, p]
        # How far each entry is from where it was in every round, and the farthest of all others.
        moved = np.sqrt(((history[:, p] - codebook).astype(np.float64) ** 2).sum(-1))
        order = np.argsort(moved, axis=1)
        others = np.repeat(moved.max(axis=1)[:, None], moved.shape[1], axis=1)
        second = np.take_along_axis(moved, order[:, -2:-1], axis=1)[:, 0] if moved.shape[1] > 1 else 0
        others[np.arange(now + 1), order[:, -1]] = second

        entry = known.entry[:, p].astype(np.int64)
        floor = known.far[:, p] - others[known.far_round[:, p], entry]
        ceiling = known.near[:, p] + moved[known.near_round[:, p], entry]
        floor -= SLACK * (1 + np.abs(floor))
        open_ = np.flatnonzero(~(ceiling < floor))
        # The distance to the part's own entry may settle it.
        near = np.sqrt(((parts[open_] - codebook[entry[open_]]).astype(np.float64) ** 2).sum(1))
        known.near[open_, p], known.near_round[open_, p] = near * (1 + SLACK), now
        open_ = open_[~(near * (1 + SLACK) < floor[open_])]
        if len(open_):
            d = squared_distances(parts[open_], codebook)
            best = d.argmin(axis=1)
            rows = np.arange(len(open_))
            known.entry[open_, p] = best
            known.near[open_, p] = np.sqrt(d[rows, best]) * (1 + SLACK)
            d[rows, best] = np.iinfo(np.int64).max
            known.far[open_, p] = np.sqrt(d.min(axis=1)) * (1 - SLACK)
            known.far_round[open_, p] = now
            rescanned += len(open_)
    return rescanned


def _matrix(column: pa.Array, kind=None) -> np.ndarray:
    """A list column without nulls, one row for each list."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return (values if kind is None else values.astype(kind)).reshape(len(column), -1)


def _lists(matrix: np.ndarray) -> pa.Array:
    matrix = np.ascontiguousarray(matrix)
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.ravel()))


def whole_vectors(df: DataFrame, vector: str) -> DataFrame:
    """``df`` with ``vector`` as whole numbers, without the rows whose vector can't be compared.

    Those are null or empty, or hold a null, infinite or undefined component.
    """
    x = F.col(vector)
    fine = (F.size(x) > 0) & ~F.exists(x, lambda v: v.isNull() | F.isnan(v.cast("double")) | (F.abs(v) == float("inf")))
    scaled = F.transform(x, lambda v: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(v.cast("double") * SCALE))).cast("int"))
    return df.where(F.coalesce(fine, F.lit(False))).withColumn(vector, scaled)


def _assigned(state: DataFrame, history: np.ndarray) -> DataFrame:
    """``state`` with the nearest entries under the last codebooks of ``history``."""
    shared = state.sparkSession.sparkContext.broadcast(history)
    names = [f.split()[0] for f in STATE.split(", ")]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        history = shared.value
        parts = history.shape[1]
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch["vector"], np.int64).reshape(batch.num_rows, parts, -1)
            if len(history) == 1:
                known = Bounds.unknown(batch.num_rows, parts)
            else:
                entry = np.frombuffer(b"".join(batch["entry"].to_pylist()), dtype=np.uint8).reshape(-1, parts).copy()
                known = Bounds(entry, *(_matrix(batch[n]).copy() for n in names[2:]))
            assign(vectors, history, known)
            new = [batch["vector"], pa.array([row.tobytes() for row in known.entry], pa.binary())]
            new += map(_lists, (known.near, known.near_round, known.far, known.far_round))
            kept = [batch[c] for c in batch.schema.names if c not in names]
            yield pa.RecordBatch.from_arrays(kept + new, [c for c in batch.schema.names if c not in names] + names)

    return state.mapInArrow(rows, state.schema)


def _averages(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """``codebooks`` with each entry moved to the average of its parts, rounded down; unused ones stay.

    A task adds up its own vectors first. What reaches the driver has the size of the codebooks.
    """
    parts, entries, width = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last position counts the parts.
        total = np.zeros((parts, entries, width + 1), dtype=np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch["vector"], np.int64).reshape(batch.num_rows, parts, width)
            entry = np.frombuffer(b"".join(batch["entry"].to_pylist()), dtype=np.uint8).reshape(-1, parts)
            for p in range(parts):
                order = np.argsort(entry[:, p], kind="stable")
                used, first, count = np.unique(entry[order, p], return_index=True, return_counts=True)
                total[p, used, :width] += np.add.reduceat(vectors[order, p], first, axis=0)
                total[p, used, width] += count
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()[place])], ["place", "total"])

    found = state.select("vector", "entry").mapInArrow(sums, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    total = np.zeros((parts, entries, width + 1), dtype=np.int64)
    total.ravel()[found["place"].to_numpy()] = found["total"].to_numpy()
    count = total[:, :, width:]
    return np.where(count > 0, total[:, :, :width] // np.maximum(count, 1), codebooks)


def compress(
    df: DataFrame, key: str = "vec_id", vector: str = "embedding", keep: list[str] | None = None,
    parts: int = 16, entries: int = 64, rounds: int = 2,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, position) that they refer to.

    The first codebooks hold the parts of the ``entries`` vectors with the
    smallest keys, or of all if there are fewer; at most 256. Each of ``rounds``
    rounds assigns all parts and moves the entries to the average of theirs.

    The table has ``key``, the columns ``keep``, ``code`` with one byte a part, and
    ``error``, the squared distance between the scaled vector and what its code stands
    for. Rows that repeat a key have a code each. Left out are vectors that are null or
    empty, hold a component that is no finite number, or have another length than
    the one with the smallest key. That length must be a multiple of ``parts``.
    An empty table gives an empty table and codebooks without entries.
    """
    kept = {f"kept_{i}": F.col(name) for i, name in enumerate([key, *(keep or [])])}
    vectors = whole_vectors(df.select(F.col(vector).alias("vector"), *[c.alias(n) for n, c in kept.items()]), "vector")
    first = vectors.select("kept_0", "vector").orderBy("kept_0", "vector").limit(entries).collect()
    length = len(first[0].vector) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    start = [row.vector for row in first if len(row.vector) == length]
    codebooks = np.array(start, dtype=np.int64).reshape(len(start), parts, -1 if start else 1).transpose(1, 0, 2)

    unset = [F.lit(None).cast(f.split(" ", 1)[1]).alias(f.split()[0]) for f in STATE.split(", ")[1:]]
    state = vectors.where(F.size("vector") == length).select(*kept, "vector", *unset)
    history = codebooks[None]
    for _ in range(rounds):
        state = store(_assigned(state, history), "vector-codes")
        history = np.concatenate([history, _averages(state, history[-1])[None]])
    state = _assigned(state, history)
    coded = with_errors(state, history[-1])
    names = [F.col(n).alias(name) for n, name in zip(kept, [key, *(keep or [])])]
    return coded.select(*names, F.col("entry").alias("code"), "error"), history[-1]


def with_errors(state: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``state`` with the squared distance of each vector to the entries that it is assigned to."""
    shared = state.sparkSession.sparkContext.broadcast(codebooks)
    narrow = state.drop("near", "near_round", "far", "far_round")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks = shared.value
        parts = np.arange(len(codebooks))
        for batch in batches:
            if batch.num_rows:
                entry = np.frombuffer(b"".join(batch["entry"].to_pylist()), dtype=np.uint8).reshape(-1, len(parts))
                near = codebooks[parts, entry].reshape(batch.num_rows, -1)
                error = ((_matrix(batch["vector"], np.int64) - near) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(error)], [*batch.schema.names, "error"])

    schema = narrow.schema.simpleString().removeprefix("struct<").removesuffix(">")
    return narrow.mapInArrow(rows, f"{schema},error:bigint")


def decompressed(codes: list[bytes], codebooks: np.ndarray) -> np.ndarray:
    """The vectors that ``codes`` stand for, at their original scale."""
    entry = np.frombuffer(b"".join(codes), dtype=np.uint8).reshape(len(codes), -1)
    return codebooks[np.arange(len(codebooks)), entry].reshape(len(codes), -1) / SCALE
