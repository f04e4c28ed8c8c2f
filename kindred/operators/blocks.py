"""Comparing each user's words with those of everyone else, block by block.

Users are cut into blocks, and a block is one row with the vocabularies of all its users.
The blocks of both sides are written once, and tasks read the pairs of blocks that they
compare. So what is kept on disk grows with the vocabularies, however many blocks there are. In
a task, a common word is a row with one number for each user of the block, and the
sum of the rows of someone's words is what they share with each user.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Users of a block, and of one of which all pairs are returned.
BLOCK_USERS = 32_768
PAIR_BLOCK_USERS = 2_048
# Blocks are not made smaller than this only to give all cores work.
LEAST_USERS = 512
# The best others are picked from so many groups of blocks, so their number only grows with that of the users.
BLOCK_GROUPS = 8
# A word is common if more than one in so many users of a block hold it.
COMMON = 32


def block_count(users: int, block_users: int, cores: int) -> int:
    """Into how many blocks to cut so many users."""
    busy = min(-(-users // LEAST_USERS), int((2 * cores) ** 0.5) + 1)
    return max(-(-users // block_users), busy, 1)


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and where each row's begin, with the end of the last one."""
    lists = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return lists.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


class Holders:
    """The users of a block by word, with the word's weight for each. Users are numbered by their place in the block."""

    def __init__(self, users: pa.Table, common: int | None):
        flat, ends = _lists(users["words"])
        order = np.argsort(flat, kind="stable")
        self.size = users.num_rows
        self.words, starts = np.unique(flat[order], return_index=True)
        self.bounds = np.append(starts, len(flat))
        self.users = np.repeat(np.arange(self.size), np.diff(ends))[order]
        self.weights = _lists(users["weights"])[0][order] if "weights" in users.column_names else None
        self.whole = self.weights is None or bool((self.weights % 1 == 0).all())
        many = np.flatnonzero(np.diff(self.bounds) > (self.size // COMMON if common is None else common))
        self.row = np.full(len(self.words), -1)
        self.row[many] = np.arange(len(many))
        self.rows = np.zeros((len(many), self.size), np.uint8 if self.weights is None else np.uint16)
        for row, word in zip(self.rows, many):
            at = slice(*self.bounds[word : word + 2])
            row[self.users[at]] = 1 if self.weights is None else np.minimum(self.weights[at], 65_535)

    def find(self, words: np.ndarray) -> np.ndarray:
        """Places of ``words`` among those of this block, -1 for words that nobody holds."""
        if not len(self.words):
            return np.full(len(words), -1)
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[place] == words, place, -1)

    def shared(self, found: np.ndarray) -> np.ndarray:
        """How many of the ``found`` words each user holds."""
        total = np.zeros(self.size, np.uint8 if len(found) < 256 else np.uint32)
        for word, row in zip(found.tolist(), self.row[found].tolist()):
            if row >= 0:
                total += self.rows[row]
            else:
                total[self.users[self.bounds[word] : self.bounds[word + 1]]] += 1
        return total

    def shared_weight(self, found: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """For each user, the sum of the smaller weight of every word that is ``found`` and held."""
        # Whole weights with a small sum are added as short numbers, which is faster.
        short = self.whole and weights.sum() < 65_536 and bool((weights % 1 == 0).all())
        total = np.zeros(self.size, np.uint16 if short else np.float64)
        for word, row, weight in zip(found.tolist(), self.row[found].tolist(), weights.astype(total.dtype)):
            if short and row >= 0:
                total += np.minimum(self.rows[row], weight)
            else:
                at = slice(*self.bounds[word : word + 2])
                total[self.users[at]] += np.minimum(self.weights[at], weight).astype(total.dtype)
        return total


def _best(total: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` greatest numbers above 0, of equal ones the first."""
    if k == 1:
        place = total.argmax()
        return np.array([place] if total[place] else [], np.int64)
    rest, places = total.copy(), []
    while len(places) < k and rest[place := rest.argmax()]:
        places.append(place)
        rest[place] = 0
    return np.array(places, np.int64)


def _compare(asked: pa.Table, others: pa.Table, k: int | None, common: int | None) -> pa.Table:
    """Compare all users of two blocks. See :func:`compared`."""
    others = others.sort_by("uid")
    uids = others["uid"].to_numpy()
    holders = Holders(others, common)
    words, ends = _lists(asked["words"])
    found = holders.find(words)
    weights = None if holders.weights is None else _lists(asked["weights"])[0]
    never, never_ends = _lists(asked["never"])
    least = asked["least"].to_numpy()
    none = np.empty(0, np.int64)
    users, places, scores = [none], [none], [none]
    for i in range(asked.num_rows if len(uids) else 0):
        mine = found[ends[i] : ends[i + 1]]
        held = mine >= 0
        if not held.any():
            continue
        if weights is None:
            total = holders.shared(mine[held])
        else:
            total = holders.shared_weight(mine[held], weights[ends[i] : ends[i + 1]][held])
        out = never[never_ends[i] : never_ends[i + 1]]
        place = np.minimum(np.searchsorted(uids, out), len(uids) - 1)
        total[place[uids[place] == out]] = 0
        at = np.flatnonzero((total > 0) & (total >= least[i])) if k is None else _best(total, k)
        users.append(np.full(len(at), i))
        places.append(at)
        scores.append(total[at])
    score = np.concatenate(scores).astype(np.int64 if weights is None else np.float64)
    user, other = asked["user"].take(pa.array(np.concatenate(users))), others["other"].take(pa.array(np.concatenate(places)))
    return pa.table({"user": user, "other": other, "score": score})


def _best_rows(found: pa.Table, k: int) -> pa.Table:
    """The ``k`` rows of each user with the greatest scores, of equal ones those with the smallest ``other``."""
    found = found.sort_by([("user", "ascending"), ("score", "descending"), ("other", "ascending")]).combine_chunks()
    user, rows = found["user"], np.arange(found.num_rows)
    first = np.append(True, pc.not_equal(user[1:], user[:-1]).to_numpy())[: len(rows)]
    return found.filter(pa.array(rows - np.maximum.accumulate(np.where(first, rows, 0)) < k))


def compared(asked: DataFrame, others: DataFrame, k: int | None = None, barred: DataFrame | None = None,
             block_users: int = BLOCK_USERS, common: int | None = None, asked_blocks: int | None = None) -> DataFrame:
    """``(user, other, score)``: what ``asked`` and ``others`` have in common, the ``k`` best or all of each group of blocks.

    ``asked`` has ``(user, words, never, least)``: words as numbers, the ids of others that are never
    matched, and the least score to return if ``k`` is not given. ``others`` has ``(uid, other, words)`` with ids that
    count users from 0, and ``other`` is what to return for one. With ``weights`` on both sides, one for each word, a word
    counts with the smaller of both. ``barred`` has more pairs ``(user, uid)`` that are never matched. Of equal
    scores, those with the smallest ``uid`` are taken, so with ``k``, ``other`` must have the order of ``uid``.

    With a ``part`` on both sides, users only meet others of the same part, and blocks are cut from each part.
    """
    users = (others.agg(F.max("uid")).first()[0] or 0) + 1
    cores = others.sparkSession.sparkContext.defaultParallelism
    blocks = block_count(users, block_users, cores)
    asked_blocks = asked_blocks or blocks
    size = -(-users // blocks)
    if barred is not None:
        lists = barred.groupBy("user").agg(F.collect_list("uid").alias("_barred"))
        never = F.concat("never", F.coalesce("_barred", F.array().cast("array<bigint>")))
        asked = asked.join(lists, "user", "left").withColumn("never", never).drop("_barred")
    if "part" in others.columns:
        parts = others.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / F.lit(size)).cast("int").alias("_blocks"))
        blocks = asked_blocks = parts.agg(F.sum("_blocks")).first()[0] or 1
        asked, others = asked.join(parts, "part"), others.join(parts, "part")
        asked_block, block = (F.pmod(F.xxhash64(c), F.col("_blocks")) for c in ("user", "uid"))
    else:
        asked, others = asked.withColumn("part", F.lit(0)), others.withColumn("part", F.lit(0))
        asked_block, block = F.pmod(F.xxhash64("user"), F.lit(asked_blocks)), F.floor(F.col("uid") / F.lit(size))
    left = _in_blocks(asked, "asked", asked_block, min(asked_blocks, max(4 * cores, asked_blocks // 4)))
    right = _in_blocks(others, "others", block, blocks if k is None else min(blocks, BLOCK_GROUPS)).drop("block")
    # Every partition of one side meets every one of the other, without being written again for it.
    pairs = left.hint("shuffle_replicate_nl").join(right, "part").select("part", "block", "asked", "others")

    def compare(pairs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, best = None, None
        for batch in pairs:
            for row in range(batch.num_rows):
                block = batch["part"][row], batch["block"][row]
                found = _compare(*(pa.Table.from_struct_array(batch[c][row].values) for c in ("asked", "others")), k, common)
                if k is not None and block == last:
                    best = _best_rows(pa.concat_tables([best, found]), k)
                    continue
                if best is not None:
                    yield from best.to_batches()
                last, best = block, found
        if best is not None:
            yield from best.to_batches()

    kinds = asked.schema["user"].dataType.simpleString(), others.schema["other"].dataType.simpleString()
    score = "double" if "weights" in others.columns else "bigint"
    return pairs.mapInArrow(compare, f"user {kinds[0]}, other {kinds[1]}, score {score}")


def _in_blocks(users: DataFrame, name: str, block: Column, partitions: int) -> DataFrame:
    """``(part, block, name)``: all users of a block as one list, with the blocks of a part dealt out in turn."""
    columns = [c for c in users.columns if c not in ("part", "_blocks")]
    rows = users.groupBy("part", block.cast("int").alias("block")).agg(F.collect_list(F.struct(*columns)).alias(name))
    return rows.repartitionById(partitions, (F.pmod(F.xxhash64("part"), F.lit(partitions)) + F.col("block")).cast("int"))
