"""Near-duplicate documents by SimHash fingerprints and a Gray-order index.

Fingerprints that differ in at most ``d`` of 64 bits agree on one of ``d + 1``
parts of the bits. The upper nodes of the index are therefore such shared bit
patterns; a node with too many fingerprints is divided again by parts of its
remaining bits, until every node fits a task. Below, a node's fingerprints are
sorted by Gray rank, which puts those with common bits side by side, and
packed into a tree whose nodes hold the bits that all members share. Two
subtrees whose shared bits already differ too much are skipped as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.llm import text_arrays as ta
from kindred.llm.batches import report, store
from kindred.llm.components import components

# Fingerprints in one node of the index that are searched together, and rows in one group of nodes.
NODE_SIZE = 2_000
GROUP_ROWS = 200_000
FANOUT = 8
PAIRS_AT_ONCE = 1 << 15


def _fingerprints(texts: ta.Texts, shingle: int) -> np.ndarray:
    lowered = ta.Texts(texts.first, ta.LOWER[texts.data], texts.offsets)
    words = ta.find_runs(lowered, ta.NOT_SPACE)
    joined, places = ta.join_words(lowered.data, words)
    lengths = words.ends - words.starts

    # Texts shorter than one shingle have a single one: all their words.
    counts = np.where(words.counts > 0, np.maximum(words.counts - shingle + 1, 1), 0)
    first = ta.ragged_index(words.bounds[:-1], counts)
    last = np.minimum(first + shingle, np.repeat(words.bounds[1:], counts)) - 1
    raw = joined.tobytes()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(raw[a:b], 42) for a, b in zip(places[first].tolist(), (places[last] + lengths[last]).tolist())),
        dtype=np.uint64, count=len(first),
    )

    found = np.zeros(len(texts), dtype=np.uint64)
    some = np.flatnonzero(counts)
    if len(some):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, (np.cumsum(counts) - counts)[some], axis=0, dtype=np.int32)
        majority = np.packbits(2 * ones > counts[some, None], axis=1, bitorder="little")
        found[some] = majority.view(np.uint64).ravel()
    return found


def fingerprints(df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``key`` and the 64-bit ``fingerprint`` (as a signed long) of every row's text.

    A text without words, null included, has fingerprint zero.
    """

    def measure(column: pa.Array) -> list[np.ndarray]:
        parts = [_fingerprints(texts, shingle) for texts in ta.slices(column)]
        return [np.concatenate([np.zeros(0, dtype=np.uint64), *parts]).view(np.int64)]

    return report(df, key, text, "fingerprint long", measure)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected binary order, where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _tree(codes: np.ndarray, node: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Levels from the leaves up: shared bits (mask and values) and first and last child of each node."""
    masks, values = np.full(len(codes), ~np.uint64(0)), codes
    levels = [(masks, values, np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))]
    while True:
        fresh = np.ones(len(node), dtype=bool)
        fresh[1:] = node[1:] != node[:-1]
        heads = np.flatnonzero(fresh)
        if len(heads) == len(node):
            return levels
        inside = np.arange(len(node)) - np.repeat(heads, np.diff(np.append(heads, len(node))))
        first = np.flatnonzero(inside % FANOUT == 0)
        stop = np.append(first[1:], len(node))
        either = np.bitwise_or.reduceat(values, first) ^ np.bitwise_and.reduceat(values, first)
        masks = np.bitwise_and.reduceat(masks, first) & ~either
        values, node = values[first] & masks, node[first]
        levels.append((masks, values, first, stop))


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked items the same label; labels point to smaller items."""
    while len(a):
        while True:
            left, right = labels[a], labels[b]
            deeper = (labels[left] != left) | (labels[right] != right)
            if not deeper.any():
                break
            labels[:] = labels[labels]
        apart = left != right
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))


def link_sorted(codes: np.ndarray, node: np.ndarray, distance: int) -> np.ndarray:
    """Label the codes so that those of one node linked within ``distance`` bits share a label.

    ``codes`` are sorted by ``node`` and, within it, by Gray rank.
    """
    levels = _tree(codes, node)
    labels = np.arange(len(codes))
    top = np.arange(len(levels[-1][0]))
    waiting = [(len(levels) - 1, top, top)]
    while waiting:
        level, a, b = waiting.pop()
        if len(a) > PAIRS_AT_ONCE:
            waiting += [(level, a[i : i + PAIRS_AT_ONCE], b[i : i + PAIRS_AT_ONCE]) for i in range(0, len(a), PAIRS_AT_ONCE)]
            continue
        masks, values, first, stop = levels[level]
        near = np.bitwise_count((values[a] ^ values[b]) & masks[a] & masks[b]) <= distance
        a, b = a[near], b[near]
        if level == 0:
            _merge(labels, a[a < b], b[a < b])
            continue
        wide, high = stop[a] - first[a], stop[b] - first[b]
        pair = np.repeat(np.arange(len(a)), wide * high)
        inside = ta.ragged_index(np.zeros(len(a), dtype=np.int64), wide * high)
        left, right = first[a][pair] + inside // high[pair], first[b][pair] + inside % high[pair]
        waiting.append((level - 1, left[left <= right], right[left <= right]))
    while (labels[labels] != labels).any():
        labels = labels[labels]
    return labels


def _parts(mask: int, distance: int) -> list[int]:
    """``mask`` with each of ``distance + 1`` parts of its unset bits added."""
    free = [bit for bit in range(64) if not mask >> bit & 1]
    cuts = [len(free) * i // (distance + 1) for i in range(distance + 2)]
    return [mask | sum(1 << bit for bit in free[low:high]) for low, high in zip(cuts, cuts[1:])]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _divide(rows: DataFrame, masks: list[int], distance: int) -> tuple[DataFrame, list[int]]:
    parts = {mask: _parts(mask, distance) for mask in masks}
    choices = F.create_map(*(x for m, p in parts.items() for x in (F.lit(_signed(m)), F.array(*(F.lit(_signed(q)) for q in p)))))
    divided = rows.withColumn("mask", F.explode(choices[F.col("mask")]))
    return divided.withColumn("pattern", F.col("code").bitwiseAND(F.col("mask"))), sorted({q for p in parts.values() for q in p})


def links(codes: DataFrame, distance: int, node_size: int = NODE_SIZE) -> DataFrame:
    """Links ``(a, b)`` between the ``item`` values of codes within ``distance`` bits.

    ``codes`` has distinct longs ``code``, each with its ``item``. Links are a
    spanning set: they connect the same items as all close pairs would, and
    are at most ``distance + 1`` for each code and level of the index.
    """
    rows, masks = _divide(codes.withColumn("mask", F.lit(0).cast("long")), [0], distance)
    done = []
    while True:
        sizes = rows.groupBy("mask", "pattern").count().where("count > 1")
        crowded = store(sizes.withColumn("crowded", F.col("count") > node_size), "fingerprint-nodes")
        rows = rows.join(crowded.drop("count"), ["mask", "pattern"])
        done.append(rows.where(~F.col("crowded")).drop("crowded"))
        if crowded.where("crowded").isEmpty():
            break
        # A node of all 64 bits holds one code, so this ends.
        rows, masks = _divide(rows.where("crowded").select("code", "item", "mask"), masks, distance)
    nodes = done[0]
    for more in done[1:]:
        nodes = nodes.unionByName(more)

    def search(table: pa.Table) -> pa.Table:
        code = table["code"].to_numpy().view(np.uint64)
        item, mask, pattern = (table[c].to_numpy() for c in ("item", "mask", "pattern"))
        order = np.lexsort((gray_rank(code), pattern, mask))
        code, item, mask, pattern = code[order], item[order], mask[order], pattern[order]
        fresh = np.ones(len(code), dtype=bool)
        fresh[1:] = (mask[1:] != mask[:-1]) | (pattern[1:] != pattern[:-1])
        labels = link_sorted(code, np.cumsum(fresh), distance)
        linked = labels != np.arange(len(labels))
        return pa.table({"a": item[linked], "b": item[labels[linked]]})

    nodes = store(nodes, "fingerprint-nodes")
    groups = max(1, -(-nodes.count() // GROUP_ROWS), nodes.sparkSession.sparkContext.defaultParallelism)
    group = F.pmod(F.xxhash64("mask", "pattern"), F.lit(groups))
    return nodes.withColumn("group", group).groupBy("group").applyInArrow(search, "a long, b long")


def near_duplicates(
    df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 2
) -> DataFrame:
    """``key``, ``fingerprint`` and ``component`` of every row.

    ``key`` holds integers. Documents link when their fingerprints differ in at
    most ``distance`` bits; ``component`` is the smallest key that links lead
    to. Texts without words all have fingerprint zero and link like any others.
    A row with a null key has a null component if no other row has its
    fingerprint. Other columns are ignored.
    """
    found = store(fingerprints(df, key, text, shingle), "fingerprints")
    firsts = found.groupBy("fingerprint").agg(F.min(key).cast("long").alias("item"))
    edges = links(firsts.where("item IS NOT NULL").withColumnRenamed("fingerprint", "code"), distance)
    roots = components(edges, "a", "b")
    named = firsts.join(roots, F.col("item") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "item").alias("component")
    )
    return found.join(named, "fingerprint").select(key, "fingerprint", "component")


def drop_near_duplicates(
    df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 2
) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest ``key``.

    Rows that repeat a key stay or go together. Rows with a null key stay.
    """
    groups = near_duplicates(df, key, text, shingle, distance)
    extra = groups.where(F.col(key) != F.col("component")).select(F.col(key).alias("__extra")).distinct()
    return df.join(extra, df[key] == F.col("__extra"), "left_anti")
