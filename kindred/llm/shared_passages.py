"""Passages of words that occur more than once in a corpus, and texts without them.

Every document is cut into non-overlapping blocks, half as long as a passage,
so that each passage holds a whole block. The blocks are the index, and every
rolling window of that length is a probe. Around each hit, the windows of full
passage length are compared next; those that occur again are repeated, and
together they make up the maximal repeats.

Windows travel as packed arrays of hashes, each once per batch of documents,
so a passage that a third of all documents share is no larger than others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.llm import text_arrays as ta

# Text that is looked at together, and text whose windows meet in one task.
CHUNK_BYTES = 8 << 20
BUCKET_BYTES = 16 << 20

KEYS = "bucket int, chunk int, hashes binary, again binary, anchors binary"
HITS = "chunk int, bucket int, hits binary"


def _windows(texts: ta.Texts, words: ta.Words, sizes: tuple[int, ...]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size: starts of all windows within one text, in words, and their hashes."""
    codes = ta.span_hashes(ta.prefix_sums(ta._BYTE_CODES[texts.data]), words.starts, words.ends)
    sums = ta.prefix_sums(codes)
    for size in sizes:
        starts = ta.ragged_index(words.bounds[:-1], np.maximum(words.counts - size + 1, 0))
        yield starts, ta.span_hashes(sums, starts, starts + size)


def _buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each hash; it never falls as the hash rises."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def _packed(hashes: np.ndarray, bounds: np.ndarray, width: str) -> pa.Array:
    """Sorted hashes cut at ``bounds`` as binary values; ``width`` is the part of each that is kept."""
    values = hashes.astype(width)
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def _keys(chunk: int, hashes: np.ndarray, anchors: np.ndarray, buckets: int, width: str) -> pa.RecordBatch:
    """A row for each bucket: distinct hashes, those seen again here, and those of indexed blocks."""
    ordered = np.sort(hashes)
    fresh = np.ones(len(ordered), dtype=bool)
    fresh[1:] = ordered[1:] != ordered[:-1]
    distinct, again = ordered[fresh], np.unique(ordered[~fresh])
    used = np.unique(_buckets(distinct, buckets))
    edges = np.append(used, buckets)

    def packed(values: np.ndarray) -> pa.Array:
        return _packed(values, np.searchsorted(_buckets(values, buckets), edges), width)

    return pa.RecordBatch.from_arrays(
        [pa.array(used.astype(np.int32)), pa.array(np.full(len(used), chunk, dtype=np.int32)),
         packed(distinct), packed(again), packed(np.unique(anchors))],
        ["bucket", "chunk", "hashes", "again", "anchors"],
    )


def _repeated(width: str, indexed: bool) -> Callable[[pa.Table], pa.Table]:
    """Of all hashes in a bucket, those that occur twice and, if ``indexed``, belong to an indexed block."""

    def unpack(column: pa.ChunkedArray) -> list[np.ndarray]:
        return [np.frombuffer(value.as_buffer(), dtype=width) for value in column]

    def find(table: pa.Table) -> pa.Table:
        own = unpack(table["hashes"])
        ordered = np.sort(np.concatenate(own))
        twice = np.concatenate([ordered[1:][ordered[1:] == ordered[:-1]], *unpack(table["again"])])
        found = np.intersect1d(twice, np.concatenate(unpack(table["anchors"]))) if indexed else np.unique(twice)
        hits = [values[_member(values, found)].tobytes() for values in own]
        return pa.table({"chunk": table["chunk"], "bucket": table["bucket"], "hits": pa.array(hits, pa.binary())})

    return find


def _member(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), dtype=bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _hit(hashes: np.ndarray, hits: pa.Table, buckets: int, width: str) -> np.ndarray:
    """Which windows are among the chunk's ``hits``."""
    found = [np.frombuffer(v.as_buffer(), dtype=width).astype(np.uint64) for v in hits["hits"]]
    if width == "<u8":
        return _member(hashes, np.sort(np.concatenate([np.zeros(0, dtype=np.uint64), *found])))
    # Only the lower half was kept; the bucket stands in for the upper one.
    high = [f | np.uint64(b << 32) for f, b in zip(found, hits["bucket"].to_pylist())]
    wanted = np.sort(np.concatenate([np.zeros(0, dtype=np.uint64), *high]))
    return _member(_buckets(hashes, buckets) << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF), wanted)


def remove_shared_passages(df: DataFrame, key: str = "doc_id", text: str = "text", passage: int = 35) -> DataFrame:
    """Every row's text without the passages that occur anywhere else, the same text included.

    Words are runs without white space. A word goes when it lies in ``passage``
    consecutive words of its text that also start at another place in ``df``;
    all occurrences go. Returns ``key``, ``n_words``, ``n_removed`` and
    ``kept``, the other words joined by single spaces. A null text has no
    words. Repeated rows are occurrences of each other. Other columns are
    ignored.
    """
    block = (passage + 1) // 2
    size = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parallel = df.sparkSession.sparkContext.defaultParallelism
    buckets = max(parallel, -(-size // BUCKET_BYTES))
    chunk = F.pmod(F.xxhash64(key, F.length(text)), F.lit(max(2 * parallel, -(-size // CHUNK_BYTES)))).cast("int")
    # The same shuffled texts serve all three passes.
    texts = df.select(F.col(key).alias("id"), F.col(text).alias("text"), chunk.alias("chunk")).repartition(buckets, "chunk")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("chunk")
            chunks = batch.column(2).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(chunks)) + 1).tolist(), len(chunks)]
            for a, b in zip(cuts, cuts[1:]):
                for part in ta.slices(batch.column(1).slice(a, b - a)):
                    words = ta.find_runs(part, ta.NOT_SPACE)
                    (starts, hashes), = _windows(part, words, (block,))
                    aligned = (starts - words.bounds[words.text_of[starts]]) % block == 0
                    yield _keys(int(chunks[a]), hashes, hashes[aligned], buckets, "<u4")

    def extend(table: pa.Table, hits: pa.Table) -> pa.Table:
        found = []
        for part in ta.slices(table["text"]):
            words = ta.find_runs(part, ta.NOT_SPACE)
            (starts, hashes), (full_starts, full) = _windows(part, words, (block, passage))
            hit = starts[_hit(hashes, hits, buckets, "<u4")]
            around = ta.covered(np.maximum(hit - (passage - block), 0), hit + 1, len(words))
            found.append(full[around[full_starts]])
        if not found:
            return pa.Table.from_batches([], schema=_keys(0, np.zeros(0, np.uint64), np.zeros(0, np.uint64), 1, "<u8").schema)
        hashes = np.concatenate(found)
        return pa.Table.from_batches([_keys(table["chunk"][0].as_py(), hashes, hashes[:0], buckets, "<u8")])

    def remove(table: pa.Table, hits: pa.Table) -> pa.Table:
        parts = [_without(part, hits) for part in ta.slices(table["text"])]
        columns = [pa.chunked_array(c) for c in zip(*parts)] if parts else [[], [], []]
        return pa.table([table["id"], *columns], names=[key, "n_words", "n_removed", "kept"])

    def _without(part: ta.Texts, hits: pa.Table) -> list[pa.Array]:
        words = ta.find_runs(part, ta.NOT_SPACE)
        (starts, hashes), = _windows(part, words, (passage,))
        again = starts[_hit(hashes, hits, buckets, "<u8")]
        gone = ta.covered(again, again + passage, len(words))
        removed = ta.sum_by_text(gone, words.bounds)
        kept = ta.Words(words.starts[~gone], words.ends[~gone], words.bounds - np.concatenate([[0], np.cumsum(removed)]))
        joined, places = ta.join_words(part.data, kept)
        # The space after each text's last word does not belong to it.
        last = np.zeros(len(joined) + 1, dtype=bool)
        bounds = np.append(places, len(joined))[kept.bounds]
        last[np.maximum(bounds[1:][kept.counts > 0] - 1, 0)] = True
        offsets = np.concatenate([[0], np.cumsum(np.diff(bounds) - (kept.counts > 0))])
        values = pa.py_buffer(np.ascontiguousarray(joined[~last[:-1]]))
        text = pa.Array.from_buffers(pa.large_string(), len(part), [None, pa.py_buffer(offsets.astype(np.int64)), values])
        return [pa.array(words.counts), pa.array(removed), text.cast(pa.string())]

    kind = df.schema[key].dataType.simpleString()
    by_chunk = texts.groupBy("chunk")
    hits = texts.mapInArrow(blocks, KEYS).groupBy("bucket").applyInArrow(_repeated("<u4", True), HITS)
    passages = by_chunk.cogroup(hits.groupBy("chunk")).applyInArrow(extend, KEYS)
    shared = passages.groupBy("bucket").applyInArrow(_repeated("<u8", False), HITS)
    return by_chunk.cogroup(shared.groupBy("chunk")).applyInArrow(
        remove, f"`{key}` {kind}, n_words long, n_removed long, kept string"
    )
