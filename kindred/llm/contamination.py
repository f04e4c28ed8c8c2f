"""Benchmark passages inside training documents, found with suffix arrays.

The words of each shard of training text are sorted as suffixes. Every suffix
of every benchmark item is looked up in them by binary search. Places that
overlap or touch are joined, which gives the longest verbatim matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindred.llm import text_arrays as ta
from kindred.llm.suffix_arrays import SuffixArray, symbols

# Benchmark text sent to the tasks at once. A larger benchmark is searched in several such blocks.
BLOCK_BYTES = 16 << 20


@dataclass
class Items:
    """Benchmark items as one sequence of symbols."""

    symbols: np.ndarray
    ends: np.ndarray
    item_of: np.ndarray
    starts: np.ndarray
    needed: np.ndarray


def _words(texts: ta.Texts) -> tuple[ta.Words, np.ndarray]:
    data = ta.LOWER[texts.data]
    words = ta.find_runs(ta.Texts(texts.first, data, texts.offsets), ta.ALPHANUMERIC)
    return words, symbols(ta.span_hashes(ta.prefix_sums(ta._BYTE_CODES[data]), words.starts, words.ends))


def _items(column: pa.Array, window: int) -> Items:
    parts, base = [], 0
    for texts in ta.slices(column):
        words, codes = _words(texts)
        parts.append((codes, words.bounds[1:][words.text_of] + base, words.text_of + texts.first, words.counts))
        base += len(words)
    codes, ends, item_of, counts = (np.concatenate(x) for x in zip(*parts)) if parts else [np.zeros(0, dtype=np.int64)] * 4
    needed = np.minimum(window, counts)[item_of] if len(item_of) else item_of
    places = np.arange(len(codes))
    starts = places[places + needed <= ends]
    return Items(codes, ends, item_of, starts, needed[starts])


def _matches(codes: np.ndarray, bounds: np.ndarray, text_of: np.ndarray, items: Items) -> tuple[np.ndarray, ...]:
    """Where item windows occur: start in the texts, length, number of the window; then numbers and their items.

    Windows of the same words have one number and one range in the suffix array.
    Ranges of windows of one length don't overlap, so there are at most as many places
    as the texts have words, for each length.
    """
    shard = SuffixArray(codes, bounds[1:][text_of], int(items.needed.max(initial=1)))
    low, high = np.zeros(len(items.starts), dtype=np.int64), np.full(len(items.starts), len(codes))
    active = np.arange(len(items.starts))
    for at in range(int(items.needed.max(initial=0))):
        active = active[(items.needed[active] > at) & (low[active] < high[active])]
        wanted = items.symbols[items.starts[active] + at]
        low[active], high[active] = shard.narrow(low[active], high[active], at, wanted)

    occurs = np.flatnonzero(high > low)
    windows, number = np.unique(np.stack([low, high - low, items.needed])[:, occurs], axis=1, return_inverse=True)
    first, places, length = windows
    here = shard.order[ta.ragged_index(first, places)]
    owners = np.unique(np.stack([number.ravel(), items.item_of[items.starts[occurs]]]), axis=1)
    return here, np.repeat(length, places), np.repeat(np.arange(len(places)), places), *owners


def _search(column: pa.Array, ids: list, items: Items) -> Iterator[list]:
    """Per text: word count, matched spans (start, end) and the ids of the items matched."""
    for texts in ta.slices(column):
        words, codes = _words(texts)
        text_of = words.text_of
        here, length, window, numbers, item = _matches(codes, words.bounds, text_of, items)
        hit = ta.covered(here, here + length, len(codes))
        filled = words.counts > 0
        begins, stops = hit.copy(), hit.copy()
        begins[1:] &= ~hit[:-1]
        stops[:-1] &= ~hit[1:]
        begins[words.bounds[:-1][filled]] = hit[words.bounds[:-1][filled]]
        stops[words.bounds[1:][filled] - 1] = hit[words.bounds[1:][filled] - 1]
        starts, stops = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        spans = np.searchsorted(starts, words.bounds)
        # Each window in a text once, then all items that have it.
        count = max(int(numbers.max(initial=0)) + 1, 1)
        text, window = np.divmod(np.unique(text_of[here] * count + window), count)
        owned = np.searchsorted(numbers, np.arange(count + 1))
        shares = np.diff(owned)[window]
        pairs = np.unique(np.stack([np.repeat(text, shares), item[ta.ragged_index(owned[window], shares)]]), axis=1)
        owned = np.searchsorted(pairs[0], np.arange(len(texts) + 1))
        for i, n_words in enumerate(words.counts.tolist()):
            base, own = words.bounds[i], slice(spans[i], spans[i + 1])
            yield [n_words, (starts[own] - base).tolist(), (stops[own] - base).tolist(),
                   [ids[j] for j in pairs[1, owned[i] : owned[i + 1]]]]


def _blocks(items: DataFrame, key: str, text: str) -> Iterator[tuple[list, pa.Array]]:
    """The benchmark in blocks of about ``BLOCK_BYTES`` of text."""
    size = items.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64(key, text), F.lit(blocks)) == block) if blocks > 1 else items
        table = part.select(F.col(key).cast("string"), text).toArrow()
        yield table.column(0).to_pylist(), table.column(1).combine_chunks()


def benchmark_matches(
    df: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
    item_key: str = "item_id", item_text: str = "text", window: int = 13,
) -> DataFrame:
    """Where documents repeat benchmark items word for word.

    Words are runs of letters and digits, case ignored. A match has ``window``
    words at least, or all of a shorter item. Returns ``key``, ``n_words``,
    ``starts`` and ``ends`` of the matched spans in words (end exclusive;
    spans are joined where they overlap or touch) and ``items``, the matched
    items' keys as strings. Rows of ``df`` without a match are included, null texts have no
    words, and an item with a null key counts as ``null``. With a benchmark of
    several blocks there is one row for each document and block.
    """
    fields = T.StructType([
        T.StructField(key, df.schema[key].dataType), T.StructField("n_words", T.LongType()),
        *(T.StructField(n, T.ArrayType(T.LongType())) for n in ("starts", "ends")),
        T.StructField("items", T.ArrayType(T.StringType())),
    ])
    types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.string())]
    context, found = df.sparkSession.sparkContext, None
    for ids, column in _blocks(benchmark, item_key, item_text):
        shared = context.broadcast((["null" if i is None else i for i in ids], _items(column, window)))

        def rows(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, items = shared.value
            for batch in batches:
                columns = list(zip(*_search(batch.column(1), ids, items))) or [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))], fields.names
                )

        part = df.select(key, text).mapInArrow(rows, fields)
        found = part if found is None else found.unionByName(part)
    return found


def contamination(df: DataFrame, benchmark: DataFrame, min_share: int = 20, **names) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` words in matches, ``items`` matched and ``contaminated``.

    A document is contaminated when at least one in ``min_share`` of its words
    lies in a match. Keys in ``df`` must be unique. Takes the options of
    ``benchmark_matches``.
    """
    key = names.get("key", "doc_id")
    found = benchmark_matches(df, benchmark, **names)
    spans = F.flatten(F.collect_list(F.arrays_zip("starts", "ends")))
    per_document = found.groupBy(key).agg(
        F.max("n_words").alias("n_words"), F.array_sort(spans).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    # Spans of different blocks may overlap: count each word from where the spans before it end.
    hit = F.expr(
        "aggregate(spans, struct(0L AS n, 0L AS upto), (s, x) -> struct("
        "s.n + greatest(0L, x.ends - greatest(x.starts, s.upto)) AS n, greatest(s.upto, x.ends) AS upto), s -> s.n)"
    )
    return per_document.select(key, "n_words", hit.alias("n_hit"), "items").withColumn(
        "contaminated", (F.col("n_hit") > 0) & (min_share * F.col("n_hit") >= F.col("n_words"))
    )


def drop_contaminated(df: DataFrame, benchmark: DataFrame, min_share: int = 20, **names) -> DataFrame:
    """The rows of ``df`` that are not contaminated, with all columns; rows with a null key stay."""
    key = names.get("key", "doc_id")
    bad = contamination(df, benchmark, min_share, **names).where("contaminated").select(F.col(key).alias("__bad"))
    return df.join(bad, df[key] == F.col("__bad"), "left_anti")
