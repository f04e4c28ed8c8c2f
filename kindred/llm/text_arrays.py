"""Words of many texts at once, as numpy arrays over an Arrow string column.

A column's texts lie one after another in a single UTF-8 buffer. Words are
found with table look-ups over those bytes and hashed with prefix sums, so the
cost is a few array passes, whatever the number of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 4 << 20

SPACES = (0x20, *range(0x09, 0x0E))


def byte_table(values) -> np.ndarray:
    """A 256-entry membership table."""
    table = np.zeros(256, dtype=bool)
    table[list(values)] = True
    return table


NOT_SPACE = ~byte_table(SPACES)
# Lower-cased letters, digits and every non-ASCII character.
ALPHANUMERIC = byte_table([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
CODE_POINT_START = ~byte_table(range(0x80, 0xC0))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20_240_501).integers(1, 1 << 63, 256, dtype=np.uint64)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE), np.full(size, _BASE_INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, at least ``n + 1`` of each."""
    return _powers(1 << max(int(n).bit_length(), 16))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hashes`` takes the hash of any span."""
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * powers(len(codes))[0][: len(codes)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of spans; equal content gives equal hashes wherever it stands."""
    h = (sums[ends] - sums[starts]) * powers(len(sums))[1][starts]
    return mix(h + (ends - starts).astype(np.uint64))


@dataclass
class Texts:
    """Consecutive texts: ``data`` holds their bytes, text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words in text order; those of text ``i`` are ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column's texts in slices of about ``limit`` bytes; a null text is an empty one."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), len(column))
        yield Texts(start, data[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start])
        start = stop


def find_runs(texts: Texts, members: np.ndarray) -> Words:
    """Longest runs of bytes in the table ``members``; no run crosses from one text into the next."""
    inside = np.zeros(len(texts.data) + 1, dtype=bool)
    inside[:-1] = members[texts.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[texts.offsets] = inside[texts.offsets]
    starts = np.flatnonzero(begins)
    stops = np.zeros(len(inside), dtype=bool)
    stops[1:] = inside[:-1]
    edge = np.zeros(len(inside), dtype=bool)
    edge[texts.offsets] = True
    stops &= ~inside | edge
    return Words(starts, np.flatnonzero(stops), np.searchsorted(starts, texts.offsets))


def sum_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive ``bounds``."""
    total = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[bounds])


def ragged_index(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of several ranges, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in any of the spans."""
    depth = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(depth)[:size] > 0


def join_words(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The words with one space after each, and where each begins."""
    lengths = words.ends - words.starts
    places = np.cumsum(lengths + 1) - (lengths + 1)
    joined = np.full(int((lengths + 1).sum()), 0x20, dtype=np.uint8)
    joined[ragged_index(places, lengths)] = data[ragged_index(words.starts, lengths)]
    return joined, places
