"""Characters, pairs and triples of characters of many texts at once, hashed into numbered features.

The numbers are those that MLlib's ``HashingTF`` gives to the same strings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SEED = 42
# Which of a number's lowest bytes belong to a string that ends after 0 to 3 of them.
TAIL = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF], np.uint32)


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint32(bits)) | (x >> np.uint32(32 - bits))


def _mixed(k: np.ndarray) -> np.ndarray:
    return _turned(k * np.uint32(0xCC9E2D51), 15) * np.uint32(0x1B873593)


def _murmur3(fours: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """32-bit MurmurHash3 of byte strings of up to 12 bytes; ``fours`` has the four bytes from each place on as a number."""
    h = np.full(len(start), SEED, np.uint32)
    for block in (0, 4, 8):
        whole = np.flatnonzero(length >= block + 4)
        if len(whole):
            h[whole] = _turned(h[whole] ^ _mixed(fours[start[whole] + block]), 13) * np.uint32(5) + np.uint32(0xE6546B64)
    h ^= _mixed(fours[start + (length & ~3)] & TAIL[length & 3])
    h ^= length.astype(np.uint32)
    h = (h ^ (h >> np.uint32(16))) * np.uint32(0x85EBCA6B)
    h = (h ^ (h >> np.uint32(13))) * np.uint32(0xC2B2AE35)
    return h ^ (h >> np.uint32(16))


def gram_features(texts: pa.Array, features: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Features of what starts at each character, one array for each length from 1 to 3, and each text's first character.

    ``features`` is a power of two, and stands for no feature where a text ends too soon.
    """
    texts = texts.cast(pa.large_binary())
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    wide = np.concatenate([data, np.zeros(16, np.uint8)]).astype(np.uint32)
    fours = wide[:-3] | wide[1:-2] << np.uint32(8) | wide[2:-1] << np.uint32(16) | wide[3:] << np.uint32(24)
    chars = np.flatnonzero((data & 0xC0) != 0x80)
    firsts = np.searchsorted(chars, ends)
    left = np.repeat(firsts[1:], np.diff(firsts)) - np.arange(len(chars))
    after = np.concatenate([chars, np.full(3, len(data))])
    found = []
    for n in (1, 2, 3):
        hashed = _murmur3(fours, chars, after[n : n + len(chars)] - chars) & np.uint32(features - 1)
        found.append(np.where(left >= n, hashed, np.uint32(features)))
    return found, firsts[:-1]
