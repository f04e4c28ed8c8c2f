"""Tokens per document under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece that ends at each
character. For each place only the best score and the number of pieces on the
best path are kept, so a count needs no path and no list of tokens.
"""

from __future__ import annotations

from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kindred.llm import text_arrays as ta
from kindred.llm.batches import report
from kindred.llm.word_memo import WordMemo

# Stands for a space in vocabulary pieces.
WORD_START = "▁"
# How far a character outside the vocabulary scores below the worst piece.
UNKNOWN_PENALTY = 10.0

_SPACE = ta.byte_table(b" ")


@dataclass(frozen=True)
class Vocabulary:
    """Pieces and their log-probabilities; characters outside it count as their UTF-8 bytes."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]


class Counter:
    """Counts the tokens of the most probable segmentation of words.

    Of two equally probable segmentations, the one whose last piece is longer
    wins, at every character.
    """

    def __init__(self, vocabulary: Vocabulary):
        if any(WORD_START in piece.lstrip(WORD_START) for piece in vocabulary.pieces):
            raise ValueError("pieces that go on after a word's end need whole texts; this counter works word by word")
        self.automaton = ahocorasick.Automaton()
        for piece, score in zip(vocabulary.pieces, vocabulary.scores):
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(vocabulary.scores) - UNKNOWN_PENALTY
        self.memo = WordMemo(bits=21)

    def count(self, word: str) -> int:
        """Tokens of a word, in which ``WORD_START`` stands for spaces."""
        score, tokens = [0.0] * (len(word) + 1), [0] * (len(word) + 1)
        single = self.automaton
        upto = 0
        for end, (length, piece_score) in self.automaton.iter(word):
            end += 1
            while upto < end:
                # Until a piece fits, a character is reached as an unknown one.
                upto += 1
                score[upto], tokens[upto] = -np.inf, 0
                if word[upto - 1] not in single:
                    score[upto] = score[upto - 1] + self.unknown
                    tokens[upto] = tokens[upto - 1] + len(word[upto - 1].encode())
                    last = 1
                else:
                    last = 0
            total = score[end - length] + piece_score
            if total > score[end] or (total == score[end] and length > last):
                score[end], tokens[end], last = total, tokens[end - length] + 1, length
        return tokens[upto] + sum(len(c.encode()) for c in word[upto:])

    def totals(self, texts: ta.Texts) -> np.ndarray:
        """Tokens of each text, which is read as if a space stood before it."""
        data = texts.data
        begins = np.zeros(len(data) + 1, dtype=bool)
        space = _SPACE[data]
        begins[1:-1] = space[1:] & ~space[:-1]
        begins[texts.offsets] = True
        begins[-1] = False
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        raw = data.tobytes()
        # The first word of a text gets its space here, so it is not the same word as elsewhere.
        is_first = np.zeros(len(starts), dtype=bool)
        firsts = np.searchsorted(starts, texts.offsets[:-1][np.diff(texts.offsets) > 0])
        is_first[firsts] = True

        def work_out(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            counts = [
                self.count((WORD_START if first else "") + raw[a:b].decode().replace(" ", WORD_START))
                for a, b, first in zip(starts[places].tolist(), ends[places].tolist(), is_first[places].tolist())
            ]
            return np.array(counts, dtype=np.int64), np.zeros(0, dtype=np.uint32)

        hashes = ta.span_hashes(ta.prefix_sums(ta._BYTE_CODES[data]), starts, ends)
        hashes = np.where(is_first, ta.mix(hashes + np.uint64(1)), hashes)
        entries = self.memo.find(hashes, work_out)
        return ta.sum_by_text(self.memo.lengths[entries], np.searchsorted(starts, texts.offsets))


def count_tokens(df: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``n_tokens`` of every row; a null or empty text has none. Other columns are ignored."""
    shared, counter = df.sparkSession.sparkContext.broadcast(vocabulary), []

    def measure(column: pa.Array) -> list[np.ndarray]:
        if not counter:
            counter.append(Counter(shared.value))
        return [np.concatenate([np.zeros(0, dtype=np.int64), *(counter[0].totals(t) for t in ta.slices(column))])]

    return report(df, key, text, "n_tokens long", measure)
