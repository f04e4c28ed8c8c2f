"""Quality rules from repeated passages inside a document.

Each text's word suffixes are sorted; neighbours with a long common prefix are
occurrences of one maximal repeated passage. A text is rejected when such
passages cover too much of it or when a single one is too long.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kindred.llm import text_arrays as ta
from kindred.llm.batches import change, report
from kindred.llm.suffix_arrays import SuffixArray, symbols

SYMBOLS = ta.byte_table(b"#*$%&|<>")
IN_LINE = ~ta.byte_table(b"\n")

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, longest_repeat long, base_failed boolean, kept boolean"
)


@dataclass(frozen=True)
class Rules:
    """Limits on a text.

    A repeat counts from ``min_repeat`` words. Texts under ``min_words`` words
    fail, as do texts with over ``max_covered_percent`` of their words in
    repeats. ``max_repeat_percent`` limits the longest repeated passage as a
    share of the text; two copies of it cover twice as much. Short texts repeat
    a phrase by chance, so below twice ``min_repeat`` words the limit is
    ``max_phrase_percent``.
    """

    min_repeat: int = 8
    min_words: int = 20
    max_covered_percent: int = 30
    max_repeat_percent: int = 10
    max_phrase_percent: int = 20


def _repeated_lines(texts: ta.Texts, words: ta.Words, sums: np.ndarray) -> np.ndarray:
    """Per text, lines with a word that equal an earlier line."""
    lines = ta.find_runs(texts, IN_LINE)
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    text_of = lines.text_of[has_word]
    keys = ta.mix(ta.span_hashes(sums, lines.starts[has_word], lines.ends[has_word]) + text_of.astype(np.uint64))
    order = np.argsort(keys)
    again = order[1:][keys[order[1:]] == keys[order[:-1]]]
    return np.bincount(text_of[again], minlength=len(texts))


def _measure(texts: ta.Texts, rules: Rules) -> list[np.ndarray]:
    words = ta.find_runs(texts, ta.NOT_SPACE)
    sums = ta.prefix_sums(ta._BYTE_CODES[texts.data])
    text_of = words.text_of
    # The text's number is part of each symbol, so that only repeats within one text are found.
    hashes = ta.mix(ta.span_hashes(sums, words.starts, words.ends) + text_of.astype(np.uint64))
    repeats = SuffixArray(symbols(hashes), words.bounds[1:][text_of]).longest_repeats()
    long_enough = np.flatnonzero(repeats >= rules.min_repeat)
    in_repeat = ta.covered(long_enough, long_enough + repeats[long_enough], len(words))
    longest = np.zeros(len(texts), dtype=np.int64)
    np.maximum.at(longest, text_of[long_enough], repeats[long_enough])

    letters = ta.CODE_POINT_START & ta.NOT_SPACE
    n_words, n_repeat_words = words.counts, ta.sum_by_text(in_repeat, words.bounds)
    base_failed = (n_words < rules.min_words) | (100 * n_repeat_words > rules.max_covered_percent * n_words)
    longest_percent = np.where(longest < 2 * rules.min_repeat, rules.max_phrase_percent, rules.max_repeat_percent)
    return [
        n_words,
        ta.sum_by_text(letters[texts.data], texts.offsets),
        ta.sum_by_text(SYMBOLS[texts.data], texts.offsets),
        _repeated_lines(texts, words, sums),
        n_repeat_words,
        longest,
        base_failed,
        ~base_failed & (100 * longest <= longest_percent * n_words),
    ]


def measure(column: pa.Array, rules: Rules = Rules()) -> list[np.ndarray]:
    """The arrays named in ``MEASURES`` for a string column."""
    parts = [_measure(texts, rules) for texts in ta.slices(column)]
    return [np.concatenate(arrays) for arrays in zip(*parts)] or [np.zeros(0, dtype=np.int64)] * 6 + [np.zeros(0, dtype=bool)] * 2


def repetition_report(df: DataFrame, key: str = "doc_id", text: str = "text", rules: Rules = Rules()) -> DataFrame:
    """Measures and verdict of every row.

    Returns ``key`` and the fields of ``MEASURES``; other columns of ``df`` are
    ignored. A null, empty or blank text has no words and is not kept. Repeated
    rows are judged one by one, each giving the same result.
    """
    return report(df, key, text, MEASURES, lambda column: measure(column, rules))


def drop_repetitive(df: DataFrame, text: str = "text", rules: Rules = Rules()) -> DataFrame:
    """The rows of ``df`` whose text passes the rules, unchanged and without a shuffle."""
    return change(df, lambda batch: batch.filter(pa.array(measure(batch.column(text), rules)[-1])))
