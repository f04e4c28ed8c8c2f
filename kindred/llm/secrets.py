"""Credentials in text: fixed patterns, and formats learned from what the patterns find.

Three patterns find labelled credentials. From a bounded sample of them, and of
other tokens, probabilistic automata learn what each kind looks like. Every token
as long as a labelled credential can be is then scored, and those far more likely
to be a credential than ordinary text are reported as well.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.llm import text_arrays as ta
from kindred.llm.automata import Automaton
from kindred.llm.batches import change, report, store

KINDS = ("assign", "access", "hex", "learned")
ASSIGN, ACCESS, HEX, LEARNED = range(4)
# Among the examples, the number of other tokens that are short; LEARNED is that of long ones.
SHORT = 4

ASSIGNMENT = re.compile(
    rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
MIN_ASSIGNED, MIN_ACCESS, MIN_HEX = 8, 16, 32

_UPPER_OR_DIGIT = ta.byte_table(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789")
_HEX_DIGIT = ta.byte_table(b"0123456789abcdef")
_SEPARATOR = ta.byte_table(b":=")
_TOKEN = ta.byte_table(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-")

# A token is scored from the least length of a labelled credential on.
MIN_TOKEN = MIN_ASSIGNED
# Ordinary tokens from this length on are learned apart: they are rare, and look unlike words.
LONG_TOKEN = 16
# Examples that each automaton learns from.
SAMPLE = 400
# How much likelier (as a natural logarithm) a learned format must be than ordinary text.
MIN_LOG_ODDS = 20.0


@dataclass
class Formats:
    """Automata of credential values and of other tokens."""

    secret: list[Automaton]
    ordinary: list[Automaton]

    def odds(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if not self.secret or not len(starts):
            return np.full(len(starts), -math.inf)
        # Most tokens are repeated words, which are scored once.
        hashes = ta.span_hashes(ta.prefix_sums(ta._BYTE_CODES[data]), starts, ends)
        _, first, same = np.unique(hashes, return_index=True, return_inverse=True)
        starts, ends = starts[first], ends[first]
        best = np.max([a.score(data, starts, ends) for a in self.secret], axis=0)
        # Without examples of other tokens, all bytes count as equally likely.
        even = -math.log(256) * (ends - starts + 1)
        other = np.max([a.score(data, starts, ends) for a in self.ordinary], axis=0) if self.ordinary else even
        return (best - other)[same]


@dataclass
class Spans:
    """Byte spans in a slice of texts, with the value inside each (the credential itself)."""

    kind: np.ndarray
    start: np.ndarray
    end: np.ndarray
    value: np.ndarray


def _pattern_spans(texts: ta.Texts) -> Spans:
    raw, found = texts.data.tobytes(), []
    separators = ta.sum_by_text(_SEPARATOR[texts.data], texts.offsets)
    for i in np.flatnonzero(separators).tolist():
        base, stop = int(texts.offsets[i]), int(texts.offsets[i + 1])
        for m in ASSIGNMENT.finditer(raw[base:stop]):
            if m.end(1) - m.start(1) >= MIN_ASSIGNED:
                found.append((ASSIGN, base + m.start(), base + m.end(), base + m.start(1)))
    upper = ta.find_runs(texts, _UPPER_OR_DIGIT)
    for i in np.flatnonzero(upper.ends - upper.starts >= MIN_ACCESS).tolist():
        stop = int(upper.ends[i])
        start = raw.find(b"AKIA", int(upper.starts[i]), stop)
        if start >= 0 and stop - start >= MIN_ACCESS:
            found.append((ACCESS, start, stop, start))
    digits = ta.find_runs(texts, _HEX_DIGIT)
    for i in np.flatnonzero(digits.ends - digits.starts >= MIN_HEX).tolist():
        found.append((HEX, int(digits.starts[i]), int(digits.ends[i]), int(digits.starts[i])))
    return Spans(*np.array(found, dtype=np.int64).reshape(-1, 4).T)


def _other_tokens(texts: ta.Texts, known: Spans, untouched: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Tokens that don't lie within one span of a pattern, or on request only those that no span touches."""
    tokens = ta.find_runs(texts, _TOKEN)
    long_enough = tokens.ends - tokens.starts >= MIN_TOKEN
    starts, ends = tokens.starts[long_enough], tokens.ends[long_enough]
    order = np.argsort(known.start)
    reach = np.concatenate([[0], np.maximum.accumulate(known.end[order])]) if len(order) else np.zeros(1, dtype=np.int64)
    if untouched:
        free = reach[np.searchsorted(known.start[order], ends)] <= starts
    else:
        free = reach[np.searchsorted(known.start[order], starts, side="right")] < ends
    return starts[free], ends[free]


def _all_spans(texts: ta.Texts, formats: Formats) -> tuple[np.ndarray, ...]:
    """Kind, start, end of all spans in order of start and kind."""
    known = _pattern_spans(texts)
    starts, ends = _other_tokens(texts, known)
    secret = formats.odds(texts.data, starts, ends) >= MIN_LOG_ODDS
    kind = np.concatenate([known.kind, np.full(int(secret.sum()), LEARNED)])
    start, end = np.concatenate([known.start, starts[secret]]), np.concatenate([known.end, ends[secret]])
    order = np.lexsort((kind, start))
    return kind[order], start[order], end[order]


def learn_formats(df: DataFrame, text: str = "text", sample: int = SAMPLE) -> Formats:
    """Learn credential formats from at most ``sample`` examples of each kind in all texts.

    The examples are the distinct values with the smallest hashes, so they do
    not depend on how the rows are divided. Tables without any credential give
    formats that match nothing.
    """

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: list[dict[int, bytes]] = [{} for _ in range(SHORT + 1)]
        for batch in batches:
            for texts in ta.slices(batch.column(0)):
                known = _pattern_spans(texts)
                starts, ends = _other_tokens(texts, known, untouched=True)
                kinds = np.concatenate([known.kind, np.where(ends - starts < LONG_TOKEN, SHORT, LEARNED)])
                starts, ends = np.concatenate([known.value, starts]), np.concatenate([known.end, ends])
                hashes = ta.span_hashes(ta.prefix_sums(ta._BYTE_CODES[texts.data]), starts, ends) >> np.uint64(1)
                for kind, seen in enumerate(least):
                    own = np.flatnonzero(kinds == kind)
                    smallest, first = np.unique(hashes[own], return_index=True)
                    for h, i in zip(smallest[:sample].tolist(), own[first[:sample]].tolist()):
                        seen[h] = texts.data[starts[i] : ends[i]].tobytes()
                    least[kind] = {h: seen[h] for h in heapq.nsmallest(sample, seen)}
        rows = [(kind, h, x[h]) for kind, x in enumerate(least) for h in heapq.nsmallest(sample, x)]
        names, types = ("kind", "hash", "value"), (pa.int32(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 3, types)], names)

    found = store(df.select(text).mapInArrow(examples, "kind int, hash long, value binary"), "credential-examples")
    automata = []
    for kind in range(SHORT + 1):
        rows = found.where(F.col("kind") == kind).select("hash", "value").distinct().orderBy("hash").limit(sample).collect()
        automata.append(Automaton([bytes(r.value) for r in rows]) if rows else None)
    return Formats(*([a for a in part if a] for part in (automata[:LEARNED], automata[LEARNED:])))


def find_secrets(df: DataFrame, formats: Formats, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``found``, the credentials in every row's text in order of their place.

    Each has its ``kind`` (one of ``KINDS``) and ``start`` and ``end`` in code
    points. Spans of different kinds may overlap. A null text has none; other
    columns are ignored; repeated rows are scanned one by one.
    """

    def measure(column: pa.Array) -> list[pa.Array]:
        rows = []
        for texts in ta.slices(column):
            kind, start, end = _all_spans(texts, formats)
            points = np.concatenate([[0], np.cumsum(ta.CODE_POINT_START[texts.data])])
            text_of = np.searchsorted(texts.offsets, start, side="right") - 1
            base = points[texts.offsets[text_of]]
            places = np.searchsorted(text_of, np.arange(len(texts) + 1))
            spans = [
                {"kind": KINDS[k], "start": a, "end": b}
                for k, a, b in zip(kind.tolist(), (points[start] - base).tolist(), (points[end] - base).tolist())
            ]
            rows += [spans[a:b] for a, b in zip(places.tolist(), places[1:].tolist())]
        span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        return [pa.array(rows, pa.list_(span))]

    return report(df, key, text, "found array<struct<kind:string,start:bigint,end:bigint>>", measure)


def mask_secrets(df: DataFrame, formats: Formats, text: str = "text", mask: str = "<secret>") -> DataFrame:
    """``df`` with each credential in ``text`` replaced by ``mask``; overlapping spans are replaced together.

    Null and empty texts stay as they are, and so do all other columns and repeated rows.
    """

    def edit(batch: pa.RecordBatch) -> pa.RecordBatch:
        place, column = batch.schema.get_field_index(text), batch.column(text)
        changed = {}
        for texts in ta.slices(column):
            _, start, end = _all_spans(texts, formats)
            text_of = np.searchsorted(texts.offsets, start, side="right") - 1
            for i in np.unique(text_of).tolist():
                own, pieces, upto = text_of == i, [], int(texts.offsets[i])
                for a, b in zip(start[own].tolist(), end[own].tolist()):
                    if a >= upto:
                        pieces += [texts.data[upto:a].tobytes(), mask.encode()]
                    upto = max(upto, b)
                pieces.append(texts.data[upto : texts.offsets[i + 1]].tobytes())
                changed[texts.first + i] = b"".join(pieces).decode()
        if not changed:
            return batch
        values = column.to_pylist()
        for i, value in changed.items():
            values[i] = value
        return batch.set_column(place, batch.schema.field(place), pa.array(values, column.type))

    return change(df, edit)
