"""Documents rearranged so that a model learns to fill in a middle part.

A text is cut into units, each a word with the white space before it. Two
random ranks among the units divide it into prefix, middle and suffix, which
are then put in another order with a marker before each.

The ranks are looked up in an indexable skip list. Its lowest lane links
every unit to the next, and each lane above skips ``FAN_OUT`` times as many.
A link carries how many units, code points and bytes it passes, so going down
from the top lane and adding up widths gives the place of any rank.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kindred.llm import text_arrays as ta

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# As they are; prefix, suffix, middle; suffix, prefix, middle.
PLAIN, PSM, SPM = "plain", "psm", "spm"

FAN_OUT = 8


@dataclass
class Lane:
    """One lane of the lists of many texts: links ``bounds[i]:bounds[i + 1]`` belong to text ``i``.

    ``widths`` has a row for each link: units, code points and bytes that it passes.
    """

    widths: np.ndarray
    bounds: np.ndarray


def build_lanes(widths: np.ndarray, bounds: np.ndarray) -> list[Lane]:
    """The lanes over units with the given widths, lowest first; the last has at most ``FAN_OUT`` links a text."""
    lanes = [Lane(widths, bounds)]
    while (counts := np.diff(lanes[-1].bounds)).max(initial=0) > FAN_OUT:
        below, links = lanes[-1], -(-counts // FAN_OUT)
        bounds = np.concatenate([[0], np.cumsum(links)])
        firsts = np.repeat(below.bounds[:-1], links) + ta.ragged_index(np.zeros_like(links), links) * FAN_OUT
        lanes.append(Lane(np.add.reduceat(below.widths, firsts, axis=0), bounds))
    return lanes


def find_ranks(lanes: list[Lane], ranks: np.ndarray) -> np.ndarray:
    """Units, code points and bytes before the unit of rank ``ranks[i]`` in each text ``i``."""
    passed = np.zeros((len(ranks), 3), dtype=np.int64)
    link = np.zeros(len(ranks), dtype=np.int64)  # within the text's part of the lane
    for lane in reversed(lanes):
        moving = np.arange(len(ranks))
        while len(moving):
            at = lane.bounds[moving] + link[moving]
            moving, at = (x[at < lane.bounds[moving + 1]] for x in (moving, at))
            further = passed[moving] + lane.widths[at]
            fits = further[:, 0] <= ranks[moving]
            moving = moving[fits]
            passed[moving] = further[fits]
            link[moving] += 1
        link *= FAN_OUT
    return passed


def find_units(texts: ta.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Widths of all units, and the bounds of each text's.

    White space at the end of a text is a unit of its own.
    """
    words = ta.find_runs(texts, ta.NOT_SPACE)
    first, last = texts.offsets[:-1], texts.offsets[1:]
    covered = first.copy()
    some = words.counts > 0
    covered[some] = words.ends[words.bounds[1:][some] - 1]
    ends = np.sort(np.concatenate([words.ends, last[covered < last]]))
    bounds = np.concatenate([[0], np.cumsum(words.counts + (covered < last))])
    points = np.concatenate([[0], np.cumsum(ta.CODE_POINT_START[texts.data])])
    # Units follow each other without gaps, also from one text to the next.
    starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    widths = np.stack([np.ones(len(ends), dtype=np.int64), points[ends] - points[starts], ends - starts], axis=1)
    return widths, bounds


def _draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32 for each key, the same in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"draw_{i}") for i in range(4)]


def _arrange(text: bytes, form: str, first: int, second: int) -> bytes:
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if form == PSM:
        return b"".join([PREFIX.encode(), prefix, SUFFIX.encode(), suffix, MIDDLE.encode(), middle])
    return b"".join([SUFFIX.encode(), suffix, PREFIX.encode(), prefix, MIDDLE.encode(), middle])


def rearrange(df: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 50, spm_percent: int = 80, seed: int = 42) -> DataFrame:
    """Each row's ``key``, its text as training ``output``, and how it was cut.

    ``percent`` of the texts are rearranged, ``spm_percent`` of those with the
    suffix in front. Cuts and forms depend only on ``seed`` and the key, so
    rows that repeat a key are treated alike. Empty texts, null ones, which count as
    empty, and texts that hold a marker stay as they are.

    Returns ``key``, ``units`` of the text, ``form``, ``prefix_chars`` and
    ``middle_chars`` in code points (null where the form is plain) and ``output``.
    Other columns are dropped.
    """
    fields = T.StructType([
        T.StructField(key, df.schema[key].dataType),
        *T._parse_datatype_string("units long, form string, prefix_chars long, middle_chars long, output string").fields,
    ])

    def rows(batches):
        for batch in batches:
            for texts in ta.slices(batch.column(1)):
                draws = np.stack([
                    batch.column(2 + i).slice(texts.first, len(texts)).to_numpy(zero_copy_only=False) for i in range(4)
                ])
                widths, bounds = find_units(texts)
                lanes, units = build_lanes(widths, bounds), np.diff(bounds)
                ranks = np.sort(draws[:2] % (units + 1), axis=0)
                (_, prefix, cut_a), (_, both, cut_b) = (find_ranks(lanes, r).T for r in ranks)
                raw = texts.data.tobytes()
                forms, outputs = [], []
                for i, (a, b) in enumerate(zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())):
                    own = raw[a:b]
                    marked = any(m.encode() in own for m in (PREFIX, SUFFIX, MIDDLE))
                    if not own or marked or draws[2, i] % 100 >= percent:
                        forms.append(PLAIN)
                        outputs.append(own)
                    else:
                        forms.append(SPM if draws[3, i] % 100 < spm_percent else PSM)
                        outputs.append(_arrange(own, forms[-1], cut_a[i], cut_b[i]))
                plain = np.array([form == PLAIN for form in forms])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)), pa.array(units), pa.array(forms),
                     pa.array(prefix, mask=plain), pa.array(both - prefix, mask=plain),
                     pa.array(outputs, pa.binary()).cast(pa.string())],
                    fields.names,
                )

    return df.select(key, text, *_draws(F.col(key), seed)).mapInArrow(rows, fields)


def restored(output: Column | str = "output", form: Column | str = "form") -> Column:
    """The text as it was before :func:`rearrange`."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(form == PSM, F.concat(part[1], part[3], part[2]))
        .when(form == SPM, F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )
