"""Licences of files: notices found by TF-IDF similarity, and inherited from licence files above.

Everything here is built-in DataFrame functions. Every licence file, and every
comment that a file begins with, is compared with all templates as a sparse TF-IDF
vector. So reworded licences are recognised too. Within longer texts, licences and headers
are found by the phrases that they start with, and as many words as the
template has are compared from there on. Short notices are compared line by line. A
file without a notice of its own takes the licence of the nearest directory above
it that has a licence file.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from collections.abc import Mapping
from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kindred.llm.batches import store

# Usual notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0-only": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}

# Whole licences, one file for each SPDX identifier.
TEXTS = Path(__file__).with_name("license_texts")

_GNU_HEADER = "free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; "
_LATER = "either version {} of the License, or (at your option) any later version."
_CC_OPENING = (
    "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this "
    'Creative Commons {} 4.0 International Public License ("Public License"). To the extent this Public License may be '
    "interpreted as a contract, You are granted the Licensed Rights in consideration of Your acceptance of these terms and conditions"
)

# Headers of source files and openings of licences, by SPDX identifier.
HEADERS = (
    ("Apache-2.0", """under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
        the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
        "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""),
    ("MPL-2.0", """subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this
        file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("BSD-3-Clause", "is governed by a BSD-style license that can be found in the LICENSE file."),
    ("MIT", "licensed under the MIT License - see the LICENSE file for details."),
    ("GPL-2.0-only", _GNU_HEADER.format("General Public License") + "version 2 of the License."),
    ("GPL-2.0-or-later", _GNU_HEADER.format("General Public License") + _LATER.format("2")),
    ("GPL-3.0-only", _GNU_HEADER.format("General Public License") + "version 3 of the License."),
    ("GPL-3.0-or-later", _GNU_HEADER.format("General Public License") + _LATER.format("3")),
    ("LGPL-2.0-or-later", _GNU_HEADER.format("Library General Public License") + _LATER.format("2")),
    ("LGPL-2.1-only", _GNU_HEADER.format("Lesser General Public License") + "version 2.1 of the License."),
    ("LGPL-2.1-or-later", _GNU_HEADER.format("Lesser General Public License") + _LATER.format("2.1")),
    ("LGPL-3.0-only", _GNU_HEADER.format("Lesser General Public License") + "version 3 of the License."),
    ("LGPL-3.0-or-later", _GNU_HEADER.format("Lesser General Public License") + _LATER.format("3")),
    ("AGPL-3.0-only", _GNU_HEADER.format("Affero General Public License") + "version 3 of the License."),
    ("AGPL-3.0-or-later", _GNU_HEADER.format("Affero General Public License") + _LATER.format("3")),
    ("AGPL-3.0-only", """permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed.
        Preamble The GNU Affero General Public License is a free, copyleft license for software and other kinds of works,
        specifically designed to ensure cooperation with the community in the case of network server software."""),
    ("CC-BY-4.0", _CC_OPENING.format("Attribution")),
    ("CC-BY-SA-4.0", _CC_OPENING.format("Attribution-ShareAlike")),
    ("CC-BY-ND-4.0", _CC_OPENING.format("Attribution-NoDerivatives")),
    ("CC-BY-NC-4.0", _CC_OPENING.format("Attribution-NonCommercial")),
    ("CC-BY-NC-SA-4.0", _CC_OPENING.format("Attribution-NonCommercial-ShareAlike")),
    ("CC-BY-NC-ND-4.0", _CC_OPENING.format("Attribution-NonCommercial-NoDerivatives")),
)

# Every template has one of these phrases. Wherever a text has it too, it is compared from there on.
STARTS = (
    "permission is hereby granted free of charge to any person obtaining a copy",
    "redistribution and use in source and binary forms with or without modification",
    "for any purpose with or without fee is hereby granted",
    "terms and conditions for use reproduction and distribution",
    "permitted to copy and distribute verbatim copies of this license document",
    "contributor means each individual or legal entity",
    "the laws of most jurisdictions throughout the world automatically confer exclusive copyright",
    "by exercising the licensed rights defined below you accept and agree",
    "under the apache license version 2 0 the license",
    "subject to the terms of the mozilla public license v 2 0",
    "is governed by a bsd style license",
    "licensed under the mit license",
    "free software you can redistribute it and or modify it under the terms of",
)

_ID = r"\(*[A-Za-z0-9][A-Za-z0-9.+:-]*\)*"
SPDX_TAG = rf"SPDX-License-Identifier:[ \t]*({_ID}(?: +(?:AND|OR|WITH) +{_ID})*)"

# A line of a comment; one that only separates paragraphs; and comments that have an end mark.
COMMENT_LINE = r"^\s*(#|//|/?\*|--|;|%|$)"
PARAGRAPH_END = r"\n[ \t]*(?:#+|//+|\*|--|;+|%+)?[ \t]*(?=\n)"
COMMENT_MARKS = (("/*", "*/"), ("<!--", "-->"), ('"""', '"""'))

LICENSE_FILE = r"(?i)^(licen[sc]e|copying|notice)([.-][^/]*)?$"
NOT_WORD = r"[^a-z0-9]+"
AFTER_ALL_PLACES = 2**31 - 1
# Words of a template that whole texts are compared with. Shorter ones differ by little more than a name.
LEAST_WHOLE = 20


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), NOT_WORD), lambda w: w != "")


def _template_words(notices: Mapping[str, str]) -> dict[str, Counter]:
    return {name: Counter(w for w in re.split(NOT_WORD, text.lower()) if w) for name, text in notices.items()}


def _rare_words(vectors: dict[str, dict[str, float]], min_cosine: float) -> list[str]:
    """Words of which a text must have one to reach ``min_cosine`` with any template.

    The words left out of a template weigh too little together.
    """
    needed = set()
    for weights in vectors.values():
        left = sum(w * w for w in weights.values())
        limit = min_cosine**2 * left
        for word in sorted(weights, key=lambda w: (-weights[w], w)):
            if left < limit:
                break
            needed.add(word)
            left -= weights[word] ** 2
    return sorted(needed)


def _plain(text: str) -> str:
    return f" {' '.join(w for w in re.split(NOT_WORD, text.lower()) if w)} "


def long_texts() -> list[tuple[str, str]]:
    """``(license, text)`` of every whole licence and header."""
    return [(f.name.removesuffix(".txt"), f.read_text()) for f in sorted(TEXTS.glob("*.txt"))] + list(HEADERS)


def _long_templates() -> list[tuple[str, str, list[str]]]:
    """``(license, start, words after it)`` of :func:`long_texts`."""
    found = []
    for name, text in long_texts():
        plain = _plain(text)
        start = min((s for s in STARTS if f" {s} " in plain), key=plain.index)
        found.append((name, start, plain.split(f" {start} ")[1].split()))
    return found


def _template_vectors(spark: SparkSession, templates: list[list[str]]) -> tuple[DataFrame, float]:
    """``(word, idf, weights)`` with a word's weight in each template, by number, and the idf of all other words.

    Document frequencies are counted over the templates, so that headers which every file has do not lose weight.
    """
    frequency = Counter(word for words in templates for word in set(words))
    idf = {word: math.log((1 + len(templates)) / (1 + n)) + 1 for word, n in frequency.items()}
    by_word: dict[str, dict[str, float]] = {word: {} for word in idf}
    for i, words in enumerate(templates):
        weights = {word: n * idf[word] for word, n in Counter(words).items()}
        length = math.sqrt(sum(w * w for w in weights.values()))
        for word, weight in weights.items():
            by_word[word][str(i)] = weight / length
    table = json.dumps([{"word": word, "idf": idf[word], "weights": weights} for word, weights in by_word.items()])
    rows = F.inline(F.from_json(F.lit(table), "array<struct<word:string,idf:double,weights:map<string,double>>>"))
    return spark.range(1).select(rows), math.log(1 + len(templates)) + 1


def _opening_comment(text: Column) -> Column:
    """The comment that a text begins with, or an empty string."""
    lines = F.split(text, "\n")
    other = F.array_position(F.transform(lines, lambda line: line.rlike(COMMENT_LINE)), False)
    comment = F.when(text.rlike(COMMENT_LINE), F.array_join(F.when(other > 0, F.slice(lines, 1, (other - 1).cast("int"))).otherwise(lines), "\n"))
    begin = F.ltrim(text)
    for mark, end in COMMENT_MARKS:
        closed = F.substring_index(F.substring(begin, F.lit(len(mark) + 1), F.length(begin)), end, 1)
        comment = F.when(F.startswith(begin, F.lit(mark)), closed).otherwise(comment)
    return F.coalesce(comment, F.lit(""))


def _whole_notices(texts: DataFrame, min_cosine: float) -> DataFrame:
    """``(path, license, cosine, place)`` of licence files and opening comments that are like a template as a whole.

    A comment's paragraphs are compared one by one as well. All these count after
    what is found by its first words.
    """
    templates = [(name, words) for name, text in long_texts() if len(words := _plain(text).split()) >= LEAST_WHOLE]
    vectors, unseen = _template_vectors(texts.sparkSession, [words for _, words in templates])
    is_license = F.coalesce(F.element_at(F.split("path", "/"), -1).rlike(LICENSE_FILE), F.lit(False))
    comment = _opening_comment(F.col("text"))
    units = texts.select("path", F.when(is_license, F.col("text")).otherwise(comment).alias("unit")).where("unit != ''")
    parts = F.array_distinct(F.concat(F.array("unit"), F.split("unit", PARAGRAPH_END)))
    words = units.select("path", F.explode(parts).alias("unit")).select(
        "path", F.xxhash64("unit").alias("part"), F.explode(_words(F.col("unit"))).alias("word")
    ).groupBy("path", "part", "word").count()
    weight = F.col("count") * F.coalesce("idf", F.lit(unseen))
    dots = [
        F.struct(F.sum(weight * F.coalesce(F.col("weights")[str(i)], F.lit(0.0))).alias("dot"), F.lit(name).alias("license"))
        for i, (name, _) in enumerate(templates)
    ]
    best = words.join(F.broadcast(vectors), "word", "left").groupBy("path", "part").agg(
        F.array_max(F.array(*dots)).alias("best"), F.sqrt(F.sum(weight * weight)).alias("length")
    )
    cosine = F.col("best.dot") / F.col("length")
    return best.select("path", "best.license", cosine.alias("cosine"), F.lit(AFTER_ALL_PLACES).alias("place")).where(cosine >= min_cosine)


def _long_notices(texts: DataFrame, min_cosine: float) -> DataFrame:
    """``(path, license, cosine, place)`` of the licence texts and headers that begin anywhere in ``texts``."""
    templates = _long_templates()
    vectors, unseen = _template_vectors(texts.sparkSession, [words for *_, words in templates])
    starts = F.array(*(
        F.struct(
            F.lit(f" {start} ").alias("phrase"),
            F.array(*(
                F.struct(F.lit(str(i)).alias("template"), F.lit(name).alias("license"), F.lit(len(words)).alias("size"))
                for i, (name, own, words) in enumerate(templates) if own == start
            )).alias("templates"),
        )
        for start in STARTS
    ))
    # The longest word of each phrase rules most texts out before they are split into words.
    hints = sorted({max(start.split(), key=len) for start in STARTS})
    lower = F.lower("text")
    hinted = texts.where(reduce(Column.__or__, (lower.contains(word) for word in hints)))
    plain = hinted.select("path", F.concat(F.lit(" "), F.regexp_replace(lower, NOT_WORD, " "), F.lit(" ")).alias("plain"))
    begun = plain.select("path", "plain", F.explode(F.filter(starts, lambda s: F.contains("plain", s["phrase"]))).alias("start"))
    after = F.filter(F.split("plain", F.col("start.phrase")), lambda _, i: i > 0)
    windows = begun.select("path", F.instr("plain", F.col("start.phrase")).alias("place"), "start.templates", F.explode(after).alias("after"))
    windows = windows.select("path", "place", F.xxhash64("after").alias("part"), _words(F.col("after")).alias("after"), F.inline("templates"))
    key = ["path", "place", "part", "template", "license"]
    words = windows.select(*key, F.explode(F.slice("after", F.lit(1), F.col("size"))).alias("word")).groupBy(*key, "word").count()
    weight = F.col("count") * F.coalesce("idf", F.lit(unseen))
    dot = F.sum(weight * F.coalesce(F.col("weights")[F.col("template")], F.lit(0.0)))
    scores = words.join(F.broadcast(vectors), "word", "left").groupBy(*key).agg((dot / F.sqrt(F.sum(weight * weight))).alias("cosine"))
    return scores.where(F.col("cosine") >= min_cosine).select("path", "license", "cosine", "place")


def license_notices(
    files: DataFrame, path: str = "path", text: str = "text", notices: Mapping[str, str] = NOTICES, min_cosine: float = 0.8
) -> DataFrame:
    """``(path, license, cosine)`` of every path whose text has a notice.

    An SPDX tag counts before licence texts and headers found by their first words,
    these before licence files and comments that are like a template as a whole, and all of
    them before the short ``notices``. Of several texts or headers the first one in the file
    counts, of several short notices the most similar one. For these, document
    frequencies are counted over all ``files``, and a word that no notice has
    weighs as much as one seen in a single file.
    """
    counts = _template_words(notices)
    vocabulary = sorted(set().union(*counts.values()))
    known = F.array(*map(F.lit, vocabulary))
    texts = files.select(F.col(path).alias("path"), F.col(text).alias("text")).where("text IS NOT NULL")
    seen = texts.select(F.explode(F.array_intersect(F.split(F.lower("text"), NOT_WORD), known)).alias("word")).groupBy("word").count()
    frequency = {row["word"]: row["count"] for row in seen.collect()}  # at most one row for each word of the notices
    total = texts.count()
    idf = {word: math.log((1 + total) / (1 + frequency.get(word, 0))) + 1 for word in vocabulary}
    unseen = math.log((1 + total) / 2) + 1
    vectors = {name: {word: n * idf[word] for word, n in words.items()} for name, words in counts.items()}

    rare = F.array(*map(F.lit, _rare_words(vectors, min_cosine)))
    is_license = F.coalesce(F.element_at(F.split("path", "/"), -1).rlike(LICENSE_FILE), F.lit(False))
    by_line = F.split("text", "\n")
    parts = F.when(is_license, F.concat(F.array("text"), by_line)).otherwise(by_line)
    lines = texts.select("path", F.explode(parts).alias("line")).withColumn("words", F.split(F.lower("line"), NOT_WORD))
    # A line goes on as its hash. One that a path repeats counts double in all words, which leaves the cosine as it is.
    lines = lines.where(F.arrays_overlap("words", rare)).select("path", F.xxhash64("line").alias("part"), _words(F.col("line")).alias("words"))

    weight = F.create_map(*(x for word, value in idf.items() for x in (F.lit(word), F.lit(value))))
    words = lines.select("path", "part", F.explode("words").alias("word")).groupBy("path", "part", "word").count()
    words = words.withColumn("weight", F.col("count") * F.coalesce(weight[F.col("word")], F.lit(unseen)))
    scores = []
    for name, vector in vectors.items():
        template = F.create_map(*(x for word, value in vector.items() for x in (F.lit(word), F.lit(value))))
        length = math.sqrt(sum(w * w for w in vector.values()))
        dot = F.sum(F.col("weight") * F.coalesce(template[F.col("word")], F.lit(0.0)))
        scores.append(F.struct((dot / length / F.sqrt(F.sum(F.col("weight") ** 2))).alias("cosine"), F.lit(name).alias("license")))
    best = words.groupBy("path", "part").agg(F.array_max(F.array(*scores)).alias("best")).where(F.col("best.cosine") >= min_cosine)
    short = best.select("path", "best.license", "best.cosine", F.lit(None).cast("int").alias("place"))
    tags = texts.where(F.contains("text", F.lit("SPDX-License-Identifier:"))).select(
        "path", F.regexp_extract("text", SPDX_TAG, 1).alias("license"), F.lit(1.0).alias("cosine"), F.lit(0).alias("place")
    ).where("license != ''")
    found = short.union(_long_notices(texts, min_cosine)).union(_whole_notices(texts, min_cosine)).union(tags)
    # Nulls are the least, so that short notices come last.
    first = F.max(F.struct(-F.col("place"), "cosine", "license")).alias("first")
    return found.groupBy("path").agg(first).select("path", "first.license", "first.cosine")


def file_licenses(
    files: DataFrame, path: str = "path", text: str = "text", notices: Mapping[str, str] = NOTICES, min_cosine: float = 0.8
) -> DataFrame:
    """The licence of every path: ``(path, license, cosine, inherited_from)``.

    ``license`` comes from the file's own notice or else from the licence file
    in the nearest directory at or above the file's; ``inherited_from`` is that
    directory, empty for the top one. Both are null where there is none. Where
    a directory has several licence files, the most similar notice counts. Rows
    that repeat a path are one file; a null path can only have its own notice.
    Null and empty texts have none. Other columns are ignored.
    """
    own = store(license_notices(files, path, text, notices, min_cosine), "notices")
    parts = F.split("path", "/")
    directory = F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/")
    granted = (
        own.where(F.element_at(parts, -1).rlike(LICENSE_FILE)).withColumn("above", directory)
        .groupBy("above").agg(F.max(F.struct("cosine", "license")).alias("granted"))
    )
    paths = files.select(F.col(path).alias("path")).distinct().withColumn("directory", directory)
    steps = F.split("directory", "/")
    # The top directory, then each step down.
    above = F.concat(F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/")))
    nearest = (
        paths.select("directory").where("directory IS NOT NULL").distinct().withColumn("above", F.explode(above))
        .join(granted, "above").groupBy("directory")
        .agg(F.max_by(F.struct("above", "granted.license"), F.length("above")).alias("nearest"))
    )
    found = own.select(F.col("path").alias("own_path"), F.col("license").alias("own_license"), "cosine")
    return (
        paths.join(nearest, "directory", "left").join(found, F.col("path").eqNullSafe(F.col("own_path")), "left")
        .select(
            F.col("path").alias(path), F.coalesce("own_license", "nearest.license").alias("license"), "cosine",
            F.when(F.col("own_license").isNull(), F.col("nearest.above")).alias("inherited_from"),
        )
    )
