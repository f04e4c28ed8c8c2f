"""Text operators against plain versions of the same rules, on small rows built here.

Credentials, repeated lines and damaged archives in these rows are made up.
"""

import base64
import hashlib
import math
import os
import random
import re
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard
from pyspark.sql import functions as F

from kindred.llm import (
    components, contamination, licenses, packing, repetition, secrets, shared_passages, simhash, token_counts,
    url_templates, warc,
)
from kindred.llm.url_templates import Rule

WORD = r"[^\x20\x09-\x0D]+"


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    passage, line = prose(rng, 50), prose(rng, 12)
    base = prose(rng, 200)
    made = [None, "", "  \n\t", "one", "one two", "\n".join([line] * 9), "x " * 400, "x " * 41, prose(rng, 60_000)]
    made += [base, base, base.replace(" a ", " b ", 1), base + " end", base.upper()]
    made += [prose(rng, 40) + " " + passage + "\n" + prose(rng, rng.randint(0, 60)) for _ in range(12)]
    made += [passage + passage, prose(rng, 30) + "\n" + line + "\n" + line, "😀 é\x0b#$ " * 30]
    return made + [prose(rng, rng.randint(1, 120)) for _ in range(60)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with columns that are named like those the operators add."""
    rows = [(i, t, "kept", i % 3, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, chunk int, fingerprint string").repartition(3).persist()


def words(text):
    return re.findall(WORD, text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def covered(tokens, size, wanted):
    """Positions in windows for which ``wanted`` holds."""
    return {k for i in range(len(tokens) - size + 1) if wanted(tuple(tokens[i : i + size])) for k in range(i, i + size)}


def test_repetition(docs, texts):
    got = {r.doc_id: r for r in repetition.repetition_report(docs).collect()}
    for i, text in enumerate(texts):
        own = words(text)
        seen = Counter(tuple(own[k : k + 8]) for k in range(len(own) - 7))
        repeated = len(covered(own, 8, lambda w: seen[w] > 1))
        lines = [x for x in (text or "").split("\n") if words(x)]
        r = got[i]
        failed = len(own) < 20 or 100 * repeated > 30 * len(own)
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")))
        assert (r.n_dup_lines, r.n_repeat_words, r.base_failed) == (len(lines) - len(set(lines)), repeated, failed)
        assert not (failed and r.kept)
    assert got[6].longest_repeat == 399
    kept = repetition.drop_repetitive(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.kept}


def test_long_passage_pasted_twice():
    """Too little of the text for the limit on all repeats together."""
    own = [f"w{i}" for i in range(4300)]
    pasted, phrase = " ".join(own + own[:700]), " ".join(own[:80] + own[:10])
    *_, longest, base_failed, kept = repetition.measure(pa.array([pasted, phrase, " ".join(own)]))
    assert longest.tolist() == [700, 10, 0] and not base_failed.any() and kept.tolist() == [False, True, True]


def fingerprint(text):
    own = words(lower(text))
    hashes = [xxhash.xxh64_intdigest(" ".join(own[i : i + 3]).encode(), 42) for i in range(max(1, len(own) - 2))] if own else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(n, pairs):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return [find(i) for i in range(n)]


def test_near_duplicates(docs, texts):
    codes = [fingerprint(t) for t in texts]
    close = [(i, j) for i in range(len(codes)) for j in range(i) if (codes[i] ^ codes[j]).bit_count() <= 2]
    want = roots(len(codes), close)
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert {i: (r.fingerprint % 2**64, r.component) for i, r in got.items()} == dict(enumerate(zip(codes, want)))
    assert {r.doc_id for r in simhash.drop_near_duplicates(docs).collect()} == set(want)


def test_crowded_fingerprint_nodes(spark):
    rng = random.Random(5)
    codes = {sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(900)}
    codes = sorted(codes | {rng.getrandbits(64) for _ in range(50)})
    rows = [(int(np.uint64(c).astype(np.int64)), i) for i, c in enumerate(codes)]
    found = simhash.links(spark.createDataFrame(rows, "code long, item long"), 2, node_size=40)
    close = [(i, j) for i in range(len(codes)) for j in range(i) if (codes[i] ^ codes[j]).bit_count() <= 2]
    want = roots(len(codes), close)
    named = {r.node: r.component for r in components.components(found, "a", "b").collect()}
    assert [named.get(i, i) for i in range(len(codes))] == want


def test_shared_passages(docs, texts):
    all_words = [words(t) for t in texts]
    seen = Counter(tuple(w[i : i + 35]) for w in all_words for i in range(len(w) - 34))
    got = {r.doc_id: r for r in shared_passages.remove_shared_passages(docs).collect()}
    assert len(got) == len(texts)
    for i, own in enumerate(all_words):
        gone = covered(own, 35, lambda w: seen[w] > 1)
        kept = " ".join(w for k, w in enumerate(own) if k not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].kept) == (len(own), len(gone), kept)


def test_contamination(spark, docs, texts, monkeypatch):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    items = [None, "", "One, TWO", " ".join(words(texts[20])[:70]), " ".join(words(texts[9])[5:20]), "x " * 30, "one two"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    windows = defaultdict(set)
    for i, item in enumerate(items):
        own = re.findall(pattern, lower(item))
        size = min(13, len(own))
        for k in range(len(own) - size + 1 if own else 0):
            windows[tuple(own[k : k + size])].add(str(i))
    for block_bytes in (contamination.BLOCK_BYTES, 200):
        monkeypatch.setattr(contamination, "BLOCK_BYTES", block_bytes)
        got = {r.doc_id: r for r in contamination.contamination(docs, benchmark).collect()}
        for i, text in enumerate(texts):
            own = re.findall(pattern, lower(text))
            hit = set().union(*(covered(own, size, windows.__contains__) for size in {len(w) for w in windows}))
            found = set().union(*(v for w, v in windows.items() if covered(own, len(w), w.__eq__)))
            assert (got[i].n_words, got[i].n_hit, set(got[i]["items"])) == (len(own), len(hit), found)
            assert got[i].contaminated == (len(hit) > 0 and 20 * len(hit) >= len(own))


def test_secrets(spark):
    rng = random.Random(7)

    def key(n, letters="0123456789abcdef"):
        return "".join(rng.choice(letters) for _ in range(n))

    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    rows = [f"é {prose(rng, 5)} token = \"{key(40)}\" and AKIA{key(16, upper)} {prose(rng, 3)}" for _ in range(150)]
    rows += [f"{prose(rng, 4)} {''.join(rng.choice('etaoinshr') for _ in range(18))}" for _ in range(150)]
    plain = len(rows)
    rows += [None, "", "password: short", "secret=token=abcdefgh x", "API_KEY := 12345678", f"{key(33)}{key(3, 'GHIJ')}", f"loose {key(24)} here"]
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    formats = secrets.learn_formats(df)
    got = {r.doc_id: [tuple(s) for s in r.found] for r in secrets.find_secrets(df, formats).collect()}
    for i, text in enumerate(rows):
        want = [("assign", m.start(), m.end()) for m in re.finditer(secrets.ASSIGNMENT.pattern.decode(), text or "", re.ASCII) if len(m[1]) >= 8]
        want += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 16]
        want += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 32]
        assert [s for s in got[i] if s[0] != "learned"] == sorted(want, key=lambda s: (s[1], secrets.KINDS.index(s[0])))
        # Every token of a labelled value's least length is scored on its own, if it isn't found as a whole already.
        learned = []
        for m in re.finditer("[A-Za-z0-9+/_=-]{8,}", text or ""):
            token = np.frombuffer(m[0].encode(), dtype=np.uint8)
            odds = formats.odds(token, np.array([0]), np.array([len(token)]))[0]
            if odds >= secrets.MIN_LOG_ODDS and not any(a <= m.start() and m.end() <= b for _, a, b in want):
                learned.append(("learned", m.start(), m.end()))
        assert [s for s in got[i] if s[0] == "learned"] == learned
        assert bool(learned) == (i >= len(rows) - 2)
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(df, formats).collect()}
    assert masked[plain] is None and masked[len(rows) - 1] == "loose <secret> here" and masked[0].count("<secret>") == 2
    nothing = secrets.learn_formats(df.where("doc_id < 0"))
    assert secrets.find_secrets(df.where("doc_id < 0"), nothing).count() == 0


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def test_packing(docs, texts, tokenizer_dir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as file:
        found = packing.pack_documents(docs, file.read(), length=256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(-(-len(ids) // 256))) and sum(r.length for r in own) == len(ids)
        for r in own:
            assert r.length == 256 or r.piece == 0
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())
    for own in sequences.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [o for o, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(sequences) <= 1.02 * sum(r.length for r in found) / 256 + 1


def test_packing_in_rounds(spark):
    rng = random.Random(2)
    sizes = [rng.choice([3, 40, 90, 130, 200]) for _ in range(3000)]
    rows = spark.createDataFrame([(i, n) for i, n in enumerate(sizes)], "doc_id long, length long")
    found = packing.pack(rows, 256, group_items=200).groupBy("sequence_id").agg(F.sum("length").alias("n"), F.count("*")).collect()
    assert sum(r.n for r in found) == sum(sizes) and max(r.n for r in found) <= 256
    assert len(found) <= 1.05 * (packing.best_fit(np.array(sizes), 256)[0].max() + 1)


def test_token_counts(docs, texts):
    from tokenizers import Tokenizer, models

    pieces = ["<unk>", *(f"<0x{i:02X}>" for i in range(256)), "▁", "a", "b", "ab", "▁a", "bc", "cd", "abc", "▁▁", "é", "dé"]
    scores = [0.0, *[-6.0] * 256, *(-float(i % 4 + 1) for i in range(len(pieces) - 257))]
    tokenizer = Tokenizer(models.Unigram(list(zip(pieces, scores)), unk_id=0, byte_fallback=True))
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, token_counts.Vocabulary(tuple(pieces), tuple(scores))).collect()}
    for i, text in enumerate(texts):
        assert got[i] == (len(tokenizer.encode("▁" + text.replace(" ", "▁")).ids) if text else 0), text


def test_url_templates(spark):
    rules = [Rule("allow", "org", "/"), Rule("block", "a.org", "/x/"), Rule("block", "com", "/spam/1")]
    urls = [None, "", "no-scheme", "HTTP://A.org/x/1?q", "http://b.A.ORG/x", "http://xa.org/x/2#f", "http://é.org", "x://com"]
    urls += [f"http://shop.com/spam/{i}/item" for i in range(1000, 3000)] + [f"http://shop.com/news/{i}" for i in range(400)]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_templates.judge_urls(rows, rules).collect()}
    assert len(got) == len(urls)
    want = [("", "", None), ("", "", None), ("", "", None), ("a.org", "/x/1", "a.org/x/"), ("b.a.org", "/x", "org/"),
            ("xa.org", "/x/2", "org/"), ("é.org", "", None), ("com", "", None)]
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(8)] == want
    # Half of the judged-by-rule template is blocked by rule; the rest follows it, and other branches do not.
    assert all(got[i].verdict == "block" for i in range(8, 1008)) and all(got[i].verdict == "allow" for i in range(2008, 2408))


def test_url_templates_learn_from_rules(spark):
    """Held-out accuracy: rules judge some hosts' pages, the template judges the others of the same branch."""
    rules = [Rule("block", "com", f"/bad/{d}") for d in range(1, 9)] + [Rule("allow", "com", f"/good/{d}") for d in range(1, 9)]
    urls = [(i, f"http://h.com/{'bad' if i % 2 else 'good'}/{i * 7919 % 100003}") for i in range(4000)]
    found = url_templates.judge_urls(spark.createDataFrame(urls, "page_id long, url string"), rules).where("rule IS NULL").collect()
    assert len(found) > 300 and all((r.verdict == "block") == (r.page_id % 2 == 1) for r in found)


def url_verdicts(spark, rules, paths):
    """Verdicts by path of pages on one host."""
    rows = spark.createDataFrame([(i, f"http://h.com{path}") for i, path in enumerate(paths)], "page_id long, url string")
    return {r.path: r.verdict for r in url_templates.judge_urls(rows, rules).collect()}


def test_unjudged_url_branch_is_not_blocked_with_its_sibling(spark):
    got = url_verdicts(spark, [Rule("block", "com", "/de/")], [f"/de/{i}" for i in range(30)] + [f"/en/{i}" for i in range(100)])
    assert all((verdict == "block") == path.startswith("/de/") for path, verdict in got.items())


def test_many_url_branches_on_a_large_host(spark):
    """Rules judge half of each branch; the other half follows its own branch, not the 59 others."""
    rules = [Rule("allow" if n % 2 else "block", "com", f"/b{n}/1") for n in range(60)]
    got = url_verdicts(spark, rules, [f"/b{n}/{half}{i:02}" for n in range(60) for half in (1, 2) for i in range(50)])
    assert len(got) == 6000 and all((verdict == "allow") == bool(int(path.split("/")[1][1:]) % 2) for path, verdict in got.items())


def test_url_branches_far_down_the_path(spark):
    rules = [Rule("block", "com", "/blog/2024/05/spam/1"), Rule("allow", "com", "/blog/2024/05/news/1")]
    paths = [f"/blog/2024/05/{kind}/{half}{i:02}/a/b" for kind in ("spam", "news") for half in (1, 2) for i in range(40)]
    got = url_verdicts(spark, rules, paths + ["/blog/2024", "/blog/2024/05/"])
    assert len(got) == 162 and all((verdict == "block") == ("/spam/" in path) for path, verdict in got.items())


def test_warc_round_trip(spark, scratch_dir):
    bodies = [None, "", "short", "short", "é" * 60, "é" * 60, "é" * 60, "x" * 300_000] + [f"<p>{i} {'text ' * 40}" for i in range(200)]
    pages = spark.createDataFrame([(i, None if i % 5 == 0 else f"http://a/{i}\r\nX: y", b) for i, b in enumerate(bodies)],
                                  "page_id long, url string, html string")
    path = os.path.join(scratch_dir, "archives")
    warc.write_archives(pages, path)
    got = {int(r.key): r for r in warc.read_archives(spark, path).collect()}
    assert len(got) == len(bodies)
    for i, body in enumerate(bodies):
        payload = (body or "").encode()
        first = 4 if i in (5, 6) else None
        r = got[i]
        assert (r.payload_bytes, r.payload_digest, r.problem) == (len(payload), hashlib.sha256(payload).hexdigest(), None)
        assert (r.record_type, r.refers_to) == (("revisit", "4") if first else ("response", None))
        assert r.payload == (None if first else payload)


def test_damaged_archives():
    records = [warc._record(str(i), "u", b"p" * i, hashlib.sha256(b"p" * i).hexdigest(), None, "1970-01-01T00:00:00Z") for i in range(90)]
    whole = warc.build_archive(records)
    assert [r["key"] for r in warc.parse_archive(whole)] == [str(i) for i in range(90)]
    cut = list(warc.parse_archive(whole[:-5]))
    assert len(cut) == 90 and "ends within" in cut[-1]["problem"]
    wrong = warc.build_archive([records[0], records[1].replace(b"Content-Length: ", b"Content-Length: 9", 1), records[2]])
    assert [bool(r["problem"]) for r in warc.parse_archive(wrong)] == [False, True, False]


def test_archives_of_other_writers():
    def record(kind, number, block, **headers):
        lines = [f"WARC-Type: {kind}", f"warc-record-id: <urn:uuid:{number}>", "WARC-Date: 2020-01-01T00:00:00Z", f"Content-Length:{len(block)}"]
        lines += [f"{name.replace('_', '-')}: {value}" for name, value in headers.items()]
        return "\r\n".join(["WARC/1.0", *lines, "", ""]).encode() + block + b"\r\n\r\n"

    http, body = {"Content_Type": "application/http; msgtype=response"}, b"<p>made up for the test</p>" * 9
    sha1 = "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()
    records = [record("warcinfo", 0, b"software: x\r\n", Content_Type="application/warc-fields")]
    for i in range(1, 80):
        records.append(record("response", i, b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + body, WARC_Payload_Digest=sha1, **http))
    records.append(record("revisit", 80, b"HTTP/1.1 200 OK\r\n\r\n", WARC_Payload_Digest=sha1, WARC_Refers_To="<urn:uuid:1>", **http))
    records.append(record("response", 81, b"HTTP/1.1 200 OK\r\n\r\n" + body[1:], WARC_Payload_Digest=sha1, **http))
    trained = zstandard.train_dictionary(2048, records)
    packed = zstandard.ZstdCompressor().compress(trained.as_bytes())
    compressor = zstandard.ZstdCompressor(dict_data=trained, write_content_size=False)
    for frame in (packed, trained.as_bytes()):
        archive = struct.pack("<II", warc.DICTIONARY_MAGIC, len(frame)) + frame + b"".join(map(compressor.compress, records))
        info, *pages, revisit, wrong = warc.parse_archive(archive)
        assert (info["key"], info["record_type"], info["payload"]) == ("urn:uuid:0", "warcinfo", b"software: x\r\n")
        assert len(pages) == 79 and all(
            (r["payload"], r["payload_bytes"], r["payload_digest"], r["problem"]) == (body, len(body), hashlib.sha256(body).hexdigest(), None)
            for r in pages
        )
        assert (revisit["refers_to"], revisit["payload_digest"], revisit["payload"]) == ("urn:uuid:1", sha1, None)
        assert "not the one described" in wrong["problem"]


def test_licenses(spark):
    notice = licenses.NOTICES
    rows = [
        ("a/LICENSE", notice["MIT"]), ("a/x.py", "code\n# " + notice["Apache-2.0"]), ("a/b/c/y.py", "nothing"), ("a/b/z.py", None),
        ("a/b/d/COPYING", notice["GPL-3.0-only"]), ("a/b/d/e/f.py", ""), ("other/q.py", "the license of things"), (None, notice["MIT"]), ("a/x.py", "more"),
    ] + [(f"other/{i}", f"plain words number {i}\nunder the version of this") for i in range(40)]
    got = {r.path: (r.license, r.inherited_from) for r in licenses.file_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert {k: v for k, v in got.items() if v != (None, None)} == {
        "a/LICENSE": ("MIT", None), "a/x.py": ("Apache-2.0", None), "a/b/c/y.py": ("MIT", "a"), "a/b/z.py": ("MIT", "a"),
        "a/b/d/COPYING": ("GPL-3.0-only", None), "a/b/d/e/f.py": ("GPL-3.0-only", "a/b/d"), None: ("MIT", None),
    }


def test_usual_license_texts(spark):
    """Licence files and source headers as repositories have them, with titles, names and comment signs around them."""
    whole = {f.stem: f.read_text() for f in licenses.TEXTS.glob("*.txt")}
    gnu = """/* Frob -- a tool
 * Copyright (C) 2011 A. Person
 *
 * This {0} is free software: you can redistribute it and/or modify
 * it under the terms of the GNU {1} as published by
 * the Free Software Foundation, either version {2} of the License, or
 * (at your option) any later version.
 *
 * This {0} is distributed in the hope that it will be useful, */
int main() {{}}"""
    rows = {
        "mit/LICENSE": ("MIT", "MIT License\n\nCopyright (c) 2020 A. Person\n\n" + whole["MIT"]),
        "bsd/LICENSE": ("BSD-3-Clause", "Copyright 2009 Frob Inc.\n\n" + whole["BSD-3-Clause"].replace("the copyright holder nor", "Frob Inc. nor")),
        "bsd2/a.c": ("BSD-2-Clause", "/*\n * " + whole["BSD-2-Clause"].replace("\n", "\n * ") + "*/\nint x = 1;\n" * 40),
        "tag/a.c": ("MIT", "// SPDX-License-Identifier: MIT\nint x;"), "tag/b.c": ("Apache-2.0 OR MIT", "/* SPDX-License-Identifier: Apache-2.0 OR MIT */"),
        "gnu/a.c": ("GPL-3.0-or-later", gnu.format("program", "General Public License", 3)),
        "gnu/b.c": ("GPL-2.0-or-later", gnu.format("program", "General Public License", 2)),
        "gnu/c.c": ("LGPL-2.1-or-later", gnu.format("library", "Lesser General Public License", 2.1)),
        "gnu/d.c": ("AGPL-3.0-or-later", gnu.format("program", "Affero General Public License", 3)),
        "go/a.go": ("BSD-3-Clause", "// Use of this source code is governed by a BSD-style\n// license that can be found in the LICENSE file.\npackage a"),
        "asf/a.py": ("Apache-2.0", """# The ASF licenses this file to You under the Apache License, Version 2.0
# (the "License"); you may not use this file except in compliance with
# the License.  You may obtain a copy of the License at
#
#    http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
import os"""),
    } | {f"whole/{name}/COPYING": (name, text) for name, text in whole.items()}
    table = spark.createDataFrame([(k, text) for k, (_, text) in rows.items()] + [("mit/src/a.py", "x = 1")], "path string, text string")
    got = {r.path: (r.license, r.inherited_from) for r in licenses.file_licenses(table).collect()}
    assert got == {k: (name, None) for k, (name, _) in rows.items()} | {"mit/src/a.py": ("MIT", "mit")}


def test_reworded_licenses_equal_a_plain_comparison(spark):
    templates = [(name, t) for name, text in licenses.long_texts() if len(t := licenses._plain(text).split()) >= licenses.LEAST_WHOLE]
    frequency = Counter(w for _, t in templates for w in set(t))

    def vector(words):
        weights = {w: n * (math.log((1 + len(templates)) / (1 + frequency[w])) + 1) for w, n in Counter(words).items()}
        length = math.sqrt(sum(x * x for x in weights.values()))
        return {w: x / length for w, x in weights.items()}

    def best(unit):
        own = vector(licenses._plain(unit).split())
        return max((sum(own.get(w, 0) * x for w, x in vector(t).items()), name) for name, t in templates)

    mit = " ".join((licenses.TEXTS / "MIT.txt").read_text().split()).replace("to any person obtaining", "to anyone obtaining")
    apache = dict(licenses.HEADERS)["Apache-2.0"].replace("under the Apache License", "under the terms of the Apache License")
    hashed = "\n".join("# " + line.strip() for line in apache.split("\n"))
    rows = {
        "a/LICENSE": ("Copyright A. Person\n\n" + mit, mit), "b/x.c": (f"/*\n{mit}\n*/\nint x;\n", mit),
        "c/x.py": (f"# A tool that does a lot\n# of things\n#\n{hashed}\nimport os\n", hashed),
        "d/x.py": ("# Just a comment that has words, as most of them have,\n# and no licence.\nimport os", None), "e/x.py": (mit, None),
    }
    table = spark.createDataFrame([(k, text) for k, (text, _) in rows.items()], "path string, text string")
    got = {r.path: r for r in licenses.file_licenses(table).collect()}
    for path, (_, unit) in rows.items():
        if unit is None:
            assert got[path].license is None
        else:
            cosine, name = best(unit)
            assert got[path].license == name and got[path].cosine > 0.8
            assert path == "a/LICENSE" or abs(got[path].cosine - cosine) < 1e-9


def test_empty_tables(spark, docs, tokenizer_dir):
    none, benchmark = docs.where("doc_id < 0"), spark.createDataFrame([], "item_id long, text string")
    for found in (
        repetition.repetition_report(none), repetition.drop_repetitive(none), simhash.near_duplicates(none),
        simhash.drop_near_duplicates(none), shared_passages.remove_shared_passages(none), licenses.file_licenses(none, "kept"),
        contamination.contamination(none, benchmark), url_templates.judge_urls(none, [], "doc_id", "text"),
        packing.pack(none.select("doc_id", F.lit(1).cast("long").alias("length"))),
    ):
        assert found.count() == 0
    assert contamination.drop_contaminated(docs, benchmark).count() == docs.count()


def test_pipeline(spark, data_root):
    import corpus_pipeline

    folder = os.path.join(data_root, "odd")
    docs = corpus_pipeline.table(spark, folder, "documents")
    packed = corpus_pipeline.run(spark, folder)
    assert 0.6 * docs.count() < packed.select("doc_id").distinct().count() < docs.count()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
