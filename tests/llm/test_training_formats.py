"""Vector codes, fill-in-middle and token files against plain versions, on small rows built here."""

import hashlib
import os
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from kindred.llm import fill_in_middle, queries, text_arrays, token_files, vector_codes

UNIT = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)

    def prose(n):
        return "".join(rng.choice(["a", "é", "😀b", "It's", "́", "Σ"]) * rng.randint(1, 4) + rng.choice([" ", "  \n", " ", "\t"]) for _ in range(n))

    made = [None, "", " ", " \n\t ", "one", " one", "one ", "one two", "a <P> b", "has <|endoftext|> inside", prose(30_000), "x " * 700]
    return made + [prose(rng.randint(0, 90)).strip(rng.choice([" ", "~"])) for _ in range(150)] + ["same text again"] * 5


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    """A folder with the table ``documents``, with a column named like one of the results."""
    path = str(tmp_path_factory.mktemp("documents"))
    rows = [(i * 7 % 1009, t, "kept", i) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, form string, start int").repartition(5).write.parquet(f"{path}/documents.parquet")
    return path, {r[0]: r[1] or "" for r in rows}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_fill_in_middle(spark, folder):
    path, texts = folder
    got = {r.doc_id: r for r in queries.fill_in_middle_documents(spark, path).collect()}
    assert got.keys() == texts.keys()
    for key, text in texts.items():
        units, digest = re.findall(UNIT, text), sha(f"42:{key}")
        h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
            want = "plain", None, None, text
        elif h[3] % 100 < 80:
            want = "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
        else:
            want = "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"
        assert tuple(got[key])[1:] == (len(units), *want[:3], sha(want[3]), sha(text))
    assert {r.form for r in got.values()} == {"plain", "psm", "spm"}


def test_every_rank_is_found():
    rng = np.random.default_rng(2)
    counts = np.array([0, 1, 8, 9, 64, 65, 1000])
    widths = np.stack([np.ones(counts.sum(), dtype=np.int64), *rng.integers(1, 9, (2, counts.sum()))], axis=1)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    lanes = fill_in_middle.build_lanes(widths, bounds)
    assert len(lanes) == 4
    for rank in range(1001):
        ranks = np.minimum(rank, counts)
        want = [widths[a : a + r].sum(axis=0) for a, r in zip(bounds, ranks)]
        assert (fill_in_middle.find_ranks(lanes, ranks) == np.array(want)).all()


def test_token_files(spark, folder):
    from tokenizers import Tokenizer

    path, texts = folder
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    start, want = 0, {}
    for key in sorted(texts):
        ids = [*tokenizer.encode(texts[key], add_special_tokens=False).ids, 1]
        want[key] = start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        start += len(ids)
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in queries.document_token_files(spark, path).collect()} == want


@pytest.mark.parametrize("bits", [1, 8])
def test_small_blocks_and_files(spark, bits, scratch_dir):
    """Documents that cross blocks, files of a few documents, null and repeated keys."""
    description = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    rows = [(k, "some words " * n) for k, n in ((None, 3), (5, 0), (5, 40), (-2, 9), (8, 1), (7, 13))]
    df = spark.createDataFrame(rows, "key long, text string")
    path = f"{scratch_dir}/files"
    token_files.write_token_files(df, path, description, "key", bits=bits, block=10, file_ids=30)
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.key for r in got] == [None, -2, 5, 5, 7, 8]
    assert [len(r.ids) for r in got] in ([7, 19, 1, 81, 27, 3], [7, 19, 81, 1, 27, 3])
    assert all(r.ids[-1] == 1 and len(set(r.ids[:-1])) in (0, 2) for r in got)
    files = [p for p in Path(path).iterdir() if p.name.startswith("part-")]
    with pytest.raises(ValueError, match="cut off"):
        token_files.TokenFile(files[0].read_bytes()[:-3])


@pytest.mark.parametrize("bits", [1, 8])
def test_ids_of_single_documents(bits):
    ids = np.random.default_rng(1).integers(0, 1 << 32, 1003, dtype=np.uint32)
    content = token_files.build_file(np.array([4, 9]), np.array([3, 1000]), ids, bits, 64) + token_files.END_MARK
    opened = token_files.TokenFile(content)
    for a, b in ((0, 3), (3, 1003), (63, 65), (64, 128), (500, 500)):
        assert (opened.ids(a, b) == ids[a:b]).all()


def test_no_documents(spark, scratch_dir):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    assert queries.fill_in_middle_documents(spark, scratch_dir).count() == 0
    assert queries.document_token_files(spark, scratch_dir).count() == 0
    spark.createDataFrame([(1, None, 3), (2, [float("nan")] * 16, 3)], "vec_id long, embedding array<float>, label int").write.parquet(f"{scratch_dir}/embeddings.parquet")
    assert queries.compressed_embeddings(spark, scratch_dir).count() == 0


def plain_codes(rows, parts=16, entries=64, rounds=2):
    """Codes, errors and codebooks by comparing every part with every entry in every round."""
    rows = sorted(r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1]))
    whole = np.floor(np.array([r[1] for r in rows], dtype=np.float32).astype(float) * 256).astype(int).reshape(len(rows), parts, -1)
    books = whole[:entries].copy()
    for step in range(rounds + 1):
        d = ((whole[:, None] - books[None]) ** 2).sum(-1)
        code = d.argmin(1)
        if step < rounds:
            for p in range(parts):
                for e in set(code[:, p].tolist()):
                    books[e, p] = whole[code[:, p] == e, p].sum(0) // (code[:, p] == e).sum()
    errors = d.min(1).sum(1)
    return {r[0]: (bytes(c.tolist()), int(e)) for r, c, e in zip(rows, code, errors)}, books.transpose(1, 0, 2)


def test_vector_codes(spark, scratch_dir):
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 0.3, (7, 32))
    rows = [(i, (centres[i % 7] + rng.normal(0, 0.05, 32)).astype(np.float32).tolist(), i % 3 or None) for i in range(700)]
    rows += [(1000 + i, rows[5][1], 2) for i in range(300)]  # copies
    rows += [(2000, None, 1), (2001, [None] + [0.5] * 31, 1), (2002, [float("inf")] * 32, 1), (2003, [300.0] * 32, 9), (2004, [0.0] * 32, 9)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(4).write.parquet(f"{scratch_dir}/embeddings.parquet")
    want, books = plain_codes(rows)
    got = queries.compressed_embeddings(spark, scratch_dir).collect()
    assert {r.vec_id: (bytes.fromhex(r.code), r.error) for r in got} == want
    digest = sha(",".join(map(str, books.ravel().tolist())))
    label = {r[0]: r[2] for r in rows}
    for r in got:
        assert r.codebooks_sha256 == digest
        assert r.label_error == sum(e for k, (_, e) in want.items() if label[k] == label[r.vec_id])


def test_bounds_spare_comparisons():
    """Over many rounds, bounds keep every part at its nearest entry and settle most of them."""
    rng = np.random.default_rng(8)
    vectors = rng.integers(-300, 300, (2000, 2, 4))
    history, known, compared = vectors[:30].transpose(1, 0, 2)[None], None, []
    for _ in range(12):
        known = known or vector_codes.Bounds.unknown(2000, 2)
        compared.append(vector_codes.assign(vectors, history, known))
        nearest = np.stack([vector_codes.squared_distances(vectors[:, p], history[-1, p]).argmin(1) for p in range(2)], axis=1)
        assert (known.entry == nearest).all()
        moved = np.array([[vectors[nearest[:, p] == e, p].mean(0) for e in range(30)] for p in range(2)])
        history = np.concatenate([history, np.floor(moved).astype(int)[None]])
    assert compared[0] == 4000 and compared[-1] < 2000


def test_decompressed_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(0, 1, 8).tolist()) for i in range(200)]
    codes, books = vector_codes.compress(spark.createDataFrame(rows, "k long, v array<double>"), "k", "v", parts=4, entries=50, rounds=5)
    got = codes.toPandas().sort_values("k")
    near = vector_codes.decompressed([bytes(c) for c in got["code"]], books)
    assert ((near - np.array([v for _, v in rows])) ** 2).mean() < 0.1


def test_pieces_encode_like_whole_texts(texts):
    import pyarrow as pa
    from tokenizers import Tokenizer

    description = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    encoder, tokenizer = token_files.PieceEncoder(description), Tokenizer.from_str(description)
    tokenizer.encode_special_tokens = True
    rng = random.Random(6)
    signs = ["a", "s", "ll", "re", "'", "'", "!", "12", "7", "é", "́", "²", "İ", "Å", " ", "\u3000", "<|endoftext|>", "\0", "X"]
    texts = texts + ["".join(rng.choices(signs, k=rng.randint(1, 12))) for _ in range(3000)]
    for part in text_arrays.slices(pa.array(texts), 1000):
        ids, bounds = encoder(part, 1)
        for i in range(len(part)):
            want = tokenizer.encode(texts[part.first + i] or "", add_special_tokens=False).ids
            assert ids[bounds[i] : bounds[i + 1]].tolist() == [*want, 1]
