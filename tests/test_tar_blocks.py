"""Tars that no task reads whole, against the standard library reading them whole."""

import bz2
import io
import json
import os
import random
import re
import tarfile

import pyarrow.parquet as pq
import pytest
from kindred.sources import tar_blocks as TB

CHUNK, MARGIN = 4096, 1536
BLOCKS = "path string, block long, content binary"


def _tar(members, fmt=tarfile.PAX_FORMAT) -> bytes:
    out = io.BytesIO()
    with tarfile.open(fileobj=out, mode="w", format=fmt) as bundle:
        for name, content in members:
            info = tarfile.TarInfo(name)
            if content is None:
                info.type = tarfile.DIRTYPE
                bundle.addfile(info)
            else:
                info.size = len(content)
                bundle.addfile(info, io.BytesIO(content))
    return out.getvalue()


def _blocks(spark, tars, length=1000, missing=()):
    rows = [
        (path, i, tar[at : at + length])
        for path, tar in tars.items() for i, at in enumerate(range(0, len(tar), length)) if (path, i) not in missing
    ]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, BLOCKS)


def _members(spark, blocks):
    chunks = TB.tar_chunks(blocks, CHUNK, MARGIN)
    return sorted((r.path, r.start, r.member, r.size) for r in TB.tar_members(chunks, CHUNK).collect())


def _random_members(seed):
    rng = random.Random(seed)
    inner = _tar([("inside.txt", b"x" * 700), ("2015/08/01/00/00.json.bz2", b"not a member")])
    contents = [b"", b"\0" * 1024, inner, rng.randbytes(5000), rng.randbytes(512), None]
    names = ["a", "folder/" + "long" * 40, "Größe/" + "ü" * 70, "2015/08/01/00/07.json.bz2"]
    return [(f"{i}/{rng.choice(names)}", rng.choice(contents)) for i in range(25)]


@pytest.mark.parametrize("length", [333, 4096, 100_000])
@pytest.mark.parametrize("fmt", [tarfile.PAX_FORMAT, tarfile.GNU_FORMAT])
def test_members_equal_the_standard_library(spark, length, fmt):
    tars = {f"{seed}.tar": _tar(_random_members(seed), fmt) for seed in range(2)}
    want = []
    for path, tar in tars.items():
        with tarfile.open(fileobj=io.BytesIO(tar)) as bundle:
            want += [(path, m.offset_data, m.name, m.size) for m in bundle if m.isreg()]
    assert _members(spark, _blocks(spark, tars, length)) == sorted(want)


def test_broken_tars_give_what_is_complete_and_the_place(spark):
    members = [(f"m{i}", bytes([65 + i]) * 2000) for i in range(4)]
    tar, step = _tar(members, tarfile.USTAR_FORMAT), 512 + 2048
    whole = [(512 + i * step, f"m{i}", 2000) for i in range(4)]
    damaged = bytearray(tar)
    damaged[2 * step + 10] ^= 1  # a name that no longer fits its checksum
    tars = {"cut.tar": tar[: step + 900], "damaged.tar": bytes(damaged), "gap.tar": tar, "junk.tar": b"junk" * 500, "ok.tar": tar}
    got = _members(spark, _blocks(spark, tars, missing={("gap.tar", 6)}))
    assert got == sorted(
        [("cut.tar", *whole[0]), ("cut.tar", step, None, None), ("junk.tar", 0, None, None)]
        + [("damaged.tar", *m) for m in whole[:2]] + [("damaged.tar", 2 * step, None, None)]
        + [("gap.tar", *m) for m in whole[:2]] + [("gap.tar", 2 * step, None, None)] + [("ok.tar", *m) for m in whole],
        key=lambda r: r[:2],
    )


def test_tar_file_read_in_blocks(spark, scratch_dir):
    tar = _tar(_random_members(5))
    path = os.path.join(scratch_dir, "months.tar")
    with open(path, "wb") as out:
        out.write(tar)
    blocks = sorted(TB.tar_file_blocks(spark, path, block_records=3).collect(), key=lambda r: r.block)
    assert [r.block for r in blocks] == list(range(len(blocks))) and len(blocks) > 10
    assert b"".join(bytes(r.content) for r in blocks) == tar
