"""Archive scans and landing against a plain Python decode of the same files."""

import bz2
import io
import json
import os
import re
import tarfile

import pyarrow.parquet as pq
import pytest


def _files(folder):
    t = pq.read_table(os.path.join(folder, "archive_files.parquet"), columns=["path", "content"])
    return list(zip(t.column("path").to_pylist(), t.column("content").to_pylist()))


def _member_lines(folder):
    out = []
    for path, content in _files(folder):
        members = []
        if path.endswith(".tar"):
            with tarfile.open(fileobj=io.BytesIO(content)) as bundle:
                for m in bundle.getmembers():
                    if m.isreg() and m.name.endswith("bz2"):
                        members.append((m.name, bundle.extractfile(m).read()))
        elif path.startswith("tree/") and path.endswith("bz2"):
            members.append((None, content))
        for name, data in members:
            text = bz2.decompress(data).decode("utf-8", "replace")
            lines = text.split("\n")
            if text.endswith("\n"):
                lines = lines[:-1]
            for i, line in enumerate(lines, 1):
                out.append((path, name, i, line))
    return out


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _record(line):
    try:
        obj = json.loads(line)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


MINUTE = re.compile(r"([0-9]{4})/([0-9]{2})/[0-9]{2}/[0-9]{2}/[0-9]{2}\.json\.bz2$")


def _landed(folder):
    rows = []
    for path, member, n, line in _member_lines(folder):
        rec = _record(line)
        if not rec or not isinstance(rec.get("id"), int):
            continue
        m = MINUTE.search(member or path)
        rows.append((int(m.group(1)), int(m.group(2)), rec["id"], rec.get("created_at"), rec.get("lang"),
                     rec.get("text"), (rec.get("user") or {}).get("id_str")))
    return sorted(rows, key=repr)


def test_stream_ingest_equals_batch_landing(spark, sf001, scratch_dir):
    from kindred.plans import live

    got = sorted((tuple(r) for r in live.archive_stream_ingest(spark, sf001).collect()), key=repr)
    assert got == _landed(sf001)


def _tar(members):
    import io
    import tarfile

    out = io.BytesIO()
    with tarfile.open(fileobj=out, mode="w") as bundle:
        for name, data in members:
            info = tarfile.TarInfo(name)
            info.size = len(data)
            bundle.addfile(info, io.BytesIO(data))
    return out.getvalue()


def test_archive_stream_over_several_batches(spark, sf001, scratch_dir):
    from kindred.plans import live

    files = spark.read.parquet(os.path.join(sf001, "archive_files.parquet"))
    files.repartition(3).write.parquet(os.path.join(scratch_dir, "archive_files.parquet"))
    got = sorted((tuple(r) for r in live.archive_stream_ingest(spark, scratch_dir).collect()), key=repr)
    assert got == _landed(sf001)
