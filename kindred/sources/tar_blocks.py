"""Tar archives of any size, given as numbered blocks of bytes.

A tar is a sequence of 512-byte records: each member's header, then its
content. No task reads a whole one:

1. The blocks are cut anew into chunks of equal length.
2. All chunks are searched at once for records that are valid headers.
3. Going from header to header over these small rows, in order, tells a tar's
   members from look-alikes inside their contents, and finds where it breaks off.
4. Each chunk hands out its parts of the members, and each member is put
   together and read by one task.
"""

from __future__ import annotations

import sys
import tarfile
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kindred.session import stored
from kindred.sources import archive as A

# Ship this module's task functions by value so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORD = tarfile.BLOCKSIZE
CHUNK_BYTES = 8 << 20
# A chunk also holds this much of the next one, so that a long member name is never cut in two.
MARGIN_BYTES = 64 << 10

# Records of zeros end a tar. Headers of this kind say something about the member after them.
END, LONG_NAME, ATTRIBUTES = "end", "name", "attributes"
HEADER_SCHEMA = "path string, place long, kind string, name string, size long, next_place long"
MEMBER_SCHEMA = "path string, member string, start long, size long"
PART_SCHEMA = "path string, member string, start long, place long, part binary"


def tar_file_blocks(spark: SparkSession, path: str, block_records: int = 8192) -> DataFrame:
    """A tar file of any size as ``(path, block, content)``, read in splits by many tasks."""

    def joined(records: Iterator[bytes]) -> Iterator[bytes]:
        while part := b"".join(islice(records, block_records)):
            yield part

    blocks = spark.sparkContext.binaryRecords(path, RECORD).mapPartitions(joined).zipWithIndex()
    return blocks.map(lambda b: (path, b[1], b[0])).toDF("path string, block long, content binary")


def _arrow(df: DataFrame, rows: Callable[[dict], Iterator[tuple]], schema: str) -> DataFrame:
    """What ``rows`` yields for each row of ``df``, a bounded number of them at a time."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = None
        for batch in source:
            for row in batch.to_pylist():
                found = rows(row)
                while part := list(islice(found, 1000)):
                    target = target or [f.split() for f in schema.split(", ")]
                    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
                    columns = [pa.array(c, kinds[kind]) for c, (_, kind) in zip(zip(*part), target)]
                    yield pa.RecordBatch.from_arrays(columns, [name for name, _ in target])

    return df.mapInArrow(batches, schema)


def _joined(parts: list[dict]) -> bytes:
    return b"".join(p["part"] for p in sorted(parts, key=lambda p: p["place"]))


def tar_chunks(blocks: DataFrame, chunk: int = CHUNK_BYTES, margin: int = MARGIN_BYTES) -> DataFrame:
    """``(path, chunk, total, parts)``: the bytes of every tar up to its first missing block, in chunks of equal length."""
    order = Window.partitionBy("path").orderBy("block")
    sizes = blocks.select("path", "block", F.length("content").cast("long").alias("size"))
    placed = sizes.select(
        "path", "block", "size", F.row_number().over(order).alias("n"),
        F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("place"),
    ).where(F.col("block") == F.col("n") - 1)
    placed = placed.withColumn("total", F.sum("size").over(Window.partitionBy("path"))).drop("size", "n")

    def cut(row: dict) -> Iterator[tuple]:
        place, content, total = row["place"], row["content"], row["total"]
        while content:
            number, within = divmod(place, chunk)
            part = content[: chunk - within]
            yield row["path"], number, total, place, part
            if number and within < margin:
                yield row["path"], number - 1, total, place, part[: margin - within]
            place, content = place + len(part), content[len(part) :]

    parts = _arrow(blocks.join(placed, ["path", "block"]), cut, "path string, chunk long, total long, place long, part binary")
    return parts.groupBy("path", "chunk", "total").agg(F.collect_list(F.struct("place", "part")).alias("parts"))


def _attribute(payload: bytes, name: bytes) -> bytes | None:
    """The value of one attribute among lines like ``12 size=345``."""
    found = None
    while payload:
        length, _, _ = payload.partition(b" ")
        if not length.isdigit() or not int(length):
            break
        key, _, value = payload[len(length) + 1 : int(length) - 1].partition(b"=")
        found = value if key == name else found
        payload = payload[int(length) :]
    return found


def find_headers(chunks: DataFrame, chunk: int = CHUNK_BYTES) -> DataFrame:
    """Every record that is a valid tar header or all zeros, wherever it stands."""
    # The checksum field holds octal digits, blanks and zero bytes only.
    digits = np.zeros(256, dtype=bool)
    digits[[0, 0x20, *range(0x30, 0x38)]] = True

    def headers(row: dict) -> Iterator[tuple]:
        content, first = _joined(row["parts"]), row["chunk"] * chunk
        count = min(len(content), chunk) // RECORD
        records = np.frombuffer(content, dtype=np.uint8, count=count * RECORD).reshape(count, RECORD)
        for i in np.flatnonzero(digits[records[:, 148:156]].all(axis=1)).tolist():
            at, place = i * RECORD, first + i * RECORD
            try:
                head = tarfile.TarInfo.frombuf(content[at : at + RECORD], "utf-8", "surrogateescape")
            except tarfile.EOFHeaderError:
                yield row["path"], place, END, None, None, None
                continue
            except tarfile.HeaderError:
                continue
            kind, name, size = head.type.decode("latin-1"), head.name, head.size
            after = place + RECORD
            if head.isreg() or head.type not in tarfile.SUPPORTED_TYPES:
                after += -(-size // RECORD) * RECORD
            payload = content[at + RECORD : at + RECORD + size]
            if head.type == tarfile.GNUTYPE_LONGNAME:
                kind, name, size = LONG_NAME, payload.rstrip(b"\0").decode("utf-8", "replace"), None
            elif head.type in (tarfile.XHDTYPE, tarfile.SOLARIS_XHDTYPE):
                path, length = _attribute(payload, b"path"), _attribute(payload, b"size")
                kind, name, size = ATTRIBUTES, path and path.decode("utf-8", "replace"), length and int(length)
            elif head.isreg():
                kind = "file"
            if kind in (LONG_NAME, ATTRIBUTES) or head.type in (tarfile.XGLTYPE, tarfile.GNUTYPE_LONGLINK):
                after = place + RECORD + -(-head.size // RECORD) * RECORD
            yield row["path"], place, kind, name and name.encode("utf-8", "replace").decode(), size, after

    return _arrow(chunks, headers, HEADER_SCHEMA)


def tar_members(chunks: DataFrame, chunk: int = CHUNK_BYTES) -> DataFrame:
    """``(path, member, start, size)`` for every complete regular file, in the order that the headers give.

    Where a tar breaks off, a row without ``member`` and ``size`` gives the place of the
    header that is invalid, cut off or followed by too little content.
    """
    totals = chunks.select("path", "total").distinct()
    rows = totals.join(find_headers(chunks, chunk), "path", "left").repartition("path").sortWithinPartitions("path", "place")

    def walk(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, total, expected, ended, about = None, 0, 0, True, {}

        def broken() -> list[tuple]:
            return [] if ended or expected >= total else [(path, None, expected, None)]

        for batch in source:
            found = []
            for row in batch.to_pylist():
                if row["path"] != path:
                    found += broken()
                    path, total, expected, ended, about = row["path"], row["total"], 0, False, {}
                if ended or row["place"] != expected:
                    continue  # inside a content, or behind the end
                kind = row["kind"]
                if kind == END:
                    ended = True
                    continue
                size = about.get("size") or row["size"] or 0
                after = row["next_place"]
                if kind == "file":
                    start = expected + RECORD
                    after = start + -(-size // RECORD) * RECORD
                    if start + size > total:
                        found += broken()
                        ended = True
                        continue
                    found.append((path, about.get("name") or row["name"], start, size))
                if kind in (LONG_NAME, ATTRIBUTES):
                    about |= {key: row[key] for key in ("name", "size") if row[key] is not None}
                elif kind not in (tarfile.XGLTYPE.decode(), tarfile.GNUTYPE_LONGLINK.decode()):
                    about = {}
                expected = after
            yield _members(found)
        yield _members(broken())

    def _members(found: list[tuple]) -> pa.RecordBatch:
        path, member, start, size = zip(*found) if found else ((), (), (), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(path, pa.string()), pa.array(member, pa.string()), pa.array(start, pa.int64()), pa.array(size, pa.int64())],
            ["path", "member", "start", "size"],
        )

    return rows.mapInArrow(walk, MEMBER_SCHEMA)


def tar_contents(blocks: DataFrame, wanted: Column | None = None, chunk: int = CHUNK_BYTES, margin: int = MARGIN_BYTES) -> DataFrame:
    """Lines of the compressed members of tars given as ``(path, block, content)``, like :func:`archive.archive_contents`.

    ``wanted`` is a condition on ``member``; by default its name ends in ``bz2``. A tar ends
    before its first missing block. One that breaks off gives its complete members and a row
    with a ``problem``. A member has to fit in a task's memory, a tar does not.
    """
    chunks = stored(tar_chunks(blocks, chunk, margin), "tar-chunks")
    members = stored(tar_members(chunks, chunk), "tar-members")
    wanted = F.col("member").endswith(A.COMPRESSED_SUFFIX) if wanted is None else wanted
    last = F.col("start") + F.greatest("size", F.lit(1)) - 1
    spans = members.where("member IS NOT NULL").where(wanted).select(
        "path", F.explode(F.sequence(F.floor(F.col("start") / chunk), F.floor(last / chunk))).alias("chunk"),
        F.struct("member", "start", "size").alias("span"),
    )
    spans = spans.groupBy("path", "chunk").agg(F.collect_list("span").alias("spans"))

    def handed_out(row: dict) -> Iterator[tuple]:
        first = row["chunk"] * chunk
        content = _joined(row["parts"])[:chunk]
        for span in row["spans"]:
            begin = max(span["start"], first)
            yield row["path"], span["member"], span["start"], begin, content[begin - first : span["start"] + span["size"] - first]

    parts = _arrow(chunks.join(spans, ["path", "chunk"]), handed_out, PART_SCHEMA)
    whole = parts.groupBy("path", "member", "start").agg(F.collect_list(F.struct("place", "part")).alias("parts"))

    def lines(row: dict) -> Iterator[tuple]:
        return A.file_rows(row["path"], row["member"], _joined(row["parts"]))

    read = _arrow(whole, lines, "source string, member string, line_no long, line string, problem string")
    broken = members.where("member IS NULL").select(
        F.col("path").alias("source"), F.lit(None).cast("string").alias("member"), F.lit(None).cast("int").alias("line_no"),
        F.concat(F.lit("byte "), "start").alias("line"), F.lit(A.BROKEN_BUNDLE).alias("problem"),
    )
    return read.withColumn("line_no", F.col("line_no").cast("int")).unionByName(broken)
