"""Token ids of a corpus in compact binary files, written and read back.

A file holds whole documents in ascending order of their keys. Their ids are cut
into blocks of a fixed number. A block is transposed into planes: the first
plane holds the lowest bits of all its ids, the next one the bits above them.
High planes are nearly constant and compress well. Each plane is a Zstandard frame.

Layout, all numbers little-endian::

    magic, bits of a plane, ids of a block, blocks, documents, bytes of the document table
    document table (Zstandard): keys, then numbers of ids
    planes of all blocks, lowest first
    chunk index: compressed bytes of each plane
    end mark

Files are written by Spark's text writer, one to a row, so they can go wherever
Spark can write. The end mark is what it puts after a row.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kindred.llm import text_arrays as ta
from kindred.llm.batches import store
from kindred.llm.word_memo import WordMemo

MAGIC = b"IDPLANES"
END_MARK = b"\nEND OF PLANES\n"
HEADER = struct.Struct("<8sIIQQQ")

# Bits of a plane: 1 for bit planes, 8 for byte planes.
PLANE_BITS = 8
BLOCK_IDS = 1 << 16
# Ids in one file. A longer document makes a longer file.
FILE_IDS = 1 << 22

ID_BITS = 32
# Stands for a null key, which sorts before all others.
NO_KEY = np.iinfo(np.int64).min

# Kinds of bytes: white space, letters, digits, apostrophes, other ASCII characters, parts of others.
SPACE, LETTER, DIGIT, APOSTROPHE, SIGN, WIDE = range(6)


def _kinds() -> np.ndarray:
    kinds = np.full(256, WIDE, dtype=np.uint8)
    kinds[:0x80] = SIGN
    kinds[list(ta.SPACES)] = SPACE
    kinds[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = LETTER
    kinds[0x30:0x3A] = DIGIT
    kinds[0x27] = APOSTROPHE
    return kinds


KIND = _kinds()
# Where a token never goes on from one kind of byte to the next. An apostrophe stays with the letters after it.
BORDER = np.zeros((6, 6), dtype=bool)
BORDER[SPACE, 1:] = BORDER[LETTER, [DIGIT, APOSTROPHE, SIGN]] = BORDER[SIGN, [LETTER, DIGIT]] = BORDER[APOSTROPHE, DIGIT] = True
BORDER[DIGIT, 1:WIDE] = True


def find_pieces(texts: ta.Texts) -> ta.Words:
    """Runs of letters, single digits and runs of signs, as the tokenizer separates them."""
    kinds = KIND[texts.data]
    begins = np.zeros(len(kinds) + 1, dtype=bool)
    begins[1:-1] = BORDER[kinds[:-1], kinds[1:]]
    filled = np.append(kinds != SPACE, False)
    begins[texts.offsets] = filled[texts.offsets]
    stops = begins | ~filled
    stops[texts.offsets] = True
    stops[1:] &= filled[:-1]
    stops[0] = False
    starts = np.flatnonzero(begins)
    return ta.Words(starts, np.flatnonzero(stops), np.searchsorted(starts, texts.offsets))


# Pieces that the tokenizer only lower-cases before it merges them.
SIMPLE = re.compile(r"[A-Za-z]+|[0-9]|[!-&(-/:-@\[-`{-~]+")


class PieceEncoder:
    """Token ids of texts under a tokenizer that drops white space and separates letters, digits and signs.

    No token goes across such a border, so each piece between two is encoded
    once and then remembered. ``description`` is the tokenizer's JSON file.
    Special tokens that are spelled out in a text are ordinary text.
    """

    def __init__(self, description: str):
        self.tokenizer = Tokenizer.from_str(description)
        self.tokenizer.encode_special_tokens = True
        self.memo = WordMemo(bits=22)

    def _piece(self, text: str) -> list[int]:
        if SIMPLE.fullmatch(text):
            return [token.id for token in self.tokenizer.model.tokenize(text.lower())]
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def __call__(self, texts: ta.Texts, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, with ``end`` after each text's own, and the bounds of each text's in them."""
        pieces = find_pieces(texts)
        raw = texts.data.tobytes()

        def encode(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            spans = zip(pieces.starts[places].tolist(), pieces.ends[places].tolist())
            ids = [self._piece(raw[a:b].decode()) for a, b in spans]
            lengths = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
            return lengths, np.fromiter((i for x in ids for i in x), dtype=np.uint32, count=int(lengths.sum()))

        hashes = ta.span_hashes(ta.prefix_sums(ta._BYTE_CODES[texts.data]), pieces.starts, pieces.ends)
        entries = self.memo.find(hashes, encode)
        lengths = self.memo.lengths[entries]
        bounds = np.concatenate([[0], np.cumsum(ta.sum_by_text(lengths, pieces.bounds) + 1)])
        ids = np.full(int(bounds[-1]), end, dtype=np.uint32)
        own = np.ones(len(ids), dtype=bool)
        own[bounds[1:] - 1] = False
        ids[own] = self.memo.values[ta.ragged_index(self.memo.starts[entries], lengths)]
        return ids, bounds


@lru_cache(maxsize=1)
def piece_encoder(description: str) -> PieceEncoder:
    """The encoder that a Python worker keeps, with what it has learned, for its next tasks."""
    return PieceEncoder(description)


def to_planes(ids: np.ndarray, bits: int) -> list[bytes]:
    """The planes of one block, lowest bits first."""
    rows = ids.astype("<u4").view(np.uint8).reshape(-1, ID_BITS // 8)
    if bits == 1:
        rows = np.packbits(np.unpackbits(rows, axis=1, bitorder="little"), axis=0, bitorder="little")
    return [plane.tobytes() for plane in rows.T]


def from_planes(planes: list[bytes], count: int, bits: int) -> np.ndarray:
    """The ``count`` ids of a block."""
    rows = np.stack([np.frombuffer(plane, dtype=np.uint8) for plane in planes], axis=1)
    if bits == 1:
        rows = np.packbits(np.unpackbits(rows, axis=0, count=count, bitorder="little"), axis=1, bitorder="little")
    return np.ascontiguousarray(rows).view("<u4").ravel()


def build_file(keys: np.ndarray, counts: np.ndarray, ids: np.ndarray, bits: int = PLANE_BITS, block: int = BLOCK_IDS) -> bytes:
    """A file without its end mark."""
    pack = zstandard.ZstdCompressor(level=3, write_checksum=True).compress
    table = pack(np.concatenate([keys, counts]).astype("<i8").tobytes())
    blocks = [ids[i : i + block] for i in range(0, len(ids), block)]
    planes = [pack(plane) for part in blocks for plane in to_planes(part, bits)]
    head = HEADER.pack(MAGIC, bits, block, len(blocks), len(keys), len(table))
    return b"".join([head, table, *planes, np.array([len(p) for p in planes], dtype="<u4").tobytes()])


class TokenFile:
    """An open file. Blocks are only unpacked when their ids are asked for."""

    def __init__(self, content: bytes | memoryview):
        self.data = memoryview(content)
        if len(self.data) < HEADER.size or bytes(self.data[-len(END_MARK) :]) != END_MARK:
            raise ValueError("the file of token ids is cut off")
        magic, self.bits, self.block, blocks, documents, table = HEADER.unpack_from(self.data)
        if magic != MAGIC:
            raise ValueError("not a file of token ids")
        self.unpack = zstandard.ZstdDecompressor().decompress
        start = HEADER.size + table
        self.keys, self.counts = np.frombuffer(self.unpack(self.data[HEADER.size : start]), dtype="<i8").reshape(2, documents)
        self.ends = np.cumsum(self.counts)
        self.planes = ID_BITS // self.bits
        index = len(self.data) - len(END_MARK) - 4 * blocks * self.planes
        sizes = np.frombuffer(self.data[index : index + 4 * blocks * self.planes], dtype="<u4").astype(np.int64)
        self.places = start + np.concatenate([[0], np.cumsum(sizes)])
        if self.places[-1] != index:
            raise ValueError("the chunk index does not fit the file of token ids")

    def _block(self, i: int) -> np.ndarray:
        count = min(self.block, int(self.ends[-1]) - i * self.block)
        places = self.places[i * self.planes : (i + 1) * self.planes + 1].tolist()
        return from_planes([self.unpack(self.data[a:b]) for a, b in zip(places, places[1:])], count, self.bits)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids ``start`` to ``end`` of the file, from only the blocks that hold them."""
        if start >= end:
            return np.zeros(0, dtype="<u4")
        first = start // self.block
        parts = [self._block(i) for i in range(first, (end - 1) // self.block + 1)]
        return np.concatenate(parts)[start - first * self.block : end - first * self.block]


def write_token_files(
    df: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text", end: int = 1,
    bits: int = PLANE_BITS, block: int = BLOCK_IDS, file_ids: int = FILE_IDS,
) -> None:
    """Tokenize all rows and write their ids to new files in the folder ``path``, in ascending order of ``key``.

    ``key`` is an integer column; ``tokenizer`` the content of a tokenizer's JSON
    file, of the kind that :class:`PieceEncoder` takes. Every document ends with the id ``end``;
    null and empty texts have no other. Rows that repeat a key follow each other
    in any order. A null key comes first. Other columns are not stored.
    """
    shared = df.sparkSession.sparkContext.broadcast(tokenizer)

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = piece_encoder(shared.value)
        held, size = [], 0

        def build() -> pa.RecordBatch:
            content = build_file(*map(np.concatenate, zip(*held)), bits, block)
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["value"])

        for batch in batches:
            keys = batch.column(0).fill_null(int(NO_KEY)).to_numpy()
            for texts in ta.slices(batch.column(1)):
                ids, bounds = encode(texts, end)
                held.append((keys[texts.first : texts.first + len(texts)], np.diff(bounds), ids))
                size += len(ids)
                if size >= file_ids:
                    yield build()
                    held, size = [], 0
        if held:
            yield build()

    ordered = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange("key").sortWithinPartitions("key")
    packed = ordered.mapInArrow(files, "value binary").select(F.col("value").cast("string"))
    packed.write.option("maxRecordsPerFile", 1).option("lineSep", END_MARK.decode()).option("compression", "none").text(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row for each document in the files of a folder.

    ``key``, ``start`` (ids of all documents before it), ``n_tokens``,
    ``ids_crc32`` of the ids as little-endian unsigned 32-bit numbers and, on
    request, the ``ids`` themselves. A damaged file raises an error.
    """
    schema = "file string, key long, place long, n_tokens long, ids_crc32 long" + (", ids array<long>" if with_ids else "")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns):
                opened = TokenFile(content.as_buffer())
                ends = opened.ends
                # Documents are handed on in groups of about one block.
                first = 0
                while first < len(ends):
                    start = int(ends[first] - opened.counts[first])
                    last = max(first + 1, int(np.searchsorted(ends, start + opened.block, side="right")))
                    ids = opened.ids(start, int(ends[last - 1])).astype("<u4")
                    stops = ends[first:last] - start
                    starts = stops - opened.counts[first:last]
                    keys = opened.keys[first:last]
                    crc = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts.tolist(), stops.tolist())]
                    columns = [
                        pa.array([name.as_py()] * len(keys)), pa.array(keys, mask=keys == NO_KEY), pa.array(starts + start),
                        pa.array(stops - starts), pa.array(crc, pa.int64()),
                    ]
                    if with_ids:
                        columns.append(pa.ListArray.from_arrays(pa.array(np.append(starts, stops[-1]), pa.int32()), pa.array(ids.astype(np.int64))))
                    yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in schema.split(", ")])
                    first = last

    found = spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(documents, schema)
    found = store(found, "token-documents")
    # One row for each file, whatever the number of documents.
    files = found.groupBy("file").agg(F.min("key").alias("first"), F.max("key").alias("last"), F.sum("n_tokens").alias("n"))
    before = Window.orderBy(F.col("first").asc_nulls_first(), F.col("last").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    bases = files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    rows = found.join(bases, "file").withColumn("start", F.col("base") + F.col("place"))
    return rows.select("key", "start", "n_tokens", "ids_crc32", *(["ids"] if with_ids else []))
