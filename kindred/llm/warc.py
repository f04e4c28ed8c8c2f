"""Web archives in Zstandard form: written from a table of pages and read back.

An archive starts with a skippable frame that holds a compression dictionary.
Each record is a frame of its own. A payload that occurs more than once is
stored with one record; the others are revisits that refer to it.

Archives are written by Spark's text writer, one to a row. What it puts after a
row is an empty skippable frame here, so the files stay valid archives, and
they can go wherever Spark can write.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = 0xFD2FB528
# Magic number 0x184D2A50 and length zero.
EMPTY_FRAME = b"P*M\x18\0\0\0\0"

# Payload bytes in one archive. A larger payload makes a larger archive.
ARCHIVE_BYTES = 32 << 20
DICTIONARY_BYTES = 64 << 10
# Records that a dictionary is trained on: the first ones, up to this many bytes.
TRAINING_BYTES = 2 << 20

RECORD_ID = "<urn:x-page:{}>"
PARSED_ID = re.compile(r"<urn:x-page:(.*)>")
NEEDED = ("warc-type", "warc-record-id", "warc-date", "content-length")
DIGESTS = ("md5", "sha1", "sha256", "sha384", "sha512")

RECORDS = (
    "key string, record_type string, url string, payload_bytes long, payload_digest string, "
    "refers_to string, payload binary, problem string"
)


def _record(key: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": RECORD_ID.format("" if key is None else key),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        # White space and control characters would break the header.
        headers["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7F]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to:
        headers["WARC-Refers-To"] = RECORD_ID.format(refers_to)
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def build_archive(records: list[bytes]) -> bytes:
    """Records as one archive; very few records make one without a dictionary."""
    samples, size = [], 0
    for record in records:
        if size > TRAINING_BYTES:
            break
        samples.append(record[: 128 << 10])
        size += len(samples[-1])
    try:
        dictionary = zstandard.train_dictionary(min(DICTIONARY_BYTES, size // 8), samples)
        head = [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary.as_bytes())), dictionary.as_bytes()]
    except zstandard.ZstdError:
        dictionary, head = None, []
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
    return b"".join([*head, *map(compressor.compress, records)])


def write_archives(
    df: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html",
    min_revisit: int = 100, date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write a record for every row of ``df`` to new archives in the folder ``path``.

    Of equal payloads of at least ``min_revisit`` bytes, the one with the
    smallest key is stored; the others become revisits. A null payload is an
    empty one. Rows that repeat the smallest key are stored each time, and null
    keys only refer to others.
    """
    body = F.coalesce(F.col(payload), F.lit(""))
    pages = df.select(F.col(key).alias("key"), F.col(url).alias("url"), body.alias("body"), F.sha2(body.cast("binary"), 256).alias("digest"))
    copies = (
        pages.where(F.octet_length("body") >= min_revisit).groupBy("digest")
        .agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    refers = F.when(F.col("first").isNotNull() & ~F.col("key").eqNullSafe(F.col("first")), F.col("first"))
    rows = pages.join(copies, "digest", "left").select(
        F.col("key").cast("string"), "url", "body", "digest", refers.cast("string").alias("refers_to")
    )

    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0
        for batch in batches:
            for row in zip(*batch.columns):
                name, link, text, digest, refers_to = (value.as_py() for value in row)
                records.append(_record(name, link, text.encode(), digest, refers_to, date))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([build_archive(records)], pa.binary())], ["value"])
                    records, size = [], 0
        if records:
            yield pa.RecordBatch.from_arrays([pa.array([build_archive(records)], pa.binary())], ["value"])

    packed = rows.mapInArrow(archives, "value binary").select(F.col("value").cast("string"))
    packed.write.option("maxRecordsPerFile", 1).option("lineSep", EMPTY_FRAME.decode()).option("compression", "none").text(path)


def _frame_end(data: memoryview, start: int) -> int:
    """End of the frame at ``start``, from the lengths of its blocks."""
    magic, length = struct.unpack_from("<II", data, start)
    if magic & 0xFFFFFFF0 == 0x184D2A50:
        return start + 8 + length
    head = data[start : start + 18]
    at, last = start + zstandard.frame_header_size(head), False
    while not last:
        block = int.from_bytes(data[at : at + 3], "little")
        if at + 3 > len(data):
            raise ValueError("the archive ends within a record")
        last, repeated = block & 1, block >> 1 & 3 == 1
        at += 3 + (1 if repeated else block >> 3)
    return at + 4 * zstandard.get_frame_parameters(head).has_checksum


def _digest_bytes(stated: str) -> tuple[str, bytes]:
    """Algorithm and value of a digest such as ``sha1:...``, written in hexadecimal or Base32 digits."""
    name, _, value = stated.partition(":")
    name = name.lower().replace("-", "")
    if name not in DIGESTS:
        raise ValueError(f"the digest {stated} is of no known kind")
    if len(value) == 2 * hashlib.new(name).digest_size:
        return name, bytes.fromhex(value)
    return name, base64.b32decode(value.upper() + "=" * (-len(value) % 8))


def _name(record_id: str | None) -> str | None:
    """The key in an id that :func:`write_archives` made, or any other id without its brackets."""
    own = PARSED_ID.fullmatch(record_id or "")
    return (own[1] if own else (record_id or "").strip("<>")) or None


def _parse(record: bytes) -> dict:
    """A record's fields; raises ValueError where headers or lengths are wrong."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if not gap or not re.fullmatch(r"WARC/1\.[01]", version) or not all(name in headers for name in NEEDED):
        raise ValueError("the record's headers are incomplete")
    length = int(headers["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError("the record's length is wrong")
    kind, payload, size = headers["warc-type"], rest[:length], None
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        stated = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
        size = stated and int(stated[1])
    digest = headers.get("warc-payload-digest")
    name, value = _digest_bytes(digest) if digest else (None, None)
    if kind == "revisit":
        payload, digest = None, value.hex() if name == "sha256" else digest
    else:
        if (size is not None and len(payload) != size) or (name and hashlib.new(name, payload).digest() != value):
            raise ValueError("the payload is not the one described")
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    return {
        "key": _name(headers["warc-record-id"]), "record_type": kind, "url": headers.get("warc-target-uri"), "payload_bytes": size,
        "payload_digest": digest, "refers_to": _name(headers.get("warc-refers-to")), "payload": payload, "problem": None,
    }


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict:
    """The dictionary of an archive's first frame, which may be compressed itself."""
    if data[:4] == FRAME_MAGIC.to_bytes(4, "little"):
        data = zstandard.ZstdDecompressor().decompressobj().decompress(data)
    return zstandard.ZstdCompressionDict(data)


def parse_archive(content: bytes) -> Iterator[dict]:
    """The archive's records in order, of any type.

    A damaged record gives a row with only its ``problem``. Where a frame's own
    length can't be read, the rest of the archive is one problem.
    """
    data, at, decompressor = memoryview(content), 0, zstandard.ZstdDecompressor()
    while at < len(data):
        try:
            end = _frame_end(data, at)
            if end > len(data):
                raise ValueError("the archive ends within a record")
        except (ValueError, struct.error, zstandard.ZstdError) as error:
            yield {"problem": f"byte {at}: {error}"}
            return
        magic = struct.unpack_from("<I", data, at)[0]
        if magic == DICTIONARY_MAGIC and at == 0:
            try:
                decompressor = zstandard.ZstdDecompressor(dict_data=_dictionary(bytes(data[8:end])))
            except zstandard.ZstdError as error:
                yield {"problem": f"byte {at}: {error}"}
        elif magic == FRAME_MAGIC:
            try:
                # Unlike a plain call, this reads frames that don't state their content's size.
                yield _parse(decompressor.decompressobj().decompress(data[at:end]))
            except (ValueError, zstandard.ZstdError) as error:
                yield {"problem": f"byte {at}: {error}"}
        at = end


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record in the archives of a folder, with the fields of ``RECORDS``.

    ``payload_digest`` is the payload's SHA-256 in hexadecimal digits. A revisit has the size
    and digest that it states for the payload it refers to, but no ``payload``; a digest of
    another kind stays as it is. Records that hold no HTTP message, such as ``warcinfo``, have
    their whole content as payload. ``problem`` says what is wrong with a damaged record.
    """
    names = [field.split()[0] for field in RECORDS.split(", ")]
    types = dict.fromkeys(names, pa.string()) | {"payload_bytes": pa.int64(), "payload": pa.binary()}

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(list(types.items()))
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for row in parse_archive(content.as_buffer()):
                    rows.append(row)
                    size += len(row.get("payload") or b"")
                    if size > ARCHIVE_BYTES // 4:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, RECORDS)
