"""Documents packed into training sequences of a fixed number of tokens.

Groups of documents are packed by best fit on their own. Sequences that are
nearly full are finished; the others become items themselves and are packed
again with those of other groups, in fewer groups each time.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding

from kindred.llm import text_arrays as ta
from kindred.llm.batches import store
from kindred.llm.word_memo import WordMemo

LENGTH = 2048
# Items packed together in one task.
GROUP_ITEMS = 50_000
# A sequence with at most this many free places is finished.
NEARLY_FULL = 16
# Id after each document's own.
DOCUMENT_END = 0

# A space starts a new piece of text if no white space follows it. These bytes can begin white space.
_MAY_BE_SPACE = ta.byte_table([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


# How byte-level BPE tokenizers of this family cut text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """Token ids of texts under a byte-level BPE tokenizer.

    ``ranks`` is the content of its rank file: a token in Base64 and its id on
    each line. ``SPLIT`` joins a space with the word after it and nothing else
    across that border, so each word is encoded once and then remembered.
    """

    def __init__(self, ranks: bytes):
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = Encoding("ranks", pat_str=SPLIT, mergeable_ranks=tokens, special_tokens={})
        self.memo = WordMemo()

    def __call__(self, texts: ta.Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and the bounds of each text's in them. Each text ends with ``DOCUMENT_END``."""
        data = texts.data
        begins = np.zeros(len(data) + 1, dtype=bool)
        begins[:-2] = (data[:-1] == 0x20) & ~_MAY_BE_SPACE[data[1:]] if len(data) > 1 else False
        # A space at the end of a text has nothing after it.
        begins[np.maximum(texts.offsets - 1, 0)] = False
        begins[texts.offsets] = True
        begins[-1] = False
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        raw = data.tobytes()

        def encode(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            words = [raw[a:b].decode() for a, b in zip(starts[places].tolist(), ends[places].tolist())]
            ids = list(map(self.encoding.encode_ordinary, words))
            lengths = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
            return lengths, np.fromiter((i for x in ids for i in x), dtype=np.uint32, count=int(lengths.sum()))

        hashes = ta.span_hashes(ta.prefix_sums(ta._BYTE_CODES[data]), starts, ends)
        entries = self.memo.find(hashes, encode)
        lengths = self.memo.lengths[entries]
        bounds = np.concatenate([[0], np.cumsum(ta.sum_by_text(lengths, np.searchsorted(starts, texts.offsets)) + 1)])
        ids = np.full(int(bounds[-1]), DOCUMENT_END, dtype=np.uint32)
        own = np.ones(len(ids), dtype=bool)
        own[bounds[1:] - 1] = False
        ids[own] = self.memo.values[ta.ragged_index(self.memo.starts[entries], lengths)]
        return ids, bounds


def token_pieces(df: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Each document's tokens in pieces of at most ``length``.

    Only longer documents have more than one; all but the first are then full.
    Returns ``key``, ``piece``, ``start`` and ``length`` in tokens, and
    ``ids_crc32`` of the ids as little-endian unsigned 32-bit numbers. A null
    or empty text is a document of one token, its end. ``ranks`` is the content
    of the tokenizer's rank file.
    """
    context = df.sparkSession.sparkContext
    shared = context.broadcast(ranks)

    def rows(batches):
        encoder = Encoder(shared.value)
        for batch in batches:
            for texts in ta.slices(batch.column(1)):
                ids, bounds = encoder(texts)
                sizes = np.diff(bounds)
                pieces = -(-sizes // length)
                of = np.repeat(np.arange(len(texts)), pieces)
                piece = ta.ragged_index(np.zeros(len(texts), dtype=np.int64), pieces)
                first = sizes - (pieces - 1) * length
                start = np.where(piece > 0, first[of] + (piece - 1) * length, 0)
                size = np.where(piece > 0, length, first[of])
                at = (bounds[:-1][of] + start).tolist()
                crc = [zlib.crc32(ids[a : a + n].astype("<u4").tobytes()) for a, n in zip(at, size.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(texts.first + of)), *map(pa.array, (piece.astype(np.int32), start, size)),
                     pa.array(crc, pa.int64())],
                    [key, "piece", "start", "length", "ids_crc32"],
                )

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, text).mapInArrow(rows, f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and place in it for each item, largest first, each into the fullest bin with room for it."""
    bins, places = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes), dtype=np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0  # bit r of rooms: some bin has r free places
    order = np.argsort(-sizes, kind="stable")
    for i, size in zip(order.tolist(), sizes[order].tolist()):
        wide = rooms >> size
        if wide:
            room = size + (wide & -wide).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, opened = capacity, opened, opened + 1
        bins[i], places[i] = chosen, capacity - room
        left = room - size
        if left:
            if not with_room[left]:
                rooms |= 1 << left
            with_room[left].append(chosen)
    return bins, places


def _packer(capacity: int, level: int) -> Callable[[pa.Table], pa.Table]:
    def pack(table: pa.Table) -> pa.Table:
        bins, offset, length = (table[c].to_numpy() for c in ("sequence_id", "offset", "length"))
        _, item = np.unique(bins, return_inverse=True)
        fill = np.bincount(item, weights=length).astype(np.int64)
        chosen, place = best_fit(fill, capacity)
        full = np.bincount(chosen, weights=fill).astype(np.int64)
        # Level and group make the number of a sequence its own among all tasks.
        base = (level << 56) + (int(table["group"][0].as_py()) << 28)
        new = {"sequence_id": base + chosen[item], "offset": offset + place[item], "filled": full[chosen][item]}
        for name, values in new.items():
            table = table.set_column(table.schema.get_field_index(name), name, pa.array(values))
        return table

    return pack


def pack(pieces: DataFrame, length: int = LENGTH, group_items: int = GROUP_ITEMS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and the ``offset`` in that sequence.

    ``pieces`` needs a column ``length`` of 1 to ``length``; its other columns
    are kept, but none may be named like the new ones. Sequences have no gaps.
    """
    items = pieces.withColumns({
        "sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long"), "filled": F.col("length"),
    })
    items = store(items, "pieces")
    count, done, level = items.count(), [], 0
    while True:
        groups = max(1, -(-count // group_items))
        grouped = items.withColumn("group", F.pmod(F.xxhash64("sequence_id"), F.lit(groups)))
        packed = store(grouped.groupBy("group").applyInArrow(_packer(length, level + 1), grouped.schema).drop("group"), "pieces")
        underfull = packed.where(F.col("filled") < length - NEARLY_FULL)
        left = underfull.agg(F.count_distinct("sequence_id")).first()[0]
        level += 1
        # One group has seen all that is left; or nothing much fits together any more.
        if groups == 1 or left > 0.99 * count:
            done.append(packed)
            break
        done.append(packed.where(F.col("filled") >= length - NEARLY_FULL))
        items, count = underfull, left
    return reduce(DataFrame.unionByName, done).drop("filled")


def pack_documents(df: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Tokenize and pack all rows: the columns of ``token_pieces``, ``sequence_id`` and ``offset``."""
    return pack(token_pieces(df, ranks, key, text, length), length)
