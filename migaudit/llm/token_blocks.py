"""Token ids of a corpus in a compact binary format: patched frame-of-reference blocks.

A table of token ids is a folder of Parquet rows.  Each row is a segment: the ids of whole consecutive documents.
Its ids are cut into blocks of ``BLOCK``.  A block keeps its smallest id and, packed, each id's distance from it in as
many bits as most of the block's ids need.  The few larger distances stand in a list of exceptions.  The
byte at which each block starts is kept too, so a reader can go straight to any block.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from migaudit.llm.words import texts_of
from migaudit.session import new_run_dir
from migaudit.sources.tables import read_table

BLOCK = 128
# The share of a block's ids that its packed width must hold.
PACKED_SHARE = 0.9
SEGMENT_IDS = 1 << 16
END_ID = 2
CACHED_WORDS = 1_000_000

_PARTS = ("lows", "widths", "block_starts", "packed", "exception_places", "exceptions")
_SEGMENT = "part int, first_id long, n_ids long, doc_ids array<long>, lengths array<long>, " + ", ".join(
    f"{p} binary" for p in _PARTS)


def pack(ids: np.ndarray) -> dict[str, bytes]:
    """The parts of a segment that hold its ids (unsigned 32-bit)."""
    blocks = np.pad(ids, (0, -len(ids) % BLOCK), "edge").reshape(-1, BLOCK)
    lows = blocks.min(axis=1)
    rest = blocks - lows[:, None]
    needed = np.frexp(rest.astype(np.float64))[1].astype(np.uint8)
    place = int(PACKED_SHARE * (BLOCK - 1))
    widths = np.partition(needed, place, axis=1)[:, place]
    over = needed > widths[:, None]
    places, exceptions = np.flatnonzero(over).astype(np.uint32), rest[over]
    rest[over] = 0
    starts = np.concatenate([[0], np.cumsum(widths.astype(np.int64) * (BLOCK // 8))])
    packed = np.zeros(starts[-1], np.uint8)
    for width in np.unique(widths[widths > 0]):
        rows = np.flatnonzero(widths == width)
        bits = np.unpackbits(rest[rows].astype(">u4").view(np.uint8).reshape(len(rows), BLOCK, 4), axis=2)
        packed[_bytes_of(starts[rows], width)] = np.packbits(bits[:, :, 32 - width:].reshape(len(rows), -1), axis=1)
    parts = (lows.astype("<u4"), widths, starts[:-1].astype("<u8"), packed, places.astype("<u4"),
             exceptions.astype("<u4"))
    return dict(zip(_PARTS, (p.tobytes() for p in parts), strict=True))


def unpack(parts: dict[str, bytes], count: int) -> np.ndarray:
    """The ids that :func:`pack` was given."""
    kinds = ("<u4", np.uint8, "<u8", np.uint8, "<u4", "<u4")
    lows, widths, starts, packed, places, exceptions = (
        np.frombuffer(parts[name], kind) for name, kind in zip(_PARTS, kinds, strict=True))
    rest = np.zeros((len(lows), BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]):
        rows = np.flatnonzero(widths == width)
        bits = np.zeros((len(rows), BLOCK, 32), np.uint8)
        own = packed[_bytes_of(starts[rows].astype(np.int64), width)]
        bits[:, :, 32 - width:] = np.unpackbits(own, axis=1).reshape(len(rows), BLOCK, width)
        rest[rows] = np.packbits(bits, axis=2).reshape(len(rows), -1).view(">u4")
    rest.ravel()[places] = exceptions
    return (rest + lows[:, None]).ravel()[:count]


def _bytes_of(starts: np.ndarray, width: int) -> np.ndarray:
    return starts[:, None] + np.arange(int(width) * (BLOCK // 8))


class WordEncoder(dict):
    """Encodes texts word by word, keeping the ids of words seen before.

    The tokenizer drops white space and never joins what it separates, so a text's ids are those of its words; nor
    does it join an ASCII letter and the punctuation after it.  (Other letters may end in a mark that it joins with
    punctuation.)  It ignores case, here folded for ASCII letters.
    """

    _trailing = b".,;:!?$%&*#|)"

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)

    def __missing__(self, word: bytes) -> bytes:
        head = word.rstrip(self._trailing)
        if head and len(head) < len(word) and head[-1:].isalpha():
            ids = self[head] + self[word[len(head):]]
        else:
            ids = self.whole(word)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def whole(self, text: bytes) -> bytes:
        return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: bytes | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if b"<|" in text:  # may be a special token, which is not subject to the rules above
            return self.whole(text)
        return b"".join(map(self.__getitem__, text.lower().split()))


@functools.lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEncoder(definition)


def _segments(definition: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = _encoder(definition), TaskContext.get().partitionId(), 0
        doc_ids, texts = [], []

        def segment() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            row = {"part": part, "first_id": first, "n_ids": len(ids), "doc_ids": doc_ids,
                   "lengths": [len(t) // 4 for t in texts]} | pack(ids)
            return pa.RecordBatch.from_pylist([row], _segment_schema())

        size = 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch.column("text")), strict=True):
                ids = encoder.encode(text) + end
                if texts and size + len(ids) > 4 * SEGMENT_IDS:
                    yield segment()
                    first, size, doc_ids, texts = first + size // 4, 0, [], []
                doc_ids.append(doc_id)
                texts.append(ids)
                size += len(ids)
        if texts:
            yield segment()
    return encode


def _segment_schema() -> pa.Schema:
    longs = pa.list_(pa.int64())
    return pa.schema([("part", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", longs),
                      ("lengths", longs), *((p, pa.binary()) for p in _PARTS)])


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = unpack(row, row["n_ids"])
            ends = np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]),
                 pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary())],
                ["doc_id", "start", "ids"])


def write_token_blocks(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode the texts of ``docs`` and write their ids at ``path`` in ascending order of ``doc_id``.

    ``tokenizer`` is the definition (JSON) of a tokenizer that drops white space and ignores case.  ``end_id`` follows
    every document.  A null text counts as empty.  Rows without a ``doc_id`` come first; rows with equal ones are
    ordered by text.
    """
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text")
    ordered.mapInArrow(_segments(tokenizer, end_id), _SEGMENT).write.parquet(path)


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)`` of every document at ``path``.

    ``start`` is the number of ids before the document's first one; ``ids`` are little-endian unsigned 32-bit integers.
    """
    segments = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = segments.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    # One row for each task that wrote, so always small.
    placed = segments.join(F.broadcast(offsets), "part").withColumn("start", F.col("first_id") + F.col("before"))
    return placed.select("start", "n_ids", "doc_ids", "lengths", *_PARTS).mapInArrow(
        _documents, "doc_id long, start long, ids binary")


def token_blocks_job(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode the whole ``documents`` table and list, from the files, where each document's ids stand.

    ``tokenizer_file`` is ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` by default.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        definition = file.read()
    path = f"{new_run_dir(spark, 'token-blocks')}/ids"
    write_token_blocks(read_table(spark, root, "documents"), path, definition)
    return read_token_blocks(spark, path).select(
        "doc_id", "start", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
