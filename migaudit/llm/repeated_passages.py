"""Removing passages that an earlier document, or an earlier place in the same one, already has.

A passage is a window of ``WINDOW`` words.  Each window belongs to its least run of ``ANCHOR`` words by hash, its
anchor, so equal windows have equal anchors.  Windows with an anchor that occurs once are unique.  For the others the
texts around each anchor are indexed in shards by anchor: a compressed full-text index over a wavelet tree, in which
backward search finds every place of a window.  Every text so meets only the shards that can hold its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from migaudit.llm.stages import write_and_free
from migaudit.llm.words import WordHasher, sequence_hashes, span_hashes, texts_of
from migaudit.session import new_run_dir
from migaudit.sources.tables import read_table

WINDOW = 20
ANCHOR = 5
# Pieces of text indexed together in one task.  Anchors with more different pieces than that get no index.
SHARD_PIECES = 20_000
WORD_BYTES = 4


def pieces_by_anchor(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same anchor: the anchors' hashes, first windows and numbers of windows."""
    anchors = sequence_hashes(words, ANCHOR)
    if len(words) < WINDOW:
        return anchors[:0], np.empty(0, np.int64), np.empty(0, np.int64)
    around = np.lib.stride_tricks.sliding_window_view(anchors, WINDOW - ANCHOR + 1)
    places = np.arange(len(around)) + around.argmin(axis=1)
    first = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
    return anchors[places[first]], first, np.diff(np.append(first, len(around)))


class WaveletTree:
    """Counts how often a symbol occurs before a place, from one bit per symbol and level."""

    def __init__(self, symbols: np.ndarray):
        self.levels = max(int(symbols.max(initial=0)).bit_length(), 1)
        self.words, self.counts, self.zeros = [], [], []
        for level in reversed(range(self.levels)):
            bits = (symbols >> level & 1).astype(bool)
            padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
            padded[: len(bits)] = bits
            words = np.packbits(padded, bitorder="little").view("<u8")
            self.words.append(words)
            self.counts.append(np.concatenate([[0], np.cumsum(np.bitwise_count(words).astype(np.int64))]))
            self.zeros.append(len(bits) - int(bits.sum()))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """For each pair, the number of times the symbol occurs before the place."""
        low, high = np.zeros_like(places), places
        for i, level in enumerate(reversed(range(self.levels))):
            one = (symbols >> level & 1).astype(bool)
            low, high = (np.where(one, self.zeros[i] + ones, at - ones)
                         for at in (low, high) for ones in (self._ones(i, at),))
        return high - low

    def _ones(self, level: int, places: np.ndarray) -> np.ndarray:
        word, bit = places >> 6, (places & 63).astype(np.uint64)
        before = self.words[level][word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.counts[level][word] + np.bitwise_count(before)


class TextIndex:
    """A full-text index of a sequence of symbols, in which 0 ends each piece, for patterns of ``WINDOW`` symbols."""

    def __init__(self, text: np.ndarray):
        order, length = text, 1
        while length < WINDOW:
            after = np.append(order[length:], np.zeros(min(length, len(order)), order.dtype))[: len(order)]
            _, order = np.unique(order * (int(order.max()) + 1) + after, return_inverse=True)
            length *= 2
        self.places = np.argsort(order, kind="stable")
        self.before = WaveletTree(text[self.places - 1])
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.text = text

    def find(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The interval of places, in index order, that hold the same words as each of the windows.

        The search goes backwards through all windows at once.  One that is down to a single place, its own, is done
        and keeps an interval of one place, which need not be the window's start.
        """
        low, high = np.zeros(len(windows), np.int64), np.full(len(windows), len(self.text))
        active = np.arange(len(windows))
        for i in reversed(range(WINDOW)):
            symbols = self.text[windows[active] + i]
            low[active] = self.starts[symbols] + self.before.rank(symbols, low[active])
            high[active] = self.starts[symbols] + self.before.rank(symbols, high[active])
            active = active[high[active] - low[active] > 1]
        return low, high


def _piece_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pieces of each text by anchor, with a hash of all their words as ``content``."""
    hasher = WordHasher()
    for batch in batches:
        found = []
        for text in texts_of(batch.column("text")):
            words = hasher(text)
            anchors, first, count = pieces_by_anchor(words)
            content = span_hashes(words, first, first + count + WINDOW - 1) if len(first) else anchors
            # First window and number of windows (less than WINDOW) share one number: pieces are many, and get shuffled.
            found.append((anchors.view(np.int64), content.view(np.int64), first * WINDOW + count))
        if found:
            rows = [np.repeat(batch.column(name).to_numpy(), [len(f[0]) for f in found]) for name in ("doc_id", "version")]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*map(np.concatenate, zip(*found, strict=True)), *rows)],
                                             ["anchor", "content", "span", "doc_id", "version"])


def _word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words, as 4-byte hashes, of the pieces listed with each text."""
    hasher = WordHasher()
    for batch in batches:
        pieces = batch.column("pieces").flatten()
        first, count = np.divmod(pieces.field("span").to_numpy(), WINDOW)
        sizes = count + WINDOW - 1
        cuts = np.cumsum([0, *batch.column("pieces").value_lengths().to_pylist()])
        data = []
        for text, low, high in zip(texts_of(batch.column("text")), cuts[:-1], cuts[1:], strict=True):
            starts, size = first[low:high], sizes[low:high]
            places = np.arange(size.sum()) + np.repeat(starts - np.cumsum(size) + size, size)
            data.append((hasher(text) >> np.uint64(32)).astype(np.uint32)[places])
        if data:
            offsets = (WORD_BYTES * np.append(0, np.cumsum(sizes))).astype(np.int32)
            words = pa.Array.from_buffers(pa.binary(), len(sizes), [None, *map(pa.py_buffer, (
                offsets.tobytes(), np.concatenate(data).tobytes()))])
            doc_ids = np.repeat(batch.column("doc_id").to_numpy(), np.diff(cuts))
            yield pa.RecordBatch.from_arrays(
                [pieces.field("anchor"), pieces.field("content"), pa.array(doc_ids), pa.array(first), words],
                ["anchor", "content", "doc_id", "first", "words"])


def _earliest(pieces: pa.Table) -> pa.Table:
    """For each window of each piece of a shard, where the same words occur first."""
    words = [np.frombuffer(w, np.uint32) for w in pieces.column("words").to_pylist()]
    counts = np.array([len(w) - WINDOW + 1 for w in words])
    starts = np.cumsum([0] + [len(w) + 1 for w in words[:-1]])
    flat = np.zeros(starts[-1] + len(words[-1]) + 1, np.int64)
    _, symbols = np.unique(np.concatenate(words), return_inverse=True)
    inside = np.ones(len(flat), bool)
    inside[starts[1:] - 1] = inside[-1] = False
    flat[inside] = symbols + 1

    piece = np.repeat(np.arange(len(words)), counts)
    offset = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    windows = starts[piece] + offset
    doc_ids = pieces.column("doc_id").to_numpy()[piece]
    places = pieces.column("first").to_numpy()[piece] + offset
    by_place = np.lexsort((places, doc_ids))
    age = np.full(len(flat), len(piece))
    age[windows[by_place]] = np.arange(len(piece))

    index = TextIndex(flat)
    low, high = index.find(windows)
    first = np.arange(len(piece))
    several = high - low > 1
    if several.any():
        found, where, back = np.unique(low[several], return_index=True, return_inverse=True)
        ranges = np.stack([found, high[several][where]], axis=1).ravel()
        oldest = np.minimum.reduceat(np.append(age[index.places], len(piece)), ranges)[::2]
        first[several] = by_place[oldest[back]]
    cuts = np.append(0, np.cumsum(counts))
    lists = [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(x[first])) for x in (doc_ids, places)]
    return pa.table([pieces.column("anchor"), pieces.column("content"), *lists], ["anchor", "content", "in_doc", "at"])


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = {"n_words": [], "n_removed": [], "text": []}
        windows = batch.column("repeated").flatten().to_numpy()
        cuts = np.cumsum([0, *batch.column("repeated").value_lengths().fill_null(0).to_pylist()])
        for text, low, high in zip(texts_of(batch.column("text")), cuts[:-1], cuts[1:], strict=True):
            words = kept = (text or b"").split()
            if high > low:
                changes = np.zeros(len(words) + 1, np.int64)
                starts = np.unique(windows[low:high])
                changes[starts] += 1
                changes[starts + WINDOW] -= 1
                kept = list(compress(words, (np.cumsum(changes[:-1]) == 0).tolist()))
            out["n_words"].append(len(words))
            out["n_removed"].append(len(words) - len(kept))
            out["text"].append(b" ".join(kept))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(out["n_words"], pa.int64()), pa.array(out["n_removed"], pa.int64()),
             pa.array(out["text"], pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])


def _earliest_of_common(pieces: DataFrame) -> DataFrame:
    """What :func:`_earliest` gives, for anchors with too many different pieces for one task.

    Their windows are brought together by all of their words instead, so they spread over many tasks.
    """
    windows = pieces.select("anchor", "content", "doc_id", "first", "words", F.explode(F.sequence(
        F.lit(0), (F.octet_length("words") / WORD_BYTES).cast("int") - WINDOW)).alias("i")).select(
        "anchor", "content", "i", F.struct("doc_id", (F.col("first") + F.col("i")).alias("at")).alias("place"),
        F.substring("words", F.col("i") * WORD_BYTES + 1, F.lit(WINDOW * WORD_BYTES)).alias("window"))
    oldest = windows.groupBy("window").agg(F.min("place").alias("oldest"))
    lists = windows.join(oldest, "window").groupBy("anchor", "content").agg(
        F.array_sort(F.collect_list(F.struct("i", "oldest"))).alias("w"))
    return lists.select("anchor", "content", F.col("w.oldest.doc_id").alias("in_doc"), F.col("w.oldest.at").alias("at"))


def _with_versions(docs: DataFrame) -> DataFrame:
    """``(doc_id, text, version)``: version is 0 but for rows that share a ``doc_id``, where it is a hash of the text."""
    ids = docs.select(F.col("doc_id").cast("long"))
    again = write_and_free(ids.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 and doc_id is not null"),
                           f"{new_run_dir(docs.sparkSession, 'repeated-ids')}/ids")
    return docs.select(F.col("doc_id").cast("long"), "text").join(again, "doc_id", "left").select(
        "doc_id", "text", F.when(F.col("n").isNotNull(), F.xxhash64("text")).otherwise(F.lit(0)).alias("version"))


def repeated_windows(docs: DataFrame, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """``(doc_id, version, repeated)``: for each piece with any, the first words of windows that also occur earlier.

    ``docs`` has ``doc_id``, ``text`` and ``version``, which tells apart the texts of rows that share a ``doc_id``.
    """
    folder = new_run_dir(docs.sparkSession, "repeated-passages")
    texts = docs.where("doc_id is not null")
    # Found twice, as storing the pieces of all texts takes more room than the texts.
    pieces = texts.mapInArrow(_piece_batches, "anchor long, content long, span long, doc_id long, version long")
    shared = write_and_free(pieces.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"),
                            f"{folder}/shared-anchors")
    contents = write_and_free(pieces.join(shared, "anchor"), f"{folder}/pieces")

    # Copies of a whole piece are decided by the earliest one.
    oldest = write_and_free(contents.groupBy("anchor", "content").agg(
        F.min(F.struct("doc_id", "span", "version")).alias("p")).select("anchor", "content", "p.*"), f"{folder}/distinct")
    several = write_and_free(oldest.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), f"{folder}/several")

    # The windows of one piece differ, so an anchor with one content needs no search, and its words are not fetched.
    start, count = F.floor(F.col("span") / WINDOW), F.pmod("span", F.lit(WINDOW)).cast("int")
    alone = oldest.join(several, "anchor", "left_anti").select(
        "anchor", "content", F.array_repeat("doc_id", count).alias("in_doc"), F.sequence(start, start + count - 1).alias("at"))
    listed = oldest.join(several, "anchor", "left_semi").groupBy("doc_id", "version").agg(
        F.collect_list(F.struct("anchor", "content", "span")).alias("pieces"))
    searched = write_and_free(texts.join(listed, ["doc_id", "version"]).dropDuplicates(["doc_id", "version"]).mapInArrow(
        _word_batches, "anchor long, content long, doc_id long, first long, words binary"), f"{folder}/searched")

    common = several.where(F.col("n") > shard_pieces).select("anchor")
    shards = searched.count() // shard_pieces + 1
    earliest = searched.join(common, "anchor", "left_anti").groupBy(
        F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard")).applyInArrow(
        _earliest, "anchor long, content long, in_doc array<long>, at array<long>")
    earliest = earliest.unionByName(_earliest_of_common(searched.join(common, "anchor", "left_semi"))).unionByName(alone)
    places = F.arrays_zip("in_doc", "at")
    own = contents.select("anchor", "content", "doc_id", "version", start.alias("first")).join(
        earliest, ["anchor", "content"]).select("doc_id", "version", F.filter(F.transform(places, lambda p, i: F.when(
            (p["in_doc"] < F.col("doc_id")) | (p["at"] < F.col("first") + i), F.col("first") + i)),
            lambda x: x.isNotNull()).alias("repeated"))
    return write_and_free(own.where(F.size("repeated") > 0), f"{folder}/repeated")


def without_repeated_passages(docs: DataFrame, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """``(doc_id, n_words, n_removed, text)``: texts without the words of windows that occur earlier.

    Earlier means in a document with a smaller ``doc_id``, or before in the same one.  Windows are judged on the texts as
    given.  The words left are joined by one space; null texts count as empty.  Rows without a ``doc_id`` are neither
    compared nor changed.  Rows that share one count as one document: a window goes if any of them has it at an earlier word,
    so equal rows do not remove each other's words.  ``shard_pieces`` bounds the text indexed in one task.
    """
    texts = _with_versions(docs)
    repeated = repeated_windows(texts, shard_pieces).groupBy("doc_id", "version").agg(
        F.flatten(F.collect_list("repeated")).alias("repeated"))
    return texts.join(repeated, ["doc_id", "version"], "left").mapInArrow(
        _digest_batches, "doc_id long, n_words long, n_removed long, text string")


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each text of the whole ``documents`` table, as a checksum."""
    return without_repeated_passages(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
