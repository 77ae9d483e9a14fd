"""Benchmark decontamination: find documents that contain test items.

Windows as long as an item, or as the document if that is shorter, slide over a document.  Window and item are compared by 64-bit SimHash fingerprints first;
an index over blocks of their bits finds every item within the Hamming radius.  The pairs found are then verified by
the exact weighted similarity of their word runs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from migaudit.llm.words import WordHasher, sequence_hashes, texts_of
from migaudit.session import new_run_dir
from migaudit.sources.tables import read_table, write_and_read

SHINGLE = 5
SIMILARITY = 0.75
# Fingerprints at the similarity wanted differ in 11 of 64 bits on average, with a deviation of 3.
RADIUS = 24
BLOCKS, BLOCK_BITS = 8, 8
# Test items are held in memory in parts of this much text; each part takes one more pass over the documents.
PART_BYTES = 16 << 20

# Case, punctuation and white space do not tell a copy from its original.
_SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
_NEAR = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)) <= RADIUS // BLOCKS
_MATCHES = "array<struct<item_id: long, start: long, n_words: long, similarity: double>>"


def _bit_sums(shingles: np.ndarray) -> np.ndarray:
    """Running sums, from the start, of the shingles' bits as +1 and -1."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32)
    return np.vstack([np.zeros((1, 64), np.int32), np.cumsum(2 * bits - 1, axis=0)])


def fingerprints(sums: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    """SimHash, as 8 bytes, of the ``count`` shingles from each start on."""
    return np.packbits(sums[starts + count] - sums[starts] > 0, axis=1)


@dataclass
class _Item:
    item_id: int
    n_words: int
    shingles: Counter


class BenchmarkIndex:
    """Test items whose windows share one shingle length, indexed by fingerprint and by shingle."""

    def __init__(self, items: list[tuple[int, np.ndarray]], shingle: int):
        self.shingle = shingle
        runs = [sequence_hashes(words, shingle) for _, words in items]
        self.items = [_Item(item_id, len(words), Counter(r.tolist()))
                      for (item_id, words), r in zip(items, runs, strict=True)]
        self.prints = np.vstack([fingerprints(_bit_sums(r), np.array([0]), len(r)) for r in runs])
        self.lengths = np.array([item.n_words for item in self.items])
        order = np.concatenate(runs)
        by_hash = np.argsort(order, kind="stable")
        self.hashes, self.owners = order[by_hash], np.repeat(np.arange(len(runs)), [len(r) for r in runs])[by_hash]
        # One bit for each value of a hash's top bits rules out most shingles of a document at once.
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.hashes >> np.uint64(44)] = True

    def within_radius(self, prints: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Pairs (row of ``prints``, item) within the radius.

        Of fingerprints that differ in ``RADIUS`` bits at most, at least one block differs in no more than its share.
        """
        near = np.zeros((len(prints), len(items)), bool)
        for block in range(BLOCKS):
            near |= _NEAR[prints[:, block, None], self.prints[items, block]]
        row, item = np.nonzero(near)
        distance = np.bitwise_count(prints[row] ^ self.prints[items[item]]).sum(axis=1)
        return np.stack([row, items[item]])[:, distance <= RADIUS]

    def search(self, words: np.ndarray) -> dict[int, tuple[float, int]]:
        """By item, the similarity and negated start of the most similar window of a document, the first of equals.

        Only windows that hold a shingle of some item can be similar to it, so only those are fingerprinted.  A document
        shorter than an item is one window.
        """
        shingles = sequence_hashes(words, self.shingle)
        hits = np.flatnonzero(self.seen[shingles >> np.uint64(44)])
        left = np.searchsorted(self.hashes, shingles[hits])
        right = np.searchsorted(self.hashes, shingles[hits], side="right")
        hits, left, right = hits[left < right], left[left < right], right[left < right]
        best: dict[int, tuple[float, int]] = {}
        if not len(hits):
            return best
        reach = int(self.lengths.max())
        for group in np.split(np.arange(len(hits)), np.flatnonzero(np.diff(hits) > reach) + 1):
            items = np.unique(np.concatenate([self.owners[left[i]:right[i]] for i in group]))
            low = max(0, int(hits[group[0]]) - reach)
            sums = _bit_sums(shingles[low:int(hits[group[-1]]) + reach + 1])
            for length in np.unique(self.lengths[items]):
                count = min(int(length) - self.shingle + 1, len(shingles))
                starts = np.unique((hits[group, None] - np.arange(count)).ravel())
                starts = starts[(starts >= 0) & (starts + count <= len(shingles))]
                if not len(starts):
                    continue
                prints = fingerprints(sums, starts - low, count)
                for row, item in self.within_radius(prints, items[self.lengths[items] == length]).T.tolist():
                    at = int(starts[row])
                    found = similarity(Counter(shingles[at:at + count].tolist()), self.items[item].shingles)
                    if found >= SIMILARITY:
                        best[item] = max(best.get(item, (0.0, 0)), (found, -at))
        return best


def similarity(a: Counter, b: Counter) -> float:
    """Shared weight over total weight; a shingle weighs as much as the times it occurs."""
    return (a & b).total() / (a | b).total()


def _matcher(items: list[tuple[int, str]]):
    """A function from a column of texts to the matches of ``items`` in each."""
    hasher = WordHasher(_SEPARATORS, fold_case=True)
    by_shingle: dict[int, list] = {}
    for item_id, text in items:
        words = hasher(text.encode())
        if len(words):
            by_shingle.setdefault(min(len(words), SHINGLE), []).append((item_id, words))
    indexes = [BenchmarkIndex(part, shingle) for shingle, part in sorted(by_shingle.items())]

    @F.arrow_udf(_MATCHES)
    def matches(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts_of(texts):
            words = hasher(text)
            out.append([
                {"item_id": index.items[i].item_id, "start": -start, "n_words": index.items[i].n_words,
                 "similarity": found}
                for index in indexes for i, (found, start) in sorted(index.search(words).items())])
        return pa.array(out, pa.list_(pa.struct([
            ("item_id", pa.int64()), ("start", pa.int64()), ("n_words", pa.int64()), ("similarity", pa.float64())])))

    return matches


def benchmark_parts(text: Column, benchmark: DataFrame, part_bytes: int = PART_BYTES) -> list[Callable[[], Column]]:
    """Functions that each read one part of ``benchmark``, of about ``part_bytes`` of text, and find its items.

    They return for each text an array of the items it contains: item, first word, words and similarity.  ``benchmark``
    has ``item_id`` and ``text``.  Items without a word or a text match nothing; repeated items each match.  Items
    shorter than ``SHINGLE`` words match as a whole.  A null or empty text matches nothing.
    """
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = size // part_bytes + 1

    def matches(part: int) -> Column:
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        return _matcher([tuple(r) for r in rows])(text)

    return [partial(matches, part) for part in range(parts)]


def _found(docs: DataFrame, key: Column, parts: list[Callable[[], Column]]) -> DataFrame:
    """``key`` of the documents with each match.

    With several parts, the matches of one are written before the next is read, so memory holds one part at a time.
    """
    def of_part(matches: Callable[[], Column]) -> DataFrame:
        return docs.select(key, F.explode(matches()).alias("m")).select("*", "m.*").drop("m")

    if len(parts) == 1:
        return of_part(parts[0])
    folder = new_run_dir(docs.sparkSession, "benchmark-matches")
    for number, matches in enumerate(parts):
        write_and_read(of_part(matches), f"{folder}/part={number}")
    return docs.sparkSession.read.parquet(folder).drop("part")


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """One row per document and test item it contains: ``(doc_id, item_id, start, n_words, similarity)``.

    ``start`` counts the words, without punctuation, before the most similar window.  See :func:`benchmark_parts`.
    """
    return _found(docs, docs["doc_id"], benchmark_parts(docs["text"], benchmark, part_bytes))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """``docs``, with all its columns, without the documents that contain a test item."""
    parts = benchmark_parts(docs["text"], benchmark, part_bytes)
    if len(parts) == 1:
        return docs.where(F.size(parts[0]()) == 0)
    text_id = F.sha2(docs["text"], 256).alias("text_id")
    leaks = _found(docs, text_id, parts).select("text_id").distinct()
    rows = docs.select(text_id, F.struct(*docs.columns).alias("row"))
    return rows.join(leaks, "text_id", "left_anti").select("row.*")


def contaminated_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Test items of the ``benchmark`` table in the whole ``documents`` table."""
    return contaminated_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
