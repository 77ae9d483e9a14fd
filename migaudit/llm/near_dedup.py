"""Near-duplicate documents: circulant MinHash, banding and exact Jaccard verification.

A text is the set of its distinct runs of ``SHINGLE`` words.  Its signature needs two permutations only: the
first scatters the runs over a 32-bit circle, the second, shifted by k places around the circle, gives
coordinate k as the smallest value it takes.  Signatures are cut into bands; texts that share a band are
compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from migaudit.llm.components import connected_components
from migaudit.llm.stages import whole_row
from migaudit.llm.words import WordHasher, shingle_set, texts_of
from migaudit.session import new_run_dir
from migaudit.sources.tables import read_table, write_and_read

SHINGLE = 5
SIMILARITY_PERCENT = 75
# At the similarity wanted, two texts share none of 32 bands of 4 coordinates with a probability of 5 in a million.
BANDS, ROWS = 32, 4
# The lowest bits of the 128 coordinates agree for half of the unlike ones and all of the like ones: 112 expected
# at the similarity wanted, with a deviation of 3.7.  Pairs below this many are not compared exactly.
AGREEING_BITS = 90
# A finer sketch of 1,024 such bits: 896 expected at the similarity wanted, with a deviation of 10.6.
FINE_BITS, FINE_AGREEING = 1024, 840
# Buckets with fewer members are compared with their smallest id; all their pairs together are few.
LARGE_BUCKET = 8
# A task compares two blocks of a bucket, each of about this many runs (32 MB).
BLOCK_RUNS = 1 << 22

_SKETCH = ("doc_id long, n_shingles long, set_high long, set_low long, bits_high long, bits_low long, "
           "bands array<long>")


def _second_permutation(x: np.ndarray) -> np.ndarray:
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    x ^= x >> np.uint32(16)
    return x


def signature(shingles: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """Circulant MinHash of a set of 64-bit run hashes."""
    places = (shingles * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)).astype(np.uint32)
    shifts = np.arange(size, dtype=np.uint32)[:, None]
    lowest = np.full(size, 2**32 - 1, np.uint32)
    for at in range(0, len(places), 512):
        np.minimum(lowest, _second_permutation(places[at:at + 512] + shifts).min(axis=1), out=lowest)
    return lowest


def _band_hashes(lowest: np.ndarray) -> list[int]:
    grid = lowest[:BANDS * ROWS].reshape(BANDS, ROWS)
    return [xxhash.xxh3_64_intdigest(row.tobytes(), seed=i) - 2**63 for i, row in enumerate(grid)]


def _lowest_bits(lowest: np.ndarray) -> np.ndarray:
    return np.packbits((lowest & np.uint32(1)).astype(bool)).view(np.int64)


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(fold_case=True)
    for batch in batches:
        counts, hashes, bands = [], [], []
        for text in texts_of(batch.column("text")):
            shingles = shingle_set(hasher(text), SHINGLE)
            counts.append(len(shingles))
            whole = np.frombuffer(xxhash.xxh3_128_digest(shingles.tobytes()), np.int64)
            lowest = signature(shingles)
            bands.append(_band_hashes(lowest) if len(shingles) else [])
            hashes.append(np.concatenate([whole, _lowest_bits(lowest)]))
        parts = np.array(hashes, np.int64).reshape(-1, 4).T
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(counts, pa.int64()),
             *(pa.array(np.ascontiguousarray(p)) for p in parts), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_high", "set_low", "bits_high", "bits_low", "bands"])


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's runs, with the bands and the finer sketch that tell which sets to compare."""
    hasher = WordHasher(fold_case=True)
    for batch in batches:
        sets = [shingle_set(hasher(text), SHINGLE) for text in texts_of(batch.column("text"))]
        lowest = [signature(runs, FINE_BITS) for runs in sets]
        columns = [[np.array(_band_hashes(x), np.int64) for x in lowest], map(_lowest_bits, lowest), sets]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), *(pa.array([x.tobytes() for x in c], pa.binary()) for c in columns)],
            ["doc_id", "bands", "bits", "runs"])


def _links_between_components(key: tuple, members: pa.Table) -> pa.Table:
    """Links that join components of one bucket, or of two blocks of a large one.

    Every pair of members of different components is compared, but once a link has joined two components, their
    other members are not, so there are fewer links than components.  A pair that shares several buckets is compared
    in the first one only.
    """
    band, low, high = (k.as_py() for k in key)
    ids, block = members["doc_id"].to_numpy(), members["block"].to_numpy()
    bands, bits = (np.frombuffer(b"".join(members[c].to_pylist()), kind).reshape(len(ids), -1)
                  for c, kind in (("bands", np.int64), ("bits", np.uint64)))
    sets = [np.frombuffer(runs, np.uint64) for runs in members["runs"].to_pylist()]
    sizes = np.array([len(runs) for runs in sets])
    group = np.unique(members["component"].to_numpy(), return_inverse=True)[1]
    stored = np.flatnonzero(block == low)
    found = []
    for a in np.flatnonzero(block == high):
        others = stored[stored < a] if low == high else stored
        others = others[group[others] != group[a]]
        others = others[100 * np.minimum(sizes[others], sizes[a]) >= SIMILARITY_PERCENT * np.maximum(sizes[others], sizes[a])]
        others = others[np.bitwise_count(bits[others] ^ bits[a]).sum(axis=1) <= FINE_BITS - FINE_AGREEING]
        others = others[bands[a, (bands[others] == bands[a]).argmax(axis=1)] == band]
        if not len(others):
            continue
        runs = np.concatenate([sets[b] for b in others])
        places = np.minimum(np.searchsorted(sets[a], runs), sizes[a] - 1)
        common = np.add.reduceat(sets[a][places] == runs, np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
        for b in others[100 * common >= SIMILARITY_PERCENT * (sizes[a] + sizes[others] - common)]:
            if group[a] != group[b]:
                group[group == group[b]] = group[a]
                found.append((ids[a], ids[b]))
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(fold_case=True)
    last_text, last_set = None, None
    for batch in batches:
        keep = []
        for a, b in zip(texts_of(batch.column("text_a")), texts_of(batch.column("text_b")), strict=True):
            if b != last_text:
                last_text, last_set = b, shingle_set(hasher(b), SHINGLE)
            own = shingle_set(hasher(a), SHINGLE)
            common = len(np.intersect1d(own, last_set, assume_unique=True))
            keep.append(100 * common >= SIMILARITY_PERCENT * (len(own) + len(last_set) - common))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep))


def _may_be_similar(a: str, b: str):
    """Whether sizes and signature bits leave room for the similarity wanted."""
    agreeing = 128 - F.bit_count(F.col(f"{a}.bits_high").bitwiseXOR(F.col(f"{b}.bits_high"))) - F.bit_count(
        F.col(f"{a}.bits_low").bitwiseXOR(F.col(f"{b}.bits_low")))
    sizes = (F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles"))
    return (100 * F.least(*sizes) >= SIMILARITY_PERCENT * F.greatest(*sizes)) & (agreeing >= AGREEING_BITS)


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose full texts are similar enough."""
    with_a = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    with_both = with_a.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return with_both.select("a", "b", "text_a", "text_b").mapInArrow(_verify_batches, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Components of near-duplicate texts: ``(doc_id, n_shingles, component_id, kept)``, one row per row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Texts with equal sets of runs are first
    reduced to one representative.  In every band's bucket each representative is compared with one member: the most
    typical one of a large bucket, the smallest id of others.  That costs one comparison per member however large the
    bucket is.  Buckets that then still hold several components have their members of different components compared
    as well, in blocks inside tasks, so no link that changes the result is left out.  ``component_id`` is the smallest
    ``doc_id`` reachable over links and ``kept`` marks its row.

    A null or wordless text has no runs and is linked with nothing.  Rows that share a ``doc_id`` belong
    to one component and are all kept if it is the smallest.  Rows without a ``doc_id`` stay alone and are kept,
    with a null ``component_id``.
    """
    folder = new_run_dir(docs.sparkSession, "near-duplicates")
    texts = docs.select("doc_id", "text")
    sketches = write_and_read(texts.mapInArrow(_sketch_batches, _SKETCH), f"{folder}/sketches")

    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    smallest = filled.groupBy("set_high", "set_low").agg(F.min("doc_id").alias("a"))
    copies = filled.join(smallest, ["set_high", "set_low"]).where("doc_id <> a").select(
        F.col("doc_id").alias("b"), "a")
    originals = filled.join(copies.select(F.col("b").alias("doc_id")), "doc_id", "left_anti")

    size_and_bits = F.struct("doc_id", "n_shingles", "bits_high", "bits_low")
    members = originals.select(F.explode("bands").alias("band"), size_and_bits.alias("m"))
    buckets = members.groupBy("band").agg(F.min("m").alias("first"), F.max("m.doc_id").alias("last"),
                                          F.count("*").alias("n")).where("first.doc_id <> last")
    shared = write_and_read(members.join(buckets, "band").select("band", "m", "first", "n"), f"{folder}/buckets")
    typical = write_and_read(_typical_members(shared.where(F.col("n") >= LARGE_BUCKET)), f"{folder}/typical")

    # Only texts that share a bucket are compared, so the others are not read or shuffled again.
    sharing = write_and_read(shared.select("m.doc_id").distinct(), f"{folder}/sharing")
    texts = write_and_read(texts.join(sharing, "doc_id", "left_semi"), f"{folder}/texts")

    pivots = shared.join(typical, "band", "left").select("m", F.coalesce("typical", "first").alias("pivot"))
    candidates = pivots.where("m.doc_id <> pivot.doc_id").where(_may_be_similar("m", "pivot")).select(
        F.col("m.doc_id").alias("a"), F.col("pivot.doc_id").alias("b")).distinct()
    links = write_and_read(_verified(candidates, texts).unionByName(copies), f"{folder}/links")
    components = write_and_read(connected_components(links), f"{folder}/components")

    more = write_and_read(_between_components(shared, components, texts), f"{folder}/more-links")
    if not more.isEmpty():
        components = connected_components(links.unionByName(more))
    component = F.coalesce("component", "doc_id")
    return sketches.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def _typical_members(shared: DataFrame) -> DataFrame:
    """For each bucket its most ``typical`` member, whose signature bits are nearest to what most members have.

    Copies that each differ from one original in other places resemble the original more than each other.
    """
    bits = [(half, i) for half in ("bits_high", "bits_low") for i in range(64)]
    counts = shared.groupBy("band").agg(F.count("*").alias("n"), *(
        F.sum(F.shiftrightunsigned(f"m.{half}", i).bitwiseAND(F.lit(1))).alias(f"{half}_{i}") for half, i in bits))

    def majority(half: str) -> Column:
        return reduce(Column.bitwiseOR, (F.when(2 * F.col(f"{half}_{i}") > F.col("n"), F.shiftleft(
            F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")) for i in range(64))).alias(half)

    members = shared.join(counts.select("band", majority("bits_high"), majority("bits_low")), "band")
    distance = F.bit_count(F.col("m.bits_high").bitwiseXOR(F.col("bits_high"))) + F.bit_count(
        F.col("m.bits_low").bitwiseXOR(F.col("bits_low")))
    return members.groupBy("band").agg(F.min(F.struct(distance.alias("distance"), "m"))["m"].alias("typical"))


def _between_components(shared: DataFrame, components: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between texts that share a bucket but not yet a component.

    Comparing with one member of a bucket cannot link two members that only resemble each other.  Buckets of two are
    done by then.  Texts of the others go to the tasks as sets of runs, in blocks of bounded size, and only links that
    join components come back.
    """
    placed = shared.select("band", "m.doc_id", "m.n_shingles").join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "band", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component"))
    mixed = placed.groupBy("band").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"),
        F.ceil(F.sum("n_shingles") / BLOCK_RUNS).cast("int").alias("blocks")).where("low <> high and n > 2")
    placed = write_and_read(placed.join(mixed.select("band", "blocks"), "band").drop("n_shingles"),
                            f"{new_run_dir(texts.sparkSession, 'mixed-buckets')}/members")
    sets = texts.join(placed.select("doc_id").distinct(), "doc_id", "left_semi").mapInArrow(
        _set_batches, "doc_id long, bands binary, bits binary, runs binary")
    block = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    members = placed.join(sets, "doc_id").withColumn("block", block).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return members.groupBy("band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias(
        "high")).applyInArrow(_links_between_components, "a long, b long")


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, root, "documents"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row left of each group of near-duplicates, that with the smallest ``doc_id``.

    Rows are told apart by a hash of ``doc_id`` and text, so different texts may share an id or have none.  Of rows
    with the same id and text one stays.  Null and wordless texts all stay.  See :func:`near_duplicates`.
    """
    folder = new_run_dir(docs.sparkSession, "one-of-each")
    # The id counts as text, as a hash passes over nulls.
    row_id = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text")
    found = write_and_read(near_duplicates(docs.select(row_id.alias("doc_id"), "text")).where("n_shingles > 0").groupBy(
        F.col("doc_id").alias("row_id")).agg(F.first("component_id").alias("component"), F.count("*").alias("n")).where(
        "n > 1 or component <> row_id"), f"{folder}/found")

    # The smallest row id of a component stands for it; its row has to be compared with the others as well.
    copies = found.where("component <> row_id").select("row_id", "component")
    members = copies.unionByName(copies.select(F.col("component").alias("row_id"), "component").distinct())
    ids = docs.select(row_id.alias("row_id"), "doc_id").join(members, "row_id")
    kept = ids.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_id")).alias("least"))
    dropped = write_and_read(members.join(kept.select("least.row_id"), "row_id", "left_anti").select("row_id"),
                             f"{folder}/dropped")

    rows = docs.select(row_id.alias("row_id"), whole_row(docs.columns))
    left = rows.join(dropped, "row_id", "left_anti")
    repeated = found.where("n > 1").select("row_id")
    if not repeated.isEmpty():
        left = left.join(repeated, "row_id", "left_anti").unionByName(
            left.join(repeated, "row_id", "left_semi").dropDuplicates(["row_id"]))
    return left.select("row.*")
