"""Near-duplicate embeddings: an inverted index of product codes, searched with every vector, and exact reranking.

A vector is stored in the ``PROBES`` lists whose centres are nearest to it, with its residual to the centre coded in
``SUBSPACES`` bytes.  Within a list, inner products with coded vectors are sums of table entries.  How far such a sum
can be from the true cosine is known for each coded vector, so none above the limit is lost there; what remains is
compared exactly in double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from migaudit.llm.components import connected_components
from migaudit.llm.stages import write_and_free
from migaudit.llm.vectors import is_finite, lengths, matrix, unit_rows
from migaudit.session import new_run_dir
from migaudit.sources.tables import read_table, write_and_read

COSINE = 0.9
SUBSPACES, CODEWORDS = 8, 256
# Two vectors at the limit share one of 4 lists in 97 of 100 cases, and at a cosine of 0.95 in 99.6 (226 lists).
PROBES = 4
# The index has as many lists as the root of the number of vectors, and is fitted on so many vectors for each.
MAX_LISTS, SAMPLE_PER_LIST = 16_384, 16
# Centres are less alike than this, so that a dense group of near copies has one centre and is not torn apart.
MAX_CENTRE_COSINE = 0.8
# Members of a list that are compared in one task; longer lists are dealt to several tasks.
BLOCK = 32_768
_TILE = 256

_ENTRY = ("list int, vec_id long, copies long, lists array<int>, vector binary, code binary, least float")
_FOUND = "vec_id long, links long, lowest long"


@dataclass
class ProductIndex:
    """Unit centres of the inverted lists and, for each subspace, the codewords of residuals."""

    centres: np.ndarray
    codewords: np.ndarray

    def pad(self, x: np.ndarray) -> np.ndarray:
        return np.pad(x, ((0, 0), (0, self.centres.shape[1] - x.shape[1]))).astype(np.float32)

    def nearest_lists(self, x: np.ndarray) -> np.ndarray:
        """For each row of ``x`` the numbers of its nearest lists, ascending; -1 where a list cannot be needed.

        A neighbour's own nearest centre is at most two limit angles farther from the row than the row's own.
        """
        near = x @ self.centres.T
        count = min(PROBES, len(self.centres))
        lists = np.argpartition(-near, count - 1, axis=1)[:, :count]
        angles = np.arccos(np.clip(np.take_along_axis(near, lists, 1), -1, 1))
        reach = angles.min(axis=1, keepdims=True) + 2 * np.arccos(COSINE) + 1e-3
        return np.sort(np.where(angles <= reach, lists, -1), axis=1).astype(np.int32)

    def encode(self, x: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the residuals to the given lists, and the least table sum that a neighbour can have.

        With y = code + error and a neighbour x at cosine s, x lies at s*y plus sqrt(1 - s*s) in a direction across y.
        Its product with the code is therefore at least s * (y * code) - sqrt(1 - s*s) * |error across y|.
        """
        rest = (x - self.centres[lists]).reshape(len(x), SUBSPACES, -1)
        codes = np.empty((len(x), SUBSPACES), np.uint8)
        coded = self.centres[lists].reshape(rest.shape).copy()
        for m, words in enumerate(self.codewords):
            codes[:, m] = (rest[:, m] @ words.T - (words**2).sum(axis=1) / 2).argmax(axis=1)
            coded[:, m] += words[codes[:, m]]
        coded = coded.reshape(x.shape)
        along = (x * coded).sum(axis=1)
        across = np.sqrt(np.maximum(((x - coded)**2).sum(axis=1) - (1 - along)**2, 0))
        least = np.minimum(COSINE * along, along) - np.sqrt(1 - COSINE**2) * across - 1e-3
        return codes, least.astype(np.float32)


def fit_index(sample: np.ndarray, lists: int) -> ProductIndex:
    """Centres and codewords learned from the unit vectors in ``sample``."""
    x = np.pad(sample, ((0, 0), (0, -sample.shape[1] % SUBSPACES))).astype(np.float32)
    centres = x[:1]
    for at in range(0, len(x), _TILE):
        apart = x[at:at + _TILE][(x[at:at + _TILE] @ centres.T).max(axis=1) < MAX_CENTRE_COSINE]
        chosen: list[int] = []
        for i, alike in enumerate(apart @ apart.T >= MAX_CENTRE_COSINE):
            if not alike[chosen].any():
                chosen.append(i)
        centres = np.concatenate([centres, apart[chosen]])[:lists]
        if len(centres) == lists:
            break
    x = x[:32 * CODEWORDS]
    rest = (x - centres[(x @ centres.T).argmax(axis=1)]).reshape(len(x), SUBSPACES, -1).transpose(1, 0, 2)
    codewords = []
    for part in rest:
        words = part[np.linspace(0, len(part) - 1, CODEWORDS).astype(int)]
        for _ in range(5):
            code = (part @ words.T - (words**2).sum(axis=1) / 2).argmax(axis=1)
            sums = np.zeros_like(words)
            np.add.at(sums, code, part)
            used = np.bincount(code, minlength=CODEWORDS)[:, None]
            words = np.where(used > 0, sums / np.maximum(used, 1), words)
        codewords.append(words)
    return ProductIndex(centres, np.stack(codewords))


def _entries(index: ProductIndex, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Store every vector in its lists."""
    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            raw = matrix(batch.column("embedding"), width)
            x = index.pad(unit_rows(raw))
            lists = index.nearest_lists(x)
            rows, places = np.nonzero(lists >= 0)
            codes, least = index.encode(x[rows], lists[rows, places])
            exact = raw.astype(np.float32) if batch.column("embedding").type.value_type == pa.float32() else raw
            vectors = pa.array([v.tobytes() for v in exact], pa.binary())
            yield pa.RecordBatch.from_arrays([
                pa.array(lists[rows, places]), batch.column("vec_id").take(pa.array(rows)),
                batch.column("copies").take(pa.array(rows)), pa.array(list(lists[rows]), pa.list_(pa.int32())),
                vectors.take(pa.array(rows)), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(least)],
                ["list", "vec_id", "copies", "lists", "vector", "code", "least"])
    return store


def _compare(index: ProductIndex, width: int, number_size: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """Find the links between the members of one list, or between two blocks of a long one.

    Returns for each linked vector its number of links and the lowest id that it reaches over links found here; a pair
    that shares several lists counts in the first one only.
    """
    def compare(key: tuple, members: pa.Table) -> pa.Table:
        at_list, low, high = (k.as_py() for k in key)
        members = members.sort_by("vec_id")
        raw = np.frombuffer(b"".join(members["vector"].to_pylist()), f"f{number_size}").reshape(-1, width)
        x = unit_rows(raw.astype(np.float64))
        rough = index.pad(x)
        codes = np.frombuffer(b"".join(members["code"].to_pylist()), np.uint8).reshape(-1, SUBSPACES)
        least = members["least"].to_numpy()
        copies = members["copies"].to_numpy()
        lists = members["lists"].combine_chunks().flatten().to_numpy().reshape(len(x), -1)
        block = members["block"].to_numpy()
        stored = np.flatnonzero(block == low)
        asking = stored if low == high else np.flatnonzero(block == high)
        links, group = np.zeros(len(x), np.int64), np.arange(len(x))
        for at in range(0, len(asking), _TILE):
            tile = asking[at:at + _TILE]
            parts = rough[tile].reshape(len(tile), SUBSPACES, -1)
            sums = np.tile(rough[tile] @ index.centres[at_list], (len(stored), 1))
            for m, words in enumerate(index.codewords):
                sums += (words @ parts[:, m].T)[codes[stored, m]]
            likely = sums >= least[stored][:, None]
            if low == high:
                likely &= stored[:, None] < tile
            rows = np.flatnonzero(likely.any(axis=1))
            a, b = np.nonzero(likely[rows] & (x[stored[rows]] @ x[tile].T >= COSINE))
            a, b = stored[rows[a]], tile[b]
            earlier = np.zeros(len(a), bool)
            for i in range(lists.shape[1]):
                of_a = lists[a, i]
                earlier |= (of_a >= 0) & (of_a < at_list) & (lists[b] == of_a[:, None]).any(axis=1)
            a, b = a[~earlier], b[~earlier]
            links += np.bincount(a, copies[b], len(x)).astype(np.int64) + np.bincount(b, copies[a], len(x)).astype(np.int64)
            _merge(group, a, b)
        ids, linked = members["vec_id"].to_numpy(), links > 0
        return pa.table({"vec_id": ids[linked], "links": links[linked], "lowest": ids[group[linked]]})
    return compare


def _merge(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give all members of linked groups the lowest number among them."""
    while len(apart := np.flatnonzero(group[a] != group[b])):
        a, b = a[apart], b[apart]
        lowest = np.arange(len(group))
        np.minimum.at(lowest, np.maximum(group[a], group[b]), np.minimum(group[a], group[b]))
        while (lowest[lowest] != lowest).any():
            lowest = lowest[lowest]
        group[:] = lowest[group]


def _links(vectors: DataFrame, width: int, count: int) -> DataFrame:
    """Links between the distinct vectors of one length: ``(vec_id, links, lowest)``, several rows for a vector."""
    wanted = min(MAX_LISTS, int(np.ceil(np.sqrt(count))))
    every = max(1, count // (SAMPLE_PER_LIST * wanted))
    sample = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(every)) == 0).select("embedding").toArrow()
    if not len(sample):
        sample = vectors.select("embedding").limit(1).toArrow()
    index = fit_index(unit_rows(matrix(sample["embedding"].combine_chunks(), width)), wanted)

    entries = vectors.mapInArrow(_entries(index, width), _ENTRY)
    blocks = write_and_read(entries.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")),
                            f"{new_run_dir(vectors.sparkSession, 'embedding-lists')}/blocks")
    block = F.pmod(F.xxhash64("vec_id"), "blocks").cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tasks = entries.join(blocks, "list").withColumn("block", block).select("*", other.alias("other"))
    number_size = 4 if vectors.schema["embedding"].dataType.elementType.typeName() == "float" else 8
    return tasks.groupBy("list", F.least("block", "other").alias("low"), F.greatest("block", "other").alias(
        "high")).applyInArrow(_compare(index, width, number_size), _FOUND)


def near_duplicate_embeddings(embeddings: DataFrame) -> DataFrame:
    """One row per row of ``embeddings(vec_id, embedding)``: ``(vec_id, n_links, component_id, kept)``.

    Vectors are linked if their cosine is ``COSINE`` or more.  ``n_links`` counts the vectors linked directly,
    ``component_id`` is the smallest id reachable over links, the vector's own included, and ``kept`` marks the row
    that has this id.  Equal vectors are searched once and counted as often as they occur.

    Null, empty and zero vectors and those with a null or infinite component are linked with nothing, as are vectors
    of different lengths.  Ids should be unique: rows that share one belong to one component, and their links add
    up.  Rows without an id are not compared.  Other columns are ignored.
    """
    folder = new_run_dir(embeddings.sparkSession, "near-embeddings")
    rows = embeddings.select("vec_id", "embedding")
    usable = is_finite(F.col("embedding")) & F.exists("embedding", lambda c: c != 0) & F.col("vec_id").isNotNull()
    # Two hashes tell vectors apart; unusable ones get none.
    keys = [F.when(usable, F.xxhash64(F.lit(i), "embedding")).alias(f"key{i}") for i in range(2)]
    hashed = write_and_read(rows.select("vec_id", *keys), f"{folder}/hashed")
    distinct = write_and_read(hashed.where("key0 is not null").groupBy("key0", "key1").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies")), f"{folder}/distinct")
    vectors = write_and_free(rows.where(usable).join(distinct.select(F.col("first").alias("vec_id"), "copies"), "vec_id"),
                             f"{folder}/vectors")

    found = None
    for width, count in lengths(vectors).items():
        same_length = vectors.where(F.size("embedding") == width)
        links = write_and_free(_links(same_length, width, count), f"{folder}/links-{width}")
        found = links if found is None else found.unionByName(links)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("lowest").alias("b")))
    summed = found.groupBy(F.col("vec_id").alias("first")).agg(F.sum("links").alias("links"))
    groups = distinct.join(summed, "first", "left").join(components.withColumnRenamed("node", "first"), "first", "left")
    component = F.coalesce("component", "first", "vec_id")
    return hashed.join(groups, ["key0", "key1"], "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def near_duplicate_embeddings_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicates among all rows of ``embeddings``."""
    return near_duplicate_embeddings(read_table(spark, root, "embeddings"))
