"""A Merkle tree over a corpus: one root vouches for every document, and a short proof ties each document to it.

Every source has a tree of its own, and the roots of these trees are the leaves of one more tree.  Trees are
evaluated by time-forward processing.  A node sends its digest as a message to its parent's label, and messages are
served in the order of labels.  Spark's sorted shuffle is the external part of that queue: it brings a block of
``BLOCK`` neighbouring nodes together, and a priority queue within the block evaluates ``LEVELS`` levels at once.  A
reversed sweep over the same blocks then hands each node the siblings on its way to the root.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from migaudit.session import new_run_dir
from migaudit.sources.tables import read_table, write_and_read

FAN_OUT = 16
LEVELS = 3
BLOCK = FAN_OUT**LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_PROOF = "array<struct<left: string, right: string>>"
_ARROW_PROOF = pa.struct([("left", pa.string()), ("right", pa.string())])


def digest_of(*parts: Column) -> Column:
    """Hexadecimal sha256 of all values: ``-`` for a null, else the number of bytes, a colon and the value as text."""
    texts = [p.cast("string") for p in parts]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)).cast("binary"), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof; it is the true one only for an unaltered leaf."""
    return F.aggregate(proof, leaf, lambda digest, run: F.sha2(
        F.concat(run["left"], digest, run["right"]).cast("binary"), 256))


def proof_text(proof: Column) -> Column:
    """All digests of a proof, from the leaf's siblings up to those below the root, left to right."""
    return F.array_join(F.transform(proof, lambda run: F.concat(run["left"], run["right"])), "")


def _evaluate(digests: list[str], size: int) -> dict[tuple[int, int], list[str]]:
    """The runs of children of every node above a block's ``digests``, keyed by the node's (level, place).

    ``size`` is the number of nodes in the whole tree on the level of ``digests``; a level of one node ends the tree.
    """
    runs: dict[tuple[int, int], list[str]] = {}
    if size == 1:
        return runs
    messages = [((1, i // FAN_OUT), i, digest) for i, digest in enumerate(digests)]
    sizes = [size]
    for _ in range(LEVELS):
        sizes.append(-(-sizes[-1] // FAN_OUT))
    while messages:
        label = messages[0][0]
        run = []
        while messages and messages[0][0] == label:
            run.append(heapq.heappop(messages)[2])
        runs[label] = run
        level, place = label
        if level < LEVELS and sizes[level] > 1:
            digest = sha256("".join(run).encode()).hexdigest()
            heapq.heappush(messages, ((level + 1, place // FAN_OUT), place, digest))
    return runs


def _ordered(nodes: pa.Table) -> pa.Table:
    return nodes.sort_by("position")


def _block_root(key: tuple, nodes: pa.Table) -> pa.Table:
    """The digest on top of one block, as a node of the next pass."""
    size = nodes["size"][0].as_py()
    digests = _ordered(nodes)["digest"].to_pylist()
    runs = _evaluate(digests, size)
    top = sha256("".join(runs[max(runs)]).encode()).hexdigest() if runs else digests[0]
    return pa.table({"tree": [key[0].as_py()], "position": pa.array([key[1].as_py()], pa.int64()), "digest": [top],
                     "size": pa.array([-(-size // BLOCK)], pa.int64())})


def _deliver(key: tuple, nodes: pa.Table, above: pa.Table) -> pa.Table:
    """Give every node of a block its proof: its siblings in the block, then the proof of the block's root."""
    nodes = _ordered(nodes)
    runs = _evaluate(nodes["digest"].to_pylist(), nodes["size"][0].as_py())
    ends = {max(runs): above["proof"][0].as_py()} if runs else {(0, 0): above["proof"][0].as_py()}
    for label in sorted(runs, reverse=True):
        suffix, (level, place) = ends.pop(label), label
        run = runs[label]
        for i in range(len(run)):
            siblings = {"left": "".join(run[:i]), "right": "".join(run[i + 1:])}
            ends[(level - 1, place * FAN_OUT + i)] = [siblings, *suffix]
    proofs = pa.array([ends[(0, i)] for i in range(len(nodes))], pa.list_(_ARROW_PROOF))
    for name in ("subroot", "root"):
        nodes = nodes.append_column(name, pa.array([above[name][0].as_py()] * len(nodes), pa.string()))
    return nodes.append_column("proof", proofs)


def _numbered(nodes: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Add each node's ``position`` in its ``tree``, from 0 in ``order``, and the tree's ``size``.

    All nodes are sorted by ranges, so a tree that holds most of them spreads over many tasks.
    """
    place = F.monotonically_increasing_id()
    rows = write_and_read(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn(
        "place", place), f"{folder}/sorted").withColumn("part", F.shiftright("place", 33))
    parts = rows.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    tree = Window.partitionBy("tree")
    starts = parts.select("tree", "part", (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias(
        "start"), F.sum("n").over(tree).alias("size"))
    return write_and_read(rows.join(starts, ["tree", "part"]).withColumn(
        "position", F.col("place") + F.col("start")).drop("place", "part", "start"), f"{folder}/numbered")


def _passes(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """The nodes at the foot of each pass, up to one node for every tree."""
    passes = [nodes]
    largest = nodes.agg(F.max("size")).first()[0] or 1
    while largest > 1:
        blocks = passes[-1].select("tree", "position", "digest", "size").groupBy(
            "tree", F.floor(F.col("position") / BLOCK).alias("block"))
        passes.append(write_and_read(blocks.applyInArrow(
            _block_root, "tree string, position long, digest string, size long"), f"{folder}/{len(passes)}"))
        largest = -(-largest // BLOCK)
    return passes


def _sweep_back(passes: list[DataFrame], above: DataFrame) -> DataFrame:
    """The nodes of the first pass with their ``subroot``, ``root`` and ``proof``, given those of the trees' roots."""
    for nodes in reversed(passes):
        # A tree's root is not part of a pass of its own; it takes over the proof as it is.
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
        block = F.floor(F.col("position") / BLOCK)
        messages = above.select("tree", "position", "subroot", "root", "proof")
        above = nodes.groupBy("tree", block.alias("block")).cogroup(messages.groupBy("tree", "position")).applyInArrow(
            _deliver, f"{fields}, subroot string, root string, proof {_PROOF}")
    return above


def merkle_manifest(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per row of ``docs``: ``(doc_id, source, leaf, subroot, root, proof)`` and the columns in ``carry``.

    ``docs`` needs the columns of ``FIELDS``.  A leaf is the digest of these values.  The leaves of a source are taken
    in ascending order of ``doc_id``, nulls first; every ``FAN_OUT`` neighbours become one node until one is left, the
    ``subroot``.  A source's only leaf is its subroot.  The subroots, ordered by source with a null source first, lead
    to the ``root`` in the same way.  ``proof`` holds for each level the siblings to the left and right as hexadecimal
    text; :func:`folded` recomputes the root from it.

    Rows with equal ids are ordered by their digests, so the root depends on the rows alone, not on their order.  Null
    and empty texts have different digests.  An empty table gives no rows.
    """
    folder = new_run_dir(docs.sparkSession, "merkle-manifest")
    # A null source sorts before every other one, the empty text included.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    leaves = docs.select(tree.alias("tree"), "doc_id", digest_of(*(F.col(f) for f in FIELDS)).alias("digest"),
                         *(F.col(f"`{c}`").alias(f"carried_{i}") for i, c in enumerate(carry)))
    passes = _passes(_numbered(leaves, ["doc_id", "digest"], f"{folder}/leaves"), f"{folder}/trees")

    subroots = passes[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), "digest")
    top = _passes(_numbered(subroots, ["source_tree"], f"{folder}/subroots"), f"{folder}/top")
    none = F.lit(None).cast("string")
    root = top[-1].select("tree", "position", none.alias("subroot"), F.col("digest").alias("root"),
                          F.array().cast(_PROOF).alias("proof"))
    roots = _sweep_back(top, root).select(F.col("source_tree").alias("tree"), F.lit(0).cast("long").alias("position"),
                                          F.col("digest").alias("subroot"), "root", "proof")
    source = F.when(F.col("tree") != "", F.expr("substring(tree, 2)"))
    return _sweep_back(passes, write_and_read(roots, f"{folder}/roots")).select(
        "doc_id", source.alias("source"), F.col("digest").alias("leaf"), "subroot", "root", "proof",
        *(F.col(f"carried_{i}").alias(c) for i, c in enumerate(carry)))


def tamper_report(docs: DataFrame, altered: Column) -> DataFrame:
    """Whether each document's proof still leads to the root after the text of some was put in lower case.

    ``altered`` marks the rows whose text had its letters A-Z lower-cased after the manifest was made.
    """
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    text = F.when(altered, lower).otherwise(F.col("text"))
    now = digest_of(*(text if f == "text" else F.col(f) for f in FIELDS))
    manifest = merkle_manifest(docs.select(*FIELDS, now.alias("leaf_now")), ["leaf_now"])
    return manifest.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(proof_text(F.col("proof")).cast("binary"), 256).alias("proof_sha256"),
        folded(F.col("leaf_now"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def tamper_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of ``documents``, checked after a fifth of the ids had their texts lower-cased."""
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return tamper_report(read_table(spark, root, "documents"), altered)
