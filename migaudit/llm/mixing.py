"""Mixing sources to target weights by balanced sampling with the cube method.

A source whose target is q times its size takes every document floor(q) times, and one more time with the
probability that is left.  These probabilities are moved, three documents at a time, along directions that change
neither the expected number of documents nor the expected number of words, until each is 0 or 1.  Only the last one
or two documents of a source are rounded.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from migaudit.llm.stages import whole_row
from migaudit.session import new_run_dir
from migaudit.sources.tables import read_table, write_and_read

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
# Documents balanced together in one task; what each group leaves open is balanced again in the next step.
GROUP_ROWS = 2_000
_EPSILON = 1e-9


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``(source, n_rows, source_size, target)``: how many words the mix takes of each source.

    Sources in code-point order, null last, weigh ``weights`` in turn and share the size of all of ``sizes(source,
    size)``.  No target is above ``most`` times its source's size; the others share what is over by weight.
    """
    sources = sizes.groupBy("source").agg(F.count("*").alias("n_rows"), F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    limit = most * F.col("source_size")
    # With the sources in the order in which a growing share reaches their limits, a share would be what the first n
    # limits leave of the total, over the remaining weight.  The right n gives the largest.
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    remaining = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    shares = sources.withColumn("weight", weight).withColumn("share", left / remaining)
    return shares.withColumn("share", F.max("share").over(everything)).select(
        "source", "n_rows", "source_size",
        F.least(limit.cast("double"), F.col("share") * F.col("weight")).alias("target"))


def flight(chances: np.ndarray, sizes: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Move the chances to 0 or 1 but for two at most, keeping their sum and their sum weighted by size.

    Three documents always leave one direction free.  The step's length is drawn so that each chance stays the same on
    average.  Documents are taken in the given order, so the last ones are the likeliest to stay open.
    """
    chances, active = chances.tolist(), []
    draws = iter(random.random(2 * len(chances) + 2).tolist())
    sizes = sizes.tolist()
    for i, chance in enumerate(chances):
        if 0 < chance < 1:
            active.append(i)
        while len(active) == 3:
            a, b, c = (sizes[j] for j in active)
            way = (b - c, c - a, a - b) if a != b or b != c else (1, -1, 0)
            up = min((1 - chances[j]) / w if w > 0 else chances[j] / -w for j, w in zip(active, way, strict=True) if w)
            down = min(chances[j] / w if w > 0 else (1 - chances[j]) / -w for j, w in zip(active, way, strict=True) if w)
            step = up if next(draws) * (up + down) < down else -down
            for j, w in zip(active, way, strict=True):
                moved = chances[j] + step * w
                chances[j] = 0.0 if moved < _EPSILON else 1.0 if moved > 1 - _EPSILON else moved
            active = [j for j in active if 0 < chances[j] < 1]
    return np.array(chances)


def landing(chances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the one or two chances still open so that the words taken change least.

    If a long document is among them, one other document's turn then makes up for what is left over.
    """
    rest = np.flatnonzero((chances > 0) & (chances < 1))
    if not len(rest):
        return chances
    options = [np.array([n >> i & 1 for i in range(len(rest))]) for n in range(2 ** len(rest))]
    off = [((o - chances[rest]) * sizes[rest]).sum() for o in options]
    best = int(np.argmin(np.abs(off)))
    out = chances.copy()
    out[rest] = options[best]
    after = np.abs(off[best] + (1 - 2 * out) * sizes)
    turned = int(np.argmin(after))
    if after[turned] < abs(off[best]):
        out[turned] = 1 - out[turned]
    return out


def _balance(step: int, last: bool, seed: int):
    def balance(key: tuple, rows: pa.Table) -> pa.Table:
        # Long documents first: the few that are left open, and may be rounded, are then short ones.
        rows = rows.sort_by([("size", "descending"), ("doc_id", "ascending")])
        random = np.random.default_rng(zlib.crc32(repr((seed, step, *(k.as_py() for k in key))).encode()))
        sizes = rows.column("size").to_numpy()
        chances = flight(rows.column("chance").to_numpy(), sizes, random)
        if last:
            chances = landing(chances, sizes)
        return rows.set_column(rows.schema.get_field_index("chance"), "chance", pa.array(chances))
    return balance


def _drawn(units: DataFrame, largest: int, seed: int) -> DataFrame:
    """``units`` with every chance moved to 0 or 1, in steps that each leave two open in each group at most."""
    folder = new_run_dir(units.sparkSession, "mix")
    done, step = None, 0
    while True:
        groups = math.ceil(largest / GROUP_ROWS)
        schema = "source string, group long, doc_id long, size long, chance double"
        grouped = units.select("source", F.pmod(F.xxhash64("doc_id", F.lit(seed + step)), F.lit(groups)).alias("group"),
                               "doc_id", "size", "chance")
        moved = write_and_read(grouped.groupBy("source", "group").applyInArrow(
            _balance(step, groups <= 1, seed), schema), f"{folder}/{step}").drop("group")
        settled = moved.where("chance in (0, 1)")
        done = settled if done is None else done.unionByName(settled)
        if groups <= 1:
            return done
        units = moved.where("chance not in (0, 1)")
        largest, step = 2 * groups, step + 1


def mix_report(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES,
               seed: int = 7) -> DataFrame:
    """How often the mix takes each row: ``(doc_id, source, size, source_size, target, copies)``.

    Sizes are words.  See :func:`source_targets` for the targets.  Rows that share ``doc_id`` and ``source``, nulls
    included, are drawn together.  Documents without words, and sources of only such, may be taken or not;
    they add nothing.  The same input and ``seed`` give the same mix.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "source", word_count(docs["text"]).alias("size"))
    rows = write_and_read(rows, f"{new_run_dir(docs.sparkSession, 'mix-sizes')}/sizes")
    targets = write_and_read(source_targets(rows, weights, most),
                             f"{new_run_dir(docs.sparkSession, 'mix-targets')}/targets")
    largest = targets.agg(F.coalesce(F.max("n_rows"), F.lit(0))).first()[0]
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = targets.select(F.col("source").alias("of"), "source_size", "target", F.floor(times).alias("whole"),
                           (times - F.floor(times)).alias("chance"))
    same_source = F.col("source").eqNullSafe(F.col("of"))
    units = rows.groupBy("doc_id", "source").agg(F.sum("size").alias("size")).join(rates, same_source).select(
        "doc_id", "source", "size", "chance")
    drawn = _drawn(units, max(largest, 1), seed).where("chance = 1").select(
        F.col("doc_id").alias("id"), F.col("source").alias("from"), F.lit(1).alias("more"))
    return rows.join(rates, same_source).join(
        drawn, F.col("doc_id").eqNullSafe(F.col("id")) & F.col("source").eqNullSafe(F.col("from")), "left").select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("whole") + F.coalesce("more", F.lit(0))).cast("int").alias("copies"))


def mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 7) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as :func:`mix_report` says."""
    copies = mix_report(docs, weights, most, seed).where("copies > 0").select(
        F.col("doc_id").alias("id"), F.col("source").alias("from"), "copies").distinct()
    taken = docs.select("doc_id", "source", whole_row(docs.columns)).join(
        copies, F.col("doc_id").eqNullSafe(F.col("id")) & F.col("source").eqNullSafe(F.col("from")))
    return taken.select(F.explode(F.array_repeat("row", F.col("copies"))).alias("row")).select("row.*")


def mix_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The mix of the whole ``documents`` table: words taken of each document."""
    report = mix_report(read_table(spark, root, "documents"))
    return report.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                         "source", "copies")
