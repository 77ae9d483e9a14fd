"""Cutting a corpus into shards that all hold the same mixture: proportional stratified interleaving.

Each source's rows are shuffled by a seeded hash and ranked.  In the order of their fractional ranks the sources are
spread evenly over the whole, so a cut into equal runs gives every shard each source's share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from migaudit.llm.stages import whole_row
from migaudit.sources.tables import read_table

SHARDS = 8
# Rows ranked together in one task.
GROUP_ROWS = 1_000


def _ranked(rows: DataFrame, strata: list[str], place: Column, groups: Column, order: list) -> DataFrame:
    """Add ``rank``, from 0, of each row in its stratum by ``place`` (0 to 1) and then ``order``.

    Rows are ranked in groups of neighbouring places, on top of the number of rows in the groups before; so even a
    stratum with most of the rows is ranked by many tasks.
    """
    rows = rows.withColumn("group", F.least(F.floor(place * groups), groups - 1))
    counts = rows.groupBy(*strata, "group").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy(*strata).orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*(F.col(s).alias(f"of_{s}") for s in strata), F.col("group").alias("of_group"),
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    same = F.col("group") == F.col("of_group")
    for s in strata:
        same &= F.col(s).eqNullSafe(F.col(f"of_{s}"))
    within = Window.partitionBy(*strata, "group").orderBy(*order)
    return rows.withColumn("rank", F.row_number().over(within) - 1).join(starts, same).withColumn(
        "rank", F.col("rank") + F.col("start")).drop("group", "start", "of_group", *(f"of_{s}" for s in strata))


def interleaved_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 7) -> DataFrame:
    """``docs``, with all its columns, and each row's ``shard`` and ``slot`` (its place in the shard, from 0).

    The numbers of rows of any two shards differ by one at most; so do, but for rounding, those of each source.
    ``docs`` needs ``doc_id`` and ``source``; a null source is a source of its own.  Rows with equal ids follow each
    other in an arbitrary order.  Columns of ``docs`` named ``shard`` or ``slot`` are replaced.
    """
    own = [c for c in docs.columns if c not in ("shard", "slot")]
    totals = docs.groupBy("source").agg(F.count("*").alias("n"))
    totals = totals.select(F.col("source").alias("of"), "n", F.sum("n").over(Window.partitionBy()).alias("total"))
    shuffled = F.xxhash64(F.lit(seed), "doc_id")
    rows = docs.select(whole_row(own), "doc_id", "source", shuffled.alias("key")).join(
        totals, F.col("source").eqNullSafe(F.col("of"))).drop("of")

    groups = F.ceil(F.col("n") / GROUP_ROWS)
    rows = _ranked(rows, ["source"], F.col("key") / 2.0**64 + 0.5, groups, ["key", "doc_id"])
    rows = rows.withColumn("place", (F.col("rank") + 0.5) / F.col("n")).drop("rank")
    rows = _ranked(rows, [], F.col("place"), F.ceil(F.col("total") / GROUP_ROWS), ["place", "source"])
    shard = F.floor(F.col("rank") * shards / F.col("total"))
    first = F.ceil(shard * F.col("total") / shards)
    return rows.select("row.*", shard.cast("int").alias("shard"), (F.col("rank") - first).alias("slot"))


def shards_job(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every row of ``documents``, with the sizes and checksums that a loader verifies."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return interleaved_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")
