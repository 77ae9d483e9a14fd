"""Connected components of a graph given as a table of links, computed with joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from migaudit.session import new_run_dir
from migaudit.sources.tables import write_and_read


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Every step points each node's larger neighbours, then its smaller ones, at its smallest neighbour.  Links
    only ever move towards smaller nodes, so the steps end with one star around each component's smallest node.
    A node with very many links is only ever aggregated and joined, never gathered.  Each step's links are written
    to the shared folder, so the loss of an executor repeats one step at most.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "components")
    links = write_and_read(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(),
        f"{folder}/0")
    state, step = None, 0
    while (now := _digest(links)) != state:
        state, step = now, step + 1
        links = write_and_read(_small_star(_large_star(links)), f"{folder}/{step}")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    larger = links.select(F.col("b").alias("a"), F.col("a").alias("v"))
    return larger.join(smallest, "a").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct()
