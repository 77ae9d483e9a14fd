"""The corpus pipeline: from raw documents to shards of a clean, mixed training corpus.

Each stage is a function of (spark, docs, folder of the input tables) that returns the documents it passes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from migaudit.llm.decontamination import drop_contaminated
from migaudit.llm.mixing import mixed
from migaudit.llm.near_dedup import drop_near_duplicates
from migaudit.llm.quality_rules import quality_filter
from migaudit.llm.sharding import interleaved_shards
from migaudit.session import new_run_dir
from migaudit.sources.tables import read_table, write_and_read


def filter_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality_filter(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that contain no item of the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document as often as its source's target asks for."""
    return mixed(docs)


def cut_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All rows with their shard and their slot in it."""
    return interleaved_shards(docs)


STAGES = [
    ("quality rules", filter_quality),
    ("near-duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table; each stage's result is written before the next one reads it."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_and_read(stage(spark, docs, root), f"{folder}/{number}")
    return docs
