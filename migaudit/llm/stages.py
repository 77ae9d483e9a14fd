"""Passing rows through corpus jobs and writing intermediate tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from migaudit.sources.tables import write_and_read

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def quoted(name: str) -> Column:
    """The column of this name, also if the name has dots or backticks in it."""
    return F.col(f"`{name.replace('`', '``')}`")


def whole_row(names: Iterable[str]) -> Column:
    """The columns of these names as one, so that their names cannot clash with those that a job adds."""
    return F.struct(*map(quoted, names)).alias("row")


def write_and_free(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back; what was shuffled to make it is deleted at once.

    Spark otherwise keeps shuffle files until the driver collects garbage, so a job of many steps fills the disks.
    """
    conf = df.sparkSession.conf
    before = conf.get(_CLEAN_UP, "false")
    conf.set(_CLEAN_UP, "true")
    try:
        return write_and_read(df, path)
    finally:
        conf.set(_CLEAN_UP, before)
