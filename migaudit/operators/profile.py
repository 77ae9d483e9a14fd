"""Value profiles (row counts per distinct value) and their side-by-side comparison.

A profile is a long frame ``(<group columns>, column_name, column_value, row_count)``.
Every table is scanned once however many columns are profiled: the columns are
unpivoted and counted in one aggregation, with partial (map-side) aggregation,
so a hot value such as a NULL bucket holding a third of the rows collapses to
one row per task before the shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from migaudit.functions.text import round_to_millis

DATE_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)

# Preference order for the one column a table is reconciled on (case-insensitive
# LIKE patterns): load dates, then modification dates, then creation dates.
DATE_COLUMN_PATTERNS = ("load%date%", "modified%date", "create%date%")


def _like_to_regex(pattern: str) -> re.Pattern:
    return re.compile("^" + ".*".join(re.escape(p) for p in pattern.split("%")) + "$", re.S)


def date_column_rank(name: str) -> int:
    """Rank of a column name under :data:`DATE_COLUMN_PATTERNS` (1 best, 4 none)."""
    low = name.lower()
    for i, pattern in enumerate(DATE_COLUMN_PATTERNS, start=1):
        if _like_to_regex(pattern).match(low):
            return i
    return len(DATE_COLUMN_PATTERNS) + 1


def date_column_rank_col(name: Column) -> Column:
    """Column form of :func:`date_column_rank`."""
    low = F.lower(name)
    expr = F.lit(len(DATE_COLUMN_PATTERNS) + 1)
    for i, pattern in reversed(list(enumerate(DATE_COLUMN_PATTERNS, start=1))):
        expr = F.when(low.like(pattern), F.lit(i)).otherwise(expr)
    return expr


def shared_date_columns(left: DataFrame, right: DataFrame) -> list[str]:
    """Date or timestamp columns present in both frames, in the left frame's order."""
    right_types = {f.name.lower(): f.dataType for f in right.schema.fields}
    out = []
    for f in left.schema.fields:
        other = right_types.get(f.name.lower())
        if isinstance(f.dataType, DATE_TYPES) and isinstance(other, DATE_TYPES):
            out.append(f.name)
    return out


def pick_date_column(left: DataFrame, right: DataFrame) -> str | None:
    """The reconciliation column: best rank, ties to the highest ordinal."""
    names = shared_date_columns(left, right)
    if not names:
        return None
    ordinal = {n: i for i, n in enumerate(left.columns)}
    return min(names, key=lambda n: (date_column_rank(n), -ordinal[n]))


def as_millis_timestamp(col: Column) -> Column:
    """A date or timestamp as TIMESTAMP_NTZ rounded half up to milliseconds."""
    return round_to_millis(col.cast("timestamp_ntz"))


def value_profile(df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """Row counts per distinct (rounded) value of each column; NULL is its own bucket.

    ``group_cols`` (for example a table-name literal column) are kept as
    grouping keys, so several tables unioned together are profiled in one job.
    """
    group_cols = list(group_cols)
    projected = df.select(*group_cols, *[as_millis_timestamp(F.col(c)).alias(c) for c in columns])
    long = projected.unpivot(group_cols, list(columns), "column_name", "column_value") if group_cols else \
        projected.unpivot([], list(columns), "column_name", "column_value")
    return long.groupBy(*group_cols, "column_name", "column_value").agg(F.count(F.lit(1)).alias("row_count"))


def compare_counts(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full comparison of two profiles on ``keys``, NULL matching NULL.

    Equivalent to a null-safe full outer join of the two sides when each side
    has one row per key, but planned as a single aggregation over the union,
    which needs one shuffle and no join.  ``missing`` is 'SQL' when the source
    lacks the bucket and 'SF' when the target lacks it.
    """
    keys = list(keys)
    both = (source.select(*keys, F.col("row_count").alias("_s"), F.lit(None).cast("bigint").alias("_t"))
            .unionByName(target.select(*keys, F.lit(None).cast("bigint").alias("_s"),
                                       F.col("row_count").alias("_t"))))
    agg = both.groupBy(*keys).agg(F.sum("_s").cast("bigint").alias("source_row_count"),
                                  F.sum("_t").cast("bigint").alias("target_row_count"))
    return agg.select(
        *keys,
        F.when(F.col("source_row_count").isNull(), F.lit("SQL"))
        .when(F.col("target_row_count").isNull(), F.lit("SF")).alias("missing"),
        "source_row_count",
        "target_row_count",
        F.abs(F.coalesce("source_row_count", F.lit(0)) - F.coalesce("target_row_count", F.lit(0)))
        .cast("bigint").alias("abs_row_count_diff"),
    )


def compare_tagged_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Both sides' numbers of rows per key; source rows have ``_s`` 1 and ``_t`` 0, target rows the reverse.

    As :func:`compare_counts`, but straight from the rows: one aggregation,
    combined before its only shuffle.  A side without the key gets NULL.
    """
    counts = rows.groupBy(*keys).agg(F.sum("_s").cast("bigint").alias("_sc"), F.sum("_t").cast("bigint").alias("_tc"))
    source, target = F.nullif(F.col("_sc"), F.lit(0)), F.nullif(F.col("_tc"), F.lit(0))
    return counts.select(
        *keys, F.when(source.isNull(), F.lit("SQL")).when(target.isNull(), F.lit("SF")).alias("missing"),
        source.alias("source_row_count"), target.alias("target_row_count"),
        F.abs(F.col("_sc") - F.col("_tc")).cast("bigint").alias("abs_row_count_diff"))
