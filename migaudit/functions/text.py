"""Column helpers for the loose text rules of the audited warehouses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def fold(col: Column | str) -> Column:
    """Comparison form of a name: lower case, trailing blanks removed."""
    return F.lower(F.rtrim(_c(col)))


def ci_order(a: Column, b: Column) -> Column:
    """Comparator: case-insensitive order, ties by exact text, NULLs first."""
    return (F.when(a.isNull() & b.isNull(), 0)
            .when(a.isNull(), -1)
            .when(b.isNull(), 1)
            .when(F.lower(a) < F.lower(b), -1)
            .when(F.lower(a) > F.lower(b), 1)
            .when(a < b, -1)
            .when(a > b, 1)
            .otherwise(0))


def sort_ci(arr: Column) -> Column:
    """Sort an array of strings case-insensitively, ties by exact text."""
    return F.array_sort(arr, ci_order)


def sorted_list(col: Column | str, sep: str = ", ") -> Column:
    """Aggregate: non-NULL values joined in case-insensitive order, ties by exact text.

    NULL when the group has no non-NULL value.
    """
    items = F.collect_list(_c(col))
    return F.when(F.size(items) > 0, F.array_join(sort_ci(items), sep))


def sorted_distinct_list(col: Column | str, sep: str = ", ") -> Column:
    """As :func:`sorted_list` over the distinct values."""
    items = F.collect_set(_c(col))
    return F.when(F.size(items) > 0, F.array_join(sort_ci(items), sep))


def round_to_millis(col: Column | str) -> Column:
    """Round a TIMESTAMP_NTZ half up to whole milliseconds, independent of the session zone."""
    c = _c(col)
    micros = (F.date_part(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("bigint") % 1000
    shift = F.when(micros >= 500, F.lit(1000) - micros).otherwise(-micros)
    return c + F.make_dt_interval(secs=shift.cast("decimal(18,6)") / F.lit(1_000_000))


def strip_wrapper(col: Column | str, prefix: str, suffix: str) -> Column:
    """Remove a literal prefix and a literal suffix, each only when present."""
    c = _c(col)
    no_prefix = F.when(F.startswith(c, F.lit(prefix)),
                       F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c)
    return F.when(F.endswith(no_prefix, F.lit(suffix)),
                  F.substring(no_prefix, F.lit(1), F.length(no_prefix) - F.lit(len(suffix)))
                  ).otherwise(no_prefix)


def local_datetime(text: Column, separator: str) -> Column:
    """``yyyy-MM-dd<separator>HH:mm[:ss[.fraction]]`` as TIMESTAMP_NTZ, else NULL, whatever the session's time zone."""
    pattern = rf"^\d{{4}}-\d\d-\d\d{separator}\d\d:\d\d(:\d\d(\.\d{{1,9}})?)?$"
    full = F.when(F.length(text) == 16, F.concat(text, F.lit(":00"))).otherwise(text)
    return F.when(text.rlike(pattern), full).try_cast("timestamp_ntz")
