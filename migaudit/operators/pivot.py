"""Long-to-wide pivot of flattened JSON attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def attribute_pivot(long: DataFrame, keys: Sequence[str], path_col: str = "path",
                    value_col: str = "value") -> DataFrame:
    """One column per distinct path (sorted), holding the maximum value; ``'[]'`` counts as NULL.

    Paths differing only in letter case share one column, named by their
    smallest spelling, so the result never has ambiguous column names.  The
    distinct paths reach the driver, since they are the result's schema.
    """
    keys = list(keys)
    folded = long.select(*keys, F.lower(path_col).alias("_p"), F.col(path_col).alias("_path"),
                         F.when(F.col(value_col) != "[]", F.col(value_col)).alias("_v"))
    names = folded.groupBy("_p").agg(F.min("_path").alias("_name")).orderBy("_name").collect()
    if not names:
        return long.select(*keys).distinct()
    wide = folded.groupBy(*keys).pivot("_p", [r["_p"] for r in names]).agg(F.max("_v"))
    return wide.toDF(*keys, *(r["_name"] for r in names))
