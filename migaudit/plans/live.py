"""Reconciliation of live tables: many table pairs at once, and the repair of one migrated table."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from migaudit.operators.profile import as_millis_timestamp, compare_tagged_rows, pick_date_column
from migaudit.operators.rows import row_hashes, rows_matching
from migaudit.plans.postings import load_pair
from migaudit.session import new_run_dir
from migaudit.sources.tables import write_and_read


def reconcile_pairs(pairs: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Row counts per value of each pair's reconciliation column, source and target side by side.

    ``pairs`` maps a table name to its source and target frame.  Each pair is
    reconciled on the date column that :func:`pick_date_column` chooses from the
    columns both frames have; a pair without one gives no rows.  Only that
    column is read, once per table, and all pairs share one aggregation.
    """
    parts = []
    for name, (source, target) in pairs.items():
        column = pick_date_column(source, target)
        if column is None:
            continue
        for df, is_source in ((source, 1), (target, 0)):
            parts.append(df.select(
                F.lit(name).alias("table_name"), F.lit(column).alias("column_name"),
                as_millis_timestamp(F.col(column)).alias("column_value"),
                F.lit(is_source).alias("_s"), F.lit(1 - is_source).alias("_t")))
    if not parts:
        # Without a pair to reconcile there are no rows, but still the result's columns.
        spark = SparkSession.active()
        parts = [spark.createDataFrame([], "table_name string, column_name string, column_value timestamp_ntz, _s int, _t int")]
    return compare_tagged_rows(reduce(DataFrame.unionAll, parts), ["table_name", "column_name", "column_value"])


def as_compared(table: DataFrame) -> list[Column]:
    """A table's columns as both warehouses hold them: timestamps in milliseconds, text without trailing spaces."""
    def comparable(field: T.StructField) -> Column:
        if isinstance(field.dataType, T.StringType):
            return F.rtrim(field.name).alias(field.name)
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            return as_millis_timestamp(F.col(field.name)).alias(field.name)
        return F.col(field.name)
    return [comparable(f) for f in table.schema.fields]


def repair_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """The rows to insert into and to delete from ``target`` so that it holds what ``source`` holds.

    Rows are compared as a whole, NULL equal to NULL, with timestamps rounded
    to milliseconds and trailing spaces removed from text.  ``copies`` says how
    often a row is to be inserted or deleted.  Rows are counted by their hashes,
    and only those to insert or delete are shuffled whole.  Neither table needs a key.
    """
    columns = as_compared(source)
    both = source.select(F.lit(1).alias("_side"), *columns).unionByName(target.select(F.lit(-1).alias("_side"), *columns))
    both = both.select("*", row_hashes(source.columns))
    surplus = write_and_read(both.groupBy("_h0", "_h1").agg(F.sum("_side").alias("_n")).filter("_n != 0"),
                             new_run_dir(source.sparkSession, "repair"))
    rows = rows_matching(both.drop("_side"), surplus, ["_h0", "_h1"]).dropDuplicates(["_h0", "_h1"])
    return rows.join(surplus, ["_h0", "_h1"]).select(F.when(F.col("_n") > 0, F.lit("insert")).otherwise(F.lit("delete")).alias("action"),
                          F.abs("_n").cast("bigint").alias("copies"), *source.columns)


def migration_repair_job(spark: SparkSession, root: str) -> DataFrame:
    """What to insert into and delete from the migrated fact table."""
    return repair_rows(*load_pair(spark, root))


# The same repair in plain SQL (DuckDB dialect), used by the tests.
_MILLIS = "make_timestamp(((epoch_us({0}) + 500) // 1000) * 1000) AS {0}"
_COMPARABLE = ", ".join(
    ["posting_id"] + [f"rtrim({c}, ' ') AS {c}" for c in ("entity_code", "account_code")]
    + ["amount", "rtrim(currency, ' ') AS currency", "posting_date"]
    + [_MILLIS.format(c) for c in ("create_date", "load_date", "modified_date")]
    + [f"rtrim({c}, ' ') AS {c}" for c in ("status", "memo", "batch_ref")])
MIGRATION_REPAIR_SQL = f"""
WITH l AS (SELECT {_COMPARABLE} FROM legacy_postings), m AS (SELECT {_COMPARABLE} FROM migrated_postings),
inserts AS (SELECT * FROM l EXCEPT ALL SELECT * FROM m), deletes AS (SELECT * FROM m EXCEPT ALL SELECT * FROM l)
SELECT 'insert' AS action, count(*) AS copies, * FROM inserts GROUP BY ALL
UNION ALL SELECT 'delete', count(*), * FROM deletes GROUP BY ALL
"""
