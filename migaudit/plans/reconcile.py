"""Reconciliation of the two warehouses from their exported date-value profiles.

Each warehouse exported, per table and date column, the number of rows per
value.  The exports are cleaned into one typed profile, restricted to tables
migrated under the same name, and compared bucket by bucket (exact values or
calendar days).  The schema is not part of the match, so a table name found
in several schemas fans out, exactly as the name-only catalog match does.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from migaudit.functions.text import fold, local_datetime, round_to_millis
from migaudit.plans.catalog import _BY_NAME_SELECT, _SUMMARY_CTES, Catalogs, _summaries, catalog_compare_by_name
from migaudit.session import new_run_dir
from migaudit.sources.tables import write_and_read

log = logging.getLogger(__name__)

PROFILE_NAME_COLUMNS = ("table_catalog", "table_schema", "table_name", "column_name")

# Key of every export checked before reconciliation; the last part of a
# profile key is the raw value text, compared exactly.
EXPORT_KEYS = {
    "source_objects": ("schema_name", "object_name"),
    "source_columns": ("table_catalog", "table_schema", "table_name", "column_name"),
    "target_tables": ("table_catalog", "table_schema", "table_name"),
    "target_columns": ("table_catalog", "table_schema", "table_name", "column_name"),
    "source_profile": ("table_schema", "table_name", "column_name", "column_value"),
    "target_profile": ("table_catalog", "table_schema", "table_name", "column_name", "column_value"),
}
RAW_KEY_PARTS = {"column_value"}


def parse_profile_value(col) -> F.Column:
    """Exported value text to a millisecond TIMESTAMP_NTZ; 'NULL' (any case) and '' are NULL.

    Any other text that is not a date and time fails the job: its rows must not count as NULL.
    """
    v = F.trim(col)
    is_null = (F.upper(v) == F.lit("NULL")) | (v == F.lit(""))
    return F.when(is_null, F.lit(None).cast("timestamp_ntz")).otherwise(
        round_to_millis(F.coalesce(local_datetime(v, " "), F.raise_error(
            F.concat(F.lit("unreadable date value in a profile: "), v)).cast("timestamp_ntz"))))


def normalize_profile(raw: DataFrame, side: str) -> DataFrame:
    """One side's export cleaned: repeats dropped, values typed, same-millisecond buckets summed."""
    catalog = F.col("table_catalog") if "table_catalog" in raw.columns else F.lit(None).cast("string")
    rows = raw.distinct().select(
        F.lit(side).alias("side"), catalog.alias("table_catalog"), "table_schema", "table_name", "column_name",
        parse_profile_value(F.col("column_value")).alias("column_value"), "row_count")
    return rows.groupBy("side", *PROFILE_NAME_COLUMNS, "column_value").agg(
        F.sum("row_count").cast("bigint").alias("row_count"))


def profile_normalize(source_profile: DataFrame, target_profile: DataFrame) -> DataFrame:
    return normalize_profile(source_profile, "source").unionByName(normalize_profile(target_profile, "target"))


def eligible_table_names(cat: Catalogs) -> DataFrame:
    """Folded names of target tables that the name-only catalog match pairs with a source table."""
    source, target = _summaries(cat)
    pairs = catalog_compare_by_name(source, target).filter(F.col("missing").isNull())
    return pairs.select(fold("table_name").alias("_t")).distinct()


def compare_profiles(source: DataFrame, target: DataFrame, eligible: DataFrame) -> DataFrame:
    """Full outer match of cleaned profiles on folded table and column name and value (NULL = NULL)."""
    s = source.join(eligible, fold(source["table_name"]) == eligible["_t"], "left_semi").alias("s")
    t = target.join(eligible, fold(target["table_name"]) == eligible["_t"], "left_semi").alias("t")
    cond = ((fold(F.col("s.table_name")) == fold(F.col("t.table_name")))
            & (fold(F.col("s.column_name")) == fold(F.col("t.column_name")))
            & F.col("s.column_value").eqNullSafe(F.col("t.column_value")))
    joined = s.join(t, cond, "full")
    src_present = F.col("s.table_name").isNotNull()
    tgt_present = F.col("t.table_name").isNotNull()
    return joined.select(
        F.col("t.table_catalog").alias("target_catalog"),
        F.col("s.table_schema").alias("source_schema"),
        F.col("t.table_schema").alias("target_schema"),
        F.when(src_present, F.col("s.table_name")).otherwise(F.col("t.table_name")).alias("table_name"),
        F.when(~src_present, F.lit("SQL")).when(~tgt_present, F.lit("SF")).alias("missing"),
        F.when(src_present, F.col("s.column_name")).otherwise(F.col("t.column_name")).alias("column_name"),
        F.when(src_present, F.col("s.column_value")).otherwise(F.col("t.column_value")).alias("column_value"),
        F.col("s.row_count").alias("source_row_count"),
        F.col("t.row_count").alias("target_row_count"),
        F.abs(F.coalesce(F.col("s.row_count"), F.lit(0)) - F.coalesce(F.col("t.row_count"), F.lit(0)))
        .cast("bigint").alias("abs_row_count_diff"))


def to_days(profile: DataFrame) -> DataFrame:
    """Sum a cleaned profile per calendar day within its own catalog, schema, table and column."""
    return (profile.withColumn("column_value", F.to_date("column_value"))
            .groupBy("side", *PROFILE_NAME_COLUMNS, "column_value")
            .agg(F.sum("row_count").cast("bigint").alias("row_count")))


def export_key_problems(tables: dict[str, DataFrame]) -> DataFrame:
    """Duplicate keys and keys with NULL parts of every catalog and profile export."""
    out = None
    for name, keys in EXPORT_KEYS.items():
        if name not in tables:
            continue
        df = tables[name]
        parts = [F.col(k) if k in RAW_KEY_PARTS else fold(k) for k in keys]
        any_null = F.lit(False)
        for k in keys:
            any_null = any_null | F.col(k).isNull()
        keyed = df.select(F.array(*parts).alias("_k"), any_null.alias("_null"))
        dups = (keyed.filter(~F.col("_null")).groupBy("_k").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                .filter(F.col("row_count") >= 2)
                .select(F.lit(name).alias("table_name"), F.lit("duplicate").alias("problem"),
                        F.to_json("_k").alias("key_value"), "row_count"))
        nulls = (keyed.filter(F.col("_null")).groupBy().agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                 .filter(F.col("row_count") > 0)
                 .select(F.lit(name).alias("table_name"), F.lit("null").alias("problem"),
                         F.lit(None).cast("string").alias("key_value"), "row_count"))
        part = dups.unionByName(nulls)
        out = part if out is None else out.unionByName(part)
    return out


def _exports(cat: Catalogs) -> dict[str, DataFrame]:
    return {name: cat.table(name) for name in EXPORT_KEYS}


def _validated(spark: SparkSession, cat: Catalogs, run: str) -> None:
    problems = write_and_read(export_key_problems(_exports(cat)), f"{run}/export_key_problems")
    for row in problems.groupBy("table_name", "problem").count().collect():
        log.warning("export check: %s has %d %s keys", row["table_name"], row["count"], row["problem"])


def _cleaned(cat: Catalogs) -> tuple[DataFrame, DataFrame]:
    return (normalize_profile(cat.table("source_profile"), "source"),
            normalize_profile(cat.table("target_profile"), "target"))


def migration_reconciliation(cat: Catalogs, daily: bool = False) -> DataFrame:
    """Bucket-by-bucket comparison of both profiles for tables migrated under the same name."""
    source, target = _cleaned(cat)
    if daily:
        source, target = to_days(source), to_days(target)
    return compare_profiles(source, target, eligible_table_names(cat))


# --------------------------------------------------------------------------- jobs


def profile_normalize_job(spark: SparkSession, root: str) -> DataFrame:
    cat = Catalogs(spark, root)
    return profile_normalize(cat.table("source_profile"), cat.table("target_profile"))


def catalog_export_validate_job(spark: SparkSession, root: str) -> DataFrame:
    return export_key_problems(_exports(Catalogs(spark, root)))


def migration_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """Validate the exports, clean both profiles, match by name and write the comparison table."""
    cat = Catalogs(spark, root)
    run = new_run_dir(spark, "migration_reconciliation")
    _validated(spark, cat, run)
    return write_and_read(migration_reconciliation(cat), f"{run}/comparison")


def migration_reconciliation_daily_job(spark: SparkSession, root: str) -> DataFrame:
    """As the exact comparison, with each side rolled up to days before matching."""
    cat = Catalogs(spark, root)
    run = new_run_dir(spark, "migration_reconciliation_daily")
    return write_and_read(migration_reconciliation(cat, daily=True), f"{run}/daily_comparison")


# --------------------------------------------------------------------------- reference SQL
# Plain SQL statements of the jobs above (DuckDB dialect), used by the tests.

_PARSE = ("CASE WHEN upper(trim(column_value)) = 'NULL' OR trim(column_value) = '' THEN NULL ELSE "
          "make_timestamp(((epoch_us(CAST(trim(column_value) AS TIMESTAMP)) + 500) // 1000) * 1000) END")

PROFILE_NORMALIZE_SQL = f"""
SELECT 'source' AS side, CAST(NULL AS VARCHAR) AS table_catalog, table_schema, table_name, column_name,
       {_PARSE} AS column_value, sum(row_count) AS row_count
FROM (SELECT DISTINCT * FROM source_profile) GROUP BY ALL
UNION ALL
SELECT 'target', table_catalog, table_schema, table_name, column_name, {_PARSE}, sum(row_count)
FROM (SELECT DISTINCT * FROM target_profile) GROUP BY ALL
"""

_RECON_CTES = _SUMMARY_CTES + f""",
pairs AS ({_BY_NAME_SELECT}),
eligible AS (SELECT DISTINCT lower(rtrim(table_name)) AS t FROM pairs WHERE missing IS NULL),
norm AS ({PROFILE_NORMALIZE_SQL}),
s0 AS (SELECT * FROM norm WHERE side = 'source' AND lower(rtrim(table_name)) IN (SELECT t FROM eligible)),
t0 AS (SELECT * FROM norm WHERE side = 'target' AND lower(rtrim(table_name)) IN (SELECT t FROM eligible))
"""

_RECON_SELECT = """
SELECT t.table_catalog AS target_catalog, s.table_schema AS source_schema, t.table_schema AS target_schema,
       CASE WHEN s.table_name IS NOT NULL THEN s.table_name ELSE t.table_name END AS table_name,
       CASE WHEN s.table_name IS NULL THEN 'SQL' WHEN t.table_name IS NULL THEN 'SF' END AS missing,
       CASE WHEN s.table_name IS NOT NULL THEN s.column_name ELSE t.column_name END AS column_name,
       CASE WHEN s.table_name IS NOT NULL THEN s.column_value ELSE t.column_value END AS column_value,
       s.row_count AS source_row_count, t.row_count AS target_row_count,
       abs(coalesce(s.row_count, 0) - coalesce(t.row_count, 0)) AS abs_row_count_diff
FROM s FULL OUTER JOIN t ON lower(rtrim(s.table_name)) = lower(rtrim(t.table_name))
     AND lower(rtrim(s.column_name)) = lower(rtrim(t.column_name))
     AND s.column_value IS NOT DISTINCT FROM t.column_value
"""

MIGRATION_RECONCILIATION_SQL = _RECON_CTES + ", s AS (SELECT * FROM s0), t AS (SELECT * FROM t0)" + _RECON_SELECT

MIGRATION_RECONCILIATION_DAILY_SQL = _RECON_CTES + """,
s AS (SELECT table_catalog, table_schema, table_name, column_name, CAST(column_value AS DATE) AS column_value,
             sum(row_count) AS row_count FROM s0 GROUP BY ALL),
t AS (SELECT table_catalog, table_schema, table_name, column_name, CAST(column_value AS DATE) AS column_value,
             sum(row_count) AS row_count FROM t0 GROUP BY ALL)
""" + _RECON_SELECT


def _export_check_sql(table: str, keys: tuple[str, ...]) -> str:
    parts = ", ".join(k if k in RAW_KEY_PARTS else f"lower(rtrim({k}))" for k in keys)
    any_null = " OR ".join(f"{k} IS NULL" for k in keys)
    return f"""
SELECT '{table}' AS table_name, 'duplicate' AS problem, to_json([{parts}]) AS key_value, count(*) AS row_count
FROM {table} WHERE NOT ({any_null}) GROUP BY [{parts}] HAVING count(*) >= 2
UNION ALL
SELECT '{table}', 'null', NULL, count(*) FROM {table} WHERE {any_null} HAVING count(*) > 0"""


CATALOG_EXPORT_VALIDATE_SQL = " UNION ALL ".join(_export_check_sql(t, k) for t, k in EXPORT_KEYS.items())
