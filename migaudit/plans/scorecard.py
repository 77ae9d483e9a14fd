"""One line per migrated table: is it there, is it complete, and do its dates agree?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from migaudit.functions.text import fold, sorted_list
from migaudit.plans.catalog import CATALOG_TABLES_SQL, SYSTEM_SCHEMAS, Catalogs, catalog_tables
from migaudit.plans.reconcile import PROFILE_NORMALIZE_SQL, normalize_profile

PAIR = ("object_id", "target_catalog", "target_schema", "target_table")
SOURCE_KEY = ("_source_schema", "_name")
TARGET_KEY = ("_target_catalog", "_target_schema", "_name")


def _source_key():
    return fold("table_schema").alias("_source_schema"), fold("table_name").alias("_name")


def _target_key():
    return (fold("table_catalog").alias("_target_catalog"), fold("table_schema").alias("_target_schema"),
            fold("table_name").alias("_name"))


def missing_columns(pairs: DataFrame, source_columns: DataFrame, target_columns: DataFrame) -> DataFrame:
    """Per table pair with any, the source columns that the target table lacks."""
    wanted = pairs.join(source_columns.select(*_source_key(), "column_name").distinct(), list(SOURCE_KEY)) \
        .withColumn("_column", fold("column_name"))
    present = target_columns.select(*_target_key(), fold("column_name").alias("_column"))
    return wanted.join(present, [*TARGET_KEY, "_column"], "left_anti").groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("missing_column_count"), sorted_list("column_name").alias("missing_columns"))


def differing_days(pairs: DataFrame, source_profile: DataFrame, target_profile: DataFrame) -> DataFrame:
    """Per table pair, the days of the columns profiled on both sides, and how many have other row counts."""
    def days(raw: DataFrame, side: str, key, names) -> DataFrame:
        counts = normalize_profile(raw, side).groupBy(
            *key, fold("column_name").alias("_column"), F.to_date("column_value").alias("_day")).agg(
            F.sum("row_count").alias("_n"))
        other = "target" if side == "source" else "source"
        return pairs.join(counts, list(names)).select(
            *PAIR, "_column", "_day", F.col("_n").alias(side), F.lit(None).cast("bigint").alias(other))

    both = days(source_profile, "source", _source_key(), SOURCE_KEY).unionByName(
        days(target_profile, "target", _target_key(), TARGET_KEY))
    per_day = both.groupBy(*PAIR, "_column", "_day").agg(F.sum("source").alias("s"), F.sum("target").alias("t"))
    per_column = per_day.groupBy(*PAIR, "_column").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.coalesce("s", F.lit(0)) != F.coalesce("t", F.lit(0))).alias("differing"),
        F.count("s").alias("in_source"), F.count("t").alias("in_target"))
    return per_column.filter("in_source > 0 and in_target > 0").groupBy(*PAIR).agg(
        F.sum("days").alias("compared_days"), F.sum("differing").alias("differing_days"))


def migration_scorecard(cat: Catalogs) -> DataFrame:
    """Every source table with each target table of its name: row counts, lost columns and differing days.

    A source table without a target gives one row with NULLs.  Names are
    matched whatever their schema, case and trailing blanks.
    """
    sources = catalog_tables(cat.source_objects, cat.source_partitions).filter(
        ~fold("schema_name").isin(*SYSTEM_SCHEMAS)).select(
        "object_id", F.col("schema_name").alias("source_schema"), F.col("object_name").alias("source_table"),
        F.col("rows").alias("source_row_count"), fold("schema_name").alias("_source_schema"),
        fold("object_name").alias("_name"))
    targets = cat.target_tables.filter(fold("table_schema") != "information_schema").select(
        F.col("table_catalog").alias("target_catalog"), F.col("table_schema").alias("target_schema"),
        F.col("table_name").alias("target_table"), F.col("row_count").alias("target_row_count"), *_target_key())
    tables = sources.join(targets, "_name", "left")
    pairs = tables.filter("target_table is not null").select(*PAIR, *dict.fromkeys(SOURCE_KEY + TARGET_KEY))
    lost = missing_columns(pairs, cat.source_columns, cat.target_columns)
    days = differing_days(pairs, cat.table("source_profile"), cat.table("target_profile"))
    scored = tables.join(lost, list(PAIR), "left").join(days, list(PAIR), "left")
    lost_count = F.when(F.col("target_table").isNotNull(), F.coalesce("missing_column_count", F.lit(0)))
    return scored.select(
        "object_id", "source_schema", "source_table", "source_row_count", "target_catalog", "target_schema",
        "target_table", "target_row_count", lost_count.cast("bigint").alias("missing_column_count"),
        "missing_columns", "compared_days", "differing_days")


def migration_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    return migration_scorecard(Catalogs(spark, root))


# The same scorecard in plain SQL (DuckDB dialect), used by the tests.
MIGRATION_SCORECARD_SQL = f"""
WITH tables AS ({CATALOG_TABLES_SQL}), profiles AS ({PROFILE_NORMALIZE_SQL}),
pairs AS (
  SELECT s.object_id, s.schema_name, s.object_name, s.rows, t.table_catalog, t.table_schema, t.table_name, t.row_count
  FROM tables s LEFT JOIN (SELECT * FROM target_tables WHERE lower(rtrim(table_schema)) <> 'information_schema') t
    ON lower(rtrim(s.object_name)) = lower(rtrim(t.table_name))
  WHERE lower(rtrim(s.schema_name)) NOT IN ('sys', 'information_schema')),
lost AS (
  SELECT object_id, p.table_catalog, p.table_schema, p.table_name, count(*) AS n,
         string_agg(column_name, ', ' ORDER BY lower(column_name), column_name) AS names
  FROM pairs p JOIN (SELECT DISTINCT table_schema AS s, table_name AS t, column_name FROM source_columns) c
    ON lower(rtrim(c.s)) = lower(rtrim(p.schema_name)) AND lower(rtrim(c.t)) = lower(rtrim(p.object_name))
  WHERE p.table_name IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM target_columns x WHERE lower(rtrim(x.table_catalog)) = lower(rtrim(p.table_catalog))
      AND lower(rtrim(x.table_schema)) = lower(rtrim(p.table_schema))
      AND lower(rtrim(x.table_name)) = lower(rtrim(p.table_name))
      AND lower(rtrim(x.column_name)) = lower(rtrim(c.column_name)))
  GROUP BY ALL),
s AS (SELECT object_id, p.table_catalog, p.table_schema, p.table_name, lower(rtrim(f.column_name)) AS c,
             coalesce(CAST(CAST(f.column_value AS DATE) AS VARCHAR), '') AS k, sum(f.row_count) AS n
      FROM pairs p JOIN profiles f ON f.side = 'source' AND lower(rtrim(f.table_schema)) = lower(rtrim(p.schema_name))
        AND lower(rtrim(f.table_name)) = lower(rtrim(p.object_name))
      WHERE p.table_name IS NOT NULL GROUP BY ALL),
t AS (SELECT object_id, p.table_catalog, p.table_schema, p.table_name, lower(rtrim(f.column_name)) AS c,
             coalesce(CAST(CAST(f.column_value AS DATE) AS VARCHAR), '') AS k, sum(f.row_count) AS n
      FROM pairs p JOIN profiles f ON f.side = 'target' AND lower(rtrim(f.table_catalog)) = lower(rtrim(p.table_catalog))
        AND lower(rtrim(f.table_schema)) = lower(rtrim(p.table_schema))
        AND lower(rtrim(f.table_name)) = lower(rtrim(p.table_name)) GROUP BY ALL),
days AS (
  SELECT object_id, table_catalog, table_schema, table_name, count(*) AS compared,
         count(*) FILTER (coalesce(s.n, 0) <> coalesce(t.n, 0)) AS differing
  FROM (SELECT * FROM s SEMI JOIN t USING (object_id, table_catalog, table_schema, table_name, c)) s
  FULL JOIN (SELECT * FROM t SEMI JOIN s USING (object_id, table_catalog, table_schema, table_name, c)) t
    USING (object_id, table_catalog, table_schema, table_name, c, k)
  GROUP BY ALL)
SELECT p.object_id, p.schema_name AS source_schema, p.object_name AS source_table, p.rows AS source_row_count,
       p.table_catalog AS target_catalog, p.table_schema AS target_schema, p.table_name AS target_table,
       p.row_count AS target_row_count,
       CASE WHEN p.table_name IS NOT NULL THEN coalesce(lost.n, 0) END AS missing_column_count,
       lost.names AS missing_columns, days.compared AS compared_days, days.differing AS differing_days
FROM pairs p LEFT JOIN lost USING (object_id, table_catalog, table_schema, table_name)
LEFT JOIN days USING (object_id, table_catalog, table_schema, table_name)
"""
