"""Catalog inventory and comparison of the source and target warehouses.

Inputs are exported catalog rows: the source's objects, storage partitions
and INFORMATION_SCHEMA columns, and the target's INFORMATION_SCHEMA tables
and columns.  Names are matched case-insensitively with trailing blanks
ignored (:func:`migaudit.functions.text.fold`), and displayed as exported.
Column statistics are aggregated per table before they are joined to the
table rows, so each join sees one row per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from migaudit.functions.text import fold, sorted_list
from migaudit.operators.profile import date_column_rank_col
from migaudit.sources.tables import read_table

SYSTEM_SCHEMAS = ("sys", "information_schema")
SOURCE_DATE_TYPES = ("date", "datetime", "datetime2")
TARGET_DATE_TYPES = ("date", "timestamp_ntz", "timestamp_ltz")
DEFAULT_COLLATION = "SQL_Latin1_General_CP1_CI_AS"

# Fields both warehouses' INFORMATION_SCHEMA.COLUMNS exports share.
SHARED_COLUMN_FIELDS = (
    "table_catalog", "table_schema", "table_name", "column_name", "ordinal_position", "column_default",
    "is_nullable", "data_type", "character_maximum_length", "character_octet_length", "numeric_precision",
    "numeric_scale", "datetime_precision",
)

AUDIT_TABLES = (
    "templates", "source_objects", "source_partitions", "source_columns", "target_tables", "target_columns",
    "source_profile", "target_profile", "legacy_postings", "migrated_postings",
)


class Catalogs:
    """The five catalog exports of one audit, read lazily from a folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def source_objects(self) -> DataFrame:
        return self.table("source_objects")

    @property
    def source_partitions(self) -> DataFrame:
        return self.table("source_partitions")

    @property
    def source_columns(self) -> DataFrame:
        return self.table("source_columns")

    @property
    def target_tables(self) -> DataFrame:
        return self.table("target_tables")

    @property
    def target_columns(self) -> DataFrame:
        return self.table("target_columns")


# --------------------------------------------------------------------------- tables


def catalog_tables(objects: DataFrame, partitions: DataFrame) -> DataFrame:
    """Source tables and views with row counts summed over heap/clustered partitions."""
    counts = (partitions.filter(F.col("index_id") <= 1)
              .groupBy("object_id").agg(F.sum("rows").cast("bigint").alias("rows")))
    objs = objects.filter(F.trim("type").isin("U", "V"))
    return objs.join(counts, "object_id", "left").select(
        F.col("object_id").cast("bigint"), "schema_name", "object_name",
        F.trim("type").alias("type"), F.trim("type_desc").alias("type_desc"), "rows",
        "create_date", "modify_date")


def catalog_union(source_columns: DataFrame, target_columns: DataFrame) -> DataFrame:
    """Both warehouses' column listings stacked on their shared fields, every row kept."""
    fields = list(SHARED_COLUMN_FIELDS)
    return (source_columns.select(F.lit("source").alias("side"), *fields)
            .unionByName(target_columns.select(F.lit("target").alias("side"), *fields)))


def column_definitions(source_columns: DataFrame, default_collation: str = DEFAULT_COLLATION) -> DataFrame:
    """Type text as a table definition spells it: ``nvarchar(50)``, ``decimal(18, 2)``, ``varchar(MAX)``."""
    t = F.lower(F.trim("data_type"))
    dt = F.col("data_type")
    length = F.when(F.col("character_maximum_length") == -1, F.lit("MAX")) \
        .otherwise(F.col("character_maximum_length").cast("string"))
    sized = F.when(length.isNull(), dt).otherwise(F.concat(dt, F.lit("("), length, F.lit(")")))
    collate = F.when(F.col("collation_name").isNotNull() & (F.col("collation_name") != F.lit(default_collation)),
                     F.concat(F.lit(" COLLATE "), F.col("collation_name"))).otherwise(F.lit(""))
    definition = (
        F.when(t == "timestamp", F.lit("rowversion"))
        .when(t.isin("char", "varchar", "nchar", "nvarchar"), F.concat(sized, collate))
        .when(t.isin("binary", "varbinary"), sized)
        .when(t.isin("bigint", "int", "smallint", "tinyint"), dt)
        .when(t.isin("datetime2", "time", "datetimeoffset"),
              F.when(F.col("datetime_precision").isNull(), dt)
              .otherwise(F.concat(dt, F.lit("("), F.col("datetime_precision").cast("string"), F.lit(")"))))
        .when(t.isin("numeric", "decimal"),
              F.concat(dt, F.lit("("), F.col("numeric_precision").cast("string"), F.lit(", "),
                       F.col("numeric_scale").cast("string"), F.lit(")")))
        .otherwise(dt))
    return source_columns.select("table_schema", "table_name", "column_name", "ordinal_position",
                                 "data_type", definition.alias("definition"))


def _column_stats(columns: DataFrame, by_catalog: bool) -> DataFrame:
    keys = [fold("table_schema").alias("_schema"), fold("table_name").alias("_table")]
    if by_catalog:
        keys.insert(0, fold("table_catalog").alias("_catalog"))
    return columns.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("column_count"),
                                      sorted_list("column_name").alias("column_list"))


def source_table_summary(objects: DataFrame, partitions: DataFrame, columns: DataFrame) -> DataFrame:
    """Source side of :func:`table_summary`."""
    tables = catalog_tables(objects, partitions).filter(~fold("schema_name").isin(*SYSTEM_SCHEMAS))
    stats = _column_stats(columns, by_catalog=False)
    joined = tables.join(stats, (fold(tables["schema_name"]) == stats["_schema"])
                         & (fold(tables["object_name"]) == stats["_table"]), "left")
    return joined.select(
        F.lit("source").alias("side"), F.lit(None).cast("string").alias("table_catalog"),
        F.col("schema_name").alias("table_schema"), F.col("object_name").alias("table_name"),
        F.col("type_desc").alias("table_type"), F.col("rows").alias("row_count"),
        F.col("create_date").alias("created"), F.col("modify_date").alias("last_altered"),
        "column_count", "column_list", F.lit(None).cast("bigint").alias("bytes"),
        F.lit(None).cast("decimal(20,3)").alias("megabytes"))


def target_table_summary(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Target side of :func:`table_summary`."""
    tables = tables.filter(fold("table_schema") != F.lit("information_schema"))
    stats = _column_stats(columns, by_catalog=True)
    joined = tables.join(stats, (fold(tables["table_catalog"]) == stats["_catalog"])
                         & (fold(tables["table_schema"]) == stats["_schema"])
                         & (fold(tables["table_name"]) == stats["_table"]), "left")
    megabytes = F.round(F.col("bytes").cast("decimal(20,0)") / F.lit(1048576), 3).cast("decimal(20,3)")
    return joined.select(
        F.lit("target").alias("side"), "table_catalog", "table_schema", "table_name", "table_type",
        "row_count", "created", "last_altered", "column_count", "column_list", "bytes",
        megabytes.alias("megabytes"))


def table_summary(cat: Catalogs) -> DataFrame:
    """Per table of each warehouse: type, row count, size, column count and sorted column list."""
    return source_table_summary(cat.source_objects, cat.source_partitions, cat.source_columns).unionByName(
        target_table_summary(cat.target_tables, cat.target_columns))


_SIDE_FIELDS = ("table_type", "row_count", "column_count", "column_list", "created", "last_altered")


def _side_by_side(t: DataFrame, s: DataFrame) -> list:
    out = []
    for f in _SIDE_FIELDS:
        out += [t[f].alias(f"target_{f}"), s[f].alias(f"source_{f}")]
    return out


def catalog_compare(source: DataFrame, target: DataFrame, how: str = "left") -> DataFrame:
    """Target tables matched to source tables on schema and name, side by side.

    ``how='left'`` keeps every target table and flags those the source lacks
    (``missing = 'SQL'``); ``how='full'`` also reports source-only tables
    (``missing = 'SF'``).
    """
    t, s = target.alias("t"), source.alias("s")
    cond = (fold(t["table_schema"]) == fold(s["table_schema"])) & (fold(t["table_name"]) == fold(s["table_name"]))
    joined = t.join(s, cond, how)
    missing = F.when(s["table_name"].isNull(), F.lit("SQL")).when(t["table_name"].isNull(), F.lit("SF"))
    return joined.select(
        t["table_catalog"].alias("target_catalog"),
        F.coalesce(t["table_schema"], s["table_schema"]).alias("table_schema"),
        F.coalesce(t["table_name"], s["table_name"]).alias("table_name"),
        missing.alias("missing"), *_side_by_side(t, s))


def catalog_compare_by_name(source: DataFrame, target: DataFrame, how: str = "left") -> DataFrame:
    """Target tables matched to source tables on table name alone (many-to-many across schemas)."""
    t, s = target.alias("t"), source.alias("s")
    joined = t.join(s, fold(t["table_name"]) == fold(s["table_name"]), how)
    missing = F.when(s["table_name"].isNull(), F.lit("SQL")).when(t["table_name"].isNull(), F.lit("SF"))
    return joined.select(
        t["table_catalog"].alias("target_catalog"), t["table_schema"].alias("target_schema"),
        s["table_schema"].alias("source_schema"),
        F.coalesce(t["table_name"], s["table_name"]).alias("table_name"),
        missing.alias("missing"), *_side_by_side(t, s))


def _summaries(cat: Catalogs) -> tuple[DataFrame, DataFrame]:
    return (source_table_summary(cat.source_objects, cat.source_partitions, cat.source_columns),
            target_table_summary(cat.target_tables, cat.target_columns))


# --------------------------------------------------------------------------- date columns


def common_date_columns(source_columns: DataFrame, target_columns: DataFrame) -> DataFrame:
    """Source columns date-typed on both sides with a same-named target column in a same-named table."""
    src = source_columns.filter(fold("data_type").isin(*SOURCE_DATE_TYPES))
    tgt = (target_columns.filter(fold("data_type").isin(*TARGET_DATE_TYPES))
           .select(fold("table_name").alias("_t"), fold("column_name").alias("_c")).distinct())
    matched = src.join(tgt, (fold(src["table_name"]) == tgt["_t"]) & (fold(src["column_name"]) == tgt["_c"]),
                       "left_semi")
    return matched.groupBy("table_schema", "table_name", "column_name", "data_type").agg(
        F.max("ordinal_position").cast("int").alias("max_ordinal_position"))


def _matched_tables(cat: Catalogs) -> tuple[DataFrame, DataFrame]:
    """Source tables with a known row count paired with the target tables of the same name."""
    source, target = _summaries(cat)
    pairs = catalog_compare_by_name(source, target).filter(F.col("missing").isNull())
    tables = catalog_tables(cat.source_objects, cat.source_partitions).filter(F.col("rows").isNotNull())
    joined = tables.join(pairs, (fold(tables["schema_name"]) == fold(pairs["source_schema"]))
                         & (fold(tables["object_name"]) == fold(pairs["table_name"])), "inner")
    base = joined.select(
        F.col("schema_name").alias("source_schema"), "target_catalog", "target_schema",
        F.col("object_name").alias("table_name"), "type_desc",
        F.col("rows").alias("source_row_count"), "target_row_count", "create_date", "modify_date")
    return base, pairs


def _items(name: str, dtype: str):
    return F.concat_ws(" ", F.col(name), F.col(dtype))


def date_column_pick(cat: Catalogs) -> DataFrame:
    """The one date column per matched source table to reconcile on, with column inventories."""
    base, _ = _matched_tables(cat)
    common = common_date_columns(cat.source_columns, cat.target_columns)
    ranked = common.select(
        fold("table_schema").alias("_s"), fold("table_name").alias("_t"),
        F.named_struct(F.lit("rank"), date_column_rank_col(F.col("column_name")),
                 F.lit("neg_ord"), (-F.col("max_ordinal_position")),
                 F.lit("name"), F.col("column_name")).alias("_pick"),
        F.lower("column_name").alias("_lc"), "column_name", _items("column_name", "data_type").alias("_item"))
    common_stats = ranked.groupBy("_s", "_t").agg(
        F.min("_pick").getField("name").alias("matched_date_column"),
        F.count(F.lit(1)).cast("bigint").alias("common_date_column_cnt"),
        _ordered_items().alias("common_date_columns"))
    cols = cat.source_columns.select(
        fold("table_schema").alias("_s"), fold("table_name").alias("_t"),
        fold("data_type").isin(*SOURCE_DATE_TYPES).alias("_is_date"),
        F.lower("column_name").alias("_lc"), "column_name", _items("column_name", "data_type").alias("_item"))
    col_stats = cols.groupBy("_s", "_t").agg(
        F.nullif(F.count_if("_is_date"), F.lit(0)).cast("bigint").alias("date_columns_cnt"),
        _ordered_items(F.col("_is_date")).alias("date_columns"),
        F.count(F.lit(1)).cast("bigint").alias("all_columns_cnt"),
        _ordered_items().alias("all_columns"))
    keyed = base.withColumn("_s", fold("source_schema")).withColumn("_t", fold("table_name"))
    out = keyed.join(common_stats, ["_s", "_t"], "left").join(col_stats, ["_s", "_t"], "left")
    return out.select(
        "source_schema", "target_catalog", "target_schema", "table_name", "type_desc", "source_row_count",
        "target_row_count", "create_date", "modify_date", "matched_date_column", "common_date_column_cnt",
        "date_columns_cnt", "all_columns_cnt", "common_date_columns", "date_columns", "all_columns")


def _ordered_items(cond=None):
    """Aggregate: 'name type' items joined by ', ' in column-name order; NULL when none."""
    entry = F.named_struct(F.lit("lc"), F.col("_lc"), F.lit("name"), F.col("column_name"), F.lit("item"), F.col("_item"))
    if cond is not None:
        entry = F.when(cond, entry)
    items = F.array_sort(F.collect_list(entry))
    return F.when(F.size(items) > 0, F.array_join(F.transform(items, lambda x: x["item"]), ", "))


def date_column_matches(cat: Catalogs) -> DataFrame:
    """Every common date column of every matched source table, with both row counts."""
    base, _ = _matched_tables(cat)
    common = common_date_columns(cat.source_columns, cat.target_columns)
    joined = base.join(common, (fold(base["source_schema"]) == fold(common["table_schema"]))
                       & (fold(base["table_name"]) == fold(common["table_name"])), "inner")
    return joined.select(
        "source_schema", "target_catalog", "target_schema", base["table_name"], "type_desc",
        "source_row_count", "target_row_count", "create_date", "modify_date",
        common["column_name"], common["data_type"])


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact row counts of several tables, computed in one job (one scan per table)."""
    parts = [df.groupBy().agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
             .select(F.lit(name.lower()).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------- jobs


def catalog_tables_job(spark: SparkSession, root: str) -> DataFrame:
    cat = Catalogs(spark, root)
    return catalog_tables(cat.source_objects, cat.source_partitions)


def catalog_union_job(spark: SparkSession, root: str) -> DataFrame:
    cat = Catalogs(spark, root)
    return catalog_union(cat.source_columns, cat.target_columns)


def column_definitions_job(spark: SparkSession, root: str) -> DataFrame:
    return column_definitions(Catalogs(spark, root).source_columns)


def table_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return table_summary(Catalogs(spark, root))


def catalog_compare_job(spark: SparkSession, root: str) -> DataFrame:
    source, target = _summaries(Catalogs(spark, root))
    return catalog_compare(source, target)


def catalog_compare_by_name_job(spark: SparkSession, root: str) -> DataFrame:
    source, target = _summaries(Catalogs(spark, root))
    return catalog_compare_by_name(source, target)


def common_date_columns_job(spark: SparkSession, root: str) -> DataFrame:
    cat = Catalogs(spark, root)
    return common_date_columns(cat.source_columns, cat.target_columns)


def date_column_pick_job(spark: SparkSession, root: str) -> DataFrame:
    return date_column_pick(Catalogs(spark, root))


def date_column_matches_job(spark: SparkSession, root: str) -> DataFrame:
    return date_column_matches(Catalogs(spark, root))


def table_row_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return table_row_counts({name: read_table(spark, root, name) for name in AUDIT_TABLES})


# --------------------------------------------------------------------------- reference SQL
# The same results stated as plain SQL over the exported tables (DuckDB dialect),
# used by the tests as an independent statement of each job.

_SUMMARY_CTES = """
WITH counts AS (
  SELECT object_id, sum(rows) AS rows FROM source_partitions WHERE index_id <= 1 GROUP BY object_id),
ct AS (
  SELECT o.object_id, o.schema_name, o.object_name, trim(o.type) AS type, trim(o.type_desc) AS type_desc,
         c.rows, o.create_date, o.modify_date
  FROM source_objects o LEFT JOIN counts c USING (object_id) WHERE trim(o.type) IN ('U', 'V')),
scols AS (
  SELECT lower(rtrim(table_schema)) AS s, lower(rtrim(table_name)) AS t, count(*) AS column_count,
         string_agg(column_name, ', ' ORDER BY lower(column_name), column_name) AS column_list
  FROM source_columns GROUP BY 1, 2),
tcols AS (
  SELECT lower(rtrim(table_catalog)) AS k, lower(rtrim(table_schema)) AS s, lower(rtrim(table_name)) AS t,
         count(*) AS column_count,
         string_agg(column_name, ', ' ORDER BY lower(column_name), column_name) AS column_list
  FROM target_columns GROUP BY 1, 2, 3),
src AS (
  SELECT 'source' AS side, CAST(NULL AS VARCHAR) AS table_catalog, ct.schema_name AS table_schema,
         ct.object_name AS table_name, ct.type_desc AS table_type, ct.rows AS row_count, ct.create_date AS created,
         ct.modify_date AS last_altered, sc.column_count, sc.column_list, CAST(NULL AS BIGINT) AS bytes,
         CAST(NULL AS DECIMAL(20,3)) AS megabytes
  FROM ct LEFT JOIN scols sc ON lower(rtrim(ct.schema_name)) = sc.s AND lower(rtrim(ct.object_name)) = sc.t
  WHERE lower(rtrim(ct.schema_name)) NOT IN ('sys', 'information_schema')),
tgt AS (
  SELECT 'target' AS side, tt.table_catalog, tt.table_schema, tt.table_name, tt.table_type, tt.row_count,
         tt.created, tt.last_altered, tc.column_count, tc.column_list, tt.bytes,
         CAST(round(CAST(tt.bytes AS DECIMAL(38,10)) / 1048576, 3) AS DECIMAL(20,3)) AS megabytes
  FROM target_tables tt LEFT JOIN tcols tc ON lower(rtrim(tt.table_catalog)) = tc.k
       AND lower(rtrim(tt.table_schema)) = tc.s AND lower(rtrim(tt.table_name)) = tc.t
  WHERE lower(rtrim(tt.table_schema)) <> 'information_schema')
"""

CATALOG_TABLES_SQL = _SUMMARY_CTES + "SELECT * FROM ct"

CATALOG_UNION_SQL = """
SELECT 'source' AS side, table_catalog, table_schema, table_name, column_name, ordinal_position, column_default,
       is_nullable, data_type, character_maximum_length, character_octet_length, numeric_precision,
       numeric_scale, datetime_precision FROM source_columns
UNION ALL
SELECT 'target', table_catalog, table_schema, table_name, column_name, ordinal_position, column_default,
       is_nullable, data_type, character_maximum_length, character_octet_length, numeric_precision,
       numeric_scale, datetime_precision FROM target_columns
"""

COLUMN_DEFINITIONS_SQL = """
SELECT table_schema, table_name, column_name, ordinal_position, data_type,
  CASE
    WHEN lower(trim(data_type)) = 'timestamp' THEN 'rowversion'
    WHEN lower(trim(data_type)) IN ('char', 'varchar', 'nchar', 'nvarchar') THEN
      CASE WHEN character_maximum_length IS NULL THEN data_type
           ELSE data_type || '(' || CASE WHEN character_maximum_length = -1 THEN 'MAX'
                                         ELSE CAST(character_maximum_length AS VARCHAR) END || ')' END
      || CASE WHEN collation_name IS NOT NULL AND collation_name <> 'SQL_Latin1_General_CP1_CI_AS'
              THEN ' COLLATE ' || collation_name ELSE '' END
    WHEN lower(trim(data_type)) IN ('binary', 'varbinary') THEN
      CASE WHEN character_maximum_length IS NULL THEN data_type
           ELSE data_type || '(' || CASE WHEN character_maximum_length = -1 THEN 'MAX'
                                         ELSE CAST(character_maximum_length AS VARCHAR) END || ')' END
    WHEN lower(trim(data_type)) IN ('datetime2', 'time', 'datetimeoffset') AND datetime_precision IS NOT NULL
      THEN data_type || '(' || CAST(datetime_precision AS VARCHAR) || ')'
    WHEN lower(trim(data_type)) IN ('numeric', 'decimal')
      THEN data_type || '(' || CAST(numeric_precision AS VARCHAR) || ', ' || CAST(numeric_scale AS VARCHAR) || ')'
    ELSE data_type END AS definition
FROM source_columns
"""

TABLE_SUMMARY_SQL = _SUMMARY_CTES + "SELECT * FROM src UNION ALL SELECT * FROM tgt"

CATALOG_COMPARE_SQL = _SUMMARY_CTES + """
SELECT t.table_catalog AS target_catalog, t.table_schema, t.table_name,
       CASE WHEN s.table_name IS NULL THEN 'SQL' END AS missing,
       t.table_type AS target_table_type, s.table_type AS source_table_type,
       t.row_count AS target_row_count, s.row_count AS source_row_count,
       t.column_count AS target_column_count, s.column_count AS source_column_count,
       t.column_list AS target_column_list, s.column_list AS source_column_list,
       t.created AS target_created, s.created AS source_created,
       t.last_altered AS target_last_altered, s.last_altered AS source_last_altered
FROM tgt t LEFT JOIN src s ON lower(rtrim(t.table_schema)) = lower(rtrim(s.table_schema))
     AND lower(rtrim(t.table_name)) = lower(rtrim(s.table_name))
"""

_BY_NAME_SELECT = """
SELECT t.table_catalog AS target_catalog, t.table_schema AS target_schema, s.table_schema AS source_schema,
       t.table_name, CASE WHEN s.table_name IS NULL THEN 'SQL' END AS missing,
       t.table_type AS target_table_type, s.table_type AS source_table_type,
       t.row_count AS target_row_count, s.row_count AS source_row_count,
       t.column_count AS target_column_count, s.column_count AS source_column_count,
       t.column_list AS target_column_list, s.column_list AS source_column_list,
       t.created AS target_created, s.created AS source_created,
       t.last_altered AS target_last_altered, s.last_altered AS source_last_altered
FROM tgt t LEFT JOIN src s ON lower(rtrim(t.table_name)) = lower(rtrim(s.table_name))
"""

CATALOG_COMPARE_BY_NAME_SQL = _SUMMARY_CTES + _BY_NAME_SELECT

COMMON_DATE_COLUMNS_SQL = """
SELECT s.table_schema, s.table_name, s.column_name, s.data_type, max(s.ordinal_position) AS max_ordinal_position
FROM source_columns s
WHERE lower(rtrim(s.data_type)) IN ('date', 'datetime', 'datetime2')
  AND EXISTS (SELECT 1 FROM target_columns t
              WHERE lower(rtrim(t.table_name)) = lower(rtrim(s.table_name))
                AND lower(rtrim(t.column_name)) = lower(rtrim(s.column_name))
                AND lower(rtrim(t.data_type)) IN ('date', 'timestamp_ntz', 'timestamp_ltz'))
GROUP BY 1, 2, 3, 4
"""

_MATCHED_CTES = _SUMMARY_CTES + """,
pairs AS (""" + _BY_NAME_SELECT + """),
common AS (""" + COMMON_DATE_COLUMNS_SQL + """),
base AS (
  SELECT ct.schema_name AS source_schema, p.target_catalog, p.target_schema, ct.object_name AS table_name,
         ct.type_desc, ct.rows AS source_row_count, p.target_row_count, ct.create_date, ct.modify_date
  FROM ct JOIN pairs p ON p.missing IS NULL AND lower(rtrim(ct.schema_name)) = lower(rtrim(p.source_schema))
       AND lower(rtrim(ct.object_name)) = lower(rtrim(p.table_name))
  WHERE ct.rows IS NOT NULL)
"""

DATE_COLUMN_MATCHES_SQL = _MATCHED_CTES + """
SELECT b.*, c.column_name, c.data_type
FROM base b JOIN common c ON lower(rtrim(b.source_schema)) = lower(rtrim(c.table_schema))
     AND lower(rtrim(b.table_name)) = lower(rtrim(c.table_name))
"""

DATE_COLUMN_PICK_SQL = _MATCHED_CTES + """,
ranked AS (
  SELECT lower(rtrim(table_schema)) AS s, lower(rtrim(table_name)) AS t, column_name, data_type,
         max_ordinal_position,
         CASE WHEN lower(column_name) LIKE 'load%date%' THEN 1 WHEN lower(column_name) LIKE 'modified%date' THEN 2
              WHEN lower(column_name) LIKE 'create%date%' THEN 3 ELSE 4 END AS rnk
  FROM common),
cstats AS (
  SELECT s, t, arg_min(column_name, rnk * 100000 - max_ordinal_position) AS matched_date_column,
         count(*) AS common_date_column_cnt,
         string_agg(column_name || ' ' || data_type, ', ' ORDER BY lower(column_name), column_name)
           AS common_date_columns
  FROM ranked GROUP BY 1, 2),
astats AS (
  SELECT lower(rtrim(table_schema)) AS s, lower(rtrim(table_name)) AS t,
         nullif(count(*) FILTER (WHERE lower(rtrim(data_type)) IN ('date', 'datetime', 'datetime2')), 0)
           AS date_columns_cnt,
         string_agg(column_name || ' ' || data_type, ', ' ORDER BY lower(column_name), column_name)
           FILTER (WHERE lower(rtrim(data_type)) IN ('date', 'datetime', 'datetime2')) AS date_columns,
         count(*) AS all_columns_cnt,
         string_agg(column_name || ' ' || data_type, ', ' ORDER BY lower(column_name), column_name) AS all_columns
  FROM source_columns GROUP BY 1, 2)
SELECT b.source_schema, b.target_catalog, b.target_schema, b.table_name, b.type_desc, b.source_row_count,
       b.target_row_count, b.create_date, b.modify_date, c.matched_date_column, c.common_date_column_cnt,
       a.date_columns_cnt, a.all_columns_cnt, c.common_date_columns, a.date_columns, a.all_columns
FROM base b
LEFT JOIN cstats c ON lower(rtrim(b.source_schema)) = c.s AND lower(rtrim(b.table_name)) = c.t
LEFT JOIN astats a ON lower(rtrim(b.source_schema)) = a.s AND lower(rtrim(b.table_name)) = a.t
"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in AUDIT_TABLES)
