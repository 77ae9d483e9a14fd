"""Migrated columns whose type cannot hold all that the source column allows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from migaudit.functions.text import fold
from migaudit.sources.tables import read_table

# Type names of both warehouses that hold the same kind of values.  Types that are not listed are a family each.
FAMILIES = {
    "text": ["char", "varchar", "nchar", "nvarchar", "text", "ntext", "uniqueidentifier", "xml"],
    "number": ["tinyint", "smallint", "int", "bigint", "decimal", "numeric", "money", "smallmoney", "number"],
    "float": ["real", "float"],
    "boolean": ["bit", "boolean"],
    "date-time": ["datetime", "datetime2", "smalldatetime", "datetimeoffset"],
    "binary": ["binary", "varbinary", "image", "timestamp", "rowversion"],
}
UNLIMITED = -1


def type_family(data_type: Column) -> Column:
    name = fold(data_type)
    family = F.when(F.startswith(name, F.lit("timestamp_")), F.lit("date-time"))
    for label, names in FAMILIES.items():
        family = family.when(name.isin(names), F.lit(label))
    return family.otherwise(name)


def _sides(columns: DataFrame, side: str) -> DataFrame:
    """One struct a column, keyed by folded table and column name."""
    return columns.select(
        fold("table_name").alias("t"), fold("column_name").alias("c"), F.struct(
            "table_catalog", "table_schema", "table_name", "column_name", "data_type",
            type_family(F.col("data_type")).alias("family"), (F.upper("is_nullable") == "YES").alias("nullable"),
            F.col("character_maximum_length").cast("long").alias("length"),
            (F.col("numeric_precision") - F.col("numeric_scale")).cast("long").alias("digits"),
            F.col("numeric_scale").cast("long").alias("scale"),
            F.col("datetime_precision").cast("long").alias("fraction")).alias(side))


def column_type_check(source: DataFrame, target: DataFrame) -> DataFrame:
    """One row for every way in which a migrated column is of another kind or narrower than its source column.

    Columns pair by table and column name, whatever their schema, case and trailing blanks.  ``problem`` is ``type``
    for another family of types; within a family ``length``, ``digits`` (before the decimal point), ``scale`` or
    ``fraction`` (of seconds) for a smaller figure, both of which are returned; ``null`` if only the source takes nulls.
    A figure that either side lacks is no problem.
    """
    s, t = F.col("s"), F.col("t_")

    def problem(name: str, found: Column, figure: str | None = None) -> Column:
        limits = [side[figure] if figure else F.lit(None).cast("long") for side in (s, t)]
        return F.when(found, F.struct(F.lit(name).alias("problem"), limits[0].alias("source"), limits[1].alias("target")))

    def narrower(figure: str) -> Column:
        own, other = (F.when(side[figure] == UNLIMITED, F.lit(2**62)).otherwise(side[figure]) if figure == "length"
                      else side[figure] for side in (s, t))
        return problem(figure, (s["family"] == t["family"]) & (other < own), figure)

    problems = F.array(problem("type", s["family"] != t["family"]), *map(narrower, ("length", "digits", "scale", "fraction")),
                       problem("null", s["nullable"] & ~t["nullable"]))
    return _sides(source, "s").join(_sides(target, "t_"), ["t", "c"]).select(
        "s", "t_", F.explode(F.array_compact(problems)).alias("p")).select(
        s["table_schema"].alias("source_schema"), s["table_name"].alias("source_table"), s["column_name"].alias("source_column"),
        t["table_catalog"].alias("target_catalog"), t["table_schema"].alias("target_schema"),
        t["table_name"].alias("target_table"), t["column_name"].alias("target_column"), "p.problem",
        s["data_type"].alias("source_type"), t["data_type"].alias("target_type"),
        F.col("p.source").alias("source_limit"), F.col("p.target").alias("target_limit"))


def column_type_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Type problems of all columns found in both catalogs."""
    return column_type_check(read_table(spark, root, "source_columns"), read_table(spark, root, "target_columns"))
