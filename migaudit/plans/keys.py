"""Keys and references that nobody declared, found from the values that tables hold."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from migaudit.session import new_run_dir
from migaudit.sources.tables import read_table, write_and_read

EXPORTS = ("source_objects", "source_partitions", "source_columns", "target_tables", "target_columns",
           "source_profile", "target_profile")
REFERENCE_TABLES = ("region", "nation", "customer", "supplier", "part", "orders", "lineitem", "source_objects",
                    "source_partitions")
# How many pairs of rows that disprove a key are looked at in one round; any number leads to the same keys.
HINTS = 1_000
_REFERENCE = ("table_name string, column_name string, referenced_table string, referenced_column string, "
              "value_count long, coverage double")


def minimal_hitting_sets(sets: Iterable[int]) -> list[int]:
    """The smallest column sets that share a column with each of ``sets``; all of them as bits of a number."""
    found = [0]
    for one in sets:
        hitting = [f for f in found if f & one]
        for missed in (f for f in found if not f & one):
            for bit in (1 << i for i in range(one.bit_length()) if one >> i & 1):
                wider = missed | bit
                if not any(h & wider == h for h in hitting):
                    hitting = [h for h in hitting if h & wider != wider] + [wider]
        found = hitting
    return found


def _marked(bits: int, columns: int) -> list[int]:
    return [i for i in range(columns) if bits >> i & 1]


def minimal_keys(table: DataFrame, stage: str) -> DataFrame:
    """All minimal sets of columns that tell apart the distinct rows: ``(key_columns, column_count, null_rows)``.

    Two rows disprove every key within the columns on which they agree, so a key has to hold one of the columns on
    which they differ.  Each round proposes the smallest column sets that do so for all pairs of rows known, tries
    them on the whole table in one aggregation and learns new pairs from those that fail.  When none fails, the
    proposed sets are exactly the minimal keys.  No set of columns beyond them is ever tried, however wide the table.

    NULL agrees with NULL.  Tables of up to 63 columns are supported.  A table with fewer than two distinct rows has
    no keys.  Columns are compared by 64-bit hashes of their values, and the distinct rows are kept under ``stage``.
    """
    columns = table.columns
    if len(columns) > 63:
        raise ValueError(f"{len(columns)} columns are too many to search for keys")
    quoted = [F.col(f"`{c.replace('`', '``')}`") for c in columns]
    nulls = reduce(Column.bitwiseOR, (F.when(c.isNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
                                      for i, c in enumerate(quoted)))
    # The hash of a NULL depends on the seed alone, so it takes its own value.
    hashes = F.array(*(F.when(c.isNull(), F.lit(0).cast("long")).otherwise(F.xxhash64(c)) for c in quoted))
    rows = write_and_read(table.select(hashes.alias("row"), nulls.alias("nulls")).distinct(), stage)

    differing: set[int] = set()
    while True:
        keys = minimal_hitting_sets(sorted(differing, key=int.bit_count))
        tried = [F.struct(F.lit(k).cast("long").alias("key"), F.array(*(
            F.col("row")[i] for i in _marked(k, len(columns)))).cast("array<long>").alias("values")) for k in keys]
        same = rows.select("row", F.explode(F.array(*tried)).alias("t")).groupBy("t").agg(
            F.min("row").alias("one"), F.max("row").alias("other")).where("one <> other")
        apart = reduce(Column.bitwiseOR, (F.when(F.col("one")[i] != F.col("other")[i], F.lit(1 << i)).otherwise(
            F.lit(0)).cast("long") for i in range(len(columns))))
        more = same.select(apart.alias("apart")).distinct().orderBy(F.bit_count("apart"), "apart").limit(HINTS).collect()
        if not more:
            break
        differing |= {r.apart for r in more}
    keys = [k for k in keys if k]
    counts = rows.agg(F.count("*"), *(F.count_if(F.col("nulls").bitwiseAND(F.lit(k).cast("long")) != 0) for k in keys))
    found = [(", ".join(columns[i] for i in _marked(k, len(columns))), k.bit_count(), n)
             for k, n in zip(keys, counts.first()[1:], strict=True)]
    return table.sparkSession.createDataFrame(found, "key_columns string, column_count int, null_rows long")


def key_discovery(tables: Mapping[str, DataFrame], stage: str) -> DataFrame:
    """:func:`minimal_keys` of each table."""
    return reduce(DataFrame.unionByName, (minimal_keys(table, f"{stage}/{name}").select(F.lit(name).alias("table_name"), "*")
                                          for name, table in tables.items()))


def foreign_key_candidates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Columns whose values all occur in a column without repeated values, of the same or another table.

    Whole numbers and texts are compared, each among themselves; NULLs are no values.  One pass over all tables finds
    for every value the set of columns that hold it.  Equal sets are counted before pairs of columns are formed, so
    the pairs are as few as the ways in which values are shared, not as the values.
    """
    # Columns are numbered, which keeps the shuffled rows short.
    columns, parts = [], []
    for name, table in tables.items():
        held = []
        for f in table.schema:
            if isinstance(f.dataType, (T.StringType, T.IntegralType)):
                value = F.col(f"`{f.name}`")
                is_text = isinstance(f.dataType, T.StringType)
                held.append(F.struct(F.lit(len(columns)).alias("at"), (F.lit(None) if is_text else value).cast(
                    "long").alias("number"), (value if is_text else F.lit(None)).cast("string").alias("text")))
                columns.append((len(columns), name, f.name))
        if held:
            parts.append(table.select(F.explode(F.array(*held)).alias("v")).select("v.*"))
    if not parts:
        return next(iter(tables.values())).sparkSession.createDataFrame([], _REFERENCE)
    values = reduce(DataFrame.unionByName, parts).where("number is not null or text is not null").groupBy(
        "at", "number", "text").agg(F.count("*").alias("n"))
    holders = values.groupBy("number", "text").agg(F.sort_array(F.collect_list(F.struct("at", (F.col("n") > 1).alias(
        "repeated")))).alias("holders")).groupBy("holders").agg(F.count("*").alias("n"))
    spark = values.sparkSession
    holders = write_and_read(holders, f"{new_run_dir(spark, 'foreign-keys')}/holders")
    sizes = holders.select(F.explode("holders").alias("h"), "n").groupBy("h.at").agg(
        F.sum("n").alias("n"), (~F.bool_or("h.repeated")).alias("is_unique"))
    pairs = holders.select(F.explode("holders.at").alias("a"), "holders", "n").select(
        "a", F.explode("holders.at").alias("b"), "n").where("a <> b").groupBy("a", "b").agg(F.sum("n").alias("shared"))
    names = spark.createDataFrame(columns, "at int, table_name string, column_name string")
    own = names.join(sizes, "at").select(F.col("at").alias("a"), "table_name", "column_name", F.col("n").alias("value_count"))
    other = names.join(sizes.where("is_unique"), "at").select(
        F.col("at").alias("b"), F.col("table_name").alias("referenced_table"),
        F.col("column_name").alias("referenced_column"), F.col("n").alias("referenced_count"))
    return pairs.join(own, "a").where("shared = value_count").join(other, "b").select(
        "table_name", "column_name", "referenced_table", "referenced_column", "value_count",
        (F.col("value_count") / F.col("referenced_count")).alias("coverage"))


def key_discovery_job(spark: SparkSession, root: str) -> DataFrame:
    """The minimal keys of every catalog and profile export."""
    return key_discovery({name: read_table(spark, root, name) for name in EXPORTS}, new_run_dir(spark, "keys"))


def foreign_key_candidates_job(spark: SparkSession, root: str) -> DataFrame:
    """Possible references among the business tables and the source's catalog."""
    return foreign_key_candidates({name: read_table(spark, root, name) for name in REFERENCE_TABLES})
