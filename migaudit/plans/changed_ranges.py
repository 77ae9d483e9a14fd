"""Which ranges of a table's keys must be copied again, found by comparing digests of ranges before any rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from migaudit.plans.live import _COMPARABLE, as_compared
from migaudit.plans.postings import KEY, load_pair
from migaudit.session import new_run_dir
from migaudit.sources.tables import write_and_read

# So many neighbouring key values share a digest, and so many ranges a running total.
WIDTH = 4_096


def _row_digests(table: DataFrame) -> list[Column]:
    """Two hashes of each row as compared; sums of them do not depend on the order of rows."""
    columns = as_compared(table)
    # Hashes pass over NULLs, so their places are hashed as well.
    nulls = F.concat(*(F.when(F.col(f"`{c}`").isNull(), "1").otherwise("0") for c in table.columns))
    return [F.xxhash64(F.lit(seed), nulls, *columns).cast("decimal(38,0)").alias(f"digest{seed}") for seed in range(2)]


def changed_ranges(source: DataFrame, target: DataFrame, key: str, stage: str, width: int = WIDTH) -> DataFrame:
    """The longest runs of changed keys: ``(first_key, last_key, id_count, source_rows, target_rows)``.

    ``key`` is a column of whole numbers.  A key is changed if the two tables hold different rows for it, compared as
    :func:`migaudit.plans.live.repair_rows` does; a run ends at the next key whose rows are equal.  Key values that
    neither table holds do not end a run.  A NULL key counts as the lowest.

    Each table is first reduced to one digest for every ``width`` neighbouring key values, within the tasks that read
    it.  Only ranges whose digests differ are then read again, key by key; rows of equal ranges are never shuffled.
    """
    # The key itself is part of the digest, so rows cannot trade places within a range.
    sides = [(source, 1), (target, -1)]
    of_range = F.floor(F.col(key) / width).cast("long").alias("range")
    rows = [table.select(F.col(key).cast("long").alias("id"), of_range, F.lit(sign).alias("sign"),
                         *_row_digests(table)) for table, sign in sides]
    both = rows[0].unionByName(rows[1])
    differs = F.lit(False)
    for digest in ("digest0", "digest1"):
        differs |= F.sum(F.col(digest) * F.col("sign")) != 0
    differs |= F.sum("sign") != 0
    ranges = write_and_read(both.groupBy("range").agg(differs.alias("differs")), f"{stage}/ranges")

    wanted = ranges.where("differs").select(F.col("range").alias("wanted"))
    ids = both.join(wanted, F.col("range").eqNullSafe(F.col("wanted")), "left_semi").groupBy("range", "id").agg(
        differs.alias("changed"), F.count_if(F.col("sign") > 0).alias("source_rows"),
        F.count_if(F.col("sign") < 0).alias("target_rows"))
    within = Window.partitionBy("range").orderBy("id")
    ids = write_and_read(ids.withColumn("equal_before", F.count_if(~F.col("changed")).over(within)), f"{stage}/ids")

    # Runs go on over the borders of ranges.  Changed keys with as many equal keys before them belong to one run; an
    # equal range counts as one equal key.
    equal = ranges.where("not differs").select("range", F.lit(1).cast("long").alias("equal")).unionByName(
        ids.groupBy("range").agg(F.count_if(~F.col("changed")).alias("equal")))
    equal = equal.withColumn("block", F.floor(F.col("range") / width))
    blocks = equal.groupBy("block").agg(F.sum("equal").alias("n")).select(
        F.col("block").alias("of_block"), (F.sum("n").over(Window.orderBy("block")) - F.col("n")).alias("before_block"))
    starts = equal.join(blocks, F.col("block").eqNullSafe(F.col("of_block"))).select(
        F.col("range").alias("of_range"), (F.sum("equal").over(Window.partitionBy("block").orderBy("range"))
                                           - F.col("equal") + F.col("before_block")).alias("start"))
    return ids.where("changed").join(starts, F.col("range").eqNullSafe(F.col("of_range"))).groupBy(
        (F.col("start") + F.col("equal_before")).alias("run")).agg(
        F.min("id").alias("first_key"), F.max("id").alias("last_key"), F.count("*").alias("id_count"),
        F.sum("source_rows").alias("source_rows"), F.sum("target_rows").alias("target_rows")).drop("run")


def postings_changed_ranges_job(spark: SparkSession, root: str) -> DataFrame:
    """The ranges of posting ids in which the migrated fact table differs from the legacy one."""
    found = changed_ranges(*load_pair(spark, root), KEY, new_run_dir(spark, "changed-ranges"))
    return found.toDF("first_posting_id", "last_posting_id", "id_count", "legacy_rows", "migrated_rows")


# The same ranges in plain SQL (DuckDB dialect), used by the tests.
POSTINGS_CHANGED_RANGES_SQL = f"""
WITH l AS (SELECT {_COMPARABLE} FROM legacy_postings), m AS (SELECT {_COMPARABLE} FROM migrated_postings),
changed AS (SELECT DISTINCT posting_id FROM ((SELECT * FROM l EXCEPT ALL SELECT * FROM m)
                                             UNION ALL (SELECT * FROM m EXCEPT ALL SELECT * FROM l))),
ids AS (SELECT posting_id, sum(legacy) AS legacy_rows, sum(1 - legacy) AS migrated_rows
        FROM (SELECT posting_id, 1 AS legacy FROM l UNION ALL SELECT posting_id, 0 FROM m) GROUP BY posting_id),
marked AS (SELECT ids.*, changed.posting_id IS NOT NULL AS is_changed FROM ids LEFT JOIN changed USING (posting_id)),
runs AS (SELECT *, count(*) FILTER (NOT is_changed) OVER (ORDER BY posting_id) AS run FROM marked)
SELECT min(posting_id) AS first_posting_id, max(posting_id) AS last_posting_id, count(*) AS id_count,
       CAST(sum(legacy_rows) AS BIGINT) AS legacy_rows, CAST(sum(migrated_rows) AS BIGINT) AS migrated_rows
FROM runs WHERE is_changed GROUP BY run
"""
