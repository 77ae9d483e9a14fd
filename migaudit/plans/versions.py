"""The inventory of all imports without repetition: each row once, with the range of imports that hold it.

A store folder holds two tables.  ``imports`` lists the successful imports of each factory.  ``changes`` has one row
for each inventory row that appears with an import, and one for each that an import is the last to hold.  An
import that changes nothing adds nothing to it, and no file is ever rewritten.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from migaudit.plans.imports import INVENTORY, INVENTORY_BY_NAME, WRITE_THREADS, InventoryTable, partitions_by_size
from migaudit.plans.inventory import TemplateSet
from migaudit.session import new_run_dir
from migaudit.sources import templates as intake
from migaudit.sources.tables import read_table, write_and_read

_IMPORTS = "factory_name string, template_id bigint"
_CHANGES = ("factory_name string, table_name string, content0 bigint, content1 bigint, template_id bigint, "
            "appears boolean, key string, row_json string")
_ROW = ["factory_name", "table_name", "content0", "content1"]


def inventory_rows(templates: TemplateSet, stage: str) -> DataFrame:
    """The rows of all inventory tables in one form: ``(template_id, table_name, key, row_json)`` and their hashes."""
    def write(table: InventoryTable) -> None:
        rows = table.build(templates)
        names = [c for c in rows.columns if c != "template_id"]

        def as_json(columns: list[str]):
            return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})

        rows = rows.select("template_id", F.lit(table.name).alias("table_name"), as_json(
            [k for k in table.key if k != "template_id"]).alias("key"), as_json(names).alias("row_json"))
        rows.select("*", *(F.xxhash64(F.lit(seed), "row_json").alias(f"content{seed}") for seed in range(2))).write.parquet(
            f"{stage}/{table.name}")

    templates.cache(partitions_by_size(templates.validated))
    try:
        with ThreadPoolExecutor(WRITE_THREADS) as pool:
            list(pool.map(write, INVENTORY))
    finally:
        templates.release()
    return templates.templates.sparkSession.read.parquet(*(f"{stage}/{t.name}" for t in INVENTORY))


class VersionedInventory:
    """An inventory store folder (see the module documentation)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def imports(self) -> DataFrame:
        """The successful imports: ``(factory_name, template_id)``."""
        return self._read("imports", _IMPORTS)

    def add(self, templates: DataFrame) -> None:
        """Add imports; invalid templates and ids that the store has are passed over.

        The imports of a factory are added in ascending order of ``template_id``, over one call or several: an id below
        one that the store has raises an error.  Changes are written before the list of imports, which makes them
        visible; what an interrupted call leaves behind is ignored and the call can be repeated.
        """
        stage = new_run_dir(self.spark, "inventory-versions")
        validated = write_and_read(intake.validate(templates).join(
            self.imports().select("template_id"), "template_id", "left_anti"), f"{stage}/validated")
        latest = self.imports().groupBy("factory_name").agg(F.max("template_id").alias("latest"))
        new = write_and_read(validated.where("is_valid").select("factory_name", "template_id").join(
            latest, "factory_name", "left"), f"{stage}/new")
        if not (late := new.where("template_id < latest").limit(1)).isEmpty():
            raise ValueError(f"import {late.first().template_id} comes after a later one of its factory")
        if new.isEmpty():
            return

        # Imports are numbered from 1 within their factory; the store's latest one is number 0.
        order = Window.partitionBy("factory_name").orderBy("template_id")
        numbers = new.select("factory_name", "template_id", F.row_number().over(order).alias("number"),
                             F.count("*").over(Window.partitionBy("factory_name")).alias("last"))
        rows = inventory_rows(TemplateSet.from_validated(validated), f"{stage}/rows").join(numbers, "template_id")
        lasts = new.groupBy("factory_name").agg(F.count("*").alias("last"), F.first("latest").alias("template_id"))
        held = self._events().where("appears and next_id is null").select(*_ROW).join(lasts, "factory_name").select(
            *_ROW, "template_id", F.lit(0).alias("number"), "last")
        over_time = Window.partitionBy(*_ROW).orderBy("number")
        seen = rows.select(*_ROW, "template_id", "number", "last").distinct().unionByName(held).select(
            "*", F.coalesce(F.lag("number").over(over_time) == F.col("number") - 1, F.lit(False)).alias("before"),
            F.coalesce(F.lead("number").over(over_time) == F.col("number") + 1, F.lit(False)).alias("after"))
        seen = write_and_read(seen.where("not before or not after"), f"{stage}/seen")
        appeared = rows.select(*_ROW, "template_id", "key", "row_json").join(
            seen.where("number > 0 and not before").select(*_ROW, "template_id"), [*_ROW, "template_id"], "left_semi")
        appeared = appeared.dropDuplicates([*_ROW, "template_id"]).withColumn("appears", F.lit(True))
        ended = seen.where("number < last and not after").select(
            *_ROW, "template_id", F.lit(False).alias("appears"), F.lit(None).cast("string").alias("key"),
            F.lit(None).cast("string").alias("row_json"))
        appeared.unionByName(ended).write.mode("append").parquet(f"{self.root}/changes")
        new.select("factory_name", "template_id").write.mode("append").parquet(f"{self.root}/imports")

    def _events(self) -> DataFrame:
        """Every change with the id of the row's next one; a row appears and ends in turns."""
        # A call that was interrupted before its imports were listed leaves changes that a repeated call writes again.
        known = self._read("changes", _CHANGES).join(self.imports().select("template_id"), "template_id", "left_semi")
        turns = Window.partitionBy(*_ROW).orderBy("template_id", F.desc("appears"))
        return known.dropDuplicates([*_ROW, "template_id", "appears"]).withColumn(
            "next_id", F.lead("template_id").over(turns))

    def versions(self) -> DataFrame:
        """One row for each inventory row and unbroken run of its factory's imports that hold it unchanged."""
        latest = self.imports().groupBy("factory_name").agg(F.max("template_id").alias("latest"))
        return self._events().where("appears").join(latest, "factory_name").select(
            "factory_name", "table_name", "key", "row_json", F.col("template_id").alias("first_template_id"),
            F.coalesce("next_id", "latest").alias("last_template_id"))

    def read(self, table: str, template_id: int) -> DataFrame:
        """The rows of one inventory table as an import had them, with their own columns."""
        empty = intake.validate(self.spark.createDataFrame([], (
            "template_id bigint, factory_name string, description string, json string, submitted_at timestamp_ntz")))
        fields = INVENTORY_BY_NAME[table].build(TemplateSet.from_validated(empty)).schema.fields
        schema = T.StructType([f for f in fields if f.name != "template_id"])
        factory = self.imports().where(F.col("template_id") == template_id).select("factory_name")
        rows = self.versions().where((F.col("table_name") == table) & F.lit(template_id).between(
            F.col("first_template_id"), F.col("last_template_id"))).join(factory, "factory_name", "left_semi")
        return rows.select(F.from_json("row_json", schema).alias("row")).select(
            F.lit(template_id).cast("bigint").alias("template_id"), "row.*")


def inventory_versions_job(spark: SparkSession, root: str) -> DataFrame:
    """The versions of every inventory row over all imports of all factories."""
    store = VersionedInventory(spark, new_run_dir(spark, "versioned-inventory"))
    store.add(read_table(spark, root, "templates"))
    return store.versions()
