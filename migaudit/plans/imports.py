"""Importing template documents into an inventory store with snapshots and a ledger.

Layout under a store folder::

    inventory/<table>/run_id=<run>/   current inventory tables, rows sorted by template_id
    history/<table>/run_id=<run>/     snapshot copy per import
    ledger/run_id=<run>/              one row per template and run
    runs/<run>/                       stage tables of one run

Tables are partitioned by import run only (not by template id, which would
make one folder per template and table, a small-files problem at scale);
rows are sorted by ``template_id`` so Parquet statistics prune reads of
single ids, and the ledger names the runs a read needs.

Parquet has no multi-table transaction, so the ledger is the commit marker:
an import run writes every inventory table, copies each to the history, and
only then appends its ledger rows.  Readers take, per ``template_id``, the
latest ledger row; its table rows are those of the same ``run_id``.  Rows of
an interrupted run (no ledger row) or of an earlier import of the same id are
therefore never visible, which is how a re-import replaces an id's rows and
how a restart clears partial ones, without deleting files.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from migaudit.operators.diff import differs, render
from migaudit.plans import activities as act
from migaudit.plans import inventory as inv
from migaudit.session import hold_few_documents
from migaudit.sources import templates as intake


@dataclass(frozen=True)
class InventoryTable:
    name: str
    build: Callable[[inv.TemplateSet], DataFrame]
    key: tuple[str, ...]


def _t(name, fn, *key):
    return InventoryTable(name, fn, ("template_id",) + key)


# The inventory written for every import, with each table's key.
INVENTORY: tuple[InventoryTable, ...] = (
    _t("template_parameters", inv.template_parameters, "name"),
    _t("global_parameters", inv.global_parameters, "name"),
    _t("integration_runtimes", inv.integration_runtimes, "name", "dependency_type", "dependency_name"),
    _t("linked_services", inv.linked_services, "name"),
    _t("datasets", inv.datasets, "name"),
    _t("dataflow_dependencies", inv.dataflow_dependencies, "dataflow", "dependency_type", "dependency_name"),
    _t("dataflows", inv.dataflows, "dataflow"),
    _t("dataflow_steps", inv.dataflow_steps, "dataflow", "step_type", "step_order"),
    _t("workflow_dependencies", inv.workflow_dependencies, "pipeline", "dependency_type", "dependency_name"),
    _t("workflow_dependencies_grouped", inv.workflow_dependencies_grouped, "pipeline", "dependency_type"),
    _t("workflows", inv.workflows, "pipeline"),
    _t("workflow_parameters", inv.workflow_parameters, "pipeline", "name"),
    _t("activity_paths", act.activity_paths, "pipeline", "l1_id", "l2_id", "l3_id"),
    _t("workflow_activities", act.workflow_activities, "pipeline", "path"),
    _t("all_activities", lambda ts: act.all_activities(ts).select(*act.ALL_ACTIVITY_COLUMNS),
       "pipeline", "activity_id"),
    _t("activity_references", act.activity_references, "pipeline", "activity", "direction", "reference_id"),
    _t("foreach_activities", act.foreach_activities, "pipeline", "activity"),
    _t("activity_properties", act.activity_properties, "pipeline", "activity"),
    _t("copy_activities", act.copy_attributes, "pipeline", "activity", "path"),
    _t("activity_queries", act.activity_queries, "pipeline", "activity", "activity_id"),
    _t("variable_assignments", act.variable_assignments, "pipeline", "activity"),
    _t("sql_queries", act.sql_queries, "pipeline", "activity", "query_id"),
    _t("procedure_parameters", act.procedure_parameters, "pipeline", "activity", "call_id", "param_id"),
    _t("procedure_calls", act.procedure_calls, "pipeline", "procedure_name", "call_id"),
    _t("triggers_detailed", inv.triggers_detailed, "trigger", "pipeline_sequence"),
    _t("triggers", inv.triggers, "trigger"),
    _t("trigger_times", inv.trigger_times, "trigger", "schedule_time_id"),
    _t("trigger_parameters", inv.trigger_parameters, "trigger", "name", "parameter_type", "default_value"),
    _t("trigger_workflows", inv.trigger_workflows, "trigger", "pipeline"),
)
INVENTORY_BY_NAME = {t.name: t for t in INVENTORY}

# Inventory tables are written by this many concurrent Spark jobs.
WRITE_THREADS = 8
# The parsed resources of about this many characters of documents make one partition.
PARTITION_CHARS = 32_000_000

LEDGER_COLUMNS = ("template_id", "description", "import_success", "error_message", "json_length", "created",
                  "updated", "duration_sec")
LEDGER_SCHEMA = T.StructType([
    T.StructField("template_id", T.LongType()),
    T.StructField("description", T.StringType()),
    T.StructField("import_success", T.BooleanType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("json_length", T.LongType()),
    T.StructField("created", T.TimestampNTZType()),
    T.StructField("updated", T.TimestampNTZType()),
    T.StructField("duration_sec", T.DecimalType(20, 3)),
    T.StructField("factory_name", T.StringType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
    T.StructField("failed_step", T.StringType()),
    T.StructField("run_id", T.StringType()),
])


_KNOWN_SCHEMAS: dict[str, T.StructType] = {}


class TemplateStore:
    """An inventory store folder (see the module documentation)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._schemas: dict[str, T.StructType] = {}
        self._committed: DataFrame | None = None

    def path(self, area: str, table: str | None = None) -> str:
        return f"{self.root}/{area}" + (f"/{table}" if table else "")

    # ---------------------------------------------------------------- ledger

    def ledger(self) -> DataFrame:
        """Every ledger row ever written."""
        try:
            return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path("ledger"))
        except AnalysisException:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)

    def current(self) -> DataFrame:
        """The latest ledger row of every template_id."""
        w = Window.partitionBy("template_id").orderBy(F.col("updated").desc(), F.col("run_id").desc())
        return self.ledger().withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")

    def committed(self) -> DataFrame:
        """``(template_id, run_id)`` of every id whose latest import succeeded (one row per id)."""
        if self._committed is None:
            self._committed = self.current().filter("import_success").select("template_id", "run_id").persist()
        return self._committed

    def refresh(self) -> None:
        """Forget the cached ledger state after the ledger was appended to."""
        if self._committed is not None:
            self._committed.unpersist()
        self._committed = None

    # ---------------------------------------------------------------- tables

    def remember_schema(self, table: str, df: DataFrame) -> None:
        fields = [f for f in df.schema.fields if f.name != "template_id"]
        schema = T.StructType(fields + [T.StructField("template_id", T.LongType()),
                                        T.StructField("run_id", T.StringType())])
        self._schemas[table] = schema
        _KNOWN_SCHEMAS[table] = schema

    def schema(self, table: str) -> T.StructType:
        if table not in self._schemas and table in _KNOWN_SCHEMAS:
            self._schemas[table] = _KNOWN_SCHEMAS[table]
        if table not in self._schemas:
            empty = intake.validate(self.spark.createDataFrame(
                [], "template_id bigint, factory_name string, description string, json string, "
                    "submitted_at timestamp_ntz"))
            ts = inv.TemplateSet.from_validated(empty)
            df = INVENTORY_BY_NAME[table].build(ts)
            fields = [f for f in df.schema.fields if f.name != "template_id"]
            self._schemas[table] = T.StructType(fields + [T.StructField("template_id", T.LongType()),
                                                          T.StructField("run_id", T.StringType())])
        return self._schemas[table]

    def _read_area(self, area: str, table: str) -> DataFrame:
        try:
            return self.spark.read.schema(self.schema(table)).parquet(self.path(area, table))
        except AnalysisException:
            return self.spark.createDataFrame([], self.schema(table))

    def latest_id(self) -> int | None:
        """The highest id whose latest import succeeded, whenever it was submitted."""
        return self.current().filter("import_success").agg(F.max("template_id")).first()[0]

    def read(self, table: str, template_id: int | None = None) -> DataFrame:
        """One snapshot's rows of a table, by default those of the latest successful import."""
        wanted = self.latest_id() if template_id is None else template_id
        return self.read_all(table, [] if wanted is None else [wanted])

    def read_all(self, table: str, template_ids: DataFrame | Sequence[int] | None = None,
                 area: str = "history") -> DataFrame:
        """A table's committed rows (latest import of each id), for the given ids or all committed ids.

        ``template_ids`` may be a list or a frame with a ``template_id``
        column; a frame is applied as a semi-join, so no id list reaches the
        driver.
        """
        rows = self._read_area(area, table)
        committed = self.committed()
        if template_ids is not None:
            if isinstance(template_ids, DataFrame):
                wanted = template_ids.select("template_id").distinct()
                committed = committed.join(wanted, "template_id", "left_semi")
            else:
                ids = [int(i) for i in template_ids]
                committed = committed.filter(F.col("template_id").isin(ids))
                rows = rows.filter(F.col("template_id").isin(ids))
        return rows.join(committed, ["template_id", "run_id"], "left_semi").drop("run_id")


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def partitions_by_size(documents: DataFrame, length: Column | str = "json_length") -> int:
    """So many partitions that each has a bounded part of the documents' text, and every core has work."""
    hold_few_documents(documents.sparkSession)
    chars = documents.agg(F.sum(length)).first()[0] or 0
    return max(documents.sparkSession.sparkContext.defaultParallelism, -(-chars // PARTITION_CHARS))


class ImportRun:
    """One import of a batch of templates into a store; :meth:`commit` writes the ledger."""

    def __init__(self, store: TemplateStore, templates: DataFrame):
        self.store, self.spark = store, store.spark
        self.run_id = f"{_now():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        self.stage = f"{store.root}/runs/{self.run_id}"
        self.created = _now()
        validated = intake.validate(templates, partitions_by_size(templates, F.octet_length("json")))
        validated.write.option("parquet.block.size", intake.DOCUMENT_BLOCK).parquet(f"{self.stage}/validated")
        self.validated = self.spark.read.parquet(f"{self.stage}/validated")
        self.ts = inv.TemplateSet.from_validated(self.validated)

    def write_inventory(self, tables: Sequence[InventoryTable] = INVENTORY) -> None:
        """Build and write the given inventory tables (several Spark jobs run at once)."""
        self._parallel(self._write_inventory_table, tables)

    def _write_inventory_table(self, table: InventoryTable) -> None:
        df = table.build(self.ts)
        self.store.remember_schema(table.name, df)
        df.sortWithinPartitions("template_id").write.parquet(self._folder("inventory", table))

    def _folder(self, area: str, table: InventoryTable) -> str:
        return f"{self.store.path(area, table.name)}/run_id={self.run_id}"

    def _write_both(self, table: InventoryTable) -> None:
        """Write one table to the inventory, then copy its files' rows to the snapshot history."""
        self._write_inventory_table(table)
        written = self.spark.read.parquet(self._folder("inventory", table))
        written.sortWithinPartitions("template_id").write.parquet(self._folder("history", table))

    @staticmethod
    def _parallel(fn, tables) -> None:
        from concurrent.futures import ThreadPoolExecutor
        with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
            for future in [pool.submit(fn, t) for t in tables]:
                future.result()

    def run(self) -> DataFrame:
        """Write all tables, then the ledger.

        Faults of a document are found by validation and recorded for it alone.  Any other failure is not the
        documents': it raises, no ledger row is written, and a resume or a replayed batch imports the ids again.
        """
        self.ts.cache(partitions_by_size(self.validated))
        try:
            self._parallel(self._write_both, INVENTORY)
        finally:
            self.ts.release()
        return self.commit()

    def commit(self) -> DataFrame:
        """Append this run's ledger rows (the commit marker) and return them."""
        updated = _now()
        duration = Decimal(round((updated - self.created).total_seconds(), 3)).quantize(Decimal("0.001"))
        rows = self.validated.select(
            "template_id", "description", F.col("is_valid").alias("import_success"), "error_message",
            "json_length", F.lit(self.created).cast("timestamp_ntz").alias("created"),
            F.lit(updated).cast("timestamp_ntz").alias("updated"),
            F.lit(duration).cast("decimal(20,3)").alias("duration_sec"), "factory_name", "submitted_at",
            F.when(~F.col("is_valid"), F.lit("validation")).alias("failed_step"),
            F.lit(self.run_id).alias("run_id"))
        rows.write.mode("append").partitionBy("run_id").parquet(self.store.path("ledger"))
        self.store.refresh()
        return self.store.ledger().filter(F.col("run_id") == self.run_id)


def import_templates(store: TemplateStore, templates: DataFrame) -> DataFrame:
    """Import every template of the frame as one run; returns the run's ledger rows."""
    return ImportRun(store, templates).run()


def resume_import(store: TemplateStore, templates: DataFrame) -> DataFrame:
    """Finish an interrupted import: import only the ids without a final ledger row.

    An id is final when its latest ledger row succeeded or was rejected at
    validation (the document itself is invalid, so importing it again would
    give the same row).  Rows an interrupted run left for other ids are never
    visible (they have no ledger row), so those ids simply import afresh.
    Running it again without new input imports nothing.
    """
    final = store.current().filter(F.col("import_success") | (F.col("failed_step") == "validation"))
    todo = templates.join(final.select("template_id"), "template_id", "left_anti")
    if not todo.isEmpty():
        import_templates(store, todo)
    return ledger_view(store, templates)


def ledger_view(store: TemplateStore, templates: DataFrame | None = None) -> DataFrame:
    """The current ledger row per template_id (optionally only ids of ``templates``), contract columns."""
    cur = store.current()
    if templates is not None:
        cur = cur.join(templates.select("template_id").distinct(), "template_id", "left_semi")
    return cur.select(*LEDGER_COLUMNS)


# --------------------------------------------------------------------------- snapshot comparison


def _as_cells(rows: DataFrame, table: InventoryTable, pair_cols: list[str]) -> DataFrame:
    """A snapshot table in uniform long form: pair, table name, JSON key and the rendered non-key cells."""
    keys = [k for k in table.key if k != "template_id"]
    types = {f.name: f.dataType for f in rows.schema.fields}
    compared = [c for c in rows.columns if c not in keys and c not in pair_cols and c != "template_id"]
    key = F.to_json(F.named_struct(*[x for k in keys for x in (F.lit(k), render(F.col(k), types[k]))]),
                    {"ignoreNullFields": "false"})
    cells = F.array(*[F.named_struct(F.lit("c"), F.lit(c), F.lit("v"), render(F.col(c), types[c]))
                      for c in compared]) if compared else F.array().cast(CELLS_TYPE)
    return rows.select(*pair_cols, F.lit(table.name).alias("table_name"), key.alias("key"),
                       cells.cast(CELLS_TYPE).alias("cells"))


CELLS_TYPE = T.ArrayType(T.StructType([T.StructField("c", T.StringType()), T.StructField("v", T.StringType())]))


def snapshot_pairs_diff(store: TemplateStore, pairs: DataFrame, pair_cols: Sequence[str],
                        tables: Sequence[InventoryTable] = INVENTORY, ids: Sequence[int] | None = None) -> DataFrame:
    """Cell-by-cell differences of every inventory table between the two snapshots of each pair.

    ``pairs`` holds ``pair_cols`` plus ``left_id`` and ``right_id``.  Every
    table is turned into the same long form (pair, table name, key as JSON
    text, rendered cells), so all tables and all pairs are compared in one
    full outer join on (pair, table, key); NULL key parts render as JSON null
    and so match each other.  Only the snapshots of the listed ids are read.
    """
    pair_cols = list(pair_cols)
    pairs = pairs.persist()
    if ids is None:
        ids = pairs.select(F.explode(F.array("left_id", "right_id")).alias("template_id"))
    sides = (pairs.select(*pair_cols, F.col("left_id").alias("template_id"), F.lit("L").alias("_side"))
             .unionByName(pairs.select(*pair_cols, F.col("right_id").alias("template_id"), F.lit("R").alias("_side"))))
    def table_cells(table: InventoryTable) -> DataFrame:
        return _as_cells(store.read_all(table.name, ids).join(sides, "template_id"), table,
                         pair_cols + ["_side"])

    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:  # file listing of each table in parallel
        parts = list(pool.map(table_cells, tables))
    cells = parts[0]
    for part in parts[1:]:
        cells = cells.unionByName(part)
    cells = cells.persist()
    left_all = cells.filter(F.col("_side") == "L").drop("_side")
    right_all = cells.filter(F.col("_side") == "R").drop("_side")
    on = pair_cols + ["table_name", "key"]
    joined = (left_all.withColumn("_lp", F.lit(True)).withColumnRenamed("cells", "_lc")
              .join(right_all.withColumn("_rp", F.lit(True)).withColumnRenamed("cells", "_rc"), on, "full"))
    lc = F.coalesce(F.col("_lc"), F.transform(F.col("_rc"), lambda x: F.named_struct(
        F.lit("c"), x["c"], F.lit("v"), F.lit(None).cast("string"))))
    rc = F.coalesce(F.col("_rc"), F.transform(F.col("_lc"), lambda x: F.named_struct(
        F.lit("c"), x["c"], F.lit("v"), F.lit(None).cast("string"))))
    cells = F.zip_with(lc, rc, lambda a, b: F.named_struct(
        F.lit("column_name"), a["c"], F.lit("left_value"), a["v"], F.lit("right_value"), b["v"]))
    changed = F.filter(cells, lambda x: differs(x["left_value"], x["right_value"]))
    one_sided = F.col("_lp").isNull() | F.col("_rp").isNull()
    placeholder = F.array(F.named_struct(F.lit("column_name"), F.lit(None).cast("string"),
                                         F.lit("left_value"), F.lit(None).cast("string"),
                                         F.lit("right_value"), F.lit(None).cast("string")))
    changed = F.when(one_sided & (F.size(changed) == 0), placeholder).otherwise(changed)
    diff_type = (F.when(F.col("_lp").isNull(), F.lit("L_MISS")).when(F.col("_rp").isNull(), F.lit("R_MISS"))
                 .otherwise(F.lit("COL_DIFF")))
    out = joined.select(*on, diff_type.alias("diff_type"), F.explode(changed).alias("d"))
    return out.select(*pair_cols, "table_name", "key", "diff_type", F.col("d.column_name").alias("column_name"),
                      F.col("d.left_value").alias("left_value"), F.col("d.right_value").alias("right_value"))


def snapshot_compare(store: TemplateStore, left_id: int, right_id: int) -> DataFrame:
    """Every added, removed or changed row value between the snapshots of two imports."""
    if left_id is None or right_id is None or left_id <= 0 or right_id <= 0:
        raise ValueError("snapshot ids must be positive")
    spark = store.spark
    pairs = spark.createDataFrame([(int(left_id), int(right_id))], "left_id bigint, right_id bigint")
    diff = snapshot_pairs_diff(store, pairs.withColumn("_pair", F.lit(1)), ["_pair"], ids=[left_id, right_id])
    if left_id == right_id:
        diff = diff.limit(0)
    return diff.drop("_pair")


def successful_imports(store: TemplateStore) -> DataFrame:
    """``factory_name, template_id`` of every id whose latest import succeeded."""
    return store.current().filter("import_success").select("factory_name", "template_id")


def latest_pairs(successful: DataFrame) -> DataFrame:
    """Per factory, its newest successful id (right) and the one before it (left).

    Two grouped maxima with map-side partial aggregation, so a factory with
    a large share of all imports never lands whole in one task.
    """
    newest = successful.groupBy("factory_name").agg(F.max("template_id").alias("right_id"))
    earlier = (successful.join(newest, "factory_name").filter(F.col("template_id") < F.col("right_id"))
               .groupBy("factory_name").agg(F.max("template_id").alias("left_id")))
    return newest.join(earlier, "factory_name").select("factory_name", "left_id", "right_id")


def factory_change_report(store: TemplateStore) -> DataFrame:
    pairs = latest_pairs(successful_imports(store))
    diff = snapshot_pairs_diff(store, pairs, ["factory_name", "left_id", "right_id"])
    return diff.select("factory_name", "left_id", "right_id", "table_name", "key", "diff_type", "column_name",
                       "left_value", "right_value")


def latest_imports(ts: inv.TemplateSet) -> DataFrame:
    """Per factory, its newest successful import and its numbers of successful and failed imports."""
    v = ts.validated
    return v.groupBy("factory_name").agg(
        F.max(F.when(F.col("is_valid"), F.col("template_id"))).alias("template_id"),
        F.max_by(F.struct("submitted_at", "description"),
                 F.when(F.col("is_valid"), F.col("template_id"))).alias("_latest"),
        F.count_distinct(F.when(F.col("is_valid"), F.col("template_id"))).cast("bigint").alias("successful_imports"),
        F.count_distinct(F.when(~F.col("is_valid"), F.col("template_id"))).cast("bigint").alias("failed_imports"),
    ).filter(F.col("template_id").isNotNull()).select(
        "factory_name", "template_id", F.col("_latest.submitted_at").alias("submitted_at"),
        F.col("_latest.description").alias("description"), "successful_imports", "failed_imports")


def snapshot_listing(store: TemplateStore, tables: Sequence[InventoryTable] = INVENTORY) -> DataFrame:
    """Row count of every inventory table in every committed snapshot."""
    out = None
    for table in tables:
        counts = store.read_all(table.name).groupBy("template_id").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        part = counts.select(F.lit(table.name).alias("table_name"), "template_id", "row_count")
        out = part if out is None else out.unionByName(part)
    return out


# --------------------------------------------------------------------------- jobs


def _imported_store(spark: SparkSession, root: str) -> TemplateStore:
    from migaudit.session import new_run_dir
    from migaudit.sources.tables import read_table
    store = TemplateStore(spark, new_run_dir(spark, "template_store"))
    import_templates(store, read_table(spark, root, "templates"))
    return store


def template_import_job(spark: SparkSession, root: str) -> DataFrame:
    """Import every template of ``<root>/templates.parquet`` into a new store; return the ledger."""
    return ledger_view(_imported_store(spark, root))


def snapshot_store_job(spark: SparkSession, root: str) -> DataFrame:
    """Import every template, then read back each table's rows per committed snapshot."""
    return snapshot_listing(_imported_store(spark, root))


def latest_imports_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_imports(inv.TemplateSet.read(spark, root))


def first_two_imports(store: TemplateStore, factory_name: str) -> tuple[int, int]:
    """The two lowest successfully imported ids of a factory."""
    ids = (successful_imports(store).filter(F.col("factory_name") == factory_name)
           .orderBy("template_id").limit(2).collect())
    if len(ids) < 2:
        raise ValueError(f"factory {factory_name!r} has fewer than two successful imports")
    return ids[0]["template_id"], ids[1]["template_id"]


def snapshot_compare_job(spark: SparkSession, root: str, factory_name: str = "hub-ingest-df") -> DataFrame:
    """Import every template, then diff the first two successful snapshots of one factory."""
    store = _imported_store(spark, root)
    left_id, right_id = first_two_imports(store, factory_name)
    return snapshot_compare(store, left_id, right_id)


def factory_change_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Import every template, then report what changed in each factory's latest import."""
    return factory_change_report(_imported_store(spark, root))
