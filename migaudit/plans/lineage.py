"""Lineage reports joining data flows and copy activities to datasets, pipelines and triggers.

``targets`` are the linked services that count as the migration's target
warehouse, by default every linked service whose type starts with
'Snowflake' (:func:`services_by_type`).  All joins stay within one
``template_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from migaudit.functions.json import jjson, jscalar, jstring, sub, vtype
from migaudit.functions.text import fold
from migaudit.plans.activities import tree_nodes
from migaudit.plans.inventory import (TemplateSet, _datasets_full, dataflow_steps, linked_services,
                                      triggers_detailed, workflow_dependencies)
from migaudit.session import new_run_dir
from migaudit.sources.tables import write_and_read

TARGET_SERVICE_PREFIX = "Snowflake"


def services_by_type(ts: TemplateSet, prefix: str = TARGET_SERVICE_PREFIX) -> DataFrame:
    """Linked services whose type starts with ``prefix`` (case-insensitive)."""
    ls = linked_services(ts)
    return ls.filter(F.startswith(F.lower("type"), F.lit(prefix.lower())))


def _target_keys(targets: DataFrame) -> DataFrame:
    return targets.select(F.col("template_id").alias("_tt"), fold(F.col("name")).alias("_tn")).distinct()


def dataflow_lineage(ts: TemplateSet, targets: DataFrame | None = None) -> DataFrame:
    """Data flow steps → datasets → pipelines running the flow → those pipelines' triggers."""
    targets = _target_keys(targets if targets is not None else services_by_type(ts))
    steps = dataflow_steps(ts)
    flagged = steps.join(targets, (steps["template_id"] == targets["_tt"])
                         & (fold(steps["linked_service"]) == targets["_tn"]), "left")
    flow = Window.partitionBy("template_id", "dataflow")
    steps = flagged.withColumn("_flag", F.max(F.col("_tn").isNotNull().cast("int")).over(flow)).drop("_tt", "_tn")

    ds = _datasets_full(ts).select(
        F.col("template_id").alias("_dtid"), fold(F.col("name")).alias("_dname"),
        F.col("dataset_type").alias("ds_dataset_type"), F.col("linked_service").alias("ds_linked_service"),
        F.col("folder").alias("ds_folder"), "target_table", "target_schema", "file_location", "folder_path",
        "file_name", F.col("schema_json").alias("dataset_schema"), F.col("parameters").alias("dataset_parameters"),
        F.col("type_properties").alias("dataset_type_properties"))
    runs = tree_nodes(ts, 3).filter(F.lower(F.col("n.type")) == "executedataflow").select(
        F.col("template_id").alias("_atid"), F.col("pipeline").alias("pipeline"),
        F.lower(F.col("n.name")).alias("_aname")).distinct()
    trig = triggers_detailed(ts).select(
        F.col("template_id").alias("_ttid"), F.col("pipeline_name").alias("_tp"), "trigger",
        F.col("pipeline_sequence").alias("trigger_pipeline_sequence"), F.col("trigger_type"),
        F.col("runtime_state").alias("trigger_runtime_state"), F.col("frequency").alias("trigger_frequency"),
        F.col("start_time").alias("trigger_start_time"), F.col("time_zone").alias("trigger_time_zone"))
    j = steps.join(ds, (steps["template_id"] == ds["_dtid"]) & (fold(steps["dataset_reference"]) == ds["_dname"]),
                   "left")
    j = j.join(runs, (j["template_id"] == runs["_atid"]) & (F.lower(j["dataflow"]) == runs["_aname"]), "left")
    j = j.join(trig, (j["template_id"] == trig["_ttid"]) & (j["pipeline"] == trig["_tp"]), "left")
    return j.select(
        "template_id", F.when(F.col("_flag") == 1, F.lit("Yes")).otherwise(F.lit("No")).alias("is_destination_target"),
        "pipeline", "dataflow", "trigger", "trigger_pipeline_sequence", "trigger_type", "trigger_runtime_state",
        "trigger_frequency", "trigger_start_time", "trigger_time_zone", "step_type", "step_order", "step_name",
        "dataset_reference", F.col("ds_dataset_type").alias("dataset_type"),
        F.col("ds_linked_service").alias("linked_service"), F.col("ds_folder").alias("folder"), "location",
        "target_table", "target_schema", "file_location", "folder_path", "file_name", "dataset_schema",
        "dataset_parameters", "dataset_type_properties")


def _expr_and_type(v: Column) -> tuple[Column, Column]:
    return F.coalesce(jstring(v), jstring(v, "$.value")), F.when(vtype(v) == "object", jscalar(v, "$.type"))


def copy_lineage(ts: TemplateSet, targets: DataFrame | None = None) -> DataFrame:
    """Top-level Copy activities × inputs × outputs × triggers, flagged when the output is a target."""
    targets = _target_keys(targets if targets is not None else services_by_type(ts))
    nodes = tree_nodes(ts, 1).filter(F.lower(F.col("n.type")) == "copy")
    tp = sub(F.col("n.a"), "$.typeProperties")
    q, qt = _expr_and_type(sub(tp, "$.source.query"))
    rq, rqt = _expr_and_type(sub(tp, "$.source.sqlReaderQuery"))
    sp, _ = _expr_and_type(sub(tp, "$.source.sqlReaderStoredProcedureName"))
    pre, pret = _expr_and_type(sub(tp, "$.sink.preCopyScript"))
    copies = nodes.select(
        "template_id", "pipeline", F.col("n.name").alias("copy_activity"),
        jscalar(tp, "$.source.type").alias("source_type"), q.alias("source_query"), qt.alias("source_query_type"),
        rq.alias("sql_reader_query"), rqt.alias("sql_reader_query_type"), sp.alias("sql_reader_procedure"),
        pre.alias("pre_copy_script"), pret.alias("pre_copy_script_type"),
        F.try_variant_get(F.col("n.a"), "$.inputs", "array<variant>").alias("_ins"),
        F.try_variant_get(F.col("n.a"), "$.outputs", "array<variant>").alias("_outs"))
    pairs = copies.select("*", F.explode_outer("_ins").alias("_in")).select(
        "*", F.explode_outer("_outs").alias("_out")).drop("_ins", "_outs")
    pairs = pairs.select(
        "*", jscalar(F.col("_in"), "$.referenceName").alias("input_reference_name"),
        jjson(F.col("_in"), "$.parameters").alias("input_parameters"),
        jscalar(F.col("_out"), "$.referenceName").alias("output_dataset"),
        jjson(F.col("_out"), "$.parameters").alias("output_parameters")).drop("_in", "_out")
    ds = _datasets_full(ts)

    def side(prefix: str, cols: list[str]) -> DataFrame:
        return ds.select(F.col("template_id").alias(f"_{prefix}tid"), fold(F.col("name")).alias(f"_{prefix}name"),
                         *[F.col(c).alias(f"{prefix}_{c}") for c in cols])

    ins = side("input", ["dataset_type", "linked_service", "folder", "description", "target_schema", "target_table",
                         "folder_path", "file_name"])
    outs = side("output", ["dataset_type", "linked_service", "folder", "description", "target_schema",
                           "target_table", "file_location", "folder_path", "file_name"])
    j = pairs.join(ins, (pairs["template_id"] == ins["_inputtid"])
                   & (fold(pairs["input_reference_name"]) == ins["_inputname"]), "left")
    j = j.join(outs, (j["template_id"] == outs["_outputtid"])
               & (fold(j["output_dataset"]) == outs["_outputname"]), "left")
    j = j.join(targets, (j["template_id"] == targets["_tt"]) & (fold(j["output_linked_service"]) == targets["_tn"]),
               "left")
    trig = triggers_detailed(ts).select(
        F.col("template_id").alias("_ttid"), F.col("pipeline_name").alias("_tp"), "trigger", "trigger_type",
        F.col("runtime_state").alias("trigger_runtime_state"), F.col("frequency").alias("trigger_frequency"),
        F.col("start_time").alias("trigger_start_time"), F.col("time_zone").alias("trigger_time_zone"))
    j = j.join(trig, (j["template_id"] == trig["_ttid"]) & (j["pipeline"] == trig["_tp"]), "left")
    flag = F.when(F.col("_tn").isNotNull(), F.lit("Yes")).otherwise(F.lit("No"))
    out = j.select(
        "template_id", flag.alias("is_destination_target"), "pipeline", "copy_activity", "trigger", "trigger_type",
        "trigger_runtime_state", "trigger_frequency", "trigger_start_time", "trigger_time_zone", "source_type",
        "source_query", "source_query_type", "sql_reader_query", "sql_reader_query_type", "sql_reader_procedure",
        "pre_copy_script", "pre_copy_script_type", "input_reference_name", "input_parameters",
        "input_dataset_type", "input_linked_service", "input_folder", "input_description", "input_target_schema",
        "input_target_table", "input_folder_path", "input_file_name", "output_dataset", "output_parameters",
        "output_dataset_type", "output_linked_service", "output_folder", "output_description",
        "output_target_schema", "output_target_table", "output_file_location", "output_folder_path",
        "output_file_name")
    return out.orderBy(F.col("is_destination_target").desc(), "pipeline", "copy_activity")


def dependency_closure(edges: DataFrame, stage_dir: str) -> DataFrame:
    """Transitive closure of ``(template_id, src, dst)`` edges with the fewest hops per pair.

    Names compare case-insensitively and are shown as the edges of a shortest
    chain write them (the smallest text of several).  Each round extends the
    newest pairs by one edge (a join on the folded name), keeps only pairs not
    reached before and is written out before the next round; it ends when a
    round finds no new pair.
    """
    names = [F.min("pipeline").alias("pipeline"), F.min("depends_on").alias("depends_on")]
    pair = ["template_id", "s", "d"]
    step = write_and_read(
        edges.select("template_id", fold(F.col("src")).alias("s"), fold(F.col("dst")).alias("d"),
                     F.col("src").alias("pipeline"), F.col("dst").alias("depends_on")).groupBy(*pair).agg(*names),
        f"{stage_dir}/edges")
    frontier = reached = step.withColumn("hops", F.lit(1))
    hops = 1
    while not frontier.isEmpty():
        hops += 1
        nxt = (frontier.alias("f").join(step.alias("e"), (F.col("f.template_id") == F.col("e.template_id"))
                                        & (F.col("f.d") == F.col("e.s")))
               .select("f.template_id", "f.s", "e.d", "f.pipeline", "e.depends_on").groupBy(*pair).agg(*names)
               .join(reached.select(*pair), pair, "left_anti").withColumn("hops", F.lit(hops)))
        frontier = write_and_read(nxt, f"{stage_dir}/hops={hops}")
        reached = reached.unionByName(frontier.select(reached.columns))
    return reached.select("template_id", "pipeline", "depends_on", F.col("hops").cast("int").alias("hops"))


def workflow_dependency_closure(ts: TemplateSet, stage_dir: str) -> DataFrame:
    wd = workflow_dependencies(ts).filter(F.lower("dependency_type") == "pipelines")
    edges = wd.select("template_id", F.col("pipeline").alias("src"), F.col("dependency_name").alias("dst"))
    return dependency_closure(edges, stage_dir)


# --------------------------------------------------------------------------- jobs


def services_by_type_job(spark: SparkSession, root: str) -> DataFrame:
    return services_by_type(TemplateSet.read(spark, root))


def _parsed_once(spark: SparkSession, root: str, report, label: str) -> DataFrame:
    """Run a report that reads the templates several ways over one cached parse, and publish it."""
    ts = TemplateSet.read(spark, root).cache()
    try:
        return write_and_read(report(ts), f"{new_run_dir(spark, label)}/report")
    finally:
        ts.release()


def dataflow_lineage_job(spark: SparkSession, root: str) -> DataFrame:
    return _parsed_once(spark, root, dataflow_lineage, "dataflow_lineage")


def copy_lineage_job(spark: SparkSession, root: str) -> DataFrame:
    """The copy report, sorted by flag (descending), pipeline and activity."""
    out = _parsed_once(spark, root, copy_lineage, "copy_lineage")
    return out.orderBy(F.col("is_destination_target").desc(), "pipeline", "copy_activity")


def workflow_dependency_closure_job(spark: SparkSession, root: str) -> DataFrame:
    return workflow_dependency_closure(TemplateSet.read(spark, root), new_run_dir(spark, "dependency_closure"))
