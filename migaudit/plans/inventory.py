"""Inventory of factory resources shredded from a table of template documents.

Every table carries ``template_id``: many templates are shredded together and
each row is read only from its own document.  Each document is parsed once
(:mod:`migaudit.sources.templates`); the tables below are projections,
array expansions and small per-template lookups over that parse, and most
of them never shuffle.
"""

from __future__ import annotations

from functools import cached_property
from threading import RLock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from migaudit.functions.json import (jarray, jexpr, jint, jjson, jjson_nonempty, jobject, jscalar, jstring, sub,
                                     vtype)
from migaudit.functions.text import fold, local_datetime, sort_ci, sorted_list, strip_wrapper
from migaudit.sources import templates as intake
from migaudit.sources.tables import read_table

# Dependency entries are written as an expression over the factory id variable.
DEPENDENCY_PREFIX = "[concat(variables('factoryId'), '/"
DEPENDENCY_SUFFIX = "')]"
HIDDEN_PARAMETER = r"^default_properties_.*_value$"


class TemplateSet:
    """Templates with their validation, accepted documents and resources, built lazily."""

    def __init__(self, templates: DataFrame):
        self.templates = templates
        self._trees: dict = {}
        self._cached: list[DataFrame] = []
        self.lock = RLock()  # tables may be built by several threads
        self.memo: dict = {}

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "TemplateSet":
        return cls(read_table(spark, root, "templates"))

    @classmethod
    def from_validated(cls, validated: DataFrame) -> "TemplateSet":
        """A set over already validated rows (the output of :func:`migaudit.sources.templates.validate`)."""
        ts = cls(validated)
        ts.__dict__["validated"] = validated
        return ts

    @cached_property
    def validated(self) -> DataFrame:
        return intake.validate(self.templates)

    @cached_property
    def docs(self) -> DataFrame:
        return self.validated.filter("is_valid").select("template_id", "doc", "text")

    @cached_property
    def resources(self) -> DataFrame:
        return intake.resources(self.docs)

    @cached_property
    def resources_with_text(self) -> DataFrame:
        return intake.resources(self.docs, with_text=True)

    def kind(self, kind: str) -> DataFrame:
        return self.resources.filter(F.lower("kind") == kind.lower())

    @cached_property
    def pipelines(self) -> DataFrame:
        """Pipeline resources: ``template_id, pipeline, position, r, props``."""
        return self.kind("pipelines").select("template_id", F.col("name").alias("pipeline"), "position", "r",
                                             sub(F.col("r"), "$.properties").alias("props"))

    @cached_property
    def pipelines_with_text(self) -> DataFrame:
        """As :attr:`pipelines` plus ``rtext``, the resource's JSON text in document order."""
        res = self.resources_with_text
        return res.filter(F.lower("kind") == "pipelines").select(
            "template_id", F.col("name").alias("pipeline"), "position", "r",
            sub(F.col("r"), "$.properties").alias("props"), "rtext")

    def tree(self, max_depth: int | None = 3, all_branches: bool = False, with_text: bool = False) -> DataFrame:
        from migaudit.operators.activity_tree import with_tree
        if self._cached and max_depth == 3:
            with_text = True  # one kept tree serves all tables
        key = (max_depth, all_branches, with_text)
        with self.lock:
            if key not in self._trees:
                source = self.pipelines_with_text if with_text else self.pipelines
                tree = with_tree(source, "props", max_depth, all_branches)
                if self._cached and max_depth == 3:
                    tree = self._keep(tree)
                self._trees[key] = tree
            return self._trees[key]

    def keep_if_cached(self, df: DataFrame) -> DataFrame:
        """``df``, kept until :meth:`release` if the parsed resources are."""
        return self._keep(df) if self._cached else df

    def _keep(self, df: DataFrame) -> DataFrame:
        from pyspark import StorageLevel
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._cached.append(df)
        return df

    def cache(self, partitions: int | None = None) -> "TemplateSet":
        """Keep the parsed resources, activity trees and activities while many tables are built.

        Few large documents compress to small files, which are read in few large partitions; ``partitions``
        distributes the resources anew.
        """
        with_text = self.resources_with_text
        if partitions is not None:
            with_text = with_text.repartition(partitions, "template_id", "position")
        with_text = self._keep(with_text)
        self.__dict__["resources_with_text"] = with_text
        self.__dict__["resources"] = with_text.drop("rtext")
        return self

    def release(self) -> None:
        for df in self._cached:
            df.unpersist()
        self._cached.clear()


def dependency_parts(entry: Column) -> tuple[Column, Column]:
    parts = F.split(strip_wrapper(entry, DEPENDENCY_PREFIX, DEPENDENCY_SUFFIX), "/")
    return F.get(parts, 0), F.get(parts, 1)


def _depends_on(r: Column) -> Column:
    return F.try_variant_get(r, "$.dependsOn", "array<string>")


# --------------------------------------------------------------------------- template level


def template_resources(ts: TemplateSet) -> DataFrame:
    return ts.resources.select("template_id", "position", "kind", "type", "name", "api_version",
                               F.to_json("r").alias("resource_json"))


def template_parameters(ts: TemplateSet) -> DataFrame:
    """Root parameters without the hidden ``default_properties_*_value`` ones."""
    params = ts.docs.select("template_id", F.explode(jobject(F.col("doc"), "$.parameters")).alias("name", "p"))
    return params.filter(~F.lower("name").rlike(HIDDEN_PARAMETER)).select(
        "template_id", "name", jscalar(F.col("p"), "$.type").alias("type"),
        jscalar(F.col("p"), "$.metadata").alias("metadata"),
        jscalar(F.col("p"), "$.defaultValue").alias("default_value"))


def global_parameters(ts: TemplateSet) -> DataFrame:
    """Global parameters; ``[parameters('x')]`` values resolve to that root parameter's default."""
    gp = ts.kind("globalparameters").select(
        "template_id", "root_params", F.explode(jobject(F.col("r"), "$.properties")).alias("name", "m"))
    ref = intake.parameter_reference(jstring(F.col("m"), "$.value"))
    resolved = intake.lookup_parameter(F.col("root_params"), ref)["default_value"]
    return gp.select("template_id", "name", jscalar(F.col("m"), "$.type").alias("data_type"),
                     F.when(ref.isNotNull(), resolved).otherwise(jscalar(F.col("m"), "$.value")).alias("value"))


def integration_runtimes(ts: TemplateSet) -> DataFrame:
    ir = ts.kind("integrationRuntimes").select(
        "template_id", "name", jscalar(F.col("r"), "$.properties.type").alias("type"),
        F.explode_outer(_depends_on(F.col("r"))).alias("entry"))
    dep_type, dep_name = dependency_parts(F.col("entry"))
    return ir.select("template_id", "name", "type", dep_type.alias("dependency_type"),
                     dep_name.alias("dependency_name")).distinct()


def linked_services(ts: TemplateSet) -> DataFrame:
    p = sub(F.col("r"), "$.properties")
    return ts.kind("linkedServices").select(
        "template_id", "name", jscalar(p, "$.type").alias("type"),
        jscalar(p, "$.connectVia.referenceName").alias("connect_via_name"),
        jscalar(p, "$.connectVia.type").alias("connect_via_type"),
        jjson(p, "$.parameters").alias("parameters"),
        _nonempty_array(p, "$.annotations").alias("annotations"),
        jjson(p, "$.typeProperties").alias("type_properties"),
        F.to_json("r").alias("resource_json"))


def _nonempty_array(v: Column, path: str) -> Column:
    x = sub(v, path)
    arr = F.try_variant_get(x, "$", "array<variant>")
    return F.when(arr.isNull() | (F.size(arr) > 0), jjson(x))


def _datasets_full(ts: TemplateSet) -> DataFrame:
    p = sub(F.col("r"), "$.properties")
    tp = sub(p, "$.typeProperties")
    return ts.kind("datasets").select(
        "template_id", "name",
        F.coalesce(jscalar(p, "$.type"), F.lit("")).alias("dataset_type"),
        F.coalesce(jscalar(p, "$.linkedServiceName.referenceName"), F.lit("")).alias("linked_service"),
        jscalar(p, "$.folder.name").alias("folder"),
        jscalar(p, "$.description").alias("description"),
        _nonempty_array(p, "$.schema").alias("schema_json"),
        jjson(p, "$.parameters").alias("parameters"),
        _nonempty_array(p, "$.annotations").alias("annotations"),
        jjson(p, "$.typeProperties").alias("type_properties"),
        jexpr(tp, "$.table").alias("target_table"),
        jexpr(tp, "$.schema").alias("target_schema"),
        F.coalesce(jstring(tp, "$.location.container"), jstring(tp, "$.location.fileSystem")).alias("file_location"),
        jstring(tp, "$.location.folderPath").alias("folder_path"),
        jstring(tp, "$.location.fileName").alias("file_name"),
        jstring(tp, "$.schema").alias("_schema_text"),
        jstring(tp, "$.table").alias("_table_text"),
        jstring(tp, "$.location.fileSystem").alias("_file_system"))


DATASET_COLUMNS = ("template_id", "name", "dataset_type", "linked_service", "folder", "description", "schema_json",
                   "parameters", "annotations", "type_properties", "target_table", "target_schema",
                   "file_location", "folder_path", "file_name")


def datasets(ts: TemplateSet) -> DataFrame:
    return _datasets_full(ts).select(*DATASET_COLUMNS)


def dataflow_dependencies(ts: TemplateSet) -> DataFrame:
    entries = F.array_distinct(F.coalesce(_depends_on(F.col("r")), F.array().cast("array<string>")))
    flows = ts.kind("dataflows").select(
        "template_id", F.col("name").alias("dataflow"), jscalar(F.col("r"), "$.properties.type").alias("type"),
        F.explode(F.when(F.size(entries) == 0, F.array(F.lit(""))).otherwise(entries)).alias("entry"))
    dep_type, dep_name = dependency_parts(F.col("entry"))
    return flows.select("template_id", "dataflow", "type",
                        F.coalesce(dep_type, F.lit("")).alias("dependency_type"),
                        F.coalesce(dep_name, F.lit("")).alias("dependency_name")).distinct()


def dataflows(ts: TemplateSet) -> DataFrame:
    return dataflow_dependencies(ts).groupBy("template_id", "dataflow").agg(
        F.max("type").alias("type"),
        F.count_if(F.col("dependency_name") != "").cast("bigint").alias("dependency_count"))


def _steps(tp: Column, key: str, label: str, need_dataset: bool) -> Column:
    arr = F.transform(jarray(tp, f"$.{key}"), lambda x, i: F.named_struct(
        F.lit("step_type"), F.lit(label), F.lit("step_order"), i.cast("int"), F.lit("x"), x))
    if need_dataset:
        arr = F.filter(arr, lambda s: jscalar(s["x"], "$.dataset.referenceName").isNotNull())
    return arr


def dataflow_steps(ts: TemplateSet) -> DataFrame:
    tp = sub(F.col("r"), "$.properties.typeProperties")
    steps = F.concat(_steps(tp, "sources", "Source", False), _steps(tp, "sinks", "Sink", False),
                     _steps(tp, "transformations", "Transformation", True))
    flows = ts.kind("dataflows").select("template_id", F.col("name").alias("dataflow"),
                                        F.explode(steps).alias("s"))
    st = flows.select(
        "template_id", "dataflow", F.col("s.step_type").alias("step_type"), F.col("s.step_order").alias("step_order"),
        F.coalesce(jscalar(F.col("s.x"), "$.name"), F.lit("")).alias("step_name"),
        F.coalesce(jscalar(F.col("s.x"), "$.dataset.referenceName"), F.lit("")).alias("dataset_reference"))
    ds = _datasets_full(ts).select(
        F.col("template_id").alias("_tid"), fold(F.col("name")).alias("_dn"), "dataset_type", "linked_service",
        "folder", "_schema_text", "_table_text", "_file_system", "folder_path", "file_name")
    joined = st.join(ds, (st["template_id"] == ds["_tid"]) & (F.lower(st["dataset_reference"]) == ds["_dn"]), "left")
    matched = F.col("_tid").isNotNull()
    location = F.coalesce(
        F.concat(F.col("_schema_text"), F.lit("."), F.col("_table_text")),
        F.concat(F.col("_file_system"), F.lit("/"), F.col("folder_path"), F.lit("/"), F.col("file_name")),
        F.concat(F.col("folder_path"), F.lit("/"), F.col("file_name")),
        F.col("_table_text"),
        F.lit("Dynamic/Parameter"))
    return joined.select(
        "template_id", "dataflow", "step_type", "step_order", "step_name", "dataset_reference",
        F.when(matched, F.col("dataset_type")).otherwise(F.lit("")).alias("dataset_type"),
        F.when(matched, F.col("linked_service")).otherwise(F.lit("")).alias("linked_service"),
        F.when(matched, F.col("folder")).otherwise(F.lit("")).alias("folder"),
        location.alias("location"))


def workflow_dependencies(ts: TemplateSet) -> DataFrame:
    pl = ts.kind("pipelines").select("template_id", F.col("name").alias("pipeline"),
                                     F.explode(F.array_distinct(_depends_on(F.col("r")))).alias("entry"))
    dep_type, dep_name = dependency_parts(F.col("entry"))
    return pl.select("template_id", "pipeline", F.coalesce(dep_type, F.lit("")).alias("dependency_type"),
                     F.coalesce(dep_name, F.lit("")).alias("dependency_name")).distinct()


def workflow_dependencies_grouped(ts: TemplateSet) -> DataFrame:
    return workflow_dependencies(ts).groupBy("template_id", "pipeline", "dependency_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("dependency_count"),
        sorted_list("dependency_name").alias("dependency_list"))


def _pipeline_params(props: Column) -> Column:
    return jobject(props, "$.parameters")


def _params_with_default(params: Column) -> Column:
    return F.size(F.filter(F.map_values(params), lambda p: jscalar(p, "$.defaultValue").isNotNull()))


def workflow_parameters(ts: TemplateSet) -> DataFrame:
    params = _pipeline_params(F.col("props"))
    pl = ts.pipelines.select("template_id", "pipeline",
                             F.size(params).cast("bigint").alias("parameter_count"),
                             _params_with_default(params).cast("bigint").alias("parameter_with_value_count"),
                             F.explode(params).alias("name", "p"))
    return pl.select("template_id", "pipeline", "name", jscalar(F.col("p"), "$.type").alias("type"),
                     jscalar(F.col("p"), "$.defaultValue").alias("default_value"),
                     "parameter_count", "parameter_with_value_count")


def workflows(ts: TemplateSet) -> DataFrame:
    """Per pipeline: activity, parameter and dependency counts, all computed inside the pipeline's row."""
    tree = ts.tree(3)
    params = _pipeline_params(F.col("props"))
    entries = F.coalesce(_depends_on(F.col("r")), F.array().cast("array<string>"))
    parsed = F.array_distinct(F.transform(entries, lambda e: F.named_struct(
        F.lit("t"), F.coalesce(dependency_parts(e)[0], F.lit("")),
        F.lit("n"), F.coalesce(dependency_parts(e)[1], F.lit("")))))
    return tree.select(
        "template_id", "pipeline", F.size("nodes").cast("bigint").alias("activity_count"),
        F.coalesce(F.size(params), F.lit(0)).cast("bigint").alias("parameter_count"),
        F.coalesce(_params_with_default(params), F.lit(0)).cast("bigint").alias("parameter_with_value_count"),
        F.size(parsed).cast("bigint").alias("dependency_count"))


# --------------------------------------------------------------------------- triggers


def _trigger_fields(r: Column) -> dict[str, Column]:
    p = sub(r, "$.properties")
    rec = sub(p, "$.typeProperties.recurrence")
    start = jscalar(rec, "$.startTime")
    start_ts = local_datetime(F.regexp_replace(start, "Z$", ""), "T")
    return {
        "trigger_type": jscalar(p, "$.type"),
        "runtime_state": F.coalesce(jscalar(p, "$.runtimeState"), F.lit("")),
        "description": jscalar(p, "$.description"),
        "frequency": jscalar(rec, "$.frequency"),
        "interval": jscalar(rec, "$.interval"),
        "start_time": start_ts,
        "time_zone": jscalar(rec, "$.timeZone"),
        "blob_path_begins_with": jscalar(p, "$.typeProperties.blobPathBeginsWith"),
        "blob_path_ends_with": jscalar(p, "$.typeProperties.blobPathEndsWith"),
        "type_properties": jjson(p, "$.typeProperties"),
        "schedule": jjson_nonempty(rec, "$.schedule"),
        "scope": jscalar(p, "$.typeProperties.scope"),
        "events": jjson(p, "$.typeProperties.events"),
    }


def triggers_detailed(ts: TemplateSet) -> DataFrame:
    f = _trigger_fields(F.col("r"))
    tr = ts.kind("triggers").select(
        "template_id", F.col("name").alias("trigger"), F.coalesce(F.col("api_version"), F.lit("")).alias("api_version"),
        *[c.alias(k) for k, c in f.items()],
        _nonempty_array(F.col("r"), "$.dependsOn").alias("depends_on"),
        F.posexplode_outer(F.try_variant_get("r", "$.properties.pipelines", "array<variant>")).alias("seq", "pl"))
    return tr.select(
        "template_id", "trigger", F.coalesce(F.col("seq"), F.lit(0)).cast("int").alias("pipeline_sequence"),
        jscalar(F.col("pl"), "$.pipelineReference.referenceName").alias("pipeline_name"),
        F.coalesce(jscalar(F.col("pl"), "$.pipelineReference.type"), F.lit("")).alias("pipeline_type"),
        "api_version", "trigger_type", "runtime_state", "description", "frequency", "interval", "start_time",
        "time_zone", "blob_path_begins_with", "blob_path_ends_with", "type_properties", "schedule", "scope",
        "events", jjson_nonempty(F.col("pl"), "$.parameters").alias("pipeline_parameters"), "depends_on")


def _trigger_pipeline_names(r: Column) -> Column:
    names = F.transform(jarray(r, "$.properties.pipelines"),
                        lambda x: jscalar(x, "$.pipelineReference.referenceName"))
    return F.array_distinct(F.filter(names, lambda n: n.isNotNull()))


def _trigger_summary(ts: TemplateSet) -> DataFrame:
    f = _trigger_fields(F.col("r"))
    names = _trigger_pipeline_names(F.col("r"))
    return ts.kind("triggers").select(
        "template_id", F.col("name").alias("trigger"), f["runtime_state"].alias("runtime_state"),
        f["trigger_type"].alias("trigger_type"), f["frequency"].alias("frequency"),
        f["interval"].try_cast("int").alias("interval"), f["start_time"].alias("start_time"),
        f["time_zone"].alias("time_zone"), F.size(names).cast("bigint").alias("pipeline_count"),
        F.when(F.size(names) > 0, F.array_join(sort_ci(names), ", ")).alias("pipeline_list"), "r")


def triggers(ts: TemplateSet) -> DataFrame:
    return _trigger_summary(ts).drop("r")


def trigger_times(ts: TemplateSet) -> DataFrame:
    tr = _trigger_summary(ts)
    sched = sub(F.col("r"), "$.properties.typeProperties.recurrence.schedule")
    hours = F.try_variant_get(sched, "$.hours", "array<variant>")
    minutes = F.try_variant_get(sched, "$.minutes", "array<variant>")
    pairs = F.flatten(F.transform(hours, lambda h, i: F.transform(minutes, lambda m, j: F.named_struct(
        F.lit("t"), F.format_string("%02d:%02d:00", jint(h), jint(m)), F.lit("i"), i, F.lit("j"), j))))
    ordered = F.array_sort(pairs)
    out = tr.filter(hours.isNotNull() & minutes.isNotNull()).select(
        "template_id", "trigger", F.size(ordered).cast("bigint").alias("schedule_time_count"),
        "runtime_state", "trigger_type", "frequency", "interval", "start_time", "time_zone",
        F.posexplode(ordered).alias("pos", "st"))
    return out.select("template_id", "trigger", (F.col("pos") + 1).cast("int").alias("schedule_time_id"),
                      F.col("st.t").alias("schedule_time"), "schedule_time_count", "runtime_state", "trigger_type",
                      "frequency", "interval", "start_time", "time_zone")


def trigger_parameters(ts: TemplateSet) -> DataFrame:
    """Distinct parameters a trigger passes, resolved per trigger row without a join."""
    p = sub(F.col("r"), "$.properties")
    members = F.flatten(F.transform(jarray(p, "$.pipelines"), lambda x: F.coalesce(
        F.map_entries(jobject(x, "$.parameters")),
        F.array().cast("array<struct<key:string,value:variant>>"))))

    def resolve(e):
        ref = intake.parameter_reference(jstring(e["value"], "$"))
        hit = intake.lookup_parameter(F.col("root_params"), ref)
        own = F.when(vtype(e["value"]).isin("object", "array"), F.to_json(e["value"])).otherwise(
            jscalar(e["value"], "$"))
        return F.named_struct(F.lit("name"), e["key"],
                        F.lit("parameter_type"), F.when(ref.isNotNull(), hit["type"]),
                        F.lit("default_value"), F.when(ref.isNotNull(), hit["default_value"]).otherwise(own))

    rows = F.array_distinct(F.transform(members, resolve))
    tr = ts.kind("triggers").select(
        "template_id", F.col("name").alias("trigger"),
        F.coalesce(jscalar(p, "$.runtimeState"), F.lit("")).alias("runtime_state"),
        F.size(rows).cast("bigint").alias("parameter_count"), F.explode(rows).alias("m"))
    return tr.select("template_id", "trigger", "runtime_state", F.col("m.name").alias("name"),
                     F.col("m.parameter_type").alias("parameter_type"),
                     F.col("m.default_value").alias("default_value"), "parameter_count")


def trigger_workflows(ts: TemplateSet) -> DataFrame:
    p = sub(F.col("r"), "$.properties")
    names = F.filter(_trigger_pipeline_names(F.col("r")), lambda n: n != "")
    tr = ts.kind("triggers").select(
        "template_id", F.col("name").alias("trigger"),
        F.coalesce(jscalar(p, "$.runtimeState"), F.lit("")).alias("runtime_state"),
        F.size(names).cast("bigint").alias("pipeline_count"), F.explode(names).alias("pipeline"))
    return tr.select("template_id", "trigger", "pipeline", "runtime_state", "pipeline_count")


# --------------------------------------------------------------------------- jobs


def template_parameters_job(spark: SparkSession, root: str) -> DataFrame:
    return template_parameters(TemplateSet.read(spark, root))


def global_parameters_job(spark: SparkSession, root: str) -> DataFrame:
    return global_parameters(TemplateSet.read(spark, root))


def integration_runtimes_job(spark: SparkSession, root: str) -> DataFrame:
    return integration_runtimes(TemplateSet.read(spark, root))


def linked_services_job(spark: SparkSession, root: str) -> DataFrame:
    return linked_services(TemplateSet.read(spark, root))


def datasets_job(spark: SparkSession, root: str) -> DataFrame:
    return datasets(TemplateSet.read(spark, root))


def dataflow_dependencies_job(spark: SparkSession, root: str) -> DataFrame:
    return dataflow_dependencies(TemplateSet.read(spark, root))


def dataflows_job(spark: SparkSession, root: str) -> DataFrame:
    return dataflows(TemplateSet.read(spark, root))


def dataflow_steps_job(spark: SparkSession, root: str) -> DataFrame:
    return dataflow_steps(TemplateSet.read(spark, root))


def workflow_dependencies_job(spark: SparkSession, root: str) -> DataFrame:
    return workflow_dependencies(TemplateSet.read(spark, root))


def workflow_dependencies_grouped_job(spark: SparkSession, root: str) -> DataFrame:
    return workflow_dependencies_grouped(TemplateSet.read(spark, root))


def workflow_parameters_job(spark: SparkSession, root: str) -> DataFrame:
    return workflow_parameters(TemplateSet.read(spark, root))


def workflows_job(spark: SparkSession, root: str) -> DataFrame:
    return workflows(TemplateSet.read(spark, root))


def triggers_detailed_job(spark: SparkSession, root: str) -> DataFrame:
    return triggers_detailed(TemplateSet.read(spark, root))


def triggers_job(spark: SparkSession, root: str) -> DataFrame:
    return triggers(TemplateSet.read(spark, root))


def trigger_times_job(spark: SparkSession, root: str) -> DataFrame:
    return trigger_times(TemplateSet.read(spark, root))


def trigger_parameters_job(spark: SparkSession, root: str) -> DataFrame:
    return trigger_parameters(TemplateSet.read(spark, root))


def trigger_workflows_job(spark: SparkSession, root: str) -> DataFrame:
    return trigger_workflows(TemplateSet.read(spark, root))
