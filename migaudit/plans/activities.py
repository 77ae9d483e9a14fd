"""Activity-level inventory tables, derived from the per-pipeline activity tree.

The tree (:mod:`migaudit.operators.activity_tree`) lives inside each
pipeline's row, so per-pipeline numbering (``activity_id``, ``query_id``,
``call_id``) is a sort of that row's array and needs no window or shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from migaudit.functions.json import jarray, jbool, jint, jjson, jscalar, jstring, jtext, sub, vtype
from migaudit.functions.text import fold
from migaudit.operators.json_walk import walk
from migaudit.plans.inventory import TemplateSet, datasets

TREE_COLUMNS = ("template_id", "pipeline", "level", "path", "id", "name", "type", "branch", "expression_value",
                "expression_type", "policy", "type_properties")


def _tp(n: Column) -> Column:
    return sub(n["a"], "$.typeProperties")


def _is_type(n: Column, name: str) -> Column:
    return F.lower(n["type"]) == name.lower()


def tree_nodes(ts: TemplateSet, max_depth: int | None = 3, all_branches: bool = False) -> DataFrame:
    """One row per node: the tree columns plus ``activity_count`` and the node struct ``n``."""
    t = ts.tree(max_depth, all_branches)
    return t.select("template_id", "pipeline", F.size("nodes").cast("bigint").alias("activity_count"),
                    F.explode("nodes").alias("n"))


def _flat(nodes: DataFrame) -> DataFrame:
    n = F.col("n")
    extra = {"policy": jjson(n["a"], "$.policy"), "type_properties": jjson(n["a"], "$.typeProperties")}
    return nodes.select("template_id", "pipeline",
                        *[extra[c].alias(c) if c in extra else n[c].alias(c) for c in TREE_COLUMNS[2:]])


def activity_tree(ts: TemplateSet) -> DataFrame:
    return _flat(tree_nodes(ts, 3))


def activity_tree_full(ts: TemplateSet) -> DataFrame:
    return _flat(tree_nodes(ts, None, all_branches=True))


def _self_summary(n: Column) -> Column:
    return F.named_struct(F.lit("id"), n["id"], F.lit("name"), n["name"], F.lit("type"), n["type"],
                    F.lit("branch"), n["branch"], F.lit("expression"), n["expression_value"],
                    F.lit("child_count"), n["child_count"])


def activity_paths(ts: TemplateSet) -> DataFrame:
    """One row per leaf with the id, name, type, branch and expression of each level on its path."""
    nodes = tree_nodes(ts, 3).filter(F.col("n.child_count") == 0)
    chain = F.concat(F.col("n.anc"), F.array(_self_summary(F.col("n"))))
    c = nodes.select("template_id", "pipeline", "activity_count", chain.alias("c"))
    out = [F.col("template_id"), F.col("pipeline")]
    for k in (1, 2, 3):
        e = F.get(F.col("c"), k - 1)
        out.append(F.coalesce(e["id"], F.lit(0)).cast("int").alias(f"l{k}_id"))
        out.append(e["name"].alias(f"l{k}_name"))
        out.append(e["type"].alias(f"l{k}_type"))
        if k > 1:
            out.append(e["branch"].alias(f"l{k}_branch"))
            out.append(e["expression"].alias(f"l{k}_expression"))
    out.append(F.coalesce(F.get(F.col("c"), 0)["child_count"], F.lit(0)).cast("bigint").alias("l1_child_count"))
    out.append(F.coalesce(F.get(F.col("c"), 1)["child_count"], F.lit(0)).cast("bigint").alias("l2_child_count"))
    out.append(F.col("activity_count"))
    return c.select(*out)


def workflow_activities(ts: TemplateSet) -> DataFrame:
    nodes = tree_nodes(ts, 3)
    n = F.col("n")
    return nodes.select(
        "template_id", "pipeline", n["level"].alias("level"), n["path"].alias("path"), n["id"].alias("id"),
        n["name"].alias("name"), n["type"].alias("type"), n["parent_name"].alias("parent_name"),
        n["parent_type"].alias("parent_type"), n["parent_id"].alias("parent_id"),
        n["child_count"].alias("child_count"), "activity_count", n["branch"].alias("branch"),
        n["expression_value"].alias("expression_value"), n["expression_type"].alias("expression_type"))


def foreach_activities(ts: TemplateSet) -> DataFrame:
    nodes = tree_nodes(ts, 3)
    n = F.col("n")
    tp = _tp(n)
    return nodes.filter((n["level"] == 1) & _is_type(n, "ForEach")).select(
        "template_id", "pipeline", n["name"].alias("activity"), n["id"].alias("id"),
        jscalar(tp, "$.items.value").alias("items_value"), jscalar(tp, "$.items.type").alias("items_type"),
        jint(tp, "$.batchCount").alias("batch_count"))


def activity_properties(ts: TemplateSet) -> DataFrame:
    nodes = tree_nodes(ts, 3)
    n = F.col("n")
    policy = sub(n["a"], "$.policy")
    retry = sub(policy, "$.retry")
    tp = _tp(n)
    return nodes.filter(retry.isNotNull() & ~F.is_variant_null(retry)).select(
        "template_id", "pipeline", n["name"].alias("activity"), n["type"].alias("activity_type"),
        jscalar(policy, "$.timeout").alias("timeout"), jint(policy, "$.retry").alias("retry"),
        jint(policy, "$.retryIntervalInSeconds").alias("retry_interval_seconds"),
        jbool(policy, "$.secureOutput").alias("secure_output"), jbool(policy, "$.secureInput").alias("secure_input"),
        jint(tp, "$.dataIntegrationUnits").alias("data_integration_units"),
        jbool(tp, "$.enableStaging").alias("enable_staging")).distinct()


def _numbered(ts: TemplateSet, select_fn, order_fields: list[str], out_name: str, max_depth: int = 3,
              with_text: bool = False) -> DataFrame:
    """Per pipeline, build items from the nodes (``select_fn``), sort them and number them from 1."""
    t = ts.tree(max_depth, with_text=with_text)
    items = select_fn(F.col("nodes"))
    ordered = F.array_sort(items, lambda a, b: _lexi(a, b, order_fields))
    return t.select("template_id", "pipeline", F.posexplode(ordered).alias("_pos", "x")).withColumn(
        out_name, (F.col("_pos") + 1).cast("int")).drop("_pos")


def _lexi(a: Column, b: Column, fields: list[str]) -> Column:
    expr = F.lit(0)
    for f in reversed(fields):
        x, y = a[f], b[f]
        cmp = (F.when(x.isNull() & y.isNull(), 0).when(x.isNull(), -1).when(y.isNull(), 1)
               .when(x < y, -1).when(x > y, 1).otherwise(0))
        expr = F.when(cmp != 0, cmp).otherwise(expr)
    return expr


def activity_queries(ts: TemplateSet) -> DataFrame:
    def items(nodes):
        lookups = F.filter(nodes, lambda n: _is_type(n, "Lookup"))
        with_q = F.transform(lookups, lambda n: F.named_struct(
            F.lit("id"), n["id"], F.lit("name"), n["name"], F.lit("path"), n["path"], F.lit("type"), n["type"],
            F.lit("query"), F.coalesce(jstring(_tp(n), "$.source.query.value"), jstring(_tp(n), "$.source.query"))))
        return F.filter(with_q, lambda x: x["query"].isNotNull())

    out = _numbered(ts, items, ["id", "name", "path"], "activity_id")
    return out.select("template_id", "pipeline", F.col("x.name").alias("activity"),
                      F.col("x.type").alias("activity_type"), "activity_id", F.col("x.query").alias("query"))


def variable_assignments(ts: TemplateSet) -> DataFrame:
    def items(nodes):
        sets = F.filter(nodes, lambda n: _is_type(n, "SetVariable"))

        def value(n):
            v = sub(_tp(n), "$.value")
            vt = vtype(v)
            return (F.when(vt == "object", jtext(v, "$.value"))
                    .when(vt == "string", jstring(v))
                    .when(vt.isin("number", "boolean"), F.to_json(v)))

        return F.transform(sets, lambda n: F.named_struct(
            F.lit("id"), n["id"], F.lit("name"), n["name"], F.lit("path"), n["path"], F.lit("type"), n["type"],
            F.lit("variable_name"), jscalar(_tp(n), "$.variableName"), F.lit("value"), value(n)))

    out = _numbered(ts, items, ["id", "name", "path"], "activity_id")
    return out.select("template_id", "pipeline", F.col("x.name").alias("activity"),
                      F.col("x.type").alias("activity_type"), "activity_id",
                      F.col("x.variable_name").alias("variable_name"), F.col("x.value").alias("value"))


def sql_queries(ts: TemplateSet) -> DataFrame:
    def node_queries(n):
        tp = _tp(n)
        rq = sub(tp, "$.source.sqlReaderQuery")
        reader = F.array(F.named_struct(
            F.lit("src"), F.lit(0), F.lit("k"), F.lit(0),
            F.lit("query"), F.coalesce(jstring(rq), jstring(rq, "$.value")),
            F.lit("query_type"), F.when(vtype(rq) == "object", jscalar(rq, "$.type"))))
        scripts = F.transform(jarray(tp, "$.scripts"), lambda s, i: F.named_struct(
            F.lit("src"), F.lit(1), F.lit("k"), i,
            F.lit("query"), F.coalesce(jstring(s, "$.text"), jstring(s, "$.text.value")),
            F.lit("query_type"), jscalar(s, "$.text.type")))
        found = F.filter(F.concat(reader, scripts), lambda q: q["query"].isNotNull())
        return F.transform(found, lambda q: F.named_struct(
            F.lit("id"), n["id"], F.lit("name"), n["name"], F.lit("path"), n["path"], F.lit("src"), q["src"],
            F.lit("k"), q["k"], F.lit("type"), n["type"], F.lit("query"), q["query"],
            F.lit("query_type"), q["query_type"]))

    out = _numbered(ts, lambda nodes: F.flatten(F.transform(nodes, node_queries)),
                    ["id", "name", "path", "src", "k"], "query_id")
    return out.select("template_id", "pipeline", F.col("x.name").alias("activity"),
                      F.col("x.type").alias("activity_type"), "query_id", F.col("x.query").alias("query"),
                      F.col("x.query_type").alias("query_type"))


# Identifier parts: a bracketed name (with ']]' escaping ']') or a run of non-dot characters.
_NAME_PART = r"\[(?:[^\]]|\]\])*\]|[^.]+"


def procedure_name(raw: Column) -> Column:
    """``[schema].[name]`` of a procedure reference; the schema defaults to ``dbo``."""
    text = F.replace(raw, F.lit("[["), F.lit("["))
    parts = F.transform(F.regexp_extract_all(text, F.lit(_NAME_PART), 0), lambda p: F.trim(F.when(
        F.startswith(p, F.lit("[")) & F.endswith(p, F.lit("]")),
        F.replace(F.substring(p, F.lit(2), F.length(p) - 2), F.lit("]]"), F.lit("]"))).otherwise(p)))
    name = F.element_at(parts, -1)
    schema = F.when(F.size(parts) >= 2, F.element_at(parts, -2))
    schema = F.when(F.coalesce(schema, F.lit("")) == "", F.lit("dbo")).otherwise(schema)

    def quote(x):
        return F.concat(F.lit("["), F.replace(x, F.lit("]"), F.lit("]]")), F.lit("]"))

    return F.when(F.size(parts) > 0, F.concat(quote(schema), F.lit("."), quote(name)))


PARAMS_ENTRY = "array<struct<key:string,value:variant>>"


def procedure_parameters(ts: TemplateSet) -> DataFrame:
    """Procedure calls and their parameters, in document order, numbered per pipeline and call kind."""
    t = ts.tree(3, with_text=True)

    def calls(nodes):
        def call(n):
            tp = _tp(n)
            lookup = F.coalesce(_is_type(n, "Lookup"), F.lit(False))
            target = F.when(lookup, sub(tp, "$.source.sqlReaderStoredProcedureName")).otherwise(
                sub(tp, "$.storedProcedureName"))
            raw = F.coalesce(jstring(target), jstring(target, "$.value"))
            return F.named_struct(F.lit("lookup"), lookup, F.lit("id"), n["id"], F.lit("name"), n["name"],
                            F.lit("path"), n["path"], F.lit("type"), n["type"], F.lit("jpath"), n["jpath"],
                            F.lit("raw"), raw)
        return F.filter(F.transform(nodes, call), lambda c: c["raw"].isNotNull())

    def numbered(arr, lookup: bool):
        part = F.filter(arr, lambda c: c["lookup"] == F.lit(lookup))
        ordered = F.array_sort(part, lambda a, b: _lexi(a, b, ["id", "name", "path"]))
        return F.transform(ordered, lambda c, i: F.named_struct(F.lit("c"), c, F.lit("call_id"), (i + 1).cast("int")))

    rows = t.select("template_id", "pipeline", "rtext", calls(F.col("nodes")).alias("_calls"))
    rows = rows.select("template_id", "pipeline", "rtext", F.explode(F.concat(
        numbered(F.col("_calls"), False), numbered(F.col("_calls"), True))).alias("x"))
    params_path = F.when(F.col("x.c.lookup"), F.lit(".typeProperties.source.storedProcedureParameters")).otherwise(
        F.lit(".typeProperties.storedProcedureParameters"))
    params_text = F.call_function("get_json_object", F.col("rtext"), F.concat(F.col("x.c.jpath"), params_path))
    entries = F.map_entries(F.from_json(params_text, "map<string,variant>"))
    calls_df = rows.select("template_id", "pipeline", "x", F.posexplode_outer(entries).alias("pos", "p"))
    v = sub(F.col("p.value"), "$.value")
    return calls_df.select(
        "template_id", "pipeline", F.col("x.c.name").alias("activity"), F.col("x.c.type").alias("activity_type"),
        procedure_name(F.col("x.c.raw")).alias("procedure_name"), F.col("x.call_id").alias("call_id"),
        F.when(F.col("p").isNull(), F.lit(0)).otherwise(F.col("pos") + 1).cast("int").alias("param_id"),
        F.col("p.key").alias("param_name"), jscalar(F.col("p.value"), "$.type").alias("data_type"),
        jscalar(v, "$.type").alias("value_type"),
        F.coalesce(jscalar(v), jscalar(v, "$.value")).alias("value"))


def procedure_calls(ts: TemplateSet) -> DataFrame:
    from migaudit.functions.text import sorted_distinct_list
    pp = procedure_parameters(ts)
    return pp.groupBy("template_id", "pipeline", "procedure_name", "call_id").agg(
        sorted_distinct_list("activity_type").alias("activity_types"),
        F.count_distinct("activity_type").cast("bigint").alias("activity_type_count"),
        F.count_if(F.col("param_id") > 0).cast("bigint").alias("parameter_count"),
        F.count_if((F.col("param_id") > 0) & F.col("value").isNotNull()).cast("bigint").alias("parameter_value_count"))


# --------------------------------------------------------------------------- whole-document walks


def all_activities(ts: TemplateSet) -> DataFrame:
    """Elements of every array named ``activities`` inside each pipeline, by depth then document order."""
    with ts.lock:
        if "all_activities" not in ts.memo:
            ts.memo["all_activities"] = ts.keep_if_cached(_all_activities(ts))
        return ts.memo["all_activities"]


def _all_activities(ts: TemplateSet) -> DataFrame:
    pipes = ts.pipelines_with_text.select("template_id", "pipeline", "rtext")

    found = walk(pipes, ["template_id", "pipeline"], "rtext", descend_arrays=True,
                 key="activities", vtypes=["array"])
    elements = found.select("template_id", "pipeline", F.col("depth").alias("level"), "ord",
                            F.posexplode(F.arrays_zip(F.from_json("text", "array<string>").alias("t"),
                                                      F.from_json("text", "array<variant>").alias("v")))
                            .alias("i", "e"))
    return elements.select(
        "template_id", "pipeline", "level",
        F.row_number().over(Window.partitionBy("template_id", "pipeline").orderBy("level", "ord", "i"))
        .cast("int").alias("activity_id"),
        F.coalesce(jscalar(F.col("e.v"), "$.name"), F.lit("")).alias("name"),
        jscalar(F.col("e.v"), "$.type").alias("type"), F.col("e.t").alias("activity_json"), F.col("e.v").alias("a"))


ALL_ACTIVITY_COLUMNS = ("template_id", "pipeline", "activity_id", "name", "type", "level", "activity_json")


def activity_references(ts: TemplateSet) -> DataFrame:
    acts = all_activities(ts)
    refs = acts.select("template_id", "pipeline", F.col("name").alias("activity"), "level",
                       F.col("type").alias("activity_type"),
                       F.explode(F.concat(
                           F.transform(jarray(F.col("a"), "$.inputs"), lambda x, i: F.named_struct(
                               F.lit("direction"), F.lit("Input"), F.lit("reference_id"), (i + 1).cast("int"), F.lit("x"), x)),
                           F.transform(jarray(F.col("a"), "$.outputs"), lambda x, i: F.named_struct(
                               F.lit("direction"), F.lit("Output"), F.lit("reference_id"), (i + 1).cast("int"),
                               F.lit("x"), x)))).alias("r"))
    refs = refs.select("template_id", "pipeline", "activity", "level", "activity_type",
                       F.col("r.direction").alias("direction"), F.col("r.reference_id").alias("reference_id"),
                       jscalar(F.col("r.x"), "$.referenceName").alias("reference_name"),
                       jscalar(F.col("r.x"), "$.type").alias("reference_type"),
                       F.to_json(F.col("r.x")).alias("reference_json"))
    ds = datasets(ts).select(F.col("template_id").alias("_tid"), fold(F.col("name")).alias("_dn"),
                             F.col("linked_service").alias("linked_service"))
    joined = refs.join(ds, (refs["template_id"] == ds["_tid"]) & (F.lower(refs["reference_name"]) == ds["_dn"]),
                       "left")
    return joined.select("template_id", "pipeline", "activity", "level", "activity_type", "direction",
                         "reference_id", "reference_name", "reference_type", "linked_service", "reference_json")


def copy_attributes(ts: TemplateSet) -> DataFrame:
    """Top-level Copy activities in long form: one row per dotted attribute path of the definition."""
    from migaudit.plans.documents import flatten_leaves
    nodes = tree_nodes(ts, 1).filter(_is_type(F.col("n"), "Copy")).select(
        "template_id", "pipeline", F.col("n.name").alias("activity"), F.to_json(F.col("n.a")).alias("text"))
    return flatten_leaves(nodes, ["template_id", "pipeline", "activity"], "text")


def copy_activities(ts: TemplateSet) -> DataFrame:
    """Top-level Copy activities, one column per dotted path of their definitions (long form pivoted)."""
    from migaudit.operators.pivot import attribute_pivot
    return attribute_pivot(copy_attributes(ts), ["template_id", "pipeline", "activity"])


# --------------------------------------------------------------------------- jobs


def activity_tree_job(spark: SparkSession, root: str) -> DataFrame:
    return activity_tree(TemplateSet.read(spark, root))


def activity_tree_full_job(spark: SparkSession, root: str) -> DataFrame:
    return activity_tree_full(TemplateSet.read(spark, root))


def activity_paths_job(spark: SparkSession, root: str) -> DataFrame:
    return activity_paths(TemplateSet.read(spark, root))


def workflow_activities_job(spark: SparkSession, root: str) -> DataFrame:
    return workflow_activities(TemplateSet.read(spark, root))


def foreach_activities_job(spark: SparkSession, root: str) -> DataFrame:
    return foreach_activities(TemplateSet.read(spark, root))


def activity_properties_job(spark: SparkSession, root: str) -> DataFrame:
    return activity_properties(TemplateSet.read(spark, root))


def activity_queries_job(spark: SparkSession, root: str) -> DataFrame:
    return activity_queries(TemplateSet.read(spark, root))


def variable_assignments_job(spark: SparkSession, root: str) -> DataFrame:
    return variable_assignments(TemplateSet.read(spark, root))


def sql_queries_job(spark: SparkSession, root: str) -> DataFrame:
    return sql_queries(TemplateSet.read(spark, root))


def procedure_parameters_job(spark: SparkSession, root: str) -> DataFrame:
    return procedure_parameters(TemplateSet.read(spark, root))


def procedure_calls_job(spark: SparkSession, root: str) -> DataFrame:
    return procedure_calls(TemplateSet.read(spark, root))


def activity_references_job(spark: SparkSession, root: str) -> DataFrame:
    return activity_references(TemplateSet.read(spark, root))


def copy_activities_job(spark: SparkSession, root: str) -> DataFrame:
    return copy_activities(TemplateSet.read(spark, root))


def all_activities_job(spark: SparkSession, root: str) -> DataFrame:
    return all_activities(TemplateSet.read(spark, root)).select(*ALL_ACTIVITY_COLUMNS)
