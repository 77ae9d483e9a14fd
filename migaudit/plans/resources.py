"""Factory resources over time and their dependents, whatever their kind."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from migaudit.functions.json import jjson
from migaudit.plans.inventory import TemplateSet, _depends_on, dependency_parts
from migaudit.session import new_run_dir
from migaudit.sources.tables import write_and_read

NAMED = "kind is not null and name is not null"
# The kind of resource that each type of reference leads to.
REFERENCE_KINDS = {
    "datasetreference": "datasets",
    "linkedservicereference": "linkedservices",
    "pipelinereference": "pipelines",
    "dataflowreference": "dataflows",
    "integrationruntimereference": "integrationruntimes",
}
# Nothing needs to refer to these kinds for them to be used.
USED_BY_THEMSELVES = ("triggers", "globalparameters")


def _needed() -> Column:
    """What a resource declares to depend on, as lower-case kinds ``k`` and names ``n``."""
    return F.transform(F.coalesce(_depends_on(F.col("r")), F.array().cast("array<string>")),
                       lambda e: F.struct(*(F.lower(p).alias(n) for p, n in zip(dependency_parts(e), ("k", "n")))))


def service_impact(ts: TemplateSet, stage_dir: str) -> DataFrame:
    """Every resource that depends on a linked service, directly or through others, with the fewest hops.

    Kinds and names compare case-insensitively.  The templates are parsed once;
    each round then goes one dependency further from the newest pairs, and the
    search ends with the first round that finds no new pair.
    """
    found = write_and_read(ts.resources.filter(NAMED).select(
        "template_id", F.lower("kind").alias("k"), F.lower("name").alias("n"), "position", "kind", "name",
        _needed().alias("entries")), f"{stage_dir}/resources")
    # A resource is known by the lowest position that has its kind and name.
    nodes = found.groupBy("template_id", "k", "n").agg(F.min(F.struct("position", "kind", "name")).alias("node")) \
        .select("template_id", "k", "n", "node.*")
    own = nodes.select("template_id", "k", "n", F.col("position").alias("dependent"))
    edges = write_and_read(
        found.select("template_id", "k", "n", F.explode("entries").alias("e")).join(own, ["template_id", "k", "n"])
        .select("template_id", "dependent", "e.*").join(nodes, ["template_id", "k", "n"])
        .select("template_id", F.col("position").alias("resource"), "dependent", "k").distinct(), f"{stage_dir}/edges")

    pair = ["template_id", "service", "dependent"]
    steps = edges.select("template_id", "resource", F.col("dependent").alias("next"))
    newest = edges.filter("k = 'linkedservices'").select(
        "template_id", F.col("resource").alias("service"), "dependent", F.lit(1).alias("hops"))
    rounds = [newest]
    while not newest.isEmpty():
        further = newest.withColumnRenamed("dependent", "resource").join(steps, ["template_id", "resource"]).select(
            "template_id", "service", F.col("next").alias("dependent")).distinct()
        newest = write_and_read(
            further.join(reduce(DataFrame.unionByName, rounds), pair, "left_anti")
            .withColumn("hops", F.lit(len(rounds) + 1)), f"{stage_dir}/hops={len(rounds) + 1}")
        newest = newest.select(*pair, "hops")
        rounds.append(newest)
    names = nodes.select("template_id", "position", "kind", "name")
    return (reduce(DataFrame.unionByName, rounds)
            .join(names.select("template_id", F.col("position").alias("service"), F.col("name").alias("linked_service")),
                  ["template_id", "service"])
            .join(names.withColumnRenamed("position", "dependent"), ["template_id", "dependent"])
            .select("template_id", "linked_service", F.col("kind").alias("dependent_kind"),
                    F.col("name").alias("dependent"), F.col("hops").cast("int").alias("hops")))


def resource_history(ts: TemplateSet) -> DataFrame:
    """The versions of every factory resource over the factory's successful imports, in ``template_id`` order.

    A version is an unbroken run of imports that hold the resource with equal
    content; member order and spacing of its JSON do not matter.  Only a hash
    of the content is shuffled.
    """
    imports = Window.partitionBy("factory_name").orderBy("template_id")
    numbered = ts.validated.filter("is_valid").select(
        "template_id", "factory_name", F.lag("template_id").over(imports).alias("previous_import"),
        F.lead("template_id").over(imports).isNull().alias("is_latest"))
    # VARIANT objects keep their members sorted by name, so equal values have equal text.
    content = F.sha2(F.to_json("r"), 256)
    held = ts.resources.filter(NAMED).groupBy("template_id", F.lower("kind").alias("k"), F.lower("name").alias("n")).agg(
        F.min(F.struct("position", "kind", "name", content.alias("content"))).alias("resource"))

    key = ["factory_name", "k", "n"]
    over_time = Window.partitionBy(*key).orderBy("template_id")
    before = F.lag(F.struct("template_id", "resource.content")).over(over_time)
    seen = held.join(numbered, "template_id").select(
        *key, "template_id", "is_latest", "previous_import", "resource", before.alias("before"),
        F.first("resource").over(over_time).alias("first"))
    held_before = F.coalesce(F.col("before.template_id") == F.col("previous_import"), F.lit(False))
    same = held_before & (F.col("before.content") == F.col("resource.content"))
    versions = seen.select(
        *key, "template_id", "is_latest", "first", held_before.alias("held_before"),
        F.sum(F.when(same, 0).otherwise(1)).over(over_time).cast("int").alias("version"))
    return versions.groupBy(*key, "version").agg(
        F.min(F.struct("template_id", "held_before", "first")).alias("start"), F.max("template_id").alias("last_template_id"),
        F.count(F.lit(1)).alias("import_count"), F.bool_or("is_latest").alias("is_current")).select(
        "factory_name", "start.first.kind", "start.first.name", "version",
        F.when(F.col("start.held_before"), F.lit("changed")).otherwise(F.lit("added")).alias("change"),
        F.col("start.template_id").alias("first_template_id"), "last_template_id", "import_count", "is_current")


def circles(needs: dict[str, set[str]]) -> Iterator[list[str]]:
    """Groups of nodes that reach each other, and single nodes that need themselves, in time linear in the needs.

    Nodes are taken in the reverse of the order in which a search along the needs leaves them.  What then still leads
    to a node is reached from it as well.
    """
    left_in_order, seen = [], set()
    for root in needs:
        stack = [(root, False)]
        while stack:
            node, done = stack.pop()
            if done:
                left_in_order.append(node)
            elif node not in seen:
                seen.add(node)
                stack.append((node, True))
                stack += [(n, False) for n in needs[node] if n not in seen]
    needed_by = defaultdict(list)
    for node, targets in needs.items():
        for target in targets:
            needed_by[target].append(node)
    open_ = set(needs)
    for root in reversed(left_in_order):
        if root in open_:
            open_.remove(root)
            circle = [root]
            for node in circle:
                more = [n for n in needed_by[node] if n in open_]
                open_.difference_update(more)
                circle += more
            if len(circle) > 1 or root in needs[root]:
                yield circle


def _circle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for template_id, resources in zip(*(batch.column(c).to_pylist() for c in ("template_id", "resources")), strict=True):
            needs = {(r["k"], r["n"]): set() for r in resources}
            for r in resources:
                needs[r["k"], r["n"]] |= {(e["k"], e["n"]) for e in r["entries"]} & needs.keys()
            for circle in circles(needs):
                first = min(f"{k}/{n}" for k, n in circle)
                rows += [(template_id, k, n, first, len(circle)) for k, n in circle]
        columns = zip(*rows) if rows else [()] * 5
        kinds = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                         ["template_id", "kind", "name", "circle", "member_count"])


def dependency_circles(ts: TemplateSet) -> DataFrame:
    """Resources of a template that depend on each other in a circle, and so can never be deployed in order.

    ``circle`` names the circle's first member in text order.  Kinds and names compare case-insensitively and are
    returned in lower case; resources that share both add up their dependencies.  Resources that only lead into or out
    of a circle give no rows.  One task gathers the names of one template's resources, which came as one document.
    """
    return ts.resources.filter(NAMED).groupBy("template_id").agg(F.collect_list(F.struct(
        F.lower("kind").alias("k"), F.lower("name").alias("n"), _needed().alias("entries"))).alias("resources")).mapInArrow(
        _circle_batches, "template_id long, kind string, name string, circle string, member_count long")


def _references(value) -> Iterator[dict[str, str]]:
    """The typed references in a JSON value, at any depth."""
    stack = [value]
    while stack:
        value = stack.pop()
        if isinstance(value, dict):
            kind, name = value.get("type"), value.get("referenceName")
            if isinstance(kind, str) and isinstance(name, str) and kind.lower() in REFERENCE_KINDS:
                yield {"k": REFERENCE_KINDS[kind.lower()], "n": name}
            stack += value.values()
        elif isinstance(value, list):
            stack += value


def _reference_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("k", pa.string()), ("n", pa.string())]))
    for batch in batches:
        found = [list(_references(json.loads(text))) if text else [] for text in batch.column("properties").to_pylist()]
        yield batch.drop_columns(["properties"]).append_column("found", pa.array(found, kind))


def reference_check(ts: TemplateSet) -> DataFrame:
    """References that lead nowhere (``missing``) and resources that nothing refers to (``unused``), per template.

    A resource refers to what it declares to depend on and to what the typed references in its properties name.  Kinds
    and names compare case-insensitively and are returned in lower case; a reference without a name does not count, nor
    does one of a resource to itself.  ``referrers`` lists who refers to a missing resource.
    """
    pair = "array<struct<k: string, n: string>>"
    resources = ts.resources.filter(NAMED).select(
        "template_id", F.lower("kind").alias("kind"), F.lower("name").alias("name"), _needed().cast(pair).alias("needed"),
        jjson(F.col("r"), "$.properties").alias("properties"))
    referring = resources.mapInArrow(_reference_batches, f"template_id long, kind string, name string, needed {pair}, found {pair}")
    # Each resource also names itself, so one aggregation finds both problems.
    itself = F.array(F.struct(F.col("kind").alias("k"), F.col("name").alias("n")))
    found = F.transform("found", lambda e: F.struct(e["k"].alias("k"), F.lower(e["n"]).alias("n")))
    named = referring.select("template_id", "kind", "name", F.explode(F.concat(
        itself, F.filter(F.concat("needed", found), lambda e: e["n"] != ""))).alias("to"))
    own = (F.col("to.k") == F.col("kind")) & (F.col("to.n") == F.col("name"))
    referrer = F.when(~own, F.concat("kind", F.lit("/"), "name"))
    checked = named.groupBy("template_id", F.col("to.k").alias("kind"), F.col("to.n").alias("name")).agg(
        F.bool_or(own).alias("exists"), F.array_sort(F.collect_set(referrer)).alias("by"))
    unused = (F.size("by") == 0) & ~F.col("kind").isin(*USED_BY_THEMSELVES)
    return checked.where(~F.col("exists") | unused).select(
        "template_id", F.when(F.col("exists"), "unused").otherwise("missing").alias("problem"), "kind", "name",
        F.size("by").cast("long").alias("referrer_count"), F.when(F.size("by") > 0, F.array_join("by", ", ")).alias("referrers"))


def service_impact_job(spark: SparkSession, root: str) -> DataFrame:
    """What depends on each linked service of each template."""
    return service_impact(TemplateSet.read(spark, root), new_run_dir(spark, "service_impact"))


def resource_history_job(spark: SparkSession, root: str) -> DataFrame:
    """The versions of every resource over all imports."""
    return resource_history(TemplateSet.read(spark, root))


def reference_check_job(spark: SparkSession, root: str) -> DataFrame:
    """References without a resource and resources without a reference in every template."""
    return reference_check(TemplateSet.read(spark, root))


def dependency_circles_job(spark: SparkSession, root: str) -> DataFrame:
    """The dependency circles of every template."""
    return dependency_circles(TemplateSet.read(spark, root))
