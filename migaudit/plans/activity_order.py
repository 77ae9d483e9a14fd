"""In which order the activities of a pipeline run."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from migaudit.functions.json import jarray, jscalar
from migaudit.plans.inventory import TemplateSet

_NODE = "struct<path: array<int>, name: string, type: string, list: string, needs: array<string>>"


def steps(nodes: list[dict]) -> list[tuple[int | None, int | None]]:
    """The first and last step of each node of one activity tree; None if it waits for itself.

    Every activity has a start and an end.  An activity starts one step after the start of the activity that contains
    it and after the end of those it depends on; it ends with its start or the last end of its children.  Starts and
    ends are settled once all that they wait for are, so those in or behind a circle stay open.
    """
    at = {tuple(n["path"]): i for i, n in enumerate(nodes)}
    named = defaultdict(list)
    for i, n in enumerate(nodes):
        named[n["list"], (n["name"] or "").lower()].append(i)

    # Event 2i is the start of node i, event 2i + 1 its end.
    then, waiting = defaultdict(list), [0] * (2 * len(nodes))
    for i, n in enumerate(nodes):
        before = {(2 * i, 2 * i + 1)} | {(2 * j + 1, 2 * i) for need in n["needs"] or () if need
                                         for j in named.get((n["list"], need.lower()), ())}
        if len(n["path"]) > 1:
            parent = at[tuple(n["path"][:-1])]
            before |= {(2 * parent, 2 * i), (2 * i + 1, 2 * parent + 1)}
        for first, second in before:
            then[first].append(second)
            waiting[second] += 1

    step: list[int] = [0] * len(waiting)
    settled = deque(e for e, n in enumerate(waiting) if not n)
    while settled:
        event = settled.popleft()
        step[event] += event % 2 == 0
        for later in then[event]:
            step[later] = max(step[later], step[event])
            waiting[later] -= 1
            if not waiting[later]:
                settled.append(later)
    found = [None if open_ else s for s, open_ in zip(step, waiting, strict=True)]
    return list(zip(found[::2], found[1::2], strict=True))


def _with_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
    for batch in batches:
        found = [[{"first": a, "last": b} for a, b in steps(nodes)] for nodes in batch.column("nodes").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], [*batch.schema.names, "steps"])


def activity_steps(templates: TemplateSet) -> DataFrame:
    """Every activity of every pipeline with its steps, and the number of steps on the pipeline's longest chain.

    Activities depend on others of the same list by name, case-insensitively; names that the list lacks do not count.
    Activities that wait for themselves, directly or through others, have no steps, nor has what waits for them.
    """
    tree = templates.tree(None, all_branches=True)
    nodes = F.transform("nodes", lambda n: F.struct(
        n["path"].alias("path"), n["name"].alias("name"), n["type"].alias("type"),
        F.regexp_replace(n["jpath"], r"\[\d+\]$", "").alias("list"),
        F.transform(jarray(n["a"], "$.dependsOn"), lambda d: jscalar(d, "$.activity")).alias("needs")))
    pipelines = tree.select("template_id", "pipeline", nodes.cast(f"array<{_NODE}>").alias("nodes")).where("size(nodes) > 0")
    ordered = pipelines.mapInArrow(_with_steps, (
        f"template_id bigint, pipeline string, nodes array<{_NODE}>, steps array<struct<first: int, last: int>>"))
    longest = F.when(~F.exists("steps", lambda s: s["last"].isNull()), F.array_max(F.transform("steps", lambda s: s["last"])))
    return ordered.select("template_id", "pipeline", longest.alias("pipeline_steps"), F.explode(
        F.arrays_zip("nodes", "steps")).alias("a")).select(
        "template_id", "pipeline", "a.nodes.path", "a.nodes.name", "a.nodes.type", F.col("a.steps.first").alias("first_step"),
        F.col("a.steps.last").alias("last_step"), "pipeline_steps")


def activity_steps_job(spark: SparkSession, root: str) -> DataFrame:
    """The steps of every activity of every template."""
    return activity_steps(TemplateSet.read(spark, root))
