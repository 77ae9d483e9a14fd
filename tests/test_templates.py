"""Template intake and inventory tables against plain-Python statements of the same rules."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from migaudit.plans import activities, documents, inventory
from migaudit.plans.inventory import TemplateSet
from migaudit.sources import templates as intake
from migaudit.sources.tables import read_table
from tests import brute
from tests.conftest import data_dir

TEMPLATE_SCHEMA = "template_id bigint, factory_name string, description string, json string, submitted_at timestamp_ntz"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def real(spark, request):
    df = read_table(spark, f"{data_dir()}/{request.param}", "templates")
    rows = [r.asDict() for r in df.collect()]
    return TemplateSet(df), brute.accepted(rows)


def _templates(spark, docs):
    when = datetime(2024, 1, 1)
    return spark.createDataFrame([(i, "f", None, d, when) for i, d in docs], TEMPLATE_SCHEMA)


def test_validation_edge_cases(spark):
    # Made-up documents, one per validation rule.
    docs = [
        (1, '{"a": 1}'), (2, ' \t\n{"a": 1}\r\f '), (3, '{"a": 1} trailing'), (4, '{"a": 1, "a": 2}'),
        (5, '42'), (6, '"text"'), (7, '{}'), (8, '[]'), (9, ''), (10, '   '), (11, '{"a": [1, 2'),
        (12, '{"a": 1},{"b": 2}'), (13, '{"a": 1}]'), (14, '[1] [2]'), (15, '{"s": "{\\"looks\\": 1}"}'),
        (16, None),
    ]
    out = {r["template_id"]: r for r in intake.validate(_templates(spark, docs)).collect()}
    valid = {i for i, r in out.items() if r["is_valid"]}
    assert valid == {1, 2, 7, 8, 15}
    assert all(out[i]["error_message"] for i in set(out) - valid)
    assert all(out[i]["error_message"] is None for i in valid)
    assert out[2]["json_length"] == len('{"a": 1}')


def test_repeated_rows_count_once(spark):
    df = _templates(spark, [(1, '{"resources": []}'), (1, '{"resources": []}'), (2, "[]")])
    assert intake.validate(df).count() == 2


def test_template_resources(real):
    ts, docs = real
    got = Counter((r["template_id"], r["position"], r["kind"], r["name"])
                  for r in inventory.template_resources(ts).collect())
    want = Counter((tid, pos, kind, brute.res_name(r)) for tid, pos, kind, r in brute.resources(docs))
    assert got == want


def test_template_parameters(real):
    ts, docs = real
    got = Counter(tuple(r) for r in inventory.template_parameters(ts).collect())
    want = Counter()
    for tid, d in docs.items():
        if isinstance(d, dict):
            for name, p in (d.get("parameters") or {}).items():
                if brute.re.match(r"^default_properties_.*_value$", name.lower()):
                    continue
                p = p if isinstance(p, dict) else {}
                want[(tid, name, brute.scalar(p.get("type")), brute.scalar(p.get("metadata")),
                      brute.scalar(p.get("defaultValue")))] += 1
    assert got == want


@pytest.mark.parametrize("full", [False, True])
def test_activity_tree(real, full):
    ts, docs = real
    job = activities.activity_tree_full if full else activities.activity_tree
    cols = ["template_id", "pipeline", "level", "path", "id", "name", "type", "branch", "expression_value",
            "expression_type"]
    got = Counter((*r[:3], tuple(r[3]), *r[4:]) for r in job(ts).select(*cols).collect())
    want = Counter(brute.tree(docs, None if full else 3, full))
    assert got == want


def test_workflow_activity_counts(real):
    ts, docs = real
    per_pipe = Counter((t[0], t[1]) for t in brute.tree(docs, 3, False))
    rows = inventory.workflows(ts).select("template_id", "pipeline", "activity_count").collect()
    assert {(r[0], r[1]): r[2] for r in rows if r[2]} == dict(per_pipe)


def test_template_key_search(real):
    ts, docs = real
    got = Counter((r["template_id"], r["path"], r["value_type"], r["depth"])
                  for r in documents.template_key_search(ts).collect())
    assert got == Counter(brute.key_search(docs))


def test_workflow_dependencies(real):
    ts, docs = real
    got = {tuple(r) for r in inventory.workflow_dependencies(ts).collect()}
    assert got == set(brute.dependency_rows(docs, "pipelines"))


def test_leaf_paths_cover_every_leaf(real):
    ts, docs = real
    want = 0
    for _, _, _, r in brute.resources(docs):
        stack = [r.get("properties") or {}]
        while stack:
            node = stack.pop()
            for v in node.values():
                if isinstance(v, dict):
                    stack.append(v)
                else:
                    want += 1
    assert documents.resource_leaf_paths(ts).count() == want


def test_nested_activity_numbering(spark):
    # A made-up pipeline: unsorted Switch cases with a default branch, both If branches, an Until loop.
    inner = [{"name": "w1", "type": "Wait"}]
    pipeline = {
        "name": "[concat(parameters('factoryName'), '/p')]", "type": "Microsoft.DataFactory/factories/pipelines",
        "properties": {"activities": [
            {"name": "sw", "type": "Switch", "typeProperties": {
                "on": {"value": "@x", "type": "Expression"},
                "cases": [{"value": "b", "activities": inner}, {"value": "A", "activities": inner}],
                "defaultActivities": [{"name": "d1", "type": "Wait"}]}},
            {"name": "if", "type": "IfCondition", "typeProperties": {
                "expression": {"value": "@y", "type": "Expression"},
                "ifTrueActivities": [{"name": "t1", "type": "Wait"}],
                "ifFalseActivities": [{"name": "f1", "type": "Until", "typeProperties": {"activities": inner}}]}},
        ]}}
    import json
    ts = TemplateSet(_templates(spark, [(1, json.dumps({"resources": [pipeline]}))]))
    rows = {tuple(r["path"]): (r["name"], r["branch"], r["expression_value"])
            for r in activities.activity_tree(ts).collect()}
    assert rows[(1, 1)] == ("w1", "A", "@x")
    assert rows[(1, 2)] == ("w1", "b", "@x")
    assert rows[(2, 1)] == ("f1", "False", "@y")
    assert rows[(2, 2)] == ("t1", "True", "@y")
    assert len(rows) == 6
    full = {tuple(r["path"]): r["branch"] for r in activities.activity_tree_full(ts).collect()}
    assert full[(1, 3)] == "Default" and (2, 1, 1) in full and len(full) == 8
    paths = activities.activity_paths(ts).filter(F.col("l1_id") == 2).collect()
    assert {(r["l2_id"], r["l2_branch"], r["l2_expression"]) for r in paths} == {(1, "False", "@y"), (2, "True", "@y")}


def test_triggers_detailed(real):
    ts, docs = real
    cols = ["template_id", "trigger", "pipeline_sequence", "pipeline_name", "pipeline_type", "trigger_type",
            "runtime_state", "frequency", "interval", "start_time", "time_zone"]
    got = Counter(tuple(r) for r in inventory.triggers_detailed(ts).select(*cols).collect())
    assert got == Counter(brute.triggers_detailed(docs))


def test_trigger_times(real):
    ts, docs = real
    cols = ["template_id", "trigger", "schedule_time_id", "schedule_time", "schedule_time_count"]
    got = Counter(tuple(r) for r in inventory.trigger_times(ts).select(*cols).collect())
    assert got == Counter(brute.trigger_times(docs))


def test_datasets(real):
    ts, docs = real
    cols = ["template_id", "name", "dataset_type", "linked_service", "folder", "description", "target_table",
            "target_schema", "file_location", "folder_path", "file_name"]
    got = Counter(tuple(r) for r in inventory.datasets(ts).select(*cols).collect())
    assert got == Counter(brute.datasets(docs))


def test_integration_runtimes(real):
    ts, docs = real
    assert {tuple(r) for r in inventory.integration_runtimes(ts).collect()} == brute.integration_runtimes(docs)


def test_workflow_parameters(real):
    ts, docs = real
    got = Counter(tuple(r) for r in inventory.workflow_parameters(ts).collect())
    assert got == Counter(brute.workflow_parameters(docs))


def test_sql_queries(real):
    ts, docs = real
    got = Counter(tuple(r) for r in activities.sql_queries(ts).collect())
    assert got == Counter(brute.sql_queries(docs))


def test_all_activities(real):
    ts, docs = real
    cols = ["template_id", "pipeline", "activity_id", "name", "type", "level"]
    got = Counter(tuple(r) for r in activities.all_activities(ts).select(*cols).collect())
    assert got == Counter(brute.all_activities(docs))


def test_global_parameters(real):
    ts, docs = real
    got = Counter(tuple(r) for r in inventory.global_parameters(ts).collect())
    assert got == Counter(brute.global_parameters(docs))


def test_latest_imports(spark):
    from migaudit.plans.imports import latest_imports
    rows = read_table(spark, f"{data_dir()}/sf0.01", "templates").collect()
    ok = {}
    for r in rows:
        ok[r["template_id"]] = (r, brute.parse(r["json"]) is not None)
    want = {}
    for tid, (r, valid) in ok.items():
        f = want.setdefault(r["factory_name"], {"ok": set(), "bad": set()})
        f["ok" if valid else "bad"].add(tid)
    expected = set()
    for name, f in want.items():
        if f["ok"]:
            top = ok[max(f["ok"])][0]
            expected.add((name, top["template_id"], top["submitted_at"], top["description"], len(f["ok"]),
                          len(f["bad"])))
    got = {tuple(r) for r in latest_imports(TemplateSet(read_table(spark, f"{data_dir()}/sf0.01", "templates")))
           .collect()}
    assert got == expected


def test_activity_paths(real):
    ts, docs = real
    assert Counter(tuple(r) for r in activities.activity_paths(ts).collect()) == Counter(brute.activity_paths(docs))


def test_variable_assignments(real):
    ts, docs = real
    got = Counter(tuple(r) for r in activities.variable_assignments(ts).collect())
    assert got == Counter(brute.variable_assignments(docs))


def test_activity_queries(real):
    ts, docs = real
    assert Counter(tuple(r) for r in activities.activity_queries(ts).collect()) == \
        Counter(brute.activity_queries(docs))


def test_procedure_parameters_in_document_order(real):
    ts, docs = real
    got = Counter(tuple(r) for r in activities.procedure_parameters(ts).collect())
    assert got == Counter(brute.procedure_parameters(docs))


def test_triggers(real):
    ts, docs = real
    assert Counter(tuple(r) for r in inventory.triggers(ts).collect()) == Counter(brute.triggers(docs))


def test_trigger_parameters(real):
    ts, docs = real
    assert {tuple(r) for r in inventory.trigger_parameters(ts).collect()} == brute.trigger_parameters(docs)


def test_dataflow_steps(real):
    ts, docs = real
    assert Counter(tuple(r) for r in inventory.dataflow_steps(ts).collect()) == Counter(brute.dataflow_steps(docs))


def test_workflow_activities(real):
    ts, docs = real
    got = Counter((*r[:3], tuple(r[3]), *r[4:]) for r in activities.workflow_activities(ts).collect())
    assert got == Counter(brute.workflow_activities(docs))


def test_foreach_activities(real):
    ts, docs = real
    got = Counter(tuple(r) for r in activities.foreach_activities(ts).collect())
    assert got == Counter(brute.foreach_activities(docs))


def test_activity_properties(real):
    ts, docs = real
    assert {tuple(r) for r in activities.activity_properties(ts).collect()} == brute.activity_properties(docs)


def test_dataflow_dependencies_and_counts(real):
    ts, docs = real
    deps = brute.dataflow_dependencies(docs)
    assert {tuple(r) for r in inventory.dataflow_dependencies(ts).collect()} == deps
    counts = {}
    for tid, flow, ftype, _, name in deps:
        counts.setdefault((tid, flow, ftype), 0)
        counts[(tid, flow, ftype)] += 1 if name else 0
    assert {tuple(r) for r in inventory.dataflows(ts).collect()} == {k + (v,) for k, v in counts.items()}


def test_trigger_workflows(real):
    ts, docs = real
    got = Counter(tuple(r) for r in inventory.trigger_workflows(ts).collect())
    assert got == Counter(brute.trigger_workflows(docs))


def test_workflow_dependency_closure(spark, real):
    from migaudit.plans.lineage import workflow_dependency_closure
    from migaudit.session import new_run_dir
    ts, docs = real
    got = {(r[0], r[1].lower(), r[2].lower(), r[3])
           for r in workflow_dependency_closure(ts, new_run_dir(spark, "closure-check")).collect()}
    assert got == brute.closure(docs)


def test_leaf_values(real):
    ts, docs = real
    got = Counter((r["template_id"], r["position"], r["path"], r["value"])
                  for r in documents.resource_leaf_paths(ts).collect())
    assert got == Counter(brute.leaf_values(docs))


def test_copy_lineage_rows_and_flags(real):
    from migaudit.plans.lineage import copy_lineage
    ts, docs = real
    rows = copy_lineage(ts).select("template_id", "pipeline", "copy_activity", "input_reference_name",
                                   "output_dataset", "is_destination_target").collect()
    assert Counter(tuple(r) for r in rows) == brute.copy_lineage_shape(docs)


def test_dataflow_lineage_rows_and_flags(real):
    from migaudit.plans.lineage import dataflow_lineage
    ts, docs = real
    rows = dataflow_lineage(ts).select("template_id", "dataflow", "step_type", "step_order", "pipeline",
                                       "is_destination_target").collect()
    assert Counter(tuple(r) for r in rows) == brute.dataflow_lineage_shape(docs)
