"""Missing and unused resources, and one parse per template, on small hand-made templates."""

from __future__ import annotations

from collections import Counter

from migaudit.plans.inventory import template_parameters
from migaudit.plans.resources import reference_check
from tests.conftest import rows_of
from tests.test_live_and_resources import _resource, _templates


def _reference(kind: str, name) -> dict:
    return {"referenceName": name, "type": f"{kind}Reference"}


def test_references_lead_to_resources_of_the_same_template(spark):
    activities = [{"inputs": [_reference("Dataset", "D"), _reference("Dataset", "Gone")],
                   "inner": {"deep": [[_reference("LinkedService", "store")]]}},
                  _reference("Pipeline", "P"), _reference("Pipeline", {"value": "@x"}), _reference("Other", "o"),
                  {"referenceName": "untyped"}]
    ts = _templates(
        spark,
        (1, "f", [_resource("pipelines", "p", ("datasets/d", "datasets/", "linkedServices/lost"), activities=activities),
                  _resource("datasets", "d", ("linkedServices/LOST",)), _resource("linkedServices", "Store"),
                  _resource("datasets", "Idle"), _resource("datasets", "idle"),
                  _resource("triggers", "t", pipelines=[{"pipelineReference": _reference("Pipeline", "absent")}])]),
        (2, "f", [_resource("datasets", "gone"), _resource("triggers", "t")]),
        (3, "f", []), (4, "f", "{ not a template"))
    assert rows_of(reference_check(ts)) == Counter([
        (1, "missing", "datasets", "gone", 1, "pipelines/p"),
        (1, "missing", "linkedservices", "lost", 2, "datasets/d, pipelines/p"),
        (1, "missing", "pipelines", "absent", 1, "triggers/t"),
        (1, "unused", "datasets", "idle", 0, None),
        (1, "unused", "pipelines", "p", 0, None),
        (2, "unused", "datasets", "gone", 0, None)])


def test_each_template_is_parsed_once(spark):
    ts = _templates(spark, (1, "f", []))
    plan = template_parameters(ts)._jdf.queryExecution().optimizedPlan().toString()
    # The text is hashed and parsed in one place each, whatever filters and columns use the result.
    assert plan.count("sha2(") == 1
    assert plan.lower().count("parsejson") + plan.lower().count("parse_json") == 1
