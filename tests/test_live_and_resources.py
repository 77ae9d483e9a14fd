"""Live reconciliation, repair rows, dependents of linked services and resource versions on small hand-made inputs."""

from __future__ import annotations

import json
import random
from collections import Counter
from datetime import date, datetime

from migaudit.plans.inventory import TemplateSet
from migaudit.plans.live import reconcile_pairs, repair_rows
from migaudit.plans.resources import circles, dependency_circles, resource_history, service_impact
from migaudit.session import new_run_dir
from tests.conftest import rows_of


def test_each_pair_is_reconciled_on_its_own_date_column(spark):
    day, other = date(2024, 1, 1), date(2024, 1, 2)
    orders = spark.createDataFrame([(1, day, day), (2, day, day), (3, None, day)], "id int, load_date date, made date")
    orders_copy = spark.createDataFrame([(1, day), (4, other)], "id int, LOAD_DATE date")
    events = spark.createDataFrame([(datetime(2024, 1, 1, 0, 0, 0, 1500),)], "at timestamp_ntz")
    undated = spark.createDataFrame([(1,)], "id int")
    got = rows_of(reconcile_pairs({"orders": (orders, orders_copy), "events": (events, events), "x": (undated, undated)}))
    assert got == Counter([
        ("orders", "load_date", datetime(2024, 1, 1), None, 2, 1, 1),
        ("orders", "load_date", datetime(2024, 1, 2), "SQL", None, 1, 1),
        ("orders", "load_date", None, "SF", 1, None, 1),
        ("events", "at", datetime(2024, 1, 1, 0, 0, 0, 2000), None, 1, 1, 0)])
    nothing = reconcile_pairs({"x": (undated, undated)})
    assert nothing.isEmpty() and nothing.dtypes == reconcile_pairs({"events": (events, events)}).dtypes


def test_repair_turns_one_table_into_the_other(spark):
    schema = "id int, memo string, at timestamp_ntz"
    at = datetime(2024, 1, 1)
    source = spark.createDataFrame([(1, "a ", at), (1, "a", at), (2, None, at), (3, "x", None)], schema)
    target = spark.createDataFrame([(1, "a", at), (2, "", at), (3, "x", None), (None, "A", at)], schema)
    expected = Counter([("insert", 1, 1, "a", at), ("insert", 1, 2, None, at),
                        ("delete", 1, 2, "", at), ("delete", 1, None, "A", at)])
    assert rows_of(repair_rows(source, target)) == expected
    swap = {"insert": "delete", "delete": "insert"}
    assert rows_of(repair_rows(target, source)) == Counter((swap[a], *rest) for a, *rest in expected)
    assert repair_rows(source, source).isEmpty()


def _resource(kind: str, name: str, needs: tuple = (), **properties) -> dict:
    return {"name": f"[concat(parameters('factoryName'), '/{name}')]",
            "type": f"Microsoft.DataFactory/factories/{kind}", "properties": properties,
            "dependsOn": [f"[concat(variables('factoryId'), '/{n}')]" for n in needs]}


def _templates(spark, *imports) -> TemplateSet:
    rows = [(i, factory, None, text if isinstance(text, str) else json.dumps({"resources": text}), datetime(2024, 1, 1))
            for i, factory, text in imports]
    return TemplateSet(spark.createDataFrame(
        rows, "template_id long, factory_name string, description string, json string, submitted_at timestamp_ntz"))


def test_service_impact_follows_chains_and_circles(spark):
    ts = _templates(
        spark,
        (1, "f", [_resource("linkedServices", "Store"), _resource("linkedServices", "unused"),
                  _resource("datasets", "d", ("linkedServices/STORE",)),
                  _resource("pipelines", "p", ("datasets/d", "datasets/absent")),
                  _resource("pipelines", "q", ("pipelines/p", "linkedServices/store")),
                  _resource("triggers", "t", ("pipelines/Q",))]),
        (2, "f", [_resource("linkedServices", "a", ("linkedServices/b",)),
                  _resource("linkedServices", "b", ("linkedServices/a",)), _resource("datasets", "d")]))
    assert rows_of(service_impact(ts, new_run_dir(spark, "test"))) == Counter([
        (1, "Store", "datasets", "d", 1), (1, "Store", "pipelines", "p", 2), (1, "Store", "pipelines", "q", 1),
        (1, "Store", "triggers", "t", 2),
        (2, "a", "linkedServices", "b", 1), (2, "a", "linkedServices", "a", 2),
        (2, "b", "linkedServices", "a", 1), (2, "b", "linkedServices", "b", 2)])


def test_resource_history_numbers_the_versions(spark):
    ts = _templates(
        spark,
        (1, "f", [_resource("datasets", "D", x=1, y=2), _resource("datasets", "gone")]),
        (2, "f", [_resource("datasets", "d", y=2, x=1)]),
        (3, "f", "{ not a template"),
        (4, "f", [_resource("datasets", "d", x=1, y=3)]),
        (5, "f", []),
        (6, "f", [_resource("datasets", "d", x=1, y=3), _resource("datasets", "gone")]),
        (7, "g", [_resource("datasets", "d")]))
    got = [tuple(r) for r in resource_history(ts).collect()]
    # The name is part of the content, so its new spelling in import 2 makes a new version.
    assert sorted(got) == [
        ("f", "datasets", "D", 1, "added", 1, 1, 1, False),
        ("f", "datasets", "D", 2, "changed", 2, 2, 1, False),
        ("f", "datasets", "D", 3, "changed", 4, 4, 1, False),
        ("f", "datasets", "D", 4, "added", 6, 6, 1, True),
        ("f", "datasets", "gone", 1, "added", 1, 1, 1, False),
        ("f", "datasets", "gone", 2, "added", 6, 6, 1, True),
        ("g", "datasets", "d", 1, "added", 7, 7, 1, True)]


def test_member_order_makes_no_new_version(spark):
    ts = _templates(spark, (1, "f", [_resource("datasets", "d", x=1, y=[1, 2])]),
                    (2, "f", [_resource("datasets", "d", y=[1, 2], x=1)]))
    assert [tuple(r) for r in resource_history(ts).collect()] == [("f", "datasets", "d", 1, "added", 1, 2, 2, True)]


def test_circles_equal_a_search_from_every_node():
    for seed in range(200):
        draw = random.Random(seed)
        nodes = range(draw.randint(1, 12))
        needs = {n: {m for m in nodes if draw.random() < 0.15} for n in nodes}
        reach = {}
        for n in nodes:
            reach[n], queue = set(), list(needs[n])
            while queue:
                if (m := queue.pop()) not in reach[n]:
                    reach[n].add(m)
                    queue += needs[m]
        expected = {frozenset(m for m in nodes if m in reach[n] and n in reach[m]) for n in nodes if n in reach[n]}
        found = list(circles(needs))
        assert {frozenset(c) for c in found} == expected and len(found) == len(expected)


def test_dependency_circles_are_named_by_their_first_member(spark):
    ts = _templates(
        spark,
        (1, "f", [_resource("pipelines", "B", ("pipelines/c", "datasets/d")), _resource("pipelines", "C", ("datasets/A",)),
                  _resource("datasets", "a"), _resource("datasets", "a", ("PIPELINES/b",)), _resource("datasets", "d"),
                  _resource("triggers", "t", ("pipelines/b", "pipelines/absent")), _resource("pipelines", "Self", ("pipelines/self",))]),
        (2, "f", [_resource("pipelines", "b", ("pipelines/c",)), _resource("pipelines", "c")]), (3, "f", []))
    assert rows_of(dependency_circles(ts)) == Counter([
        (1, "pipelines", "b", "datasets/a", 3), (1, "pipelines", "c", "datasets/a", 3), (1, "datasets", "a", "datasets/a", 3),
        (1, "pipelines", "self", "pipelines/self", 1)])
