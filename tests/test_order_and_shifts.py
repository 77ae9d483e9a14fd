"""The order of activities on hand-made pipelines, and shifted times against counting all pairs."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime, timedelta

import numpy as np

from migaudit.plans.activity_order import activity_steps
from migaudit.plans.inventory import TemplateSet
from migaudit.plans.time_shifts import best_shift, pairs_apart, profile_time_shifts


def activity(name: str, *needs: str, kind: str = "Copy", **properties) -> dict:
    return {"name": name, "type": kind, "dependsOn": [{"activity": n} for n in needs], "typeProperties": properties}


def test_steps_of_a_pipeline(spark):
    # Made-up pipelines: a chain through a loop and a condition, one with a circle, and one without activities.
    pipelines = {
        "chain": [activity("a"), activity("LOOP", "A", "absent", kind="ForEach", activities=[
            activity("one"), activity("two", "one"), activity("a", "two")]),
            activity("end", "loop"), activity("if", "end", kind="IfCondition", ifTrueActivities=[activity("x")],
                                              ifFalseActivities=[activity("x"), activity("y", "x")]), activity("free")],
        "circle": [activity("a", "b"), activity("b", "a"), activity("after", "a"), activity("own", "own"), activity("ok"),
                   activity("holds", kind="Until", activities=[activity("p", "q"), activity("q", "p")])],
        "empty": []}
    resources = [{"name": n, "type": "Microsoft.DataFactory/factories/pipelines", "properties": {"activities": a}}
                 for n, a in pipelines.items()]
    templates = TemplateSet(spark.createDataFrame(
        [(1, "f", None, json.dumps({"resources": resources}), datetime(2024, 1, 1))],
        "template_id long, factory_name string, description string, json string, submitted_at timestamp_ntz"))
    got = Counter((r.pipeline, r.name, r.first_step, r.last_step, r.pipeline_steps) for r in activity_steps(templates).collect())
    assert got == Counter([
        ("chain", "a", 1, 1, 9), ("chain", "LOOP", 2, 5, 9), ("chain", "one", 3, 3, 9), ("chain", "two", 4, 4, 9),
        ("chain", "a", 5, 5, 9), ("chain", "end", 6, 6, 9), ("chain", "if", 7, 9, 9), ("chain", "x", 8, 8, 9),
        ("chain", "x", 8, 8, 9), ("chain", "y", 9, 9, 9), ("chain", "free", 1, 1, 9),
        *(("circle", n, None, None, None) for n in ("a", "b", "after", "own", "p", "q")),
        ("circle", "ok", 1, 1, None), ("circle", "holds", 1, None, None)])


def test_best_shift_equals_counting_all_pairs():
    draw = np.random.default_rng(1)
    for far in (30, 500, 400_000):
        for _ in range(30):
            source, target = ((np.unique(draw.integers(-far, far, 12)), None) for _ in range(2))
            source, target = ((h, draw.integers(1, 4, len(h))) for h, _ in (source, target))
            pairs = Counter()
            for a, n in zip(*source, strict=True):
                for b, m in zip(*target, strict=True):
                    pairs[int(b - a)] += int(n * m)
            best = min(pairs, key=lambda s: (-pairs[s], abs(s), -s))
            assert best_shift(source, target) == best and pairs_apart(source, target, best) == pairs[best]
    huge = np.array([10, 20]), np.array([10**9, 10**9 + 1])
    assert best_shift(huge, (huge[0] + 7, huge[1])) == 7


def test_a_planted_shift_is_found(spark):
    at = [datetime(2024, 1, 1) + timedelta(hours=7 * i * i % 900, minutes=i) for i in range(50)]
    text = "{:%Y-%m-%d %H:%M:%S}.000".format
    source = [("dbo", "T", c, text(t), 3) for c in ("moved", "same", "lost") for t in at] + [("dbo", "T", "same", "NULL", 9)]
    target = [("DW", "X", "t ", c.upper(), text(t + timedelta(hours=h)), 2) for c, h in (("moved", -5), ("same", 0)) for t in at]
    names = "table_schema string, table_name string, column_name string, column_value string, row_count long"
    found = profile_time_shifts(spark.createDataFrame(source, names), spark.createDataFrame(target, f"table_catalog string, {names}"))
    got = {r.source_column: r for r in found.collect()}
    assert {c: r.shift_hours for c, r in got.items()} == {"moved": -5, "same": 0}
    assert got["same"].pair_count == got["same"].unshifted_pair_count >= 300 and got["moved"].target_table == "t "
