"""Changed key ranges on small tables, with many widths of the ranges that share a digest."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from migaudit.plans.changed_ranges import changed_ranges
from migaudit.session import new_run_dir
from tests.conftest import rows_of

SCHEMA = "id long, a string, b string"


def expected(source: list[tuple], target: list[tuple]) -> Counter:
    runs, run = Counter(), []
    for i in [*sorted({r[0] for r in source + target if r[0] is not None}), "end"]:
        left, right = ([r for r in side if r[0] == i] for side in (source, target))
        if Counter(left) != Counter(right):
            run.append((i, len(left), len(right)))
        elif run:
            runs[(run[0][0], run[-1][0], len(run), sum(r[1] for r in run), sum(r[2] for r in run))] += 1
            run = []
    return runs


@pytest.mark.parametrize("width", [2, 5, 4096])
def test_ranges_equal_a_plain_walk(spark, width):
    draw = np.random.default_rng(width)
    source = [(int(i), "x", None) for i in draw.integers(-60, 400, 300)]
    target = [(i, *((None, "x") if draw.random() < 0.1 else (a, b))) for i, a, b in source if draw.random() < 0.9]
    target += [(200, "new", "row"), (9_000, "far", "off")]
    left, right = (spark.createDataFrame(rows, SCHEMA) for rows in (source, target))
    found = rows_of(changed_ranges(left, right, "id", new_run_dir(spark, "test"), width))
    assert found == expected(source, target) and len(found) > 10
    swapped = rows_of(changed_ranges(right, left, "id", new_run_dir(spark, "test"), width))
    assert swapped == Counter((a, b, n, r, l) for a, b, n, l, r in found)
    assert changed_ranges(left, left, "id", new_run_dir(spark, "test"), width).isEmpty()


def test_null_keys_and_empty_tables(spark):
    left = spark.createDataFrame([(None, "x", None), (1, "y", None)], SCHEMA)
    right = spark.createDataFrame([(1, "y ", None)], SCHEMA)
    assert rows_of(changed_ranges(left, right, "id", new_run_dir(spark, "test"))) == Counter([(None, None, 1, 1, 0)])
    assert rows_of(changed_ranges(left.limit(0), right, "id", new_run_dir(spark, "test"))) == Counter([(1, 1, 1, 0, 1)])
    assert changed_ranges(left.limit(0), right.limit(0), "id", new_run_dir(spark, "test")).isEmpty()
