"""Undeclared keys and references against brute force over all column sets and pairs."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from migaudit.plans.keys import foreign_key_candidates, key_discovery_job, minimal_hitting_sets, minimal_keys
from migaudit.session import new_run_dir
from tests.conftest import data_dir


def keys_of(columns: list[str], rows: list[tuple]) -> dict[str, int]:
    rows, found = list(dict.fromkeys(rows)), {}
    for size in range(1, len(columns) + 1):
        for chosen in combinations(range(len(columns)), size):
            if len(rows) > 1 and not any(set(k) <= set(chosen) for k in found) and len(
                    {tuple(r[i] for i in chosen) for r in rows}) == len(rows):
                found[chosen] = sum(any(r[i] is None for i in chosen) for r in rows)
    return {", ".join(columns[i] for i in k): n for k, n in found.items()}


def test_minimal_keys_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    columns = ["a", "b.c", "d", "e", "f", "g"]
    for values, count in ((3, 40), (2, 12), (6, 200), (1, 5), (4, 1)):
        rows = [tuple(None if v == 0 else f"{v}" for v in row) for row in draw.integers(0, values, (count, 6)).tolist()]
        table = spark.createDataFrame(rows + rows[:3], ", ".join(f"`{c}` string" for c in columns))
        found = minimal_keys(table, new_run_dir(spark, "test-keys")).collect()
        assert {r.key_columns: r.null_rows for r in found} == keys_of(columns, rows)
        assert all(r.column_count == r.key_columns.count(", ") + 1 for r in found)
    assert minimal_keys(table.limit(0), new_run_dir(spark, "test-keys")).count() == 0


@given(st.lists(st.integers(1, 63), max_size=8))
def test_hitting_sets_are_all_and_minimal(sets):
    hits = {k for k in range(64) if all(k & s for s in sets)}
    assert sorted(minimal_hitting_sets(sets)) == sorted(k for k in hits if not any(o != k and o & k == o for o in hits))


def test_exports_have_the_keys_that_identify_them(spark):
    found = {(r.table_name, r.key_columns) for r in key_discovery_job(spark, f"{data_dir()}/sf0.001").collect()}
    assert {("source_objects", "object_id"), ("source_partitions", "partition_id")} <= found


def test_references_equal_brute_force(spark):
    tables = {
        "parent": (["id long", "name string", "alias string"], [(1, "a", "1"), (2, "b", "2"), (3, "c", None), (4, "d", "")]),
        "child": (["id int", "parent short", "label string", "nothing string", "size double"],
                  [(1, 1, "a", None, 1.0), (2, 1, "a", None, 1.0), (3, None, "b", None, 2.0), (5, 3, "", None, 1.0)]),
        "empty": (["id long"], [])}
    frames = {n: spark.createDataFrame(rows, ", ".join(c)) for n, (c, rows) in tables.items()}
    columns = {(n, c.split()[0]): (c.endswith("string"), [r[i] for r in rows if r[i] is not None])
               for n, (cs, rows) in tables.items() for i, c in enumerate(cs) if not c.endswith("double")}
    expected = Counter((*a, *b, len(set(own)), len(set(own)) / len(other))
                       for a, (text, own) in columns.items() for b, (as_text, other) in columns.items()
                       if a != b and text == as_text and own and set(own) <= set(other) and len(set(other)) == len(other))
    assert Counter(map(tuple, foreign_key_candidates(frames).collect())) == expected and len(expected) == 2
    assert foreign_key_candidates({"empty": frames["empty"].selectExpr("id / 2.0 AS half")}).count() == 0
