"""Properties of the reusable operators on small frames built here (made-up rows, odd cases included)."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from migaudit.functions.text import round_to_millis, sorted_list
from migaudit.operators.diff import key_check, table_diff
from migaudit.operators.pivot import attribute_pivot
from migaudit.operators.profile import compare_counts, value_profile
from migaudit.plans.activities import procedure_name
from migaudit.plans.lineage import dependency_closure
from migaudit.session import new_run_dir

SCHEMA = "id bigint, a string, b string"


def _diff_rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_diff_of_a_table_with_itself_is_empty(spark):
    t = spark.createDataFrame([(1, "x", None), (2, None, None), (None, "k", "v")], SCHEMA)
    assert table_diff(t, t, ["id"]).count() == 0


def test_diff_rules(spark):
    left = spark.createDataFrame([(1, "x", "same"), (2, "Case ", "p"), (3, None, None), (4, "gone", None),
                                  (None, "nk", "v")], SCHEMA)
    right = spark.createDataFrame([(1, "y", "same"), (2, "case", "p"), (5, "new", None), (None, "nk", "w")], SCHEMA)
    rows = _diff_rows(table_diff(left, right, ["id"]))
    assert rows == Counter({
        (1, "COL_DIFF", "a", "x", "y"): 1,
        (3, "R_MISS", None, None, None): 1,
        (4, "R_MISS", "a", "gone", None): 1,
        (5, "L_MISS", "a", None, "new"): 1,
        (None, "COL_DIFF", "b", "v", "w"): 1,
    })
    exact = _diff_rows(table_diff(left, right, ["id"], exact=True))
    assert (2, "COL_DIFF", "a", "Case ", "case") in exact


def test_swapping_sides_swaps_missing_kinds(spark):
    left = spark.createDataFrame([(1, "x", "1"), (2, "y", None)], SCHEMA)
    right = spark.createDataFrame([(1, "z", "1"), (3, "w", None)], SCHEMA)
    fwd = {(r["id"], r["diff_type"]) for r in table_diff(left, right, ["id"]).collect()}
    back = {(r["id"], r["diff_type"]) for r in table_diff(right, left, ["id"]).collect()}
    swap = {"L_MISS": "R_MISS", "R_MISS": "L_MISS", "COL_DIFF": "COL_DIFF"}
    assert {(i, swap[d]) for i, d in fwd} == back


def test_key_only_table_and_json_keys(spark):
    left = spark.createDataFrame([(1,), (2,)], "id bigint")
    right = spark.createDataFrame([(2,), (3,)], "id bigint")
    rows = {tuple(r) for r in table_diff(left, right, ["id"], key_output="json").collect()}
    assert rows == {('{"id":"1"}', "R_MISS", None, None, None), ('{"id":"3"}', "L_MISS", None, None, None)}


def test_key_check_counts_rows_and_distinct_rows(spark):
    t = spark.createDataFrame([(1, "a", "b"), (1, "a", "b"), (2, "a", "b"), (2, "c", "d"), (3, "a", "b"),
                               (None, "x", "y")], SCHEMA)
    rows = {tuple(r) for r in key_check(t, ["id"]).collect()}
    assert rows == {(1, "a", "b")} - {(1, "a", "b")} | {(1, 2, 1), (2, 2, 2), (None, 1, 1)}


def test_rounding_to_milliseconds_crosses_midnight(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 1, 23, 59, 59, 999600),), (datetime(2024, 1, 1, 0, 0, 0, 400),),
                                (datetime(2024, 1, 1, 0, 0, 0, 1500),)], "t timestamp_ntz")
    got = [r[0] for r in df.select(round_to_millis("t")).collect()]
    assert got == [datetime(2024, 1, 2), datetime(2024, 1, 1), datetime(2024, 1, 1, 0, 0, 0, 2000)]


def test_profile_counts_sum_to_rows_and_compare_keeps_equal_buckets(spark):
    rows = [(datetime(2024, 1, 1, 10),), (datetime(2024, 1, 1, 10),), (None,), (datetime(2024, 1, 2),)]
    src = value_profile(spark.createDataFrame(rows, "d timestamp_ntz"), ["d"])
    tgt = value_profile(spark.createDataFrame(rows[:2] + [(None,), (None,)], "d timestamp_ntz"), ["d"])
    assert src.agg(F.sum("row_count")).first()[0] == len(rows)
    cmp = {(r["column_value"], r["missing"], r["abs_row_count_diff"])
           for r in compare_counts(src, tgt, ["column_name", "column_value"]).collect()}
    assert cmp == {(datetime(2024, 1, 1, 10), None, 0), (None, None, 1), (datetime(2024, 1, 2), "SF", 1)}


def test_sorted_list_is_case_insensitive_then_exact(spark):
    df = spark.createDataFrame([("b",), ("B",), ("a",), (None,)], "x string")
    assert df.agg(sorted_list("x")).first()[0] == "a, B, b"
    assert spark.createDataFrame([(None,)], "x string").agg(sorted_list("x")).first()[0] is None


def test_procedure_names_are_normalized(spark):
    names = ["usp_load", "etl.usp_load", "[etl].[usp.load]", "[[etl].[x]", " etl . y ", "[a]]b].[c]"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(procedure_name(F.col("n"))).collect()]
    assert got == ["[dbo].[usp_load]", "[etl].[usp_load]", "[etl].[usp.load]", "[etl].[x]", "[etl].[y]",
                   "[a]]b].[c]"]


def test_dependency_closure_with_a_cycle(spark):
    edges = spark.createDataFrame([(1, "A", "B"), (1, "b", "C"), (1, "C", "a"), (2, "A", "B")],
                                  "template_id bigint, src string, dst string")
    got = {tuple(r) for r in dependency_closure(edges, new_run_dir(spark, "closure-test")).collect()}
    pairs = {(t, p.lower(), d.lower(), h) for t, p, d, h in got}
    assert (1, "a", "c", 2) in pairs and (1, "a", "a", 3) in pairs and (2, "a", "b", 1) in pairs
    assert len(pairs) == 10


def test_pivot_merges_case_variant_paths(spark):
    long = spark.createDataFrame([(1, "a.B", "x"), (1, "a.b", "y"), (1, "c", "[]"), (2, "c", "z")],
                                 "k int, path string, value string")
    out = attribute_pivot(long, ["k"])
    assert out.columns == ["k", "a.B", "c"]
    assert {tuple(r) for r in out.collect()} == {(1, "y", None), (2, None, "z")}
