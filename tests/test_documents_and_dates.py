"""Odd documents, dates in other time zones and imports that fail half way."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from migaudit.functions.text import local_datetime
from migaudit.operators.diff import key_check
from migaudit.plans import imports
from migaudit.plans.documents import resource_leaf_paths, template_key_search
from migaudit.plans.inventory import TemplateSet
from migaudit.plans.lineage import dependency_closure
from migaudit.plans.reconcile import parse_profile_value
from migaudit.session import new_run_dir
from migaudit.sources.templates import validate

SCHEMA = "template_id bigint, factory_name string, description string, json string, submitted_at timestamp_ntz"


def templates(spark, *texts: str):
    return spark.createDataFrame([(i, "f", None, t, datetime(2024, 1, i)) for i, t in enumerate(texts, 1)], SCHEMA)


def pipeline(properties: str) -> str:
    return ('{"resources":[{"type":"Microsoft.DataFactory/factories/pipelines",'
            f'"name":"[concat(parameters(\'factoryName\'), \'/p\')]","properties":{properties}}}]}}')


def test_text_after_the_document_is_rejected(spark):
    given = templates(spark, '{"a":1}', '{"a":1},0] junk', '{"a":1} x', '{"a":1},{"b":2}', '[1,2]', '{"a":1,"a":2}')
    assert [r.is_valid for r in validate(given).orderBy("template_id").collect()] == [True, False, False, False, True, False]


def test_leaves_keep_number_text_and_strings_are_not_opened(spark):
    docs = TemplateSet.from_validated(validate(templates(
        spark, pipeline('{"n":1.10,"s":"cut \\ud83d","deep":{"x":[1]}}'), pipeline('"{\\"not\\":\\"an object\\"}"'))))
    found = {(r.template_id, r.path, r.value) for r in resource_leaf_paths(docs).collect()}
    assert found == {(1, "n", "1.10"), (1, "s", "cut ?"), (1, "deep.x", "[1]")}


def test_half_a_surrogate_pair_does_not_stop_the_key_search(spark):
    docs = TemplateSet.from_validated(validate(templates(spark, '{"referenceName":"a\\ud800"}')))
    assert [r.value for r in template_key_search(docs).collect()] == ["a?"]


def test_one_odd_document_does_not_stop_the_others(spark):
    deep = json.dumps({"x": 1})
    for _ in range(150):
        deep = f'{{"d":{deep}}}'
    copy = pipeline(f'{{"activities":[{{"name":"c","type":"Copy","typeProperties":{deep}}}]}}')
    store = imports.TemplateStore(spark, new_run_dir(spark, "test-store"))
    imports.import_templates(store, templates(spark, copy, pipeline('{"description":"\\ud800"}'), "{", pipeline("{}")))
    ledger = {r.template_id: (r.import_success, r.error_message) for r in imports.ledger_view(store).collect()}
    assert ledger == {1: (True, None), 2: (True, None), 3: (False, "malformed JSON or a repeated key"), 4: (True, None)}
    assert store.read_all("copy_activities", [1]).where("value = '1'").count() == 1
    assert {r.template_id for r in store.read("workflows").collect()} == {4}


def test_a_failed_write_leaves_no_ledger_row_and_is_resumed(spark, monkeypatch):
    def broken(*_):
        raise OSError("the disk is full")

    store, given = imports.TemplateStore(spark, new_run_dir(spark, "test-store")), templates(spark, pipeline("{}"))
    with monkeypatch.context() as patch:
        patch.setattr(imports.ImportRun, "_write_both", broken)
        with pytest.raises(OSError, match="disk is full"):
            imports.import_templates(store, given)
    assert store.ledger().count() == 0
    assert [r.import_success for r in imports.resume_import(store, given).collect()] == [True]


def test_closure_names_follow_the_shortest_chain(spark, tmp_path):
    edges = spark.createDataFrame([(1, "A", "B"), (1, "B", "c"), (1, "X", "C")], "template_id long, src string, dst string")
    found = {(r.pipeline, r.depends_on, r.hops) for r in dependency_closure(edges, str(tmp_path)).collect()}
    assert found == {("A", "B", 1), ("B", "c", 1), ("X", "C", 1), ("A", "c", 2)}


def test_dates_do_not_depend_on_the_sessions_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([("2024-03-10 02:30:00.1239",), (" null ",)], "v string")
        assert [r[0] for r in rows.select(parse_profile_value(F.col("v"))).collect()] == [
            datetime(2024, 3, 10, 2, 30, 0, 124000), None]
        starts = spark.createDataFrame([("2024-03-10T02:30",), ("2024-13-45T10:00:00",), ("soon",)], "v string")
        assert [r[0] for r in starts.select(local_datetime(F.col("v"), "T")).collect()] == [
            datetime(2024, 3, 10, 2, 30), None, None]
        with pytest.raises(Exception, match="unreadable date value in a profile"):
            starts.select(parse_profile_value(F.col("v"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_key_check_counts_rows_and_distinct_rows(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "a"), (None, "x")], "k int, v string")
    assert {tuple(r) for r in key_check(rows, ["k"]).collect()} == {(1, 3, 2), (None, 1, 1)}
