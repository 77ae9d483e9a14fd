"""Import store: ledger, snapshots, re-import and diffs of two imports with planted changes."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from migaudit.plans import imports
from migaudit.plans.activities import procedure_parameters
from migaudit.plans.inventory import TemplateSet
from migaudit.session import new_run_dir
from migaudit.sources.templates import validate
from migaudit.streaming import template_stream
from tests.test_plans import plan_text

SCHEMA = "template_id bigint, factory_name string, description string, json string, submitted_at timestamp_ntz"


def _template(retry: int, with_extra: bool, with_ds: bool) -> str:
    # A made-up factory export: one pipeline, one dataset, optionally a second dataset.
    res = [{"name": "[concat(parameters('factoryName'), '/pl_load')]",
            "type": "Microsoft.DataFactory/factories/pipelines",
            "properties": {"activities": [{"name": "copy_a", "type": "Copy", "policy": {"retry": retry},
                                           "typeProperties": {"source": {"type": "SqlSource"}}}]}}]
    if with_ds:
        res.append({"name": "[concat(parameters('factoryName'), '/ds_one')]",
                    "type": "Microsoft.DataFactory/factories/datasets",
                    "properties": {"type": "AzureSqlTable", "typeProperties": {"table": "t1"}}})
    if with_extra:
        res.append({"name": "[concat(parameters('factoryName'), '/ds_two')]",
                    "type": "Microsoft.DataFactory/factories/datasets",
                    "properties": {"type": "Parquet", "typeProperties": {"table": "t2"}}})
    return json.dumps({"parameters": {"factoryName": {"type": "string", "defaultValue": "f"}}, "resources": res})


@pytest.fixture(scope="module")
def store(spark):
    rows = [(1, "f", "first", _template(1, False, True), datetime(2024, 2, 1)),
            (2, "f", "second", _template(3, True, False), datetime(2024, 1, 1)),
            (3, "g", "broken", '{"resources": [', datetime(2024, 3, 1))]
    s = imports.TemplateStore(spark, new_run_dir(spark, "store-test"))
    imports.import_templates(s, spark.createDataFrame(rows, SCHEMA))
    return s


def test_ledger_rows(store):
    ledger = {r["template_id"]: r for r in imports.ledger_view(store).collect()}
    assert ledger[1]["import_success"] and ledger[2]["import_success"]
    assert not ledger[3]["import_success"] and ledger[3]["error_message"]
    assert ledger[1]["error_message"] is None


def test_the_highest_successful_id_is_read_by_default(store):
    assert store.latest_id() == 2  # although it was submitted first, and import 3 failed
    assert [r["name"] for r in store.read("datasets").collect()] == ["ds_two"]


def test_procedure_calls_of_untyped_activities_count(spark):
    # A made-up factory export whose activity has no type.
    call = {"name": "call", "typeProperties": {"storedProcedureName": "dbo.load", "storedProcedureParameters": {"p": {"value": 1}}}}
    text = json.dumps({"resources": [{"name": "pl", "type": "Microsoft.DataFactory/factories/pipelines",
                                      "properties": {"activities": [call]}}]})
    templates = TemplateSet(spark.createDataFrame([(1, "f", None, text, datetime(2024, 1, 1))], SCHEMA))
    assert [(r.procedure_name, r.param_name, r.value) for r in procedure_parameters(templates).collect()] == [
        ("[dbo].[load]", "p", "1")]


def test_planted_changes(store):
    diff = {(r["table_name"], r["key"], r["diff_type"], r["column_name"], r["left_value"], r["right_value"])
            for r in imports.snapshot_compare(store, 1, 2).collect()}
    assert ("datasets", '{"name":"ds_one"}', "R_MISS", "dataset_type", "AzureSqlTable", None) in diff
    assert ("datasets", '{"name":"ds_two"}', "L_MISS", "dataset_type", None, "Parquet") in diff
    assert ("activity_properties", '{"pipeline":"pl_load","activity":"copy_a"}', "COL_DIFF", "retry", "1", "3") in diff
    assert not any(t == "triggers" for t, *_ in diff)


def test_equal_ids_and_bad_ids(store):
    assert imports.snapshot_compare(store, 2, 2).count() == 0
    with pytest.raises(ValueError):
        imports.snapshot_compare(store, 0, 2)


def test_reimport_replaces_rows_and_resume_is_idempotent(spark, store):
    again = spark.createDataFrame([(1, "f", "first", _template(5, False, True), datetime(2024, 1, 1))], SCHEMA)
    imports.import_templates(store, again)
    props = store.read("activity_properties", 1).select("retry").collect()
    assert [r["retry"] for r in props] == [5]
    before = store.ledger().count()
    imports.resume_import(store, again)
    assert store.ledger().count() == before


def test_factory_change_report_uses_latest_two(store):
    report = imports.factory_change_report(store)
    assert {(r["factory_name"], r["left_id"], r["right_id"]) for r in report.collect()} == {("f", 1, 2)}
    assert report.filter(F.col("table_name") == "activity_properties").count() == 1


def test_documents_are_distributed_before_copies_are_sorted(spark):
    validated = validate(spark.createDataFrame([], SCHEMA))
    plan = validated._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "Sort" not in plan.split("Exchange")[-1]


def test_kept_resources_get_partitions_by_the_size_of_their_documents(spark, monkeypatch):
    # Made-up factory exports; equal in size.
    rows = [(i, "f", None, _template(i, True, True), datetime(2024, 1, 1)) for i in range(1, 41)]
    monkeypatch.setattr(imports, "PARTITION_CHARS", len(rows[0][3]) * 2)
    run = imports.ImportRun(imports.TemplateStore(spark, new_run_dir(spark, "partitions-test")), spark.createDataFrame(rows, SCHEMA))
    run.run()
    assert run.ts.resources_with_text.rdd.getNumPartitions() >= 20
    assert run.store.read_all("datasets").count() == run.store.read_all("datasets", area="inventory").count() == 80


def made_up_templates(spark, count):
    return spark.range(1, count + 1).select(
        F.col("id").alias("template_id"), F.lit("made-up-df").alias("factory_name"), F.lit(None).cast("string").alias("description"),
        F.lit('{"resources": []}').alias("json"), F.lit("2024-01-01").cast("timestamp_ntz").alias("submitted_at"))


def test_an_import_parses_small_documents_with_every_core(spark, tmp_path):
    run = imports.ImportRun(imports.TemplateStore(spark, str(tmp_path)), made_up_templates(spark, 200))
    assert run.validated.count() == 200
    assert len(run.validated.inputFiles()) == spark.sparkContext.defaultParallelism


def test_jobs_over_documents_read_few_rows_at_a_time(spark):
    key = "spark.sql.parquet.columnarReaderBatchSize"
    try:
        for before, after in (("4096", "128"), ("16", "16")):
            spark.conf.set(key, before)
            TemplateSet(made_up_templates(spark, 1)).validated
            assert spark.conf.get(key) == after
    finally:
        spark.conf.set(key, "128")


def test_a_streamed_batch_is_not_sorted_to_see_whether_it_holds_new_ids(spark, tmp_path, monkeypatch):
    templates = made_up_templates(spark, 3)
    templates.unionByName(templates).write.parquet(str(tmp_path / "inbox"))
    imported = []
    monkeypatch.setattr(template_stream, "import_templates", lambda store, fresh: imported.append(
        (sorted(r[0] for r in fresh.select("template_id").distinct().collect()), plan_text(fresh))))
    template_stream.run_stream_import(spark.readStream.schema(templates.schema).parquet(str(tmp_path / "inbox")),
                                      imports.TemplateStore(spark, str(tmp_path / "store")), str(tmp_path / "checkpoint"))
    [(ids, plan)] = imported
    assert ids == [1, 2, 3] and "Aggregate" not in plan
