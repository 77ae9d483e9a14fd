"""The versioned inventory against full copies of every import."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from migaudit.plans.imports import INVENTORY, TemplateStore, import_templates
from migaudit.plans.versions import VersionedInventory
from migaudit.session import new_run_dir
from migaudit.sources.tables import read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def templates(spark):
    """Imports of one factory, the second of which is delivered again under a later id."""
    rows = read_table(spark, f"{data_dir()}/sf0.01", "templates").where("factory_name = 'hub-ingest-df'")
    repeated = rows.orderBy("template_id").limit(2).orderBy(F.desc("template_id")).limit(1)
    later = repeated.withColumn("template_id", F.lit(10**12)).unionByName(
        repeated.withColumn("template_id", F.lit(10**12 + 1)))
    return rows.unionByName(later).cache()


def test_every_table_at_every_import_equals_its_full_copy(spark, templates):
    full = TemplateStore(spark, new_run_dir(spark, "test-copies"))
    import_templates(full, templates)
    ids = sorted(r.template_id for r in full.committed().collect())
    store = VersionedInventory(spark, new_run_dir(spark, "test-versions"))
    store.add(templates.where(F.col("template_id") <= ids[-2]))
    before = store._read("changes", "template_id bigint").count()
    store.add(templates)
    store.add(templates)
    assert store._read("changes", "template_id bigint").count() == before  # the last import repeats the one before it
    with pytest.raises(ValueError, match="later"):
        store.add(templates.where(F.col("template_id") == ids[0]).withColumn("template_id", F.lit(1)))

    versions = Counter()
    for r in store.versions().collect():
        versions.update((r.table_name, i) for i in ids if r.first_template_id <= i <= r.last_template_id)
    for table in INVENTORY:
        copies = {r[0]: r[1] for r in full.read_all(table.name).distinct().groupBy("template_id").count().collect()}
        assert copies == {i: n for (name, i), n in versions.items() if name == table.name}
    for name in ("datasets", "activity_paths", "triggers_detailed", "workflow_activities"):
        copy, read = full.read(name, ids[1]), store.read(name, ids[1])
        assert not copy.isEmpty() or name == "triggers_detailed"
        assert copy.select(*read.columns).distinct().exceptAll(read).isEmpty() and read.exceptAll(
            copy.select(*read.columns).distinct()).isEmpty()
