"""Continuous import of template documents as they are delivered.

Each micro-batch imports the template ids it has not seen before: ids are
de-duplicated within the batch and checked against the store's ledger,
which is the only state, so redelivered rows, late rows and a replayed batch
after a restart never import an id twice.  An id whose import was cut short
(no ledger row) is imported again when it is next seen or by a resume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from migaudit.plans.imports import TemplateStore, import_templates


def run_stream_import(stream: DataFrame, store: TemplateStore, checkpoint_dir: str) -> None:
    """Import everything available on ``stream`` into ``store``, then stop."""
    def import_new(batch: DataFrame, batch_id: int) -> None:
        final = store.current().filter(F.col("import_success") | (F.col("failed_step") == "validation"))
        fresh = batch.join(final.select("template_id"), "template_id", "left_anti")  # an import drops repeated ids
        if not fresh.select("template_id").isEmpty():
            import_templates(store, fresh)

    query = (stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(import_new)
             .trigger(availableNow=True).start())
    query.awaitTermination()
