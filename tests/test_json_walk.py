"""Documents are walked in bounded batches."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from migaudit.operators import json_walk


def test_walk_returns_many_documents_in_bounded_batches():
    text = '{"a": "' + "x" * (json_walk.BATCH_CHARS // 4) + '"}'
    documents = pa.RecordBatch.from_pydict({"id": list(range(10)), "text": [text] * 9 + [None]})
    options = dict(member=None, top_level=False, descend_arrays=True, max_depth=None, key=None, vtypes=None, exclude_vtypes=None)
    batches = list(json_walk.walk_batches([documents], ["id", *(f.name for f in json_walk.MEMBER_FIELDS)], options))
    assert [i for b in batches for i in b.column("id").to_pylist()] == list(range(9))
    assert len(batches) > 3 and max(b.nbytes for b in batches) < 2 * json_walk.BATCH_CHARS


def test_documents_reach_python_in_small_batches(spark):
    documents = spark.range(0, 64, 1, 1).select("id", F.concat(F.lit('{"a": "'), F.repeat(F.lit("x"), 500_000), F.lit('"}')).alias("text"))
    assert json_walk.walk(documents, ["id"], "text").count() == 64

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    assert max(r["size"] for r in documents.mapInArrow(sizes, "size long").collect()) < 8 * 1024 * 1024
