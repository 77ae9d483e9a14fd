"""The whole pipeline on a made-up table: every row of the result, and every missing one, is explained."""

from __future__ import annotations

import tempfile
from collections import Counter

import corpus_pipeline
from tests.llm.conftest import prose


def sentences(seed: int, n_words: int) -> str:
    words = prose(seed, n_words).split()
    return "\n".join(" ".join(words[i:i + 12]) + "." for i in range(0, n_words, 12))


def test_pipeline_explains_every_row(spark):
    folder = tempfile.mkdtemp(prefix="migaudit-pipeline-")
    item = prose(9_000, 30)
    good = {i: sentences(i, 60 + i) for i in range(60)}
    copies = {100 + i: good[i] for i in range(5)} | {110 + i: f"{good[i]} {prose(i + 300, 2)}" for i in range(5)}
    leaks = {200 + i: f"{sentences(400 + i, 50)} {item} {sentences(500 + i, 50)}" for i in range(3)}
    junk = {300: None, 301: "", 302: "too short", 303: "again and " * 60, 304: "# | < > $ % " * 40}
    rows = [(i, t, "en" if i % 5 else None, ("news", "web", None)[i % 3], None if i % 4 else 7, "row", 1.5)
            for i, t in (good | copies | leaks | junk).items()]
    columns = "doc_id long, text string, lang string, source string, n_chars long, _copy string, `meta.url` double"
    spark.createDataFrame(rows, columns).repartition(4).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    result = corpus_pipeline.run(spark, folder).collect()
    given = {r[0]: r for r in rows}
    assert all(tuple(r)[:7] == given[r.doc_id] for r in result)
    assert result[0].asDict().keys() >= {"_copy", "meta.url", "shard", "slot"}
    # Mixing leaves out some documents and repeats others, so the stages before it are looked at by themselves.
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
    assert {r.doc_id for r in docs.collect()} == set(good)
    assert {r.doc_id for r in result} <= set(good) and max(Counter(r.doc_id for r in result).values()) <= 3
    slots = Counter((r.shard, r.slot) for r in result)
    assert max(slots.values()) == 1 and {s for s, _ in slots} == set(range(8))
