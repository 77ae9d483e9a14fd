"""The Merkle manifest against a plain recursive evaluation, and what altered documents do to it."""

from __future__ import annotations

from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from migaudit.llm import merkle_manifest as mm

COLUMNS = "doc_id long, source string, lang string, n_chars int, text string, leaf string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_of(row, text=None) -> str:
    values = (row[0], row[1], row[2], row[3], row[4] if text is None else text)
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(digests: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root and each leaf's siblings on every level."""
    proofs, groups, level = [[] for _ in digests], [[i] for i in range(len(digests))], digests
    while len(level) > 1:
        above, merged = [], []
        for at in range(0, len(level), 16):
            run = level[at:at + 16]
            for k, members in enumerate(groups[at:at + 16]):
                for leaf in members:
                    proofs[leaf].append((run[:k], run[k + 1:]))
            above.append(digest("".join(run)))
            merged.append([leaf for members in groups[at:at + 16] for leaf in members])
        level, groups = above, merged
    return level[0], proofs


def expected(rows: list[tuple]) -> set[tuple]:
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        members = sorted(by_source[source], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        trees[source] = (members, *tree([leaf_of(r) for r in members]))
    root, above = tree([trees[s][1] for s in sources])
    out = set()
    for source, upper in zip(sources, above, strict=True):
        members, subroot, proofs = trees[source]
        for row, proof in zip(members, proofs, strict=True):
            changed = row[0] is not None and crc32(str(row[0]).encode()) % 5 == 0 and row[4] is not None
            now = leaf_of(row, "".join(c.lower() if "A" <= c <= "Z" else c for c in row[4])) if changed else leaf_of(row)
            texts = "".join("".join(left + right) for left, right in proof + upper)
            for left, right in proof + upper:
                now = digest("".join([*left, now, *right]))
            out.add((row[0], leaf_of(row), subroot, root, digest(texts), now, now == root))
    return out


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    big = [(i * 7, "big", "xx" if i % 3 else None, i, f"Text {i} ÄÖ") for i in range(4_200)]
    small = [(i, f"s{i % 20}", "yy", None, "Some Text") for i in range(50_000, 50_120)]
    odd = [(60_000, None, None, None, None), (60_001, "", "zz", 0, ""), (60_002, "only one", "zz", 3, "ABC"),
           (None, "big", None, 1, "No Id"), (7, "big", "twice", 1, "Same Id"), (60_003, None, "q", 5, "x" * 100_000)]
    return big + small + odd


def test_manifest_equals_a_recursive_evaluation(spark, rows):
    docs = spark.createDataFrame([(*r, "clash") for r in rows], COLUMNS).repartition(7)
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    got = [tuple(r) for r in mm.tamper_report(docs, altered).collect()]
    assert len(got) == len(rows) and set(got) == expected(rows)
    assert {r[0] for r in got if not r[6]} >= {i for i, *_, text in rows
                                               if i and text and text != text.lower() and crc32(str(i).encode()) % 5 == 0}


def test_small_tables(spark, nothing):
    one = spark.createDataFrame([(1, "a", None, None, "x", "clash")], COLUMNS)
    row = mm.merkle_manifest(one.withColumn("a.b", F.lit(5)), ["a.b"]).first()
    assert row.leaf == row.subroot == row.root and row.proof == [] and row["a.b"] == 5
    assert mm.merkle_manifest(one.limit(0)).count() == 0
    twice = mm.merkle_manifest(one.unionByName(one))
    assert [r.root for r in twice.collect()] == [digest(row.leaf * 2)] * 2
