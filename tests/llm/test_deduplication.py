"""Near-duplicates, repeated passages and test items, against plain statements of their rules."""

from __future__ import annotations

import random
import re
from itertools import combinations

from migaudit.llm import decontamination, near_dedup
from migaudit.llm.decontamination import contaminated_documents, drop_contaminated
from migaudit.llm.near_dedup import drop_near_duplicates, near_duplicates
from migaudit.llm.repeated_passages import without_repeated_passages
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs(text: str | None) -> set:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def components(texts: dict) -> dict:
    sets, root = {i: runs(t) for i, t in texts.items()}, {i: i for i in texts}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = sorted((root[a], root[b]), reverse=True)
            root = {i: new if r == old else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i], root[i] == i) for i in texts}


def test_near_duplicates_equal_comparing_all_pairs(docs, texts):
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert found == components(texts)


def test_members_alike_only_with_each_other_are_linked(spark):
    """Each text shares most runs with its neighbours only, so the links form a chain."""
    words = [f"w{i}" for i in range(400)]
    chain = {i: " ".join(words[10 * i:10 * i + 200]) for i in range(15)}
    found = near_duplicates(spark.createDataFrame(list(chain.items()), "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found.collect()} == components(chain)


def test_members_near_the_limit_are_linked_as_comparing_all_pairs_does(spark, monkeypatch):
    """Copies changed in a few places each are about as similar as the limit, so only some pairs are linked."""
    copies = {}
    for i in range(150):
        draw, words = random.Random(i), prose(i % 2, 150).split()
        for _ in range(draw.randint(2, 5)):
            words[draw.randrange(150)] = f"new{i}"
        copies[i] = " ".join(words)
    expected = components(copies)
    assert 10 < len({c for _, c, _ in expected.values()}) < 140
    docs = spark.createDataFrame(list(copies.items()), "doc_id long, text string")
    for block_runs in (near_dedup.BLOCK_RUNS, 2000):
        monkeypatch.setattr(near_dedup, "BLOCK_RUNS", block_runs)
        found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
        assert found == expected


def test_one_of_each_group_stays_with_its_columns(docs, texts, nothing):
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i, (_, _, kept) in components(texts).items() if kept}
    assert drop_near_duplicates(nothing).count() == 0


def test_rows_without_id_are_copies_too(spark):
    rows = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (1, "a b c d e f")],
                                 "doc_id long, text string")
    assert [r.doc_id for r in drop_near_duplicates(rows).collect()] == [1]


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    one, two, three, four = (prose(i, 50) for i in range(4))
    rows = [(1, one), (1, one), (None, two), (None, two), (3, three), (4, three), (4, four), (None, four), (5, None), (5, None), (None, "")]
    left = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id or 0), r.text or "") for r in left) == sorted(
        [(1, one), (0, two), (3, three), (4, four), (5, ""), (5, ""), (0, "")])


def test_repeated_windows_go_from_later_texts_only(docs, texts, nothing):
    seen, expected = set(), {}
    for i in sorted(texts):
        words, covered = WORD.findall(texts[i] or ""), set()
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            covered |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        expected[i] = (len(words), len(covered), " ".join(w for at, w in enumerate(words) if at not in covered))
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in without_repeated_passages(docs).collect()}
    assert found == expected
    assert without_repeated_passages(nothing).count() == 0
    # Anchors with more pieces than a task may index are treated apart, with the same result.
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in without_repeated_passages(docs, shard_pieces=2).collect()}
    assert found == expected


def test_rows_that_share_an_id_keep_their_own_texts(spark):
    long, other = prose(1, 300), prose(2, 40)
    rows = [(1, other), (1, long), (1, long), (2, f"{prose(3, 50)} {long}"), (None, long), (3, None)]
    found = without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in found) == [
        (0, 300, 0), (1, 40, 0), (1, 300, 0), (1, 300, 0), (2, 350, 300), (3, 0, 0)]


def test_test_items_are_found_in_other_case_and_punctuation(spark, docs, texts, nothing):
    words = texts[30].split()
    items = [(1, " ".join(words[40:80])), (2, " ".join(words[100:130]).upper() + "!"), (3, "one, two; three"),
             (4, "not in any of the texts at all"), (5, None), (6, " . "), (7, " ".join(words[40:60] + ["x"] * 20))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.start, r.n_words, r.similarity) for r in contaminated_documents(docs, benchmark).collect()}
    assert found == {(30, 1, 40, 40, 1.0), (30, 2, 100, 30, 1.0), (73, 3, 0, 3, 1.0), (74, 3, 0, 3, 1.0)}
    left = drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == set(texts) - {30, 73, 74}
    assert contaminated_documents(nothing, benchmark).count() == 0
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)


def test_documents_that_are_most_of_a_test_item_contain_it(spark):
    words = prose(5, 40).split()
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    rows = [(1, " ".join(words[:38])), (2, " ".join(words[9:])), (3, " ".join(words[:31])), (4, " ".join(words[:30])), (5, " ".join(words))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.start, r.similarity) for r in contaminated_documents(docs, benchmark).collect()}
    assert found == {(1, 0, 34 / 36), (2, 0, 27 / 36), (3, 0, 27 / 36), (5, 0, 1.0)}
    assert [r.doc_id for r in drop_contaminated(docs, benchmark).collect()] == [4]


def test_one_part_of_the_test_items_is_in_memory_at_a_time(spark, docs, texts, monkeypatch):
    """Each part's matches are written before the next part is read, and all parts count."""
    items = [(i, " ".join(texts[i].split()[5:35])) for i in range(20, 40)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole = sorted(contaminated_documents(docs, benchmark).collect())
    read, written = [], []
    matcher, write = decontamination._matcher, decontamination.write_and_read
    monkeypatch.setattr(decontamination, "_matcher", lambda part: read.append((len(part), len(written))) or matcher(part))
    monkeypatch.setattr(decontamination, "write_and_read", lambda *a: written.append(write(*a)) or written[-1])
    assert sorted(contaminated_documents(docs, benchmark, part_bytes=1000).collect()) == whole
    assert len(read) > 2 and sum(n for n, _ in read) == 20 and [w for _, w in read] == list(range(len(read)))
    left = drop_contaminated(docs, benchmark, part_bytes=1000)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == set(texts) - {r.doc_id for r in whole}
