"""Quality, mixing, sharding, encoding, languages and personal data on made-up documents."""

from __future__ import annotations

import functools
import os
import re
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from migaudit.llm.language_id import learn_languages, predicted_language
from migaudit.llm.mixing import mix_report, mixed
from migaudit.llm.quality_classifier import quality_scores
from migaudit.llm.quality_rules import quality_filter, quality_report
from migaudit.llm.sharding import interleaved_shards
from migaudit.llm.surrogates import FEMALE, MALE, pseudonymised
from migaudit.llm.token_blocks import WordEncoder, pack, read_token_blocks, unpack, write_token_blocks
from migaudit.session import new_run_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_quality_statistics_equal_plain_counts(docs, texts, nothing):
    def expected(text: str) -> tuple:
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                len(repeated), failed)

    report = {r.doc_id: r for r in quality_report(docs).collect()}
    assert {i: tuple(r)[1:7] for i, r in report.items()} == {i: expected(t or "") for i, t in texts.items()}
    kept = {i for i, r in report.items() if r.kept}
    assert 10 in kept and not kept & {70, 71, 72, 73, 76, 77, 79}
    filtered = quality_filter(docs)
    assert filtered.columns == docs.columns and {r.doc_id for r in filtered.collect()} == kept
    assert quality_report(nothing).count() == 0


def test_mix_meets_targets(docs, texts, nothing):
    report = mix_report(docs).collect()
    assert sorted(r.doc_id for r in report) == sorted(texts)
    assert sorted(map(tuple, report)) == sorted(map(tuple, mix_report(docs).collect()))
    by_source = defaultdict(list)
    for r in report:
        by_source[r.source].append(r)
    total = sum(r.size for r in report)
    assert abs(sum(rows[0].target for rows in by_source.values()) - total) < 1e-6 * total
    for rows in by_source.values():
        assert rows[0].source_size == sum(r.size for r in rows) and rows[0].target <= 3 * rows[0].source_size
        taken = sum(r.copies * r.size for r in rows)
        # Documents are taken whole, so a source of one long text cannot come nearer than half of it.
        assert abs(taken - rows[0].target) <= max(r.size for r in rows) / 2 + 1
        assert all(0 <= r.copies <= 3 for r in rows)
    assert Counter(r.doc_id for r in mixed(docs).collect()) == {r.doc_id: r.copies for r in report if r.copies}
    assert mixed(docs).columns == docs.columns and mixed(nothing).count() == 0


def test_shards_hold_equal_rows_and_mixtures(docs, nothing):
    rows = interleaved_shards(docs.unionByName(docs), shards=8).collect()
    assert "shard" in rows[0] and sorted(set(r.shard for r in rows)) == list(range(8))
    slots, mixture = defaultdict(list), Counter((r.source, r.shard) for r in rows)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    for source in {r.source for r in rows}:
        counts = [mixture[source, shard] for shard in range(8)]
        assert max(counts) - min(counts) <= 2
    assert interleaved_shards(nothing).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 50_000), st.integers(0, 2**32 - 1)), min_size=1, max_size=700))
def test_packed_ids_come_back(ids):
    array = np.array(ids, np.uint32)
    assert (unpack(pack(array), len(ids)) == array).all()


def test_token_files_hold_the_tokenizers_ids(spark, docs, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        definition = file.read()
    odd = {1001: "It's <|endoftext|> the dog's (\"end\"###), naıve café, ΔΣ a b 3.5!!", 1002: "KK Å"}
    more = spark.createDataFrame(list(odd.items()), "doc_id long, text string")
    path = f"{new_run_dir(spark, 'test-tokens')}/ids"
    write_token_blocks(docs.select("doc_id", "text").union(more), path, definition)
    tokenizer, at = Tokenizer.from_str(definition), 0
    found = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in read_token_blocks(spark, path).collect()}
    for i, text in sorted((texts | odd).items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert found.pop(i) == (at, ids)
        at += len(ids)
    assert not found


LETTERS = "aZsıİßéÅK\u0130\u0958\u095Cपहाड़\u093C\u0301\u0327\u0338ǅ日本٣5'’.,;:!?$%&*#|)<=(- \t\n\u00a0\u0085\u2003"


@settings(max_examples=3_000, deadline=None)
@given(st.text(LETTERS, max_size=30) | st.text(max_size=20))
def test_word_by_word_encoding_equals_the_tokenizer(text):
    encoder = word_encoder()
    ids = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == ids


@functools.cache
def word_encoder() -> WordEncoder:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        return WordEncoder(file.read())


def test_quality_scores_separate_held_out_texts(spark, docs, texts):
    noise = [(2000 + i, " ".join(f"{w}$$$" for w in (texts[i] or "").split()), 0) for i in range(40)]
    good = [(i, texts[i], 1) for i in range(40)]
    rows = spark.createDataFrame([*noise, *good, (9000, None, None), (9001, "", None)], "doc_id long, text string, quality int")
    scores = quality_scores(rows, rows.select("doc_id", "quality"), F.col("doc_id") % 4 == 0).collect()
    assert len(scores) == 82 and all(0 <= r.score <= 1 for r in scores)
    assert all(r.predicted == (r.doc_id < 1000) for r in scores if r.held_out and r.doc_id < 9000)
    assert {r.score for r in quality_scores(rows, rows.limit(0), F.lit(False)).collect()} == {0.5}


def test_languages_of_held_out_texts(spark):
    words = {"en": "the of and that with from which this have there", "de": "der die und nicht mit auch sich eine werden über",
             "fr": "les des est dans pour que une avec sont où", "es": "los las que del para una con está pero como"}
    draw = np.random.default_rng(3)
    rows = [(i, " ".join(draw.choice(words[lang].split(), 12)), lang) for i, lang in enumerate(list(words) * 60)]
    data = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn_languages(data.where("doc_id < 120"))
    odd = spark.createDataFrame([(900, None, "und"), (901, "12 ?!", "und"), (902, "", "und")], data.schema)
    found = data.where("doc_id >= 120").union(odd).select("lang", predicted_language(F.col("text"), model).alias("p")).collect()
    assert np.mean([r.lang == r.p.lang_pred for r in found]) > 0.97
    assert all(0 <= r.p.score <= 1 for r in found) and learn_languages(data.limit(0)) is None


def test_personal_data_is_replaced_alike_everywhere(spark):
    # All people, numbers and credentials here are made up for the test.
    rows = [(1, "Write to ann.lee@mail.example or +1 (017) 555-7713, card 9807 9157 6280 4490.", 0),
            (2, "Mrs. Ann Lee (ann.lee@mail.example) at 10.1.2.3 and 10.1.2.4; key cb1a9fee807a05366fcb8b6c95c7c565.", 0),
            (3, "Nothing here, 12 apples.", 0), (4, None, 0), (5, "", 0), (6, "ann.lee@mail.example", 0)]
    data = spark.createDataFrame(rows, "doc_id long, text string, n_replaced int")
    new = {r.doc_id: r for r in pseudonymised(data, "secret").collect()}
    assert [new[i].n_replaced for i in range(1, 7)] == [3, 5, 0, 0, 0, 1]
    assert [new[i].text for i in (3, 4, 5)] == [rows[2][1], None, ""]
    mail = new[6].text
    assert re.fullmatch(r"[a-p]{16}@[a-p]{8}\.example", mail) and mail in new[1].text and mail in new[2].text
    assert re.fullmatch(rf"Write to {mail} or \+\d \(\d{{3}}\) \d{{3}}-\d{{4}}, card \d{{4}} \d{{4}} \d{{4}} \d{{4}}\.", new[1].text)
    found = re.fullmatch(rf"Mrs\. \w+ \w+ \({mail}\) at ([\d.]+) and ([\d.]+); key [0-9a-f]{{32}}\.", new[2].text)
    assert found and found[1] != found[2] and "Lee" not in new[2].text


def test_numbers_of_a_length_keep_distinct_surrogates(spark):
    numbers = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lpad((F.col("id") * 37 + 5).cast("string"), 7, "0").alias("text"))
    assert pseudonymised(numbers, "k").select("text").distinct().count() == 20_000


def test_people_keep_distinct_names_and_their_surname(spark):
    # All people here are made up for the test.
    given = [f"{a}{b}" for a in ("Pe", "Ar", "Lo", "Mi", "Su") for b in ("ter", "thur", "ra", "na")]
    people = [f"Mr {g} {s}" for g in given for s in ("Lee", "Ray", "Orr")] + [f"Mr X{a}{b}" for a in "abcdefghijklmnop" for b in "abcdefghijklmnop"]
    rows = [(1, "; ".join(people)), (2, "Mr Peter Lee"), (3, "Г-н Петр Иванов; Г-н Олег Иванов")]
    new = {r.doc_id: r.text.split("; ") for r in pseudonymised(spark.createDataFrame(rows, "doc_id long, text string"), "change me").collect()}
    assert len(set(new[1])) == len(people) and new[2] == [new[1][people.index("Mr Peter Lee")]]
    assert len({n.split()[-1] for p, n in zip(people, new[1], strict=True) if p.endswith(" Lee")}) == 1
    assert len(set(new[3])) == 2 and len({n.split()[-1] for n in new[3]}) == 1


def test_each_kind_of_personal_data_is_found_alone(spark):
    # All people, numbers and credentials here are made up for the test.
    titles = [t for forms in (FEMALE, MALE) for t in forms[3:-1].split("|")]
    private = ["8.8.8.8", "1 2 3 4 5 6 7", "+1 (23) 4 5 6 7 8 9 0", "a@b.example", "a1b" * 8, *(f"{t} Петров" for t in titles), *(f"{t}. Orr" for t in titles)]
    rows = spark.createDataFrame([(i, f"it was {p} today") for i, p in enumerate(private)], "doc_id long, text string")
    assert [private[r.doc_id] for r in pseudonymised(rows, "k").collect() if r.n_replaced != 1 or private[r.doc_id] in r.text] == []


def test_people_are_replaced_wherever_their_text_names_them(spark):
    # All people here are made up for the test.
    rows = ["Mr Peter Lee spoke. Lee then left; Peter Lee agreed with Leeds.", "Dr Anna Schmidt and Schmidt's dog", "Lee was here"]
    new = [r.text for r in pseudonymised(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), "k").orderBy("doc_id").collect()]
    found = re.fullmatch(r"Mr (\w+) (\w+) spoke\. (\w+) then left; (\w+) (\w+) agreed with Leeds\.", new[0])
    assert found and found[2] == found[3] == found[5] != "Lee" and found[1] == found[4] != "Peter"
    found = re.fullmatch(r"Dr (\w+) (\w+) and (\w+)'s dog", new[1])
    assert found and found[2] == found[3] != "Schmidt" and found[1] != "Anna" and new[2] == rows[2]


def test_dates_and_years_stay(spark):
    texts = ["on 2024-01-15.", "1998 2001", "2024-01-15 and 15.01.2024", "from 1998-2001", "31-12-1999"]
    assert [r.text for r in pseudonymised(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k").orderBy("doc_id").collect()] == texts
