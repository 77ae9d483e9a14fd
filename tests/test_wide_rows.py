"""Wide rows of large tables are compared by hashes."""

from __future__ import annotations

import re
from collections import Counter

from migaudit.operators.diff import key_check
from migaudit.operators.rows import rows_matching
from tests.conftest import rows_of
from tests.test_plans import plan_text

SCHEMA = "posting_id bigint, memo string, status string"
LONG = "Paid in full " * 10


def shuffled_columns(df) -> str:
    return " ".join(re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]", plan_text(df)))


def test_key_check_shuffles_no_texts(spark):
    rows = spark.createDataFrame([(1, LONG, None), (1, None, LONG), (1, LONG, None), (2, LONG, "a")], SCHEMA)
    found = key_check(rows, ["posting_id"])
    assert "posting_id" in shuffled_columns(found) and "memo" not in shuffled_columns(found)
    assert [tuple(r) for r in found.collect()] == [(1, 3, 2)]


def test_rows_matching_keeps_repeats_and_null_keys(spark):
    table = spark.createDataFrame([(i % 50, str(i), None) for i in range(200)] + [(None, "n", None)], SCHEMA)
    wanted = spark.createDataFrame([(7,), (7,), (None,), (1000,)], "posting_id bigint")
    assert rows_of(rows_matching(table, wanted, ["posting_id"])) == Counter(
        [(7, str(i), None) for i in (7, 57, 107, 157)] + [(None, "n", None)])
