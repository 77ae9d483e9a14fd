"""Migrated column types against small catalogs with one problem each."""

from __future__ import annotations

from collections import Counter

from migaudit.plans.column_types import column_type_check
from tests.conftest import rows_of

SCHEMA = ("table_catalog string, table_schema string, table_name string, column_name string, data_type string, is_nullable string, "
          "character_maximum_length long, numeric_precision int, numeric_scale int, datetime_precision int")


def test_each_problem_gives_a_row(spark):
    columns = {
        "same": (("int", "YES", None, 10, 0, None), ("NUMBER", "YES", None, 38, 0, None), []),
        "kind": (("datetime2", "NO", None, None, None, 7), ("TEXT", "NO", 100, None, None, None), [("type", None, None)]),
        "short": (("nvarchar", "NO", 50, None, None, None), ("TEXT", "NO", 20, None, None, None), [("length", 50, 20)]),
        "cut": (("nvarchar", "NO", -1, None, None, None), ("TEXT", "NO", 20, None, None, None), [("length", -1, 20)]),
        "open": (("varchar", "NO", 20, None, None, None), ("TEXT", "NO", -1, None, None, None), []),
        "max": (("varchar", "NO", -1, None, None, None), ("TEXT", "NO", -1, None, None, None), []),
        "amount": (("decimal", "YES", None, 18, 4, None), ("NUMBER", "NO", None, 12, 2, None),
                   [("digits", 14, 10), ("scale", 4, 2), ("null", None, None)]),
        "at": (("datetime2", "NO", None, None, None, 7), ("TIMESTAMP_NTZ", "NO", None, None, None, 3), [("fraction", 7, 3)]),
        "version": (("timestamp", "NO", None, None, None, None), ("TIMESTAMP_NTZ", "NO", None, None, None, 9), [("type", None, None)]),
        "day": (("date", "NO", None, None, None, 0), ("DATE", "NO", None, None, None, None), []),
    }
    source = [("C", "dbo", "Sales", name, *s) for name, (s, _, _) in columns.items()] + [("C", "dbo", "Sales", "lost", "int", "NO", *[None] * 4)]
    target = [("D", "DBO", "SALES ", name.upper(), *t) for name, (_, t, _) in columns.items()]
    found = column_type_check(*(spark.createDataFrame(rows, SCHEMA) for rows in (source, target)))
    assert rows_of(found) == Counter(
        ("dbo", "Sales", name, "D", "DBO", "SALES ", name.upper(), problem, s[0], t[0], *limits)
        for name, (s, t, problems) in columns.items() for problem, *limits in problems)
