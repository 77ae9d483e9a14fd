"""Comparing and finding wide rows of large tables without shuffling the rows themselves."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The first filter of rows_matching holds 64 bits in each of at most this many rows.
FILTER_WORDS = 1 << 20


def computed(**values: Column) -> Column:
    """Columns that are computed once for each row; the optimizer copies the expression of a plain one to each of its uses."""
    return F.inline(F.array(F.struct(*(value.alias(name) for name, value in values.items()))))


def row_hashes(columns: Sequence[str | Column]) -> Column:
    """Two 64-bit hashes, ``_h0`` and ``_h1``, that together stand for a row's values; NULL differs from every value."""
    values = [x for c in columns for x in (c, F.isnull(c))]
    return computed(**{f"_h{seed}": F.xxhash64(F.lit(seed), *values) for seed in range(2)})


def rows_matching(table: DataFrame, wanted: DataFrame, on: Sequence[str]) -> DataFrame:
    """The rows of ``table`` whose ``on`` columns equal those of a row of ``wanted`` (NULL equals NULL).

    Meant for few wanted rows and a table too large to shuffle: a broadcast
    filter of bounded size drops most other rows where they are read, and only
    what passes it is joined exactly.
    """
    place = F.pmod(F.xxhash64(*on), F.lit(FILTER_WORDS * 64))
    words = wanted.select(place.alias("_place")).groupBy(F.expr("_place div 64").alias("_word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(_place % 64 as int))")).alias("_bits"))
    likely = table.select("*", computed(_place=place)).join(F.broadcast(words), F.expr(
        "_place div 64 = _word and getbit(_bits, cast(_place % 64 as int)) = 1"), "left_semi").drop("_place")
    exact = wanted.select(*(F.col(c).alias(f"_wanted_{c}") for c in on))
    return likely.join(exact, reduce(and_, (F.col(c).eqNullSafe(F.col(f"_wanted_{c}")) for c in on)), "left_semi")
