"""Physical-plan properties: no cartesian or nested-loop joins, no row-at-a-time Python, one scan per table."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F
from migaudit.streaming.postings_stream import stream_daily_compare


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_streamed_comparison_counts_source_rows_by_day_before_the_shuffle(spark, tmp_path):
    source = spark.range(1000).select(F.timestamp_seconds(F.col("id")).cast("timestamp_ntz").alias("load_date"))
    compared = stream_daily_compare(source, str(tmp_path / "daily"), ["load_date"])
    shuffles = re.findall(r"^Arguments: hashpartitioning", plan_text(compared), re.M)
    assert len(shuffles) == 2  # the source's days, then the days of both sides; no exact times
    assert [r["source_row_count"] for r in compared.collect()] == [1000]
