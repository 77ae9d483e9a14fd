"""Date columns whose times the migration moved, as a mistake with time zones does."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from migaudit.functions.text import fold
from migaudit.plans.reconcile import profile_normalize

# Hours that are correlated in one go: about seven years.
SPAN = 1 << 16
_NAMES = ("source_schema", "source_table", "source_column", "target_catalog", "target_schema", "target_table",
          "target_column")
_COUNTS = ("shift_hours", "pair_count", "unshifted_pair_count")

Profile = tuple[np.ndarray, np.ndarray]


def _spectra(profile: Profile) -> dict[int, np.ndarray]:
    """The Fourier transform of each span of a profile that has rows."""
    hours, rows = profile
    spectra = {}
    for span in np.unique(hours // SPAN).tolist():
        inside = hours // SPAN == span
        dense = np.zeros(2 * SPAN)
        dense[hours[inside] % SPAN] = rows[inside]
        spectra[span] = np.fft.rfft(dense)
    return spectra


def pairs_apart(source: Profile, target: Profile, shift: int) -> int:
    """The number of pairs of a source and a target row that are ``shift`` hours apart."""
    _, a, b = np.intersect1d(source[0] + shift, target[0], assume_unique=True, return_indices=True)
    return sum(int(x) * int(y) for x, y in zip(source[1][a], target[1][b], strict=True))


def best_shift(source: Profile, target: Profile) -> int:
    """The shift in hours that most pairs of a source and a target row have.

    Each side is given by its distinct hours and their numbers of rows.  The pairs of all shifts are counted at once by
    correlating spans of the profiles, so far-off dates cost only the spans in which they lie.  Ties go to the
    smallest shift, then to the positive one.
    """
    counts: defaultdict[int, np.ndarray] = defaultdict(lambda: np.zeros(SPAN))
    targets = _spectra(target)
    for i, one in _spectra(source).items():
        for j, other in targets.items():
            found = np.fft.irfft(other * one.conj())
            counts[j - i] += found[:SPAN]
            counts[j - i - 1] += found[SPAN:]
    # Counts are whole numbers, so an error below a quarter leaves no doubt; larger ones are settled by counting again.
    error = 1e-14 * np.linalg.norm(source[1].astype(float)) * np.linalg.norm(target[1].astype(float)) * len(targets)
    highest = max(c.max() for c in counts.values())
    shifts = [block * SPAN + k for block, c in counts.items()
              for k in np.flatnonzero(c >= highest - 2 * error - 0.5).tolist()]
    shifts.sort(key=lambda s: (abs(s), -s))
    return shifts[0] if error < 0.25 else max(shifts, key=lambda s: pairs_apart(source, target, s))


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for row in zip(*(batch.column(c) for c in ("source_hours", "source_rows", "target_hours", "target_rows")), strict=True):
            hours, rows, other_hours, other_rows = (x.values.to_numpy() for x in row)
            source, target = (hours, rows), (other_hours, other_rows)
            shift = best_shift(source, target)
            found.append((shift, pairs_apart(source, target, shift), pairs_apart(source, target, 0)))
        counts = [pa.array([f[i] for f in found], pa.int32() if i == 0 else pa.int64()) for i in range(3)]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in _NAMES), *counts], [*_NAMES, *_COUNTS])


def profile_time_shifts(source_profile: DataFrame, target_profile: DataFrame) -> DataFrame:
    """For every column with rows on both sides, by how many hours most of its times moved.

    The exported profiles are cleaned first.  Columns pair by table and column name, whatever the schema, ignoring
    case and trailing blanks.  ``pair_count`` is the number of row pairs with the shift found,
    ``unshifted_pair_count`` that without a shift.  NULL dates do not count.

    A profile has one entry for each hour with rows, so what a task gets for one column is bounded by the calendar.
    """
    hour = F.floor(F.unix_seconds(F.col("column_value").cast("timestamp")) / 3600)
    hourly = profile_normalize(source_profile, target_profile).where("column_value is not null and row_count > 0").groupBy(
        "side", "table_catalog", "table_schema", "table_name", "column_name", hour.alias("hour")).agg(
        F.sum("row_count").alias("rows"))
    columns = hourly.groupBy("side", "table_catalog", "table_schema", "table_name", "column_name").agg(
        F.sort_array(F.collect_list(F.struct("hour", "rows"))).alias("profile"))

    def side(name: str) -> DataFrame:
        return columns.where(F.col("side") == name).select(
            fold("table_name").alias("of_table"), fold("column_name").alias("of_column"),
            F.col("table_catalog").alias(f"{name}_catalog"), F.col("table_schema").alias(f"{name}_schema"),
            F.col("table_name").alias(f"{name}_table"), F.col("column_name").alias(f"{name}_column"),
            F.col("profile.hour").alias(f"{name}_hours"), F.col("profile.rows").alias(f"{name}_rows"))

    pairs = side("source").join(side("target"), ["of_table", "of_column"]).select(
        *_NAMES, "source_hours", "source_rows", "target_hours", "target_rows")
    return pairs.mapInArrow(_compared, ", ".join([*(f"{n} string" for n in _NAMES), "shift_hours int", "pair_count bigint",
                                                  "unshifted_pair_count bigint"]))
