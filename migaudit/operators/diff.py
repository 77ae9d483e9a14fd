"""Key checks and cell-by-cell table differences."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from migaudit.functions.text import fold
from migaudit.operators.rows import row_hashes

DIFF_SCHEMA_COLUMNS = ("diff_type", "column_name", "left_value", "right_value")


def key_check(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by two or more rows, and the NULL key if any row has one.

    Returns ``keys, row_count, distinct_rows``: the number of rows holding the
    value and how many distinct full rows are among them (1 means exact
    repeats only).  Only the keys and two hashes of each row are shuffled.
    """
    keys = list(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    per_row = df.select(*keys, row_hashes(df.columns)).groupBy(*keys, "_h0", "_h1").agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy(*keys).agg(F.sum("_n").cast("bigint").alias("row_count"),
                                      F.count(F.lit(1)).cast("bigint").alias("distinct_rows")).filter(
        (F.col("row_count") >= 2) | any_null)


def render(col: Column, dtype: T.DataType) -> Column:
    """Text form of a value for diffs: decimals plain, ISO dates, microsecond timestamps."""
    if isinstance(dtype, T.StringType):
        return col
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType, T.VariantType)):
        return F.to_json(col)
    return col.cast("string")


# Text of this length or more is long: it is compared by its digest, which has this length too.
LONG_TEXT = 64


def is_long(text: Column) -> Column:
    """Whether a text is long, or the digest of one."""
    return F.length(fold(text)) >= LONG_TEXT


def text_digest(text: Column) -> Column:
    """Short text as it is; for long text, a digest of its comparison form followed by one of the exact text."""
    return F.when(is_long(text), F.concat(F.md5(fold(text)), F.md5(text))).otherwise(text)


def folded_digest(digest: Column) -> Column:
    """The comparison form of a text, or of what :func:`text_digest` made of it."""
    return F.when(is_long(digest), F.substring(digest, 1, LONG_TEXT // 2)).otherwise(fold(digest))


def differs(left: Column, right: Column, exact: bool = False, form: Callable[[Column], Column] = fold) -> Column:
    """True when two text values differ; NULL against non-NULL differs, NULL against NULL not.

    Exactly equal values are settled by the cheap null-safe equality first;
    only the rest are compared in folded form (or another ``form``).
    """
    if exact:
        return ~left.eqNullSafe(right)
    return ~left.eqNullSafe(right) & (
        (left.isNull() != right.isNull()) | (left.isNotNull() & (form(left) != form(right))))


def cell_differs(left: Column, right: Column, ltype: T.DataType, rtype: T.DataType, exact: bool,
                 form: Callable[[Column], Column] = fold) -> Column:
    """Whether two cells differ as text, tested on the typed values where their text form is one-to-one."""
    plain = (T.DateType, T.TimestampType, T.TimestampNTZType, T.DecimalType, T.IntegralType, T.BooleanType)
    if type(ltype) is type(rtype) and ltype == rtype and isinstance(ltype, plain):
        return ~left.eqNullSafe(right)
    return differs(render(left, ltype), render(right, rtype), exact, form)


def table_diff(left: DataFrame, right: DataFrame, keys: Sequence[str], exact: bool = False,
               key_output: str = "columns", group_keys: Sequence[str] = (), null_keys: bool = True,
               form: Callable[[Column], Column] = fold) -> DataFrame:
    """Cell-by-cell difference of two tables paired on ``keys`` (NULL keys match).

    One row per pair and differing non-key column present on both sides:
    ``diff_type`` is L_MISS when the key has no left row, R_MISS when it has no
    right row, else COL_DIFF.  A one-sided row with no differing column (all
    NULL, or a key-only table) gives one row with NULL ``column_name``.
    Comparison is on the text form, ignoring case and trailing blanks unless
    ``exact``.  With ``key_output='json'`` the keys are returned as one JSON
    object column ``key`` instead of separate columns.  ``group_keys`` are
    further join keys (for example a pair of snapshot ids) returned as plain
    columns in front and never compared.  Without ``null_keys`` a NULL key
    matches nothing, and tables partitioned by the keys are not shuffled again.
    ``form`` gives the comparison form of text.
    """
    group_keys = list(group_keys)
    json_keys = list(keys)
    keys = group_keys + json_keys
    lkeys = {k.lower() for k in keys}
    rtypes = {f.name.lower(): f for f in right.schema.fields}
    compared = [f for f in left.schema.fields if f.name.lower() not in lkeys and f.name.lower() in rtypes]

    lsel = [F.col(k).alias(f"_lk{i}") for i, k in enumerate(keys)]
    lsel += [F.col(f.name).alias(f"_lv{i}") for i, f in enumerate(compared)]
    rsel = [F.col(k).alias(f"_rk{i}") for i, k in enumerate(keys)]
    rsel += [F.col(rtypes[f.name.lower()].name).alias(f"_rv{i}") for i, f in enumerate(compared)]
    lhs = left.select(*lsel, F.lit(True).alias("_lp"))
    rhs = right.select(*rsel, F.lit(True).alias("_rp"))
    cond = None
    for i in range(len(keys)):
        lkey, rkey = F.col(f"_lk{i}"), F.col(f"_rk{i}")
        c = lkey.eqNullSafe(rkey) if null_keys else lkey == rkey
        cond = c if cond is None else cond & c
    joined = lhs.join(rhs, cond, "full")

    cells = []
    for i, f in enumerate(compared):
        ltype, rtype = f.dataType, rtypes[f.name.lower()].dataType
        lraw, rraw = F.col(f"_lv{i}"), F.col(f"_rv{i}")
        d = cell_differs(lraw, rraw, ltype, rtype, exact, form)
        # Text forms are built only for the cells that differ.
        cells.append(F.named_struct(F.lit("column_name"), F.lit(f.name), F.lit("left_value"),
                                    F.when(d, render(lraw, ltype)), F.lit("right_value"),
                                    F.when(d, render(rraw, rtype)), F.lit("d"), d))
    empty_cell = F.named_struct(F.lit("column_name"), F.lit(None).cast("string"),
                          F.lit("left_value"), F.lit(None).cast("string"),
                          F.lit("right_value"), F.lit(None).cast("string"),
                          F.lit("d"), F.lit(True))
    one_sided = F.col("_lp").isNull() | F.col("_rp").isNull()
    if cells:
        changed = F.filter(F.array(*cells), lambda x: x["d"])
        changed = F.when(one_sided & (F.size(changed) == 0), F.array(empty_cell)).otherwise(changed)
    else:
        changed = F.when(one_sided, F.array(empty_cell)).otherwise(F.array().cast(
            T.ArrayType(T.StructType([T.StructField("column_name", T.StringType()),
                                      T.StructField("left_value", T.StringType()),
                                      T.StructField("right_value", T.StringType()),
                                      T.StructField("d", T.BooleanType())]))))
    diff_type = (F.when(F.col("_lp").isNull(), F.lit("L_MISS"))
                 .when(F.col("_rp").isNull(), F.lit("R_MISS"))
                 .otherwise(F.lit("COL_DIFF")))
    key_cols = [F.coalesce(F.col(f"_lk{i}"), F.col(f"_rk{i}")).alias(k) for i, k in enumerate(keys)]
    if key_output == "json":
        key_types = {f.name: f.dataType for f in left.schema.fields}
        n = len(group_keys)
        key_cols = key_cols[:n] + [F.to_json(F.struct(*[
            render(F.coalesce(F.col(f"_lk{i + n}"), F.col(f"_rk{i + n}")), key_types[k]).alias(k)
            for i, k in enumerate(json_keys)]), {"ignoreNullFields": "false"}).alias("key")]
    exploded = joined.select(*key_cols, diff_type.alias("diff_type"), F.explode(changed).alias("_c"))
    key_names = group_keys + ["key"] if key_output == "json" else keys
    return exploded.select(*key_names, "diff_type", F.col("_c.column_name").alias("column_name"),
                           F.col("_c.left_value").alias("left_value"),
                           F.col("_c.right_value").alias("right_value"))
