"""Typed extraction from VARIANT values parsed from JSON documents.

A JSON path may hold a scalar, an object or an array, and several reports
need the difference: a field given either as a literal or as an expression
object ``{"value": ..., "type": "Expression"}``.  Spark's casts from VARIANT
to STRING return an object's JSON text, so every helper here tests the
value's type first (``schema_of_variant``) and only then extracts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

EMPTY_VARIANT_ARRAY = T.ArrayType(T.VariantType())


def sub(v: Column, path: str) -> Column:
    """The VARIANT at ``path`` (NULL when absent)."""
    return F.try_variant_get(v, path, "variant") if path != "$" else v


def vtype(v: Column) -> Column:
    """JSON type name of a VARIANT: object, array, string, number, boolean or null."""
    s = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(s.startswith("OBJECT"), F.lit("object"))
            .when(s.startswith("ARRAY"), F.lit("array"))
            .when(s == "STRING", F.lit("string"))
            .when(s == "BOOLEAN", F.lit("boolean"))
            .when(s == "VOID", F.lit("null"))
            .otherwise(F.lit("number")))


def _is_scalar(v: Column) -> Column:
    s = F.schema_of_variant(v)
    return ~s.startswith("OBJECT") & ~s.startswith("ARRAY") & (s != "VOID")


def jstring(v: Column, path: str = "$") -> Column:
    """The text at ``path`` only when it is a JSON string, else NULL."""
    x = sub(v, path)
    return F.when(F.schema_of_variant(x) == "STRING", F.try_variant_get(x, "$", "string"))


def jscalar(v: Column, path: str = "$") -> Column:
    """A scalar's text (strings as their text, numbers and booleans as JSON text); NULL otherwise."""
    x = sub(v, path)
    return F.when(_is_scalar(x), F.try_variant_get(x, "$", "string"))


def jint(v: Column, path: str = "$") -> Column:
    """A scalar read as an integer; NULL when absent or not a number."""
    return jscalar(v, path).try_cast("int")


def jbool(v: Column, path: str = "$") -> Column:
    """A scalar read as a boolean; NULL when absent or unreadable."""
    return jscalar(v, path).try_cast("boolean")


def jjson(v: Column, path: str = "$") -> Column:
    """JSON text of whatever is at ``path``; NULL when absent or JSON null."""
    x = sub(v, path)
    return F.when(x.isNotNull() & ~F.is_variant_null(x), F.to_json(x))


def jjson_nonempty(v: Column, path: str = "$") -> Column:
    """As :func:`jjson`, but NULL also for ``{}`` and ``[]``."""
    x = sub(v, path)
    s = F.schema_of_variant(x)
    empty_array = s.startswith("ARRAY") & (F.size(F.try_variant_get(x, "$", "array<variant>")) == 0)
    return F.when(x.isNotNull() & ~F.is_variant_null(x) & (s != "OBJECT<>") & ~empty_array, F.to_json(x))


def jtext(v: Column, path: str = "$") -> Column:
    """A string's own text, other values as JSON text, JSON null as NULL."""
    x = sub(v, path)
    s = F.schema_of_variant(x)
    return (F.when(s == "STRING", F.try_variant_get(x, "$", "string"))
            .when(x.isNotNull() & (s != "VOID"), F.to_json(x)))


def jexpr(v: Column, path: str) -> Column:
    """A literal string, or the ``.value`` string of an expression object."""
    return F.coalesce(jstring(v, path), jstring(v, f"{path}.value"))


def jarray(v: Column, path: str = "$") -> Column:
    """The array at ``path`` as ``array<variant>``, empty when absent or not an array."""
    return F.coalesce(F.try_variant_get(v, path, "array<variant>"), F.array().cast(EMPTY_VARIANT_ARRAY))


def jobject(v: Column, path: str = "$") -> Column:
    """The object at ``path`` as ``map<string,variant>`` (keys sorted), NULL when not an object."""
    return F.try_variant_get(v, path, "map<string,variant>")
