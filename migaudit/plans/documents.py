"""Whole-document views of templates: resources, flattened attributes and key search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from migaudit.operators.json_walk import walk
from migaudit.operators.pivot import attribute_pivot
from migaudit.plans.inventory import TemplateSet
from migaudit.sources.templates import resource_kind, resource_name


def flatten_leaves(df: DataFrame, keys: Sequence[str], text_col: str, max_depth: int | None = None,
                   member: str | None = None) -> DataFrame:
    """``(keys, path, value)`` for each leaf of the JSON object in ``text_col``, or its ``member``, descending objects only.

    Arrays are leaves (JSON text), JSON null gives NULL, empty objects give
    no row; ``path`` joins member names with '.'.
    """
    keys = list(keys)
    leaves = walk(df, keys, text_col, descend_arrays=False, max_depth=max_depth, exclude_vtypes=["object"],
                  member=member)
    return leaves.select(*keys, F.substring(F.col("path"), 3, 1 << 30).alias("path"), "value")


def resource_leaf_paths(ts: TemplateSet) -> DataFrame:
    # Resources are cut out of the document's own text, so numbers stay as they were written.
    found = walk(ts.docs.select("template_id", "text"), ["template_id"], "text", member="resources", top_level=True)
    resources = found.select(
        "template_id", F.col("idx").alias("position"), resource_kind(F.get_json_object("text", "$.type")).alias("kind"),
        resource_name(F.get_json_object("text", "$.name")).alias("name"), "text")
    return flatten_leaves(resources.where(F.col("text").startswith("{")), ["template_id", "position", "kind", "name"], "text",
                          max_depth=100, member="properties")


def attribute_pivot_report(ts: TemplateSet) -> DataFrame:
    """Linked services with one column per attribute path of their properties."""
    services = ts.resources_with_text.filter(F.lower("kind") == "linkedservices")
    return attribute_pivot(flatten_leaves(services, ["template_id", "name"], "rtext", member="properties"),
                           ["template_id", "name"])


def template_key_search(ts: TemplateSet, key: str = "referenceName", max_depth: int = 500) -> DataFrame:
    """Every member named ``key`` (case-sensitive) at any depth, through objects and arrays."""
    found = walk(ts.docs.select("template_id", "text"), ["template_id"], "text", descend_arrays=True,
                 max_depth=max_depth, key=key)
    return found.select("template_id", "path", "value", F.col("vtype").alias("value_type"), "depth")


# --------------------------------------------------------------------------- jobs


def template_resources_job(spark, root: str) -> DataFrame:
    from migaudit.plans.inventory import template_resources
    return template_resources(TemplateSet.read(spark, root))


def resource_leaf_paths_job(spark, root: str) -> DataFrame:
    return resource_leaf_paths(TemplateSet.read(spark, root))


def attribute_pivot_job(spark, root: str) -> DataFrame:
    return attribute_pivot_report(TemplateSet.read(spark, root))


def template_key_search_job(spark, root: str) -> DataFrame:
    return template_key_search(TemplateSet.read(spark, root))
