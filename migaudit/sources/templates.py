"""Intake of submitted factory template documents.

Each row of the input is one template export: ``template_id``,
``factory_name``, ``description``, ``json`` (the whole document) and
``submitted_at``.  The text is trimmed of space, tab, LF, FF and CR; it is
accepted when it is exactly one JSON object or array with nothing after it
and no object repeats a key.  Parsing happens once, into a VARIANT column,
and every inventory table is shredded from that column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from migaudit.functions.text import strip_wrapper
from migaudit.session import hold_few_documents

# Documents are written in row groups of about this many bytes, since a reader may hold a whole row group.
DOCUMENT_BLOCK = 4 * 1024 * 1024

JSON_BLANKS = " \t\n\f\r"
RESOURCE_TYPE_PREFIX = "Microsoft.DataFactory/factories/"
# Resource names are written as an expression over the factory name parameter.
NAME_PREFIX = "[concat(parameters('factoryName'), '/"
NAME_SUFFIX = "')]"


def trimmed_text(col: F.Column) -> F.Column:
    return F.btrim(col, F.lit(JSON_BLANKS))


def _computed(df: DataFrame, name: str, value: F.Column) -> DataFrame:
    """``df`` with one more column that is computed once, however many later filters and columns use it.

    The optimizer copies the expression of a plain column into each of them.
    """
    return df.select("*", F.inline(F.array(F.struct(value.alias(name)))))


def validate(templates: DataFrame, partitions: int | None = None) -> DataFrame:
    """Distinct templates with ``doc`` (VARIANT), ``is_valid``, ``error_message`` and ``json_length``.

    Trailing text is detected without a second parser: the document is parsed
    as an array that ends with a hash of the text, which the text itself cannot
    hold.  The hash is the second and last element only when the text is one
    complete JSON value.  Duplicate keys make the parse fail.

    Documents are distributed before copies are dropped: copies are found by
    sorting, and an input file can hold more documents than fit in memory.
    Spark merges small shuffled partitions, but documents can compress so well
    that few tasks would parse them all; ``partitions`` sets a fixed number.
    """
    hold_few_documents(templates.sparkSession)
    spread = templates.repartition(*([partitions] if partitions else []), "template_id")
    base = spread.dropDuplicates(["template_id"]).select(
        "template_id", "factory_name", "description", "submitted_at", trimmed_text(F.col("json")).alias("t"))
    marked = _computed(base, "marker", F.sha2("t", 256))
    parsed = _computed(marked, "probe", F.try_parse_json(F.concat(F.lit("["), "t", F.lit(',"'), "marker", F.lit('"]'))))
    t, probe, first = F.col("t"), F.col("probe"), F.substring("t", 1, 1)
    well_formed = (probe.isNotNull()
                   & F.coalesce(F.try_variant_get(probe, "$[1]", "string") == F.col("marker"), F.lit(False))
                   & F.try_variant_get(probe, "$[2]", "variant").isNull())
    is_valid = F.coalesce((F.length(t) > 0) & first.isin("{", "[") & well_formed, F.lit(False))
    reason = (F.when(t.isNull() | (F.length(t) == 0), F.lit("empty document"))
              .when(~first.isin("{", "["), F.lit("not a JSON object or array"))
              .when(F.try_parse_json(t).isNull(), F.lit("malformed JSON or a repeated key"))
              .otherwise(F.lit("text after the JSON value")))
    return parsed.select(
        "template_id", "factory_name", "description", "submitted_at",
        F.length(t).cast("bigint").alias("json_length"),
        F.when(is_valid, F.try_variant_get(probe, "$[0]", "variant")).alias("doc"),
        F.when(is_valid, t).alias("text"),
        is_valid.alias("is_valid"),
        F.when(~is_valid, reason).alias("error_message"))


def resource_kind(rtype: F.Column) -> F.Column:
    """The part of a resource's type after the factory prefix (in any case), else NULL."""
    return F.when(F.startswith(F.lower(rtype), F.lit(RESOURCE_TYPE_PREFIX.lower())),
                  F.substring(rtype, len(RESOURCE_TYPE_PREFIX) + 1, 1 << 30))


def resource_name(col: F.Column) -> F.Column:
    return strip_wrapper(col, NAME_PREFIX, NAME_SUFFIX)


def resources(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """One row per element of each document's top-level ``resources`` array.

    Columns: ``template_id, position, kind, type, name, api_version, r``
    (the resource as VARIANT) and ``root_params``, the document's parameters
    as ``array<struct<key, type, default_value>>`` (lower-cased keys) for the
    resource kinds that resolve ``[parameters('x')]`` references.  With
    ``with_text`` the resource's JSON text in document order is added as
    ``rtext`` (read from the document's ``text`` column).
    """
    from migaudit.functions.json import jscalar
    arr = F.try_variant_get("doc", "$.resources", "array<variant>")
    # Root parameters are read once per document (not carried as the whole document per resource).
    params = root_parameters(F.col("doc"))
    if with_text:
        texts = F.when(F.substring("text", 1, 1) == "{",
                       F.from_json("text", "struct<resources: array<string>>")["resources"])
        zipped = docs.select("template_id", params.alias("_params"), arr.alias("_rv"), texts.alias("_rt"))
        exploded = zipped.select("template_id", "_params",
                                 F.posexplode(F.arrays_zip("_rv", "_rt")).alias("position", "_e"))
        exploded = exploded.select("template_id", "_params", "position", F.col("_e._rv").alias("r"),
                                   F.col("_e._rt").alias("rtext"))
    else:
        exploded = docs.select("template_id", params.alias("_params"), F.posexplode(arr).alias("position", "r"))
    rtype = jscalar(F.col("r"), "$.type")
    kind = resource_kind(rtype)
    needs_params = F.lower(kind).isin("triggers", "globalparameters")
    extra = ["rtext"] if with_text else []
    return exploded.select(
        "template_id", F.col("position").cast("int"), kind.alias("kind"), rtype.alias("type"),
        resource_name(jscalar(F.col("r"), "$.name")).alias("name"),
        jscalar(F.col("r"), "$.apiVersion").alias("api_version"), "r",
        F.when(needs_params, F.col("_params")).alias("root_params"), *extra)


def root_parameters(doc: F.Column) -> F.Column:
    """A document's root parameters as ``array<struct<key, name, type, default_value>>``."""
    from migaudit.functions.json import jscalar
    params = F.try_variant_get(doc, "$.parameters", "map<string,variant>")
    return F.transform(F.map_entries(params), lambda e: F.named_struct(
        F.lit("key"), F.lower(e["key"]), F.lit("name"), e["key"],
        F.lit("type"), jscalar(e["value"], "$.type"),
        F.lit("default_value"), jscalar(e["value"], "$.defaultValue")))


def lookup_parameter(params: F.Column, name: F.Column) -> F.Column:
    """The entry of ``params`` (see :func:`root_parameters`) named ``name``, case-insensitively."""
    return F.get(F.filter(params, lambda p: p["key"] == F.lower(name)), 0)


PARAM_REFERENCE = r"^\[parameters\('(.*)'\)\]$"


def parameter_reference(text: F.Column) -> F.Column:
    """X when ``text`` is exactly ``[parameters('X')]``, else NULL."""
    return F.when(text.rlike(PARAM_REFERENCE), F.regexp_extract(text, PARAM_REFERENCE, 1))
