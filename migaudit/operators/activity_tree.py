"""Unrolling of pipeline activity trees.

A pipeline's activities nest through loops (``ForEach``, ``Until``),
conditions (``IfCondition``) and switches (``Switch``).  The tree is built
inside each pipeline's row with higher-order array functions: level ``k+1``
is the flattened children of level ``k``.  Every node therefore knows its
ancestors, its child count and the pipeline's node total without any join,
window or shuffle, and the work of one pipeline stays in one task however
many pipelines there are.

Node numbering: ``id`` is the 1-based sibling number under the parent and
``path`` the ids from level 1.  Top level and loop bodies keep array order;
an ``IfCondition`` lists its False branch before its True branch; a
``Switch`` orders its cases by value (case-insensitively, then exact text),
then case position, then activity position, and, when default branches are
followed, numbers ``defaultActivities`` after all cases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from migaudit.functions.json import jarray, jscalar, sub
from migaudit.functions.text import ci_order

KID_TYPE = T.StructType([
    T.StructField("branch", T.StringType()),
    T.StructField("expression_value", T.StringType()),
    T.StructField("expression_type", T.StringType()),
    T.StructField("jpath", T.StringType()),
    T.StructField("a", T.VariantType()),
])
ANCESTOR_TYPE = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("branch", T.StringType()),
    T.StructField("expression", T.StringType()),
    T.StructField("child_count", T.LongType()),
])

NO_KIDS = F.array().cast(T.ArrayType(KID_TYPE))


def _kid(branch, ev, et, jpath, a) -> Column:
    return F.named_struct(
        F.lit("branch"), (branch if isinstance(branch, Column) else F.lit(branch)).cast("string"),
        F.lit("expression_value"), (ev if isinstance(ev, Column) else F.lit(ev)).cast("string"),
        F.lit("expression_type"), (et if isinstance(et, Column) else F.lit(et)).cast("string"),
        F.lit("jpath"), jpath, F.lit("a"), a)


def _case_order(l: Column, r: Column) -> Column:
    by_value = ci_order(l["cv"], r["cv"])
    return F.when(by_value != 0, by_value).otherwise(
        F.when(l["ci"] < r["ci"], -1).when(l["ci"] > r["ci"], 1).otherwise(0))


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Inside higher-order functions Spark does not share repeated
    subexpressions, so a value used several times is bound through a
    one-element array instead of being recomputed at every use.
    """
    return F.get(F.transform(F.array(value), body), 0)


def children(a: Column, jpath: Column, all_branches: bool = False) -> Column:
    """The child activities of activity ``a`` in numbering order, as ``array<KID_TYPE>``."""
    bound = F.named_struct(F.lit("t"), F.lower(jscalar(a, "$.type")), F.lit("tp"), sub(a, "$.typeProperties"))
    return let(bound, lambda b: _children(b["t"], b["tp"], jpath, all_branches))


def _children(t: Column, tp: Column, jpath: Column, all_branches: bool) -> Column:
    base = F.concat(jpath, F.lit(".typeProperties"))

    def listed(path: str, branch, ev, et) -> Column:
        return F.transform(jarray(tp, f"$.{path}"), lambda x, j: _kid(
            branch, ev, et, F.concat(base, F.lit(f".{path}["), j.cast("string"), F.lit("]")), x))

    loop = listed("activities", None, None, None)
    ev, et = jscalar(tp, "$.expression.value"), jscalar(tp, "$.expression.type")
    condition = F.concat(listed("ifFalseActivities", "False", ev, et), listed("ifTrueActivities", "True", ev, et))
    on_v, on_t = jscalar(tp, "$.on.value"), jscalar(tp, "$.on.type")
    cases = F.transform(jarray(tp, "$.cases"), lambda c, i: F.named_struct(
        F.lit("cv"), jscalar(c, "$.value"), F.lit("ci"), i, F.lit("acts"), jarray(c, "$.activities")))
    ordered = F.array_sort(cases, _case_order)
    switch = F.flatten(F.transform(ordered, lambda c: F.transform(c["acts"], lambda x, j: _kid(
        c["cv"], on_v, on_t,
        F.concat(base, F.lit(".cases["), c["ci"].cast("string"), F.lit("].activities["), j.cast("string"),
                 F.lit("]")), x))))
    if all_branches:
        switch = F.concat(switch, listed("defaultActivities", "Default", on_v, on_t))
    out = (F.when(t == "foreach", loop)
           .when(t == "ifcondition", condition)
           .when(t == "switch", switch))
    if all_branches:
        out = out.when(t == "until", loop)
    return out.otherwise(NO_KIDS)


def _node(level: int, path: Column, idx: Column, kid: Column, parent: Column | None, all_branches: bool,
          last_level: bool) -> Column:
    a = kid["a"]
    if last_level:
        return _node_struct(level, path, idx, kid, parent, NO_KIDS, F.lit(0).cast("bigint"))
    return let(children(a, kid["jpath"], all_branches),
               lambda kids: _node_struct(level, path, idx, kid, parent, kids, F.size(kids).cast("bigint")))


def _node_struct(level: int, path: Column, idx: Column, kid: Column, parent: Column | None, kids: Column,
                 child_count: Column) -> Column:
    a = kid["a"]
    if parent is None:
        anc = F.array().cast(T.ArrayType(ANCESTOR_TYPE))
        parent_name = parent_type = F.lit(None).cast("string")
        parent_id = F.lit(None).cast("int")
    else:
        anc = F.concat(parent["anc"], F.array(F.named_struct(
            F.lit("id"), parent["id"], F.lit("name"), parent["name"], F.lit("type"), parent["type"],
            F.lit("branch"), parent["branch"], F.lit("expression"), parent["expression_value"],
            F.lit("child_count"), parent["child_count"])))
        parent_name, parent_type, parent_id = parent["name"], parent["type"], parent["id"]
    return F.named_struct(
        F.lit("level"), F.lit(level), F.lit("path"), path, F.lit("id"), (idx + 1).cast("int"),
        F.lit("name"), jscalar(a, "$.name"), F.lit("type"), jscalar(a, "$.type"),
        F.lit("branch"), kid["branch"], F.lit("expression_value"), kid["expression_value"],
        F.lit("expression_type"), kid["expression_type"],
        F.lit("jpath"), kid["jpath"], F.lit("a"), a,
        F.lit("child_count"), child_count, F.lit("kids"), kids,
        F.lit("parent_name"), parent_name, F.lit("parent_type"), parent_type, F.lit("parent_id"), parent_id.cast("int"),
        F.lit("anc"), anc)


def first_level(props: Column, all_branches: bool, last_level: bool) -> Column:
    """Level-1 nodes of a pipeline's ``properties``."""
    return F.transform(jarray(props, "$.activities"), lambda x, i: _node(
        1, F.array((i + 1).cast("int")), i,
        _kid(None, None, None, F.concat(F.lit("$.properties.activities["), i.cast("string"), F.lit("]")), x),
        None, all_branches, last_level))


def next_level(prev: Column, level: int, all_branches: bool, last_level: bool) -> Column:
    """Nodes of ``level`` built from the node array of the level above."""
    return F.flatten(F.transform(prev, lambda p: F.transform(p["kids"], lambda k, j: _node(
        level, F.concat(p["path"], F.array((j + 1).cast("int"))), j, k, p, all_branches, last_level))))


def with_tree(pipelines: DataFrame, props_col: str = "props", max_depth: int = 3,
              all_branches: bool = False) -> DataFrame:
    """Add ``nodes`` (every node of the tree, level by level) to each pipeline row.

    With a finite ``max_depth`` the tree stops there (children of the last
    level are not followed and count 0).  With ``max_depth=None`` descent
    continues until no node has children; each new level is checked and
    checkpointed, and nesting beyond 100 levels fails the job.
    """
    if max_depth is not None:
        levels = [first_level(F.col(props_col), all_branches, max_depth == 1)]
        df = pipelines.withColumn("_l1", levels[0])
        for level in range(2, max_depth + 1):
            df = df.withColumn(f"_l{level}", next_level(F.col(f"_l{level - 1}"), level, all_branches,
                                                        level == max_depth))
        names = [f"_l{k}" for k in range(1, max_depth + 1)]
    else:
        from migaudit.session import storage_root
        storage_root(pipelines.sparkSession)  # checkpoints go to the shared folder
        limit = 100
        df = pipelines.withColumn("_l1", first_level(F.col(props_col), all_branches, False)).checkpoint()
        names = ["_l1"]
        level = 1
        while True:
            more = df.select(F.max(F.aggregate(F.col(names[-1]), F.lit(0).cast("bigint"),
                                               lambda acc, n: acc + n["child_count"])).alias("m")).first()["m"]
            if not more:
                break
            level += 1
            if level > limit:
                raise RuntimeError(f"activity nesting deeper than {limit} levels")
            df = df.withColumn(f"_l{level}", next_level(F.col(names[-1]), level, all_branches, False)).checkpoint()
            names.append(f"_l{level}")
    nodes = F.concat(*[F.col(n) for n in names]) if len(names) > 1 else F.col(names[0])
    # The next level holds the children, so nodes need not carry them as well.
    return df.withColumn("nodes", F.transform(nodes, lambda n: n.dropFields("kids"))).drop(*names)

