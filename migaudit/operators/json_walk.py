"""Walk of JSON documents held as text in a DataFrame column, through any depth.

Spark's built-in JSON functions read fixed paths; a walk to any depth that
keeps document order cannot be written with them in one pass.  The walk
therefore runs as a ``mapInArrow`` step: every document is walked once,
inside the task that holds its row, with an explicit stack, so there is one
distributed pass whatever the nesting depth and nothing goes through the
driver.  Only the members the caller asks for are emitted, in batches of
bounded size, so a task's memory does not grow with its number of documents.

Member rows carry: the caller's key columns, ``depth`` (nesting depth of the
container holding the member; the root container is 0), ``path`` (``$``
followed by ``.name`` and ``[index]`` steps), ``ord`` (member positions
along the path, for document order), ``key`` (NULL for array elements),
``idx`` (position in the container), ``vtype`` (object, array, string,
number, boolean, null), ``value`` (a string's own text, JSON null as NULL,
other values as their JSON text, numbers as written) and ``text`` (the
member's compact JSON text, members in document order).
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from migaudit.session import hold_few_documents

# The walker runs inside Python workers; ship this module's code with each
# task so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBER_FIELDS = [
    T.StructField("depth", T.IntegerType()),
    T.StructField("path", T.StringType()),
    T.StructField("ord", T.ArrayType(T.IntegerType())),
    T.StructField("key", T.StringType()),
    T.StructField("idx", T.IntegerType()),
    T.StructField("vtype", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("text", T.StringType()),
]


MEMBER_TYPES = [pa.int32(), pa.string(), pa.list_(pa.int32()), pa.string(), pa.int32(), pa.string(), pa.string(), pa.string()]

# Found members leave a task once their text reaches this many characters.
BATCH_CHARS = 1_000_000


class _Obj(list):
    """A JSON object as its (name, value) pairs in document order."""


class _Num(str):
    """A JSON number kept as written."""


def _load(text: str):
    return json.loads(text, object_pairs_hook=_Obj, parse_float=_Num, parse_int=_Num, parse_constant=_Num)


def _vtype(v) -> str:
    if isinstance(v, _Obj):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, _Num):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    return "null"


# One encoder for all strings: json.dumps makes a new one each time it is called with options.
_quoted = json.JSONEncoder(ensure_ascii=False).encode


def _dump(v) -> str:
    """Compact JSON text of a loaded value, without recursion."""
    out: list[str] = []
    stack = [("v", v)]
    while stack:
        kind, item = stack.pop()
        if kind == "s":
            out.append(item)
            continue
        if isinstance(item, _Obj):
            stack.append(("s", "}"))
            for i in range(len(item) - 1, -1, -1):
                stack.append(("v", item[i][1]))
                stack.append(("s", ("," if i else "") + _quoted(item[i][0]) + ":"))
            out.append("{")
        elif isinstance(item, list):
            stack.append(("s", "]"))
            for i in range(len(item) - 1, -1, -1):
                stack.append(("v", item[i]))
                if i:
                    stack.append(("s", ","))
            out.append("[")
        elif isinstance(item, _Num):
            out.append(str(item))
        elif isinstance(item, str):
            out.append(_quoted(item))
        elif item is True:
            out.append("true")
        elif item is False:
            out.append("false")
        else:
            out.append("null")
    return "".join(out)


def _encodable(text: str | None) -> str | None:
    """``text`` with halves of surrogate pairs, which UTF-8 cannot hold, as ``?`` like Spark's JSON functions."""
    return text if text is None or text.isascii() else text.encode("utf-8", "replace").decode()


def walk_document(text: str, *, member: str | None, top_level: bool, descend_arrays: bool, max_depth: int | None, key: str | None,
                  vtypes: frozenset | None, exclude_vtypes: frozenset | None):
    """Yield ``(depth, path, ord, key, idx, vtype, value, text)`` for the selected members of one document."""
    root = _load(text)
    if member is not None:
        root = dict(root).get(member) if isinstance(root, _Obj) else None
        if not isinstance(root, _Obj if not descend_arrays else list):
            return
    if not isinstance(root, list):  # bare scalars have no members
        return
    stack = [(root, "$", [], 0)]
    while stack:
        node, path, ord_, depth = stack.pop()
        if max_depth is not None and depth > max_depth:
            raise ValueError(f"JSON nesting deeper than {max_depth} levels")
        is_obj = isinstance(node, _Obj)
        for idx, item in enumerate(node):
            name, val = item if is_obj else (None, item)
            vt = _vtype(val)
            child_path = f"{path}.{name}" if is_obj else f"{path}[{idx}]"
            child_ord = ord_ + [idx]
            selected = ((key is None or name == key) and (vtypes is None or vt in vtypes)
                        and (exclude_vtypes is None or vt not in exclude_vtypes))
            if selected:
                member_text = _encodable(_dump(val))
                value = None if vt == "null" else (_encodable(str(val)) if vt == "string" else member_text)
                yield depth, _encodable(child_path), child_ord, _encodable(name), idx, vt, value, member_text
            if not top_level and (vt == "object" or (vt == "array" and descend_arrays)):
                stack.append((val, child_path, child_ord, depth + 1))


def walk_batches(batches: Iterable[pa.RecordBatch], names: Sequence[str], options: dict) -> Iterator[pa.RecordBatch]:
    """The selected members of the documents in each batch's last column, after the batch's other columns."""
    for batch in batches:
        keys = batch.columns[:-1]
        rows: list[int] = []
        members: list[tuple] = []
        chars = 0

        def found() -> pa.RecordBatch:
            at = pa.array(rows, pa.int64())
            columns = [pa.array(values, kind) for values, kind in zip(zip(*members), MEMBER_TYPES)]
            return pa.RecordBatch.from_arrays([k.take(at) for k in keys] + columns, list(names))

        for row, text in enumerate(batch.columns[-1]):
            if not text.is_valid:
                continue
            for member in walk_document(text.as_py(), **options):
                rows.append(row)
                members.append(member)
                chars += len(member[1]) + len(member[6] or "") + len(member[7])
                if chars >= BATCH_CHARS:
                    yield found()
                    rows, members, chars = [], [], 0
        if members:
            yield found()


def walk(df: DataFrame, keys: Sequence[str], text_col: str, *, descend_arrays: bool = True,
         max_depth: int | None = None, key: str | None = None, vtypes: Sequence[str] | None = None,
         exclude_vtypes: Sequence[str] | None = None, member: str | None = None,
         top_level: bool = False) -> DataFrame:
    """Selected members of the JSON document in ``text_col`` of every row, at every depth.

    Members are selected by name (``key``) and JSON type (``vtypes`` /
    ``exclude_vtypes``).  ``descend_arrays=False`` walks objects only (arrays
    are then leaves).  With ``member`` the walk covers the object (or array, if
    those are walked) under that name of the document only, if there is one;
    ``top_level`` keeps it to the members of its root.  Nesting beyond ``max_depth``, if
    given, and text that is not JSON fail the job.
    """
    keys = list(keys)
    in_schema = df.select(*keys).schema
    out_schema = T.StructType(list(in_schema.fields) + MEMBER_FIELDS)
    options = dict(member=member, top_level=top_level, descend_arrays=descend_arrays, max_depth=max_depth, key=key,
                   vtypes=frozenset(vtypes) if vtypes else None,
                   exclude_vtypes=frozenset(exclude_vtypes) if exclude_vtypes else None)
    names = out_schema.names

    def run(batches):
        return walk_batches(batches, names, options)

    hold_few_documents(df.sparkSession)
    return df.select(*keys, df[text_col].alias("_text")).mapInArrow(run, out_schema)
