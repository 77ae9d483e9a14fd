"""Plain-Python statements of template rules, used to check the Spark jobs row for row."""

from __future__ import annotations

import json
import re
from collections import Counter

PREFIX = "Microsoft.DataFactory/factories/"
BLANKS = " \t\n\f\r"


def _no_dup_pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def parse(text):
    """The document when valid (one object or array, nothing after it, no repeated key), else None."""
    if text is None:
        return None
    t = text.strip(BLANKS)
    if not t or t[0] not in "{[":
        return None
    try:
        return json.loads(t, object_pairs_hook=_no_dup_pairs)
    except ValueError:
        return None


def accepted(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r["template_id"], r)
    return {tid: d for tid, r in seen.items() if (d := parse(r["json"])) is not None}


def strip(name, prefix, suffix):
    if name is None:
        return None
    if name.startswith(prefix):
        name = name[len(prefix):]
    if name.endswith(suffix):
        name = name[: -len(suffix)]
    return name


def res_name(r):
    return strip(r.get("name"), "[concat(parameters('factoryName'), '/", "')]")


def resources(docs):
    for tid, d in docs.items():
        if isinstance(d, dict) and isinstance(d.get("resources"), list):
            for pos, r in enumerate(d["resources"]):
                t = r.get("type")
                kind = t[len(PREFIX):] if isinstance(t, str) and t.lower().startswith(PREFIX.lower()) else None
                yield tid, pos, kind, r


def scalar(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float, str)):
        return str(v)
    return None


def children(a, full):
    t = (a.get("type") or "").lower()
    tp = a.get("typeProperties") or {}
    out = []
    if t == "foreach" or (full and t == "until"):
        out = [(None, None, None, x) for x in tp.get("activities") or []]
    elif t == "ifcondition":
        e = tp.get("expression") or {}
        ev, et = scalar(e.get("value")), scalar(e.get("type"))
        out = [("False", ev, et, x) for x in tp.get("ifFalseActivities") or []]
        out += [("True", ev, et, x) for x in tp.get("ifTrueActivities") or []]
    elif t == "switch":
        on = tp.get("on") or {}
        ov, ot = scalar(on.get("value")), scalar(on.get("type"))
        cases = list(enumerate(tp.get("cases") or []))
        cases.sort(key=lambda c: ((scalar(c[1].get("value")) or "").lower(), scalar(c[1].get("value")) or "", c[0]))
        for _, c in cases:
            out += [(scalar(c.get("value")), ov, ot, x) for x in c.get("activities") or []]
        if full:
            out += [("Default", ov, ot, x) for x in tp.get("defaultActivities") or []]
    return out


def tree(docs, max_level=3, full=False):
    """Rows (template_id, pipeline, level, path, id, name, type, branch, expression_value, expression_type)."""
    for tid, _, kind, r in resources(docs):
        if (kind or "").lower() != "pipelines":
            continue
        props = r.get("properties") or {}
        frontier = [((i + 1,), 1, (None, None, None, a)) for i, a in enumerate(props.get("activities") or [])]
        while frontier:
            nxt = []
            for path, level, (branch, ev, et, a) in frontier:
                yield (tid, res_name(r), level, path, path[-1], scalar(a.get("name")), scalar(a.get("type")),
                       branch, ev, et)
                if max_level is None or level < max_level:
                    nxt += [(path + (j + 1,), level + 1, k) for j, k in enumerate(children(a, full))]
            frontier = nxt


def key_search(docs, key="referenceName"):
    def kind_of(v):
        if isinstance(v, dict):
            return "object"
        if isinstance(v, list):
            return "array"
        if isinstance(v, bool):
            return "boolean"
        if isinstance(v, str):
            return "string"
        if v is None:
            return "null"
        return "number"

    for tid, d in docs.items():
        stack = [(d, "$", 0)]
        while stack:
            node, path, depth = stack.pop()
            items = node.items() if isinstance(node, dict) else enumerate(node)
            for k, v in items:
                p = f"{path}.{k}" if isinstance(node, dict) else f"{path}[{k}]"
                if isinstance(node, dict) and k == key:
                    yield tid, p, kind_of(v), depth
                if isinstance(v, (dict, list)):
                    stack.append((v, p, depth + 1))


def dependency_rows(docs, kind):
    pat = re.compile(r"^\[concat\(variables\('factoryId'\), '/(.*)'\)\]$")
    for tid, _, k, r in resources(docs):
        if (k or "").lower() != kind.lower():
            continue
        for e in r.get("dependsOn") or []:
            m = pat.match(e)
            body = m.group(1) if m else e
            parts = body.split("/")
            yield tid, res_name(r), parts[0], parts[1] if len(parts) > 1 else ""


def of_kind(docs, kind):
    for tid, pos, k, r in resources(docs):
        if (k or "").lower() == kind.lower():
            yield tid, r


def iso_local(text):
    from datetime import datetime
    if not isinstance(text, str):
        return None
    try:
        return datetime.fromisoformat(text[:-1] if text.endswith("Z") else text)
    except ValueError:
        return None


def triggers_detailed(docs):
    for tid, r in of_kind(docs, "triggers"):
        p = r.get("properties") or {}
        rec = (p.get("typeProperties") or {}).get("recurrence") or {}
        pls = p.get("pipelines") if isinstance(p.get("pipelines"), list) else []
        base = (scalar(p.get("type")), scalar(p.get("runtimeState")) or "", scalar(rec.get("frequency")),
                scalar(rec.get("interval")), iso_local(rec.get("startTime")), scalar(rec.get("timeZone")))
        entries = list(enumerate(pls)) or [(0, None)]
        for seq, pl in entries:
            ref = (pl or {}).get("pipelineReference") or {}
            name = scalar(ref.get("referenceName")) if pl is not None else None
            ptype = (scalar(ref.get("type")) or "") if pl is not None else ""
            yield (tid, res_name(r), seq, name, ptype) + base


def trigger_times(docs):
    for tid, r in of_kind(docs, "triggers"):
        sched = ((((r.get("properties") or {}).get("typeProperties") or {}).get("recurrence") or {})
                 .get("schedule") or {})
        hours, minutes = sched.get("hours"), sched.get("minutes")
        if not isinstance(hours, list) or not isinstance(minutes, list):
            continue
        times = sorted((f"{h:02d}:{m:02d}:00", i, j) for i, h in enumerate(hours) for j, m in enumerate(minutes))
        for n, (t, _, _) in enumerate(times, start=1):
            yield tid, res_name(r), n, t, len(times)


def _expr(v):
    if isinstance(v, str):
        return v
    if isinstance(v, dict) and isinstance(v.get("value"), str):
        return v["value"]
    return None


def _str(v):
    return v if isinstance(v, str) else None


def datasets(docs):
    for tid, r in of_kind(docs, "datasets"):
        p = r.get("properties") or {}
        tp = p.get("typeProperties") or {}
        loc = tp.get("location") or {}
        yield (tid, res_name(r), scalar(p.get("type")) or "",
               scalar((p.get("linkedServiceName") or {}).get("referenceName")) or "",
               scalar((p.get("folder") or {}).get("name")), scalar(p.get("description")),
               _expr(tp.get("table")), _expr(tp.get("schema")),
               _str(loc.get("container")) or _str(loc.get("fileSystem")), _str(loc.get("folderPath")),
               _str(loc.get("fileName")))


def integration_runtimes(docs):
    out = set()
    for tid, r in of_kind(docs, "integrationRuntimes"):
        rtype = scalar((r.get("properties") or {}).get("type"))
        deps = r.get("dependsOn") or []
        if not deps:
            out.add((tid, res_name(r), rtype, None, None))
        for e in deps:
            body = strip(e, "[concat(variables('factoryId'), '/", "')]")
            parts = body.split("/")
            out.add((tid, res_name(r), rtype, parts[0], parts[1] if len(parts) > 1 else None))
    return out


def workflow_parameters(docs):
    for tid, r in of_kind(docs, "pipelines"):
        params = (r.get("properties") or {}).get("parameters") or {}
        with_value = sum(1 for p in params.values() if scalar((p or {}).get("defaultValue")) is not None)
        for name, p in params.items():
            p = p or {}
            yield (tid, res_name(r), name, scalar(p.get("type")), scalar(p.get("defaultValue")), len(params),
                   with_value)


def tree_nodes(docs, max_level=3):
    """(template_id, pipeline, path, name, type, activity) for every node of the three-level tree."""
    for tid, r in of_kind(docs, "pipelines"):
        props = r.get("properties") or {}
        frontier = [((i + 1,), a) for i, a in enumerate(props.get("activities") or [])]
        while frontier:
            nxt = []
            for path, a in frontier:
                yield tid, res_name(r), path, scalar(a.get("name")), scalar(a.get("type")), a
                if len(path) < max_level:
                    nxt += [(path + (j + 1,), k[3]) for j, k in enumerate(children(a, False))]
            frontier = nxt


def sql_queries(docs):
    per_pipe = {}
    for tid, pipe, path, name, atype, a in tree_nodes(docs):
        tp = a.get("typeProperties") or {}
        rq = (tp.get("source") or {}).get("sqlReaderQuery")
        found = []
        if isinstance(rq, str):
            found.append((0, 0, rq, None))
        elif isinstance(rq, dict) and isinstance(rq.get("value"), str):
            found.append((0, 0, rq["value"], scalar(rq.get("type"))))
        for k, sc in enumerate(tp.get("scripts") or []):
            text = (sc or {}).get("text")
            if isinstance(text, str):
                found.append((1, k, text, None))
            elif isinstance(text, dict) and isinstance(text.get("value"), str):
                found.append((1, k, text["value"], scalar(text.get("type"))))
        for src, k, q, qt in found:
            per_pipe.setdefault((tid, pipe), []).append(((path[-1], name or "", path, src, k), name, atype, q, qt))
    for (tid, pipe), items in per_pipe.items():
        for n, (_, name, atype, q, qt) in enumerate(sorted(items, key=lambda x: x[0]), start=1):
            yield tid, pipe, name, atype, n, q, qt


def all_activities(docs):
    """(template_id, pipeline, activity_id, name, type, level), numbered by depth then document order."""
    for tid, r in of_kind(docs, "pipelines"):
        found = []

        def visit(node, depth):
            items = node.items() if isinstance(node, dict) else enumerate(node)
            for k, v in items:
                if isinstance(node, dict) and k == "activities" and isinstance(v, list):
                    found.extend((depth, el) for el in v)
                if isinstance(v, (dict, list)):
                    visit(v, depth + 1)

        visit(r, 0)
        ordered = sorted(range(len(found)), key=lambda i: (found[i][0], i))
        for n, i in enumerate(ordered, start=1):
            depth, el = found[i]
            el = el if isinstance(el, dict) else {}
            yield tid, res_name(r), n, scalar(el.get("name")) or "", scalar(el.get("type")), depth


def global_parameters(docs):
    for tid, r in of_kind(docs, "globalparameters"):
        d = docs[tid]
        roots = {k.lower(): v for k, v in (d.get("parameters") or {}).items()}
        for name, m in ((r.get("properties") or {}).items()):
            m = m if isinstance(m, dict) else {}
            v = m.get("value")
            ref = re.match(r"^\[parameters\('(.*)'\)\]$", v) if isinstance(v, str) else None
            if ref:
                p = roots.get(ref.group(1).lower())
                value = scalar((p or {}).get("defaultValue")) if isinstance(p, dict) else None
            else:
                value = scalar(v)
            yield tid, name, scalar(m.get("type")), value


def tree_full_nodes(docs, max_level=3):
    """Every node with its ancestors: (template_id, pipeline, path, chain) where chain lists node dicts."""
    for tid, r in of_kind(docs, "pipelines"):
        props = r.get("properties") or {}
        frontier = [((i + 1,), [(None, None, None, a)]) for i, a in enumerate(props.get("activities") or [])]
        while frontier:
            nxt = []
            for path, chain in frontier:
                kids = children(chain[-1][3], False) if len(path) < max_level else []
                yield tid, res_name(r), path, chain, len(kids)
                nxt += [(path + (j + 1,), chain + [k]) for j, k in enumerate(kids)]
            frontier = nxt


def activity_paths(docs):
    nodes = list(tree_full_nodes(docs))
    counts = {(t, p, path): n for t, p, path, _, n in nodes}
    totals = {}
    for t, p, *_ in nodes:
        totals[(t, p)] = totals.get((t, p), 0) + 1
    for t, p, path, chain, n in nodes:
        if n:
            continue
        row = [t, p]
        for k in range(3):
            if k < len(path):
                branch, ev, _, a = chain[k]
                row += [path[k], scalar(a.get("name")), scalar(a.get("type"))]
                if k:
                    row += [branch, ev]
            else:
                row += [0, None, None] + ([None, None] if k else [])
        row += [counts[(t, p, path[:1])], counts.get((t, p, path[:2]), 0) if len(path) >= 2 else 0, totals[(t, p)]]
        yield tuple(row)


def variable_assignments(docs):
    per = {}
    for tid, pipe, path, name, atype, a in tree_nodes(docs):
        if (atype or "").lower() != "setvariable":
            continue
        tp = a.get("typeProperties") or {}
        v = tp.get("value")
        if isinstance(v, dict):
            inner = v.get("value")
            value = inner if isinstance(inner, str) else (None if inner is None else json.dumps(inner,
                                                                                               separators=(",", ":")))
        elif isinstance(v, str):
            value = v
        elif isinstance(v, bool):
            value = "true" if v else "false"
        elif isinstance(v, (int, float)):
            value = str(v)
        else:
            value = None
        per.setdefault((tid, pipe), []).append(((path[-1], name or "", path), name, atype,
                                                scalar(tp.get("variableName")), value))
    for (tid, pipe), items in per.items():
        for n, (_, name, atype, var, value) in enumerate(sorted(items, key=lambda x: x[0]), start=1):
            yield tid, pipe, name, atype, n, var, value


def activity_queries(docs):
    per = {}
    for tid, pipe, path, name, atype, a in tree_nodes(docs):
        if (atype or "").lower() != "lookup":
            continue
        q = ((a.get("typeProperties") or {}).get("source") or {}).get("query")
        text = q.get("value") if isinstance(q, dict) else q
        if isinstance(text, str):
            per.setdefault((tid, pipe), []).append(((path[-1], name or "", path), name, atype, text))
    for (tid, pipe), items in per.items():
        for n, (_, name, atype, text) in enumerate(sorted(items, key=lambda x: x[0]), start=1):
            yield tid, pipe, name, atype, n, text


def _proc_name(raw):
    text = raw.replace("[[", "[")
    parts = [p.strip() for p in re.findall(r"\[(?:[^\]]|\]\])*\]|[^.]+", text)]
    parts = [p[1:-1].replace("]]", "]").strip() if p.startswith("[") and p.endswith("]") else p for p in parts]
    if not parts:
        return None
    name = parts[-1]
    schema = parts[-2] if len(parts) >= 2 and parts[-2] else "dbo"
    return f"[{schema.replace(']', ']]')}].[{name.replace(']', ']]')}]"


def procedure_parameters(docs):
    per = {}
    for tid, pipe, path, name, atype, a in tree_nodes(docs):
        tp = a.get("typeProperties") or {}
        lookup = (atype or "").lower() == "lookup"
        target = (tp.get("source") or {}).get("sqlReaderStoredProcedureName") if lookup else tp.get("storedProcedureName")
        raw = target.get("value") if isinstance(target, dict) else target
        if not isinstance(raw, str):
            continue
        params = ((tp.get("source") or {}) if lookup else tp).get("storedProcedureParameters")
        per.setdefault((tid, pipe, lookup), []).append(((path[-1], name or "", path), name, atype, raw, params))
    for (tid, pipe, lookup), items in per.items():
        for call_id, (_, name, atype, raw, params) in enumerate(sorted(items, key=lambda x: x[0]), start=1):
            base = (tid, pipe, name, atype, _proc_name(raw), call_id)
            if not isinstance(params, dict) or not params:
                yield base + (0, None, None, None, None)
                continue
            for pid, (pname, p) in enumerate(params.items(), start=1):
                p = p if isinstance(p, dict) else {}
                v = p.get("value")
                value = scalar(v) if not isinstance(v, dict) else scalar(v.get("value"))
                vtype = scalar(v.get("type")) if isinstance(v, dict) else None
                yield base + (pid, pname, scalar(p.get("type")), vtype, value)


def triggers(docs):
    for tid, r in of_kind(docs, "triggers"):
        p = r.get("properties") or {}
        rec = (p.get("typeProperties") or {}).get("recurrence") or {}
        names = sorted({scalar(((pl or {}).get("pipelineReference") or {}).get("referenceName"))
                        for pl in (p.get("pipelines") or [])} - {None}, key=lambda x: (x.lower(), x))
        interval = rec.get("interval")
        yield (tid, res_name(r), scalar(p.get("runtimeState")) or "", scalar(p.get("type")),
               scalar(rec.get("frequency")), interval if isinstance(interval, int) and not isinstance(interval, bool)
               else None, iso_local(rec.get("startTime")), scalar(rec.get("timeZone")), len(names),
               ", ".join(names) if names else None)


def trigger_parameters(docs):
    out = {}
    for tid, r in of_kind(docs, "triggers"):
        roots = {k.lower(): v for k, v in (docs[tid].get("parameters") or {}).items()}
        p = r.get("properties") or {}
        rows = set()
        for pl in p.get("pipelines") or []:
            for name, v in ((pl or {}).get("parameters") or {}).items():
                ref = re.match(r"^\[parameters\('(.*)'\)\]$", v) if isinstance(v, str) else None
                if ref:
                    rp = roots.get(ref.group(1).lower())
                    rp = rp if isinstance(rp, dict) else {}
                    rows.add((name, scalar(rp.get("type")), scalar(rp.get("defaultValue"))))
                else:
                    own = json.dumps(v, separators=(",", ":")) if isinstance(v, (dict, list)) else scalar(v)
                    rows.add((name, None, own))
        for name, ptype, default in rows:
            out[(tid, res_name(r), scalar(p.get("runtimeState")) or "", name, ptype, default)] = len(rows)
    return {k + (n,) for k, n in out.items()}


def dataflow_steps(docs):
    ds = {}
    for tid, r in of_kind(docs, "datasets"):
        ds.setdefault((tid, (res_name(r) or "").lower()), r)
    for tid, r in of_kind(docs, "dataflows"):
        tp = (r.get("properties") or {}).get("typeProperties") or {}
        for key, label in (("sources", "Source"), ("sinks", "Sink"), ("transformations", "Transformation")):
            for i, st in enumerate(tp.get(key) or []):
                ref = scalar((st.get("dataset") or {}).get("referenceName"))
                if label == "Transformation" and ref is None:
                    continue
                ref = ref or ""
                d = ds.get((tid, ref.lower()))
                if d is None:
                    dtype = lsvc = folder = ""
                    loc = "Dynamic/Parameter"
                else:
                    dp = d.get("properties") or {}
                    dtp = dp.get("typeProperties") or {}
                    lc = dtp.get("location") or {}
                    dtype = scalar(dp.get("type")) or ""
                    lsvc = scalar((dp.get("linkedServiceName") or {}).get("referenceName")) or ""
                    folder = scalar((dp.get("folder") or {}).get("name"))
                    s, t, fs, fp, fn = (_str(dtp.get("schema")), _str(dtp.get("table")), _str(lc.get("fileSystem")),
                                        _str(lc.get("folderPath")), _str(lc.get("fileName")))
                    loc = ((f"{s}.{t}" if s is not None and t is not None else None)
                           or (f"{fs}/{fp}/{fn}" if None not in (fs, fp, fn) else None)
                           or (f"{fp}/{fn}" if None not in (fp, fn) else None) or t or "Dynamic/Parameter")
                yield (tid, res_name(r), label, i, scalar(st.get("name")) or "", ref, dtype, lsvc, folder, loc)


def workflow_activities(docs):
    nodes = list(tree_full_nodes(docs))
    totals = {}
    for t, p, *_ in nodes:
        totals[(t, p)] = totals.get((t, p), 0) + 1
    for t, p, path, chain, n in nodes:
        branch, ev, et, a = chain[-1]
        parent = chain[-2][3] if len(chain) > 1 else None
        yield (t, p, len(path), path, path[-1], scalar(a.get("name")), scalar(a.get("type")),
               scalar(parent.get("name")) if parent else None, scalar(parent.get("type")) if parent else None,
               path[-2] if len(path) > 1 else None, n, totals[(t, p)], branch, ev, et)


def _int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str):
        try:
            return int(v)
        except ValueError:
            return None
    return None


def _bool(v):
    if isinstance(v, bool):
        return v
    if isinstance(v, str) and v.lower() in ("true", "false"):
        return v.lower() == "true"
    return None


def foreach_activities(docs):
    for tid, pipe, path, name, atype, a in tree_nodes(docs, 1):
        if (atype or "").lower() == "foreach":
            tp = a.get("typeProperties") or {}
            items = tp.get("items") or {}
            yield tid, pipe, name, path[0], scalar(items.get("value")), scalar(items.get("type")), _int(tp.get("batchCount"))


def activity_properties(docs):
    out = set()
    for tid, pipe, path, name, atype, a in tree_nodes(docs):
        pol = a.get("policy") if isinstance(a.get("policy"), dict) else {}
        if pol.get("retry") is None:
            continue
        tp = a.get("typeProperties") or {}
        out.add((tid, pipe, name, atype, scalar(pol.get("timeout")), _int(pol.get("retry")),
                 _int(pol.get("retryIntervalInSeconds")), _bool(pol.get("secureOutput")),
                 _bool(pol.get("secureInput")), _int(tp.get("dataIntegrationUnits")), _bool(tp.get("enableStaging"))))
    return out


def dataflow_dependencies(docs):
    out = set()
    for tid, r in of_kind(docs, "dataflows"):
        ftype = scalar((r.get("properties") or {}).get("type"))
        deps = r.get("dependsOn") or []
        if not deps:
            out.add((tid, res_name(r), ftype, "", ""))
        for e in deps:
            parts = strip(e, "[concat(variables('factoryId'), '/", "')]").split("/")
            out.add((tid, res_name(r), ftype, parts[0], parts[1] if len(parts) > 1 else ""))
    return out


def trigger_workflows(docs):
    for tid, r in of_kind(docs, "triggers"):
        p = r.get("properties") or {}
        names = []
        for pl in p.get("pipelines") or []:
            n = scalar(((pl or {}).get("pipelineReference") or {}).get("referenceName"))
            if n and n not in names:
                names.append(n)
        for n in names:
            yield tid, res_name(r), n, scalar(p.get("runtimeState")) or "", len(names)


def closure(docs):
    edges = {}
    for tid, pipe, dtype, dname in dependency_rows(docs, "pipelines"):
        if dtype.lower() == "pipelines":
            edges.setdefault(tid, set()).add((pipe.lower(), dname.lower()))
    out = set()
    for tid, es in edges.items():
        succ = {}
        for a, b in es:
            succ.setdefault(a, set()).add(b)
        for start in succ:
            seen, frontier, hops = {}, {start}, 0
            while frontier:
                hops += 1
                nxt = set()
                for node in frontier:
                    for b in succ.get(node, ()):
                        if b not in seen:
                            seen[b] = hops
                            nxt.add(b)
                frontier = nxt
            out |= {(tid, start, b, h) for b, h in seen.items()}
    return out


def leaf_values(docs):
    def text(v):
        if v is None:
            return None
        if isinstance(v, str):
            return v
        if isinstance(v, bool):
            return "true" if v else "false"
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)

    for tid, pos, kind, r in resources(docs):
        stack = [((r.get("properties") if isinstance(r.get("properties"), dict) else {}), "")]
        while stack:
            node, prefix = stack.pop()
            for k, v in node.items():
                path = f"{prefix}.{k}" if prefix else k
                if isinstance(v, dict):
                    stack.append((v, path))
                else:
                    yield tid, pos, path, text(v)


def copy_lineage_shape(docs):
    """(template_id, pipeline, copy activity, input, output) -> number of trigger rows, and the target flags."""
    trig_rows = {}
    for row in triggers_detailed(docs):
        tid, _, _, pipe = row[:4]
        trig_rows[(tid, pipe)] = trig_rows.get((tid, pipe), 0) + 1
    services = {}
    for tid, r in of_kind(docs, "datasets"):
        p = r.get("properties") or {}
        services.setdefault((tid, (res_name(r) or "").lower()),
                            scalar((p.get("linkedServiceName") or {}).get("referenceName")) or "")
    targets = {(tid, (res_name(r) or "").lower()) for tid, r in of_kind(docs, "linkedServices")
               if (scalar((r.get("properties") or {}).get("type")) or "").lower().startswith("snowflake")}
    out = Counter()
    for tid, pipe, path, name, atype, a in tree_nodes(docs, 1):
        if (atype or "").lower() != "copy":
            continue
        ins = [scalar((x or {}).get("referenceName")) for x in (a.get("inputs") or [])] or [None]
        outs = [scalar((x or {}).get("referenceName")) for x in (a.get("outputs") or [])] or [None]
        for i in ins:
            for o in outs:
                svc = services.get((tid, (o or "").lower())) if o is not None else None
                flag = "Yes" if svc is not None and (tid, svc.lower()) in targets else "No"
                out[(tid, pipe, name, i, o, flag)] += max(trig_rows.get((tid, pipe), 0), 1)
    return out


def dataflow_lineage_shape(docs):
    """(template_id, dataflow, step type, step order, pipeline, flag) -> number of trigger rows."""
    trig_rows = {}
    for row in triggers_detailed(docs):
        tid, _, _, pipe = row[:4]
        trig_rows[(tid, pipe)] = trig_rows.get((tid, pipe), 0) + 1
    targets = {(tid, (res_name(r) or "").lower()) for tid, r in of_kind(docs, "linkedServices")
               if (scalar((r.get("properties") or {}).get("type")) or "").lower().startswith("snowflake")}
    runners = {}
    for tid, pipe, path, name, atype, a in tree_nodes(docs):
        if (atype or "").lower() == "executedataflow" and name:
            runners.setdefault((tid, name.lower()), set()).add(pipe)
    steps = list(dataflow_steps(docs))
    flagged = {(s[0], s[1]) for s in steps if (s[0], (s[7] or "").lower()) in targets}
    out = Counter()
    for tid, flow, stype, order, *_ in steps:
        flag = "Yes" if (tid, flow) in flagged else "No"
        for pipe in sorted(runners.get((tid, (flow or "").lower()), set())) or [None]:
            out[(tid, flow, stype, order, pipe, flag)] += max(trig_rows.get((tid, pipe), 0), 1)
    return out
