"""Plain-Python versions of the snapshot rules, used to check the Spark jobs."""

from __future__ import annotations

import json


def pairs_loads(text):
    """JSON with objects as lists of (key, value) pairs, so repeated keys stay visible."""
    return json.loads(text, object_pairs_hook=lambda pairs: ("obj", pairs))


def merged(obj):
    """Pairs of a parsed object with repeated keys merged: first position, last value."""
    order, values = [], {}
    for k, v in obj[1]:
        if k not in values:
            order.append(k)
        values[k] = v
    return [(k, values[k]) for k in order]


def is_obj(v):
    return isinstance(v, tuple) and len(v) == 2 and v[0] == "obj"


def assess_snapshot(status, body):
    if status == 404:
        return "skipped"
    if status != 200 or body is None:
        return "failed"
    try:
        doc = pairs_loads(body)
    except ValueError:
        return "failed"
    if not is_obj(doc):
        return "failed"
    top = dict(merged(doc))
    if "data" not in top:
        return "loaded"
    data = top["data"]
    if not is_obj(data):
        return "failed"
    for _, ent in merged(data):
        if not is_obj(ent):
            return "failed"
        e = dict(merged(ent))
        if ("usage" in e and e["usage"] is None) or ("Teammates" in e and e["Teammates"] is None):
            return "failed"
    return "loaded"


def usage_rows(body):
    """(pokemon_name, usage_pct, rank, raw_count) of a loaded document."""
    top = dict(merged(pairs_loads(body)))
    ents = merged(top["data"]) if "data" in top else []
    rows = []
    for pos, (name, ent) in enumerate(ents):
        e = dict(merged(ent))
        rows.append((name, float(e.get("usage", 0.0)), pos, int(e.get("Raw count", 0))))
    ranked = sorted(rows, key=lambda r: (-r[1], r[2]))
    return [(n, u, i + 1, c) for i, (n, u, _, c) in enumerate(ranked)]


def teammate_rows(body):
    top = dict(merged(pairs_loads(body)))
    out = []
    for name, ent in merged(top["data"]) if "data" in top else []:
        e = dict(merged(ent))
        if "Teammates" in e:
            for mate, w in merged(e["Teammates"]):
                out.append((name, mate, float(w)))
    return out


def move_rows(body):
    top = dict(merged(pairs_loads(body)))
    out = []
    for name, ent in merged(top["data"]) if "data" in top else []:
        e = dict(merged(ent))
        if "Moves" in e and is_obj(e["Moves"]):
            for move, w in merged(e["Moves"]):
                out.append((name, move, float(w)))
    return out
