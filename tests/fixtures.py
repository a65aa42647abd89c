"""Small made-up inputs for tests: landed responses and catalog documents.

All names, urls and numbers here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from metagame.sources.tables import RAW_SCHEMAS

T0 = dt.datetime(2026, 2, 7, 6, 0, 0)

# Three loads of gen9ou: A is 2026-01, B is 2026-03, and C republishes 2026-03 after B.
DOC_A = '{"data":{"Zeta":{"usage":0.5,"Raw count":50,"Moves":{"Ember Jet":30},"Teammates":{"Big Horn":12.5,"Nobody":3}},"Big Horn":{"usage":0.5,"Raw count":40},"Mote":{}}}'
DOC_B = '{"data":{"Zeta":{"usage":0.25,"Raw count":20},"Big Horn":{"usage":0.75,"Raw count":60,"Moves":{"Tackle":8}},"Mote":{"usage":0.0625,"Raw count":2}}}'
DOC_C = '{"data":{"Zeta":{"usage":0.875,"Raw count":90,"Moves":{"Ember Jet":70,"":1},"Teammates":{"Mote":4}},"Mote":{"usage":0.125,"Raw count":5}}}'


def snapshot_url(month: str, tier: str = "gen9ou", rating: str = "1695") -> str:
    return f"https://stats.example.org/{month}/chaos/{tier}-{rating}.json"


def worked_example_log(spark):
    rows = [
        (1, T0, "snapshot", snapshot_url("2026-01"), 200, DOC_A),
        (2, T0 + dt.timedelta(days=30), "snapshot", snapshot_url("2026-03"), 200, DOC_B),
        (3, T0 + dt.timedelta(days=60), "snapshot", snapshot_url("2026-03"), 200, DOC_C),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMAS["fetch_log"])


def envelope(spark, docs, ts=T0, url="https://catalog.example.net/api/v2/x/"):
    return spark.createDataFrame([(ts, url, json.dumps(d)) for d in docs], RAW_SCHEMAS["raw_pokemon"])


def stats(*values):
    names = ["hp", "attack", "defense", "special-attack", "special-defense", "speed"]
    return [{"base_stat": v, "effort": 0, "stat": {"name": n}} for v, n in zip(values, names)]


def pokemon_doc(pid, name, types, stat_values=(1, 2, 3, 4, 5, 6), moves=()):
    return {
        "id": pid,
        "name": name,
        "base_experience": 10,
        "height": 1,
        "weight": 2,
        "order": pid,
        "species": {"name": name},
        "sprites": {"front_default": None},
        "types": [{"slot": i + 1, "type": {"name": t}} for i, t in enumerate(types)],
        "stats": stats(*stat_values),
        "abilities": [],
        "moves": [{"move": {"name": m}, "version_group_details": []} for m in moves],
    }


def move_doc(mid, name, mtype="a", power=50):
    return {
        "id": mid,
        "name": name,
        "type": {"name": mtype},
        "damage_class": {"name": "special"},
        "power": power,
        "accuracy": None,
        "pp": 10,
        "priority": 0,
        "target": {"name": "selected-pokemon"},
        "effect_entries": [],
    }


def type_doc(tid, name, double_to=(), half_to=(), no_to=()):
    named = lambda xs: [{"name": x, "url": f"https://catalog.example.net/api/v2/type/{x}/"} for x in xs]
    return {
        "id": tid,
        "name": name,
        "damage_relations": {
            "double_damage_to": named(double_to),
            "half_damage_to": named(half_to),
            "no_damage_to": named(no_to),
            "double_damage_from": [],
            "half_damage_from": [],
            "no_damage_from": [],
        },
    }
