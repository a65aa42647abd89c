"""Moves flattened from documents, evolution walks and the ingest report, checked by plain Python."""

import json
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from metagame.plans import catalog
from metagame.plans.marts import flatten_moves
from metagame.plans.warehouse import Warehouse
from metagame.sources.tables import read_table
from tests import brute


def test_flatten_moves_matches_python(spark, data_dir):
    wh = Warehouse(spark, os.path.join(data_dir, "sf0.01"))
    docs = wh.stg_smogon_movesets.collect()
    want = sorted((d.tier, d.month, *row) for d in docs for row in brute.move_rows(d.payload))
    got = sorted(tuple(r) for r in flatten_moves(wh.stg_smogon_movesets).collect())
    assert got == want


def _walk(node, chain_id, parent, depth, out):
    details = node.get("evolution_details") or []
    lvl = details[0].get("min_level") if details else None
    out.append((chain_id, node["species"]["name"], parent, depth, lvl))
    for child in node.get("evolves_to") or []:
        _walk(child, chain_id, node["species"]["name"], depth + 1, out)


def test_evolution_walk_matches_recursion(spark, data_dir):
    raw = read_table(spark, os.path.join(data_dir, "sf0.01"), "raw_evolutions")
    want = []
    for r in raw.collect():
        doc = json.loads(r.payload)
        _walk(doc["chain"], doc["id"], None, 0, want)
    got = [tuple(r) for r in catalog.evolution_chain_walk(spark, raw).collect()]
    assert Counter(got) == Counter(want)
    assert max(x[3] for x in want) >= 2


def test_deep_evolution_tree(spark):
    node = {"species": {"name": "s120"}, "evolves_to": []}
    for i in reversed(range(120)):
        node = {"species": {"name": f"s{i}"}, "evolution_details": [{"min_level": i}], "evolves_to": [node]}
    raw = spark.createDataFrame([(json.dumps({"id": 7, "chain": node}),)], "payload string")
    rows = catalog.evolution_chain_walk(spark, raw).collect()
    assert sorted((r.depth, r.species_name, r.min_level) for r in rows) == [(i, f"s{i}", i if i < 120 else None) for i in range(121)]
