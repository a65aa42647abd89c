"""Rebuilds and refreshes are repeatable; agreement of documents with their rows."""

import os
import tempfile

from metagame.plans import build, insights
from metagame.plans.warehouse import Warehouse
from metagame.sources.tables import read_table, stored_table
from tests import brute


def _table(spark, folder, name):
    return sorted(tuple(r) for r in stored_table(spark, folder, name).collect())


def test_rebuild_is_identical(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    a, b = tempfile.mkdtemp(prefix="build-a-"), tempfile.mkdtemp(prefix="build-b-")
    counts = {r.table_name: r.row_count for r in build.build_warehouse(Warehouse(spark, base), a).collect()}
    build.build_warehouse(Warehouse(spark, base), b)
    for name in Warehouse.DIMENSIONS + Warehouse.FACTS:
        rows = _table(spark, a, name)
        assert rows == _table(spark, b, name)
        assert counts[name] == len(rows)


def test_second_refresh_changes_nothing(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    work = tempfile.mkdtemp(prefix="refresh-")
    log = read_table(spark, base, "fetch_log")
    first = sorted(tuple(r) for r in build.monthly_refresh(spark, base, log, work).collect())
    marts = {n: _table(spark, work, n) for n in Warehouse.FACTS}
    second = sorted(tuple(r) for r in build.monthly_refresh(spark, base, log, work).collect())
    assert len(first) == 131 and first == second
    assert marts == {n: _table(spark, work, n) for n in Warehouse.FACTS}


def test_row_agreement_matches_python(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    mv, us, tm = (read_table(spark, base, t) for t in ("raw_movesets", "raw_usage", "raw_teammates"))
    got = {(r.ingested_at, r.tier, r.month): (r.payload_entities, r.payload_edges) for r in insights.snapshot_row_agreement(mv, us, tm).collect()}
    for r in mv.collect():
        top = dict(brute.merged(brute.pairs_loads(r.payload)))
        ents = brute.merged(top["data"]) if "data" in top else []
        edges = set()
        for name, ent in ents:
            e = dict(brute.merged(ent))
            if brute.is_obj(e.get("Teammates")):
                edges |= {(name, k) for k, _ in e["Teammates"][1]}
        assert got[(r.ingested_at, r.tier, r.month)] == (len(ents), len(edges))
