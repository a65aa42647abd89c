"""Three loads of one tier followed through ingest, staging, marts and analyses."""

import pytest

from metagame.plans import analyses
from metagame.plans.warehouse import Warehouse
from metagame.sources import responses as R
from metagame.sources.tables import append_rows
from tests.fixtures import envelope, move_doc, pokemon_doc, type_doc, worked_example_log


@pytest.fixture(scope="module")
def wh(spark, tmp_path_factory):
    docs = R.loaded_snapshots(R.assess_responses(worked_example_log(spark)))
    tables = {
        "raw_usage": R.parse_usage(docs),
        "raw_teammates": R.parse_teammates(docs),
        "raw_movesets": R.keep_snapshot(docs),
        "raw_pokemon": envelope(spark, [pokemon_doc(1, "zeta", ["a"]), pokemon_doc(2, "big-horn", ["b"])]),
        "raw_moves": envelope(spark, [move_doc(1, "ember-jet")]),
        "raw_types": envelope(
            spark,
            [
                type_doc(1, "a", double_to=["b"], half_to=["a"], no_to=["c"]),
                type_doc(2, "b"),
                type_doc(3, "c"),
                type_doc(4, "d"),
                type_doc(19, "x"),
            ],
        ),
    }
    base = str(tmp_path_factory.mktemp("raw"))
    for name, rows in tables.items():
        append_rows(rows, base, name)
    return Warehouse(spark, base)


def test_usage_trends(wh):
    got = {
        (r.pokemon_name, r.month): (r.usage_pct, r.rank, r.prev_month, r.usage_pct_delta, r.rank_change)
        for r in wh.int_usage_trends.collect()
    }
    assert got == {
        ("Zeta", "2026-01"): (0.5, 1, None, None, None),
        ("Big Horn", "2026-01"): (0.5, 2, None, None, None),
        ("Mote", "2026-01"): (0.0, 3, None, None, None),
        ("Zeta", "2026-03"): (0.875, 1, "2026-01", 0.375, 0),
        ("Big Horn", "2026-03"): (0.75, 1, "2026-01", 0.25, 1),
        ("Mote", "2026-03"): (0.125, 2, "2026-01", 0.125, 1),
    }


def test_meta_shifts_order(wh):
    assert [r.pokemon_name for r in analyses.meta_shifts(wh).collect()] == ["Zeta", "Big Horn", "Mote"]


def test_fct_moveset_replaces_whole_document(wh):
    got = sorted((r.month, r.move_name, r.move_usage_pct, r.pokemon_name) for r in wh.fct_moveset.collect())
    assert got == [("2026-01", "Ember Jet", 30.0, "Zeta"), ("2026-03", "", 1.0, "Zeta"), ("2026-03", "Ember Jet", 70.0, "Zeta")]


def test_teammate_pairs(wh):
    rows = {(r.pokemon_name, r.teammate_name, r.month): r for r in wh.int_teammate_pairs.collect()}
    assert len(rows) == 3
    nobody = rows[("Zeta", "Nobody", "2026-01")]
    assert nobody.teammate_usage_pct is None and nobody.teammate_rank is None
    assert rows[("Zeta", "Big Horn", "2026-01")].teammate_rank == 2


def test_top_team(wh):
    got = [(r.slot, r.pokemon_name, r.usage_pct, r.co_occurrence_with_lead) for r in analyses.top_team(wh, month="2026-01").collect()]
    assert got == [(1, "Zeta", 0.5, None), (2, "Big Horn", None, 12.5), (3, "Nobody", None, 3.0)]


def test_lookups_fold_case_only(wh):
    keys = {r.pokemon_name: r.pokemon_key for r in wh.fct_usage.collect()}
    assert keys["Zeta"] is not None and keys["Big Horn"] is None
    moves = {r.move_name: r.move_key for r in wh.fct_moveset.collect()}
    assert moves["Ember Jet"] is not None


def test_type_matrix_and_coverage(wh):
    m = wh.int_type_matchups.collect()
    assert len(m) == 16
    assert sum(1 for r in m if r.effectiveness == 1.0) == 13
    cov = [(r.defending_type, r.coverage_status) for r in analyses.type_coverage(wh, ["ZETA"]).collect()]
    assert cov == [("c", "Immune"), ("a", "Resisted"), ("d", "Neutral"), ("b", "Super effective")]
    assert analyses.type_coverage(wh, ["unknown"]).count() == 0


def test_tier_key(wh):
    assert wh.dim_tiers.collect()[0].tier_key == "834cf3b5ee13303458ca35ab5402d769"


def test_greedy_builder(wh):
    got = [(r.slot, r.pokemon_name, r.score) for r in analyses.greedy_team_builder(wh, month="2026-01").collect()]
    assert got == [(1, "Zeta", None), (2, "Big Horn", 12.5), (3, "Nobody", 3.0)]
