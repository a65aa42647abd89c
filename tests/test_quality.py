"""The declared rules: 131 of them, and each kind catches a seeded fault."""

import os

import pytest
from pyspark.sql import functions as F

from metagame.plans import build, quality
from metagame.plans.warehouse import Warehouse
from tests.fixtures import envelope, move_doc, pokemon_doc, type_doc, worked_example_log
from metagame.sources import responses as R
from metagame.sources.tables import append_rows, stored_table


def test_rule_counts(spark):
    rules = quality.rules(spark).groupBy("check").count().collect()
    assert {r["check"]: r["count"] for r in rules} == {
        "not_null": 103, "unique": 21, "accepted_values": 3, "relationships": 4
    }


def _report(wh):
    rows = quality.quality_report(wh.model, wh.spark).collect()
    assert len(rows) == 131
    return {(r.model, r.column_name, r.check): r.failures for r in rows}


@pytest.fixture(scope="module")
def faulty(spark, tmp_path_factory):
    """A small warehouse with a fault for every kind of rule; all made up."""
    folder = str(tmp_path_factory.mktemp("faulty"))
    docs = R.loaded_snapshots(R.assess_responses(worked_example_log(spark)))
    extra = R.keep_snapshot(docs).withColumn("tier", F.lit("genXou")).withColumn("month", F.lit("2099-01"))
    tables = {
        "raw_usage": R.parse_usage(docs),
        "raw_teammates": R.parse_teammates(docs),
        # a document whose tier and month have no usage rows gives NULL keys, which pass
        "raw_movesets": R.keep_snapshot(docs).unionByName(extra),
        # zeta loaded twice: uniqueness of ids and keys fails
        "raw_pokemon": envelope(spark, [pokemon_doc(1, "zeta", ["a"]), pokemon_doc(1, "zeta", ["a"])]),
        "raw_moves": envelope(spark, [move_doc(1, "ember-jet"), dict(move_doc(2, "odd-move"), damage_class={"name": "magic"}), dict(move_doc(3, "no-type"), type=None)]),
        "raw_types": envelope(spark, [type_doc(1, "a", double_to=["a"], half_to=["a"])]),
        "raw_abilities": envelope(spark, [{"id": 1, "name": "x", "is_main_series": True, "generation": {"name": "generation-i"}, "effect_entries": [], "pokemon": []}]),
        "raw_evolutions": envelope(spark, [{"id": 1, "chain": {"species": {"name": "zeta"}, "evolution_details": [], "evolves_to": []}}]),
        "raw_sets": envelope(spark, [{"gen9ou": {}}]),
    }
    for name, rows in tables.items():
        append_rows(rows, folder, name)
    return Warehouse(spark, folder)


def test_seeded_faults(faulty):
    report = _report(faulty)
    assert report[("stg_pokeapi_pokemon", "pokemon_id", "unique")] == 1
    assert report[("dim_pokemon", "pokemon_key", "unique")] == 1
    assert report[("stg_pokeapi_moves", "damage_class", "accepted_values")] == 1
    assert report[("dim_moves", "damage_class", "accepted_values")] == 1
    # a pair listed twice gives two rows, 2.0 and 0.5: both accepted
    assert report[("int_type_matchups", "effectiveness", "accepted_values")] == 0
    assert report[("fct_moveset", "tier_key", "not_null")] > 0
    assert report[("fct_moveset", "tier_key", "relationships")] == 0
    assert report[("stg_smogon_usage", "usage_id", "unique")] == 0
    assert report[("dim_moves", "move_type", "not_null")] == 1


def test_a_build_counts_the_same_faults_while_it_writes(faulty, tmp_path):
    build.build_warehouse(faulty, str(tmp_path))
    stored = stored_table(faulty.spark, str(tmp_path), build.QUALITY_TABLE).collect()
    assert {(r.model, r.column_name, r.check): r.failures for r in stored} == _report(faulty)


def test_offending_values(faulty):
    spark, model = faulty.spark, faulty.model
    nulls = {(r.model, r.column_name): r.failures for r in quality.check_not_null(model).collect()}
    assert len(nulls) == 103
    assert {k: n for k, n in nulls.items() if n} == {(m, c): n for (m, c, check), n in _report(faulty).items() if check == "not_null" and n}
    assert nulls["stg_pokeapi_moves", "move_type"] == nulls["dim_moves", "move_type"] == 1
    key = faulty.dim_pokemon.first().pokemon_key
    assert sorted(map(tuple, quality.check_unique(model, spark).where("model like '%poke%' and model != 'fct_usage'").collect())) == [
        ("dim_pokemon", "pokemon_id", "1", 2), ("dim_pokemon", "pokemon_key", key, 2), ("stg_pokeapi_pokemon", "pokemon_id", "1", 2),
    ]
    assert sorted(map(tuple, quality.check_accepted_values(model, spark).collect())) == [("dim_moves", "damage_class", "magic", 1), ("stg_pokeapi_moves", "damage_class", "magic", 1)]
    assert quality.check_relationship(model, spark).count() == 0
    lost = lambda name: model(name).where("month_id != '2026-03'") if name == "dim_months" else model(name)
    march = model("dim_months").where("month_id = '2026-03'").first().month_key
    facts = {f: model(f).where("month = '2026-03'").count() for f in ("fct_usage", "fct_moveset")}
    assert sorted(map(tuple, quality.check_relationship(lost, spark).collect())) == [(f, "month_key", march, facts[f]) for f in sorted(facts)]


def test_models_are_published_as_views(faulty):
    build.publish_views(faulty)
    for name in Warehouse.STAGING + Warehouse.INTERMEDIATE:
        assert faulty.spark.sql(f"select * from {name}").collect() == faulty.model(name).collect()


def test_real_tables(spark, data_dir):
    report = _report(Warehouse(spark, os.path.join(data_dir, "sf0.01")))
    # reloaded catalog entities break id uniqueness, and the rule reports it
    assert report[("stg_pokeapi_pokemon", "pokemon_id", "unique")] > 0
    assert report[("stg_smogon_usage", "usage_id", "unique")] == 0
    assert report[("fct_usage", "tier_key", "relationships")] == 0
