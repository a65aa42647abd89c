"""Keyed warehouse, ability trends, catalog changes and centrality against plain Python."""

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from metagame import jobs
from metagame.plans.catalog import catalog_changes
from metagame.plans.centrality import teammate_centrality
from metagame.plans.warehouse import Warehouse
from metagame.sources.tables import RAW_SCHEMAS, read_table
from tests import brute

T = [dt.datetime(2027, 1, day) for day in (1, 2, 3)]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_every_staged_row_has_one_fact_and_the_lowest_entity(spark, folder):
    report = jobs.build_keyed_warehouse(spark, folder).collect()
    wh = Warehouse(spark, folder)
    assert sum(r.fact_rows for r in report if r.table_name == "fct_usage") == wh.stg_smogon_usage.count()
    moves = sum(len(brute.move_rows(r.payload)) for r in wh.stg_smogon_movesets.collect())
    assert sum(r.fact_rows for r in report if r.table_name == "fct_moveset") == moves
    entities = defaultdict(list)
    for r in jobs.resolve_entity_names(spark, folder).collect():
        entities[r.pokemon_name].append(r.pokemon_id)
    of_usage = {r.pokemon_name: r for r in report if r.table_name == "fct_usage"}
    assert {name: r.pokemon_id for name, r in of_usage.items()} == {name: min(ids, default=None) if ids[0] is not None else None for name, ids in entities.items()}
    keys = {r.pokemon_id: r.pokemon_key for r in wh.dim_pokemon.collect()}
    assert all(r.pokemon_key == keys.get(r.pokemon_id) for r in report)


def test_shares_of_abilities_by_month(spark, folder):
    newest = {}
    for r in read_table(spark, folder, "raw_open_movesets").collect():
        if r.ingested_at >= newest.get((r.tier, r.month), r).ingested_at:
            newest[r.tier, r.month] = r
    series = defaultdict(dict)
    for (tier, month), r in newest.items():
        for name, entity in brute.merged(dict(brute.merged(brute.pairs_loads(r.payload))).get("data", ("obj", []))):
            listed = {k: float(v) for k, v in brute.merged(dict(brute.merged(entity)).get("Abilities") or ("obj", [])) if v is not None}
            if sum(listed.values()):
                series[tier, name][month] = {k: v / sum(listed.values()) for k, v in listed.items()}
    want = {}
    for (tier, name), months in series.items():
        before = None
        for month in sorted(months):
            old = months.get(before, {})
            for ability in {*months[month], *old}:
                share = months[month].get(ability, 0.0)
                want[tier, month, name, ability] = (share, before, old.get(ability, 0.0) if before else None)
            before = month
    got = {(r.tier, r.month, r.pokemon_name, r.ability_name): r for r in jobs.ability_usage_trends(spark, folder).collect()}
    assert set(got) == set(want)
    for key, (share, before, old) in want.items():
        r = got[key]
        assert (r.ability_share, r.prev_month, r.prev_share) == (pytest.approx(share), before, old if old is None else pytest.approx(old))
        assert r.share_change == (None if old is None else pytest.approx(share - old))


def test_changed_fields_of_catalogs(spark):
    documents = [
        (T[0], '{"id": 1, "a": 1, "b": "1", "c": [1, 2], "d": {"x": 1, "y": 2}, "gone": null}'),
        (T[1], '{"id":1,"a":1.0,"b":1,"c":[2,1],"d":{"y":2,"x":1.0},"new":"é"}'),
        (T[1], '{"id":1,"a":1.0,"b":1,"c":[2,1],"d":{"y":2,"x":1.0},"new":"é"}'),
        (T[2], '{"id":1,"a":true,"b":1,"c":[2,1],"d":{"y":2,"x":1},"new":"é"}'),
        (T[0], '{"id": 2}'), (T[1], '{"a": 2}'), (T[2], '{"a": 3}'),
    ]
    frame = spark.createDataFrame([(t, "u", p) for t, p in documents], RAW_SCHEMAS["raw_moves"])
    got = {(r.ingested_at, r.field): (r.prev_ingested_at, r.old_value, r.new_value) for r in catalog_changes({"raw_moves": frame}).collect()}
    assert got == {
        (T[1], "b"): (T[0], '"1"', "1"), (T[1], "c"): (T[0], "[1, 2]", "[2, 1]"), (T[1], "gone"): (T[0], "null", None),
        (T[1], "new"): (T[0], None, '"é"'), (T[2], "a"): (T[1], "1.0", "true"),
    }


def scores(edges, steps=400):
    """Plain power iteration over one snapshot's links."""
    names = sorted({x for u, v, _ in edges for x in (u, v)})
    total = defaultdict(float)
    for u, _, w in edges:
        total[u] += w
    score = dict.fromkeys(names, 1 / len(names))
    for _ in range(steps):
        stranded = sum(s for x, s in score.items() if not total[x])
        new = dict.fromkeys(names, 0.15 / len(names) + 0.85 * stranded / len(names))
        for u, v, w in edges:
            new[v] += 0.85 * score[u] * w / total[u]
        score = new
    return score


def test_centrality_of_odd_snapshots(spark):
    snapshots = {
        "star": [("hub", x, 1.0) for x in "abcde"] + [(x, "hub", 2.0) for x in "abcd"],
        "chain": [("a", "b", 1.0), ("b", "c", 3.0), ("b", "a", 1.0), ("c", "d", 0.5)],
        "pair": [("a", "b", 1e-9), ("b", "a", 1e9)],
    }
    rows = [("gen9ou", month, u, v, w) for month, edges in snapshots.items() for u, v, w in [*edges, ("a", "a", 5.0), ("x", "a", 0.0), ("x", "b", -1.0)]]
    edges = spark.createDataFrame([*rows, ("gen1ou", "none", "a", "a", 1.0)], "tier string, month string, pokemon_name string, teammate_name string, usage_rate double")
    got = defaultdict(dict)
    for r in teammate_centrality(edges).collect():
        got[r.month][r.pokemon_name] = r
    assert set(got) == set(snapshots)
    for month, links in snapshots.items():
        want = scores(links)
        assert {x: r.score for x, r in got[month].items()} == pytest.approx(want, rel=1e-3)
        assert {x: r.listed_by for x, r in got[month].items()} == {x: sum(v == x for _, v, _ in links) for x in want}
        assert sum(r.score for r in got[month].values()) == pytest.approx(1)


def test_centrality_of_no_links(spark):
    assert teammate_centrality(spark.createDataFrame([], "tier string, month string, pokemon_name string, teammate_name string, usage_rate double")).count() == 0


def test_approximate_figures_are_close(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = {r.tier: r.n for r in read_table(spark, folder, "raw_teammates").groupBy("tier").agg(F.count_distinct("teammate_name").alias("n")).collect()}
    about = {r.tier: r.approx_teammates for r in jobs.approx_distinct_teammates(spark, folder).collect()}
    assert about == {tier: pytest.approx(n, rel=0.05) for tier, n in exact.items()}
    values = defaultdict(list)
    for r in jobs.stg_smogon_usage(spark, folder).collect():
        values[r.tier].append(r.usage_pct)
    for r in jobs.approx_usage_quantiles(spark, folder).collect():
        told = sorted(values.pop(r.tier))
        assert r.rows == len(told)
        for share, value in ((0.5, r.p50), (0.9, r.p90)):
            at = share * len(told)
            assert told[max(0, int(at - 2 - len(told) / 1000))] <= value <= told[min(len(told) - 1, int(at + 2 + len(told) / 1000))]
    assert not values
