"""Moveset neighbours against a brute-force join, forecast against the last value, archetypes."""

import math
import os
from collections import defaultdict

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Window
from pyspark.sql import functions as F

from metagame.plans.learned import (
    FORECAST_FEATURES,
    entity_moveset_similarity,
    fit_forecaster,
    forecast_features,
    teammate_archetypes,
    usage_forecast,
)
from metagame.plans.warehouse import Warehouse


def test_similarity_matches_pairwise_join(spark, data_dir):
    wh = Warehouse(spark, os.path.join(data_dir, "sf0.01"))
    v = wh.fct_moveset.select("tier", "month", "pokemon_name", "move_name", "move_usage_pct").distinct()
    v = v.where(F.col("tier") == "gen9ou").persist()
    norms = v.groupBy("tier", "month", "pokemon_name").agg(F.sqrt(F.sum(F.col("move_usage_pct") ** 2)).alias("n"))
    a, b = v.alias("a"), v.alias("b")
    pairs = (
        a.join(b, ["tier", "month", "move_name"])
        .where(F.col("a.pokemon_name") != F.col("b.pokemon_name"))
        .groupBy("tier", "month", F.col("a.pokemon_name").alias("x"), F.col("b.pokemon_name").alias("y"))
        .agg(F.sum(F.col("a.move_usage_pct") * F.col("b.move_usage_pct")).alias("dot"))
        .join(norms.select("tier", "month", F.col("pokemon_name").alias("x"), F.col("n").alias("nx")), ["tier", "month", "x"])
        .join(norms.select("tier", "month", F.col("pokemon_name").alias("y"), F.col("n").alias("ny")), ["tier", "month", "y"])
        .where((F.col("nx") > 0) & (F.col("ny") > 0))
        .withColumn("s", F.col("dot") / (F.col("nx") * F.col("ny")))
    )
    w = Window.partitionBy("tier", "month", "x").orderBy(F.col("s").desc(), F.col("y"))
    want = pairs.withColumn("r", F.row_number().over(w)).where("r <= 5").collect()
    got = entity_moveset_similarity(wh.fct_moveset.where(F.col("tier") == "gen9ou")).collect()
    w_map = {(r.month, r.x, r.r): (r.y, r.s) for r in want}
    g_map = {(r.month, r.pokemon_name, r.neighbour_rank): (r.neighbour_name, r.similarity) for r in got}
    assert w_map.keys() == g_map.keys()
    for k, (name, s) in w_map.items():
        assert math.isclose(g_map[k][1], s, rel_tol=1e-9)
        if g_map[k][0] != name:  # only a floating-point tie may swap names
            assert math.isclose(g_map[k][1], s, rel_tol=1e-12)


def test_forecast_beats_the_last_value_on_later_months(spark, data_dir):
    stg = Warehouse(spark, os.path.join(data_dir, "sf0.1")).stg_smogon_usage
    feats = forecast_features(stg).where(F.col("next_usage_pct").isNotNull()).persist()
    months = sorted(r.next_month for r in feats.select("next_month").distinct().collect())
    later = F.col("next_month") >= months[len(months) * 4 // 5]
    model = fit_forecaster(feats.where(~later))
    scored = model.transform(VectorAssembler(inputCols=list(FORECAST_FEATURES), outputCol="features").transform(feats.where(later)))
    error = {c: F.sqrt(F.avg((F.col(c) - F.col("next_usage_pct")) ** 2)).alias(c) for c in ("prediction", "usage_pct")}
    m = scored.agg(*error.values()).first()
    assert m.prediction < m.usage_pct
    out = usage_forecast(stg)
    assert out.where(F.col("forecast_usage_pct") < 0).count() == 0
    newest = {r.tier: r.month for r in stg.groupBy("tier").agg(F.max("month").alias("month")).collect()}
    current = {(r.tier, r.pokemon_name) for r in stg.collect() if r.month == newest[r.tier]}
    assert {(r.tier, r.pokemon_name) for r in out.collect()} == current and out.count() == len(current)


def test_archetypes_follow_closest_partners(spark, data_dir):
    edges = Warehouse(spark, os.path.join(data_dir, "sf0.01")).stg_smogon_teammates
    weights = defaultdict(lambda: defaultdict(lambda: defaultdict(float)))
    for r in edges.where("usage_rate > 0 and pokemon_name != teammate_name").collect():
        weights[r.tier, r.month][r.pokemon_name][r.teammate_name] += r.usage_rate
        weights[r.tier, r.month][r.teammate_name][r.pokemon_name] += r.usage_rate
    got = defaultdict(dict)
    for r in teammate_archetypes(edges).collect():
        assert r.pokemon_name not in got[r.tier, r.month]
        got[r.tier, r.month][r.pokemon_name] = (r.archetype, r.archetype_size)
    assert set(got) == set(weights)
    for snapshot, of in weights.items():
        total = {a: sum(w.values()) for a, w in of.items()}
        group = {a: {a} for a in of}
        for a, w in of.items():
            b = max(w, key=lambda b: (round(w[b] / math.sqrt(total[a] * total[b]), 12), max(a, b).encode(), min(a, b).encode()))
            if group[a] is not group[b]:
                group[a] |= group[b]
                for x in group[a]:
                    group[x] = group[a]
        assert got[snapshot] == {a: (min(g, key=str.encode), len(g)) for a, g in group.items()}


def test_two_teams_give_two_archetypes(spark):
    teams = ["abcd", "vwxyz"]
    rows = [("t", "m", x, y, 1.0) for team in teams for x in team for y in team] + [("t", "m", "a", "z", 0.5), ("t", "m", "q", "a", 0.0)]
    out = teammate_archetypes(spark.createDataFrame(rows, "tier string, month string, pokemon_name string, teammate_name string, usage_rate double"))
    assert {(r.pokemon_name, r.archetype, r.archetype_size) for r in out.collect()} == {(x, team[0], len(team)) for team in teams for x in team}
