"""Operators and column helpers on small made-up rows, odd ones included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from metagame.functions.calendar import month_start, tier_format, tier_generation
from metagame.functions.json import dedup_map_entries, is_valid_json, parse_json, strict_bigint
from metagame.functions.keys import surrogate_key
from metagame.operators.checks import null_counts, orphan_keys, repeated_values, values_outside
from metagame.operators.rows import latest_per_key, previous_observation, top_k_per_group
from metagame.plans.marts import dim_pokemon
from metagame.plans.staging import stg_pokeapi_pokemon
from tests.fixtures import envelope, pokemon_doc

T = dt.datetime(2026, 1, 1)


def test_latest_per_key_and_copies(spark):
    rows = [("a", T, 1), ("a", T + dt.timedelta(1), 2), ("a", T + dt.timedelta(1), 2), ("b", T, 3), (None, T, 4)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, v int")
    got = sorted(((r.k or ""), r.v) for r in latest_per_key(df, ["k"], "ts").collect())
    assert got == [("", 4), ("a", 2), ("b", 3)]


def test_previous_observation_skips_gaps(spark):
    df = spark.createDataFrame([("x", "2026-01", 1.0), ("x", "2026-04", 3.0), ("y", "2026-02", 5.0)], "s string, m string, v double")
    got = {(r.s, r.m): (r.pm, r.pv) for r in previous_observation(df, ["s"], "m", {"m": "pm", "v": "pv"}).collect()}
    assert got == {("x", "2026-01"): (None, None), ("x", "2026-04"): ("2026-01", 1.0), ("y", "2026-02"): (None, None)}


def test_top_k_per_group_ties_by_name(spark):
    df = spark.createDataFrame([("g", "b", 1.0), ("g", "a", 1.0), ("g", "c", 2.0), ("h", "z", 0.0)], "g string, n string, v double")
    got = [(r.g, r.n, r.r) for r in top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("n")], 2, "r").orderBy("g", "r").collect()]
    assert got == [("g", "c", 1), ("g", "a", 2), ("h", "z", 1)]


def test_surrogate_key_nulls_and_order(spark):
    df = spark.createDataFrame([("gen9ou", None, 7)], "a string, b string, c bigint")
    r = df.select(surrogate_key("a").alias("k1"), surrogate_key("a", "b").alias("k2"), surrogate_key("c").alias("k3")).first()
    assert r.k1 == "834cf3b5ee13303458ca35ab5402d769"
    import hashlib

    assert r.k2 == hashlib.md5(b"gen9ou-_dbt_utils_surrogate_key_null_").hexdigest()
    assert r.k3 == hashlib.md5(b"7").hexdigest()


def test_tier_parts(spark):
    df = spark.createDataFrame([("gen9ou",), ("gen7cup12",), ("ou",), ("gen12",), ("xgen3uu",)], "t string")
    got = [(r.t, r.g, r.f) for r in df.select("t", tier_generation("t").alias("g"), tier_format("t").alias("f")).collect()]
    assert got == [("gen9ou", 9, "ou"), ("gen7cup12", 7, "cup12"), ("ou", None, None), ("gen12", 12, None), ("xgen3uu", 3, "uu")]


def test_month_start_rejects_bad_text(spark):
    ok = spark.createDataFrame([("2026-03",)], "m string").select(month_start("m")).first()[0]
    assert ok == dt.date(2026, 3, 1)
    with pytest.raises(Exception):
        spark.createDataFrame([("2026-3",)], "m string").select(month_start("m")).collect()


def test_json_helpers(spark):
    df = spark.createDataFrame([('{"a": 1, "b": {"c": 2}, "a": 3}',), ("{'a': 1}",), ('{"a": NaN}',), ("",)], "j string")
    assert [r[0] for r in df.select(is_valid_json("j")).collect()] == [True, False, False, False]
    m = df.limit(1).select(parse_json("j", "map<string,string>").alias("m")).select(dedup_map_entries("m").alias("e")).first().e
    assert [(x.key, x.value) for x in m] == [("a", "3"), ("b", '{"c":2}')]
    with pytest.raises(Exception):
        spark.createDataFrame([("1.5",)], "t string").select(strict_bigint("t")).collect()
    assert spark.createDataFrame([(None,), ("-4",)], "t string").select(strict_bigint("t")).collect()[1][0] == -4


def test_checks(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (2, "b"), (None, "b")], "id bigint, c string")
    assert {(r.column_name, r.failures) for r in null_counts(df, ["id", "c"]).collect()} == {("id", 1), ("c", 1)}
    assert {(r.column_name, r.value, r.occurrences) for r in repeated_values(df, ["id", "c"]).collect()} == {("id", "1", 2), ("c", "b", 2)}
    assert [(r.value, r.occurrences) for r in values_outside(df, "c", ["a"]).collect()] == [("b", 2)]
    parent = spark.createDataFrame([(1,)], "id bigint")
    assert [(r.value, r.occurrences) for r in orphan_keys(df, "id", parent, "id").collect()] == [("2", 1)]


def test_short_stats_fail_the_dimension(spark):
    doc = pokemon_doc(7, "shorty", ["a"], stat_values=(1, 2, 3, 4, 5))
    with pytest.raises(Exception):
        dim_pokemon(stg_pokeapi_pokemon(envelope(spark, [doc]))).collect()
    two = pokemon_doc(8, "dual", ["a", "b"], stat_values=(1, 2, 3, 4, 5, 6))
    r = dim_pokemon(stg_pokeapi_pokemon(envelope(spark, [two]))).first()
    assert (r.type_1, r.type_2, r.base_stat_total, r.sprite_url) == ("a", "b", 21, None)
