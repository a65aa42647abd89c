"""Assessing landed responses and flattening snapshot documents, checked against plain Python."""

import datetime as dt
import os

import pytest
from metagame.plans.marts import flatten_moves
from metagame.sources import responses as R
from metagame.sources.tables import RAW_SCHEMAS, read_table
from tests import brute

T = dt.datetime(2027, 1, 7, 9, 0, 0)
URL = "https://stats.example.org/2026-01/chaos/gen9ou-1695.json"

# Made-up response bodies covering the ways a landed document can be bad.
CASES = [
    ("snapshot", 200, '{"data":{"A":{"usage":0.5}}}', "loaded"),
    ("snapshot", 200, '{"data":{}}', "loaded"),
    ("snapshot", 200, '{"info":{}}', "loaded"),
    ("snapshot", 200, '{"data":{"A":{"usage":0.1},"B":{"usage":0.2},"A":{"usage":0.3}}}', "loaded"),
    ("snapshot", 200, '{"data":{"A":{"usage":null}}}', "failed"),
    ("snapshot", 200, '{"data":{"A":{"usage":0.1,"Teammates":null}}}', "failed"),
    ("snapshot", 200, '{"data":{"A":5}}', "failed"),
    ("snapshot", 200, '{"data":{"A":null}}', "failed"),
    ("snapshot", 200, '{"data":null}', "failed"),
    ("snapshot", 200, '{"data":[1]}', "failed"),
    ("snapshot", 200, '{"data":{"A":{"usage":0.1}', "failed"),
    ("snapshot", 200, '{"data":{}} trailing', "failed"),
    ("snapshot", 200, '{"data":{}}]', "failed"),
    ("snapshot", 200, '{"data":{}}] junk', "failed"),
    ("snapshot", 200, '{"data":{}},{}]', "failed"),
    ("snapshot", 200, '{"data":{"A":{"usage":"abc"}}}', "loaded"),
    ("snapshot", 200, '{"data":{"A":{"Raw count":1.5},"B":{"Raw count":null}}}', "loaded"),
    ("snapshot", 200, "[1, 2]", "failed"),
    ("snapshot", 200, None, "failed"),
    ("snapshot", 404, "Not Found", "skipped"),
    ("snapshot", 500, None, "failed"),
    ("snapshot", 502, "<html><body>Bad Gateway</body></html>", "failed"),
    ("listing", 200, "<html>x</html>", "loaded"),
    ("listing", 503, "<html>down</html>", "failed"),
    ("listing", 200, None, "failed"),
    ("pokemon", 200, '{"id": 1}', "loaded"),
    ("pokemon", 200, '{"id": 1, "id": 2}', "loaded"),
    ("pokemon", 200, '{"id": 1', "failed"),
    ("pokemon", 200, '{"id": 1}]', "failed"),
    ("pokemon", 200, '{"id": 1}, 2', "failed"),
    ("pokemon", 200, '{"id": 1},2]', "failed"),
    ("pokemon", 200, '{"id": 1},0] junk', "failed"),
    ("pokemon", 200, '1,"b":0} junk', "failed"),
    ("pokemon", 404, '{"detail": "Not found."}', "failed"),
    ("sets", 200, '"text"', "loaded"),
    ("sets", 500, None, "failed"),
]


def test_outcomes(spark):
    rows = [(i, T, k, URL, s, b) for i, (k, s, b, _) in enumerate(CASES)]
    got = {r.fetch_id: r.outcome for r in R.classify_responses(spark.createDataFrame(rows, RAW_SCHEMAS["fetch_log"])).collect()}
    assert [got[i] for i in range(len(CASES))] == [c[3] for c in CASES]


def test_repeated_key_keeps_first_position_last_value(spark):
    body = '{"data":{"B":{"usage":0.1},"A":{"usage":0.2},"B":{"usage":0.3,"Raw count":7},"C":{"usage":0.2}}}'
    log = spark.createDataFrame([(1, T, "snapshot", URL, 200, body)], RAW_SCHEMAS["fetch_log"])
    got = [(r.pokemon_name, r.usage_pct, r.rank, r.raw_count) for r in R.parse_usage(R.loaded_snapshots(R.assess_responses(log))).orderBy("rank").collect()]
    assert got == [("B", 0.3, 1, 7), ("A", 0.2, 2, 0), ("C", 0.2, 3, 0)]
    assert got == brute.usage_rows(body)


def test_numbers_in_other_spellings_lose_no_row(spark):
    body = '{"data":{"A":{"usage":1,"Raw count":12.0,"Teammates":{"B":"0.5","C":3,"D":"x"},"Moves":{"M":"0.5","N":2}}}}'
    docs = R.loaded_snapshots(R.assess_responses(spark.createDataFrame([(1, T, "snapshot", URL, 200, body)], RAW_SCHEMAS["fetch_log"])))
    assert [(r.usage_pct, r.raw_count) for r in R.parse_usage(docs).collect()] == [(1.0, 12)]
    assert {(r.teammate_name, r.usage_rate) for r in R.parse_teammates(docs).collect()} == {("B", 0.5), ("C", 3.0), ("D", None)}
    assert {(r.move_name, r.move_usage_pct) for r in flatten_moves(docs).collect()} == {("M", 0.5), ("N", 2.0)}


def test_counts_that_are_no_whole_numbers_lose_no_entity(spark):
    body = '{"data":{"A":{"usage":"x","Raw count":null},"B":{"usage":0.5,"Raw count":1.5},"C":{"usage":0.7}}}'  # made up
    docs = R.loaded_snapshots(R.assess_responses(spark.createDataFrame([(1, T, "snapshot", URL, 200, body)], RAW_SCHEMAS["fetch_log"])))
    assert [(r.pokemon_name, r.usage_pct, r.raw_count) for r in R.parse_usage(docs).collect()] == [("C", 0.7, 0), ("B", 0.5, 0), ("A", 0.0, 0)]


# Made-up snapshots with the number of entities, how many have a value that does not fit, and the fields at fault.
STRICT_CASES = [
    ('{"data":{"A":{"usage":0.5,"Raw count":5,"Teammates":{"B":1,"C":-2.5e3}},"B":{}}}', (2, 0, [])),
    ('{"info":{}}', (0, 0, [])),
    ('{"data":{"A":{"usage":"5"},"B":{"usage":null},"C":{"usage":1}}}', (3, 2, ["usage"])),
    ('{"data":{"A":{"Raw count":1.0},"B":{"Raw count":1.5},"C":{"Raw count":"1"},"D":{"Raw count":99999999999999999999},"E":{"Raw count":null}}}', (5, 4, ["Raw count"])),
    ('{"data":{"A":{"Teammates":{"B":"1"}},"B":{"Teammates":{"B":null}},"C":{"Teammates":"{}"},"D":{"Teammates":[1]},"E":{"Teammates":null},"F":{"Teammates":{}}}}', (6, 5, ["Teammates"])),
    ('{"data":{"A":{"usage":"x","usage":1,"Moves":{"M":1,"M":2},"Teammates":{"B":"x","B":2}}}}', (1, 0, [])),
    ('{"data":{"A":{"usage":1,"usage":"x"},"A":{"usage":2,"Teammates":{},"Teammates":3}}}', (1, 1, ["Teammates"])),
    ('{"data":{"A":{"usage":true,"Raw count":{},"Teammates":5}}}', (1, 1, ["Raw count", "Teammates", "usage"])),
    ('{"data":{"A":5}}', None),
    ('{"data":[]}', None),
    ('{"data":{}},{}]', None),
]


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_against_plain_python(spark, data_dir, folder):
    log = read_table(spark, os.path.join(data_dir, folder), "fetch_log").where("kind = 'snapshot'")
    rows = log.collect()
    assessed = {r.fetch_id: r.outcome for r in R.classify_responses(log).collect()}
    assert assessed == {r.fetch_id: brute.assess_snapshot(r.status, r.body) for r in rows}
    docs = R.loaded_snapshots(R.assess_responses(log))
    want_usage, want_edges = [], []
    for r in rows:
        if assessed[r.fetch_id] == "loaded":
            want_usage += [(r.url, *x) for x in brute.usage_rows(r.body)]
            want_edges += [(r.url, *x) for x in brute.teammate_rows(r.body)]
    usage = R.parse_usage(docs.withColumnRenamed("source_url", "u")).join(
        docs.select("ingested_at", "tier", "month", "source_url"), ["ingested_at", "tier", "month"]
    )
    got_usage = [(r.source_url, r.pokemon_name, r.usage_pct, r.rank, r.raw_count) for r in usage.collect()]
    assert sorted(got_usage) == sorted(want_usage)
    edges = R.parse_teammates(docs).join(docs.select("ingested_at", "tier", "month", "source_url"), ["ingested_at", "tier", "month"])
    got_edges = [(r.source_url, r.pokemon_name, r.teammate_name, r.usage_rate) for r in edges.collect()]
    assert sorted(got_edges) == sorted(want_edges)


def test_url_parts(spark):
    log = spark.createDataFrame(
        [(1, T, "snapshot", "https://stats.example.org/2019-10/chaos/gen7cup12-1630.json", 200, '{"data":{}}')],
        RAW_SCHEMAS["fetch_log"],
    )
    r = R.loaded_snapshots(R.assess_responses(log)).collect()[0]
    assert (r.tier, r.month) == ("gen7cup12", "2019-10")
