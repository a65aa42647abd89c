"""Shapes of the physical plans: pushdown, map-side limits, no Python in the hot path."""

import re

from metagame import jobs
from metagame.plans.learned import closest_partners
from metagame.plans.staging import mark_newest
from metagame.plans.warehouse import Warehouse
from metagame.sources.responses import assess_snapshots
from metagame.sources.tables import read_table


def formatted(spark):
    return spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_limits_before_shuffle(spark, sf001):
    plan = _plan(jobs.stg_smogon_usage(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_tier_filter_reaches_scan(spark, sf001):
    plan = jobs.meta_shifts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(tier,gen9ou\)", plan)


def test_no_python_and_no_cartesian_in_warehouse(spark, sf001):
    wh = Warehouse(spark, sf001)
    for name in ("fct_usage", "fct_moveset", "int_teammate_pairs", "int_type_matchups"):
        plan = _plan(wh.model(name))
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert node not in plan, (name, node)


def test_documents_are_not_shuffled(spark, sf001):
    """Of every exchange, the columns that it moves are listed under its number in the formatted plan."""
    plan = jobs.stg_smogon_movesets(spark, sf001)._jdf.queryExecution().explainString(formatted(spark))
    moved = re.findall(r"\(\d+\) (?:Broadcast)?Exchange\nInput \[\d+\]: \[([^\]]*)", plan)
    assert moved and not any("payload" in columns for columns in moved)


def _exchanges(spark, df):
    """Of every exchange, the columns that it moves."""
    plan = df._jdf.queryExecution().explainString(formatted(spark))
    return re.findall(r"\(\d+\) (?:Broadcast)?Exchange\nInput \[\d+\]: \[([^\]]*)", plan)


def test_centrality_moves_links_once(spark, sf001):
    assert len(_exchanges(spark, jobs.teammate_centrality(spark, sf001))) == 1


def test_closest_partners_are_found_where_the_links_are(spark, sf001):
    assert len(_exchanges(spark, closest_partners(jobs.edges_by_snapshot(spark, sf001)))) == 1


def test_documents_stay_where_they_are_however_many(spark, sf001):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        for documents in (jobs.stg_smogon_movesets(spark, sf001), mark_newest(read_table(spark, sf001, "raw_movesets"), ["tier", "month"], ["ingested_at"], "newest")):
            moved = _exchanges(spark, documents)
            assert moved and not any("payload" in columns for columns in moved)
    finally:
        spark.conf.set(threshold, before)


def test_landed_snapshots_are_dealt_out(spark, sf001):
    plan = assess_snapshots(read_table(spark, sf001, "fetch_log"))._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning(url" in plan
