"""Streaming ingest and keyed merges: restarts lose nothing and double nothing."""

import os
import tempfile

from pyspark.sql import functions as F

from metagame.plans.current import CURRENT_COLUMNS, current_usage_table, merge_into, merge_latest, merge_latest_usage
from metagame.sources.tables import read_table


def _multiset(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_merge_any_order_and_replay(spark, data_dir):
    raw = read_table(spark, os.path.join(data_dir, "odd"), "raw_usage")
    want = merge_latest(None, raw)
    newest_first = merge_latest_usage(raw, tempfile.mkdtemp(prefix="merge-test-"))
    assert _multiset(newest_first, CURRENT_COLUMNS) == _multiset(want, CURRENT_COLUMNS)
    # applying a batch again, and an older batch late, changes nothing
    again = merge_latest(merge_latest(want, raw.limit(50)), raw.orderBy("ingested_at").limit(100))
    assert _multiset(again, CURRENT_COLUMNS) == _multiset(want, CURRENT_COLUMNS)


def test_merge_rewrites_only_the_months_of_its_batch(spark, data_dir):
    raw = read_table(spark, os.path.join(data_dir, "odd"), "raw_usage")
    path = tempfile.mkdtemp(prefix="merge-test-")
    merge_latest_usage(raw, path)
    table = current_usage_table(spark, path)
    before = table.part_folders()
    month = sorted(before)[-1]
    later = raw.where(F.col("month") == month).withColumn("ingested_at", F.lit("2099-01-01").cast("timestamp"))
    merge_into(table, later.withColumn("usage_pct", F.lit(7.0)))
    after = table.part_folders()
    assert {m for m in after if after[m] != before.get(m)} == {month}
    assert table.read().where("usage_pct = 7").count() == later.select("pokemon_name", "tier").distinct().count()
