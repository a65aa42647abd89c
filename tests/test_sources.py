"""Loading and landing files into raw tables."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from metagame.plans.analyses import top_team
from metagame.plans.warehouse import Warehouse
from metagame.sources.tables import RAW_SCHEMAS, append_rows, land_documents, load_ndjson, read_table, replace_table, stored_table


def test_land_documents_keeps_bytes(spark):
    folder = tempfile.mkdtemp(prefix="landing-test-")
    docs = {"a.json": '{"id": 1, "name": "x"}', "b.json": '{"id": 2,\n "name": "y"}'}
    for name, body in docs.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write(body)
    rows = land_documents(spark, folder, dt.datetime(2027, 1, 7, 6, 0, 0)).collect()
    assert sorted(r.payload for r in rows) == sorted(docs.values())
    assert all(r.ingested_at == dt.datetime(2027, 1, 7, 6, 0, 0) for r in rows)


def usage(spark, months):
    rows = [(dt.datetime(2027, 1, 7), "gen9ou", month, name, 0.5, i + 1, 9) for month in months for i, name in enumerate("AB")]
    return spark.createDataFrame(rows, RAW_SCHEMAS["raw_usage"])


def test_a_month_is_read_without_the_files_of_others(spark, tmp_path):
    base = str(tmp_path)
    usage(spark, ["2025-12"]).write.parquet(f"{base}/raw_usage.parquet")  # written before months had folders
    append_rows(usage(spark, ["2026-01", "2026-02"]), base, "raw_usage")
    append_rows(usage(spark, ["2026-02"]), base, "raw_usage")
    assert read_table(spark, base, "raw_usage").count() == 8
    february = read_table(spark, base, "raw_usage", ["2026-02"])
    assert february.count() == 4 and february.columns == RAW_SCHEMAS["raw_usage"].names
    opened = [f.split("raw_usage.parquet/")[1] for f in february.inputFiles()]
    assert opened and all(f.startswith("of=2026-02/") or "/" not in f for f in opened)
    assert read_table(spark, base, "raw_usage", ["2025-12"]).count() == 2
    edges = [(dt.datetime(2027, 1, 7), "gen9ou", month, "A", mate, 1.0) for month, mate in (("2026-01", "B"), ("2026-02", "C"))]
    append_rows(spark.createDataFrame(edges, RAW_SCHEMAS["raw_teammates"]), base, "raw_teammates")
    team = top_team(Warehouse(spark, base), month="2026-02")
    assert [r.pokemon_name for r in team.collect()] == ["A", "C"]
    assert not any("of=2026-01" in f for f in team.inputFiles())


def test_a_write_that_crashes_leaves_the_earlier_copy(spark, tmp_path):
    base = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        stored_table(spark, base, "numbers")
    assert replace_table(spark.range(5), base, "numbers").count() == 5
    before = stored_table(spark, base, "numbers")
    broken = spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("made up"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="made up"):
        replace_table(broken, base, "numbers")
    assert stored_table(spark, base, "numbers").count() == 5
    replace_table(before.where("id < 3"), base, "numbers")  # a table may be rewritten from itself
    assert stored_table(spark, base, "numbers").count() == 3 and before.count() == 5
