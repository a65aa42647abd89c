"""Full warehouse build and the scheduled monthly refresh.

The build stages every raw table, publishes staging and intermediate models
as temporary views (not stored), writes the five dimensions and then the two
facts over them, replacing earlier contents, and evaluates the quality rules
on the result. Staged usage feeds four models, so it is kept in memory for
the length of the build instead of being deduplicated once per table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from metagame.plans import marts, quality
from metagame.plans.ingest import ingest_snapshots
from metagame.plans.warehouse import Warehouse
from metagame.sources.tables import RAW_SCHEMAS, STATISTICS_TABLES, current_path, replace_table, stored_table

QUALITY_TABLE = "quality_report"


def _write(df: DataFrame, out_base: str, name: str) -> dict[str, int]:
    """Write a table; return its number of rows, `rows`, and of nulls in each column declared not null, counted on the way."""
    obs = Observation(name)
    nulls = [F.count_if(F.col(c).isNull()).alias(f"nulls in {c}") for c in quality.NOT_NULL.get(name, ())]
    replace_table(df.observe(obs, F.count(F.lit(1)).alias("rows"), *nulls), out_base, name)
    return obs.get


def publish_views(wh: Warehouse) -> None:
    """Expose the staging and intermediate models under their names, unstored."""
    for name in Warehouse.STAGING + Warehouse.INTERMEDIATE:
        wh.model(name).createOrReplaceTempView(name)


def build_warehouse(wh: Warehouse, out_base: str, with_report: bool = True) -> DataFrame:
    """Rebuild all marts into `out_base`; return (table_name, row_count) per table written.

    Dimensions are written first; facts are then built from the written
    dimensions. Rebuilding on the same input gives identical tables. When
    `with_report`, the quality report is evaluated on the new marts and
    stored as the `quality_report` table.
    """
    spark = wh.spark
    publish_views(wh)
    # Staged usage and catalogs feed several marts and most quality rules: keep
    # them for the length of the build. The largest two, edges and documents,
    # have few consumers and are read again instead.
    kept = [wh.model(name).persist() for name in Warehouse.STAGING if name not in ("stg_smogon_teammates", "stg_smogon_movesets")]
    staged = wh.stg_smogon_usage
    try:
        counts: dict[str, dict[str, int]] = {}
        for name in Warehouse.DIMENSIONS:
            counts[name] = _write(wh.model(name), out_base, name)
        dims = {name: stored_table(spark, out_base, name) for name in Warehouse.DIMENSIONS}
        facts = {
            "fct_usage": marts.fct_usage(staged, dims["dim_pokemon"], dims["dim_tiers"], dims["dim_months"]),
            "fct_moveset": marts.fct_moveset(
                wh.stg_smogon_movesets, dims["dim_pokemon"], dims["dim_moves"], dims["dim_tiers"], dims["dim_months"]
            ),
        }
        for name, df in facts.items():
            counts[name] = _write(df, out_base, name)
        if with_report:
            report = quality.quality_report(built_models(wh, out_base), spark, counts)
            _write(report, out_base, QUALITY_TABLE)
    finally:
        for df in kept:
            df.unpersist()
    return spark.createDataFrame([(name, n["rows"]) for name, n in counts.items()], "table_name string, row_count bigint")


def built_models(wh: Warehouse, out_base: str):
    """Model lookup for checks after a build: marts from their tables, the rest as views."""
    stored = set(Warehouse.DIMENSIONS + Warehouse.FACTS)

    def model(name: str) -> DataFrame:
        if name in stored:
            return stored_table(wh.spark, out_base, name)
        return wh.model(name)

    return model


def monthly_refresh(spark: SparkSession, raw_base: str, fetch_log: DataFrame, work_base: str) -> DataFrame:
    """Ingest landed statistics, rebuild the warehouse from all raw rows, report quality.

    New statistics rows are appended to the raw tables in `work_base` (the
    same folder as `raw_base` in a deployment that owns its raw tables). The
    build reads the raw tables of `raw_base` plus those appended rows. A
    document that fails to ingest is quarantined and does not stop the build.
    Returns the quality report (one row per rule) of the rebuilt warehouse.
    """
    ingest_snapshots(fetch_log, work_base)
    tables: dict[str, DataFrame] = {}
    if os.path.abspath(raw_base) != os.path.abspath(work_base):
        for name in STATISTICS_TABLES:
            # one scan of both folders, so that staging can tell rows by their file
            reader = spark.read.option("recursiveFileLookup", "true").schema(RAW_SCHEMAS[name])
            tables[name] = reader.parquet(current_path(spark, raw_base, name), current_path(spark, work_base, name))
    wh = Warehouse(spark, raw_base, tables=tables)
    build_warehouse(wh, work_base, with_report=True)
    return stored_table(spark, work_base, QUALITY_TABLE)
