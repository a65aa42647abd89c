"""Shrinking the append-only statistics tables to the rows that still count."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metagame.plans.staging import mark_newest
from metagame.sources.tables import MONTH_FOLDER, STATE, STATISTICS_TABLES, is_complete, next_version, read_table, subfolders, table_path

#: Columns that name a record; its newest load counts.
KEYS = {
    "raw_usage": ["pokemon_name", "tier", "month"],
    "raw_teammates": ["pokemon_name", "teammate_name", "tier", "month"],
    "raw_movesets": ["tier", "month"],
}


def _judged(rows: DataFrame, name: str) -> DataFrame:
    """Rows with `_newest`: whether each is the one that stays of its key."""
    if name == "raw_movesets":  # documents are too large to be shuffled
        return mark_newest(rows, KEYS[name], ["ingested_at"], "_newest")
    return rows.withColumn("_newest", F.row_number().over(Window.partitionBy(*KEYS[name]).orderBy(F.desc("ingested_at"))) == 1)


def compact_raw_tables(spark: SparkSession, base: str, out_base: str | None = None) -> DataFrame:
    """Keep the newest row of every record in the tables of `base`; archive the others.

    A table's new copy is written in one job, with the rows that stay and those
    that are archived in folders of their own. It lies in `out_base`, or beside
    the rows before, which readers see until it is complete. Nothing is
    deleted, so a run that stops leaves all as it was. No rows may be
    appended meanwhile. Returns each month's rows before and after.
    """
    counts = []
    for name in STATISTICS_TABLES:
        state = F.when(F.col("_newest"), "kept").otherwise("removed")
        rows = _judged(read_table(spark, base, name), name).withColumn(STATE, state).withColumn(MONTH_FOLDER, F.col("month"))
        copy = next_version(spark, table_path(out_base or base, name))
        rows.drop("_newest").write.partitionBy(STATE, MONTH_FOLDER).parquet(copy)
        counts.append(spark.read.schema(f"month string, {STATE} string").parquet(copy).withColumn("table_name", F.lit(name)))
    return (
        reduce(DataFrame.unionByName, (c.select("table_name", "month", STATE) for c in counts))
        .groupBy("table_name", "month")
        .agg(F.count("*").alias("rows_before"), F.count_if(F.col(STATE) == "kept").alias("rows_after"))
    )


def archived_rows(spark: SparkSession, base: str, name: str) -> DataFrame | None:
    """All rows that compactions have taken out of a table; None if there was none."""
    path = table_path(base, name)
    copies = [f"{path}/{v}" for v in subfolders(spark, path, "v=") if is_complete(spark, f"{path}/{v}")]
    removed = [f"{copy}/{folder}" for copy in copies for folder in subfolders(spark, copy, f"{STATE}=removed")]
    return spark.read.option("recursiveFileLookup", "true").parquet(*removed) if removed else None
