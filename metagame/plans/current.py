"""The current-usage table: newest load of every (entity, tier, month), kept by upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metagame.operators.rows import latest_per_key
from metagame.sources.tables import RAW_SCHEMAS
from metagame.sources.versioned import VersionedTable

USAGE_KEY = ("pokemon_name", "tier", "month")
CURRENT_COLUMNS = ("pokemon_name", "tier", "month", "usage_pct", "rank", "raw_count", "ingested_at")


def merge_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of usage loads into current rows: a later ingested_at wins.

    An older or equal load changes nothing (rows tied on ingested_at are
    copies), so re-applying a batch, or applying batches in any order,
    gives the same table.
    """
    rows = batch.select(*CURRENT_COLUMNS)
    if current is not None:
        rows = current.select(*CURRENT_COLUMNS).unionByName(rows)
    return latest_per_key(rows, list(USAGE_KEY), "ingested_at").select(*CURRENT_COLUMNS)


def current_usage_table(spark: SparkSession, path: str) -> VersionedTable:
    """The keyed table at `path`, divided by month, so that a merge rewrites only the months of its batch."""
    return VersionedTable(spark, path, part_by="month")


def merge_into(table: VersionedTable, batch: DataFrame) -> None:
    """Merge a batch into a persistent keyed table; the months it does not touch keep their files."""
    parts = table.parts_of(batch)
    if parts:
        table.replace_parts(merge_latest(table.read(parts), batch))


def load_batches(raw_usage: DataFrame) -> list[DataFrame]:
    """raw_usage split into batches of loads by the month they were loaded, newest month first.

    Applying them in this order makes every later batch hold older loads,
    which the merge must not let overwrite newer rows. Each batch is a range
    of load times, which the scan can skip files by.
    """
    load_month = F.date_format("ingested_at", "yyyy-MM-01")
    months = [r[0] for r in raw_usage.select(load_month.alias("m")).distinct().orderBy(F.col("m").desc()).collect()]
    return [
        raw_usage.where(
            (F.col("ingested_at") >= F.lit(m).cast("timestamp"))
            & (F.col("ingested_at") < F.add_months(F.lit(m).cast("date"), 1).cast("timestamp"))
        )
        for m in months
    ]


def merge_latest_usage(raw_usage: DataFrame, table_path: str) -> DataFrame:
    """Apply all usage loads, batch by batch, to the keyed current-usage table at `table_path`."""
    table = current_usage_table(raw_usage.sparkSession, table_path)
    for batch in load_batches(raw_usage):
        merge_into(table, batch)
    return read_current_usage(table)


def read_current_usage(table: VersionedTable) -> DataFrame:
    """All rows of the keyed table; none if nothing was merged yet."""
    rows = table.read()
    if rows is None:
        schema = [f for name in CURRENT_COLUMNS for f in RAW_SCHEMAS["raw_usage"].fields if f.name == name]
        return table.spark.createDataFrame([], StructType(schema))
    return rows


# Expected result as DuckDB SQL over raw_usage; the keyed table after all batches.
CURRENT_USAGE_SQL = """
SELECT pokemon_name, tier, month, usage_pct, rank, raw_count, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY pokemon_name, tier, month ORDER BY ingested_at DESC) AS rn
      FROM raw_usage)
WHERE rn = 1
"""
