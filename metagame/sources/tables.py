"""Raw table schemas and table-folder access.

A table folder holds one Parquet dataset per table, named `<table>.parquet`.
Raw tables are append-only, and rows of a month lie in folders of their own.
Marts are replaced in full: a new copy is written beside the old one, and readers
take the newest that is complete.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metagame.functions.json import STRICT_JSON
from metagame.sources.versioned import is_complete, next_version, subfolders

_ENVELOPE = T.StructType(
    [
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("source_url", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

_SNAPSHOT = T.StructType(
    [
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("tier", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("source_url", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_usage": T.StructType(
        [
            T.StructField("ingested_at", T.TimestampType()),
            T.StructField("tier", T.StringType()),
            T.StructField("month", T.StringType()),
            T.StructField("pokemon_name", T.StringType()),
            T.StructField("usage_pct", T.DoubleType()),
            T.StructField("rank", T.LongType()),
            T.StructField("raw_count", T.LongType()),
        ]
    ),
    "raw_teammates": T.StructType(
        [
            T.StructField("ingested_at", T.TimestampType()),
            T.StructField("tier", T.StringType()),
            T.StructField("month", T.StringType()),
            T.StructField("pokemon_name", T.StringType()),
            T.StructField("teammate_name", T.StringType()),
            T.StructField("usage_rate", T.DoubleType()),
        ]
    ),
    "raw_movesets": _SNAPSHOT,
    "raw_open_movesets": _SNAPSHOT,
    "raw_pokemon": _ENVELOPE,
    "raw_moves": _ENVELOPE,
    "raw_types": _ENVELOPE,
    "raw_abilities": _ENVELOPE,
    "raw_evolutions": _ENVELOPE,
    "raw_sets": _ENVELOPE,
    "fetch_log": T.StructType(
        [
            T.StructField("fetch_id", T.LongType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("kind", T.StringType()),
            T.StructField("url", T.StringType()),
            T.StructField("status", T.IntegerType()),
            T.StructField("body", T.StringType()),
        ]
    ),
}

STATISTICS_TABLES = ("raw_usage", "raw_teammates", "raw_movesets")
CATALOG_TABLES = ("raw_pokemon", "raw_moves", "raw_types", "raw_abilities", "raw_evolutions")


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def current_path(spark: SparkSession, base: str, name: str) -> str:
    """The folder that holds a table's rows now: its newest complete copy, or the table's own folder if it has none."""
    path = table_path(base, name)
    for version in reversed(subfolders(spark, path, "v=")):
        if is_complete(spark, f"{path}/{version}"):
            kept = subfolders(spark, f"{path}/{version}", f"{STATE}=kept")
            return "/".join([path, version, *kept])
    return path


#: Folders of a compacted copy: rows that are `kept`, and those that were `removed`.
STATE = "state"
#: Folders of a month's rows, named by this column; the rows keep their own `month` column.
MONTH_FOLDER = "of"


def read_table(spark: SparkSession, base: str, name: str, months: Sequence[str] | None = None) -> DataFrame:
    """Read a table of a folder; raw tables are read against their declared schema.

    Files are found at any depth, so rows appended by batches and by streams,
    which keep a folder for each micro-batch, are all read. With `months`, only
    the files of these months are opened, and those that are not divided by month.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    path = current_path(spark, base, name)
    if months is None:
        return reader.parquet(path)
    paths = _month_paths(spark, path, months)
    rows = reader.parquet(*paths) if paths else spark.createDataFrame([], RAW_SCHEMAS[name])
    return rows.where(F.col("month").isin(list(months)))


def _month_paths(spark: SparkSession, path: str, months: Sequence[str]) -> list[str]:
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    fs = hadoop.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hadoop.Path(path)).isFile():
        return [path]
    patterns = [f"{path}/*.parquet", *(f"{path}{streamed}/{MONTH_FOLDER}={month}" for month in months for streamed in ("", "/stream=*/batch=*"))]
    return [str(found.getPath()) for pattern in patterns for found in fs.globStatus(hadoop.Path(pattern)) or []]


def write_rows(rows: DataFrame, path: str, mode: str) -> None:
    """Write rows of a raw table, each month's into its own folder if they have months."""
    if "month" in rows.columns:
        rows.withColumn(MONTH_FOLDER, F.col("month")).write.mode(mode).partitionBy(MONTH_FOLDER).parquet(path)
    else:
        rows.write.mode(mode).parquet(path)


class RawTables:
    """Lazy access to the raw tables of one folder: `raw.usage`, `raw["raw_pokemon"]`.

    With `months`, the statistics tables have only the rows of these months.
    """

    def __init__(self, spark: SparkSession, base: str, months: Sequence[str] | None = None):
        self.spark = spark
        self.base = base
        self.months = months

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name, self.months if name in STATISTICS_TABLES else None)

    def __getattr__(self, short: str) -> DataFrame:
        if short.startswith("_"):
            raise AttributeError(short)
        name = short if short == "fetch_log" else f"raw_{short}"
        return self[name]


def append_rows(df: DataFrame, base: str, name: str) -> None:
    """Append to a raw table, creating it on first write. Never updates or deletes."""
    out = df
    if name in RAW_SCHEMAS:
        out = df.select(*[f.name for f in RAW_SCHEMAS[name].fields])
    write_rows(out, current_path(df.sparkSession, base, name), "append")


def replace_table(df: DataFrame, base: str, name: str) -> DataFrame:
    """Write a table in full as its new contents, and return its read-back.

    The rows go into a new folder beside the earlier copies. Until that is
    complete, and after a crash on the way, readers see the copy before.
    """
    df.write.mode("errorifexists").parquet(next_version(df.sparkSession, table_path(base, name)))
    return stored_table(df.sparkSession, base, name)


def stored_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The newest complete copy of a table that is replaced in full."""
    path = current_path(spark, base, name)
    if path == table_path(base, name):
        raise FileNotFoundError(f"No complete copy of {name} in {base}")
    return spark.read.parquet(path)


def stream_path(base: str, name: str) -> str:
    """Path for the streaming file source: the table folder, or a glob matching a single-file table."""
    path = table_path(base, name)
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


# JSON types (as Spark names those of variants) that fit a column; a timestamp is written as text.
_FITTING_JSON = {
    T.StringType(): "STRING",
    T.TimestampType(): "STRING",
    T.LongType(): "BIGINT",
    T.IntegerType(): "BIGINT",
    T.DoubleType(): "BIGINT|DOUBLE|DECIMAL.*",
}


def load_ndjson(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Newline-delimited JSON rows of a raw table, against its declared schema.

    Every raw column is required. Reading fails on a malformed line, a missing
    or null value, and a value of another type (a number where text belongs),
    instead of loading a partial table.
    """
    fields = RAW_SCHEMAS[name].fields
    as_written = T.StructType([T.StructField(f.name, T.VariantType()) for f in fields])
    rows = spark.read.schema(as_written).options(mode="FAILFAST", **STRICT_JSON).json(path)

    def required(f: T.StructField) -> Column:
        fits = F.schema_of_variant(f.name).rlike(f"^({_FITTING_JSON[f.dataType]})$")
        wrong = F.raise_error(F.lit(f"{name}.{f.name} is required as {f.dataType.simpleString()}"))
        return F.when(fits, F.variant_get(f.name, "$", f.dataType.simpleString())).otherwise(wrong.cast(f.dataType))

    return rows.select(*[required(f).alias(f.name) for f in fields])


def land_documents(spark: SparkSession, path: str, run_ts) -> DataFrame:
    """Wrap each JSON document file under `path`, unchanged, as (ingested_at, source_url, payload).

    One row per file, read whole; `source_url` is the file's path and
    `ingested_at` the run's timestamp (passed in, so reruns are reproducible).
    Spark's file scans skip files of no bytes; `empty_files` lists them.
    """
    return spark.read.text(path, wholetext=True).select(
        F.lit(run_ts).cast("timestamp").alias("ingested_at"),
        F.col("_metadata.file_path").alias("source_url"),
        F.col("value").alias("payload"),
    )


def empty_files(spark: SparkSession, path: str) -> list[str]:
    """Files of no bytes anywhere below `path`, which may be a pattern; hidden ones are left out, as in Spark's scans."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    fs = hadoop.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for root in fs.globStatus(hadoop.Path(path)) or []:
        files = fs.listFiles(root.getPath(), True)
        while files.hasNext():
            file = files.next()
            if file.getLen() == 0 and not file.getPath().getName().startswith(("_", ".")):
                found.append(str(file.getPath()))
    return sorted(found)
