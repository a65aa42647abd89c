"""A keyed table in one folder whose writes replace only the parts they touch.

Plain Parquet has no in-place update, so a write adds a folder (`v=00000002/`)
with a new copy of each part that changes, and readers take the newest complete
copy of every part. A folder is complete once it has its `_SUCCESS` marker: a
crashed write leaves one that readers ignore and the next write skips past.
Earlier copies stay as they are, for readers that still use them. Folders are
listed through Hadoop's FileSystem, so any cluster file system works.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def subfolders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the folders below `path` that start with `prefix`, ascending."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory() and st.getPath().getName().startswith(prefix))


def is_complete(spark: SparkSession, folder: str) -> bool:
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def next_version(spark: SparkSession, path: str) -> str:
    """A new folder for a write; crashed ones are skipped past."""
    versions = subfolders(spark, path, "v=")
    return f"{path}/v={int(versions[-1].removeprefix('v=')) + 1 if versions else 1:08d}"


class VersionedTable:
    """Rows are divided into parts by the text of column `part_by`, of which there should be few values."""

    def __init__(self, spark: SparkSession, path: str, part_by: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.part_by = part_by

    def _part(self) -> Column:
        """The part of a row, in characters that any file system takes."""
        return F.coalesce(F.regexp_replace(F.col(self.part_by), "[^0-9A-Za-z-]", "_"), F.lit("none"))

    def part_folders(self) -> dict[str, str]:
        """Folder of the newest complete copy of every part."""
        newest = {}
        for version in subfolders(self.spark, self.path, "v="):
            if is_complete(self.spark, f"{self.path}/{version}"):
                for part in subfolders(self.spark, f"{self.path}/{version}", "part="):
                    newest[part.removeprefix("part=")] = f"{self.path}/{version}/{part}"
        return newest

    def read(self, parts: list[str] | None = None) -> DataFrame | None:
        """The rows of all parts, or of those named; None if there are none."""
        folders = [f for part, f in self.part_folders().items() if parts is None or part in parts]
        return self.spark.read.parquet(*folders) if folders else None

    def parts_of(self, rows: DataFrame) -> list[str]:
        return [r.part for r in rows.select(self._part().alias("part")).distinct().collect()]

    def replace_parts(self, rows: DataFrame) -> None:
        """Write `rows` as the new contents of every part that they belong to; other parts stay."""
        # rebalancing gives each part few files and splits parts that are large
        parted = rows.withColumn("part", self._part()).hint("rebalance", "part")
        parted.write.mode("errorifexists").partitionBy("part").parquet(next_version(self.spark, self.path))
