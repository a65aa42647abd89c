"""Data-quality checks over any DataFrame.

Each check returns the offending values with their counts (an empty result
is a pass), computed with one aggregation per table rather than one query
per rule: not-null counts share a single pass, unique columns share a
single shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, failures): rows where each column is NULL, in one pass."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns])
    stack = F.inline(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in columns])
    )
    return agg.select(stack)


def repeated_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, occurrences): non-NULL values seen more than once, per column.

    All columns are checked with one shuffle: each row contributes one
    (column, value-as-text) pair per column, and the pairs are counted with
    a map-side partial aggregation.
    """
    pairs = df.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
            )
        )
    ).where(F.col("value").isNotNull())
    return (
        pairs.groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def values_outside(df: DataFrame, column: str, accepted: Sequence) -> DataFrame:
    """(value, occurrences): non-NULL values of a column not in the accepted list."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(list(accepted)))
        .groupBy(c.cast("string").alias("value"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
    )


def orphan_keys(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """(value, occurrences): non-NULL foreign keys without a parent row."""
    keys = parent.select(F.col(pk).alias(fk)).distinct()
    return (
        child.where(F.col(fk).isNotNull())
        .join(keys, fk, "left_anti")
        .groupBy(F.col(fk).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
    )
