"""Row selection per key: newest version, previous observation, top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def latest_per_key(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Keep one row per key: the one with the greatest `ts`.

    Rows tied on `ts` are expected to be copies, so any of them may win.
    Planned as a row number filtered to 1; Spark turns that into a
    WindowGroupLimit on each side of the shuffle, so reloads are thinned
    before they are exchanged.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(ts).desc())
    return (
        df.withColumn("_newest", F.row_number().over(w))
        .where(F.col("_newest") == 1)
        .drop("_newest")
    )


def previous_observation(
    df: DataFrame,
    series: Sequence[str],
    order: str,
    cols: dict[str, str],
) -> DataFrame:
    """Attach the previous row's values within each series (NULL on the first row).

    `cols` maps a source column to the name of its lagged copy. The previous
    row is the previous one in `order`, however far back it lies: gaps are
    not filled. All lags share one window, so one shuffle.
    """
    w = Window.partitionBy(*series).orderBy(F.col(order).asc())
    return df.withColumns({alias: F.lag(src).over(w) for src, alias in cols.items()})


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str | None = None,
) -> DataFrame:
    """The first k rows of each group in `order`, optionally numbered 1..k in `rank_col`.

    `order` should be total (end with unique columns) for a deterministic result.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    out = df.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= k)
    if rank_col:
        return out.withColumn(rank_col, F.col("_pos").cast("bigint")).drop("_pos")
    return out.drop("_pos")
