"""Learned and graph analyses: usage forecast, teammate archetypes, moveset neighbours."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metagame.operators.rows import previous_observation
from metagame.session import checkpoint_dir

FORECAST_FEATURES = ("usage_pct", "prev_usage_pct", "prev2_usage_pct", "rank_score", "gap_months")


def _month_index(month: str | F.Column) -> F.Column:
    m = F.col(month) if isinstance(month, str) else month
    return F.substring(m, 1, 4).cast("int") * 12 + F.substring(m, 6, 2).cast("int") - 1


def forecast_features(stg_usage: DataFrame) -> DataFrame:
    """Per staged usage row: the series' last three observations as features, and the next value.

    Series are (pokemon_name, tier); features describe the row, `next_usage_pct`
    is the value of the following observation (NULL on the newest row).
    """
    w = Window.partitionBy("pokemon_name", "tier").orderBy("month")
    lagged = previous_observation(
        stg_usage.select("pokemon_name", "tier", "month", "usage_pct", "rank"),
        ["pokemon_name", "tier"],
        "month",
        {"usage_pct": "prev_usage_pct", "month": "prev_month"},
    )
    return lagged.select(
        "pokemon_name",
        "tier",
        "month",
        "usage_pct",
        F.coalesce("prev_usage_pct", "usage_pct").alias("prev_usage_pct"),
        F.coalesce(F.lag("usage_pct", 2).over(w), F.col("prev_usage_pct"), F.col("usage_pct")).alias("prev2_usage_pct"),
        (F.lit(1.0) / F.col("rank").cast("double")).alias("rank_score"),
        F.coalesce(_month_index("month") - _month_index("prev_month"), F.lit(1)).cast("double").alias("gap_months"),
        F.lead("usage_pct").over(w).alias("next_usage_pct"),
        F.lead("month").over(w).alias("next_month"),
    )


def fit_forecaster(features: DataFrame, reg: float = 1e-4):
    """Linear model of the next observation's usage from the current features (Spark ML)."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    train = VectorAssembler(inputCols=list(FORECAST_FEATURES), outputCol="features").transform(
        features.where(F.col("next_usage_pct").isNotNull())
    )
    return LinearRegression(featuresCol="features", labelCol="next_usage_pct", regParam=reg).fit(train)


def usage_forecast(stg_usage: DataFrame) -> DataFrame:
    """Forecast of each entity's usage in the month after the newest of its tier.

    A linear model is trained on every (observation -> next observation)
    pair of all series, then applied to the tier's newest month. Entities that
    month lacks have left the tier and get no forecast. Forecasts are clipped at zero.
    """
    from pyspark.ml.feature import VectorAssembler

    feats = forecast_features(stg_usage)
    model = fit_forecaster(feats)
    newest = VectorAssembler(inputCols=list(FORECAST_FEATURES), outputCol="features").transform(
        feats.join(feats.groupBy("tier").agg(F.max("month").alias("month")), ["tier", "month"], "left_semi")
    )
    next_month = F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1), "yyyy-MM")
    return model.transform(newest).select(
        "pokemon_name",
        "tier",
        F.col("month").alias("last_month"),
        next_month.alias("forecast_month"),
        F.col("usage_pct").alias("last_usage_pct"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_usage_pct"),
    )


SNAPSHOT = ["tier", "month"]


def closest_partners(stg_teammates: DataFrame) -> DataFrame:
    """(tier, month, a, b): for each entity `a` of a snapshot the partner `b` it belongs to most.

    Links with a positive weight are taken as undirected (weights of both
    directions added) and divided by the root of both ends' totals, so that an
    entity that is merely popular does not draw everyone. Links that come divided
    by snapshot are not moved again.
    """
    both_ways = [F.struct(F.col(a).alias("a"), F.col(b).alias("b"), "usage_rate") for a, b in (("pokemon_name", "teammate_name"), ("teammate_name", "pokemon_name"))]
    listed = stg_teammates.where("usage_rate > 0 and pokemon_name != teammate_name").select(*SNAPSHOT, F.inline(F.array(*both_ways)))
    links = listed.groupBy(*SNAPSHOT, "a", "b").agg(F.sum("usage_rate").alias("weight"))

    def total(end: str, other: str) -> Column:
        # added up in the same order from either end, so that both find the same total
        return F.sum("weight").over(Window.partitionBy(*SNAPSHOT, end).orderBy(other).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))

    own = links.withColumn("total", total("b", "a")).withColumn("own_total", total("a", "b"))
    # the same from both ends, also between equally close partners, so that nobody is followed in a longer circle
    closeness = F.struct((F.col("weight") / F.sqrt(F.col("total") * F.col("own_total"))).alias("near"), F.greatest("a", "b").alias("last"), F.least("a", "b").alias("first"))
    return own.groupBy(*SNAPSHOT, "a").agg(F.max_by("b", closeness).alias("b"))


def teammate_archetypes(stg_teammates: DataFrame) -> DataFrame:
    """Group each snapshot's entities into archetypes: everyone is with the partner it belongs to most.

    Each entity follows its closest partner, that one its own, and so on, until
    two are each other's closest; all who end at the same two are one archetype,
    named after its first member.

    A round of joins doubles how far everyone has followed, so long chains take
    few rounds. All snapshots are worked on together.
    """
    checkpoint_dir(stg_teammates.sparkSession)
    closest = closest_partners(stg_teammates).checkpoint()
    back = closest.select(*SNAPSHOT, F.col("a").alias("b"), F.col("b").alias("returns"))
    follows = closest.join(back, [*SNAPSHOT, "b"]).select(*SNAPSHOT, "a", F.when((F.col("returns") == F.col("a")) & (F.col("a") < F.col("b")), F.col("a")).otherwise(F.col("b")).alias("b"))
    while True:
        follows = follows.checkpoint()
        further = follows.join(follows.select(*SNAPSHOT, F.col("a").alias("b"), F.col("b").alias("next")), [*SNAPSHOT, "b"])
        if not further.where("next != b").take(1):
            break
        follows = further.select(*SNAPSHOT, "a", F.col("next").alias("b"))
    group = Window.partitionBy(*SNAPSHOT, "b")
    return follows.select(*SNAPSHOT, F.col("a").alias("pokemon_name"), F.min("a").over(group).alias("archetype"), F.count("*").over(group).alias("archetype_size"))


SIMILARITY_SCHEMA = (
    "tier string, month string, pokemon_name string, neighbour_rank bigint, neighbour_name string, similarity double"
)


def _neighbours(pdf: pd.DataFrame, k: int, block: int = 2048) -> pd.DataFrame:
    """Top-k cosine neighbours inside one (tier, month) group of (entity, move, weight) rows."""
    tier, month = pdf["tier"].iloc[0], pdf["month"].iloc[0]
    names, ent = np.unique(pdf["pokemon_name"].to_numpy(dtype=object), return_inverse=True)
    _, mv = np.unique(pdf["move_name"].to_numpy(dtype=object), return_inverse=True)
    x = np.zeros((len(names), mv.max() + 1 if len(mv) else 0))
    present = np.zeros_like(x, dtype=bool)
    np.add.at(x, (ent, mv), pdf["move_usage_pct"].to_numpy(dtype=float))
    present[ent, mv] = True
    norms = np.sqrt((x * x).sum(axis=1))
    out = []
    for lo in range(0, len(names), block):
        hi = min(lo + block, len(names))
        dots = x[lo:hi] @ x.T
        shared = (present[lo:hi].astype(np.int32) @ present.T.astype(np.int32)) > 0
        denom = np.outer(norms[lo:hi], norms)
        with np.errstate(divide="ignore", invalid="ignore"):
            sim = dots / denom
        valid = shared & (denom > 0)
        valid[np.arange(hi - lo), np.arange(lo, hi)] = False
        for r in range(hi - lo):
            cand = np.nonzero(valid[r])[0]
            if len(cand) == 0 or norms[lo + r] == 0:
                continue
            # sort by similarity descending, then name ascending (names are sorted, so index ascending)
            pick = cand[np.lexsort((cand, -sim[r, cand]))][:k]
            for rank, j in enumerate(pick, start=1):
                out.append((tier, month, names[lo + r], rank, names[j], float(sim[r, j])))
    return pd.DataFrame(out, columns=["tier", "month", "pokemon_name", "neighbour_rank", "neighbour_name", "similarity"])


def entity_moveset_similarity(fct_moveset: DataFrame, k: int = 5) -> DataFrame:
    """For every entity of a tier and month, the k entities with the most similar move profile.

    Vectors are the distinct (move, weight) pairs of an entity; similarity is
    cosine, and pairs without a shared move are left out. Each (tier, month)
    is one snapshot document, so its vectors are already one bounded unit;
    they are compared there with blocked matrix products (Arrow batches into
    numpy), which emits only the k best neighbours per entity instead of
    every pair.
    """
    import sys

    from pyspark import cloudpickle

    # Ship the grouped function's code with the task, so executors need not
    # have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    vectors = fct_moveset.select("tier", "month", "pokemon_name", "move_name", "move_usage_pct").distinct()
    return vectors.groupBy("tier", "month").applyInPandas(lambda pdf: _neighbours(pdf, k), SIMILARITY_SCHEMA)
