"""How the abilities of an entity shift from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metagame.operators.rows import previous_observation
from metagame.plans.marts import snapshot_entities
from metagame.plans.staging import newest_documents


def ability_usage_trends(raw_documents: DataFrame) -> DataFrame:
    """Each ability's share of its entity's usage in a tier and month, against the entity's month before.

    The newest document of a tier and month counts. An entity without abilities,
    or whose abilities add up to nothing, is not observed that month; the month
    before is the last in which it was, however far back. Abilities that only
    one of the two months lists have a share of 0 in the other. A month's shares
    travel as one value, so one shuffle brings months of an entity together.
    """
    documents = newest_documents(raw_documents, ["tier", "month"], ["ingested_at"])
    listed = F.filter("amounts", lambda e: e["value"].isNotNull())
    total = F.aggregate("listed", F.lit(0.0), lambda acc, e: acc + e["value"])
    shares = F.map_from_entries(F.transform("listed", lambda e: F.struct(e["key"], e["value"] / F.col("total"))))
    observed = (
        snapshot_entities(documents, "Abilities")
        .withColumn("listed", listed)
        .withColumn("total", total)
        .where("total != 0")
        .select("tier", "month", "pokemon_name", shares.alias("shares"))
    )
    months = previous_observation(observed, ["tier", "pokemon_name"], "month", {"month": "prev_month", "shares": "prev_shares"})
    names = F.array_union(F.map_keys("shares"), F.coalesce(F.map_keys("prev_shares"), F.array().cast("array<string>")))
    share = F.coalesce(F.try_element_at("shares", F.col("ability_name")), F.lit(0.0))
    before = F.when(F.col("prev_month").isNotNull(), F.coalesce(F.try_element_at("prev_shares", F.col("ability_name")), F.lit(0.0)))
    return (
        months.withColumn("ability_name", F.explode(names))
        .withColumn("ability_share", share)
        .withColumn("prev_share", before)
        .select("tier", "month", "pokemon_name", "ability_name", "ability_share", "prev_month", "prev_share", (F.col("ability_share") - F.col("prev_share")).alias("share_change"))
    )
