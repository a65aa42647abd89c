"""How central each entity is to the teams of a tier and month."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def teammate_centrality(stg_teammates: DataFrame, damping: float = 0.85, precision: float = 1e-3) -> DataFrame:
    """(tier, month, pokemon_name, score, listed_by): the share of a walk along teammates that is spent at each entity.

    From an entity the walk follows its teammate links in proportion to their
    weights; with a chance of 1 - `damping`, and where no link leads on, it goes
    to any entity. Links to oneself and those without a positive weight are
    left out. Scores of a tier and month add up to 1 and are within `precision` of
    the exact ones, relative to each.

    Snapshots are independent, and each was loaded from one document. So a task
    walks one snapshot at a time, and the links are divided by snapshot once
    instead of at every step.
    """

    def walk(links: pa.Table) -> pa.Table:
        ends = pa.chunked_array(links["pokemon_name"].chunks + links["teammate_name"].chunks).combine_chunks().dictionary_encode()
        n, (source, target) = len(ends.dictionary), np.split(ends.indices.to_numpy(), 2)
        weight = links["usage_rate"].to_numpy()
        part = weight / np.bincount(source, weight, n)[source]
        score, left = np.full(n, 1 / n), 1.0
        while left > precision * score.min():
            arrived = np.bincount(target, part * score[source], n)
            stranded = 1 - arrived.sum()  # what was at entities without links
            before, score = score, (1 - damping) / n + damping * (stranded / n + arrived)
            # what is still to come is at most the last step's movement times damping / (1 - damping)
            left = np.abs(score - before).sum() * damping / (1 - damping)
        snapshot = [pa.repeat(links[c][0], n) for c in ("tier", "month")]
        return pa.table([*snapshot, ends.dictionary, score, np.bincount(target, minlength=n)], ["tier", "month", "pokemon_name", "score", "listed_by"])

    links = stg_teammates.where("usage_rate > 0 and pokemon_name != teammate_name").select("tier", "month", "pokemon_name", "teammate_name", "usage_rate")
    return links.groupBy("tier", "month").applyInArrow(walk, "tier string, month string, pokemon_name string, score double, listed_by bigint")
