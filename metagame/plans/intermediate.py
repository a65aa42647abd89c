"""Intermediate models: trends, enriched teammate edges, movepool, type matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metagame.functions.json import parse_json
from metagame.operators.rows import previous_observation


def int_usage_trends(stg_usage: DataFrame) -> DataFrame:
    """Month-over-month change of usage and rank per (entity, tier).

    The previous row is the previous observed month, across any gap.
    `rank_change` is previous minus current, so a climb is positive.
    """
    lagged = previous_observation(
        stg_usage,
        ["pokemon_name", "tier"],
        "month",
        {"month": "prev_month", "usage_pct": "prev_usage_pct", "rank": "prev_rank"},
    )
    return lagged.select(
        "usage_id",
        "pokemon_name",
        "tier",
        "month",
        "usage_pct",
        "rank",
        "raw_count",
        "prev_month",
        "prev_usage_pct",
        "prev_rank",
        (F.col("usage_pct") - F.col("prev_usage_pct")).alias("usage_pct_delta"),
        (F.col("prev_rank") - F.col("rank")).alias("rank_change"),
    )


def int_teammate_pairs(stg_teammates: DataFrame, stg_usage: DataFrame) -> DataFrame:
    """Teammate edges with usage and rank of both ends in the same snapshot.

    Two left joins on (name, tier, month), exact text. Edges are not
    symmetrised. The usage side has one row per key, so the hub entity that
    lists almost everyone spreads over its many (tier, month) keys.
    """
    usage = stg_usage.select("pokemon_name", "tier", "month", "usage_pct", "rank")
    own = usage.select(
        "pokemon_name",
        "tier",
        "month",
        F.col("usage_pct").alias("pokemon_usage_pct"),
        F.col("rank").alias("pokemon_rank"),
    )
    mate = usage.select(
        F.col("pokemon_name").alias("teammate_name"),
        "tier",
        "month",
        F.col("usage_pct").alias("teammate_usage_pct"),
        F.col("rank").alias("teammate_rank"),
    )
    return (
        stg_teammates.select(
            "teammate_id",
            "pokemon_name",
            "teammate_name",
            "tier",
            "month",
            F.col("usage_rate").alias("co_occurrence_rate"),
        )
        .join(own, ["pokemon_name", "tier", "month"], "left")
        .join(mate, ["teammate_name", "tier", "month"], "left")
        .select(
            "teammate_id",
            "pokemon_name",
            "teammate_name",
            "tier",
            "month",
            "co_occurrence_rate",
            "pokemon_usage_pct",
            "pokemon_rank",
            "teammate_usage_pct",
            "teammate_rank",
        )
    )


def int_pokemon_movepool(stg_pokemon: DataFrame) -> DataFrame:
    """Entity x learnable move bridge; no deduplication, NULL move names dropped."""
    moves = parse_json("moves_json", "array<struct<move:struct<name:string>>>")
    return (
        stg_pokemon.select("pokemon_id", "pokemon_name", F.explode(moves).alias("m"))
        .select("pokemon_id", "pokemon_name", F.col("m.move.name").alias("move_name"))
        .where(F.col("move_name").isNotNull())
    )


# Multiplier of each outgoing damage relation.
EFFECTIVENESS = {"double_damage_to": 2.0, "half_damage_to": 0.5, "no_damage_to": 0.0}
MAX_STANDARD_TYPE_ID = 18


def int_type_matchups(stg_types: DataFrame) -> DataFrame:
    """Attacking x defending effectiveness over the standard types, 1.0 where unlisted.

    Standard types are the catalog rows with id <= 18, so the grid is bounded
    by the catalog; it is built by exploding the list of standard names, and
    listed relations are attached with an equi-join on (attacker, defender).
    A pair listed twice gives two rows; names outside the standard set vanish.
    """
    kept = stg_types.where(F.col("type_id") <= MAX_STANDARD_TYPE_ID)
    named = "array<struct<name:string>>"
    explicit = None
    for rel, mult in EFFECTIVENESS.items():
        part = kept.select(
            F.col("type_name").alias("attacking_type"),
            F.explode(parse_json(rel, named)).alias("t"),
        ).select(
            "attacking_type",
            F.col("t.name").alias("defending_type"),
            F.lit(mult).cast("double").alias("listed"),
        )
        explicit = part if explicit is None else explicit.unionByName(part)
    grid = (
        kept.agg(F.collect_list(F.struct("type_name")).alias("kinds"))  # structs, as collect_list leaves out nulls
        .select(F.explode("kinds.type_name").alias("attacking_type"), "kinds.type_name")
        .select("attacking_type", F.explode("type_name").alias("defending_type"))
    )
    return grid.join(explicit, ["attacking_type", "defending_type"], "left").select(
        "attacking_type",
        "defending_type",
        F.coalesce(F.col("listed"), F.lit(1.0)).alias("effectiveness"),
    )


# Expected results as DuckDB SQL over the raw tables; compared with the models in tests.
_STAGED_USAGE = """
WITH stg AS (
  SELECT md5(pokemon_name || '-' || tier || '-' || month) AS usage_id, *
  FROM (SELECT *, row_number() OVER (PARTITION BY pokemon_name, tier, month ORDER BY ingested_at DESC) AS rn
        FROM raw_usage)
  WHERE rn = 1
)
"""

INT_USAGE_TRENDS_SQL = _STAGED_USAGE + """
SELECT usage_id, pokemon_name, tier, month, usage_pct, rank, raw_count,
       lag(month) OVER w AS prev_month, lag(usage_pct) OVER w AS prev_usage_pct, lag(rank) OVER w AS prev_rank,
       usage_pct - lag(usage_pct) OVER w AS usage_pct_delta, lag(rank) OVER w - rank AS rank_change
FROM stg
WINDOW w AS (PARTITION BY pokemon_name, tier ORDER BY month)
"""

INT_TEAMMATE_PAIRS_SQL = _STAGED_USAGE + """
, edges AS (
  SELECT md5(pokemon_name || '-' || teammate_name || '-' || tier || '-' || month) AS teammate_id, *
  FROM (SELECT *, row_number() OVER (PARTITION BY pokemon_name, teammate_name, tier, month
                                     ORDER BY ingested_at DESC) AS rn FROM raw_teammates)
  WHERE rn = 1
)
SELECT e.teammate_id, e.pokemon_name, e.teammate_name, e.tier, e.month, e.usage_rate AS co_occurrence_rate,
       a.usage_pct AS pokemon_usage_pct, a.rank AS pokemon_rank,
       b.usage_pct AS teammate_usage_pct, b.rank AS teammate_rank
FROM edges e
LEFT JOIN stg a ON a.pokemon_name = e.pokemon_name AND a.tier = e.tier AND a.month = e.month
LEFT JOIN stg b ON b.pokemon_name = e.teammate_name AND b.tier = e.tier AND b.month = e.month
"""

INT_POKEMON_MOVEPOOL_SQL = """
SELECT pokemon_id, pokemon_name, move_name FROM (
  SELECT CAST(json_extract_string(payload, '$.id') AS BIGINT) AS pokemon_id,
         json_extract_string(payload, '$.name') AS pokemon_name,
         unnest(json_extract_string(payload, '$.moves[*].move.name')) AS move_name
  FROM raw_pokemon)
WHERE move_name IS NOT NULL
"""

INT_TYPE_MATCHUPS_SQL = """
WITH kept AS (
  SELECT json_extract_string(payload, '$.name') AS type_name, payload
  FROM raw_types WHERE CAST(json_extract_string(payload, '$.id') AS BIGINT) <= 18
),
listed AS (
  SELECT type_name AS a, unnest(json_extract_string(payload, '$.damage_relations.double_damage_to[*].name')) AS d,
         2.0::DOUBLE AS e FROM kept
  UNION ALL
  SELECT type_name, unnest(json_extract_string(payload, '$.damage_relations.half_damage_to[*].name')), 0.5::DOUBLE FROM kept
  UNION ALL
  SELECT type_name, unnest(json_extract_string(payload, '$.damage_relations.no_damage_to[*].name')), 0.0::DOUBLE FROM kept
)
SELECT x.type_name AS attacking_type, y.type_name AS defending_type, coalesce(l.e, 1.0::DOUBLE) AS effectiveness
FROM kept x CROSS JOIN kept y
LEFT JOIN listed l ON l.a = x.type_name AND l.d = y.type_name
"""
