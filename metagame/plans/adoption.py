"""Whether recommended sets are played."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metagame.functions.json import dedup_map_entries, parse_json
from metagame.plans.marts import snapshot_entities
from metagame.plans.staging import newest_documents

_SETS_DOC = "map<string,map<string,map<string,struct<moves:array<string>>>>>"


def recommended_sets(raw_sets: DataFrame) -> DataFrame:
    """(tier, pokemon_name, set_name, moves) of the newest sets document, each move of a set once."""
    newest = raw_sets.agg(F.max_by("payload", "ingested_at").alias("payload"))
    tiers = newest.select(F.inline(dedup_map_entries(parse_json("payload", _SETS_DOC)))).toDF("tier", "entities")
    entities = tiers.select("tier", F.inline(dedup_map_entries("entities"))).toDF("tier", "pokemon_name", "sets")
    sets = entities.select("tier", "pokemon_name", F.inline(dedup_map_entries("sets"))).toDF("tier", "pokemon_name", "set_name", "set")
    moves = F.coalesce(F.array_distinct("set.moves"), F.array().cast("array<string>"))
    return sets.select("tier", "pokemon_name", "set_name", moves.alias("moves"))


def recommended_set_adoption(raw_sets: DataFrame, raw_movesets: DataFrame) -> DataFrame:
    """Each recommended set with its moves that nobody plays in the tier's newest month, and its least played one.

    Only the newest document of each tier is read; an entity that it lacks
    plays none of its moves. A tier without any document has no month, and
    nothing can be said about its sets.
    """
    documents = newest_documents(raw_movesets, ["tier"], ["month", "ingested_at"])
    played = snapshot_entities(documents, "Moves").select("tier", "pokemon_name", F.map_from_entries("amounts").alias("played"))
    months = raw_movesets.groupBy("tier").agg(F.max("month").alias("month"))
    sets = recommended_sets(raw_sets).join(months, "tier", "left").join(played, ["tier", "pokemon_name"], "left")
    has_move = lambda move: F.coalesce(F.map_contains_key("played", move), F.lit(False))
    usage = F.transform("moves", lambda move: F.when(has_move(move), F.try_element_at("played", move)).otherwise(0.0))
    known = F.col("month").isNotNull()
    return sets.select(
        "tier",
        "pokemon_name",
        "set_name",
        "month",
        F.size("moves").cast("bigint").alias("moves"),
        F.when(known, F.array_sort(F.filter("moves", lambda move: ~has_move(move)))).alias("unused_moves"),
        F.when(known, F.array_min(usage)).alias("least_move_usage"),
    )


# Expected result as DuckDB SQL over the raw tables; compared with the function above in tests.
RECOMMENDED_SET_ADOPTION_SQL = """
WITH newest AS (SELECT payload FROM raw_sets ORDER BY ingested_at DESC LIMIT 1),
sets AS (
  SELECT t.key AS tier, e.key AS pokemon_name, s.key AS set_name,
         list_distinct(CAST(json_extract(s.value, '$.moves') AS VARCHAR[])) AS moves
  FROM newest, json_each(payload) t, json_each(t.value) e, json_each(e.value) s
),
documents AS (
  SELECT tier, month, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY tier ORDER BY month DESC, ingested_at DESC) AS rn FROM raw_movesets)
  WHERE rn = 1
),
played AS (
  SELECT d.tier, e.key AS pokemon_name, m.key AS move, CAST(m.value AS DOUBLE) AS usage
  FROM documents d, json_each(json_extract(d.payload, '$.data')) e, json_each(json_extract(e.value, '$.Moves')) m
),
looked_up AS (
  SELECT s.tier, s.pokemon_name, s.set_name, s.move, p.move IS NULL AS unused, coalesce(p.usage, 0) AS usage
  FROM (SELECT tier, pokemon_name, set_name, unnest(moves) AS move FROM sets) s LEFT JOIN played p USING (tier, pokemon_name, move)
),
judged AS (
  SELECT tier, pokemon_name, set_name, list(move ORDER BY move) FILTER (WHERE unused) AS unused_moves, min(usage) AS least
  FROM looked_up GROUP BY ALL
)
SELECT s.tier, s.pokemon_name, s.set_name, d.month, CAST(len(s.moves) AS BIGINT) AS moves,
       CASE WHEN d.month IS NOT NULL THEN coalesce(j.unused_moves, []) END AS unused_moves,
       CASE WHEN d.month IS NOT NULL THEN j.least END AS least_move_usage
FROM sets s LEFT JOIN documents d USING (tier) LEFT JOIN judged j USING (tier, pokemon_name, set_name)
"""
