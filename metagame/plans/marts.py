"""Mart models: five dimensions and two facts.

Catalog dimensions are keyed by a hash of the catalog id; tier and month
dimensions hold only what the statistics observed. Facts look their keys up
with left joins, so a failed lookup keeps the fact row with a NULL key and a
name that matches k catalog rows gives k fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metagame.functions.calendar import (
    month_number,
    month_start,
    month_year,
    tier_format,
    tier_generation,
)
from metagame.functions.json import dedup_map_entries, parse_json, strict_bigint
from metagame.functions.keys import surrogate_key

STAT_NAMES = ("hp", "attack", "defense", "sp_attack", "sp_defense", "speed")


def dim_pokemon(stg_pokemon: DataFrame) -> DataFrame:
    """Entity dimension: types and the six base stats read by array position.

    A stats array shorter than six fails the job rather than producing
    a partial row.
    """
    types = parse_json("types_json", "array<struct<type:struct<name:string>>>")
    stats = parse_json("stats_json", "array<struct<base_stat:string>>")
    base = stg_pokemon.withColumns({"_types": types, "_stats": stats})
    short = F.coalesce(F.size("_stats"), F.lit(-1)) < len(STAT_NAMES)
    stat_cols = {
        name: F.when(
            short,
            F.raise_error(F.concat(F.lit("fewer than six stats for pokemon id "), F.col("pokemon_id").cast("string"))),
        )
        .otherwise(strict_bigint(F.col("_stats")[i]["base_stat"]))
        .cast("bigint")
        for i, name in enumerate(STAT_NAMES)
    }
    total: Column = sum((F.col(n) for n in STAT_NAMES[1:]), F.col(STAT_NAMES[0]))
    return (
        base.withColumns(stat_cols)
        .select(
            surrogate_key("pokemon_id").alias("pokemon_key"),
            "pokemon_id",
            "pokemon_name",
            "species_name",
            F.get(F.col("_types"), 0)["type"]["name"].alias("type_1"),
            F.when(F.size("_types") > 1, F.get(F.col("_types"), 1)["type"]["name"]).alias("type_2"),
            *STAT_NAMES,
            "base_experience",
            "height",
            "weight",
            "sort_order",
            "sprite_url",
            total.alias("base_stat_total"),
        )
    )


def dim_moves(stg_moves: DataFrame) -> DataFrame:
    """Move dimension keyed by a hash of the move id."""
    return stg_moves.select(
        surrogate_key("move_id").alias("move_key"),
        "move_id",
        "move_name",
        "move_type",
        "damage_class",
        "power",
        "accuracy",
        "pp",
        "priority",
        "target",
        "effect_short",
    )


def dim_abilities(stg_abilities: DataFrame) -> DataFrame:
    """Ability dimension keyed by a hash of the ability id."""
    return stg_abilities.select(
        surrogate_key("ability_id").alias("ability_key"),
        "ability_id",
        "ability_name",
        "is_main_series",
        "generation",
        "effect_short",
    )


def dim_tiers(raw_usage: DataFrame) -> DataFrame:
    """Every observed tier split into generation number and format name.

    Takes raw or staged usage: choosing the newest rows never removes a tier.
    """
    return (
        raw_usage.select("tier")
        .distinct()
        .select(
            surrogate_key("tier").alias("tier_key"),
            F.col("tier").alias("tier_id"),
            tier_generation("tier").alias("generation"),
            tier_format("tier").alias("tier_name"),
        )
    )


def dim_months(raw_usage: DataFrame) -> DataFrame:
    """Every observed month with year, month number and first day; no calendar fill.

    Takes raw or staged usage: choosing the newest rows never removes a month.
    """
    return (
        raw_usage.select("month")
        .distinct()
        .select(
            surrogate_key("month").alias("month_key"),
            F.col("month").alias("month_id"),
            month_year("month").alias("year"),
            month_number("month").alias("month_number"),
            month_start("month").alias("month_start_date"),
        )
    )


def pokemon_lookup(dim_pokemon_df: DataFrame) -> DataFrame:
    """(lower-cased catalog name, pokemon_key) for case-folded entity lookups."""
    return dim_pokemon_df.select(
        F.lower("pokemon_name").alias("_name_folded"), "pokemon_key", "pokemon_id"
    )


def with_pokemon_key(facts: DataFrame, dim_pokemon_df: DataFrame, names: DataFrame | None) -> DataFrame:
    """Facts with the `pokemon_key` of their pokemon_name.

    `names` says which key each name has (pokemon_name, pokemon_key). Without
    it, names are matched on case only ('Vast Korrin' does not match 'vast-korrin').
    """
    if names is not None:
        return facts.join(names.select("pokemon_name", "pokemon_key"), "pokemon_name", "left")
    lookup = pokemon_lookup(dim_pokemon_df).drop("pokemon_id")
    return facts.withColumn("_name_folded", F.lower("pokemon_name")).join(lookup, "_name_folded", "left").drop("_name_folded")


def fct_usage(
    stg_usage: DataFrame, dim_pokemon_df: DataFrame, dim_tiers_df: DataFrame, dim_months_df: DataFrame, names: DataFrame | None = None
) -> DataFrame:
    """Usage fact at (entity, tier, month) grain.

    Entities are found as `with_pokemon_key` says. Tier and month keys come from their dimensions.
    """
    tiers = dim_tiers_df.select(F.col("tier_id").alias("tier"), "tier_key")
    months = dim_months_df.select(F.col("month_id").alias("month"), "month_key")
    facts = with_pokemon_key(stg_usage, dim_pokemon_df, names)
    return facts.join(tiers, "tier", "left").join(months, "month", "left").select(
        F.col("usage_id").alias("usage_key"),
        "pokemon_key",
        "tier_key",
        "month_key",
        "pokemon_name",
        "tier",
        "month",
        "usage_pct",
        "rank",
        "raw_count",
    )


def snapshot_entities(documents: DataFrame, field: str) -> DataFrame:
    """(tier, month, pokemon_name, amounts) of snapshot documents.

    `amounts` lists the entries (key, value) of the entity's object `field`,
    such as 'Moves', and is NULL if it has none. One parse per document; a
    repeated key counts once with its last value; empty names and zero values
    are kept. The payload is dropped right after parsing so the exploded rows
    do not carry it.
    """
    doc = parse_json("payload", f"struct<data:map<string,struct<{field}:map<string,string>>>>")
    parsed = documents.select("tier", "month", doc["data"].alias("data"))
    ents = parsed.select("tier", "month", F.inline(dedup_map_entries("data")))
    amounts = F.transform(
        dedup_map_entries(F.col("value")[field]),
        lambda e: F.struct(e["key"].alias("key"), e["value"].try_cast("double").alias("value")),
    )
    return ents.select("tier", "month", F.col("key").alias("pokemon_name"), amounts.alias("amounts"))


def flatten_moves(stg_movesets: DataFrame) -> DataFrame:
    """(tier, month, pokemon_name, move_name, move_usage_pct) of the staged documents."""
    return (
        snapshot_entities(stg_movesets, "Moves")
        .select("tier", "month", "pokemon_name", F.inline("amounts"))
        .withColumnsRenamed({"key": "move_name", "value": "move_usage_pct"})
    )


def move_slug(name: str | Column) -> Column:
    """Statistics move name as a catalog slug: lower case, spaces to hyphens."""
    c = F.col(name) if isinstance(name, str) else name
    return F.lower(F.replace(c, F.lit(" "), F.lit("-")))


def fct_moveset(
    stg_movesets: DataFrame,
    dim_pokemon_df: DataFrame,
    dim_moves_df: DataFrame,
    dim_tiers_df: DataFrame,
    dim_months_df: DataFrame,
    names: DataFrame | None = None,
) -> DataFrame:
    """Move usage fact at (entity, move, tier, month) grain from the newest documents.

    Entities are found as `with_pokemon_key` says, moves by their slug form (lower
    case, spaces to hyphens). Tier and month keys come from their dimensions,
    so a document whose tier or month has no staged usage gets NULL keys.
    """
    moves = flatten_moves(stg_movesets).withColumn("_move_slug", move_slug("move_name"))
    mv = dim_moves_df.select(F.lower("move_name").alias("_move_slug"), "move_key")
    tiers = dim_tiers_df.select(F.col("tier_id").alias("tier"), "tier_key")
    months = dim_months_df.select(F.col("month_id").alias("month"), "month_key")
    return (
        with_pokemon_key(moves, dim_pokemon_df, names)
        .join(mv, "_move_slug", "left")
        .join(tiers, "tier", "left")
        .join(months, "month", "left")
        .select(
            surrogate_key("pokemon_name", "move_name", "tier", "month").alias("moveset_key"),
            "pokemon_key",
            "move_key",
            "tier_key",
            "month_key",
            "pokemon_name",
            "move_name",
            "tier",
            "month",
            "move_usage_pct",
        )
    )


def fct_ability(
    stg_movesets: DataFrame,
    dim_pokemon_df: DataFrame,
    dim_abilities_df: DataFrame,
    dim_tiers_df: DataFrame,
    dim_months_df: DataFrame,
) -> DataFrame:
    """Ability usage fact at (entity, ability, tier, month) grain from the newest documents.

    `ability_share` is the ability's part of the entity's usage in its document,
    taken before any key is looked up, so catalog entries that share a name
    repeat rows but leave shares as they are. Names match as in the moveset fact.
    """
    value = F.aggregate("amounts", F.lit(0.0), lambda total, e: total + F.coalesce(e["value"], F.lit(0.0)))
    abilities = (
        snapshot_entities(stg_movesets, "Abilities")
        .select("tier", "month", "pokemon_name", value.alias("_total"), F.inline("amounts"))
        .withColumnsRenamed({"key": "ability_name", "value": "ability_usage"})
        .withColumns({"_name_folded": F.lower("pokemon_name"), "_ability_slug": move_slug("ability_name")})
    )
    poke = pokemon_lookup(dim_pokemon_df).drop("pokemon_id")
    known = dim_abilities_df.select(F.lower("ability_name").alias("_ability_slug"), "ability_key")
    tiers = dim_tiers_df.select(F.col("tier_id").alias("tier"), "tier_key")
    months = dim_months_df.select(F.col("month_id").alias("month"), "month_key")
    return (
        abilities.join(poke, "_name_folded", "left")
        .join(known, "_ability_slug", "left")
        .join(tiers, "tier", "left")
        .join(months, "month", "left")
        .select(
            "pokemon_key",
            "ability_key",
            "tier_key",
            "month_key",
            "pokemon_name",
            "ability_name",
            "tier",
            "month",
            "ability_usage",
            F.try_divide("ability_usage", "_total").alias("ability_share"),
        )
    )


# Expected results as DuckDB SQL over the raw tables; compared with the marts in tests.
_NULL = "'_dbt_utils_surrogate_key_null_'"

DIM_POKEMON_SQL = f"""
SELECT md5(coalesce(CAST(pokemon_id AS VARCHAR), {_NULL})) AS pokemon_key, pokemon_id, pokemon_name, species_name,
       type_1, type_2, hp, attack, defense, sp_attack, sp_defense, speed, base_experience, height, weight,
       sort_order, sprite_url, hp + attack + defense + sp_attack + sp_defense + speed AS base_stat_total
FROM (
  SELECT CAST(json_extract_string(payload, '$.id') AS BIGINT) AS pokemon_id,
         json_extract_string(payload, '$.name') AS pokemon_name,
         json_extract_string(payload, '$.species.name') AS species_name,
         json_extract_string(payload, '$.types[0].type.name') AS type_1,
         CASE WHEN json_array_length(payload, '$.types') > 1 THEN json_extract_string(payload, '$.types[1].type.name') END AS type_2,
         CAST(json_extract_string(payload, '$.stats[0].base_stat') AS BIGINT) AS hp,
         CAST(json_extract_string(payload, '$.stats[1].base_stat') AS BIGINT) AS attack,
         CAST(json_extract_string(payload, '$.stats[2].base_stat') AS BIGINT) AS defense,
         CAST(json_extract_string(payload, '$.stats[3].base_stat') AS BIGINT) AS sp_attack,
         CAST(json_extract_string(payload, '$.stats[4].base_stat') AS BIGINT) AS sp_defense,
         CAST(json_extract_string(payload, '$.stats[5].base_stat') AS BIGINT) AS speed,
         CAST(json_extract_string(payload, '$.base_experience') AS BIGINT) AS base_experience,
         CAST(json_extract_string(payload, '$.height') AS BIGINT) AS height,
         CAST(json_extract_string(payload, '$.weight') AS BIGINT) AS weight,
         CAST(json_extract_string(payload, '$.order') AS BIGINT) AS sort_order,
         json_extract_string(payload, '$.sprites.front_default') AS sprite_url
  FROM raw_pokemon)
"""

DIM_MOVES_SQL = f"""
SELECT md5(coalesce(CAST(move_id AS VARCHAR), {_NULL})) AS move_key, * FROM (
  SELECT CAST(json_extract_string(payload, '$.id') AS BIGINT) AS move_id,
         json_extract_string(payload, '$.name') AS move_name,
         json_extract_string(payload, '$.type.name') AS move_type,
         json_extract_string(payload, '$.damage_class.name') AS damage_class,
         CAST(json_extract_string(payload, '$.power') AS BIGINT) AS power,
         CAST(json_extract_string(payload, '$.accuracy') AS BIGINT) AS accuracy,
         CAST(json_extract_string(payload, '$.pp') AS BIGINT) AS pp,
         CAST(json_extract_string(payload, '$.priority') AS BIGINT) AS priority,
         json_extract_string(payload, '$.target.name') AS target,
         json_extract_string(payload, '$.effect_entries[0].short_effect') AS effect_short
  FROM raw_moves)
"""

DIM_ABILITIES_SQL = f"""
SELECT md5(coalesce(CAST(ability_id AS VARCHAR), {_NULL})) AS ability_key, * FROM (
  SELECT CAST(json_extract_string(payload, '$.id') AS BIGINT) AS ability_id,
         json_extract_string(payload, '$.name') AS ability_name,
         CAST(json_extract_string(payload, '$.is_main_series') AS BOOLEAN) AS is_main_series,
         json_extract_string(payload, '$.generation.name') AS generation,
         json_extract_string(payload, '$.effect_entries[0].short_effect') AS effect_short
  FROM raw_abilities)
"""

DIM_TIERS_SQL = """
SELECT md5(tier) AS tier_key, tier AS tier_id,
       CAST(nullif(regexp_extract(tier, 'gen([0-9]+)(.*)', 1), '') AS BIGINT) AS generation,
       nullif(regexp_extract(tier, 'gen([0-9]+)(.*)', 2), '') AS tier_name
FROM (SELECT DISTINCT tier FROM raw_usage)
"""

DIM_MONTHS_SQL = """
SELECT md5(month) AS month_key, month AS month_id, CAST(substr(month, 1, 4) AS BIGINT) AS year,
       CAST(substr(month, 6, 2) AS BIGINT) AS month_number,
       CAST(strptime(month || '-01', '%Y-%m-%d') AS DATE) AS month_start_date
FROM (SELECT DISTINCT month FROM raw_usage)
"""

FCT_USAGE_SQL = """
WITH stg AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pokemon_name, tier, month ORDER BY ingested_at DESC) AS rn
                 FROM raw_usage) WHERE rn = 1
),
dp AS (
  SELECT md5(CAST(CAST(json_extract_string(payload, '$.id') AS BIGINT) AS VARCHAR)) AS pokemon_key,
         json_extract_string(payload, '$.name') AS name
  FROM raw_pokemon
)
SELECT md5(s.pokemon_name || '-' || s.tier || '-' || s.month) AS usage_key, dp.pokemon_key,
       md5(s.tier) AS tier_key, md5(s.month) AS month_key, s.pokemon_name, s.tier, s.month,
       s.usage_pct, s.rank, s.raw_count
FROM stg s LEFT JOIN dp ON lower(s.pokemon_name) = lower(dp.name)
"""

FCT_MOVESET_SQL = f"""
WITH stg AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pokemon_name, tier, month ORDER BY ingested_at DESC) AS rn
                 FROM raw_usage) WHERE rn = 1
),
docs AS (
  SELECT tier, month, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY tier, month ORDER BY ingested_at DESC) AS rn FROM raw_movesets)
  WHERE rn = 1
),
entities AS (
  SELECT d.tier, d.month, e.key AS pokemon_name, arg_max(CAST(e.value AS VARCHAR), e.id) AS value
  FROM docs d, json_each(json_extract(d.payload, '$.data')) e
  GROUP BY ALL
),
moves AS (
  SELECT n.tier, n.month, n.pokemon_name, m.key AS move_name,
         CAST(arg_max(CAST(m.value AS VARCHAR), m.id) AS DOUBLE) AS move_usage_pct
  FROM entities n, json_each(json_extract(n.value, '$.Moves')) m
  GROUP BY ALL
),
dp AS (
  SELECT md5(coalesce(CAST(CAST(json_extract_string(payload, '$.id') AS BIGINT) AS VARCHAR), {_NULL})) AS pokemon_key,
         json_extract_string(payload, '$.name') AS name FROM raw_pokemon
),
dm AS (
  SELECT md5(coalesce(CAST(CAST(json_extract_string(payload, '$.id') AS BIGINT) AS VARCHAR), {_NULL})) AS move_key,
         json_extract_string(payload, '$.name') AS name FROM raw_moves
),
tiers AS (SELECT DISTINCT tier FROM stg),
months AS (SELECT DISTINCT month FROM stg)
SELECT md5(m.pokemon_name || '-' || m.move_name || '-' || m.tier || '-' || m.month) AS moveset_key,
       dp.pokemon_key, dm.move_key,
       CASE WHEN t.tier IS NOT NULL THEN md5(m.tier) END AS tier_key,
       CASE WHEN mo.month IS NOT NULL THEN md5(m.month) END AS month_key,
       m.pokemon_name, m.move_name, m.tier, m.month, m.move_usage_pct
FROM moves m
LEFT JOIN dp ON lower(m.pokemon_name) = lower(dp.name)
LEFT JOIN dm ON lower(replace(m.move_name, ' ', '-')) = lower(dm.name)
LEFT JOIN tiers t ON t.tier = m.tier
LEFT JOIN months mo ON mo.month = m.month
"""

FCT_ABILITY_SQL = """
WITH docs AS (
  SELECT tier, month, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY tier, month ORDER BY ingested_at DESC) AS rn FROM raw_movesets)
  WHERE rn = 1
),
entities AS (
  SELECT d.tier, d.month, e.key AS pokemon_name, arg_max(CAST(e.value AS VARCHAR), e.id) AS value
  FROM docs d, json_each(json_extract(d.payload, '$.data')) e
  GROUP BY ALL
),
abilities AS (
  SELECT n.tier, n.month, n.pokemon_name, a.key AS ability_name,
         CAST(arg_max(CAST(a.value AS VARCHAR), a.id) AS DOUBLE) AS ability_usage
  FROM entities n, json_each(json_extract(n.value, '$.Abilities')) a
  GROUP BY ALL
),
shares AS (
  SELECT *, ability_usage / nullif(sum(ability_usage) OVER (PARTITION BY tier, month, pokemon_name), 0) AS ability_share
  FROM abilities
),
dp AS (
  SELECT md5(CAST(CAST(json_extract_string(payload, '$.id') AS BIGINT) AS VARCHAR)) AS pokemon_key,
         json_extract_string(payload, '$.name') AS name FROM raw_pokemon
),
da AS (
  SELECT md5(CAST(CAST(json_extract_string(payload, '$.id') AS BIGINT) AS VARCHAR)) AS ability_key,
         json_extract_string(payload, '$.name') AS name FROM raw_abilities
)
SELECT dp.pokemon_key, da.ability_key,
       CASE WHEN s.tier IN (SELECT tier FROM raw_usage) THEN md5(s.tier) END AS tier_key,
       CASE WHEN s.month IN (SELECT month FROM raw_usage) THEN md5(s.month) END AS month_key,
       s.pokemon_name, s.ability_name, s.tier, s.month, s.ability_usage, s.ability_share
FROM shares s
LEFT JOIN dp ON lower(s.pokemon_name) = lower(dp.name)
LEFT JOIN da ON lower(replace(s.ability_name, ' ', '-')) = lower(da.name)
"""
