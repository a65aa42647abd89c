"""Staging models: typed views over the raw tables.

Statistics tables keep the newest load of each record; catalog tables are
parsed but not deduplicated, so a reloaded catalog document shows up twice
(and the uniqueness rules report it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metagame.functions.json import parse_json, strict_bigint, strict_boolean
from metagame.functions.keys import surrogate_key
from metagame.operators.rows import latest_per_key


def stg_smogon_usage(raw_usage: DataFrame) -> DataFrame:
    """Newest row of each (pokemon_name, tier, month), keyed by `usage_id`.

    An entity missing from a newer load of its snapshot keeps its older row.
    """
    latest = latest_per_key(raw_usage, ["pokemon_name", "tier", "month"], "ingested_at")
    return latest.select(
        surrogate_key("pokemon_name", "tier", "month").alias("usage_id"),
        "pokemon_name",
        "tier",
        "month",
        "usage_pct",
        "rank",
        "raw_count",
        "ingested_at",
    )


def stg_smogon_teammates(raw_teammates: DataFrame) -> DataFrame:
    """Newest weight of each directed edge per tier and month, keyed by `teammate_id`."""
    latest = latest_per_key(
        raw_teammates, ["pokemon_name", "teammate_name", "tier", "month"], "ingested_at"
    )
    return latest.select(
        surrogate_key("pokemon_name", "teammate_name", "tier", "month").alias("teammate_id"),
        "pokemon_name",
        "teammate_name",
        "tier",
        "month",
        "usage_rate",
        "ingested_at",
    )


def _located(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")})


def newest_places(located: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """File and row of each key's last row in `order`; only keys travel. Of copies exactly one is chosen.

    Broadcast always: these are some hundred bytes for a document of tens of
    KB or more, which would be shuffled otherwise.
    """
    places = located.groupBy(*keys).agg(
        F.max_by(F.struct("_file", "_row"), F.struct(*order, "_file", "_row")).alias("_id")
    )
    return F.broadcast(places.select("_id._file", "_id._row"))


def newest_documents(raw_movesets: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row of each key that is last in `order`, without moving the documents through a shuffle.

    The documents are kept with a semi join on the places of the newest ones.
    The rows must come straight from Parquet files.
    """
    located = _located(raw_movesets)
    return located.join(newest_places(located, keys, order), ["_file", "_row"], "left_semi").drop("_file", "_row")


def mark_newest(raw_movesets: DataFrame, keys: list[str], order: list[str], column: str) -> DataFrame:
    """All rows, with whether `newest_documents` would keep each."""
    located = _located(raw_movesets)
    chosen = newest_places(located, keys, order).withColumn(column, F.lit(True))
    return located.join(chosen, ["_file", "_row"], "left").drop("_file", "_row").fillna(False, column)


def stg_smogon_movesets(raw_movesets: DataFrame) -> DataFrame:
    """Newest whole document of each (tier, month), keyed by `moveset_file_id`.

    The document is replaced as a whole, so entities and moves that only an
    older load had disappear.
    """
    latest = newest_documents(raw_movesets, ["tier", "month"], ["ingested_at"])
    return latest.select(
        surrogate_key("tier", "month").alias("moveset_file_id"),
        "tier",
        "month",
        "source_url",
        "payload",
        "ingested_at",
    )


_POKEMON_DOC = (
    "struct<id:string, name:string, base_experience:string, height:string, weight:string, "
    "order:string, species:struct<name:string>, sprites:struct<front_default:string>, "
    "types:string, stats:string, abilities:string, moves:string>"
)


def stg_pokeapi_pokemon(raw_pokemon: DataFrame) -> DataFrame:
    """Entity catalog: strict bigint scalars and the four arrays kept as JSON text."""
    d = parse_json("payload", _POKEMON_DOC)
    return raw_pokemon.select(d.alias("d"), "ingested_at", "source_url").select(
        strict_bigint("d.id").alias("pokemon_id"),
        F.col("d.name").alias("pokemon_name"),
        strict_bigint("d.base_experience").alias("base_experience"),
        strict_bigint("d.height").alias("height"),
        strict_bigint("d.weight").alias("weight"),
        strict_bigint("d.order").alias("sort_order"),
        F.col("d.species.name").alias("species_name"),
        F.col("d.types").alias("types_json"),
        F.col("d.stats").alias("stats_json"),
        F.col("d.abilities").alias("abilities_json"),
        F.col("d.moves").alias("moves_json"),
        F.col("d.sprites.front_default").alias("sprite_url"),
        "ingested_at",
        "source_url",
    )


_MOVE_DOC = (
    "struct<id:string, name:string, type:struct<name:string>, damage_class:struct<name:string>, "
    "power:string, accuracy:string, pp:string, priority:string, target:struct<name:string>, "
    "effect_entries:array<struct<short_effect:string>>>"
)


def stg_pokeapi_moves(raw_moves: DataFrame) -> DataFrame:
    """Move catalog; `effect_short` is the first effect entry whatever its language."""
    d = parse_json("payload", _MOVE_DOC)
    return raw_moves.select(d.alias("d"), "ingested_at", "source_url").select(
        strict_bigint("d.id").alias("move_id"),
        F.col("d.name").alias("move_name"),
        F.col("d.type.name").alias("move_type"),
        F.col("d.damage_class.name").alias("damage_class"),
        strict_bigint("d.power").alias("power"),
        strict_bigint("d.accuracy").alias("accuracy"),
        strict_bigint("d.pp").alias("pp"),
        strict_bigint("d.priority").alias("priority"),
        F.col("d.target.name").alias("target"),
        F.get(F.col("d.effect_entries"), 0)["short_effect"].alias("effect_short"),
        "ingested_at",
        "source_url",
    )


RELATIONS = (
    "double_damage_to",
    "half_damage_to",
    "no_damage_to",
    "double_damage_from",
    "half_damage_from",
    "no_damage_from",
)

_TYPE_DOC = (
    "struct<id:string, name:string, damage_relations:struct<"
    + ", ".join(f"{r}:string" for r in RELATIONS)
    + ">>"
)


def stg_pokeapi_types(raw_types: DataFrame) -> DataFrame:
    """Type catalog with its six damage-relation arrays as JSON text."""
    d = parse_json("payload", _TYPE_DOC)
    return raw_types.select(d.alias("d"), "ingested_at", "source_url").select(
        strict_bigint("d.id").alias("type_id"),
        F.col("d.name").alias("type_name"),
        *[F.col(f"d.damage_relations.{r}").alias(r) for r in RELATIONS],
        "ingested_at",
        "source_url",
    )


_ABILITY_DOC = (
    "struct<id:string, name:string, is_main_series:string, generation:struct<name:string>, "
    "effect_entries:array<struct<short_effect:string>>, pokemon:string>"
)


def stg_pokeapi_abilities(raw_abilities: DataFrame) -> DataFrame:
    """Ability catalog with main-series flag, generation name and first effect text."""
    d = parse_json("payload", _ABILITY_DOC)
    return raw_abilities.select(d.alias("d"), "ingested_at", "source_url").select(
        strict_bigint("d.id").alias("ability_id"),
        F.col("d.name").alias("ability_name"),
        strict_boolean("d.is_main_series").alias("is_main_series"),
        F.col("d.generation.name").alias("generation"),
        F.get(F.col("d.effect_entries"), 0)["short_effect"].alias("effect_short"),
        F.col("d.pokemon").alias("pokemon_json"),
        "ingested_at",
        "source_url",
    )


_EVOLUTION_DOC = "struct<id:string, chain:string>"


def stg_pokeapi_evolutions(raw_evolutions: DataFrame) -> DataFrame:
    """Evolution chains: id, root species and the whole tree as JSON text (not walked)."""
    d = parse_json("payload", _EVOLUTION_DOC)
    root = parse_json(F.col("d.chain"), "struct<species:struct<name:string>>")
    return raw_evolutions.select(d.alias("d"), "ingested_at", "source_url").select(
        strict_bigint("d.id").alias("chain_id"),
        root["species"]["name"].alias("base_species"),
        F.col("d.chain").alias("chain_json"),
        "ingested_at",
        "source_url",
    )


def stg_pkmn_sets(raw_sets: DataFrame) -> DataFrame:
    """Recommended-sets documents passed through unparsed, one row per load."""
    return raw_sets.select("ingested_at", "source_url", "payload")


# Expected results as DuckDB SQL over the raw tables (registered as views by
# table name); the test suite compares the models above with them.
STG_SMOGON_USAGE_SQL = """
SELECT md5(pokemon_name || '-' || tier || '-' || month) AS usage_id,
       pokemon_name, tier, month, usage_pct, rank, raw_count, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY pokemon_name, tier, month ORDER BY ingested_at DESC) AS rn
      FROM raw_usage)
WHERE rn = 1
"""

STG_SMOGON_TEAMMATES_SQL = """
SELECT md5(pokemon_name || '-' || teammate_name || '-' || tier || '-' || month) AS teammate_id,
       pokemon_name, teammate_name, tier, month, usage_rate, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY pokemon_name, teammate_name, tier, month
                                   ORDER BY ingested_at DESC) AS rn
      FROM raw_teammates)
WHERE rn = 1
"""

STG_SMOGON_MOVESETS_SQL = """
SELECT md5(tier || '-' || month) AS moveset_file_id, tier, month, source_url, payload, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY tier, month ORDER BY ingested_at DESC) AS rn FROM raw_movesets)
WHERE rn = 1
"""

STG_POKEAPI_MOVES_SQL = """
SELECT CAST(json_extract_string(payload, '$.id') AS BIGINT) AS move_id,
       json_extract_string(payload, '$.name') AS move_name,
       json_extract_string(payload, '$.type.name') AS move_type,
       json_extract_string(payload, '$.damage_class.name') AS damage_class,
       CAST(json_extract_string(payload, '$.power') AS BIGINT) AS power,
       CAST(json_extract_string(payload, '$.accuracy') AS BIGINT) AS accuracy,
       CAST(json_extract_string(payload, '$.pp') AS BIGINT) AS pp,
       CAST(json_extract_string(payload, '$.priority') AS BIGINT) AS priority,
       json_extract_string(payload, '$.target.name') AS target,
       json_extract_string(payload, '$.effect_entries[0].short_effect') AS effect_short,
       ingested_at, source_url
FROM raw_moves
"""

STG_POKEAPI_ABILITIES_SQL = """
SELECT CAST(json_extract_string(payload, '$.id') AS BIGINT) AS ability_id,
       json_extract_string(payload, '$.name') AS ability_name,
       CAST(json_extract_string(payload, '$.is_main_series') AS BOOLEAN) AS is_main_series,
       json_extract_string(payload, '$.generation.name') AS generation,
       json_extract_string(payload, '$.effect_entries[0].short_effect') AS effect_short,
       CAST(json_extract(payload, '$.pokemon') AS VARCHAR) AS pokemon_json,
       ingested_at, source_url
FROM raw_abilities
"""

STG_POKEAPI_EVOLUTIONS_SQL = """
SELECT CAST(json_extract_string(payload, '$.id') AS BIGINT) AS chain_id,
       json_extract_string(payload, '$.chain.species.name') AS base_species,
       CAST(json_extract(payload, '$.chain') AS VARCHAR) AS chain_json,
       ingested_at, source_url
FROM raw_evolutions
"""

STG_POKEAPI_POKEMON_SQL = """
SELECT CAST(json_extract_string(payload, '$.id') AS BIGINT) AS pokemon_id,
       json_extract_string(payload, '$.name') AS pokemon_name,
       CAST(json_extract_string(payload, '$.base_experience') AS BIGINT) AS base_experience,
       CAST(json_extract_string(payload, '$.height') AS BIGINT) AS height,
       CAST(json_extract_string(payload, '$.weight') AS BIGINT) AS weight,
       CAST(json_extract_string(payload, '$.order') AS BIGINT) AS sort_order,
       json_extract_string(payload, '$.species.name') AS species_name,
       CAST(json_extract(payload, '$.types') AS VARCHAR) AS types_json,
       CAST(json_extract(payload, '$.stats') AS VARCHAR) AS stats_json,
       CAST(json_extract(payload, '$.abilities') AS VARCHAR) AS abilities_json,
       CAST(json_extract(payload, '$.moves') AS VARCHAR) AS moves_json,
       json_extract_string(payload, '$.sprites.front_default') AS sprite_url,
       ingested_at, source_url
FROM raw_pokemon
"""

STG_POKEAPI_TYPES_SQL = """
SELECT CAST(json_extract_string(payload, '$.id') AS BIGINT) AS type_id,
       json_extract_string(payload, '$.name') AS type_name,
       CAST(json_extract(payload, '$.damage_relations.double_damage_to') AS VARCHAR) AS double_damage_to,
       CAST(json_extract(payload, '$.damage_relations.half_damage_to') AS VARCHAR) AS half_damage_to,
       CAST(json_extract(payload, '$.damage_relations.no_damage_to') AS VARCHAR) AS no_damage_to,
       CAST(json_extract(payload, '$.damage_relations.double_damage_from') AS VARCHAR) AS double_damage_from,
       CAST(json_extract(payload, '$.damage_relations.half_damage_from') AS VARCHAR) AS half_damage_from,
       CAST(json_extract(payload, '$.damage_relations.no_damage_from') AS VARCHAR) AS no_damage_from,
       ingested_at, source_url
FROM raw_types
"""

STG_PKMN_SETS_SQL = "SELECT ingested_at, source_url, payload FROM raw_sets"
