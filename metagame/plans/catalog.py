"""Catalog utilities: newest load per catalog id, and evolution trees walked into rows."""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metagame.functions.json import parse_json, strict_bigint
from metagame.operators.rows import latest_per_key, previous_observation
from metagame.session import checkpoint_dir


def dedup_catalog_latest(catalogs: dict[str, DataFrame]) -> DataFrame:
    """Newest load of each catalog document per (catalog, id); rows without an id dropped.

    `catalogs` maps a catalog table name to its raw envelope rows. One
    window over the union, partitioned by (catalog, id).
    """
    parts = [
        df.select(
            F.lit(name).alias("catalog"),
            strict_bigint(parse_json("payload", "struct<id:string>")["id"]).alias("id"),
            "ingested_at",
            "source_url",
            "payload",
        )
        for name, df in catalogs.items()
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return latest_per_key(union.where(F.col("id").isNotNull()), ["catalog", "id"], "ingested_at")


def _json_fields(payload: str) -> list[tuple[str, str, str]]:
    """Of every top-level field: name, value as JSON, and a form that is equal for equal values."""

    def plain(value):
        if isinstance(value, dict):
            return {k: plain(v) for k, v in value.items()}
        if isinstance(value, list):
            return [plain(v) for v in value]
        return int(value) if isinstance(value, float) and value.is_integer() else value

    document = json.loads(payload)
    fields = document.items() if isinstance(document, dict) else ()
    return [(k, json.dumps(v, ensure_ascii=False), json.dumps(plain(v), sort_keys=True)) for k, v in fields]


def catalog_changes(catalogs: dict[str, DataFrame]) -> DataFrame:
    """Fields of catalog documents that differ from the load before, with both values as JSON text.

    One row for each field that changed, came or went. Values are compared as
    JSON: spacing and the order of keys don't matter, and 1 equals 1.0. Loads
    of the same document at the same time count once; documents without an id
    are left out. Catalogs are small, so their JSON is read in Python.
    """
    fields = F.udf(_json_fields, "array<struct<field:string,value:string,form:string>>", useArrow=True)
    loads = reduce(DataFrame.unionByName, (df.select(F.lit(name).alias("catalog"), "ingested_at", "payload") for name, df in catalogs.items()))
    versions = (
        loads.withColumn("id", parse_json("payload", "struct<id:string>")["id"].try_cast("bigint"))
        .where("id is not null")
        .dropDuplicates(["catalog", "id", "ingested_at"])
    )
    pairs = previous_observation(versions, ["catalog", "id"], "ingested_at", {"ingested_at": "prev_ingested_at", "payload": "prev_payload"})
    sides = pairs.where("prev_ingested_at is not null and payload != prev_payload").select(
        "catalog", "id", "ingested_at", "prev_ingested_at", F.explode(F.array(F.struct(F.lit(True).alias("new"), "payload"), F.struct(F.lit(False).alias("new"), F.col("prev_payload").alias("payload")))).alias("side")
    )
    keys = ["catalog", "id", "ingested_at", "prev_ingested_at", "field"]
    values = sides.select(*keys[:-1], "side.new", F.inline(fields("side.payload")))
    of = lambda new, column: F.max(F.when(F.col("new") == new, F.col(column)))
    return (
        values.groupBy(*keys)
        .agg(of(False, "value").alias("old_value"), of(True, "value").alias("new_value"), of(False, "form").alias("old"), of(True, "form").alias("form"))
        .where(~F.col("old").eqNullSafe(F.col("form")))
        .drop("old", "form")
    )


_NODE = (
    "struct<species:struct<name:string>, "
    "evolution_details:array<struct<min_level:string>>, evolves_to:array<string>>"
)


def evolution_chain_walk(spark: SparkSession, raw_evolutions: DataFrame) -> DataFrame:
    """One row per node of every evolution tree: species, parent, depth, first min_level.

    Walked level by level over all chains at once, until no node has children,
    so trees may have any depth. Each level parses its children's JSON text and
    is checkpointed. A chain loaded twice gives its nodes twice.
    """
    checkpoint_dir(spark)
    level = raw_evolutions.select(
        strict_bigint(parse_json("payload", "struct<id:string>")["id"]).alias("chain_id"),
        parse_json(F.get_json_object("payload", "$.chain"), _NODE).alias("node"),
        F.lit(None).cast("string").alias("parent_species"),
        F.lit(0).cast("bigint").alias("depth"),
    )
    levels = []
    while not levels or not level.isEmpty():
        min_level = F.get(F.col("node.evolution_details"), F.lit(0))["min_level"]
        levels.append(
            level.select("chain_id", F.col("node.species.name").alias("species_name"), "parent_species", "depth", strict_bigint(min_level).alias("min_level"))
        )
        level = (
            level.select("chain_id", F.col("node.species.name").alias("parent_species"), "depth", F.explode("node.evolves_to").alias("child"))
            .select("chain_id", parse_json("child", _NODE).alias("node"), "parent_species", (F.col("depth") + 1).alias("depth"))
            .checkpoint()
        )
    return reduce(DataFrame.unionByName, levels)


# Expected result as DuckDB SQL over the catalog tables (loads of one id never tie on ingested_at here).
DEDUP_CATALOG_LATEST_SQL = """
WITH all_loads AS (
  SELECT 'raw_pokemon' AS catalog, * FROM raw_pokemon
  UNION ALL SELECT 'raw_moves', * FROM raw_moves
  UNION ALL SELECT 'raw_types', * FROM raw_types
  UNION ALL SELECT 'raw_abilities', * FROM raw_abilities
  UNION ALL SELECT 'raw_evolutions', * FROM raw_evolutions
),
keyed AS (
  SELECT catalog, CAST(json_extract_string(payload, '$.id') AS BIGINT) AS id, ingested_at, source_url, payload
  FROM all_loads
)
SELECT catalog, id, ingested_at, source_url, payload FROM (
  SELECT *, row_number() OVER (PARTITION BY catalog, id ORDER BY ingested_at DESC) AS rn FROM keyed WHERE id IS NOT NULL)
WHERE rn = 1
"""
