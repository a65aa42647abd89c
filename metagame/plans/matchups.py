"""How well each entity answers the field of its tier and month, by types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metagame.plans.names import RESOLVE_ENTITY_NAMES_SQL, match_names
from metagame.plans.warehouse import Warehouse
from metagame.session import checkpoint_dir

SUPER_EFFECTIVE = 2.0


def entity_kinds(wh: Warehouse) -> DataFrame:
    """(pokemon_name, kind) of every statistics name with a type; a kind is its sorted list of types."""
    types = wh.dim_pokemon.select("pokemon_id", F.explode(F.array("type_1", "type_2")).alias("type")).dropna()
    names = wh.raw("raw_usage").select("pokemon_name").distinct()
    return match_names(names, wh.stg_pokeapi_pokemon).join(types, "pokemon_id").groupBy("pokemon_name").agg(F.sort_array(F.collect_set("type")).alias("kind"))


def super_effective_kinds(kinds: DataFrame, type_matchups: DataFrame) -> DataFrame:
    """(attacker, defender) of every two kinds of which one hits the other super effectively.

    A type hits a kind with the product over the kind's types, where unlisted
    pairs count 1, and a kind hits with the best of its types.
    """
    listed = type_matchups.groupBy("attacking_type", F.col("defending_type").alias("type")).agg(
        F.max("effectiveness").alias("effectiveness")
    )
    by_type = kinds.select("kind", F.explode("kind").alias("type"))
    weak = (
        by_type.join(listed, "type")
        .groupBy(F.col("kind").alias("defender"), F.col("attacking_type").alias("type"))
        .agg(F.product("effectiveness").alias("effectiveness"))
        .where(F.col("effectiveness") >= SUPER_EFFECTIVE)
    )
    return by_type.join(weak, "type").select(F.col("kind").alias("attacker"), "defender").distinct()


def metagame_matchups(wh: Warehouse) -> DataFrame:
    """Per tier, month and entity: the share of usage that it hits super effectively, and that hits it so.

    Entities of the same types fare alike, so usage is first added up by kind.
    There are only as many kinds as the catalog has combinations of types, and
    no two entities are ever paired. The kinds of all names, a small table that
    several steps read, are kept in the checkpoint folder.
    """
    checkpoint_dir(wh.spark)
    kinds = entity_kinds(wh).checkpoint()
    field = wh.stg_smogon_usage.select("tier", "month", "pokemon_name", "usage_pct").join(kinds, "pokemon_name")
    usage = field.groupBy("tier", "month", "kind").agg(F.sum("usage_pct").alias("usage"))
    total = usage.groupBy("tier", "month").agg(F.sum("usage").alias("total"))
    hits = super_effective_kinds(kinds.select("kind").distinct(), wh.int_type_matchups)
    # each pair counts for both: the defender's usage is hit by the attacker, the attacker's is a threat to the defender
    met = lambda own, other, hit: F.struct(
        F.col(own).alias("own"), F.col(other).alias("kind"), F.lit(hit).alias("hit"), F.lit(1.0 - hit).alias("threat")
    )
    meets = hits.select(F.inline(F.array(met("attacker", "defender", 1.0), met("defender", "attacker", 0.0))))
    answers = (
        usage.join(meets, "kind")
        .groupBy("tier", "month", F.col("own").alias("kind"))
        .agg(F.sum(F.col("usage") * F.col("hit")).alias("hit"), F.sum(F.col("usage") * F.col("threat")).alias("threat"))
    )
    return (
        field.join(answers, ["tier", "month", "kind"], "left")
        .join(total, ["tier", "month"])
        .select(
            "tier",
            "month",
            "pokemon_name",
            "usage_pct",
            F.try_divide(F.coalesce("hit", F.lit(0.0)), "total").alias("hits_share"),
            F.try_divide(F.coalesce("threat", F.lit(0.0)), "total").alias("threat_share"),
        )
    )


# Expected result as DuckDB SQL over the raw tables, entity by entity; compared with the function above in tests.
METAGAME_MATCHUPS_SQL = "WITH resolved AS (" + RESOLVE_ENTITY_NAMES_SQL + """),
stg AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pokemon_name, tier, month ORDER BY ingested_at DESC) AS rn
                 FROM raw_usage) WHERE rn = 1
),
typed AS (
  SELECT DISTINCT r.pokemon_name, t.type
  FROM resolved r JOIN (
    SELECT CAST(json_extract_string(payload, '$.id') AS BIGINT) AS pokemon_id,
           unnest(json_extract_string(payload, '$.types[*].type.name')[1:2]) AS type
    FROM raw_pokemon) t ON t.pokemon_id = r.pokemon_id
  WHERE t.type IS NOT NULL
),
kept AS (
  SELECT json_extract_string(payload, '$.name') AS name, payload FROM raw_types
  WHERE CAST(json_extract_string(payload, '$.id') AS BIGINT) <= 18
),
listed AS (
  SELECT a, d, max(e) AS e FROM (
    SELECT name AS a, unnest(json_extract_string(payload, '$.damage_relations.double_damage_to[*].name')) AS d, 2.0::DOUBLE AS e FROM kept
    UNION ALL SELECT name, unnest(json_extract_string(payload, '$.damage_relations.half_damage_to[*].name')), 0.5 FROM kept
    UNION ALL SELECT name, unnest(json_extract_string(payload, '$.damage_relations.no_damage_to[*].name')), 0.0 FROM kept)
  WHERE d IN (SELECT name FROM kept) GROUP BY a, d
),
by_type AS (
  SELECT x.type AS a, t.pokemon_name AS d, product(coalesce(l.e, 1.0)) AS e
  FROM (SELECT DISTINCT type FROM typed) x CROSS JOIN typed t LEFT JOIN listed l ON l.a = x.type AND l.d = t.type
  GROUP BY x.type, t.pokemon_name
),
hits AS (SELECT DISTINCT t.pokemon_name AS a, b.d FROM typed t JOIN by_type b ON b.a = t.type WHERE b.e >= 2),
field AS (SELECT * FROM stg WHERE pokemon_name IN (SELECT pokemon_name FROM typed)),
total AS (SELECT tier, month, sum(usage_pct) AS total FROM field GROUP BY tier, month),
hit AS (
  SELECT f.tier, f.month, h.a AS pokemon_name, sum(f.usage_pct) AS usage FROM field f JOIN hits h ON h.d = f.pokemon_name GROUP BY ALL
),
threat AS (
  SELECT f.tier, f.month, h.d AS pokemon_name, sum(f.usage_pct) AS usage FROM field f JOIN hits h ON h.a = f.pokemon_name GROUP BY ALL
)
SELECT f.tier, f.month, f.pokemon_name, f.usage_pct,
       coalesce(hit.usage, 0) / nullif(total.total, 0) AS hits_share,
       coalesce(threat.usage, 0) / nullif(total.total, 0) AS threat_share
FROM field f JOIN total USING (tier, month)
LEFT JOIN hit USING (tier, month, pokemon_name) LEFT JOIN threat USING (tier, month, pokemon_name)
"""
