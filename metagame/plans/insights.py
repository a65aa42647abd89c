"""Further analyses and audits over the staged models and marts.

All are grouped aggregations or keyed joins with map-side partial
aggregation; none gathers a whole group into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metagame.functions.calendar import tier_format, tier_generation
from metagame.functions.json import dedup_map_entries, parse_json
from metagame.operators.rows import previous_observation
from metagame.plans.intermediate import INT_TEAMMATE_PAIRS_SQL
from metagame.plans.marts import FCT_MOVESET_SQL, FCT_USAGE_SQL, move_slug
from metagame.plans.warehouse import Warehouse


def mutual_teammates(stg_teammates: DataFrame) -> DataFrame:
    """Pairs listed in both directions in the same snapshot, with both weights; no self-edges."""
    ahead = F.col("pokemon_name") < F.col("teammate_name")
    return (
        stg_teammates.where(F.col("pokemon_name") != F.col("teammate_name"))
        .groupBy(
            "tier", "month",
            F.least("pokemon_name", "teammate_name").alias("name_a"),
            F.greatest("pokemon_name", "teammate_name").alias("name_b"),
        )
        .agg(F.max(F.when(ahead, F.col("usage_rate"))).alias("rate_ab"), F.max(F.when(~ahead, F.col("usage_rate"))).alias("rate_ba"))
        .where("rate_ab is not null and rate_ba is not null")
    )


def _entity_types(dim_pokemon: DataFrame) -> DataFrame:
    """(pokemon_key, type_name) for type_1 and a non-null type_2."""
    return dim_pokemon.select(
        "pokemon_key", F.explode(F.array_compact(F.array("type_1", "type_2"))).alias("type_name")
    )


def type_usage_share(wh: Warehouse) -> DataFrame:
    """Usage carried per type, tier and month; an entity counts under both its types."""
    facts = wh.fct_usage.where(F.col("pokemon_key").isNotNull()).select(
        "pokemon_key", "tier", "month", "pokemon_name", "usage_pct"
    )
    combos = facts.join(_entity_types(wh.dim_pokemon), "pokemon_key", "inner").select(
        "tier", "month", "pokemon_name", "usage_pct", "type_name"
    ).distinct()
    return combos.groupBy("tier", "month", "type_name").agg(
        F.count_distinct("pokemon_name").cast("bigint").alias("entities"),
        F.sum("usage_pct").alias("usage_share"),
    )


def move_type_usage(wh: Warehouse) -> DataFrame:
    """Total move usage per move type, tier and month; unmatched moves left out."""
    facts = wh.fct_moveset.where(F.col("move_key").isNotNull())
    combos = facts.join(wh.dim_moves.select("move_key", "move_type"), "move_key", "inner").select(
        "tier", "month", "pokemon_name", "move_name", "move_usage_pct", "move_type"
    ).distinct()
    return combos.groupBy("tier", "month", "move_type").agg(
        F.count_distinct("move_name").cast("bigint").alias("moves"),
        F.count_distinct("pokemon_name").cast("bigint").alias("entities"),
        F.sum("move_usage_pct").alias("total_move_usage"),
    )


def entity_tier_history(stg_usage: DataFrame) -> DataFrame:
    """Career per (entity, tier): first/last month, months present, best rank, peak usage."""
    return stg_usage.groupBy("pokemon_name", "tier").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count_distinct("month").cast("bigint").alias("months_present"),
        F.min("rank").alias("best_rank"),
        F.max("usage_pct").alias("peak_usage_pct"),
    )


def cross_tier_presence(stg_usage: DataFrame) -> DataFrame:
    """Per (entity, month): how many tiers list it, which ones (sorted), best rank among them."""
    return stg_usage.groupBy("pokemon_name", "month").agg(
        F.count_distinct("tier").cast("bigint").alias("tier_count"),
        F.sort_array(F.collect_set("tier")).alias("tiers"),
        F.min("rank").alias("best_rank"),
    )


def monthly_tier_summary(stg_usage: DataFrame) -> DataFrame:
    """Per (tier, month): entities, total raw count, leader (lowest rank, then name) and usage."""
    order = F.struct("rank", "pokemon_name")
    return stg_usage.groupBy("tier", "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("entities"),
        F.sum("raw_count").cast("bigint").alias("total_raw_count"),
        F.min_by("pokemon_name", order).alias("leader"),
        F.min_by("usage_pct", order).alias("leader_usage_pct"),
        F.max("usage_pct").alias("max_usage_pct"),
    )


def teammate_rate_trends(stg_teammates: DataFrame) -> DataFrame:
    """Month-over-month change of each directed teammate weight within a tier."""
    lagged = previous_observation(
        stg_teammates,
        ["pokemon_name", "teammate_name", "tier"],
        "month",
        {"month": "prev_month", "usage_rate": "prev_usage_rate"},
    )
    return lagged.select(
        "teammate_id", "pokemon_name", "teammate_name", "tier", "month", "usage_rate",
        "prev_month", "prev_usage_rate",
        (F.col("usage_rate") - F.col("prev_usage_rate")).alias("rate_delta"),
    )


def snapshot_reload_audit(raw_movesets: DataFrame, raw_usage: DataFrame) -> DataFrame:
    """Per snapshot: loads, replayed copies, first/last load, and latest vs stale entities."""
    audit = raw_movesets.groupBy("tier", "month").agg(
        F.count_distinct("ingested_at").cast("bigint").alias("loads"),
        F.count(F.lit(1)).cast("bigint").alias("_rows"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    names = (
        raw_usage.select("tier", "month", "pokemon_name", "ingested_at")
        .join(audit.select("tier", "month", "last_ingested_at"), ["tier", "month"], "inner")
        .groupBy("tier", "month", "pokemon_name")
        .agg(F.max(F.col("ingested_at") == F.col("last_ingested_at")).alias("in_latest"))
        .groupBy("tier", "month")
        .agg(
            F.count_if("in_latest").cast("bigint").alias("latest_entities"),
            F.count_if(~F.col("in_latest")).cast("bigint").alias("stale_entities"),
        )
    )
    return audit.join(names, ["tier", "month"], "left").select(
        "tier", "month", "loads",
        (F.col("_rows") - F.col("loads")).alias("replayed_rows"),
        "first_ingested_at", "last_ingested_at",
        F.coalesce("latest_entities", F.lit(0)).cast("bigint").alias("latest_entities"),
        F.coalesce("stale_entities", F.lit(0)).cast("bigint").alias("stale_entities"),
    )


_SNAPSHOT_MATES = "struct<data:map<string,struct<Teammates:map<string,string>>>>"


def snapshot_row_agreement(raw_movesets: DataFrame, raw_usage: DataFrame, raw_teammates: DataFrame) -> DataFrame:
    """Compare each loaded document with the usage and edge rows of the same load.

    Documents are measured where they sit (distinct entity keys, distinct
    entity-teammate pairs, a repeated entity keeping its last value as the
    ingest does) and only the counts are shuffled; replayed copies of a
    load are identical, so any copy's counts stand for the load.
    """
    doc = parse_json("payload", _SNAPSHOT_MATES)["data"]
    parsed = raw_movesets.select("ingested_at", "tier", "month", dedup_map_entries(doc).alias("ents"))
    measured = parsed.select(
        "ingested_at", "tier", "month",
        F.coalesce(F.size("ents"), F.lit(0)).alias("payload_entities"),
        F.coalesce(
            F.size(F.flatten(F.transform(
                "ents",
                lambda e: F.array_distinct(
                    F.coalesce(F.map_keys(e["value"]["Teammates"]), F.array().cast("array<string>"))
                ),
            ))),
            F.lit(0),
        ).alias("payload_edges"),
    )
    loads = measured.groupBy("ingested_at", "tier", "month").agg(
        F.max("payload_entities").cast("bigint").alias("payload_entities"),
        F.max("payload_edges").cast("bigint").alias("payload_edges"),
    )
    keys = ["ingested_at", "tier", "month"]
    usage = raw_usage.groupBy(*keys).agg(F.count_distinct("pokemon_name").cast("bigint").alias("usage_rows"))
    edges = raw_teammates.groupBy(*keys).agg(
        F.count_distinct("pokemon_name", "teammate_name").cast("bigint").alias("edge_rows")
    )
    out = loads.join(usage, keys, "left").join(edges, keys, "left").select(
        *keys,
        "payload_entities",
        F.coalesce("usage_rows", F.lit(0)).cast("bigint").alias("usage_rows"),
        "payload_edges",
        F.coalesce("edge_rows", F.lit(0)).cast("bigint").alias("edge_rows"),
    )
    return out.withColumn(
        "agrees",
        (F.col("payload_entities") == F.col("usage_rows")) & (F.col("payload_edges") == F.col("edge_rows")),
    )


def unmatched_names(wh: Warehouse) -> DataFrame:
    """Statistics names of entities and moves without a catalog entry, with fact rows affected."""
    miss = lambda key, source, name: F.when(F.col(key).isNull(), F.struct(F.lit(source).alias("source"), F.col(name).alias("name")))
    entity = miss("pokemon_key", "entity", "pokemon_name")
    misses = wh.fct_usage.select(F.array_compact(F.array(entity)).alias("misses")).unionByName(
        wh.fct_moveset.select(F.array_compact(F.array(entity, miss("move_key", "move", "move_name"))).alias("misses"))
    )
    return misses.select(F.inline("misses")).groupBy("source", "name").agg(F.count(F.lit(1)).alias("fact_rows"))


def moves_outside_movepool(wh: Warehouse) -> DataFrame:
    """Move usage reported for an entity whose catalog entry cannot learn that move."""
    facts = wh.fct_moveset.where(F.col("pokemon_key").isNotNull()).select(
        "pokemon_key", "pokemon_name", "move_name", "tier", "month", "move_usage_pct"
    )
    with_id = facts.join(wh.dim_pokemon.select("pokemon_key", "pokemon_id"), "pokemon_key", "inner").withColumn(
        "_slug", move_slug("move_name")
    )
    pool = wh.int_pokemon_movepool.select("pokemon_id", F.col("move_name").alias("_slug")).distinct()
    return (
        with_id.join(pool, ["pokemon_id", "_slug"], "left_anti")
        .select("pokemon_name", "move_name", "tier", "month", "move_usage_pct")
        .distinct()
    )


def approx_distinct_teammates(raw_teammates: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct teammate names per tier over all loads."""
    return raw_teammates.groupBy("tier").agg(
        F.approx_count_distinct("teammate_name", rsd).cast("bigint").alias("approx_teammates")
    )


def approx_usage_quantiles(stg_usage: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact row count and approximate median and 90th percentile of usage per tier."""
    q = F.percentile_approx("usage_pct", [0.5, 0.9], accuracy)
    return stg_usage.groupBy("tier").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), q.alias("_q")
    ).select("tier", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def usage_concentration(stg_usage: DataFrame, top: int = 10) -> DataFrame:
    """How concentrated each tier's usage is per month.

    hhi = sum of squared usage shares (1 / entities when usage is even, 1
    when one entity takes all); top_share = share of the `top` entities
    with the most usage (ties by name). Snapshots with no usage give NULLs.
    """
    place = Window.partitionBy("tier", "month").orderBy(F.col("usage_pct").desc(), F.col("pokemon_name"))
    sums = stg_usage.withColumn("_place", F.row_number().over(place)).groupBy("tier", "month").agg(
        F.count(F.lit(1)).alias("entities"),
        F.sum("usage_pct").alias("total_usage"),
        F.sum(F.col("usage_pct") * F.col("usage_pct")).alias("_squares"),
        F.sum(F.when(F.col("_place") <= top, F.col("usage_pct"))).alias("_top"),
    )
    some = F.col("total_usage") > 0
    return sums.select(
        "tier",
        "month",
        "entities",
        "total_usage",
        F.when(some, F.col("_squares") / (F.col("total_usage") * F.col("total_usage"))).alias("hhi"),
        F.when(some, F.col("_top") / F.col("total_usage")).alias("top_share"),
    )


def usage_share_by_generation(stg_usage: DataFrame) -> DataFrame:
    """Per format and month, the usage held by entities first seen in each generation.

    An entity belongs to the lowest generation in whose tiers it ever had a
    row. Usage is added up per entity first, so only those sums meet the
    entities' generations. Tiers without a generation or a format are left out.
    """
    rows = stg_usage.select(
        tier_generation("tier").alias("generation"), tier_format("tier").alias("format"), "month", "pokemon_name", "usage_pct"
    ).dropna(subset=["generation", "format"])
    first = rows.groupBy("pokemon_name").agg(F.min("generation").alias("first_generation"))
    held = (
        rows.groupBy("format", "month", "pokemon_name")
        .agg(F.sum("usage_pct").alias("usage"))
        .join(first, "pokemon_name")
        .groupBy("format", "month", "first_generation")
        .agg(F.count(F.lit(1)).alias("entities"), F.sum("usage").alias("usage"))
    )
    total = F.sum("usage").over(Window.partitionBy("format", "month"))
    return held.withColumn("usage_share", F.try_divide("usage", total))


def teammate_lift(teammate_pairs: DataFrame) -> DataFrame:
    """Every teammate edge with its weight over the product of both ends' usage.

    High values mark real partnerships; a merely popular teammate has a high
    weight but an average lift. NULL where an end has no usage.
    """
    lift = F.try_divide("co_occurrence_rate", F.col("pokemon_usage_pct") * F.col("teammate_usage_pct"))
    return teammate_pairs.drop("pokemon_rank", "teammate_rank").withColumn("lift", lift)


def stale_usage_rows(stg_usage: DataFrame, raw_usage: DataFrame, raw_movesets: DataFrame) -> DataFrame:
    """Staged usage rows that a later load of their snapshot no longer has, with their age.

    A document counts as a load even if it lists no entity at all. The load
    times of a snapshot are few and are kept as one list.
    """
    times = ["tier", "month", "ingested_at"]
    loads = raw_usage.select(times).unionByName(raw_movesets.select(times)).groupBy("tier", "month").agg(
        F.collect_set("ingested_at").alias("_loads")
    )
    newer = F.filter("_loads", lambda load: load > F.col("ingested_at"))
    return (
        stg_usage.join(loads, ["tier", "month"])
        .withColumn("_newer", newer)
        .where(F.size("_newer") > 0)
        .withColumn("latest_ingested_at", F.array_max("_newer"))
        .select(
            "usage_id", "pokemon_name", "tier", "month", "usage_pct", "rank", "raw_count", "ingested_at",
            "latest_ingested_at",
            F.size("_newer").cast("bigint").alias("newer_loads"),
            F.timestamp_diff("SECOND", F.col("ingested_at"), F.col("latest_ingested_at")).alias("age_seconds"),
        )
    )


# Expected results as DuckDB SQL over the raw tables; compared with the analyses in tests.
_STG = """
WITH stg AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pokemon_name, tier, month ORDER BY ingested_at DESC) AS rn
                 FROM raw_usage) WHERE rn = 1
)
"""
_EDGES = """
WITH edges AS (
  SELECT md5(pokemon_name || '-' || teammate_name || '-' || tier || '-' || month) AS teammate_id, *
  FROM (SELECT *, row_number() OVER (PARTITION BY pokemon_name, teammate_name, tier, month
                                     ORDER BY ingested_at DESC) AS rn FROM raw_teammates) WHERE rn = 1
)
"""

ENTITY_TIER_HISTORY_SQL = _STG + """
SELECT pokemon_name, tier, min(month) AS first_month, max(month) AS last_month,
       CAST(count(DISTINCT month) AS BIGINT) AS months_present, min(rank) AS best_rank, max(usage_pct) AS peak_usage_pct
FROM stg GROUP BY pokemon_name, tier
"""

CROSS_TIER_PRESENCE_SQL = _STG + """
SELECT pokemon_name, month, CAST(count(DISTINCT tier) AS BIGINT) AS tier_count,
       list_sort(list(DISTINCT tier)) AS tiers, min(rank) AS best_rank
FROM stg GROUP BY pokemon_name, month
"""

MONTHLY_TIER_SUMMARY_SQL = _STG + """
, ordered AS (SELECT *, row_number() OVER (PARTITION BY tier, month ORDER BY rank, pokemon_name) AS pos FROM stg)
SELECT tier, month, CAST(count(*) AS BIGINT) AS entities, CAST(sum(raw_count) AS BIGINT) AS total_raw_count,
       max(CASE WHEN pos = 1 THEN pokemon_name END) AS leader,
       max(CASE WHEN pos = 1 THEN usage_pct END) AS leader_usage_pct, max(usage_pct) AS max_usage_pct
FROM ordered GROUP BY tier, month
"""

MUTUAL_TEAMMATES_SQL = _EDGES + """
SELECT a.tier, a.month, a.pokemon_name AS name_a, a.teammate_name AS name_b, a.usage_rate AS rate_ab, b.usage_rate AS rate_ba
FROM edges a JOIN edges b
  ON a.tier = b.tier AND a.month = b.month AND a.pokemon_name = b.teammate_name AND a.teammate_name = b.pokemon_name
WHERE a.pokemon_name < a.teammate_name
"""

TEAMMATE_RATE_TRENDS_SQL = _EDGES + """
SELECT teammate_id, pokemon_name, teammate_name, tier, month, usage_rate,
       lag(month) OVER w AS prev_month, lag(usage_rate) OVER w AS prev_usage_rate,
       usage_rate - lag(usage_rate) OVER w AS rate_delta
FROM edges WINDOW w AS (PARTITION BY pokemon_name, teammate_name, tier ORDER BY month)
"""

SNAPSHOT_RELOAD_AUDIT_SQL = """
WITH audit AS (
  SELECT tier, month, CAST(count(DISTINCT ingested_at) AS BIGINT) AS loads, count(*) AS n,
         min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
  FROM raw_movesets GROUP BY tier, month
),
names AS (
  SELECT u.tier, u.month, u.pokemon_name, bool_or(u.ingested_at = a.last_ingested_at) AS in_latest
  FROM raw_usage u JOIN audit a ON a.tier = u.tier AND a.month = u.month
  GROUP BY u.tier, u.month, u.pokemon_name
),
counted AS (
  SELECT tier, month, count(*) FILTER (WHERE in_latest) AS latest_entities,
         count(*) FILTER (WHERE NOT in_latest) AS stale_entities
  FROM names GROUP BY tier, month
)
SELECT a.tier, a.month, a.loads, CAST(a.n - a.loads AS BIGINT) AS replayed_rows, a.first_ingested_at, a.last_ingested_at,
       CAST(coalesce(c.latest_entities, 0) AS BIGINT) AS latest_entities,
       CAST(coalesce(c.stale_entities, 0) AS BIGINT) AS stale_entities
FROM audit a LEFT JOIN counted c ON a.tier = c.tier AND a.month = c.month
"""

TYPE_USAGE_SHARE_SQL = _STG + """
, dp AS (
  SELECT json_extract_string(payload, '$.name') AS name,
         md5(CAST(CAST(json_extract_string(payload, '$.id') AS BIGINT) AS VARCHAR)) AS pokemon_key,
         json_extract_string(payload, '$.types[0].type.name') AS type_1,
         CASE WHEN json_array_length(payload, '$.types') > 1 THEN json_extract_string(payload, '$.types[1].type.name') END AS type_2
  FROM raw_pokemon
),
combos AS (
  SELECT DISTINCT s.tier, s.month, s.pokemon_name, s.usage_pct, t.type_name
  FROM stg s JOIN dp f ON lower(s.pokemon_name) = lower(f.name)
  JOIN (SELECT pokemon_key, type_1 AS type_name FROM dp UNION ALL
        SELECT pokemon_key, type_2 FROM dp WHERE type_2 IS NOT NULL) t ON t.pokemon_key = f.pokemon_key
)
SELECT tier, month, type_name, CAST(count(DISTINCT pokemon_name) AS BIGINT) AS entities, sum(usage_pct) AS usage_share
FROM combos GROUP BY tier, month, type_name
"""

USAGE_CONCENTRATION_SQL = _STG + """
, ranked AS (SELECT *, row_number() OVER (PARTITION BY tier, month ORDER BY usage_pct DESC, pokemon_name) AS pos FROM stg)
SELECT tier, month, CAST(count(*) AS BIGINT) AS entities, sum(usage_pct) AS total_usage,
       CASE WHEN sum(usage_pct) > 0 THEN sum(usage_pct * usage_pct) / (sum(usage_pct) * sum(usage_pct)) END AS hhi,
       CASE WHEN sum(usage_pct) > 0 THEN sum(usage_pct) FILTER (WHERE pos <= 10) / sum(usage_pct) END AS top_share
FROM ranked GROUP BY tier, month
"""

_DIM_MOVES = """
dm AS (
  SELECT md5(CAST(CAST(json_extract_string(payload, '$.id') AS BIGINT) AS VARCHAR)) AS move_key,
         json_extract_string(payload, '$.type.name') AS move_type
  FROM raw_moves
)
"""

MOVE_TYPE_USAGE_SQL = "WITH fct AS (" + FCT_MOVESET_SQL + "), " + _DIM_MOVES + """
SELECT tier, month, move_type, CAST(count(DISTINCT move_name) AS BIGINT) AS moves,
       CAST(count(DISTINCT pokemon_name) AS BIGINT) AS entities, sum(move_usage_pct) AS total_move_usage
FROM (SELECT DISTINCT f.tier, f.month, f.pokemon_name, f.move_name, f.move_usage_pct, dm.move_type
      FROM fct f JOIN dm ON dm.move_key = f.move_key WHERE f.move_key IS NOT NULL)
GROUP BY tier, month, move_type
"""

UNMATCHED_NAMES_SQL = "WITH fm AS (" + FCT_MOVESET_SQL + "), fu AS (" + FCT_USAGE_SQL + """)
SELECT 'entity' AS source, pokemon_name AS name, CAST(count(*) AS BIGINT) AS fact_rows
FROM (SELECT pokemon_name FROM fu WHERE pokemon_key IS NULL UNION ALL SELECT pokemon_name FROM fm WHERE pokemon_key IS NULL)
GROUP BY pokemon_name
UNION ALL
SELECT 'move', move_name, CAST(count(*) AS BIGINT) FROM fm WHERE move_key IS NULL GROUP BY move_name
"""

MOVES_OUTSIDE_MOVEPOOL_SQL = "WITH fm AS (" + FCT_MOVESET_SQL + """),
dp AS (
  SELECT md5(CAST(CAST(json_extract_string(payload, '$.id') AS BIGINT) AS VARCHAR)) AS pokemon_key,
         CAST(json_extract_string(payload, '$.id') AS BIGINT) AS pokemon_id
  FROM raw_pokemon
),
pool AS (
  SELECT pokemon_id, move_name FROM (
    SELECT CAST(json_extract_string(payload, '$.id') AS BIGINT) AS pokemon_id,
           unnest(json_extract_string(payload, '$.moves[*].move.name')) AS move_name
    FROM raw_pokemon) WHERE move_name IS NOT NULL
)
SELECT DISTINCT f.pokemon_name, f.move_name, f.tier, f.month, f.move_usage_pct
FROM fm f JOIN dp ON dp.pokemon_key = f.pokemon_key
WHERE NOT EXISTS (SELECT 1 FROM pool p WHERE p.pokemon_id = dp.pokemon_id
                  AND p.move_name = lower(replace(f.move_name, ' ', '-')))
"""

USAGE_SHARE_BY_GENERATION_SQL = _STG + """
, rows AS (
  SELECT CAST(nullif(regexp_extract(tier, 'gen([0-9]+)(.*)', 1), '') AS BIGINT) AS generation,
         nullif(regexp_extract(tier, 'gen([0-9]+)(.*)', 2), '') AS format, month, pokemon_name, usage_pct
  FROM stg
),
first AS (
  SELECT pokemon_name, min(generation) AS first_generation FROM rows WHERE format IS NOT NULL GROUP BY pokemon_name
)
SELECT format, month, first_generation, count(DISTINCT pokemon_name) AS entities, sum(usage_pct) AS usage,
       sum(usage_pct) / nullif(sum(sum(usage_pct)) OVER (PARTITION BY format, month), 0) AS usage_share
FROM rows JOIN first USING (pokemon_name) WHERE generation IS NOT NULL AND format IS NOT NULL
GROUP BY format, month, first_generation
"""

TEAMMATE_LIFT_SQL = """
SELECT * EXCLUDE (pokemon_rank, teammate_rank),
       co_occurrence_rate / nullif(pokemon_usage_pct * teammate_usage_pct, 0) AS lift
FROM (""" + INT_TEAMMATE_PAIRS_SQL + ")"

STALE_USAGE_ROWS_SQL = _STG + """
, loads AS (
  SELECT DISTINCT tier, month, ingested_at AS loaded_at
  FROM (SELECT tier, month, ingested_at FROM raw_usage UNION ALL SELECT tier, month, ingested_at FROM raw_movesets)
)
SELECT md5(s.pokemon_name || '-' || s.tier || '-' || s.month) AS usage_id, s.pokemon_name, s.tier, s.month, s.usage_pct,
       s.rank, s.raw_count, s.ingested_at, max(l.loaded_at) AS latest_ingested_at, count(*) AS newer_loads,
       CAST(floor(epoch(max(l.loaded_at)) - epoch(s.ingested_at)) AS BIGINT) AS age_seconds
FROM stg s JOIN loads l ON l.tier = s.tier AND l.month = s.month AND l.loaded_at > s.ingested_at
GROUP BY s.pokemon_name, s.tier, s.month, s.usage_pct, s.rank, s.raw_count, s.ingested_at
"""
