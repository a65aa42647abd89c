"""Analyses over the marts: trends, movesets, team cores, type coverage, cross-generation.

Ties in every ordering are broken by names (then month) so that results are
deterministic. Parameters default to the tier and month of the current format.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metagame.functions.calendar import tier_format, tier_generation
from metagame.plans.marts import FCT_MOVESET_SQL
from metagame.plans.warehouse import Warehouse
from metagame.session import checkpoint_dir


def meta_shifts(wh: Warehouse, tier: str = "gen9ou", k: int = 20) -> DataFrame:
    """The k largest absolute month-over-month usage changes in one tier (sign kept)."""
    return (
        wh.int_usage_trends.where((F.col("tier") == tier) & F.col("prev_month").isNotNull())
        .orderBy(F.abs("usage_pct_delta").desc(), F.col("pokemon_name").asc(), F.col("month").asc())
        .limit(k)
        .select(
            "pokemon_name",
            "tier",
            "month",
            "prev_month",
            "usage_pct",
            "prev_usage_pct",
            "usage_pct_delta",
            "rank",
            "rank_change",
        )
    )


def leader(wh: Warehouse, tier: str, month: str) -> DataFrame:
    """One row (pokemon_name, usage_pct): the best-ranked usage fact of a tier and month.

    Ties on rank go to the smaller name. Empty when the snapshot has no usage.
    Usage facts are the staged usage rows, repeated once per catalog match,
    so the staged rows give the same leader without the catalog lookup.
    """
    return (
        wh.stg_smogon_usage.where((F.col("tier") == tier) & (F.col("month") == month))
        .orderBy(F.col("rank").asc(), F.col("pokemon_name").asc())
        .limit(1)
        .select("pokemon_name", "usage_pct")
    )


def moveset_analysis(
    wh: Warehouse,
    name: str | None = None,
    tier: str = "gen9ou",
    month: str = "2026-03",
    k: int = 10,
) -> DataFrame:
    """An entity's k most-used moves with move type, class, power and accuracy.

    `name` is a statistics name; None means the leader of the tier and month.
    Moves without a catalog entry keep NULL details.
    """
    wh = wh.of_month(month)
    facts = wh.fct_moveset.where((F.col("tier") == tier) & (F.col("month") == month))
    if name is None:
        facts = facts.join(leader(wh, tier, month).select("pokemon_name"), "pokemon_name", "left_semi")
    else:
        facts = facts.where(F.col("pokemon_name") == name)
    details = wh.dim_moves.select("move_key", "move_type", "damage_class", "power", "accuracy")
    return (
        facts.join(details, "move_key", "left")
        .orderBy(F.col("move_usage_pct").desc(), F.col("move_name").asc())
        .limit(k)
        .select("move_name", "move_usage_pct", "move_type", "damage_class", "power", "accuracy")
    )


def _edges(wh: Warehouse, tier: str, month: str) -> DataFrame:
    """Teammate pairs of one snapshot as (pokemon_name, teammate_name, co_occurrence_rate).

    int_teammate_pairs has exactly one row per staged edge (its joins hit at
    most one usage row per end) and copies the weight, so the staged edges
    serve directly and the two enrichment joins are skipped.
    """
    return wh.stg_smogon_teammates.where((F.col("tier") == tier) & (F.col("month") == month)).select(
        "pokemon_name", "teammate_name", F.col("usage_rate").alias("co_occurrence_rate")
    )


def top_team(wh: Warehouse, tier: str = "gen9ou", month: str = "2026-03", partners: int = 5) -> DataFrame:
    """Slot 1: the leader with its usage; slots 2..: its strongest teammates by weight.

    A self-edge is not excluded. No usage in the snapshot gives no rows.
    """
    wh = wh.of_month(month)
    lead = leader(wh, tier, month)
    slot1 = lead.select(
        F.lit(1).cast("bigint").alias("slot"),
        "pokemon_name",
        "usage_pct",
        F.lit(None).cast("double").alias("co_occurrence_with_lead"),
    )
    edges = _edges(wh, tier, month).join(lead.select("pokemon_name"), "pokemon_name", "left_semi")
    best = edges.orderBy(F.col("co_occurrence_rate").desc(), F.col("teammate_name").asc()).limit(partners)
    numbered = best.select(
        (F.row_number().over(Window.orderBy(F.col("co_occurrence_rate").desc(), F.col("teammate_name").asc())) + 1)
        .cast("bigint")
        .alias("slot"),
        F.col("teammate_name").alias("pokemon_name"),
        F.lit(None).cast("double").alias("usage_pct"),
        F.col("co_occurrence_rate").alias("co_occurrence_with_lead"),
    )
    return slot1.unionByName(numbered).orderBy("slot")


def type_coverage(wh: Warehouse, team: Sequence[str]) -> DataFrame:
    """Best effectiveness the team's own types reach against each defending type.

    `team` is a list of entity names; they match the catalog on case only
    and unknown names are dropped.
    """
    names = wh.spark.createDataFrame([(n,) for n in team], "pokemon_name string")
    return type_coverage_of(wh, names)


def type_coverage_of(wh: Warehouse, team: DataFrame) -> DataFrame:
    """As `type_coverage`, for a team given as a DataFrame with a `pokemon_name` column."""
    names = team.select(F.lower("pokemon_name").alias("_name_folded")).distinct()
    members = wh.dim_pokemon.withColumn("_name_folded", F.lower("pokemon_name")).join(
        names, "_name_folded", "left_semi"
    )
    team_types = (
        members.select(F.col("type_1").alias("attacking_type"))
        .unionByName(members.select(F.col("type_2").alias("attacking_type")))
        .where(F.col("attacking_type").isNotNull())
        .distinct()
    )
    best = (
        wh.int_type_matchups.join(team_types, "attacking_type", "left_semi")
        .groupBy("defending_type")
        .agg(F.max("effectiveness").alias("best_effectiveness"))
    )
    e = F.col("best_effectiveness")
    status = (
        F.when(e >= 2.0, "Super effective")
        .when(e >= 1.0, "Neutral")
        .when(e > 0.0, "Resisted")
        .otherwise("Immune")
    )
    return best.select("defending_type", "best_effectiveness", status.alias("coverage_status")).orderBy(
        "best_effectiveness", "defending_type"
    )


def cross_gen_comparison(
    wh: Warehouse, tier_name: str = "ou", max_rank: int = 20, min_gens: int = 2, k: int = 20
) -> DataFrame:
    """Entities in the top ranks of one format in several generations.

    The rank filter comes first, so means cover only top-ranked months.
    `gen_details` lists (generation, best_rank, avg_usage_pct rounded to 3
    decimals, halves away from zero) by generation.
    """
    # Usage facts repeat a staged row once per catalog match, which changes
    # neither minimum, mean nor distinct generations, and every staged tier
    # is in the tier dimension: the staged rows with the parsed tier serve.
    top = (
        wh.stg_smogon_usage.where(F.col("rank") <= max_rank)
        .withColumns({"generation": tier_generation("tier"), "tier_name": tier_format("tier")})
        .where(F.col("tier_name") == tier_name)
    )
    per_gen = top.groupBy("pokemon_name", "tier", "generation").agg(
        F.min("rank").alias("best_rank"), F.avg("usage_pct").alias("mean_usage")
    )
    detail = F.struct(
        F.col("generation"),
        F.col("best_rank"),
        F.round("mean_usage", 3).alias("avg_usage_pct"),
    )
    per_name = per_gen.groupBy("pokemon_name").agg(
        F.count_distinct("generation").alias("gens_in_top_20"),
        F.sort_array(F.collect_list(detail)).alias("gen_details"),
    )
    return (
        per_name.where(F.col("gens_in_top_20") >= min_gens)
        .orderBy(F.col("gens_in_top_20").desc(), F.col("pokemon_name").asc())
        .limit(k)
        .select("pokemon_name", F.col("gens_in_top_20").cast("bigint").alias("gens_in_top_20"), "gen_details")
    )


def greedy_team_builder(wh: Warehouse, tier: str = "gen9ou", month: str = "2026-03", size: int = 6) -> DataFrame:
    """Grow a team from the leader, each step adding the strongest teammate of any member.

    Each step is a distributed arg-max over the snapshot's edges from team
    members to non-members (ties to the smaller name). The team itself
    (at most `size` rows) is checkpointed after each step, which keeps the
    plan from growing with the number of steps.
    """
    checkpoint_dir(wh.spark)
    edges = _edges(wh, tier, month).persist()
    team = leader(wh, tier, month).select(
        F.lit(1).cast("bigint").alias("slot"), "pokemon_name", F.lit(None).cast("double").alias("score")
    ).checkpoint()
    try:
        for step in range(2, size + 1):
            members = team.select("pokemon_name")
            candidates = edges.join(members, "pokemon_name", "left_semi").join(
                members.withColumnRenamed("pokemon_name", "teammate_name"), "teammate_name", "left_anti"
            )
            best = (
                candidates.orderBy(F.col("co_occurrence_rate").desc(), F.col("teammate_name").asc())
                .limit(1)
                .select(
                    F.lit(step).cast("bigint").alias("slot"),
                    F.col("teammate_name").alias("pokemon_name"),
                    F.col("co_occurrence_rate").alias("score"),
                )
            )
            team = team.unionByName(best).checkpoint()
    finally:
        edges.unpersist()
    return team.orderBy("slot")


# Expected results as DuckDB SQL over the raw tables (default parameters);
# compared with the analyses in tests.
_TRENDS = """
WITH stg AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pokemon_name, tier, month ORDER BY ingested_at DESC) AS rn
                 FROM raw_usage) WHERE rn = 1
),
trends AS (
  SELECT pokemon_name, tier, month, lag(month) OVER w AS prev_month, usage_pct, lag(usage_pct) OVER w AS prev_usage_pct,
         usage_pct - lag(usage_pct) OVER w AS usage_pct_delta, rank, lag(rank) OVER w - rank AS rank_change
  FROM stg WINDOW w AS (PARTITION BY pokemon_name, tier ORDER BY month)
)
"""

META_SHIFTS_SQL = _TRENDS + """
SELECT * FROM trends WHERE tier = 'gen9ou' AND prev_month IS NOT NULL
ORDER BY abs(usage_pct_delta) DESC, pokemon_name, month LIMIT 20
"""

TOP_TEAM_SQL = """
WITH stg AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pokemon_name, tier, month ORDER BY ingested_at DESC) AS rn
                 FROM raw_usage) WHERE rn = 1
),
dp AS (SELECT json_extract_string(payload, '$.name') AS name FROM raw_pokemon),
fct AS (SELECT s.* FROM stg s LEFT JOIN dp ON lower(s.pokemon_name) = lower(dp.name)),
lead AS (SELECT pokemon_name, usage_pct FROM fct WHERE tier = 'gen9ou' AND month = '2026-03'
         ORDER BY rank, pokemon_name LIMIT 1),
edges AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pokemon_name, teammate_name, tier, month
                                              ORDER BY ingested_at DESC) AS rn FROM raw_teammates) WHERE rn = 1
),
mates AS (
  SELECT teammate_name, usage_rate FROM edges
  WHERE tier = 'gen9ou' AND month = '2026-03' AND pokemon_name = (SELECT pokemon_name FROM lead)
  ORDER BY usage_rate DESC, teammate_name LIMIT 5
)
SELECT CAST(1 AS BIGINT) AS slot, pokemon_name, usage_pct, CAST(NULL AS DOUBLE) AS co_occurrence_with_lead FROM lead
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY usage_rate DESC, teammate_name) AS BIGINT), teammate_name,
       CAST(NULL AS DOUBLE), usage_rate FROM mates
"""

# Means are rounded from their shortest decimal text, halves away from zero.
CROSS_GEN_COMPARISON_SQL = """
WITH stg AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pokemon_name, tier, month ORDER BY ingested_at DESC) AS rn
                 FROM raw_usage) WHERE rn = 1
),
dp AS (SELECT json_extract_string(payload, '$.name') AS name FROM raw_pokemon),
fct AS (SELECT s.* FROM stg s LEFT JOIN dp ON lower(s.pokemon_name) = lower(dp.name)),
top AS (
  SELECT pokemon_name, tier, CAST(nullif(regexp_extract(tier, 'gen([0-9]+)(.*)', 1), '') AS BIGINT) AS generation,
         rank, usage_pct
  FROM fct WHERE rank <= 20 AND nullif(regexp_extract(tier, 'gen([0-9]+)(.*)', 2), '') = 'ou'
),
per_gen AS (
  SELECT pokemon_name, tier, generation, min(rank) AS best_rank, avg(usage_pct) AS mean_usage
  FROM top GROUP BY pokemon_name, tier, generation
)
SELECT pokemon_name, CAST(count(DISTINCT generation) AS BIGINT) AS gens_in_top_20,
       list({'generation': generation, 'best_rank': best_rank,
             'avg_usage_pct': CAST(round(CAST(CAST(mean_usage AS VARCHAR) AS DECIMAL(38, 18)), 3) AS DOUBLE)}
            ORDER BY generation, best_rank) AS gen_details
FROM per_gen GROUP BY pokemon_name
HAVING count(DISTINCT generation) >= 2
ORDER BY gens_in_top_20 DESC, pokemon_name LIMIT 20
"""

MOVESET_ANALYSIS_SQL = """
WITH fm AS (""" + FCT_MOVESET_SQL + """),
stg AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pokemon_name, tier, month ORDER BY ingested_at DESC) AS rn
                 FROM raw_usage) WHERE rn = 1
),
lead AS (SELECT pokemon_name FROM stg WHERE tier = 'gen9ou' AND month = '2026-03' ORDER BY rank, pokemon_name LIMIT 1),
dm AS (
  SELECT md5(CAST(CAST(json_extract_string(payload, '$.id') AS BIGINT) AS VARCHAR)) AS move_key,
         json_extract_string(payload, '$.type.name') AS move_type,
         json_extract_string(payload, '$.damage_class.name') AS damage_class,
         CAST(json_extract_string(payload, '$.power') AS BIGINT) AS power,
         CAST(json_extract_string(payload, '$.accuracy') AS BIGINT) AS accuracy
  FROM raw_moves
)
SELECT f.move_name, f.move_usage_pct, dm.move_type, dm.damage_class, dm.power, dm.accuracy
FROM fm f LEFT JOIN dm ON dm.move_key = f.move_key
WHERE f.tier = 'gen9ou' AND f.month = '2026-03' AND f.pokemon_name = (SELECT pokemon_name FROM lead)
ORDER BY f.move_usage_pct DESC, f.move_name LIMIT 10
"""
