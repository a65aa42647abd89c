"""The warehouse's declared data-quality rules and their evaluation.

131 rules: 103 not-null, 21 unique, 3 accepted-values and 4 relationships,
declared here as data. `quality_report` evaluates them all after a build
and returns one row per rule with its failure count (0 = pass).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metagame.operators.checks import null_counts, orphan_keys, repeated_values, values_outside

# model -> columns declared not null
NOT_NULL: dict[str, tuple[str, ...]] = {
    "stg_pokeapi_pokemon": ("pokemon_id", "pokemon_name", "species_name", "ingested_at", "source_url"),
    "stg_pokeapi_moves": ("move_id", "move_name", "move_type", "damage_class", "ingested_at", "source_url"),
    "stg_pokeapi_types": ("type_id", "type_name", "ingested_at", "source_url"),
    "stg_pokeapi_abilities": ("ability_id", "ability_name", "ingested_at", "source_url"),
    "stg_pokeapi_evolutions": ("chain_id", "base_species", "ingested_at", "source_url"),
    "stg_smogon_usage": ("usage_id", "pokemon_name", "tier", "month", "usage_pct", "rank", "raw_count", "ingested_at"),
    "stg_smogon_movesets": ("moveset_file_id", "tier", "month", "source_url", "payload", "ingested_at"),
    "stg_smogon_teammates": ("teammate_id", "pokemon_name", "teammate_name", "tier", "month", "usage_rate", "ingested_at"),
    "stg_pkmn_sets": ("ingested_at", "source_url", "payload"),
    "int_type_matchups": ("attacking_type", "defending_type", "effectiveness"),
    "int_pokemon_movepool": ("pokemon_id", "pokemon_name", "move_name"),
    "int_usage_trends": ("usage_id", "pokemon_name", "tier", "month"),
    "int_teammate_pairs": ("teammate_id", "pokemon_name", "teammate_name", "tier", "month", "co_occurrence_rate"),
    "dim_pokemon": ("pokemon_key", "pokemon_id", "pokemon_name", "type_1", "hp", "attack", "defense",
                    "sp_attack", "sp_defense", "speed", "base_stat_total"),
    "dim_moves": ("move_key", "move_id", "move_name", "move_type", "damage_class"),
    "dim_abilities": ("ability_key", "ability_id", "ability_name"),
    "dim_tiers": ("tier_key", "tier_id", "generation", "tier_name"),
    "dim_months": ("month_key", "month_id", "year", "month_number", "month_start_date"),
    "fct_usage": ("usage_key", "tier_key", "month_key", "pokemon_name", "usage_pct", "rank"),
    "fct_moveset": ("moveset_key", "tier_key", "month_key", "pokemon_name", "move_name", "move_usage_pct"),
}

# model -> columns declared unique
UNIQUE: dict[str, tuple[str, ...]] = {
    "stg_pokeapi_pokemon": ("pokemon_id",),
    "stg_pokeapi_moves": ("move_id",),
    "stg_pokeapi_types": ("type_id", "type_name"),
    "stg_pokeapi_abilities": ("ability_id",),
    "stg_pokeapi_evolutions": ("chain_id",),
    "stg_smogon_usage": ("usage_id",),
    "stg_smogon_movesets": ("moveset_file_id",),
    "stg_smogon_teammates": ("teammate_id",),
    "dim_pokemon": ("pokemon_key", "pokemon_id"),
    "dim_moves": ("move_key", "move_id"),
    "dim_abilities": ("ability_key", "ability_id"),
    "dim_tiers": ("tier_key", "tier_id"),
    "dim_months": ("month_key", "month_id"),
    "fct_usage": ("usage_key",),
    "fct_moveset": ("moveset_key",),
}

DAMAGE_CLASSES = ("physical", "special", "status")
EFFECTIVENESS_VALUES = (0.0, 0.5, 1.0, 2.0)

# (model, column, accepted values)
ACCEPTED_VALUES = (
    ("stg_pokeapi_moves", "damage_class", DAMAGE_CLASSES),
    ("int_type_matchups", "effectiveness", EFFECTIVENESS_VALUES),
    ("dim_moves", "damage_class", DAMAGE_CLASSES),
)

# (child model, foreign key, parent model, parent key)
RELATIONSHIPS = (
    ("fct_usage", "tier_key", "dim_tiers", "tier_key"),
    ("fct_usage", "month_key", "dim_months", "month_key"),
    ("fct_moveset", "tier_key", "dim_tiers", "tier_key"),
    ("fct_moveset", "month_key", "dim_months", "month_key"),
)

_DETAIL = "model string, column_name string, value string, occurrences bigint"


def rule_list() -> list[tuple[str, str, str]]:
    """All declared rules as (model, column_name, check), in declaration order."""
    rows = [(m, c, "not_null") for m, cs in NOT_NULL.items() for c in cs]
    rows += [(m, c, "unique") for m, cs in UNIQUE.items() for c in cs]
    rows += [(m, c, "accepted_values") for m, c, _ in ACCEPTED_VALUES]
    rows += [(m, c, "relationships") for m, c, _, _ in RELATIONSHIPS]
    return rows


def rules(spark: SparkSession) -> DataFrame:
    """All declared rules as (model, column_name, check, ord)."""
    rows = rule_list()
    return spark.createDataFrame(
        [(m, c, k, i) for i, (m, c, k) in enumerate(rows)],
        "model string, column_name string, check string, ord int",
    )


def _union(parts: list[DataFrame], spark: SparkSession, schema: str) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(models) -> DataFrame:
    """(model, column_name, failures) for every not-null rule; `models(name)` gives a model."""
    parts = [
        null_counts(models(m), cols).select(F.lit(m).alias("model"), "column_name", "failures")
        for m, cols in NOT_NULL.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique(models, spark: SparkSession) -> DataFrame:
    """(model, column_name, value, occurrences) for values repeated in unique columns."""
    parts = [
        repeated_values(models(m), cols).select(F.lit(m).alias("model"), "column_name", "value", "occurrences")
        for m, cols in UNIQUE.items()
    ]
    return _union(parts, spark, _DETAIL)


def check_accepted_values(models, spark: SparkSession) -> DataFrame:
    """(model, column_name, value, occurrences) for values outside declared lists."""
    parts = [
        values_outside(models(m), c, vals).select(
            F.lit(m).alias("model"), F.lit(c).alias("column_name"), "value", "occurrences"
        )
        for m, c, vals in ACCEPTED_VALUES
    ]
    return _union(parts, spark, _DETAIL)


def check_relationship(models, spark: SparkSession) -> DataFrame:
    """(model, column_name, value, occurrences) for fact keys missing from their dimension."""
    parts = [
        orphan_keys(models(child), fk, models(parent), pk).select(
            F.lit(child).alias("model"), F.lit(fk).alias("column_name"), "value", "occurrences"
        )
        for child, fk, parent, pk in RELATIONSHIPS
    ]
    return _union(parts, spark, _DETAIL)


def quality_report(models, spark: SparkSession, written: dict[str, dict[str, int]] | None = None, parallelism: int = 8) -> DataFrame:
    """One row per declared rule: (model, column_name, check, failures); 0 means pass.

    `written` has the nulls that were counted while tables were written; these
    tables are not read again for their not-null rules.

    not_null counts NULL rows; the other checks count distinct offending
    values. Each model is checked by one aggregation (all its not-null and
    accepted-value rules together), each unique rule set by one grouped
    count and each relationship by one anti join. These small jobs are
    submitted concurrently from a thread pool so the cluster runs them side
    by side; only their counts (one number per rule) come back to the
    driver.
    """
    from concurrent.futures import ThreadPoolExecutor

    accepted_by_model: dict[str, list] = {}
    for m, c, vals in ACCEPTED_VALUES:
        accepted_by_model.setdefault(m, []).append((c, vals))

    written = written or {}

    def per_model(m: str) -> dict:
        df = models(m)
        aggs = [F.count_if(F.col(c).isNull()).alias(f"not_null|{c}") for c in NOT_NULL.get(m, ()) if m not in written]
        for c, vals in accepted_by_model.get(m, []):
            col = F.col(c)
            aggs.append(F.count_distinct(F.when(col.isNotNull() & ~col.isin(list(vals)), col)).alias(f"accepted_values|{c}"))
        row = df.agg(*aggs).first().asDict()
        return {(m, k.split("|")[1], k.split("|")[0]): v for k, v in row.items()}

    def per_unique(m: str) -> dict:
        found = repeated_values(models(m), UNIQUE[m]).groupBy("column_name").count().collect()
        return {(m, r["column_name"], "unique"): r["count"] for r in found}

    def per_relationship(rule) -> dict:
        child, fk, parent, pk = rule
        return {(child, fk, "relationships"): orphan_keys(models(child), fk, models(parent), pk).count()}

    jobs = [(per_model, m) for m in dict.fromkeys([*(m for m in NOT_NULL if m not in written), *accepted_by_model])]
    jobs += [(per_unique, m) for m in UNIQUE]
    jobs += [(per_relationship, r) for r in RELATIONSHIPS]
    failures = {(m, c, "not_null"): written[m][f"nulls in {c}"] for m in written for c in NOT_NULL.get(m, ())}
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        for part in pool.map(lambda job: job[0](job[1]), jobs):
            failures.update(part)
    rows = [(m, c, k, int(failures.get((m, c, k), 0))) for m, c, k in rule_list()]
    return spark.createDataFrame(rows, "model string, column_name string, check string, failures bigint")
