"""Named jobs over one folder of tables: each takes (spark, folder) and returns a DataFrame.

These are the entry points a scheduler or a user calls. Analyses read the
raw tables of the folder and derive everything else; jobs that write
(ingest, build, merges, streams) write into a new folder inside the
session's shared checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metagame.plans import ability_trends, adoption, analyses, build, catalog, centrality, compaction, ingest, insights, keyed, marts, matchups, names, quality, staging
from metagame.plans.warehouse import Warehouse
from metagame.session import scratch_folder
from metagame.sources import responses
from metagame.sources.tables import CATALOG_TABLES, read_table, replace_table, stored_table


def _wh(spark: SparkSession, base: str) -> Warehouse:
    return Warehouse(spark, base)


def _fetch_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "fetch_log")


# analyses
def meta_shifts(spark, base):
    return analyses.meta_shifts(_wh(spark, base))


def moveset_analysis(spark, base):
    """Moves of the leader of gen9ou 2026-03 (the default entity name is absent from these tables)."""
    return analyses.moveset_analysis(_wh(spark, base))


def top_team(spark, base):
    return analyses.top_team(_wh(spark, base))


def type_coverage(spark, base):
    """Coverage of the six-slot core of gen9ou 2026-03, read from the tables."""
    wh = _wh(spark, base)
    team = analyses.top_team(wh).select("pokemon_name")
    return analyses.type_coverage_of(wh, team)


def cross_gen_comparison(spark, base):
    return analyses.cross_gen_comparison(_wh(spark, base))


def greedy_team_builder(spark, base):
    return analyses.greedy_team_builder(_wh(spark, base))


# models
def _model(name):
    def job(spark, base):
        return _wh(spark, base).model(name)

    job.__name__ = name
    job.__doc__ = f"The {name} model over the folder's raw tables."
    return job


stg_pokeapi_pokemon = _model("stg_pokeapi_pokemon")
stg_pokeapi_moves = _model("stg_pokeapi_moves")
stg_pokeapi_types = _model("stg_pokeapi_types")
stg_pokeapi_abilities = _model("stg_pokeapi_abilities")
stg_pokeapi_evolutions = _model("stg_pokeapi_evolutions")
stg_pkmn_sets = _model("stg_pkmn_sets")
stg_smogon_usage = _model("stg_smogon_usage")
stg_smogon_teammates = _model("stg_smogon_teammates")
stg_smogon_movesets = _model("stg_smogon_movesets")
int_pokemon_movepool = _model("int_pokemon_movepool")
int_type_matchups = _model("int_type_matchups")
int_usage_trends = _model("int_usage_trends")
int_teammate_pairs = _model("int_teammate_pairs")


def _stored_dimensions(spark, base, names) -> tuple[Warehouse, dict[str, DataFrame], str]:
    """Write the named dimensions into a new mart folder and read them back."""
    wh = _wh(spark, base)
    out = scratch_folder(spark, "marts")
    return wh, {name: replace_table(wh.model(name), out, name) for name in names}, out


def _dimension(name):
    def job(spark, base):
        _, stored, _ = _stored_dimensions(spark, base, [name])
        return stored[name]

    job.__name__ = name
    job.__doc__ = f"Write the {name} table (replacing earlier contents) and return it."
    return job


dim_pokemon = _dimension("dim_pokemon")
dim_moves = _dimension("dim_moves")
dim_abilities = _dimension("dim_abilities")
dim_tiers = _dimension("dim_tiers")
dim_months = _dimension("dim_months")


def fct_usage(spark, base):
    """Write the three dimensions it looks up, then the usage fact over them; return the fact table."""
    wh, d, out = _stored_dimensions(spark, base, ["dim_pokemon", "dim_tiers", "dim_months"])
    fact = marts.fct_usage(wh.stg_smogon_usage, d["dim_pokemon"], d["dim_tiers"], d["dim_months"])
    return replace_table(fact, out, "fct_usage")


def fct_moveset(spark, base):
    """Write the four dimensions it looks up, then the moveset fact over them; return the fact table."""
    wh, d, out = _stored_dimensions(spark, base, ["dim_pokemon", "dim_moves", "dim_tiers", "dim_months"])
    fact = marts.fct_moveset(wh.stg_smogon_movesets, d["dim_pokemon"], d["dim_moves"], d["dim_tiers"], d["dim_months"])
    return replace_table(fact, out, "fct_moveset")


def fct_ability(spark, base):
    """Write the four dimensions it looks up, then the ability fact over them; return the fact table."""
    wh, d, out = _stored_dimensions(spark, base, ["dim_pokemon", "dim_abilities", "dim_tiers", "dim_months"])
    fact = marts.fct_ability(wh.stg_smogon_movesets, d["dim_pokemon"], d["dim_abilities"], d["dim_tiers"], d["dim_months"])
    return replace_table(fact, out, "fct_ability")


def dedup_catalog_latest(spark, base):
    return catalog.dedup_catalog_latest({t: read_table(spark, base, t) for t in CATALOG_TABLES})


def catalog_changes(spark, base):
    return catalog.catalog_changes({t: read_table(spark, base, t) for t in CATALOG_TABLES})


def evolution_chain_walk(spark, base):
    return catalog.evolution_chain_walk(spark, read_table(spark, base, "raw_evolutions"))


# ingest
def classify_responses(spark, base):
    """Outcome of every landed response; failed ones are also written to a quarantine table."""
    return ingest.classify_and_quarantine(_fetch_log(spark, base), scratch_folder(spark, "quarantine"))


def _loaded(spark, base):
    return responses.loaded_snapshots(responses.assess_responses(_fetch_log(spark, base)))


def parse_usage(spark, base):
    return responses.parse_usage(_loaded(spark, base))


def parse_teammates(spark, base):
    return responses.parse_teammates(_loaded(spark, base))


def keep_snapshot(spark, base):
    return responses.keep_snapshot(_loaded(spark, base))


def list_page_items(spark, base):
    return responses.list_page_items(_fetch_log(spark, base))


def discover_months(spark, base):
    return responses.discover_months(_fetch_log(spark, base))


def era_months(spark, base):
    return ingest.era_months(spark, responses.discover_months(_fetch_log(spark, base)))


def snapshot_manifest(spark, base):
    return ingest.snapshot_manifest(era_months(spark, base))


def missing_snapshots(spark, base):
    return ingest.missing_snapshots(snapshot_manifest(spark, base), read_table(spark, base, "raw_movesets"))


def ingest_snapshots(spark, base):
    return ingest.ingest_snapshots(_fetch_log(spark, base), scratch_folder(spark, "ingest"))


def strict_snapshot_ingest(spark, base):
    return ingest.strict_snapshot_ingest(_fetch_log(spark, base), scratch_folder(spark, "strict-ingest"))


def ingest_catalogs(spark, base):
    return ingest.ingest_catalogs(_fetch_log(spark, base), scratch_folder(spark, "catalogs"))


def ingest_sets(spark, base):
    return ingest.ingest_sets(_fetch_log(spark, base), scratch_folder(spark, "sets"))


def compact_raw_tables(spark, base):
    """Write compacted copies of the folder's statistics tables into a new folder."""
    return compaction.compact_raw_tables(spark, base, scratch_folder(spark, "compacted"))


def ingest_summary(spark, base):
    return ingest.ingest_summary(_fetch_log(spark, base))


# build and quality
def build_warehouse(spark, base):
    return build.build_warehouse(_wh(spark, base), scratch_folder(spark, "warehouse"))


def build_keyed_warehouse(spark, base):
    return keyed.build_keyed_warehouse(_wh(spark, base), scratch_folder(spark, "keyed-warehouse"))


def monthly_refresh(spark, base):
    return build.monthly_refresh(spark, base, _fetch_log(spark, base), scratch_folder(spark, "refresh"))


def check_not_null(spark, base):
    return quality.check_not_null(_wh(spark, base).model)


def check_unique(spark, base):
    return quality.check_unique(_wh(spark, base).model, spark)


def check_accepted_values(spark, base):
    return quality.check_accepted_values(_wh(spark, base).model, spark)


def check_relationship(spark, base):
    return quality.check_relationship(_wh(spark, base).model, spark)


def quality_report(spark, base):
    """Build the warehouse into a new folder, then return its stored quality report."""
    out = scratch_folder(spark, "warehouse")
    build.build_warehouse(_wh(spark, base), out, with_report=True)
    return stored_table(spark, out, build.QUALITY_TABLE)


# insights
def mutual_teammates(spark, base):
    return insights.mutual_teammates(_wh(spark, base).stg_smogon_teammates)


def type_usage_share(spark, base):
    return insights.type_usage_share(_wh(spark, base))


def move_type_usage(spark, base):
    return insights.move_type_usage(_wh(spark, base))


def entity_tier_history(spark, base):
    return insights.entity_tier_history(_wh(spark, base).stg_smogon_usage)


def cross_tier_presence(spark, base):
    return insights.cross_tier_presence(_wh(spark, base).stg_smogon_usage)


def monthly_tier_summary(spark, base):
    return insights.monthly_tier_summary(_wh(spark, base).stg_smogon_usage)


def teammate_rate_trends(spark, base):
    edges = read_table(spark, base, "raw_teammates").repartition("pokemon_name", "teammate_name", "tier")
    return insights.teammate_rate_trends(staging.stg_smogon_teammates(edges))


def usage_concentration(spark, base):
    return insights.usage_concentration(_wh(spark, base).stg_smogon_usage)


def snapshot_reload_audit(spark, base):
    wh = _wh(spark, base)
    return insights.snapshot_reload_audit(wh.raw("raw_movesets"), wh.raw("raw_usage"))


def snapshot_row_agreement(spark, base):
    wh = _wh(spark, base)
    return insights.snapshot_row_agreement(wh.raw("raw_movesets"), wh.raw("raw_usage"), wh.raw("raw_teammates"))


def unmatched_names(spark, base):
    return insights.unmatched_names(_wh(spark, base))


def moves_outside_movepool(spark, base):
    return insights.moves_outside_movepool(_wh(spark, base))


def approx_distinct_teammates(spark, base):
    return insights.approx_distinct_teammates(read_table(spark, base, "raw_teammates"))


def approx_usage_quantiles(spark, base):
    return insights.approx_usage_quantiles(_wh(spark, base).stg_smogon_usage)


def usage_share_by_generation(spark, base):
    return insights.usage_share_by_generation(_wh(spark, base).stg_smogon_usage)


def teammate_lift(spark, base):
    return insights.teammate_lift(_wh(spark, base).int_teammate_pairs)


def ability_usage_trends(spark, base):
    return ability_trends.ability_usage_trends(read_table(spark, base, "raw_open_movesets"))


def edges_by_snapshot(spark, base) -> DataFrame:
    """Staged teammate edges, divided by snapshot: they are staged and analysed there without another shuffle."""
    return staging.stg_smogon_teammates(read_table(spark, base, "raw_teammates").repartition("tier", "month"))


def teammate_centrality(spark, base):
    return centrality.teammate_centrality(edges_by_snapshot(spark, base))


def stale_usage_rows(spark, base):
    wh = _wh(spark, base)
    return insights.stale_usage_rows(wh.stg_smogon_usage, wh.raw("raw_usage"), wh.raw("raw_movesets"))


def resolve_entity_names(spark, base):
    wh = _wh(spark, base)
    return names.resolve_entity_names(wh.stg_smogon_usage, wh.stg_pokeapi_pokemon)


def metagame_matchups(spark, base):
    return matchups.metagame_matchups(_wh(spark, base))


def recommended_set_adoption(spark, base):
    return adoption.recommended_set_adoption(read_table(spark, base, "raw_sets"), read_table(spark, base, "raw_movesets"))


# keyed upserts and streams
def merge_latest_usage(spark, base):
    from metagame.plans.current import merge_latest_usage as merge

    return merge(read_table(spark, base, "raw_usage"), scratch_folder(spark, "current-usage"))


def stream_latest_usage(spark, base):
    """Drain the folder's raw_usage as a stream into a keyed current-usage table and return it."""
    from metagame.plans.current import current_usage_table, read_current_usage
    from metagame.sources.tables import stream_path
    from metagame.streaming.ingest import usage_stream

    work = scratch_folder(spark, "usage-stream")
    usage_stream(spark, stream_path(base, "raw_usage"), f"{work}/current", f"{work}/progress")
    return read_current_usage(current_usage_table(spark, f"{work}/current"))


def incremental_snapshot_ingest(spark, base):
    """Drain the folder's fetch_log as a stream of landed responses; return the usage rows appended."""
    from metagame.sources.tables import stream_path
    from metagame.streaming.ingest import read_streamed, snapshot_stream

    work = scratch_folder(spark, "snapshot-stream")
    snapshot_stream(spark, stream_path(base, "fetch_log"), f"{work}/raw", f"{work}/progress")
    return read_streamed(spark, f"{work}/raw", "raw_usage")


# learned and graph analyses
def usage_forecast(spark, base):
    from metagame.plans.learned import usage_forecast as forecast

    return forecast(_wh(spark, base).stg_smogon_usage)


def teammate_archetypes(spark, base):
    from metagame.plans.learned import teammate_archetypes as archetypes

    return archetypes(edges_by_snapshot(spark, base))


def entity_moveset_similarity(spark, base):
    from metagame.plans.learned import entity_moveset_similarity as similarity

    return similarity(_wh(spark, base).fct_moveset)
