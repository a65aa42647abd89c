"""The warehouse as a graph of lazy DataFrames over one folder of raw tables.

`Warehouse(spark, base)` exposes every staging, intermediate and mart model as
an attribute, built on first use from the raw tables (or from DataFrames
passed in, for tests and for the monthly refresh). Nothing runs until an
action; each attribute returns the same DataFrame object every time, so one
query plan reuses a model instead of re-deriving it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from metagame.plans import intermediate, marts, staging
from metagame.sources.tables import RawTables


class Warehouse:
    def __init__(
        self,
        spark: SparkSession,
        base: str | None = None,
        tables: dict[str, DataFrame] | None = None,
        months: Sequence[str] | None = None,
    ):
        """`months` limits the statistics tables; other months' files are then not opened."""
        self.spark = spark
        self.base = base
        self._months = months
        self._from_folder = bool(base) and not tables
        self._given = dict(tables or {})
        self._raw = RawTables(spark, base, months) if base else None

    def raw(self, name: str) -> DataFrame:
        """A raw table: the DataFrame passed in for it, else the folder's table."""
        if name in self._given:
            return self._given[name]
        if self._raw is None:
            raise KeyError(f"no table {name} given and no folder to read it from")
        df = self._raw[name]
        self._given[name] = df
        return df

    def of_month(self, month: str) -> Warehouse:
        """The warehouse of one month's statistics, for questions about that month only."""
        return Warehouse(self.spark, self.base, months=[month]) if self._from_folder and not self._months else self

    # staging
    @cached_property
    def stg_smogon_usage(self) -> DataFrame:
        return staging.stg_smogon_usage(self.raw("raw_usage"))

    @cached_property
    def stg_smogon_teammates(self) -> DataFrame:
        return staging.stg_smogon_teammates(self.raw("raw_teammates"))

    @cached_property
    def stg_smogon_movesets(self) -> DataFrame:
        return staging.stg_smogon_movesets(self.raw("raw_movesets"))

    @cached_property
    def stg_pokeapi_pokemon(self) -> DataFrame:
        return staging.stg_pokeapi_pokemon(self.raw("raw_pokemon"))

    @cached_property
    def stg_pokeapi_moves(self) -> DataFrame:
        return staging.stg_pokeapi_moves(self.raw("raw_moves"))

    @cached_property
    def stg_pokeapi_types(self) -> DataFrame:
        return staging.stg_pokeapi_types(self.raw("raw_types"))

    @cached_property
    def stg_pokeapi_abilities(self) -> DataFrame:
        return staging.stg_pokeapi_abilities(self.raw("raw_abilities"))

    @cached_property
    def stg_pokeapi_evolutions(self) -> DataFrame:
        return staging.stg_pokeapi_evolutions(self.raw("raw_evolutions"))

    @cached_property
    def stg_pkmn_sets(self) -> DataFrame:
        return staging.stg_pkmn_sets(self.raw("raw_sets"))

    # intermediate
    @cached_property
    def int_usage_trends(self) -> DataFrame:
        # divided by series, the rows are staged and compared without another shuffle
        return intermediate.int_usage_trends(staging.stg_smogon_usage(self.raw("raw_usage").repartition("pokemon_name", "tier")))

    @cached_property
    def int_teammate_pairs(self) -> DataFrame:
        # divided by the first lookup's key, the edges are staged and looked up without another shuffle
        edges = staging.stg_smogon_teammates(self.raw("raw_teammates").repartition("pokemon_name", "tier", "month"))
        return intermediate.int_teammate_pairs(edges, self.stg_smogon_usage)

    @cached_property
    def int_pokemon_movepool(self) -> DataFrame:
        return intermediate.int_pokemon_movepool(self.stg_pokeapi_pokemon)

    @cached_property
    def int_type_matchups(self) -> DataFrame:
        return intermediate.int_type_matchups(self.stg_pokeapi_types)

    # marts
    @cached_property
    def dim_pokemon(self) -> DataFrame:
        return marts.dim_pokemon(self.stg_pokeapi_pokemon)

    @cached_property
    def dim_moves(self) -> DataFrame:
        return marts.dim_moves(self.stg_pokeapi_moves)

    @cached_property
    def dim_abilities(self) -> DataFrame:
        return marts.dim_abilities(self.stg_pokeapi_abilities)

    @cached_property
    def dim_tiers(self) -> DataFrame:
        return marts.dim_tiers(self.raw("raw_usage"))

    @cached_property
    def dim_months(self) -> DataFrame:
        return marts.dim_months(self.raw("raw_usage"))

    @cached_property
    def fct_usage(self) -> DataFrame:
        return marts.fct_usage(self.stg_smogon_usage, self.dim_pokemon, self.dim_tiers, self.dim_months)

    @cached_property
    def fct_moveset(self) -> DataFrame:
        return marts.fct_moveset(
            self.stg_smogon_movesets, self.dim_pokemon, self.dim_moves, self.dim_tiers, self.dim_months
        )

    STAGING = (
        "stg_pokeapi_pokemon",
        "stg_pokeapi_moves",
        "stg_pokeapi_types",
        "stg_pokeapi_abilities",
        "stg_pokeapi_evolutions",
        "stg_pkmn_sets",
        "stg_smogon_usage",
        "stg_smogon_movesets",
        "stg_smogon_teammates",
    )
    INTERMEDIATE = ("int_type_matchups", "int_pokemon_movepool", "int_usage_trends", "int_teammate_pairs")
    DIMENSIONS = ("dim_pokemon", "dim_moves", "dim_abilities", "dim_tiers", "dim_months")
    FACTS = ("fct_usage", "fct_moveset")

    def model(self, name: str) -> DataFrame:
        return getattr(self, name)
