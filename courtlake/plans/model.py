"""Lazily composed bronze and silver tables over a set of source DataFrames.

``Silver.build(Bronze.from_sources(SourceTables(spark, root)))`` gives every
silver table as one Catalyst plan over the landed files.  The lakehouse
refresh instead stores each table and rebuilds the bundle from the stored
copies, which cuts lineage between layers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from courtlake.functions.text import not_equal_to_text
from courtlake.plans import silver
from courtlake.sources.tables import SourceTables


@dataclass
class Bronze:
    teams: DataFrame
    seasons: DataFrame
    stats: DataFrame
    salaries: DataFrame
    injuries: DataFrame
    awards: DataFrame

    @classmethod
    def from_sources(cls, src: SourceTables) -> "Bronze":
        """Bronze as stored by the refresh: files as given, salaries and injuries
        without their repeated header lines."""
        return cls(
            teams=src.teams,
            seasons=src.seasons,
            stats=src.stats,
            salaries=src.salaries.where(not_equal_to_text("NAME", "NAME")),
            injuries=src.injuries.where(not_equal_to_text("PLAYER", "PLAYER")),
            awards=src.awards,
        )


@dataclass
class Silver:
    dim_teams: DataFrame
    dim_seasons: DataFrame
    dim_awards: DataFrame
    dim_injuries: DataFrame
    dim_salary: DataFrame
    stats: DataFrame

    @classmethod
    def build(cls, bronze: Bronze) -> "Silver":
        teams = silver.dim_teams(bronze.teams)
        seasons = silver.dim_seasons(bronze.seasons)
        awards = silver.dim_awards(bronze.awards)
        injuries = silver.dim_injuries(bronze.injuries)
        salary = silver.dim_salary(bronze.salaries)
        fact = silver.fact_stats(bronze.stats, teams, seasons, salary, awards, injuries)
        return cls(teams, seasons, awards, injuries, salary, fact)


def silver_from_dir(spark, source_dir: str) -> Silver:
    return Silver.build(Bronze.from_sources(SourceTables(spark, source_dir)))
