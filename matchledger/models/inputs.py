"""Models built directly from a folder of input tables, for queries that need no warehouse."""

from pyspark.sql import DataFrame, SparkSession

from matchledger.models import dimensions, facts, staging, standings
from matchledger.models.star import build_base_marts
from matchledger.schemas import COMPETITIONS, RAW_MATCHES, RAW_STANDINGS, RAW_TEAMS
from matchledger.sources.scratch import materialize, scratch_table
from matchledger.sources.tables import read_table


def read_match_fields(spark: SparkSession, folder: str, *fields: str) -> DataFrame:
    """Read the raw matches, parse the given fields and drop the payload."""
    raw_matches = read_table(spark, folder, RAW_MATCHES)
    return staging.with_match_fields(raw_matches, *fields).drop("payload")


def read_matches(spark: SparkSession, folder: str, *extra_fields: str) -> DataFrame:
    """Read all matches with their teams, kickoff, scores, result flag and points."""
    return facts.with_result(
        read_match_fields(spark, folder, *staging.RESULT_FIELDS, *extra_fields)
    )


def read_league(spark: SparkSession, folder: str, *extra_fields: str) -> DataFrame:
    """Return the output of `read_matches` filtered to league matches."""
    return facts.filter_league_matches(read_matches(spark, folder, *extra_fields))


def read_standings_input(
    spark: SparkSession, folder: str, *extra_columns: str
) -> DataFrame:
    """Parse and materialize the league matches, since computing standings takes several passes."""
    return materialize(
        standings.select_standings_input(read_matches(spark, folder), *extra_columns)
    )


def read_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Build fact_standings from the input tables."""
    return standings.build_standings_fact(read_standings_input(spark, folder))


def read_published_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Build stg_standings from the input tables."""
    return staging.build_stg_standings(read_table(spark, folder, RAW_STANDINGS))


def read_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Build dim_teams from the input tables."""
    return dimensions.build_team_dimension(
        staging.build_stg_teams(read_table(spark, folder, RAW_TEAMS))
    )


def read_competitions(spark: SparkSession, folder: str) -> DataFrame:
    """Build dim_competitions from the input tables."""
    return dimensions.build_competition_dimension(
        read_table(spark, folder, COMPETITIONS)
    )


def read_models(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Return the staging models and all seven marts by name, parsing the match payloads once.

    The parsed matches are stored as Parquet, so each reader benefits from column pruning. Their
    team names are omitted because no mart or check uses them.
    """
    fields = [name for name in staging.MATCH_FIELDS if not name.endswith("_team_name")]
    stg_matches = scratch_table(
        read_match_fields(spark, folder, *fields).drop("_source_file")
    )
    stg_teams = staging.build_stg_teams(read_table(spark, folder, RAW_TEAMS))
    marts = build_base_marts(
        read_table(spark, folder, COMPETITIONS), stg_teams, stg_matches
    )
    league_matches = standings.select_standings_input(marts["fact_matches"])
    return marts | {
        "fact_standings": standings.build_standings_fact(league_matches),
        "stg_matches": stg_matches,
        "stg_teams": stg_teams,
        "stg_standings": read_published_standings(spark, folder),
    }
