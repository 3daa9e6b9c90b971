"""Staging models and marts, each exposed as a query over a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from matchledger import schemas
from matchledger.models import dimensions, facts, inputs, matchdays, staging
from matchledger.sources.tables import read_table
from matchledger.sources.warehouse import publish


def stg_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw matches into typed columns, repairing status values that hold a kickoff time."""
    return staging.build_stg_matches(read_table(spark, folder, schemas.RAW_MATCHES))


def stg_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw teams into typed columns, with the competition that most recently listed each."""
    return staging.build_stg_teams(read_table(spark, folder, schemas.RAW_TEAMS))


def stg_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the standings published by the source into typed columns."""
    return inputs.read_published_standings(spark, folder)


def dim_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Write the team dimension, which holds current values only."""
    return publish(schemas.DIM_TEAMS, inputs.read_teams(spark, folder))


def dim_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Write the season dimension from the season object nested in every match."""
    matches = inputs.read_match_fields(spark, folder, *staging.SEASON_FIELDS)
    return publish(schemas.DIM_SEASONS, dimensions.build_season_dimension(matches))


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Write the date dimension as a continuous range covering all seasons and kickoffs."""
    matches = inputs.read_match_fields(
        spark, folder, *staging.SEASON_FIELDS, "kickoff_utc"
    )
    return publish(schemas.DIM_DATE, dimensions.build_date_dimension(matches))


def fact_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Write the match fact table: keys, scores, result flag and each side's points."""
    fields = (
        *staging.RESULT_FIELDS,
        *staging.HALF_TIME_FIELDS,
        "group_name",
        "duration",
    )
    matches = inputs.read_match_fields(spark, folder, *fields)
    return publish(schemas.FACT_MATCHES, facts.build_match_fact(matches))


def fact_team_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Write the team match fact table: one home row and one away row per match."""
    matches = inputs.read_matches(spark, folder)
    return publish(schemas.FACT_TEAM_MATCHES, facts.build_team_match_fact(matches))


def fact_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Write the standings fact table: one point-in-time snapshot per matchday."""
    return publish(schemas.FACT_STANDINGS, inputs.read_standings(spark, folder))


def snapshot_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each matchday's progress and the date of its standings snapshot."""
    calendar = matchdays.build_matchday_calendar(inputs.read_league(spark, folder))
    return calendar.drop("last_played", "_loaded_at")


def result_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first snapshot that includes each result, flagging results played off schedule."""
    return matchdays.assign_results_to_snapshots(
        inputs.read_standings_input(spark, folder, "match_id")
    )
