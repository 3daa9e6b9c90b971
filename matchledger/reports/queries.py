"""Entry points that build reports from a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from matchledger import schemas
from matchledger.models import dimensions, inputs, standings
from matchledger.models.staging import HALF_TIME_FIELDS, SEASON_FIELDS
from matchledger.reports import matches, sequences, tables, teams
from matchledger.sources.scratch import materialize
from matchledger.sources.tables import read_table, table_path


def _read_matches_with_seasons(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read and materialize matches so that facts and derived dimensions share a single parse."""
    return materialize(
        inputs.read_matches(spark, input_dir, *SEASON_FIELDS).drop(
            "_source_file", "status_raw"
        )
    )


def current_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each season's current or final standings, enriched with display names."""
    fixtures = _read_matches_with_seasons(spark, input_dir)
    return tables.enrich_standings(
        standings.with_positions(
            standings.compute_current_totals(standings.select_standings_input(fixtures))
        ),
        read_table(spark, input_dir, schemas.COMPETITIONS),
        dimensions.build_season_dimension(fixtures),
        inputs.read_teams(spark, input_dir),
    )


def table_on_date(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each season's standings as of every month end."""
    return tables.get_month_end_standings(inputs.read_standings(spark, input_dir))


def games_in_hand(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return teams with games in hand at each snapshot and the points they could gain."""
    return tables.games_in_hand(materialize(inputs.read_standings(spark, input_dir)))


def position_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return best, worst and latest position, time in first and biggest moves per team-season."""
    return tables.summarize_position_history(inputs.read_standings(spark, input_dir))


def pre_match_positions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each fixture with both teams' positions in the preceding standings snapshot."""
    league_matches = inputs.read_standings_input(spark, input_dir, "match_id")
    return tables.get_pre_match_positions(
        league_matches, materialize(standings.build_standings_fact(league_matches))
    )


def team_measures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate fixtures, outcomes, goals and points by team and season."""
    return teams.compute_season_measures(inputs.read_matches(spark, input_dir))


def home_away_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each team's home and away records per competition."""
    return teams.compute_home_away_split(inputs.read_league(spark, input_dir))


def head_to_head(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the all-time record for each pair of teams that have played each other."""
    return teams.compute_head_to_head(inputs.read_league(spark, input_dir))


def half_time_swings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize each team's comebacks and lost leads after half-time."""
    return teams.compute_half_time_swings(
        inputs.read_league(spark, input_dir, *HALF_TIME_FIELDS)
    )


def remaining_schedule(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize each team's remaining fixtures and whether it can still catch the leader."""
    return teams.summarize_remaining_schedule(
        inputs.read_standings_input(spark, input_dir, "status")
    )


def team_form(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each team's last five outcomes after every match it played."""
    return sequences.team_form(inputs.read_league(spark, input_dir))


def team_streaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each team's longest and current streaks across seasons and competitions."""
    return sequences.compute_team_streaks(inputs.read_league(spark, input_dir))


def rest_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare points per game after short, normal and long rests to assess fixture congestion."""
    return sequences.aggregate_by_rest_band(inputs.read_league(spark, input_dir))


def season_turnover(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the teams that joined or left a competition between seasons."""
    return sequences.compute_season_turnover(inputs.read_league(spark, input_dir))


def match_measures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute goals per match and home/draw/away rates by season, by competition and overall."""
    return matches.compute_match_measures(inputs.read_matches(spark, input_dir))


def match_star_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join matches to all dimensions, using the team dimension in both home and away roles."""
    fixtures = _read_matches_with_seasons(spark, input_dir)
    return matches.build_star_report(
        fixtures,
        inputs.read_competitions(spark, input_dir),
        dimensions.build_season_dimension(fixtures),
        dimensions.build_date_dimension(fixtures),
        inputs.read_teams(spark, input_dir),
    )


def weekly_match_calendar(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return gap-filled weekly match and goal counts per competition, with a four-week average."""
    return matches.build_weekly_calendar(inputs.read_matches(spark, input_dir))


def overdue_results(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find matches whose results are overdue as of the latest load."""
    latest_load = read_table(spark, input_dir, schemas.RAW_MATCHES).selectExpr(
        "max(_loaded_at)"
    )
    return matches.find_overdue_results(
        inputs.read_matches(spark, input_dir), latest_load.scalar()
    )
