"""Rating, estimate and forecast queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from matchledger.analytics import estimates, forecasts, ratings, styles, systems
from matchledger.models import inputs


def elo_ratings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each team's Elo rating from its full match history."""
    return ratings.compute_elo_ratings(inputs.read_league(spark, input_dir))


def schedule_adjusted_ratings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each team's Colley rating per season, adjusted for strength of schedule to date."""
    return ratings.compute_colley_ratings(inputs.read_league(spark, input_dir))


def linked_competitions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group competitions that are transitively linked by shared teams into league systems."""
    fields = ("home_team_id", "away_team_id")
    return systems.find_league_systems(
        inputs.read_match_fields(spark, input_dir, *fields)
    )


def approx_active_teams(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct active teams and pairings per month, per year and overall."""
    return estimates.estimate_active_teams(inputs.read_league(spark, input_dir))


def approx_result_delay(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the latency from kickoff to result load, per competition and overall."""
    fields = ("status_raw", "kickoff_utc")
    return estimates.estimate_result_delays(
        inputs.read_match_fields(spark, input_dir, *fields)
    )


def predict_match_outcome(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict home win, draw and away win probabilities for league matches from 2026 onwards."""
    return forecasts.predict_outcomes(
        inputs.read_standings_input(spark, input_dir, "match_id")
    )


def predict_match_goals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each side's expected goals for league matches from 2026 onwards."""
    return forecasts.predict_goals(
        inputs.read_standings_input(spark, input_dir, "match_id")
    )


def project_final_points(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each team's projected and actual points gained from the start of 2026."""
    return forecasts.project_points(inputs.read_standings_input(spark, input_dir))


def cluster_team_styles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster team seasons into five playing styles."""
    return styles.compute_team_styles(inputs.read_league(spark, input_dir))
