"""Build the star schema marts from the staging models."""

from pyspark.sql import DataFrame

from matchledger.models import dimensions, facts


def build_base_marts(
    competitions: DataFrame, stg_teams: DataFrame, stg_matches: DataFrame
) -> dict[str, DataFrame]:
    """Return all marts by name except fact_standings, which can be refreshed per season."""
    matches = facts.build_match_fact(stg_matches)
    return {
        "dim_competitions": dimensions.build_competition_dimension(competitions),
        "dim_teams": dimensions.build_team_dimension(stg_teams),
        "dim_seasons": dimensions.build_season_dimension(stg_matches),
        "dim_date": dimensions.build_date_dimension(stg_matches),
        "fact_matches": matches,
        "fact_team_matches": facts.build_team_match_fact(matches),
    }
