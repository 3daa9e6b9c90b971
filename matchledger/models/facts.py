"""Match fact tables, and the match filters used by standings and reports."""

from pyspark.sql import DataFrame

from matchledger.functions.expressions import named_columns
from matchledger.functions.rules import (
    HAS_SCORES,
    IS_LEAGUE_MATCH,
    is_result,
    outcome,
    points_of,
)
from matchledger.schemas import FACT_MATCHES, FACT_TEAM_MATCHES


def with_result(stg_matches: DataFrame) -> DataFrame:
    """Add the result flag, total goals and each side's points. Unknown values stay null."""
    return stg_matches.select("*", *named_columns(has_result=is_result())).select(
        "*",
        *named_columns(
            total_goals_ft="try_add(home_score_ft, away_score_ft)",
            home_points=points_of("HOME_TEAM", "AWAY_TEAM"),
            away_points=points_of("AWAY_TEAM", "HOME_TEAM"),
        ),
    )


def build_match_fact(stg_matches: DataFrame) -> DataFrame:
    """Build fact_matches: one row per match, including unplayed matches."""
    return with_result(stg_matches).selectExpr(*FACT_MATCHES.columns)


def unpivot_team_sides(matches: DataFrame) -> DataFrame:
    """Unpivot each match into one row per team, with its opponent, goals, points and result."""

    def build_side_struct(side: str, opponent: str) -> str:
        return (
            f"struct({side == 'home'} AS is_home, {side}_team_id AS team_id, "
            f"{opponent}_team_id AS opponent_team_id, {side}_score_ft AS goals_for, "
            f"{opponent}_score_ft AS goals_against, {side}_points AS points)"
        )

    sides_expr = f"array({build_side_struct('home', 'away')}, {build_side_struct('away', 'home')})"
    team_matches = matches.selectExpr("*", f"inline({sides_expr})")
    return team_matches.select(
        "*",
        *named_columns(
            goal_difference="try_subtract(goals_for, goals_against)",
            result=f"if(has_result IS FALSE, NULL, {outcome('goals_for', 'goals_against')})",
        ),
    )


def build_team_match_fact(matches: DataFrame) -> DataFrame:
    """Build fact_team_matches, which lets team metrics be aggregated on a single team column."""
    return unpivot_team_sides(matches).selectExpr(*FACT_TEAM_MATCHES.columns)


def filter_league_matches(matches: DataFrame) -> DataFrame:
    """Keep regular-season matches with a season, a kickoff and two distinct teams, played or not."""
    return matches.where(IS_LEAGUE_MATCH)


def filter_decided_matches(matches: DataFrame) -> DataFrame:
    """Keep decided matches, including those without scores so that a quality check can flag them."""
    return matches.where("has_result")


def filter_scored_matches(matches: DataFrame) -> DataFrame:
    """Keep decided matches that have both full-time scores."""
    return matches.where(f"has_result AND {HAS_SCORES}")
