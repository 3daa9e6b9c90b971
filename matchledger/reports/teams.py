"""Team-level reports, aggregated from matches unpivoted to one row per team and match."""

from pyspark.sql import DataFrame

from matchledger.functions.expressions import named_columns, total
from matchledger.functions.rules import (
    IS_OPEN,
    SIDE_METRICS,
    WIN_POINTS,
    outcome_points,
)
from matchledger.models.facts import (
    filter_decided_matches,
    filter_scored_matches,
    unpivot_team_sides,
)
from matchledger.models.standings import compute_team_totals
from matchledger.operators.hot_keys import join_summary
from matchledger.schemas import SEASON_KEY, TEAM_SEASON_KEY
from matchledger.sources.scratch import materialize


def compute_season_measures(matches: DataFrame) -> DataFrame:
    """Aggregate fixtures and results per team and season across all stages, ignoring live scores."""
    metrics = SIDE_METRICS | {"clean_sheets": "int(goals_against <=> 0)"}
    agg_exprs = {
        name: total(f"if(has_result, {expr}, 0)") for name, expr in metrics.items()
    }
    return (
        unpivot_team_sides(matches.where("season_id IS NOT NULL"))
        .where("team_id IS NOT NULL")
        .groupBy(*TEAM_SEASON_KEY)
        .agg(*named_columns(n_fixtures="count(*)", **agg_exprs))
        .select("*", *named_columns(points_per_game="try_divide(points, played)"))
    )


def compute_home_away_split(league_matches: DataFrame) -> DataFrame:
    """Compute each team's home and away record per competition across all seasons."""
    agg_exprs = {
        f"{venue}_{name}": total(f"if({venue_condition}, {SIDE_METRICS[name]}, 0)")
        for venue, venue_condition in (("home", "is_home"), ("away", "NOT is_home"))
        for name in ("played", "goals_for", "goals_against", "points")
    }
    return (
        unpivot_team_sides(filter_decided_matches(league_matches))
        .groupBy("competition_code", "team_id")
        .agg(*named_columns(**agg_exprs))
        .select(
            "*",
            *named_columns(
                home_points_share="try_divide(home_points, home_points + away_points)"
            ),
        )
    )


def compute_head_to_head(league_matches: DataFrame) -> DataFrame:
    """Compute the all-time record per pair of teams that have met; `team_a` has the smaller ID."""
    return (
        unpivot_team_sides(filter_scored_matches(league_matches))
        .where("team_id < opponent_team_id")
        .groupBy(*named_columns(team_a="team_id", team_b="opponent_team_id"))
        .agg(
            *named_columns(
                n_meetings="count(*)",
                a_wins="count_if(result = 'W')",
                draws="count_if(result = 'D')",
                b_wins="count_if(result = 'L')",
                a_goals="sum(goals_for)",
                b_goals="sum(goals_against)",
                last_match_id="max(struct(kickoff_utc, match_id)).match_id",
                last_kickoff_utc="max(kickoff_utc)",
            )
        )
    )


def compute_half_time_swings(league_matches: DataFrame) -> DataFrame:
    """Compute the points each team recovered after trailing at half time or dropped after leading."""
    home_lead_expr = "bigint(home_score_ht) - away_score_ht"
    points_expr = outcome_points("result")
    return (
        unpivot_team_sides(
            filter_scored_matches(league_matches).where(f"{home_lead_expr} IS NOT NULL")
        )
        .select("*", *named_columns(lead=f"if(is_home, 1, -1) * ({home_lead_expr})"))
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            *named_columns(
                n_games="count(*)",
                led_at_half="count_if(lead > 0)",
                trailed_at_half="count_if(lead < 0)",
                comeback_wins="count_if(lead < 0 AND result = 'W')",
                points_recovered=f"sum(if(lead < 0, {points_expr}, 0))",
                points_dropped=f"sum(if(lead > 0, {WIN_POINTS} - {points_expr}, 0))",
            )
        )
    )


def summarize_remaining_schedule(league_matches: DataFrame) -> DataFrame:
    """Summarize each team's open matches, opponent strength and whether it can reach the leader."""
    team_totals = materialize(
        compute_team_totals(league_matches).select(*TEAM_SEASON_KEY, "points", "played")
    )
    opponent_strengths = team_totals.select(
        *SEASON_KEY,
        *named_columns(opponent_team_id="team_id", strength="points / played"),
    )
    leader_points = team_totals.groupBy(*SEASON_KEY).agg(
        *named_columns(leading_points="max(points)")
    )
    remaining_schedule = (
        unpivot_team_sides(league_matches.where(IS_OPEN))
        .join(opponent_strengths, ["opponent_team_id", *SEASON_KEY], "left")
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            *named_columns(
                n_open="count(*)",
                n_open_home="count_if(is_home)",
                strength="avg(strength)",
            )
        )
        .join(team_totals, list(TEAM_SEASON_KEY), "left")
    )
    max_points_expr = f"points + {WIN_POINTS} * n_open"
    return (
        join_summary(remaining_schedule, leader_points, SEASON_KEY, "left")
        .fillna(0, ["points", "leading_points"])
        .select(
            *TEAM_SEASON_KEY,
            "points",
            "n_open",
            "n_open_home",
            *named_columns(
                max_points=max_points_expr,
                can_reach_leader=f"{max_points_expr} >= leading_points",
                opponent_points_per_game="strength",
            ),
        )
    )
