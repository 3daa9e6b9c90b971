"""Elo and Colley ratings of team strength.

Both methods iterate over the match graph, which splits into many independent components.
Components within the size limit are rated inside tasks, in batches of thousands. Oversized
components fall back to a distributed version of the same iteration using Spark joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchledger.functions.expressions import named_columns
from matchledger.kernels import ratings as kernels
from matchledger.models.facts import filter_scored_matches
from matchledger.operators.equations import solve_conjugate_gradient
from matchledger.operators.frames import union_all
from matchledger.operators.graphs import connected_components
from matchledger.operators.hot_keys import (
    KeySplit,
    apply_to_key_batches,
    split_hot_keys,
)
from matchledger.schemas import SEASON_KEY
from matchledger.sources.scratch import materialize, scratch_table

# Maximum matches per NumPy kernel call; this many use about 200 MB of memory.
MAX_TASK_MATCHES = 1_000_000

_ELO_SCHEMA = "team_id bigint, n_games bigint, rating double, peak_rating double"
_COLLEY_SCHEMA = (
    "competition_code string, season_id bigint, team_id bigint, n_games bigint, won bigint, "
    "lost bigint, rating double"
)


def _prepare_games(league: DataFrame, *extra_cols: str) -> DataFrame:
    score_expr = "(sign(bigint(home_score_ft) - away_score_ft) + 1) / 2 AS score"
    team_cols = ("home_team_id AS home", "away_team_id AS away")
    return materialize(
        filter_scored_matches(league).selectExpr(*extra_cols, *team_cols, score_expr)
    )


def _split_by_component_size(games: DataFrame, max_task_matches: int) -> KeySplit:
    """Label each match with its connected `component` and split off oversized components."""
    components = connected_components(games.selectExpr("home AS a", "away AS b"))
    labelled_games = materialize(
        games.join(components.withColumnRenamed("node", "home"), "home")
    )
    return split_hot_keys(labelled_games, ["component"], max_task_matches)


def _compute_elo_by_month(games: DataFrame) -> DataFrame:
    """Compute Elo ratings for components of any size, with one round of joins per month."""
    games = scratch_table(games, "month")
    initial_rating = f"double({kernels.ELO_START})"
    teams = games.selectExpr("explode(array(home, away)) AS team_id").groupBy("team_id")
    ratings = materialize(
        teams.agg(
            *named_columns(
                n_games="count(*)", rating=initial_rating, peak_rating=initial_rating
            )
        )
    )
    home_delta = kernels.elo_delta(
        F.col("home_rating"), F.col("away_rating"), F.col("score")
    )
    update_aggs = named_columns(
        n_games="max(n_games)",
        rating="sum(rating)",
        peak_rating="greatest(max(peak_rating), sum(rating))",
    )
    for (month,) in sorted(games.select("month").distinct().collect()):
        month_games = games.where(F.col("month") == month)
        for side in ("home", "away"):
            prior_ratings = ratings.selectExpr(
                f"team_id AS {side}", f"rating AS {side}_rating"
            )
            month_games = month_games.join(prior_ratings, side)
        deltas = month_games.withColumn("gain", home_delta).selectExpr(
            "stack(2, home, gain, away, -gain) AS (team_id, rating)"
        )
        ratings = scratch_table(
            union_all([ratings, deltas]).groupBy("team_id").agg(*update_aggs)
        )
    return ratings


def compute_elo_ratings(
    league: DataFrame, max_task_matches: int = MAX_TASK_MATCHES
) -> DataFrame:
    """Compute each team's final and peak Elo rating. Ratings update monthly and never reset."""
    games = _prepare_games(
        league, "12 * year(kickoff_date) + month(kickoff_date) AS month"
    )
    component_split = _split_by_component_size(games, max_task_matches)
    ratings = apply_to_key_batches(
        component_split, ["component"], kernels.elo, _ELO_SCHEMA
    )
    return (
        ratings
        if component_split.hot is None
        else ratings.unionByName(_compute_elo_by_month(component_split.hot))
    )


def _compute_colley_with_joins(games: DataFrame) -> DataFrame:
    """Compute Colley ratings for seasons of any size by solving for their offsets from 0.5."""

    def team_key_sql(side: str) -> str:
        return f"struct(competition_code, season_id, {side} AS team_id)"

    home_key = team_key_sql("home")
    away_key = team_key_sql("away")
    edges_expr = (
        f"stack(2, {home_key}, {away_key}, score, {away_key}, {home_key}, 1 - score)"
    )
    edges = materialize(
        games.selectExpr(f"{edges_expr} AS (node, other, score)")
        .groupBy("node", "other")
        .agg(
            *named_columns(
                weight="-count(*)",
                won="count_if(score = 1)",
                lost="count_if(score = 0)",
            )
        )
    )
    teams = (
        edges.groupBy("node")
        .agg(*named_columns(n_games="-sum(weight)", won="sum(won)", lost="sum(lost)"))
        .select("*", *named_columns(diagonal="2 + n_games", target="(won - lost) / 2"))
    )
    solution_df = solve_conjugate_gradient(
        teams, edges.drop("won", "lost"), kernels.COLLEY_TOLERANCE
    )
    return solution_df.selectExpr(
        "node.*", "n_games", "won", "lost", "0.5 + solution AS rating"
    )


def compute_colley_ratings(
    league: DataFrame, max_task_matches: int = MAX_TASK_MATCHES
) -> DataFrame:
    """Compute win/loss ratings per season, adjusted for strength of schedule (Colley, 2002)."""
    season_split = split_hot_keys(
        _prepare_games(league, *SEASON_KEY), SEASON_KEY, max_task_matches
    )
    rating_dfs = [
        apply_to_key_batches(season_split, SEASON_KEY, kernels.colley, _COLLEY_SCHEMA)
    ]
    if season_split.hot is not None:
        # An oversized season usually consists of disconnected groups of teams.
        component_split = _split_by_component_size(season_split.hot, max_task_matches)
        rating_dfs.append(
            apply_to_key_batches(
                component_split, ["component"], kernels.colley, _COLLEY_SCHEMA
            )
        )
        if component_split.hot is not None:
            rating_dfs.append(_compute_colley_with_joins(component_split.hot))
    return union_all(rating_dfs)
