"""Check ratings and approximations against exact results, and forecasts against holdout data."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from operator import itemgetter

import numpy as np
import pytest

from matchledger.analytics import queries
from matchledger.analytics.forecasts import CUTOFF
from matchledger.analytics.styles import STYLE_FEATURES
from matchledger.models.inputs import read_league
from matchledger.schemas import TEAM_SEASON_KEY
from tests.support.comparing import assert_same_rows, records, run_reference_query
from tests.support.samples import match, stored, write_tables

HOME_OUTCOMES = {"W": "H", "D": "D", "L": "A"}


def get_league_results(folder: str) -> list[dict]:
    return [
        side
        for side in run_reference_query("league_sides", folder)
        if side["has_result"]
    ]


def get_scored_sides(folder: str) -> list[dict]:
    return [side for side in get_league_results(folder) if side["result"]]


def group_rows(rows: list[dict], key_func) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key_func(row)].append(row)
    return groups


def get_team_season_key(side: dict) -> tuple:
    return tuple((name, side[name]) for name in TEAM_SEASON_KEY)


def compute_expected_elo(folder: str) -> list[dict]:
    sides = get_scored_sides(folder)
    game_counts = Counter(side["team_id"] for side in sides)
    ratings = dict.fromkeys(game_counts, 1500.0)
    peak_ratings = dict(ratings)
    for _, month_sides in sorted(
        group_rows(sides, lambda side: f"{side['kickoff_date']:%Y-%m}").items()
    ):
        start_ratings = dict(ratings)
        for side in month_sides:
            rating_diff = (
                start_ratings[side["team_id"]] - start_ratings[side["opponent_team_id"]]
            )
            expected = 1 / (
                1 + 10 ** (-(rating_diff + (60 if side["is_home"] else -60)) / 400)
            )
            ratings[side["team_id"]] += 20 * (
                "LDW".index(side["result"]) / 2 - expected
            )
        peak_ratings = {
            team: max(peak_ratings[team], ratings[team]) for team in game_counts
        }
    return [
        {
            "team_id": team,
            "n_games": game_counts[team],
            "rating": ratings[team],
            "peak_rating": peak_ratings[team],
        }
        for team in game_counts
    ]


def compute_expected_colley(folder: str) -> list[dict]:
    rows = []
    for sides in group_rows(
        get_scored_sides(folder), lambda side: get_team_season_key(side)[:2]
    ).values():
        teams = group_rows(sides, itemgetter("team_id"))
        team_indices = {team_id: index for index, team_id in enumerate(teams)}
        matrix = 2 * np.eye(len(teams))
        rhs = np.ones(len(teams))
        for side in sides:
            team = team_indices[side["team_id"]]
            matrix[team, [team, team_indices[side["opponent_team_id"]]]] += (1, -1)
            rhs[team] += np.sign(side["goal_difference"]) / 2
        for team, rating in zip(
            teams.values(), np.linalg.solve(matrix, rhs), strict=True
        ):
            outcomes = Counter(side["result"] for side in team)
            record = {"n_games": len(team), "won": outcomes["W"], "lost": outcomes["L"]}
            rows.append(
                dict(get_team_season_key(team[0])) | record | {"rating": float(rating)}
            )
    return rows


@pytest.fixture
def lopsided_folder(tmp_path) -> str:
    """Write skewed data: 40 connected matches in 30 months, plus two isolated ones.

    One isolated match is in the same season as the 40; the other has a season of its own.
    """
    connected_matches = [
        match(
            n, n % 3 and n % 5, 5 + n % 7, (n % 4, n % 3), f"202{n % 5}-0{1 + n % 6}-10"
        )
        for n in range(40)
    ]
    matches = [
        *connected_matches,
        match(98, 40, 41, (0, 1)),
        match(99, 50, 51, (1, 0), season=8),
    ]
    return write_tables(tmp_path, raw_matches=list(map(stored, matches)))


def test_result_delay_percentiles_are_within_tolerance(spark, folder):
    delays = defaultdict(list)
    for game in run_reference_query("stg_matches", folder):
        is_current_season = (game["_source_file"] or "").endswith("_matches.json")
        has_timestamps = game["kickoff_utc"] and game["_loaded_at"]
        if (
            is_current_season
            and has_timestamps
            and game["status"] in ("FINISHED", "AWARDED")
        ):
            minutes = (game["_loaded_at"] - game["kickoff_utc"]) // timedelta(minutes=1)
            for group in (game["competition_code"], None):
                delays[group].append(minutes)
    actual_rows = records(queries.approx_result_delay(spark, folder))
    assert len(actual_rows) == len(delays)
    for row in actual_rows:
        values = np.sort(delays[row["competition_code"]])
        n = len(values)
        assert (row["n_results"], row["max_minutes"]) == (n, values[-1])
        for percentile in (50, 90, 99):
            within_tolerance = (
                abs(np.arange(1, n + 1) - percentile * n / 100) <= n / 100 + 1
            )
            assert row[f"p{percentile}_minutes"] in values[within_tolerance]


def get_results_before_cutoff(folder: str) -> list[dict]:
    sides = get_scored_sides(folder)
    return [side for side in sides if side["is_home"] and side["kickoff_date"] < CUTOFF]


def get_matches_from_cutoff(folder: str) -> list[dict]:
    sides = run_reference_query("league_sides", folder)
    return [
        side for side in sides if side["is_home"] and side["kickoff_date"] >= CUTOFF
    ]


def get_plausible_score(side: dict) -> tuple:
    score = side["goals_for"], side["goals_against"]
    is_plausible = (
        side["has_result"] and side["result"] and min(score) >= 0 and sum(score) <= 12
    )
    return score if is_plausible else (None, None)


def test_projection_beats_points_per_game_baseline(spark, sample_folder):
    pdf = queries.project_final_points(spark, sample_folder).toPandas()
    baseline = pdf.points_before / pdf.n_before * pdf.n_after
    mae = (pdf.projected_points - pdf.points_after).abs().mean()
    assert mae < 0.95 * (baseline - pdf.points_after).abs().mean()


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (queries.predict_match_outcome, ("match_id", "p_home", "p_draw")),
        (queries.predict_match_goals, ("match_id", "expected_home", "expected_away")),
        (queries.project_final_points, (*TEAM_SEASON_KEY, "projected_points")),
    ],
)
def test_forecasts_have_no_target_leakage(spark, tmp_path, query, columns):
    training_matches = [
        match(n, n % 4, 4 + n % 3, (n % 4, n % 2), f"2025-0{1 + n % 9}-10")
        for n in range(60)
    ]

    def run_forecast(holdout_score: tuple) -> list[dict]:
        holdout_matches = [
            match(100 + n, n % 4, 4 + n % 3, holdout_score, "2026-01-01")
            for n in range(6)
        ]
        rows = list(map(stored, training_matches + holdout_matches))
        folder = write_tables(tmp_path / str(holdout_score[0]), raw_matches=rows)
        return records(query(spark, folder).select(*columns))

    forecast_with_home_wins = run_forecast((5, 0))
    assert forecast_with_home_wins
    assert_same_rows(forecast_with_home_wins, run_forecast((0, 5)))


def test_style_clusters_are_compact(spark, sample_folder):
    pdf = queries.cluster_team_styles(spark, sample_folder).toPandas()
    scaled = pdf[list(STYLE_FEATURES)] / pdf[list(STYLE_FEATURES)].std()
    centroids = scaled.groupby(pdf["style"]).mean()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert np.mean(squared_distances.argmin(axis=1) == pdf["style"]) >= 0.97
    total_sum_of_squares = ((scaled - scaled.mean()) ** 2).to_numpy().sum()
    assert squared_distances[pdf.index, pdf["style"]].sum() <= total_sum_of_squares / 2
