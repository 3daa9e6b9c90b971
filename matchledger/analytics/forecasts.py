"""Forecast outcomes, goals and points from point-in-time features.

A team's features are its goals scored and conceded per match over all prior months, across all
competitions. Models are trained on results before a cutoff and score matches on or after it.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchledger.functions.expressions import (
    named_columns,
    over,
    preceding_rows_window,
    total,
)
from matchledger.functions.rules import (
    MATCH_GOALS,
    MAX_MATCH_GOALS,
    WIN_POINTS,
    outcome,
)
from matchledger.models.facts import filter_decided_matches, unpivot_team_sides
from matchledger.schemas import TEAM_SEASON_KEY
from matchledger.sources.scratch import materialize

CUTOFF = date(2026, 1, 1)
# Weight of the prior, in matches. Features shrink towards a typical new team, whose strength the
# models learn, so a few lucky results do not inflate a team's estimated strength.
PRIOR_GAMES = 8
MIN_EXPECTED_GOALS = 0.1
_REGULARISATION = 1e-3

_HAS_VALID_RESULT = (
    "has_result AND home_score_ft >= 0 AND away_score_ft >= 0 "
    f"AND {MATCH_GOALS} <= {MAX_MATCH_GOALS}"
)
_STRENGTH_FEATURES = ("attack", "defence", "experience")
_OUTCOME_COLUMNS = {"H": "p_home", "D": "p_draw", "A": "p_away"}

_MATCH_FEATURES = [
    f"{side}_{name}" for side in ("home", "away") for name in _STRENGTH_FEATURES
]
_SIDE_FEATURES = [
    "double(is_home)",
    *(f"if(is_home, home_{name}, away_{name})" for name in _STRENGTH_FEATURES),
    *(f"if(is_home, away_{name}, home_{name})" for name in _STRENGTH_FEATURES),
]


def _with_team_strengths(league: DataFrame, is_known: str = "true") -> DataFrame:
    """Add both teams' start-of-month strength features, using results that satisfy `is_known`."""
    fixtures = league.selectExpr("*", "trunc(kickoff_date, 'MONTH') AS month")
    metrics = {"games": "1", "scored": "goals_for", "conceded": "goals_against"}
    is_eligible = f"{_HAS_VALID_RESULT} AND {is_known}"
    monthly_aggs = {
        name: total(f"if({is_eligible}, {sql}, 0)") for name, sql in metrics.items()
    }
    history_window = preceding_rows_window(["team_id"], "month")
    smoothed_features = {
        name: f"coalesce({metric} / (games + {PRIOR_GAMES}), 0)"
        for name, metric in zip(
            _STRENGTH_FEATURES, ("scored", "conceded", "games"), strict=True
        )
    }
    strengths = materialize(
        unpivot_team_sides(fixtures)
        .groupBy("team_id", "month")
        .agg(*named_columns(**monthly_aggs))
        .select(
            "team_id",
            "month",
            *over(history_window, **{name: f"sum({name})" for name in metrics}),
        )
        .select("team_id", "month", *named_columns(**smoothed_features))
    )
    for side in ("home", "away"):
        prefixed_cols = [
            f"{name} AS {side}_{name}" for name in ("team_id", *_STRENGTH_FEATURES)
        ]
        side_strengths = strengths.selectExpr("month", *prefixed_cols)
        fixtures = fixtures.join(side_strengths, [f"{side}_team_id", "month"])
    return materialize(fixtures)


def _to_feature_vector(features: Sequence[str]) -> Column:
    return array_to_vector(F.expr(f"array({', '.join(features)})")).alias("features")


def _build_training_data(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Build training data, adding one all-zero example for each of the labels 0, 1 and 2.

    As in Laplace smoothing, this avoids zero probabilities. It also allows fitting on empty input.
    """
    observed_df = df.select(
        _to_feature_vector(features), *named_columns(label=f"double({label})")
    )
    smoothing_df = df.sparkSession.range(0, 3, numPartitions=1)
    return observed_df.union(
        smoothing_df.select(
            _to_feature_vector(["0D"] * len(features)),
            *named_columns(label="double(id)"),
        )
    )


def _fit_side_model_sql(train_df: DataFrame, label: str) -> str:
    """Fit a linear regression of `label` on one row per match side and return it as SQL."""
    regression = LinearRegression(solver="normal", regParam=_REGULARISATION)
    model = regression.fit(
        _build_training_data(unpivot_team_sides(train_df), _SIDE_FEATURES, label)
    )
    terms = zip(model.coefficients, _SIDE_FEATURES, strict=True)
    return " + ".join(
        [f"{model.intercept}D", *(f"{weight}D * {sql}" for weight, sql in terms)]
    )


def predict_outcomes(league: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Predict home win, draw and away win probabilities with multinomial logistic regression."""
    outcome_expr = f"translate({outcome('home_score_ft', 'away_score_ft')}, 'WL', 'HA')"
    actual_expr = f"if(has_result, {outcome_expr}, NULL) AS actual"
    fixtures = _with_team_strengths(league).selectExpr("*", actual_expr)
    train_df = fixtures.where(f"kickoff_date < '{cutoff}' AND actual IS NOT NULL")
    label = f"instr('{''.join(_OUTCOME_COLUMNS)}', actual) - 1"
    regression = LogisticRegression(
        family="multinomial", regParam=_REGULARISATION, tol=1e-4
    )
    model = regression.fit(_build_training_data(train_df, _MATCH_FEATURES, label))

    forecast_df = fixtures.where(f"kickoff_date >= '{cutoff}'")
    probabilities = vector_to_array(F.col("probability"))
    return model.transform(
        forecast_df.select("match_id", "actual", _to_feature_vector(_MATCH_FEATURES))
    ).select(
        "match_id",
        *(
            probabilities[i].alias(name)
            for i, name in enumerate(_OUTCOME_COLUMNS.values())
        ),
        "actual",
    )


def predict_goals(league: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Predict each side's expected goals, including actual goals where the result is valid."""
    fixtures = _with_team_strengths(league)
    train_df = fixtures.where(f"kickoff_date < '{cutoff}' AND {_HAS_VALID_RESULT}")
    predicted_goals = _fit_side_model_sql(train_df, "goals_for")
    forecast_df = fixtures.where(f"kickoff_date >= '{cutoff}'")
    for side in ("home", "away"):
        forecast_df = forecast_df.withColumn(
            "is_home", F.lit(side == "home")
        ).selectExpr(
            "*",
            f"greatest({predicted_goals}, {MIN_EXPECTED_GOALS}D) AS expected_{side}",
            f"if({_HAS_VALID_RESULT}, {side}_score_ft, NULL) AS actual_{side}",
        )
    return forecast_df.select(
        "match_id", "expected_home", "expected_away", "actual_home", "actual_away"
    )


def project_points(league: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Return each team's projected and actual post-cutoff points for seasons spanning the cutoff.

    The projection uses future opponents and venues, but no results on or after the cutoff.
    """
    is_before_cutoff = f"kickoff_date < '{cutoff}'"
    decided_matches = _with_team_strengths(
        filter_decided_matches(league), is_known=is_before_cutoff
    )
    predicted_points = _fit_side_model_sql(
        decided_matches.where(is_before_cutoff), "coalesce(points, 0)"
    )
    clamped_points = f"least(greatest({predicted_points}, 0), {WIN_POINTS})"
    return (
        unpivot_team_sides(decided_matches)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            *named_columns(
                n_before=f"count_if({is_before_cutoff})",
                points_before=total(f"if({is_before_cutoff}, points, 0)"),
                n_after=f"count_if(NOT {is_before_cutoff})",
                points_after=total(f"if({is_before_cutoff}, 0, points)"),
                projected_points=f"sum(if({is_before_cutoff}, 0, {clamped_points}))",
            )
        )
        .where("n_before > 0 AND n_after > 0")
    )
