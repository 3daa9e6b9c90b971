"""Cluster team seasons into playing styles by goals scored, goals conceded and draw rate."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchledger.functions.expressions import named_columns
from matchledger.models.facts import filter_scored_matches, unpivot_team_sides
from matchledger.schemas import TEAM_SEASON_KEY
from matchledger.sources.scratch import materialize

N_STYLES = 5
# Minimum sample size for a reliable estimate of a team's style.
MIN_GAMES = 10

STYLE_FEATURES = {
    "goals_for_per_game": "avg(goals_for)",
    "goals_against_per_game": "avg(goals_against)",
    "draw_share": "avg(int(result = 'D'))",
}


def compute_team_styles(
    league: DataFrame, n_styles: int = N_STYLES, seed: int = 1
) -> DataFrame:
    """Compute team-season features and assign a `style` by k-means after unit-variance scaling."""
    features_df = materialize(
        unpivot_team_sides(filter_scored_matches(league))
        .groupBy(*TEAM_SEASON_KEY)
        .agg(*named_columns(n_games="count(*)", **STYLE_FEATURES))
        .where(f"n_games >= {MIN_GAMES}")
    )
    if features_df.isEmpty():
        return features_df.withColumn("style", F.lit(0))
    stages = [
        VectorAssembler(inputCols=list(STYLE_FEATURES), outputCol="traits"),
        StandardScaler(inputCol="traits", outputCol="features"),
        KMeans(k=n_styles, predictionCol="style", maxIter=50, tol=0.01, seed=seed),
    ]
    return (
        Pipeline(stages=stages)
        .fit(features_df)
        .transform(features_df)
        .drop("traits", "features")
    )
