"""Team ratings for groups of matches that fit in memory and share no teams with other groups.

Each match has a `home` team, an `away` team and a `score`: 1 (home win), 0.5 (draw) or 0 (away win).
"""

import numpy as np
import pandas as pd

# Elo parameters: initial rating, K-factor (maximum change per match), home advantage, and the
# rating difference at which the stronger team's expected score is ten times its opponent's.
ELO_START = 1500.0
ELO_STAKE = 20
ELO_HOME_BONUS = 60
ELO_SCALE = 400

# Maximum absolute residual for the Colley solver. This also bounds the error of each rating.
COLLEY_TOLERANCE = 1e-10


def elo_delta(home_rating, away_rating, score):
    """Return the rating points transferred from away to home. Accepts arrays or Spark columns."""
    expected = 1 / (
        1 + 10 ** ((away_rating - home_rating - ELO_HOME_BONUS) / ELO_SCALE)
    )
    return ELO_STAKE * (score - expected)


def elo(matches: pd.DataFrame) -> pd.DataFrame:
    """Compute Elo ratings, using start-of-month ratings for all matches in a `month`."""
    team_indices, teams = pd.factorize(pd.concat([matches.home, matches.away]))
    home, away = np.split(team_indices, 2)
    score = matches.score.to_numpy()
    rating, peak = np.full((2, len(teams)), ELO_START)
    for _, month_rows in sorted(matches.groupby("month").indices.items()):
        with np.errstate(over="ignore"):
            delta = elo_delta(
                rating[home[month_rows]], rating[away[month_rows]], score[month_rows]
            )
        rating += np.bincount(home[month_rows], delta, len(teams))
        rating -= np.bincount(away[month_rows], delta, len(teams))
        np.maximum(peak, rating, out=peak)
    return pd.DataFrame(
        {
            "team_id": teams,
            "n_games": np.bincount(team_indices),
            "rating": rating,
            "peak_rating": peak,
        }
    )


def colley(matches: pd.DataFrame) -> pd.DataFrame:
    """Compute per-season Colley ratings, solving all seasons as one sparse linear system."""
    season_keys = ["competition_code", "season_id"]
    team_matches = matches.melt(season_keys, ["home", "away"], value_name="team_id")
    by_team = team_matches.groupby([*season_keys, "team_id"])
    teams = by_team.size().reset_index(name="n_games")
    team_indices = by_team.ngroup().to_numpy()
    opponent_indices = np.roll(team_indices, len(matches))
    scores = np.concatenate([matches.score, 1 - matches.score])
    won, lost = (
        np.bincount(team_indices[scores == score], minlength=len(teams))
        for score in (1, 0)
    )

    # Conjugate gradient with a Jacobi (diagonal) preconditioner, starting from equal ratings.
    diagonal = 2.0 + teams.n_games.to_numpy()
    rating = np.full(len(teams), 0.5)
    residual = (won - lost) / 2
    direction, rho = np.zeros(len(teams)), 1.0
    while np.abs(residual).max() > COLLEY_TOLERANCE:
        rho_prev = rho
        rho = np.sum(residual**2 / diagonal)
        direction = residual / diagonal + rho / rho_prev * direction
        matvec = diagonal * direction - np.bincount(
            team_indices, direction[opponent_indices]
        )
        step = rho / np.sum(direction * matvec)
        rating += step * direction
        residual -= step * matvec
    return teams.assign(won=won, lost=lost, rating=rating)
