"""Column-level expectations for each model. Unique keys are defined in `matchledger.schemas`."""

# Columns that must never be null, by model.
REQUIRED_COLUMNS = {
    "stg_matches": ("status", "stage"),
    "stg_standings": (
        "competition_code",
        "season_id",
        "team_id",
        "matchday",
        "standing_type",
        "is_total_standing",
    ),
    "dim_competitions": ("competition_code", "competition_name"),
    "dim_teams": ("team_id", "team_name"),
    "dim_seasons": ("season_id", "competition_code"),
    "dim_date": ("date_day",),
    "fact_matches": (
        "match_id",
        "competition_code",
        "season_id",
        "home_team_id",
        "away_team_id",
        "kickoff_date",
        "has_result",
    ),
    "fact_team_matches": (
        "match_id",
        "team_id",
        "opponent_team_id",
        "competition_code",
        "season_id",
        "kickoff_date",
        "is_home",
        "has_result",
    ),
    "fact_standings": (
        "competition_code",
        "season_id",
        "team_id",
        "matchday",
        "as_of_date",
    ),
}

# Known source values. Review any new value before adding it here.
ACCEPTED_VALUES = {
    "stg_matches": {
        "status": (
            "SCHEDULED",
            "TIMED",
            "IN_PLAY",
            "PAUSED",
            "FINISHED",
            "SUSPENDED",
            "POSTPONED",
            "CANCELLED",
            "AWARDED",
        ),
        "stage": ("REGULAR_SEASON",),
        "winner": ("HOME_TEAM", "AWAY_TEAM", "DRAW"),
        "duration": ("REGULAR", "EXTRA_TIME", "PENALTY_SHOOTOUT"),
    },
    "stg_standings": {"standing_type": ("TOTAL", "HOME", "AWAY")},
    "fact_team_matches": {"result": ("W", "D", "L")},
}

# Foreign keys by model, mapping each column to the mart it references.
FOREIGN_KEYS = {
    "dim_seasons": {"competition_code": "dim_competitions"},
    "fact_matches": {
        "competition_code": "dim_competitions",
        "season_id": "dim_seasons",
        "home_team_id": "dim_teams",
        "away_team_id": "dim_teams",
        "kickoff_date": "dim_date",
    },
    "fact_team_matches": {
        "match_id": "fact_matches",
        "competition_code": "dim_competitions",
        "season_id": "dim_seasons",
        "team_id": "dim_teams",
        "kickoff_date": "dim_date",
    },
    "fact_standings": {
        "competition_code": "dim_competitions",
        "season_id": "dim_seasons",
        "team_id": "dim_teams",
        "as_of_date": "dim_date",
    },
}

# Sums stored as int, mapped to their nullable operands. A null sum with no null operand overflowed.
SUM_CONSTRAINTS = {
    "fact_matches": {"total_goals_ft": ("home_score_ft", "away_score_ft")},
    "fact_team_matches": {"goal_difference": ("goals_for", "goals_against")},
    "fact_standings": dict.fromkeys(
        "played won drawn lost goals_for goals_against goal_difference points".split(),
        (),
    ),
    "team_form": {"form_goal_difference": ()},
}
