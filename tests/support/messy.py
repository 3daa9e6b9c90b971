"""Generate small input tables with a high rate of invalid values and ties.

All data is synthetic, and many strings are deliberately malformed.
"""

import copy
import json
from datetime import date, timedelta
from random import Random

from tests.support.samples import (
    FIRST_RUN_AT,
    STORED_AT,
    make_run_log_entry,
    match,
    make_run_request,
    response,
    stored,
)

COMPETITION_CODES = ("AA", "007", "B2", "GONE")
_BAD_VALUES = (
    None,
    "",
    "n/a",
    " 2",
    "+2",
    "2 ",
    "02",
    "3",
    -1,
    1.5,
    40,
    True,
    [],
    {"x": 1},
)
_ALTERNATIVE_VALUES = {
    "status": (
        "AWARDED",
        "CANCELLED",
        "IN_PLAY",
        "finished",
        "2026-09-13 14:00:00Z",
        None,
    ),
    "stage": ("PLAYOFFS", None),
    "utcDate": ("TBC", "2026-02-30T10:00:00Z", "2026-03-29T02:30:00Z", None),
    "matchday": (*_BAD_VALUES, 0, 2**31),
    "season": (None, 5, [], {}),
    "season.id": (None, "x", "101"),
    "season.startDate": ("2025-07-01", "2025", None),
    "season.endDate": ("2026-12-31", "soon"),
    "homeTeam": (None, "unknown"),
    "homeTeam.id": (None, "1", 999),
    "awayTeam.id": (None, 1, 2**63),
    "score.winner": ("DRAW", "HOME", None),
    "score.duration": ("EXTRA_TIME", "SHORTENED", None),
    "score.fullTime.home": _BAD_VALUES,
    "score.fullTime.away": _BAD_VALUES,
    "score.halfTime.home": _BAD_VALUES,
    "note": ("café ⚽ \U0001f945", {"a": {"b": {"c": [1]}}, "lastUpdated": 1}, None),
}


def _corrupt_field(rng: Random, payload: dict) -> dict:
    """Return a copy of the payload with one random field replaced or removed."""
    path = rng.choice(list(_ALTERNATIVE_VALUES))
    *parents, key = path.split(".")
    node = payload = copy.deepcopy(payload)
    for parent in parents:
        node = node[parent] if isinstance(node.get(parent), dict) else {}
    node[key] = copy.deepcopy(rng.choice(_ALTERNATIVE_VALUES[path]))
    if rng.random() < 0.1:
        del node[key]
    return payload


def _corrupt_json(rng: Random, text: str) -> str:
    return rng.choice(
        [text[:-9], f"{text} x", f"{text},{text}", f"[{text}]", "", "null", "7"]
    )


def _generate_season_matches(rng: Random, season: int) -> list[dict]:
    """Generate a season's matches. Team 1 plays in every season, often several times a day."""
    teams = [1, 1, *rng.sample(range(2, 16), 5)]
    start = date(2025, 3, 1) + timedelta(days=140 * (season % 10))
    matches = []
    for index in range(rng.randrange(20, 130)):
        matchday = rng.randint(1, 9)
        day = start + timedelta(
            days=7 * matchday + rng.choice([0, 0, 1, 3, 4, -12, 40])
        )
        is_played = rng.random() < (0.4 if (matchday + season) % 4 == 0 else 0.93)
        score = (rng.randrange(4), rng.randrange(3)) if is_played else None
        game = match(
            1000 * season + index, *rng.sample(teams, 2), score, day, matchday, season
        )
        game["score"]["halfTime"] = {"home": rng.randrange(2), "away": rng.randrange(2)}
        matches.append(_corrupt_field(rng, game) if rng.random() < 0.3 else game)
    return matches


def _generate_team(rng: Random, team_id: int) -> dict:
    return {
        "id": team_id,
        "name": rng.choice([f"Team {team_id}"] * 6 + [' Étoile "B" ', None]),
        "venue": rng.choice(["Park"] * 6 + [None]),
        "founded": ["1901", "long ago", 1899, None][team_id % 4],
        "area": {"name": "Nowhere"},
        "lastUpdated": str(rng.random()),
    }


def _generate_standings_row(rng: Random, team_id: object) -> dict:
    metrics = ("position", "playedGames", "won", "draw", "lost", "points", "goalsFor")
    row = dict.fromkeys([*metrics, "goalsAgainst", "goalDifference"], 0)
    if rng.random() < 0.4:
        row[rng.choice(metrics)] = rng.choice(_BAD_VALUES)
    return row | {"team": {"id": team_id, "name": "A"}, "form": ""}


def _generate_matches_payload(
    rng: Random, season_matches: list[dict], all_matches: list[dict]
) -> dict:
    matches = copy.deepcopy(season_matches)
    for _ in range(rng.choice([0, 0, 1, 2, 3, 7])):
        matches.pop(rng.randrange(len(matches)))
    for _ in range(rng.randrange(3)):
        matches.append(dict(rng.choice(season_matches), id=rng.randrange(20)))
    duplicates = rng.sample(season_matches, 2)
    moved = rng.sample(all_matches, rng.random() < 0.1)
    matches += copy.deepcopy(duplicates + moved)
    for game in rng.sample(matches, len(matches) // 2):
        game["lastUpdated"] = "2026-12-05T00:00:00Z"
    for game in rng.sample(matches, len(matches) // 3):
        if isinstance(game.get("season"), dict):
            game["season"]["currentMatchday"] = 9
    matches = [
        _corrupt_field(rng, game) if rng.random() < 0.08 else game for game in matches
    ]
    count = rng.choice([len(matches)] * 20 + [str(len(matches)), None, "many", 3])
    return {"resultSet": {"count": count}, "matches": matches}


def _generate_standings_payload(rng: Random, season: int) -> dict:
    entries = [
        {
            "type": rng.choice(["TOTAL", "TOTAL", "HOME", "total", None]),
            "stage": "REGULAR_SEASON",
            "group": rng.choice([None, None, "G"]),
            "table": [
                _generate_standings_row(rng, team_id)
                for team_id in rng.choices([1, 2, 3, "4", None], k=4)
            ],
        }
        for _ in range(rng.randrange(4))
    ]
    entries += rng.sample(
        [None, 3, {"type": "AWAY"}, {"type": "AWAY", "table": [None, 1]}], 1
    )
    season_id = rng.choice([season] * 20 + [0, None])
    matchday = rng.choice([None, 8])
    return {
        "season": {"id": season_id, "currentMatchday": matchday},
        "standings": entries,
    }


def _generate_responses(
    rng: Random, seasons: dict[tuple[str, int], list[dict]]
) -> list[dict]:
    all_matches = [game for games in seasons.values() for game in games]
    rows = []
    for response_id in range(130):
        (code, season), run = rng.choice(list(seasons)[:-2]), rng.randrange(60)
        teams = [
            _generate_team(rng, team_id) for team_id in rng.choices(range(1, 20), k=5)
        ]
        resource, body = rng.choice(
            [
                (
                    "matches",
                    _generate_matches_payload(rng, seasons[code, season], all_matches),
                ),
                ("teams", {"count": 5, "teams": teams}),
                ("standings", _generate_standings_payload(rng, season)),
            ]
        )
        if rng.random() < 0.07:
            body = {
                resource: rng.choice(
                    [[], None, {}, [{"id": 1}, 2], [{"id": "x"}], [None]]
                )
            }
        text = json.dumps(body, ensure_ascii=False, indent=rng.choice([None, 1]))
        text = _corrupt_json(rng, text) if rng.random() < 0.04 else text
        suffix = rng.choice(
            [".json"] * 12 + ["_2025.json"] * 5 + ["_25.json", ".json\n"]
        )
        file_name = f"{rng.choice([code] * 9 + ['NEW'])}_{resource}{suffix}"
        status = rng.choice([200] * 40 + [404, 404, 500])
        hours = 6 * (run % 11) + rng.choice([0] * 9 + [24])
        text = None if status == 404 else text
        rows.append(response(response_id, text, file_name, f"r{run}", hours, status))
    return rows + rng.sample(rows, 15)


def _generate_late_responses(
    rng: Random, seasons: dict[tuple[str, int], list[dict]]
) -> list[dict]:
    """Generate late runs dated before, among and after the initial runs, reusing some run IDs."""
    rows = []
    for row in _generate_responses(rng, seasons):
        run = int(row["run_id"][1:])
        started_at = row["run_started_at"] + timedelta(hours=[0, 3, -130, 30][run % 4])
        rows.append(
            row
            | {
                "run_id": f"{'r' if run < 8 else 'late'}{run}",
                "run_started_at": started_at,
            }
        )
    return rows


def _generate_run_log(rng: Random) -> list[dict]:
    failure_lines = [
        "AA/teams: a: b ",
        "AA/teams: ",
        "B2/matches: late\r",
        "aa/teams: x",
        "AA/teams:x",
        "",
    ]
    return [
        make_run_log_entry(
            f"old{index}",
            FIRST_RUN_AT
            - timedelta(days=rng.choice([1, 2, 7, 8, 12]))
            - timedelta(minutes=rng.choice([0, 9, 10, 120])),
            rng.choice(["success", "failed", "Success"]),
            failures=rng.choice([None, "\n".join(rng.choices(failure_lines, k=3))]),
        )
        for index in range(30)
    ]


def _generate_requests(rng: Random) -> list[dict]:
    codes = [None, [], [None], ["aa", "AA", None], ["b2", "007"], [" AA", "zz", "B2"]]
    endpoints = [
        None,
        [],
        [None],
        ["teams", "teams", "Matches"],
        ["matches", "standings"],
    ]
    return [
        {
            "run_id": f"r{run}",
            "started_at": FIRST_RUN_AT,
            "season_year": rng.choice([None, None, 2025, 25]),
            "is_refresh": True,
            "competition_args": rng.choice(codes),
            "endpoint_args": rng.choice(endpoints),
        }
        for run in range(64)
    ]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    season_keys = [
        (code, 100 * index + year)
        for index, code in enumerate(COMPETITION_CODES, 1)
        for year in (1, 2, 3)
    ]
    seasons = {key: _generate_season_matches(rng, key[1]) for key in season_keys}
    load_timestamps = [STORED_AT, STORED_AT - timedelta(days=400, seconds=30), None]
    raw_tables = {
        "raw_matches": [
            stored(game, code, loaded_at=rng.choice(load_timestamps))
            for (code, _), games in seasons.items()
            for game in games
        ],
        "raw_teams": [
            stored(_generate_team(rng, n), COMPETITION_CODES[n % 3], "team_id")
            for n in range(1, 14)
        ],
        "raw_standings": [
            {
                "competition_code": code,
                "season_id": season,
                "team_id": team_id,
                "matchday": matchday,
            }
            | {
                "standing_type": standing_type,
                "stage": "REGULAR_SEASON",
                "_loaded_at": STORED_AT,
            }
            | {"payload": json.dumps(_generate_standings_row(rng, team_id))}
            for code, season in [*season_keys[1:], ("AA", 5)]
            for team_id in (1, 2, 3)
            for matchday, standing_type in rng.sample(
                [(0, "TOTAL"), (8, "TOTAL"), (9, "total")], 2
            )
        ],
    }
    for rows in raw_tables.values():
        for row in rng.sample(rows, 1 + len(rows) // 60):
            row["payload"] = _corrupt_json(rng, row["payload"])
    competition_names = {
        "AA": ' A, "the" first\nleague ',
        "007": "",
        "B2": None,
        "IDLE": "#Łódź \\",
    }
    tables = raw_tables | {
        "competitions": [
            {"competition_code": c, "competition_name": n}
            for c, n in competition_names.items()
        ],
        "api_responses": _generate_responses(rng, seasons),
        "load_runs": _generate_run_log(rng),
        "run_requests": _generate_requests(rng),
        "late_responses": _generate_late_responses(rng, seasons),
    }
    # Each late run requests only one of its files, so that some requests are fully satisfied.
    requested_files = {
        row["run_id"]: row["file_name"] for row in tables["late_responses"]
    }
    for run_id, file_name in requested_files.items():
        code, resource, *year = file_name.strip().removesuffix(".json").split("_")
        if run_id.startswith("late"):
            season = {"season_year": int(*year) if year else None}
            tables["run_requests"].append(
                make_run_request(run_id, [code], resource) | season
            )
    return tables
