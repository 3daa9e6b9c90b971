"""Tests for league standings, using seasons small enough to verify by hand."""

from datetime import date

import pytest

from matchledger.models import standings
from matchledger.models.facts import with_result
from matchledger.models.inputs import read_standings, read_standings_input
from matchledger.models.staging import build_stg_matches
from matchledger.schemas import RAW_MATCHES
from tests.support.samples import make_dataframe, match, stored

MATCHDAY_1 = [
    match(1, 1, 2, (2, 0), "2026-08-01"),
    match(2, 3, 4, (1, 1), "2026-08-01"),
    match(3, 5, 6, (0, 0), "2026-08-02"),
]
MATCHDAY_2 = [
    match(4, 2, 3, (1, 0), "2026-08-08", 2),
    match(5, 4, 5, (0, 3), "2026-08-09", 2),
]
MATCHDAY_3 = [
    match(7, 1, 3, (0, 0), "2026-08-15", 3),
    match(8, 2, 5, (0, 1), "2026-08-15", 3),
]


@pytest.fixture
def tables(spark):
    """Return a function mapping matches to {matchday: (date, {team: (played, points, position)})}."""

    def compute_standings(matches: list[dict]) -> dict:
        matches_df = with_result(
            build_stg_matches(
                make_dataframe(spark, RAW_MATCHES, list(map(stored, matches)))
            )
        )
        by_matchday = {}
        for row in standings.build_standings_fact(
            standings.select_standings_input(matches_df)
        ).collect():
            _, by_team = by_matchday.setdefault(row.matchday, (row.as_of_date, {}))
            by_team[row.team_id] = (row.played, row.points, row.position)
        return by_matchday

    return compute_standings


def test_tied_teams_share_position_and_goals_scored_break_ties(tables):
    expected = {
        1: (1, 3, 1),
        3: (1, 1, 2),
        4: (1, 1, 2),
        5: (1, 1, 4),
        6: (1, 1, 4),
        2: (1, 0, 6),
    }
    assert tables(MATCHDAY_1) == {1: (date(2026, 8, 2), expected)}


def test_postponed_match_does_not_change_past_standings(tables):
    pending = tables(
        [*MATCHDAY_1, *MATCHDAY_2, match(6, 6, 1, None, "2026-08-08", 2), *MATCHDAY_3]
    )
    played = tables(
        [*MATCHDAY_1, *MATCHDAY_2, match(6, 6, 1, (0, 4), "2026-09-02", 2), *MATCHDAY_3]
    )
    assert (played[1], played[2]) == (pending[1], pending[2])
    assert (pending[3][0], pending[3][1][1]) == (date(2026, 8, 15), (2, 4, 2))
    assert (played[3][0], played[3][1][1]) == (date(2026, 9, 2), (3, 7, 1))


def test_postponed_matchday_carries_forward_previous_standings(tables):
    by_matchday = tables(
        [*MATCHDAY_1, match(4, 2, 3, None, "2026-08-08", 2), *MATCHDAY_3]
    )
    assert by_matchday[2] == by_matchday[1]


def test_postponed_first_matchday_has_zero_totals(tables):
    by_matchday = tables([match(1, 2, 5, None, "2026-08-01"), *MATCHDAY_2])
    assert by_matchday[1] == (date(2026, 8, 7), dict.fromkeys([2, 3, 4, 5], (0, 0, 1)))


def test_early_match_counts_without_creating_standings_for_its_matchday(tables):
    matchday_9 = [
        match(20, 2, 4, (5, 0), "2026-08-05", 9),
        match(21, 1, 3, None, "2026-10-01", 9),
    ]
    by_matchday = tables(MATCHDAY_1 + matchday_9)
    assert list(by_matchday) == [1]
    assert (by_matchday[1][0], by_matchday[1][1][2]) == (date(2026, 8, 5), (2, 3, 1))


def test_standings_include_awarded_and_exclude_in_play_matches(tables):
    extra_matches = [
        match(4, 7, 8, (0, 2), status="AWARDED"),
        match(5, 9, 1, (4, 0), status="IN_PLAY"),
    ]
    _, by_team = tables(MATCHDAY_1 + extra_matches)[1]
    assert (by_team[1], by_team[8]) == ((1, 3, 1), (1, 3, 1))
    assert 9 not in by_team
