"""Test builds, quality checks, exports and end-to-end nightly runs on a small, valid league."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from matchledger.quality.queries import check_overflows, quality_suite
from matchledger.schemas import (
    API_RESPONSES,
    COMPETITIONS,
    FACT_MATCHES,
    FACT_STANDINGS,
    FACT_TEAM_MATCHES,
    LOAD_RUNS,
    RAW_MATCHES,
)
from tests.support.samples import make_dataframe, match, stored, write_tables

RUN_DATE = date(2026, 12, 5)


@pytest.fixture
def listed(spark):
    rows = [
        {"competition_code": code, "competition_name": "A league"}
        for code in ("AA", "B2")
    ]
    return make_dataframe(spark, COMPETITIONS, rows)


@pytest.fixture
def export_folder(tmp_path) -> str:
    return str(tmp_path / "export")


def test_integer_overflows_are_reported(spark, tmp_path):
    overflow_matches = [
        match(match_id, score=(2**31 - 1, match_id - 1)) for match_id in (1, 2)
    ]
    folder = write_tables(tmp_path, raw_matches=list(map(stored, overflow_matches)))
    assert sorted(check_overflows(spark, folder).collect()) == [
        ("fact_matches", "2", "total_goals_ft"),
        ("fact_standings", "AA|7|1|1", "goal_difference"),
        ("fact_standings", "AA|7|1|1", "goals_for"),
        ("fact_standings", "AA|7|2|1", "goal_difference"),
        ("fact_standings", "AA|7|2|1", "goals_against"),
        ("team_form", "2|1", "form_goal_difference"),
        ("team_form", "2|2", "form_goal_difference"),
    ]
