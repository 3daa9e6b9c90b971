"""Test warehouse state after loads, including failed, interrupted and repeated runs."""

import pytest
from matchledger.plans import replaying
from matchledger.schemas import (
    API_RESPONSES,
    COMPETITIONS,
    LOAD_RUNS,
    RAW_MATCHES,
    RAW_TEAMS,
    RUN_REQUESTS,
)
from matchledger.sources.warehouse import Warehouse
from tests.support.faults import SimulatedCrash, crash_at_commit
from tests.support.samples import (
    make_dataframe,
    match,
    response,
    stored,
)

FIXTURES = [match(match_id) for match_id in range(10)]


@pytest.fixture
def fetched(spark):
    return lambda *rows: make_dataframe(spark, API_RESPONSES, list(rows))


@pytest.fixture
def stocked(spark, warehouse) -> Warehouse:
    warehouse.write(
        RAW_MATCHES, make_dataframe(spark, RAW_MATCHES, list(map(stored, FIXTURES)))
    )
    warehouse.commit()
    return warehouse


def read_load_timestamps(warehouse: Warehouse) -> dict:
    committed = Warehouse(warehouse.spark, warehouse.root)
    return dict(committed.read(RAW_MATCHES).select("match_id", "_loaded_at").collect())


def test_interrupted_replay_resumes_from_first_uncommitted_night(
    spark, stocked, fetched
):
    # Each nightly batch deletes four matches; combined, they would exceed the delete limit.
    responses_df = fetched(
        response(2, FIXTURES[8:], run="r2", hours=24),
        response(3, [{"id": 1}], "AA_teams.json", run="r2", hours=24),
        response(1, FIXTURES[4:]),
    )
    with crash_at_commit(2), pytest.raises(SimulatedCrash):
        replaying.replay_backlog(stocked, responses_df)
    assert sorted(read_load_timestamps(stocked)) == [4, 5, 6, 7, 8, 9]

    resumed = Warehouse(spark, stocked.root)
    assert replaying.replay_backlog(resumed, responses_df)
    assert sorted(read_load_timestamps(resumed)) == [8, 9]
    replay_log_df = resumed.read(replaying.REPLAYED_NIGHTS).orderBy("night")
    assert replay_log_df.select("n_deleted", "n_matches").collect() == [(4, 6), (4, 2)]
    assert resumed.marks["replayed_nights"] == ["2026-12-05", "2026-12-06"]
    assert (resumed.read(RAW_TEAMS).count(), resumed.read(LOAD_RUNS).count()) == (1, 2)
