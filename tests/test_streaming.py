"""Streams reach the same final state regardless of batch boundaries, late data or restarts."""

from datetime import timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from matchledger.schemas import API_RESPONSES, LOAD_RUNS, RAW_MATCHES, Table
from matchledger.sources.warehouse import Warehouse
from matchledger.streaming import corrections, health, landing, live
from matchledger.streaming.runner import merge_batches, read_stream
from tests.support.comparing import assert_same_rows
from tests.support.faults import crash_at_commit
from tests.support.plans import unreadable_bucket
from tests.support.samples import (
    FIRST_RUN_AT,
    make_arrow_table,
    make_dataframe,
    make_run_log_entry,
    match,
    response,
    stored,
)


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that writes rows to a new landing file and streams its directory."""
    landing_dir = tmp_path / "landing"
    file_ids = count()
    landing_dir.mkdir()

    def write_and_stream(*rows: dict, table: Table = API_RESPONSES):
        if rows:
            pq.write_table(
                make_arrow_table(table, list(rows)),
                landing_dir / f"{next(file_ids)}.parquet",
            )
        return read_stream(spark, str(landing_dir), table)

    return write_and_stream


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "live")


def test_landing_deduplicates_responses(spark, arrive, root):
    first = response(1, [match(1), match(1)], hours=900)
    second = response(2, [match(2)])
    for rows in ([first, first], [], [second, first, response(3, [])]):
        landing.land_responses(arrive(*rows), root)
    landed_df = landing.read_landed(spark, root).select(
        "response_id", "entry_index", "entity_id"
    )
    assert sorted(landed_df.collect()) == [(1, 0, 1), (1, 1, 1), (2, 0, 2)]


@pytest.mark.parametrize("just_after", [False, True])
def test_live_standings_are_correct_after_crash_and_late_response(
    spark, arrive, root, just_after
):
    matches = [match(1, 1, 2, (1, 0)), match(2, 3, 4, (1, 0), season=8)]
    raw_df = make_dataframe(spark, RAW_MATCHES, list(map(stored, matches)))

    def run_stream(*rows: dict) -> list:
        live.run_matches_stream(arrive(*rows), root, raw_df, with_tables=True)
        standings_df = Warehouse(spark, root).read(live.LIVE_TABLES)
        return sorted(
            standings_df.select("season_id", "team_id", "played", "points").collect()
        )

    assert run_stream() == [(7, 1, 1, 3), (7, 2, 1, 0), (8, 3, 1, 3), (8, 4, 1, 0)]
    # Correct the score of match 1 and move match 2 to season 7, leaving season 8 empty.
    newer_response = response(
        2, [match(1, 1, 2, (1, 1)), match(2, 3, 4, (1, 0))], hours=9
    )
    with crash_at_commit(1, just_after), pytest.raises(StreamingQueryException):
        run_stream(newer_response)
    assert run_stream(response(1, matches)) == [
        (7, 1, 1, 1),
        (7, 2, 1, 1),
        (7, 3, 1, 3),
        (7, 4, 1, 0),
    ]


def test_batch_reads_only_buckets_containing_its_matches(spark, arrive, root):
    matches = {"AA": match(1, score=(1, 0)), "B2": match(2, score=(1, 0), season=8)}
    raw_df = make_dataframe(
        spark, RAW_MATCHES, [stored(payload, code) for code, payload in matches.items()]
    )

    def run_streams(*rows: dict) -> Warehouse:
        live.run_matches_stream(arrive(*rows), root, raw_df, with_tables=True)
        corrections.run_corrections_stream(arrive(), root, raw_df)
        return Warehouse(spark, root)

    state_tables = (
        live.LIVE_MATCHES,
        live.LIVE_TABLES,
        corrections.RESULT_OBSERVATIONS,
    )
    with unreadable_bucket(run_streams(), "B2", *state_tables):
        run_streams(response(1, [match(1, score=(0, 1))]))
    # A match that changes competition must still be found in its previous bucket.
    warehouse = run_streams(response(2, [match(2, score=(0, 2))], hours=1))
    standings_df = warehouse.read(live.LIVE_TABLES).select(
        "competition_code", "team_id", "points"
    )
    assert sorted(standings_df.collect()) == [("AA", 1, 0), ("AA", 2, 6)]
    assert warehouse.read(corrections.RESULT_CORRECTIONS).count() == 2


def test_batch_committed_before_crash_is_not_merged_again(spark, arrive, root):
    def append_batch(warehouse: Warehouse, batch_df) -> None:
        warehouse.append(API_RESPONSES, batch_df)

    with crash_at_commit(1, just_after=True), pytest.raises(StreamingQueryException):
        merge_batches(arrive(response(1, [])), root, "kept", append_batch)
    merge_batches(arrive(response(2, [])), root, "kept", append_batch)
    warehouse = Warehouse(spark, root)
    assert sorted(
        row.response_id for row in warehouse.read(API_RESPONSES).collect()
    ) == [1, 2]
    assert None not in warehouse.marks["kept"]


def test_corrections_are_recomputed_for_out_of_order_responses(spark, arrive, root):
    raw_df = make_dataframe(spark, RAW_MATCHES, [stored(match(1, score=(1, 0)))])

    def run_stream(response_id: int, home_score: int) -> list:
        api_response = response(
            response_id, [match(1, score=(home_score, 0))], hours=response_id
        )
        corrections.run_corrections_stream(arrive(api_response), root, raw_df)
        corrections_df = Warehouse(spark, root).read(corrections.RESULT_CORRECTIONS)
        return sorted(
            corrections_df.select(
                "response_id", "old_home_score", "new_home_score"
            ).collect()
        )

    assert run_stream(3, home_score=2) == [(3, 1, 2)]
    assert run_stream(1, home_score=2) == [(1, 1, 2)]
    assert run_stream(2, home_score=1) == [(1, 1, 2), (2, 2, 1), (3, 1, 2)]
    assert run_stream(2, home_score=1) == [(1, 1, 2), (2, 2, 1), (3, 1, 2)]


@pytest.mark.parametrize("just_after", [False, True])
def test_run_health_includes_late_runs_without_double_counting(
    spark, arrive, root, just_after
):
    runs = [
        make_run_log_entry("a", FIRST_RUN_AT, "failed"),
        make_run_log_entry("b", FIRST_RUN_AT + timedelta(days=90)),
        make_run_log_entry("c", FIRST_RUN_AT - timedelta(hours=7)),
    ]
    with crash_at_commit(1, just_after), pytest.raises(StreamingQueryException):
        health.run_health_stream(arrive(*runs[:2], table=LOAD_RUNS), root)
    health.run_health_stream(arrive(runs[2], table=LOAD_RUNS), root)
    expected_df = health.aggregate_health_by_window(
        make_dataframe(spark, LOAD_RUNS, runs)
    )
    assert_same_rows(Warehouse(spark, root).read(health.RUN_HEALTH), expected_df)
