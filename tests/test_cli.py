"""Test CLI commands and their exit codes."""

import pyarrow.parquet as pq
import pytest

from matchledger.cli import main
from tests.support.samples import (
    make_valid_league_responses,
    match,
    make_run_request,
    response,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `@name` to a path under `tmp_path`."""
    (tmp_path / "list.csv").write_text(
        "competition_code,competition_name\nAA,First\nB2,Second\n"
    )
    incomplete_response = response(
        4, [match(9, 1, 2, season=8)], "B2_matches_2025.json", "r2"
    )
    write_tables(tmp_path / "clean", api_responses=make_valid_league_responses())
    write_tables(
        tmp_path / "faulty",
        api_responses=[incomplete_response, response(5, [], run="r3")],
    )
    return lambda command, *extra_args: main(
        [*command.replace("@", f"{tmp_path}/").split(), *extra_args]
    )


def test_pipeline_runs_end_to_end(run, capsys):
    assert run("status --warehouse @w") == 1
    assert (
        run("cache --cache @c --responses @clean/api_responses.parquet --save-as @docs")
        == 0
    )
    assert (
        run("load --warehouse @w --competition-list @list.csv --documents @docs") == 0
    )
    assert run("build --warehouse @w --competition-list @list.csv --strict") == 0
    assert run("status --warehouse @w") == 0
    assert (
        run("sql --warehouse @w", "FROM fact_standings JOIN stg_teams USING (team_id)")
        == 0
    )
    assert "Team 2" in capsys.readouterr().out

    assert run("export --warehouse @w --export @out") == 0
    table_name, n_rows, path = capsys.readouterr().out.splitlines()[-1].split()
    assert (table_name, n_rows, pq.read_table(path).num_rows) == (
        "fact_standings",
        "4",
        4,
    )


def test_exit_code_reflects_scope_and_failures(run, tmp_path):
    load_command = "load --warehouse @w --competition-list @list.csv --responses @faulty/api_*.parquet"
    assert run(f"{load_command} --competitions aa zz") == 2
    assert not (tmp_path / "w").exists()
    assert (
        run(f"{load_command} --competitions aa b2 --endpoints matches --seasons 2025")
        == 0
    )
    assert run(f"{load_command} --seasons current") == 1
    assert run("build --warehouse @w --competition-list @list.csv --full") == 1
    assert run("check --warehouse @w") == 1
    assert run("sql --warehouse @w --output @rows", "FROM check_fixtures_complete") == 0
    assert set(pq.read_table(tmp_path / "rows")["competition_code"].to_pylist()) == {
        "B2"
    }


def test_replay_exits_nonzero_on_failed_run(run):
    path_args = "--warehouse @w --competition-list @list.csv"
    assert run(f"replay {path_args} --responses @faulty/api_responses.parquet") == 1


@pytest.mark.parametrize("option", ["--strict", "--full"])
def test_night_command_exits_nonzero_on_failed_run(run, option):
    path_args = "--warehouse @w --competition-list @list.csv --export @out"
    assert (
        run(f"night {path_args} --responses @faulty/api_responses.parquet {option}")
        == 1
    )


@pytest.mark.parametrize(
    ("codes", "exit_code"), [(["aa"], 0), (None, 1), (["aa", "zz"], 2)]
)
def test_fulfil_distinguishes_success_missing_files_and_unknown_codes(
    run, tmp_path, codes, exit_code
):
    write_tables(
        tmp_path / "asked", run_requests=[make_run_request("r1", codes, hours=-(10**5))]
    )
    path_args = "--warehouse @w --competition-list @list.csv --requests @asked/run_requests.parquet"
    assert (
        run(f"fulfil {path_args} --responses @clean/api_responses.parquet") == exit_code
    )


def test_streams_and_named_queries(run, capsys):
    assert run("follow tables --warehouse @live --landing @clean/api_*.parquet") == 0
    assert (
        run("sql --warehouse @live", "SELECT 'top ' || max(points) FROM live_tables")
        == 0
    )
    assert run("query validate_responses --tables @faulty") == 0
    stdout = capsys.readouterr().out
    assert "top 4" in stdout and "empty_list" in stdout
