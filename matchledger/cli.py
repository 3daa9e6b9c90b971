"""Run the warehouse's jobs from the command line or through spark-submit.

The exit code is 0 for success, 1 if a run or a data check failed, and 2 for wrong arguments.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from matchledger.functions.file_names import RESOURCE_NAMES
from matchledger.ingest.guard import MAX_DELETES
from matchledger.ingest.scope import UnknownCompetition, in_scope
from matchledger.plans import (
    building,
    caching,
    exporting,
    loading,
    nightly,
    replaying,
    requesting,
    staging,
)
from matchledger.quality.suite import run_suite
from matchledger.reports import operations
from matchledger.schemas import API_RESPONSES, LOAD_RUNS, RAW_MATCHES, RUN_REQUESTS
from matchledger.session import get_spark_session
from matchledger.sources.documents import (
    new_run_id,
    read_documents,
    utc_now,
    write_documents,
)
from matchledger.sources.tables import read_competition_list
from matchledger.sources.warehouse import Warehouse
from matchledger.streaming import corrections, health, landing, live
from matchledger.streaming.runner import read_stream

log = logging.getLogger("matchledger")

_QUERY_PACKAGES = (
    "analytics",
    "ingest",
    "models",
    "plans",
    "quality",
    "reports",
    "streaming",
)

# The paths that several commands take.
_PATH_ARG_HELP = {
    "warehouse": "the warehouse's folder",
    "responses": "Parquet files of fetched responses",
    "requests": "Parquet files with the arguments of runs, which tell what files each must bring",
    "competition-list": "the CSV list of competitions in scope",
    "documents": "a folder of files named CODE_RESOURCE[_YEAR].json",
    "export": "the folder that takes the exported marts",
    "cache": "the response cache's folder, which should lie apart from the warehouse",
    "landing": "the folder in which new Parquet files arrive",
    "tables": "a folder of input tables named NAME.parquet",
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of each package's `queries` module, by name."""
    modules = [
        import_module(f"matchledger.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _read_responses(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(API_RESPONSES.ddl).parquet(path)


def _read_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RUN_REQUESTS.ddl).parquet(path)


def _get_refresh_mode(args: argparse.Namespace) -> building.Refresh:
    return building.Refresh.FULL if args.full else building.Refresh.CHANGES


def load(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load fetched responses or a folder of documents into the raw tables."""
    if args.documents:
        responses = read_documents(spark, args.documents, new_run_id())
    else:
        responses = _read_responses(spark, args.responses)
    listed = read_competition_list(spark, args.competition_list)
    responses = in_scope(
        responses, listed, args.competitions, args.endpoints, args.seasons
    )
    warehouse = Warehouse(spark, args.warehouse)
    report = loading.load_runs(
        warehouse, responses, args.max_deletes, not args.documents
    )
    warehouse.commit()
    return not report.n_failed_runs


def fulfil(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load the requested runs whose files have all landed, and fail those that are overdue."""
    warehouse = Warehouse(spark, args.warehouse)
    report = requesting.load_requests(
        warehouse,
        _read_requests(spark, args.requests),
        read_competition_list(spark, args.competition_list),
        [_read_responses(spark, path) for path in args.responses],
        waiting_since=utc_now() - timedelta(hours=args.wait_hours),
        max_deletes=args.max_deletes,
    )
    warehouse.commit()
    report.load.files.where("message IS NOT NULL").select("run_id", "message").show(
        truncate=False
    )
    if report.n_refused:
        report.refused.show(truncate=False)
        raise UnknownCompetition(
            f"{report.n_refused} requests were refused for unknown codes"
        )
    return not report.load.n_failed_runs


def replay(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load a backlog of responses night by night, going on where an earlier try stopped."""
    listed = read_competition_list(spark, args.competition_list)
    responses = in_scope(_read_responses(spark, args.responses), listed)
    return replaying.replay_backlog(Warehouse(spark, args.warehouse), responses)


def cache(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Keep the newest valid document of each file name."""
    store = Warehouse(spark, args.cache)
    caching.update_cache(store, _read_responses(spark, args.responses))
    store.commit()
    if args.save_as:
        write_documents(store.read(caching.CACHED_DOCUMENTS), args.save_as)
    return True


def restore(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Rebuild the raw tables from cached documents."""
    warehouse = Warehouse(spark, args.warehouse)
    report = caching.restore_raw_tables(warehouse, args.documents)
    warehouse.commit()
    return not report.n_failed_runs


def build(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Build and check the marts."""
    warehouse = Warehouse(spark, args.warehouse)
    checks = building.build_warehouse(
        warehouse, args.competition_list, _get_refresh_mode(args)
    )
    if checks.passed or not args.strict:
        warehouse.commit()
    return checks.passed


def check(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run the data checks and store their offending rows."""
    warehouse = Warehouse(spark, args.warehouse)
    checks = run_suite(warehouse, staging.read_stored_models(warehouse))
    warehouse.commit()
    checks.summary(spark).show(truncate=False)
    return checks.passed


def export(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Export the marts as Parquet and print each one's rows and path."""
    for name, mart in exporting.export_marts(
        Warehouse(spark, args.warehouse), args.export
    ).items():
        print(name, mart.n_rows, mart.path)
    return True


def night(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Restore, load, build, check, export and save, unless the night has succeeded already."""
    listed = read_competition_list(spark, args.competition_list)
    report = nightly.run_night(
        Warehouse(spark, args.warehouse),
        args.night,
        in_scope(_read_responses(spark, args.responses), listed),
        listed,
        args.export,
        args.restore_from,
        args.strict,
        _get_refresh_mode(args),
        _read_requests(spark, args.requests) if args.requests else None,
    )
    return report is None or report.succeeded


def status(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Show the latest runs and how fresh the data is; fails if it is too old."""
    runs = Warehouse(spark, args.warehouse).read(LOAD_RUNS)
    operations.last_runs(runs).show()
    freshness = operations.freshness_at(runs, utc_now()).first()
    print(f"last success: {freshness.last_success_at} ({freshness.state})")
    return freshness.state != "error"


def follow(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a streaming job over a landing folder."""
    stream = read_stream(
        spark, args.landing, LOAD_RUNS if args.job == "health" else API_RESPONSES
    )
    stored = Warehouse(spark, args.start_from or args.warehouse).read(RAW_MATCHES)
    match args.job:
        case "land":
            landing.land_responses(stream, args.warehouse, args.every)
        case "matches" | "tables":
            live.run_matches_stream(
                stream, args.warehouse, stored, args.every, args.job == "tables"
            )
        case "corrections":
            corrections.run_corrections_stream(
                stream, args.warehouse, stored, args.every
            )
        case "health":
            health.run_health_stream(stream, args.warehouse, args.every)
    return True


def _output_result(rows: DataFrame, output: str | None) -> bool:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(truncate=False)
    return True


def sql(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run Spark SQL over the warehouse's tables and typed views."""
    staging.register_views(Warehouse(spark, args.warehouse))
    return _output_result(spark.sql(args.statement), args.output)


def query(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a named query over a folder of input tables."""
    return _output_result(
        discover_queries()[args.name](spark, args.tables), args.output
    )


def _season(text: str) -> int | None:
    return None if text == "current" else int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="matchledger", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(job: Callable, *paths: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        options.set_defaults(run=job)
        for path in paths:
            options.add_argument(
                f"--{path}", required=True, metavar="PATH", help=_PATH_ARG_HELP[path]
            )
        return options

    options = command(load, "warehouse", "competition-list")
    source = options.add_mutually_exclusive_group(required=True)
    for path in ("responses", "documents"):
        source.add_argument(f"--{path}", metavar="PATH", help=_PATH_ARG_HELP[path])
    options.add_argument("--competitions", nargs="+", default=(), metavar="CODE")
    options.add_argument(
        "--endpoints", nargs="+", default=RESOURCE_NAMES, choices=RESOURCE_NAMES
    )
    options.add_argument(
        "--seasons", nargs="+", default=(), type=_season, metavar="YEAR|current"
    )
    options.add_argument(
        "--max-deletes", type=int, default=MAX_DELETES, help="per fixture list"
    )

    options = command(fulfil, "warehouse", "requests", "competition-list")
    options.add_argument(
        "--responses", required=True, nargs="+", metavar="PATH", help="deliveries"
    )
    options.add_argument(
        "--wait-hours", type=float, default=6, help="for a run's missing files"
    )
    options.add_argument(
        "--max-deletes", type=int, default=MAX_DELETES, help="per fixture list"
    )

    command(replay, "warehouse", "responses", "competition-list")
    options = command(cache, "cache", "responses")
    options.add_argument(
        "--save-as", metavar="PATH", help="a new folder for the cache as files"
    )
    command(restore, "warehouse", "documents")

    options = command(build, "warehouse", "competition-list")
    options.add_argument(
        "--full", action="store_true", help="derive unchanged seasons again too"
    )
    options.add_argument(
        "--strict", action="store_true", help="save nothing if a check fails"
    )
    command(check, "warehouse")
    command(export, "warehouse", "export")

    options = command(night, "warehouse", "responses", "competition-list", "export")
    options.add_argument(
        "--night", type=date.fromisoformat, default=operations.night_of(utc_now())
    )
    options.add_argument(
        "--restore-from", metavar="PATH", help="documents for an empty warehouse"
    )
    options.add_argument("--requests", metavar="PATH", help=_PATH_ARG_HELP["requests"])
    options.add_argument(
        "--full", action="store_true", help="derive unchanged seasons again too"
    )
    options.add_argument(
        "--strict", action="store_true", help="stop at a failed run or check"
    )
    command(status, "warehouse")

    options = command(follow, "warehouse", "landing")
    options.add_argument(
        "job", choices=("land", "matches", "tables", "corrections", "health")
    )
    options.add_argument(
        "--start-from", metavar="PATH", help="a warehouse with stored matches"
    )
    options.add_argument(
        "--every", metavar="INTERVAL", help="keep running, like '5 minutes'"
    )

    statement = command(sql, "warehouse")
    named = command(query, "tables")
    statement.add_argument("statement")
    named.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="%(choices)s"
    )
    for options in (statement, named):
        options.add_argument(
            "--output", metavar="PATH", help="write all rows as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return (
            0
            if args.run(SparkSession.getActiveSession() or get_spark_session(), args)
            else 1
        )
    except nightly.NightFailed as error:
        log.error("%s", error)
        return 1
    except UnknownCompetition as error:
        log.error("%s", error)
        return 2
