"""Data quality checks that a build must pass before it is published."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matchledger.models.facts import filter_league_matches
from matchledger.models.standings import get_latest_snapshot
from matchledger.operators.frames import count_rows
from matchledger.quality import columns, matches, standings
from matchledger.quality.columns import Models
from matchledger.schemas import Table
from matchledger.session import run_in_parallel
from matchledger.sources.tables import create_literal_df
from matchledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _bind_check(
    model: str, check: Callable[[DataFrame], DataFrame]
) -> Callable[[Models], DataFrame]:
    return lambda models: check(models[model])


def _find_missing_values(models: Models) -> DataFrame:
    return columns.count_nulls(models).where("n_null > 0")


def _find_unreconciled_teams(models: Models) -> DataFrame:
    return standings.unreconciled_teams(
        get_latest_snapshot(models["fact_standings"]),
        filter_league_matches(models["fact_matches"]),
        models["stg_standings"],
    )


CHECKS: dict[str, Callable[[Models], DataFrame]] = {
    "check_not_null": _find_missing_values,
    "check_unique_keys": columns.repeated_keys,
    "check_accepted_values": columns.unexpected_values,
    "check_relationships": columns.orphaned_keys,
    "check_match_scores": _bind_check("fact_matches", matches.score_problems),
    "check_fixtures_complete": _bind_check("fact_matches", matches.incomplete_fixtures),
    "check_season_attributes": _bind_check(
        "stg_matches", matches.conflicting_season_dates
    ),
    "check_standings_points": _bind_check(
        "fact_standings", standings.inconsistent_points
    ),
    "check_snapshot_series": _bind_check("fact_standings", standings.broken_series),
    "check_goals_plausible": _bind_check("fact_matches", matches.implausible_goals),
    "reconcile_standings": _find_unreconciled_teams,
}
OVERFLOW_CHECK = "check_overflows"


@dataclass(frozen=True)
class SuiteReport:
    """Violation counts for each check in a suite run."""

    violations: dict[str, int]
    n_overflows: int

    @property
    def failed(self) -> list[str]:
        return [name for name, count in self.violations.items() if count]

    @property
    def passed(self) -> bool:
        return not self.failed

    def summary(self, spark: SparkSession) -> DataFrame:
        return create_literal_df(
            spark,
            [
                (name, count, count == 0, self.passed)
                for name, count in self.violations.items()
            ],
            "check_name string, n_violations bigint, passed boolean, suite_passed boolean",
        )


def run_suite(warehouse: Warehouse, models: Models) -> SuiteReport:
    """Run each check and stage its failing rows in an audit table named after the check.

    Integer overflows are reported the same way, under OVERFLOW_CHECK. They do not fail the suite
    on their own, since they can only be caused by scores that fail another check.
    """
    checks = CHECKS | {OVERFLOW_CHECK: columns.overflowed_figures}

    def run_check(name: str) -> DataFrame:
        violations = checks[name](models)
        return warehouse.write(Table.like(violations, "audit", name), violations)

    audit_dfs = run_in_parallel(
        warehouse.spark, [partial(run_check, name) for name in checks]
    )
    counts = count_rows(dict(zip(checks, audit_dfs, strict=True)))
    n_overflows = counts.pop(OVERFLOW_CHECK)
    report = SuiteReport(counts, n_overflows)
    for name in report.failed:
        log.warning("%s failed with %d rows", name, report.violations[name])
    if n_overflows:
        log.warning(
            "%d figures are too large for their column; see %s",
            n_overflows,
            OVERFLOW_CHECK,
        )
    return report
