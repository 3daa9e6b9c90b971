"""Entry points that run data quality checks on a folder of input tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matchledger.models import inputs
from matchledger.models.facts import filter_league_matches, build_team_match_fact
from matchledger.models.staging import HALF_TIME_FIELDS, SEASON_FIELDS
from matchledger.models.standings import compute_current_totals, select_standings_input
from matchledger.quality import columns, payloads
from matchledger.quality.suite import run_suite
from matchledger.reports.sequences import team_form
from matchledger.schemas import RAW_MATCHES, RAW_STANDINGS, RAW_TEAMS
from matchledger.session import run_in_parallel
from matchledger.sources.scratch import materialize, materialize_all, scratch_table
from matchledger.sources.tables import read_table
from matchledger.sources.warehouse import create_scratch_warehouse


def _read_raw_tables(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    tables = (RAW_MATCHES, RAW_TEAMS, RAW_STANDINGS)
    return {table.name: read_table(spark, input_dir, table) for table in tables}


def quality_suite(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run all checks, store the failing rows and report whether the build can be published."""
    models = inputs.read_models(spark, input_dir)
    expensive_models = (
        "fact_standings",
        "dim_teams",
        "dim_seasons",
        "dim_date",
        "stg_standings",
    )
    materialized_dfs = run_in_parallel(
        spark, [partial(scratch_table, models[name]) for name in expensive_models]
    )
    warehouse = create_scratch_warehouse(spark, input_dir)
    report = run_suite(
        warehouse, models | dict(zip(expensive_models, materialized_dfs, strict=True))
    )
    warehouse.commit()
    return report.summary(spark)


def check_not_null(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count nulls in every required column."""
    return columns.count_nulls(inputs.read_models(spark, input_dir))


def check_unique_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate keys in each mart."""
    return columns.repeated_keys(inputs.read_models(spark, input_dir))


def check_overflows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find measures in the fact tables and form report that are null due to 32-bit overflow."""
    models = inputs.read_models(spark, input_dir)
    form = team_form(filter_league_matches(models["fact_matches"]))
    return columns.overflowed_figures(models | {"team_form": form})


def check_accepted_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find unexpected statuses, stages, winners, durations, standing types and results."""
    fixtures = materialize(inputs.read_matches(spark, input_dir, "duration"))
    models = {
        "stg_matches": fixtures,
        "stg_standings": read_table(spark, input_dir, RAW_STANDINGS),
        "fact_team_matches": build_team_match_fact(fixtures),
    }
    return columns.unexpected_values(models)


def check_relationships(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the star schema."""
    return columns.orphaned_keys(inputs.read_models(spark, input_dir))


def check_payload_types(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find payload values that fail to cast and would silently become null."""
    return payloads.find_cast_failures(_read_raw_tables(spark, input_dir))


def payload_field_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile the fields and JSON types in stored payloads to detect added or renamed fields."""
    return payloads.profile_fields(_read_raw_tables(spark, input_dir))
