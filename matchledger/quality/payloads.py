"""Checks that detect source schema drift in the stored payloads."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from matchledger.functions.expressions import let, named_columns
from matchledger.functions.json_fields import Field, cast_from_text, read_fields
from matchledger.functions.json_values import shape_of, typed_paths
from matchledger.models.staging import MATCH_FIELDS, STANDING_FIELDS, TEAM_FIELDS
from matchledger.operators.frames import union_all
from matchledger.operators.hot_keys import join_summary

PAYLOAD_FIELDS = {
    "raw_matches": MATCH_FIELDS,
    "raw_teams": TEAM_FIELDS,
    "raw_standings": STANDING_FIELDS,
}


def find_cast_failures(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count non-null values that cast to null, by path. Non-object payloads are reported as `$`."""

    def select_failed_paths(table_name: str, df: DataFrame) -> DataFrame:
        fields = PAYLOAD_FIELDS[table_name]
        cast_fields = {
            name: field for name, field in fields.items() if field.type != "string"
        }
        cast_checks_sql = ", ".join(
            f"if(document.{name} IS NOT NULL "
            f"AND {cast_from_text(f'document.{name}', field.type)} IS NULL, "
            f"'{field.path}', NULL)"
            for name, field in cast_fields.items()
        )
        string_fields = {name: Field(field.path) for name, field in cast_fields.items()}
        failed_paths_expr = (
            f"if(document IS NULL, array('$'), array_compact(array({cast_checks_sql})))"
        )
        return df.selectExpr(
            f"'{table_name}' AS table_name",
            "competition_code",
            f"explode({let('document', read_fields('payload', string_fields), failed_paths_expr)}) AS path",
        )

    return (
        union_all(select_failed_paths(name, df) for name, df in raw_tables.items())
        .groupBy("table_name", "competition_code", "path")
        .agg(*named_columns(n_rows="count(*)"))
    )


def profile_fields(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the payload count, share and earliest load time for each path and JSON type.

    Most payloads share a few schemas, so they are grouped by schema and only one sample per group
    is traversed. Payloads whose schema Spark cannot infer are grouped by their raw text.
    """
    payloads = union_all(
        df.selectExpr(f"'{name}' AS table_name", "payload", "_loaded_at")
        for name, df in raw_tables.items()
    )
    row_counts = payloads.groupBy("table_name").agg(
        *named_columns(table_size="count(*)")
    )
    return (
        payloads.groupBy(
            *named_columns(shape=f"md5(coalesce({shape_of('payload')}, payload))"),
            "table_name",
        )
        .agg(
            *named_columns(
                example="any_value(payload)", n="count(*)", first="min(_loaded_at)"
            )
        )
        .withColumn("paths", typed_paths("example"))
        .selectExpr("table_name", "inline(paths)", "n", "first")
        .groupBy("table_name", "path", "json_type")
        .agg(*named_columns(n_rows="sum(n)", first_loaded_at="min(first)"))
        .transform(join_summary, row_counts, ["table_name"])
        .selectExpr(
            "table_name",
            "path",
            "json_type",
            "n_rows",
            "n_rows / table_size AS share",
            "first_loaded_at",
        )
    )
