"""Validate the structure of API responses and explode their arrays into rows.

An HTTP 200 response with a truncated or empty body would otherwise look like a successful load of
zero rows. Every response is therefore validated, and only valid ones are loaded.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from matchledger.functions.expressions import named_columns
from matchledger.functions.file_names import (
    FILE_RESOURCE,
    RESOURCE_NAMES,
    file_name_parts,
)
from matchledger.functions.json_fields import (
    Field,
    exact_list_texts,
    list_texts,
    unpack,
    with_document,
)
from matchledger.operators.frames import get_latest_per_key

# Later responses, and later elements within a response, take precedence.
RESPONSE_ORDER = ("run_started_at", "response_id")
ELEMENT_ORDER = (*RESPONSE_ORDER, "entry_index", "line_index")
# Null sort keys place stored rows before all responses.
NULL_RESPONSE_COLUMNS = (
    "CAST(NULL AS timestamp_ntz) AS run_started_at",
    "bigint(NULL) AS response_id",
)

IS_VALID = "verdict = 'valid'"

_LINEAGE_COLUMNS = (
    *RESPONSE_ORDER,
    "run_id",
    "file_name",
    "competition_code",
    "resource",
    "season_year",
)

# JSON paths of the arrays, counts and keys in the source documents.
_BODY_FIELDS = {
    "team_count": Field("count", "bigint"),
    "team_ids": Field("teams[].id", "bigint"),
    "match_count": Field("resultSet.count", "bigint"),
    "match_ids": Field("matches[].id", "bigint"),
    "season_ids": Field("matches[].season.id", "bigint"),
    "table_types": Field("standings[].type"),
    "season_id": Field("season.id", "bigint"),
    "matchday": Field("season.currentMatchday", "int"),
}
_TABLE_FIELDS = {
    "standing_type": Field("type"),
    "stage": Field("stage"),
    "group_name": Field("group"),
}
_LINE_FIELDS = {"line_team_id": Field("team.id", "bigint")}

_VERDICT = """CASE
    WHEN resource IS NULL THEN 'stray_file'
    WHEN http_status = 404 THEN 'not_found'
    WHEN http_status != 200 THEN 'http_error'
    WHEN document IS NULL THEN 'bad_json'
    WHEN n_elements IS NULL THEN 'no_list'
    WHEN resource = 'standings' THEN if(season_id != 0, 'valid', 'no_season')
    WHEN n_elements = 0 THEN 'empty_list'
    WHEN n_elements != declared_count THEN 'count_mismatch'
    WHEN ids IS NULL OR exists(ids, id -> id IS NULL) THEN 'missing_id'
    ELSE 'valid'
END"""


def _case_by_resource(**choices: str) -> str:
    branches = " ".join(f"WHEN '{name}' THEN {sql}" for name, sql in choices.items())
    return f"CASE resource {branches} END"


def _entry_texts(extract_texts: Callable[[str, str], str]) -> str:
    return _case_by_resource(
        **{name: extract_texts("body", name) for name in RESOURCE_NAMES}
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add each response's validation `verdict`, file name components and keys parsed from its body.

    `ids` and `season_ids` have one value per team or match. `season_id` and `matchday` are set
    only for standings documents. Also supports streaming DataFrames.
    """
    key_count = _case_by_resource(
        teams="array_size(document.team_ids)",
        matches="array_size(document.match_ids)",
        standings="array_size(document.table_types)",
    )
    # Keys can't be parsed if an array has a non-object element, so count its raw elements instead.
    element_count = f"coalesce({key_count}, array_size({_entry_texts(list_texts)}))"
    return (
        with_document(responses.select("*", *file_name_parts()), _BODY_FIELDS, "body")
        .select(
            "*",
            *named_columns(
                n_elements=f"if(http_status = 200 AND document IS NOT NULL, {element_count}, NULL)",
                declared_count=_case_by_resource(
                    teams="document.team_count", matches="document.match_count"
                ),
                ids=_case_by_resource(
                    teams="document.team_ids", matches="document.match_ids"
                ),
                season_ids=_case_by_resource(matches="document.season_ids"),
                season_id=_case_by_resource(standings="document.season_id"),
                matchday=_case_by_resource(standings="coalesce(document.matchday, 0)"),
            ),
        )
        .select("*", *named_columns(verdict=_VERDICT))
        .drop("document")
    )


def get_response_metadata(responses: DataFrame) -> DataFrame:
    """Run `validate_responses`, drop the bodies and deduplicate by `response_id`."""
    return validate_responses(responses).drop("body").dropDuplicates(["response_id"])


def filter_valid(validated_responses: DataFrame, resource: str) -> DataFrame:
    return validated_responses.where(f"resource = '{resource}' AND {IS_VALID}")


def filter_by_resource(responses: DataFrame, resource: str) -> DataFrame:
    """Filter responses to one resource by file name, without parsing their bodies."""
    return responses.where(f"{FILE_RESOURCE} = '{resource}'")


def with_bodies(metadata: DataFrame, responses: DataFrame) -> DataFrame:
    """Join one response body onto each metadata row.

    Bodies compress so well that Spark may underestimate their size and broadcast them, so the
    hint requests a sort-merge join.
    """
    bodies = responses.select("response_id", "body").dropDuplicates(["response_id"])
    return metadata.join(bodies.hint("merge"), "response_id")


def explode_entries(documents: DataFrame) -> DataFrame:
    """Explode valid documents into one row per array element, with its raw JSON as `payload`."""
    array_cols = named_columns(
        texts=_entry_texts(exact_list_texts),
        ids="coalesce(ids, array())",
        seasons="coalesce(season_ids, array())",
    )
    passthrough_cols = (*_LINEAGE_COLUMNS, "season_id", "matchday")
    return (
        documents.select(*passthrough_cols, *array_cols)
        .selectExpr(
            *passthrough_cols,
            "posexplode(arrays_zip(texts, ids, seasons)) AS (entry_index, entry)",
        )
        .select(
            *_LINEAGE_COLUMNS,
            "matchday",
            "entry_index",
            *named_columns(
                line_index="0",
                entity_id="entry.ids",
                season_id="coalesce(season_id, entry.seasons)",
                payload="entry.texts",
            ),
        )
    )


def explode_standings_lines(entries: DataFrame) -> DataFrame:
    """Explode each standings entry into its table rows; other entries pass through unchanged.

    Rows with an incomplete key get a `skip_reason`.
    """
    is_standings = "resource = 'standings'"
    standings_payload = f"if({is_standings}, payload, NULL)"
    line_payloads = (
        f"if({is_standings}, {exact_list_texts('payload', 'table')}, array(payload))"
    )
    lines = unpack(entries, _TABLE_FIELDS, standings_payload).selectExpr(
        "* EXCEPT (line_index, payload)",
        f"posexplode({line_payloads}) AS (line_index, payload)",
    )
    skip_reason = f"""CASE
        WHEN {is_standings} AND standing_type IS NULL THEN 'no_type'
        WHEN {is_standings} AND line_team_id IS NULL THEN 'no_team'
    END"""
    return unpack(lines, _LINE_FIELDS, standings_payload).selectExpr(
        "* EXCEPT (entity_id, line_team_id)",
        "coalesce(entity_id, line_team_id) AS entity_id",
        f"{skip_reason} AS skip_reason",
    )


def get_valid_documents(responses: DataFrame, resource: str) -> DataFrame:
    """Return the deduplicated valid responses for one resource, including their bodies."""
    deduplicated = filter_by_resource(responses, resource).dropDuplicates(
        ["response_id"]
    )
    return validate_responses(deduplicated).where(IS_VALID)


def parse_entries(
    responses: DataFrame, resource: str, fields: Mapping[str, Field]
) -> DataFrame:
    """Parse valid responses into one row per team or match, with `fields` as typed columns."""
    array_fields = {name: field.in_list(resource) for name, field in fields.items()}
    passthrough_cols = (*RESPONSE_ORDER, "competition_code")
    entries_expr = f"arrays_zip(ids, {', '.join(fields)})"
    return (
        unpack(
            get_valid_documents(responses, resource).select(
                *passthrough_cols, "ids", "body"
            ),
            array_fields,
            "body",
        )
        .selectExpr(
            *passthrough_cols, f"posexplode({entries_expr}) AS (entry_index, entry)"
        )
        .select(*passthrough_cols, "entry_index", "entry.*")
        .withColumnRenamed("ids", "entity_id")
    )


def get_deduplicated_entries(
    responses: DataFrame, resource: str, fields: Mapping[str, Field]
) -> DataFrame:
    """Run `parse_entries` and keep the last occurrence of each id within a response."""
    entries = parse_entries(responses, resource, fields)
    return get_latest_per_key(entries, ["entity_id", "response_id"], ["entry_index"])
