"""Parse document file names: CODE_RESOURCE.json, or CODE_RESOURCE_YEAR.json for a past season."""

from pyspark.sql import Column

from matchledger.functions.expressions import named_columns

RESOURCE_NAMES = ("teams", "matches", "standings")
CODE_PATTERN = "[A-Z0-9]+"
RESOURCE_PATTERN = "|".join(RESOURCE_NAMES)
_FILE_NAME_PATTERN = rf"\A({CODE_PATTERN})_({RESOURCE_PATTERN})(?:_(\d{{4}}))?\.json\z"


def _extract_group(group: int) -> str:
    return f"nullif(regexp_extract(file_name, r'{_FILE_NAME_PATTERN}', {group}), '')"


FILE_CODE = _extract_group(1)
FILE_RESOURCE = _extract_group(2)
FILE_YEAR = f"int({_extract_group(3)})"


def file_name_parts() -> list[Column]:
    """Extract competition_code, resource and season_year from `file_name`; all null if no match."""
    return named_columns(
        competition_code=FILE_CODE, resource=FILE_RESOURCE, season_year=FILE_YEAR
    )
