"""Parse typed fields from JSON strings.

A field is null if it is missing, null or cannot be cast to its type. All fields are null unless
the input is exactly one JSON object. Quoted integers are accepted, and one malformed value does
not affect the row's other fields.
"""

import uuid
from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from matchledger.functions.expressions import let

# Strict formats for each type. Spark's casts alone would also accept " 2", or "2026" as a date.
TYPE_PATTERNS = {
    "int": r"(-?\d+)",
    "bigint": r"(-?\d+)",
    "date": r"(\d{4}-\d\d-\d\d)",
    "timestamp_ntz": r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)Z",
}
_INTEGER_TYPES = ("int", "bigint")
_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'fault')"
)
# Captures the text since the last match, including strings, then the next floating-point literal.
_NEXT_FRACTION = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE]))*+)([-+.\deE]++)'
)
# Sentinel for floating-point literals quoted during parsing. Random to avoid collisions with data.
_ESCAPE_MARKER = uuid.uuid4().hex


class Field(NamedTuple):
    """A dotted JSON path and its SQL type. Objects and arrays read as strings yield JSON text.

    One key in the path may end in `[]`, which makes the field an array with one value per
    element: `teams[].id` returns the team ids and `teams[]` returns each team as a JSON string.
    """

    path: str
    type: str = "string"

    def in_list(self, key: str) -> "Field":
        """Return this field nested under each element of the array `key`."""
        return Field(f"{key}[].{self.path}", self.type)


def cast_from_text(text: str, sql_type: str) -> str:
    """Build SQL that casts `text` to `sql_type`; null unless it matches the type's pattern."""
    return rf"try_cast(regexp_extract({text}, r'\A{TYPE_PATTERNS[sql_type]}\z') AS {sql_type})"


def _struct_type(leaf_types: Mapping[str, str]) -> str:
    """Build nested struct DDL from a mapping of dotted paths to SQL types."""
    children_by_key: dict[str, dict[str, str]] = {}
    for path, sql_type in leaf_types.items():
        key, _, subpath = path.partition(".")
        children_by_key.setdefault(key, {})[subpath] = sql_type

    def build_field_ddl(key: str, children: dict[str, str]) -> str:
        inner_type = children.get("") or _struct_type(children)
        return (
            f"`{key[:-2]}`:array<{inner_type}>"
            if key.endswith("[]")
            else f"`{key}`:{inner_type}"
        )

    return f"struct<{','.join(build_field_ddl(key, children) for key, children in children_by_key.items())}>"


def wrapped(text: str) -> str:
    """Build SQL that wraps `text` in the envelope `{"pair": [text, null], "length": byte length}`.

    Spark's parsers stop after the first value and ignore trailing content. If the parsed envelope
    has exactly this shape, `text` was a single JSON value with no trailing content.
    """
    return f"""concat('{{"pair":[', {text}, ',null],"length":', octet_length({text}), '}}')"""


def _build_parse_sql(
    text: str, fields: Mapping[str, Field], native: Collection[str]
) -> tuple[str, str]:
    """Return SQL to parse `text`, and SQL to build a struct of `fields` from the `parsed` result.

    Types in `native` are converted by the parser; all others are read as strings and cast.
    """

    def build_field_sql(field: Field) -> str:
        leaf = "object." + ".".join(
            f"`{key.removesuffix('[]')}`" for key in field.path.split(".")
        )
        if field.type == "string" or field.type in native:
            return leaf
        if "[]" in field.path:
            return f"transform({leaf}, leaf -> {cast_from_text('leaf', field.type)})"
        return cast_from_text(leaf, field.type)

    leaf_types = {
        path: sql_type if sql_type in native else "string"
        for path, sql_type in fields.values()
    }
    schema = f"pair array<{_struct_type(leaf_types)}>, length int, fault string"
    struct_fields = ", ".join(
        f"{build_field_sql(field)} AS `{name}`" for name, field in fields.items()
    )
    is_single_object = (
        f"parsed.length = octet_length({text}) AND size(parsed.pair) = 2 "
        "AND parsed.pair[0] IS NOT NULL AND parsed.pair[1] IS NULL"
    )
    return (
        f"from_json({wrapped(text)}, '{schema}', {_JSON_OPTIONS})",
        f"if({is_single_object}, {let('object', 'parsed.pair[0]', f'struct({struct_fields})')}, NULL)",
    )


def read_fields(text: str, fields: Mapping[str, Field]) -> str:
    """Build SQL for a struct of typed `fields`; null unless `text` is a single JSON object.

    Native integer parsing is much faster but rejects quoted integers. The few records flagged as
    corrupt fall back to a second parse that reads every value as a string.
    """
    parse_sql, struct_sql = _build_parse_sql(text, fields, native=_INTEGER_TYPES)
    fallback_sql = let("parsed", *_build_parse_sql(text, fields, native=()))
    return let(
        "parsed",
        parse_sql,
        f"CASE WHEN parsed.fault IS NULL THEN {struct_sql} "
        f"WHEN json_object_keys({text}) IS NOT NULL THEN {fallback_sql} END",
    )


def unpack(
    df: DataFrame, fields: Mapping[str, Field], text: str = "payload"
) -> DataFrame:
    """Add one typed column for each entry in `fields`.

    Parsing runs inside a generator, which the optimizer cannot inline into downstream filters and
    projections. Each JSON string is parsed once, however often its fields are referenced.
    """
    return df.selectExpr("*", f"inline(array({read_fields(text, fields)}))")


def with_document(
    df: DataFrame, fields: Mapping[str, Field], text: str = "payload"
) -> DataFrame:
    """Like `unpack`, but add a single `document` struct, null if `text` is not a JSON object."""
    return df.selectExpr(
        "*", f"explode(array({read_fields(text, fields)})) AS document"
    )


def list_texts(text: str, key: str) -> str:
    """Build SQL that extracts the elements of array `key` in a valid object as JSON strings."""
    return f"from_json({text}, '`{key}` array<string>').`{key}`"


def exact_list_texts(text: str, key: str) -> str:
    """Like `list_texts`, but preserve the full precision of every number.

    Spark would round floating-point literals to doubles, so they are quoted during parsing.
    """
    escaped_json = (
        f"""regexp_replace({text}, r'{_NEXT_FRACTION}', '$1"{_ESCAPE_MARKER}$2"')"""
    )
    unescaped_element = (
        f"""regexp_replace(element, '"?{_ESCAPE_MARKER}([^"]*)"?', '$1')"""
    )
    return (
        rf"if({text} RLIKE r'\d[.eE][-+\d]', "
        f"transform({list_texts(escaped_json, key)}, element -> {unescaped_element}), {list_texts(text, key)})"
    )
