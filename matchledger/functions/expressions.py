"""Helpers for building columns from SQL expressions."""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def named_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for `select` or `agg`, e.g. `named_columns(n_games="count(*)")`."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def over(window: WindowSpec, **expressions: str) -> list[Column]:
    """Build aliased columns that each evaluate an aggregate or window function over `window`."""
    return [F.expr(sql).over(window).alias(name) for name, sql in expressions.items()]


def preceding_rows_window(
    partition_cols: Sequence[str], *order_cols: str | Column
) -> WindowSpec:
    """Return a window over all preceding rows in the partition, excluding the current row."""
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def total(sql: str) -> str:
    """Build SQL for a sum that returns 0 instead of null for empty or all-null input."""
    return f"coalesce(sum({sql}), 0)"


def let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates `value` once, binds it to `name` and returns `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def seconds_between(start: str, end: str) -> str:
    """Build SQL for the seconds between TIMESTAMP_NTZ values, regardless of session time zone."""
    return f"double(CAST({end} - {start} AS decimal(20, 6)))"
