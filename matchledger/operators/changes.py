"""Change sets: keyed upserts and deletes to apply to a table.

A change set has the table's columns plus ACTION. The existing rows of every key in it are removed
and replaced by its own rows, except those whose action is `deleted`. The key need not be unique, so
a change set can replace whole seasons as well as single matches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchledger.operators.frames import union_all
from matchledger.operators.hot_keys import join_summary

ACTION = "action"
IS_WRITTEN = f"{ACTION} != 'deleted'"
_REFILLED = "refilled"


def filter_newer_rows(
    incoming: DataFrame, existing: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep `incoming` rows that have a new key or are newer by `order`, dropping stale arrivals."""
    version = f"struct({', '.join(order)})"
    return (
        incoming.join(
            existing.selectExpr(*key, f"{version} AS _stored"), list(key), "left"
        )
        .where(f"_stored IS NULL OR _stored < {version}")
        .drop("_stored")
    )


def build_replace_changes(df: DataFrame, cleared: DataFrame | None = None) -> DataFrame:
    """Build a change set that upserts `df` and deletes `cleared` keys that have no replacement."""
    upserts = df.withColumn(ACTION, F.lit("written"))
    if cleared is None:
        return upserts
    return union_all([upserts, cleared.withColumn(ACTION, F.lit("deleted"))])


def build_refill_changes(keys: DataFrame, df: DataFrame) -> DataFrame:
    """Build a change set that deletes the coarse-grained `keys` and then inserts `df`.

    Every row of `df` must belong to one of `keys`. Readers can then get the affected keys from the
    few delete markers without scanning the inserted rows.
    """
    deletes = keys.withColumn(ACTION, F.lit("deleted"))
    return union_all([df.withColumn(ACTION, F.lit(_REFILLED)), deletes])


def combine_changes(changes: Sequence[DataFrame], key: Sequence[str]) -> DataFrame:
    """Merge several change sets into one that is equivalent to applying them in order.

    Each row goes through at most one anti join, against the keys of all later change sets.
    """
    changed_keys = [df.where(F.col(ACTION) != _REFILLED).select(*key) for df in changes]
    retained_changes = [
        join_summary(df, union_all(changed_keys[next_index:]), key, "anti")
        for next_index, df in enumerate(changes[:-1], start=1)
    ]
    return union_all([*retained_changes, changes[-1]])


def with_actions(
    existing: DataFrame, changes: Sequence[DataFrame], key: Sequence[str]
) -> DataFrame:
    """Apply change sets, oldest first, and include each row's action (`kept` if untouched)."""
    combined = combine_changes(
        [existing.withColumn(ACTION, F.lit("kept")), *changes], key
    )
    return combined.where(IS_WRITTEN).selectExpr(*existing.columns, ACTION)


def apply_changes(
    existing: DataFrame, changes: Sequence[DataFrame], key: Sequence[str]
) -> DataFrame:
    """Apply change sets, oldest first, and return the resulting table."""
    return with_actions(existing, changes, key).drop(ACTION)
