"""Handle data skew: detect, split and join hot keys that hold a large share of all rows."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchledger.functions.expressions import total
from matchledger.operators.frames import broadcast_if_small

# Roughly the number of narrow rows that a task can sort without spilling.
ROWS_PER_TASK = 2_000_000


def join_summary(
    rows: DataFrame, summary: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a DataFrame with few rows per key, using null-safe key equality.

    Adaptive execution splits a skewed join key across tasks only if both sides come directly from a
    shuffle, which an aggregate on the same key does not. Packing the join key into a struct forces
    a separate shuffle of the summary. Spark still broadcasts it when it is small enough.
    """
    value_columns = [column for column in summary.columns if column not in key]
    key_struct = f"struct({', '.join(key)})"
    keyed_summary = summary.selectExpr(f"{key_struct} AS _key", *value_columns)
    return rows.join(keyed_summary, F.expr(f"{key_struct} = _key"), how).drop("_key")


class KeySplit(NamedTuple):
    """Rows that are safe to partition by key across `n_tasks` tasks, and any hot-key rows."""

    ordinary: DataFrame
    hot: DataFrame | None
    n_tasks: int


def split_hot_keys(rows: DataFrame, key: Sequence[str], max_rows: int) -> KeySplit:
    """Eagerly count the rows per key and split off keys with more than `max_rows` rows."""
    key_counts = rows.groupBy(*key).count()
    n_rows, max_count = key_counts.selectExpr(
        total("count"), "coalesce(max(count), 0)"
    ).first()
    n_tasks = max(
        rows.sparkSession.sparkContext.defaultParallelism, n_rows // ROWS_PER_TASK
    )
    if max_count <= max_rows:
        return KeySplit(rows, None, n_tasks)
    hot_keys = broadcast_if_small(key_counts.where(f"count > {max_rows}").drop("count"))
    unskewed_rows = join_summary(rows, hot_keys, key, "anti")
    return KeySplit(unskewed_rows, join_summary(rows, hot_keys, key, "semi"), n_tasks)


def apply_to_key_batches(
    split: KeySplit,
    key: Sequence[str],
    function: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Run `applyInPandas` on the unskewed keys, passing a bucket of complete key groups per call.

    Batching lets NumPy work on long arrays even when the individual groups are small.
    """
    # Use more buckets than tasks to even out partition sizes after hashing.
    bucket = F.pmod(F.xxhash64(*key), F.lit(4 * split.n_tasks))
    bucketed = split.ordinary.withColumn("_bucket", bucket).repartition(
        split.n_tasks, "_bucket"
    )
    return bucketed.groupBy("_bucket").applyInPandas(function, schema)
