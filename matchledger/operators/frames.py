"""DataFrame helpers shared by several packages."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchledger.functions.expressions import named_columns
from matchledger.sources.scratch import materialize

# With a few short columns, this many rows take tens of megabytes on each executor.
MAX_BROADCAST_ROWS = 1_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate on `key`, keeping the latest row by `order`.

    Partial aggregation shuffles at most one row per key and task, however many duplicates the key
    has. Nulls in `order` sort first.
    """
    value_columns = ", ".join(column for column in df.columns if column not in key)
    latest_expr = f"max_by(struct({value_columns}), struct({', '.join(order)}))"
    return (
        df.groupBy(*key)
        .agg(*named_columns(_latest=latest_expr))
        .select(*key, "_latest.*")
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it has at most `max_rows` rows.

    Adaptive execution would also detect its size, but only after shuffling the join's other side.
    """
    df = materialize(df)
    return F.broadcast(df) if df.count() <= max_rows else df


def prefilter(
    df: DataFrame,
    keys: DataFrame,
    group_column: str,
    max_keys: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Filter `df` to a superset of the rows that match `keys`, without shuffling full rows.

    Use this to prune wide rows before an expensive step that tolerates false positives. If there
    are too many distinct keys to broadcast, they are joined to only the key columns and
    `group_column` of `df`, and all rows of the matching groups are kept. Groups are hashed into a
    bounded number of buckets.
    """
    if keys.count() > max_keys:
        keys = materialize(keys.distinct())
        if keys.count() > max_keys:
            bucket = F.pmod(F.xxhash64(group_column), F.lit(MAX_BROADCAST_ROWS))
            matched_buckets = (
                df.join(keys, keys.columns, "semi")
                .select(bucket.alias("_slot"))
                .distinct()
            )
            return df.join(
                F.broadcast(materialize(matched_buckets)),
                bucket == F.col("_slot"),
                "semi",
            )
    return df.join(F.broadcast(keys), keys.columns, "semi").select(*df.columns)


def count_rows(dfs: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of several DataFrames in one job."""
    names = union_all(df.select(F.lit(name).alias("name")) for name, df in dfs.items())
    return dict.fromkeys(dfs, 0) | dict(names.groupBy("name").count().collect())
