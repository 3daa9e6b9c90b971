"""Lags, running sums and ranks that stay parallel under data skew.

A window function sends all rows of a key to one task, which a hot key such as an open competition
or a placeholder team can overload. These operators return the same rows as the standard window
functions. Hot keys are range-partitioned into consecutive blocks, each processed by its own task,
and only the boundary rows or totals of each block are then combined.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchledger.functions.expressions import named_columns, over, preceding_rows_window
from matchledger.operators.frames import broadcast_if_small
from matchledger.operators.hot_keys import join_summary, split_hot_keys
from matchledger.sources.scratch import materialize

# A key with more rows than this is split across tasks.
MAX_KEY_ROWS = 200_000

Transform = Callable[[DataFrame], DataFrame]


def _apply_by_key_size(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    max_rows: int,
    transform_unskewed: Transform,
    transform_skewed: Transform,
) -> DataFrame:
    """Apply `transform_skewed` to hot keys with their `_block`, and `transform_unskewed` to the rest."""
    split = split_hot_keys(materialize(df), key, max_rows)
    result = transform_unskewed(split.ordinary.repartition(split.n_tasks, *key))
    if split.hot is None:
        return result
    range_partitioned = split.hot.repartitionByRange(split.n_tasks, *key, *order)
    blocks = materialize(range_partitioned.withColumn("_block", F.spark_partition_id()))
    return result.unionByName(transform_skewed(blocks).select(*result.columns))


def with_neighbours(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    max_rows: int = MAX_KEY_ROWS,
    **lags: tuple[str, int],
) -> DataFrame:
    """Add a `lag()` within `key` per `name=(column, offset)`, or a `lead()` for negative offsets."""

    def build_lag_exprs(prefix: str = "") -> dict[str, str]:
        return {
            prefix + name: f"lag({column}, {offset})"
            for name, (column, offset) in lags.items()
        }

    def transform_unskewed(unskewed_rows: DataFrame) -> DataFrame:
        return unskewed_rows.select(
            "*", *over(Window.partitionBy(*key).orderBy(*order), **build_lag_exprs())
        )

    def transform_skewed(blocks: DataFrame) -> DataFrame:
        """Compute lags per block, resolving cross-block offsets from the boundary rows only."""
        block_window = Window.partitionBy(*key, "_block")
        boundary_window = Window.partitionBy(*key, "_deep_in").orderBy(*order)
        max_offset = max(abs(offset) for _, offset in lags.values())
        is_interior = f"_place > {max_offset} AND _place <= _size - {max_offset}"
        result_exprs = {
            name: f"if(_place - ({offset}) BETWEEN 1 AND _size, _near_{name}, _far_{name})"
            for name, (_, offset) in lags.items()
        }
        in_block_columns = over(
            block_window.orderBy(*order),
            _place="row_number()",
            **build_lag_exprs("_near_"),
        )
        return (
            blocks.select("*", *in_block_columns, *over(block_window, _size="count(*)"))
            .select("*", *named_columns(_deep_in=f"if({is_interior}, _block, NULL)"))
            .select("*", *over(boundary_window, **build_lag_exprs("_far_")))
            .select("*", *named_columns(**result_exprs))
        )

    return _apply_by_key_size(
        df, key, order, max_rows, transform_unskewed, transform_skewed
    )


def with_running_counts(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    max_rows: int = MAX_KEY_ROWS,
    **conditions: str,
) -> DataFrame:
    """Add a running count within `key` for each `name=condition`, including the current row."""
    count_exprs = {
        name: f"count_if({condition})" for name, condition in conditions.items()
    }

    def add_counts(input_df: DataFrame, *block_columns: str) -> DataFrame:
        ordered_window = Window.partitionBy(*key, *block_columns).orderBy(*order)
        running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
        return input_df.select("*", *over(running_window, **count_exprs))

    def transform_skewed(blocks: DataFrame) -> DataFrame:
        """Compute running counts per block, then add the totals of the preceding blocks."""
        offset_exprs = {f"_carried_{name}": f"sum({name})" for name in count_exprs}
        block_totals = blocks.groupBy(*key, "_block").agg(*named_columns(**count_exprs))
        block_offsets = block_totals.select(
            *key, "_block", *over(preceding_rows_window(key, "_block"), **offset_exprs)
        )
        return join_summary(
            add_counts(blocks, "_block"), block_offsets, [*key, "_block"]
        ).withColumns(
            {
                name: F.expr(f"{name} + coalesce(_carried_{name}, 0)")
                for name in count_exprs
            }
        )

    return _apply_by_key_size(df, key, order, max_rows, add_counts, transform_skewed)


def with_shared_rank(
    df: DataFrame, key: Sequence[str], score_columns: Sequence[str], rank_column: str
) -> DataFrame:
    """Add SQL's `rank()` within `key`, ordered by `score_columns` descending.

    Only the distinct scores of a group are sorted, with their row counts. Their cardinality depends
    on the range of the scores rather than the size of the group.
    """
    df = materialize(df)
    score_counts = df.groupBy(*key, *score_columns).count()
    n_preceding = F.sum("count").over(
        preceding_rows_window(key, *map(F.desc, score_columns))
    )
    ranks = score_counts.select(
        *key,
        *score_columns,
        (F.zeroifnull(n_preceding) + 1).cast("int").alias(rank_column),
    )
    return join_summary(df, broadcast_if_small(ranks), [*key, *score_columns])
