"""Join narrow side tables, such as per-document spans or per-host paths, to full-text rows.

Text is by far the largest part of a corpus, so these joins avoid shuffling it. The side table is
materialized and its size estimated, and no broadcast exceeds the session's threshold:

1. A small table is broadcast in full, and no text is shuffled.
2. For a larger table, the most frequently matched rows are broadcast, so no hot key is shuffled.
3. The remaining keys go into a blocked Bloom filter, and only the texts that pass it are shuffled
   for the exact join. If there are too many keys for the filter, all texts are shuffled.

Every strategy returns the same result as a regular join.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchledger.functions.expressions import total
from matchledger.sources.scratch import scratch_table

BROADCAST_BYTES_CONFIG_KEY = "spark.matchledger.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20
_JOIN_TYPES = ("inner", "left", "semi", "anti")
# Broadcast size of one 64-bit Bloom filter slot.
_SLOT_BYTES = 40
# The false positive rate is 1% at the target load and 50% at the maximum load.
_KEYS_PER_SLOT, _MAX_KEYS_PER_SLOT = 4, 32


def broadcast_if_fits(df: DataFrame, row_bytes: str = "64") -> DataFrame:
    """Materialize a DataFrame and add a broadcast hint if it fits within the threshold.

    `row_bytes` is a SQL expression for a row's size. A larger DataFrame uses a shuffle join, and
    since it is read from a table, adaptive query execution can split any skewed key of that join.
    """
    df = scratch_table(df)
    can_broadcast = df.selectExpr(total(row_bytes)).first()[
        0
    ] <= _get_broadcast_threshold(df)
    return F.broadcast(df) if can_broadcast else df


def join_side_table(
    texts: DataFrame,
    side: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    row_bytes: str = "64",
    uses: str | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, shuffling as few rows of `texts` as possible.

    `row_bytes` is a SQL expression for the size of a row of `side`. `uses` optionally names a
    column that counts the texts with that row's key; it only affects the join strategy, so an
    estimate is enough. The result has the columns of `texts` followed by the non-key columns of
    `side`. Null keys never match. `texts` is scanned up to three times and must be deterministic.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {_JOIN_TYPES}, not {how!r}")
    side, threshold = scratch_table(side), _get_broadcast_threshold(side)
    frequency = f"double(greatest({uses or 0}, 0))"
    n_rows, n_bytes, total_frequency = side.selectExpr(
        "count(*)", total(row_bytes), total(frequency)
    ).first()
    if n_bytes <= threshold:
        return _join_on_key(texts, F.broadcast(side), join_keys, how)

    if total_frequency:
        # Each row's byte budget is proportional to its frequency, so the hot rows fit together.
        is_hot = F.expr(row_bytes) < F.expr(frequency) / total_frequency * threshold
        if not side.where(is_hot).isEmpty():
            hot_side = F.broadcast(side.where(is_hot))
            cold_texts = _join_on_key(texts, hot_side, join_keys, "anti")
            cold_joined = join_side_table(
                cold_texts, side.where(~is_hot), join_keys, how, row_bytes
            )
            if how == "anti":
                return cold_joined
            return _join_on_key(
                texts, hot_side, join_keys, "inner" if how == "left" else how
            ).union(cold_joined)

    n_slots = min(n_rows // _KEYS_PER_SLOT + 1, threshold // _SLOT_BYTES)
    if n_rows > n_slots * _MAX_KEYS_PER_SLOT:
        return _join_on_key(texts, side, join_keys, how)
    candidates, unmatched = _split_by_key_filter(texts, side, join_keys, n_slots)
    joined = _join_on_key(candidates, side, join_keys, how)
    if how in ("inner", "semi"):
        return joined
    nulls = [F.lit(None)] * (len(joined.columns) - len(texts.columns))
    return joined.union(unmatched.select("*", *nulls))


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(
            BROADCAST_BYTES_CONFIG_KEY, str(DEFAULT_BROADCAST_BYTES)
        )
    )


def _cast_join_key(
    df: DataFrame, side: DataFrame, join_keys: Sequence[str]
) -> list[Column]:
    """Cast the join keys of `df` to their types in `side` so that equal values hash the same."""
    return [df[name].cast(side.schema[name].dataType) for name in join_keys]


def _join_on_key(
    texts: DataFrame, side: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    side_keys = [side[name] for name in join_keys]
    conditions = [
        left == right
        for left, right in zip(_cast_join_key(texts, side, join_keys), side_keys)
    ]
    joined = texts.join(side, conditions, how)
    return joined if how in ("semi", "anti") else joined.drop(*side_keys)


def _split_by_key_filter(
    texts: DataFrame, side: DataFrame, join_keys: Sequence[str], n_slots: int
) -> tuple[DataFrame, DataFrame]:
    """Split `texts` into possible matches and definite non-matches with a Bloom filter on `side`."""
    slot, bitmask = _place(_cast_join_key(side, side, join_keys), n_slots)
    slots = side.groupBy(slot.alias("slot")).agg(F.bit_or(bitmask).alias("bits"))
    bloom_filter = F.broadcast(scratch_table(slots))

    text_keys = _cast_join_key(texts, side, join_keys)
    slot, bitmask = _place(text_keys, n_slots)
    conditions = [
        slot == bloom_filter["slot"],
        bloom_filter["bits"].bitwiseAND(bitmask) == bitmask,
    ]
    conditions += [column.isNotNull() for column in text_keys]
    return texts.join(bloom_filter, conditions, "semi"), texts.join(
        bloom_filter, conditions, "anti"
    )


def _place(key_cols: Sequence[Column], n_slots: int) -> tuple[Column, Column]:
    """Return a key's Bloom filter slot and the mask of the three bits it sets there."""
    key_hash = F.xxhash64(*key_cols)
    one = F.lit(1).cast("long")
    positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    )
    bits = (F.call_function("shiftleft", one, position) for position in positions)
    return F.pmod(key_hash, F.lit(n_slots)), reduce(
        lambda left, right: left.bitwiseOR(right), bits
    )
