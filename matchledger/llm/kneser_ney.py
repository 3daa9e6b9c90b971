"""Character n-gram models with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Spark counts and smooths every n-gram; nothing is pruned. Characters need no tokenizer and suit
scripts without spaces. Multiple models, such as one per language, are fitted together.

A model is stored as one weight per n-gram, such that a text's log probability is the sum of the
weights of its n-grams of all lengths, with 0 for unseen n-grams. An n-gram's weight is its log
probability gain over backing off, plus its log backoff weight as the next character's context.
This lets the sum be split: the most frequent n-grams are broadcast as sorted hash arrays, and any
that don't fit in the broadcast are added with a join, so the result stays exact.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchledger.functions.expressions import named_columns, over
from matchledger.llm.corpus import broadcast_kernel, map_texts, text_udf
from matchledger.llm.kernels.ngrams import WeightArrays, count_grams, gram_keys
from matchledger.llm.side_tables import broadcast_if_fits
from matchledger.operators.frames import union_all
from matchledger.sources.scratch import scratch_table

ORDER = 5
# At 12 bytes per n-gram, the broadcast takes 48 MB in every Python worker.
MAX_BROADCAST_NGRAMS = 4_000_000
# Unigrams back off to a uniform distribution over all Unicode code points.
N_CODE_POINTS = 0x110000
_PARTIAL_SUMS_SCHEMA = "known double, elsewhere array<struct<key: long, times: long>>"


@dataclass(frozen=True)
class NgramModels:
    """Fitted models. `weights` holds each n-gram's `key`, `weight` and `level` (log2 frequency)."""

    order: int
    weights: DataFrame


def fit_models(texts: DataFrame, order: int = ORDER) -> NgramModels:
    """Fit one model on `text` for each `model` (a 64-bit hash). Neither column may be null."""
    if order < 2:
        raise ValueError("order must be at least 2")
    terms = scratch_table(_apply_discounts(_compute_adjusted_counts(texts, order)))
    lower_order = None
    gains = []
    for length in range(1, order + 1):
        ngrams = terms.where(F.col("length") == length)
        if lower_order is None:
            ngrams = ngrams.withColumn("lower", F.lit(1 / N_CODE_POINTS))
        else:
            ngrams = ngrams.withColumn("suffix", F.expr("substring(gram, 2)"))
            ngrams = ngrams.join(lower_order, ["model", "suffix"])
        ngrams = ngrams.select(
            *("model", "gram", "level"),
            *named_columns(
                probability="own + backoff * lower",
                weight="log1p(own / (backoff * lower))",
            ),
        )
        if length < order:
            ngrams = scratch_table(ngrams)
            lower_order = ngrams.selectExpr(
                "model", "gram AS suffix", "probability AS lower"
            )
        gains.append(ngrams.drop("probability"))

    contexts = terms.where("is_first_of_context").selectExpr(
        "model",
        "left(gram, length - 1) AS gram",
        "context_level AS level",
        "ln(backoff) AS weight",
    )
    by_ngram = union_all([contexts, *gains[:-1]]).groupBy("model", "gram")
    weights = by_ngram.agg(
        *named_columns(level="max(level)", weight="sum(weight)")
    ).unionByName(gains[-1])
    key = text_udf(gram_keys, "long")("gram", "model")
    keyed_weights = weights.select(
        key.alias("key"), F.col("weight").cast("float"), "level"
    )
    return NgramModels(order, scratch_table(keyed_weights))


def _compute_adjusted_counts(texts: DataFrame, order: int) -> DataFrame:
    """Compute each n-gram's raw `frequency` and `count` (continuation count for lower orders)."""
    by_model = texts.select("model", "text").sortWithinPartitions("model")
    schema = "model long, gram string, frequency long"
    partial_counts = map_texts(by_model, partial(count_grams, order), schema)
    highest_order = partial_counts.groupBy("model", "gram").agg(
        *named_columns(frequency="sum(frequency)")
    )
    tables = [scratch_table(highest_order).withColumn("count", F.col("frequency"))]
    for _ in range(order - 1):
        by_suffix = tables[-1].groupBy(
            "model", *named_columns(gram="substring(gram, 2)")
        )
        lower_order = by_suffix.agg(
            *named_columns(frequency="sum(frequency)", count="count(*)")
        )
        tables.append(scratch_table(lower_order))
    return union_all(tables).withColumn("length", F.length("gram"))


def _apply_discounts(counts: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted probability (`own`) and its context's `backoff` weight."""

    def count_of_counts_sql(count: int) -> str:
        return f"count_if(count = {count})"

    def discount_sql(count: int) -> str:
        """Build the standard count-of-counts estimate, falling back to half the count if invalid."""
        scale = f"try_divide({count_of_counts_sql(1)}, {count_of_counts_sql(1)} + 2 * {count_of_counts_sql(2)})"
        ratio = f"try_divide({count_of_counts_sql(count + 1)}, {count_of_counts_sql(count)})"
        estimate = f"{count} - {count + 1} * {scale} * {ratio}"
        return f"if({estimate} > 0 AND {estimate} < {count}, {estimate}, {count / 2}D)"

    discounts = counts.groupBy("model", "length").agg(
        *named_columns(
            discounts=f"array({discount_sql(1)}, {discount_sql(2)}, {discount_sql(3)})"
        )
    )
    discounted = counts.join(
        broadcast_if_fits(discounts, "96"), ["model", "length"]
    ).select("*", *named_columns(discount="discounts[least(count, 3) - 1]"))
    # Window partitions are bounded: even a frequent context has at most one row per character.
    context_window = Window.partitionBy("model", F.expr("left(gram, length - 1)"))
    totals = over(
        context_window,
        total="sum(count)",
        freed="sum(discount)",
        uses="sum(frequency)",
        first="min(gram)",
    )
    return (
        discounted.drop("discounts")
        .select("*", *totals)
        .select(
            *("model", "gram", "length"),
            *named_columns(
                own="float((count - discount) / total)",
                backoff="float(freed / total)",
                level="int(log2(frequency))",
                context_level="int(log2(uses))",
                is_first_of_context="gram = first",
            ),
        )
    )


def compute_log_probabilities(
    texts: DataFrame,
    models: NgramModels,
    keep_columns: Sequence[str | Column],
    max_broadcast_ngrams: int = MAX_BROADCAST_NGRAMS,
) -> DataFrame:
    """Return `keep_columns` and the natural `log_probability` of each `text`, including its end.

    Each row is scored by its `model`. A model with no training text treats all n-grams as unseen.
    """
    top_ngrams = _collect_most_frequent_ngrams(models, max_broadcast_ngrams)
    broadcast_weights = broadcast_kernel(texts.sparkSession, top_ngrams)

    def score(texts: pa.Array, model_ids: pa.Array) -> pa.Array:
        return broadcast_weights.value.score(texts, model_ids)

    partial_sums = text_udf(score, _PARTIAL_SUMS_SCHEMA)("text", "model")
    uniform_log_prob = (F.length("text") + models.order - 1) * -float(
        np.log(N_CODE_POINTS)
    )
    scored = scratch_table(
        texts.sortWithinPartitions("model")
        .select(
            F.struct(*keep_columns).alias("row"),
            uniform_log_prob.alias("base"),
            partial_sums.alias("sums"),
        )
        .selectExpr("row", "base + sums.known AS known", "sums.elsewhere")
        .withColumn("row_id", F.monotonically_increasing_id())
    )
    if top_ngrams.is_complete:
        return scored.selectExpr("row.*", "known AS log_probability")
    remaining_sums = (
        scored.select("row_id", F.inline("elsewhere"))
        .join(models.weights, "key")
        .groupBy("row_id")
        .agg(*named_columns(rest="sum(times * double(weight))"))
    )
    return scored.join(remaining_sums, "row_id", "left").selectExpr(
        "row.*", "known + coalesce(rest, 0) AS log_probability"
    )


def _collect_most_frequent_ngrams(models: NgramModels, max_ngrams: int) -> WeightArrays:
    """Collect as many complete frequency levels as fit in `max_ngrams`, highest level first."""
    counts = dict(models.weights.groupBy("level").count().collect())
    levels = [
        cutoff
        for cutoff in counts
        if sum(counts[level] for level in counts if level >= cutoff) <= max_ngrams
    ]
    selected = models.weights.where(F.col("level").isin(levels)).select("key", "weight")
    keys, weights = (
        column.to_numpy() for column in selected.toArrow().sort_by("key").columns
    )
    return WeightArrays(
        models.order, keys, weights, is_complete=len(levels) == len(counts)
    )
