"""Evaluate document quality with heuristic rules and per-language perplexity thresholds.

Gibberish and text in the wrong language have unusually high perplexity, while filler and
boilerplate have unusually low perplexity, so each language has both an upper and a lower bound.

A model overestimates the likelihood of its own training data. Each language is therefore split into
two folds, with duplicates in the same fold, and each fold is scored by the other fold's model.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchledger.functions.expressions import named_columns
from matchledger.llm.corpus import text_udf, sanitize_text
from matchledger.llm.kernels.text_measures import measure
from matchledger.llm.kneser_ney import ORDER, fit_models, compute_log_probabilities
from matchledger.llm.side_tables import broadcast_if_fits

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
# Converts a median absolute deviation (MAD) to a standard deviation for a normal distribution.
_MAD_SCALE_FACTOR = 1.4826


@dataclass(frozen=True)
class PerplexityThresholds:
    """Limits on how far a text's log perplexity may deviate from the median for its language.

    Log perplexity is a mean over words, so its standard error shrinks with the square root of the
    word count. The accepted range extends `n_deviations` standard errors each way, and at least a
    factor of `min_ratio`, so it rejects outliers rather than a fixed fraction. A language has no
    bounds unless each fold has at least `min_documents` that pass the heuristic rules.
    """

    n_deviations: float = 4.0
    min_ratio: float = 4.0
    min_documents: int = 10


def evaluate_quality(
    docs: DataFrame,
    order: int = ORDER,
    thresholds: PerplexityThresholds = PerplexityThresholds(),
) -> DataFrame:
    """Compute quality metrics and a keep/drop decision for every row from its `text` and `lang`.

    Columns: `doc_id`; `n_words`, split on ASCII whitespace; `word_chars`; `n_symbols`;
    `n_dup_lines`; `n_repeat_words`, the words in repeated 8-grams; `base_failed`, for too few
    words or too many repeated ones; `kept`; the `perplexity` per alphanumeric word; and its bounds,
    `min_perplexity` and `max_perplexity`. A row is kept if it passes the heuristic rules and either
    falls within the inclusive bounds or has none.

    A null `lang` is treated as a separate language and a null text as empty. Every row is counted
    and evaluated, including duplicates and rows with a null id.
    """
    texts = docs.select(
        "doc_id", F.xxhash64("lang").alias("language"), sanitize_text().alias("text")
    )
    texts = texts.withColumn("half", F.xxhash64("text") < 0)
    models = fit_models(
        texts.withColumn("model", F.xxhash64("language", "half")), order
    )

    metrics_udf = text_udf(
        measure,
        ", ".join(f"{name} long" for name in (*QUALITY_METRICS, "n_bare_words")),
    )
    held_out = texts.withColumn("model", F.xxhash64("language", ~F.col("half")))
    passthrough_cols = [
        "doc_id",
        "language",
        "half",
        metrics_udf("text").alias("measures"),
    ]
    scored = compute_log_probabilities(held_out, models, passthrough_cols)
    evaluated = scored.selectExpr(
        "*", "measures.*", "greatest(measures.n_bare_words, 1) AS n"
    ).select(
        "*",
        *named_columns(
            surprise="round(-log_probability / n, 3)",
            base_failed=f"n_words < {MIN_WORDS}"
            f" OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words",
        ),
    )
    baselines = _compute_language_baselines(
        evaluated.where("NOT base_failed"), thresholds.min_documents
    )
    margin = f"greatest({thresholds.n_deviations} * noise / sqrt(n), ln({thresholds.min_ratio}))"
    return evaluated.join(baselines, "language", "left").select(
        "doc_id",
        *QUALITY_METRICS,
        "base_failed",
        *named_columns(
            kept=f"NOT base_failed AND coalesce(abs(surprise - usual) <= {margin}, true)",
            perplexity="exp(surprise)",
            min_perplexity=f"exp(usual - {margin})",
            max_perplexity=f"exp(usual + {margin})",
        ),
    )


def _compute_language_baselines(evaluated: DataFrame, min_documents: int) -> DataFrame:
    """Compute each language's median log perplexity (`usual`) and scaled per-word MAD (`noise`).

    Both are exact medians, computed from histograms so no task receives all of a language's rows.
    """
    medians = broadcast_if_fits(
        evaluated.groupBy("language", "half", "surprise")
        .count()
        .groupBy("language")
        .agg(
            *named_columns(
                usual="percentile(surprise, 0.5, count)",
                smaller_half="least(sum(if(half, count, 0)), sum(if(half, 0, count)))",
            )
        )
        .where(F.col("smaller_half") >= min_documents)
    )
    return broadcast_if_fits(
        evaluated.join(medians, "language")
        .groupBy(
            "language",
            "usual",
            *named_columns(miss="round(abs(surprise - usual) * sqrt(n), 2)"),
        )
        .count()
        .groupBy("language", "usual")
        .agg(
            *named_columns(noise=f"{_MAD_SCALE_FACTOR} * percentile(miss, 0.5, count)")
        )
    )
