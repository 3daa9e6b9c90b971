"""Language identification with a string kernel and one-versus-rest kernel ridge regression.

Fitting reads a bounded sample of labelled texts: tasks aggregate its kernel values against a few
hundred landmarks, and only that small system is solved on the driver. Prediction is a single pass
with no shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchledger.functions.expressions import named_columns, over
from matchledger.llm.corpus import text_udf, sanitize_text
from matchledger.llm.kernels.string_kernel import (
    Landmarks,
    Spectrum,
    best_classes,
    sum_moments,
)
from matchledger.sources.scratch import scratch_table

UNDETERMINED = "und"
# A model takes 256 KiB per language, so this limit bounds the broadcast size.
MAX_LANGUAGES = 256
_FITTING_TASKS = 8
_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with one weight per `spectrum` presence feature and language."""

    languages: list[str]
    spectrum: Spectrum
    weights: np.ndarray


def fit_language_model(
    labelled: DataFrame,
    texts_per_language: int = 1000,
    n_landmarks: int = 256,
    ridge: float = 0.01,
    spectrum: Spectrum = Spectrum(),
) -> LanguageModel:
    """Fit on `text` and `lang`, using at most `texts_per_language` distinct texts per language.

    Rows with no language or no letters are dropped, and texts are deduplicated. Sampling uses a
    hash of the text, so it doesn't depend on ids, row order or partitioning. If there are no valid
    rows, the model has no languages.
    """
    sample = _sample_per_language(labelled, texts_per_language)
    languages = sorted(row.lang for row in sample.select("lang").distinct().collect())
    if not languages:
        return LanguageModel(
            [], spectrum, np.zeros((1 << spectrum.bits, 0), np.float32)
        )
    landmark_texts = sample.where(F.col("draw") <= -(-n_landmarks // len(languages)))
    presence_flags = landmark_texts.select(
        text_udf(spectrum.packed_presence, "binary")("text")
    )
    landmarks = sorted({bytes(packed) for (packed,) in presence_flags.collect()})
    partial_sums = (
        sample.repartition(_FITTING_TASKS, F.col("draw") % _FITTING_TASKS**2)
        .sortWithinPartitions("draw", "lang")
        .mapInArrow(
            partial(sum_moments, spectrum, landmarks, languages), "cell int, sum double"
        )
    )
    moments = (
        partial_sums.groupBy("cell")
        .agg(*named_columns(sum="sum(sum)"))
        .toArrow()
        .sort_by("cell")
    )
    weights = Landmarks(spectrum, landmarks).solve(moments["sum"].to_numpy(), ridge)
    return LanguageModel(languages, spectrum, weights)


def _sample_per_language(labelled: DataFrame, texts_per_language: int) -> DataFrame:
    """Sample each language's distinct texts with the smallest hashes, with their rank in `draw`."""
    valid_texts = (
        labelled.select(F.col("lang").cast("string"), sanitize_text().alias("text"))
        .where(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
        .withColumn("lot", F.xxhash64("text") / 2.0**64 + 0.5)
    )
    counts = scratch_table(
        valid_texts.groupBy("lang").agg(*named_columns(n="approx_count_distinct(lot)"))
    )
    if counts.count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    # Downsample to about twice the sample size first to avoid shuffling all of a large language.
    is_sampled = F.col("lot") * F.col("n") <= 2 * texts_per_language + 32
    downsampled = valid_texts.join(F.broadcast(counts), "lang").where(is_sampled)
    rank_window = Window.partitionBy("lang").orderBy("lot", "text")
    ranked = downsampled.distinct().select(
        "lang", "text", *over(rank_window, draw="row_number()")
    )
    return scratch_table(ranked.where(F.col("draw") <= texts_per_language))


def _predict_language(docs: DataFrame, model: LanguageModel) -> tuple[Column, Column]:
    """Return columns for the most likely language of `text` and its score."""
    if not model.languages:
        return F.lit(UNDETERMINED), F.lit(0.0)
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    classify = text_udf(
        partial(best_classes, model.spectrum, weights), "column int, output double"
    )
    prediction = classify(sanitize_text())
    has_letter = sanitize_text().rlike(_LETTER)
    return (
        F.when(has_letter, F.lit(model.languages)[prediction["column"]]).otherwise(
            UNDETERMINED
        ),
        F.when(has_letter, prediction["output"]).otherwise(0.0),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, the predicted language `lang_pred` of its full text, and `score`.

    The score is that language's regression output, clipped to 0..1: near 1 for a typical text,
    about 0.5 for an even mix of two languages and near 0 for an unknown script. A tie goes to the
    language that sorts first. A text that is null or has no letters gets `und` with score 0, as
    does every text if the model has no languages.
    """
    language, score = _predict_language(docs, model)
    return docs.select("doc_id", language.alias("lang_pred"), score.alias("score"))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.2
) -> DataFrame:
    """Keep rows whose text contains a letter and scores at least `min_score` for some language.

    Each row is scored on its text alone. If the model has no languages, only the letter check runs.
    """
    docs_with_letters = docs.where(sanitize_text().rlike(_LETTER))
    if not model.languages:
        return docs_with_letters
    return docs_with_letters.where(_predict_language(docs, model)[1] >= min_score)
