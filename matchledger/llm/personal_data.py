"""Detect and mask personally identifiable information (PII) in one pass, without a shuffle.

Patterns match candidate spans, validators such as the Luhn and mod-97 checks confirm them, and
context words adjust their score. The PII kinds and their rules are in `kernels.recognizers`.
"""

from functools import partial

from pyspark.sql import DataFrame

from matchledger.llm.corpus import text_udf, sanitize_text, with_text
from matchledger.llm.kernels.recognizers import find_spans, mask_spans

MIN_SCORE = 0.5
# Use large batches: patterns are recompiled for each one, and the search needs little memory.
_BATCH_BYTES = 4 * 2**20


def detect_pii(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return every row's `doc_id` and PII `spans`, each with `kind`, `start`, `end` and `score`.

    Offsets are in code points and ends are exclusive. Spans are sorted by start, with ties broken
    by recogniser order. Email addresses, IP addresses, card numbers and phone numbers may overlap;
    any other span is dropped if an earlier one covers it. A null text has no spans. Each row is
    scanned independently, including duplicates and rows with a null id.
    """
    return_type = "array<struct<kind: string, start: long, end: long, score: double>>"
    spans_udf = text_udf(partial(find_spans, min_score), return_type, _BATCH_BYTES)
    return docs.select("doc_id", spans_udf(sanitize_text()).alias("spans"))


def mask_pii(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace each span found by `detect_pii` with a tag such as `<EMAIL>`.

    Rows without a span are returned unchanged. In masked rows, `n_chars` is updated if present.
    """
    mask_udf = text_udf(partial(mask_spans, min_score), "string", _BATCH_BYTES)
    return with_text(docs, mask_udf(sanitize_text()))
