"""Count tokens by field or section from a single encoding of each full document.

Encoding sections separately would miscount, since tokens can cross their boundaries. Instead, each
token's character span is mapped to a section, so the counts always sum to the document total.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchledger.llm.corpus import map_texts, sanitize_text
from matchledger.llm.kernels.attribution import count_by_section
from matchledger.llm.vocabularies import broadcast_vocabulary

# A token that crosses a boundary is attributed to the section containing most of its characters
# (ties go to the earlier section), its first character, or its last character.
ATTRIBUTION_RULES = ("majority", "first", "last")
_TOKEN_COUNTS_SCHEMA = (
    "doc_id long, section long, start long, end long,"
    " n_tokens long, n_crossing long, doc_tokens long"
)


def split_lines(text: str | Column = "text") -> Column:
    """Split a text into lines, keeping the line breaks."""
    return F.split(sanitize_text(text), r"(?<=\n)(?!\z)")


def count_tokens_by_section(
    docs: DataFrame,
    sections: Column,
    rule: str = "majority",
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Count tokens per section, where `sections` is the array of texts that make up a document.

    Columns: `doc_id`; the zero-based `section`; its `start` and `end` in code points; `n_tokens`;
    `n_crossing`, the boundary-crossing tokens attributed to it by `rule`; and `doc_tokens`, the
    document's total. `vocabulary_path` points to a `tokenizers` file. No shuffle is needed.

    A null section is empty and has no tokens, and a document without sections gets one empty one.
    Each row is counted independently, including duplicates and rows with a null id.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {ATTRIBUTION_RULES}, not {rule!r}")
    sections_or_default = F.when(F.size(sections) > 0, sections).otherwise(F.lit([""]))
    parts = F.transform(sections_or_default, lambda part: sanitize_text(part)).alias(
        "parts"
    )
    documents = docs.select(F.col("doc_id").cast("long"), parts).selectExpr(
        "doc_id",
        "array_join(parts, '') AS text",
        "transform(parts, p -> length(p)) AS lengths",
    )
    count_tokens = partial(
        count_by_section, broadcast_vocabulary(docs.sparkSession, vocabulary_path), rule
    )
    return map_texts(documents, count_tokens, _TOKEN_COUNTS_SCHEMA)


def count_tokens_by_field(
    docs: DataFrame,
    fields: Sequence[str],
    separator: str = "\n\n",
    rule: str = "majority",
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Apply `count_tokens_by_section` to documents made of columns such as title and body.

    A separator counts toward the preceding field. The added `field` column names each section.
    """
    *leading, last = (sanitize_text(field) for field in fields)
    sections = F.array(*(F.concat(field, F.lit(separator)) for field in leading), last)
    counts = count_tokens_by_section(docs, sections, rule, vocabulary_path)
    return counts.withColumn("field", F.lit(list(fields))[F.col("section")])
