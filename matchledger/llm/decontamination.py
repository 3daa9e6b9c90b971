"""Detect benchmark contamination in documents, including lightly edited copies of benchmark items.

Items and documents are compared word by word, ignoring case and punctuation. An item matches a
document if some span of the document is within the item's maximum word-level edit distance
(insertions, deletions and substitutions). The search has no false negatives. The benchmark index is
broadcast to avoid shuffling the corpus; a benchmark too large to broadcast is searched in blocks.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchledger.functions.expressions import named_columns, total
from matchledger.llm.corpus import broadcast_kernel, text_udf, sanitize_text
from matchledger.llm.kernels.pigeonhole import PieceIndex
from matchledger.sources.scratch import scratch_table

ERROR_PERCENT = 20
# The index for a block of this size takes about 12 MB.
BLOCK_BYTES = 4 * 2**20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = ERROR_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the benchmark `matches` for each document.

    `benchmark` has `item_id` and `text` columns. An item's maximum edit distance is `error_percent`
    of its word count, rounded down. Each match holds the `item_id`, the number of `edits`, and
    `start` and `end` offsets in code points. It is the item's occurrence with the fewest edits,
    with ties broken by earliest position.

    Null texts and items without words never match, and duplicate items count once. All other items
    are searched, so filter out any that are too short to indicate contamination. Each row of `docs`
    is evaluated independently, including duplicates and rows with a null id.
    """
    match_cols = _iter_match_columns(benchmark, error_percent, block_bytes)
    doc_matches = docs.select("doc_id", "text", next(match_cols).alias("matches"))
    for match_col in match_cols:
        doc_matches = scratch_table(doc_matches).withColumn(
            "matches", F.concat("matches", match_col)
        )
    return doc_matches.select(
        "doc_id",
        *named_columns(
            contaminated="size(matches) > 0",
            n_items="bigint(size(matches))",
            matches="sort_array(matches)",
        ),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = ERROR_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the documents that `find_contamination` would flag."""
    match_cols = _iter_match_columns(benchmark, error_percent, block_bytes)
    clean_docs = docs.where(F.size(next(match_cols)) == 0)
    for match_col in match_cols:
        clean_docs = scratch_table(clean_docs).where(F.size(match_col) == 0)
    return clean_docs


def _iter_match_columns(
    benchmark: DataFrame, error_percent: int, block_bytes: int
) -> Iterator[Column]:
    """Yield a column of matches in `text` for each benchmark block. Always yields at least one."""
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must lie in 0..99")
    items = scratch_table(
        benchmark.select("item_id", sanitize_text().alias("text")).distinct()
    )
    n_blocks = (
        items.selectExpr(total("octet_length(text) + 16")).first()[0] // block_bytes + 1
    )
    id_type = dict(items.dtypes)["item_id"]
    for block in range(n_blocks):
        block_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        )
        item_ids, texts = (
            column.combine_chunks() for column in block_items.toArrow().columns
        )
        index = PieceIndex(item_ids, texts, error_percent)
        yield _matches(broadcast_kernel(items.sparkSession, index), id_type)


def _matches(index: Broadcast, id_type: str) -> Column:
    def search(texts: pa.Array) -> pa.Array:
        return index.value.search(texts)

    return_type = (
        f"array<struct<item_id: {id_type}, edits: long, start: long, end: long>>"
    )
    return text_udf(search, return_type)(sanitize_text())
