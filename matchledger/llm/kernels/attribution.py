"""Assign tokens to document sections with an interval join on character spans."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from matchledger.llm.kernels.bpe import ENCODER_SLICE_BYTES
from matchledger.llm.kernels.ragged import Ragged, sizes_to_offsets, ranges
from matchledger.llm.kernels.text import split_batches


def assign_tokens_to_sections(
    spans: np.ndarray, bounds: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's section index and whether the token crosses a section boundary.

    Section `i` is [bounds[i], bounds[i + 1]). Tokens and sections are both sorted, so the interval
    join is two binary searches. Only tokens that cross a boundary have multiple candidate sections.
    """
    starts, ends = spans.T
    first = np.searchsorted(bounds, starts, "right") - 1
    last = np.maximum(np.searchsorted(bounds, ends, "left") - 1, first)
    is_crossing = first != last
    if rule != "majority":
        return (first if rule == "first" else last), is_crossing
    n_candidates = (last - first + 1)[is_crossing]
    token = np.repeat(np.flatnonzero(is_crossing), n_candidates)
    section = ranges(first[is_crossing], n_candidates)
    overlap = np.diff(
        spans[token].clip(bounds[section, None], bounds[section + 1, None])
    )[:, 0]
    first[is_crossing] = section[
        np.lexsort((section, -overlap, token))[sizes_to_offsets(n_candidates)[:-1]]
    ]
    return first, is_crossing


def count_by_section(
    vocabulary: Broadcast, rule: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-section token counts from rows of `doc_id`, `text` and section `lengths`."""
    for batch in split_batches(batches, ENCODER_SLICE_BYTES // 2):
        lengths_col = batch["lengths"]
        lengths = Ragged(
            lengths_col.flatten().to_numpy(),
            sizes_to_offsets(lengths_col.value_lengths().to_numpy()),
        )
        # Offsets are relative to the concatenation of all documents in the slice.
        bounds = sizes_to_offsets(lengths.values)
        doc_indices = lengths.owners()
        doc_starts = bounds[lengths.offsets[:-1]]
        tokens = vocabulary.value.encoder.spans(batch["text"])
        spans = tokens.values + np.repeat(doc_starts, tokens.sizes)[:, None]
        sections, is_crossing = assign_tokens_to_sections(spans, bounds, rule)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "section": ranges(0, lengths.sizes),
                "start": bounds[:-1] - doc_starts[doc_indices],
                "end": bounds[1:] - doc_starts[doc_indices],
                "n_tokens": np.bincount(sections, minlength=len(doc_indices)),
                "n_crossing": np.bincount(
                    sections[is_crossing], minlength=len(doc_indices)
                ),
                "doc_tokens": tokens.sizes[doc_indices],
            }
        )
