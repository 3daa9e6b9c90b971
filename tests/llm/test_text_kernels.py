"""Test the array kernels shared by all operators against pure Python references."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matchledger.llm.corpus import sanitize_text
from matchledger.llm.kernels.edits import closest_span, distances_by_end, edit_distance
from matchledger.llm.kernels.hashing import hash_windows
from matchledger.llm.kernels.intervals import merged
from matchledger.llm.kernels.text import (
    tokenize_normalized,
    normalize_code_points,
    iter_slices,
    tokenize_on_whitespace,
    utf8_bytes,
)
from tests.llm.support import reference_edit_distance_row, to_string_array

TEXTS = st.lists(st.none() | st.text("ab é\t\n\x00 😀", max_size=40), max_size=6)
SYMBOLS = st.lists(st.integers(0, 2), max_size=70)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 3))
def test_hashes_are_equal_iff_word_ngrams_are_equal(texts, width):
    # Slicing gives the Arrow array a nonzero offset into its buffers.
    windows = hash_windows(
        tokenize_on_whitespace(
            utf8_bytes(to_string_array(["skip", *texts])[1:])
        ).hashes,
        width,
    )
    tokenized = [re.findall(r"[^ \t-\r]+", text or "") for text in texts]
    ngrams = [
        [tuple(row[i : i + width]) for i in range(len(row) - width + 1)]
        for row in tokenized
    ]
    assert windows.sizes.tolist() == [len(row) for row in ngrams]
    flat_ngrams = [ngram for row in ngrams for ngram in row]
    hashes = windows.values.tolist()
    assert (
        len(set(flat_ngrams))
        == len(set(hashes))
        == len(set(zip(flat_ngrams, hashes, strict=True)))
    )


def test_normalized_tokenization_ignores_case_and_punctuation_and_splits_ideographs():
    texts = to_string_array(["École, d'ÉTÉ!", "école d été", "日本語"])
    first, second, third = tokenize_normalized(normalize_code_points(texts)).hashes
    assert first.tolist() == second.tolist()
    assert len(third) == 3


@settings(deadline=None)
@given(TEXTS, st.integers(1, 50))
def test_slices_cover_each_row_exactly_once(texts, size):
    assert [
        text
        for row_slice in iter_slices(to_string_array(texts), size)
        for text in texts[row_slice]
    ] == texts


@settings(deadline=None)
@given(SYMBOLS, SYMBOLS, st.booleans())
def test_bit_parallel_edit_distances_match_reference(pattern, text, anchored):
    assert distances_by_end(pattern, text, anchored) == reference_edit_distance_row(
        pattern, text, anchored
    )


@settings(deadline=None)
@given(SYMBOLS, SYMBOLS)
def test_closest_span_minimizes_edit_distance(pattern, text):
    edits, start, end = closest_span(pattern, text, len(pattern))
    assert edits == min(reference_edit_distance_row(pattern, text, False))
    assert edits == edit_distance(pattern, text[start:end])


@given(st.lists(st.tuples(st.integers(0, 20), st.integers(1, 5))))
def test_merging_intervals_preserves_coverage(spans):
    union = merged((start, start + size) for start, size in spans)
    assert [i for span in union for i in range(*span)] == sorted(
        {i for start, size in spans for i in range(start, start + size)}
    )
    assert (np.diff(np.ravel(union)) > 0).all()


def test_replaces_invalid_utf8_bytes(spark):
    invalid_df = spark.range(1).select(F.expr("string(X'61FF62')").alias("text"))
    assert invalid_df.select(sanitize_text()).first()[0] == "a�b"
