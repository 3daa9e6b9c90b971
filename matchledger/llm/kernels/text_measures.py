"""Text statistics for the heuristic quality rules: words, symbols, duplicate lines and n-grams."""

import numpy as np
import pyarrow as pa

from matchledger.llm.kernels.hashing import factorize_rows, hash_windows
from matchledger.llm.kernels.ragged import Ragged, ranges, to_struct_array
from matchledger.llm.kernels.text import (
    TextSpans,
    tokenize_normalized,
    normalize_code_points,
    is_whitespace,
    find_mask_spans,
    tokenize_on_whitespace,
    utf8_bytes,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 8


def measure(texts: pa.Array) -> pa.Array:
    data = utf8_bytes(texts)
    words = tokenize_on_whitespace(data)
    is_char_start = (data.values & 0xC0) != 0x80
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))[data.values]
    return to_struct_array(
        n_words=words.counts,
        word_chars=data.sizes
        - data.where(is_whitespace(data.values) | ~is_char_start).sizes,
        n_symbols=data.where(is_symbol).sizes,
        n_dup_lines=_count_duplicate_lines(data, words),
        n_repeat_words=_count_words_in_duplicate_ngrams(words.hashes),
        n_bare_words=tokenize_normalized(normalize_code_points(texts)).counts,
    )


def _count_duplicate_lines(data: Ragged, words: TextSpans) -> np.ndarray:
    """Count the non-blank lines that duplicate an earlier line of the same text."""
    lines = find_mask_spans(data, data.values != ord("\n"))
    first_word, end_word = np.searchsorted(words.starts, [lines.starts, lines.ends])
    nonblank_lines = lines.hashes.where(first_word < end_word)
    first_indices, _ = factorize_rows(nonblank_lines)
    return nonblank_lines.sizes - np.diff(
        np.searchsorted(first_indices, nonblank_lines.offsets)
    )


def _count_words_in_duplicate_ngrams(words: Ragged) -> np.ndarray:
    """Count the words covered by an n-gram that occurs more than once in the same text."""
    ngrams = hash_windows(words, REPEAT_WINDOW_WORDS)
    _, ngram_ids = factorize_rows(ngrams)
    starts = ranges(words.offsets[:-1], ngrams.sizes)[
        np.bincount(ngram_ids)[ngram_ids] > 1
    ]
    is_covered = np.zeros(len(words.values), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        is_covered[starts + offset] = True
    return words.where(is_covered).sizes
