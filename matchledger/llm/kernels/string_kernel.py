"""Blended-spectrum presence kernel and ridge regression on Nyström landmarks.

The kernel of two texts is the number of distinct character n-grams they share, over all lengths up
to a limit, divided by the geometric mean of their distinct n-gram counts. This equals the inner
product of their L2-normalized presence vectors, so a block of kernel values is one matrix product.
"""

import random
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from matchledger.llm.kernels.ragged import to_struct_array
from matchledger.llm.kernels.text import (
    normalize_code_points,
    split_batches,
    sliding_windows,
)

_TEXTS_PER_PRODUCT = 32
_MULTIPLIER = np.uint32(0x9E3779B1)
# Lengths, in words, of the excerpts that augment each training text. They help the model handle
# short texts, which share few n-grams with any landmark.
_EXCERPT_WORDS = (2, 6, 24)


@dataclass(frozen=True)
class Spectrum:
    """The n-grams of 1 to `max_length` characters, hashed to `2 ** bits` binary features."""

    max_length: int = 4
    bits: int = 16

    def presence(self, texts: pa.Array) -> np.ndarray:
        """Return a presence vector per text, ignoring case and treating punctuation as spaces."""
        windows = sliding_windows(normalize_code_points(texts), self.max_length)
        features = np.zeros(len(texts) << self.bits, bool)
        row_starts = windows.owners() << self.bits
        hashes = np.ones(len(windows.values), np.uint32)
        for characters in windows.values.T:
            hashes = ((hashes ^ (hashes >> 15)) + characters) * _MULTIPLIER
            features[row_starts + (hashes >> (32 - self.bits))] = True
        return features.reshape(len(texts), -1)

    def packed_presence(self, texts: pa.Array) -> pa.Array:
        """Return bit-packed presence vectors, whose size is independent of text length."""
        return pa.array(
            [np.packbits(row).tobytes() for row in self.presence(texts)], pa.binary()
        )

    def products(
        self,
        texts: pa.Array,
        matrix: np.ndarray,
        feature_ids: np.ndarray | slice = slice(None),
    ) -> np.ndarray:
        """Multiply L2-normalized presence vectors by a matrix with one row per selected feature."""
        blocks = []
        for start in range(0, len(texts), _TEXTS_PER_PRODUCT):
            features = self.presence(texts[start : start + _TEXTS_PER_PRODUCT])
            blocks.append(
                features[:, feature_ids].astype(np.float32)
                @ matrix
                / _l2_norms(features)
            )
        return np.concatenate(blocks)


def _l2_norms(features: np.ndarray) -> np.ndarray:
    return np.sqrt([[np.count_nonzero(row)] for row in features])


class Landmarks:
    """The regression's basis texts. Other texts are represented by their kernel values with these.

    Accepts either raw texts or their `packed_presence` vectors.
    """

    def __init__(self, spectrum: Spectrum, texts: Sequence[str] | Sequence[bytes]):
        if isinstance(texts[0], str):
            texts = spectrum.packed_presence(pa.array(texts)).to_pylist()
        features = (
            np.unpackbits([np.frombuffer(packed, np.uint8) for packed in texts], axis=1)
            > 0
        )
        self.spectrum = spectrum
        self.flags = np.flatnonzero(features.any(axis=0))
        self.vectors = (
            features[:, self.flags] / _l2_norms(features).astype(np.float32)
        ).T

    def kernels(self, texts: pa.Array) -> np.ndarray:
        return self.spectrum.products(texts, self.vectors, self.flags)

    def solve(self, moments: np.ndarray, ridge: float) -> np.ndarray:
        """Solve (K'K + ridge L) A = K'Y, where L is the kernel matrix of the landmarks.

        Returns the landmark vectors times A: one weight per feature and language. Scoring with
        these equals multiplying the kernel values for all landmarks by A, but is much cheaper.
        """
        n_landmarks = self.vectors.shape[1]
        gram, targets = np.split(
            moments.reshape(n_landmarks, -1), [n_landmarks], axis=1
        )
        # Diagonal jitter keeps the system nonsingular if two landmarks are near-duplicates.
        penalty = self.vectors.T @ self.vectors + 1e-4 * np.eye(n_landmarks)
        weights = np.zeros((1 << self.spectrum.bits, targets.shape[1]), np.float32)
        weights[self.flags] = self.vectors @ np.linalg.solve(
            gram + ridge * penalty, targets
        )
        return weights


def sum_moments(
    spectrum: Spectrum,
    packed_landmarks: Sequence[bytes],
    languages: Sequence[str],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch partial sums of [K'K, K'Y], for kernel values K and one-hot languages Y."""
    for batch in batches:
        landmarks = Landmarks(spectrum, packed_landmarks)
        moments = np.zeros(
            (len(packed_landmarks), len(packed_landmarks) + len(languages))
        )
        for rows in split_batches([batch]):
            examples = [
                sample
                for text in rows["text"].to_pylist()
                for sample in _augment_with_excerpts(text)
            ]
            labels = np.repeat(rows["lang"].to_pylist(), len(examples) // len(rows))
            kernels = landmarks.kernels(pa.array(examples))
            moments += kernels.T @ np.hstack(
                [kernels, labels[:, None] == np.array(languages)]
            )
        cells = np.arange(moments.size, dtype=np.int32)
        yield pa.record_batch({"cell": cells, "sum": moments.ravel()})


def _augment_with_excerpts(text: str) -> Iterator[str]:
    words, rng = text.split(), random.Random(text)
    yield text
    for length in _EXCERPT_WORDS:
        start = rng.randint(0, max(len(words) - length, 0))
        yield " ".join(words[start : start + length])


def best_classes(spectrum: Spectrum, weights: Broadcast, texts: pa.Array) -> pa.Array:
    """Return each text's highest-scoring weight column and its score, clipped to [0, 1]."""
    scores = spectrum.products(texts, weights.value)
    # Round the score, since further digits would depend on how the texts are batched.
    top_scores = scores.max(axis=1).clip(0, 1).round(4)
    return to_struct_array(
        column=scores.argmax(axis=1).astype(np.int32), output=top_scores
    )
