"""Encode texts to token ids and character offsets with a `tokenizers` vocabulary."""

import json
from array import array
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from matchledger.llm.kernels.ragged import Ragged, sizes_to_offsets
from matchledger.llm.kernels.text import utf8_to_strings, utf8_bytes

# Large slices are more efficient because each distinct word is looked up only once per slice.
ENCODER_SLICE_BYTES = 2**21
_MAX_WORD_BYTES = 6 * 2**20
_WORDS_PER_CALL = 512


class Encoder:
    """Encoder for any vocabulary. Calls the tokenizer once per text and adds no special tokens."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def ids(self, texts: pa.Array) -> Ragged:
        return self._gather(texts, "ids", np.dtype("<u4"))

    def spans(self, texts: pa.Array) -> Ragged:
        """Return each token's start and end offsets within its text, in code points.

        A token that covers only part of a multi-byte character spans the whole character.
        """
        return self._gather(texts, "offsets", np.dtype((np.int64, 2)))

    def _gather(self, texts: pa.Array, field: str, dtype: np.dtype) -> Ragged:
        encodings = (
            self.tokenizer.encode(text or "", add_special_tokens=False)
            for text in texts.to_pylist()
        )
        rows = [np.fromiter(getattr(encoding, field), dtype) for encoding in encodings]
        return Ragged(
            np.concatenate(rows), sizes_to_offsets([len(row) for row in rows])
        )


class ByteLevelEncoder(Encoder):
    """Caching encoder for plain byte-level BPE. Same output as `Encoder`, several times faster.

    These vocabularies never merge a visible character with a following space. A text can therefore
    be encoded word by word, each with its leading space, and the token ids can be cached per word.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        vocabulary = self.tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._words = pa.array([], pa.large_string())
        self._word_ids = Ragged(np.zeros(0, "<u4"), sizes_to_offsets([]))

    def ids(self, texts: pa.Array) -> Ragged:
        data = utf8_bytes(texts)
        is_boundary = _is_word_start(data.values)
        is_boundary[data.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = utf8_to_strings(Ragged(data.values, bounds)).dictionary_encode()
        cache_indices = self._remember(words.dictionary)
        ids_by_word = self._word_ids.take(cache_indices[words.indices.to_numpy()])
        return Ragged(
            ids_by_word.values,
            ids_by_word.offsets[np.searchsorted(bounds, data.offsets)],
        )

    def spans(self, texts: pa.Array) -> Ragged:
        data, ids = utf8_bytes(texts), self.ids(texts)
        # Map each byte offset to the number of characters that start before it.
        char_offsets = sizes_to_offsets((data.values & 0xC0) != 0x80)
        bounds = sizes_to_offsets(self._token_bytes[ids.values])
        spans = np.stack(
            [char_offsets[bounds[:-1] + 1] - 1, char_offsets[bounds[1:]]], axis=1
        )
        spans -= np.repeat(char_offsets[data.offsets[:-1]], ids.sizes)[:, None]
        return ids.holding(spans)

    def _forget_half(self) -> None:
        """Shrink the cache to half its limit. Keep the oldest entries, as common words appear early."""
        keep_indices = np.arange(
            np.searchsorted(utf8_bytes(self._words).offsets, _MAX_WORD_BYTES // 2) - 1
        )
        self._words, self._word_ids = self._words.take(
            keep_indices
        ), self._word_ids.take(keep_indices)

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any new words, and return each word's cache index. Words must be unique."""
        if len(utf8_bytes(self._words).values) > _MAX_WORD_BYTES:
            self._forget_half()
        # `index_in` rehashes its second argument on every call, so pass the smaller array there.
        input_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        data = utf8_bytes(new_words)
        cached_ids = self._word_ids
        ids = self._encode_words(data)
        ends = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), data.offsets[1:]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._word_ids = Ragged(
            np.append(cached_ids.values, ids),
            np.append(cached_ids.offsets, len(cached_ids.values) + ends),
        )
        # Arrow's allocator would otherwise retain the memory of every previous copy of the cache.
        pa.default_memory_pool().release_unused()
        return cache_indices

    def _encode_words(self, words: Ragged) -> np.ndarray:
        """Return the concatenated token ids of all words.

        Adjacent words share a tokenizer call when no token can span their boundary.
        """
        is_break = ~_is_word_start(words.values)[words.offsets]
        is_break[::_WORDS_PER_CALL] = True
        ids = array("I")
        for chunk in utf8_to_strings(
            Ragged(words.values, words.offsets[is_break])
        ).to_pylist():
            ids.fromlist(
                self.tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[
                    0
                ].ids
            )
        return np.asarray(ids, "<u4")


def _is_word_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets that are guaranteed token boundaries.

    These occur between a letter a-z and a full stop or comma, and before a space that follows a
    visible ASCII character or a two-byte character at or above U+00C0.
    """
    padded = np.pad(data, (2, 1))
    lead = padded[:-2]
    prev = padded[1:-1]
    curr = padded[2:]
    follows_visible = ((prev > 0x20) & (prev < 0x7F)) | (
        (lead >= 0xC3) & (lead <= 0xDF)
    )
    is_punct_boundary = (
        (prev >= ord("a"))
        & (prev <= ord("z"))
        & ((curr == ord(".")) | (curr == ord(",")))
    )
    return is_punct_boundary | (follows_visible & (curr == ord(" ")))


@dataclass
class Vocabulary:
    """The contents of a `tokenizers` JSON file. When broadcast, a worker's tasks share one encoder."""

    definition: str

    @cached_property
    def encoder(self) -> Encoder:
        """The fastest encoder that gives exact results for this vocabulary."""
        is_plain = _is_plain_byte_level(json.loads(self.definition))
        return (ByteLevelEncoder if is_plain else Encoder)(self.definition)


def _is_plain_byte_level(parts: dict) -> bool:
    pre_tokenizer = parts.get("pre_tokenizer") or {}
    post_processor = parts.get("post_processor") or {}
    return (
        parts.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not post_processor.get("trim_offsets")
        and not parts["model"].get("end_of_word_suffix")
        and not parts["model"].get("continuing_subword_prefix")
        and all(_stays_within_a_word(token) for token in parts.get("added_tokens", []))
    )


def _stays_within_a_word(token: dict) -> bool:
    content = token["content"]
    has_word_boundary = _is_word_start(
        np.frombuffer(f"a{content}".encode(), np.uint8)
    ).any()
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return content.isascii() and not has_word_boundary and not is_context_sensitive
