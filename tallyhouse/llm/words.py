"""Vectorized word tokenization and hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tallyhouse.llm.arrays import lengths_to_offsets, lengths_to_parent_indices

# Sets of word separator bytes. Each one includes the space character.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
NOT_ALPHABETIC = bytes(code for code in range(128) if not chr(code).isalpha())

# 2^64 divided by the golden ratio: an odd multiplier whose bits are well mixed.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words from a batch of texts, flattened in input order.

    ``ids`` holds each word's index in ``vocabulary``, ``starts`` and ``ends`` its byte offsets in
    its source text, and ``counts`` the number of words in each text.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of each word's source text."""
        return lengths_to_parent_indices(self.counts)

    def hashes(self) -> np.ndarray:
        return word_hashes(self.vocabulary)[self.ids]


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Split texts on ``separators``, lowercasing ASCII letters. A null text yields no words."""
    encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    data = b" ".join([b"", *encoded, b""]).lower()
    is_word_byte = bytes(code not in separators for code in range(256))
    word_mask = np.frombuffer(data.translate(is_word_byte), bool)
    boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]

    buffers = [lengths_to_offsets(ends - starts), data.translate(None, separators)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
    ).dictionary_encode()
    text_offsets = lengths_to_offsets([len(text) + 1 for text in encoded])
    counts = np.diff(starts.searchsorted(text_offsets))
    base_offsets = np.repeat(text_offsets[:-1], counts)
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        starts - base_offsets,
        ends - base_offsets,
        counts,
    )


def word_hashes(words: pa.Array) -> np.ndarray:
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))


def window_hashes(
    hashes: np.ndarray, parent_indices: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and 64-bit hash of each ``length``-element window within a parent."""
    n_windows = max(len(hashes) - length + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for offset in range(length):
        combined += hashes[offset : offset + n_windows]
        combined *= _HASH_MULTIPLIER
        combined ^= combined >> np.uint64(32)
    starts = np.flatnonzero(parent_indices[:n_windows] == parent_indices[length - 1 :])
    return starts, combined[starts]
