"""BPE pre-tokenization: split texts into words using vectorized operations on bytes."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import lengths_to_offsets, run_start_mask

# Words are the matches of this pattern: contractions, runs of one character class, and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

_SIGN, _LETTER, _NUMBER, _SPACE, _EDGE = range(5)

# Sentinel placed before, between and after the texts. This byte never occurs in valid UTF-8.
_BOUNDARY_BYTE = b"\xff"


def build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    planes = np.arange(sys.maxunicode + 1, dtype="<u4").reshape(-1, 1 << 16)
    classes = np.concatenate([_classify_code_points(plane) for plane in planes])
    # Arrow treats the four ASCII separator control characters as whitespace, but Unicode does not.
    classes[0x1C:0x20] = _SIGN
    return classes


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    data = np.frombuffer(
        code_points.tobytes().decode("utf-32-le", "replace").encode(), np.uint8
    )
    buffers = [np.append(np.flatnonzero(~_is_continuation_byte(data)), len(data)), data]
    characters = pa.Array.from_buffers(
        pa.large_string(), len(code_points), [None, *map(pa.py_buffer, buffers)]
    )
    predicates = {
        _LETTER: pc.utf8_is_alpha,
        _NUMBER: pc.utf8_is_numeric,
        _SPACE: pc.utf8_is_space,
    }
    classes = np.full(len(code_points), _SIGN, np.uint8)
    for char_class, predicate in predicates.items():
        classes[predicate(characters).to_numpy(zero_copy_only=False)] = char_class
    return classes


def split_texts(
    texts: pa.Array, class_table: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split non-null texts, returning a flat array of words and the word count per text."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(_BOUNDARY_BYTE.join([b"", *encoded, _BOUNDARY_BYTE]), np.uint8)
    classes = _classify_bytes(data, class_table)
    starts = np.flatnonzero(_find_word_starts(data, classes)[classes != _EDGE])
    text_offsets = lengths_to_offsets([len(text) for text in encoded])
    buffers = [np.append(starts, text_offsets[-1]), b"".join(encoded)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
    )
    return words.dictionary_encode(), np.diff(starts.searchsorted(text_offsets))


def _classify_bytes(data: np.ndarray, class_table: np.ndarray) -> np.ndarray:
    """Label each byte with the class of the character it belongs to."""
    byte_table = class_table[:128].tobytes() + bytes([_EDGE] * 128)
    classes = np.frombuffer(bytearray(data).translate(byte_table), np.uint8)
    non_ascii = np.flatnonzero((data >= 128) & (data != ord(_BOUNDARY_BYTE)))
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    classes[non_ascii] = class_table[code_points][
        np.cumsum(~_is_continuation_byte(data[non_ascii])) - 1
    ]
    return classes


def _find_word_starts(data: np.ndarray, classes: np.ndarray) -> np.ndarray:
    is_start = run_start_mask(classes)

    # If text follows a whitespace run, the run's last character starts a new word. If that
    # character is a space, it becomes the prefix of the following word.
    last_space = np.flatnonzero((classes[:-1] == _SPACE) & (classes[1:] < _SPACE))
    is_start[last_space[data[last_space] == ord(" ")] + 1] = False
    while (is_continuation := _is_continuation_byte(data[last_space])).any():
        last_space -= is_continuation
    is_start[last_space] = True

    apostrophes = np.flatnonzero(is_start & (data == ord("'")))
    for contraction in _CONTRACTIONS:
        indices = apostrophes[:, None] + np.arange(len(contraction))
        matches = apostrophes[(data[indices] == list(contraction)).all(axis=1)]
        is_start[matches + 1], is_start[matches + len(contraction)] = False, True
    return is_start


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of UTF-8 continuation bytes."""
    return data >> 6 == 0b10
