r"""Vectorized pre-tokenization: split batches of text into the words that byte-level BPE merges within.

The splits match those of the regex

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Split points depend only on the classes of adjacent characters, so they can be computed with array operations.
"""

from __future__ import annotations

import re
from collections.abc import Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termbook.llm.support.arrays import (
    binary_array,
    get_bytes_and_offsets,
    concat_ranges,
)

CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def _classify_characters(characters: pa.Array) -> np.ndarray:
    is_space = pc.match_substring_regex(characters, r"[\t-\r\x{85}\pZ]")
    masks = [pc.utf8_is_alpha(characters), pc.utf8_is_numeric(characters), is_space]
    return np.select(
        [np.asarray(mask) for mask in masks], [_LETTER, _NUMBER, _SPACE], _OTHER
    ).astype(np.uint8)


_ASCII_CLASSES = (
    _classify_characters(pa.array([chr(code) for code in range(128)]))
    .tobytes()
    .ljust(256, b"\0")
)


def split_words(
    texts: pa.Array, special_tokens: Collection[bytes] = ()
) -> tuple[pa.Array, np.ndarray]:
    """Return all words as a binary array, and each text's offset into it. Each special token is one word."""
    data, offsets = get_bytes_and_offsets(texts)
    content = data.tobytes()
    special_spans = _find_special_tokens(content, offsets, special_tokens)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[special_spans] = True
    classes = _classify_bytes(content)

    is_split = is_boundary.copy()
    is_split[1:-1] |= classes[1:] != classes[:-1]
    _split_off_last_space(data, classes, is_boundary, is_split)
    _join_contractions(data, is_boundary, is_split)
    is_split[
        concat_ranges(
            special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
        )
    ] = False

    split_offsets = np.flatnonzero(is_split)
    return binary_array(data, split_offsets), np.searchsorted(split_offsets, offsets)


def _find_special_tokens(
    content: bytes, offsets: np.ndarray, special_tokens: Collection[bytes]
) -> np.ndarray:
    spans = []
    if found_tokens := sorted(
        (token for token in special_tokens if token in content), key=len, reverse=True
    ):
        pattern = re.compile(b"|".join(map(re.escape, found_tokens)))
        spans = [
            match.span()
            for bounds in zip(offsets, offsets[1:])
            for match in pattern.finditer(content, *bounds)
        ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _classify_bytes(content: bytes) -> np.ndarray:
    """Return the class of the UTF-8 character that each byte belongs to."""
    data = np.frombuffer(content, np.uint8)
    classes = np.frombuffer(bytearray(content).translate(_ASCII_CLASSES), np.uint8)
    if len(non_ascii := np.flatnonzero(data >= 0x80)):
        offsets = np.append(np.flatnonzero(data[non_ascii] >= 0xC0), len(non_ascii))
        chars = (
            binary_array(data[non_ascii], offsets).cast(pa.string()).dictionary_encode()
        )
        classes[non_ascii] = np.repeat(
            _classify_characters(chars.dictionary)[chars.indices.to_numpy()],
            np.diff(offsets),
        )
    return classes


def _split_off_last_space(
    data: np.ndarray, classes: np.ndarray, is_boundary: np.ndarray, is_split: np.ndarray
) -> None:
    """Split off the last whitespace character before a word: U+0020 prefixes the word, any other is its own word."""
    is_space = classes == _SPACE
    is_last_space = is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]
    is_split[1:-1] &= ~(is_last_space & (data[:-1] == ord(" ")))
    is_multibyte = data[:-1] >= 0x80
    is_split[:-2] |= is_last_space & ~is_multibyte
    # Non-ASCII whitespace is two or three bytes long in UTF-8.
    ends = np.flatnonzero(is_last_space & is_multibyte)
    is_split[np.where(data[ends - 1] >= 0xC0, ends - 1, ends - 2)] = True


def _join_contractions(
    data: np.ndarray, is_boundary: np.ndarray, is_split: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & is_split[:-1])
    for contraction in CONTRACTIONS:
        starts = apostrophes
        for offset in range(1, len(contraction)):
            starts = starts[~is_boundary[starts + offset]]
            starts = starts[data[starts + offset] == contraction[offset]]
        is_split[starts + 1] = False
        is_split[starts + len(contraction)] = True
