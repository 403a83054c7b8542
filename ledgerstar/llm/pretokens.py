"""Vectorized pre-tokenization: split texts into the words within which byte-level BPE merges.

A word is a run of letters, digits or other symbols, with an optional leading space; an English
contraction; or a run of whitespace, excluding its last character if non-whitespace follows.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from ledgerstar.llm.arrays import to_utf8_buffer

# Contraction suffixes, without the apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# One example per class: letter, digit, symbol. A character that groups with none is whitespace.
_CHAR_CLASS_EXAMPLES = "a1!"
_WHITESPACE_CLASS = len(_CHAR_CLASS_EXAMPLES)


def split_words(
    texts: pa.Array, special_tokens: Collection[str]
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words and each text's offset into it. Special tokens are not split."""
    data, offsets = to_utf8_buffer(texts)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    special_spans = byte_offsets.searchsorted(
        _find_token_spans(special_tokens, data, offsets)
    )
    is_boundary = np.zeros(len(byte_offsets), bool)
    is_boundary[byte_offsets.searchsorted(offsets)] = is_boundary[special_spans] = True
    is_start = _word_start_mask(code_points, is_boundary)
    for start, end in special_spans:
        is_start[start + 1 : end] = False
    word_offsets = byte_offsets[is_start]
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, word_offsets.searchsorted(offsets)


def _find_token_spans(
    tokens: Collection[str], data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the start and end byte offsets of each occurrence of ``tokens`` within a text."""
    longest_first = sorted(map(str.encode, tokens), key=len, reverse=True)
    pattern = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
    spans = [
        match.span()
        for bounds in pairwise(offsets)
        for match in pattern.finditer(data, *bounds)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _word_start_mask(code_points: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    """Return a mask of word starts, plus an end sentinel. Words never cross a boundary."""
    classes = _classify_chars(code_points)
    is_start = is_boundary.copy()
    is_start[1:-1] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
    is_start[:-2] |= (
        (classes[:-1] == _WHITESPACE_CLASS)
        & (classes[1:] != _WHITESPACE_CLASS)
        & ~is_boundary[1:-1]
    )
    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(suffix, 1):
            positions = positions[~is_boundary[positions + offset]]
            positions = positions[code_points[positions + offset] == ord(letter)]
        is_start[positions + 1], is_start[positions + 1 + len(suffix)] = False, True
    return is_start


def _classify_chars(code_points: np.ndarray) -> np.ndarray:
    class_lookup = np.zeros(code_points.max(initial=0x7F) + 1, np.uint8)
    for code_point in [
        *range(0x80),
        *np.unique(code_points[code_points >= 0x80]).tolist(),
    ]:
        class_lookup[code_point] = _classify_char(chr(code_point))
    return class_lookup[code_points]


@cache
def _classify_char(character: str) -> int:
    """Classify a character using ``tokenizers``, whose Unicode version differs from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    matches = (
        char_class
        for char_class, example in enumerate(_CHAR_CLASS_EXAMPLES)
        if len(pre_tokenize(example + character)) == 1
    )
    return next(matches, _WHITESPACE_CLASS)
