r"""Pre-tokenization for byte-level BPE: split texts into the words that merges apply within.

This is a vectorized equivalent of the standard GPT-2 pattern, applied to a whole batch of texts::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
import sys
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from roamledger.llm.arrays import to_binary_array, to_bytes_and_offsets
from roamledger.llm.words import Words, to_code_points

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_NEGATED_CLASS_PATTERNS = {_LETTER: r"\P{L}+", _NUMBER: r"\P{N}+", _SPACE: r"\S+"}
# English contraction suffixes that can follow an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def character_classes() -> np.ndarray:
    """Build a lookup table that classifies each code point as letter, number, whitespace or other.

    Uses the ``tokenizers`` library, because its Unicode version may differ from Python's.
    """
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for plane in np.arange(len(char_classes), dtype="<u4").reshape(-1, 2**16):
        characters = plane.tobytes().decode("utf-32-le", "ignore")
        for char_class, negated_pattern in _NEGATED_CLASS_PATTERNS.items():
            members = normalizers.Replace(Regex(negated_pattern), "").normalize_str(
                characters
            )
            char_classes[to_code_points(members)] = char_class
    return char_classes


def split_words(
    texts: pa.Array, char_classes: np.ndarray, special_tokens: Sequence[bytes]
) -> Words:
    """Split texts into words as bytes. Each special token is one word and acts as a delimiter."""
    data, offsets = to_bytes_and_offsets(texts)
    raw_bytes = data.tobytes()
    code_points = to_code_points(raw_bytes.decode())
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    special_spans = np.searchsorted(
        char_offsets, list(_find_special_tokens(raw_bytes, offsets, special_tokens))
    )

    is_hard_boundary = np.zeros(len(code_points) + 1, bool)
    is_hard_boundary[np.searchsorted(char_offsets, offsets)] = True
    is_hard_boundary[special_spans.ravel()] = True
    is_boundary = _cuts(code_points, char_classes.take(code_points), is_hard_boundary)
    for start, stop in special_spans:
        is_boundary[start + 1 : stop] = False
    word_offsets = char_offsets[is_boundary]
    return Words.encode(
        to_binary_array(data, word_offsets), np.searchsorted(word_offsets, offsets)
    )


def _find_special_tokens(
    raw_bytes: bytes, offsets: np.ndarray, special_tokens: Sequence[bytes]
) -> Iterator[tuple[int, int]]:
    if present := sorted(
        (token for token in special_tokens if token in raw_bytes), key=len, reverse=True
    ):
        pattern = re.compile(b"|".join(map(re.escape, present)))
        for start, stop in pairwise(offsets.tolist()):
            yield from (
                match.span() for match in pattern.finditer(raw_bytes, start, stop)
            )


def _cuts(
    code_points: np.ndarray, classes: np.ndarray, is_hard_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of the positions where words start. No word crosses a hard boundary."""
    is_boundary = is_hard_boundary.copy()
    is_boundary[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word; a plain space attaches to that word.
    is_space = classes == _SPACE
    precedes_word = is_space[:-1] & ~is_space[1:] & ~is_hard_boundary[1:-1]
    is_boundary[:-2] |= precedes_word
    is_boundary[1:-1] &= ~(precedes_word & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        starts = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            starts = starts[~is_hard_boundary[starts + offset]]
            starts = starts[code_points[starts + offset] == ord(letter)]
        is_boundary[starts + 1] = False
        is_boundary[starts + 1 + len(suffix)] = True
    return is_boundary
