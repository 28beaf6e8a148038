"""Tokenize and dictionary-encode texts, so that downstream work runs once per distinct word."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from roamledger.llm.arrays import lengths_to_offsets

# Letters, marks and digits. The last entry covers all higher Unicode planes, which hold ideographs.
_IS_WORD_CHARACTER = np.array(
    [unicodedata.category(chr(c))[0] in "LMN" for c in range(0x20001)]
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def encode(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        """Dictionary-encode a flat array of words, with text boundaries given by ``offsets``."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def counts(self) -> np.ndarray:
        """Return the number of occurrences of each distinct word."""
        return np.bincount(self.codes, minlength=len(self.distinct))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word occurrence."""
        word_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        return hashes.view(np.int64)[self.codes]


def spaced_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return _split_into_words(pc.ascii_lower(texts))


def split_casefolded_words(texts: pa.Array) -> Words:
    """Split texts into casefolded runs of letters and digits in any script."""
    return _split_into_words(pa.array(map(fold, texts.to_pylist()), pa.string()))


def fold(text: str) -> str:
    """Casefold the text and collapse the separators between alphanumeric runs to single spaces."""
    code_points = to_code_points(text.casefold())
    is_word_char = _IS_WORD_CHARACTER.take(code_points, mode="clip")
    keep_mask = is_word_char.copy()
    keep_mask[1:] |= is_word_char[:-1]
    return (
        np.where(is_word_char, code_points, ord(" "))[keep_mask]
        .tobytes()
        .decode("utf-32-le")
        .rstrip(" ")
    )


def to_code_points(text: str) -> np.ndarray:
    """Convert the text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _split_into_words(texts: pa.Array) -> Words:
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return Words.encode(
        words.filter(is_word),
        lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )
