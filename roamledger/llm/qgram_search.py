"""Lossless passage search within an edit distance, using q-gram filtering and banded alignment.

A passage of m characters and a substring within edit distance k share at least
``m + 1 - q * (k + 1)`` q-grams (Jokinen and Ukkonen, 1991), on at most k + 1 adjacent diagonals of
their alignment matrix. Shared q-grams are therefore counted in overlapping bands of diagonals
(Rasmussen, Stoye and Myers, 2006), and only bands that meet this threshold are aligned.

Passages that start at consecutive offsets are indexed together as the *section* of text they
cover. Each band is first aligned with the core substring common to all of them, whose edit
distance is a lower bound for every passage, and then with each passage individually.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from roamledger.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    split_by_weight,
)
from roamledger.llm.words import to_code_points

# The edit distance for short passages is capped so that a match still shares this many q-grams.
MIN_SHARED_GRAMS = 8

_HITS_AT_ONCE = 500_000
_BAND_BATCH_SIZE = 10_000
# An odd 32-bit constant close to 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def max_edit_distance(length: int, q: int, error_percent: int) -> int:
    """Return the maximum edit distance allowed for a passage of the given length."""
    return max(
        min(length * error_percent // 100, (length + 1 - MIN_SHARED_GRAMS) // q - 1), 0
    )


class PassageIndex:
    """Inverted index of section q-gram hashes. Collisions only add hits, so no match is missed.

    Every substring of length ``passage_chars`` in a section is a passage. A section is a single
    passage if it is shorter than that, or if ``passage_chars`` is not given.
    """

    def __init__(
        self,
        sections: Sequence[str],
        q: int,
        error_percent: int,
        passage_chars: int | None = None,
    ) -> None:
        self._q = q
        section_lengths = np.array([len(section) for section in sections])
        self._lengths = np.minimum(section_lengths, passage_chars or section_lengths)
        self._n_passages = section_lengths - self._lengths + 1
        self._first_passages = lengths_to_offsets(self._n_passages)
        self.section_of = np.repeat(np.arange(len(sections)), self._n_passages)
        self._budgets = np.array(
            [max_edit_distance(n, q, error_percent) for n in self._lengths]
        )
        self._bounds = self._lengths + 1 - q * (self._budgets + 1)
        self._bin_width = int(self._budgets.max()) + 1
        self._longest = int(section_lengths.max())
        self._characters = to_code_points(
            "".join(section.ljust(self._longest) for section in sections)
        )

        positions = concat_ranges(
            np.arange(len(sections)) * self._longest, section_lengths - q + 1
        )
        self._bits = min(len(positions).bit_length() + 5, 23)
        hashes = self._hashes(self._characters)[positions]
        self._owners, self._positions = np.divmod(
            positions[np.argsort(hashes)], self._longest
        )
        self._lists = lengths_to_offsets(
            np.bincount(hashes, minlength=2**self._bits)
        ).astype(np.int32)
        self._is_listed = np.diff(self._lists) > 0

    def search(self, texts: Sequence[str]) -> Iterator[tuple[int, int, int]]:
        """Yield the text index, passage id and edit distance of each match. Pairs may repeat.

        Passage ids are global across sections; ``section_of`` maps them back to their section.
        Texts and passages must not contain NUL, because texts are concatenated with a run of NULs
        too long for any match to span.
        """
        separator = "\0" * self._bin_width
        code_points = to_code_points(separator.join(texts) + separator)
        text_ends = np.cumsum([len(text) + len(separator) for text in texts])
        for sections, starts, diagonals in self._promising_passages(code_points):
            lengths = self._lengths[sections]
            passage_ids = self._first_passages[sections] + starts
            distances, match_ends = self._align(
                code_points, sections, diagonals, starts, lengths
            )
            is_match = distances <= self._budgets[sections]
            midpoints = match_ends[is_match] - lengths[is_match] // 2 - 1
            text_indices = np.searchsorted(text_ends, midpoints, "right")
            yield from zip(
                text_indices.tolist(),
                passage_ids[is_match].tolist(),
                distances[is_match].tolist(),
            )

    def _hashes(self, code_points: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(len(code_points) - self._q + 1, 0), np.uint32)
        for offset in range(self._q):
            hashes += code_points[offset : offset + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        return hashes >> (32 - self._bits)

    def _promising_bands(
        self, code_points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the section and first diagonal of each two-bin band that meets the q-gram threshold."""
        hashes = self._hashes(code_points)
        positions = np.flatnonzero(self._is_listed.take(hashes))
        posting_starts = self._lists.take(hashes[positions])
        n_hits = self._lists.take(hashes[positions] + 1) - posting_starts
        bin_width = self._bin_width
        overlap = self._longest + self._bin_width
        n_bins = (len(code_points) + self._longest) // bin_width + 2
        diagonal_offsets = (
            self._owners * n_bins * bin_width + self._longest - self._positions
        )
        for start, stop in split_by_weight(n_hits, _HITS_AT_ONCE):
            # Chunks overlap by one passage so that every match is fully contained in one of them.
            chunk = slice(
                start, np.searchsorted(positions, positions[stop - 1] + overlap)
            )
            diagonals = np.repeat(positions[chunk], n_hits[chunk])
            diagonals += diagonal_offsets.take(
                concat_ranges(posting_starts[chunk], n_hits[chunk])
            )
            bins = np.sort(diagonals // bin_width)
            bin_offsets = run_offsets(bins)
            bins = bins[bin_offsets[:-1]]
            counts = np.diff(bin_offsets)
            counts[:-1] += counts[1:] * (np.diff(bins) == 1)
            sections, bins = np.divmod(
                bins[counts >= self._bounds.take(bins // n_bins)], n_bins
            )
            for batch_start in range(0, len(bins), _BAND_BATCH_SIZE):
                batch = slice(batch_start, batch_start + _BAND_BATCH_SIZE)
                yield sections[batch], bins[batch] * bin_width - self._longest

    def _promising_passages(
        self, code_points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the section, start and band of passages whose core is within the edit distance limit."""
        for sections, diagonals in self._promising_bands(code_points):
            n_passages = self._n_passages[sections]
            core_lengths = self._lengths[sections] - n_passages + 1
            distances, _ = self._align(
                code_points, sections, diagonals, n_passages - 1, core_lengths
            )
            candidates = np.flatnonzero(distances <= self._budgets[sections])
            for start, stop in split_by_weight(
                n_passages[candidates], _BAND_BATCH_SIZE
            ):
                batch = candidates[start:stop]
                bands = np.repeat(batch, n_passages[batch])
                yield sections[bands], concat_ranges(
                    np.zeros_like(batch), n_passages[batch]
                ), diagonals[bands]

    def _align(
        self,
        code_points: np.ndarray,
        sections: np.ndarray,
        diagonals: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ):
        """Return the minimum edit distance and match end of each section substring within its band.

        The band is widened to include the preceding bin, which a match may cross without a q-gram
        hit. Distances are exact up to the maximum edit distance and may be overestimated above it.
        """
        band_width = 3 * self._bin_width
        rows = np.arange(lengths.max())[:, None]
        band_starts = diagonals + starts - self._bin_width
        positions = band_starts + np.arange(len(rows) + band_width)[:, None]
        text = np.where(positions >= 0, code_points.take(positions, mode="clip"), 0)
        patterns = self._characters.take(
            sections * self._longest + starts + rows, mode="clip"
        )
        costs = np.zeros(
            (band_width, len(sections)), np.min_scalar_type(len(rows) + band_width)
        )
        steps = [2**power for power in range((self._bin_width - 1).bit_length())]
        for row, pattern_chars in enumerate(patterns):
            next_costs = costs + (text[row : row + band_width] != pattern_chars)
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            for step in steps:
                np.minimum(
                    next_costs[step:], next_costs[:-step] + step, out=next_costs[step:]
                )
            costs = (
                next_costs
                if row < lengths.min()
                else np.where(row < lengths, next_costs, costs)
            )
        return costs.min(axis=0), band_starts + costs.argmin(axis=0) + lengths
