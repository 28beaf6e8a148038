"""Exact Jaccard similarity join of two bounded groups of sets, with index and answer skipping.

See Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join" (2017).

* Index skipping: each posting list is split into blocks of equal set size, sorted by the token's
  position in its set. A block scan stops at the first entry that fails the position filter.
* Answer skipping: a set (follower) that is very similar to the last set to probe the index (leader)
  skips its own probe. Its overlaps are the leader's, adjusted for the few tokens that differ.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from roamledger.llm.arrays import (
    list_sums,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

# Maximum Jaccard distance, in percent, at which a set reuses a leader's probe results.
MAX_FOLLOWER_DISTANCE = 15


@dataclass(frozen=True)
class TokenSets:
    """Sets stored as token lists in one global order; token ``t`` represents ``weights[t]`` elements.

    An entry's position is the number of elements preceding it. Elements unique to a set count
    towards its size and are ordered first, but are not stored.
    """

    sizes: np.ndarray
    offsets: np.ndarray
    tokens: np.ndarray
    positions: np.ndarray
    weights: np.ndarray

    def entries(self, set_index: int) -> slice:
        """Return the slice of ``tokens`` and ``positions`` that belongs to a set."""
        return slice(self.offsets[set_index], self.offsets[set_index + 1])

    def overlaps(self, set_index: int, candidates: np.ndarray) -> np.ndarray:
        """Return the intersection size of a set with each candidate set."""
        probe_weights = np.zeros_like(self.weights)
        probe_tokens = self.tokens[self.entries(set_index)]
        probe_weights[probe_tokens] = self.weights[probe_tokens]
        lengths = self.offsets[candidates + 1] - self.offsets[candidates]
        candidate_tokens = self.tokens[concat_ranges(self.offsets[candidates], lengths)]
        return list_sums(probe_weights[candidate_tokens], lengths_to_offsets(lengths))

    def reach(
        self,
        threshold_percent: int,
        set_index: int,
        candidates: np.ndarray,
        overlaps: np.ndarray,
    ):
        """Return a mask of the candidates whose Jaccard similarity to a set meets the threshold."""
        return 100 * overlaps >= threshold_percent * (
            self.sizes[set_index] + self.sizes[candidates] - overlaps
        )


class SkipIndex:
    """Inverted index over the sets from index ``first`` onwards."""

    def __init__(self, sets: TokenSets, first: int) -> None:
        self._sets = sets
        self._span = int(sets.sizes.max()) + 1
        set_indices = np.repeat(np.arange(len(sets.sizes)), np.diff(sets.offsets))
        block_keys = sets.tokens * self._span + sets.sizes[set_indices]
        order = np.lexsort((sets.positions, block_keys))
        order = order[set_indices[order] >= first]
        self._owners = set_indices[order]
        self._lists = np.searchsorted(
            sets.tokens[order], np.arange(len(sets.weights) + 1)
        )
        self._blocks = run_offsets(block_keys[order])
        self._block_keys = block_keys[order[self._blocks[:-1]]]
        block_indices = np.repeat(
            np.arange(len(self._block_keys)), np.diff(self._blocks)
        )
        self._entry_keys = block_indices * self._span + sets.positions[order]

    def candidates(self, set_index: int, threshold_percent: int) -> np.ndarray:
        """Return the indexed sets that pass the prefix, length and position filters for a probe set."""
        size = self._sets.sizes[set_index]
        entries = self._sets.entries(set_index)
        remaining = size - self._sets.positions[entries]
        min_size = _ceil_div(size * threshold_percent, 100)
        max_sizes = np.minimum(
            remaining * (100 + threshold_percent) // threshold_percent - size,
            self._span - 1,
        )
        in_prefix = max_sizes >= min_size
        token_keys = self._sets.tokens[entries][in_prefix] * self._span
        block_starts = np.searchsorted(self._block_keys, token_keys + min_size)
        block_stops = np.searchsorted(
            self._block_keys, token_keys + max_sizes[in_prefix], "right"
        )
        blocks = concat_ranges(block_starts, block_stops - block_starts)

        sizes = self._block_keys[blocks] % self._span
        max_positions = sizes - _ceil_div(
            threshold_percent * (size + sizes), 100 + threshold_percent
        )
        starts = self._blocks[blocks]
        stops = np.searchsorted(
            self._entry_keys, blocks * self._span + max_positions, "right"
        )
        return np.flatnonzero(
            np.bincount(self._owners[concat_ranges(starts, stops - starts)])
        )

    def weight_held(self, tokens: np.ndarray) -> np.ndarray:
        """Return, for each set, the total weight of the given tokens under which it is indexed."""
        lengths = self._lists[tokens + 1] - self._lists[tokens]
        set_indices = self._owners[concat_ranges(self._lists[tokens], lengths)]
        weights = np.repeat(self._sets.weights[tokens], lengths)
        return np.bincount(set_indices, weights, len(self._sets.sizes)).astype(np.int64)


@dataclass(frozen=True)
class _Follower:
    member: int
    gained: np.ndarray
    lost: np.ndarray
    distance: int


def find_similar_sets(
    sets: TokenSets, n_probe_sets: int, first_indexed: int, threshold_percent: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each of the first ``n_probe_sets`` sets with the other indexed sets that meet the threshold."""
    index = SkipIndex(sets, first_indexed)
    for leader, followers in _group_probe_sets(
        sets, n_probe_sets, min(MAX_FOLLOWER_DISTANCE, threshold_percent - 1)
    ):
        # Jaccard distance obeys the triangle inequality, so this threshold finds all followers' matches.
        relaxed_percent = threshold_percent - max(
            (follower.distance for follower in followers), default=0
        )
        candidates = index.candidates(leader, relaxed_percent)
        candidates = candidates[candidates != leader]
        overlaps = sets.overlaps(leader, candidates)
        meets_relaxed = sets.reach(relaxed_percent, leader, candidates, overlaps)
        candidates = candidates[meets_relaxed]
        overlaps = overlaps[meets_relaxed]
        yield leader, candidates[
            sets.reach(threshold_percent, leader, candidates, overlaps)
        ]

        if leader >= first_indexed:
            leader_weight = sets.weights[sets.tokens[sets.entries(leader)]].sum()
            candidates = np.append(candidates, leader)
            overlaps = np.append(overlaps, leader_weight)
        for follower in followers:
            overlap_delta = index.weight_held(follower.gained) - index.weight_held(
                follower.lost
            )
            is_match = sets.reach(
                threshold_percent,
                follower.member,
                candidates,
                overlaps + overlap_delta[candidates],
            )
            yield follower.member, candidates[
                is_match & (candidates != follower.member)
            ]


def _group_probe_sets(
    sets: TokenSets, n_probe_sets: int, max_distance: int
) -> Iterator[tuple[int, list[_Follower]]]:
    """Group consecutive probe sets that are within ``max_distance`` of the group's first set (leader)."""
    leader, followers = 0, []
    for set_index in range(1, n_probe_sets):
        probe_tokens = sets.tokens[sets.entries(set_index)]
        leader_tokens = sets.tokens[sets.entries(leader)]
        token_delta = np.zeros(len(sets.weights), np.int8)
        token_delta[probe_tokens] += 1
        token_delta[leader_tokens] -= 1
        overlap = sets.weights[probe_tokens[token_delta[probe_tokens] == 0]].sum()
        union_size = sets.sizes[leader] + sets.sizes[set_index] - overlap
        distance = int(_ceil_div(100 * (union_size - overlap), union_size))
        if distance <= max_distance:
            added = probe_tokens[token_delta[probe_tokens] > 0]
            removed = leader_tokens[token_delta[leader_tokens] < 0]
            followers.append(_Follower(set_index, added, removed, distance))
        else:
            yield leader, followers
            leader, followers = set_index, []
    yield leader, followers


def _ceil_div(dividend, divisor):
    return -(-dividend // divisor)
