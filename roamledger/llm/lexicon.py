"""A minimal acyclic finite-state transducer from words to token ids, stored in one flat array.

Each id is emitted on the earliest arc where it is common to all words using that arc, and states
with identical arcs are merged (Mihov and Maurel, 2001). Words thus share both prefixes and
suffixes. The array has no pointers, so all workers on a machine can memory-map the same file.
"""

from collections.abc import Mapping, Sequence
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from roamledger.llm.arrays import (
    to_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)

# Arcs are labelled with a byte or with the end-of-word marker.
_END_LABEL = 256
_NUM_LABELS = 257

_Entry = tuple[tuple[int, ...], tuple[int, ...]]


def compile_lexicon(ids_by_word: Mapping[bytes, Sequence[int]]) -> np.ndarray:
    """Build the array for :class:`Lexicon`: the start state, the arc count, then the arc columns."""
    states: dict[tuple, int] = {(): 0}

    def build_state(entries: list[_Entry], depth: int, n_emitted: int) -> int:
        arcs = []
        for label, group in groupby(entries, lambda entry: entry[0][depth]):
            group = list(group)
            common_ids = commonprefix([ids for _, ids in group])
            target = (
                0
                if label == _END_LABEL
                else build_state(group, depth + 1, len(common_ids))
            )
            arcs.append((label, target, common_ids[n_emitted:]))
        return states.setdefault(tuple(arcs), len(states))

    start = build_state(
        sorted(((*word, _END_LABEL), tuple(ids)) for word, ids in ids_by_word.items()),
        0,
        0,
    )
    keys = [
        state * _NUM_LABELS + label
        for arcs, state in states.items()
        for label, _, _ in arcs
    ]
    targets = [target for arcs in states for _, target, _ in arcs]
    outputs = [ids for arcs in states for _, _, ids in arcs]
    offsets = lengths_to_offsets(
        np.array([len(ids) for ids in outputs], np.int64)
    ).tolist()
    pool = [token_id for ids in outputs for token_id in ids]
    return np.array([start, len(keys), *keys, *targets, *offsets, *pool], "<i8")


class Lexicon:
    """Vectorized word lookup in a compiled transducer."""

    def __init__(self, compiled: np.ndarray) -> None:
        self._start, n_arcs = compiled[:2]
        columns = np.split(
            np.asarray(compiled[2:]), [n_arcs, 2 * n_arcs, 3 * n_arcs + 1]
        )
        self._keys, self._targets, self._offsets, self._pool = columns
        self.n_arcs = int(n_arcs)

    @classmethod
    def open(cls, path: str) -> "Lexicon":
        """Memory-map a file containing the output of :func:`compile_lexicon`."""
        return cls(np.memmap(path, "<i8", mode="r"))

    def translate(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of known words, the word index of each token id, and the token ids.

        The ids of any one word are in order, but may be interleaved with those of other words.
        """
        data, offsets = to_bytes_and_offsets(words)
        labels = np.insert(data.astype(np.int64), offsets[1:], _END_LABEL)
        is_known = np.zeros(len(words), bool)
        active = np.arange(len(words) if self.n_arcs else 0)
        positions = offsets[active] + active
        states = np.full(len(active), self._start)
        words_by_step = [active[:0]]
        arcs_by_step = [active[:0]]
        while len(active):
            keys = states * _NUM_LABELS + labels[positions]
            arcs = np.searchsorted(self._keys, keys)
            has_arc = self._keys.take(arcs, mode="clip") == keys
            active = active[has_arc]
            positions = positions[has_arc]
            arcs = arcs[has_arc]
            words_by_step.append(active)
            arcs_by_step.append(arcs)
            has_next = labels[positions] != _END_LABEL
            is_known[active[~has_next]] = True
            active = active[has_next]
            positions = positions[has_next] + 1
            states = self._targets[arcs[has_next]]
        word_indices = np.concatenate(words_by_step)
        arcs = np.concatenate(arcs_by_step)
        word_indices, arcs = (
            word_indices[is_known[word_indices]],
            arcs[is_known[word_indices]],
        )
        lengths = self._offsets[arcs + 1] - self._offsets[arcs]
        return (
            is_known,
            np.repeat(word_indices, lengths),
            self._pool[concat_ranges(self._offsets[arcs], lengths)],
        )
