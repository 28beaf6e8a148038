"""Byte-level BPE vocabulary and an exact implementation of its merge rules."""

import heapq
import json
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from roamledger.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    run_offsets,
)

# Words up to this length use vectorized merging; longer ones are merged individually with a heap.
_SHORT_WORD_BYTES = 64

# The tokenizer settings that this encoder supports, by config section.
_SUPPORTED_CONFIG = {
    "pre_tokenizer": {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    },
    "model": {"type": "BPE", "dropout": None, "ignore_merges": False},
}


def read_tokenizer(path: str) -> dict:
    """Parse a ``tokenizers`` JSON file into keyword arguments for :class:`Vocabulary`."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    for section, supported in _SUPPORTED_CONFIG.items():
        actual = config.get(section) or {"type": None}
        if config.get("normalizer") or any(
            actual.get(k, v) != v for k, v in supported.items()
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE")
    vocab = config["model"]["vocab"]
    char_to_byte = _unicode_to_byte_map()
    id_to_bytes = {
        token_id: bytes(map(char_to_byte.get, token))
        for token, token_id in vocab.items()
    }
    specials = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    id_to_bytes |= {token_id: token for token, token_id in specials.items()}
    pairs = (
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    )
    merges = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    return {
        "spellings": [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ],
        "merges": np.array(merges, np.int64).reshape(-1, 3),
        "specials": specials,
    }


def _unicode_to_byte_map() -> dict[str, int]:
    """Map visible Latin-1 characters to their own byte, and U+0100 onwards to the other bytes."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remaining = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {
        chr(256 + i): b for i, b in enumerate(remaining)
    }


class Vocabulary:
    """Token bytes by id, (left, right, result) merge rules by rank, and special tokens."""

    def __init__(
        self, spellings: Sequence[bytes], merges: np.ndarray, specials: dict[bytes, int]
    ) -> None:
        self.specials = specials
        self._spellings = pa.array([*spellings, b""], pa.large_binary())
        self._size = len(spellings)
        byte_to_id = {
            token[0]: token_id
            for token_id, token in enumerate(spellings)
            if len(token) == 1
        }
        self._byte_ids = np.array([byte_to_id[byte] for byte in range(256)])
        self._pairs = pd.Index(merges[:, 0] * self._size + merges[:, 1])
        self._results = merges[:, 2].copy()

    def merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words as parallel (word index, token id) arrays, ordered within words."""
        is_short = pc.binary_length(words).to_numpy() <= _SHORT_WORD_BYTES
        data, offsets = to_bytes_and_offsets(words.filter(is_short))
        word_indices = np.repeat(np.flatnonzero(is_short), np.diff(offsets))
        ids = self._byte_ids[data]
        results = [(word_indices[:0], ids[:0])]
        while len(ids):
            word_indices, ids, finished = self._merge_best_pairs(word_indices, ids)
            results.append(finished)
        for word_index in np.flatnonzero(~is_short):
            ids = self._merge_long(words[word_index].as_py())
            results.append((np.full(len(ids), word_index), ids))
        return tuple(np.concatenate(column) for column in zip(*results))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each id list, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._size)
        data, token_offsets = to_bytes_and_offsets(self._spellings.take(ids))
        texts = to_binary_array(data, token_offsets[offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _merge_best_pairs(self, word_indices: np.ndarray, ids: np.ndarray):
        """Merge each word's leftmost lowest-rank pair, returning finished words separately."""
        word_offsets = run_offsets(word_indices)
        sentinel_rank = len(self._results)
        ranks = self._pairs.get_indexer(ids * self._size + np.roll(ids, -1))
        ranks[ranks < 0] = sentinel_rank
        ranks[word_offsets[1:] - 1] = sentinel_rank
        best = np.minimum.reduceat(
            ranks * len(ids) + np.arange(len(ids)), word_offsets[:-1]
        )
        ranks, positions = np.divmod(best, len(ids))
        has_merge = ranks < sentinel_rank
        is_active = np.repeat(has_merge, np.diff(word_offsets))
        finished = word_indices[~is_active], ids[~is_active]
        ids[positions[has_merge]] = self._results[ranks[has_merge]]
        is_active[positions[has_merge] + 1] = False
        return word_indices[is_active], ids[is_active], finished

    def _merge_long(self, word: bytes) -> np.ndarray:
        """Merge one word in O(n log n), using a heap and a linked list with a trailing sentinel."""
        ids = [*self._byte_ids[np.frombuffer(word, np.uint8)].tolist(), None]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))
        heap = []

        def push_candidate(pos: int) -> None:
            if ids[pos] is not None and ids[next_pos[pos]] is not None:
                pair = ids[pos], ids[next_pos[pos]]
                if (key := pair[0] * self._size + pair[1]) in self._pairs:
                    heapq.heappush(heap, (self._pairs.get_loc(key), pos, pair))

        for pos in range(len(word)):
            push_candidate(pos)
        while heap:
            rank, pos, pair = heapq.heappop(heap)
            if pair == (ids[pos], ids[next_pos[pos]]):
                ids[pos], ids[next_pos[pos]] = int(self._results[rank]), None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return np.array([token_id for token_id in ids if token_id is not None])


def group_ids_by_word(
    word_indices: np.ndarray, ids: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group token ids by word index, returning the reordered ids and per-word offsets."""
    order = np.argsort(word_indices, kind="stable")
    return ids[order], lengths_to_offsets(np.bincount(word_indices, minlength=n_words))
