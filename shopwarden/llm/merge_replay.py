"""Vectorized byte-pair encoding (BPE) that applies merges to a batch of words in rank order."""

import base64
import heapq
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shopwarden.llm.arrays import lists, lengths_to_offsets

_INDEX_CHUNK_SIZE = 1 << 18


class Vocabulary:
    """BPE tokens by rank. Adjacent tokens merge if they form a known token, lowest rank first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        # Sentinel ID, used as the word separator and as the rank of pairs that can't merge.
        self.none = max(ranks.values()) + 1
        by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [by_rank.get(rank) for rank in range(self.none)], pa.binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pairs, merge_ranks = zip(*merges, (np.iinfo(np.int64).max, self.none))
        self._pairs = np.array(pairs)
        self._merged = np.array(merge_ranks, np.int32)

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Read a tiktoken file with one Base64-encoded token and its rank per line."""
        with open(path, "rb") as lines:
            entries = [line.split() for line in lines if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def merged(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pairs = np.asarray(left, np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], self.none)


class MergeReplay:
    """BPE encoder using one linked list of tokens and an inverted index from merge to positions.

    Each merge is applied at all its positions in one step, and only the adjacent pairs are
    reindexed. Stale index entries are discarded lazily, when their rank is popped from the heap.
    """

    def __init__(self, words: pa.BinaryArray, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        sentinel = vocabulary.none
        # A word already in the vocabulary needs no merges and occupies a single position.
        whole_word_ids = pc.index_in(words, vocabulary.tokens)
        word_bytes = pc.if_else(whole_word_ids.is_valid(), b"\0", words)
        offsets = lengths_to_offsets(pc.binary_length(word_bytes).to_numpy())
        data = b"".join(word_bytes.to_numpy(zero_copy_only=False))
        token_ids = vocabulary.byte_ids[np.frombuffer(data, np.uint8)]
        token_ids[
            offsets[:-1][whole_word_ids.is_valid().to_numpy(zero_copy_only=False)]
        ] = whole_word_ids.drop_null()

        self._token = np.insert(token_ids, offsets, sentinel)
        self._separators = offsets + np.arange(len(offsets))
        positions = np.arange(len(self._token), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._rank = np.full_like(self._token, sentinel)
        self._index: dict[int, list[np.ndarray]] = {}
        self._due: list[int] = []
        for start in range(0, len(positions) - 1, _INDEX_CHUNK_SIZE):
            self._enter(positions[:-1][start : start + _INDEX_CHUNK_SIZE])

    def run(self) -> pa.ListArray:
        """Apply all merges and return the token IDs of each word."""
        sentinel = self._vocabulary.none
        while self._due:
            rank = heapq.heappop(self._due)
            candidates = np.concatenate(self._index.pop(rank))
            candidates = candidates[self._rank[candidates] == rank]
            if not len(candidates):
                continue
            left, deferred = self._choose(np.unique(candidates), rank)
            right = self._after[left]
            self._token[left], self._token[right], self._rank[right] = (
                rank,
                sentinel,
                sentinel,
            )
            self._after[left] = self._after[right]
            self._before[self._after[left]] = left
            self._enter(np.concatenate([self._before[left], left, deferred]))
        is_token = self._token != sentinel
        return lists(
            self._token[is_token], np.diff(np.cumsum(is_token)[self._separators])
        )

    def _choose(
        self, candidates: np.ndarray, rank: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions to merge and to defer, matching sequential left-to-right BPE."""
        word_ids = self._separators.searchsorted(candidates)
        if (word_ids[1:] != word_ids[:-1]).all():
            return candidates, candidates[:0]
        # When pairs overlap, as in "aaaa", merge every other pair.
        indices = np.arange(len(candidates))
        overlaps = np.append(False, candidates[1:] == self._after[candidates[:-1]])
        is_selected = (
            indices - np.maximum.accumulate(np.where(overlaps, 0, indices))
        ) % 2 == 0
        left = candidates[is_selected]
        word_ids = word_ids[is_selected]
        # A merge can create a lower-rank pair, which preempts the remaining merges in its word.
        next_positions = self._after[self._after[left]]
        is_adjacent = np.append(False, left[1:] == next_positions[:-1])
        prev_tokens = np.where(is_adjacent, rank, self._token[self._before[left]])
        merge_rank = self._vocabulary.merged
        preempts = (
            np.minimum(
                merge_rank(prev_tokens, rank),
                merge_rank(rank, self._token[next_positions]),
            )
            < rank
        )
        is_deferred = np.append(
            False, np.maximum.accumulate(word_ids * preempts)[:-1] == word_ids[1:]
        )
        deferred = np.concatenate([left[is_deferred], self._after[left[is_deferred]]])
        return left[~is_deferred], deferred

    def _enter(self, positions: np.ndarray) -> None:
        """Index the pair that starts at each position."""
        ranks = self._vocabulary.merged(
            self._token[positions], self._token[self._after[positions]]
        )
        self._rank[positions] = ranks
        order = np.argsort(ranks)
        ranks, positions = ranks[order], positions[order]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank in self._index:
                self._index[rank].append(positions[start:end])
            elif rank != self._vocabulary.none:
                self._index[rank] = [positions[start:end]]
                heapq.heappush(self._due, rank)
