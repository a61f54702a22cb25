"""T-occurrence search using DivideSkip (Li, Lu and Lu, 2008)."""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np

# Cost of a binary search probe relative to a merge step, as published in the paper.
MU = 0.0085
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


class InvertedIndex:
    """Maps each element to a sorted posting list of the IDs of the sets that contain it."""

    def __init__(self, elements: np.ndarray, set_sizes: np.ndarray, mu: float = MU):
        self._sizes, self._mu = set_sizes, mu
        self._elements, list_ids = np.unique(elements, return_inverse=True)
        # Posting lists share one sorted array. Each ends with a sentinel larger than any set ID.
        self._stride = len(set_sizes) + 1
        sentinels = np.arange(len(self._elements)) * self._stride + len(set_sizes)
        postings = list_ids * self._stride + np.repeat(
            np.arange(len(set_sizes)), set_sizes
        )
        self._postings = np.sort(np.concatenate([postings, sentinels]))
        self._ends = self._postings.searchsorted(sentinels)[
            self._postings // self._stride
        ]
        # A heap entry packs the set ID (high bits) and the posting's position (low bits).
        positions = np.arange(len(self._postings))
        self._entries = (
            self._postings % self._stride << _POSITION_BITS | positions
        ).tolist()

    def search(
        self, query: np.ndarray, min_overlap: int, id_range: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the sets in `id_range` that share at least `min_overlap` elements with `query`.

        Returns their IDs and overlap counts. Candidates are generated by merging only the short
        posting lists with a reduced threshold, then verified by binary search in the long lists.
        """
        list_ids = np.minimum(
            self._elements.searchsorted(query), len(self._elements) - 1
        )
        list_bases = list_ids[self._elements[list_ids] == query] * self._stride
        starts = self._postings.searchsorted(list_bases + id_range.start)
        lengths = self._postings.searchsorted(list_bases + id_range.stop) - starts
        by_length = np.argsort(-lengths)[: np.count_nonzero(lengths)]
        if len(by_length) < min_overlap:
            return list_bases[:0], list_bases[:0]

        n_long = min(
            min_overlap - 1,
            int(min_overlap / (self._mu * math.log2(lengths.max()) + 1)),
        )
        long_lists = np.sort(by_length[:n_long])
        short_lists = by_length[n_long:]
        merged = self._merge_skip(
            starts[short_lists].tolist(), min_overlap - n_long, id_range.stop
        )
        candidates = np.array(list(merged), np.int64).reshape(-1, 2)
        set_ids, overlaps = candidates[self._sizes[candidates[:, 0]] >= min_overlap].T
        probes = list_bases[long_lists, None] + set_ids
        is_match = self._postings[self._postings.searchsorted(probes)] == probes
        overlaps = overlaps + is_match.sum(axis=0)
        return set_ids[overlaps >= min_overlap], overlaps[overlaps >= min_overlap]

    def _merge_skip(
        self, starts: list[int], min_count: int, stop_id: int
    ) -> Iterator[tuple[int, int]]:
        """Yield `(set_id, count)` for IDs below `stop_id` found in at least `min_count` lists."""
        entries = self._entries
        heapreplace = heapq.heapreplace
        heap = sorted(entries[start] for start in starts)
        while (set_id := heap[0] >> _POSITION_BITS) < stop_id:
            upper_bound = (set_id + 1) << _POSITION_BITS
            count = 0
            while (head := heap[0]) < upper_bound:
                heapreplace(heap, entries[(head & _POSITION_MASK) + 1])
                count += 1
            if count >= min_count:
                yield set_id, count
                continue
            # Skip ahead: no ID below the `min_count`-th smallest head can be in enough lists.
            popped_positions = [
                heapq.heappop(heap) & _POSITION_MASK for _ in range(min_count - 1)
            ]
            target = heap[0] & ~_POSITION_MASK
            for position in popped_positions:
                next_position = bisect_left(
                    entries, target, position, self._ends[position]
                )
                heapq.heappush(heap, entries[next_position])
