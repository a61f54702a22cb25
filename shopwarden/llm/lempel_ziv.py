"""Relative Lempel-Ziv parsing of the passages in a reference block (Kuruppu et al., 2010)."""

import numpy as np

from shopwarden.llm.arrays import Words, concat_ranges


class ReferenceBlock:
    """Suffix array over distinct passages, used to factorize each passage against the rest.

    A factor may match at any position except its own. Passages flagged in `has_duplicate` also
    occur elsewhere in the corpus, so a self-match represents the duplicate and is allowed.
    """

    def __init__(self, passages: Words, has_duplicate: np.ndarray):
        passage_ids = np.arange(len(has_duplicate))
        self._copied = has_duplicate
        self._starts = passages.offsets[:-1] + passage_ids
        self._ends = self._starts + passages.counts
        # Append a unique separator to each passage so matches can't cross passage boundaries.
        symbols = np.insert(
            passages.ids, passages.offsets[1:], len(passages.distinct) + passage_ids
        )

        # Prefix doubling: `_ranks[n]` orders the positions by their next 2^n words.
        self._ranks = [symbols]
        for level in range(int(passages.counts.max()).bit_length()):
            pairs = self._ranks[-1].astype(np.int64) << 32
            pairs[: -(1 << level)] |= self._ranks[-1][1 << level :]
            suffixes = np.argsort(pairs)
            rank = np.empty(len(pairs), np.int32)
            rank[suffixes] = np.cumsum(np.diff(pairs[suffixes], prepend=-1) != 0)
            self._ranks.append(rank)
        self._place = np.empty_like(suffixes)
        self._place[suffixes] = np.arange(1, len(suffixes) + 1)
        self._suffixes = np.pad(suffixes, 1, mode="reflect")

    def long_factors(self, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return passage IDs, starts and ends of spans covering every repeated `min_words`-gram.

        All passages are factorized greedily in one vectorized loop. A repeated n-gram either lies
        within a factor or crosses a factor boundary, so crossing n-grams are checked as well.
        """
        passage_ids = np.arange(len(self._starts))
        cursor = self._starts
        spans = []
        while len(passage_ids):
            end = cursor + np.maximum(self._longest_match(passage_ids, cursor), 1)
            first_start = np.maximum(cursor + 1, end - min_words + 1)
            n_crossing = np.maximum(
                np.minimum(end, self._ends[passage_ids] - min_words + 1) - first_start,
                0,
            )
            crossing_ids = np.repeat(passage_ids, n_crossing)
            crossing_pos = concat_ranges(first_start, n_crossing)
            spans.append((passage_ids, cursor, end))
            spans.append(
                (
                    crossing_ids,
                    crossing_pos,
                    crossing_pos + self._longest_match(crossing_ids, crossing_pos),
                )
            )
            is_active = end + min_words <= self._ends[passage_ids]
            passage_ids = passage_ids[is_active]
            cursor = end[is_active]
        passage_ids, start, end = np.concatenate(spans, axis=1)
        is_long = end - start >= min_words
        passage_start = self._starts[passage_ids]
        return (
            passage_ids[is_long],
            (start - passage_start)[is_long],
            (end - passage_start)[is_long],
        )

    def _longest_match(
        self, passage_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        neighbours = self._suffixes[self._place[positions] + np.array([[-1], [1]])]
        length = np.zeros_like(neighbours)
        for level, rank in reversed(list(enumerate(self._ranks))):
            length += (rank[positions + length] == rank[neighbours + length]) * (
                1 << level
            )
        return np.where(
            self._copied[passage_ids],
            self._ends[passage_ids] - positions,
            length.max(axis=0),
        )
