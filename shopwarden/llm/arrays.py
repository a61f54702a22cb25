"""Vectorized Arrow and NumPy operations on batches of text within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays use tens of times more memory than the input text.
SLICE_BYTES = 1 << 20
_ROW_BYTES = 32
_HASH_BASE = 0x9E3779B97F4A7C15


def slice_bounds(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return contiguous row slices of about `target_bytes` each, without splitting any text."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy() + _ROW_BYTES, dtype=np.int64
    )
    split_points = (
        np.flatnonzero(np.diff(cumulative_bytes // target_bytes)) + 1
    ).tolist()
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_points, len(texts)])
        if start < end
    ]


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `target_bytes` of `text`."""
    for batch in batches:
        for bounds in slice_bounds(batch["text"], target_bytes):
            yield batch[bounds]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


class Words:
    """A flattened array of the words in a batch of texts, split on ASCII whitespace."""

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        is_non_empty = pc.binary_length(tokens.flatten()).to_numpy() > 0
        self.values = tokens.flatten().filter(is_non_empty)
        self.text_of = pc.list_parent_indices(tokens).to_numpy()[is_non_empty]
        self.counts = np.bincount(self.text_of, minlength=len(texts))
        self.offsets = lengths_to_offsets(self.counts)
        encoded = self.values.dictionary_encode()
        self.distinct = encoded.dictionary
        self.ids = encoded.indices.to_numpy()

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of each window of `window_size` words within a single text."""
        return concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - window_size + 1, 0)
        )


class NgramHashes:
    """64-bit polynomial rolling hashes of short word n-grams, consistent across batches."""

    def __init__(self, words: Words):
        distinct_words = words.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )
        size = len(words.ids) + 1
        powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(size, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )
        self._sums = np.zeros(size, np.uint64)
        np.cumsum(word_hashes[words.ids] * powers[:-1], out=self._sums[1:])

    def at(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        window_sums = self._sums[starts + lengths] - self._sums[starts]
        return (window_sums * self._inverses[starts]).view(np.int64)
