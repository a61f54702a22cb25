"""Counts and hashed n-gram features for a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shopwarden.llm.arrays import NgramHashes, Words, lengths_to_offsets
from shopwarden.llm.expressions import WORD

SYMBOL = "[#*$%&|<>]"
REPEAT_WORDS = 3
WORD_GRAMS = (1, 2)
CHARACTER_GRAM = 3
FEATURE_BITS = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class SparseFeatures(NamedTuple):
    """A CSR matrix: row `n` spans `offsets[n]:offsets[n + 1]` of `columns` and `values`."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        products = np.append(weights[self.columns] * self.values, 0)
        return np.add.reduceat(products, self.offsets[:-1]) * (
            np.diff(self.offsets) > 0
        )


def text_counts(
    texts: pa.Array, words: Words, hashes: NgramHashes
) -> dict[str, np.ndarray]:
    """Count each text's words, word characters, symbols, duplicate lines and repeated words."""

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(values)[words.offsets])

    lines = pc.split_pattern(texts, "\n")
    has_words = pc.match_substring_regex(lines.flatten(), WORD).to_numpy(
        zero_copy_only=False
    )
    text_indices = pc.list_parent_indices(lines).to_numpy()
    line_ids = lines.flatten().dictionary_encode().indices.to_numpy()
    line_keys = np.sort((text_indices << 32 | line_ids)[has_words])
    duplicate_keys = line_keys[1:][line_keys[1:] == line_keys[:-1]]

    starts = words.window_starts(REPEAT_WORDS)
    ngrams = pa.array(
        hashes.at(starts, REPEAT_WORDS) + words.text_of[starts]
    ).dictionary_encode()
    ngram_ids = ngrams.indices.to_numpy()
    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[
        starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(REPEAT_WORDS)
    ] = True
    return {
        "n_words": words.counts,
        "word_chars": sum_per_text(
            pc.utf8_length(words.distinct).to_numpy()[words.ids]
        ),
        "n_symbols": pc.count_substring_regex(texts, SYMBOL)
        .to_numpy()
        .astype(np.int64),
        "n_dup_lines": np.bincount(duplicate_keys >> 32, minlength=len(texts)),
        "n_repeat_words": sum_per_text(is_repeated),
    }


def hash_ngrams(texts: pa.Array, words: Words, hashes: NgramHashes) -> SparseFeatures:
    """Return the square root of each hashed n-gram's relative frequency, giving unit L2 norm rows.

    Row and column indices are packed into 32 bits, which is enough for batches from `slice_bounds`.
    """
    lengths = pc.utf8_length(texts).to_numpy()
    char_row_bits = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, lengths
    )
    joined = "".join(texts.to_numpy(zero_copy_only=False)) + " " * (CHARACTER_GRAM - 1)
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    char_hashes = np.zeros_like(char_row_bits)
    for shift in range(CHARACTER_GRAM):
        char_hashes = (
            char_hashes + code_points[shift : shift + len(char_hashes)]
        ) * _HASH_MULTIPLIER
    same_text = (
        char_row_bits[CHARACTER_GRAM - 1 :] == char_row_bits[: 1 - CHARACTER_GRAM]
    )
    keys = [
        (char_row_bits | char_hashes >> (32 - FEATURE_BITS))[: len(same_text)][
            same_text
        ]
    ]
    for width in WORD_GRAMS:
        starts = words.window_starts(width)
        columns = hashes.at(starts, width).view(np.uint64) >> (64 - FEATURE_BITS)
        word_row_bits = words.text_of[starts].astype(np.uint32) << FEATURE_BITS
        keys.append(word_row_bits | columns.astype(np.uint32))

    keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(np.append(keys[:1] >= 0, keys[1:] != keys[:-1]))
    row_bounds = keys.searchsorted(
        np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
    )
    offsets = run_starts.searchsorted(row_bounds)
    totals = np.repeat(np.diff(row_bounds).astype(np.float32), np.diff(offsets))
    frequencies = np.diff(run_starts, append=len(keys)).astype(np.float32) / totals
    return SparseFeatures(
        offsets,
        (keys[run_starts] % (1 << FEATURE_BITS)).view(np.int32),
        np.sqrt(frequencies),
    )
