"""Tokenization that encodes each distinct word in a partition only once."""

import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from shopwarden.functions.text import empty_if_null
from shopwarden.llm.arrays import slice_bounds, split_batches

# Pre-tokenization pattern used by GPT-2-style byte-level BPE tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SHARD_BYTES = 6 << 20
MAX_REMEMBERED_BYTES = 32 << 20


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def prepare_for_tokenization(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with "" and invalid UTF-8 with U+FFFD."""
    text = make_valid_utf8(empty_if_null("text"))
    return docs.select(col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"))


def encode_by_words(
    batches: Iterable[pa.RecordBatch],
    encode: Callable[[pa.Array], pa.ListArray],
    special_tokens: Sequence[str] = (),
) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
    """Yield small record batches, each paired with the token ids of its `text` column.

    `encode` receives distinct words one shard at a time and must split on `SPLIT_PATTERN`. Its
    results are cached for later shards, up to a fixed size. Strings in `special_tokens` are never
    split before being passed to `encode`.
    """
    cached_words = pa.array([], pa.string())
    cached_ids = pa.array([], pa.list_(pa.int32()))
    for shard in split_batches(batches, SHARD_BYTES):
        words, word_offsets = _pretokenize(
            shard["text"].cast(pa.string()), special_tokens
        )
        words = words.dictionary_encode()
        # Map each distinct word in the shard to its cache position, placing misses at the end.
        shard_indices = (
            pc.index_in(cached_words, words.dictionary).fill_null(-1).to_numpy()
        )
        positions = np.full(len(words.dictionary), -1)
        positions[shard_indices[shard_indices >= 0]] = np.flatnonzero(
            shard_indices >= 0
        )
        new_words = words.dictionary.filter(positions < 0)
        positions[positions < 0] = len(cached_words) + np.arange(len(new_words))

        all_ids = (
            pa.concat_arrays([cached_ids, encode(new_words)])
            if len(new_words)
            else cached_ids
        )
        if (
            cached_words.nbytes + new_words.nbytes + all_ids.nbytes
            <= MAX_REMEMBERED_BYTES
        ):
            cached_words = pa.concat_arrays([cached_words, new_words])
            cached_ids = all_ids
        ids_by_word = all_ids.take(positions)
        pa.default_memory_pool().release_unused()

        for row_slice in slice_bounds(shard["text"]):
            bounds = word_offsets[row_slice.start : row_slice.stop + 1]
            token_ids = ids_by_word.take(words.indices[bounds[0] : bounds[-1]])
            offsets = token_ids.offsets.take(bounds - bounds[0])
            yield shard[row_slice], pa.ListArray.from_arrays(offsets, token_ids.values)


def _pretokenize(
    texts: pa.StringArray, special_tokens: Sequence[str]
) -> tuple[pa.StringArray, np.ndarray]:
    """Split only at guaranteed `SPLIT_PATTERN` boundaries; return words and per-text offsets."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    is_letter = (data | 0x20) - ord("a") < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    # A run of letters ends at any non-letter ASCII character.
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    # A space starts a word unless whitespace follows (non-ASCII lead bytes: 0xC2 and 0xE1-0xE3).
    next_byte = data[1:]
    is_boundary[:-2] |= (
        (data[:-1] == 0x20)
        & (next_byte > 0x20)
        & (next_byte != 0xC2)
        & (next_byte - 0xE1 > 2)
    )
    for token in map(str.encode, special_tokens):
        find_token = re.compile(re.escape(token)).search
        start = 0
        while match := find_token(data, start):
            # Whitespace before a special token is split like trailing whitespace in a text.
            is_boundary[max(match.start() - 1, 0) : match.end()] = False
            start = match.start() + 1
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, offsets)
