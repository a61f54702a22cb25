"""Best-fit packing of documents into fixed-length training sequences.

Only documents longer than a sequence are split. One global packing plan is built from the
histogram of chunk lengths, which has at most `capacity` rows: chunk combinations that provably
dominate their alternatives are fixed first, and the rest are packed by best fit (see `bin_plans`).
Each chunk is then assigned a position based on its rank among chunks of the same length.
"""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from shopwarden.functions.numbers import integer_divide
from shopwarden.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    slice_bounds,
    split_batches,
)
from shopwarden.llm.bin_plans import BinGroup, plan_bins
from shopwarden.llm.corpus import read_corpus
from shopwarden.llm.storage import stored
from shopwarden.llm.tokenizing import (
    encode_by_words,
    prepare_for_tokenization,
    get_tokenizer_path,
)
from shopwarden.operators.ordering import with_row_numbers

CAPACITY = 2048
END_ID = 0
_ENCODE_BATCH_BYTES = 128 << 10


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk with a checksum of its token IDs and its sequence assignment."""
    chunks = tokenize_and_chunk(
        read_corpus(spark, data_dir), get_tokenizer_path("byte_bpe_50k.json")
    )
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split into chunks of at most `capacity` tokens.

    Returns `doc_id`, `piece` (0-based chunk index), `start`, `length` and `ids` (little-endian
    32-bit integers). Only a document's first chunk can be partial. Null or empty text yields one
    chunk containing `end_id`. Null IDs and duplicate rows are preserved, other columns are ignored,
    and empty input returns no rows.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    can_encode_by_words = _uses_gpt2_pretokenization(config)
    added_tokens = [token["content"] for token in config["added_tokens"]]

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task has one core, so tokenizer threads would only compete with other tasks.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode(texts: pa.Array) -> pa.ListArray:
            parts = []
            for row_slice in slice_bounds(texts, _ENCODE_BATCH_BYTES):
                strings = texts[row_slice].to_numpy(zero_copy_only=False).tolist()
                encodings = tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
                parts.append(
                    pa.array(
                        [encoding.ids for encoding in encodings], pa.list_(pa.int32())
                    )
                )
            return pa.concat_arrays(parts)

        if can_encode_by_words:
            encoded = encode_by_words(batches, encode, added_tokens)
        else:
            encoded = (
                (batch, encode(batch["text"])) for batch in split_batches(batches)
            )
        for batch, token_ids in encoded:
            yield _build_chunk_batch(batch["doc_id"], token_ids, capacity, end_id)

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return prepare_for_tokenization(docs).mapInArrow(chunk_partition, schema)


def pack_chunks(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each chunk a `sequence_id` and `offset` based on its `length` (at most `capacity`).

    Sequences are numbered from 0 and have no gaps. Chunks of equal length are ordered by a hash of
    their integer columns, and duplicate rows each get their own position. Chunks with a null or
    non-positive length get nulls. Existing `sequence_id` and `offset` columns are replaced, and all
    other columns pass through.
    """
    chunks = chunks.drop("sequence_id", "offset")
    length = when(col("length") > 0, col("length")).alias("length")
    nested = chunks.select(length, struct("*").alias("piece"))
    integer_cols = [
        col("piece")[name]
        for name, dtype in chunks.dtypes
        if dtype in ("int", "bigint")
    ]
    staged = stored(
        nested.withColumn("draw", xxhash64("length", *integer_cols)), "zstd"
    ).rows
    staged = staged.withColumn(
        "row", struct("_metadata.row_index", "_metadata.file_name")
    )
    counts = dict(staged.groupBy("length").count().collect())
    n_unassigned = counts.pop(None, 0)
    slots = chunks.sparkSession.createDataFrame(
        _build_slot_table(plan_bins(counts, capacity), counts)
    )

    # Sort without the token IDs, which are joined back to the assignments afterwards.
    ranked = with_row_numbers(
        staged.drop("piece"), "rank", ["length", "draw"], start=-n_unassigned
    )
    slot_rank = col("rank") - col("first_rank")
    in_slot = (
        (col("length") == col("size")) & (slot_rank >= 0) & (slot_rank < col("places"))
    )
    # Safe to broadcast: with a few bin patterns per length, plan size depends only on capacity.
    assignments = ranked.join(broadcast(slots), in_slot).select(
        "row",
        (col("first_sequence") + integer_divide(slot_rank, col("each"))).alias(
            "sequence_id"
        ),
        (col("first_offset") + slot_rank % col("each") * col("size")).alias("offset"),
    )
    return staged.join(assignments, "row", "left").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its chunks' `doc_ids`, `lengths` and concatenated `ids`."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    sequences = packed.filter(col("sequence_id").isNotNull()).groupBy("sequence_id")
    return sequences.agg(chunks.alias("pieces")).select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
        aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias("ids"),
    )


def _uses_gpt2_pretokenization(config: dict) -> bool:
    """Return whether encoding word by word yields the same token IDs as encoding the full text."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
    )


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: pa.ListArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    doc_lengths = np.diff(token_ids.offsets).astype(np.int64) + 1
    tokens = np.insert(
        token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[1:], end_id
    ).astype("<u4")
    chunk_counts = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_index = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    end = (
        doc_lengths[doc_index] - (chunk_counts[doc_index] - 1 - chunk_index) * capacity
    )
    start = np.maximum(end - capacity, 0)
    offsets = (lengths_to_offsets(end - start) * tokens.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(tokens)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": chunk_index.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": pa.Array.from_buffers(pa.binary(), len(chunk_index), buffers),
        }
    )


def _build_slot_table(plan: list[BinGroup], counts: dict[int, int]) -> pa.Table:
    """Map ranges of chunks, ranked by length, to their sequence ID ranges and starting offsets."""
    sizes = sorted(counts)
    next_rank = dict(
        zip(sizes, lengths_to_offsets([counts[size] for size in sizes]).tolist())
    )
    slots, sequence_id = [], 0
    for contents, n_bins in plan:
        offset = 0
        for size, per_bin in contents:
            slots.append(
                (size, next_rank[size], per_bin * n_bins, per_bin, sequence_id, offset)
            )
            next_rank[size] += per_bin * n_bins
            offset += per_bin * size
        sequence_id += n_bins
    names = ["size", "first_rank", "places", "each", "first_sequence", "first_offset"]
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(names)).T), names=names
    )
