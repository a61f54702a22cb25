"""Byte-level BPE encoding and decoding of a corpus.

Words are encoded in bulk: each partition collects its distinct words and applies the vocabulary's
merges to all of them at once; see `MergeReplay`. No shuffle is needed, and task memory scales with
the size of a text shard rather than the size of the partition.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, sha2, size
from pyspark.sql.types import BinaryType, StructField, StructType

from shopwarden.llm.arrays import lengths_to_offsets, slice_bounds
from shopwarden.llm.corpus import read_corpus
from shopwarden.llm.merge_replay import MergeReplay, Vocabulary
from shopwarden.llm.tokenizing import (
    SPLIT_PATTERN,
    encode_by_words,
    prepare_for_tokenization,
    get_tokenizer_path,
)

DECODED_ROWS = 256


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = Vocabulary.from_file(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    encoded_df = tokenize_documents(
        read_corpus(spark, data_dir), vocabulary
    ).withColumns(
        {
            "n_tokens": size("ids").cast("bigint"),
            "ids_sha256": sha2(concat_ws(",", col("ids").cast("array<string>")), 256),
        }
    )
    decoded_df = detokenize_documents(encoded_df, vocabulary)
    return decoded_df.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


def tokenize_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row's full `text` without special tokens, returning `doc_id` and token `ids`.

    Null and empty texts produce no tokens. Equal-rank merges in a word are applied leftmost first.
    Rows with a null `doc_id` and duplicate rows are preserved, other columns are ignored, and empty
    input returns no rows.
    """

    def encode_words(words: pa.Array) -> pa.ListArray:
        pretokenize = regex.compile(SPLIT_PATTERN).findall
        pieces = []
        piece_counts = []
        for bounds in slice_bounds(words):
            matches = list(
                map(pretokenize, words[bounds].to_numpy(zero_copy_only=False))
            )
            pieces.append(pa.array(chain.from_iterable(matches), pa.binary()))
            piece_counts += map(len, matches)
        ids = MergeReplay(pa.concat_arrays(pieces), vocabulary).run()
        return pa.ListArray.from_arrays(
            ids.offsets.take(lengths_to_offsets(np.array(piece_counts))), ids.values
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids in encode_by_words(batches, encode_words):
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    return prepare_for_tokenization(docs).mapInArrow(
        encode_batches, "doc_id bigint, ids array<int>"
    )


def detokenize_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode token ids to bytes, replacing the `ids` column with `decoded`.

    An empty array yields empty bytes. A null array, or one containing a null or unknown id, yields
    null. Other columns pass through, but an existing `decoded` column is overwritten.
    """
    tokens = vocabulary.tokens
    input_df = encoded_df.drop("decoded").withColumn("decoded", col("ids")).drop("ids")

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), DECODED_ROWS):
                chunk = batch.slice(start, DECODED_ROWS)
                ids = chunk["decoded"].flatten()
                offsets = chunk["decoded"].offsets.to_numpy()
                in_vocabulary = pc.and_(
                    pc.greater_equal(ids, 0), pc.less(ids, len(tokens))
                )
                token_bytes = pa.ListArray.from_arrays(
                    offsets - offsets[0],
                    tokens.take(pc.if_else(in_vocabulary, ids, None)),
                    mask=chunk["decoded"].is_null(),
                )
                yield chunk.set_column(
                    chunk.num_columns - 1, "decoded", pc.binary_join(token_bytes, b"")
                )

    output_fields = [*input_df.schema.fields[:-1], StructField("decoded", BinaryType())]
    return input_df.mapInArrow(decode_batches, StructType(output_fields))
