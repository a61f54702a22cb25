import json
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shopwarden.llm.bin_plans import plan_bins, take_dominant_bins
from shopwarden.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    sequence_packing,
)
from shopwarden.llm.tokenizing import get_tokenizer_path
from tests.llm.corpora import documents
from tests.support import assert_same_rows

TOKENIZER = get_tokenizer_path("byte_bpe_50k.json")


def split_into_chunks(tokenizer, text, capacity):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    ends = range(len(ids), 0, -capacity)[::-1]
    return [(start, ids[start:end]) for start, end in zip([0, *ends], ends)]


def min_bin_count(sizes, capacity):
    @cache
    def solve(remaining, loads):
        if not remaining:
            return len(loads)
        candidates = {
            (*loads[:i], load + remaining[0], *loads[i + 1 :])
            for i, load in enumerate((*loads, 0))
        }
        return min(
            solve(remaining[1:], tuple(sorted(c)))
            for c in candidates
            if max(c) <= capacity
        )

    return solve(tuple(sorted(sizes, reverse=True)), ())


def test_chunks_match_tokenizer_output_and_pack_efficiently(spark, corpus, texts):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = [
        (
            doc_id,
            chunk_index,
            start,
            len(ids),
            zlib.crc32(np.array(ids, "<u4").tobytes()),
        )
        for doc_id, text in texts
        for chunk_index, (start, ids) in enumerate(
            split_into_chunks(tokenizer, text, 2048)
        )
    ]
    packed = sequence_packing(spark, corpus).toArrow()
    assert_same_rows(packed.drop_columns(["sequence_id", "offset"]), expected)

    sequence_lengths = defaultdict(int)
    for row in packed.sort_by("offset").to_pylist():
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values(), default=0) <= 2048
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert len(sequence_lengths) <= 1.01 * sum(sequence_lengths.values()) / 2048 + 1


def test_sequences_preserve_token_ids_from_custom_tokenizer(spark, tmp_path):
    tokenizer_config = json.loads(Path(TOKENIZER).read_text(encoding="utf-8"))
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "tokenizer.json"
    path.write_text(json.dumps(tokenizer_config))
    texts = ["one,two;three four.five " * n for n in range(8)]
    expected_chunks = [
        ids
        for text in texts
        for _, ids in split_into_chunks(Tokenizer.from_file(str(path)), text, 16)
    ]

    actual_chunks = []
    packed_df = pack_chunks(
        tokenize_and_chunk(documents(spark, texts), str(path), 16), 16
    )
    for row in assemble_sequences(packed_df).collect():
        ids = np.frombuffer(row.ids, "<u4")
        assert len(ids) == sum(row.lengths) <= 16
        actual_chunks += [
            chunk.tolist() for chunk in np.split(ids, np.cumsum(row.lengths)[:-1])
        ]
    assert sorted(actual_chunks) == sorted(expected_chunks)


def test_empty_chunks_are_unassigned_and_oversized_chunks_raise(spark):
    chunks = spark.createDataFrame([(None,), (0,), (3,), (3,), (5,)], "length int")
    expected = [(None, None, None), (0, None, None), (5, 0, 0), (3, 1, 0), (3, 1, 3)]
    assert_same_rows(pack_chunks(chunks, 6), expected)
    with pytest.raises(ValueError):
        pack_chunks(chunks, 4)


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.integers(1, 30) | st.integers(6, 16), max_size=10))
def test_dominant_bins_preserve_optimal_bin_count(sizes):
    size_counts = np.bincount(np.array(sizes, int), minlength=31)
    num_dominant_bins = sum(bins.count for bins in take_dominant_bins(size_counts))
    remaining_sizes = np.repeat(np.arange(31), size_counts).tolist()
    assert num_dominant_bins + min_bin_count(remaining_sizes, 30) == min_bin_count(
        sizes, 30
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 20), max_size=12))
def test_remaining_items_are_packed_by_best_fit_decreasing(counts):
    size_counts = np.array([counts.get(size, 0) for size in range(51)])
    num_dominant_groups = len(take_dominant_bins(size_counts))
    loads = []
    for size in np.repeat(np.arange(51), size_counts)[::-1]:
        load = max((load for load in loads if load + size <= 50), default=0)
        if load:
            loads.remove(load)
        loads.append(load + size)
    planned_loads = Counter()
    for contents, count in plan_bins(counts, 50)[num_dominant_groups:]:
        planned_loads[sum(size * per_bin for size, per_bin in contents)] += count
    assert planned_loads == Counter(loads)


def test_plan_for_trillions_of_chunks_is_compact_and_complete():
    counts = {size: 10**12 // (size + 7) for size in range(1, 2049)}
    plan = plan_bins(counts, 2048)
    assigned_counts = Counter()
    for contents, count in plan:
        assert sum(size * per_bin for size, per_bin in contents) <= 2048
        assigned_counts.update({size: per_bin * count for size, per_bin in contents})
    assert assigned_counts == counts and len(plan) < 5 * 2048
