import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopwarden.llm.arrays import Words
from shopwarden.llm.lempel_ziv import ReferenceBlock
from shopwarden.llm.repeated_passages import remove_repeated_passages, substring_dedup
from tests.llm.corpora import documents, split_words
from tests.support import assert_same_rows


def find_repeated_positions(texts, width):
    """Return each text's word positions covered by an n-gram that occurs more than once overall."""
    ngrams_by_text = [
        list(zip(*(split_words(text)[n:] for n in range(width)))) for text in texts
    ]
    counts = Counter(ngram for ngrams in ngrams_by_text for ngram in ngrams)
    return [
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(width)
        }
        for ngrams in ngrams_by_text
    ]


def kept_words(text, places):
    return [
        word
        for position, word in enumerate(split_words(text))
        if position not in places
    ]


def test_substring_dedup_matches_brute_force(spark, corpus, texts):
    expected = []
    for (doc_id, text), positions in zip(
        texts, find_repeated_positions([text for _, text in texts], 35)
    ):
        digest = hashlib.sha256(
            " ".join(kept_words(text, positions)).encode()
        ).hexdigest()
        expected.append((doc_id, len(split_words(text)), len(positions), digest))
    assert_same_rows(substring_dedup(spark, corpus), expected)


@pytest.mark.parametrize("width, block_passages", [(2, 512), (9, 3)])
def test_finds_all_duplicates_with_skewed_anchors_and_short_ngrams(
    spark, width, block_passages
):
    rng = random.Random(width)
    vocabulary = "ab" if width > 2 else "abcdefghijklmnopqrstuvwxyz"
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 30))) for _ in range(25)]
    cleaned_df = remove_repeated_passages(
        documents(spark, texts), width, block_passages
    )
    actual = [split_words(row.text) for row in cleaned_df.orderBy("doc_id").collect()]
    assert actual == list(map(kept_words, texts, find_repeated_positions(texts, width)))


def test_preserves_whitespace_in_remaining_text(spark):
    docs = documents(
        spark, ["Title\n\na b c d\nend  here\n", "a b\tc d", " alone\n", None]
    )
    cleaned = remove_repeated_passages(docs, 4).orderBy("doc_id").collect()
    assert [row.text for row in cleaned] == [
        "Title\n\nend  here\n",
        "",
        " alone\n",
        None,
    ]
    assert [row.removed_spans for row in cleaned] == [[(1, 5)], [(0, 4)], [], []]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(st.text("abc", min_size=1, max_size=25), st.booleans(), min_size=1),
    st.integers(2, 7),
)
def test_lz_factors_cover_exactly_the_repeated_ngrams(passages, width):
    texts = [" ".join(letters) for letters in passages]
    block = ReferenceBlock(Words(pa.array(texts)), np.array(list(passages.values())))
    covered_positions = [set() for _ in texts]
    for passage_index, start, end in zip(*block.long_factors(width)):
        covered_positions[passage_index] |= set(range(start, end))
    duplicates = [
        text for text, is_duplicated in zip(texts, passages.values()) if is_duplicated
    ]
    assert (
        covered_positions
        == find_repeated_positions(texts + duplicates, width)[: len(texts)]
    )
