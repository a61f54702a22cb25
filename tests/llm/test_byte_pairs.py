import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shopwarden.llm import tokenizing
from shopwarden.llm.byte_pairs import (
    byte_pair_round_trip,
    detokenize_documents,
    tokenize_documents,
)
from shopwarden.llm.merge_replay import MergeReplay, Vocabulary
from shopwarden.llm.tokenizing import SPLIT_PATTERN, encode_by_words, get_tokenizer_path
from tests.llm.corpora import documents
from tests.support import assert_same_rows, executed_plan


def build_tiktoken_encoding(vocabulary, pattern=SPLIT_PATTERN):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def generate_random_texts(count):
    rng = random.Random(4)
    fragments = [*" \t\n\r\x0b\x1c\x85\xa0   　​", " ", " ", "  ", "\0"]
    fragments += [
        "'",
        "'s",
        "'ll",
        "s",
        "the",
        "A",
        "z",
        "@",
        "[",
        "{",
        "é",
        "é",
        "中文",
        "😀",
    ]
    fragments += ["7", "²", "٣", ".", "—", "«", "あ", "aaaa"]
    return ["".join(rng.choices(fragments, k=n % 40)) for n in range(count)]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


def test_token_ids_match_tiktoken_and_round_trip(spark, corpus, texts, vocabulary):
    encode = build_tiktoken_encoding(vocabulary).encode_ordinary
    expected = []
    for doc_id, text in texts:
        token_ids = encode(text or "")
        digests = (
            hashlib.sha256(s.encode()).hexdigest()
            for s in (",".join(map(str, token_ids)), text or "")
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert_same_rows(byte_pair_round_trip(spark, corpus), expected)


def test_tokenization_matches_tiktoken_on_mixed_whitespace_and_scripts(
    spark, vocabulary
):
    texts = generate_random_texts(5000)
    encode = build_tiktoken_encoding(vocabulary).encode_ordinary
    encoded = tokenize_documents(documents(spark, texts), vocabulary)
    assert_same_rows(encoded, enumerate(map(encode, texts)))


def test_encoding_does_not_shuffle(spark, odd_corpus):
    assert "Exchange" not in executed_plan(byte_pair_round_trip(spark, odd_corpus))


@pytest.mark.parametrize("remembered_bytes", [0, 3000, 10**6])
def test_sharding_and_word_cache_preserve_token_ids(
    vocabulary, monkeypatch, remembered_bytes
):
    monkeypatch.setattr(tokenizing, "SHARD_BYTES", 500)
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", remembered_bytes)
    texts = generate_random_texts(300)
    encode = build_tiktoken_encoding(vocabulary).encode_ordinary
    encoded = encode_by_words(
        pa.table({"text": texts}).to_batches(70),
        lambda words: pa.array(map(encode, words.to_pylist()), pa.list_(pa.int32())),
    )
    assert [
        token_ids
        for _, batch_tokens in encoded
        for token_ids in batch_tokens.to_pylist()
    ] == list(map(encode, texts))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("ab", min_size=1, max_size=30), min_size=1),
)
def test_merge_replay_matches_tiktoken_for_any_rank_order(tokens, words):
    tokens = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    vocabulary = Vocabulary({token: rank for rank, token in enumerate(tokens)})
    token_ids = MergeReplay(pa.array(words, pa.binary()), vocabulary).run()
    assert token_ids.to_pylist() == list(
        map(build_tiktoken_encoding(vocabulary, ".+").encode_ordinary, words)
    )


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    utf8_lead_byte_id = int(vocabulary.byte_ids[0xC3])
    rows = [
        (0, [utf8_lead_byte_id], "x"),
        (1, [], "x"),
        (2, None, "x"),
        (3, [5, None], "x"),
    ]
    rows += [(4, [-1], "x"), (5, [5, vocabulary.none], "x")]
    encoded = spark.createDataFrame(
        rows, "n int, ids array<int>, decoded string"
    ).coalesce(1)
    expected = enumerate([b"\xc3", b"", None, None, None, None])
    assert_same_rows(detokenize_documents(encoded, vocabulary), expected)
