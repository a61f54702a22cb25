"""Test that extra input columns, regardless of name, don't affect operator results or get dropped."""

import random

import pytest
from pyspark.sql.functions import col, lit

from shopwarden.llm.byte_pairs import tokenize_documents
from shopwarden.llm.fingerprints import build_lexicon, fingerprint_documents
from shopwarden.llm.license_scan import scan_licenses
from shopwarden.llm.merge_replay import Vocabulary
from shopwarden.llm.packing import tokenize_and_chunk, pack_chunks
from shopwarden.llm.quality_filter import score_quality, train_quality_model
from shopwarden.llm.repeated_lines import remove_repeated_lines
from shopwarden.llm.repeated_passages import remove_repeated_passages
from shopwarden.llm.secret_scan import find_secrets
from shopwarden.llm.similar_documents import drop_near_duplicates
from shopwarden.llm.tokenizing import get_tokenizer_path
from shopwarden.llm.url_filter import (
    RULES,
    classify_urls,
    label_by_host_words,
    train_url_model,
)
from tests.llm.corpora import CONFLICTING_COLUMNS, documents, generate_words
from tests.support import assert_same_rows


def by_quality(docs):
    labels = docs.withColumn("quality", col("doc_id") % 2)
    return score_quality(docs, train_quality_model(docs, labels))


def by_url(pages):
    rules = pages.sparkSession.createDataFrame(RULES, ["host", "path", "verdict"])
    return classify_urls(pages, rules, train_url_model(label_by_host_words(pages)))


def packed(docs):
    return pack_chunks(docs.withColumn("length", col("doc_id") + 1))


def fingerprinted(docs):
    return fingerprint_documents(docs, build_lexicon(docs, 0, 9))


def encoded(docs):
    return tokenize_documents(
        docs, Vocabulary({bytes([byte]): byte for byte in range(256)})
    )


def cut(docs):
    return tokenize_and_chunk(docs, get_tokenizer_path("byte_bpe_50k.json"))


COLUMN_ADDING_TRANSFORMS = [
    remove_repeated_passages,
    remove_repeated_lines,
    drop_near_duplicates,
    find_secrets,
]
COLUMN_ADDING_TRANSFORMS += [by_quality, by_url, packed]


@pytest.mark.parametrize(
    "operator", [*COLUMN_ADDING_TRANSFORMS, fingerprinted, scan_licenses, encoded, cut]
)
def test_handles_conflicting_column_names(spark, operator):
    text = " ".join(generate_words(random.Random(8), 60))
    # The hex key below is a fake credential.
    texts = [text, f"{text}\n0123456789abcdef", "Released under the MIT License."]
    docs = documents(spark, texts, source=["s"] * 3, url=["http://example.net/"] * 3)
    baseline = operator(docs).toArrow()
    extra_columns = [
        name
        for name in dict.fromkeys(CONFLICTING_COLUMNS + baseline.column_names)
        if name not in docs.columns
    ]
    extra_columns.append("with.dot")
    result = operator(
        docs.withColumns({name: lit(name) for name in extra_columns})
    ).toArrow()

    assert_same_rows(result.select(baseline.column_names), baseline)
    if operator in COLUMN_ADDING_TRANSFORMS:
        passthrough_columns = [
            name for name in extra_columns if name not in baseline.column_names
        ]
        assert_same_rows(
            result.select(passthrough_columns), [passthrough_columns] * len(baseline)
        )
