"""Tests for secret detection and redaction. All credentials in this module are fake."""

import hashlib
import random
import re

from shopwarden.llm.secret_scan import find_secrets, redact_secrets, secret_scan
from tests.llm.corpora import documents, write_corpus
from tests.support import assert_same_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
BASE_COLUMNS = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256"]


def expected_base_result(doc_id, text):
    spans = sorted(
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [
        sum(pattern_index == n for _, pattern_index, _ in spans)
        for n in range(len(PATTERNS))
    ]
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(s for *_, s in spans).encode()).hexdigest(),
    )


def test_base_spans_match_reference_regex_search(spark, corpus, texts):
    expected = [expected_base_result(*row) for row in texts]
    assert_same_rows(secret_scan(spark, corpus).select(BASE_COLUMNS), expected)


def test_spans_match_reference_on_fuzzed_input(spark, tmp_path):
    rng = random.Random(3)
    fragments = [
        "token",
        "API_KEY",
        "PassWd",
        "ſecret",
        "secret",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
    ]
    fragments += ["AKIA", "Q7Q7Q7Q", "0123abcd", "f", "token=", "é", "x.y-z"]
    texts = ["".join(rng.choices(fragments, k=size)) for size in [*range(200), 60_000]]
    corpus_dir = write_corpus(
        tmp_path, [(n, text, None, "s", 0) for n, text in enumerate(texts)]
    )
    expected = [expected_base_result(*row) for row in enumerate(texts)]
    assert_same_rows(secret_scan(spark, corpus_dir).select(BASE_COLUMNS), expected)


def test_owner_count_distinguishes_examples_from_live_secrets(spark):
    example_secret = "ghp_" + "k3Jd9sLq0Zx7Wm2Vb8Nc"
    live_secret = "Zq8Lw3Rt7Yp2Kd9Xs4Vn6Hb1Gm"
    rows = [(f"{example_secret} 9f8e7d6c5b4a3210", owner) for owner in ("a", "b", None)]
    rows += [(live_secret, "a")] * 30 + [
        ("password: changeme-please 4000123412341234", "b")
    ]
    docs = documents(
        spark, [text for text, _ in rows], source=[owner for _, owner in rows]
    )
    secrets_df = find_secrets(docs).selectExpr("inline(secrets)").distinct()
    expected = [
        (25, 41, "hex", 3, 3, "example"),
        (0, 26, "random", 1, 30, "live"),
        (0, 25, "assign", 1, 1, "unlikely"),
        (26, 42, "hex", 1, 1, "unlikely"),
    ]
    assert_same_rows(secrets_df, expected)
    assert (
        find_secrets(docs, example_owners=4)
        .filter("secrets[0].kind = 'vendor'")
        .count()
        == 3
    )


def test_redaction_merges_overlapping_secrets(spark):
    texts = [
        '\ufeff😀 token = "00112233445566778899aabb" é\n0123456789abcdef',
        "clean",
        "",
        None,
    ]
    redacted_df = redact_secrets(
        find_secrets(documents(spark, texts, source=["s"] * 4)), "*"
    )
    assert [row.text for row in redacted_df.sort("doc_id").collect()] == [
        '\ufeff😀 *" é\n*',
        *texts[1:],
    ]
