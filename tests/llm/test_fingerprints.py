import math
import random
from collections import Counter

import regex
from pyspark.sql.functions import avg

from shopwarden.llm import storage
from shopwarden.llm.corpus import select_keyed_texts, read_corpus
from shopwarden.llm.fingerprints import (
    TERM,
    build_lexicon,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.llm.corpora import documents, generate_words, apply_random_edits
from tests.support import assert_same_rows, to_multiset, executed_plan


def test_primary_signatures_match_iff_lexicon_terms_match(spark, corpus, texts):
    terms = {text: set(regex.findall(TERM, (text or "").lower())) for _, text in texts}
    doc_freqs = Counter(term for _, text in texts for term in terms[text])
    lexicon_terms = {
        term
        for term, freq in doc_freqs.items()
        if 3 <= math.log(len(texts) / freq) <= 6
    }

    docs = read_corpus(spark, corpus)
    lexicon = build_lexicon(docs, 3, 6)
    rows = fingerprint_documents(docs, lexicon, ["doc_id", "text"]).collect()
    assert lexicon.size == len(lexicon_terms)
    assert to_multiset(row[:2] for row in rows) == to_multiset(texts)
    pairs = {
        (
            frozenset(terms[row.text] & lexicon_terms) or row.text or "",
            row.fingerprint[0],
        )
        for row in rows
    }
    assert (
        len(pairs)
        == len({key for key, _ in pairs})
        == len({signature for _, signature in pairs})
    )


def test_similarity_decreases_with_edit_rate(spark):
    rng = random.Random(2)
    originals = [generate_words(rng, size) for size in [100, 400, 3000] * 10]
    edit_rates = [0, 0.01, 0.1, 0.5]
    versions = [
        [apply_random_edits(rng, words, int(len(words) * rate)) for rate in edit_rates]
        for words in originals
    ]
    docs = documents(
        spark, [" ".join(words) for doc_versions in versions for words in doc_versions]
    )
    rows = (
        fingerprint_documents(docs, build_lexicon(docs, 1, 9))
        .orderBy("doc_id")
        .collect()
    )

    steps = range(len(edit_rates) + 1)
    pairs = [
        (step, rows[i].fingerprint, rows[i + step].fingerprint)
        for i in range(0, 116, 4)
        for step in steps
    ]
    pairs_df = spark.createDataFrame(
        pairs, "step int, one array<bigint>, other array<bigint>"
    )
    means = dict(
        pairs_df.groupBy("step")
        .agg(avg(fingerprint_similarity("one", "other")))
        .collect()
    )
    assert means[0] == 1 > means[1] > 0.8 > means[2] > means[3] > 0.1 > 0.03 > means[4]


def test_broadcast_and_shuffle_joins_produce_same_fingerprints(
    spark, odd_corpus, as_if_large, monkeypatch
):
    docs = read_corpus(spark, odd_corpus)
    lexicon = build_lexicon(docs)
    broadcast_df = fingerprint_documents(docs, lexicon)
    monkeypatch.setattr(storage, "MAX_BROADCAST_ROWS", 10)
    shuffled_df = fingerprint_documents(docs, lexicon)
    assert "Broadcast" in executed_plan(
        broadcast_df
    ) and "Broadcast" not in executed_plan(shuffled_df)
    assert_same_rows(broadcast_df, shuffled_df)


def test_distinct_option_deduplicates_fingerprints(spark, corpus):
    docs = select_keyed_texts(read_corpus(spark, corpus))
    lexicon = build_lexicon(docs)
    assert_same_rows(
        fingerprint_documents(docs, lexicon, ["document"], distinct=True),
        fingerprint_documents(docs, lexicon, ["document"]).distinct(),
    )


def test_distinct_fingerprints_join_without_extra_shuffle(
    spark, sample_corpus, as_if_large
):
    docs = read_corpus(spark, sample_corpus)
    fingerprints = fingerprint_documents(docs, build_lexicon(docs), distinct=True)
    plan = executed_plan(fingerprints.join(docs.select("doc_id", "source"), "doc_id"))
    assert plan.count("Exchange hashpartitioning") == 2
