import re
from collections import Counter

import numpy as np
from pyspark.sql.functions import lit, xxhash64

from shopwarden.llm.corpus import read_corpus
from shopwarden.llm.quality_filter import (
    score_quality,
    quality_filter,
    train_quality_model,
)
from tests.llm.corpora import split_words
from tests.support import assert_same_rows, executed_plan, sample_dir


def expected_base_result(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        num_symbols,
        num_duplicate_lines,
        num_repeated_words,
        failed,
    )


def test_counts_match_reference_and_filter_combines_rules_and_model(
    spark, corpus, texts
):
    scored = quality_filter(spark, corpus).toArrow()
    counts = scored.drop_columns(["kept", "quality_probability"])
    assert_same_rows(counts, [expected_base_result(*row) for row in texts])
    for row in scored.to_pylist():
        assert row["kept"] == (
            not row["base_failed"] and row["quality_probability"] >= 0.5
        )


def test_model_is_accurate_and_calibrated_on_held_out_documents(spark):
    docs, labels = (
        read_corpus(spark, sample_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    is_held_out = xxhash64(lit("split"), "text") % 3 == 0
    model = train_quality_model(docs.where(~is_held_out), labels)
    scored_df = score_quality(docs.where(is_held_out).join(labels, "doc_id"), model)
    rows = scored_df.where("not base_failed").toPandas()
    assert rows.kept[rows.quality == 1].mean() > 0.99
    assert rows.kept[rows.quality == 0].mean() < 0.05
    assert abs(rows.quality_probability.mean() - rows.quality.mean()) < 0.01
    assert ((rows.quality_probability - rows.quality) ** 2).mean() < 0.01


def test_model_and_scores_are_independent_of_partitioning(spark, odd_corpus):
    docs, labels = (
        read_corpus(spark, odd_corpus, name) for name in ("documents", "labels")
    )
    model, repartitioned_model = (
        train_quality_model(docs.repartition(n), labels, 60) for n in (1, 5)
    )
    assert (
        np.array_equal(model.weights, repartitioned_model.weights)
        and model.weights.any()
    )
    assert_same_rows(
        score_quality(docs.repartition(5), model), score_quality(docs, model)
    )
    assert "Exchange" not in executed_plan(score_quality(docs, model))


def test_falls_back_to_rules_without_labels(spark, odd_corpus, empty_corpus):
    docs = read_corpus(spark, odd_corpus)
    model = train_quality_model(docs, read_corpus(spark, empty_corpus, "labels"))
    assert all(
        row.kept != row.base_failed for row in score_quality(docs, model).collect()
    )
