"""Sentiment and abuse classifiers trained on manually labeled reviews."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrow_udf,
    atan,
    col,
    count_if,
    explode,
    lit,
    lower,
    pi,
    try_element_at,
)

from shopwarden.functions.text import empty_if_null
from shopwarden.operators.parsing import with_materialized_column
from shopwarden.sources.datasets import read_dataset

# Hold out one in every N reviews for evaluation.
HOLD_OUT_EVERY = 5
FEATURE_BITS = 18
_CHARS_PER_CHUNK = 100_000


class TextClassifier:
    """A naive Bayes classifier on character unigrams and bigrams.

    Character n-grams need no word segmentation, so they suit Chinese and are robust to separators
    inserted to obfuscate a word. Features are binary so that one long review can't outweigh
    hundreds of others. Training only sums integer counts, so it takes a single pass and is
    independent of partitioning. Feature hashing keeps the model size fixed.
    """

    def __init__(self, train_df: DataFrame, text: str, label: str, classes: Sequence):
        self.classes = list(classes)
        self._features_of = hash_features = _make_feature_hasher(FEATURE_BITS)

        @arrow_udf("array<int>")
        def extract_features(texts: pa.Array) -> pa.Array:
            row_ids, feature_ids = hash_features(texts)
            offsets = np.searchsorted(row_ids, np.arange(len(texts) + 1))
            return pa.ListArray.from_arrays(
                offsets.astype(np.int32), feature_ids.astype(np.int32)
            )

        labeled_df = (
            train_df.filter(col(label).isin(self.classes))
            .select(text, label)
            .distinct()
        )
        count_exprs = [count_if(col(label) == value) for value in self.classes]
        seen_features, *counts = (
            labeled_df.select(
                label, explode(extract_features(_lowercase_text(text))).alias("feature")
            )
            .groupBy("feature")
            .agg(*count_exprs)
            .toArrow()
            .columns
        )
        smoothed = np.array([column.to_numpy() for column in counts]) + 1.0
        # Features not seen in training get zero weight for every class.
        self._weights = np.zeros((len(self.classes), 2**FEATURE_BITS), np.float32)
        self._weights[:, seen_features.to_numpy()] = np.log(
            smoothed / smoothed.sum(axis=1, keepdims=True)
        )

    def log_scores(self, text: str) -> Column:
        """Return the text's log-likelihood under each class, in the order of `classes`."""
        hash_features = self._features_of
        weights = self._weights

        @arrow_udf("array<double>")
        def scores(texts: pa.Array) -> pa.Array:
            row_ids, feature_ids = hash_features(texts)
            sums = np.array(
                [np.bincount(row_ids, w[feature_ids], len(texts)) for w in weights],
                np.float64,
            )
            offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(weights)
            return pa.ListArray.from_arrays(offsets, sums.T.ravel())

        return scores(_lowercase_text(text))

    def likeliest(self, log_scores: str) -> Column:
        """Return the highest-scoring class, choosing the first on ties."""
        position = array_position(log_scores, array_max(log_scores))
        return try_element_at(lit(self.classes), position.cast("int"))


def review_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each review as positive, neutral or negative using only its text."""
    reviews = _classify_reviews(
        spark, data_dir, "sentiment", ("positive", "neutral", "negative")
    )
    return reviews.select("review_id", "held_out", "predicted")


def review_abuse_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each review for abuse from 0 to 1, including reviews that match no blocklist term.

    The score is intended for ranking, with 0.5 meaning even odds. It is not the model's
    probability, which saturates at exactly 0 or 1 for most long texts.
    """
    log_odds = col("log_scores")[1] - col("log_scores")[0]
    score = 0.5 + atan(log_odds) / pi()
    reviews = _classify_reviews(spark, data_dir, "abusive", (False, True))
    return reviews.select("review_id", "held_out", score.alias("abuse_score"))


def _classify_reviews(
    spark: SparkSession, data_dir: str, label: str, classes: Sequence
) -> DataFrame:
    held_out = col("review_id") % HOLD_OUT_EVERY == 0
    reviews = read_dataset(spark, data_dir, "order_reviews").withColumn(
        "held_out", held_out
    )
    model = TextClassifier(reviews.filter(~held_out), "ai_review", label, classes)
    scored = with_materialized_column(
        reviews, "log_scores", model.log_scores("ai_review")
    )
    return scored.withColumn("predicted", model.likeliest("log_scores"))


def _lowercase_text(text: str) -> Column:
    return lower(empty_if_null(text))


def _make_feature_hasher(
    bits: int,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build a function that maps a batch of texts to distinct (row, feature) pairs, sorted by row.

    The closure is serialized with the task, so executors don't need to import this module.
    """

    def compute_distinct_keys(strings: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        row_ids = np.repeat(row_ids, [len(string) for string in strings])
        same_text = row_ids[:-1] == row_ids[1:]
        bigrams = ((code_points[:-1] + 1) << 32 | code_points[1:])[same_text]
        # Fibonacci hashing: multiply by 2**64 over the golden ratio and keep the top bits.
        hashes = np.concatenate([code_points, bigrams]) * np.uint64(
            0x9E3779B97F4A7C15
        ) >> (64 - bits)
        keys = np.sort(
            np.concatenate([row_ids, row_ids[1:][same_text]]) << bits
            | hashes.astype(int)
        )
        return keys[np.diff(keys, prepend=-1) > 0]

    def hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.to_numpy(zero_copy_only=False)
        # Process whole texts in chunks to keep the per-character arrays small.
        chunk_ids = np.cumsum([len(string) for string in strings]) // _CHARS_PER_CHUNK
        chunks = np.split(
            np.arange(len(strings)), np.flatnonzero(np.diff(chunk_ids)) + 1
        )
        keys = np.concatenate(
            [compute_distinct_keys(strings[row_ids], row_ids) for row_ids in chunks]
        )
        return np.divmod(keys, 2**bits)

    return hash_features
