"""Document quality filtering with heuristic rules and a calibrated logistic regression.

The model uses hashed word and character n-gram features. It is trained on a bounded sample of
labelled documents, and Platt scaling on a held-out split of that sample converts its scores to
probabilities. Text statistics and scores are then computed in Arrow batches, without a shuffle.
"""

import math
import random
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    make_valid_utf8,
    xxhash64,
)

from shopwarden.functions.text import empty_if_null
from shopwarden.llm.arrays import NgramHashes, Words, lists, slice_bounds, split_batches
from shopwarden.llm.corpus import read_corpus, unique_column_name
from shopwarden.llm.storage import stored
from shopwarden.llm.text_features import (
    FEATURE_BITS,
    SparseFeatures,
    hash_ngrams,
    text_counts,
)
from shopwarden.operators.parsing import with_materialized_column

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_PROBABILITY = 0.5
MAX_TRAINING_ROWS = 4000
# One training row in this many is held out for calibration.
CALIBRATION_FOLDS = 4
EPOCHS, LEARNING_RATE = 6, 2.0
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


class QualityModel(NamedTuple):
    """Calibrated model whose log odds of good quality are `features @ weights + intercept`."""

    weights: np.ndarray
    intercept: float

    def probabilities(self, features: SparseFeatures) -> np.ndarray:
        return _sigmoid(features.times(self.weights) + self.intercept)


class _TrainingExample(NamedTuple):
    """A text's label and sparse features. `draw` is the text hash used to sort and split them."""

    draw: int
    label: float
    columns: np.ndarray
    values: np.ndarray


def quality_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, filter flags and quality probability."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    model = train_quality_model(docs, read_corpus(spark, data_dir, "labels"))
    return score_quality(docs, model).drop("text")


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Train on at most `max_training_rows` documents with a `quality` of 0 or 1 in `labels`.

    Documents are sampled by a hash of `doc_id`. Multiple labels for a document are averaged, and
    null labels and ids are ignored. Documents that fail the base rules are also excluded, since
    they are rejected regardless of their score. With no training rows, every probability is 0.5.
    """
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(avg(col("quality").cast("double")).alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_training_rows)
    )
    sample = docs.select("doc_id", _valid_text()).join(
        broadcast(sampled_labels), "doc_id"
    )

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            counts, (offsets, columns, values) = _extract_features(batch["text"])
            rows = batch.drop_columns("text")
            rows = rows.append_column("columns", lists(columns, np.diff(offsets)))
            rows = rows.append_column("values", lists(values, np.diff(offsets)))
            yield rows.filter(~counts["base_failed"])

    # Duplicate texts hash to the same `draw`, so they can't leak across the held-out split.
    schema = "draw bigint, label double, columns array<int>, values array<float>"
    rows = sample.select(xxhash64("text").alias("draw"), "label", "text")
    rows = stored(rows.orderBy("draw", "label").limit(max_training_rows)).rows
    table = rows.mapInArrow(featurise, schema).toArrow()
    examples = [
        _TrainingExample(
            text_hash.as_py(),
            label.as_py(),
            columns.values.to_numpy(),
            values.values.to_numpy(),
        )
        for text_hash, label, columns, values in zip(*table.columns)
    ]
    return _fit_model(
        sorted(examples, key=lambda example: (example.draw, example.label))
    )


def score_quality(
    docs: DataFrame, model: QualityModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Score each full `text`, adding `COUNTS`, `base_failed`, `kept` and `quality_probability`.

    A text fails the base rules if it has fewer than 50 words, or if over half of its words are in
    repeated trigrams. It is kept if it passes and its probability is at least `min_probability`.

    Null and empty texts have counts of 0 and fail. Each row is scored on its text alone, so null
    ids and duplicate rows do not affect the result. Other columns are preserved unless their names
    collide with an output column. Empty input returns no rows.
    """
    counts_schema = ", ".join(f"{name} bigint" for name in COUNTS)

    @arrow_udf(
        f"{counts_schema}, base_failed boolean, kept boolean, quality_probability double"
    )
    def score_texts(texts: pa.Array) -> pa.Array:
        chunks = []
        for row_slice in slice_bounds(texts):
            counts, features = _extract_features(texts[row_slice])
            probability = model.probabilities(features)
            keep_mask = ~counts["base_failed"] & (probability >= min_probability)
            output_columns = counts | {
                "kept": keep_mask,
                "quality_probability": probability,
            }
            chunks.append(pa.record_batch(output_columns).to_struct_array())
        return pa.concat_arrays(chunks)

    result_col = unique_column_name(docs, "result")
    scored = with_materialized_column(docs, result_col, score_texts(_valid_text()))
    return scored.withColumns(
        {n: col(result_col)[n] for n in score_texts.returnType.names}
    ).drop(result_col)


def _valid_text() -> Column:
    return make_valid_utf8(empty_if_null("text")).alias("text")


def _extract_features(texts: pa.Array) -> tuple[dict[str, np.ndarray], SparseFeatures]:
    words = Words(texts)
    hashes = NgramHashes(words)
    counts = text_counts(texts, words, hashes)
    is_repetitive = 100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * words.counts
    base_failed = (words.counts < MIN_WORDS) | is_repetitive
    return counts | {"base_failed": base_failed}, hash_ngrams(texts, words, hashes)


def _fit_model(examples: list[_TrainingExample]) -> QualityModel:
    """Minimise log loss by stochastic gradient descent, then calibrate on held-out examples."""
    held_out = [
        example for example in examples if example.draw % CALIBRATION_FOLDS == 0
    ]
    training = [
        example for example in examples if example.draw % CALIBRATION_FOLDS != 0
    ]
    weights, intercept = np.zeros(1 << FEATURE_BITS), 0.0

    def score(example: _TrainingExample) -> float:
        return weights[example.columns] @ example.values + intercept

    for epoch in range(EPOCHS):
        random.Random(epoch).shuffle(training)
        for example in training:
            step = (
                LEARNING_RATE
                / math.sqrt(1 + epoch)
                * (example.label - _sigmoid(score(example)))
            )
            weights[example.columns] += step * example.values
            intercept += step / 10
    if not held_out:
        return QualityModel(weights, intercept)
    labels = np.array([example.label for example in held_out])
    slope, bias = _platt_scaling(np.array(list(map(score, held_out))), labels)
    return QualityModel(slope * weights, slope * intercept + bias)


def _platt_scaling(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and bias that map scores to log odds (Platt, 1999), with a weak prior."""
    n_pos, n_neg = labels.sum(), (1 - labels).sum()
    targets = labels * (n_pos + 1) / (n_pos + 2) + (1 - labels) / (n_neg + 2)
    inputs = np.column_stack([scores, np.ones(len(scores))])
    prior = np.array([1.0, 0.0])
    # A fixed upper bound on the Hessian keeps the Newton steps from overshooting.
    hessian_bound = inputs.T @ inputs / 4 + np.eye(2)
    params = prior
    for _ in range(500):
        gradient = inputs.T @ (_sigmoid(inputs @ params) - targets) + params - prior
        params = params - np.linalg.solve(hessian_bound, gradient)
    return float(params[0]), float(params[1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
