"""Model tests using held-out data. The abusive terms below are synthetic test data."""

from collections import Counter, defaultdict
from itertools import product

import numpy as np

from shopwarden.models.recommender import product_recommender, recommend
from shopwarden.models.review_labels import review_abuse_model, review_sentiment_model
from shopwarden.models.segments import user_segments
from shopwarden.models.words import new_term_discovery, review_word_counts
from shopwarden.operators.events import PAGE_TYPES
from tests import by_hand
from tests.awkward_shop import MIDNIGHT, write_datasets
from tests.support import assert_same_rows, read_records

REVIEW_ASPECTS = ("拉链", "防水层", "快递", "肩带", "配色", "收纳袋")
REVIEW_OPINIONS = ("很结实", "一般", "太差劲", "不错", "还行", "真漂亮")


def check_and_get_held_out_results(model, spark, shop, label_col):
    """Assert each review text has one prediction and return held-out (prediction, label) pairs."""
    reviews = sorted(
        read_records(shop, "order_reviews"), key=lambda review: review["review_id"]
    )
    predictions_by_text, results = {}, []
    for review, row in zip(reviews, sorted(model(spark, shop).collect()), strict=True):
        assert row[:2] == (review["review_id"], review["review_id"] % 5 == 0)
        assert row[2] is not None
        assert (
            predictions_by_text.setdefault(review["ai_review"] or "", row[2]) == row[2]
        )
        if row.held_out and review[label_col] is not None:
            results.append((row[2], review[label_col]))
    return results


def test_sentiment_model_accuracy(spark, shop, sample_shop):
    results = check_and_get_held_out_results(
        review_sentiment_model, spark, shop, "sentiment"
    )
    assert {predicted for predicted, _ in results} <= {
        "positive",
        "neutral",
        "negative",
    }
    if shop == sample_shop:
        assert np.mean([predicted == label for predicted, label in results]) >= 0.85


def test_abuse_model_auc(spark, shop, sample_shop):
    results = check_and_get_held_out_results(review_abuse_model, spark, shop, "abusive")
    assert all(0 <= score <= 1 for score, _ in results)
    if shop == sample_shop:
        abusive, benign = (
            [s for s, label in results if label is value] for value in (True, False)
        )
        assert np.mean([pos > neg for pos, neg in product(abusive, benign)]) >= 0.9


def test_abuse_model_ignores_held_out_labels_and_row_order(
    spark, sample_shop, tmp_path
):
    flipped_reviews = [
        (
            {**review, "abusive": not review["abusive"]}
            if review["review_id"] % 5 == 0
            else review
        )
        for review in reversed(read_records(sample_shop, "order_reviews"))
    ]
    actual_df = review_abuse_model(
        spark, write_datasets(tmp_path, order_reviews=flipped_reviews)
    )
    assert_same_rows(actual_df, review_abuse_model(spark, sample_shop))


def test_recommendations_are_unseen_complete_and_beat_popularity_baseline(
    spark, shop, sample_shop
):
    histories = defaultdict(set)
    for order in read_records(shop, "order_details"):
        if by_hand.is_real_user(order["user_id"]):
            epoch_ms = by_hand.parse_epoch_millis(order["ts"])
            entry = (
                -1 if epoch_ms is None else epoch_ms,
                order["order_id"],
                order["product_id"],
            )
            histories[order["user_id"]].add(entry)
    held_out = {
        user: max(orders)[2] for user, orders in histories.items() if len(orders) > 1
    }
    training = {
        user: sorted(orders)[:-1] or orders for user, orders in histories.items()
    }
    purchases_by_user = {
        user: {item for *_, item in orders} for user, orders in training.items()
    }
    buyer_counts = Counter(
        item for items in purchases_by_user.values() for item in items
    )
    popular = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    recs_by_user = defaultdict(list)
    for row in sorted(product_recommender(spark, shop).collect()):
        recs_by_user[row.user_id].append(row)

    assert recs_by_user.keys() <= purchases_by_user.keys()
    hits = baseline_hits = 0
    for user, purchased in purchases_by_user.items():
        rows, eligible = recs_by_user[user], [
            item for item in popular if item not in purchased
        ]
        recommended = {row.product_id for row in rows}
        scores = [row.score for row in rows]
        assert [row.place for row in rows] == list(range(1, min(10, len(eligible)) + 1))
        assert len(recommended & set(eligible)) == len(rows)
        assert np.isfinite(scores).all() and scores == sorted(scores, reverse=True)
        hits += held_out.get(user) in recommended
        baseline_hits += held_out.get(user) in eligible[:10]
    if shop == sample_shop:
        assert hits >= 2 * baseline_hits


def test_recommends_long_tail_items_when_user_bought_all_best_sellers(spark):
    rows = [(user, f"common {n}", None) for user in "ab" for n in range(2500)]
    rows.append(("b", "rare", ""))
    df = spark.createDataFrame(
        rows, "user_id string, product_id string, product_name string"
    )
    assert_same_rows(recommend(df).drop("score"), [("a", 1, "rare")])


def test_user_segments_have_low_within_cluster_variance(spark, shop, sample_shop):
    views = defaultdict(Counter)
    for event in {
        event["log_id"]: event for event in read_records(shop, "behavior_logs")
    }.values():
        if by_hand.is_real_user(event["user_id"]):
            views[event["user_id"]][event["log_type"]] += 1
    rows = user_segments(spark, shop).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (u, c.total()) for u, c in views.items()
    )
    if shop == sample_shop:
        features = np.log1p(
            [[views[row.user_id][page] for page in PAGE_TYPES] for row in rows]
        )
        segments = np.array([row.segment for row in rows])
        assert set(segments) == set(range(5))
        centroids = np.array(
            [features[segments == segment].mean(axis=0) for segment in range(5)]
        )
        nearest_centroid = (
            ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        )
        assert np.mean(nearest_centroid == segments) >= 0.95
        total_sum_of_squares = ((features - features.mean(axis=0)) ** 2).sum()
        assert (
            (features - centroids[segments]) ** 2
        ).sum() <= 0.45 * total_sum_of_squares


def test_vocabulary_is_learned_from_reviews(spark, tmp_path):
    texts = [
        f"{aspect}{opinion}，Very nice 👍2"
        for aspect, opinion in product(REVIEW_ASPECTS, REVIEW_OPINIONS)
    ]
    reviews = [
        {"review_id": n, "ai_review": text, "posted_at": MIDNIGHT}
        for n, text in enumerate([*texts, "nice nice", "", None])
    ]
    counts_df = review_word_counts(
        spark, write_datasets(tmp_path, order_reviews=reviews)
    )
    expected = [(word, 6, 6) for word in REVIEW_ASPECTS + REVIEW_OPINIONS] + [
        ("very", 36, 36),
        ("nice", 38, 37),
    ]
    assert_same_rows(counts_df, [(MIDNIGHT.date(), *row) for row in expected])


def test_frequently_repeated_sentences_are_still_tokenized(spark, tmp_path):
    sentences = ("本来想买另一个颜色", "下次还会再来光顾", "朋友推荐过来购买")
    reviews = [
        {"review_id": n, "ai_review": f"{sentences[n % 3]}，{n}", "posted_at": MIDNIGHT}
        for n in range(900)
    ]
    counts = review_word_counts(
        spark, write_datasets(tmp_path, order_reviews=reviews)
    ).collect()
    assert {"本来", "颜色", "下次", "光顾", "朋友", "推荐", "购买"} <= {
        row.word for row in counts
    }
    assert sum(len(row.word) * row.occurrences for row in counts) == 300 * len(
        "".join(sentences)
    )


def test_tokenization_preserves_all_letters(spark, shop):
    letter_counts = Counter()
    for row in review_word_counts(spark, shop).collect():
        letter_counts.update(filter(str.isalpha, row.word * row.occurrences))
    texts = (
        review["ai_review"] or "" for review in read_records(shop, "order_reviews")
    )
    assert letter_counts == Counter(filter(str.isalpha, " ".join(texts).lower()))


def test_term_discovery_finds_unlisted_and_obfuscated_terms(spark, tmp_path):
    benign_texts = ["".join(pair) for pair in product(REVIEW_ASPECTS, REVIEW_OPINIONS)]
    insults = ["木头疙瘩", "you utter turnip", "B.l-o r·p", "blorp"]
    samples = [(text, False) for text in benign_texts]
    samples += [
        (f"{text}，{insults[n % 4]}", True) for n, text in enumerate(benign_texts)
    ]
    samples += [("只说一遍", True)] * 30
    shop = write_datasets(
        tmp_path,
        order_reviews=[
            {"review_id": n, "ai_review": text, "abusive": abusive}
            for n, (text, abusive) in enumerate(samples)
        ],
        lexicon_lines=[{"line_id": 1, "file_name": "plain", "raw_line": "Blorp"}],
    )
    actual_df = new_term_discovery(spark, shop)
    expected = [
        ("木头疙瘩", "phrase", None, 9),
        ("you utter turnip", "phrase", None, 9),
        ("b.l-o r·p", "disguise", "blorp", 9),
    ]
    assert_same_rows(
        actual_df.select("candidate", "kind", "resembles", "missed_reviews"), expected
    )
