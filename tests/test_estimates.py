"""Check that approximate aggregates stay within their error bounds of the exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter

from shopwarden.definitions import expand_includes
from shopwarden.plans.lateness import approx_arrival_delay
from shopwarden.plans.log_metrics import approx_frequent_keywords, approx_visitors
from shopwarden.plans.order_reports import approx_order_amount_quantiles
from tests import by_hand
from tests.awkward_shop import write_dataset
from tests.support import read_records, run_sql


def run_exact_query(statement, shop):
    return [
        tuple(row.values())
        for row in run_sql(expand_includes(statement), shop).to_pylist()
    ]


def assert_quantile(estimate, values, probability, relative_error):
    min_rank = bisect_left(values, estimate) + 1
    max_rank = bisect_right(values, estimate)
    rank_tolerance = relative_error * len(values) + 1
    assert min_rank <= max_rank, f"{estimate} doesn't occur"
    assert (
        min_rank - rank_tolerance
        <= probability * len(values)
        <= max_rank + rank_tolerance
    )


def check_visitors(spark, shop):
    expected = run_exact_query(
        """WITH visits AS (SELECT DISTINCT day, user_id FROM {{page_events}} WHERE user_id NOT NULL)
           SELECT today, count(*) FILTER (day = today) AS own, count(DISTINCT user_id) AS recent
           FROM (SELECT DISTINCT day AS today FROM visits)
           JOIN visits ON today - day BETWEEN 0 AND 6
           GROUP BY today ORDER BY today""",
        shop,
    )
    estimates = sorted(approx_visitors(spark, shop).collect())
    for row, (day, *counts) in zip(estimates, expected, strict=True):
        assert row.day == day
        assert all(
            abs(est - count) <= max(0.05 * count, 2)
            for est, count in zip(row[1:], counts)
        )


def check_keywords(spark, shop):
    counts = Counter()
    for event in read_records(shop, "behavior_logs"):
        if event["log_type"] == "search":
            counts.update(
                {by_hand.strip(k or "").lower() for k in event["keywords"] or ()} - {""}
            )
    total = counts.total()
    estimates = dict(approx_frequent_keywords(spark, shop).collect())
    assert {
        keyword for keyword, n in counts.items() if n >= 0.005 * total
    } <= estimates.keys()
    for keyword, estimate in estimates.items():
        assert (
            counts[keyword] >= 0.004 * total
            and abs(estimate - counts[keyword]) <= 0.001 * total
        )


def test_visitors(spark, shop):
    check_visitors(spark, shop)


def test_frequent_keywords(spark, shop):
    check_keywords(spark, shop)


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark, tmp_path):
    rng = random.Random(1)
    searches = [
        {
            "log_id": str(n),
            "log_type": "search",
            "user_id": str(rng.randrange(40_000)),
            "ts": 86_400 * rng.randrange(3),
            "keywords": [f"rare {n}", f"common {int(rng.triangular(0, 120, 0))}"],
        }
        for n in range(60_000)
    ]
    write_dataset(tmp_path, "behavior_logs", searches, files=4)
    check_visitors(spark, str(tmp_path))
    check_keywords(spark, str(tmp_path))


def test_order_amount_quantiles(spark, shop):
    daily_amounts = run_exact_query(
        """SELECT ds::DATE AS day, list(total_amount ORDER BY total_amount) FROM {{distinct_orders}}
           WHERE ds NOT NULL AND total_amount NOT NULL GROUP BY day ORDER BY day""",
        shop,
    )
    estimates = sorted(approx_order_amount_quantiles(spark, shop).collect())
    for row, (day, amounts) in zip(estimates, daily_amounts, strict=True):
        assert (row.day, row.order_count) == (day, len(amounts))
        for estimate, probability in zip(row[2:], (0.5, 0.9, 0.99)):
            assert_quantile(estimate, amounts, probability, 0.01)


def test_arrival_delay_quantiles(spark, shop):
    delays = run_exact_query(
        "SELECT epoch_us(arrived_at) // 1000 - at_ms FROM {{log_messages}}", shop
    )
    delays = sorted(delay for (delay,) in delays)
    estimates = approx_arrival_delay(spark, shop).collect()
    assert [row.per_mille for row in estimates] == (
        [500, 900, 950, 990, 999] if delays else []
    )
    for row in estimates:
        assert row.messages == len(delays)
        assert_quantile(row.delay_ms, delays, row.per_mille / 1000, 0.0005)
