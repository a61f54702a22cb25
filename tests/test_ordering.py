import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, last, spark_partition_id

from shopwarden.operators.ordering import (
    as_of_join,
    running_count,
    running_last,
    running_max,
    running_min,
    running_sum,
    with_row_numbers,
    with_running_aggregates,
)
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def readings(spark):
    rng = random.Random(1)
    keys = ["hot"] * 12 + ["a", "b", "z", None, None, None, None]
    values = [None] * 30 + [-2, 1, 5]
    rows = [(rng.choice(keys), time, rng.choice(values)) for time in range(400)]
    return spark.createDataFrame(rows, "key string, time int, value int")


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_native_window_functions(readings, keys):
    value, order_by = col("value"), [desc("time")]
    inclusive_window = Window.partitionBy(keys).orderBy(order_by)
    preceding_window = inclusive_window.rowsBetween(Window.unboundedPreceding, -1)
    pairs = {
        "count": (running_count(), count("*").over(inclusive_window)),
        "sum": (running_sum(value), F.sum(value).over(inclusive_window)),
        "min": (running_min(value), F.min(value).over(inclusive_window)),
        "max": (running_max(value).before(), F.max(value).over(preceding_window)),
        "last": (
            running_last(value).before(),
            last(value, True).over(preceding_window),
        ),
    }
    actual = with_running_aggregates(
        readings, keys, order_by, **{name: pair[0] for name, pair in pairs.items()}
    )
    assert_same_rows(
        actual, readings.withColumns({name: pair[1] for name, pair in pairs.items()})
    )


def test_hot_key_with_tied_timestamps_is_split_across_partitions(spark):
    skewed_df = spark.range(0, 8000, numPartitions=16).selectExpr(
        "'hot' as key", "0 as time"
    )
    counts_df = with_running_aggregates(skewed_df, ["key"], ["time"], n=running_count())
    assert_same_rows(counts_df.select("n"), zip(range(1, 8001)))
    assert largest_task_share(counts_df.filter("n > 0")) <= 0.5
    assert largest_task_share(with_row_numbers(skewed_df, "n", ["key", "time"])) <= 0.25


def test_row_numbers_have_no_gaps(readings):
    numbered_df = with_row_numbers(readings, "n", [desc("time")], start=10)
    assert_same_rows(
        numbered_df.select("time", "n"), [(time, 409 - time) for time in range(400)]
    )
    with_empty_partitions = readings.repartition(12, "key")
    assert_same_rows(
        with_row_numbers(with_empty_partitions, "n").select("n"), zip(range(1, 401))
    )


def test_as_of_join_matches_latest_row_at_or_before_timestamp(spark):
    history_df = spark.createDataFrame(
        [
            ("a", 5, 2),
            ("a", 5, 1),
            ("a", 9, 3),
            ("a", None, 4),
            (None, 1, 5),
            ("b", 1, 6),
        ],
        "key string, time int, id int",
    )
    expected = [
        ("a", 4, None),
        ("a", 5, 2),
        ("a", 20, 3),
        ("a", None, None),
        (None, 7, None),
    ]
    df = spark.createDataFrame([row[:2] for row in expected], "key string, time int")
    joined_df = as_of_join(
        df, history_df, "key", "time", "id", latest=running_last(col("id"))
    )
    assert_same_rows(joined_df, expected)
