"""Tests for device usage periods. All events are synthetic."""

import pytest
from pyspark.sql.functions import col, lit, when

from shopwarden.definitions import load_sql
from shopwarden.operators.events import deduplicate_by_key
from shopwarden.plans.journeys import device_history
from tests.awkward_shop import write_dataset
from tests.support import assert_same_rows, recorded_stages, run_sql

pytestmark = pytest.mark.usefixtures("as_if_large")


def event(log_id, user_id, ts, userkey):
    return {
        "log_id": log_id,
        "user_id": user_id,
        "ts": ts,
        "device": {"userkey": userkey},
    }


def make_events(count, users):
    return [
        event(f"e{n}", f"u{n % users}", n // 3, f"d{n // 1000 % 2}")
        for n in range(count)
    ]


def check_history_and_get_stages(spark, data_dir, events):
    """Assert that device history matches its SQL definition and return the executed stages."""
    write_dataset(data_dir, "behavior_logs", events, files=8)
    with recorded_stages(spark) as stages:
        history = device_history(spark, str(data_dir)).toArrow()
    assert_same_rows(history, run_sql(load_sql("device_history"), str(data_dir)))
    return stages


def test_sorting_and_numbering_shuffle_events_once_each(spark, tmp_path):
    events = make_events(6000, users=10)
    stages = check_history_and_get_stages(spark, tmp_path, events + events[::50])
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2.2 * len(events)
    assert sum(stage.shuffleReadRecords() for stage in stages) < 2.2 * len(events)


def test_handles_user_skew_duplicates_and_edge_cases(spark, tmp_path):
    events = make_events(4000, users=1)
    edge_cases = [event("x", user, 5, "d") for user in (None, "", "default_user")]
    edge_cases += [event("y", "odd", 5, userkey) for userkey in (None, "", "Unknown")]
    edge_cases += [event("z", "odd", ts, "d") for ts in (None, -1, 0, 7, 9)]
    edge_cases += [event(None, "odd", 8, "other"), event("e1", "alone", 0, "d0")]
    check_history_and_get_stages(
        spark, tmp_path, events + [events[1000]] * 2000 + edge_cases * 2
    )


@pytest.mark.parametrize("crowded", ["user", "user and time", "whole row"])
def test_deduplicated_rows_are_sorted_and_evenly_partitioned(spark, crowded):
    def make_col(name, is_skewed):
        return when((col("id") % 2 == 0) | lit(not is_skewed), -col("id")).alias(name)

    key = make_col("key", crowded == "whole row")
    time = make_col("time", crowded != "user")
    df = spark.range(8000, numPartitions=4).select(key, make_col("user", True), time)
    with recorded_stages(spark) as stages:
        deduplicated_df = deduplicate_by_key(
            df, "key", "user", "time", order=["user", "time"]
        )
        partitions = deduplicated_df.rdd.glom().collect()
    expected = df.distinct().orderBy("user", "time", "key").collect()
    assert sum(partitions, []) == expected
    assert max(map(len, partitions)) < len(expected) / 4
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.1 * len(expected)
