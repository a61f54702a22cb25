"""Tests for daily metrics on the log topic. All messages, valid or malformed, are synthetic."""

import json
from collections import Counter
from pathlib import PurePosixPath

import pytest

from shopwarden.sources.datasets import read_dataset
from shopwarden.streaming import logs
from shopwarden.streaming.runner import await_queries
from tests.support import assert_same_rows


@pytest.fixture
def count(spark, warehouse, awkward_shop):
    """Provide a helper that publishes and processes log payloads and returns the finished query."""

    def publish_and_process(payloads):
        messages = [("logs", payload) for payload in payloads]
        warehouse.publish(
            spark.createDataFrame(messages, "topic string, payload string")
        )
        ip_ranges = read_dataset(spark, awkward_shop, "ip_ranges")
        query = logs.start_log_metrics(warehouse.broker, ip_ranges, warehouse)
        await_queries(query)
        return query

    return publish_and_process


def test_small_batch_writes_one_file_per_table_and_day(warehouse, count):
    search = {"log_type": "search"}
    events = [
        {**search, "keywords": [f"k{n}"], "device": {"brand": f"b{n}"}}
        for n in range(30)
    ]
    count(
        json.dumps({**event, "ts": day * 86_400})
        for event in events
        for day in range(3)
    )
    for spec in logs.METRIC_TABLES.values():
        files = warehouse.folder_table(spec).read().inputFiles()
        assert list(Counter(PurePosixPath(file).parent for file in files).values()) == [
            1,
            1,
            1,
        ]


def test_decodes_metric_fields_once_and_skips_unused_fields(warehouse, count):
    device = {"plat": " iOS ", "brand": 5, "userkey": "k"}
    keywords = ["A ", "a", 7, None, ""]
    search = {"ts": "1", "device": device, "log_type": "search", "keywords": keywords}
    mistyped = {
        "ts": 2.5,
        "device": "ios",
        "gis": {"ip": 1},
        "log_type": ["home"],
        "keywords": "a",
    }
    query = count(
        [*map(json.dumps, [search, search, mistyped]), None, None, "", "[]", "{}"]
    )

    expected_counts = [
        ("device", "ios", "unknown", 1),
        ("device", "unknown", "unknown", 1),
    ]
    expected_counts += [("page", "search", "", 1), ("page", "unknown", "", 1)]
    expected_counts += [("region", "unknown", "", 2), ("search", "a", "", 1)]
    assert_same_rows(logs.read_log_metrics(warehouse).drop("day"), expected_counts)
    expected_reasons = [
        "no_payload",
        "no_payload",
        "invalid_json",
        "not_object",
        "bad_ts",
    ]
    assert_same_rows(
        warehouse.rejects("log_metrics").select("reason"), zip(expected_reasons)
    )

    plan = query._jsq.explainInternal(False)
    assert [plan.count(f'["{name}"]') for name in ("plat", "ip", "userkey")] == [
        1,
        1,
        0,
    ]
