"""Test that streaming jobs match their SQL definitions regardless of batch boundaries or failures.

The awkward_shop files, whose rows are in random order, are ingested one at a time, stopping the job
after each. While the last file is processed, a failure is injected after every committed write.
"""

import json
import os
import shutil
from datetime import timedelta
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, json_tuple

from shopwarden.definitions import load_sql, expand_includes
from shopwarden.operators.lexicons import WordLists
from shopwarden.plans.keyed import USER_CELLS
from shopwarden.sources.datasets import read_dataset, stream_dataset, stream_parquet
from shopwarden.sources.folders import Folder
from shopwarden.sources.keyed_tables import KeyedTable
from shopwarden.sources.tables import FolderTable
from shopwarden.sources.topics import dataset_broker
from shopwarden.streaming import (
    archives,
    event_time,
    keyed,
    logs,
    moderation,
    monitoring,
    visits,
)
from shopwarden.streaming.runner import await_queries
from tests.awkward_shop import FILES_PER_DATASET, MIDNIGHT, write_datasets
from tests.support import assert_same_rows, read_records, run_sql

INJECTED_FAILURE_MESSAGE = "the job is brought down on purpose"


class StreamFeeder:
    def __init__(self, spark, shop: str, folder: Path, monkeypatch):
        self.spark = spark
        self.shop = shop
        self.folder = folder
        self.monkeypatch = monkeypatch
        self.broker = dataset_broker(spark, str(folder))
        self.lists = WordLists.from_dataset(spark, shop)

    def stream(self, dataset: str):
        return stream_dataset(self.spark, str(self.folder), dataset)

    def expected(self, name: str):
        return run_sql(load_sql(name), self.shop)

    def query(self, statement: str):
        return run_sql(expand_includes(statement), self.shop)

    def run(self, start_job) -> int:
        """Run the job once per file of each dataset and return the number of injected failures."""
        for file_index in range(FILES_PER_DATASET):
            for file in Path(self.shop).glob(f"*/part-{file_index}.parquet"):
                (self.folder / file.parent.name).mkdir(parents=True, exist_ok=True)
                shutil.copy(file, self.folder / file.parent.name)
            if file_index < FILES_PER_DATASET - 1:
                await_queries(start_job())
        with self.monkeypatch.context() as patch:
            original_commit = FolderTable._swap_parts

            def commit_then_fail(*args, **kwargs):
                original_commit(*args, **kwargs)
                raise RuntimeError(INJECTED_FAILURE_MESSAGE)

            patch.setattr(FolderTable, "_swap_parts", commit_then_fail)
            for failure_count in range(10):
                try:
                    await_queries(start_job())
                    return failure_count
                except StreamingQueryException as error:
                    assert INJECTED_FAILURE_MESSAGE in str(error)
        raise AssertionError("the job keeps repeating a write")


@pytest.fixture
def feed(spark, awkward_shop, tmp_path, monkeypatch):
    return StreamFeeder(spark, awkward_shop, tmp_path / "arrived", monkeypatch)


def test_moderation(feed, store):
    assert feed.run(lambda: moderation.start_moderation(feed.broker, feed.lists, store))

    messages = feed.query("FROM {{moderated_comments}}").to_pylist()
    expected_log = [
        (m["msg_id"], "error" if m["error"] else "comment") for m in messages
    ]
    expected_log += [(m["msg_id"], "alert") for m in messages if m["blocked"]]
    log_df = store.stored(moderation.MODERATION_LOG).read()
    assert_same_rows(log_df.select("msg_id", "kind"), expected_log)
    expected_topics = [(moderation.OUTPUT_TOPICS[kind],) for _, kind in expected_log]
    assert_same_rows(store.broker.read().select("topic"), expected_topics)
    alert_fields = json_tuple("payload", "alert_type", "severity", "comment_preview")
    alerts = [
        ("SENSITIVE_COMMENT", "HIGH", m["preview"]) for m in messages if m["blocked"]
    ]
    assert_same_rows(store.broker.read("comment_alerts").select(alert_fields), alerts)

    blacklist_df = store.table(moderation.BLACKLIST).read()
    expected_entries = feed.expected("blacklist_entries")
    assert_same_rows(
        blacklist_df.select(expected_entries.column_names), expected_entries
    )
    assert_same_rows(
        blacklist_df.select("id"), zip(range(1, len(expected_entries) + 1))
    )
    assert blacklist_df.filter(
        "created_time is null or detected_time is null"
    ).isEmpty()
    assert store.rejects("blacklist").count() == len(alerts) - len(expected_entries) > 0


def test_annotation_preserves_other_payload_fields(spark, shop):
    comments = run_sql(
        expand_includes("FROM {{moderated_comments}} WHERE error IS NULL"), shop
    ).to_pylist()
    annotated = sorted(moderation.annotate_comments(spark, shop).collect())
    for row, comment in zip(
        annotated, sorted(comments, key=lambda c: c["msg_id"]), strict=True
    ):
        terms = [term for term in comment["sensitive_words"].split(",") if term]
        annotation = {
            "is_sensitive": bool(terms),
            "sensitive_words": terms,
            "sensitive_word_count": len(terms),
            "action_taken": "blocked" if terms else "passed",
            "process_timestamp": int(comment["arrived_at"].timestamp()) * 1000
            + comment["arrived_at"].microsecond // 1000,
        }
        expected_record = json.loads(comment["payload"]) | annotation
        assert (
            row.msg_id == comment["msg_id"]
            and json.loads(row.record) == expected_record
        )
        assert row.field_names == ",".join(sorted(expected_record))
        assert row[3:] == tuple(
            {**annotation, "sensitive_words": ",".join(terms)}.values()
        )


def write_comment_dataset(folder, payloads):
    messages = [
        {"msg_id": n, "topic": "comments", "arrived_at": MIDNIGHT, "payload": payload}
        for n, payload in enumerate(payloads)
    ]
    return write_datasets(folder, topic_messages=messages)


def test_annotation_preserves_large_numbers_when_overwriting_existing_fields(
    spark, tmp_path
):
    fields = (
        f'"big": {"7" * 50}, "far": 0, "far": 1e999, "in": {{"is_sensitive": "}},"}}'
    )
    payloads = [" { } ", '{"is_sensitive": 1}', f"{{{fields}}}"]
    payloads.append(
        f'{{"is_\\u0073ensitive" : [{{}}],\n{fields}, "action_taken": "\\"" }}'
    )
    annotated = sorted(
        moderation.annotate_comments(
            spark, write_comment_dataset(tmp_path, payloads)
        ).collect()
    )
    empty, preset, numeric, combined = (json.loads(row.record) for row in annotated)
    assert len(empty) == 5 and preset == empty and empty["is_sensitive"] is False
    assert numeric == combined == empty | json.loads(payloads[2])


def test_console_sink_prints_one_untruncated_record_per_line(
    spark, tmp_path, warehouse, capsys
):
    comments = [f"{n} 好😀\u2028\n\\u597d\x01" + "x" * 500 for n in range(100)]
    shop = write_comment_dataset(
        tmp_path, [json.dumps({"user_comment": c}, indent=1) for c in comments]
    )
    sinks = [
        moderation.print_records,
        partial(moderation.print_records, transcript="copy"),
    ]
    job_args = (
        dataset_broker(spark, shop),
        WordLists.from_dataset(spark, shop),
        warehouse,
    )
    await_queries(moderation.start_moderation(*job_args, sinks))

    lines = capsys.readouterr().out.split("\n")[:-1]
    assert sorted(json.loads(line)["user_comment"] for line in lines) == sorted(
        comments
    )
    assert all("好😀" in line for line in lines)
    assert_same_rows(warehouse.archive("copy").read().select("raw_line"), zip(lines))


def test_late_file_is_ingested_regardless_of_modification_time(
    spark, tmp_path, warehouse
):
    shop = write_comment_dataset(tmp_path, ["cut off {"])
    await_queries(moderation.start_dead_letters(dataset_broker(spark, shop), warehouse))
    for file in list(Path(shop).glob("topic_messages.parquet/*")):
        backfill_path = shutil.copy(file, file.with_stem(f"old-{file.stem}"))
        os.utime(backfill_path, (0, 86_400))
    await_queries(moderation.start_dead_letters(dataset_broker(spark, shop), warehouse))
    assert warehouse.folder_table(moderation.DEAD_LETTERS).read().count() == 2


def test_dead_letters(feed, warehouse):
    assert feed.run(lambda: moderation.start_dead_letters(feed.broker, warehouse))
    dead_letters_df = warehouse.folder_table(moderation.DEAD_LETTERS).read()
    assert dead_letters_df.filter("processed_at is null").isEmpty()
    assert_same_rows(
        dead_letters_df.drop("processed_at"), feed.expected("dead_letters")
    )


def test_escalations(feed, warehouse):
    assert feed.run(
        lambda: monitoring.start_escalations(feed.broker, feed.lists, warehouse)
    )
    escalations_df = monitoring.ESCALATIONS.read(warehouse).drop("day")
    assert_same_rows(escalations_df, feed.expected("repeat_offender_stream"))


def test_comment_rates(feed, warehouse):
    assert feed.run(
        lambda: monitoring.start_comment_rates(feed.broker, feed.lists, warehouse)
    )
    expected = feed.expected("sensitive_rate_stream").drop("blocked_share")
    assert_same_rows(
        warehouse.folder_table(monitoring.COMMENT_WINDOWS).read(), expected
    )


def test_log_cleaning(feed, warehouse):
    assert feed.run(lambda: logs.start_log_cleaning(feed.broker, warehouse))
    assert_same_rows(
        logs.read_event_summaries(warehouse), feed.expected("log_clean_stream")
    )
    reasons = ["no_payload", "invalid_json", "not_object", "bad_ts", "no_log_id"]
    assert_same_rows(
        warehouse.rejects(logs.EVENT_TABLE).select("reason").distinct(), zip(reasons)
    )


def test_log_metrics(spark, feed, warehouse):
    ip_ranges_df = read_dataset(spark, feed.shop, "ip_ranges")
    assert feed.run(
        lambda: logs.start_log_metrics(feed.broker, ip_ranges_df, warehouse)
    )
    assert_same_rows(
        logs.read_log_metrics(warehouse), feed.expected("log_metrics_stream")
    )
    expected_rejects = feed.query(
        "SELECT msg_id FROM topic_messages WHERE topic = 'logs'"
        " EXCEPT SELECT msg_id FROM {{log_messages}}"
    )
    assert_same_rows(
        warehouse.rejects("log_metrics").select("msg_id"), expected_rejects
    )


def test_sessions(feed, warehouse):
    assert feed.run(
        lambda: visits.start_sessions(feed.stream("behavior_logs"), warehouse)
    )
    sessions_df = visits.SESSIONS.read(warehouse).drop("day")
    assert_same_rows(sessions_df, feed.expected("session_stream"))


def test_late_events_merge_long_sessions(spark, tmp_path, warehouse):
    def ingest_events(*half_hour_offsets):
        events = [(str(n), "ann", "home", Decimal(1800 * n)) for n in half_hour_offsets]
        schema = "log_id string, user_id string, log_type string, ts decimal(20,3)"
        folder = str(tmp_path / "events")
        spark.createDataFrame(events, schema).write.mode("append").parquet(folder)
        await_queries(
            visits.start_sessions(stream_parquet(spark, folder, schema), warehouse)
        )
        return visits.SESSIONS.read(warehouse).select("events")

    ingest_events(*range(0, 150), *range(151, 200), *range(201, 210), 1000)
    assert_same_rows(ingest_events(200, 2000), zip([150, 59, 1, 1]))
    assert_same_rows(ingest_events(150, 200), zip([210, 1, 1]))
    assert warehouse.stored("sessions").read().filter("day = '1970-01-21'").count() == 1


def test_payment_matching(feed, warehouse):
    def start_job():
        orders_df = feed.stream("order_details")
        events_df = feed.stream("behavior_logs")
        return visits.start_payment_matching(orders_df, events_df, warehouse)

    assert feed.run(start_job)
    statuses_df = visits.ORDER_PAYMENTS.read(warehouse).drop("day")
    assert_same_rows(statuses_df, feed.expected("order_payment_stream"))


def test_keyed_upserts(feed, warehouse):
    assert feed.run(
        lambda: keyed.start_keyed_upserts(feed.stream("keyed_writes"), warehouse)
    )
    table = KeyedTable(warehouse.folder_table(USER_CELLS))
    assert_same_rows(table.cells(), feed.expected("live_cells"))
    expected_rejects = feed.query(
        "SELECT seq FROM keyed_writes WHERE op <> 'delete'"
        " AND (op <> 'put' OR try(json_type(payload)) IS DISTINCT FROM 'OBJECT')"
    )
    assert_same_rows(warehouse.rejects(USER_CELLS.name).select("seq"), expected_rejects)


def test_order_lookup(spark, feed, warehouse):
    writes_df = read_dataset(spark, feed.shop, "keyed_writes")
    assert feed.run(
        lambda: keyed.start_order_lookup(
            feed.stream("order_details"), writes_df, warehouse
        )
    )
    enriched_df = warehouse.table(keyed.widened_orders()).read()
    assert_same_rows(enriched_df, feed.expected("order_lookup_stream"))


def test_hourly_counts_include_late_data_and_reject_missing_event_times(
    feed, warehouse
):
    def read_events():
        return event_time.with_time_from_either_field(feed.broker.stream("warnings"))

    aggs = {"messages": count("*"), "from_fallback": count_if("from_fallback")}
    job_args = aggs, timedelta(seconds=5), warehouse, "hours"
    assert feed.run(lambda: event_time.start_hourly_counts(read_events(), *job_args))

    hourly_df = warehouse.stored("hours").read().drop("newest_ms")
    assert_same_rows(
        hourly_df.drop("settled"), feed.expected("event_time_fallback_field")
    )
    assert hourly_df.filter("not settled").count() == 1
    total_count = (
        hourly_df.agg(F.sum("messages")).first()[0] + warehouse.rejects("hours").count()
    )
    assert total_count == feed.broker.read("warnings").count()


def test_hourly_counts_and_rejects_read_each_message_once(spark, tmp_path, warehouse):
    payloads = ['{"timestamp": 10}', '{"timestamp": 3605}', "{}", "{}", None]
    broker = dataset_broker(spark, write_comment_dataset(tmp_path, payloads))
    events_df = event_time.with_time_from_either_field(broker.stream())
    aggs = {"messages": count("*")}
    query = event_time.start_hourly_counts(
        events_df, aggs, timedelta(seconds=5), warehouse, "h"
    )
    await_queries(query)

    assert sum(progress.numInputRows for progress in query.recentProgress) == len(
        payloads
    )
    hourly_df = warehouse.stored("h").read().drop("window_start")
    assert_same_rows(hourly_df, [(1, 10_000, True), (1, 3_605_000, False)])
    assert_same_rows(
        warehouse.rejects("h").drop("rejected_at"), list(enumerate(payloads))[2:]
    )


def test_archive_writes_each_line_exactly_once_after_failure_between_renames(
    feed, warehouse, monkeypatch
):
    original_rename = Folder.rename
    rename_targets = []

    def fail_on_third_rename(folder, src, dst):
        rename_targets.append(dst)
        if len(rename_targets) == 3:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        original_rename(folder, src, dst)

    def start_job():
        try:
            await_queries(
                archives.start_archive(feed.broker, "logs", warehouse, "ts", 4000, None)
            )
        except StreamingQueryException as error:
            assert INJECTED_FAILURE_MESSAGE in str(error)
        return archives.start_archive(feed.broker, "logs", warehouse, "ts", 4000, None)

    monkeypatch.setattr(Folder, "rename", fail_on_third_rename)
    feed.run(start_job)
    lines_df = warehouse.archive("logs").read().drop("file")
    assert_same_rows(lines_df, feed.expected("archived_log_lines"))


def test_relay_republishes_exactly_once_from_start_timestamp(feed, warehouse):
    feed.run(
        lambda: archives.start_relay(
            feed.broker, warehouse, {"warnings": "new"}, MIDNIGHT
        )
    )
    messages = [
        m for m in read_records(feed.shop, "topic_messages") if m["topic"] == "warnings"
    ]
    eligible = [m["payload"] for m in messages if m["arrived_at"] >= MIDNIGHT]
    expected = [("new", None, payload) for payload in eligible if payload is not None]
    assert_same_rows(
        warehouse.broker.read().select("topic", "key", "payload"), expected
    )
    counts_df = warehouse.folder_table(archives.RELAY_COUNTS).read()
    assert_same_rows(
        counts_df, [("warnings", len(eligible), len(eligible) - len(expected))]
    )


def test_relay_rejects_cyclic_routes_on_same_broker(spark, warehouse):
    warehouse.publish(
        spark.createDataFrame([("a", "x")], "topic string, payload string")
    )
    for cyclic_routes in (None, {"a": "a"}, {"a": "b", "b": "a"}):
        with pytest.raises(ValueError, match="doesn't read"):
            archives.start_relay(warehouse.broker, warehouse, cyclic_routes)
    for _ in range(2):
        await_queries(archives.start_relay(warehouse.broker, warehouse, {"a": "b"}))
    assert_same_rows(warehouse.broker.read().select("topic"), zip("ab"))
