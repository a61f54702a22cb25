"""Tests for batch job outputs and reports. Malformed lines and lexicon terms are synthetic."""

import gzip
import json
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, create_map, dayofmonth, lit, substring_index

from shopwarden.definitions import load_sql, expand_includes
from shopwarden.functions.payloads import members_as_written
from shopwarden.operators import parsing
from shopwarden.operators.cells import decode_writes, writes_to_entries
from shopwarden.operators.lexicons import WordLists
from shopwarden.plans.accounts import USERS, merge_contacts
from shopwarden.plans.enriched_table import (
    ENRICHED_ORDERS,
    append_with_identity,
    rescan_reviews,
)
from shopwarden.plans.enrichment import (
    enrich_orders,
    run_enrichment,
    run_graded_enrichment,
)
from shopwarden.plans.ingest import (
    DEVICES,
    DEVICE_KEYS,
    LOGS,
    ingest_devices,
    log_publish,
    publish_logs,
    publish_reviews,
)
from shopwarden.plans.keyed import USER_CELLS
from shopwarden.plans.log_metrics import daily_pages, overwrite_daily_partitions
from shopwarden.plans.violations import VIOLATIONS, handle_pending
from shopwarden.sources.datasets import SCHEMAS, dataset_path, read_dataset
from shopwarden.sources.keyed_tables import KeyedTable
from shopwarden.sources.tables import Batch, TableNotFoundError
from shopwarden.sources.topics import FolderBroker
from shopwarden.sources.warehouse import UNSENT_MESSAGES, Warehouse
from tests import by_hand
from tests.awkward_shop import MIDNIGHT, write_datasets
from tests.support import assert_same_rows, executed_plan, read_records, run_sql


@pytest.fixture
def small_shop(spark, tmp_path):
    order = {"user_id": "ann", "user_name": "Ann", "product_id": "p", "ds": MIDNIGHT}
    lines = [
        ("delimited", "zonkers|wobble"),
        ("p0_keywords", "onk"),
        ("graded", "wobble,P1"),
    ]
    shop = write_datasets(
        tmp_path,
        order_details=[
            {**order, "order_id": "1"},
            {**order, "order_id": "2", "user_name": "Annie"},
            {**order, "order_id": "3", "user_id": "bo", "user_name": "Bo"},
            {**order, "order_id": "4", "product_id": "p" * 256},
        ],
        order_reviews=[
            {"review_id": n, "order_id": str(n), "ai_review": text}
            for n, text in enumerate(["zonkers!", "a wobble", "wobble"], start=1)
        ],
        lexicon_lines=[
            {"line_id": n, "file_name": name, "raw_line": line}
            for n, (name, line) in enumerate(lines)
        ],
    )
    inputs = [
        read_dataset(spark, shop, name) for name in ("order_details", "order_reviews")
    ]
    return *inputs, WordLists.from_dataset(spark, shop)


def test_enrich_orders(spark, shop):
    reviews = run_sql(
        expand_includes("FROM {{review_hits}} ORDER BY review_id"), shop
    ).to_pylist()
    latest_reviews = {review["order_id"]: review for review in reviews}
    id_columns = ("order_id", "user_id", "user_name", "product_id")

    def build_expected_row(order):
        review = latest_reviews.get(order["order_id"], {})
        title = order["product_name"]
        texts = (title, *by_hand.split_title(title)[:3], review.get("masked_review"))
        return (
            *(order[name] for name in (*id_columns, "total_amount")),
            *(
                text and text[:width]
                for text, width in zip(texts, (500, 100, 200, 300, 1000))
            ),
            review.get("flagged", False),
            review.get("sensitive_words", "")[:500],
            order["ds"] and order["ds"].date(),
        )

    orders = read_records(shop, "order_details")
    valid = [
        row for row in orders if all(len(row[name] or "") <= 255 for name in id_columns)
    ]
    assert_same_rows(enrich_orders(spark, shop), map(build_expected_row, valid))


def test_enrichment_produces_violations_backup_and_report(small_shop, store):
    report = run_enrichment(*small_shop, store)

    assert report.terms == {
        "p0_count": 1,
        "p1_count": 0,
        "p2_count": 1,
        "total_count": 2,
    }
    assert (report.inserted, report.skipped) == (3, 1)
    assert (report.violations, report.handled_violations) == (3, 1)
    assert [row_count for _, row_count in report.commonest_times] == [4]
    assert_same_rows(
        store.table(VIOLATIONS)
        .read()
        .select("review_content", "violation_level", "handled"),
        [
            ("zonkers!", "CRITICAL", True),
            ("a wobble", "LOW", True),
            ("wobble", "LOW", False),
        ],
    )

    report = run_enrichment(*small_shop, store)

    assert (report.total_count, report.sensitive_count, report.sensitive_percent) == (
        6,
        6,
        100,
    )
    assert_same_rows(store.table(ENRICHED_ORDERS).read().select("id"), zip(range(1, 7)))
    backup = store.backup(ENRICHED_ORDERS.name).read()
    assert_same_rows(backup.select("ai_review"), zip(["***!", "a ***", "***", ""]))


def test_enrichment_handles_existing_and_new_violations_per_user(
    spark, small_shop, warehouse
):
    prior = [("ann", "LOW"), ("bo", "HIGH"), ("cy", "LOW")]
    warehouse.table(VIOLATIONS).append(
        spark.createDataFrame(prior, ["user_id", "violation_level"])
    )
    assert run_enrichment(*small_shop, warehouse).handled_violations == 2
    unhandled_df = warehouse.table(VIOLATIONS).read().filter("not handled")
    assert_same_rows(unhandled_df.select("user_id"), [("cy",)])


def test_append_with_identity_does_not_store_sort_timestamp(spark, awkward_shop):
    files = [
        file
        for file in append_with_identity(spark, awkward_shop).inputFiles()
        if "write=" in file
    ]
    assert_same_rows(spark.read.parquet(*files).select("ds").distinct(), [(None,)])


def test_graded_enrichment_records_violations_with_first_seen_user_name(
    small_shop, warehouse
):
    report = run_graded_enrichment(*small_shop, warehouse)
    assert (report.terms["p1_count"], report.sensitive_percent) == (1, Decimal("66.7"))
    assert_same_rows(
        warehouse.table(VIOLATIONS)
        .read()
        .select("user_name", "violation_level", "handled"),
        [("Ann", "MEDIUM", False), ("Bo", "MEDIUM", False)],
    )


def test_update_jobs_are_idempotent(spark, awkward_shop, warehouse):
    histories = [
        (VIOLATIONS, "violation_history"),
        (ENRICHED_ORDERS, "enriched_history"),
    ]
    for spec, dataset in [*histories, (USERS, "user_profiles")]:
        warehouse.adopt(spec, dataset_path(awkward_shop, dataset))
    word_lists = WordLists.from_dataset(spark, awkward_shop)
    orders = read_dataset(spark, awkward_shop, "order_details")

    assert handle_pending(warehouse) == len(
        run_sql(load_sql("pending_violations"), awkward_shop)
    )
    handled_df = warehouse.table(VIOLATIONS).read()
    handle_pending(warehouse)
    assert_same_rows(warehouse.table(VIOLATIONS).read(), handled_df)

    assert not rescan_reviews(word_lists, warehouse).isEmpty()
    rescanned_df = warehouse.table(ENRICHED_ORDERS).read()
    assert rescan_reviews(word_lists, warehouse).isEmpty()
    assert_same_rows(warehouse.table(ENRICHED_ORDERS).read(), rescanned_df)
    moderation_columns = ("has_sensitive_content", "sensitive_words")
    history = read_dataset(spark, awkward_shop, "enriched_history")
    assert_same_rows(
        rescanned_df.drop(*moderation_columns), history.drop(*moderation_columns)
    )

    for outcomes in ({"inserted", "updated", "unchanged"}, {"unchanged"}):
        assert {
            row.outcome for row in merge_contacts(orders, warehouse).collect()
        } == outcomes


def test_device_ingest_reads_all_files_and_records_reject_reasons(tmp_path, warehouse):
    record = {**dict.fromkeys(DEVICE_KEYS, "好"), "platv": 14.0, "uname": None}
    line = json.dumps(record)
    bucket = tmp_path / "bucket"
    (bucket / "app/beta").mkdir(parents=True)
    (bucket / "app/beta/no-extension").write_text(f"\xa0{line}\r\n\n[{line}]\n{line}")
    (bucket / "web.log").write_text(line.replace("brand", "BRAND") + "\n")

    assert ingest_devices(str(bucket / "web.log"), warehouse) == (1, 0, 1)
    assert warehouse.table(DEVICES).is_blank()
    assert ingest_devices(str(bucket), warehouse) == (2, 2, 3)

    assert_same_rows(warehouse.table(DEVICES).read(), [{**record, "platv": "14.0"}] * 2)
    rejects = warehouse.rejects(DEVICES.name).select(
        substring_index("file", "/", -1), "reason"
    )
    reasons = [("no-extension", "invalid_json"), ("no-extension", "not_object")]
    assert_same_rows(rejects, reasons + [("web.log", "missing_key")] * 2)


def test_device_ingest_reads_files_by_content_regardless_of_name(tmp_path, warehouse):
    lines = f"{json.dumps(dict.fromkeys(DEVICE_KEYS))}\nbroken\n".encode()
    (tmp_path / "bucket/_old").mkdir(parents=True)
    for name in ("_a.json", ".b.json", "_old/c.json", "plain.gz", "d [1]%20:*.json"):
        (tmp_path / "bucket" / name).write_bytes(lines)
    (tmp_path / "bucket/packed.json").write_bytes(gzip.compress(lines))
    assert ingest_devices(str(tmp_path / "bucket"), warehouse) == (6, 6, 6)


def test_device_ingest_replaces_invalid_utf8(tmp_path, warehouse):
    line = json.dumps(
        {**dict.fromkeys(DEVICE_KEYS, 1.5), "brand": "é"}, ensure_ascii=False
    )
    (tmp_path / "devices.json").write_bytes(line.encode("latin-1"))
    assert ingest_devices(str(tmp_path / "devices.json"), warehouse) == (1, 1, 0)
    assert warehouse.table(DEVICES).read().first().brand == "\N{REPLACEMENT CHARACTER}"


def test_published_logs_round_trip_to_source_events(spark, shop):
    events = read_records(shop, "behavior_logs")
    events_by_id = {event["log_id"]: event for event in events}
    stored = log_publish(spark, shop).collect()
    assert Counter(row.log_id for row in stored) == Counter(
        event["log_id"] for event in events
    )
    for row in stored:
        event = dict(events_by_id[row.log_id])
        if event["log_type"] != "search":
            del event["keywords"]
        keywords = event.get("keywords")
        assert (
            json.loads(row.log, parse_float=Decimal) == event and "\\u" not in row.log
        )
        assert row[2:] == (
            *(event[name] for name in ("log_type", "ts", "user_id")),
            (event["device"] or {}).get("userkey"),
            (event["gis"] or {}).get("ip"),
            len(event),
            None if keywords is None else len(keywords),
        )


def test_publish_logs_validates_input_and_publishes_stored_rows(
    spark, awkward_shop, warehouse
):
    logs = read_dataset(spark, awkward_shop, "behavior_logs")
    with pytest.raises(ValueError, match="no events"):
        publish_logs(logs.limit(0), warehouse)
    with pytest.raises(ValueError, match="no column user_id"):
        publish_logs(logs, warehouse, fields=["log", "user_id"])
    assert warehouse.table(LOGS).is_blank() and warehouse.broker.read().isEmpty()

    assert publish_logs(logs, warehouse) == (logs.count(), logs.count(), 0)
    sent = (
        warehouse.broker.read("logs")
        .filter("key is null")
        .select(col("payload").alias("log"))
    )
    assert_same_rows(sent, warehouse.table(LOGS).read().select("log"))


def test_rejected_messages_are_stored_and_counted_across_retries(
    spark, awkward_shop, tmp_path
):
    def inject_failure(*args):
        raise ConnectionError("the job is brought down on purpose")

    logs = read_dataset(spark, awkward_shop, "behavior_logs")
    sizes = sorted(
        len(row.log.encode()) for row in log_publish(spark, awkward_shop).collect()
    )
    limit = sizes[len(sizes) // 2]
    sent = sum(size <= limit for size in sizes)
    warehouse = Warehouse(
        spark, str(tmp_path), broker=FolderBroker(spark, f"{tmp_path}/t", limit)
    )
    for target, method_name in (
        (warehouse.broker, "publish"),
        (warehouse, "set_aside"),
    ):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(target, method_name, inject_failure)
            publish_logs(logs, warehouse, batch=Batch("logs", 1))
    for _ in range(2):
        assert publish_logs(logs, warehouse, batch=Batch("logs", 1)) == (
            0,
            sent,
            len(sizes) - sent,
        )
    assert warehouse.broker.read().count() == sent
    assert_same_rows(
        warehouse.rejects(UNSENT_MESSAGES).select("reason"),
        [("too_large",)] * (len(sizes) - sent),
    )


def test_publish_reviews_requires_topic(spark, awkward_shop, warehouse):
    reviews = read_dataset(spark, awkward_shop, "order_reviews")
    with pytest.raises(ValueError, match="need a topic"):
        publish_reviews(reviews, " ", warehouse)
    assert publish_reviews(reviews.limit(0), "reviews", warehouse) == (0, 0, 0)


def test_daily_overwrite_preserves_other_partitions(spark, warehouse):
    schema = "log_id string, user_id string, log_type string, ts bigint"
    initial_rows = [("a", "u", "home", 0), ("b", "u", "home", 86_400)]
    for rows in (initial_rows, [("c", "u", "login", 86_400)]):
        overwrite_daily_partitions(
            warehouse, "pages", daily_pages(spark.createDataFrame(rows, schema))
        )
    pages = warehouse.stored("pages").read()
    assert_same_rows(
        pages.select(dayofmonth("day"), "log_type"), [(1, "home"), (2, "login")]
    )


def test_bulk_deletes_report_counts_and_supersede_older_writes(spark, warehouse):
    def put(seq, key, payload):
        write = spark.createDataFrame(
            [(seq, None, key, "put", payload)], SCHEMAS["keyed_writes"]
        )
        table.merge(writes_to_entries(decode_writes(write)))

    with pytest.raises(TableNotFoundError):
        KeyedTable(warehouse.stored(USER_CELLS.name)).scan(1, [])
    table = KeyedTable(warehouse.folder_table(USER_CELLS))
    put(5, "a", '{"x": 1}')
    put(6, "b", '{"x": null}')
    keys = spark.createDataFrame([("a",), ("a",), ("nobody",), (None,)], "key string")
    assert [table.delete(keys) for _ in range(2)] == [(2, 1), (1, 1)]
    put(4, "a", '{"y": "late"}')
    put(7, "a", '{"z": "new"}')
    assert_same_rows(table.cells(), [("b", "x", "null", 6), ("a", "z", "new", 7)])
    assert "LessThanOrEqual(row_key,a)" in executed_plan(table.scan(1, ["z"]))
    assert table.drop_superseded() == 3
    assert_same_rows(table.get(keys), [("a", "z", "new", 7)])


def test_python_fallback_only_decodes_puts_the_jvm_would_reformat(spark, monkeypatch):
    plain = [
        '{"a": "x\\n", "b": -12, "c": true, "d": null, "a": "\\u597d"}',
        "{}",
        "[1.50]",
        None,
    ]
    fallback = [
        '{"a": 1.50}',
        '{"a": {"z": 1, "y": 2}}',
        '{"a": -0}',
        f'{{"a": {"9" * 2000}}}',
        '{"a"',
    ]
    rows = [
        (n, None, "key", "put", payload) for n, payload in enumerate(plain + fallback)
    ]
    writes = spark.createDataFrame(rows, SCHEMAS["keyed_writes"])
    python_decoded_df = writes.withColumn("cells", members_as_written(col("payload")))
    assert sorted(decode_writes(writes).collect()) == sorted(
        python_decoded_df.collect()
    )

    monkeypatch.setattr(
        parsing, "members_as_written", lambda payload: create_map(lit("sent"), payload)
    )
    assert_same_rows(decode_writes(writes).select("cells.sent").dropna(), zip(fallback))
