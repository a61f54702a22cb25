"""Streams that build a typed event table and daily counts from the raw log topic."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    timestamp_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from shopwarden.functions.text import normalize_text, empty_if_null, unknown_if_empty
from shopwarden.operators.addresses import IpRangeIndex
from shopwarden.operators.events import (
    LOG_TOPIC,
    decode_logs,
    log_fields,
    search_keywords,
)
from shopwarden.operators.rejects import (
    filter_accepted,
    build_reject_record,
    filter_rejected,
)
from shopwarden.running import run_concurrently
from shopwarden.sources.datasets import read_dataset
from shopwarden.sources.specs import TableSpec
from shopwarden.sources.tables import Batch
from shopwarden.sources.topics import Broker, dataset_broker, payload_digest
from shopwarden.sources.warehouse import Warehouse
from shopwarden.streaming.runner import await_queries
from shopwarden.streaming.state import ChangelogTable, start_deduplication

EVENT_TABLE = "page_events"
# Part of the deduplication key, so that rejected messages are never dropped as duplicates.
_REJECTED_ID = "_reject.msg_id"
# The subset of the log schema that the daily tables need.
METRIC_SCHEMA = """
    device struct<plat: string, brand: string>, gis struct<ip: string>, log_type string,
    keywords array<string>"""
# Grouping keys for each daily table. Every batch appends its own partial counts.
METRIC_KEYS = {
    "device": ("plat", "brand"),
    "region": ("province",),
    "search": ("keyword",),
    "page": ("log_type",),
}
METRIC_TABLES = {
    metric: TableSpec(
        f"{metric}_counts",
        {"day": "date", **dict.fromkeys(keys, "string"), "events": "bigint"},
        daily=True,
    )
    for metric, keys in METRIC_KEYS.items()
}


def page_events() -> ChangelogTable:
    """Return the changelog table of typed events."""
    log_columns = {field.name: field.dataType.simpleString() for field in log_fields()}
    time_columns = {"ts": "bigint", "event_time": "timestamp", "day": "date"}
    spec = TableSpec(
        EVENT_TABLE, {"msg_id": "bigint", **log_columns, **time_columns}, daily=True
    )
    return ChangelogTable(spec, ["log_id"])


def start_log_cleaning(
    source: Broker,
    warehouse: Warehouse,
    topic: str = LOG_TOPIC,
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate logs into a typed daily table, keeping the earliest valid message per `log_id`."""
    table = page_events()

    def process_batch(decoded: DataFrame, batch: Batch) -> None:
        run_concurrently(
            warehouse.spark,
            lambda: table.keep_firsts(warehouse, filter_accepted(decoded), batch),
            lambda: warehouse.set_aside(EVENT_TABLE, filter_rejected(decoded), batch),
        )

    reject_reason = coalesce("reason", when(empty_if_null("log_id") == "", "no_log_id"))
    stream = decode_logs(source.stream(topic)).withColumns(
        {"reason": reject_reason, "event_time": timestamp_millis("at_ms")}
    )
    checkpoint = warehouse.checkpoint(f"log_cleaning-{topic}")
    validated = stream.select(
        *table.spec.fields, build_reject_record("msg_id", "payload")
    )
    return start_deduplication(
        validated,
        ["log_id", _REJECTED_ID],
        process_batch,
        checkpoint,
        every,
        ["msg_id"],
    )


def start_log_metrics(
    source: Broker,
    ip_ranges: DataFrame,
    warehouse: Warehouse,
    topic: str = LOG_TOPIC,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the four `METRIC_TABLES`, deduplicating redelivered payloads."""
    ip_index = IpRangeIndex(ip_ranges)

    def append_counts(metric: str, events: DataFrame, batch: Batch) -> None:
        counts = events.groupBy("day", *METRIC_KEYS[metric]).agg(
            count("*").alias("events")
        )
        warehouse.folder_table(METRIC_TABLES[metric]).append(counts, batch)

    def process_batch(decoded: DataFrame, batch: Batch) -> None:
        events = filter_accepted(decoded)
        events_by_metric = {
            "device": events,
            "region": ip_index.with_province(events, col("ip")),
            "search": events.withColumn("keyword", explode("keywords")),
            "page": events,
        }
        run_concurrently(
            warehouse.spark,
            *(
                partial(append_counts, metric, df, batch)
                for metric, df in events_by_metric.items()
            ),
            lambda: warehouse.set_aside("log_metrics", filter_rejected(decoded), batch),
        )

    stream = decode_logs(source.stream(topic), METRIC_SCHEMA).select(
        payload_digest(),
        "day",
        *(
            unknown_if_empty(normalize_text(f"device.{name}")).alias(name)
            for name in METRIC_KEYS["device"]
        ),
        "gis.ip",
        search_keywords().alias("keywords"),
        unknown_if_empty(col("log_type")).alias("log_type"),
        build_reject_record("msg_id", "payload"),
    )
    checkpoint = warehouse.checkpoint(f"log_metrics-{topic}")
    dedup_keys = ["digest", _REJECTED_ID]
    return start_deduplication(
        stream, dedup_keys, process_batch, checkpoint, every, session=warehouse.spark
    )


def read_metric(warehouse: Warehouse, metric: str) -> DataFrame:
    """Return daily totals by summing the partial counts in one of the `METRIC_TABLES`."""
    counts = warehouse.folder_table(METRIC_TABLES[metric]).read()
    return counts.groupBy("day", *METRIC_KEYS[metric]).agg(
        F.sum("events").alias("events")
    )


def read_log_metrics(warehouse: Warehouse) -> DataFrame:
    """Union the totals of the four `METRIC_TABLES`, mapping their keys to `name` and `detail`."""
    metric_dfs = [
        read_metric(warehouse, metric).select(
            lit(metric).alias("metric"),
            "day",
            col(name_column).alias("name"),
            concat_ws(" ", *detail_columns).alias("detail"),
            "events",
        )
        for metric, (name_column, *detail_columns) in METRIC_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, metric_dfs)


def read_event_summaries(warehouse: Warehouse) -> DataFrame:
    """Read the typed event table, flattened to its identifying columns."""
    events = page_events().read(warehouse)
    return events.select(
        "log_id",
        "msg_id",
        "event_time",
        "log_type",
        "user_id",
        "order_id",
        "product_id",
        "device.userkey",
        "gis.ip",
        array_size("keywords").alias("keyword_count"),
    )


def log_clean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per log event, excluding duplicate and malformed messages."""
    warehouse = Warehouse.scratch(spark)
    await_queries(start_log_cleaning(dataset_broker(spark, data_dir), warehouse))
    return read_event_summaries(warehouse)


def log_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily log event counts by device, region, search keyword and page."""
    warehouse = Warehouse.scratch(spark)
    ip_ranges = read_dataset(spark, data_dir, "ip_ranges")
    await_queries(
        start_log_metrics(dataset_broker(spark, data_dir), ip_ranges, warehouse)
    )
    return read_log_metrics(warehouse)
