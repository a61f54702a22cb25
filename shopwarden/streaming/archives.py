"""Jobs that copy raw topics as is to text files or to another broker."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    lit,
    octet_length,
    regexp_replace,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from shopwarden.functions.numbers import zero_if_null
from shopwarden.functions.payloads import is_json_object
from shopwarden.functions.times import from_seconds_or_millis, utc_day
from shopwarden.operators.comments import COMMENT_TOPIC
from shopwarden.operators.parsing import DOCUMENT, is_json, with_json
from shopwarden.running import run_concurrently
from shopwarden.sources.line_archives import MAX_FILE_BYTES
from shopwarden.sources.scratch import materialize
from shopwarden.sources.specs import TableSpec
from shopwarden.sources.tables import Batch
from shopwarden.sources.topics import (
    Broker,
    dataset_broker,
    payload_digest,
    drop_null_payloads,
)
from shopwarden.sources.warehouse import Warehouse
from shopwarden.streaming.runner import await_queries, start_foreach_batch
from shopwarden.streaming.state import increment_counts

ERROR_PARTITION = "error_bucket"
# Files roll on every trigger, so no file stays open or idle for more than five minutes.
ROLL_INTERVAL = "5 minutes"
RELAY_COUNTS = TableSpec(
    "relay_counts", {"topic": "string", "received": "bigint", "skipped": "bigint"}
)


def with_archive_day(messages: DataFrame, time_field: str) -> DataFrame:
    """Add the partition column `day`: the event's UTC date as yyyyMMdd, or `ERROR_PARTITION`.

    JSON objects without a timestamp default to the Unix epoch.
    """
    event_time = DOCUMENT[time_field]
    is_object = is_json() & is_json_object(col("payload"))
    epoch = when(
        is_object, when(event_time.text().isNull(), 0).otherwise(event_time.epoch())
    )
    day = date_format(utc_day(from_seconds_or_millis(col("_epoch"))), "yyyyMMdd")
    parsed_df = with_json(messages).withColumn("_epoch", epoch)
    return parsed_df.select(
        *messages.columns, coalesce(day, lit(ERROR_PARTITION)).alias("day")
    )


def start_archive(
    source: Broker,
    topic: str,
    warehouse: Warehouse,
    time_field: str | None = None,
    max_file_bytes: int = MAX_FILE_BYTES,
    every: str | None = ROLL_INTERVAL,
) -> StreamingQuery:
    """Archive a topic as text lines exactly once, partitioned by day if `time_field` is given.

    Files roll on every trigger and after the line that takes them past `max_file_bytes`.
    """

    def process_batch(lines: DataFrame, batch: Batch) -> None:
        label = f"{batch.writer}-{batch.number}"
        warehouse.archive(topic).add(materialize(lines), label, max_file_bytes)

    messages = drop_null_payloads(source.stream(topic))
    line = regexp_replace("payload", "[\r\n]", " ").alias("raw_line")
    if time_field is None:
        stream = messages.select(line)
    else:
        stream = with_archive_day(messages, time_field).select(line, "day")
    return start_foreach_batch(
        stream, process_batch, warehouse.checkpoint(f"archive-{topic}"), every
    )


def start_relay(
    source: Broker,
    warehouse: Warehouse,
    topic_map: Mapping[str, str] | None = None,
    since: datetime | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Republish messages without keys to the warehouse's broker and track counts per topic.

    `topic_map` maps source topics to target topics; by default, all topics are relayed under their
    own names. Raises `ValueError` if the relay would consume its own output.
    """
    topic_map = topic_map or {}
    reads_targets = not topic_map or not topic_map.keys().isdisjoint(topic_map.values())
    if reads_targets and source.address == warehouse.broker.address:
        raise ValueError(
            "on one broker, a relay needs target topics that it doesn't read"
        )

    def process_batch(messages: DataFrame, batch: Batch) -> None:
        counts = messages.groupBy("topic").agg(
            count("*").alias("received"),
            count_if(col("payload").isNull()).alias("skipped"),
        )
        routed_df = messages.replace(dict(topic_map), subset="topic")
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.publish(drop_null_payloads(routed_df), batch),
            lambda: increment_counts(
                warehouse.folder_table(RELAY_COUNTS), counts, ["topic"], batch
            ),
        )

    stream = source.stream(*topic_map, since=since).select("topic", "payload")
    return start_foreach_batch(
        stream, process_batch, warehouse.checkpoint("relay"), every
    )


def rolling_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the comment topic unpartitioned and count the occurrences of each archived line."""
    warehouse = Warehouse.scratch(spark)
    await_queries(
        start_archive(
            dataset_broker(spark, data_dir), COMMENT_TOPIC, warehouse, every=None
        )
    )
    lines = warehouse.archive(COMMENT_TOPIC).read()
    return lines.groupBy("raw_line").agg(count("*").alias("copies"))


def topic_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay all topics and return per-topic metrics comparing received and published messages."""
    warehouse = Warehouse.scratch(spark)
    await_queries(start_relay(dataset_broker(spark, data_dir), warehouse))
    metrics = {
        "published": count("*"),
        "distinct_payloads": count_distinct(payload_digest()),
        "payload_bytes": F.sum(octet_length("payload")),
    }
    by_topic = warehouse.broker.read().groupBy("topic")
    return (
        warehouse.folder_table(RELAY_COUNTS)
        .read()
        .join(
            by_topic.agg(*(expr.alias(name) for name, expr in metrics.items())),
            "topic",
            "left",
        )
        .withColumns({name: zero_if_null(name) for name in metrics})
    )
