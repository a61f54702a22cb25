"""Ingest device records from files, and publish page events and reviews to topics."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_size,
    col,
    from_json,
    json_object_keys,
    lit,
    map_keys,
    octet_length,
    regexp_extract,
    size,
    when,
)

from shopwarden.functions.payloads import to_json_object, is_json_object
from shopwarden.functions.text import strip
from shopwarden.operators.comments import COMMENT_FIELD, COMMENT_TOPIC
from shopwarden.operators.events import LOG_TOPIC
from shopwarden.operators.parsing import (
    DOCUMENT,
    is_json,
    with_json,
    with_members_as_text,
)
from shopwarden.operators.rejects import (
    filter_accepted,
    build_reject_record,
    filter_rejected,
)
from shopwarden.running import reported
from shopwarden.sources.datasets import SCHEMAS, read_dataset
from shopwarden.sources.file_trees import read_tree
from shopwarden.sources.scratch import (
    materialize,
    materialize_with_metrics,
    get_shared_folder,
)
from shopwarden.sources.specs import TableSpec
from shopwarden.sources.tables import Batch
from shopwarden.sources.topics import FolderBroker
from shopwarden.sources.warehouse import UNSENT_MESSAGES, DeliveryReport, Warehouse

# Required keys of a device record.
DEVICE_KEYS = (
    "brand",
    "plat",
    "platv",
    "softv",
    "uname",
    "userkey",
    "datatype",
    "device",
    "ip",
    "net",
    "opa",
)
DEVICES = TableSpec("devices", dict.fromkeys(DEVICE_KEYS, "string"))
# Keys present in every log message.
LOG_KEYS = (
    "log_id",
    "device",
    "gis",
    "network",
    "opa",
    "log_type",
    "ts",
    "product_id",
    "order_id",
    "user_id",
)
LOGS = TableSpec("logs", {"log_id": "string", "log": "string"})


class IngestReport(NamedTuple):
    files: int
    inserted: int
    skipped: int


class PublishReport(NamedTuple):
    stored: int
    sent: int
    failed: int


@reported
def ingest_devices(
    folder: str, warehouse: Warehouse, batch: Batch | None = None
) -> IngestReport:
    """Recursively read all files in `folder` as JSON lines and append them to the device table.

    Lines that are malformed or missing a key are quarantined with their source file and reason.
    """
    lines_df, file_count = read_tree(warehouse.spark, folder)
    parsed_df = with_json(lines_df.withColumn("payload", strip("raw_line")))
    missing_keys = array_except(lit(list(DEVICE_KEYS)), map_keys(DOCUMENT.members()))
    reject_reason = (
        when(~is_json(), "invalid_json")
        .when(~is_json_object(col("payload")), "not_object")
        .when(size(missing_keys) > 0, "missing_key")
    )
    records_df = with_members_as_text(parsed_df, DEVICE_KEYS).withColumn(
        "reason", reject_reason
    )
    validated_df = materialize(
        records_df.select(*DEVICE_KEYS, build_reject_record("file", "raw_line"))
    )
    skipped = warehouse.set_aside(DEVICES.name, filter_rejected(validated_df), batch)
    inserted = warehouse.table(DEVICES).append(filter_accepted(validated_df), batch)
    return IngestReport(file_count, inserted, skipped)


def build_log_json() -> Column:
    """Serialize a page event to JSON. Only search events include `keywords`."""
    is_search = col("log_type") == "search"
    return when(is_search, to_json_object(*LOG_KEYS, "keywords")).otherwise(
        to_json_object(*LOG_KEYS)
    )


@reported
def publish_logs(
    logs: DataFrame,
    warehouse: Warehouse,
    *,
    topic: str = LOG_TOPIC,
    fields: Sequence[str] = tuple(LOGS.fields),
    batch: Batch | None = None,
) -> PublishReport:
    """Append the events' `fields` to the log table, then publish each event.

    Raises `ValueError` before writing if there are no events or a field is not in the table schema.
    Events rejected by the broker are quarantined and counted as `failed`.
    """
    serialized_df = logs.withColumn("log", build_log_json())
    table = warehouse.table(LOGS)
    table.spec.check_columns(serialized_df.select(*fields))
    serialized_df, metrics = materialize_with_metrics(
        serialized_df.select(*dict.fromkeys([*fields, "log"]))
    )
    if not metrics["rows"]:
        raise ValueError("there are no events to publish")
    stored = table.append(serialized_df.select(*fields), batch)
    messages_df = serialized_df.select(
        lit(topic).alias("topic"), col("log").alias("payload")
    )
    _, sent, failed = warehouse.publish(messages_df, batch)
    return PublishReport(stored, sent, failed)


def publish_reviews(
    reviews: DataFrame, topic: str, warehouse: Warehouse, batch: Batch | None = None
) -> DeliveryReport:
    """Publish each review as a comment message. A rejected message does not block the others."""
    if not (topic or "").strip():
        raise ValueError("the reviews need a topic to go to")
    comment = col("ai_review").alias(COMMENT_FIELD)
    payload = to_json_object("review_id", "order_id", "user_id", comment).alias(
        "payload"
    )
    return warehouse.publish(reviews.select(lit(topic).alias("topic"), payload), batch)


def tolerant_publish(
    spark: SparkSession,
    data_dir: str,
    topic: str = COMMENT_TOPIC,
    max_message_bytes: int = 4096,
) -> DataFrame:
    """Publish reviews under a message size limit and return each message's delivery outcome."""
    broker = FolderBroker(
        spark, get_shared_folder(spark, "topics").path, max_message_bytes
    )
    warehouse = Warehouse(
        spark, get_shared_folder(spark, "warehouse").path, broker=broker
    )
    report = publish_reviews(
        read_dataset(spark, data_dir, "order_reviews"), topic, warehouse
    )
    messages_df = broker.read(topic).select(lit("sent").alias("outcome"), "payload")
    if report.failed:
        messages_df = messages_df.union(
            warehouse.rejects(UNSENT_MESSAGES).select(lit("failed"), "payload")
        )
    return messages_df.select(
        regexp_extract("payload", "-?[0-9]+", 0).cast("bigint").alias("review_id"),
        "outcome",
        col("payload").alias("message"),
        octet_length("payload").cast("bigint").alias("message_bytes"),
    )


def log_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and publish all page events, then return the stored rows with parsed JSON fields."""
    warehouse = Warehouse.scratch(spark)
    logs_df = read_dataset(spark, data_dir, "behavior_logs")
    if not logs_df.isEmpty():
        publish_logs(logs_df, warehouse)
    stored_df = warehouse.table(LOGS).read()
    return stored_df.withColumn(
        "event", from_json("log", SCHEMAS["behavior_logs"])
    ).select(
        "log_id",
        "log",
        "event.log_type",
        "event.ts",
        "event.user_id",
        "event.device.userkey",
        "event.gis.ip",
        array_size(json_object_keys("log")).alias("key_count"),
        array_size("event.keywords").alias("keyword_count"),
    )
