"""Timestamp parsing, deduplication and keyword extraction for page events and orders."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, row_number, transform, when
from pyspark.sql.types import StructField, StructType

from shopwarden.functions.identifiers import is_real_user
from shopwarden.functions.payloads import is_json_object
from shopwarden.functions.text import normalize_text
from shopwarden.functions.times import from_seconds_or_millis, is_valid_epoch, utc_day
from shopwarden.operators.joins import has_hot_key
from shopwarden.operators.parsing import (
    DOCUMENT,
    is_json,
    with_materialized_column,
    with_json,
)
from shopwarden.sources.datasets import SCHEMAS

LOG_TOPIC = "logs"
PAGE_TYPES = ("login", "home", "product_list", "product_detail", "search", "payment")


def with_event_time(df: DataFrame) -> DataFrame:
    """Add `at_ms`, the epoch milliseconds of `ts`; null if `ts` is missing or invalid."""
    return df.withColumn("at_ms", from_seconds_or_millis(col("ts")))


def filter_timestamped_events(df: DataFrame) -> DataFrame:
    """Keep rows with a valid timestamp, adding `at_ms` and its UTC `day`."""
    valid_df = df.filter(is_valid_epoch(col("ts")))
    return with_event_time(valid_df).withColumn("day", utc_day(col("at_ms")))


def filter_real_users(df: DataFrame) -> DataFrame:
    """Drop rows whose `user_id` is null or a placeholder."""
    return df.filter(is_real_user(col("user_id")))


def deduplicate_by_key(
    df: DataFrame, key: str, *columns: Column | str, order: Sequence[str] = ()
) -> DataFrame:
    """Return one row of `key` and `columns` per key, assuming rows sharing a key are duplicates.

    Projecting first reduces shuffle size, and duplicates are partially aggregated map-side.

    If `order` is given, the result is sorted by those output columns and then by `key`, and
    deduplication reuses the sort's shuffle. Only hot keys, which would overload a single task, are
    deduplicated beforehand.
    """
    projected = df.select(key, *columns)
    if not order:
        return projected.distinct()
    is_hot = has_hot_key(projected, key)
    sort_cols = [*order, *projected.drop(*order).columns]
    # Set the partition count explicitly: similar rows compress well, so AQE would over-coalesce.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        projected.filter(~is_hot)
        .union(projected.filter(is_hot).distinct())
        .repartitionByRange(num_partitions, *sort_cols)
        .withColumn(
            "_copy", row_number().over(Window.partitionBy(*sort_cols).orderBy(key))
        )
        .filter(col("_copy") == 1)
        .drop("_copy")
        .sortWithinPartitions(*sort_cols)
    )


def search_keywords() -> Column:
    """Return a search event's distinct, normalized, non-empty keywords; null for other events."""
    normalized = transform("keywords", lambda keyword: normalize_text(keyword))
    keywords = array_distinct(F.filter(normalized, lambda keyword: keyword != ""))
    return when(col("log_type") == "search", keywords)


def with_message_time(messages: DataFrame) -> DataFrame:
    """Parse raw messages and add `at_ms` from `ts`; null if `ts` is missing or invalid."""
    return with_event_time(
        with_materialized_column(with_json(messages), "ts", DOCUMENT["ts"].epoch())
    )


def log_fields() -> list[StructField]:
    """Return the fields of the page event schema, excluding `ts`."""
    return [
        field
        for field in StructType.fromDDL(SCHEMAS["behavior_logs"])
        if field.name != "ts"
    ]


def decode_logs(messages: DataFrame, schema: str | None = None) -> DataFrame:
    """Parse raw messages and add the log schema's fields; values of the wrong type become null.

    Also adds the event time as `at_ms` and `day`, and a rejection `reason` (null for valid events).
    Spark decodes an entire struct to read any one field, so a narrower `schema` reduces the cost.
    """
    schema_fields = StructType.fromDDL(schema) if schema else log_fields()
    columns = {
        field.name: DOCUMENT[field.name].read(field.dataType) for field in schema_fields
    }
    reason = (
        when(col("payload").isNull(), "no_payload")
        .when(~is_json(), "invalid_json")
        .when(~is_json_object(col("payload")), "not_object")
        .otherwise("bad_ts")
    )
    at_ms = col("at_ms")
    return with_message_time(messages).withColumns(
        {**columns, "day": utc_day(at_ms), "reason": when(at_ms.isNull(), reason)}
    )
