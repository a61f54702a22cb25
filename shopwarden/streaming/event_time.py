"""Four strategies for extracting a message's event time, and hourly counts by event time.

Each strategy adds `at_ms`, which is null for rejected messages.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    date_trunc,
    lit,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from shopwarden.functions.times import from_millis, from_seconds
from shopwarden.operators.events import LOG_TOPIC
from shopwarden.operators.parsing import DOCUMENT, with_materialized_column, with_json
from shopwarden.sources.datasets import stream_dataset
from shopwarden.sources.scratch import cached
from shopwarden.sources.specs import TableSpec
from shopwarden.sources.tables import Batch
from shopwarden.sources.topics import dataset_broker, drop_null_payloads
from shopwarden.sources.warehouse import Warehouse
from shopwarden.streaming.runner import await_queries, start_foreach_batch

WARNING_TOPIC = "warnings"
WINDOW_TOPIC = "windows"
_HOUR = timedelta(hours=1)
_MILLISECOND = timedelta(milliseconds=1)


def with_time_from_either_field(
    messages: DataFrame, preferred: str = "block_timestamp", fallback: str = "timestamp"
) -> DataFrame:
    """Read event time in epoch seconds from `preferred`, or from `fallback` if that key is absent."""
    use_fallback = ~DOCUMENT[preferred].exists()
    seconds = when(use_fallback, DOCUMENT[fallback].epoch()).otherwise(
        DOCUMENT[preferred].epoch()
    )
    parsed = with_materialized_column(with_json(messages), "at_ms", seconds)
    return parsed.withColumns(
        {"at_ms": from_seconds(col("at_ms")), "from_fallback": use_fallback}
    )


def with_time_from_first_element(
    messages: DataFrame, field: str = "window_start_time"
) -> DataFrame:
    """Read the event time of a JSON array payload from its first element, in epoch milliseconds."""
    parsed = with_materialized_column(
        with_json(messages), "at_ms", DOCUMENT[0][field].epoch()
    )
    element_count = array_size(DOCUMENT.elements())
    return parsed.withColumns(
        {"at_ms": from_millis(col("at_ms")), "elements": element_count}
    )


def with_time_from_field_or_epoch(messages: DataFrame, field: str) -> DataFrame:
    """Read epoch milliseconds from `field`. If missing or invalid, use 0 and set `defaulted`."""
    parsed = with_json(drop_null_payloads(messages))
    return _with_time_or_fallback(parsed, DOCUMENT[field].epoch(), lit(0), "defaulted")


def with_time_or_clock(df: DataFrame, millis: Column, clock: Column) -> DataFrame:
    """Read epoch milliseconds from `millis`. If null or invalid, use `clock` and set `from_clock`."""
    return _with_time_or_fallback(df, millis, unix_millis(clock), "from_clock")


def with_watermark(events: DataFrame, watermark_delay: timedelta) -> DataFrame:
    """Add a watermarked `event_time` column, which is null for rejected messages."""
    return events.withColumn("event_time", timestamp_millis("at_ms")).withWatermark(
        "event_time", f"{watermark_delay // _MILLISECOND} milliseconds"
    )


def start_hourly_counts(
    events: DataFrame,
    measures: Mapping[str, Column],
    watermark_delay: timedelta,
    warehouse: Warehouse,
    table_name: str,
    every: str | None = None,
    id_column: str = "msg_id",
) -> StreamingQuery:
    """Maintain a table of `measures`, which must be counts or sums, per hour of event time.

    A window is marked `settled` once the watermark reaches its end, and is then ready for downstream
    use. Late data still updates it. Messages without an event time are quarantined with their
    `id_column` and payload in the same pass.
    """
    hour = date_trunc("hour", "event_time").alias("window_start")
    reject_record = when(col("at_ms").isNull(), struct(id_column, "payload")).alias(
        "reject"
    )

    def aggregate_batch(messages: DataFrame) -> DataFrame:
        agg_exprs = (measure.alias(name) for name, measure in measures.items())
        return messages.groupBy(hour, reject_record).agg(
            *agg_exprs, F.max("at_ms").alias("newest_ms")
        )

    def merge_aggregates(aggregates: DataFrame, watermark_ms: int) -> DataFrame:
        window_end_ms = unix_millis("window_start") + _HOUR // _MILLISECOND
        return (
            aggregates.filter(col("window_start").isNotNull())
            .groupBy("window_start")
            .agg(
                *(F.sum(n).alias(n) for n in measures),
                F.max("newest_ms").alias("newest_ms"),
            )
            .withColumn("settled", window_end_ms <= watermark_ms)
        )

    def process_batch(messages: DataFrame, batch: Batch) -> None:
        table = warehouse.stored(table_name)
        with cached(aggregate_batch(messages)) as batch_aggregates:
            aggregates = batch_aggregates.unionByName(
                table.read(), allowMissingColumns=True
            )
            latest_ms, reject_count = aggregates.agg(
                F.max("newest_ms"), count("reject")
            ).first()
            if reject_count:
                rejects = batch_aggregates.filter(col("reject").isNotNull()).select(
                    "reject.*"
                )
                warehouse.set_aside(table_name, rejects, batch)
            table.overwrite(
                merge_aggregates(
                    aggregates, (latest_ms or 0) - watermark_delay // _MILLISECOND
                ),
                batch,
            )

    stream = with_watermark(events, watermark_delay)
    warehouse.folder_table(
        TableSpec.like(table_name, merge_aggregates(aggregate_batch(stream), 0))
    )
    return start_foreach_batch(
        stream, process_batch, warehouse.checkpoint(table_name), every
    )


def event_time_fallback_field(
    spark: SparkSession, data_dir: str, watermark_delay_seconds: int = 60
) -> DataFrame:
    """Count warnings per hour, and how many took their event time from the fallback field."""
    events = with_time_from_either_field(
        dataset_broker(spark, data_dir).stream(WARNING_TOPIC)
    )
    measures = {"messages": count("*"), "from_fallback": count_if("from_fallback")}
    return _run_hourly_counts(
        events, measures, timedelta(seconds=watermark_delay_seconds)
    )


def event_time_first_element(
    spark: SparkSession, data_dir: str, watermark_delay_seconds: int = 60
) -> DataFrame:
    """Count JSON array messages and their elements per hour."""
    events = with_time_from_first_element(
        dataset_broker(spark, data_dir).stream(WINDOW_TOPIC)
    )
    measures = {"messages": count("*"), "elements": F.sum("elements")}
    return _run_hourly_counts(
        events, measures, timedelta(seconds=watermark_delay_seconds)
    )


def event_time_json_field(
    spark: SparkSession,
    data_dir: str,
    field: str = "ts",
    watermark_delay_seconds: int = 60,
) -> DataFrame:
    """Count log messages per hour, and how many defaulted to the Unix epoch."""
    events = with_time_from_field_or_epoch(
        dataset_broker(spark, data_dir).stream(LOG_TOPIC), field
    )
    measures = {"messages": count("*"), "defaulted": count_if("defaulted")}
    return _run_hourly_counts(
        events, measures, timedelta(seconds=watermark_delay_seconds)
    )


def event_time_or_arrival(
    spark: SparkSession, data_dir: str, watermark_delay_ms: int = 60_000
) -> DataFrame:
    """Count keyed writes per hour of `ts_ms`, and how many fell back to their arrival time."""
    writes = with_json(stream_dataset(spark, data_dir, "keyed_writes"))
    events = with_time_or_clock(writes, DOCUMENT["ts_ms"].epoch(), col("arrived_at"))
    measures = {"writes": count("*"), "from_clock": count_if("from_clock")}
    return _run_hourly_counts(
        events, measures, timedelta(milliseconds=watermark_delay_ms), id_column="seq"
    )


def _with_time_or_fallback(
    df: DataFrame, millis: Column, fallback_ms: Column, flag_column: str
) -> DataFrame:
    event_ms = from_millis(col("at_ms"))
    return with_materialized_column(df, "at_ms", millis).withColumns(
        {"at_ms": coalesce(event_ms, fallback_ms), flag_column: event_ms.isNull()}
    )


def _run_hourly_counts(
    events: DataFrame,
    measures: Mapping[str, Column],
    watermark_delay: timedelta,
    id_column: str = "msg_id",
) -> DataFrame:
    warehouse = Warehouse.scratch(events.sparkSession)
    table_name = "hourly_counts"
    await_queries(
        start_hourly_counts(
            events,
            measures,
            watermark_delay,
            warehouse,
            table_name,
            id_column=id_column,
        )
    )
    return warehouse.stored(table_name).read().select("window_start", *measures)
