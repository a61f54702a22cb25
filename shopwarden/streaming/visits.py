"""Streaming sessionization and order-to-payment matching over user events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    timestamp_millis,
    to_date,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from shopwarden.functions.numbers import zero_if_null
from shopwarden.functions.times import DAY_MS, HOUR_MS, MAX_EPOCH_MS, MINUTE_MS, utc_day
from shopwarden.operators.events import (
    filter_real_users,
    filter_timestamped_events,
    with_event_time,
)
from shopwarden.operators.joins import skew_join
from shopwarden.operators.sessions import merge_sessions, build_partial_sessions
from shopwarden.sources.datasets import stream_dataset
from shopwarden.sources.scratch import temporary_table
from shopwarden.sources.specs import TableSpec
from shopwarden.sources.tables import Batch, Days, collect_distinct_days
from shopwarden.sources.warehouse import Warehouse
from shopwarden.streaming.runner import await_queries, start_foreach_batch
from shopwarden.streaming.state import (
    ChangelogTable,
    filter_by_keys,
    start_deduplication,
    include_adjacent_days,
)

# Sessions are partitioned by start day; those longer than a day go in the null partition.
# This limits the sessions an event can affect to a few known partitions.
_SESSIONS = TableSpec(
    "sessions",
    {
        "user_id": "string",
        "session_start": "timestamp",
        "session_end": "timestamp",
        "events": "bigint",
        "payments": "bigint",
        "day": "date",
    },
    daily=True,
)
# Holds both orders (null `log_id`) and payment events.
ORDER_EVENTS = TableSpec(
    "order_events",
    {"order_id": "string", "log_id": "string", "at_ms": "bigint", "day": "date"},
    daily=True,
)
_ORDER_PAYMENTS = TableSpec(
    "order_payments",
    {
        "order_id": "string",
        "payments": "bigint",
        "first_paid_at": "timestamp",
        "status": "string",
        "day": "date",
    },
    daily=True,
)
SESSIONS = ChangelogTable(_SESSIONS, ["user_id", "session_start"])
ORDER_PAYMENTS = ChangelogTable(_ORDER_PAYMENTS, ["order_id"])


def start_sessions(
    logs: DataFrame,
    warehouse: Warehouse,
    gap_ms: int = 30 * MINUTE_MS,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that updates the session table. Late events extend or merge adjacent sessions."""

    def process_batch(events: DataFrame, batch: Batch) -> None:
        existing_sessions = SESSIONS.held(
            warehouse,
            events.select("user_id"),
            _get_affected_session_days(events, gap_ms),
        )
        partial_sessions = existing_sessions.drop("day", "revision").unionByName(
            build_partial_sessions(events, gap_ms)
        )
        merged_sessions = merge_sessions(partial_sessions, gap_ms).withColumn(
            "day", _session_day()
        )
        SESSIONS.revise(warehouse, existing_sessions, merged_sessions, batch)

    is_payment = (col("log_type") == "payment").alias("is_payment")
    stream = filter_timestamped_events(filter_real_users(logs)).select(
        "log_id", "user_id", "at_ms", "day", is_payment
    )
    return start_deduplication(
        stream, ["log_id"], process_batch, warehouse.checkpoint("sessions"), every
    )


def compute_payment_status(
    orders: DataFrame, payments: DataFrame, lookback_ms: int
) -> DataFrame:
    """Compute each order's status from payments made in the `lookback_ms` up to the order time.

    Both inputs must already be deduplicated.
    """
    order_times = orders.select("order_id", col("at_ms").alias("ordered_ms"))
    payment_stats = (
        skew_join(payments, order_times, "order_id")
        .filter((col("ordered_ms") - col("at_ms")).between(0, lookback_ms))
        .groupBy("order_id")
        .agg(count("*").alias("payments"), F.min("at_ms").alias("first_ms"))
    )
    payment_count = zero_if_null("payments")
    status = (
        when(payment_count == 0, "unpaid")
        .when(payment_count == 1, "paid")
        .otherwise("repeated")
    )
    return orders.join(payment_stats, "order_id", "left").select(
        "order_id",
        payment_count.alias("payments"),
        timestamp_millis("first_ms").alias("first_paid_at"),
        status.alias("status"),
        "day",
    )


def start_payment_matching(
    orders: DataFrame,
    logs: DataFrame,
    warehouse: Warehouse,
    lookback_ms: int = HOUR_MS,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that updates order payment statuses, tolerating any lag in either stream."""
    if lookback_ms > DAY_MS:
        raise ValueError("a payment can precede its order by one day at most")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        events_table = warehouse.folder_table(ORDER_EVENTS)
        with temporary_table(batch_df.distinct()) as new_events:
            events_table.append(new_events, batch)
            # A payment can match an order placed on the following day.
            order_ids = new_events.select("order_id")
            days = include_adjacent_days(collect_distinct_days(new_events), 1) | {None}
            related_events = filter_by_keys(
                events_table.read(include_adjacent_days(days, -1)), order_ids
            ).distinct()
            is_order = col("log_id").isNull()
            affected_orders = related_events.filter(
                is_order & (col("day").isin(list(days)) | col("day").isNull())
            )
            new_statuses = compute_payment_status(
                affected_orders, related_events.filter(~is_order), lookback_ms
            )
            existing_statuses = ORDER_PAYMENTS.held(warehouse, order_ids, days)
            ORDER_PAYMENTS.revise(warehouse, existing_statuses, new_statuses, batch)

    is_order_payment = (col("log_type") == "payment") & col("order_id").isNotNull()
    payments = filter_timestamped_events(logs.filter(is_order_payment)).select(
        *ORDER_EVENTS.fields
    )
    order_times = with_event_time(orders).select(
        "order_id", "at_ms", utc_day(col("at_ms")).alias("day")
    )
    stream = payments.unionByName(order_times, allowMissingColumns=True)
    return start_foreach_batch(
        stream, process_batch, warehouse.checkpoint("payments"), every
    )


def session_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the behavior log stream and return all user sessions, including open ones."""
    warehouse = Warehouse.scratch(spark)
    await_queries(
        start_sessions(stream_dataset(spark, data_dir, "behavior_logs"), warehouse)
    )
    return SESSIONS.read(warehouse).drop("day")


def order_payment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run payment matching and return each order's status: unpaid, paid or repeated."""
    warehouse = Warehouse.scratch(spark)
    orders, logs = (
        stream_dataset(spark, data_dir, name)
        for name in ("order_details", "behavior_logs")
    )
    await_queries(start_payment_matching(orders, logs, warehouse))
    return ORDER_PAYMENTS.read(warehouse).drop("day")


def _session_day() -> Column:
    duration_ms = unix_millis("session_end") - unix_millis("session_start")
    return when(duration_ms <= DAY_MS, to_date("session_start"))


def _get_affected_session_days(events: DataFrame, gap_ms: int) -> Days:
    """Return the day partitions that may hold sessions these events could extend."""
    earliest_day = utc_day(greatest(col("at_ms") - gap_ms - DAY_MS, lit(0)))
    latest_day = utc_day(least(col("at_ms") + gap_ms, lit(MAX_EPOCH_MS)))
    return collect_distinct_days(
        events.select(explode(sequence(earliest_day, latest_day)).alias("day"))
    ) | {None}
