"""Sessionization of user events by inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, timestamp_millis, unix_millis

from shopwarden.functions.numbers import integer_divide


def build_partial_sessions(events: DataFrame, gap_ms: int) -> DataFrame:
    """Pre-aggregate events into one partial session per user and tumbling window of `gap_ms`.

    A user's events in the same window always belong to the same session. The output has at most
    one row per user and window, regardless of event volume.
    """
    return (
        events.groupBy(
            "user_id", integer_divide(col("at_ms"), gap_ms).alias("_interval")
        )
        .agg(
            timestamp_millis(F.min("at_ms")).alias("session_start"),
            timestamp_millis(F.max("at_ms")).alias("session_end"),
            count("*").alias("events"),
            count_if("is_payment").alias("payments"),
        )
        .drop("_interval")
    )


def merge_sessions(sessions: DataFrame, gap_ms: int) -> DataFrame:
    """Merge a user's partial or complete sessions that overlap or are at most `gap_ms` apart."""
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    max_previous_end_ms = F.max(unix_millis("session_end")).over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "_opens", unix_millis("session_start") - max_previous_end_ms > gap_ms
        )
        .withColumn("_session", count_if("_opens").over(user_window))
        .groupBy("user_id", "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"),
            F.sum("payments").alias("payments"),
        )
        .drop("_session")
    )
