"""Lateness metrics for log messages, used to choose a streaming watermark delay."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    to_date,
    unix_millis,
)

from shopwarden.functions.times import SECOND_MS
from shopwarden.operators.events import LOG_TOPIC, with_message_time
from shopwarden.operators.ordering import running_max, with_running_aggregates
from shopwarden.sources.scratch import materialize
from shopwarden.sources.topics import dataset_broker

ALLOWED_LATENESS_SECONDS = (5, 60, 600, 3600, 259_200)
DELAY_QUANTILES_PER_MILLE = (500, 900, 950, 990, 999)
# The relative rank error of a quantile is at most 1 / DELAY_ACCURACY.
DELAY_ACCURACY = 10_000


def late_event_audit(
    spark: SparkSession,
    data_dir: str,
    lateness_thresholds: Sequence[int] = ALLOWED_LATENESS_SECONDS,
) -> DataFrame:
    """Count late messages per arrival day for each allowed-lateness threshold, given in seconds.

    Lag is how far a message's event time is behind the maximum event time seen before it arrived.
    """
    # A sort reads its input twice, so materialize to avoid repeating the expensive parsing.
    messages_df = materialize(_read_timestamped_messages(spark, data_dir))
    max_event_time = running_max(col("at_ms")).before()
    lag_ms = greatest(col("newest_ms") - col("at_ms"), lit(0))
    threshold_metrics = [
        struct(
            lit(seconds).alias("allowance_seconds"),
            count("*").alias("messages"),
            count_if(lag_ms > seconds * SECOND_MS).alias("late_messages"),
            F.max(lag_ms).alias("max_lag_ms"),
        )
        for seconds in lateness_thresholds
    ]
    return (
        with_running_aggregates(
            messages_df, [], ["arrived_at", "msg_id"], newest_ms=max_event_time
        )
        .groupBy(to_date("arrived_at").alias("arrival_day"))
        .agg(array(*threshold_metrics).alias("allowances"))
        .select("arrival_day", inline("allowances"))
    )


def approx_arrival_delay(
    spark: SparkSession,
    data_dir: str,
    quantiles_per_mille: Sequence[int] = DELAY_QUANTILES_PER_MILLE,
) -> DataFrame:
    """Estimate quantiles of the delay between event time and message arrival time."""
    delay_ms = unix_millis("arrived_at") - col("at_ms")
    delays = percentile_approx(
        delay_ms, [q / 1000 for q in quantiles_per_mille], DELAY_ACCURACY
    )
    delay_by_quantile = map_from_arrays(lit(list(quantiles_per_mille)), "delays")
    return (
        _read_timestamped_messages(spark, data_dir)
        .agg(count("*").alias("messages"), delays.alias("delays"))
        .select("messages", explode(delay_by_quantile).alias("per_mille", "delay_ms"))
        .select("per_mille", "messages", "delay_ms")
    )


def _read_timestamped_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    messages_df = with_message_time(dataset_broker(spark, data_dir).read(LOG_TOPIC))
    return messages_df.filter(col("at_ms").isNotNull()).select(
        "msg_id", "arrived_at", "at_ms"
    )
