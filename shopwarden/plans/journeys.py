"""Journey reports for signed-in users. None requires all of a user's events in a single task."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    inline,
    lit,
    struct,
    timestamp_millis,
    when,
)

from shopwarden.functions.identifiers import is_real_device
from shopwarden.functions.numbers import integer_divide
from shopwarden.functions.text import UNKNOWN
from shopwarden.functions.times import HOUR_MS, MINUTE_MS, SECOND_MS
from shopwarden.operators.events import (
    filter_real_users,
    search_keywords,
    filter_timestamped_events,
    deduplicate_by_key,
)
from shopwarden.operators.joins import skew_join
from shopwarden.operators.ordering import (
    PRESORTED,
    running_count,
    running_last,
    with_running_aggregates,
)
from shopwarden.sources.datasets import read_dataset
from shopwarden.sources.scratch import materialize, scratch_table

PURCHASE_FUNNEL = ("home", "product_list", "product_detail", "payment")


def page_funnel(
    spark: SparkSession, data_dir: str, steps: Sequence[str] = PURCHASE_FUNNEL
) -> DataFrame:
    """Count the users per day who reach each page type in `steps`, in that order."""
    events_df = _read_user_events(spark, data_dir).select(
        "user_id", "day", "log_type", "at_ms"
    )
    step_dfs = []
    for page in steps:
        visits_df = events_df.filter(col("log_type") == page)
        if step_dfs:
            visits_df = skew_join(visits_df, step_dfs[-1], "user_id", "day").filter(
                "at_ms > reached_ms"
            )
        first_visits_df = visits_df.groupBy("user_id", "day").agg(
            F.min("at_ms").alias("reached_ms")
        )
        step_dfs.append(scratch_table(first_visits_df).rows)

    numbered_dfs = [
        df.withColumn("step", lit(n)) for n, df in enumerate(step_dfs, start=1)
    ]
    step_counts = [
        struct(
            lit(n).alias("step"),
            lit(page).alias("log_type"),
            count_if(col("step") == n).alias("users"),
        )
        for n, page in enumerate(steps, start=1)
    ]
    grouped_by_day = reduce(DataFrame.unionByName, numbered_dfs).groupBy("day")
    return grouped_by_day.agg(array(*step_counts).alias("steps")).select(
        "day", inline("steps")
    )


def page_transitions(
    spark: SparkSession, data_dir: str, max_pause_ms: int = 30 * MINUTE_MS
) -> DataFrame:
    """Compute the count, share and mean duration of transitions between page types."""
    page = coalesce("log_type", lit(UNKNOWN)).alias("page")
    events_df = _read_user_events(spark, data_dir).select(
        "log_id", "user_id", "at_ms", page
    )
    previous_event = running_last(struct("log_id", "page", "at_ms")).before()
    # Duplicate events are adjacent after sorting, so deduplication needs no extra shuffle.
    is_duplicate = col("log_id") == col("previous.log_id")
    transitions_df = materialize(
        with_running_aggregates(
            events_df, ["user_id"], ["at_ms", "log_id"], previous=previous_event
        )
        .withColumn("pause_ms", col("at_ms") - col("previous.at_ms"))
        .filter(~is_duplicate & (col("pause_ms") <= max_pause_ms))
        .groupBy(col("previous.page").alias("from_page"), col("page").alias("to_page"))
        .agg(count("*").alias("transitions"), F.sum("pause_ms").alias("pause_ms"))
    )
    outgoing_df = transitions_df.groupBy("from_page").agg(
        F.sum("transitions").alias("leaving")
    )
    return skew_join(transitions_df, outgoing_df, "from_page").select(
        "from_page",
        "to_page",
        "transitions",
        (col("transitions") / col("leaving")).alias("share"),
        (col("pause_ms") / col("transitions") / SECOND_MS).alias("mean_seconds"),
    )


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for cohorts defined by each user's first active day."""
    # A timestamp of 0 indicates an unset client clock and would put the user in a 1970 cohort.
    events_df = _read_user_events(spark, data_dir).filter(col("at_ms") > 0)
    # In both windows, each partition has at most one row per calendar day.
    cohort_day = F.min("day").over(Window.partitionBy("user_id"))
    cohort_size = F.max("users").over(Window.partitionBy("cohort_day"))
    return (
        events_df.select("user_id", "day")
        .distinct()
        .withColumn("cohort_day", cohort_day)
        .groupBy("cohort_day", datediff("day", "cohort_day").alias("day_offset"))
        .agg(count("*").alias("users"))
        .withColumn("retention", col("users") / cohort_size)
    )


def device_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's SCD Type 2 device history, starting a new period at each device change."""
    device_events_df = _read_user_events(spark, data_dir).filter(
        is_real_device(col("device.userkey"))
    )
    sort_keys = ["user_id", "at_ms"]
    sorted_df = deduplicate_by_key(
        device_events_df, "log_id", *sort_keys, "device.userkey", order=sort_keys
    )
    events_df = materialize(sorted_df.drop("log_id"))
    numbered_df = with_running_aggregates(
        events_df,
        ["user_id"],
        PRESORTED,
        position=running_count(),
        previous_key=running_last(col("userkey")).before(),
    )
    is_device_change = ~col("userkey").eqNullSafe(col("previous_key"))
    # A sort reads its input twice, so materialize to avoid numbering all events twice.
    changes_df = materialize(numbered_df.filter(is_device_change).drop("previous_key"))
    # One sentinel row per user, with a null timestamp and device, terminates the open period.
    sentinels_df = events_df.groupBy("user_id").agg((count("*") + 1).alias("position"))
    periods_df = with_running_aggregates(
        changes_df.unionByName(sentinels_df, allowMissingColumns=True),
        ["user_id"],
        ["position"],
        run_no=running_count().before(),
        start=running_last(struct("userkey", "at_ms", "position")).before(),
    )
    return periods_df.filter(col("start").isNotNull()).select(
        "user_id",
        "run_no",
        "start.userkey",
        timestamp_millis("start.at_ms").alias("valid_from"),
        timestamp_millis("at_ms").alias("valid_to"),
        (col("position") - col("start.position")).alias("events"),
    )


def search_conversion(
    spark: SparkSession, data_dir: str, within_ms: int = HOUR_MS
) -> DataFrame:
    """Compute the search-to-payment conversion rate for each keyword.

    Events are bucketed into intervals of `within_ms`. A search converts if and only if the user's
    last payment in the same bucket or first payment in the next follows it within `within_ms`,
    so each search is joined to only those two payments.
    """
    at_ms = col("at_ms")
    events_df = _read_user_events(spark, data_dir).withColumn(
        "slot", integer_divide(at_ms, within_ms)
    )
    searches_df = deduplicate_by_key(
        events_df.filter(col("log_type") == "search"),
        "log_id",
        "user_id",
        "slot",
        "at_ms",
        search_keywords().alias("keywords"),
    )
    payments_df = (
        events_df.filter(col("log_type") == "payment")
        .withColumn("ahead", explode(lit([0, 1])))
        .groupBy("user_id", (col("slot") - col("ahead")).alias("slot"))
        .agg(
            F.max(when(col("ahead") == 0, at_ms)).alias("last_ms"),
            F.min(when(col("ahead") == 1, at_ms)).alias("next_ms"),
        )
    )
    is_converted = (col("last_ms") > at_ms) | (col("next_ms") <= at_ms + within_ms)
    return (
        skew_join(searches_df, payments_df, "user_id", "slot", how="left")
        .withColumn("keyword", explode("keywords"))
        .groupBy("keyword")
        .agg(count("*").alias("searches"), count_if(is_converted).alias("converted"))
        .withColumn("conversion", col("converted") / col("searches"))
    )


def _read_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_timestamped_events(
        filter_real_users(read_dataset(spark, data_dir, "behavior_logs"))
    )
