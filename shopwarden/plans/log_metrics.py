"""Daily page event metrics. Each event is counted once, on the UTC date of its event time."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    when,
    xxhash64,
)

from shopwarden.functions.text import normalize_text, unknown_if_empty
from shopwarden.operators.addresses import IpRangeIndex
from shopwarden.operators.events import search_keywords, filter_timestamped_events
from shopwarden.operators.joins import skew_join
from shopwarden.operators.ordering import running_count, with_running_aggregates
from shopwarden.running import reported
from shopwarden.sources.datasets import read_dataset
from shopwarden.sources.scratch import materialize
from shopwarden.sources.specs import TableSpec
from shopwarden.sources.warehouse import Warehouse

DAYS_PER_WEEK = 7
# 2**16 HyperLogLog registers give a standard error of 0.4%, using at most 64 KiB per sketch.
VISITOR_SKETCH_BITS = 16
# The keyword sketch's count error is at most 3.5 / MAX_TRACKED_KEYWORDS of all searches.
MAX_TRACKED_KEYWORDS = 10_000


def daily_devices(logs: DataFrame) -> DataFrame:
    """Count events and users per day, platform and device brand."""
    device_cols = [
        unknown_if_empty(normalize_text(f"device.{name}")).alias(name)
        for name in ("plat", "brand")
    ]
    return (
        _select_events(logs, *device_cols)
        .groupBy("day", "plat", "brand")
        .agg(*_traffic_aggregates("events"))
    )


def daily_regions(logs: DataFrame, ip_index: IpRangeIndex) -> DataFrame:
    """Count events and users per day and province."""
    geolocated_df = ip_index.with_province(_select_events(logs, "gis.ip"), col("ip"))
    return geolocated_df.groupBy("day", "province").agg(*_traffic_aggregates("events"))


def daily_searches(logs: DataFrame) -> DataFrame:
    """Count searches and users per day and keyword, and rank the keywords within each day."""
    searches_df = logs.filter(col("log_type") == "search")
    keywords_df = _select_events(
        searches_df, explode(search_keywords()).alias("keyword")
    )
    counts_df = keywords_df.groupBy("day", "keyword").agg(
        *_traffic_aggregates("searches")
    )
    sort_keys = [desc("searches"), "keyword"]
    ranked_df = with_running_aggregates(
        counts_df, ["day"], sort_keys, day_rank=running_count()
    )
    return ranked_df.withColumn("day_rank", col("day_rank").cast("int"))


def daily_pages(logs: DataFrame) -> DataFrame:
    """Count views and users per day and page type, with each type's share of daily views."""
    views_df = _select_events(logs, unknown_if_empty(col("log_type")).alias("log_type"))
    counts_df = materialize(
        views_df.groupBy("day", "log_type").agg(*_traffic_aggregates("page_views"))
    )
    totals_df = counts_df.groupBy("day").agg(F.sum("page_views").alias("day_views"))
    share = col("page_views") / col("day_views")
    return (
        skew_join(counts_df, totals_df, "day")
        .withColumn("day_share", share)
        .drop("day_views")
    )


def overwrite_daily_partitions(
    warehouse: Warehouse, table_name: str, metrics: DataFrame
) -> int:
    """Overwrite the partitions for the days in `metrics`, leaving other partitions unchanged."""
    return warehouse.folder_table(
        TableSpec.like(table_name, metrics, daily=True)
    ).replace_days(metrics)


@reported
def refresh_daily_metrics(
    logs: DataFrame, ip_ranges: DataFrame, warehouse: Warehouse
) -> dict[str, int]:
    """Recompute the four daily tables for the days in `logs` and return row counts by table."""
    tables = {
        "daily_devices": daily_devices(logs),
        "daily_regions": daily_regions(logs, IpRangeIndex(ip_ranges)),
        "daily_searches": daily_searches(logs),
        "daily_pages": daily_pages(logs),
    }
    return {
        name: overwrite_daily_partitions(warehouse, name, df)
        for name, df in tables.items()
    }


def device_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, write and read back the daily device metrics."""
    return _write_and_read_metrics(spark, data_dir, daily_devices)


def region_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, write and read back the daily region metrics."""
    ip_index = IpRangeIndex(read_dataset(spark, data_dir, "ip_ranges"))
    return _write_and_read_metrics(
        spark, data_dir, lambda logs: daily_regions(logs, ip_index)
    )


def search_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, write and read back the daily search metrics."""
    return _write_and_read_metrics(spark, data_dir, daily_searches)


def page_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, write and read back the daily page metrics."""
    return _write_and_read_metrics(spark, data_dir, daily_pages)


def approx_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per day and trailing week. Only HLL sketches are shuffled."""
    events_df = filter_timestamped_events(
        read_dataset(spark, data_dir, "behavior_logs")
    ).filter("user_id is not null")
    # HLL sketches ignore empty strings, so hash the user IDs first.
    sketch = hll_sketch_agg(xxhash64("user_id"), VISITOR_SKETCH_BITS)
    daily_estimate = when(col("age") == 0, hll_sketch_estimate("sketch"))
    return (
        events_df.groupBy("day")
        .agg(sketch.alias("sketch"))
        .withColumn("age", explode(lit(list(range(DAYS_PER_WEEK)))))
        .groupBy(date_add("day", "age").alias("day"))
        .agg(
            F.max(daily_estimate).alias("day_users"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("week_users"),
        )
        .filter(col("day_users").isNotNull())
    )


def approx_frequent_keywords(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find keywords with at least `min_share` of all searches, using a fixed-size sketch.

    The threshold is lowered by the sketch's error bound to avoid false negatives, so keywords
    just below `min_share` may also be returned.
    """
    searches_df = read_dataset(spark, data_dir, "behavior_logs").filter(
        col("log_type") == "search"
    )
    threshold = min_share - 3.5 / MAX_TRACKED_KEYWORDS
    top_keywords = expr(
        f"approx_top_k(keyword, {int(2 / threshold)}, {MAX_TRACKED_KEYWORDS})"
    )
    return (
        searches_df.select(explode(search_keywords()).alias("keyword"))
        .agg(top_keywords.alias("frequent"), count("*").alias("total"))
        .select(inline("frequent").alias("keyword", "estimated_searches"), "total")
        .filter(col("estimated_searches") >= threshold * col("total"))
        .drop("total")
    )


def _select_events(logs: DataFrame, *columns: Column | str) -> DataFrame:
    return filter_timestamped_events(logs).select("log_id", "day", "user_id", *columns)


def _traffic_aggregates(count_alias: str) -> tuple[Column, Column]:
    return count_distinct("log_id").alias(count_alias), count_distinct("user_id").alias(
        "users"
    )


def _write_and_read_metrics(
    spark: SparkSession,
    data_dir: str,
    compute_metrics: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    overwrite_daily_partitions(
        warehouse,
        "metrics",
        compute_metrics(read_dataset(spark, data_dir, "behavior_logs")),
    )
    return warehouse.stored("metrics").read()
