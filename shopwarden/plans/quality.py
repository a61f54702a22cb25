"""Daily data quality checks to detect faulty producers before their rows are quarantined."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, to_date

from shopwarden.operators.joins import skew_join
from shopwarden.operators.parsing import is_json, with_json
from shopwarden.sources.datasets import read_dataset
from shopwarden.sources.topics import dataset_broker, payload_digest


def topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null payloads, invalid JSON and same-day duplicates per topic and arrival day."""
    payload = col("payload")
    return (
        with_json(dataset_broker(spark, data_dir).read())
        .groupBy("topic", to_date("arrived_at").alias("day"))
        .agg(
            count("*").alias("messages"),
            count_if(payload.isNull()).alias("without_payload"),
            count_if(payload.isNotNull() & ~is_json()).alias("invalid_json"),
            (count(payload) - count_distinct(payload_digest())).alias("repeats"),
        )
    )


def order_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate orders, missing or incorrect amounts, and unknown products or users per day."""
    columns = (
        "order_id",
        "user_id",
        "product_id",
        "sale_num",
        "sale_amount",
        "total_amount",
        "ds",
    )
    orders_df = read_dataset(spark, data_dir, "order_details").groupBy(*columns).count()
    for dataset, join_key in (
        ("product_catalog", "product_id"),
        ("user_profiles", "user_id"),
    ):
        lookup_df = read_dataset(spark, data_dir, dataset).select(
            join_key, lit(True).alias(dataset)
        )
        orders_df = skew_join(orders_df, lookup_df.distinct(), join_key, how="left")
    is_total_valid = col("sale_num") * col("sale_amount") == col("total_amount")
    return orders_df.groupBy(to_date("ds").alias("day")).agg(
        count("*").alias("orders"),
        F.sum(col("count") - 1).alias("extra_copies"),
        count_if(is_total_valid.isNull()).alias("missing_amounts"),
        count_if(~is_total_valid).alias("wrong_totals"),
        count_if(col("product_catalog").isNull()).alias("unknown_products"),
        count_if(col("user_profiles").isNull()).alias("unknown_users"),
    )
