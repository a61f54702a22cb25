"""Build order rows and load them into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)

from shopwarden.functions.identifiers import ANONYMOUS_USER
from shopwarden.functions.numbers import zero_if_null
from shopwarden.functions.text import join_with_commas, cut
from shopwarden.operators.events import deduplicate_by_key
from shopwarden.operators.joins import skew_join
from shopwarden.plans.catalog import get_latest_crawls
from shopwarden.running import reported
from shopwarden.sources.datasets import read_dataset
from shopwarden.sources.specs import Field, TableSpec
from shopwarden.sources.tables import Batch
from shopwarden.sources.warehouse import AppendReport, Warehouse

ORDERS = TableSpec(
    "orders",
    {
        "order_id": "string",
        "user_id": "string",
        "user_name": "string",
        "phone_number": "string",
        "product_link": Field(width=255),
        "product_id": "string",
        "color": "string",
        "size": "string",
        "item_id": "string",
        "material": "string",
        "sale_num": Field("int", required=True),
        "sale_amount": Field("decimal(18,2)", required=True),
        "total_amount": Field("decimal(18,2)", required=True),
        "product_name": Field(width=255),
        "is_online_sales": "int",
        "shipping_address": Field(width=255),
        "recommendations_product_ids": Field(width=1000),
        "ds": "timestamp",
        "ts": "bigint",
    },
)
ORDER_SUMMARIES = TableSpec(
    "order_summaries",
    {
        **dict.fromkeys(
            ("order_id", "user_id", "user_name", "product_id"), Field(width=255)
        ),
        "product_name": Field(width=500),
        "total_amount": "decimal(18,2)",
        "ds": "timestamp",
    },
)
# Default values for buyers without a profile ("anonymous user", "unknown address") and
# for products with no color or size options ("one size").
ANONYMOUS_BUYER = {
    "user_id": ANONYMOUS_USER,
    "user_name": "匿名用户",
    "phone_number": "00000000000",
    "shipping_address": "未知地址",
}
NO_COLOR = "/"
ONE_SIZE = "均码"
# Maps user profile contact columns to their order column names.
CONTACT_COLUMNS = {
    "uname": "user_name",
    "phone_num": "phone_number",
    "address": "shipping_address",
}


@reported
def load_orders(
    orders: DataFrame, warehouse: Warehouse, batch: Batch | None = None
) -> AppendReport:
    """Conform orders to the table schema and append them, quarantining rows missing amounts."""
    flattened_df = orders.fillna("", ["item_id", "material"]).withColumns(
        {
            "recommendations_product_ids": join_with_commas(
                "recommendations_product_ids"
            ),
            "is_online_sales": zero_if_null(col("is_online_sales").cast("int")),
        }
    )
    truncated_cols = {
        name: cut(name, field.width)
        for name, field in ORDERS.fields.items()
        if field.width
    }
    return warehouse.append_accepted(
        ORDERS, flattened_df.withColumns(truncated_cols), batch
    )


def assemble_orders(
    order_lines: DataFrame, catalog: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Enrich order lines with current product and buyer attributes, and compute their totals."""
    products_df = get_latest_crawls(
        catalog,
        col("product_desc").alias("product_name"),
        "material",
        "sale_amount",
        (array_size("color_list") > 0).alias("has_colors"),
        (array_size("size_list") > 0).alias("has_sizes"),
    )
    contact_cols = [
        col(source).alias(target) for source, target in CONTACT_COLUMNS.items()
    ]
    buyers_df = profiles.select(
        "user_id", struct("user_id", *contact_cols).alias("buyer")
    )
    anonymous_buyer = struct(
        [lit(value).alias(name) for name, value in ANONYMOUS_BUYER.items()]
    )
    return (
        skew_join(
            skew_join(order_lines, products_df, "product_id"),
            buyers_df,
            "user_id",
            how="left",
        )
        .withColumn("buyer", coalesce("buyer", anonymous_buyer))
        .select(
            "order_id",
            "buyer.*",
            "product_id",
            "product_name",
            "material",
            when(col("has_colors"), col("color")).otherwise(NO_COLOR).alias("color"),
            when(col("has_sizes"), col("size")).otherwise(ONE_SIZE).alias("size"),
            "sale_num",
            "sale_amount",
            (col("sale_num") * col("sale_amount")).alias("total_amount"),
        )
    )


def order_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders into an empty order table and return its contents."""
    warehouse = Warehouse.scratch(spark)
    load_orders(read_dataset(spark, data_dir, "order_details"), warehouse)
    return warehouse.table(ORDERS).read()


def tolerant_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append orders, without truncation, to a table with column length limits.

    Returns the inserted and skipped row counts for each order.
    """
    warehouse = Warehouse.scratch(spark)
    orders_df = read_dataset(spark, data_dir, "order_details").select(
        *ORDER_SUMMARIES.fields
    )
    warehouse.append_accepted(ORDER_SUMMARIES, orders_df)
    return (
        warehouse.table(ORDER_SUMMARIES)
        .read()
        .unionByName(warehouse.rejects(ORDER_SUMMARIES.name), allowMissingColumns=True)
        .groupBy("order_id", "refused_column")
        .agg(
            count_if(col("refused_column").isNull()).alias("inserted"),
            count("refused_column").alias("skipped"),
        )
        .select("order_id", "inserted", "skipped", "refused_column")
    )


def order_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each order from its order line using current product and user attributes."""
    orders_df = read_dataset(spark, data_dir, "order_details")
    return assemble_orders(
        deduplicate_by_key(
            orders_df, "order_id", "user_id", "product_id", "sale_num", "color", "size"
        ),
        read_dataset(spark, data_dir, "product_catalog"),
        read_dataset(spark, data_dir, "user_profiles"),
    )
