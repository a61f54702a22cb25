"""Maintenance, backup and queries for the enriched order table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_remove,
    asc_nulls_last,
    col,
    count,
    count_if,
    size,
    sort_array,
    split,
)

from shopwarden.functions.numbers import percent
from shopwarden.functions.text import join_with_commas, empty_if_null
from shopwarden.operators.lexicons import WordLists
from shopwarden.operators.matching import Matcher, any_hit, hit_terms, joined_terms
from shopwarden.operators.ordering import with_row_numbers
from shopwarden.sources.databases import SparkTables
from shopwarden.sources.datasets import dataset_path, read_dataset
from shopwarden.sources.scratch import materialize
from shopwarden.sources.specs import UNSET_FLAG, WRITE_TIME, TableSpec
from shopwarden.sources.warehouse import Warehouse

ENRICHED_ORDERS = TableSpec(
    "enriched_orders",
    {
        "id": "bigint",
        "order_id": "string",
        "user_id": "string",
        "user_name": "string",
        "product_id": "string",
        "total_amount": "decimal(18,2)",
        "product_name": "string",
        "brand": "string",
        "english_name": "string",
        "chinese_name": "string",
        "ai_review": "string",
        "has_sensitive_content": UNSET_FLAG,
        "sensitive_words": "string",
        "violation_handled": UNSET_FLAG,
        "ds": "date",
        "created_time": WRITE_TIME,
    },
    identity="id",
)
# Columns the table populates automatically, which are therefore excluded from backups.
METADATA_COLUMNS = ("id", "violation_handled", "created_time")
# Application-facing schema of an enriched order.
ORDER_RECORD_SCHEMA = """
    id bigint, orderId string, userId string, totalAmount double, reviewText string,
    hasSensitiveContent boolean, ds string, createdTime timestamp, couponCode string"""


def compute_flagged_rate(enriched_df: DataFrame) -> DataFrame:
    """Return one row with the total order count, flagged count and flagged percentage."""
    return enriched_df.agg(
        count("*").alias("total_count"),
        count_if("has_sensitive_content").alias("sensitive_count"),
    ).withColumn(
        "sensitive_percent", percent(col("sensitive_count"), col("total_count"))
    )


def rescan_reviews(lists: WordLists, warehouse: Warehouse) -> DataFrame:
    """Rescan the stored reviews, update stale moderation results and return the changes.

    Terms are stored comma-separated and may contain commas, so they are compared token by token.
    """

    def split_on_commas(text: Column) -> Column:
        return array_remove(split(text, ","), "")

    table = warehouse.table(ENRICHED_ORDERS)
    stored_tokens = split_on_commas(empty_if_null("sensitive_words"))
    added_terms = F.filter(
        hit_terms(),
        lambda term: size(array_except(split_on_commas(term), stored_tokens)) > 0,
    )
    removed_terms = sort_array(
        array_except(stored_tokens, split_on_commas(joined_terms()))
    )
    rescanned_df = Matcher(lists.delimited()).with_hits(table.read(), "ai_review")
    results_df = rescanned_df.select(
        "id",
        col("has_sensitive_content").alias("was_flagged"),
        any_hit().alias("now_flagged"),
        join_with_commas(added_terms).alias("added_terms"),
        join_with_commas(removed_terms).alias("removed_terms"),
        joined_terms().alias("sensitive_words"),
    )
    flag_differs = ~col("was_flagged").eqNullSafe(col("now_flagged"))
    terms_differ = (col("added_terms") != "") | (col("removed_terms") != "")
    changed_df = materialize(results_df.filter(flag_differs | terms_differ))
    new_flag = col("now_flagged").alias("has_sensitive_content")
    table.update(changed_df.select("id", new_flag, "sensitive_words"), key="id")
    return changed_df.drop("sensitive_words")


def history_rescan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescan the enriched history against the word list and return one row per updated record."""
    return rescan_reviews(
        WordLists.from_dataset(spark, data_dir),
        _create_history_warehouse(spark, data_dir),
    )


def sensitive_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of flagged orders in the enriched history."""
    return compute_flagged_rate(read_dataset(spark, data_dir, "enriched_history"))


def append_with_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the orders to the enriched history with consecutive ids in chronological order."""
    table = _create_history_warehouse(spark, data_dir).table(ENRICHED_ORDERS)
    source_cols = ["order_id", "user_id", "total_amount"]
    last_id = table.last_id()
    sort_order = [asc_nulls_last("ds"), "order_id"]
    orders = read_dataset(spark, data_dir, "order_details").select(*source_cols, "ds")
    table.append(
        with_row_numbers(orders, "id", sort_order, start=last_id + 1).drop("ds")
    )
    is_appended = col("id") > last_id
    return table.read().select(
        "id", *source_cols, "violation_handled", is_appended.alias("appended")
    )


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the enriched history as CSV, then read and return the backup."""
    export_df = read_dataset(spark, data_dir, "enriched_history").drop(
        *METADATA_COLUMNS
    )
    return (
        Warehouse.scratch(spark)
        .backup(ENRICHED_ORDERS.name)
        .overwrite(export_df)
        .read()
    )


def typed_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the enriched history as a table and map the result to `ORDER_RECORD_SCHEMA`."""
    history = read_dataset(spark, data_dir, "enriched_history")
    columns = (
        "ai_review AS review_text" if name == "ai_review" else name
        for name in history.columns
    )
    query = f"SELECT {', '.join(columns)} FROM {{history}}"
    source = SparkTables(spark, history=history)
    return source.query_as(query, ORDER_RECORD_SCHEMA, camel_case=True, split_by="id")


def _create_history_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    history_path = dataset_path(data_dir, "enriched_history")
    return Warehouse.scratch(spark).adopt(ENRICHED_ORDERS, history_path)
