"""Batch jobs for the crawled product catalog."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from shopwarden.operators.graphs import page_rank
from shopwarden.operators.joins import get_latest_per_key
from shopwarden.operators.sampling import sample_rows
from shopwarden.operators.titles import with_repaired_text
from shopwarden.sources.datasets import read_dataset


def get_latest_crawls(catalog: DataFrame, *columns: Column | str) -> DataFrame:
    """Return each `product_id` with `columns` from its latest crawl."""
    crawls = catalog.filter(col("product_id").isNotNull())
    return get_latest_per_key(crawls, "product_id", ["ts", "id"], columns)


def product_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl records with a non-null `product_id`, which is required to place an order."""
    return read_dataset(spark, data_dir, "product_catalog").filter(
        col("product_id").isNotNull()
    )


def sample_products(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 42
) -> DataFrame:
    """Return a deterministic sample, without replacement, of crawl records with a `product_id`."""
    return sample_rows(product_filter(spark, data_dir), "id", size, seed)


def repair_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawled title with mojibake repaired, along with the detected encoding."""
    catalog = read_dataset(spark, data_dir, "product_catalog")
    repaired_df = with_repaired_text(catalog, "product_desc", "repaired_desc")
    return repaired_df.select("id", "repaired_desc", "read_as")


def recommendation_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score products by PageRank over the shop's recommendation links."""
    catalog = read_dataset(spark, data_dir, "product_catalog")
    products = get_latest_crawls(catalog, "recommendations_product_id").toDF(
        "node", "targets"
    )
    return page_rank(products, iterations, damping).withColumnRenamed(
        "node", "product_id"
    )
