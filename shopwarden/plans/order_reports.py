"""Reports on orders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    grouping_id,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    pmod,
    sequence,
    struct,
    to_date,
    xxhash64,
)

from shopwarden.functions.numbers import zero_if_null
from shopwarden.functions.times import from_seconds
from shopwarden.operators.events import with_event_time, deduplicate_by_key
from shopwarden.operators.joins import skew_join
from shopwarden.operators.ordering import as_of_join, running_last, top_rows
from shopwarden.operators.titles import (
    TITLE_PARTS,
    brand_key,
    with_lenient_title_parts,
    with_title_parts,
)
from shopwarden.sources.datasets import read_dataset
from shopwarden.sources.scratch import materialize, scratch_table

# Columns read by order enrichment.
ORDER_SUMMARY_COLUMNS = (
    "order_id",
    "user_id",
    "user_name",
    "product_id",
    "total_amount",
    "product_name",
    "ds",
)
AMOUNT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A KLL sketch of this size has a rank error below 0.1% and is exact for days with fewer orders.
AMOUNT_SKETCH_SIZE = 4096
ROWS_PER_SALT = 20_000


def get_most_frequent_order_times(orders: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most frequent order timestamps, which suggest flash sales or a stuck clock."""
    timestamped_df = orders.filter(col("ds").isNotNull())
    counts_df = timestamped_df.groupBy("ds").agg(count("*").alias("order_rows"))
    top_df = top_rows(counts_df, "place", [desc("order_rows"), "ds"], limit)
    return top_df.select("place", "ds", "order_rows")


def top_ds_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent order timestamps."""
    return get_most_frequent_order_times(_read_orders(spark, data_dir))


def orders_head(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Preview the first `limit` orders by ID, with only the columns read by enrichment."""
    return (
        _read_orders(spark, data_dir)
        .select(*ORDER_SUMMARY_COLUMNS)
        .orderBy("order_id")
        .limit(limit)
    )


def split_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each order's title and split it into brand, Latin name and Chinese description."""
    titles_df = deduplicate_by_key(
        _read_orders(spark, data_dir), "order_id", "product_name"
    )
    return with_title_parts(titles_df).select("order_id", *TITLE_PARTS, "full_text")


def split_titles_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each order's title leniently, always splitting off the brand at its delimiter."""
    titles_df = deduplicate_by_key(
        _read_orders(spark, data_dir), "order_id", "product_name"
    )
    return with_lenient_title_parts(titles_df).select("order_id", *TITLE_PARTS)


def orders_self_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user names each order matches in a self-join on `user_id`, with joined row counts.

    Counts are multiplied instead of generating the row pairs. A shared account with many orders
    and many names still has a large fan-out, so salting is based on output size, not input size.
    """
    orders_df = _read_orders(spark, data_dir)
    order_counts_df = orders_df.groupBy("order_id", "user_id").agg(
        count("*").alias("copies")
    )
    name_counts_df = materialize(
        orders_df.groupBy("user_id", "user_name").agg(count("*").alias("partners"))
    )
    required_salts = ceil(F.sum("partners") * least(count("*") / ROWS_PER_SALT, lit(1)))
    salt_counts_df = name_counts_df.groupBy("user_id").agg(
        required_salts.alias("salts")
    )
    skewed_keys_df = scratch_table(salt_counts_df.filter("salts > 1")).rows
    salt_count = coalesce("salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts_df = skew_join(df, skewed_keys_df, "user_id", how="left")
        return with_salt_counts_df.withColumn("salt", salt).drop("salts")

    joined_df = skew_join(
        add_salt(order_counts_df, pmod(xxhash64("order_id"), salt_count)),
        add_salt(name_counts_df, explode(sequence(lit(0), salt_count - 1))),
        "user_id",
        "salt",
        how="left",
    )
    joined_rows = col("copies") * coalesce("partners", lit(1))
    return joined_df.select(
        "order_id", "user_name", "user_id", joined_rows.alias("joined_rows")
    )


def order_totals_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, buyers, units and revenue by day and brand, with sub- and grand totals."""
    orders_df = deduplicate_by_key(
        _read_orders(spark, data_dir),
        "order_id",
        to_date("ds").alias("day"),
        brand_key().alias("brand"),
        "user_id",
        "sale_num",
        "total_amount",
    )
    grain = lit(["day_brand", "day", "brand", "all"])[grouping_id()]
    totals = {
        "order_count": count("*"),
        "buyers": count_distinct("user_id"),
        "units": zero_if_null(F.sum("sale_num")),
        "revenue": zero_if_null(F.sum("total_amount")),
    }
    cube_df = orders_df.cube("day", "brand").agg(
        grain.alias("grain"), *(total.alias(name) for name, total in totals.items())
    )
    # A cube over empty input has no grand total row, so add a zero-valued one.
    zero_totals_df = spark.range(1).select(
        lit("all").alias("grain"), *(lit(0).alias(n) for n in totals)
    )
    return (
        cube_df.unionByName(zero_totals_df, allowMissingColumns=True)
        .groupBy("grain", "day", "brand")
        .agg(
            *(
                F.sum(name).cast(cube_df.schema[name].dataType).alias(name)
                for name in totals
            )
        )
    )


def order_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order's paid price with the latest list price crawled as of the order time."""
    paid_price = col("sale_amount").alias("paid_price")
    orders_df = with_event_time(_read_orders(spark, data_dir))
    crawls_df = read_dataset(spark, data_dir, "product_catalog")
    crawl = struct(
        col("id").alias("catalog_id"), col("sale_amount").alias("list_price")
    )
    priced_df = as_of_join(
        deduplicate_by_key(orders_df, "order_id", "product_id", "at_ms", paid_price),
        crawls_df.withColumn("at_ms", from_seconds(col("ts"))),
        key="product_id",
        time="at_ms",
        tiebreak="id",
        crawl=running_last(crawl),
    )
    discount = (col("crawl.list_price") - col("paid_price")).alias("discount")
    return priced_df.select("order_id", "product_id", "crawl.*", "paid_price", discount)


def approx_order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and upper quantiles of order value using mergeable KLL sketches."""
    priced_df = _read_orders(spark, data_dir).filter(
        "ds is not null and total_amount is not null"
    )
    orders_df = deduplicate_by_key(
        priced_df, "order_id", to_date("ds").alias("day"), "total_amount"
    )
    # Sketch integer cents: `percentile_approx` uses doubles and loses precision on large amounts.
    amount_cents = (col("total_amount") * 100).cast("bigint")
    sketch = kll_sketch_agg_bigint(amount_cents, AMOUNT_SKETCH_SIZE)

    def get_quantile(probability: float) -> Column:
        cents = kll_sketch_get_quantile_bigint("sketch", lit(probability))
        return (cents.cast("decimal(18,0)") / 100).cast("decimal(18,2)")

    quantiles = [get_quantile(q).alias(name) for name, q in AMOUNT_QUANTILES.items()]
    daily_df = orders_df.groupBy("day").agg(
        count("*").alias("order_count"), sketch.alias("sketch")
    )
    return daily_df.select("day", "order_count", *quantiles)


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "order_details")
