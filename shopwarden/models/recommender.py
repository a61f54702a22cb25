"""Product recommendations from purchase history.

Buyers tend to purchase repeatedly from the same category. The catalog has no categories, so they
are inferred from titles: a product's category (`kind`) is the title word with the highest
repeat-purchase lift. A product's score is

    (the user's purchases in its category) * (its share of that category's purchases)
    + POPULARITY_WEIGHT * (its share of all purchases).

The ranking within a category is the same for every user. A user's exact top products can therefore
be read from the top of a few ranked lists, avoiding a cross join with the whole catalog.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    lower,
    max_by,
    regexp_extract_all,
    row_number,
    sequence,
    struct,
    when,
)

from shopwarden.functions.text import empty_if_null
from shopwarden.operators.events import (
    filter_real_users,
    with_event_time,
    deduplicate_by_key,
)
from shopwarden.operators.joins import skew_join
from shopwarden.operators.ordering import running_count, with_running_aggregates
from shopwarden.sources.datasets import read_dataset
from shopwarden.sources.scratch import materialize, materialize_with_metrics

# Weight of global popularity, as an equivalent number of the user's own purchases.
POPULARITY_WEIGHT = 2.0
# Matches overlapping Han character bigrams and Latin words.
_TITLE_WORD = r"(?=(\p{IsHan}{2}|[a-z]+))(?:\p{IsHan}|[a-z]+)"
# Sentinel category for the global ranking, stored alongside the per-category rankings.
_GLOBAL_CATEGORY = ""
_RANKS_PER_ROW = 1024


def hold_out_latest_orders(orders: DataFrame) -> DataFrame:
    """Remove the latest order of each user with multiple orders, holding it out for evaluation."""
    latest_orders = (
        with_event_time(orders)
        .groupBy("user_id")
        .agg(
            max_by("order_id", struct("at_ms", "order_id")).alias("order_id"),
            (F.min("order_id") != F.max("order_id")).alias("has_others"),
        )
    )
    deduplicated = deduplicate_by_key(
        orders, "order_id", "user_id", "product_id", "product_name"
    )
    return deduplicated.join(
        latest_orders.filter("has_others"), "order_id", "left_anti"
    )


def recommend(orders: DataFrame, top_k: int = 10) -> DataFrame:
    """Return each buyer's `top_k` unpurchased products, ranked by `place`."""
    purchases, metrics = materialize_with_metrics(
        orders.groupBy("user_id", "product_id").agg(
            F.max("product_name").alias("title")
        )
    )
    rankings = materialize(_rank_by_popularity(purchases, metrics["rows"]))
    purchased = purchases.select("user_id", "product_id")

    category_counts = (
        skew_join(purchased, rankings, "product_id").groupBy("user_id", "kind").count()
    )
    # Over-fetch by the user's purchase count so `top_k` remain after excluding purchased products.
    candidate_ranks = _explode_ranks(category_counts, col("count") + top_k)
    affinity = when(col("kind") != _GLOBAL_CATEGORY, col("count") * col("kind_share"))
    score = coalesce(affinity, lit(0.0)) + POPULARITY_WEIGHT * col("share")
    candidates = (
        skew_join(candidate_ranks, rankings, "kind", "rank")
        .groupBy("user_id", "product_id")
        .agg(F.max(score).alias("score"))
        .join(purchased, ["user_id", "product_id"], "left_anti")
    )
    # Spark limits each user to `top_k` rows per task before shuffling for this window.
    score_window = Window.partitionBy("user_id").orderBy(desc("score"), "product_id")
    rank = row_number().over(score_window)
    ranked = candidates.select("user_id", rank.alias("place"), "product_id", "score")
    return ranked.filter(col("place") <= top_k)


def product_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per signed-in buyer, holding out each buyer's latest order."""
    orders = filter_real_users(read_dataset(spark, data_dir, "order_details"))
    return recommend(hold_out_latest_orders(orders))


def _rank_by_popularity(purchases: DataFrame, n_purchases: int) -> DataFrame:
    """Rank products by buyer count, both within their category (`kind`) and globally."""
    words = regexp_extract_all(
        lower(empty_if_null(F.max("title"))), lit(_TITLE_WORD), 1
    )
    products = materialize(
        purchases.groupBy("product_id").agg(
            count("*").alias("buyers"), array_distinct(words).alias("words")
        )
    )
    product_words = products.select(
        "product_id", "buyers", explode("words").alias("word")
    )
    categories = (
        skew_join(
            product_words, _compute_word_lift(purchases, products, n_purchases), "word"
        )
        .groupBy("product_id", "buyers")
        .agg(max_by("word", struct("loyalty", "word")).alias("kind"))
    )
    category_totals = categories.groupBy("kind").agg(
        F.sum("buyers").alias("kind_buyers")
    )
    entries = skew_join(categories, category_totals, "kind").unionByName(
        products.select("product_id", "buyers", lit(_GLOBAL_CATEGORY).alias("kind")),
        allowMissingColumns=True,
    )
    ranked = with_running_aggregates(
        entries, ["kind"], [desc("buyers"), "product_id"], rank=running_count()
    )
    return ranked.select(
        "kind",
        "rank",
        "product_id",
        (col("buyers") / col("kind_buyers")).alias("kind_share"),
        (col("buyers") / n_purchases).alias("share"),
    )


def _compute_word_lift(
    purchases: DataFrame, products: DataFrame, n_purchases: int
) -> DataFrame:
    """Compute how far each title word's repeat-purchase rate exceeds the rate expected by chance.

    Buyers are weighted equally so that high-volume accounts don't dominate.
    """
    basket_sizes = purchases.groupBy("user_id").agg(count("*").alias("basket"))
    user_word_counts = (
        skew_join(purchases, products, "product_id")
        .select("user_id", explode("words").alias("word"))
        .groupBy("user_id", "word")
        .count()
    )
    weight = when(col("basket") > 1, col("count") / col("basket")).otherwise(0.0)
    repeat_rate = (col("count") - 1) / greatest(col("basket") - 1, lit(1))
    expected = F.sum(weight) * F.sum("count") / n_purchases
    lift = (F.sum(weight * repeat_rate) - expected) / (F.sum(weight) + 1)
    # Round to nine decimal places so floating-point summation order doesn't break ties.
    by_word = skew_join(user_word_counts, basket_sizes, "user_id").groupBy("word")
    return by_word.agg(F.round(lift, 9).alias("loyalty"))


def _explode_ranks(df: DataFrame, max_rank: Column) -> DataFrame:
    """Explode each row into `rank` 1 to `max_rank`, spreading large ranges across tasks."""
    chunks = df.withColumn(
        "first", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_ROW)))
    )
    ranks = sequence("first", least(col("first") + (_RANKS_PER_ROW - 1), max_rank))
    return (
        chunks.repartition(*chunks.columns)
        .withColumn("rank", explode(ranks))
        .drop("first")
    )
