"""Jobs that record and handle violations, and moderation reports on offending users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc_nulls_last,
    lit,
    min_by,
    timestamp_millis,
)

from shopwarden.functions.numbers import zero_if_null
from shopwarden.operators.comments import (
    COMMENT_TOPIC,
    filter_flagged_user_comments,
    moderate_comments,
)
from shopwarden.operators.events import filter_timestamped_events, deduplicate_by_key
from shopwarden.operators.joins import salted_join, skew_join
from shopwarden.operators.lexicons import WordLists
from shopwarden.operators.matching import Matcher, any_hit
from shopwarden.operators.ordering import (
    as_of_join,
    running_count,
    running_last,
    running_min,
    with_row_numbers,
)
from shopwarden.operators.violations import (
    TIER_COUNTS,
    is_pending,
    violation_records,
    worst_level,
)
from shopwarden.plans.reviews import read_reviews_with_hits
from shopwarden.running import reported
from shopwarden.sources.datasets import dataset_path, read_dataset
from shopwarden.sources.scratch import materialize, scratch_table
from shopwarden.sources.specs import UNSET_FLAG, WRITE_TIME, Field, TableSpec
from shopwarden.sources.tables import Batch, Table
from shopwarden.sources.topics import dataset_broker
from shopwarden.sources.warehouse import Warehouse

VIOLATIONS = TableSpec(
    "violations",
    {
        "id": "bigint",
        "user_id": "string",
        "order_id": "string",
        "sensitive_words": "string",
        "review_content": "string",
        "violation_level": "string",
        **dict.fromkeys(TIER_COUNTS, Field("int", default="0")),
        "handled": UNSET_FLAG,
        "created_time": WRITE_TIME,
        "review_id": "bigint",
        "user_name": "string",
    },
    identity="id",
)


def with_first_user_name(df: DataFrame, orders: DataFrame) -> DataFrame:
    """Add `user_name` from each user's lowest order ID, or "" if missing. Preserves row count."""
    user_names = orders.groupBy("user_id").agg(
        min_by("user_name", "order_id").alias("user_name")
    )
    return salted_join(df, user_names, "user_id", how="left").fillna({"user_name": ""})


@reported
def handle_pending(warehouse: Warehouse) -> int:
    """Mark all open violations as handled for users with a pending violation.

    Return the number of violations that were pending.
    """
    table = warehouse.table(VIOLATIONS)
    violations = table.read()
    pending = violations.filter(is_pending())
    pending_count = pending.count()
    if pending_count:
        _mark_violations_handled(table, pending.select("user_id").distinct())
    return pending_count


def record_and_handle_violations(
    new_df: DataFrame, warehouse: Warehouse, batch: Batch | None
) -> tuple[int, int]:
    """Append open violations and apply `handle_pending` logic. Return (appended, pending) counts.

    New rows are written with their final `handled` value, so only existing rows need updating.
    """
    table = warehouse.table(VIOLATIONS)
    had_rows = not table.read().isEmpty()
    all_violations = table.read().unionByName(
        new_df.withColumn("handled", lit(False)), allowMissingColumns=True
    )
    pending, pending_count = scratch_table(
        all_violations.filter(is_pending()).select("user_id")
    )
    users = pending.distinct()
    marked = skew_join(
        new_df, users.withColumn("handled", lit(True)), "user_id", how="left"
    )
    appended_count = table.append(marked.fillna({"handled": False}), batch)
    if had_rows and pending_count:
        _mark_violations_handled(table, users)
    return appended_count, pending_count


def _mark_violations_handled(table: Table, users: DataFrame) -> None:
    unhandled = skew_join(
        table.read().filter(~col("handled")).select("id", "user_id"), users, "user_id"
    )
    table.update(unhandled.select("id", lit(True).alias("handled")), key="id")


def grade_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record a graded violation for every review with a hit and return the stored records."""
    matcher = Matcher(WordLists.from_dataset(spark, data_dir).tiered())
    reviews = read_reviews_with_hits(spark, data_dir, matcher)
    records = violation_records(reviews, "review_id", "user_id", "order_id")
    table = Warehouse.scratch(spark).table(VIOLATIONS)
    table.append(records)
    return table.read().select(records.columns)


def handle_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `handle_pending` on the violation history and return all rows with a `changed` flag."""
    history_path = dataset_path(data_dir, "violation_history")
    warehouse = Warehouse.scratch(spark).adopt(VIOLATIONS, history_path)
    previous_status = (
        warehouse.table(VIOLATIONS).read().select("id", col("handled").alias("before"))
    )
    handle_pending(warehouse)
    has_changed = ~col("handled").eqNullSafe(col("before"))
    return (
        warehouse.table(VIOLATIONS)
        .read()
        .join(previous_status, "id")
        .select(
            "id", "user_id", "violation_level", "handled", has_changed.alias("changed")
        )
    )


def pending_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unhandled high-severity violations as a work queue, newest first."""
    detail_cols = [
        "user_id",
        "violation_level",
        "sensitive_words",
        *TIER_COUNTS,
        "created_time",
    ]
    pending = read_dataset(spark, data_dir, "violation_history").filter(is_pending())
    newest_first = [desc_nulls_last("created_time"), "id"]
    queue = with_row_numbers(
        pending.select("id", *detail_cols), "queue_position", newest_first
    )
    return queue.select("id", "queue_position", *detail_cols)


def user_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each violation with a single user name from the order table."""
    violations = read_dataset(spark, data_dir, "violation_history").select(
        "id", "user_id"
    )
    return with_first_user_name(
        violations, read_dataset(spark, data_dir, "order_details")
    )


def user_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate past violations, newly flagged reviews and order value per offending user."""
    matcher = Matcher(WordLists.from_dataset(spark, data_dir).delimited())
    violation_stats = (
        read_dataset(spark, data_dir, "violation_history")
        .groupBy("user_id")
        .agg(
            count("*").alias("violations"),
            count_if(is_pending()).alias("pending"),
            worst_level().alias("worst_level"),
        )
    )
    review_stats = (
        read_reviews_with_hits(spark, data_dir, matcher)
        .groupBy("user_id")
        .agg(count("*").alias("reviews"), count_if(any_hit()).alias("flagged_reviews"))
    )
    orders = read_dataset(spark, data_dir, "order_details")
    order_stats = (
        deduplicate_by_key(orders, "order_id", "user_id", "total_amount")
        .groupBy("user_id")
        .agg(
            count("*").alias("order_count"), F.sum("total_amount").alias("order_amount")
        )
    )
    is_offender = (col("violations") > 0) | (col("flagged_reviews") > 0)
    metric_cols = (
        "violations",
        "pending",
        "reviews",
        "flagged_reviews",
        "order_count",
        "order_amount",
    )
    return (
        violation_stats.join(review_stats, "user_id", "full")
        .filter(col("user_id").isNotNull() & is_offender)
        .join(order_stats, "user_id", "left")
        .withColumns({name: zero_if_null(name) for name in metric_cols})
    )


def orders_after_blacklisting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders from already blacklisted users, summarizing their entries as of order time."""
    matcher = WordLists.from_dataset(spark, data_dir).plain_matcher()
    comments = moderate_comments(
        dataset_broker(spark, data_dir).read(COMMENT_TOPIC), matcher
    )
    blacklist = filter_flagged_user_comments(comments).select(
        "user_id", "msg_id", col("arrived_at").alias("at")
    )
    orders = filter_timestamped_events(read_dataset(spark, data_dir, "order_details"))
    enriched_orders = as_of_join(
        deduplicate_by_key(
            orders, "order_id", "user_id", timestamp_millis("at_ms").alias("at")
        ),
        materialize(blacklist),
        key="user_id",
        time="at",
        tiebreak="msg_id",
        entries=running_count(),
        first_listed_at=running_min(col("at")),
        last_msg_id=running_last(col("msg_id")),
    )
    return enriched_orders.filter(col("entries") > 0).drop("at")
