"""User account jobs: contact upserts, sampling and linking accounts by shared devices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from shopwarden.functions.identifiers import is_real_device
from shopwarden.operators.events import filter_real_users, with_event_time
from shopwarden.operators.graphs import (
    connected_components,
    multi_source_shortest_paths,
)
from shopwarden.operators.joins import get_latest_per_key, skew_join
from shopwarden.operators.sampling import sample_with_replacement
from shopwarden.plans.orders import CONTACT_COLUMNS
from shopwarden.sources.datasets import dataset_path, read_dataset
from shopwarden.sources.scratch import materialize, scratch_table
from shopwarden.sources.specs import TableSpec
from shopwarden.sources.warehouse import Warehouse

USERS = TableSpec("users", dict.fromkeys(("user_id", *CONTACT_COLUMNS), "string"))


def merge_contacts(orders: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert the user table from each user's latest order; nulls don't overwrite stored values.

    Returns every user with the `outcome`: inserted, updated or unchanged.
    """
    table = warehouse.table(USERS)
    contact = struct(
        [col(column).alias(name) for name, column in CONTACT_COLUMNS.items()]
    )
    latest_contacts = get_latest_per_key(
        with_event_time(filter_real_users(orders)),
        "user_id",
        ["at_ms", "order_id"],
        [contact.alias("new")],
    )
    old_contact = col("old")
    new_contact = col("new")
    outcome = (
        when(old_contact.isNull(), "inserted")
        .when(old_contact == struct(*CONTACT_COLUMNS), "unchanged")
        .otherwise("updated")
    )
    merged_df = materialize(
        table.read()
        .withColumn("old", struct(*CONTACT_COLUMNS))
        .join(latest_contacts, "user_id", "full")
        .withColumns(
            {name: coalesce(new_contact[name], name) for name in CONTACT_COLUMNS}
        )
        .withColumn("outcome", outcome)
        .drop("old", "new")
    )
    table.overwrite(merged_df.drop("outcome"))
    return merged_df


def shared_device_use(logs: DataFrame) -> DataFrame:
    """Return distinct (`user_id`, `userkey`) pairs for devices with multiple users.

    `first_user` is the minimum user id on the device.
    """
    userkey = col("device.userkey")
    valid_logs = filter_real_users(logs).filter(is_real_device(userkey))
    user_devices = materialize(valid_logs.select("user_id", userkey).distinct())
    shared_devices = (
        user_devices.groupBy("userkey")
        .agg(F.min("user_id").alias("first_user"), count("*").alias("users"))
        .filter(col("users") > 1)
    )
    return scratch_table(
        skew_join(user_devices, shared_devices.drop("users"), "userkey")
    ).rows


def user_profile_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the contact details from each user's latest order into the user profiles."""
    warehouse = Warehouse.scratch(spark).adopt(
        USERS, dataset_path(data_dir, "user_profiles")
    )
    return merge_contacts(read_dataset(spark, data_dir, "order_details"), warehouse)


def sample_users_with_replacement(
    spark: SparkSession, data_dir: str, size: int = 30, seed: int = 42
) -> DataFrame:
    """Return a deterministic, uniform sample of users, with replacement."""
    profiles = read_dataset(spark, data_dir, "user_profiles")
    return sample_with_replacement(profiles, "user_id", size, seed)


def shared_device_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components by shared device, to catch blacklist evasion.

    Each group is identified by its minimum user id.
    """
    logs = read_dataset(spark, data_dir, "behavior_logs")
    violators = (
        read_dataset(spark, data_dir, "violation_history").select("user_id").distinct()
    )
    # Linking a device's users to one representative gives the same components as linking all pairs.
    edges = (
        shared_device_use(logs)
        .select("user_id", "first_user")
        .toDF("a", "b")
        .filter("a != b")
    )
    members = materialize(
        filter_real_users(logs)
        .select("user_id")
        .distinct()
        .join(
            connected_components(edges).toDF("user_id", "component"), "user_id", "left"
        )
        .join(violators.withColumn("violates", lit(True)), "user_id", "left")
        .withColumn("component", coalesce("component", "user_id"))
    )
    groups = members.groupBy("component").agg(
        F.min("user_id").alias("group_id"),
        count("*").alias("group_size"),
        count("violates").alias("group_violators"),
    )
    return skew_join(members, groups, "component").drop("component", "violates")


def violator_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared-device hops to the nearest account with an unhandled critical violation."""
    logs = read_dataset(spark, data_dir, "behavior_logs")
    violations = read_dataset(spark, data_dir, "violation_history")
    critical_violations = violations.filter(
        (col("violation_level") == "CRITICAL") & ~col("handled")
    )
    users = filter_real_users(logs).select("user_id").distinct()
    sources = users.join(critical_violations.select("user_id").distinct(), "user_id")
    memberships = (
        shared_device_use(logs).select("user_id", "userkey").toDF("node", "hub")
    )
    distances = multi_source_shortest_paths(memberships, sources.toDF("node"))
    return distances.toDF("user_id", "hops", "nearest_source")
