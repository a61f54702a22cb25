"""Tests for query plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5, spark_partition_id, struct, when

from shopwarden.models.recommender import product_recommender
from shopwarden.operators.comments import moderate_comments
from shopwarden.operators.joins import salted_join, skew_join
from shopwarden.operators.lexicons import WordLists
from shopwarden.operators.matching import any_hit
from shopwarden.plans import journeys
from shopwarden.plans.log_metrics import daily_devices
from shopwarden.plans.order_reports import orders_self_join
from shopwarden.plans.reviews import mask_terms
from shopwarden.sources.datasets import read_dataset
from shopwarden.sources.scratch import scratch_table
from shopwarden.sources.topics import dataset_broker
from tests.awkward_shop import write_datasets
from tests.support import assert_same_rows, executed_plan, settings

SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def test_moderation_parses_and_matches_once_without_shuffle(spark, sample_shop):
    messages_df = dataset_broker(spark, sample_shop).read("comments")
    matcher = WordLists.from_dataset(spark, sample_shop).plain_matcher()
    blocked_df = moderate_comments(messages_df, matcher).filter(
        any_hit() & col("error").isNull()
    )
    plan = executed_plan(blocked_df.select("msg_id", "comment", "hits"))
    assert (plan.count("parseJson"), plan.count("ArrowEvalPython")) == (1, 1)
    assert "Exchange" not in plan and "EqualTo(topic,comments)" in plan


def test_scans_prune_unused_columns(spark, sample_shop):
    plan = executed_plan(mask_terms(spark, sample_shop))
    assert "struct<review_id:bigint,ai_review:string>" in plan
    plan = executed_plan(
        daily_devices(read_dataset(spark, sample_shop, "behavior_logs"))
    )
    assert "device:struct<brand:string,plat:string>,ts" in plan


def test_funnel_scans_each_page_type_once(spark, sample_shop, as_if_large, monkeypatch):
    plans = []

    def scratch_table_spy(df):
        plans.append(executed_plan(df))
        return scratch_table(df)

    monkeypatch.setattr(journeys, "scratch_table", scratch_table_spy)
    plans.append(executed_plan(journeys.page_funnel(spark, sample_shop)))
    pushed_log_types = re.findall(r"EqualTo\(log_type,(\w+)\)", "".join(plans))
    assert tuple(pushed_log_types) == journeys.PURCHASE_FUNNEL


def test_recommender_applies_partial_top_k_before_shuffle(
    spark, awkward_shop, as_if_large
):
    plan = executed_plan(product_recommender(spark, awkward_shop))
    assert "row_number(), 10, Partial" in plan and "NestedLoop" not in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_with_aggregate_splits_hot_key(spark, as_if_large, how):
    join_key = when(col("id") % 3 == 0, 0).when(col("id") > 1, col("id") % 500)
    columns = join_key.alias("key"), md5(F.bin("id")).alias("filling")
    df = spark.range(0, 60_000, numPartitions=12).select(*columns)
    agg_df = df.groupBy("key").count()
    with settings(spark, SMALL_PARTITION_SETTINGS):
        joined_df = (
            skew_join(df, agg_df, "key", how=how).groupBy("key").agg(F.max(struct("*")))
        )
        assert "skew=true" in executed_plan(joined_df)


def test_salted_join_distributes_hot_key_across_partitions(spark, as_if_large):
    join_key = when(col("id") % 10 > 0, "copy").when(col("id") > 0, F.bin("id"))
    df = spark.range(0, 8000, numPartitions=16).select(join_key.alias("key"))
    joined_df = salted_join(df, df.groupBy("key").count(), "key", how="left")
    assert_same_rows(joined_df, df.join(df.groupBy("key").count(), "key", "left"))
    rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert len({row.task for row in rows if row.key == "copy"}) > 1


def test_self_join_salts_user_with_many_names(spark, tmp_path, as_if_large):
    orders = [
        {"order_id": str(n), "user_id": "u", "user_name": str(n % 400)}
        for n in range(1600)
    ]
    df = orders_self_join(spark, write_datasets(tmp_path, order_details=orders))
    tasks = (
        df.groupBy(spark_partition_id())
        .agg(F.sum("joined_rows").alias("pairs"))
        .collect()
    )
    assert sum(task.pairs for task in tasks) == 1600**2
    assert max(task.pairs for task in tasks) < 1600**2 / 3
