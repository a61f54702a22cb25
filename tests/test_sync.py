import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from shopwarden.definitions import load_sql
from shopwarden.plans.enriched_table import ENRICHED_ORDERS
from shopwarden.sources.datasets import read_dataset
from shopwarden.sources.specs import TableSpec
from shopwarden.sources.warehouse import Warehouse
from shopwarden.streaming.replica import get_replica_table, start_replica
from shopwarden.streaming.runner import await_queries
from shopwarden.streaming.sync import TableSync
from tests.support import assert_same_rows, run_sql


def test_rows_are_published_exactly_once_across_restarts_and_failures(
    spark, awkward_shop, store, caplog, monkeypatch
):
    history_df = read_dataset(spark, awkward_shop, "enriched_history")

    def insert_rows(min_id, max_id):
        store.table(ENRICHED_ORDERS).append(
            history_df.filter(col("id").between(min_id, max_id))
        )

    def restart_sync():
        return TableSync(
            lambda cursor: store.table(ENRICHED_ORDERS).rows_after(cursor), store
        )

    def publish_then_fail(messages, batch):
        store.broker.publish(messages, batch)
        raise ConnectionError("the acknowledgement was lost")

    assert restart_sync().poll() == 0 and store.broker.read().isEmpty()
    insert_rows(-10, 30)
    assert restart_sync().run(polls=2, pause_seconds=0) == 10

    insert_rows(31, 60)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(store, "publish", publish_then_fail)
        restart_sync().run(polls=2, pause_seconds=0)
    assert restart_sync().cursor == 30 and "failed after id 30" in caplog.text

    insert_rows(61, 1000)
    restart_sync().run(polls=2, pause_seconds=0)
    published_df = store.broker.read().select("key", "payload")
    assert_same_rows(published_df, run_sql(load_sql("order_messages"), awkward_shop))


def test_incremental_jdbc_read_is_evenly_partitioned(spark, database):
    table = database.table(TableSpec("numbers", {"id": "bigint"}, identity="id"))
    table.append(spark.range(1, 1001))
    partition_sizes = (
        table.rows_after(970).groupBy(spark_partition_id()).count().collect()
    )
    assert len(partition_sizes) == 3 and max(size for _, size in partition_sizes) <= 12


def test_replica_applies_updates_and_ignores_redelivery(
    spark, awkward_shop, warehouse, tmp_path
):
    history_df = read_dataset(spark, awkward_shop, "enriched_history").filter("id > 0")
    updated_name = when(col("id") == 30, "new name").otherwise(col("user_name"))
    replica = get_replica_table(ENRICHED_ORDERS)
    for i, source_df in enumerate(
        [history_df, history_df.withColumn("user_name", updated_name)]
    ):
        store_without_cursor = Warehouse(
            spark, str(tmp_path / str(i)), broker=warehouse.broker
        )
        TableSync(lambda _: source_df, store_without_cursor, "orders").poll()
        await_queries(
            start_replica(warehouse.broker, "orders", ENRICHED_ORDERS, warehouse)
        )
        assert_same_rows(replica.read(warehouse).select(source_df.columns), source_df)

    assert warehouse.stored(replica.spec.name).read().count() == history_df.count() + 2
    offsets = (
        replica.read(warehouse).select("topic_part", "part_position", "id").collect()
    )
    assert sorted(offsets) == sorted(offsets, key=lambda row: (row.topic_part, row.id))
