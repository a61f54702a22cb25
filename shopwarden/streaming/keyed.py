"""Streaming upserts and deletes for a keyed table, and point-in-time lookups against it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_millis
from pyspark.sql.streaming import StreamingQuery

from shopwarden.operators.cells import (
    decode_writes,
    writes_to_entries,
    is_valid_write,
    with_cells_as_of,
)
from shopwarden.operators.events import with_event_time
from shopwarden.plans.keyed import PROFILE_CELLS, USER_CELLS
from shopwarden.running import run_concurrently, reported
from shopwarden.sources.datasets import read_dataset, stream_dataset
from shopwarden.sources.keyed_tables import KeyedTable
from shopwarden.sources.scratch import materialize
from shopwarden.sources.specs import TableSpec
from shopwarden.sources.tables import Batch
from shopwarden.sources.warehouse import Warehouse
from shopwarden.streaming.runner import await_queries, start_foreach_batch
from shopwarden.streaming.state import filter_by_keys, start_deduplication


def start_keyed_upserts(
    writes: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Merge writes into the keyed table in `seq` order and quarantine invalid ones."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        table = KeyedTable(warehouse.folder_table(USER_CELLS))
        decoded = materialize(decode_writes(batch_df))
        invalid_writes = decoded.filter(~is_valid_write()).drop("cells")
        run_concurrently(
            warehouse.spark,
            lambda: table.merge(writes_to_entries(decoded), batch),
            lambda: warehouse.set_aside(USER_CELLS.name, invalid_writes, batch),
        )

    return start_foreach_batch(
        writes, process_batch, warehouse.checkpoint(USER_CELLS.name), every
    )


@reported
def apply_keyed_writes(
    writes: DataFrame, warehouse: Warehouse, every: str | None = None
) -> int:
    """Run the upsert stream until it terminates and return the keyed table's row count."""
    await_queries(start_keyed_upserts(writes, warehouse, every))
    return KeyedTable(warehouse.folder_table(USER_CELLS)).row_count()


def widened_orders(qualifiers: Sequence[str] = PROFILE_CELLS) -> TableSpec:
    fields = {"order_id": "string", "user_id": "string", "found": "boolean"}
    return TableSpec("widened_orders", fields | dict.fromkeys(qualifiers, "string"))


def start_order_lookup(
    orders: DataFrame,
    writes: DataFrame,
    warehouse: Warehouse,
    qualifiers: Sequence[str] = PROFILE_CELLS,
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate and store orders, enriched with the buyer's cells as of the order time.

    `writes` is the keyed table's full history. Each batch decodes only the writes for its buyers.
    """

    def process_batch(new_orders: DataFrame, batch: Batch) -> None:
        enriched = with_cells_as_of(
            new_orders, filter_by_keys(writes, new_orders.select("row_key")), qualifiers
        )
        output_df = enriched.withColumnRenamed("row_key", "user_id").drop("arrived_at")
        warehouse.table(widened_orders(qualifiers)).append(output_df, batch)

    placed_at = timestamp_millis("at_ms").alias("arrived_at")
    stream = with_event_time(orders).select(
        "order_id", col("user_id").alias("row_key"), placed_at
    )
    return start_deduplication(
        stream, ["order_id"], process_batch, warehouse.checkpoint("order_lookup"), every
    )


def order_lookup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with the buyer's profile cells as of the order time."""
    warehouse = Warehouse.scratch(spark)
    writes = read_dataset(spark, data_dir, "keyed_writes")
    await_queries(
        start_order_lookup(
            stream_dataset(spark, data_dir, "order_details"), writes, warehouse
        )
    )
    return warehouse.table(widened_orders()).read()


def keyed_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells that remain after applying all keyed writes."""
    warehouse = Warehouse.scratch(spark)
    apply_keyed_writes(stream_dataset(spark, data_dir, "keyed_writes"), warehouse)
    return KeyedTable(warehouse.folder_table(USER_CELLS)).cells()
