"""Bulk reads and deletes on the keyed table of user attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from shopwarden.operators.cells import decode_writes, writes_to_entries
from shopwarden.sources.datasets import read_dataset
from shopwarden.sources.keyed_tables import KeyedTable
from shopwarden.sources.warehouse import Warehouse

USER_CELLS = KeyedTable.spec("user_cells")
PROFILE_CELLS = ("nick", "city", "points", "vip")


def keyed_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of all users who have a violation."""
    violators_df = read_dataset(spark, data_dir, "violation_history").select("user_id")
    return _load_keyed_table(spark, data_dir).get(violators_df).drop("seq")


def keyed_scan(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Return the first `limit` rows in key order, with profile cells pivoted into columns."""
    profiles_df = _load_keyed_table(spark, data_dir).scan(limit, PROFILE_CELLS)
    return profiles_df.select("row_key", "scan_position", "cell_count", *PROFILE_CELLS)


def keyed_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete critical violators and return each remaining row's cell count and latest `seq`."""
    violations_df = read_dataset(spark, data_dir, "violation_history")
    table = _load_keyed_table(spark, data_dir)
    table.delete(
        violations_df.filter(col("violation_level") == "CRITICAL").select("user_id")
    )
    return (
        table.cells()
        .groupBy("row_key")
        .agg(count("*").cast("int").alias("cell_count"), F.max("seq").alias("last_seq"))
    )


def keyed_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the table's row and cell counts after applying all writes."""
    cells_df = _load_keyed_table(spark, data_dir).cells()
    return cells_df.agg(
        count_distinct("row_key").alias("row_count"), count("*").alias("cells")
    )


def _load_keyed_table(spark: SparkSession, data_dir: str) -> KeyedTable:
    table = KeyedTable(Warehouse.scratch(spark).folder_table(USER_CELLS))
    table.merge(
        writes_to_entries(decode_writes(read_dataset(spark, data_dir, "keyed_writes")))
    )
    return table
