"""Bulk reads and writes on a wide-column table, using the entry format of `operators.cells`."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from shopwarden.operators.cells import get_latest_entries, drop_deleted_cells
from shopwarden.operators.joins import skew_join
from shopwarden.operators.ordering import top_rows
from shopwarden.running import reported
from shopwarden.sources.scratch import materialize_with_metrics
from shopwarden.sources.specs import TableSpec
from shopwarden.sources.tables import Batch, FolderTable

ENTRY_FIELDS = {
    "row_key": "string",
    "qualifier": "string",
    "cell_value": "string",
    "seq": "bigint",
}


class DeleteReport(NamedTuple):
    rows_before: int
    rows_after: int


class KeyedTable:
    """A merge-on-read keyed table. Writes append entries and reads select the latest per cell."""

    def __init__(self, table: FolderTable):
        self.table = table

    @staticmethod
    def spec(name: str) -> TableSpec:
        return TableSpec(name, ENTRY_FIELDS)

    def merge(self, entries: DataFrame, batch: Batch | None = None) -> None:
        """Upsert entries in any order. The highest `seq` takes precedence for each cell."""
        self.table.append(
            get_latest_entries(entries).sortWithinPartitions("row_key"), batch
        )

    def drop_superseded(self) -> int:
        """Compact the table by rewriting it in key order without superseded entries."""
        return self.table.overwrite(self._current(self.table.read()).orderBy("row_key"))

    def cells(self) -> DataFrame:
        """Return the latest version of every live cell."""
        return self._cells(self.table.read())

    def row_count(self) -> int:
        return self._rows().count()

    def get(self, keys: DataFrame) -> DataFrame:
        """Return the live cells for the row keys in the single-column DataFrame `keys`."""
        lookup_keys = keys.toDF("row_key").distinct()
        return self._cells(
            skew_join(self.table.read(), lookup_keys, "row_key", how="left_semi")
        )

    def scan(self, limit: int, qualifiers: Sequence[str]) -> DataFrame:
        """Return the first `limit` rows in key byte order, pivoting `qualifiers` into columns."""
        pivot_cols = [
            F.max(when(col("qualifier") == name, col("cell_value"))).alias(name)
            for name in qualifiers
        ]
        cell_count = count("*").cast("int").alias("cell_count")
        last_key = (
            self._rows()
            .orderBy("row_key")
            .limit(limit)
            .agg(F.max("row_key"))
            .first()[0]
        )
        entries_in_range = self.table.read().filter(col("row_key") <= last_key)
        pivoted = (
            self._cells(entries_in_range)
            .groupBy("row_key")
            .agg(cell_count, *pivot_cols)
        )
        return top_rows(pivoted, "scan_position", ["row_key"], limit)

    @reported
    def delete(self, keys: DataFrame) -> DeleteReport:
        """Write tombstones for the rows matching `keys`. A newer write recreates a deleted row."""
        keys_to_delete = keys.toDF("row_key").distinct().withColumn("listed", lit(True))
        marked_rows, metrics = materialize_with_metrics(
            self._rows().join(keys_to_delete, "row_key", "left"),
            deleted=count("listed"),
        )
        if metrics["deleted"]:
            self.merge(
                self.table.spec.conform(marked_rows.filter("listed").drop("listed"))
            )
        return DeleteReport(metrics["rows"], metrics["rows"] - metrics["deleted"])

    def _rows(self) -> DataFrame:
        """Return the `row_key` and latest `seq` of each live row without reading cell values."""
        last_seq = F.max("seq")
        last_delete_seq = F.max(when(col("qualifier").isNull(), col("seq")))
        grouped = self.table.read().groupBy("row_key")
        rows = grouped.agg(
            last_seq.alias("seq"), last_delete_seq.eqNullSafe(last_seq).alias("deleted")
        )
        return rows.filter("not deleted").drop("deleted")

    def _cells(self, entries: DataFrame) -> DataFrame:
        return self._current(entries).filter(col("qualifier").isNotNull())

    def _current(self, entries: DataFrame) -> DataFrame:
        # Each write has at most one entry per cell, so a single part needs no deduplication.
        return drop_deleted_cells(
            entries if self.table.part_count <= 1 else get_latest_entries(entries)
        )
