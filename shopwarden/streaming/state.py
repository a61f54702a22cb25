"""State management for streams that accept arbitrarily late data.

No watermark can evict this state, so micro-batch cost must not grow with its size. Keys are kept
in Spark's RocksDB state store, where each batch looks up only its own keys. Results are appended to
tables as changes, computed from the stored rows for those keys in the affected day partitions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    current_timestamp,
    explode,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from shopwarden.operators.joins import skew_join
from shopwarden.sources.scratch import temporary_table
from shopwarden.sources.specs import TableSpec
from shopwarden.sources.tables import Batch, Days, FolderTable, collect_distinct_days
from shopwarden.sources.warehouse import Warehouse
from shopwarden.streaming.runner import start_foreach_batch, with_settings

_ROCKSDB = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_deduplication(
    stream: DataFrame,
    dedup_keys: Sequence[Column | str],
    process_batch: Callable[[DataFrame, Batch], object],
    checkpoint: str,
    every: str | None = None,
    order_by: Sequence[str] = (),
    session: SparkSession | None = None,
) -> StreamingQuery:
    """Pass `process_batch` the first row per key, and any later row that precedes it by `order_by`.

    With `order_by`, rows need a `day` column and gain `rival_days`: the day partitions that may hold
    the superseded row, or null for a new key. Unlike `dropDuplicates`, this combines duplicates
    map-side, before the shuffle.

    Spark disables adaptive query execution in a stateful stream's session, so `rebalance` hints are
    ignored. If `process_batch` needs them, pass another `session` in which to receive the rows.
    """
    # `current_timestamp` is constant within a micro-batch and unchanged when the batch is replayed.
    timestamped = stream.withColumn("_batch", current_timestamp())
    first_row = min_by(struct(*timestamped.columns), struct(*order_by, "_batch")).alias(
        "first"
    )
    agg_exprs, extra_columns = [first_row, F.max("_batch").alias("latest")], []
    if order_by:
        agg_exprs += [
            F.min("_batch").alias("earliest"),
            collect_set("day").alias("days"),
        ]
        extra_columns = [
            when(col("earliest") != col("latest"), col("days")).alias("rival_days")
        ]
    aggregated = timestamped.groupBy(*dedup_keys).agg(*agg_exprs)

    def on_batch(state_updates: DataFrame, batch: Batch) -> None:
        first_rows = (
            state_updates.filter("first._batch = latest")
            .select("first.*", *extra_columns)
            .drop("_batch")
        )
        # With accurate size statistics, Spark broadcasts a small batch and avoids shuffling history.
        with temporary_table(first_rows, session) as batch_df:
            process_batch(batch_df, batch)

    return start_foreach_batch(
        with_settings(aggregated, _ROCKSDB), on_batch, checkpoint, every, "update"
    )


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Left semi join `df` to `keys`, using every column of `keys` as a join key."""
    return skew_join(df, keys.distinct(), *keys.columns, how="left_semi")


@dataclass(frozen=True)
class ChangelogTable:
    """An append-only table that records an update as a retraction of the old row plus the new row.

    A row's `revision` identifies the batch that inserted it. `key` is unique within a revision.
    """

    spec: TableSpec
    key: Sequence[str]

    def read(self, warehouse: Warehouse, days: Days | None = None) -> DataFrame:
        """Return the current rows, excluding retracted ones."""
        return self._standing(self._table(warehouse).read(days)).select(
            *self.spec.fields
        )

    def held(
        self, warehouse: Warehouse, keys: DataFrame, days: Days | None = None
    ) -> DataFrame:
        """Return the current rows that match `keys`, including their `revision`."""
        return self._standing(filter_by_keys(self._table(warehouse).read(days), keys))

    def revise(
        self,
        warehouse: Warehouse,
        existing: DataFrame,
        updates: DataFrame,
        batch: Batch,
    ) -> int:
        """Replace the `existing` rows with `updates` and return the number of changes written."""
        existing_revision = F.max("revision")
        revision = coalesce(
            existing_revision, lit(f"{batch.writer}/{batch.number}")
        ).alias("revision")
        changes = (
            existing.unionByName(self.spec.conform(updates), allowMissingColumns=True)
            .groupBy(*self.spec.fields)
            .agg(
                revision,
                existing_revision.isNotNull().alias("withdrawn"),
                count("*").alias("_sides"),
            )
        )
        return self._table(warehouse).append(
            changes.filter("_sides = 1").drop("_sides"), batch
        )

    def keep_firsts(
        self, warehouse: Warehouse, first_rows: DataFrame, batch: Batch
    ) -> None:
        """Store the rows emitted by `start_deduplication` and retract the rows they supersede."""
        candidates = first_rows.select(*self.key, explode("rival_days").alias("day"))
        superseded = self.held(
            warehouse, candidates.drop("day"), collect_distinct_days(candidates)
        )
        self.revise(warehouse, superseded, first_rows.drop("rival_days"), batch)

    def _table(self, warehouse: Warehouse) -> FolderTable:
        metadata_fields = {"revision": "string", "withdrawn": "boolean"}
        return warehouse.folder_table(self.spec.with_fields(metadata_fields))

    def _standing(self, changes: DataFrame) -> DataFrame:
        join_keys = [*self.key, "revision"]
        retractions = changes.filter("withdrawn").select(join_keys)
        inserts = changes.filter("not withdrawn").drop("withdrawn")
        return inserts.join(retractions, join_keys, "left_anti")


def increment_counts(
    table: FolderTable, counts: DataFrame, keys: Sequence[str], batch: Batch
) -> None:
    """Add a batch's counts to a small table of totals grouped by `keys`, such as topic or hour."""
    totals = [F.sum(name).alias(name) for name in counts.columns if name not in keys]
    table.overwrite(table.read().unionByName(counts).groupBy(*keys).agg(*totals), batch)


def include_adjacent_days(days: Days, offset: int) -> set[date | None]:
    """Return `days` plus the day after (`offset` 1) or before (`offset` -1) each one."""
    boundary = date.max if offset > 0 else date.min
    return {
        *days,
        *(day + timedelta(offset) for day in days if day not in (None, boundary)),
    }
