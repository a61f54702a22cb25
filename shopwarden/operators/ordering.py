"""Row numbering and running aggregates that avoid loading a whole key or table into one task.

A plain window puts all rows of a key into one task, or the entire table if there is no key.
This module instead range-partitions the rows into evenly sized slices, ignoring key boundaries.
Each slice is processed independently, and only its partial aggregates carry over to later slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    last,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    split,
    struct,
    when,
)

from shopwarden.sources.scratch import materialize

# Number of low bits `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33
Order = Sequence[Column | str] | None
# Use the existing order of materialized rows, which may have been filtered or projected since.
# This order is the same for every reader.
PRESORTED = None


@dataclass(frozen=True)
class Running:
    """A running aggregate of `value` within a key. Null values are ignored."""

    value: Column
    over_window: Callable[[Column], Column]
    over_slice: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    includes_row: bool = True

    def before(self) -> "Running":
        """Return the same aggregate over preceding rows only; null for a key's first row."""
        return replace(self, includes_row=False)


def running_sum(value: Column) -> Running:
    return Running(value, F.sum, F.sum, lambda acc, x: coalesce(acc + x, acc, x))


def running_count() -> Running:
    return running_sum(lit(1))


def running_min(value: Column) -> Running:
    return Running(value, F.min, F.min, least)


def running_max(value: Column) -> Running:
    return Running(value, F.max, F.max, greatest)


def running_last(value: Column) -> Running:
    return Running(
        value,
        over_window=lambda column: last(column, ignorenulls=True),
        over_slice=lambda column: max_by(column, when(column.isNotNull(), col("_row"))),
        combine=lambda acc, x: coalesce(x, acc),
    )


def with_running_aggregates(
    rows: DataFrame, keys: Sequence[str], order: Order, **aggregates: Running
) -> DataFrame:
    """Add one column per aggregate, computed in `order` per key, or globally if `keys` is empty.

    With `PRESORTED`, the rows must already be sorted with `keys` as the leading sort columns.
    """
    sliced_df = _slice(rows, PRESORTED if order is PRESORTED else [*keys, *order])
    partials_df = sliced_df.groupBy("_slice", *keys).agg(
        *(agg.over_slice(agg.value).alias(name) for name, agg in aggregates.items())
    )
    cross_slice_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_slices = cross_slice_window.rowsBetween(Window.unboundedPreceding, -1)
    key = struct(lit(True), *keys)
    prefix_aggs = [
        agg.over_window(col(name)).over(preceding_slices).alias(name)
        for name, agg in aggregates.items()
    ]
    # At most one key spans each slice boundary, so there are fewer carry-over rows than slices.
    carryover_df = partials_df.select(
        "_slice",
        key.alias("_carried_key"),
        struct(*prefix_aggs).alias("_carried"),
        F.row_number().over(cross_slice_window).alias("_part"),
    ).filter(col("_part") > 1)

    slice_window = Window.partitionBy("_slice", *keys).orderBy("_row")

    def aggregate_within_slice(agg: Running) -> Column:
        frame = slice_window.rowsBetween(
            Window.unboundedPreceding, 0 if agg.includes_row else -1
        )
        return agg.over_window(agg.value).over(frame)

    carryover = when(key == col("_carried_key"), col("_carried"))
    totals = [
        agg.combine(carryover[name], col(name)).alias(name)
        for name, agg in aggregates.items()
    ]
    return (
        sliced_df.withColumns(
            {name: aggregate_within_slice(agg) for name, agg in aggregates.items()}
        )
        .join(broadcast(carryover_df), "_slice", "left")
        .select(*rows.columns, *totals)
    )


def as_of_join(
    rows: DataFrame,
    history: DataFrame,
    key: str,
    time: str,
    tiebreak: str | None = None,
    **aggregates: Running,
) -> DataFrame:
    """Add aggregates over the `history` rows with the same key, at or before each row's time.

    The tables are unioned into one timeline, which avoids the fan-out of joining each row to all
    of its history. History rows with equal times are ordered by `tiebreak`.
    The aggregates are null for a row with a null key, a null time or no history.
    """
    history_df = history.filter(col(key).isNotNull() & col(time).isNotNull()).select(
        key,
        time,
        col(tiebreak or time).alias("_tie"),
        *(agg.value.alias(f"_past_{name}") for name, agg in aggregates.items()),
    )
    timeline_df = with_running_aggregates(
        rows.withColumn("_asks", lit(True)).unionByName(
            history_df, allowMissingColumns=True
        ),
        [key],
        [time, "_asks", "_tie"],
        **{
            name: replace(agg, value=col(f"_past_{name}"))
            for name, agg in aggregates.items()
        },
    )
    return timeline_df.filter("_asks").select(*rows.columns, *aggregates)


def with_row_numbers(
    rows: DataFrame, output_col: str, order: Order = (), start: int = 1
) -> DataFrame:
    """Number all rows consecutively from `start`. Without an `order`, nothing is shuffled."""
    sliced_df = _slice(rows, order)
    slice_sizes = dict(sliced_df.groupBy("_slice").count().collect())
    offsets = accumulate(
        (slice_sizes.get(i, 0) for i in range(max(slice_sizes, default=0))),
        initial=start,
    )
    offset_array = split(lit(",".join(map(str, offsets))), ",").cast("array<bigint>")
    row_number = offset_array[col("_slice")] + col("_row")
    return sliced_df.select(*rows.columns, row_number.alias(output_col))


def top_rows(
    rows: DataFrame, output_col: str, order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows in `order`, numbered from 1."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(limit).withColumn(output_col, row_number)


def _slice(rows: DataFrame, order: Order) -> DataFrame:
    """Add the partition id `_slice` and the zero-based index `_row` within that partition.

    Spark samples the range boundaries, so the result is materialized (unless `PRESORTED`) to keep
    them the same for every reader. Ties in `order` are broken by source partition id, which lets
    many duplicates be split across partitions and is deterministic under task retries.
    """
    if order:
        rows = (
            rows.withColumn("_origin", spark_partition_id())
            .repartitionByRange(*order, "_origin")
            .sortWithinPartitions(*order)
            .drop("_origin")
        )
    row_index = monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
    sliced_df = rows.withColumns({"_slice": spark_partition_id(), "_row": row_index})
    return sliced_df if order is PRESORTED else materialize(sliced_df)
