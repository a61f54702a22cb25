"""Wide-column tables: sparse, keyed rows of string cells, updated by puts and deletes.

A table is stored as one entry per cell rather than one map per row, so a row with many writes or
cells doesn't cause partition skew. An entry has a `row_key`, `qualifier`, `cell_value` and the
`seq` of its write. A delete is stored as a tombstone: an entry with a null qualifier. Tombstones
are retained so that a late-arriving older put can't restore deleted data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    map_contains_key,
    max_by,
    size,
    struct,
    when,
)

from shopwarden.operators.joins import skew_join
from shopwarden.operators.ordering import as_of_join, running_max
from shopwarden.operators.parsing import with_all_members


def decode_writes(writes: DataFrame) -> DataFrame:
    """Add `cells`, the fields of a put's JSON object; null for any other write."""
    return with_all_members(writes, "cells", when(col("op") == "put", col("payload")))


def is_valid_write() -> Column:
    """Return whether a decoded write is a delete, or a put of a JSON object."""
    return (col("op") == "delete") | col("cells").isNotNull()


def writes_to_entries(decoded: DataFrame) -> DataFrame:
    """Convert decoded writes to entries. A JSON null is stored as the string `null`."""
    entries = decoded.filter(col("cells").isNotNull()).select(
        "row_key", explode("cells").alias("qualifier", "cell_value"), "seq"
    )
    deletes = decoded.filter(col("op") == "delete").select("row_key", "seq")
    puts = entries.fillna({"cell_value": "null"})
    return puts.unionByName(deletes, allowMissingColumns=True)


def drop_deleted_cells(entries: DataFrame) -> DataFrame:
    """Drop cells written at or before their row's latest tombstone."""
    is_delete = col("qualifier").isNull()
    deleted_at = col("deleted_at")
    deletes = (
        entries.filter(is_delete)
        .groupBy("row_key")
        .agg(F.max("seq").alias("deleted_at"))
    )
    return (
        skew_join(entries, deletes, "row_key", how="left")
        .filter(is_delete | deleted_at.isNull() | (col("seq") > deleted_at))
        .drop("deleted_at")
    )


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest write for each cell and the latest tombstone for each row."""
    return entries.groupBy("row_key", "qualifier").agg(
        max_by("cell_value", "seq").alias("cell_value"), F.max("seq").alias("seq")
    )


def with_cells_as_of(
    df: DataFrame, writes: DataFrame, qualifiers: Sequence[str]
) -> DataFrame:
    """Add the requested cells for each `row_key`, using the writes received as of `arrived_at`.

    `found` indicates whether the row key had any live cell at that time.
    """
    seq, cells = col("seq"), col("cells")

    def get_cell_version(name: str) -> Column:
        entry = struct(seq, coalesce(cells[name], lit("null")).alias("value"))
        return when(map_contains_key(cells, name), entry)

    def is_live(put_seq: Column) -> Column:
        return put_seq.isNotNull() & coalesce(put_seq > col("_deleted"), lit(True))

    cell_cols = {f"_cell{index}": name for index, name in enumerate(qualifiers)}
    joined = as_of_join(
        df,
        decode_writes(writes),
        key="row_key",
        time="arrived_at",
        _put=running_max(when(size(cells) > 0, seq)),
        _deleted=running_max(when(col("op") == "delete", seq)),
        **{
            column: running_max(get_cell_version(name))
            for column, name in cell_cols.items()
        },
    )
    values = [
        when(is_live(col(c)["seq"]), col(c)["value"]).alias(n)
        for c, n in cell_cols.items()
    ]
    return joined.select(*df.columns, is_live(col("_put")).alias("found"), *values)
