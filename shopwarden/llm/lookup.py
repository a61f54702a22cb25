"""Lookup join for arrays of keys that avoids shuffling unmatched keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    first,
    lit,
    posexplode_outer,
    sequence,
    sort_array,
)

from shopwarden.llm.storage import broadcast_if_small
from shopwarden.sources.scratch import CountedRows


def lookup_values(
    df: DataFrame,
    id_cols: Sequence[str],
    lookup_table: CountedRows,
    distinct: bool = False,
) -> DataFrame:
    """Replace each row's `keys` array with `found`, its sorted distinct matching values.

    `lookup_table` has the columns `key` and `value`. Rows with the same `id_cols` must be exact
    duplicates; `distinct` deduplicates them. The result is partitioned by `id_cols`. If the lookup
    table is small enough to broadcast, at most one record per input row is shuffled.
    """
    passthrough_cols = [name for name in df.columns if name not in (*id_cols, "keys")]
    exploded = df.select(
        *id_cols, *passthrough_cols, posexplode_outer("keys").alias("place", "key")
    )
    is_first_key = coalesce(col("place") == 0, lit(True))
    result = (
        exploded.join(broadcast_if_small(lookup_table), "key", "left")
        .filter(is_first_key | col("value").isNotNull())
        .groupBy(*id_cols)
        .agg(
            *(first(name).alias(name) for name in passthrough_cols),
            sort_array(collect_set("value")).alias("found"),
            count_if(is_first_key).alias("n"),
        )
    )
    if not distinct:
        result = result.withColumn("n", explode(sequence(lit(1), "n")))
    return result.drop("n")
