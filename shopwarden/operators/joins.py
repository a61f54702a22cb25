"""Joins and per-key aggregations that handle data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    lit,
    max_by,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

# A key is salted if it accounts for more than 1 / MAX_SALTED_KEYS of the rows.
MAX_SALTED_KEYS = 200


def skew_join(
    left: DataFrame, right: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join that lets AQE split the skewed partitions of `left`.

    Spark optimizes a skewed join only if each side reads directly from its own shuffle. A side that
    was just aggregated by the join key doesn't, so a hot key ends up in a single task. Joining on a
    derived copy of its keys forces a shuffle on that side. Spark may still choose to broadcast it
    based on its size.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    rekeyed = right.withColumns(
        {
            alias: when(col(key).isNotNull(), col(key))
            for key, alias in key_aliases.items()
        }
    ).drop(*keys)
    condition = [col(key) == col(alias) for key, alias in key_aliases.items()]
    return left.join(rekeyed, condition, how).drop(*key_aliases.values())


def has_hot_key(df: DataFrame, key: str) -> Column:
    """Return whether a row's key is a hot key in `df`, based on an approximate top-k sketch."""
    sketch = call_function("approx_top_k", xxhash64(key), lit(MAX_SALTED_KEYS))
    top_keys, total = df.agg(sketch, F.count("*")).first()
    return xxhash64(key).isin(
        [k for k, count in top_keys if count * MAX_SALTED_KEYS > total]
    )


def salted_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Perform a salted `skew_join` for heavily duplicated rows, at the cost of an extra key scan.

    AQE detects skew by compressed size, so it underestimates partitions full of duplicates. Hot
    keys are detected with a sketch instead. Their rows in `left` are salted by partition ID to
    preserve the input distribution, and matching rows in `right` are replicated for every salt.
    """
    is_hot = has_hot_key(left, key)
    num_salts = left.sparkSession.sparkContext.defaultParallelism
    left_salt = when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    right_salt = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    salted = left.withColumn("_salt", left_salt), right.withColumn("_salt", right_salt)
    return skew_join(*salted, key, "_salt", how=how).drop("_salt")


def get_latest_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], columns: Sequence[Column | str]
) -> DataFrame:
    """Return each key with `columns` from its latest row by `order_by`, with nulls sorting first.

    Unlike a ranking window, this partially aggregates each key's rows before the shuffle.
    """
    latest = max_by(struct(*columns), struct(*order_by))
    return df.groupBy(key).agg(latest.alias("last")).select(key, "last.*")
