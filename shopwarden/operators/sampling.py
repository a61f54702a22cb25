"""Deterministic, hash-based sampling that is independent of file order and task retries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, conv, lit, md5, substring

from shopwarden.operators.ordering import with_row_numbers

# Maximum number of hexadecimal digits guaranteed to fit in a signed 64-bit integer.
_HASH_DIGITS = 15


def sample_rows(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample `size` rows without replacement. A larger sample with the same seed is a superset."""
    return df.orderBy(_seeded_hash(seed, key), key).limit(size)


def sample_with_replacement(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Draw `size` rows, capped at the row count and numbered by `draw_no`. `key` must be unique."""
    numbered_df = with_row_numbers(df.select(key), "_number", [key], start=0)
    row_count = numbered_df.count()
    sampled_index = (
        conv(substring(_seeded_hash(seed, "id"), 1, _HASH_DIGITS), 16, 10).cast(
            "bigint"
        )
        % row_count
    )
    draws_df = df.sparkSession.range(min(size, row_count)).select(
        col("id").cast("int").alias("draw_no"), sampled_index.alias("_number")
    )
    return df.join(draws_df.join(numbered_df, "_number"), key).select(
        "draw_no", *df.columns
    )


def _seeded_hash(seed: int, column: str) -> Column:
    return md5(concat(lit(f"{seed}:"), col(column).cast("string")))
