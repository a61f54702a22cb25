"""Tagging rejected rows, so that one pass over the input yields both accepted and rejected rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when


def build_reject_record(*context_cols: str) -> Column:
    """Build a struct of `reason` and `context_cols`; null, with no overhead, if `reason` is null."""
    return when(col("reason").isNotNull(), struct("reason", *context_cols)).alias(
        "_reject"
    )


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows for which `build_reject_record` was null."""
    return validated_df.filter(col("_reject").isNull()).drop("_reject")


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the reason and context columns of the rejected rows."""
    return validated_df.filter(col("_reject").isNotNull()).select("_reject.*")
