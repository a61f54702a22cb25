"""Severity levels for flagged reviews, and detection of violations pending moderation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    lit,
    nullif,
    size,
    try_element_at,
    when,
)

from shopwarden.functions.text import cut
from shopwarden.operators.lexicons import TIERS
from shopwarden.operators.matching import any_hit, filter_hits_by_tier, joined_terms

# Ordered from most to least severe.
LEVELS = ("CRITICAL", "HIGH", "MEDIUM", "LOW")
SERIOUS_LEVELS = LEVELS[:3]
TIER_COUNTS = tuple(f"{tier}_count" for tier in TIERS)
QUOTED_REVIEW_LENGTH = 1000


def with_violation_level(df: DataFrame) -> DataFrame:
    """Add the number of `hits` per tier and the `violation_level`, which is null without hits."""
    p0, p1, p2 = map(col, TIER_COUNTS)
    level = (
        when(p0 >= 1, "CRITICAL")
        .when(p1 >= 2, "HIGH")
        .when((p1 == 1) | (p2 >= 3), "MEDIUM")
        .when(p2 >= 1, "LOW")
    )
    counts = {f"{tier}_count": size(filter_hits_by_tier(tier)) for tier in TIERS}
    return df.withColumns(counts).withColumn("violation_level", level)


def violation_records(reviews: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Build one violation per row whose `ai_review` has `hits`, with `passthrough_cols` first."""
    return with_violation_level(reviews.filter(any_hit())).select(
        *passthrough_cols,
        joined_terms().alias("sensitive_words"),
        cut("ai_review", QUOTED_REVIEW_LENGTH).alias("review_content"),
        "violation_level",
        *TIER_COUNTS,
    )


def is_pending() -> Column:
    """Return whether a violation is serious and unhandled; null if this can't be determined."""
    return ~col("handled") & col("violation_level").isin(*SERIOUS_LEVELS)


def worst_level() -> Column:
    """Aggregate to the most severe recognized `violation_level`, or null if there is none."""
    levels = lit(list(LEVELS))
    rank = nullif(array_position(levels, col("violation_level")), lit(0))
    return try_element_at(levels, F.min(rank).cast("int"))
