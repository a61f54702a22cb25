"""Exact arithmetic on counts."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, lit, when


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, avoiding the cast to double that `/` applies."""
    return call_function("div", dividend, lit(divisor))


def percent(count: Column, total: Column) -> Column:
    """Return `count` as a percentage of `total`, rounded half up to one decimal; 0 if `total` is 0."""
    tenths = when(total > 0, integer_divide(2000 * count + total, 2 * total)).otherwise(
        0
    )
    return (tenths.cast("decimal(5,0)") / 10).cast("decimal(4,1)")


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))
