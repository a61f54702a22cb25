"""Parsing message payloads once per row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    explode,
    lit,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from shopwarden.functions.payloads import JsonValue, members_as_written, is_json_object
from shopwarden.functions.text import as_column

# Accessor for the payload parsed by `with_json`.
DOCUMENT = JsonValue("_json")[0]


def with_materialized_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse its value instead of recomputing it.

    Catalyst's predicate pushdown inlines a projected expression everywhere a filter references it.
    A generator acts as an optimization barrier that prevents this.
    """
    return rows.withColumn(name, value).withColumn(name, explode(array(name)))


def with_json(rows: DataFrame, payload: Column | str = "payload") -> DataFrame:
    """Strictly parse a JSON column for access through `DOCUMENT`; see `is_json` for failures.

    Spark's parser stops after the first value. To reject trailing text without a second parse,
    the payload is parsed as `[payload, sentinel]`, where the sentinel is the payload's hash. It is
    the second element only if the payload is exactly one value.
    """
    sentinel = xxhash64(payload)
    wrapped_payload = concat(
        lit("["), payload, lit(","), sentinel.cast("string"), lit("]")
    )
    parsed_df = rows.withColumn(DOCUMENT.column, try_parse_json(wrapped_payload))
    is_valid = try_variant_get(DOCUMENT.column, "$[1]", "bigint") == sentinel
    return with_materialized_column(
        parsed_df, DOCUMENT.column, when(is_valid, col(DOCUMENT.column))
    )


def is_json() -> Column:
    """Return whether `with_json` found exactly one JSON value in the payload."""
    return col(DOCUMENT.column).isNotNull()


def with_members_as_text(
    parsed_df: DataFrame, names: Sequence[str], payload: Column | str = "payload"
) -> DataFrame:
    """Add the named members of `DOCUMENT` as string columns; null for missing or null members.

    Only the rare rows where one of them is a fractional number, array or object are parsed in
    Python.
    """
    needs_raw_text = array_contains(
        array(*(DOCUMENT[name].loses_spelling() for name in names)), True
    )
    return (
        parsed_df.withColumn(
            "_written", members_as_written(when(needs_raw_text, as_column(payload)))
        )
        .withColumns(
            {
                name: coalesce(col("_written")[name], DOCUMENT[name].text())
                for name in names
            }
        )
        .drop("_written")
    )


def with_all_members(rows: DataFrame, name: str, payload: Column) -> DataFrame:
    """Add a payload's `members_as_written`, falling back to Python only where necessary.

    The fallback handles payloads with a fractional number, a nested array or object, or a negative
    zero, as well as objects that exceed the limits of Spark's parser.
    """
    is_plain = coalesce(
        DOCUMENT.has_plain_members() & ~payload.rlike(r":\s*-0"), lit(False)
    )
    raw_members = members_as_written(
        when(~col("_plain") & is_json_object(payload), payload)
    )
    members = when(col("_plain"), DOCUMENT.member_texts()).otherwise(raw_members)
    parsed_df = with_json(rows, payload).withColumn("_plain", is_plain)
    return with_materialized_column(parsed_df, name, members).drop(
        DOCUMENT.column, "_plain"
    )
