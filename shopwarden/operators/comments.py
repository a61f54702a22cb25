"""Stateless moderation of comments that arrive as JSON messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    lit,
    regexp_replace,
    rtrim,
    size,
    unix_millis,
    when,
)

from shopwarden.functions.identifiers import is_real_user
from shopwarden.functions.payloads import to_json_object, is_json_object, drop_json_keys
from shopwarden.functions.text import preview
from shopwarden.operators.matching import Matcher, any_hit, hit_terms
from shopwarden.operators.parsing import (
    DOCUMENT,
    is_json,
    with_materialized_column,
    with_json,
    with_members_as_text,
)
from shopwarden.sources.topics import drop_null_payloads

COMMENT_TOPIC = "comments"
COMMENT_FIELD = "user_comment"
PREVIEW_LENGTH = 100
ALERT_TYPE = "SENSITIVE_COMMENT"
ALERT_SEVERITY = "HIGH"
VERDICT_KEYS = (
    "is_sensitive",
    "sensitive_words",
    "sensitive_word_count",
    "action_taken",
    "process_timestamp",
)


def decode_comments(messages: DataFrame, field: str = COMMENT_FIELD) -> DataFrame:
    """Add the `comment` text, and an `error` for the messages that can't be moderated.

    A missing comment, or an empty value of any JSON type, is valid and has no text. Messages with
    a null payload are dropped.
    """
    comment = DOCUMENT[field]
    error = (
        when(~is_json(), "invalid_json")
        .when(~is_json_object(col("payload")), "not_object")
        .when(col("comment").isNull() & ~comment.is_empty(), "bad_comment")
    )
    parsed = with_json(drop_null_payloads(messages)).withColumn(
        "comment", comment.string()
    )
    return with_materialized_column(parsed, "error", error)


def moderate_comments(
    messages: DataFrame, matcher: Matcher, field: str = COMMENT_FIELD
) -> DataFrame:
    """Decode the messages and add `hits`, the terms matched in each comment."""
    return matcher.with_hits(decode_comments(messages, field), "comment")


def with_text_fields(decoded: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add the named JSON fields as string columns: empty if missing, null if the value is null."""
    return with_members_as_text(decoded, names).withColumns(
        {name: when(DOCUMENT[name].exists(), col(name)).otherwise("") for name in names}
    )


def filter_flagged_user_comments(moderated: DataFrame) -> DataFrame:
    """Return flagged comments that are attributable to a real user, adding the `user_id`."""
    flagged = moderated.filter(any_hit()).withColumn(
        "user_id", DOCUMENT["user_id"].string()
    )
    return flagged.filter(is_real_user(col("user_id")))


def action_taken() -> Column:
    return when(any_hit(), "blocked").otherwise("passed")


def verdict(processed_at: Column) -> dict[str, Column]:
    """Return the moderation result columns, keyed by `VERDICT_KEYS`."""
    values = (
        any_hit(),
        hit_terms(),
        size("hits"),
        action_taken(),
        unix_millis(processed_at),
    )
    return dict(zip(VERDICT_KEYS, values))


def strip_verdict_keys() -> Column:
    """Return `cleared`: a decoded payload with `VERDICT_KEYS` removed, or null if it has none."""
    has_verdict = array_contains(
        array(*(DOCUMENT[key].exists() for key in VERDICT_KEYS)), True
    )
    return drop_json_keys(when(has_verdict, col("payload")), VERDICT_KEYS).alias(
        "cleared"
    )


def annotated_json(processed_at: Column) -> Column:
    """Add the `verdict` fields to a moderated comment's JSON, using `cleared` when it is set.

    The fields are spliced into the raw JSON string, so all other keys are preserved verbatim.
    """
    fields = verdict(processed_at)
    payload_body = regexp_replace(coalesce("cleared", "payload"), r"\A\s*\{\s*", "")
    prefix = rtrim(
        to_json_object(*(value.alias(key) for key, value in fields.items())), lit("}")
    )
    return concat(
        prefix, when(payload_body.startswith("}"), "").otherwise(","), payload_body
    )


def alert_fields(processed_at: Column) -> list[Column]:
    """Return the alert columns for a blocked comment. Its IDs must already be string columns."""
    return [
        lit(ALERT_TYPE).alias("alert_type"),
        col("order_id"),
        col("user_id"),
        hit_terms().alias("sensitive_words"),
        preview("comment", PREVIEW_LENGTH).alias("comment_preview"),
        unix_millis(processed_at).alias("alert_timestamp"),
        lit(ALERT_SEVERITY).alias("severity"),
    ]


def error_json(processed_at: Column) -> Column:
    """Build the JSON error record for a message with an `error`."""
    return to_json_object(
        "error",
        col("payload").alias("raw_data"),
        unix_millis(processed_at).alias("process_timestamp"),
    )
