"""Streaming moderation of the comment topic."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    create_map,
    current_timestamp,
    explode,
    json_object_keys,
    lit,
    sort_array,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from shopwarden.functions.payloads import normalize_json_line, to_json_object
from shopwarden.functions.text import join_with_commas, cut, empty_if_null, preview
from shopwarden.operators.comments import (
    COMMENT_FIELD,
    COMMENT_TOPIC,
    PREVIEW_LENGTH,
    action_taken,
    alert_fields,
    annotated_json,
    decode_comments,
    error_json,
    moderate_comments,
    verdict,
    with_text_fields,
    strip_verdict_keys,
)
from shopwarden.operators.lexicons import WordLists
from shopwarden.operators.matching import Matcher, any_hit, joined_terms
from shopwarden.operators.ordering import PRESORTED
from shopwarden.operators.parsing import DOCUMENT, with_json
from shopwarden.running import run_concurrently
from shopwarden.sources.scratch import materialize
from shopwarden.sources.specs import WRITE_TIME, Field, TableSpec
from shopwarden.sources.tables import Batch
from shopwarden.sources.topics import Broker, dataset_broker
from shopwarden.sources.warehouse import Warehouse
from shopwarden.streaming.runner import await_queries, start_foreach_batch

MAX_BLACKLISTED_COMMENT_LENGTH = 1000
BLACKLIST = TableSpec(
    "blacklist",
    {
        "id": "bigint",
        "msg_id": "bigint",
        "message_key": "string",
        "user_id": Field(width=255, required=True),
        "order_id": Field(width=255, required=True),
        "sensitive_comment": "string",
        "sensitive_words": "string",
        "detected_time": "bigint",
        "ds": Field(width=20),
        "ts": "bigint",
        "created_time": WRITE_TIME,
        "status": Field(default="'ACTIVE'"),
    },
    identity="id",
)
REVIEW_BLACKLIST = replace(BLACKLIST, name="review_blacklist")
DEAD_LETTERS = TableSpec(
    "dead_letters",
    {
        "msg_id": "bigint",
        "error": "string",
        "raw_data": "string",
        "processed_at": WRITE_TIME,
    },
)
MODERATION_LOG = "moderation_log"
CONSOLE_LOG = "console"
# The output topic for each kind of record.
OUTPUT_TOPICS = {
    "comment": "moderated_comments",
    "alert": "comment_alerts",
    "error": "comment_errors",
}

# A sink receives a materialized micro-batch of `moderate_messages` output.
OutputSink = Callable[[DataFrame, Warehouse, Batch], object]


def moderate_messages(messages: DataFrame, matcher: Matcher, field: str) -> DataFrame:
    """Moderate messages and select the columns the sinks need. Requires a `processed_at` column.

    The payload is always kept. `comment` is truncated for blocked messages and null otherwise.
    """
    text_fields = ("user_id", "order_id", "ds")
    ts = DOCUMENT["ts"]
    moderated = moderate_comments(messages, matcher, field).select(
        "*", strip_verdict_keys()
    )
    return with_text_fields(moderated, text_fields).select(
        *(
            "msg_id",
            "key",
            "payload",
            "cleared",
            "processed_at",
            "error",
            "hits",
            *text_fields,
        ),
        when(any_hit(), cut("comment", MAX_BLACKLISTED_COMMENT_LENGTH)).alias(
            "comment"
        ),
        when(any_hit(), when(ts.exists(), ts.integer()).otherwise(0)).alias("ts"),
    )


def build_moderation_records(moderated: DataFrame) -> DataFrame:
    """Build output records from moderated messages, each with a `kind` and a JSON `payload`.

    An invalid message produces an error. A valid one produces a comment, plus an alert if blocked.
    """
    kind, clock = col("kind"), col("processed_at")
    kinds = (
        when(col("error").isNotNull(), lit(["error"]))
        .when(any_hit(), lit(["comment", "alert"]))
        .otherwise(lit(["comment"]))
    )
    result_columns = {
        "order_id": col("order_id"),
        "user_id": col("user_id"),
        "action_taken": action_taken(),
        "sensitive_words": joined_terms(),
    }
    content = when(kind == "error", col("payload")).when(
        kind == "alert", preview("comment", PREVIEW_LENGTH)
    )
    payload = (
        when(kind == "error", error_json(clock))
        .when(kind == "alert", to_json_object(*alert_fields(clock)))
        .otherwise(annotated_json(clock))
    )
    return moderated.withColumn("kind", explode(kinds)).select(
        "msg_id",
        "kind",
        *(
            when(kind != "error", value).alias(name)
            for name, value in result_columns.items()
        ),
        content.alias("content"),
        payload.alias("payload"),
    )


def blacklist_entries(moderated: DataFrame) -> DataFrame:
    """Return one blacklist entry per blocked message, leaving the comment unmasked as evidence."""
    return moderated.filter(any_hit()).select(
        "msg_id",
        col("key").alias("message_key"),
        "user_id",
        "order_id",
        col("comment").alias("sensitive_comment"),
        joined_terms().alias("sensitive_words"),
        unix_millis("processed_at").alias("detected_time"),
        "ds",
        "ts",
    )


def publish_records(
    moderated: DataFrame,
    warehouse: Warehouse,
    batch: Batch,
    topics: Mapping[str, str] = OUTPUT_TOPICS,
) -> None:
    """Publish annotated comments, alerts and errors to their respective `topics`."""
    topic = create_map(*(lit(text) for route in topics.items() for text in route))[
        col("kind")
    ]
    warehouse.publish(
        build_moderation_records(moderated).select(topic.alias("topic"), "payload"),
        batch,
    )


def log_records(moderated: DataFrame, warehouse: Warehouse, batch: Batch) -> None:
    """Append the decision for each message to the moderation log table."""
    _append_to_table(
        warehouse,
        MODERATION_LOG,
        build_moderation_records(moderated).drop("payload"),
        batch,
    )


def print_records(
    moderated: DataFrame,
    warehouse: Warehouse,
    batch: Batch,
    transcript: str | None = None,
) -> None:
    """Print each record as a single untruncated line of JSON.

    Lines are fetched one rebalanced partition at a time and printed to stdout. If `transcript` names
    an archive, the executors write them to that archive instead.
    """
    line = normalize_json_line(col("payload")).alias("raw_line")
    lines = build_moderation_records(moderated).select(line)
    if transcript is not None:
        warehouse.archive(transcript).add(lines, f"{batch.writer}-{batch.number}")
        return
    for row in lines.hint("rebalance").toLocalIterator():
        print(row.raw_line)


def blacklist_users(moderated: DataFrame, warehouse: Warehouse, batch: Batch) -> None:
    """Append blocked messages to the blacklist, quarantining those whose IDs are null or too long."""
    warehouse.append_accepted(BLACKLIST, blacklist_entries(moderated), batch, PRESORTED)


def blacklist_reviews(moderated: DataFrame, warehouse: Warehouse, batch: Batch) -> None:
    """Append to the review blacklist. The message key identifies the author, so IDs may be empty."""
    entries = blacklist_entries(moderated).fillna("", ["user_id", "order_id"])
    warehouse.append_accepted(REVIEW_BLACKLIST, entries, batch, PRESORTED)


def store_annotated(moderated: DataFrame, warehouse: Warehouse, batch: Batch) -> None:
    """Append annotated comments to a table, with their JSON keys and verdicts as columns."""
    clock = col("processed_at")
    verdict_columns = {**verdict(clock), "sensitive_words": joined_terms()}
    json_keys = array_distinct(json_object_keys("record"))
    records = moderated.filter(col("error").isNull()).withColumn(
        "record", annotated_json(clock)
    )
    output_df = records.select(
        "msg_id",
        "record",
        join_with_commas(sort_array(json_keys)).alias("field_names"),
        *(value.alias(name) for name, value in verdict_columns.items()),
    )
    _append_to_table(warehouse, "annotated_comments", output_df, batch)


def store_alerts(moderated: DataFrame, warehouse: Warehouse, batch: Batch) -> None:
    """Append one row per blocked message to the alerts table."""
    alerts = moderated.filter(any_hit()).select(
        "msg_id", *alert_fields(col("processed_at"))
    )
    output_df = alerts.withColumn(
        "sensitive_words", join_with_commas("sensitive_words")
    )
    _append_to_table(warehouse, "alerts", output_df, batch)


STANDARD_OUTPUTS = (publish_records, log_records, blacklist_users)


def start_moderation(
    source: Broker,
    word_lists: WordLists,
    warehouse: Warehouse,
    sinks: Sequence[OutputSink] = STANDARD_OUTPUTS,
    topic: str = COMMENT_TOPIC,
    field: str = COMMENT_FIELD,
    clock: Column | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Moderate a topic's comments from the earliest offset and write the results to all `sinks`.

    Each message is parsed and matched once, regardless of the number of sinks. `clock` is the
    processing time and defaults to the current timestamp.
    """
    matcher = word_lists.plain_matcher()

    def process_batch(messages: DataFrame, batch: Batch) -> None:
        moderated = materialize(moderate_messages(messages, matcher, field))
        write_tasks = [partial(sink, moderated, warehouse, batch) for sink in sinks]
        run_concurrently(warehouse.spark, *write_tasks)

    processed_at = current_timestamp() if clock is None else clock
    stream = source.stream(topic).withColumn("processed_at", processed_at)
    return start_foreach_batch(
        stream, process_batch, warehouse.checkpoint(f"moderation-{topic}"), every
    )


def start_dead_letters(
    source: Broker,
    warehouse: Warehouse,
    topic: str = COMMENT_TOPIC,
    every: str | None = None,
) -> StreamingQuery:
    """Write invalid messages unchanged to the dead-letter table for repair and replay."""
    invalid_messages = decode_comments(source.stream(topic)).filter(
        col("error").isNotNull()
    )
    return start_foreach_batch(
        invalid_messages.select("msg_id", "error", col("payload").alias("raw_data")),
        lambda batch_df, batch: warehouse.folder_table(DEAD_LETTERS).append(
            batch_df, batch
        ),
        warehouse.checkpoint(f"dead_letters-{topic}"),
        every,
    )


def annotate_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment with the verdict fields added, using arrival time as processing time."""
    return (
        _replay_moderation(spark, data_dir, store_annotated)
        .stored("annotated_comments")
        .read()
    )


def comment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per blocked comment, with a text preview and timestamped at arrival."""
    return _replay_moderation(spark, data_dir, store_alerts).stored("alerts").read()


def console_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the console sink's output in an archive and count its lines by kind and content."""
    warehouse = _replay_moderation(
        spark, data_dir, partial(print_records, transcript=CONSOLE_LOG)
    )
    is_comment = DOCUMENT["action_taken"].exists()
    is_alert = DOCUMENT["alert_type"].exists()
    kind = when(is_comment, "comment").when(is_alert, "alert").otherwise("error")
    content = (
        when(is_comment, empty_if_null(DOCUMENT[COMMENT_FIELD].string()))
        .when(is_alert, DOCUMENT["comment_preview"].string())
        .otherwise(DOCUMENT["raw_data"].string())
    )
    records = with_json(warehouse.archive(CONSOLE_LOG).read(), "raw_line")
    grouped = records.groupBy(kind.alias("kind"), content.alias("content"))
    return grouped.agg(count("*").alias("line_count"))


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comment messages that can't be moderated, each with its error."""
    warehouse = Warehouse.scratch(spark)
    await_queries(start_dead_letters(dataset_broker(spark, data_dir), warehouse))
    return warehouse.folder_table(DEAD_LETTERS).read().drop("processed_at")


def _replay_moderation(
    spark: SparkSession, data_dir: str, sink: OutputSink
) -> Warehouse:
    source = dataset_broker(spark, data_dir)
    word_lists = WordLists.from_dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    await_queries(
        start_moderation(source, word_lists, warehouse, [sink], clock=col("arrived_at"))
    )
    return warehouse


def _append_to_table(
    warehouse: Warehouse, table_name: str, df: DataFrame, batch: Batch
) -> None:
    warehouse.folder_table(TableSpec.like(table_name, df)).append(df, batch)
