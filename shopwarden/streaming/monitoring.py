"""Streams that monitor the comment topic for repeat offenders and spikes in abuse."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    to_date,
    try_divide,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from shopwarden.functions.numbers import zero_if_null
from shopwarden.operators.comments import (
    COMMENT_TOPIC,
    filter_flagged_user_comments,
    moderate_comments,
)
from shopwarden.operators.lexicons import WordLists
from shopwarden.operators.matching import any_hit
from shopwarden.operators.ordering import as_of_join, running_sum
from shopwarden.sources.specs import TableSpec
from shopwarden.sources.tables import Batch, collect_distinct_days
from shopwarden.sources.topics import Broker, dataset_broker, payload_digest
from shopwarden.sources.warehouse import Warehouse
from shopwarden.streaming.runner import await_queries, start_foreach_batch
from shopwarden.streaming.state import (
    ChangelogTable,
    increment_counts,
    start_deduplication,
    include_adjacent_days,
)

STRIKE_LIFETIME = timedelta(days=1)
_STRIKE_FIELDS = {"msg_id": "bigint", "user_id": "string", "arrived_at": "timestamp"}
STRIKES = ChangelogTable(
    TableSpec(
        "strikes", {**_STRIKE_FIELDS, "digest": "binary", "day": "date"}, daily=True
    ),
    ["digest"],
)
ESCALATIONS = ChangelogTable(
    TableSpec(
        "escalations",
        {**_STRIKE_FIELDS, "strikes": "bigint", "day": "date"},
        daily=True,
    ),
    ["msg_id"],
)
COMMENT_WINDOWS = TableSpec(
    "comment_windows",
    {
        "window_start": "timestamp",
        "comments": "bigint",
        "blocked": "bigint",
        "errors": "bigint",
    },
)


def with_recent_strikes(strikes: DataFrame) -> DataFrame:
    """Add `strikes`, the user's count of unexpired strikes as of each strike's arrival time."""
    arrived_at = col("arrived_at")
    deltas = array(
        struct(arrived_at.alias("arrived_at"), lit(1).alias("change")),
        struct(
            (arrived_at + STRIKE_LIFETIME).alias("arrived_at"), lit(-1).alias("change")
        ),
    )
    timeline = strikes.select("user_id", inline(deltas))
    return as_of_join(
        strikes, timeline, "user_id", "arrived_at", strikes=running_sum(col("change"))
    )


def start_escalations(
    source: Broker,
    word_lists: WordLists,
    warehouse: Warehouse,
    min_strikes: int = 3,
    every: str | None = None,
) -> StreamingQuery:
    """Escalate each blocked comment that brings its user to at least `min_strikes` within a day.

    Redelivered payloads are deduplicated. A late strike updates the counts of subsequent strikes.
    """

    def process_batch(new_strikes: DataFrame, batch: Batch) -> None:
        STRIKES.keep_firsts(warehouse, new_strikes, batch)
        # A new or superseded strike affects its user's counts on the same day and the next.
        changed_days = new_strikes.select(
            explode(coalesce("rival_days", array("day"))).alias("day")
        )
        users = new_strikes.select("user_id")
        days = include_adjacent_days(collect_distinct_days(changed_days), 1)
        strike_history = STRIKES.held(warehouse, users, include_adjacent_days(days, -1))
        strike_counts = with_recent_strikes(strike_history.drop("digest", "revision"))
        escalations = strike_counts.filter(
            col("day").isin(list(days)) & (col("strikes") >= min_strikes)
        )
        ESCALATIONS.revise(
            warehouse, ESCALATIONS.held(warehouse, users, days), escalations, batch
        )

    flagged = filter_flagged_user_comments(
        moderate_comments(source.stream(COMMENT_TOPIC), word_lists.plain_matcher())
    )
    strikes = flagged.select(
        *_STRIKE_FIELDS, payload_digest(), to_date("arrived_at").alias("day")
    )
    checkpoint = warehouse.checkpoint("escalations")
    return start_deduplication(
        strikes, ["digest"], process_batch, checkpoint, every, ["arrived_at", "msg_id"]
    )


def start_comment_rates(
    source: Broker,
    word_lists: WordLists,
    warehouse: Warehouse,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
    every: str | None = None,
) -> StreamingQuery:
    """Count comments, blocked comments and invalid messages in sliding windows of arrival time."""
    matcher = word_lists.plain_matcher()

    def process_batch(messages: DataFrame, batch: Batch) -> None:
        counts = (
            moderate_comments(messages, matcher)
            .select("arrived_at", "error", any_hit().alias("is_blocked"))
            .groupBy(
                window("arrived_at", window_duration, slide_duration)["start"].alias(
                    "window_start"
                )
            )
            .agg(
                count_if(col("error").isNull()).alias("comments"),
                count_if("is_blocked").alias("blocked"),
                count("error").alias("errors"),
            )
        )
        increment_counts(
            warehouse.folder_table(COMMENT_WINDOWS), counts, ["window_start"], batch
        )

    checkpoint = warehouse.checkpoint("comment_rates")
    return start_foreach_batch(
        source.stream(COMMENT_TOPIC), process_batch, checkpoint, every
    )


def repeat_offender_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repeat-offender escalations for the comment topic."""
    source = dataset_broker(spark, data_dir)
    word_lists = WordLists.from_dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    await_queries(start_escalations(source, word_lists, warehouse))
    return ESCALATIONS.read(warehouse).drop("day")


def sensitive_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of blocked comments and the error count per one-hour sliding window."""
    source = dataset_broker(spark, data_dir)
    word_lists = WordLists.from_dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    await_queries(start_comment_rates(source, word_lists, warehouse))
    blocked_share = zero_if_null(try_divide("blocked", "comments"))
    return (
        warehouse.folder_table(COMMENT_WINDOWS)
        .read()
        .withColumn("blocked_share", blocked_share)
    )
