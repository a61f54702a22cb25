"""Test that, after a large initial batch, a new event shuffles and writes only rows for its key."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col, explode, lit, struct, to_json

from shopwarden.operators.lexicons import WordLists
from shopwarden.sources.datasets import read_dataset, stream_parquet
from shopwarden.streaming import logs, monitoring, visits
from shopwarden.streaming.runner import await_queries
from tests.awkward_shop import MIDNIGHT

HISTORY_SIZE = 5000
NUM_USERS = 1000
EVENT_SCHEMA = (
    "log_id string, user_id string, order_id string, log_type string, ts bigint"
)


def events(spark, start, end):
    event_id = col("id")
    return spark.range(start, end, numPartitions=2).select(
        event_id.cast("string").alias("log_id"),
        *(
            (event_id % NUM_USERS).cast("string").alias(name)
            for name in ("user_id", "order_id")
        ),
        lit("payment").alias("log_type"),
        (event_id + int(MIDNIGHT.timestamp())).alias("ts"),
    )


def count_shuffled_and_written_records(spark, query) -> int:
    """Return the total shuffle-write and output record count of a finished streaming query."""
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(query.runId)
    stages = map(
        store.lastStageAttempt,
        {s for job_id in job_ids for s in tracker.getJobInfo(job_id).stageIds},
    )
    return sum(stage.shuffleWriteRecords() + stage.outputRecords() for stage in stages)


@pytest.mark.parametrize(
    "job", ["cleaning", "metrics", "escalations", "sessions", "payments"]
)
def test_single_event_batch_shuffles_and_writes_few_records(
    spark, tmp_path, warehouse, awkward_shop, job
):
    events_dir = str(tmp_path / "events")
    # The word list contains a made-up term.
    word_lists = WordLists(
        lambda _: spark.createDataFrame([(1, "blorp")], ["line_id", "raw_line"])
    )
    ip_ranges = read_dataset(spark, awkward_shop, "ip_ranges")

    def start_query():
        stream = stream_parquet(spark, events_dir, EVENT_SCHEMA)
        orders = stream.select(
            "order_id", lit(int(MIDNIGHT.timestamp()) + HISTORY_SIZE).alias("ts")
        )
        return {
            "cleaning": lambda: logs.start_log_cleaning(warehouse.broker, warehouse),
            "metrics": lambda: logs.start_log_metrics(
                warehouse.broker, ip_ranges, warehouse
            ),
            "escalations": lambda: monitoring.start_escalations(
                warehouse.broker, word_lists, warehouse
            ),
            "sessions": lambda: visits.start_sessions(stream, warehouse),
            "payments": lambda: visits.start_payment_matching(
                orders, stream, warehouse
            ),
        }[job]()

    def measure_batch_cost(batch_df) -> int:
        batch_df.write.mode("append").parquet(events_dir)
        warehouse.publish(
            batch_df.select(
                explode(lit(["logs", "comments"])).alias("topic"),
                lit(MIDNIGHT + timedelta(hours=2)).alias("arrived_at"),
                to_json(struct("*", lit("blorp").alias("user_comment"))).alias(
                    "payload"
                ),
            )
        )
        query = start_query()
        await_queries(query)
        return count_shuffled_and_written_records(spark, query)

    assert measure_batch_cost(events(spark, 0, HISTORY_SIZE)) > HISTORY_SIZE
    assert 0 < measure_batch_cost(events(spark, HISTORY_SIZE, HISTORY_SIZE + 1)) < 150
