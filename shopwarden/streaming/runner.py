"""Helpers for running checkpointed streaming queries that can be stopped and resumed.

Every `start_*` function takes `every`, a trigger interval such as `"30 seconds"`. Without it, the
query processes all available data and stops. Either way, a restart resumes from the checkpoint.
"""

import time
import uuid
from collections.abc import Callable, Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shopwarden.sources.tables import Batch


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, Batch], object],
    checkpoint: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `process_batch` on each micro-batch. The last batch may be replayed after a failure.

    Pass the `Batch` to every write to make replays idempotent. Its writer is the query ID stored
    in the checkpoint, so a query with a new checkpoint isn't mistaken for a replay.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, Batch(query_id, batch_id))

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(on_batch)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def with_settings(stream: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return the stream in an isolated session, so that `settings` don't affect other queries."""
    shared_session = stream.sparkSession
    isolated_session = shared_session.newSession()
    defaults = isolated_session.conf.getAll
    for name, value in {**shared_session.conf.getAll, **settings}.items():
        if defaults.get(name) != value:
            # Application-wide configs can't be set per session and don't need to be copied.
            with suppress(AnalysisException):
                isolated_session.conf.set(name, value)
    view = f"stream_{uuid.uuid4().hex}"
    stream.createGlobalTempView(view)
    try:
        return isolated_session.readStream.table(
            f"{shared_session.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        shared_session.catalog.dropGlobalTempView(view)


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = queries
        # Poll in Python rather than blocking in the JVM, so Ctrl-C stops the queries gracefully.
        while running := [
            query for query in running if not query.awaitTermination(0.001)
        ]:
            time.sleep(0.05)
    finally:
        for query in queries:
            if query.isActive:
                query.stop()
