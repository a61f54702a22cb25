"""Incrementally publish new table rows by polling, for sources without change data capture."""

import itertools
import json
import logging
import time
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_format, lit, regexp_replace
from pyspark.sql.types import BooleanType, StructField, TimestampType

from shopwarden.functions.payloads import to_json_object
from shopwarden.functions.text import quoted
from shopwarden.operators.lexicons import WordLists
from shopwarden.sources.datasets import read_dataset
from shopwarden.sources.folders import Folder
from shopwarden.sources.tables import Batch
from shopwarden.sources.warehouse import Warehouse
from shopwarden.streaming.moderation import (
    REVIEW_BLACKLIST,
    blacklist_reviews,
    start_moderation,
)
from shopwarden.streaming.runner import await_queries

ORDER_TOPIC = "enriched_orders"
POLL_INTERVAL_SECONDS = 3.0
_PROGRESS_FILE = "{:012d}.json"

logger = logging.getLogger(__name__)


def rows_to_messages(rows: DataFrame, topic: str, id_column: str = "id") -> DataFrame:
    """Convert each row to a JSON message keyed by id. All other values become strings or null."""
    columns = [
        id_column if f.name == id_column else _cast_to_string(f).alias(f.name)
        for f in rows.schema
    ]
    return rows.select(
        lit(topic).alias("topic"),
        col(id_column).cast("string").alias("key"),
        to_json_object(*columns).alias("payload"),
    )


class TableSync:
    """Publishes rows with an id above a checkpointed cursor. Updates to older rows are not captured.

    `rows_after` returns the table's current rows above a given id, like `Table.rows_after`.
    Each task publishes its partition in id order. A poll checkpoints its target id, publishes, and
    only then advances the cursor. After a failure, the next poll retries the same id range, so the
    broker can deduplicate a batch it has already received.
    """

    def __init__(
        self,
        rows_after: Callable[[int], DataFrame],
        warehouse: Warehouse,
        topic: str = ORDER_TOPIC,
        id_column: str = "id",
    ):
        self.rows_after = rows_after
        self.warehouse = warehouse
        self.topic = topic
        self.id_column = id_column
        self._folder = Folder(warehouse.spark, warehouse.checkpoint(f"sync-{topic}"))
        self._saves = self._folder.next_number(_PROGRESS_FILE)
        # If the checkpoint is lost, a new writer id keeps batches from being treated as duplicates.
        self._progress = {"writer": uuid.uuid4().hex, "cursor": 0, "goal": 0}
        if self._saves:
            self._progress = json.loads(
                self._folder.read_text(_PROGRESS_FILE.format(self._saves - 1))
            )

    @property
    def cursor(self) -> int:
        """The last successfully published id."""
        return self._progress["cursor"]

    def poll(self) -> int:
        """Publish new rows and return the number sent."""
        id_col = col(self.id_column)
        new_rows = self.rows_after(self.cursor).filter(id_col > self.cursor)
        target_id = self._progress["goal"]
        if target_id <= self.cursor:
            target_id = new_rows.agg(F.max(id_col)).first()[0]
            if target_id is None:
                return 0
            self._save(goal=target_id)
        pending_rows = new_rows.filter(id_col <= target_id).sortWithinPartitions(id_col)
        messages = rows_to_messages(pending_rows, self.topic, self.id_column)
        delivery = self.warehouse.publish(
            messages, Batch(self._progress["writer"], target_id)
        )
        self._save(cursor=target_id)
        return delivery.sent

    def run(
        self, polls: int | None = None, pause_seconds: float = POLL_INTERVAL_SECONDS
    ) -> int:
        """Poll `polls` times, or indefinitely if None, and return the number of rows published.

        A failed poll is logged and retried by the next one. Only a failure of the final poll raises.
        """
        total_sent = 0
        for poll_number in itertools.islice(itertools.count(1), polls):
            if poll_number > 1:
                time.sleep(pause_seconds)
            try:
                total_sent += self.poll()
            except Exception:
                if poll_number == polls:
                    raise
                logger.exception(
                    "polling for %s failed after id %d", self.topic, self.cursor
                )
        return total_sent

    def _save(self, **updates: int) -> None:
        progress = self._progress | updates
        self._folder.publish_text(
            _PROGRESS_FILE.format(self._saves), json.dumps(progress)
        )
        self._progress, self._saves = progress, self._saves + 1


def moderate_synced_reviews(
    orders_after: Callable[[int], DataFrame],
    word_lists: WordLists,
    warehouse: Warehouse,
    topic: str = ORDER_TOPIC,
    field: str = "ai_review",
) -> None:
    """Publish new enriched orders, then blacklist any abusive reviews they contain."""
    TableSync(orders_after, warehouse, topic).poll()
    await_queries(
        start_moderation(
            warehouse.broker, word_lists, warehouse, [blacklist_reviews], topic, field
        )
    )


def synced_review_moderation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the enriched history to its topic, moderate it, and return the review blacklist."""
    warehouse = Warehouse.scratch(spark)
    word_lists = WordLists.from_dataset(spark, data_dir)
    history = read_dataset(spark, data_dir, "enriched_history")
    moderate_synced_reviews(lambda _: history, word_lists, warehouse)
    blacklist = warehouse.table(REVIEW_BLACKLIST).read()
    return blacklist.select(
        col("message_key").cast("bigint").alias("id"),
        "user_id",
        "order_id",
        "sensitive_comment",
        "sensitive_words",
        "ds",
    )


def _cast_to_string(field: StructField) -> Column:
    column = col(quoted(field.name))
    if field.dataType == BooleanType():
        return column.cast("int").cast("string")
    if field.dataType == TimestampType():
        return regexp_replace(
            date_format(column, "yyyy-MM-dd HH:mm:ss.SSSSSS"), "0{1,5}$", ""
        )
    return column.cast("string")
