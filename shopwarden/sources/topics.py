"""Message topics backed by Kafka or by a folder.

Both brokers return rows in `MESSAGE_SCHEMA`, where a message without a value has a null payload.
Both publish rows with `topic`, `payload` and an optional `key` column.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    sha2,
    shiftleft,
    unhex,
    when,
)

from shopwarden.functions.numbers import zero_if_null
from shopwarden.session import configure
from shopwarden.sources.datasets import dataset_path, stream_parquet
from shopwarden.sources.folders import Folder, observe_metrics, write_parquet
from shopwarden.sources.tables import Batch

MESSAGE_SCHEMA = (
    "msg_id bigint, topic string, arrived_at timestamp, key string, payload string"
)
# A message's position within its topic: Kafka partition and offset, or file name and row index.
POSITION_FIELDS = {"topic_part": "string", "part_position": "bigint"}


class Broker(ABC):
    """Common interface for message brokers. Passing no topics selects all of them.

    Brokers with the same `address` share the same topics. Jobs publish through
    `Warehouse.publish`, which quarantines messages larger than `max_message_bytes`.
    """

    address: str
    max_message_bytes: int | None

    @abstractmethod
    def stream(
        self, *topics: str, since: datetime | None = None, places: bool = False
    ) -> DataFrame:
        """Stream messages, starting from the earliest or from arrival time `since`.

        If `places` is true, include the `POSITION_FIELDS` columns.
        """

    @abstractmethod
    def read(self, *topics: str) -> DataFrame:
        """Read the currently available messages as a batch."""

    @abstractmethod
    def publish(self, messages: DataFrame, batch: Batch | None = None) -> int:
        """Publish messages as UTF-8 and return the number sent."""

    def holds(self, batch: Batch | None) -> bool:
        """Return whether the batch is known to have been delivered."""
        return False

    def refusal(self, messages: DataFrame) -> Column:
        """Return each message's rejection reason, or null if it can be published."""
        columns = [name for name in ("key", "payload") if name in messages.columns]
        size_bytes = sum(zero_if_null(octet_length(name)) for name in columns)
        return when(size_bytes > lit(self.max_message_bytes), "too_large")


class FolderBroker(Broker):
    """A Parquet-backed broker, used for dumps of another broker or to pass messages between jobs.

    Each publish is committed atomically by renaming its folder, and is idempotent per `batch`.
    This requires a single publisher at a time and a file system with atomic renames.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_message_bytes: int | None = None
    ):
        self.folder = Folder(configure(spark), path)
        self.address = self.folder.uri
        self.max_message_bytes = max_message_bytes

    def stream(
        self, *topics: str, since: datetime | None = None, places: bool = False
    ) -> DataFrame:
        messages = stream_parquet(self.folder.spark, self.folder.path, MESSAGE_SCHEMA)
        if places:
            messages = messages.select(
                "*", *_place("_metadata.file_name", "_metadata.row_index")
            )
        if since is not None:
            messages = messages.filter(col("arrived_at") >= since)
        return _filter_by_topics(messages, topics)

    def read(self, *topics: str) -> DataFrame:
        reader = self.folder.spark.read.schema(MESSAGE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return _filter_by_topics(reader.parquet(self.folder.path), topics)

    def holds(self, batch: Batch | None) -> bool:
        return batch is not None and bool(
            self.folder.names(f"[0-9]*@{_format_batch_label(batch)}")
        )

    def publish(self, messages: DataFrame, batch: Batch | None = None) -> int:
        """Publish messages, preserving any existing `msg_id` and `arrived_at` columns."""
        if self.holds(batch):
            return 0
        label = _format_batch_label(batch) if batch else None
        latest_dir = self.folder.last_name("[0-9]*@*")
        next_id = int(latest_dir.partition("@")[0]) + 1 if latest_dir else 1
        defaults = {
            "msg_id": monotonically_increasing_id() + next_id,
            "arrived_at": current_timestamp(),
        }
        df = messages.withColumns(
            {n: c for n, c in defaults.items() if n not in messages.columns}
        )
        # Readers ignore paths that start with an underscore.
        with self.folder.draft("_") as staging:
            metrics = write_parquet(df, staging.path, last_id=F.max("msg_id"))
            last_id = max(metrics["last_id"] or 0, next_id - 1)
            self.folder.rename(staging.name, f"{last_id:019d}@{label or staging.name}")
        return metrics["rows"]


class KafkaBroker(Broker):
    """A Kafka-backed broker. Requires spark-sql-kafka; retrying a batch may send duplicates."""

    # `msg_id` packs the offset into the high bits and the partition into this many low bits.
    PARTITION_BITS = 16

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        options: Mapping[str, str] | None = None,
        max_message_bytes: int = 1_000_000,
    ):
        self.spark = configure(spark)
        self.options = {"kafka.bootstrap.servers": servers, **(options or {})}
        self.address = ",".join(sorted(servers.split(",")))
        self.max_message_bytes = max_message_bytes

    def source_options(
        self, *topics: str, since: datetime | None = None
    ) -> dict[str, str]:
        subscription = (
            {"subscribe": ",".join(topics)} if topics else {"subscribePattern": ".*"}
        )
        if since is None:
            start_options = {"startingOffsets": "earliest"}
        else:
            start_options = {
                "startingTimestamp": str(int(since.timestamp() * 1000)),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        return {**subscription, **start_options, **self.options}

    def stream(
        self, *topics: str, since: datetime | None = None, places: bool = False
    ) -> DataFrame:
        options = self.source_options(*topics, since=since)
        return self.decode(
            self.spark.readStream.format("kafka").options(**options).load(), places
        )

    def read(self, *topics: str) -> DataFrame:
        options = self.source_options(*topics)
        return self.decode(self.spark.read.format("kafka").options(**options).load())

    def publish(self, messages: DataFrame, batch: Batch | None = None) -> int:
        records, observation = observe_metrics(self.encode(messages))
        options = {"kafka.acks": "all", **self.options}
        records.write.format("kafka").options(**options).mode("append").save()
        return observation.get["rows"]

    @classmethod
    def decode(cls, records: DataFrame, places: bool = False) -> DataFrame:
        """Convert Kafka records to messages. Invalid UTF-8 bytes become replacement characters."""
        return records.select(
            (shiftleft("offset", cls.PARTITION_BITS) + col("partition")).alias(
                "msg_id"
            ),
            "topic",
            col("timestamp").alias("arrived_at"),
            col("key").cast("string"),
            make_valid_utf8(col("value").cast("string")).alias("payload"),
            *(_place("partition", "offset") if places else []),
        )

    @staticmethod
    def encode(messages: DataFrame) -> DataFrame:
        """Convert messages to Kafka records."""
        key = col("key") if "key" in messages.columns else lit(None)
        return messages.select(
            "topic",
            key.cast("binary").alias("key"),
            col("payload").cast("binary").alias("value"),
        )


def dataset_broker(spark: SparkSession, data_dir: str) -> FolderBroker:
    """Return a broker backed by the `topic_messages` dataset."""
    return FolderBroker(spark, dataset_path(data_dir, "topic_messages"))


def drop_null_payloads(messages: DataFrame) -> DataFrame:
    """Drop messages with a null payload."""
    return messages.filter(col("payload").isNotNull())


def payload_digest() -> Column:
    """Return the payload's SHA-256 hash as `digest`, a compact key for detecting redeliveries."""
    return unhex(sha2("payload", 256)).alias("digest")


def _format_batch_label(batch: Batch) -> str:
    return f"{batch.writer}.{batch.number}"


def _place(partition_col: str, offset_col: str) -> list[Column]:
    mappings = zip((partition_col, offset_col), POSITION_FIELDS.items())
    return [col(source).cast(dtype).alias(name) for source, (name, dtype) in mappings]


def _filter_by_topics(messages: DataFrame, topics: tuple[str, ...]) -> DataFrame:
    return messages.filter(col("topic").isin(*topics)) if topics else messages
