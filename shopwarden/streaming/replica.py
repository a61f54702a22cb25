"""Streaming replication from a topic published by `TableSync` into a typed table."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, from_json, max_by, min_by, struct
from pyspark.sql.streaming import StreamingQuery

from shopwarden.functions.text import quoted
from shopwarden.sources.scratch import temporary_table
from shopwarden.sources.specs import TableSpec
from shopwarden.sources.tables import Batch
from shopwarden.sources.topics import POSITION_FIELDS, Broker, drop_null_payloads
from shopwarden.sources.warehouse import Warehouse
from shopwarden.streaming.runner import start_foreach_batch
from shopwarden.streaming.state import ChangelogTable


def get_replica_table(spec: TableSpec) -> ChangelogTable:
    """Return a table's replica, which also stores the topic position of each key's first message."""
    replica_spec = replace(spec, name=f"{spec.name}_replica", identity=None)
    return ChangelogTable(replica_spec.with_fields(POSITION_FIELDS), [spec.identity])


def start_replica(
    source: Broker,
    topic: str,
    spec: TableSpec,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert into the replica by message key. A redelivered message is a no-op.

    Messages whose key is not a valid ID are quarantined.
    """
    replica = get_replica_table(spec)
    key_column = spec.identity
    value_columns = [name for name in spec.fields if name != key_column]
    parsed_payload = from_json(
        "payload", ", ".join(f"{quoted(name)} string" for name in value_columns)
    )
    typed_values = [
        col("texts")[name].try_cast(spec.fields[name].type).alias(name)
        for name in value_columns
    ]

    def process_batch(messages: DataFrame, batch: Batch) -> None:
        row_id = col("key").try_cast("bigint")
        invalid_messages = messages.filter(row_id.isNull()).select(
            "msg_id", "key", "payload"
        )
        warehouse.set_aside(replica.spec.name, invalid_messages, batch)
        latest = (
            messages.filter(row_id.isNotNull())
            .groupBy(row_id.alias(key_column))
            .agg(
                max_by("payload", "msg_id").alias("payload"),
                min_by(struct(*POSITION_FIELDS), "msg_id").alias("place"),
            )
            .withColumn("texts", parsed_payload)
        )
        with temporary_table(
            latest.select(key_column, *typed_values, "place")
        ) as updates:
            # IDs from one poll are clustered, so a range filter lets the scan skip most of the replica.
            in_key_range = col(key_column).between(
                *updates.agg(F.min(key_column), F.max(key_column)).first()
            )
            existing = replica.held(warehouse, updates.select(key_column)).filter(
                in_key_range
            )
            first_positions = existing.select(
                key_column, struct(*POSITION_FIELDS).alias("first_place")
            )
            upserts = (
                updates.join(first_positions, key_column, "left")
                .withColumn("place", coalesce("first_place", "place"))
                .select(key_column, *map(quoted, value_columns), "place.*")
            )
            replica.revise(warehouse, existing, upserts, batch)

    stream = drop_null_payloads(source.stream(topic, places=True))
    checkpoint = warehouse.checkpoint(f"{replica.spec.name}-{topic}")
    return start_foreach_batch(stream, process_batch, checkpoint, every)
