"""Storage for the tables, topics, exports and checkpoints that jobs use."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from shopwarden.operators.ordering import Order
from shopwarden.running import reported
from shopwarden.session import configure
from shopwarden.sources.databases import Database
from shopwarden.sources.folders import Folder, observe_metrics
from shopwarden.sources.line_archives import LineArchive
from shopwarden.sources.scratch import get_shared_folder
from shopwarden.sources.specs import WRITE_TIME, TableSpec
from shopwarden.sources.tables import Batch, FolderTable, Table
from shopwarden.sources.text_files import CsvBackup
from shopwarden.sources.topics import Broker, FolderBroker

# Name prefix of the rejects table for messages that the broker can't accept.
UNSENT_MESSAGES = "messages"


class AppendReport(NamedTuple):
    inserted: int
    skipped: int


class DeliveryReport(NamedTuple):
    total: int
    sent: int
    failed: int


class Warehouse:
    """A shared folder with an optional database for business tables and an optional broker."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        database: Database | None = None,
        broker: Broker | None = None,
    ):
        self.spark = configure(spark)
        self.folder = Folder(spark, path)
        self.database = database
        self._broker = broker

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse scoped to the application's lifetime."""
        return cls(spark, get_shared_folder(spark, "warehouse").path)

    @property
    def broker(self) -> Broker:
        """The broker that jobs publish to."""
        return self._broker or FolderBroker(
            self.spark, (self.folder / "topics").create().path
        )

    def table(self, spec: TableSpec) -> Table:
        """Return the table, created or migrated to `spec`, in the database if one is configured."""
        return self.database.table(spec) if self.database else self.folder_table(spec)

    def folder_table(self, spec: TableSpec) -> FolderTable:
        """Return the table, created or migrated to `spec`, always in the warehouse folder."""
        return self.stored(spec.name).ensure(spec)

    def stored(self, name: str) -> FolderTable:
        """Return a handle to a folder table. Using it fails unless the table has been created."""
        return FolderTable(self.folder / f"tables/{name}")

    def adopt(self, spec: TableSpec, path: str) -> "Warehouse":
        """Register an existing Parquet dataset as a table without copying or modifying it."""
        self.stored(spec.name).adopt(spec, path)
        return self

    def backup(self, name: str) -> CsvBackup:
        return CsvBackup(self.folder / f"backups/{name}")

    def archive(self, name: str) -> LineArchive:
        return LineArchive(self.folder / f"archives/{name}")

    def checkpoint(self, job: str) -> str:
        return f"{self.folder.path}/checkpoints/{job}"

    def set_aside(self, name: str, df: DataFrame, batch: Batch | None = None) -> int:
        """Quarantine rejected rows in the `<name>_rejects` table and return their count."""
        spec = TableSpec.like(f"{name}_rejects", df).with_fields(
            {"rejected_at": WRITE_TIME}
        )
        return self.folder_table(spec).append(df, batch)

    def rejects(self, name: str) -> DataFrame:
        """Read the quarantined rows from the `<name>_rejects` table."""
        return self.stored(f"{name}_rejects").read()

    @reported
    def publish(
        self, messages: DataFrame, batch: Batch | None = None
    ) -> DeliveryReport:
        """Publish the messages that the broker accepts and quarantine the rest with a `reason`.

        The counts cover the whole batch, even if a previous attempt completed part of it.
        """
        broker = self.broker
        failed_count = count("reason")
        checked_df = messages.withColumn("reason", broker.refusal(messages))
        if broker.holds(batch):
            counts = checked_df.agg(
                count("*").alias("rows"), failed_count.alias("failed")
            ).first()
        else:
            observed_df, observation = observe_metrics(checked_df, failed=failed_count)
            broker.publish(observed_df.filter("reason is null").drop("reason"), batch)
            counts = observation.get
        if counts["failed"]:
            self.set_aside(
                UNSENT_MESSAGES, checked_df.filter("reason is not null"), batch
            )
        return DeliveryReport(
            counts["rows"], counts["rows"] - counts["failed"], counts["failed"]
        )

    @reported
    def append_accepted(
        self,
        spec: TableSpec,
        df: DataFrame,
        batch: Batch | None = None,
        id_order: Order = (),
    ) -> AppendReport:
        """Append valid rows and quarantine the rest with their `refused_column`.

        The append runs last so that the table is unchanged if any step fails.
        """
        violation = spec.refused_column(df)
        rejected_df = df.filter(violation.isNotNull()).withColumn(
            "refused_column", violation
        )
        skipped = self.set_aside(spec.name, rejected_df, batch)
        inserted = self.table(spec).append(
            df.filter(violation.isNull()), batch, id_order
        )
        return AppendReport(inserted, skipped)
