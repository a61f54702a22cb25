"""Persistent tables with atomic, retryable writes."""

import json
import logging
from abc import ABC, abstractmethod
from collections.abc import Collection
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from shopwarden.functions.text import quoted
from shopwarden.operators.ordering import Order, with_row_numbers
from shopwarden.sources.folders import Folder, write_parquet
from shopwarden.sources.scratch import scratch_table
from shopwarden.sources.specs import Field, TableSpec

Days = Collection[date | None]
# A table's parts are its partition folders: `write=<id>`, or `write=<id>/day=<date>` if daily.
_WRITE_PARTITION_COLUMN = "write"
_ADOPTED_PARTITION = f"{_WRITE_PARTITION_COLUMN}=adopted"
_NULL_DAY_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_VERSION_FILE = "{:012d}.json"

logger = logging.getLogger(__name__)


class Batch(NamedTuple):
    """Idempotency key for a write. Batch numbers increase monotonically per writer."""

    writer: str
    number: int

    def repeats(self, last_number: int | None) -> bool:
        """Return whether this is a retry of the writer's last batch.

        Raises `ValueError` for a lower number: only the last number is stored, so there is no way
        to tell whether an earlier batch was committed.
        """
        if last_number is not None and self.number < last_number:
            raise ValueError(
                f"{self.writer} is at batch {last_number}, past {self.number}"
            )
        return self.number == last_number


class TableNotFoundError(LookupError):
    """Raised when a table is used before it has been created."""


class Table(ABC):
    """Common interface for file-backed and database tables.

    Writing a `batch` that is already committed is a no-op and returns 0.
    """

    spec: TableSpec

    @abstractmethod
    def ensure(self, spec: TableSpec) -> "Table":
        """Create the table if needed, or add missing columns, which are null in existing rows."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all rows."""

    def rows_after(self, last_id: int) -> DataFrame:
        """Read the rows whose identity column is greater than `last_id`."""
        return self.read().filter(col(self.spec.identity) > last_id)

    @abstractmethod
    def holds(self, batch: Batch | None) -> bool:
        """Return whether the batch has been committed."""

    @abstractmethod
    def last_id(self) -> int:
        """Return the maximum value of the identity column, or 0 if the table is empty."""

    @abstractmethod
    def append(
        self, df: DataFrame, batch: Batch | None = None, id_order: Order = ()
    ) -> int:
        """Append `df` and return its row count.

        Missing columns get their defaults, and IDs are assigned in `id_order`.
        """

    @abstractmethod
    def overwrite(self, df: DataFrame, batch: Batch | None = None) -> int:
        """Replace all rows and return the new row count. `df` may be derived from this table."""

    @abstractmethod
    def update(self, updates: DataFrame, key: str) -> int:
        """Apply `updates` to the rows matching on its unique `key` and return the update count."""

    def _needs_ids(self, df: DataFrame) -> bool:
        return self.spec.identity is not None and self.spec.identity not in df.columns

    def _with_ids(self, df: DataFrame, order: Order, last_id: int) -> DataFrame:
        self.spec.check_columns(df)
        return with_row_numbers(df, self.spec.identity, order, start=last_id + 1)


@dataclass(frozen=True)
class _Version:
    """A snapshot of a folder table. `parts` lists its Parquet partition folders."""

    number: int
    spec: TableSpec
    parts: list[str] = field(default_factory=list)
    adopted: str | None = None
    batches: dict[str, int] = field(default_factory=dict)
    last_id: int | None = None

    @classmethod
    def parse(cls, text: str) -> "_Version":
        manifest = json.loads(text)
        fields = {
            name: Field(**value) for name, value in manifest["spec"]["fields"].items()
        }
        return cls(
            **{**manifest, "spec": TableSpec(**{**manifest["spec"], "fields": fields})}
        )


class FolderTable(Table):
    """A table stored as Parquet folders and tracked by a small versioned manifest.

    Each write goes to a new folder and then publishes the next manifest, so it is atomic for
    readers. Committed files are never modified or deleted. An instance stays pinned to the
    version it last saw, and its next write fails if another writer has committed since.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self._data = folder / "data"
        self._versions = folder / "versions"
        self.refresh()

    def refresh(self) -> "FolderTable":
        """Load the latest table version."""
        count = self._versions.next_number(_VERSION_FILE)
        latest_file = _VERSION_FILE.format(count - 1)
        self._known = (
            _Version.parse(self._versions.read_text(latest_file)) if count else None
        )
        return self

    @property
    def spec(self) -> TableSpec:
        return self._version.spec

    @property
    def part_count(self) -> int:
        """The number of partition folders that a full read scans."""
        return len(self._version.parts)

    def is_blank(self) -> bool:
        """Return whether the table is known to be empty from its metadata alone."""
        return self.part_count == 0

    def ensure(self, spec: TableSpec) -> "FolderTable":
        if self._known is None:
            self._publish(_Version(0, spec, last_id=0))
        elif not spec.fields.keys() <= self.spec.fields.keys():
            self._commit(spec=self.spec.with_fields(spec.fields))
        return self

    def adopt(self, spec: TableSpec, path: str) -> "FolderTable":
        """Create the table by registering an existing Parquet dataset in place."""
        if spec.daily:
            raise ValueError("a daily table can't adopt a dataset")
        self._publish(
            _Version(
                0,
                spec,
                [_ADOPTED_PARTITION],
                adopted=Folder(self.folder.spark, path).uri,
            )
        )
        return self

    def read(self, days: Days | None = None) -> DataFrame:
        """Read the table, optionally pruning a daily table to the partitions in `days`."""
        parts = [
            part
            for part in self._version.parts
            if days is None or _parse_partition_day(part) in days
        ]
        return self._read_parts(parts).drop(_WRITE_PARTITION_COLUMN)

    def holds(self, batch: Batch | None) -> bool:
        return batch is not None and batch.repeats(
            self._version.batches.get(batch.writer)
        )

    def last_id(self) -> int:
        if self._version.last_id is not None:
            return self._version.last_id
        return self.read().agg(F.max(self.spec.identity)).first()[0] or 0

    def append(
        self, df: DataFrame, batch: Batch | None = None, id_order: Order = ()
    ) -> int:
        if self.holds(batch):
            return 0
        if not self._needs_ids(df):
            parts, count = self._write(df)
            last_id = None
        else:
            last_id = self.last_id()
            parts, count = self._write(self._with_ids(df, id_order, last_id))
            last_id += count
        if count or batch:
            self._swap_parts([], parts, batch, last_id=last_id)
        return count

    def overwrite(self, df: DataFrame, batch: Batch | None = None) -> int:
        if self.holds(batch):
            return 0
        parts, count = self._write(df)
        self._swap_parts(self._version.parts, parts, batch, last_id=None)
        return count

    def update(self, updates: DataFrame, key: str) -> int:
        """Apply `updates`, rewriting only the write partitions that contain a matching row."""
        self.spec.check_columns(updates)
        updates, count = scratch_table(updates)
        if not count:
            return 0
        parts = self._version.parts
        if len(parts) > 1:
            matches = (
                self._read_parts(parts)
                .join(updates, key)
                .select(_WRITE_PARTITION_COLUMN)
                .distinct()
                .collect()
            )
            affected_writes = {
                f"{_WRITE_PARTITION_COLUMN}={write_id}" for (write_id,) in matches
            }
            parts = [
                part
                for part in parts
                if _parse_write_partition(part) in affected_writes
            ]
        columns = [name for name in updates.columns if name != key]
        new = col("_new")
        new_values_df = updates.select(key, struct(*columns).alias("_new"))
        values = {
            name: when(new.isNull(), col(name)).otherwise(new[name]) for name in columns
        }
        updated_df = (
            self._read_parts(parts).join(new_values_df, key, "left").withColumns(values)
        )
        self._swap_parts(
            parts, self._write(updated_df.drop("_new", _WRITE_PARTITION_COLUMN))[0]
        )
        return count

    def replace_days(self, df: DataFrame) -> int:
        """Overwrite only the partitions of a daily table whose days appear in `df`."""
        parts, count = self._write(df)
        days = {_parse_partition_day(part) for part in parts}
        self._swap_parts(
            [
                part
                for part in self._version.parts
                if _parse_partition_day(part) in days
            ],
            parts,
        )
        return count

    def compact(self) -> None:
        """Compact the small files left by repeated appends into a few large ones."""
        self.overwrite(self.read().hint("rebalance"))

    def unused_paths(self) -> list[str]:
        """List the folders not referenced by this version, including any in-progress writes."""
        all_parts = {
            part for write in self._data.names("*") for part in self._parts_of(write)
        }
        return [
            f"{self._data.path}/{p}"
            for p in sorted(all_parts - set(self._version.parts))
        ]

    @property
    def _version(self) -> _Version:
        if self._known is None:
            raise TableNotFoundError(f"there is no table at {self.folder.path}")
        return self._known

    def _read_parts(self, parts: list[str]) -> DataFrame:
        spark, spec = self.folder.spark, self.spec
        paths = [
            f"{self._data.path}/{part}" for part in parts if part != _ADOPTED_PARTITION
        ]
        if paths:
            reader = spark.read.schema(f"{spec.ddl}, {_WRITE_PARTITION_COLUMN} string")
            df = reader.option("basePath", self._data.path).parquet(*paths)
        else:
            df = spec.with_fields({_WRITE_PARTITION_COLUMN: "string"}).conform(
                spark.range(0).select()
            )
        if _ADOPTED_PARTITION in parts:
            external_df = spark.read.schema(spec.ddl).parquet(self._version.adopted)
            df = df.unionByName(
                external_df.withColumn(_WRITE_PARTITION_COLUMN, lit("adopted"))
            )
        return df.select(*map(quoted, spec.fields), _WRITE_PARTITION_COLUMN)

    def _write(self, df: DataFrame) -> tuple[list[str], int]:
        df = self.spec.conform(df)
        with self._data.draft(f"{_WRITE_PARTITION_COLUMN}=") as staging:
            if self.spec.daily:
                # Rebalance to write one file per small day and split large days across tasks.
                count = write_parquet(df.hint("rebalance", "day"), staging.path, "day")[
                    "rows"
                ]
            else:
                count = write_parquet(df, staging.path)["rows"]
            staging.keep = count > 0
        logger.info("wrote %d rows for %s", count, self.spec.name)
        return self._parts_of(staging.name) if count else [], count

    def _parts_of(self, write_dir: str) -> list[str]:
        if not self.spec.daily:
            return [write_dir]
        return [
            f"{write_dir}/{day_dir}"
            for day_dir in self._data.names(f"{write_dir}/day=*")
        ]

    def _swap_parts(
        self,
        removed: list[str],
        added: list[str],
        batch: Batch | None = None,
        **changes,
    ) -> None:
        current = self._version
        self._commit(
            parts=sorted(set(current.parts) - set(removed)) + added,
            batches=(
                {**current.batches, batch.writer: batch.number}
                if batch
                else current.batches
            ),
            **changes,
        )

    def _commit(self, **changes) -> None:
        self._publish(
            replace(self._version, number=self._version.number + 1, **changes)
        )

    def _publish(self, version: _Version) -> None:
        filename = _VERSION_FILE.format(version.number)
        self._versions.publish_text(filename, json.dumps(asdict(version)))
        self._known = version


def collect_distinct_days(df: DataFrame) -> set[date | None]:
    """Collect the distinct `day` values. The result is bounded by date range, not row count."""
    return {row.day for row in df.select("day").distinct().collect()}


def _parse_write_partition(part: str) -> str:
    return part.partition("/")[0]


def _parse_partition_day(part: str) -> date | None:
    value = part.rpartition("day=")[2]
    return None if value == _NULL_DAY_PARTITION else date.fromisoformat(value)
