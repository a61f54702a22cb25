"""Relational sources and JDBC-backed tables."""

import hashlib
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from shopwarden.functions.text import to_lower_camel_case, quoted
from shopwarden.operators.ordering import Order
from shopwarden.session import configure
from shopwarden.sources.scratch import materialize_with_metrics
from shopwarden.sources.specs import TableSpec
from shopwarden.sources.tables import Batch, Table

_JDBC_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"
_BATCH_COMMIT_LOG = TableSpec(
    "written_batches", {"writer": "bigint", "number": "bigint"}
)
_MAX_STAGING_ATTEMPTS = 3


class RelationalSource(ABC):
    """Base class for data sources that can be queried with SQL."""

    @abstractmethod
    def query(self, sql: str, split_by: str | None = None) -> DataFrame:
        """Run a query. `split_by` names a numeric or datetime column to partition the read by."""

    def query_as(
        self,
        sql: str,
        schema: StructType | str,
        camel_case: bool = False,
        split_by: str | None = None,
    ) -> DataFrame:
        """Run a query and cast the result to `schema`.

        Columns map to fields by name or alias, converted from snake_case to lowerCamelCase first
        if `camel_case` is set. Extra columns are dropped and missing fields are null.
        """
        df = self.query(sql, split_by)
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        columns = {
            to_lower_camel_case(c) if camel_case else c: F.col(quoted(c))
            for c in df.columns
        }
        return df.select(
            [
                columns.get(f.name, lit(None)).cast(f.dataType).alias(f.name)
                for f in fields
            ]
        )


class SparkTables(RelationalSource):
    """A SQL source over Spark catalog tables and DataFrames referenced as `{name}` in queries."""

    def __init__(self, spark: SparkSession, **frames: DataFrame):
        self.spark = configure(spark)
        self.frames = frames

    def query(self, sql: str, split_by: str | None = None) -> DataFrame:
        """Run a Spark SQL query. `split_by` is ignored because Spark partitions the read itself."""
        return self.spark.sql(sql, **self.frames)


class Database(RelationalSource):
    """A database that every executor can reach over JDBC.

    `options` are Spark's JDBC options, such as `user` and `password`. `connections` limits how
    many tasks connect concurrently. Set `assigns_ids` if the database generates identity values.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        connections: int = 16,
        assigns_ids: bool = False,
    ):
        self.spark = configure(spark)
        self.assigns_ids = assigns_ids
        self.options = {
            "url": url,
            "numPartitions": str(connections),
            "fetchsize": "10000",
            "batchsize": "1000",
            **(options or {}),
        }
        self._login = dict(options or {})
        self._catalog = f"database_{uuid.uuid4().hex}"
        spark.conf.set(f"spark.sql.catalog.{self._catalog}", _JDBC_CATALOG)
        for name, value in self.options.items():
            spark.conf.set(f"spark.sql.catalog.{self._catalog}.{name}", value)

    def query(self, sql: str, split_by: str | None = None) -> DataFrame:
        if split_by is None:
            return self._load(sql)
        column = self.quote(split_by)
        bounds_sql = (
            f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM ({sql}) bounded"
        )
        low, high = (
            self._load(bounds_sql).selectExpr("string(low)", "string(high)").first()
        )
        if low is None:
            return self._load(sql)
        return self._load(
            sql, partitionColumn=split_by, lowerBound=low, upperBound=high
        )

    def table(self, spec: TableSpec) -> "DatabaseTable":
        """Return the table for `spec`, creating it or adding missing columns as needed."""
        return DatabaseTable(self, spec).ensure(spec)

    def spark_name(self, table_name: str) -> str:
        """Return the catalog-qualified table name for use in Spark SQL."""
        return f"{self._catalog}.{quoted(table_name)}"

    def quote(self, identifier: str) -> str:
        """Quote and escape an identifier for the database's SQL dialect."""
        quote_char = self._quote_mark
        return quote_char + identifier.replace(quote_char, quote_char * 2) + quote_char

    def execute(self, *statements: str) -> None:
        """Run statements in the database as one transaction."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except Exception:
                connection.rollback()
                raise

    def _load(self, sql: str, **options: str) -> DataFrame:
        reader = self.spark.read.format("jdbc").options(**self.options, **options)
        return reader.option("dbtable", f"({sql}) source").load()

    @cached_property
    def _quote_mark(self) -> str:
        with self._connect() as connection:
            return connection.getMetaData().getIdentifierQuoteString()

    @contextmanager
    def _connect(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._login.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(
            self.options["url"], properties
        )
        try:
            yield connection
        finally:
            connection.close()


class DatabaseTable(Table):
    """A JDBC-backed table with atomic writes.

    Spark commits JDBC writes per task, so a failed or retried task could leave a partial write or
    duplicate rows. Tasks therefore write to a staging table. Once its row count is validated,
    a single transaction copies the rows to the target and records the batch in the commit log.
    """

    def __init__(self, database: Database, spec: TableSpec):
        self.database = database
        self.spec = spec

    def ensure(self, spec: TableSpec) -> "DatabaseTable":
        spark = self.database.spark
        name = self.database.spark_name(spec.name)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({spec.ddl})")
        existing_fields = dict(spark.table(name).dtypes)
        missing = {
            col: field
            for col, field in spec.fields.items()
            if col not in existing_fields
        }
        if missing:
            spark.sql(
                f"ALTER TABLE {name} ADD COLUMNS ({replace(spec, fields=missing).ddl})"
            )
        self.spec = spec.with_fields(existing_fields)
        return self

    def read(self) -> DataFrame:
        return self._select()

    def rows_after(self, last_id: int) -> DataFrame:
        """Read rows after `last_id`, partitioned on their ID range rather than the full table's."""
        return self._select(
            f"WHERE {self.database.quote(self.spec.identity)} > {last_id:d}"
        )

    def holds(self, batch: Batch | None) -> bool:
        if batch is None:
            return False
        commits = (
            self.database.table(_BATCH_COMMIT_LOG)
            .read()
            .filter(F.col("writer") == self._ledger_key(batch))
        )
        return batch.repeats(commits.agg(F.max("number")).first()[0])

    def last_id(self) -> int:
        quote = self.database.quote
        sql = f"SELECT MAX({quote(self.spec.identity)}) AS last_id FROM {quote(self.spec.name)}"
        return self.database.query(sql).first()[0] or 0

    def append(
        self, df: DataFrame, batch: Batch | None = None, id_order: Order = ()
    ) -> int:
        if self.holds(batch):
            return 0
        if self._needs_ids(df) and not self.database.assigns_ids:
            df = self._with_ids(df, id_order, self.last_id())
        return self._write(df, batch)

    def overwrite(self, df: DataFrame, batch: Batch | None = None) -> int:
        if self.holds(batch):
            return 0
        return self._write(
            df, batch, f"DELETE FROM {self.database.quote(self.spec.name)}"
        )

    def update(self, changes: DataFrame, key: str) -> int:
        quote = self.database.quote
        target = self.database.quote(self.spec.name)
        with self._staged(changes) as (staging, row_count):
            match_clause = (
                f"FROM {staging} WHERE {staging}.{quote(key)} = {target}.{quote(key)}"
            )
            assignments = ", ".join(
                f"{quote(name)} = (SELECT {quote(name)} {match_clause})"
                for name in changes.columns
                if name != key
            )
            self.database.execute(
                f"UPDATE {target} SET {assignments} WHERE EXISTS (SELECT 1 {match_clause})"
            )
        return row_count

    def _select(self, where_clause: str = "") -> DataFrame:
        sql = f"SELECT * FROM {self.database.quote(self.spec.name)} {where_clause}"
        return self.database.query_as(sql, self.spec.ddl, split_by=self.spec.identity)

    def _write(self, df: DataFrame, batch: Batch | None, *pre_statements: str) -> int:
        quote = self.database.quote
        conformed = self.spec.conform(df)
        if self._needs_ids(df):
            conformed = conformed.drop(self.spec.identity)
        columns = ", ".join(map(quote, conformed.columns))
        with self._staged(conformed) as (staging, row_count):
            sql = f"INSERT INTO {quote(self.spec.name)} ({columns}) SELECT {columns} FROM {staging}"
            self.database.execute(*pre_statements, sql, *self._ledger_entry(batch))
        return row_count

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[tuple[str, int]]:
        """Write to a temporary staging table and yield its quoted name and validated row count."""
        database = self.database
        df, metrics = materialize_with_metrics(df)
        for _ in range(_MAX_STAGING_ATTEMPTS):
            name = f"staging_{uuid.uuid4().hex[:16]}"
            try:
                df.writeTo(database.spark_name(name)).create()
                count_df = database.query(
                    f"SELECT COUNT(*) AS staged FROM {database.quote(name)}"
                )
                if count_df.first()[0] == metrics["rows"]:
                    yield database.quote(name), metrics["rows"]
                    return
            finally:
                database.spark.sql(f"DROP TABLE IF EXISTS {database.spark_name(name)}")
        raise RuntimeError(
            f"retried tasks kept repeating rows on the way to {self.spec.name}"
        )

    def _ledger_entry(self, batch: Batch | None) -> list[str]:
        if batch is None:
            return []
        commit_log = self.database.quote(_BATCH_COMMIT_LOG.name)
        key = self._ledger_key(batch)
        return [
            f"DELETE FROM {commit_log} WHERE {self.database.quote('writer')} = {key}",
            f"INSERT INTO {commit_log} VALUES ({key}, {batch.number})",
        ]

    def _ledger_key(self, batch: Batch) -> int:
        digest = hashlib.sha256(f"{self.spec.name}/{batch.writer}".encode()).digest()
        return int.from_bytes(digest[:7])
