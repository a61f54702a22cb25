"""Intermediate tables for corpus jobs, stored in a directory shared by all executors.

Each table acts as a checkpoint: losing an executor never recomputes earlier steps. Upstream shuffle
files are cleaned up after the write, so a job only needs enough disk for its largest step.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from shopwarden.sources.folders import observe_metrics
from shopwarden.sources.scratch import CountedRows, get_shared_folder, shared_folder

RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_BROADCAST_ROWS = 1_000_000


def stored(rows: DataFrame, compression: str | None = None) -> CountedRows:
    """Write rows to a table that persists for the lifetime of the application."""
    return _write(
        rows, f"{get_shared_folder(rows.sparkSession, 'corpus').path}/rows", compression
    )


@contextmanager
def work_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], CountedRows]]:
    """Yield a writer like `stored` whose tables are deleted when the context exits."""
    table_ids = count()
    with shared_folder(spark).draft("work-") as temp_dir:
        yield lambda rows: _write(rows, f"{temp_dir.path}/{next(table_ids)}")


def broadcast_if_small(table: CountedRows) -> DataFrame:
    """Add a broadcast hint if the table has at most `MAX_BROADCAST_ROWS`. Assumes narrow rows."""
    return broadcast(table.rows) if table.size <= MAX_BROADCAST_ROWS else table.rows


def _write(rows: DataFrame, path: str, compression: str | None = None) -> CountedRows:
    spark = rows.sparkSession
    observed_df, observation = observe_metrics(rows)
    previous_setting = spark.conf.get(RELEASE_SHUFFLES)
    spark.conf.set(RELEASE_SHUFFLES, "true")
    try:
        observed_df.write.parquet(path, compression=compression)
    finally:
        spark.conf.set(RELEASE_SHUFFLES, previous_setting)
    return CountedRows(
        spark.read.schema(rows.schema).parquet(path), observation.get["rows"]
    )
