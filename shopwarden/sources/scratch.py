"""Storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from shopwarden.sources.folders import Folder, observe_metrics, write_parquet

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class CountedRows(NamedTuple):
    rows: DataFrame
    size: int


def shared_folder(spark: SparkSession) -> Folder:
    """Return the `spark.checkpoint.dir` folder and ensure that a checkpoint directory is set.

    The setting is optional only in local mode.
    """
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if path is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        path = (
            Folder(spark, f"file://{tempfile.gettempdir()}")
            .temporary("shopwarden")
            .path
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def get_shared_folder(spark: SparkSession, purpose: str) -> Folder:
    """Return a new shared temporary folder scoped to the application's lifetime."""
    return shared_folder(spark).temporary(purpose)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared folder so that executor loss can't change the result."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Run `materialize` and collect metrics in the same pass. Metric `rows` is always the count."""
    observed_df, observation = observe_metrics(rows, **metrics)
    return materialize(observed_df), observation.get


def scratch_table(rows: DataFrame) -> CountedRows:
    """Materialize `rows` as Parquet and return the result with its row count.

    Slower to write than `materialize`, but gives Spark accurate size statistics, so it can
    broadcast a small result.
    """
    spark = rows.sparkSession
    path = f"{get_shared_folder(spark, 'table').path}/rows"
    count = write_parquet(rows, path)["rows"]
    return CountedRows(spark.read.schema(rows.schema).parquet(path), count)


@contextmanager
def temporary_table(
    rows: DataFrame, reader: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Yield a scratch Parquet table that is deleted on exit, for use in long-running streams.

    The table is read with the `reader` session, which defaults to the session of `rows`.
    """
    spark = reader or rows.sparkSession
    with shared_folder(spark).draft("table-") as staging:
        rows.write.parquet(staging.path)
        yield spark.read.schema(rows.schema).parquet(staging.path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
