"""Test helpers for comparing results and loading job inputs."""

import math
import os
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Prevent Spark from coalescing small inputs into one partition or broadcasting them.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def sample_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def read_records(data_dir: str, dataset: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{dataset}.parquet").to_pylist()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def to_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Return a multiset of row tuples with UTC timestamps and floats rounded to ~10 digits."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(_normalize_value(row) for row in rows)


def assert_same_rows(actual: DataFrame | pa.Table, expected) -> None:
    if isinstance(expected, DataFrame | pa.Table):
        assert actual.schema.names == expected.schema.names
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    missing = list(expected_rows - actual_rows)
    unexpected = list(actual_rows - expected_rows)
    assert not missing and not unexpected, (
        f"{len(missing)} missing, such as {str(missing[:2]):.900}; "
        f"{len(unexpected)} unexpected, such as {str(unexpected[:2]):.900}"
    )


def executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        df.collect()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for the Spark stages run in the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, scala_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stages += map(scala_sc.statusStore().lastStageAttempt, sorted(stage_ids))


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, float):
        mantissa, exponent = math.frexp(value)
        return math.ldexp(math.floor(mantissa * 2**32 + 0.5), exponent - 32)
    if isinstance(value, dict):
        return _normalize_value(tuple(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value
