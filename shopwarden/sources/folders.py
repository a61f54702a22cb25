"""Directory operations on any Hadoop-compatible file system."""

import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count


@dataclass
class StagedWrite:
    name: str
    path: str
    keep: bool = False


class Folder:
    """A path on HDFS, an object store or the local disk, for listings and small control files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._at().getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, independent of the working directory."""
        return self._files.makeQualified(self._at()).toString()

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def create(self) -> "Folder":
        self._files.mkdirs(self._at())
        return self

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, or None if nothing matches."""
        matches = self._glob(pattern)
        return matches[len(matches) - 1].getPath().getName() if len(matches) else None

    def paths(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern spanning subdirectories."""
        depth = pattern.count("/") + 1
        full_paths = (status.getPath().toString() for status in self._glob(pattern))
        return ["/".join(path.split("/")[-depth:]) for path in full_paths]

    def next_number(self, template: str) -> int:
        """Find the next sequence number for `template` without listing the directory.

        Assumes existing entries are numbered consecutively from 0.
        """
        upper_bound = 1
        while self.exists(template.format(upper_bound - 1)):
            upper_bound *= 2
        candidates = range(upper_bound - 1)
        return bisect_left(
            candidates,
            True,
            upper_bound // 2,
            key=lambda n: not self.exists(template.format(n)),
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new text file atomically. Raises `FileExistsError` if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, src: str, dst: str) -> None:
        """Rename an entry. Raises `FileExistsError` if the destination already exists."""
        if self.exists(dst):
            raise FileExistsError(f"{self.path}/{dst} already exists")
        if not self._files.rename(self._at(src), self._at(dst)):
            raise OSError(f"could not rename {src} to {dst} in {self.path}")

    @contextmanager
    def draft(self, prefix: str) -> Iterator[StagedWrite]:
        """Yield a unique staging location, deleted on exit unless it is renamed or `keep` is set."""
        name = prefix + uuid.uuid4().hex
        staged_write = StagedWrite(name, f"{self.path}/{name}")
        try:
            yield staged_write
        finally:
            if not staged_write.keep:
                self._files.delete(self._at(name), True)

    def temporary(self, prefix: str) -> "Folder":
        """Create a temporary subdirectory that is deleted when the application exits."""
        folder = (self / f"{prefix}-{uuid.uuid4().hex}").create()
        self._files.deleteOnExit(folder._at())
        return folder

    def _at(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    def _glob(self, pattern: str):
        return self._files.globStatus(self._at(pattern)) or []


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects `metrics` and a `rows` count during the next action."""
    observation = Observation()
    aggregates = [
        expr.alias(name) for name, expr in {"rows": count("*"), **metrics}.items()
    ]
    return rows.observe(observation, *aggregates), observation


def write_parquet(
    rows: DataFrame, path: str, partition_by: str | None = None, **metrics: Column
) -> dict:
    """Write Parquet to a new path and return the observed metrics, including a `rows` count."""
    observed_df, observation = observe_metrics(rows, **metrics)
    observed_df.write.parquet(path, partitionBy=partition_by)
    return observation.get
