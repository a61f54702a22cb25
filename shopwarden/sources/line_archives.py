"""Text line archives with size-limited files, optionally partitioned by day."""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    xxhash64,
)

from shopwarden.functions.numbers import integer_divide
from shopwarden.sources.file_trees import read_tree
from shopwarden.sources.folders import Folder

MAX_FILE_BYTES = 128 << 20


def line_size_bytes() -> Column:
    """Return the size of `raw_line` in bytes, including the trailing newline."""
    return octet_length("raw_line").cast("bigint") + 1


class LineArchive:
    """A folder of committed UTF-8 files. In-progress files are staged under `_`-prefixed paths."""

    def __init__(self, folder: Folder):
        self.folder = folder.create()

    def read(self) -> DataFrame:
        """Read the archived lines as `day` (null if unpartitioned), `file` and `raw_line`."""
        lines = read_tree(self.folder.spark, self.folder.path, hidden=False).lines
        day = nullif(regexp_extract("file", "^day=([^/]+)/", 1), lit(""))
        return lines.select(day.alias("day"), "file", "raw_line")

    def add(
        self, lines: DataFrame, label: str, max_file_bytes: int = MAX_FILE_BYTES
    ) -> None:
        """Write each `raw_line`, partitioned by `day` if present. Idempotent per `label`.

        A file exceeds `max_file_bytes` by at most its last line. All files are staged before any
        is moved into place, so a retry only moves the remaining ones.
        """
        pending = self.folder / "_pending"
        days = [name for name in lines.columns if name == "day"]
        if not pending.exists(label):
            with pending.draft("_") as staging:
                assigned_df = _assign_files(lines, days, max_file_bytes)
                assigned_df.write.partitionBy(*days, "file").text(staging.path)
                pending.rename(staging.name, label)
        for path in (pending / label).paths("day=*/" * len(days) + "file=*/*.txt"):
            *day_dirs, file_dir, _ = path.split("/")
            (self.folder / "".join(day_dirs)).create()
            target = "/".join(
                [*day_dirs, f"{label}-{file_dir.removeprefix('file=')}.txt"]
            )
            self.folder.rename(f"_pending/{label}/{path}", target)


def _assign_files(lines: DataFrame, days: list[str], max_file_bytes: int) -> DataFrame:
    """Assign each line to an output `file`.

    Each task has to sort its lines, so it is limited to one large file or a few small ones.
    """
    task_bytes = min(4 * max_file_bytes, max(max_file_bytes, MAX_FILE_BYTES))
    window = Window.partitionBy(*days, "task").orderBy("task")
    running_bytes = F.sum(line_size_bytes()).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _partition_by_size(lines.select(*days, "raw_line"), days, task_bytes)
        .withColumn("before", running_bytes - line_size_bytes())
        .withColumn(
            "file",
            concat_ws("-", "task", integer_divide(col("before"), max_file_bytes)),
        )
        .sortWithinPartitions(*days, "file", "before")
        .select(*days, "file", "raw_line")
    )


def _partition_by_size(lines: DataFrame, days: list[str], task_bytes: int) -> DataFrame:
    """Repartition lines into partitions of up to roughly `task_bytes`, identified by `task`.

    Large days get dedicated partitions, and small days are packed together while they fit. `task`
    is used directly as the partition ID, because hash collisions would merge several tasks.
    """
    spark = lines.sparkSession
    day = col("day").cast("string") if days else lit("")
    # Safe to collect: there is only one row per calendar day.
    bytes_by_day = dict(lines.groupBy(day).agg(F.sum(line_size_bytes())).collect())
    bytes_per_core = sum(bytes_by_day.values()) // spark.sparkContext.defaultParallelism
    allocations, total_tasks, free_bytes = [], 0, 0
    for day_key, day_bytes in bytes_by_day.items():
        tasks = math.ceil(day_bytes / task_bytes)
        if day_bytes > free_bytes:
            total_tasks = total_tasks + tasks
            free_bytes = min(bytes_per_core, task_bytes)
        free_bytes -= day_bytes
        allocations.append(
            {"same_day": day_key, "first": total_tasks - tasks, "tasks": tasks}
        )

    first_task = lit(0)
    tasks = lit(total_tasks or 1)
    if len(allocations) > 1:
        schema = "same_day string, first int, tasks int"
        lookup_df = broadcast(
            spark.createDataFrame(pa.Table.from_pylist(allocations), schema)
        )
        lines = lines.join(lookup_df, day.eqNullSafe(col("same_day")), "left")
        first_task = coalesce("first", first_task)
        tasks = coalesce("tasks", tasks)
    # Hash the row position so that duplicate lines are also spread across partitions.
    task = (first_task + pmod(xxhash64(monotonically_increasing_id()), tasks)).cast(
        "int"
    )
    return lines.select(*days, "raw_line", task.alias("task")).repartitionById(
        total_tasks or 1, "task"
    )
