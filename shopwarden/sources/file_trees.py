"""Read raw lines from every file in a directory tree.

Spark's text reader skips names that start with `_` or `.`, infers compression from the extension
and strips a leading BOM (U+FEFF). To avoid this, tasks read byte ranges through Arrow's file
systems instead, which support local and mounted directories, HDFS, S3, GCS and Azure.
"""

import io
import math
import posixpath
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from shopwarden.session import configure
from shopwarden.sources.folders import Folder

RANGE_BYTES = 128 << 20
_READ_BYTES = 4 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_FILE_OPEN_COST_BYTES = 64 << 10
# Magic bytes that identify each compression codec.
_MAGIC_NUMBERS = {
    "gzip": rb"\x1f\x8b\x08",
    "bz2": rb"BZh[1-9](1AY&SY|\x17rE8P\x90)",
    "zstd": rb"\x28\xb5\x2f\xfd",
    "lz4": rb"\x04\x22\x4d\x18",
}


class TreeLines(NamedTuple):
    """A directory tree's lines and file count. `lines` has `file` (relative) and `raw_line`."""

    lines: DataFrame
    files: int


def resolve_arrow_filesystem(folder: Folder) -> tuple[fs.FileSystem, str]:
    """Return a serializable Arrow file system and the folder's path within it."""
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", folder.uri, re.S
    ).groups("")
    filesystem, bucket = fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}://{authority}/"
    )
    return filesystem, bucket.rstrip("/") + path


def read_tree(
    spark: SparkSession, path: str, hidden: bool = True, range_bytes: int = RANGE_BYTES
) -> TreeLines:
    """Read lines from a file or directory tree, detecting compression from magic bytes.

    Lines are split on LF only, and a trailing LF is optional. Invalid UTF-8 is replaced with
    U+FFFD. If `hidden` is false, files and directories starting with `_` or `.` are skipped.
    """
    filesystem, root = resolve_arrow_filesystem(Folder(configure(spark), path))
    root, sizes = _list_file_sizes(filesystem, root)
    if not hidden:
        sizes = {
            name: size
            for name, size in sizes.items()
            if not re.search("(^|/)[_.]", name)
        }

    def read_blocks(name: str, start: int) -> Iterator[bytes]:
        """Yield the lines that start in one byte range of a file, in blocks of a few megabytes."""
        with filesystem.open_input_file(f"{root}/{name}") as file:
            header = file.read(10)
            codec = next(
                (c for c, magic in _MAGIC_NUMBERS.items() if re.match(magic, header)),
                None,
            )
            if codec and start:
                return
            file.seek(max(start - 1, 0))
            stream = io.BufferedReader(
                pa.CompressedInputStream(file, codec) if codec else file
            )
            end = math.inf if codec else start + range_bytes
            position = start - 1 + len(stream.readline()) if start else 0
            while position < end and (
                block := stream.read(min(_READ_BYTES, end - position))
            ):
                block += b"" if block.endswith(b"\n") else stream.readline()
                position += len(block)
                yield block.removesuffix(b"\n")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(
                batch["file"].to_pylist(), batch["start"].to_pylist()
            ):
                for block in read_blocks(name, start):
                    lines = pc.split_pattern(pa.array([block]), b"\n").values
                    yield pa.record_batch(
                        {"file": pa.repeat(name, len(lines)), "line": lines}
                    )

    lines = _plan_byte_ranges(spark, sizes, range_bytes).mapInArrow(
        read_partition, "file string, line binary"
    )
    raw_line = make_valid_utf8(col("line").cast("string")).alias("raw_line")
    return TreeLines(lines.select("file", raw_line), len(sizes))


def _plan_byte_ranges(
    spark: SparkSession, sizes: dict[str, int], range_bytes: int
) -> DataFrame:
    """Return the `file` and `start` of each byte range, in partitions balanced by read cost."""
    ranges = [
        (name, start)
        for name, size in sizes.items()
        for start in range(0, size, range_bytes)
    ]
    costs = [
        min(sizes[name] - start, range_bytes) + _FILE_OPEN_COST_BYTES
        for name, start in ranges
    ]
    bytes_per_core = sum(costs) // spark.sparkContext.defaultParallelism
    bytes_per_task = min(range_bytes, max(bytes_per_core, _READ_BYTES))
    tasks, task_ids = np.unique(
        np.cumsum([0, *costs])[:-1] // bytes_per_task, return_inverse=True
    )
    columns = {
        "file": [name for name, _ in ranges],
        "start": [start for _, start in ranges],
        "task": task_ids,
    }
    ranges_df = spark.createDataFrame(
        pa.table(columns), "file string, start bigint, task int"
    )
    return ranges_df.repartitionById(max(len(tasks), 1), "task")


def _list_file_sizes(
    filesystem: fs.FileSystem, path: str
) -> tuple[str, dict[str, int]]:
    """Return the root directory and file sizes by relative path, excluding Hadoop checksums."""
    root_info = filesystem.get_file_info(path)
    if root_info.is_file:
        return posixpath.dirname(path), {root_info.base_name: root_info.size}
    file_infos = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
    sizes = {
        info.path[len(path) :].lstrip("/"): info.size
        for info in file_infos
        if info.is_file
    }
    checksum_files = {
        posixpath.join(folder, f".{name}.crc")
        for folder, name in map(posixpath.split, sizes)
    }
    return path, {name: sizes[name] for name in sorted(sizes.keys() - checksum_files)}
