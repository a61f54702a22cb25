"""Compaction and size statistics for archives of daily text files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, sha2, unhex

from shopwarden.running import reported
from shopwarden.sources.line_archives import (
    MAX_FILE_BYTES,
    LineArchive,
    line_size_bytes,
)


@reported
def compact_archive(
    old: LineArchive, new: LineArchive, max_file_bytes: int = MAX_FILE_BYTES
) -> int:
    """Compact `old` into `new`, filling files up to `max_file_bytes`, and return the line count.

    The old archive is not modified. Raises `RuntimeError` if the line counts differ for any day.
    An interrupted run is safe to retry.
    """
    folder_uris = sorted(f"{archive.folder.uri}/" for archive in (old, new))
    if folder_uris[1].startswith(folder_uris[0]):
        raise ValueError("the new archive needs a folder apart from the old one")

    lines = old.read()
    source_counts = _count_lines_per_day(lines)
    new.add(
        lines.drop("day") if set(source_counts) == {None} else lines,
        "compacted",
        max_file_bytes,
    )
    target_counts = _count_lines_per_day(new.read())
    if source_counts != target_counts:
        mismatched_days = sorted(
            {str(day) for day, _ in source_counts.items() ^ target_counts.items()}
        )
        raise RuntimeError(
            f"{new.folder.path} has other line counts on {', '.join(mismatched_days)}"
        )
    return sum(target_counts.values())


def archive_sizes(archive: LineArchive) -> DataFrame:
    """Return daily counts of lines, distinct lines, bytes and files, and the largest file size."""
    lines = archive.read()
    file_stats = lines.groupBy("day", "file").agg(
        count("*").alias("n"), F.sum(line_size_bytes()).alias("size")
    )
    daily_stats = file_stats.groupBy("day").agg(
        F.sum("n").alias("line_count"),
        F.sum("size").alias("total_bytes"),
        count("*").alias("file_count"),
        F.max("size").alias("largest_file_bytes"),
    )
    distinct_line_count = count_distinct(unhex(sha2("raw_line", 256))).alias(
        "distinct_lines"
    )
    daily_distinct_counts = lines.groupBy(col("day").alias("same_day")).agg(
        distinct_line_count
    )
    joined_df = daily_stats.join(
        daily_distinct_counts, col("day").eqNullSafe(col("same_day"))
    )
    return joined_df.select(
        "day", "line_count", "distinct_lines", *daily_stats.columns[2:]
    )


def _count_lines_per_day(lines: DataFrame) -> dict[str | None, int]:
    return dict(lines.groupBy("day").count().collect())
