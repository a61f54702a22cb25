"""Tests for recursive text file reads and line archives. Invalid bytes are synthetic."""

import bz2
import gzip
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id

from shopwarden.plans.archives import compact_archive
from shopwarden.sources import line_archives
from shopwarden.sources.file_trees import read_tree
from tests.support import assert_same_rows

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"


@pytest.mark.parametrize("range_bytes", [7, 1 << 20])
def test_each_line_is_read_once_regardless_of_split_boundaries(
    spark, tmp_path, range_bytes
):
    lines = [f"{BOM}first", "", "", "好😀\r", "123456", "1234567", "x" * 30, "", "last"]
    content = "\n".join(lines).encode()
    files = {
        "a": content,
        "b": content + b"\n",
        "c": gzip.compress(content),
        "d": bz2.compress(content),
    }
    for name, data in (files | {"empty": b"", "broken": b"\xff\n"}).items():
        (tmp_path / name).write_bytes(data)
    actual_df, file_count = read_tree(spark, str(tmp_path), range_bytes=range_bytes)
    assert file_count == 6
    expected = [(name, line) for name in files for line in lines]
    assert_same_rows(actual_df, [*expected, ("broken", "\N{REPLACEMENT CHARACTER}")])


def test_output_files_are_split_by_day_and_size_not_by_task(
    spark, warehouse, as_if_large
):
    rng, limit = random.Random(1), 50_000
    rows = [("large", "好" * 2000)] * 150 + [
        ("large", "x" * rng.randrange(9000)) for _ in range(150)
    ]
    rows += [(str(n % 5), "short") for n in range(200)] + [("marked", f"{BOM}line")] * 2
    archive = warehouse.archive("lines")
    for _ in range(2):
        archive.add(
            spark.createDataFrame(rows, ["day", "raw_line"]).repartition(16),
            "one",
            limit,
        )

    assert_same_rows(archive.read().drop("file"), rows)
    for partition_dir in Path(archive.folder.path).glob("day=*"):
        file_contents = [file.read_bytes() for file in partition_dir.glob("*.txt")]
        assert all(data[:-1].rfind(b"\n") < limit for data in file_contents)
        assert len(file_contents) <= 1 + 1.3 * sum(map(len, file_contents)) / limit


@pytest.mark.parametrize(
    "day",
    [None, "id % 2", "id % 300", "if(id % 2 = 0, null, id % 100)"],
    ids=["no days", "large days", "many small days", "half without a day"],
)
def test_partition_size_is_bounded_near_max_file_size(spark, monkeypatch, day):
    limit, count = 100_000, 40_000
    monkeypatch.setattr(line_archives, "MAX_FILE_BYTES", limit)
    day_cols = {"day": expr(day).cast("string")} if day else {}
    df = spark.range(count, numPartitions=3).withColumns(
        {"raw_line": lit("x" * 99), **day_cols}
    )

    assigned_df = line_archives._assign_files(df, list(day_cols), limit)

    totals = assigned_df.groupBy(spark_partition_id()).agg(
        F.sum(line_archives.line_size_bytes())
    )
    partition_sizes = [size for _, size in totals.collect()]
    assert sum(partition_sizes) == 100 * count
    assert max(partition_sizes) < 1.2 * limit


def test_compaction_merges_files_preserves_source_and_validates_counts(
    spark, warehouse
):
    source = warehouse.archive("old")
    target = warehouse.archive("new")
    for label in "abc":
        source.add(
            spark.createDataFrame([("1", label), ("2", "")], ["day", "raw_line"]), label
        )
    Path(source.folder.path, "day=1/_unfinished.txt").write_text("half a li")
    before = {
        path: path.read_bytes() for path in Path(source.folder.path).rglob("*.txt")
    }

    assert compact_archive(source, target) == compact_archive(source, target) == 6

    assert_same_rows(target.read().drop("file"), source.read().drop("file"))
    assert target.read().select("file").distinct().count() == 2
    assert before == {
        path: path.read_bytes() for path in Path(source.folder.path).rglob("*.txt")
    }
    Path(target.folder.path, "day=2/stray.txt").write_text("one more")
    with pytest.raises(RuntimeError, match="other line counts on 2"):
        compact_archive(source, target)
    with pytest.raises(ValueError, match="apart from the old"):
        compact_archive(source, source)
