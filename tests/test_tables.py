"""Tests for file-backed and database tables."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriterV2
from pyspark.sql.functions import col, lit, raise_error, when

from shopwarden.sources.specs import UNSET_FLAG, Field, TableSpec
from shopwarden.sources.tables import Batch, TableNotFoundError
from tests.support import assert_same_rows

NOTES = TableSpec("notes", {"id": "bigint", "text": Field(width=3)}, identity="id")
DAILY = TableSpec("daily", {"day": "date", "n": "int"}, daily=True)
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


@pytest.fixture
def texts(spark):
    return lambda *values: spark.createDataFrame(list(zip(values)), "text string")


def test_ids_are_sequential_across_appends(store, texts):
    assert store.table(NOTES).append(texts("b", None, "a"), id_order=["text"]) == 3
    assert store.table(NOTES).append(texts()) == 0
    assert store.table(NOTES).append(texts("好😀")) == 1
    assert_same_rows(
        store.table(NOTES).read(), [(1, None), (2, "a"), (3, "b"), (4, "好😀")]
    )


def test_batch_append_is_idempotent_and_rejects_stale_batches(store, texts):
    batches = [
        Batch("one", 0),
        Batch("one", 0),
        Batch("two", 0),
        Batch("one", 5),
        Batch("one", 5),
    ]
    assert [store.table(NOTES).append(texts("a"), batch) for batch in batches] == [
        1,
        0,
        1,
        1,
        0,
    ]
    with pytest.raises(ValueError, match="at batch 5, past 4"):
        store.table(NOTES).append(texts("a"), Batch("one", 4))
    assert store.table(NOTES).read().count() == 3


def test_failed_write_leaves_no_partial_data(spark, store, texts, tmp_path):
    store.table(NOTES).append(texts("a"))
    files_before = set(tmp_path.rglob("*"))
    failing_col = when(col("id") < 99, "ok").otherwise(
        raise_error("the last task fails")
    )
    for write in (store.table(NOTES).append, store.table(NOTES).overwrite):
        with pytest.raises(Exception, match="the last task fails"):
            write(spark.range(10, 100, numPartitions=4).withColumn("text", failing_col))
    assert_same_rows(store.table(NOTES).read(), [(1, "a")])
    assert {path for path in tmp_path.rglob("*.parquet")} <= files_before


def test_schema_evolution_applies_defaults_only_to_new_rows(store, texts):
    store.table(NOTES).append(texts("old"))
    evolved_spec = NOTES.with_fields({"seen": UNSET_FLAG, "remark": "string"})
    store.table(evolved_spec)
    store.table(evolved_spec).append(texts("new"))
    assert_same_rows(
        store.table(NOTES).read(), [(1, "old", None, None), (2, "new", False, None)]
    )


def test_append_rejects_unknown_column(store, texts):
    with pytest.raises(ValueError, match="no column colour"):
        store.table(NOTES).append(texts("a").withColumn("colour", lit("red")))


def test_update_and_overwrite_can_read_from_target_table(store, texts):
    table = store.table(NOTES)
    table.append(texts("a", "b", "c"), id_order=["text"])
    updates_df = (
        table.read().filter("id > 1").withColumn("text", when(col("id") == 2, "B"))
    )
    assert table.update(updates_df, "id") == 2
    assert_same_rows(table.read(), [(1, "a"), (2, "B"), (3, None)])
    assert table.overwrite(table.read().filter("id < 3")) == 2
    assert_same_rows(store.table(NOTES).read(), [(1, "a"), (2, "B")])


def test_update_rewrites_only_affected_folders(spark, warehouse, texts, tmp_path):
    history_path = str(tmp_path / "history")
    spark.createDataFrame([(1, "a")], NOTES.ddl).write.parquet(history_path)
    table = warehouse.adopt(NOTES, history_path).table(NOTES)
    table.append(texts("b"))
    unaffected_files = set(table.read().inputFiles())
    table.append(texts("c"))

    table.update(spark.createDataFrame([(3, "C")], NOTES.ddl), "id")
    assert unaffected_files < set(table.read().inputFiles())

    table.update(spark.createDataFrame([(1, "A")], NOTES.ddl), "id")
    assert_same_rows(table.read(), [(1, "A"), (2, "b"), (3, "C")])
    assert_same_rows(spark.read.parquet(history_path), [(1, "a")])


def test_rejected_rows_are_quarantined_with_invalid_column_name(store, texts):
    assert store.append_accepted(NOTES, texts("😀😀😀", "abc ", None)) == (2, 1)
    assert_same_rows(store.rejects("notes").drop("rejected_at"), [("abc ", "text")])


def test_replace_days_preserves_other_partitions(spark, warehouse):
    table = warehouse.folder_table(DAILY)
    table.append(
        spark.createDataFrame([(MONDAY, 1), (TUESDAY, 2), (None, 3)], DAILY.ddl)
    )
    table.replace_days(spark.createDataFrame([(TUESDAY, 4)], DAILY.ddl))
    assert_same_rows(table.read(), [(MONDAY, 1), (TUESDAY, 4), (None, 3)])
    assert_same_rows(table.read({None}), [(None, 3)])


def test_compaction_preserves_rows_and_batch_progress_and_reports_unused_paths(
    warehouse, texts
):
    table = warehouse.table(NOTES)
    for batch_id, text in enumerate("ab"):
        table.append(texts(text), Batch("writer", batch_id))
    table.compact()
    assert_same_rows(table.read(), [(1, "a"), (2, "b")])
    assert len(table.read().inputFiles()) == 1 and table.holds(Batch("writer", 1))
    assert [Path(path).exists() for path in table.unused_paths()] == [True, True]


def test_concurrent_write_conflict_is_detected(warehouse, texts):
    first_writer = warehouse.table(NOTES)
    second_writer = warehouse.table(NOTES)
    first_writer.append(texts("a"))
    with pytest.raises(FileExistsError):
        second_writer.append(texts("b"))
    assert_same_rows(second_writer.refresh().read(), [(1, "a")])


def test_missing_table_raises_table_not_found(warehouse):
    with pytest.raises(TableNotFoundError, match="tables/nowhere"):
        warehouse.stored("nowhere").read()


def test_partitioned_query_reads_each_row_once_into_target_schema(database):
    database.execute(
        "CREATE TABLE sales (sale_id BIGINT, net_amount DECIMAL(9, 2), note VARCHAR(9), spare INT)",
        "INSERT INTO sales VALUES (-4, 1.5, 'a', 0), (900, NULL, NULL, 0), (NULL, 2, 'c', 0)",
    )
    df = database.query_as(
        "SELECT sale_id, net_amount, note AS note_text, spare FROM sales",
        "saleId bigint, netAmount double, noteText string, couponCode string",
        camel_case=True,
        split_by="SALE_ID",
    )
    assert df.rdd.getNumPartitions() == 3
    assert_same_rows(
        df, [(-4, 1.5, "a", None), (900, None, None, None), (None, 2.0, "c", None)]
    )


def test_task_retry_does_not_insert_duplicates(database, texts, monkeypatch):
    original_create = DataFrameWriterV2.create

    def duplicate_first_write(writer):
        monkeypatch.undo()
        original_create(writer)
        writer.append()

    table = database.table(NOTES)
    monkeypatch.setattr(DataFrameWriterV2, "create", duplicate_first_write)
    assert table.append(texts("a")) == 1
    assert_same_rows(table.read(), [(1, "a")])
    tables_df = database.query(
        "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    )
    assert_same_rows(tables_df, [("notes",)])


def test_database_generates_ids_and_rolls_back_failed_append(database, texts):
    database.assigns_ids = True
    database.execute(
        'CREATE TABLE "notes" ("id" BIGINT GENERATED ALWAYS AS IDENTITY, "text" CLOB NOT NULL)'
    )
    database.table(NOTES).append(texts("a"))
    with pytest.raises(Exception, match="cannot accept a NULL"):
        database.table(NOTES).append(texts("b", None, "c"), Batch("writer", 0))
    assert_same_rows(database.table(NOTES).read(), [(1, "a")])
    assert not database.table(NOTES).holds(Batch("writer", 0))
