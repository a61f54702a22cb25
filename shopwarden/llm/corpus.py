"""Helpers for reading corpus tables and joining per-document results back to them.

IDs may be null or duplicated, so rows are identified by a composite `document` key: the ID and a
hash of the text. Rows with the same key are duplicates of one document. Keys sort by ID, nulls
first.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, xxhash64

from shopwarden.functions.text import empty_if_null
from shopwarden.operators.joins import skew_join
from shopwarden.session import configure
from shopwarden.sources.datasets import dataset_path

DOCUMENT_KEY = "struct<doc_id: bigint, text_hash: bigint>"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of the `documents`, `labels` or `pages` table."""
    return configure(spark).read.parquet(dataset_path(data_dir, name))


def document_key() -> Column:
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return struct(doc_id, xxhash64(empty_if_null("text")).alias("text_hash"))


def select_keyed_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the `document` key, `text` (with nulls as empty strings) and `extra_cols`."""
    configure(docs.sparkSession)
    return docs.select(
        document_key().alias("document"),
        empty_if_null("text").alias("text"),
        *extra_cols
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left-join `results` to `docs` and add or replace the columns in `build_columns(result)`.

    `results` must have at most one row per `document` key. That row is passed to `build_columns`
    as a struct, which is null for unmatched documents.
    """
    keyed_docs = docs.select(document_key().alias("document"), struct("*").alias("row"))
    result_struct = struct(*results.drop("document").columns).alias("result")
    joined = skew_join(
        keyed_docs, results.select("document", result_struct), "document", how="left"
    )
    result_col = unique_column_name(docs, "result")
    unpacked = joined.select("row.*", col("result").alias(result_col))
    return unpacked.withColumns(build_columns(col(result_col))).drop(result_col)


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame], *required_cols: str
) -> DataFrame:
    """Apply a transform that filters rows or edits `text`, keeping exactly the columns of `docs`.

    The transform receives `doc_id`, `text` and `required_cols`. The other columns are nested in a
    struct so that columns it adds can't overwrite them. If present, `n_chars` is set to the length
    of the new text.
    """
    original_row = struct("*").withField("text", lit("")).alias("row")
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    transformed = transform(docs.select("doc_id", "text", *required_cols, original_row))
    return transformed.select(updated_row.alias("row")).select("row.*")
