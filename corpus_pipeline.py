"""Build packed training sequences from raw documents.

Each stage consumes the previous stage's output. Results are checkpointed to Parquet, so a failure
recomputes at most one stage. All stages except the last preserve their input columns, regardless of
name, and keep `n_chars` in sync with the text. Every stage processes texts without truncation,
passes through null ids and other nulls, and returns no rows for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shopwarden.llm.corpus import apply_preserving_columns, read_corpus
from shopwarden.llm.expressions import WORD
from shopwarden.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from shopwarden.llm.quality_filter import score_quality, train_quality_model
from shopwarden.llm.repeated_lines import remove_repeated_lines
from shopwarden.llm.secret_scan import find_secrets, redact_secrets
from shopwarden.llm.similar_documents import drop_near_duplicates
from shopwarden.llm.storage import stored, work_tables
from shopwarden.llm.tokenizing import get_tokenizer_path
from shopwarden.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules or by a model trained on labelled documents.

    Null and empty texts are dropped. Duplicate rows get the same result.
    """
    model = train_quality_model(docs, read_corpus(spark, sf_dir, "labels"))
    return apply_preserving_columns(
        docs, lambda df: score_quality(df, model).filter("kept")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and documents left with no words.

    Texts that were already null or empty are kept. Documents are ordered by ascending id, nulls
    first, with ties broken by text hash. Duplicate rows count as one document and share a result.
    """
    has_content = (col("n_removed") == 0) | col("text").rlike(WORD)
    return apply_preserving_columns(
        docs, lambda df: remove_repeated_lines(df).filter(has_content)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles).

    Null ids sort last, and ties are broken by text hash. Identical rows are deduplicated, except
    for rows with no words, which match nothing and are all kept.
    """
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credential pattern matches and any weaker candidates classified as live secrets.

    No rows are dropped, and null and empty texts are unchanged. Rows with a null `source` are
    treated as having the same owner, and duplicate rows count once.
    """
    return apply_preserving_columns(
        docs, lambda df: redact_secrets(find_secrets(df)), "source"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most 2048 tokens, one per row.

    A null or empty text yields only an end token, and long texts are split into chunks. Duplicate
    rows are packed separately. Columns other than `doc_id` and `text` are ignored.
    """
    return assemble_sequences(
        pack_chunks(tokenize_and_chunk(docs, get_tokenizer_path("byte_bpe_50k.json")))
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build training sequences from the `documents` and `labels` datasets in `sf_dir`."""
    docs = read_corpus(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with work_tables(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir)).rows
        return stored(final_stage(spark, docs, sf_dir)).rows


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data_dir).write.parquet(
        options.output
    )
