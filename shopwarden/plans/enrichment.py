"""The two batch jobs that enrich orders with title parts and a moderated review."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, max_by, when

from shopwarden.functions.text import join_with_commas, cut
from shopwarden.operators.joins import salted_join
from shopwarden.operators.lexicons import WordLists, tier_counts
from shopwarden.operators.matching import (
    Matcher,
    any_hit,
    sort_hits_by_position,
    joined_terms,
    mask_hits,
)
from shopwarden.operators.ordering import PRESORTED
from shopwarden.operators.titles import (
    TITLE_PARTS,
    with_lenient_title_parts,
    with_title_parts,
)
from shopwarden.operators.violations import (
    QUOTED_REVIEW_LENGTH,
    violation_records,
    with_violation_level,
)
from shopwarden.plans.enriched_table import (
    METADATA_COLUMNS,
    ENRICHED_ORDERS,
    compute_flagged_rate,
)
from shopwarden.plans.order_reports import (
    ORDER_SUMMARY_COLUMNS,
    get_most_frequent_order_times,
)
from shopwarden.plans.violations import (
    VIOLATIONS,
    record_and_handle_violations,
    with_first_user_name,
)
from shopwarden.running import run_concurrently, reported
from shopwarden.sources.datasets import read_dataset
from shopwarden.sources.scratch import materialize
from shopwarden.sources.specs import UNSET_FLAG, WRITE_TIME, TableSpec
from shopwarden.sources.tables import Batch
from shopwarden.sources.warehouse import AppendReport, Warehouse

GRADED_ORDERS = TableSpec(
    "graded_orders",
    {
        "id": "bigint",
        **dict.fromkeys(("order_id", "user_id", "user_name"), "string"),
        "total_amount": "decimal(18,2)",
        **dict.fromkeys(
            ("product_id", "product_name", *TITLE_PARTS, "ai_review"), "string"
        ),
        "has_sensitive_content": UNSET_FLAG,
        "sensitive_words": "string",
        "violation_level": "string",
        "violation_handled": UNSET_FLAG,
        "ds": "timestamp",
        "created_time": WRITE_TIME,
    },
    identity="id",
)
# Maximum column lengths in characters. Descriptive text is truncated to fit. A truncated
# identifier could refer to another entity, so rows with an oversized one are rejected instead.
TEXT_WIDTHS = {
    "product_name": 500,
    "brand": 100,
    "english_name": 200,
    "chinese_name": 300,
    "ai_review": 1000,
    "sensitive_words": 500,
}
GRADED_TEXT_MAX_LENGTHS = {"user_name": 200, **TEXT_WIDTHS}
IDENTIFIER_MAX_LENGTHS = dict.fromkeys(
    ("order_id", "user_id", "user_name", "product_id"), 255
)


@dataclass(frozen=True)
class EnrichmentReport:
    """Metrics for an enrichment run and statistics for the resulting table."""

    terms: dict[str, int]
    inserted: int
    skipped: int
    violations: int
    total_count: int
    sensitive_count: int
    sensitive_percent: Decimal
    commonest_times: list[tuple[datetime, int]] | None = None
    handled_violations: int | None = None


@reported
def run_enrichment(
    orders: DataFrame,
    reviews: DataFrame,
    lists: WordLists,
    warehouse: Warehouse,
    batch: Batch | None = None,
) -> EnrichmentReport:
    """Split titles, mask reviews, store and back up the orders, record and handle violations."""
    terms = lists.tiered()
    title_parts_df = with_title_parts(orders.select(*ORDER_SUMMARY_COLUMNS)).drop(
        "full_text"
    )
    enriched_df = _with_moderated_review(title_parts_df, reviews, terms).withColumns(
        {"ai_review": mask_hits("ai_review"), "sensitive_words": joined_terms()}
    )
    output_df = materialize(_truncate_columns(enriched_df, TEXT_WIDTHS))
    (
        (term_counts, append_report, table_stats),
        (violation_count, handled_count),
        top_order_times,
    ) = run_concurrently(
        warehouse.spark,
        lambda: _append_and_back_up(
            warehouse, ENRICHED_ORDERS, output_df, terms, batch
        ),
        lambda: record_and_handle_violations(
            _build_violation_records(output_df, "user_id", "order_id"), warehouse, batch
        ),
        lambda: get_most_frequent_order_times(orders)
        .select("ds", "order_rows")
        .collect(),
    )
    return EnrichmentReport(
        term_counts,
        *append_report,
        violation_count,
        *table_stats,
        list(map(tuple, top_order_times)),
        handled_count
    )


@reported
def run_graded_enrichment(
    orders: DataFrame,
    reviews: DataFrame,
    lists: WordLists,
    warehouse: Warehouse,
    batch: Batch | None = None,
) -> EnrichmentReport:
    """Enrich orders for moderators with user names, unmasked reviews and violation levels.

    Violations are graded using the manually assigned levels in the word list.
    """
    orders_with_names = with_first_user_name(
        orders.select(*ORDER_SUMMARY_COLUMNS).drop("user_name"), orders
    )
    title_parts_df = with_lenient_title_parts(orders_with_names)
    enriched_df = with_violation_level(
        _with_moderated_review(title_parts_df, reviews, lists.graded())
    ).withColumn("sensitive_words", join_with_commas(sort_hits_by_position()["term"]))
    output_df = materialize(
        _truncate_columns(
            enriched_df.withColumn("whole_name", col("user_name")),
            GRADED_TEXT_MAX_LENGTHS,
        )
    )
    violations = _build_violation_records(
        output_df, "user_id", col("whole_name").alias("user_name"), "order_id"
    )
    (term_counts, append_report, table_stats), violation_count = run_concurrently(
        warehouse.spark,
        lambda: _append_and_back_up(
            warehouse, GRADED_ORDERS, output_df, lists.graded_lines(), batch
        ),
        lambda: warehouse.table(VIOLATIONS).append(violations, batch, PRESORTED),
    )
    return EnrichmentReport(term_counts, *append_report, violation_count, *table_stats)


def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main enrichment in an empty warehouse and return the stored table."""
    return _run_enrichment(spark, data_dir, run_enrichment, ENRICHED_ORDERS)


def enrich_orders_graded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the graded enrichment in an empty warehouse and return the stored table."""
    return _run_enrichment(spark, data_dir, run_graded_enrichment, GRADED_ORDERS)


def _run_enrichment(
    spark: SparkSession, data_dir: str, job: Callable, spec: TableSpec
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    orders, reviews = (
        read_dataset(spark, data_dir, name)
        for name in ("order_details", "order_reviews")
    )
    job(orders, reviews, WordLists.from_dataset(spark, data_dir), warehouse)
    return warehouse.table(spec).read().drop(*METADATA_COLUMNS)


def _with_moderated_review(
    orders: DataFrame, reviews: DataFrame, terms: DataFrame
) -> DataFrame:
    latest_reviews = reviews.groupBy("order_id").agg(
        max_by("ai_review", "review_id").alias("ai_review")
    )
    orders_with_reviews, matcher = run_concurrently(
        orders.sparkSession,
        lambda: salted_join(orders, latest_reviews, "order_id", how="left"),
        lambda: Matcher(terms),
    )
    moderated_df = matcher.with_hits(orders_with_reviews, "ai_review")
    review_excerpt = when(any_hit(), cut("ai_review", QUOTED_REVIEW_LENGTH))
    return moderated_df.withColumns(
        {"has_sensitive_content": any_hit(), "evidence": review_excerpt}
    )


def _build_violation_records(
    df: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    return violation_records(
        df.withColumn("ai_review", col("evidence")), *passthrough_cols
    )


def _truncate_columns(df: DataFrame, max_lengths: Mapping[str, int]) -> DataFrame:
    return df.withColumns(
        {name: cut(name, max_length) for name, max_length in max_lengths.items()}
    )


def _append_and_back_up(
    warehouse: Warehouse,
    spec: TableSpec,
    enriched_df: DataFrame,
    terms: DataFrame,
    batch: Batch | None,
) -> tuple[dict[str, int], AppendReport, Row]:
    """Append and back up materialized rows; return term counts, append report and table stats."""
    output_df = enriched_df.select(
        [name for name in spec.fields if name not in METADATA_COLUMNS]
    )
    constrained_spec = spec.with_widths(IDENTIFIER_MAX_LENGTHS)
    term_counts, append_report, _ = run_concurrently(
        warehouse.spark,
        lambda: tier_counts(terms).first().asDict(),
        lambda: warehouse.append_accepted(
            constrained_spec, output_df, batch, PRESORTED
        ),
        lambda: warehouse.backup(spec.name).overwrite(output_df),
    )
    return (
        term_counts,
        append_report,
        compute_flagged_rate(warehouse.table(spec).read()).first(),
    )
