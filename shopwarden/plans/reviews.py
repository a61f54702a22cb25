"""Reports on sensitive terms found in reviews."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    inline,
    lit,
    size,
    transform,
)

from shopwarden.functions.numbers import percent
from shopwarden.functions.text import join_with_commas
from shopwarden.operators.events import deduplicate_by_key
from shopwarden.operators.lexicons import TIERS, WordLists, create_tiered_terms
from shopwarden.operators.matching import (
    Matcher,
    any_hit,
    hit_terms,
    filter_hits_by_tier,
    sort_hits_by_position,
    joined_terms,
    mask_hits,
)
from shopwarden.operators.titles import brand_key
from shopwarden.operators.violations import with_violation_level
from shopwarden.sources.datasets import read_dataset

# Default English lexicon, used when the caller does not provide one.
ENGLISH_INSULTS = {
    "p0": ("idiot", "scum"),
    "p1": ("loser", "moron", "stupid", "worthless"),
    "p2": ("clown", "disgusting", "pathetic", "trash"),
}


def read_reviews_with_hits(
    spark: SparkSession, data_dir: str, matcher: Matcher
) -> DataFrame:
    """Read all reviews and add a `hits` column with the matches in each review's full text."""
    return matcher.with_hits(
        read_dataset(spark, data_dir, "order_reviews"), "ai_review"
    )


def match_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match reviews against the delimited lexicon, case-sensitively as in the batch jobs."""
    return _flag_reviews(
        spark, data_dir, Matcher(WordLists.from_dataset(spark, data_dir).delimited())
    )


def match_terms_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match reviews against the plain lexicon, case-insensitively as in the streaming jobs."""
    return _flag_reviews(
        spark, data_dir, WordLists.from_dataset(spark, data_dir).plain_matcher()
    )


def match_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's matched terms, with one column per severity tier."""
    matcher = Matcher(WordLists.from_dataset(spark, data_dir).tiered())
    return read_reviews_with_hits(spark, data_dir, matcher).select(
        "review_id",
        any_hit().alias("has_sensitive_content"),
        *(
            join_with_commas(filter_hits_by_tier(tier)["term"]).alias(f"{tier}_terms")
            for tier in TIERS
        ),
    )


def match_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each review's graded hits as `term(level)`. Only p0 and p1 hits flag a review."""
    matcher = Matcher(WordLists.from_dataset(spark, data_dir).graded())
    labelled_terms = transform(
        sort_hits_by_position(),
        lambda hit: concat(hit["term"], lit("("), hit["label"], lit(")")),
    )
    return read_reviews_with_hits(spark, data_dir, matcher).select(
        "review_id",
        exists("hits", lambda hit: hit["tier"] != "p2").alias("flagged"),
        join_with_commas(labelled_terms).alias("labelled_terms"),
    )


def mask_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the sensitive terms in each review for display."""
    matcher = Matcher(WordLists.from_dataset(spark, data_dir).delimited())
    return read_reviews_with_hits(spark, data_dir, matcher).select(
        "review_id",
        mask_hits("ai_review").alias("masked_review"),
        size("hits").alias("term_count"),
    )


def term_hits_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index from sensitive terms to the reviews that contain them."""
    matcher = Matcher(WordLists.from_dataset(spark, data_dir).tiered())
    return read_reviews_with_hits(spark, data_dir, matcher).select(
        "review_id", inline("hits")
    )


def violation_level_counts(
    spark: SparkSession,
    data_dir: str,
    tiers: Mapping[str, Sequence[str]] = ENGLISH_INSULTS,
) -> DataFrame:
    """Count flagged documents and term hits per violation level, using the terms in `tiers`."""
    documents = read_dataset(spark, data_dir, "documents")
    flagged_docs = (
        Matcher(create_tiered_terms(spark, tiers))
        .with_hits(documents, "text")
        .filter(any_hit())
    )
    return (
        with_violation_level(flagged_docs)
        .groupBy("violation_level")
        .agg(count("*").alias("reviews"), F.sum(size("hits")).alias("term_hits"))
    )


def term_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit counts and moderator confirmation rates to find unused and noisy terms."""
    terms = WordLists.from_dataset(spark, data_dir).delimited()
    count_exprs = {
        "reviews": count("*"),
        "users": count_distinct("user_id"),
        "sole_hits": count_if("is_sole"),
        "judged": count("abusive"),
    }
    usage = (
        read_reviews_with_hits(spark, data_dir, Matcher(terms))
        .withColumn("is_sole", size("hits") == 1)
        .withColumn("term", explode(hit_terms()))
        .groupBy("term")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            avg(col("abusive").cast("int")).alias("confirmed_share"),
        )
    )
    return terms.join(usage, "term", "left").fillna(0, list(count_exprs))


def matcher_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the streaming, batch and graded matchers with each other and moderator labels."""
    word_lists = WordLists.from_dataset(spark, data_dir)
    matchers = {
        "by_plain": word_lists.plain_matcher(),
        "by_delimited": Matcher(word_lists.delimited()),
        "by_graded": Matcher(
            word_lists.graded().filter(col("tier") != "p2").select("term")
        ),
    }
    reviews = read_dataset(spark, data_dir, "order_reviews")
    for name, matcher in matchers.items():
        reviews = matcher.with_hits(reviews, "ai_review", name)
    return reviews.groupBy([any_hit(name).alias(name) for name in matchers]).agg(
        count("*").alias("reviews"),
        count_if("abusive").alias("judged_abusive"),
        count_if(~col("abusive")).alias("judged_fine"),
    )


def brand_sensitive_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each brand's reviews that contain sensitive terms."""
    matcher = Matcher(WordLists.from_dataset(spark, data_dir).delimited())
    counts_by_order = (
        read_reviews_with_hits(spark, data_dir, matcher)
        .groupBy("order_id")
        .agg(count("*").alias("reviews"), count_if(any_hit()).alias("flagged"))
    )
    orders = read_dataset(spark, data_dir, "order_details")
    return (
        deduplicate_by_key(orders, "order_id", brand_key().alias("brand"))
        .join(counts_by_order, "order_id")
        .groupBy("brand")
        .agg(
            count("*").alias("reviewed_orders"),
            F.sum("reviews").alias("reviews"),
            F.sum("flagged").alias("flagged"),
        )
        .withColumn("flagged_percent", percent(col("flagged"), col("reviews")))
    )


def _flag_reviews(spark: SparkSession, data_dir: str, matcher: Matcher) -> DataFrame:
    return read_reviews_with_hits(spark, data_dir, matcher).select(
        "review_id", any_hit().alias("flagged"), joined_terms().alias("sensitive_words")
    )
