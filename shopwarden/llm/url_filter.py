"""Rule-based URL filtering, falling back to gradient-boosted trees when no rule matches.

The model uses only lexical features of the URL, so it needs no page content and handles unseen
hosts. Feature extraction, training and scoring all run in the JVM.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    get,
    greatest,
    length,
    lit,
    log1p,
    log2,
    regexp_count,
    regexp_extract,
    sequence,
    sort_array,
    split,
    startswith,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from shopwarden.functions.numbers import zero_if_null
from shopwarden.functions.text import empty_if_null
from shopwarden.llm.corpus import read_corpus, unique_column_name
from shopwarden.llm.expressions import bind
from shopwarden.llm.storage import broadcast_if_small, stored
from shopwarden.operators.joins import skew_join
from shopwarden.sources.scratch import CountedRows

# Each rule is (host, path prefix, verdict).
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
# Host keywords that indicate gambling, adult content, pill sales, tracking or spam.
UNWANTED_HOST_WORDS = (
    "ads adult bet bets betting casino doubleclick escort jackpot phishing pills poker porn slots "
    "spam tracker viagra warez xxx"
).split()
MAX_TRAINING_URLS = 50_000
TREES, TREE_DEPTH, LEARNING_RATE = 12, 4, 0.3
BLOCK_PROBABILITY = 0.5
# Pseudocount for smoothing each suffix's block rate towards the global rate.
PRIOR_URLS = 20


@dataclass(frozen=True)
class UrlModel:
    """A URL classifier. If all labels were equal, `trees` is None and URLs score `block_rate`."""

    trees: GBTClassificationModel | None
    suffixes: CountedRows
    block_rate: float


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matching rule and allow/block verdict."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    model = train_url_model(label_by_host_words(pages))
    rules = spark.createDataFrame(
        pa.table(list(zip(*RULES)), names=["host", "path", "verdict"])
    )
    return classify_urls(pages, rules, model).drop("url")


def label_by_host_words(
    pages: DataFrame, keywords: Sequence[str] = UNWANTED_HOST_WORDS
) -> DataFrame:
    """Generate weak labels: a `url` is `blocked` if any word in its host is in `keywords`."""
    host_words = split(_parse_url(col("url"))["host"], "[^a-z]+")
    blocked = arrays_overlap(host_words, lit(list(keywords))).alias("blocked")
    return pages.select("url", blocked)


def train_url_model(
    labeled_urls: DataFrame, max_training_urls: int = MAX_TRAINING_URLS
) -> UrlModel:
    """Train a model on `url` and `blocked`, skipping rows where either is null.

    Suffix statistics use all rows. The trees are fitted on a hash-based sample of at most
    `max_training_urls` distinct rows.
    """
    labeled_urls = labeled_urls.select(
        "url", col("blocked").cast("double").alias("label")
    ).dropna()
    urls = stored(
        labeled_urls.distinct().select(_parse_url(col("url")).alias("parts"), "label")
    ).rows
    counts = count("*").alias("suffix_urls"), F.sum("label").alias("suffix_blocked")
    suffixes = stored(
        urls.groupBy(xxhash64("parts.suffix").alias("suffix")).agg(*counts)
    )
    global_rate = suffixes.rows.agg(F.sum("suffix_blocked") / F.sum("suffix_urls"))
    baseline = UrlModel(None, suffixes, global_rate.first()[0] or 0.0)
    if baseline.block_rate in (0, 1):
        return baseline

    sample = urls.orderBy(xxhash64("parts.url"), "label").limit(max_training_urls)
    estimator = GBTClassifier(
        maxIter=TREES,
        maxDepth=TREE_DEPTH,
        stepSize=LEARNING_RATE,
        minInfoGain=1e-6,
        seed=0,
    )
    trees = estimator.fit(
        stored(_with_features(sample, baseline).select("features", "label")).rows
    )
    return UrlModel(trees, suffixes, baseline.block_rate)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    model: UrlModel,
    threshold: float = BLOCK_PROBABILITY,
) -> DataFrame:
    """Add each `url`'s `host`, `path`, `rule`, `verdict` (allow or block) and `block_probability`.

    A row of `rules` (`host`, `path`, `verdict`) matches its host and all subdomains by path prefix.
    The longest matching rule applies, and block takes precedence on ties. If no rule matches,
    `rule` is null and the URL is blocked when its probability is at least `threshold`.

    A null URL, or one without `://`, has an empty host and path and falls back to the model. URLs
    are not truncated, and duplicate rows get the same verdict. Other columns pass through unless an
    added column has the same name. Empty input returns no rows.
    """
    df = pages.select(struct("*").alias("row"), _parse_url(col("url")).alias("parts"))
    df = df.withColumn("host", col("parts.host"))
    df = skew_join(df, stored(_rules_by_host(df, rules)).rows, "host", how="left")
    probability = lit(model.block_rate)
    if model.trees is not None:
        df = model.trees.transform(_with_features(df, model))
        probability = vector_to_array(col("probability"))[1]

    best_rule = array_max(
        F.filter("rules", lambda rule: startswith("parts.path", rule["path"]))
    )
    model_verdict = when(probability >= threshold, "block").otherwise("allow")
    new_columns = {
        "host": col("host"),
        "path": col("parts.path"),
        "rule": best_rule["name"],
        "verdict": coalesce(best_rule["verdict"], model_verdict),
        "block_probability": probability,
    }
    result_col = unique_column_name(pages, "result")
    values = struct(*(value.alias(name) for name, value in new_columns.items()))
    classified = df.withColumn(result_col, values).select("row.*", result_col)
    return classified.withColumns(
        {name: col(result_col)[name] for name in new_columns}
    ).drop(result_col)


def _parse_url(url: Column) -> Column:
    url, pattern = empty_if_null(url), "://([^/?#]*)([^?#]*)"
    host = regexp_extract(url, pattern, 1)
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return struct(
        url.alias("url"),
        host.alias("host"),
        regexp_extract(url, pattern, 2).alias("path"),
        regexp_extract(url, r"^[^?#]*\?([^#]*)", 1).alias("query"),
        substring_index(host, ".", -1).alias("suffix"),
    )


def _rules_by_host(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the `rules` that match each distinct `host` or one of its parent domains."""
    rules = rules.select("host", "path", "verdict").dropna()
    max_depth = rules.agg(F.max(F.size(split("host", r"\.")))).first()[0] or 1
    domains = array(
        *(substring_index("host", ".", -n) for n in range(1, max_depth + 1))
    )
    name = concat("host", "path")
    rule = struct(length(name).alias("length"), "verdict", name.alias("name"), "path")
    domain = explode(array_distinct(domains)).alias("domain")
    hosts = df.select("host").distinct().select("host", domain)
    rules_by_domain = rules.select(col("host").alias("domain"), rule.alias("rule"))
    matches = skew_join(hosts, rules_by_domain, "domain")
    return matches.groupBy("host").agg(collect_set("rule").alias("rules"))


def _with_features(df: DataFrame, model: UrlModel) -> DataFrame:
    url, host, path, query, suffix = (
        col("parts")[name] for name in ("url", "host", "path", "query", "suffix")
    )

    def match_count(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def match_ratio(text: Column, pattern: str) -> Column:
        return match_count(text, pattern) / greatest(length(text), lit(1))

    n_urls = zero_if_null("suffix_urls")
    n_blocked = zero_if_null("suffix_blocked")
    features = [
        *(length(text) for text in (url, host, path, query, suffix)),
        match_count(path, "/"),
        match_count(host, r"\."),
        match_count(host, "-"),
        match_count(query, "[^&]+"),
        match_count(url, "[%@]"),
        *(match_ratio(text, "[0-9]") for text in (host, path)),
        match_ratio(host, "[aeiou]"),
        *(entropy(text) for text in (url, host)),
        log1p(n_urls),
        (n_blocked + PRIOR_URLS * model.block_rate) / (n_urls + PRIOR_URLS),
    ]
    same_suffix = xxhash64(suffix) == col("suffix")
    df = df.join(broadcast_if_small(model.suffixes), same_suffix, "left")
    return df.withColumn(
        "features", array_to_vector(array(*features).cast("array<double>"))
    )


def entropy(text: Column | str) -> Column:
    """Compute Shannon entropy in bits per character."""

    def compute_entropy(sorted_chars: Column) -> Column:
        size = F.size(sorted_chars)
        positions = sequence(lit(0), size)
        # The characters are sorted, so the gap between adjacent boundaries is a character's count.
        run_boundaries = F.filter(
            positions,
            lambda i: ~get(sorted_chars, i).eqNullSafe(get(sorted_chars, i - 1)),
        )

        def sum_entropy_terms(bounds: Column) -> Column:
            probs = transform(
                bounds, lambda start, i: (get(bounds, i + 1) - start) / size
            )
            return aggregate(
                array_compact(probs), lit(0.0), lambda acc, p: acc - p * log2(p)
            )

        return bind(run_boundaries, sum_entropy_terms)

    return bind(sort_array(split(text, "")), compute_entropy)
