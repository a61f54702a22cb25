"""Secret detection and ownership-based classification, using only DataFrame functions.

Regex patterns extract candidates. Their values are hashed, and distinct repositories and owners are
counted per hash across the corpus. A value shared by many owners is treated as a documentation
example, while a random-looking value with a single owner is likely live. This also allows loose
patterns, whose matches are reported only if classified as live.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    decode,
    encode,
    inline,
    lit,
    regexp_extract,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from shopwarden.llm.corpus import select_keyed_texts, read_corpus, join_document_results
from shopwarden.llm.expressions import (
    map_span_gaps,
    bind,
    extract_matches,
    merge_spans,
    prefix_sums,
)
from shopwarden.llm.storage import stored, work_tables
from shopwarden.operators.joins import skew_join

MASK = "[REDACTED]"
# A value is an example if it has this many owners, or this many repositories and multiple owners.
EXAMPLE_OWNERS = 3
EXAMPLE_REPOSITORIES = 20
# A live value has at least this many distinct characters and doesn't match `PLACEHOLDER_PATTERN`.
MIN_SECRET_LENGTH = 8
PLACEHOLDER_PATTERN = (
    r"(?i)^[0-9.]+$|example|sample|dummy|changeme|placeholder|your[_-]|xxxx"
)


class SecretRule(NamedTuple):
    """A regex rule whose `value_group` must capture at least `min_length` characters."""

    name: str
    pattern: str
    value_group: int = 0
    min_length: int = 0


# Reported regardless of classification.
BASE_RULES = [
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        value_group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
]
# Reported only if live: tokens with a known vendor prefix, and long mixes of uppercase and digits.
LOOSE_RULES = [
    SecretRule(
        "vendor",
        r"(?<![\w-])(?:gh[oprsu]_|glpat-|xox[abprs]-|[rs]k_live_|sk-|AIza|hf_)[\w-]{16,}",
    ),
    SecretRule(
        "random",
        r"(?<![A-Za-z0-9+])(?=[A-Za-z0-9+]{24})(?=[a-z0-9+]*+[A-Z])(?=[A-Za-z+]*+[0-9])"
        r"[A-Za-z0-9+]++={0,2}",
    ),
]


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts by `kind` and `verdict`."""
    scanned = find_secrets(
        read_corpus(spark, data_dir).select("doc_id", "text", "source")
    )
    base_rule_names = [rule.name for rule in BASE_RULES]

    def filter_secrets(field: str, values: Sequence[str]) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def count_secrets(field: str, value: str) -> Column:
        return size(filter_secrets(field, [value])).cast("bigint").alias(f"n_{value}")

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return concat_ws(",", spans)

    return scanned.select(
        "doc_id",
        *(count_secrets("kind", name) for name in base_rule_names),
        sha2(format_spans(filter_secrets("kind", base_rule_names)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        count_secrets("verdict", "live"),
        count_secrets("verdict", "example"),
    )


def find_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    example_owners: int = EXAMPLE_OWNERS,
    example_repositories: int = EXAMPLE_REPOSITORIES,
) -> DataFrame:
    """Scan each full `text` and add a `secrets` array, sorted by start offset, then rule order.

    Each secret has `start` and `end` offsets in code points, a `kind`, corpus-wide counts of the
    `owners` and `repositories` with its value, and a `verdict`: `example`, `live` or `unlikely`.
    Spans of different kinds may overlap. Values are never stored or shuffled, only their digests.

    Null and empty texts get an empty array. A null owner or repository counts as one distinct
    value. Duplicate rows get the same result and do not inflate the counts. Other columns are
    preserved, except an existing `secrets` column. Empty input returns no rows.
    """
    findings = _classify_secrets(
        docs, owner, repository, example_owners, example_repositories
    )
    return join_document_results(
        docs, findings, lambda r: {"secrets": coalesce(r["secrets"], array())}
    )


def redact_secrets(docs: DataFrame, mask: str = MASK) -> DataFrame:
    """Replace the spans from `find_secrets` with `mask` in `text`, merging overlapping spans.

    Filter the `secrets` array first to leave some matches, such as examples, unredacted.
    """

    # UTF-32 is fixed-width, so slicing doesn't scan the preceding text. Decoding strips one BOM.
    def apply_mask(encoded: Column) -> Column:
        def decode_slice(start: Column, length: Column) -> Column:
            with_bom = concat(
                lit(BOM_UTF32_BE), substring(encoded, 4 * start + 1, 4 * length)
            )
            return decode(with_bom, "UTF-32")

        spans = merge_spans(col("secrets"))
        return concat_ws(mask, map_span_gaps(spans, F.length("text"), decode_slice))

    redacted = bind(encode("text", "UTF-32"), apply_mask)
    return docs.withColumn(
        "text", when(size("secrets") > 0, redacted).otherwise(col("text"))
    )


def _classify_secrets(
    docs: DataFrame,
    owner: str,
    repository: str,
    example_owners: int,
    example_repositories: int,
) -> DataFrame:
    ownership_columns = {"owner": owner, "repository": repository}
    texts = select_keyed_texts(
        docs,
        *(col(c).cast("string").alias(name) for name, c in ownership_columns.items()),
    )
    rule_matches = concat(
        *(
            _extract_candidates(rule, rule_index)
            for rule_index, rule in enumerate(BASE_RULES + LOOSE_RULES)
        )
    )
    has_varied_chars = size(array_distinct(split("value", ""))) >= MIN_SECRET_LENGTH
    candidates = texts.select(
        "document", "owner", "repository", inline(rule_matches)
    ).withColumns(
        {
            "digest": sha2("value", 256),
            "looks_live": has_varied_chars & ~col("value").rlike(PLACEHOLDER_PATTERN),
        }
    )
    n_owners = col("owners")
    n_repositories = col("repositories")
    is_example = (n_owners >= example_owners) | (
        (n_owners > 1) & (n_repositories >= example_repositories)
    )
    verdict = (
        when(is_example, "example")
        .when(col("looks_live"), "live")
        .otherwise("unlikely")
    )

    with work_tables(docs.sparkSession) as store:
        candidates = store(candidates.drop("value")).rows
        ownership_counts = (
            candidates.select("digest", "owner", "repository")
            .distinct()
            .groupBy("digest", "owner")
            .count()
            .groupBy("digest")
            .agg(count("*").alias("owners"), F.sum("count").alias("repositories"))
        )
        secret = struct(
            "start", "order", "end", "kind", "owners", "repositories", "verdict"
        )
        secrets = transform(
            sort_array(collect_set(secret)), lambda s: s.dropFields("order")
        )
        return stored(
            skew_join(candidates, ownership_counts, "digest")
            .withColumn("verdict", verdict)
            .filter((col("order") < len(BASE_RULES)) | (col("verdict") == "live"))
            .groupBy("document")
            .agg(secrets.alias("secrets"))
        ).rows


def _extract_candidates(rule: SecretRule, rule_index: int) -> Column:
    """Return a rule's leftmost, non-overlapping matches in `text` whose value is long enough."""

    def build_candidate(match: Column, end: Column) -> Column:
        group = rule.value_group
        value = regexp_extract(match, rule.pattern, group) if group else match
        return struct(
            (end - F.length(match)).alias("start"),
            end.alias("end"),
            lit(rule_index).alias("order"),
            lit(rule.name).alias("kind"),
            value.alias("value"),
        )

    def locate_matches(matches: Column) -> Column:
        # Spark doesn't return code point offsets, so use prefix sums of the gap and match lengths.
        gaps = F.slice(split("text", rule.pattern), 1, size(matches))
        ends = prefix_sums(
            zip_with(gaps, matches, lambda a, b: F.length(a) + F.length(b))
        )
        return when(
            size(matches) > 0, zip_with(matches, ends, build_candidate)
        ).otherwise(array())

    candidates = bind(extract_matches("text", rule.pattern), locate_matches)
    return F.filter(
        candidates, lambda candidate: F.length(candidate["value"]) >= rule.min_length
    )
