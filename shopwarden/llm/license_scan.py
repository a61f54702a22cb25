"""Licence detection by hashing canonicalized text, using only DataFrame functions.

Canonicalization lowercases the text, strips copyright lines, punctuation and whitespace, and
normalizes spelling variants. The SHA-256 digest of the result is joined against the digests of
known licences. Each full paragraph and line is matched the same way, to detect notices in longer
texts. Matching is exact: changing one word makes a different licence, which does not match.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_max,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    inline,
    lit,
    lower,
    map_from_arrays,
    printf,
    regexp_replace,
    sha2,
    split,
    struct,
    transform,
    when,
)

from shopwarden.functions.text import join_with_commas
from shopwarden.llm import known_licenses as known
from shopwarden.llm.corpus import select_keyed_texts, read_corpus
from shopwarden.llm.expressions import bind, extract_matches
from shopwarden.llm.lookup import lookup_values
from shopwarden.llm.storage import stored

# Ordered from least to most restrictive. Licences with no known category default to `other`.
LICENSE_CATEGORIES = ["permissive", "copyleft", "other", "restricted"]
# Matches a line starting with a copyright notice, plus an optional trailing "all rights reserved".
COPYRIGHT_LINE = (
    r"(?md)^[^\p{L}\p{N}©\n]*+(?:copyright:?[ \t]*+(?:\(c\)|©|\d{4}|[\[<{])|©|c\)[ \t]*+\d{4}).*"
    r"(?:\n[^\p{L}\p{N}\n]*+all rights reserved)?"
)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and their most restrictive category."""
    results = scan_licenses(read_corpus(spark, data_dir))
    return results.withColumn("licenses", join_with_commas("licenses"))


def scan_licenses(docs: DataFrame, more_licenses: DataFrame | None = None) -> DataFrame:
    """Return each row's `doc_id` and the `licenses` matching its full text, a paragraph or a line.

    `whole_text_license` is the licence matching the full text, and `license_kind` is the most
    restrictive of the `LICENSE_CATEGORIES` found. `more_licenses` extends the built-in catalog with
    (`license`, `text`) rows. If two licences share a canonical text, both are listed and
    `whole_text_license` uses the name that sorts first.

    Null, empty or unmatched text yields an empty `licenses` array and nulls in the other two
    columns. Texts are not truncated. Null IDs and duplicate rows are preserved, other columns are
    ignored, and empty input returns no rows.
    """
    catalog = _built_in_digests(docs.sparkSession)
    if more_licenses is not None:
        catalog = catalog.union(_compute_digests(more_licenses))
    digests = catalog.withColumn("whole", explode(lit([True, False]))).select(
        _lookup_key(col("digest"), col("whole")).alias("key"),
        struct("license", "whole").alias("value"),
    )

    def build_keys(text: Column) -> Column:
        paragraphs = transform(split(text, "\n\n"), _remove_newlines)
        parts = array_distinct(concat(paragraphs, split(text, "\n")))
        part_keys = transform(
            parts, lambda part: _lookup_key(sha2(part, 256), lit(False))
        )
        return array_append(
            part_keys, _lookup_key(sha2(_remove_newlines(text), 256), lit(True))
        )

    keyed_docs = select_keyed_texts(docs).select(
        "document.*", bind(canonicalize_text("text"), build_keys).alias("keys")
    )
    matches = lookup_values(keyed_docs, ["text_hash", "doc_id"], stored(digests))
    category_ranks = _literal_map(
        {
            name: LICENSE_CATEGORIES.index(category)
            for name, (category, _) in known.LICENSES.items()
        }
    )
    default_rank = lit(LICENSE_CATEGORIES.index("other"))
    matched_ranks = transform(
        "found.license", lambda name: coalesce(category_ranks[name], default_rank)
    )
    whole_text_licenses = F.filter("found", lambda hit: hit["whole"])["license"]
    return matches.select(
        "doc_id",
        array_distinct("found.license").alias("licenses"),
        get(whole_text_licenses, 0).alias("whole_text_license"),
        get(lit(LICENSE_CATEGORIES), array_max(matched_ranks)).alias("license_kind"),
    )


def canonicalize_text(text: Column | str) -> Column:
    """Convert text to its canonical form, preserving newlines."""
    words = extract_matches(
        regexp_replace(lower(text), COPYRIGHT_LINE, ""), r"[\p{L}\p{N}]+|[&\n]"
    )
    replacements = _literal_map(known.EQUIVALENT_WORDS)

    def normalize_word(word: Column) -> Column:
        return when(word.isin(*known.EQUIVALENT_WORDS), replacements[word]).otherwise(
            word
        )

    return concat_ws("", transform(words, normalize_word))


def read_license_texts(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory of full licence texts (e.g. SPDX's), named by file name without `.txt`."""
    name = regexp_replace("_metadata.file_name", r"\.txt$", "").alias("license")
    return spark.read.text(directory, wholetext=True).select(
        name, col("value").alias("text")
    )


def _built_in_digests(spark: SparkSession) -> DataFrame:
    """Return digests of full licences (with and without titles), headers and one-line notices."""

    def pairs_to_df(pairs: list[tuple[str, str]], value_col: str) -> DataFrame:
        zipped = arrays_zip(*(lit(list(values)) for values in zip(*pairs)))
        return spark.range(1, numPartitions=1).select(
            inline(zipped).alias("license", value_col)
        )

    titled_texts = [
        (name, f"{name} License\n{text}") for name, text in known.LICENSE_TEXTS
    ]
    names = [
        (spdx, name)
        for spdx, (_, aliases) in known.LICENSES.items()
        for name in [spdx, *aliases]
    ]
    notice_parts = (
        known.NOTICE_SUBJECTS,
        known.NOTICE_VERBS,
        known.NOTICE_LINKS,
        ["%s", "%s license"],
    )
    templates = [" ".join(parts) for parts in product(*notice_parts)]
    templates += [
        f"SPDX-License-Identifier: %s{suffix}" for suffix in ("", "-only", "-or-later")
    ]
    notices = transform(lit(templates), lambda template: printf(template, "name"))
    notice_texts = pairs_to_df(names, "name").select("license", explode(notices))
    texts = pairs_to_df(known.LICENSE_TEXTS + titled_texts, "text").union(notice_texts)
    return _compute_digests(texts).union(pairs_to_df(known.LICENSE_DIGESTS, "digest"))


def _compute_digests(licenses: DataFrame) -> DataFrame:
    texts = licenses.select(
        "license", _remove_newlines(canonicalize_text("text")).alias("text")
    )
    valid_texts = texts.filter("license is not null and text != ''")
    return valid_texts.select("license", sha2("text", 256).alias("digest"))


def _remove_newlines(text: Column) -> Column:
    return concat_ws("", split(text, "\n"))


def _lookup_key(digest: Column, is_whole_text: Column) -> Column:
    return concat(digest, is_whole_text.cast("int").cast("string"))


def _literal_map(entries: dict) -> Column:
    return map_from_arrays(lit(list(entries)), lit(list(entries.values())))
