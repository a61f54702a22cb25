"""Parsers for the word list formats maintained by moderators."""

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    count_distinct,
    explode,
    get,
    least,
    length,
    lit,
    lower,
    max_by,
    split,
    struct,
    when,
)

from shopwarden.functions.text import strip
from shopwarden.operators.matching import Matcher
from shopwarden.sources.datasets import read_dataset
from shopwarden.sources.text_files import read_lines

# Ordered from most to least severe.
TIERS = ("p0", "p1", "p2")
# Terms up to this length have a severity of at least p1.
SHORT_TERM_LENGTH = 3


class WordLists:
    """Loads the three word lists and two keyword lists as DataFrames of distinct terms.

    `load_lines` returns the `line_id` and `raw_line` columns for a list name: `plain`,
    `delimited`, `graded`, `p0_keywords` or `p1_keywords`. Lists are read lazily.
    """

    def __init__(self, load_lines: Callable[[str], DataFrame]):
        self._lines_of = load_lines

    @classmethod
    def from_files(cls, spark: SparkSession, directory: str) -> "WordLists":
        """Load lists from UTF-8 text files named `<list>.txt`. Using a missing list is an error."""
        return cls(lambda name: read_lines(spark, f"{directory}/{name}.txt"))

    @classmethod
    def from_dataset(cls, spark: SparkSession, data_dir: str) -> "WordLists":
        """Load lists from the `lexicon_lines` dataset, which has one row per line."""
        lines = read_dataset(spark, data_dir, "lexicon_lines")
        return cls(lambda name: lines.filter(col("file_name") == name))

    @staticmethod
    def from_table(terms: DataFrame) -> "WordLists":
        """Load lists from the shared table written by `load_terms`."""
        return _StoredLists(lambda name: terms.filter(col("file_name") == name))

    def plain(self) -> DataFrame:
        """Parse one lowercased `term` per line, skipping single characters, which over-match."""
        line = strip("raw_line")
        lines = self._lines_of("plain").filter(length(line) > 1)
        return lines.select(lower(line).alias("term")).distinct()

    def plain_matcher(self) -> Matcher:
        """Build a case-insensitive matcher for the plain list."""
        return Matcher(self.plain(), ignore_case=True)

    def delimited(self) -> DataFrame:
        """Parse each `term` from lines like `one|two`, skipping comment lines starting with `#`."""
        return (
            self._lines_of("delimited")
            .filter(~strip("raw_line").startswith("#"))
            .select(explode(split("raw_line", r"\|")).alias("piece"))
            .select(strip("piece").alias("term"))
            .filter(col("term") != "")
            .distinct()
        )

    def tiered(self) -> DataFrame:
        """Assign each delimited term the most severe `tier` implied by its keywords or length."""
        keywords = self._keywords("p0").unionByName(self._keywords("p1"))
        matcher = Matcher(keywords.groupBy("term").agg(F.min("tier").alias("tier")))
        length_tier = when(length("term") <= SHORT_TERM_LENGTH, "p1").otherwise("p2")
        tier = least(array_min("hits.tier"), length_tier)
        return matcher.with_hits(self.delimited(), "term").select(
            "term", tier.alias("tier")
        )

    def graded_lines(self) -> DataFrame:
        """Parse `term,P1` lines into `line_id`, `term`, `label` and `tier`, keeping duplicates."""
        term, label = (strip(get(split("raw_line", ",", 2), index)) for index in (0, 1))
        return (
            self._lines_of("graded")
            .select("line_id", term.alias("term"), label.alias("label"))
            .filter((col("term") != "") & col("label").isNotNull())
            .withColumn("tier", _label_to_tier(col("label")))
        )

    def graded(self) -> DataFrame:
        """Return each graded `term` with its last `label` and `tier`, and its first `position`."""
        latest = max_by(struct("label", "tier"), "line_id")
        return (
            self.graded_lines()
            .groupBy("term")
            .agg(latest.alias("last"), F.min("line_id").alias("position"))
            .select("term", "last.*", "position")
        )

    def _keywords(self, tier: str) -> DataFrame:
        lines = self._lines_of(f"{tier}_keywords")
        keywords = lines.select(
            strip("raw_line").alias("term"), lit(tier).alias("tier")
        )
        return keywords.filter(col("term") != "")


class _StoredLists(WordLists):
    """Word lists backed by a table of terms that are already deduplicated and assigned tiers."""

    def plain(self) -> DataFrame:
        return self._lines_of("plain").select("term")

    def delimited(self) -> DataFrame:
        return self._lines_of("delimited").select("term")

    def tiered(self) -> DataFrame:
        return self._lines_of("delimited").select("term", "tier")

    def graded_lines(self) -> DataFrame:
        line_id = col("list_position").alias("line_id")
        return self._lines_of("graded").select(line_id, "term", "label", "tier")


def create_tiered_terms(
    spark: SparkSession, tiers: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Create a DataFrame from a tier-to-terms mapping. Duplicates take the most severe tier."""
    term_tiers = {
        term: tier
        for tier in sorted(tiers, reverse=True)
        for term in tiers[tier]
        if term
    }
    columns = {"term": list(term_tiers), "tier": list(term_tiers.values())}
    return spark.createDataFrame(pa.table(columns), "term string, tier string")


def tier_counts(terms: DataFrame) -> DataFrame:
    """Return one row with the number of distinct terms in each tier and in total."""
    per_tier_counts = [
        count_distinct(when(col("tier") == tier, col("term"))).alias(f"{tier}_count")
        for tier in TIERS
    ]
    return terms.agg(*per_tier_counts, count_distinct("term").alias("total_count"))


def _label_to_tier(label: Column) -> Column:
    return when(label == "P0", "p0").when(label == "P1", "p1").otherwise("p2")
