"""Line deduplication with a deletion-neighbourhood join, using only DataFrame functions.

Two lines are at most one edit apart only if deleting at most one character from each makes them
equal (Bocek, Hunt and Stiller, 2007). These deletion variants are hashed and joined, and each
candidate pair is verified by edit distance.

A line has one variant per character, and nearly all of them have no match. However, lines one edit
apart are identical outside a *gap* around the edit. Lines are therefore first matched on the text
outside progressively narrower gaps, and variants are generated only for gaps that still have a
match. This pruning loses no matches and keeps the cost linear in line length.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    floor,
    inline,
    left,
    length,
    levenshtein,
    lit,
    posexplode,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from shopwarden.llm.corpus import select_keyed_texts, read_corpus, join_document_results
from shopwarden.llm.expressions import WORD, bind
from shopwarden.llm.storage import stored, work_tables
from shopwarden.operators.joins import skew_join
from shopwarden.sources.scratch import CountedRows

# Each pass splits a gap into this many parts, until none is wider than `FINAL_GAP` characters.
GAP_PARTS = 8
FINAL_GAP = 32


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's deduplicated text, with the count and indices of removed lines."""
    cleaned = remove_repeated_lines(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.select("doc_id", "n_removed", "removed_lines", "text")


def remove_repeated_lines(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """Remove from `text` each line that is at most one edit away from an earlier line.

    An edit inserts, deletes or replaces one character. Lines are split on line feeds and ordered by
    `doc_id` (nulls first, ties broken by text hash), then by position. An earlier line counts as a
    match even if it is itself removed. Blank lines and lines shorter than `min_chars` are not
    compared. Adds `removed_lines` (zero-based indices) and their count, `n_removed`.

    Null and empty texts are unchanged, and long lines are compared without truncation. Rows with
    the same id and text are treated as one document and get the same result. Other columns are
    preserved unless their names collide with an output column. Empty input returns no rows.
    """
    texts = select_keyed_texts(docs)
    lines = texts.select("document", posexplode(_split_lines()).alias("number", "line"))
    hashed = lines.filter(
        col("line").rlike(WORD) & (length("line") >= min_chars)
    ).select(
        struct("document", "number").alias("place"),
        xxhash64("line").alias("high"),
        xxhash64(lit(1), "line").alias("low"),
        _prefix_suffix_hashes("line").alias("halves"),
    )
    with work_tables(docs.sparkSession) as store:
        occurrences = store(hashed).rows
        first_occurrence_aggs = F.min("place").alias("place"), any_value(
            "halves"
        ).alias("halves")
        distinct_lines = store(
            occurrences.groupBy("high", "low").agg(
                *first_occurrence_aggs, count("*").alias("n")
            )
        )
        first_occurrences = distinct_lines.rows.filter("n > 1").select(
            "high", "low", col("place").alias("first")
        )
        exact_duplicates = skew_join(
            occurrences, first_occurrences, "high", "low"
        ).filter("place != first")
        candidates = store(_find_candidate_lines(texts, distinct_lines.rows)).rows
        near_duplicates = _find_near_duplicate_lines(_narrow_gaps(candidates, store))

        removed = (
            exact_duplicates.select("place.*")
            .union(near_duplicates.select("place.*"))
            .groupBy("document")
        )
        removed = stored(
            removed.agg(sort_array(collect_set("number")).alias("numbers"))
        ).rows

    def build_output_columns(result: Column) -> dict[str, Column]:
        removed_indices = coalesce(result["numbers"], array())

        def rebuild_text(lines: Column) -> Column:
            retained_indices = array_except(
                sequence(lit(0), size(lines) - 1), removed_indices
            )
            return concat_ws(
                "\n", transform(retained_indices, lambda index: lines[index])
            )

        return {
            "text": when(
                result.isNotNull(), bind(_split_lines(), rebuild_text)
            ).otherwise(col("text")),
            "removed_lines": removed_indices,
            "n_removed": size(removed_indices).cast("bigint"),
        }

    return join_document_results(docs, removed, build_output_columns)


def _split_lines() -> Column:
    return split("text", "\n")


def _prefix_suffix_hashes(line_col: str) -> Column:
    """Hash a line's prefixes and suffixes so that lines one edit apart share at least one hash.

    Each prefix or suffix length is a multiple of four and at most half the length of the shorter
    line in the pair, which is either this line or a line one character shorter.
    """
    widths = [
        (floor((length(line_col) - extra) / 8) * 4).cast("int") for extra in (0, 1)
    ]

    def hash_affixes(width: Column) -> Column:
        return array(
            xxhash64(left(line_col, width)), xxhash64(lit(1), right(line_col, width))
        )

    return flatten(transform(array_distinct(array(*widths)), hash_affixes))


def _filter_shared_keys(df: DataFrame, key: str, condition: Column) -> DataFrame:
    """Keep rows whose key occurs more than once and whose group meets the aggregate condition."""
    groups = df.groupBy(key).agg(((count("*") > 1) & condition).alias("shared"))
    return skew_join(df, groups.filter("shared").select(key), key, how="left_semi")


def _find_candidate_lines(texts: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return the `place` and `line` of distinct lines that may be one edit from another line."""
    affix_hashes = distinct_lines.select("place", explode("halves").alias("half"))
    candidates_by_doc = (
        _filter_shared_keys(affix_hashes, "half", lit(True))
        .select("place.*")
        .groupBy("document")
    )

    def select_candidates(lines: Column) -> Column:
        def build_line_struct(index: Column) -> Column:
            position = struct("document", index.alias("number"))
            return struct(position.alias("place"), lines[index].alias("line"))

        return transform("numbers", build_line_struct)

    candidate_docs = skew_join(
        texts, candidates_by_doc.agg(collect_set("number").alias("numbers")), "document"
    )
    return candidate_docs.select(
        inline(bind(_split_lines(), select_candidates))
    ).distinct()


def _narrow_gaps(
    candidates: DataFrame, store: Callable[[DataFrame], CountedRows]
) -> DataFrame:
    """Narrow candidate lines to short `gap`s, pruning those with an unmatched `context` hash.

    Each line is considered both as the shorter of a pair and as the one with an `extra` character.
    """
    width = length("gap") - col("extra")
    gaps = candidates.select(
        "place", col("line").alias("gap"), explode(lit([0, 1])).alias("extra")
    ).withColumn("context", width.cast("bigint"))

    n_parts = when(col("width") > FINAL_GAP, GAP_PARTS).otherwise(1)
    start, end = (
        ((col("part") + n) / n_parts * col("width")).cast("int") for n in (0, 1)
    )
    prefix = left("gap", start)
    suffix = substr("gap", end + col("extra") + 1)
    while not gaps.filter(width > FINAL_GAP).isEmpty():
        split_gaps = (
            gaps.withColumn("width", width)
            .withColumn("part", explode(sequence(lit(0), n_parts - 1)))
            .select(
                "place",
                substr("gap", start + 1, end - start + col("extra")).alias("gap"),
                "extra",
                xxhash64("context", "part", prefix, suffix).alias("context"),
            )
        )
        gaps = store(
            _filter_shared_keys(split_gaps, "context", F.min("extra") == 0)
        ).rows
    return gaps


def _find_near_duplicate_lines(gaps: DataFrame) -> DataFrame:
    """Return each `place` whose gap is within one edit of an earlier line's in the same context.

    Lines that produce the same variant by deleting at the same position are all one edit apart, so
    the earliest represents the group. Each line is therefore compared with one line per deletion
    position rather than with the whole group.
    """
    deletion_pos = col("deleted")
    variant = concat(left("gap", deletion_pos - 1), substr("gap", deletion_pos + 1))
    variants = gaps.withColumn("deleted", explode(sequence(lit(0), length("gap"))))
    variants = variants.withColumn("variant", xxhash64("context", variant))
    first_occurrences = variants.groupBy("variant", "context", "deleted").agg(
        F.min(struct("place", "gap")).alias("first")
    )
    return (
        skew_join(variants, first_occurrences.drop("deleted"), "variant", "context")
        .filter(
            (col("first.place") < col("place")) & (levenshtein("gap", "first.gap") <= 1)
        )
        .select("place")
    )
