"""Substring deduplication by relative Lempel-Ziv parsing.

The corpus serves as its own reference. It is partitioned into blocks, each indexed by a suffix
array, and text is factored greedily against them. All text that can share a long factor with a
passage is assigned to the same block, so parsing against other blocks can be skipped:

- Each window of `min_words` words has an *anchor* (minimizer), the minimum hash of its shorter
  n-grams. Equal windows have equal anchors. Consecutive windows sharing an anchor form a *passage*.
- A passage with a unique anchor has no long factor, so its text is never extracted.
- Passages are deduplicated before indexing. When too many distinct passages share an anchor, their
  windows are partitioned individually, so block size does not grow with the corpus.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    flatten,
    inline,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from shopwarden.functions.text import empty_if_null
from shopwarden.llm.arrays import NgramHashes, Words, split_batches
from shopwarden.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    read_corpus,
    join_document_results,
)
from shopwarden.llm.expressions import (
    SPACE,
    WORD,
    map_span_gaps,
    bind,
    extract_matches,
    merge_spans,
)
from shopwarden.llm.lempel_ziv import ReferenceBlock
from shopwarden.llm.storage import stored, work_tables
from shopwarden.operators.joins import skew_join

MIN_WORDS = 35
BLOCK_PASSAGES = 512


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts, and a digest of the remaining words."""
    cleaned = remove_repeated_passages(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    tokenized = cleaned.withColumn(
        "words", extract_matches(empty_if_null("text"), WORD)
    )
    return tokenized.select(
        "doc_id",
        (size("words") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(concat_ws(" ", "words"), 256).alias("kept_sha256"),
    )


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, block_passages: int = BLOCK_PASSAGES
) -> DataFrame:
    """Remove from `text` every sequence of `min_words` words that is repeated in the corpus.

    All occurrences are removed, including repeats within a document, along with each word's
    trailing whitespace. Adds `removed_spans` (word offsets) and their total length, `n_removed`.

    Null and short texts are unchanged, and long texts are searched without truncation. Duplicate
    rows count as repeats of each other; rows with a null or shared id are each evaluated on their
    own text. Other columns are preserved unless their names collide with an output column. Empty
    input returns no rows.
    """
    if min_words < 2:
        raise ValueError("a repeated passage has at least two words")

    def build_output_columns(result: Column) -> dict[str, Column]:
        spans = coalesce(result["spans"], array())

        def remove_spans(words: Column) -> Column:
            segments = map_span_gaps(
                spans, size(words), lambda start, n: F.slice(words, start + 1, n)
            )
            return flatten(segments)

        retained_words = bind(extract_matches("text", f"{WORD}{SPACE}*"), remove_spans)
        n_removed = aggregate(
            spans, lit(0), lambda acc, span: acc + span.end - span.start
        )
        return {
            "text": when(result.isNotNull(), concat_ws("", retained_words)).otherwise(
                col("text")
            ),
            "removed_spans": spans,
            "n_removed": n_removed.cast("bigint"),
        }

    return join_document_results(
        docs,
        _find_repeated_spans(select_keyed_texts(docs), min_words, block_passages),
        build_output_columns,
    )


def _find_repeated_spans(
    texts: DataFrame, min_words: int, block_passages: int
) -> DataFrame:
    """Return the merged `spans` of repeated text for each `document` that has any."""
    with work_tables(texts.sparkSession) as store:
        passages = store(_extract_passages(texts, min_words)).rows
        shared_anchors = (
            passages.groupBy("anchor").count().filter("count > 1").select("anchor")
        )
        occurrences = store(
            skew_join(passages, shared_anchors, "anchor", how="left_semi")
        ).rows
        entries, n_entries = store(
            _build_reference_entries(texts, occurrences, min_words, block_passages)
        )
        factors = _find_long_factors(
            entries, min_words, blocks=n_entries // block_passages + 1
        )

        entry_locations = entries.select(
            "anchor", "digest", "offset", "route", "entry"
        ).distinct()
        passage_factors = skew_join(entry_locations, factors, "route", "entry")
        entry_start = col("start") + col("offset")
        start = entry_start + col("factor_start")
        end = entry_start + col("factor_end")
        spans = (
            skew_join(occurrences, passage_factors, "anchor", "digest")
            .groupBy("document")
            .agg(
                collect_set(struct(start.alias("start"), end.alias("end"))).alias(
                    "spans"
                )
            )
        )
        return stored(spans.withColumn("spans", merge_spans(col("spans")))).rows


def _extract_passages(texts: DataFrame, min_words: int) -> DataFrame:
    """Return each passage's location, anchor and content digest."""
    anchor_words = (min_words + 2) // 3
    ngrams_per_window = min_words - anchor_words + 1

    def find_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = Words(batch["text"])
            windows = words.window_starts(min_words)
            if not len(windows):
                continue
            hashes = NgramHashes(words)
            positions = np.arange(len(words.ids) - anchor_words + 1, dtype=np.int32)
            min_hashes = hashes.at(positions, anchor_words)
            n_covered = 1
            # Break hash ties by leftmost position, so identical windows never share a passage.
            while step := min(n_covered, ngrams_per_window - n_covered):
                positions = np.where(
                    min_hashes[step:] < min_hashes[:-step],
                    positions[step:],
                    positions[:-step],
                )
                min_hashes = np.minimum(min_hashes[step:], min_hashes[:-step])
                n_covered = n_covered + step
            boundaries = np.flatnonzero(np.diff(positions[windows], prepend=-1))
            starts = windows[boundaries]
            lengths = np.diff(boundaries, append=len(windows)) + min_words - 1
            text_indices = words.text_of[starts]
            yield pa.record_batch(
                {
                    "document": batch["document"].take(text_indices),
                    "start": (starts - words.offsets[text_indices]).astype(np.int32),
                    "length": lengths.astype(np.int32),
                    "anchor": min_hashes[starts],
                    "digest": hashes.at(starts, lengths),
                }
            )

    schema = (
        f"document {DOCUMENT_KEY}, start int, length int, anchor bigint, digest bigint"
    )
    return texts.mapInArrow(find_passages, schema)


def _build_reference_entries(
    texts: DataFrame, occurrences: DataFrame, min_words: int, max_per_anchor: int
) -> DataFrame:
    """Return each distinct passage's `text` and its block partition key, `route`.

    Passages with a skewed anchor are split into one entry per window.
    """
    distinct_passages = occurrences.groupBy("anchor", "digest").agg(
        count("*").alias("copies"),
        F.min(struct("document", "start", "length")).alias("at"),
    )
    anchor_skew = distinct_passages.groupBy("anchor").agg(
        (count("*") > max_per_anchor).alias("crowded")
    )
    passages_by_doc = (
        skew_join(
            distinct_passages, anchor_skew.filter("crowded"), "anchor", how="left"
        )
        .groupBy(col("at.document").alias("document"))
        .agg(
            collect_list(struct("anchor", "digest", "copies", "crowded", "at")).alias(
                "wanted"
            )
        )
    )

    def slice_passages(words: Column) -> Column:
        def with_words(passage: Column) -> Column:
            return passage.withField(
                "words", F.slice(words, passage.at.start + 1, passage.at.length)
            )

        return transform("wanted", with_words)

    width = when(col("crowded"), min_words).otherwise(size("words"))
    return (
        skew_join(texts, passages_by_doc, "document")
        .select(inline(bind(extract_matches("text", WORD), slice_passages)))
        .withColumn("offset", explode(sequence(lit(0), size("words") - width)))
        .withColumn("text", concat_ws(" ", F.slice("words", col("offset") + 1, width)))
        .withColumn("entry", xxhash64("text"))
        .withColumn(
            "route", when(col("crowded"), col("entry")).otherwise(col("anchor"))
        )
        .select("anchor", "digest", "offset", "route", "entry", "copies", "text")
    )


def _find_long_factors(entries: DataFrame, min_words: int, blocks: int) -> DataFrame:
    def parse_block(block: pa.Table) -> pa.Table:
        passages = Words(block["text"].combine_chunks())
        reference = ReferenceBlock(passages, block["copied"].to_numpy())
        passage_indices, starts, ends = reference.long_factors(min_words)
        factors = block.select(["route", "entry"]).take(passage_indices)
        factors = factors.append_column("factor_start", pa.array(starts, pa.int32()))
        return factors.append_column("factor_end", pa.array(ends, pa.int32()))

    return (
        entries.groupBy("route", "entry", "text")
        .agg((F.sum("copies") > 1).alias("copied"))
        .groupBy(pmod(xxhash64("route"), lit(blocks)))
        .applyInArrow(
            parse_block, "route bigint, entry bigint, factor_start int, factor_end int"
        )
    )
