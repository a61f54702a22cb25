"""An exact Jaccard self-join on word shingles, using T-occurrence search.

A document can only match documents that contain nearly all of its shingles. DivideSkip finds these
in an inverted index. Spark shards the index and routes each query to the relevant shards:

1. Group documents with identical shingle sets into equivalence classes, each searched once.
2. Prune classes with too many shingles that occur in no other class.
3. Apply prefix filtering: matching sets share one of their rarest shingles, their *prefix*. Each
   class is indexed in a home group chosen from the classes it shares a prefix shingle with, and
   queries all groups that index one of those shingles.
4. Split large groups into slices. Each task processes a pair of slices, called a *tile*, and emits
   link counts and a spanning forest instead of the matching pairs.
5. To find connected components, first compare every slice with the one containing the group's most
   representative class. This connects a cluster of near-duplicates in linear time, so only the
   nodes left disconnected need to be compared with the remaining slices.

Every step is exact. Counting all links requires all tiles, which is quadratic in the cluster size.
"""

import math
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from shopwarden.functions.numbers import zero_if_null, integer_divide
from shopwarden.llm.arrays import (
    NgramHashes,
    Words,
    lists,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
)
from shopwarden.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    select_keyed_texts,
    read_corpus,
)
from shopwarden.llm.divide_skip import InvertedIndex
from shopwarden.llm.storage import stored, work_tables
from shopwarden.operators.graphs import connected_components
from shopwarden.operators.joins import skew_join
from shopwarden.sources.scratch import CountedRows

SHINGLE_WORDS = 5
THRESHOLD = 0.8
SLICE_SHINGLES = 10_000


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents using a Jaccard threshold of 0.85 on four-word shingles."""
    docs = read_corpus(spark, data_dir)
    linked = link_documents(docs, shingle_words=4, threshold=0.85, count_links=False)
    return linked.select("doc_id", "n_shingles", "component_id")


def link_documents(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    count_links: bool = True,
    slice_shingles: int = SLICE_SHINGLES,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Returns each row's `doc_id`, `n_shingles`, `component_id` (the smallest id in its connected
    component), `document` key and `first` (the key of the row with that id). With `count_links`,
    also returns `n_links`, the number of other rows it links to directly.

    Words are compared after ASCII lowercasing, and texts are not truncated. A text shorter than a
    shingle counts as one shingle. A null or blank text has no shingles and no links. Duplicate rows
    link to each other. `component_id` is null only if all ids in the component are null; ties on id
    are broken by a hash of the text. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    share = Fraction(str(threshold)).limit_denominator(1_000_000)
    texts = select_keyed_texts(docs)
    with work_tables(docs.sparkSession) as store:
        summaries = store(_summarize_shingle_sets(texts, shingle_words, share)).rows
        classes = store(
            _build_equivalence_classes(summaries.filter("n_shingles > 0"), share)
        ).rows
        candidates = classes.filter("may_link").select(
            "first.document", "node", "copies"
        )
        candidates = skew_join(texts, candidates, "document").dropDuplicates(["node"])
        sets = store(_with_shingles(candidates, shingle_words)).rows
        routes = _assign_groups(store(_compute_prefixes(sets, share)).rows, store)
        placed = store(_assign_slices(routes, slice_shingles)).rows

        leading = col("slices") if count_links else lit(1)
        forest = store(_search(sets, placed.withColumn("leading", leading), share)).rows
        components = _components(forest)
        if not count_links:
            remaining = _reslice_disconnected_nodes(
                store(_flag_disconnected_nodes(placed, components)).rows, slice_shingles
            )
            new_edges = store(_search(sets, remaining, share))
            if new_edges.size:
                forest = forest.union(new_edges.rows)
                components = _components(forest)

        linked = _linked_classes(classes, components, forest, store)
        representative = coalesce("first.document", "document")
        result = skew_join(summaries, linked, "high", "low", how="left").select(
            "document.doc_id",
            "n_shingles",
            representative["doc_id"].alias("component_id"),
            "document",
            representative.alias("first"),
            zero_if_null("n_links").alias("n_links"),
        )
        return stored(result if count_links else result.drop("n_links")).rows


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns.

    Rows with no links, such as those without words, are always kept. Ties on id and text are broken
    by a hash of the other columns. See `link_documents` for other edge cases.
    """
    linked = link_documents(docs, shingle_words, threshold, count_links=False)
    has_duplicates = ((count("*") > 1) & (F.max("n_shingles") > 0)).alias("repeated")
    representatives = stored(
        linked.filter("document = first").groupBy("document").agg(has_duplicates)
    ).rows

    keyed_docs = docs.select(document_key().alias("document"), struct("*").alias("row"))
    deduplicated = skew_join(
        keyed_docs, representatives.filter("not repeated"), "document", how="left_semi"
    )
    if not representatives.filter("repeated").isEmpty():
        duplicates = skew_join(
            keyed_docs, representatives.filter("repeated"), "document", how="left_semi"
        )
        canonical_row = min_by("row", xxhash64(to_json("row"))).alias("row")
        deduplicated = deduplicated.unionByName(
            duplicates.groupBy("document").agg(canonical_row)
        )
    return deduplicated.select("row.*")


def _min_overlap(size: Column, share: Fraction) -> Column:
    """Return the minimum overlap a set of this size needs to reach Jaccard threshold `share`."""
    scaled = size.cast("bigint") * share.numerator + share.denominator - 1
    return integer_divide(scaled, share.denominator)


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    words = Words(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, width)
    counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    hashes = NgramHashes(words).at(
        concat_ranges(words.offsets[:-1], counts), np.repeat(widths, counts)
    )
    # Deduplicate by sorting, which is several times faster than the hash-based `np.unique`.
    sorted_hashes = map(np.sort, np.split(hashes, lengths_to_offsets(counts)[1:-1]))
    return [np.append(arr[:1], arr[1:][arr[1:] != arr[:-1]]) for arr in sorted_hashes]


def _to_list_array(sets: list[np.ndarray]) -> pa.ListArray:
    return lists(np.concatenate(sets), np.array([len(shingles) for shingles in sets]))


def _summarize_shingle_sets(texts: DataFrame, width: int, share: Fraction) -> DataFrame:
    """Summarize each row's shingle set as a 128-bit digest, a size and a sample (`witnesses`).

    The sample holds the shingles in a fixed part of the hash range, and is large enough to prove
    that a set of mostly unshared shingles has no match. Sets it cannot rule out are still searched.
    """
    sample_rate = min(1, (1 - share) * Fraction(5, 3))
    max_sample_hash = math.floor(sample_rate * (2**64 - 1)) - 2**63

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = _shingle_sets(batch["text"], width)
            digests = np.frombuffer(
                b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64
            )
            yield pa.record_batch(
                {
                    "document": batch["document"],
                    "high": digests[::2],
                    "low": digests[1::2],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "witnesses": _to_list_array(
                        [shingles[shingles <= max_sample_hash] for shingles in sets]
                    ),
                }
            )

    columns = "high bigint, low bigint, n_shingles bigint, witnesses array<bigint>"
    return texts.mapInArrow(summarize_batches, f"document {DOCUMENT_KEY}, {columns}")


def _build_equivalence_classes(summaries: DataFrame, share: Fraction) -> DataFrame:
    """Return each distinct set's `node` id, representative row (`first`) and `may_link` flag."""
    unshared_counts = (
        summaries.select("high", explode("witnesses").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("high").alias("high"), F.max("high").alias("other"))
        .filter("high = other")
        .groupBy("high")
        .agg(count("*").alias("unshared"))
    )
    representative = F.min(
        struct(col("document.doc_id").isNull().alias("unnamed"), "document")
    )
    classes = summaries.groupBy("high", "low", "n_shingles").agg(
        representative.alias("first"), count("*").alias("copies")
    )
    # Sampled shingles are keyed by half of the digest. If two classes collide on it, search both.
    has_collision = count("*").over(Window.partitionBy("high")) > 1
    can_match = col("n_shingles") - zero_if_null("unshared") >= _min_overlap(
        col("n_shingles"), share
    )
    flagged = classes.join(unshared_counts, "high", "left").withColumn(
        "may_link", has_collision | can_match
    )
    return flagged.withColumn("node", monotonically_increasing_id())


def _with_shingles(candidates: DataFrame, width: int) -> DataFrame:
    def add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles = _to_list_array(_shingle_sets(batch["text"], width))
            yield batch.select(["node", "copies"]).append_column("shingles", shingles)

    return candidates.mapInArrow(
        add_shingles, "node bigint, copies bigint, shingles array<bigint>"
    )


def _compute_prefixes(sets: DataFrame, share: Fraction) -> DataFrame:
    """Select enough of each set's rarest shingles that the prefixes of matching sets must overlap.

    The `typical` score measures how many sets a set's shingles occur in on average.
    """
    size = F.size("shingles").alias("size")
    postings = sets.select("node", size, explode("shingles").alias("shingle"))
    frequencies = postings.groupBy("shingle").count().filter("count > 1")
    shared = skew_join(postings, frequencies, "shingle").groupBy("node", "size")
    shared = shared.agg(
        collect_list(struct("count", "shingle")).alias("shared"),
        (F.sum("count") / col("size")).alias("typical"),
    )
    prefix_length = (F.size("shared") - _min_overlap(col("size"), share) + 1).cast(
        "int"
    )
    prefix = F.slice(sort_array("shared")["shingle"], 1, prefix_length)
    return (
        shared.filter(prefix_length > 0)
        .withColumn("shingle", explode(prefix))
        .drop("shared")
    )


def _assign_groups(
    prefixes: DataFrame, store: Callable[[DataFrame], CountedRows]
) -> DataFrame:
    """Return one row per node and `group` it belongs to, including its `home` group.

    A node's home is the minimum hash label among the nodes it shares a prefix shingle with, so
    large clusters map to few groups. Each pair is compared in the home group with the lower label.
    """
    labels = prefixes.groupBy("shingle").agg(
        F.min(xxhash64("node")).alias("label"), count("*").alias("nodes")
    )
    home_groups = (
        skew_join(prefixes, labels.filter("nodes > 1"), "shingle")
        .groupBy("node", "size", "typical")
        .agg(F.min("label").alias("home"), collect_list("shingle").alias("prefix"))
    )
    postings = (
        store(home_groups).rows.withColumn("shingle", explode("prefix")).drop("prefix")
    )
    shingle_groups = postings.select("shingle", col("home").alias("group")).distinct()
    routes = postings.join(shingle_groups, "shingle").filter(
        col("group") <= col("home")
    )
    return routes.drop("shingle").distinct()


def _slice_count(slice_shingles: int) -> Column:
    return least(ceil(F.sum("size") / slice_shingles), count("*"))


def _assign_slices(routes: DataFrame, slice_shingles: int) -> DataFrame:
    """Hash each node into one of its group's `slices`, pinning the `centre` node to `slice` 0."""
    center = max_by("node", struct("typical", "node")).alias("centre")
    groups = routes.groupBy("group").agg(
        _slice_count(slice_shingles).alias("slices"), center
    )
    hash_bucket = pmod(xxhash64("group", "node"), "slices")
    slice_id = when(col("node") == col("centre"), 0).otherwise(hash_bucket)
    return skew_join(routes, groups, "group").withColumn("slice", slice_id)


def _flag_disconnected_nodes(placed: DataFrame, components: DataFrame) -> DataFrame:
    """Return the nodes outside slice 0, flagged as `stray` if not connected to the `centre`."""
    remaining = placed.filter("slice > 0").join(components, "node", "left")
    remaining = skew_join(
        remaining, components.toDF("centre", "central"), "centre", how="left"
    )
    is_disconnected = coalesce(col("component") != col("central"), lit(True))
    return remaining.select(*placed.columns, is_disconnected.alias("stray"))


def _reslice_disconnected_nodes(nodes: DataFrame, slice_shingles: int) -> DataFrame:
    """Move disconnected nodes into new `leading` slices, dropping groups that have none."""
    slice_counts = (
        nodes.filter("stray")
        .groupBy("group")
        .agg(_slice_count(slice_shingles).alias("leading"))
    )
    leading = col("leading")
    hash_bucket = pmod(xxhash64("node", "group"), leading)
    slice_id = when(col("stray"), hash_bucket).otherwise(col("slice") - 1 + leading)
    return skew_join(nodes, slice_counts, "group").withColumns(
        {"slice": slice_id, "slices": col("slices") - 1 + leading}
    )


def _search(sets: DataFrame, placed: DataFrame, share: Fraction) -> DataFrame:
    """Search the tiles that pair one of a group's `leading` slices with any of its slices.

    For each `node` with links in a tile, returns its `linked_rows` count and spanning tree `root`.
    """
    numerator, denominator = share.as_integer_ratio()

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("indexed", "descending"), ("slice", "ascending")])
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        slices = tile["slice"].to_numpy()
        other_slices = tile["other"].to_numpy()
        shingles = tile["shingles"].combine_chunks()
        values = shingles.values.to_numpy()
        offsets = shingles.offsets.to_numpy()
        sizes = np.diff(offsets).astype(np.int64)
        n_indexed = np.count_nonzero(tile["indexed"].to_numpy())
        n_left = np.count_nonzero((slices < other_slices)[:n_indexed])
        index = InvertedIndex(values[: offsets[n_indexed]], sizes[:n_indexed])

        roots = np.arange(len(tile))
        linked_rows = np.zeros(len(tile), np.int64)
        for query, size in enumerate(sizes.tolist()):
            # Compare each pair once: query with the later set, across slices if the tile has two.
            start = n_left if slices[query] < other_slices[query] else 0
            stop = (
                n_left if slices[query] > other_slices[query] else min(query, n_indexed)
            )
            if start >= stop:
                continue
            query_shingles = values[offsets[query] : offsets[query + 1]]
            matches, overlaps = index.search(
                query_shingles, -(-size * numerator // denominator), range(start, stop)
            )
            matches = matches[
                denominator * overlaps >= numerator * (size + sizes[matches] - overlaps)
            ]
            linked_rows[matches] += copies[query]
            linked_rows[query] += copies[matches].sum()
            merge_mask = np.zeros(len(tile), bool)
            merge_mask[roots[matches]] = True
            roots[merge_mask[roots]] = roots[query]
        result = pa.table(
            {"node": nodes, "root": nodes[roots], "linked_rows": linked_rows}
        )
        return result.filter(linked_rows > 0)

    leading = col("leading")
    n_paired_slices = when(col("slice") < leading, col("slices")).otherwise(leading)
    tiles = (
        sets.join(placed, "node")
        .withColumn("indexed", col("group") == col("home"))
        .withColumn("other", explode(sequence(lit(0), n_paired_slices - 1)))
        .select("node", "copies", "shingles", "group", "indexed", "slice", "other")
        .withColumns(
            {"left": least("slice", "other"), "right": greatest("slice", "other")}
        )
    )
    schema = "node bigint, root bigint, linked_rows bigint"
    return tiles.groupBy("group", "left", "right").applyInArrow(search_tile, schema)


def _components(forest: DataFrame) -> DataFrame:
    return connected_components(forest.select("node", "root").toDF("a", "b"))


def _linked_classes(
    classes: DataFrame,
    components: DataFrame,
    forest: DataFrame,
    store: Callable[[DataFrame], CountedRows],
) -> DataFrame:
    """Return classes that have links, with `n_links` and the component representative (`first`)."""
    link_counts = forest.groupBy("node").agg(F.sum("linked_rows").alias("linked_rows"))
    component = coalesce("component", "node").alias("component")
    n_links = (zero_if_null("linked_rows") + col("copies") - 1).alias("n_links")
    linked = (
        classes.join(components, "node", "left")
        .join(link_counts, "node", "left")
        .select("high", "low", "first", component, n_links)
    )
    linked = store(linked.filter("n_links > 0")).rows
    representatives = linked.groupBy("component").agg(F.min("first").alias("first"))
    return skew_join(linked.drop("first"), representatives, "component")
