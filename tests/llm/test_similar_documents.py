import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopwarden.llm import similar_documents
from shopwarden.llm.corpus import read_corpus
from shopwarden.llm.divide_skip import InvertedIndex
from shopwarden.llm.similar_documents import (
    drop_near_duplicates,
    jaccard_components,
    link_documents,
)
from tests.llm.corpora import documents, generate_words, apply_random_edits, split_words
from tests.support import assert_same_rows


def compare_all_pairs(texts, width, percent):
    """Yield each row's doc ID, shingle count, component ID and link count by pairwise Jaccard."""
    shingle_sets, postings = [], defaultdict(list)
    for i, (_, text) in enumerate(texts):
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        shingle_sets.append(
            set(zip(*(words[n:] for n in range(min(width, len(words))))))
        )
        for shingle in shingle_sets[-1]:
            postings[shingle].append(i)
    neighbors = []
    for i, shingles in enumerate(shingle_sets):
        overlaps = Counter(
            j for shingle in shingles for j in postings[shingle] if j != i
        )
        neighbors.append(
            [
                j
                for j, n in overlaps.items()
                if 100 * n >= percent * (len(shingles) + len(shingle_sets[j]) - n)
            ]
        )
    for i, (doc_id, _) in enumerate(texts):
        component = [i]
        for node in component:
            component += set(neighbors[node]) - set(component)
        doc_ids = [texts[node][0] for node in component if texts[node][0] is not None]
        yield doc_id, len(shingle_sets[i]), min(doc_ids, default=None), len(
            neighbors[i]
        )


def test_jaccard_components_match_brute_force(spark, corpus, texts):
    expected = [row[:3] for row in compare_all_pairs(texts, 4, 85)]
    assert_same_rows(jaccard_components(spark, corpus), expected)


def test_link_counts_match_brute_force_on_edge_cases(spark, odd_corpus):
    docs = read_corpus(spark, odd_corpus).select("doc_id", "text")
    linked_df = link_documents(docs, 4, 0.85).drop("document", "first")
    assert_same_rows(linked_df, compare_all_pairs(docs.collect(), 4, 85))


@pytest.mark.parametrize("width, percent", [(1, 60), (2, 80)])
@pytest.mark.parametrize("count_links", [True, False])
def test_group_slicing_preserves_direct_and_transitive_links(
    spark, as_if_large, width, percent, count_links
):
    rng = random.Random(width)
    versions = [generate_words(rng, size) for size in (3, 10, 30, 60)]
    for _ in range(150):
        versions.append(
            apply_random_edits(
                rng, rng.choice(versions[-12:]) + generate_words(rng, 1), 1
            )
        )
    versions += [rng.choices("abcdefgh", k=6) for _ in range(80)]
    texts = [" ".join(words) for words in versions]
    linked_df = link_documents(
        documents(spark, texts), width, percent / 100, count_links, 150
    )
    expected = [
        row[: 3 + count_links]
        for row in compare_all_pairs(list(enumerate(texts)), width, percent)
    ]
    assert_same_rows(linked_df.drop("document", "first"), expected)


def test_links_large_near_duplicate_cluster_without_comparing_all_slice_pairs(
    spark, monkeypatch
):
    original_search = similar_documents._search
    tile_counts = []

    def search_spy(sets, assignments, threshold):
        groups = assignments.select("group", "leading", "slices").distinct().collect()
        tile_counts.append(sum(group.leading * group.slices for group in groups))
        return original_search(sets, assignments, threshold)

    # Each near-duplicate links to the original, but rarely to another near-duplicate.
    rng = random.Random(3)
    words = generate_words(rng, 60)
    texts = [" ".join(words)]
    for i in range(1500):
        position = rng.randrange(5, 55)
        texts.append(" ".join([*words[:position], f"x{i}", *words[position + 1 :]]))
    monkeypatch.setattr(similar_documents, "_search", search_spy)
    linked_df = link_documents(
        documents(spark, texts), 4, 0.85, False, slice_shingles=1000
    )
    assert_same_rows(linked_df.groupBy("component_id").count(), [(0, len(texts))])
    assert sum(tile_counts) < 100


def test_keeps_one_row_per_component_with_inclusive_threshold(spark):
    eight_words = "a b c d e f g h"
    nine_words = "a b c d e f g h i"
    rows = [
        (5, nine_words, "x"),
        (2, eight_words, "y"),
        (2, eight_words, "y"),
        (None, nine_words, "z"),
        (7, "a b c d e f g", ""),
    ]
    rows += [(8, None, "x"), (8, None, "x"), (9, " ", "x")]
    deduplicated_df = drop_near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string, source string")
    )
    assert_same_rows(deduplicated_df, [rows[1], *rows[4:]])


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 40), min_size=1), min_size=1, max_size=20),
    st.sets(st.integers(0, 45), min_size=1),
    st.integers(1, 12),
    st.integers(0, 20),
    st.integers(0, 20),
    st.sampled_from([0.0085, 5]),
)
def test_index_search_returns_sets_meeting_min_overlap(
    sets, query, min_overlap, start, stop, mu
):
    candidates = range(min(start, stop, len(sets)), min(stop, len(sets)))
    index = InvertedIndex(
        np.concatenate([list(s) for s in sets]), np.array(list(map(len, sets))), mu
    )
    actual = dict(zip(*index.search(np.array(sorted(query)), min_overlap, candidates)))
    assert actual == {
        i: len(sets[i] & query)
        for i in candidates
        if len(sets[i] & query) >= min_overlap
    }
