import os
import random
from collections import defaultdict

from shopwarden.llm.corpus import select_keyed_texts, read_corpus
from shopwarden.llm.repeated_lines import line_dedup, remove_repeated_lines
from tests.llm.corpora import documents, split_words
from tests.support import assert_same_rows


def is_within_one_edit(left, right):
    shorter, longer = sorted([left, right], key=len)
    if shorter[:1] != longer[:1] and shorter[-1:] != longer[-1:]:
        return len(longer) <= 1
    prefix_len = len(os.path.commonprefix([shorter, longer]))
    return (
        longer[prefix_len + 1 :]
        == shorter[prefix_len + (len(shorter) == len(longer)) :]
    )


def deduplicate_lines_brute_force(texts, min_chars=1):
    """Yield (removed line numbers, cleaned text) per text by comparing with all earlier lines."""
    seen_by_length = defaultdict(set)
    for text in texts:
        removed_lines, kept_lines = [], []
        for line_number, line in enumerate(text.split("\n")):
            is_eligible = split_words(line) and len(line) >= min_chars
            candidates = (
                seen
                for delta in (-1, 0, 1)
                for seen in seen_by_length[len(line) + delta]
            )
            if is_eligible and any(
                is_within_one_edit(line, candidate) for candidate in candidates
            ):
                removed_lines.append(line_number)
            else:
                kept_lines.append(line)
            if is_eligible:
                seen_by_length[len(line)].add(line)
        yield removed_lines, "\n".join(kept_lines)


def test_line_dedup_matches_brute_force(spark, corpus, texts):
    sorted_rows = (
        select_keyed_texts(read_corpus(spark, corpus))
        .distinct()
        .orderBy("document")
        .collect()
    )
    keys = [(row.document.doc_id, row.text) for row in sorted_rows]
    results = dict(zip(keys, deduplicate_lines_brute_force(text for _, text in keys)))
    expected = []
    for doc_id, text in texts:
        removed_lines, cleaned_text = results[doc_id, text or ""]
        expected.append(
            (doc_id, len(removed_lines), removed_lines, text and cleaned_text)
        )
    assert_same_rows(line_dedup(spark, corpus), expected)


def test_detects_single_edit_at_any_position_and_line_length(spark):
    rng, lines = random.Random(1), []
    for length in [*range(1, 70), 255, 256, 257, 2049, 5000]:
        for position in {
            0,
            length // 2,
            length - 1,
            length,
            rng.randrange(length),
            length // 8,
        }:
            line = "".join(rng.choices("abcé😀", k=length))
            for _ in range(rng.choice([1, 1, 2])):
                lines.append(line)
                for _ in range(rng.choice([1, 1, 2])):
                    replacement = rng.choice(["", "z", "😀"])
                    line = (
                        line[:position]
                        + replacement
                        + line[position + rng.randint(0, 1) :]
                    )
            lines.append(line)
    rng.shuffle(lines)
    texts = ["\n".join(lines[n::40]) for n in range(40)]
    cleaned_df = remove_repeated_lines(documents(spark, texts), min_chars=2).orderBy(
        "doc_id"
    )
    actual = [(row.removed_lines, row.text) for row in cleaned_df.collect()]
    assert actual == list(deduplicate_lines_brute_force(texts, min_chars=2))


def test_transposition_counts_as_two_edits_despite_shared_variant(spark):
    docs = documents(spark, ["a form\n\nPage 1", "a from\n\nPage 2\nPage 22\na from"])
    cleaned = remove_repeated_lines(docs).orderBy("doc_id").collect()
    assert [row.text for row in cleaned] == ["a form\n\nPage 1", "a from\n"]
