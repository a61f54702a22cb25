import random

import pytest
from pyspark.errors import AnalysisException

from shopwarden.operators.lexicons import WordLists, create_tiered_terms
from shopwarden.operators.matching import Matcher, hit_terms, mask_hits
from shopwarden.operators.violations import with_violation_level
from shopwarden.plans.lexicons import TERMS, load_terms
from tests.support import assert_same_rows, executed_plan

ALPHABET = "ab*.\\\n好😀ｚ"


@pytest.mark.parametrize(
    ("term_count", "shard_bytes"), [(0, 10), (12, 9000), (200, 9000), (200, 900)]
)
def test_all_substrings_are_found_and_masked_without_a_shuffle(
    spark, term_count, shard_bytes
):
    rng = random.Random(term_count)
    random_terms = (
        "".join(rng.choices(ALPHABET, k=rng.randint(1, 4))) for _ in range(term_count)
    )
    terms = sorted(set(random_terms))
    texts = [
        "".join(rng.choices(ALPHABET, k=rng.randint(0, 40))) for _ in range(150)
    ] * 2 + [None]
    terms_df = spark.createDataFrame(
        [(t, len(t)) for t in terms], "term string, size int"
    )
    texts_df = spark.createDataFrame([(text,) for text in texts], "text string")

    hits_df = Matcher(terms_df, max_shard_bytes=shard_bytes).with_hits(texts_df, "text")

    def build_expected(text):
        hits = [term for term in terms if term in (text or "")]
        masked_text = text
        for term in sorted(hits, key=len, reverse=True):
            masked_text = masked_text.replace(term, "***")
        return text, [(term, len(term)) for term in hits], masked_text

    assert_same_rows(
        hits_df.select("text", "hits", mask_hits("text")), map(build_expected, texts)
    )
    plan = executed_plan(hits_df)
    assert "Exchange" not in plan and (plan.count("ArrowEvalPython") > 1) == (
        shard_bytes == 900
    )


def test_very_long_term_is_matched_without_a_shuffle(spark):
    term = "ab" * 1024
    df = spark.createDataFrame([(f"x{term.upper()}",), ("AB",)], "text string")
    hits_df = Matcher(
        create_tiered_terms(spark, {"p0": [term]}), ignore_case=True
    ).with_hits(df, "text")
    assert_same_rows(hits_df.select(hit_terms()), [([term],), ([],)])
    assert "Exchange" not in executed_plan(hits_df)


def test_violation_level_depends_on_hit_counts_per_tier(spark):
    matcher = Matcher(create_tiered_terms(spark, {"p0": "a", "p1": "abc", "p2": "def"}))
    expected_levels = dict(
        a="CRITICAL", bc="HIGH", bb="MEDIUM", fed="MEDIUM", dde="LOW", z=None
    )
    texts_df = spark.createDataFrame(zip(expected_levels), "text string")
    graded_df = with_violation_level(matcher.with_hits(texts_df, "text"))
    assert (
        dict(graded_df.select("text", "violation_level").collect()) == expected_levels
    )


def test_word_lists_are_read_from_text_files_in_line_order(spark, tmp_path, warehouse):
    files = {
        "plain": "\N{ZERO WIDTH NO-BREAK SPACE}Blorp\r\nx\r\n\r\nblorp",
        "delimited": "# note|quux\nwobble | ab||zonkers\nwibble\n",
        "graded": "quux,P0\nab,p0\nno comma\nquux, P1\n,P0\n",
        "p0_keywords": "onk\n",
        "p1_keywords": "\nibb\n",
    }
    for name, text in files.items():
        (tmp_path / f"{name}.txt").write_bytes(text.encode())

    assert load_terms(WordLists.from_files(spark, str(tmp_path)), warehouse) == 7

    expected = [
        ("plain", "blorp", None, None, None),
        ("delimited", "zonkers", "p0", None, None),
        ("delimited", "wibble", "p1", None, None),
        ("delimited", "ab", "p1", None, None),
        ("delimited", "wobble", "p2", None, None),
        ("graded", "quux", "p1", "P1", 1),
        ("graded", "ab", "p2", "p0", 2),
    ]
    assert_same_rows(warehouse.folder_table(TERMS).read(), expected)
    stored_lists = WordLists.from_table(warehouse.folder_table(TERMS).read())
    assert_same_rows(stored_lists.plain(), [("blorp",)])
    assert_same_rows(stored_lists.tiered(), [row[1:3] for row in expected[1:5]])
    assert_same_rows(
        stored_lists.graded(), [("quux", "P1", "p1", 1), ("ab", "p0", "p2", 2)]
    )


def test_missing_word_list_raises_path_not_found(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        WordLists.from_files(spark, str(tmp_path)).plain_matcher()
