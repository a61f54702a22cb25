import random
import re

import pytest
from pyspark.sql.functions import avg, col, lit, xxhash64

from shopwarden.llm.corpus import read_corpus
from shopwarden.llm.url_filter import (
    RULES,
    entropy,
    classify_urls,
    label_by_host_words,
    train_url_model,
    url_filter,
)
from tests.llm.corpora import generate_words
from tests.support import assert_same_rows, read_records, sample_dir

RULE_SCHEMA = "host string, path string, verdict string"


def match_url_rules(url):
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = url_match.groups() if url_match else ("", "")
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        h + p
        for h, p, _ in RULES
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return host, path, max(matching_rules, key=len, default=None)


def held_out_accuracy(spark, labeled_df):
    is_held_out = xxhash64("url") % 4 == 0
    model = train_url_model(labeled_df.filter(~is_held_out))
    classified_df = classify_urls(
        labeled_df.filter(is_held_out), spark.createDataFrame([], RULE_SCHEMA), model
    )
    is_correct = ((col("verdict") == "block") == col("blocked")).cast("int")
    return dict(classified_df.groupBy("blocked").agg(avg(is_correct)).collect())


def test_uses_longest_matching_rule_and_falls_back_to_model(spark, corpus):
    classified = url_filter(spark, corpus).toArrow()
    expected = [
        (page["page_id"], *match_url_rules(page["url"]))
        for page in read_records(corpus, "pages")
    ]
    assert_same_rows(classified.select(["page_id", "host", "path", "rule"]), expected)
    rule_verdicts = {host + path: verdict for host, path, verdict in RULES}
    for row in classified.to_pylist():
        model_verdict = "block" if row["block_probability"] >= 0.5 else "allow"
        assert row["verdict"] == rule_verdicts.get(row["rule"], model_verdict)


def test_model_detects_blocked_hosts_in_held_out_pages(spark):
    labeled_df = label_by_host_words(read_corpus(spark, sample_dir("sf0.1"), "pages"))
    accuracy = held_out_accuracy(spark, labeled_df)
    assert accuracy[True] > 0.95 and accuracy[False] > 0.95


def test_model_detects_generated_hosts_and_tracking_links_from_lexical_features(spark):
    # All URLs are synthetic.
    rng, rows = random.Random(7), []
    for _ in range(400):
        host = "".join(generate_words(rng, 2))
        path = "/".join(generate_words(rng, rng.randint(0, 3)))
        query_string = "&".join(
            f"{name}=1" for name in generate_words(rng, rng.randint(5, 9))
        )
        rows.append(
            (f"http://{host}.example/{path}" + rng.choice(["", "?page=2"]), False)
        )
        rows.append((f"http://{rng.getrandbits(48):x}.example/{path}", True))
        rows.append(
            (
                rng.choice(
                    [
                        f"http://{host}.example/?{query_string}",
                        f"http://{host}.invalid/",
                    ]
                ),
                True,
            )
        )
    accuracy = held_out_accuracy(
        spark, spark.createDataFrame(rows, "url string, blocked boolean")
    )
    assert accuracy[True] > 0.95 and accuracy[False] > 0.95


def test_single_class_model_predicts_that_class_and_block_rule_wins_ties(spark):
    pages = spark.createDataFrame(
        [("http://a.example/x",), ("http://b.example/",)], "url string"
    )
    rules = [
        ("a.example", "/", "allow"),
        ("a.example", "/", "block"),
        (None, "/", "block"),
    ]
    model = train_url_model(pages.withColumn("blocked", lit(False)))
    classified_df = classify_urls(
        pages, spark.createDataFrame(rules, RULE_SCHEMA), model
    )
    assert_same_rows(
        classified_df.select("rule", "verdict"),
        [("a.example/", "block"), (None, "allow")],
    )


def test_entropy_is_in_bits_per_character(spark):
    texts = spark.createDataFrame(
        [("",), ("aaa",), ("a😀a😀",), ("abca",)], "text string"
    )
    assert [row[0] for row in texts.select(entropy("text")).collect()] == pytest.approx(
        [0, 0, 1, 1.5]
    )
