"""Tests for product title splitting and encoding repair. The mojibake titles are synthetic."""

import random

from shopwarden.definitions import load_sql
from shopwarden.plans.catalog import repair_encoding
from shopwarden.plans.order_reports import split_titles, split_titles_lenient
from tests import by_hand
from tests.awkward_shop import write_datasets
from tests.support import assert_same_rows, read_records, run_sql


def expected_title_parts(shop):
    orders = read_records(shop, "order_details")
    return {
        (row["order_id"], *by_hand.split_title(row["product_name"])) for row in orders
    }


def test_split_titles(spark, shop):
    assert_same_rows(split_titles(spark, shop), expected_title_parts(shop))


def test_repair_encoding(spark, shop):
    products = read_records(shop, "product_catalog")
    expected = [
        (row["id"], *by_hand.repair_text(row["product_desc"])) for row in products
    ]
    assert_same_rows(repair_encoding(spark, shop), expected)


def test_strict_and_lenient_splits_match_reference_on_random_titles(spark, tmp_path):
    rng = random.Random(1)
    tokens = [*"丨丨夹鿔a \n\r\xa0\x85😀é", "Ã©", "Äã", "Â\xa0", "\xed\xa0\x80", "ä¸¨"]
    titles = ["".join(rng.choices(tokens, k=rng.randint(0, 7))) for _ in range(4000)]
    orders = [
        {"order_id": str(n), "product_name": title} for n, title in enumerate(titles)
    ]
    shop = write_datasets(tmp_path, order_details=orders)

    assert_same_rows(split_titles(spark, shop), expected_title_parts(shop))
    expected_lenient = run_sql(load_sql("split_titles_lenient"), shop)
    assert_same_rows(split_titles_lenient(spark, shop), expected_lenient)
