from datetime import date
from decimal import Decimal

from pyspark.sql.functions import col, lit

from shopwarden.functions.identifiers import ipv4_to_long
from shopwarden.functions.numbers import percent
from shopwarden.functions.text import (
    WHITE_SPACE,
    normalize_text,
    char_ngrams,
    to_lower_camel_case,
    preview,
    strip,
)
from shopwarden.functions.times import from_seconds_or_millis, utc_day


def assert_maps(spark, expression, cases: dict, input_type: str = "string"):
    df = spark.createDataFrame([(value,) for value in cases], f"x {input_type}")
    assert dict(df.select("x", expression).collect()) == cases


def test_normalize_text_strips_and_lowercases_unicode(spark):
    cases = {
        "\N{IDEOGRAPHIC SPACE}\t Two Words\xa0\r": "two words",
        "ΚΑΛΟΣ": "καλος",
        "İ": "i\N{COMBINING DOT ABOVE}",
        "\N{ZERO WIDTH SPACE}": "\N{ZERO WIDTH SPACE}",
        None: None,
    }
    assert_maps(spark, normalize_text("x"), cases)


def test_strip_removes_all_leading_and_trailing_whitespace(spark):
    padded = [text for space in WHITE_SPACE for text in (f"{space}好a", f"好a{space}")]
    assert_maps(
        spark, strip("x"), dict.fromkeys(padded, "好a") | {"": "", "\x1fé": "\x1fé"}
    )


def test_preview_and_char_ngrams_count_code_points(spark):
    assert_maps(spark, preview("x", 2), {"😀😀": "😀😀", "😀😀a": "😀😀...", "": ""})
    assert_maps(
        spark,
        char_ngrams("x", 2),
        {"a😀\n好": ["a😀", "😀\n", "\n好"], "😀": [], "": []},
    )


def test_epoch_unit_is_inferred_from_magnitude(spark):
    cases = {
        "1704067200": date(2024, 1, 1),
        "1704067199999.999": date(2023, 12, 31),
        "9999999999.9": date(2286, 11, 20),
        "10000000000": date(1970, 4, 26),
        "-0.9": date(1970, 1, 1),
        "-1": None,
        "-99999999999999999": None,
        "253402300799999": date(9999, 12, 31),
        "253402300800000": None,
    }
    expected_days = {Decimal(text): day for text, day in cases.items()}
    assert_maps(
        spark, utc_day(from_seconds_or_millis(col("x"))), expected_days, "decimal(20,3)"
    )


def test_percent_rounds_half_up_and_handles_zero_denominator(spark):
    percentages = {16: "6.3", 3: "33.3", 1: "100", 2001: "0", 0: "0"}
    cases = {
        denominator: Decimal(percentage)
        for denominator, percentage in percentages.items()
    }
    assert_maps(spark, percent(lit(1), col("x")), cases, "bigint")


def test_ipv4_to_long_accepts_only_dotted_quads(spark):
    invalid = dict.fromkeys(
        ["1.2.3", "1.2.3.256", "1.2.3.0004", "1.2.3.4.", "1.2.3.٤", "::1", ""]
    )
    valid = {" 1.2.3.004\n": 0x01020304, "255.255.255.255": 2**32 - 1}
    assert_maps(spark, ipv4_to_long(col("x")), valid | invalid)


def test_to_lower_camel_case():
    cases = {"id": "id", "ORDER_ID": "orderId", "p0_hit_count": "p0HitCount"}
    assert {name: to_lower_camel_case(name) for name in cases} == cases
