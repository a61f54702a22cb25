"""Tests for JSON payload parsing. The malformed payloads are synthetic test data."""

import random

from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, StringType

from shopwarden.functions.payloads import members_as_written
from shopwarden.operators.parsing import (
    DOCUMENT,
    is_json,
    with_json,
    with_members_as_text,
)
from tests import by_hand


def parse_payloads(spark, payloads):
    return with_json(spark.createDataFrame([(p,) for p in payloads], "payload string"))


def assert_reads(spark, expr, cases: dict):
    assert dict(parse_payloads(spark, cases).select("payload", expr).collect()) == cases


def test_is_json_accepts_only_a_single_strict_json_value(spark):
    tokens = [*'{}[],:" \n\t1-.e\xa0', '"a"', '"a":', "{}", "null", "true"]
    tokens += ["NaN", "'a'", "01", "//"]
    rng = random.Random(1)
    payloads = {
        "".join(rng.choices(tokens, k=rng.randint(0, 6))) for _ in range(15_000)
    }
    payloads |= {
        '{"a":1,}',
        "1,2",
        "1] x",
        '{"a":1}]',
        '{"a":1},{"a":2}',
        '{"a":Infinity}',
        None,
    }
    expected = {
        payload: by_hand.parse(payload) is not by_hand.NOT_JSON for payload in payloads
    }
    assert sum(expected.values()) > 50
    assert_reads(spark, is_json(), expected)


def test_key_lookup_unescapes_is_case_sensitive_and_uses_last_duplicate(spark):
    escaped_key = '{"' + "\\" + 'u0061":"escaped"}'
    cases = {
        '{"a":"x","a":"y"}': "y",
        '{"A":"x"}': None,
        '{"a":5}': None,
        escaped_key: "escaped",
    }
    assert_reads(spark, DOCUMENT["a"].string(), cases)


def test_non_string_values_are_not_coerced_to_strings(spark):
    values = dict.fromkeys(
        ["5", "-1.5", "1e300", "9" * 30, "true", "null", '["x"]', '{"a":"x"}']
    )
    values |= {
        '"5"': "5",
        '""': "",
        '"null"': "null",
        '" 😀\\n"': " 😀\n",
        '"\\ud800"': "?",
    }
    assert_reads(
        spark, DOCUMENT["a"].string(), {f'{{"a":{v}}}': s for v, s in values.items()}
    )
    string_array = DOCUMENT.read(ArrayType(StringType()))
    assert_reads(
        spark, string_array, {f"[{v}]": [s] for v, s in values.items()} | {'"x"': None}
    )


def test_epoch_accepts_numbers_and_digit_strings(spark):
    values = {
        "12.9": 12,
        "1.5e3": 1500,
        "1709402398152.9999999": 1709402398152,
        '"007"': 7,
        "-3": -3,
        **dict.fromkeys(
            ['"-3"', '"1.0"', '"12\\n"', '""', "true", "[1]", "1e30", f'"{"9" * 30}"']
        ),
    }
    assert_reads(
        spark, DOCUMENT["t"].epoch(), {f'{{"t":{v}}}': n for v, n in values.items()}
    )


def test_is_empty_across_json_types(spark):
    empty = dict.fromkeys(
        ["null", "false", "0", "-0", "0.00", "0e5", "-0e0", "[ ]", "{ }"], True
    )
    non_empty = dict.fromkeys(["true", "0.001", "[0]", '{"a":null}', '"0"'], False)
    cases = {
        f'{{"a":{value}}}': expected for value, expected in (empty | non_empty).items()
    }
    assert_reads(spark, DOCUMENT["a"].is_empty(), cases | {"{}": True})


def test_object_members_preserve_original_literals(spark):
    payload = """{"n": 1.50, "e": -1E+3, "o": {"z": [2.0, null], "a": "😀\\n"},
                  "s": "x", "s": "y", "v": null}"""
    members = {
        "n": "1.50",
        "e": "-1E+3",
        "o": '{"z":[2.0,null],"a":"😀\\n"}',
        "s": "y",
        "v": None,
    }
    invalid_cases = dict.fromkeys(["[1]", '{"a":NaN}', "{} x", "", None])
    assert_reads(
        spark, members_as_written(col("payload")), {payload: members, **invalid_cases}
    )
    row = with_members_as_text(
        parse_payloads(spark, [payload]), [*members, "absent"]
    ).first()
    assert {name: row[name] for name in members} == members and row.absent is None
