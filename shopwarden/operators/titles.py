"""Cleaning product titles, usually formatted as `brand丨Latin name 中文描述`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    regexp_extract,
    substr,
    substring_index,
    when,
)

from shopwarden.functions.encoding import (
    try_decode_gbk,
    try_decode_utf8,
    mojibake_candidate_bytes,
)
from shopwarden.functions.text import normalize_text, empty_if_null, strip

# U+4E28 looks like a vertical bar, but is itself an ideograph within both ranges below.
BRAND_SEPARATOR = "丨"
COMMON_IDEOGRAPHS = r"\u4e00-\u9fa5"
ALL_IDEOGRAPHS = r"\u4e00-\u9fff"
TITLE_PARTS = ("brand", "english_name", "chinese_name")
_LATIN = f"[^{COMMON_IDEOGRAPHS}]*+"


def with_repaired_text(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Repair UTF-8 or GBK text misdecoded as Latin-1, recording the detected encoding in `read_as`.

    Only text that needs GBK decoding is sent to Python. Accented text can happen to be valid GBK,
    so use this only on columns expected to contain Chinese.
    """
    utf8, gbk = col("_utf8"), col("_gbk")
    detected_encoding = (
        when(utf8.isNotNull(), "utf8")
        .when(gbk.isNotNull(), "gbk")
        .otherwise("unchanged")
    )
    return (
        df.withColumn("_bytes", mojibake_candidate_bytes(col(input_col)))
        .withColumn("_utf8", try_decode_utf8(col("_bytes")))
        .withColumn("_gbk", try_decode_gbk(when(utf8.isNull(), col("_bytes"))))
        .withColumns(
            {output_col: coalesce(utf8, gbk, input_col), "read_as": detected_encoding}
        )
        .drop("_bytes", "_utf8", "_gbk")
    )


def with_title_parts(df: DataFrame, title_col: str = "product_name") -> DataFrame:
    """Add the repaired title as `full_text`, and its `TITLE_PARTS`.

    A brand is extracted only from titles in the full standard format with a single-line
    description. Other titles are split before the first ideograph, which may be the separator.
    """
    is_blank = empty_if_null(strip(title_col)) == ""
    repaired_df = with_repaired_text(df, title_col, "full_text").withColumns(
        {
            "_title": when(is_blank, "").otherwise(col("full_text")),
            "full_text": when(is_blank, col(title_col)).otherwise(col("full_text")),
        }
    )
    brand_pattern = rf"[^{BRAND_SEPARATOR}]++{BRAND_SEPARATOR}(?={_LATIN}[^\n]++\n?\z)"
    parts_df = _split_title(
        repaired_df.drop("read_as"), brand_pattern, _extract_prefix("_rest", _LATIN)
    )
    latin_name = when(col("chinese_name") != "", strip("english_name"))
    return parts_df.withColumns(
        {
            "english_name": coalesce(latin_name, "english_name"),
            "chinese_name": strip("chinese_name"),
        }
    )


def with_lenient_title_parts(
    df: DataFrame, title_col: str = "product_name"
) -> DataFrame:
    """Add `TITLE_PARTS` without encoding repair, using any text before the separator as the brand.

    After a separator, a multiline description is treated as part of the Latin name.
    """
    latin_name = when(
        col("_brand") == "", _extract_prefix("_rest", f"[^{ALL_IDEOGRAPHS}]*")
    ).otherwise(_extract_prefix("_rest", rf"{_LATIN}(?:[^\n]*+\n.*)?"))
    titles_df = df.withColumn("_title", empty_if_null(strip(title_col)))
    parts_df = _split_title(
        titles_df, f"[^{BRAND_SEPARATOR}]*+{BRAND_SEPARATOR}", latin_name
    )
    return parts_df.withColumn("english_name", strip("english_name"))


def brand_key(title_col: str = "product_name") -> Column:
    """Return the normalized brand prefix as an order grouping key; empty without a separator."""
    brand = normalize_text(substring_index(title_col, BRAND_SEPARATOR, 1))
    return when(col(title_col).contains(BRAND_SEPARATOR), brand).otherwise("")


def _extract_prefix(text_col: str, pattern: str) -> Column:
    return regexp_extract(text_col, rf"(?s)\A{pattern}", 0)


def _split_title(df: DataFrame, brand_pattern: str, latin_name: Column) -> DataFrame:
    """Split `_title` into `TITLE_PARTS`.

    The temporary `_brand` column includes the separator, and `_rest` starts with `latin_name`.
    """
    return (
        df.withColumn("_brand", _extract_prefix("_title", brand_pattern))
        .withColumn("_rest", substr("_title", length("_brand") + 1))
        .withColumn("brand", strip(substring_index("_brand", BRAND_SEPARATOR, 1)))
        .withColumn("english_name", latin_name)
        .withColumn("chinese_name", substr("_rest", length("english_name") + 1))
        .drop("_title", "_brand", "_rest")
    )
