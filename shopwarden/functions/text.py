"""Text expressions. A character is always a Unicode code point."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    substring,
    when,
)

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
UNKNOWN = "unknown"


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's `trim` removes only ASCII spaces."""
    # `btrim` scans its trim characters one by one, so skip it for the common case of unpadded text.
    first_code, last_code = (F.ascii(substring(text, pos, 1)) for pos in (1, -1))
    may_be_padded = _may_be_space(first_code) | _may_be_space(last_code)
    return when(may_be_padded, btrim(text, lit(WHITE_SPACE))).otherwise(as_column(text))


def normalize_text(text: Column | str) -> Column:
    """Strip and lowercase text so that comparisons ignore case and surrounding whitespace."""
    return lower(strip(text))


def cut(text: Column | str, max_length: int) -> Column:
    """Truncate text to `max_length` characters."""
    return substring(text, 1, max_length)


def preview(text: Column | str, max_length: int) -> Column:
    """Return the first `max_length` characters, followed by an ellipsis if truncated."""
    return concat(
        cut(text, max_length), when(length(text) > max_length, "...").otherwise("")
    )


def empty_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def unknown_if_empty(text: Column) -> Column:
    """Replace null and empty strings with `unknown`."""
    return coalesce(nullif(text, lit("")), lit(UNKNOWN))


def join_with_commas(items: Column | str) -> Column:
    """Join an array's non-null elements with commas. A null array yields an empty string."""
    return concat_ws(",", items)


def char_ngrams(text: Column | str, n: int | Column) -> Column:
    """Extract all character n-grams, in order, in a single pass over the text."""
    pattern = format_string("(?s)(?=(.{%d})).", lit(n))
    return regexp_extract_all(text, pattern, 1)


def to_lower_camel_case(name: str) -> str:
    """Convert snake_case to lowerCamelCase: `ORDER_ID` and `order_id` both become `orderId`."""
    first, *rest = name.lower().split("_")
    return first + "".join(word.capitalize() for word in rest)


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def _may_be_space(code_point: Column) -> Column:
    return (code_point <= ord(" ")) | (
        (code_point > 0x7F) & (code_point <= ord(max(WHITE_SPACE)))
    )
