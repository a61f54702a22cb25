"""Typed access to JSON messages that may not conform to their schema.

`from_json` can't distinguish a missing key from a null, coerces the number 5 to the string "5" and
ignores trailing text. Payloads are therefore parsed into variants, which preserve these
distinctions; see `operators.parsing.with_json` for the parsing step.
"""

import json
import re
from collections.abc import Collection
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    concat_ws,
    decode,
    length,
    lit,
    map_values,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    struct,
    to_json,
    transform,
    try_variant_get,
    unhex,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

_CONTAINER_OR_FRACTION = "^(OBJECT|ARRAY|DECIMAL|DOUBLE)"
_NUMBER = "^(BIGINT|DECIMAL|DOUBLE)"
_EMPTY_VALUES = ("null", "false", "0", "0.0", "-0.0", "[]", "{}")


@dataclass(frozen=True)
class JsonValue:
    """A JSON path into a variant column, such as `value["gis"]["ip"]` or `value[0]`.

    Accessors return null instead of failing when the path is missing or the type doesn't match.
    """

    column: str
    path: str = "$"

    def __getitem__(self, key: str | int) -> "JsonValue":
        if isinstance(key, int):
            return JsonValue(self.column, f"{self.path}[{key}]")
        quote = "'" if '"' in key else '"'
        return JsonValue(self.column, f"{self.path}[{quote}{key}{quote}]")

    def exists(self) -> Column:
        """Check whether the path exists, even if its value is JSON null."""
        return self._as("variant").isNotNull()

    def is_empty(self) -> Column:
        """Check whether the value is missing, null, false, zero, `[]` or `{}`."""
        return coalesce(to_json(self._as("variant")).isin(*_EMPTY_VALUES), lit(True))

    def loses_spelling(self) -> Column:
        """Check whether `text` may differ from the raw JSON: variants sort keys and reformat decimals."""
        return self._kind().rlike(_CONTAINER_OR_FRACTION)

    def string(self) -> Column:
        """Return the value if it is a JSON string."""
        return _get_variant_string(self.column, self.path)

    def text(self) -> Column:
        """Return a string unquoted, or any other non-null value as compact JSON."""
        return self._as("string")

    def integer(self) -> Column:
        """Return a JSON number truncated to a bigint."""
        return when(self._kind().rlike(_NUMBER), self._as("bigint"))

    def epoch(self) -> Column:
        """Return a number or digit string as a bigint, truncating any fractional part."""
        is_numeric = self.text().rlike(r"\A[0-9]+\z") | self._kind().rlike(_NUMBER)
        return when(is_numeric, self._as("bigint"))

    def elements(self) -> Column:
        """Return a JSON array as an array of variants."""
        return self._as("array<variant>")

    def members(self) -> Column:
        """Return a JSON object as a map of variants."""
        return self._as("map<string,variant>")

    def member_texts(self) -> Column:
        """Return a JSON object as a map of strings, with values formatted as in `text`."""
        return self._as("map<string,string>")

    def has_plain_members(self) -> Column:
        """Check that no member is an object, array, decimal or double; see `loses_spelling`."""
        values = map_values(self.members())
        return ~F.exists(
            values, lambda v: schema_of_variant(v).rlike(_CONTAINER_OR_FRACTION)
        )

    def read(self, data_type: DataType) -> Column:
        """Read the value as `data_type`: a string, an array of strings or a struct of those."""
        if isinstance(data_type, StructType):
            fields = [
                self[field.name].read(field.dataType).alias(field.name)
                for field in data_type
            ]
            return when(self._as("struct<>").isNotNull(), struct(*fields))
        if data_type == ArrayType(StringType()):
            return transform(
                self.elements(), lambda item: _get_variant_string(item, "$")
            )
        if data_type == StringType():
            return self.string()
        raise TypeError(f"can't read a JSON value as {data_type.simpleString()}")

    def _as(self, type_name: str) -> Column:
        return try_variant_get(self.column, self.path, type_name)

    def _kind(self) -> Column:
        return schema_of_variant(self._as("variant"))


def is_json_object(payload: Column) -> Column:
    """Check whether the payload is an object, assuming it is valid JSON."""
    return payload.rlike(r"\A[ \t\r\n]*\{")


def members_as_written(payload: Column) -> Column:
    """Parse the payload into a map of strings, or null unless it is exactly one JSON object.

    Strings are unquoted and nulls stay null. Other values are serialized as compact JSON with their
    original number formatting and key order, which no built-in JSON function preserves.
    """

    def reject_constant(constant: str):
        raise ValueError(f"{constant} is not JSON")

    def serialize(value) -> str:
        if isinstance(value, bytes):
            return value.decode()
        if isinstance(value, list):
            return "[" + ",".join(map(serialize, value)) + "]"
        if isinstance(value, dict):
            return (
                "{"
                + ",".join(f"{serialize(k)}:{serialize(v)}" for k, v in value.items())
                + "}"
            )
        if isinstance(value, str):
            return json.encoder.encode_basestring(value)
        return json.dumps(value)

    def to_utf8(value) -> bytes | None:
        if value is None or isinstance(value, bytes):
            return value
        # An escaped lone surrogate can't be encoded as UTF-8; replace it with "?" to match Spark.
        return (value if isinstance(value, str) else serialize(value)).encode(
            errors="replace"
        )

    @arrow_udf("map<string,string>")
    def parse_members_udf(payloads: pa.Array) -> pa.Array:
        # Keep number literals as raw bytes to distinguish them from strings.
        decoder = json.JSONDecoder(
            parse_int=str.encode, parse_float=str.encode, parse_constant=reject_constant
        )

        def parse_object(text: str):
            try:
                document = decoder.decode(text)
                if isinstance(document, dict):
                    return [
                        (to_utf8(key), to_utf8(value))
                        for key, value in document.items()
                    ]
            except (ValueError, RecursionError):
                pass
            return None

        maps = [parse_object(text) if text else None for text in payloads.to_pylist()]
        return pa.array(maps, pa.map_(pa.string(), pa.string()))

    return parse_members_udf(payload)


def drop_json_keys(payload: Column, keys: Collection[str]) -> Column:
    """Remove the given top-level keys from a valid JSON object, keeping other members verbatim."""

    @arrow_udf("string")
    def drop_keys_udf(payloads: pa.Array) -> pa.Array:
        read_value = json.JSONDecoder(parse_int=str, parse_float=str).raw_decode
        match_separators = re.compile(r"[ \t\r\n:,]*").match

        def drop_keys(text: str) -> str:
            retained_members, end = [], text.index("{") + 1
            while text[start := match_separators(text, end).end()] != "}":
                key, end = read_value(text, start)
                _, end = read_value(text, match_separators(text, end).end())
                if key not in keys:
                    retained_members.append(text[start:end])
            return "{" + ",".join(retained_members) + "}"

        return pa.array(
            [text and drop_keys(text) for text in payloads.to_pylist()], pa.string()
        )

    return drop_keys_udf(payload)


def normalize_json_line(payload: Column) -> Column:
    """Collapse valid JSON to a single line and unescape its non-ASCII characters."""
    # Tokenize into surrogate pairs, other non-ASCII escapes, backslash escapes and literal text.
    escape_pattern = r"\\u(?i:d[89ab]..\\ud[c-f]..|(?!00[0-7]|d[89a-f])....)"
    tokens = regexp_extract_all(payload, lit(rf"{escape_pattern}|\\.|[^\\]+"), 0)

    def unescape(token: Column) -> Column:
        character = decode(unhex(replace(token, lit("\\u"))), "UTF-16BE")
        return when(token.startswith("\\u") & (length(token) > 2), character).otherwise(
            token
        )

    return regexp_replace(concat_ws("", transform(tokens, unescape)), "[\r\n]", " ")


def to_json_object(*fields: Column | str) -> Column:
    """Serialize fields in order as compact JSON, including nulls and leaving non-ASCII unescaped."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def _get_variant_string(variant: Column | str, path: str) -> Column:
    # Only JSON strings can be cast to binary, so one lookup checks the type and extracts the value.
    return try_variant_get(variant, path, "binary").cast("string")
