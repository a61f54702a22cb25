"""Column expressions for repairing text that was incorrectly decoded as Latin-1 (mojibake)."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, encode, try_validate_utf8, when


def mojibake_candidate_bytes(text: Column) -> Column:
    """Encode text as Latin-1, returning null if it is pure ASCII or cannot be encoded."""
    is_candidate = text.rlike(r"\A[\x00-\x7F]*+[\x80-\xFF][\x00-\xFF]*+\z")
    return when(is_candidate, encode(text, "ISO-8859-1"))


def try_decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null if any are invalid."""
    return try_validate_utf8(data.cast("string"))


def try_decode_gbk(data: Column) -> Column:
    """Decode bytes as GBK (unsupported by Spark's `decode`), returning null if any are invalid."""

    @arrow_udf("string")
    def decode_gbk_udf(values: pa.Array) -> pa.Array:
        def decode(value: bytes) -> str | None:
            try:
                return value.decode("gbk")
            except UnicodeDecodeError:
                return None

        decoded = [
            None if value is None else decode(value) for value in values.to_pylist()
        ]
        return pa.array(decoded, pa.string())

    return decode_gbk_udf(data)
