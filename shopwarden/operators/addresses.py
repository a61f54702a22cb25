"""IPv4 address lookup against possibly overlapping ranges, without a range join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    shiftright,
    struct,
    when,
)

from shopwarden.functions.identifiers import ipv4_to_long
from shopwarden.functions.numbers import zero_if_null
from shopwarden.functions.text import unknown_if_empty
from shopwarden.operators.joins import skew_join
from shopwarden.sources.folders import write_parquet
from shopwarden.sources.scratch import get_shared_folder

MAX_IPV4_ADDRESS = 2**32 - 1
# Ranges are split into CIDR blocks of 2**bits addresses: /32, /28 and so on up to /4 networks.
_STEP_BITS = 4
BLOCK_BITS = range(0, 32, _STEP_BITS)
MAX_BROADCAST_BYTES = 64 << 20
# In-memory size of a block, excluding its province.
_BLOCK_BYTES = 96


class IpRangeIndex:
    """Finds the narrowest range containing an address, breaking ties by lowest `range_id`.

    Each range is decomposed into a few CIDR blocks, and each block keeps only its top-ranked range.
    An address belongs to exactly one block of each size, so a lookup takes one equi-join on a
    unique key per block size in use. These joins never fan out, even when ranges overlap. The
    blocks are broadcast if their measured size fits `max_broadcast_bytes`, and shuffled otherwise.
    """

    def __init__(
        self, ranges: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ):
        spark = ranges.sparkSession
        rank = struct(
            (col("ip_to").cast("decimal(20,0)") - col("ip_from")).alias("width"),
            "range_id",
            "province",
        )
        clipped = ranges.select(
            greatest("ip_from", lit(0)).alias("start"),
            (least("ip_to", lit(MAX_IPV4_ADDRESS)) + 1).alias("end"),
            rank.alias("rank"),
        ).filter(col("start") < col("end"))
        exploded = clipped.withColumn("bits", explode(lit(list(BLOCK_BITS))))
        blocks = (
            exploded.select("bits", explode(_cidr_blocks()).alias("number"), "rank")
            .groupBy("bits", _block(col("number"), col("bits")).alias("block"))
            .agg(F.min("rank").alias("rank"))
        )
        path = f"{get_shared_folder(spark, 'addresses').path}/blocks"
        size = F.sum(zero_if_null(octet_length("rank.province")) + _BLOCK_BYTES)
        used_mask = bit_or(call_function("shiftleft", lit(1), col("bits")))
        metrics = write_parquet(
            blocks, path, size=zero_if_null(size), used=zero_if_null(used_mask)
        )
        lookup = spark.read.schema(blocks.schema).parquet(path).select("block", "rank")
        self._blocks = (
            broadcast(lookup) if metrics["size"] <= max_broadcast_bytes else lookup
        )
        self._sizes = [bits for bits in BLOCK_BITS if metrics["used"] >> bits & 1]

    def with_province(self, df: DataFrame, address: Column) -> DataFrame:
        """Add the `province` for a dotted-decimal IPv4 address, defaulting to `unknown`."""
        null_rank = lit(None).cast(self._blocks.schema["rank"].dataType)
        result = df.withColumns({"_address": ipv4_to_long(address), "_best": null_rank})
        for bits in self._sizes:
            keyed = result.withColumn(
                "_block", _block(shiftright("_address", bits), bits)
            )
            joined = skew_join(
                keyed, self._blocks.toDF("_block", "_rank"), "_block", how="left"
            )
            result = joined.withColumn("_best", least("_best", "_rank")).drop("_rank")
        return result.select(
            *df.columns, unknown_if_empty(col("_best.province")).alias("province")
        )


def _block(block_index: Column, bits: Column | int) -> Column:
    """Encode a block's size and its index among blocks of that size as a single join key."""
    return block_index * 32 + bits


def _cidr_blocks() -> Column:
    """Return the blocks of size 2**`bits` in `[start, end)` not covered by a larger block in it."""

    def get_bounds(bits: Column) -> tuple[Column, Column]:
        first = -call_function("shiftright", -col("start"), bits)
        return first, call_function("shiftright", col("end"), bits)

    def build_range(first: Column, end: Column) -> Column:
        return when(first < end, sequence(first, end - 1)).otherwise(array())

    bits = col("bits")
    first, end = get_bounds(bits)
    covered_from, covered_to = (
        bound * 2**_STEP_BITS for bound in get_bounds(bits + _STEP_BITS)
    )
    return when(
        (covered_from < covered_to) & (bits != BLOCK_BITS[-1]),
        concat(build_range(first, covered_from), build_range(covered_to, end)),
    ).otherwise(build_range(first, end))
