import random
from ipaddress import IPv4Address

import pytest
from pyspark.sql.functions import col

from shopwarden.operators.addresses import BLOCK_BITS, MAX_IPV4_ADDRESS, IpRangeIndex
from shopwarden.sources.datasets import SCHEMAS
from tests.support import assert_same_rows, executed_plan


@pytest.mark.parametrize(
    ("room", "join"), [(1 << 30, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_selects_narrowest_range_at_every_boundary(spark, as_if_large, room, join):
    rng = random.Random(1)
    ranges = [(0, 0, MAX_IPV4_ADDRESS, "everywhere")]
    for range_id in range(1, 120):
        low = rng.getrandbits(rng.choice([4, 12, 20, 28])) << rng.choice([0, 4])
        ranges.append(
            (
                range_id,
                low,
                low + rng.getrandbits(rng.randint(1, 27)) - 1,
                f"r{range_id}",
            )
        )
    boundaries = [boundary for _, low, high, _ in ranges for boundary in (low, high)]
    ips = {
        boundary + offset for boundary in boundaries for offset in (-256, -1, 0, 1, 256)
    }
    ips |= {rng.getrandbits(28) for _ in range(300)}

    def lookup_province(address):
        return min(
            (hi - lo, i, name) for i, lo, hi, name in ranges if lo <= address <= hi
        )[2]

    expected = [
        (str(IPv4Address(ip)), lookup_province(ip))
        for ip in ips
        if 0 <= ip <= MAX_IPV4_ADDRESS
    ]
    schema = "range_id bigint, ip_from bigint, ip_to bigint, province string"
    addresses = spark.createDataFrame([row[:1] for row in expected], "ip string")

    index = IpRangeIndex(
        spark.createDataFrame(ranges, schema), max_broadcast_bytes=room
    )

    enriched_df = index.with_province(addresses, col("ip"))

    assert_same_rows(enriched_df, expected)
    assert executed_plan(enriched_df).count(join) == len(BLOCK_BITS)


def test_skips_joins_for_unused_block_sizes(spark):
    ranges = spark.createDataFrame(
        [(1, 256, 1023, "here")], SCHEMAS["ip_ranges"].rpartition(",")[0]
    )
    addresses = spark.createDataFrame([("0.0.3.7",), ("0.0.4.0",)], "ip string")
    enriched_df = IpRangeIndex(ranges).with_province(addresses, col("ip"))
    assert_same_rows(enriched_df.select("province"), [("here",), ("unknown",)])
    assert executed_plan(enriched_df).count("Join") == 1
