import csv
import random
from datetime import UTC, datetime
from pathlib import Path

from shopwarden.sources.tables import Batch
from shopwarden.sources.text_files import read_lines
from shopwarden.sources.topics import KafkaBroker
from tests.support import assert_same_rows, to_multiset, settings

NOON = datetime(2024, 1, 1, 12, tzinfo=UTC)


def test_file_broker_publishes_batches_idempotently_with_unique_ids(spark, warehouse):
    rows = [("a", "好"), ("a", None), ("b", "")]
    messages = spark.createDataFrame(rows, "topic string, payload string")
    batches = [Batch("job", 1), Batch("job", 1), Batch("job", 11), None]
    assert [warehouse.broker.publish(messages, batch) for batch in batches] == [
        3,
        0,
        3,
        3,
    ]
    assert warehouse.broker.read().select("msg_id").distinct().count() == 9
    assert_same_rows(
        warehouse.broker.read("b").select("key", "payload"), [(None, "")] * 3
    )


def test_kafka_decode_encode_round_trip(spark):
    records = spark.createDataFrame(
        [("t", b"7", "好".encode(), 1, 2, NOON), ("t", None, None, 2, 1, NOON)],
        "topic string, key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    messages = KafkaBroker.decode(records)
    assert_same_rows(
        messages, [(0x20001, "t", NOON, "7", "好"), (0x10002, "t", NOON, None, None)]
    )
    assert_same_rows(
        KafkaBroker.encode(messages), records.select("topic", "key", "value")
    )
    assert KafkaBroker.encode(messages.drop("key")).filter("key is not null").isEmpty()


def test_kafka_source_starts_from_earliest_offset_or_timestamp(spark):
    broker = KafkaBroker(spark, "broker.example:9092")
    assert broker.source_options("a", "b") == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
    }
    assert broker.source_options(since=NOON)["startingTimestamp"] == "1704110400000"


def test_read_lines_preserves_order_across_partitions(spark, tmp_path):
    lines = [f"line {number}\r" for number in range(2000)]
    (tmp_path / "list.txt").write_bytes("\n".join(lines).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        rows = read_lines(spark, str(tmp_path)).orderBy("line_id").collect()
    assert [row.raw_line for row in rows] == lines


def test_csv_backup_overwrites_previous_data_and_preserves_special_characters(
    spark, warehouse
):
    rng = random.Random(1)
    tokens = [*',"\\\n\r\t #\0好😀\N{ZERO WIDTH NO-BREAK SPACE}', "\r\n", "null"]
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 4))) for _ in range(3000)]
    rows = [*zip(texts[::2], texts[1::2]), (None, None), ("first", "second")]
    backup = warehouse.backup("texts")
    backup.overwrite(
        spark.createDataFrame([("earlier", True)], "first string, second boolean")
    )
    assert_same_rows(backup.read(), [("earlier", "1")])

    backup.overwrite(spark.createDataFrame(rows, "first string, second string"))

    expected = [(first or "", second or "") for first, second in rows]
    assert backup.read().columns == ["first", "second"]
    assert_same_rows(backup.read(), expected)
    csv_reader_rows = []
    for path in Path(backup.path).glob("*.csv"):
        assert path.read_bytes().startswith(b"\xef\xbb\xbffirst,second\n")
        with path.open(encoding="utf-8-sig", newline="") as file:
            csv_reader_rows += list(csv.reader(file))[1:]
    assert to_multiset(csv_reader_rows) == to_multiset(expected)
