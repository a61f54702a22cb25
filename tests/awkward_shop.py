"""Small shop datasets covering edge cases. All values, including corrupted ones, are synthetic.

Values are drawn from short lists so that ties, duplicates, shared keys and boundary values are common.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopwarden.operators.events import PAGE_TYPES
from shopwarden.plans.ingest import DEVICE_KEYS
from shopwarden.plans.orders import CONTACT_COLUMNS
from shopwarden.sources.datasets import SCHEMAS

FILES_PER_DATASET = 3
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
HARD_SPACE = "\N{NO-BREAK SPACE}"
MIDNIGHT = datetime(2024, 2, 29, tzinfo=UTC)
ABSENT = object()

TERM_LISTS = {
    "plain": f"Blorp\r\nblorp\nx\n{WIDE_SPACE}坏蛋{HARD_SPACE}\n\n#tag\na.c\n🦠\n🦠🦠\nｚｚ",
    "delimited": (
        "ab|abc| bcd ||\n # note|blorp\n坏|坏蛋|a.c|%_\\\n**|Zonkers|🦠🦠🦠🦠|ｚｚｚｚ\n"
        "ab|quux|wibble|wobble|x,y"
    ),
    "graded": (
        "wobble,P2\nab,P0\n abc , P1 \nab,P1\nno comma\n,P0\nquux,\n坏蛋,p0\na.c,P0,x\n"
        "Zonkers,P0\nwibble,P9"
    ),
    "p0_keywords": f"onk\n \n蛋{WIDE_SPACE}",
    "p1_keywords": "uu\n\nonk",
}
PHRASES = [
    *(
        "abcd ab",
        "BLORP",
        "坏蛋",
        "a.c",
        "axc",
        "%_\\",
        "**",
        "Zonkers",
        "🦠🦠🦠🦠",
        "ｚｚｚｚ",
        "quux",
    ),
    *(
        "wibble",
        "wobble",
        "x,y",
        "#tag",
        "很好",
        "fine",
        ' "said" ',
        "\r\n",
        "\r",
        "\t\x1f",
        "é",
    ),
]
TITLES = [
    *(
        "acme丨Trail 男士夹克 L",
        " ACME 丨男士夹克",
        "acme丨Trail",
        "丨Trail 夹克",
        "Trail 夹克",
        " Trail ",
    ),
    *(
        "a丨b丨夹克",
        "a丨b 夹克\n",
        "a丨b 夹克\n赠品",
        "a\nb丨c\nd 夹克",
        "😀 鿔 夹克",
        " 丨x 夹",
        "丨",
        "café",
    ),
    *("新丨Tent 帐篷".encode(codec).decode("latin-1") for codec in ("utf-8", "gbk")),
    *("b" * 120 + "丨" + "e" * 210 + "夹" * 310, HARD_SPACE * 2, "", None),
]
USERS = ["busy"] * 12 + [f"u{n}" for n in range(16)]
USERS += ["U1", "u1 ", "😀", "ｚ", "u" * 256, "", "default_user", None]
PRODUCTS = [*(f"p{n}" for n in range(14)), "", "p" * 256]
PAGE_TYPE_VALUES = [
    *PAGE_TYPES,
    *PAGE_TYPES,
    "payment",
    "search",
    "Home",
    "unknown",
    "",
    None,
]
IP_ADDRESSES = [
    *(
        "10.0.0.1",
        "10.0.0.255",
        "10.0.1.0",
        " 10.0.2.7\t",
        "010.001.000.009",
        "10.200.0.1",
    ),
    *("11.0.0.0", "0.0.0.0", "255.255.255.255"),
    *("10.0.0.256", "10.0.0", "10.0.0.1.2", "1０.0.0.1", "::1", "", None),
]
KEYWORDS = ["帐篷", "Tent", " tent ", "two words", WIDE_SPACE, "", None]
AMOUNTS = [
    *map(Decimal, ("0.00", "-5.50", "19.90", "100.00", "9999999999999999.99")),
    None,
]
NAMES = ["Ann", "Ann ", "名字", "#hash", "n" * 256, "", None]
LEVELS = ["CRITICAL", "HIGH", "MEDIUM", "LOW", "LOW", "low", None]
INSULTS = ["scummy", "loser", "moron", "clown", "trash", "pathetic", "IDIOT", "kind"]
FLAGS = [True, False, False, None]
BASE_IP = 10 << 24
IP_RANGES = [
    (BASE_IP, BASE_IP + 2**24 - 1, "wide"),
    (BASE_IP, BASE_IP + 255, "first"),
    (BASE_IP, BASE_IP + 255, "repeated"),
    (BASE_IP + 255, BASE_IP + 256, "straddling"),
    (BASE_IP + 600, BASE_IP + 1, "reversed"),
    (BASE_IP + 519, BASE_IP + 519, None),
    (BASE_IP + 65_000, BASE_IP + 140_000, ""),
    (-5, 0, "lowest"),
    (2**32 - 1, 2**40, "highest"),
]


class _ShopDataGenerator(random.Random):
    def some(self, values: list, max_count: int) -> list:
        return self.choices(values, k=self.randint(0, max_count))

    def maybe(self, value):
        return None if self.random() < 0.1 else value

    def moment(self) -> datetime:
        offset = timedelta(
            days=self.choice([0, 0, 0, 1, 2, 9]), minutes=30 * self.randint(-5, 5)
        )
        return (
            MIDNIGHT
            + offset
            + timedelta(microseconds=self.choice([0, 0, 0, 1, 1000, 120_000]))
        )

    def epoch(self) -> Decimal:
        seconds = Decimal(str(self.moment().timestamp()))
        edge_cases = [
            "0",
            "-0.5",
            "-1",
            "9999999999",
            "10000000000",
            "253402300799999",
            "253402300800000",
        ]
        is_edge_case = self.random() < 0.05
        value = (
            Decimal(self.choice(edge_cases))
            if is_edge_case
            else seconds * self.choice([1, 1000])
        )
        return value.quantize(Decimal("0.001"))

    def json_epoch(self):
        value = self.epoch()
        edge_cases = [
            ABSENT,
            None,
            "",
            "soon",
            "12.5",
            " 12",
            "-3",
            True,
            [1],
            {"ts": 1},
            10**30,
        ]
        typical_values = [int(value), int(value), float(value), str(int(value))]
        return self.choice([*typical_values, self.choice(edge_cases)])

    def text(self) -> str | None:
        padding = "好" * self.choice([0, 0, 0, 0, 95, 96, 1100])
        return self.maybe(padding + "".join(self.some(PHRASES, 5)))

    def payload(self, value) -> str | None:
        if isinstance(value, dict):
            value = {key: item for key, item in value.items() if item is not ABSENT}
        json_options = {
            "ensure_ascii": self.random() < 0.3,
            "indent": self.choice([None, None, 1]),
        }
        text = json.dumps(value, **json_options)
        if self.random() < 0.12:
            malformed = [f"[{text}]", text[:-2], f"{text} #end", text * 2]
            return self.choice([None, "", " ", "null", "5", '"ping"', *malformed])
        return self.choice([text, text, f" {text}\r\n"])

    def with_copies(self, rows: list) -> list:
        return rows + self.choices(rows, k=len(rows) // 8) + rows[:1] * (len(rows) // 8)

    def order_id(self) -> str | None:
        return self.maybe(f"o{self.randint(0, 130)}")

    def event(self, index: int) -> dict:
        user = self.choice(USERS)
        user_devices = [
            f"d{USERS.index(user) + offset}" for offset in (0, 0, 0, 0, 0, 0, 100, 100)
        ]
        shared_devices = [f"d{USERS.index(user) + 1}"] * (USERS.index(user) % 5 != 0)
        device = {
            "brand": self.choice(["Acme", " acme", "", None]),
            "plat": self.choice(["ios", f"IOS{WIDE_SPACE}", "Unknown", None]),
            "userkey": self.choice(
                [*user_devices, *shared_devices, "Unknown", "", None]
            ),
        }
        return {
            "log_id": f"e{index}",
            "device": self.maybe(device),
            "gis": self.maybe({"ip": self.choice(IP_ADDRESSES)}),
            "network": self.maybe({"net": "wifi"}),
            "log_type": self.choice(PAGE_TYPE_VALUES),
            "ts": self.maybe(self.epoch()),
            "product_id": self.choice(PRODUCTS),
            "order_id": self.maybe(f"o{self.randint(0, 12)}"),
            "user_id": user,
            "keywords": self.maybe(self.some(KEYWORDS, 4)),
        }

    def order(self, index: int) -> dict:
        return {
            "order_id": f"o{index}" + "x" * 300 * (index == 50),
            "user_id": self.choice(USERS),
            "product_id": self.choice(PRODUCTS),
            **{
                name: self.choice(NAMES)
                for name in ("user_name", "phone_number", "product_link")
            },
            **{
                name: self.choice(NAMES)
                for name in ("color", "size", "item_id", "material")
            },
            "shipping_address": self.choice(NAMES),
            "sale_num": self.choice([1, 2, 0, -1, 2**31 - 1, None]),
            "sale_amount": self.choice(AMOUNTS),
            "total_amount": self.choice(AMOUNTS),
            "product_name": self.choice(TITLES),
            "is_online_sales": self.choice(FLAGS),
            "recommendations_product_ids": self.maybe(
                self.some([*PRODUCTS[-4:], None], 20)
            ),
            "ds": self.maybe(self.moment().replace(microsecond=0)),
            "ts": self.epoch(),
        }

    def crawl(self) -> dict:
        return {
            "product_id": self.maybe(self.choice(PRODUCTS[2:])),
            "product_desc": self.choice(TITLES),
            "sale_amount": self.choice(AMOUNTS),
            "material": self.choice(NAMES),
            "color_list": self.maybe(self.some(["red", None], 2)),
            "size_list": self.maybe(self.some(["M"], 1)),
            "recommendations_product_id": self.maybe(self.some([*PRODUCTS, None], 6)),
            "ts": self.choice([*[int(self.moment().timestamp())] * 9, None, -1, 2**62]),
        }

    def message(self) -> tuple[str, str | None]:
        topic = self.choice(["comments"] * 4 + ["logs"] * 4 + ["warnings", "windows"])
        if topic == "comments":
            edge_cases = [
                ABSENT,
                None,
                False,
                0,
                0.0,
                [],
                {},
                True,
                5,
                ["blorp"],
                {"text": "blorp"},
            ]
            value = {
                "user_comment": (
                    self.choice(edge_cases) if self.random() < 0.2 else self.text()
                ),
                "user_id": self.choice(
                    [*USERS, ABSENT, 7, 1.5, {"z": "😀", "a": [1, None]}]
                ),
                "order_id": self.choice([self.order_id(), "o1", "o2", ABSENT, True]),
                "ds": self.choice(
                    ["2024-02-29 00:00:00", "d" * 20, "d" * 21, None, ABSENT]
                ),
                "ts": self.json_epoch(),
                "is_sensitive": self.choice([ABSENT, ABSENT, True, "no"]),
                "😀": self.choice([ABSENT, {"b": [0.25, None], "a": {}}]),
                "ｚ.y": self.choice([ABSENT, None]),
            }
        elif topic == "logs":
            value = {**self.event(self.randint(0, 250)), "ts": self.json_epoch()}
            if self.random() < 0.3:
                value[self.choice(list(value))] = self.choice(
                    [ABSENT, "", "text", 5, [1, "Tent"]]
                )
        elif topic == "warnings":
            block_timestamp = self.choice([ABSENT, self.json_epoch()])
            value = {"block_timestamp": block_timestamp, "timestamp": self.json_epoch()}
        else:
            window_start = self.json_epoch()
            window = (
                {} if window_start is ABSENT else {"window_start_time": window_start}
            )
            value = self.some(
                [window, window, window, {"window_start_time": 1}, None, 3], 4
            )
        return topic, self.payload(value)

    def write(self) -> dict:
        column_names = [
            "nick",
            "city",
            "City",
            "points",
            "vip",
            "geo.zone",
            "备注",
            " ",
            "",
        ]
        values = ["text", "", None, 7, 0.25, True, [], {"z": "😀\n", "a": [1, None]}]
        cells = {name: self.choice(values) for name in self.some(column_names, 3)}
        return {
            "arrived_at": self.moment(),
            "row_key": self.choice(
                [*USERS[:-1], *map(str, self.sample(range(300), 25))]
            ),
            "op": self.choice(["put"] * 8 + ["delete", "PUT"]),
            "payload": self.payload({**cells, "ts_ms": self.json_epoch()}),
        }

    def device_line(self) -> str:
        record = {
            key: self.choice(["a", "设备", "", None])
            for key in self.sample(DEVICE_KEYS, 11)
        }
        edge_cases = [14, 14.0, True, {"z": 1, "a": "😀"}, ABSENT]
        record[self.choice([*DEVICE_KEYS, "BRAND", "extra"])] = self.choice(edge_cases)
        return self.choice(["", WIDE_SPACE]) + (self.payload(record) or "").replace(
            "\n", "\r"
        )

    def enriched(self) -> dict:
        text_columns = (
            "user_name",
            "product_name",
            "brand",
            "english_name",
            "chinese_name",
        )
        return {
            **{
                name: self.choice([*NAMES, *PHRASES, "None", '""', "\\"])
                for name in text_columns
            },
            "order_id": self.choice([self.order_id(), "#1", ""]),
            "user_id": self.choice(USERS),
            "product_id": self.choice(PRODUCTS),
            "total_amount": self.choice(AMOUNTS),
            "ai_review": self.choice([self.text(), "quux wibble", "fine"]),
            "has_sensitive_content": self.choice(FLAGS),
            "sensitive_words": self.choice(["wibble,quux,,quux", "ab,gone", "", None]),
            "violation_handled": self.choice(FLAGS),
            "ds": self.maybe(date(2024, 1, self.randint(1, 3))),
            "created_time": self.maybe(self.moment()),
        }

    def violation(self) -> dict:
        return {
            "user_id": self.choice([*USERS[10:], "stranger"]),
            "violation_level": self.choice(LEVELS),
            "p0_count": self.maybe(1),
            "handled": self.choice(FLAGS),
            "created_time": self.maybe(self.moment()),
        }

    def datasets(self) -> dict[str, list[dict]]:
        messages = self.with_copies([self.message() for _ in range(900)]) + [
            ("silent", None)
        ]
        lines = [
            (name, line)
            for name, text in TERM_LISTS.items()
            for line in text.split("\n")
        ]
        known_users = sorted(set(USERS[:-1]) - {"u3", "u4", "busy"}) + ["idle"]
        return {
            "behavior_logs": self.with_copies([self.event(n) for n in range(1200)]),
            "order_details": self.with_copies([self.order(n) for n in range(120)]),
            "order_reviews": [
                {
                    "review_id": n,
                    "order_id": self.order_id(),
                    "user_id": self.choice(USERS),
                    "ai_review": self.text(),
                    "posted_at": self.maybe(self.moment()),
                    "sentiment": self.choice(
                        ["positive", "neutral", "negative", "Good", None]
                    ),
                    "abusive": self.choice(FLAGS),
                }
                for n in range(-3, 200)
            ],
            "topic_messages": [
                {
                    "msg_id": n,
                    "topic": topic,
                    "arrived_at": self.moment(),
                    "payload": payload,
                }
                for n, (topic, payload) in enumerate(messages)
            ],
            "product_catalog": [{"id": n, **self.crawl()} for n in range(130)],
            "user_profiles": [
                {
                    "user_id": user,
                    **{name: self.choice(NAMES) for name in CONTACT_COLUMNS},
                }
                for user in known_users
            ],
            "device_lines": [
                {
                    "line_id": n,
                    "object_path": f"a/{n % 5}.log",
                    "raw_line": self.device_line(),
                }
                for n in range(150)
            ],
            "keyed_writes": [{"seq": n, **self.write()} for n in range(-5, 500)],
            "enriched_history": [
                {"id": n, **self.enriched()} for n in range(-3, 300, 3)
            ],
            "violation_history": [
                {"id": n, **self.violation()} for n in range(0, 120, 2)
            ],
            "lexicon_lines": [
                {"line_id": n, "file_name": name, "raw_line": line}
                for n, (name, line) in enumerate(lines)
            ],
            "ip_ranges": [
                {
                    "range_id": n,
                    "ip_from": ip_from,
                    "ip_to": ip_to,
                    "province": province,
                }
                for n, (ip_from, ip_to, province) in enumerate(IP_RANGES)
            ],
            "documents": [
                {"doc_id": n, "text": self.maybe(" ".join(self.some(INSULTS, 4)))}
                for n in range(80)
            ],
        }


def write_edge_case_datasets(output_dir: Path, seed: int = 1) -> str:
    """Generate each dataset and write its rows in random order across multiple Parquet files."""
    generator = _ShopDataGenerator(seed)
    for name, rows in generator.datasets().items():
        generator.shuffle(rows)
        write_dataset(output_dir, name, rows, FILES_PER_DATASET)
    return str(output_dir)


def write_datasets(output_dir: Path, **datasets: list[dict]) -> str:
    """Write all datasets, leaving unspecified ones empty. Omitted columns are null."""
    for name in SCHEMAS:
        write_dataset(output_dir, name, datasets.get(name, []))
    return str(output_dir)


def write_dataset(
    output_dir: Path, name: str, rows: list[dict], files: int = 1
) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    dataset_dir = output_dir / f"{name}.parquet"
    dataset_dir.mkdir(parents=True)
    for file_index in range(files):
        part = pa.Table.from_pylist(rows[file_index::files], schema)
        pq.write_table(part, dataset_dir / f"part-{file_index}.parquet")
