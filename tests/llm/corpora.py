"""Small test corpora. All texts, credentials and addresses are synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS = pa.schema(
    [
        ("doc_id", "int64"),
        ("text", "string"),
        ("lang", "string"),
        ("source", "string"),
        ("n_chars", "int64"),
    ]
)
LABELS = pa.schema([("doc_id", "int64"), ("quality", "int32"), ("toxic", "int32")])
PAGES = pa.schema([("page_id", "int64"), ("url", "string"), ("html", "string")])

# Names the operators use for their intermediate columns.
CONFLICTING_COLUMNS = (
    "row document result key value count place words found identity first node start end "
    "length offset piece rank high low owner features parts suffix label"
).split()

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://net",
    "http://net/",
    "HTTPS://WWW.Example.NET/en/Page?x=/de/#y",
    "http://example.net/EN/",
    "http://badexample.net/en/",
    "http://example.com/de",
    "http://a.b.example.com/de/x",
    "http://example.com?next=http://example.net/",
    "http://example.com#/de/",
    "http://example.net:8080/",
    "http://ÉCOLE.example.org/fr/\nzeile",
    "http://.org/fr/",
    "http://example.org./fr/",
    "http://" + "a." * 3000 + "example.org/fr/" + "9" * 50_000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    syllables = "ka lo mi ne su ta vé ri po un".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1)
        )
    return words


def generate_edge_case_texts() -> list[str | None]:
    rng = random.Random(5)
    passage = generate_words(rng, 40)
    article = generate_words(rng, 150)
    texts = [
        None,
        "",
        " \t\n\r\x0b\x0c",
        "\n\n",
        "one",
        "One",
        "one two",
        "a\xa0b　c\x1cd",
    ]
    texts += [
        "﻿😀 İstanbul ΣΑΣ 中文没有空格",
        "it's  we'll\n\n x'S <|endoftext|> a<|endoftext|>b \xa0 z",
    ]
    texts += ["echo " * count for count in (34, 35, 36, 300)] + ["tick tock " * 40]
    texts += [
        " ".join(generate_words(rng, 20) + passage[:size] + generate_words(rng, 20))
        for size in (34, 35, 36)
    ]
    texts += [
        "\n".join(generate_words(rng, n % 30) + passage + generate_words(rng, n % 7))
        for n in range(20)
    ]
    texts += [" ".join(article)] * 12 + [
        "\t".join(article).upper(),
        "  ".join(article).title(),
    ]
    texts += [" ".join(apply_random_edits(rng, article, 1 + n % 5)) for n in range(40)]
    texts += [
        " ".join(generate_words(rng, 30_000) + passage),
        "x" * 70_000,
        "x" * 70_001,
    ]
    texts += [
        " ".join(
            generate_words(rng, 60) + [f'😀 token = "{rng.getrandbits(160):040x}"']
        )
        for _ in "ab"
    ]
    texts += [" | ".join(generate_words(rng, 60)) for _ in range(20)]
    return texts


def write_edge_case_corpus(output_dir: Path) -> str:
    """Write a corpus of edge-case texts with null, repeated and negative ids and duplicate rows."""
    rng = random.Random(6)
    texts = list(enumerate(generate_edge_case_texts()))
    texts += [
        (doc_id, " ".join(generate_words(rng, 70)))
        for doc_id in (None, None, 3, 40, -7, 2**62)
    ]
    texts += [
        texts[-1],
        texts[-6],
        texts[0],
        texts[1],
        (None, texts[45][1]),
        (None, None),
    ]
    sources = ["north", "south", "east", None]
    documents = [
        (doc_id, text, None, rng.choice(sources), text and len(text) or None)
        for doc_id, text in texts
    ]
    labels = [
        (doc_id, int("|" not in (text or "")), None) for doc_id, text in texts
    ] + [(9, None, 1), (-1, 1, 0)]
    pages = [(n or None, url, None) for n, url in enumerate(EDGE_CASE_URLS)] * 2
    pages += [(50 + n, f"http://my-casino-{n}.example.org/en/", "") for n in range(3)]
    return write_corpus(output_dir, documents, labels, pages)


def write_corpus(output_dir: Path, documents=(), labels=(), pages=()) -> str:
    tables = {
        "documents": (documents, DOCUMENTS),
        "labels": (labels, LABELS),
        "pages": (pages, PAGES),
    }
    for name, (rows, schema) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        (output_dir / f"{name}.parquet").mkdir()
        for file_index in range(3):
            rows = table.take(pa.array(range(file_index, len(table), 3), pa.int64()))
            pq.write_table(
                rows, output_dir / f"{name}.parquet" / f"{file_index}.parquet"
            )
    return str(output_dir)


def documents(spark, texts, **extra_columns):
    """Create a documents DataFrame from `texts`, with sequential ids starting at 0."""
    columns = {
        "doc_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)
