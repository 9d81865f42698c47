"""Small test corpora. All texts, including the passwords and keys in them, are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyroom.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from tests.support import make_dataframe, write_rows

SYLLABLES = "ba ce di fo gu ha je ki lo mü na pé ri so tu va".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic text with ten words per sentence and three sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


QUESTION = generate_text(100, 30)

EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "Word"),
    (5, "two  WORDS"),
    (6, generate_text(1, 300)),
    (6, generate_text(1, 300)),
    (6, generate_text(2, 120)),
    (7, generate_text(1, 300)),
    (8, generate_text(1, 300) + " Done."),
    (None, generate_text(3, 80)),
    (None, generate_text(4, 80) + "\n" + QUESTION),
    (None, None),
    (-(2**63), generate_text(5, 12_000)),
    (2**63 - 1, "😀 é́ ß İ ΑΣ \x00\x1c\x85  漢字 it's <|endoftext|> " * 30),
    (9, "a" * 40_000),
    (10, "so on and " * 300),
    (
        11,
        f"😀 {generate_text(6, 60)} Password = 'hunter22', AKIA{'EXAMPLE0' * 2} {'0123456789abcdef' * 2}.",
    ),
    (12, generate_text(7, 60) + " " + QUESTION.upper()),
    (13, "Same line.\n\n \nSame line.\r\n \nSame line.\n"),
]

EDGE_CASE_PAGES = [
    (
        1,
        "http://a.example/1",
        f"<nav>Home</nav><article><h1>One &amp; all</h1><p>{generate_text(1, 9000)}</article>",
    ),
    (
        2,
        "http://a.example/2",
        "<nav>Home</nav><article><h1>Two</h1><p> Short\n one </article>",
    ),
    (
        2,
        "http://a.example/2",
        "<nav>Home</nav><article><h1>Two</h1><p> Short\n one </article>",
    ),
    (3, "http://a.example/3", None),
    (4, "http://b.example", ""),
    (None, None, "<article><p>Nowhere 😀</p></article>"),
]


def write_corpus(
    data_dir: Path, documents=(), pages=(), benchmark=(), labels=()
) -> str:
    document_rows = [{"doc_id": doc_id, "text": text} for doc_id, text in documents]
    for table, rows in [
        (DOCUMENTS, document_rows),
        (PAGES, pages),
        (BENCHMARK, benchmark),
        (LABELS, labels),
    ]:
        write_rows(data_dir / f"{table.name}.parquet", table.schema, rows)
    return str(data_dir)


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def read_documents(data_dir: str) -> list[tuple]:
    return read_table_rows(data_dir, "documents", "doc_id", "text")


def numbered(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return make_dataframe(spark, "doc_id bigint, text string", enumerate(texts))
