"""Synthetic documents, pages and vectors for the corpus operator tests."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import data_folder, make_df, collect_rows

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
PAGES = "page_id long, url string, html string"
EMBEDDINGS = "vec_id long, embedding array<float>"
LABELS = "doc_id long, quality int"

ODD_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  words ",
    "  It's I'LL we've 12,345.6 a--b ...",
    "Café İstanbul ΟΔΟΣ ﬁn ① ǅ ẞ",
    "no break em\u0085next\x1cfile​zero ﻿mark",
    "日本語のテキスト、한국어 한 \U0001f5b1\U0001f469‍\U0001f4bb",
    "a<|endoftext|>B <|ENDOFTEXT|> <s></s><unk> <0x41> ▁marked▁ ▁ </w>",
    "nul\x00byte\r\nnext line\n",
    "a" * 20_000,
    "long text " * 40_000,
]

# Column names that the operators use for intermediate and output columns.
CLASHING_NAMES = """row key node bucket size position origin copies spans terms term document score
    n_tokens token_ids fingerprint leader digest payload serial vector cell _salt""".split()


def generate_text(rng: random.Random, words: int) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    syllables = "ta ne mi so ru ke la vo an el is un or".split()
    sampled_words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", ",", "."]) for word in sampled_words
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from `(doc_id, text)` or `(doc_id, text, source)` tuples."""
    records = [
        (
            doc_id,
            text,
            "en",
            source[0] if source else "web",
            None if text is None else len(text),
        )
        for doc_id, text, *source in rows
    ]
    return make_df(spark, records, DOCUMENTS)


def edge_case_rows(*extra_texts: str) -> list[tuple]:
    """Return edge-case texts with IDs, plus a null ID, a duplicate ID and a duplicate row."""
    rows = [*enumerate([*ODD_TEXTS, *extra_texts])]
    return [
        *rows,
        (None, "a text without an id"),
        (4, "another text of id four"),
        rows[6],
    ]


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    """Add columns, all set to `extra`, whose names could collide with an operator's own columns."""
    return rows.withColumns(dict.fromkeys([*CLASHING_NAMES, "a.b c"], F.lit("extra")))


def read_shared_rows(table: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    """Read the given columns of a shared table without Spark."""
    return collect_rows(
        pq.read_table(f"{data_folder(scale)}/{table}.parquet", columns=[*columns])
    )


def run_sql(sql: str, table: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against one table in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return connection.sql(sql).to_arrow_table()
