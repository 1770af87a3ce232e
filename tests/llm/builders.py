"""Builders for small test corpora. All texts, names and sources are synthetic."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable
from functools import cache

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from seriescast.schemas import LONG, STRING, schema

DOCUMENTS = schema(doc_id=LONG, text=STRING, lang=STRING, source=STRING)

EDGE_CASE_TEXTS = [None, "", " \t\r\n\x0b\x0c", "one", "\n\nTwo  Words\n"]
EDGE_CASE_TEXTS += ["\u00a0no\u2003break\x00\x1f \U0001f326\u00e9 \u4e2d"]

# Column names that the operators use internally, plus one that Spark would parse as a nested field path.
CLASHING_NAMES = [
    "row",
    "row_key",
    "size",
    "count",
    "token",
    "line",
    "group",
    "removed",
    "shard",
    "_salt",
    "a.b",
]


def table(
    spark: SparkSession, table_schema: StructType, rows: Iterable[tuple]
) -> DataFrame:
    records = [dict(zip(table_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(table_schema)), table_schema
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text, lang, source)`` tuples. Trailing fields may be omitted."""
    return table(spark, DOCUMENTS, rows)


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in [*CLASHING_NAMES, *extra_names])
    )


def random_text(seed: int, n_words: int, letters: tuple[int, int] = (3, 7)) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ghijklmnopqrstuvw", k=rng.randint(*letters)))
        for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\x0b\x0c\r]+", text or "")


def plain_terms(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def items(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a benchmark DataFrame from ``(item_id, text)`` tuples."""
    return table(spark, schema(item_id=LONG, text=STRING), rows)


def run_corpus_sql(folder: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with a folder's documents and benchmark as views."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def plain_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def encode_text(
    text: str | None, eos_id: int, name: str = "byte_bpe_50k.json"
) -> list[int]:
    return [
        *plain_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]
