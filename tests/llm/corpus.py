"""Small synthetic corpora and reference tokenizers for tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Null, empty, blank and very long texts, duplicate rows, and duplicate and null IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t\r\n "),
    (4, "One"),
    (5, "Ünï ÇODE 😀 é́ ▁ 中文 a\x00b     ﻿ end"),
    (6, "the same row twice over and over"),
    (6, "the same row twice over and over"),
    (6, "another text under that same id"),
    (None, "a text that has no id at all"),
    (None, None),
    (-(2**63), " ".join(f"w{n * n % 7919}" for n in range(60_000))),
    (2**63 - 1, "x" * 20_000),
]

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "found scores spans node path key row_key text_key block seed count a.b".split()
)


def make_df(
    spark: SparkSession, rows, schema: str = "doc_id BIGINT, text STRING"
) -> DataFrame:
    """Create a DataFrame from tuples or plain texts; plain texts get their index as the ID."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    ]
    return spark.createDataFrame(rows_with_ids, schema).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(f"my {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def generate_words(
    rng: random.Random, num_words: int, vocab_size: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
