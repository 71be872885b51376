"""Synthetic documents and helpers for the LLM tests."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources.values import literal_rows


def make_random_words(
    rng: Random, count: int, vocab_size: int = 1_000_000
) -> list[str]:
    digit_to_letter = str.maketrans("0123456789", "aeioubdkms")
    return [
        str(rng.randrange(vocab_size)).translate(digit_to_letter) for _ in range(count)
    ]


def make_random_text(seed: int, num_lines: int, words_per_line: int = 12) -> str:
    rng = Random(seed)
    return "\n".join(
        " ".join(make_random_words(rng, words_per_line, 20_000))
        for _ in range(num_lines)
    )


LONG_TEXT = make_random_text(0, 20_000)

# Null and duplicate ids, duplicate rows, and null, blank, unusual and very long texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f\n"),
    (4, "12 345 !?"),
    (5, "The same row comes twice."),
    (5, "The same row comes twice."),
    (6, "One id with two texts: this is the first."),
    (6, "And here is the second of them."),
    (None, "A row that has no id at all."),
    (None, None),
    (
        -(2**63),
        "İstanbul ΟΔΟΣ e\u0301 \u0301 \u212a 日本語 🙂🙂\u00a0x\u2028y\x00z\x1f ~ a~b",
    ),
    (2**63 - 1, "it's <|endoftext|> we'll<|endoftext|>'s  'd\n\n x"),
    (7, LONG_TEXT),
    (8, "ab" * 30_000),
]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return literal_rows(spark, rows, "doc_id bigint, text string")


def with_clashing_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns that collide with the operators' internal columns and `output_columns`."""
    internal_columns = (
        "id",
        "content",
        "doc",
        "given",
        "computed",
        "row",
        "count",
        "label",
        "_slice",
        "a.b",
    )
    return df.withColumns(
        {name: F.lit("extra") for name in (*internal_columns, *output_columns)}
    )


def write_tables(folder: Path, **tables: DataFrame | pa.Table) -> str:
    for name, data in tables.items():
        table = data if isinstance(data, pa.Table) else data.toArrow()
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_stored_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(f"{folder}/{table}.parquet", columns=list(columns)).to_pylist()
    return [tuple(row.values()) for row in rows]


def sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort rows in the same order as `collect_sorted_rows`, with nulls last."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
