"""Synthetic documents and helpers for the corpus tests."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df, sample_folder

SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sha", "é", "vo", "nik", "da", "ßu", "pe")
# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    "row Row_ key salt bucket page name check kept score spans candidates described valid_text fingerprint payload "
    "ids queue block draw start offset length shard vector node noise log_weight first_id"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random pseudo-words. Texts with the same seed share a prefix."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text[, source])`` rows, with the clashing columns added."""
    return with_clashing_columns(
        make_df(spark, "doc_id long, text string, source string", *rows).repartition(3)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add the ``CLASHING_COLUMNS`` and a non-comparable map column with a dot in its name."""
    extra_cols = [F.lit("extra").alias(name) for name in CLASHING_COLUMNS]
    return df.select("*", *extra_cols, F.create_map(F.lit(1), F.lit(2)).alias("a.b"))


def read_sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(f"{sample_folder(scale)}/{table}.parquet").to_pylist()


def query_sample_table(sql: str, table: str, scale: str = "sf0.01") -> list[tuple]:
    """Run a DuckDB query on a sample table and return the sorted rows."""
    return sorted(
        duckdb.read_parquet(f"{sample_folder(scale)}/{table}.parquet")
        .query(table, sql)
        .fetchall()
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


# Null, empty and blank texts, non-Latin scripts, a duplicate row, a duplicate id, null ids, and a very long text.
EDGE_CASE_ROWS = [
    (1, None, "web"),
    (2, "", None),
    (3, " \t\r\n", "web"),
    (4, "東京 🙂 İstanbul été ΟΔΟΣ\x00 ▁ it's <|endoftext|> Ok?!", "books"),
    (5, generate_text(5, 80), "web"),
    (5, generate_text(5, 80), "web"),
    (5, generate_text(6, 80), ""),
    (None, generate_text(7, 80), None),
    (None, None, None),
    (-8, generate_text(8, 200_000), "books"),
]
