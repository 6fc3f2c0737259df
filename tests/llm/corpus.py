"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}
# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = "doc_key row kept removed_lines edited count words lines host set group start is_first leaks a.b".split()


def table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table of documents from ``(doc_id, text[, lang[, source]])`` tuples."""
    defaults = {"lang": "en", "source": "site"}
    records = [
        defaults
        | dict(zip(COLUMNS, row))
        | {"n_chars": None if row[1] is None else len(row[1])}
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(COLUMNS))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of documents, with extra columns that collide with the operators' internal columns."""
    return with_colliding_columns(spark.createDataFrame(table(rows)))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in COLLIDING_COLUMNS))


def random_text(
    seed: object, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty and blank texts, a duplicate row and ID, and a very long text."""
    duplicate_row = (9003, "\n".join(random_text(("twice", n), 30) for n in range(4)))
    return [
        (9000, None),
        (9001, ""),
        (9002, " \n\t\n"),
        duplicate_row,
        duplicate_row,
        (9004, random_text("one", 70)),
        (9004, random_text("other", 70)),
        (None, random_text("no id", 70)),
        (None, None, None, None),
        (9005, random_text("no labels", 70), None, None),
        (-7, "\N{GRINNING FACE} \x00 日本語 " + random_text("wide", 70)),
        (9006, "\n".join(random_text(("long", n), 40) for n in range(1200))),
    ]


def read_sample_rows(folder: str, table_name: str = "documents") -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()
    ]


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )
