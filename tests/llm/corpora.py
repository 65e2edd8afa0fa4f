"""Small synthetic corpora for testing the text operators."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from branchtally.statements import build_statement
from tests.support import create_df

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeioué"]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def generate_prose(seed: int | str, n_words: int, words_per_line: int = 12) -> str:
    """Generate sentences of synthetic words, one per line. Different seeds produce no overlapping passages."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.choice([2, 2, 3, 4])))
        for _ in range(n_words)
    ]
    lines = [
        " ".join(words[start : start + words_per_line])
        for start in range(0, n_words, words_per_line)
    ]
    return "\n".join(f"{line.capitalize()}." for line in lines)


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Apply ``n_edits`` random word substitutions, insertions or deletions to ``text``."""
    rng = random.Random(seed)
    words = split_words(text)
    for i in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[f"new{seed}x{i}"], [words[pos], f"add{seed}"], []]
        )
    return " ".join(words)


# Null, empty, whitespace-only, special-character and very long texts; a duplicate row, a duplicate ID and null IDs.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "no\xa0break\u2003wide \x1cfile\x85next \x00 🌿 ñ"),
    (9005, generate_prose("long", 70_000)),
    (9006, generate_prose("twice", 60)),
    (9006, generate_prose("twice", 60)),
    (9007, generate_prose("one id", 60)),
    (9007, generate_prose("same id", 60)),
    (None, generate_prose("no id", 60)),
    (None, None),
    (-(2**63), generate_prose("lowest id", 60)),
]


def create_documents_df(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    return create_df(spark, rows, "doc_id long, text string").repartition(partitions)


def write_table(
    data_dir: Path, name: str, rows: list[tuple], schema: dict[str, pa.DataType]
) -> str:
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(schema)), data_dir / f"{name}.parquet"
    )
    return str(data_dir)


def write_documents(data_dir: Path, rows: list[tuple]) -> str:
    return write_table(
        data_dir, "documents", rows, {"doc_id": pa.int64(), "text": pa.string()}
    )


def run_reference_statement(
    name: str, data_dir: str, table: str = "documents"
) -> pa.Table:
    """Run the DuckDB reference query ``name`` against a single table and return the result."""
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return connection.sql(build_statement(name)).to_arrow_table()
