"""Helpers for building small test corpora. All texts defined here are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tierwell.session import create_metadata_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "12 34 !!",
    "nul\0byte\0\0",
    "Größe İstanbul e\u0301 日本語のテキスト 😀👩‍👩‍👧",
    "no\u00a0break\u2003 wide\u2028line\x85next\x1cfile\r\n\r\nend  ",
]

# Column names that operators use internally or add to their output.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "size",
    "block",
    "range",
    "group",
    "_salt",
    "score",
    "a.b c",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: object, n_words: int, syllables: str = "ka lo mi ne su ta ri vo pe du"
) -> str:
    """Generate text from random pseudo-words. Texts with different seeds share no long passage."""
    rng = random.Random(str(seed))
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int], suffix: object = "") -> str:
    """Replace the words at ``positions`` with placeholder words."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"new{position}x{suffix}"
    return " ".join(words)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and ``extra_schema`` columns in up to 3 partitions."""
    schema = ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    return create_metadata_df(spark, rows, schema).coalesce(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def sample_rows(
    data_root: Path, table: str = "documents", scale: str = "sf0.001"
) -> list[dict]:
    return pq.read_table(data_root / scale / f"{table}.parquet").to_pylist()


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
