"""Shared documents and assertion helpers for the corpus tests. All texts are synthetic."""

from __future__ import annotations

import contextlib
import io
import random
import re
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from tablewright.sources.tables import source_path
from tests.comparison import assert_rows_equal

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally.
_INTERNAL_COLUMN_NAMES = """row row_hash key copies left content digest salt salted kept size quality draw words
    lines chars statistics label score host fingerprint first hashes shard region slot weight target
    word count piece_ids verdict rule path gram uses""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int, num_words: int, syllables: str = "ba de ki lo mu na re si to vu"
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


LONG_TEXT = generate_text(0, 60_000)

EDGE_CASE_DOCUMENTS = [
    (1, None, "aa", "web"),
    (2, "", None, "web"),
    (3, " \t\n\x0b\x0c\r", "aa", None),
    (None, "one", "bb", "books"),
    (None, None, None, None),
    (4, "Tie  of\tTWO ids", "aa", "books"),
    (4, "Tie of TWO ids", "aa", "books"),
    (4, "the same id with another text", "bb", "é"),
    *[(5, generate_text(1, 30), "bb", "web")] * 3,
    (-(2**63), "É ß İ \x00 a\u00a0b ▁ 😀 \U0010ffff <s> 漢字", "aa", "Z"),
    (2**63 - 1, LONG_TEXT, "aa", "web"),
    (6, LONG_TEXT + " end", "bb", "web"),
    (7, "x" * 3000, "aa", ""),
    (8, "12 + 34 = 46 ### |", "aa", "web"),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: lit("extra") for name in _INTERNAL_COLUMN_NAMES}
    return df.withColumns({**extra_columns, "a.b`c": create_map(lit(1), lit(2))})


def read_pandas(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(source_path(data_dir, table_name))


def write_documents(docs: DataFrame, output_dir: Path) -> str:
    docs.write.parquet(source_path(str(output_dir), "documents"))
    return str(output_dir)


def assert_matches_corpus_sql(
    result: DataFrame, sql: str, data_dir: str, table_name: str
) -> None:
    path = Path(source_path(data_dir, table_name))
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).to_view(table_name)
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert_rows_equal(result, expected.fetchall())


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()
