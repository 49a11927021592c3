"""Small test corpora. All words and texts are synthetic."""

import random
import re
from collections.abc import Iterable, Mapping
from pathlib import Path
from zlib import crc32

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quotemill.llm.tables import SCHEMAS
from tests.support import make_arrow_table, make_df

_SYLLABLES = "ba ke mi no ru sa te vo li da".split()
VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ("", "n", "lé", "sta")
]

# Inputs that commonly break text operators.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünï cödé 漢字 🙂",
    "nul\x00byte",
    "x" * 70_000,
]


def generate_words(seed: int, length: int) -> list[str]:
    return random.Random(seed).choices(VOCABULARY, k=length)


def apply_random_edits(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        index, (num_removed, num_added) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[index : index + num_removed] = rng.choices(VOCABULARY, k=num_added)
    return words


def tokenize(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def make_document_rows(texts: Iterable[str | list[str] | None]) -> list[dict]:
    """Build document rows with IDs starting at 0. Word lists are joined with spaces."""
    joined = (" ".join(text) if isinstance(text, list) else text for text in texts)
    return [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(joined)]


def documents(
    spark: SparkSession, rows: Iterable[Mapping], *extra_columns: str
) -> DataFrame:
    """Build a documents DataFrame, with each of ``extra_columns`` set to the literal ``mine``."""
    df = make_df(spark, SCHEMAS["documents"], rows)
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in extra_columns))


def write_corpus(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all corpus tables to ``folder`` and return its path. Omitted tables are left empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_corpus_sql(data_dir: str, statement: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: crc32(text.encode()), [str], int
        )
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).fetchall()
