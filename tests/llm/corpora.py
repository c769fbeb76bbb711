"""Small synthetic corpora and reference implementations for checking results."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row kept copies group fences outliers n_words base_failed _words ids start name content "
    "digest identity blob rules findings masked node block signature root score quality length "
    "capture pattern action"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(n_words: int, seed: int, syllables: int = 3) -> str:
    """Generate synthetic text with twelve words per line."""
    rng = random.Random(seed)
    parts = "ba ce di fo gu ha je ki lo mu na pe ré si tö".split()
    words = [
        "".join(rng.choices(parts, k=rng.randint(1, syllables))) for _ in range(n_words)
    ]
    return "\n".join(" ".join(words[i : i + 12]) for i in range(0, n_words, 12))


def tokenizer_edge_cases() -> list[str]:
    """Generate random strings that exercise the special cases of a tokenizer's split pattern."""
    parts = [*"ab1.,'éà😀漢 \n\r\t\0\x1c\x85\xa0\xad\u0301\u180e\u2003\u3000"]
    parts += ["  ", "'s", "the", "ing"]
    rng = random.Random(1)
    return ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(2000)]


def documents(spark: SparkSession, records: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` tuples."""
    with_defaults = [(*row, "en", "web")[:4] for row in records]
    return table(
        spark,
        [(*row, len(row[1]) if row[1] else None) for row in with_defaults],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def run_corpus_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the ``documents`` table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(query).to_arrow_table()


def sort_nulls_first(records: list[tuple]) -> list[tuple]:
    """Sort records with nulls first, matching the order of ``tests.support.rows``."""
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


EDGE_CASE_ROWS = [
    (1, prose(80, 1), "en", "web"),
    (1, prose(80, 1), "en", "web"),
    (1, prose(70, 2), "en", "web"),
    (2, None, None, None),
    (3, "", "en", None),
    (4, " \t\n\x0b\x0c\r ", None, "web"),
    (None, prose(60, 3), "en", "web"),
    (None, prose(80, 1), None, None),
    (5, "one", "en", "web"),
    (
        6,
        "Ünï\u00a0çode 😀 漢字\u2003 it's  \n\n\x00 a\x1fb\u0085 c <|endoftext|> 12 ",
        "xx",
        "web",
    ),
    (7, prose(30_000, 4), "en", "web"),
    (-8, "a b c a b c\nsame line\n \n \nsame line\n#$%|", "en", "web"),
    (2**40, prose(80, 1).replace(" ", "  "), "de", "news"),
]
