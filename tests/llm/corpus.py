"""Helpers for building small test corpora. All texts are synthetic."""

import hashlib
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import as_dicts
from wagelens.sources.tables import create_local_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"
BENCHMARK_SCHEMA = "item_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "two words",
    "no\u00a0break\u2003space\x1cand\x85more",
    "nul\x00byte É é 😀 日本語のテキスト",
    "x" * 70_000,
    "ab " * 9_000,
]

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "n row count shard words lines windows kept group scope limits digest set_id copies findings bands "
    "starts word ids host path rule verdict prefix payload refers_to offset pieces segment _hot _slice"
).split()


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate lines of random words in which longer word n-grams rarely repeat."""
    syllables = "an be co de en fo ga hi in jo ka lu me no or pa re si tu ve".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + (".\n" if rng.random() < 0.08 else " ") for word in words
    ).strip()


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply random word substitutions, insertions and deletions to the text."""
    words = text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        num_removed, num_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[position : position + num_removed] = [
            f"edit{rng.randrange(5)}"
        ] * num_added
    return " ".join(words)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of English documents from a single source, with ids starting at 0."""
    rows = (
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    )
    return create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in CLASHING_COLUMNS if name not in df.columns}
    )


def make_dirty_input(df: DataFrame) -> DataFrame:
    """Duplicate every row, add a third copy with a null id (the first column), and add clashing columns."""
    null_id_df = df.withColumn(df.columns[0], F.lit(None).cast("bigint"))
    return with_clashing_columns(df.union(df).union(null_id_df)).coalesce(4)


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = as_dicts(df)
    rows_by_id = {next(iter(row.values())): row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()
