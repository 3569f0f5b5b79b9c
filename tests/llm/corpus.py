"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Élan VITAL naïve \U0001f600",
    "a " * 300,
    "x" * 900,
    "\x00\x0b\x0c end\r\n",
]

# Column names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "spans",
    "content",
    "start",
    "n_words",
    "bucket",
    "words",
    "hash",
    "digest",
    "salt",
    "rank",
    "range",
)


def prose(seed: int, n_words: int, vocab_size: int = 5_000) -> list[str]:
    rng = random.Random(seed)
    return [
        f"{'wWé'[number % 3]}{number}"
        for number in rng.choices(range(vocab_size), k=n_words)
    ]


def apply_random_edits(words: Sequence[str], n_edits: int, seed: int) -> list[str]:
    rng, result = random.Random(seed), list(words)
    for index in rng.sample(range(len(result)), n_edits):
        result[index] = f"edit{rng.randrange(10**6)}"
    return result


def make_mixed_texts() -> list[str | None]:
    """Return unique texts, exact and near duplicates, texts with shared or repeated passages, and edge cases."""
    base = prose(1, 400)
    shared_passage = prose(2, 60)
    repeated_passage = prose(3, 50)
    texts = [prose(10 + n, 20 + 9 * n) for n in range(25)]
    texts += [
        base,
        base,
        base,
        *(apply_random_edits(base, 1 + n, n) for n in range(14)),
    ]
    texts += [
        [*prose(50 + n, 40), *shared_passage[: 25 + 2 * n], *prose(80 + n, n)]
        for n in range(20)
    ]
    texts += [
        [*repeated_passage, "and", "again", *repeated_passage],
        [*prose(4, 30_000, 10**6), *shared_passage],
    ]
    rng = random.Random(0)
    return [
        *(
            "".join(word + rng.choice([" "] * 300 + ["\n", "  "]) for word in text)
            for text in texts
        ),
        *EDGE_CASE_TEXTS,
    ]


def create_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return create_df(spark, enumerate(texts), DOCUMENTS_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()
