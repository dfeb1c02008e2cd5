"""Small synthetic corpora and helpers for testing the text operators."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.sources.tables import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "12 34 !?",
    "İstanbul ǅ ß ẞ naïve 日本語のテキスト 😀😀 \x00 \x1c \x85 \xa0 \u2028 end",
    "x" * 70_000,
    "same words " * 6_000,
]

# Names that collide with output or intermediate columns, or that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "kept",
    "score",
    "spans",
    "n_words",
    "shard",
    "slot",
    "row",
    "rank",
    "position",
    "_fields",
    "a.b",
    "c d",
)


def words(num_words: int, seed) -> list[str]:
    """Generate deterministic random words that are effectively unique to the seed."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(5, 11)))
        for _ in range(num_words)
    ]


def generate_english_text(num_words: int, seed) -> str:
    """Generate random text with enough stop words for the quality rules to treat it as English."""
    rng = random.Random(str(seed))
    return " ".join(
        word if i % 3 else rng.choice(["the", "of", "and"])
        for i, word in enumerate(words(num_words, seed))
    )


def edited(original: list[str], num_edits: int, seed) -> list[str]:
    """Return a copy of ``original`` with ``num_edits`` randomly chosen words replaced."""
    replacements = dict(
        zip(
            random.Random(str(seed)).sample(range(len(original)), num_edits),
            words(num_edits, ("edit", seed)),
        )
    )
    return [replacements.get(i, word) for i, word in enumerate(original)]


def create_documents_df(spark, rows) -> DataFrame:
    """Create a DataFrame with three partitions from ``(doc_id, text)`` rows."""
    return create_small_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.toArrow().to_pylist()}


def load_sample_texts(input_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{input_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def write_input_tables(path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        pq.write_table(df.toArrow(), path / f"{name}.parquet")
    return str(path)
