"""Small synthetic corpora for tests."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÄÖÜ İstanbul ΣΟΦΟΣ straße 漢字 🙂🙂 no\u00a0break \u2003 \u3000\n\x85 x\u1680 \ny",
    "nul\0inside and\x1fcontrols  it's   spaced \n\n <|endoftext|> ends with space ",
    "a " * 40,
    "x" * 5000,
]
# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = (
    "score offset start length ids fingerprint identity found so_far contamination findings tokens row size kept "
    "distance cohort x0 n_words license directory host rule verdict links original toxic key count"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    seed: int, n_words: int, prefix: str = "w", vocabulary: int = 400
) -> str:
    """Generate lines of random words with a skewed frequency distribution."""
    rng = random.Random(seed)
    sampled_words = [
        f"{prefix}{int(vocabulary ** rng.random())}" for _ in range(n_words)
    ]
    return "".join(
        word + ("\n" if rng.random() < 0.05 else " ") for word in sampled_words
    ).strip()


def make_edge_case_rows() -> list[tuple]:
    """Return edge-case, normal and very long texts, with duplicate texts, rows and IDs, and null and negative IDs."""
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 5 + 9 * seed) for seed in range(30)),
        generate_text(99, 30_000),
        generate_text(20, 185),
    ]
    return [
        *enumerate(texts),
        (12, texts[12]),
        (13, "same id, other text"),
        (None, generate_text(7, 50)),
        (-5, "below zero"),
    ]


def documents(spark: SparkSession, rows: list[tuple], *extra_columns: str) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and string ``extra_columns`` in up to three partitions.

    Also adds ``CONFLICTING_COLUMNS`` to expose column name collisions.
    """
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string()}
        | dict.fromkeys(extra_columns, pa.string())
    )
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return df.coalesce(3).withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
