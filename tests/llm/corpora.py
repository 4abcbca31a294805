"""Small test corpora. All texts, pages and conversations in this directory are synthetic."""

import os
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reviewtone.frames import create_local_df

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = "count digest ids key length offset page part rank row score spans start tokens version".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 34 !?",
    "ÉTÉ Straße a\u00a0b 👍 漢字",
    "nul \x00 and\r\nbreaks\x0b\x0c ",
]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame coalesced to two partitions, with extra columns to expose column name collisions."""
    return (
        create_local_df(spark, rows, schema)
        .coalesce(2)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("clash")))
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a ``table`` of document ids and texts."""
    return table(spark, rows, "doc_id bigint, text string")


def generate_words(seed: int | str, num_words: int) -> list[str]:
    """Generate random words that share no phrase with those from another seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdeéfghij", k=rng.randint(4, 8)))
        for _ in range(num_words)
    ]


def tokenizer_file(name: str) -> str:
    """Return the path to a public tokenizer vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
