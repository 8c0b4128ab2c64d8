"""Helpers for small synthetic corpora and the edge cases that every operator must handle."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]

# Column names the operators use themselves, added to test inputs to catch name collisions.
CONFLICTING_COLUMN_NAMES = (
    "id row found score spans size draw label toxic key block shard start end count rank name target "
    "original sketch root items vector language n_tokens weight a.b"
).split()


def words(
    rng: random.Random, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def generate_text(
    rng: random.Random, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    return " ".join(words(rng, num_words, syllables))


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], **extra_fields: pa.DataType
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text``, any ``extra_fields`` and all `CONFLICTING_COLUMN_NAMES`."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()} | extra_fields)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return add_conflicting_columns(spark.createDataFrame(table))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit(name).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        )
    )


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)
