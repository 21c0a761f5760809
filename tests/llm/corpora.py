"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import create_df, get_physical_plan

TEXT_SCHEMA = "doc_id long, text string"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """
    row item length number partition sequence_id offset address slot shard bytes text_hash removed
    group bucket path identity tokens epoch uses score kept words hits subject token winner host
""".split()


def prose(seed: int, words: int) -> str:
    """Generate random text from a vocabulary large enough to avoid accidental n-gram overlap."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(50_000)}" for _ in range(words))


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words with new, unique ones."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_replacements):
        words[index] = f"edit{seed}at{index}"
    return " ".join(words)


def create_texts_df(spark, records) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text)`` records."""
    return create_df(spark, list(records), TEXT_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def assert_native_plan(df: DataFrame) -> None:
    plan = get_physical_plan(df)
    assert not any(
        node in plan for node in ("Python", "InArrow", "InPandas", "Cartesian")
    )
