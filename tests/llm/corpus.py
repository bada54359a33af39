"""Synthetic text and small DataFrames for testing the corpus operators."""

import os
import re
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "an ber ci dor el fu ga hin is jo ka lem mo nu op pra qui ros su tav ul ve wo xi yen zu é ñu".split()
COMMON_WORDS = "the of and to in is".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\n",
    "one",
    "Two words",
    "\u00a0",
    "tab\tand\vform\ffeed\r\n",
    "日本語 😀 ÉCOLE école\x00",
]
DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = "row key size shard slot score kept rank words line count group version hash start part gone".split()


def words(seed: int | str, num_words: int) -> list[str]:
    """Generate synthetic words that differ for each seed."""
    rng = Random(seed)
    return [
        (
            rng.choice(COMMON_WORDS)
            if rng.random() < 0.2
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3)))
        )
        for _ in range(num_words)
    ]


def make_prose(seed: int | str, num_words: int = 80, words_per_line: int = 20) -> str:
    """Generate synthetic lines that start with a capital and end with a full stop."""
    all_words = words(seed, num_words)
    lines = (
        " ".join(all_words[start : start + words_per_line])
        for start in range(0, num_words, words_per_line)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def make_low_quality_text(seed: int, num_words: int = 80) -> str:
    """Generate synthetic prose corrupted with one of three kinds of noise."""
    corruptions = [
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word} |",
        lambda word: f"{word}$$$",
    ]
    return re.sub(
        r"\S+",
        lambda match: corruptions[seed % 3](match[0]),
        make_prose(seed, num_words),
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_df(
    spark: SparkSession, rows: list[tuple], schema: pa.Schema = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from tuples, filling omitted trailing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_conflicting_columns(documents: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' own, plus one with a dot in its name."""
    return documents.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


def sample_dir(scale: str = "sf0.001") -> str:
    """Return the sample data directory for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def read_sample_rows(table: str, scale: str = "sf0.001") -> list[dict]:
    """Read all rows of a sample table."""
    return pq.read_table(f"{sample_dir(scale)}/{table}.parquet").to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
