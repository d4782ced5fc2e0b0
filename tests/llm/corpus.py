"""Helpers for building small test corpora. All texts, addresses and credentials in these tests are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.samples import create_df

# Column names that the operators use internally, plus names that need escaping in Spark.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "id",
        "digest",
        "identity",
        "fingerprint",
        "spans",
        "_spans0",
        "hits",
        "canonical",
        "listed",
    ),
    *("draw", "score", "shard", "count", "rank", "payload", "a.b", "back`tick"),
)
SYLLABLES = ("ka", "to", "mi", "ré", "Su", "na", "lo")
EDGE_CASE_TEXTS = (
    *(None, "", " \t\n\v\f\r", "one", "12 + 34"),
    *("Ünï 😀 naïve\u00a0x\u2028y\x00z", "\ufeffbom", "twice", "twice"),
)


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with an extra column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return (
        create_df(spark, rows, schema)
        .repartition(3)
        .select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))
    )


def with_edge_case_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Assign ids to the texts and append edge-case texts, a duplicate row, a duplicate id and rows with null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "another text under the same id"),
        (None, "no id"),
        (None, None),
    ]


def assert_preserves_columns(
    result_df: DataFrame, source_df: DataFrame, *added_columns: str
) -> None:
    """Assert that the result has the source columns, then the added ones, and that conflicting columns are unchanged."""
    assert result_df.columns == [*source_df.columns, *added_columns]
    row = result_df.first().asDict()
    assert [row[name] for name in CONFLICTING_COLUMN_NAMES] == list(
        CONFLICTING_COLUMN_NAMES
    )


def generate_text(
    rng: random.Random, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate ``num_words`` random space-separated words of one to four syllables each."""
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
