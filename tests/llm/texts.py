"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "north": "ka lo mi ren tu sha vek dor ni pa".split(),
    "south": "ého ção bu gui zé qua fy wo ix ça".split(),
    "east": "жи бо да ре лю ны ко ща фе му".split(),
}

# Names that operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "score kept weight label features class_index digest signature sketch band bucket component "
    "component_id n_rows key place fact_id document failed_bits n_words start length ids merge "
    "leaks noise salt is_edit host path rule verdict block part"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "1234 !?",
    "a",
    "Two words",
    "😀 e\u0301 İstanbul ΣΑΣ \x00 漢字\u00a0nbsp\u2028line\x1cgroup\x85next",
    "x" * 20_000,
    "again " * 5_000,
]


def words(seed: int, n_words: int, language: str = "north") -> list[str]:
    """Generate random words of two to four syllables."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def generate_text(seed: int, n_words: int, language: str = "north") -> str:
    """Return the output of ``words`` as a space-separated string."""
    return " ".join(words(seed, n_words, language))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add dummy columns for ``CONFLICTING_COLUMNS`` and a dotted name, skipping existing ones."""
    extra_columns = [
        name for name in (*CONFLICTING_COLUMNS, "a.b") if name not in df.columns
    ]
    return df.select("*", *[F.lit("extra").alias(name) for name in extra_columns])


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a two-partition DataFrame from (doc_id, text) rows, with conflicting columns added."""
    df = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(2)
    return with_conflicting_columns(df)


def build_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering the edge-case texts, a very long text, a duplicate and a null ID."""
    texts = [*EDGE_CASE_TEXTS, generate_text(99, 90_000)]
    return [
        *enumerate(texts),
        (50, generate_text(50, 40)),
        (50, generate_text(50, 40)),
        (None, generate_text(51, 40)),
    ]
