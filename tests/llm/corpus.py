"""Small test corpora. All texts are synthetic, generated from random syllables."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.frames import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing".split(),
    "de": "sch ung keit ein ver ä ü ß pf tz lich ge".split(),
    "fr": "eau ment é è ç oi ier aux que elle ou vi".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row identity fingerprint first count label features stratum lot rate copies tokens names serial kind entity "
    "size shard leaves axis cut run before total ids length start block score id vector leaf n_tokens quality_score"
).split()


def generate_text(seed: int, n_words: int = 80, lang: str = "en") -> str:
    """Generate deterministic text of synthetic words with punctuation and line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).strip()


EDGE_CASE_TEXTS = [
    (1, generate_text(1)),
    (2, None),
    (3, ""),
    (4, " \t\r\n\x0b\x0c "),
    (5, "one"),
    (6, "  Two joined WORDS\x1c İß 😀 "),
    (7, generate_text(1)),
    (8, generate_text(8, 40_000)),
    (9, "x" * 50_000),
    (10, "again " * 3000),
    (11, generate_text(11)),
    (11, generate_text(11)),
    (-12, generate_text(12, lang="de")),
    (2**62 + 1, generate_text(13, lang="fr") + " " + generate_text(1)),
    (None, generate_text(14)),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``doc_id, text[, lang, source]`` rows. Omitted fields default to null."""
    padded_rows = ((*row, None, None)[:4] for row in rows)
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in padded_rows
    ]
    return create_local_df(spark, rows_with_length, DOCUMENTS_SCHEMA).coalesce(
        partitions
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal column names, plus a column with a dotted name and a map column."""
    edge_case_columns = {
        "a.b": F.lit(1),
        "tags": F.create_map(F.lit("key"), F.lit("value")),
    }
    return df.withColumns(
        {name: F.lit("kept") for name in CONFLICTING_COLUMN_NAMES} | edge_case_columns
    )
