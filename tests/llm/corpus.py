"""Small test corpora. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Operator output and intermediate column names (in varying case), plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *"_row_rank _row_tie _salt bundle canonical_digest contaminated count digest distance".split(),
    *"earliest Fingerprint group kept kept_bytes licences line n_lines N_TOKENS n_words".split(),
    *"original removed_lines score spans token_ids word".split(),
    "with.dot and space",
)


def generate_text(seed: int, n_words: int = 80) -> str:
    """Generate random lines of up to twelve words from a vocabulary of a few thousand."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka lé mi no pu ra si to vü we".split()
    sentences = [
        " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(size)
        )
        for size in [12] * (n_words // 12) + [n_words % 12]
        if size
    ]
    return "\n".join(f"{sentence.capitalize()}." for sentence in sentences)


EDGE_CASE_ROWS = [
    (1, generate_text(1)),
    (2, None),
    (3, ""),
    (4, " \t\r\n\x0b\x0c\n"),
    (5, "One"),
    (6, "İSTANBUL ÄÖÜ 日本語 😀\x00\x1c it's <b>#1</b> I\r\n"),
    (7, generate_text(2)),
    (7, generate_text(2)),
    (7, generate_text(3)),
    (None, generate_text(1)),
    (None, None),
    (-(2**40), generate_text(3) + "\n\n" + generate_text(4)),
    (2**62, generate_text(5, 30_000)),
    (8, "ha " * 2_000 + "z" * 3_000),
]


def create_documents(spark: SparkSession, pairs: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from (id, text) pairs.

    Rows with an even or null id get a null language and source.
    """
    rows = []
    for doc_id, text in pairs:
        metadata = ("en", "web") if (doc_id or 0) % 2 else (None, None)
        rows.append((doc_id, text, *metadata, len(text) if text else None))
    return create_df(spark, SCHEMA, *rows).repartition(3)


def create_numbered_documents(spark: SparkSession, *texts: str | None) -> DataFrame:
    return create_documents(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(create_documents(spark, EDGE_CASE_ROWS))


def sort_in_corpus_order(pairs: Iterable[tuple]) -> list[tuple]:
    return sorted(pairs, key=lambda row: (row[0] is None, row[0] or 0, row[1] or ""))


def _to_hashable(value: object) -> object:
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def assert_rows(df: DataFrame, columns: str, expected_rows: Iterable[tuple]) -> None:
    """Assert that the selected columns match the expected rows, ignoring row order."""
    actual = Counter(map(_to_hashable, df.select(*columns.split()).collect()))
    expected = Counter(map(_to_hashable, expected_rows))
    if actual != expected:
        raise AssertionError(
            f"got {actual - expected!s:.1500}\ninstead of {expected - actual!s:.1500}"
        )
