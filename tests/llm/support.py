"""Helpers for building synthetic test corpora."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "block",
    "key",
    "row",
    "size",
    "rank",
    "position",
    "count",
    "seed",
    "id",
    "_salt",
)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns to test for name collisions with the operators' internal columns."""
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("extra")))


def make_corpus(
    spark: SparkSession, texts: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of document IDs and texts, plus the clashing columns."""
    return with_clashing_columns(table(spark, texts, "doc_id long, text string"))


def random_words(rng: Random, length: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words of varying lengths and Unicode scripts."""
    word_ids = (rng.randrange(vocabulary) for _ in range(length))
    return [
        f"{('w', 'é', 'longerword', 'слово')[word_id % 4]}{word_id}"
        for word_id in word_ids
    ]


def apply_random_edits(
    rng: Random, words: list[str], num_edits: int, vocabulary: int = 5000
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` substitutions, insertions or deletions."""
    words = list(words)
    for _ in range(num_edits):
        pos, (num_deleted, num_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[pos : pos + num_deleted] = random_words(rng, num_inserted, vocabulary)
    return words


def reference_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    """Map each node in ``edges`` to the smallest node in its connected component."""
    components: dict[int, set[int]] = {}
    for a, b in edges:
        if b not in components.get(a, ()):
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
