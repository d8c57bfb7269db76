"""Edge-case texts and DataFrame helpers. All test data is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One  two\x0bthree",
    "one two three",
    " padded words at both ends\r\n",
    "ÄÖÜ äöü İstanbul ΟΔΟΣ, J̌ é no break 日本語 🙂 \x00 \x1f",
    "12 345,6 !!, ...",
    " ".join(f"word{n % 977}" for n in range(80_000)),
    "x" * 50_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id node row doc content range run leads kept keep_id component_id copies size lot block epoch turn "
    "weight tokens position rank piece draw _salt _range _lookup_id"
).split()


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return spark.createDataFrame(rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with internal ones. Operators must neither use nor modify them."""
    return df.withColumns(
        {
            name: lit(f"my {name}")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def generate_text(seed: int, num_words: int) -> str:
    """Generate a reproducible string of random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(num_words)
    )


def expected_component_ids(
    ids: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component, using union-find."""
    parent = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parent[high] = low
    return {node: find_root(node) for node in ids}
