"""Helpers for building small test corpora. All text, names and numbers in this directory are synthetic."""

import random
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from orderkiln.schemas import INT, LONG, TEXT
from tests.support import merge_overlapping_sets, make_df

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "id",
    "doc",
    "row",
    "line",
    "size",
    "score",
    "label",
    "rank",
    "part",
    "kind",
    "start",
    "verdict",
    "a.b",
)


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame with extra columns to expose name collisions. IDs start at 0 by default."""
    texts, extra_columns = list(texts), dict.fromkeys(CONFLICTING_COLUMNS, "x")
    rows = [
        {"doc_id": doc_id, "text": text} | extra_columns
        for doc_id, text in zip(ids or range(len(texts)), texts)
    ]
    return make_df(
        spark,
        {"doc_id": LONG, "text": TEXT} | dict.fromkeys(CONFLICTING_COLUMNS, TEXT),
        rows,
    )


def make_labels(spark: SparkSession, labels: Iterable[int | None]) -> DataFrame:
    """Build a labels DataFrame with document IDs starting at 0."""
    return make_df(
        spark,
        {"doc_id": LONG, "label": INT},
        [{"doc_id": n, "label": v} for n, v in enumerate(labels)],
    )


class TextGenerator(random.Random):
    """Generate synthetic text from a vocabulary of random words."""

    def __init__(self, seed: int = 0, vocabulary: int = 500):
        super().__init__(seed)
        letters = string.ascii_lowercase
        self.vocabulary = [
            "".join(self.choices(letters, k=self.randint(3, 9)))
            for _ in range(vocabulary)
        ]

    def text(self, num_words: int) -> str:
        """Return random text with `num_words` words."""
        return " ".join(self.choices(self.vocabulary, k=num_words))

    def edited(
        self, text: str, num_edits: int, replacements: Sequence[str] | None = None
    ) -> str:
        """Return `text` with `num_edits` randomly chosen words replaced."""
        words = text.split(" ")
        for index in self.sample(range(len(words)), num_edits):
            words[index] = self.choice(replacements or self.vocabulary)
        return " ".join(words)


def lowest_reachable(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    return {node: node for node in nodes} | {
        node: min(component)
        for component in merge_overlapping_sets(edges)
        for node in component
    }
