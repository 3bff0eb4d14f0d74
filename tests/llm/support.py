"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Sequence
from fractions import Fraction

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "12 345 !!!",
    "It's   they're\n\n'll  ' s x y \x1c\x85 z\x00z",
    "İstanbul STRASSE Straße ΣΊΣΥΦΟΣ ǅ J̌ é Àí, µm ª ×÷ Ÿÿ",
    "日本語のテキストには空白がありません。😀👩‍👩‍👧",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>",
    "word.,!? 'quoted' (bracketed) dash-ed under_score a.b.c",
    "x" * 20_000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "size",
    "id",
    "identity",
    "ids",
    "score",
    "label",
    "vector",
    "content",
    "part",
    "_0",
    "a.b",
]


def corpus(
    spark: SparkSession,
    texts: Sequence,
    ids: Sequence | None = None,
    **columns: Sequence,
) -> DataFrame:
    """Build a documents DataFrame with extra columns that expose name collisions.

    Documents are numbered from 0 unless ``ids`` is given.
    """
    arrays = {"doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64())}
    arrays |= {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **columns}.items()
    }
    return with_conflicting_columns(spark.createDataFrame(pa.table(arrays)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def random_text(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi ne ru sa to vi be du"
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def read_column(folder: str, table: str, column: str) -> list:
    return pq.read_table(f"{folder}/{table}.parquet", columns=[column])[
        column
    ].to_pylist()


def brute_force_cluster_sets(
    sets: Sequence[set], threshold: float
) -> list[tuple[int, int, int, int]]:
    """Return ``(index, size, component, link count)`` for each set, using all-pairs Jaccard similarity."""
    min_similarity = Fraction(str(threshold))
    neighbours = [[] for _ in sets]
    for a, set_a in enumerate(sets):
        for b, set_b in enumerate(sets[:a]):
            if (overlap := len(set_a & set_b)) and overlap >= min_similarity * (
                len(set_a) + len(set_b) - overlap
            ):
                neighbours[a].append(b)
                neighbours[b].append(a)
    components = {}
    for root in range(len(sets)):
        stack = [root]
        while stack:
            if (index := stack.pop()) not in components:
                components[index] = root
                stack += neighbours[index]
    return [
        (index, len(items), components[index], len(neighbours[index]))
        for index, items in enumerate(sets)
    ]
