"""Small corpora for the tests. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Rows = list[tuple[int | None, str | None]]

# Names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMNS = """a b block bucket component_id count decoded digest first fold id kept labels leader
    n_tokens place rank root row score secrets shard size tile token_ids vector""".split()
# Null, empty, whitespace-only, control-character and Unicode edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "\x00\x00 a\x00b",
    "12345 !!! 67",
    "ΟΔΟΣ İstanbul ǅ ß é ́",
    "non breaking wide\x1cspaces\x85here",
    "日本語のテキスト 😀👩‍👩‍👧 \U0010ffff ﻿",
]


def make_random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate a text of random words. Texts from different seeds share few words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def make_overlapping_sequences(
    seed: int, num_documents: int, symbols: list[str], max_span_length: int
) -> list[list[str]]:
    """Generate sequences with many duplicate spans by mixing random symbols with copied slices."""
    rng, sequences = random.Random(seed), [[]]
    for _ in range(num_documents):
        sequence = []
        for _ in range(rng.randint(1, 4)):
            source = rng.choice(sequences)
            start = rng.randint(0, len(source) // 2)
            sequence += source[start : start + rng.randint(0, max_span_length)]
            sequence += rng.choices(symbols, k=rng.choice([0, 1, max_span_length // 2]))
        sequences.append(sequence)
    rng.shuffle(sequences)
    return sequences


def make_df_with_conflicting_columns(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
):
    """Create a DataFrame from ``rows`` with extra columns that collide with operator column names."""
    df: DataFrame = spark.createDataFrame(list(rows), schema)
    extra_columns = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.withColumns(dict.fromkeys(extra_columns, F.lit("extra")))


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample Parquet table as row tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def brute_force_duplicate_mask(
    rows: list[tuple[int | None, tuple | bytes]], window_size: int
) -> list[list[bool]]:
    """Flag, by brute force, items in any window that also occurs in a sequence with a smaller id."""
    ranked_rows = [
        (float("inf") if doc_id is None else doc_id, items) for doc_id, items in rows
    ]
    min_rank_by_window: dict = {}
    for rank, items in sorted(ranked_rows, key=lambda row: row[0]):
        for start in range(len(items) - window_size + 1):
            min_rank_by_window.setdefault(items[start : start + window_size], rank)
    masks = []
    for rank, items in ranked_rows:
        masks.append([False] * len(items))
        for start in range(len(items) - window_size + 1):
            if min_rank_by_window[items[start : start + window_size]] < rank:
                masks[-1][start : start + window_size] = [True] * window_size
    return masks
