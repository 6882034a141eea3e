"""Test the count-min sketch and word-level substring deduplication against brute force."""

from __future__ import annotations

import re

import numpy as np
import pytest

from martwright.llm.count_min import estimate_counts
from martwright.llm.queries import repeated_words
from martwright.llm.substring_dedup import remove_repeated_words
from tests.comparing import assert_matches_definition, assert_same_rows, collect_as_dict
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    Rows,
    make_df_with_conflicting_columns,
    make_overlapping_sequences,
    make_random_text,
    brute_force_duplicate_mask,
)


def expected(rows: Rows, window: int) -> list[tuple]:
    tokenized = [
        (doc_id, tuple(re.findall(r"[^ \t-\r]+", text or ""))) for doc_id, text in rows
    ]
    return [
        (
            doc_id,
            len(words),
            sum(mask),
            " ".join(w for w, is_duplicate in zip(words, mask) if not is_duplicate),
        )
        for (doc_id, words), mask in zip(
            tokenized, brute_force_duplicate_mask(tokenized, window)
        )
    ]


def test_count_min_never_underestimates_and_rarely_overestimates():
    addresses = np.random.default_rng(0).integers(0, 500_000, 100_000, np.uint32)
    true_counts = np.bincount(addresses)[addresses]
    estimates = estimate_counts(addresses, np.ones(len(addresses), np.uint8))
    assert (estimates >= true_counts).all()
    assert (estimates[true_counts == 1] > 1).mean() < 0.015


@pytest.mark.parametrize("window", [50, 7, 1])
def test_removes_overlapping_duplicates_across_blocks(spark, window):
    texts = make_overlapping_sequences(
        window, 150, ["a ", "A\n", "é \t", "b b "], 3 * window
    )
    rows = [(i - 40, "".join(text)) for i, text in enumerate(texts)]
    result = remove_repeated_words(
        make_df_with_conflicting_columns(spark, rows), window, block_bytes=3000
    )
    assert_same_rows(result, expected(rows, window))


def test_relay_routing_preserves_results(spark):
    texts = [
        "".join(text)
        for text in make_overlapping_sequences(
            3, 200, ["a ", "A\n", "é \t", "b b "], 40
        )
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, *[make_random_text(1, 30)] * 100]),
        (None, make_random_text(1, 30)),
    ]
    result = remove_repeated_words(
        make_df_with_conflicting_columns(spark, rows),
        12,
        block_bytes=1000,
        direct_shards=1,
    )
    assert_same_rows(result, expected(rows, 12))


def test_minimum_duplicate_length_is_fifty_words(spark):
    words = make_random_text(1, 50).split()
    rows = [
        (1, " ".join(words)),
        (2, "x\n" + "\t".join(words)),
        (3, " ".join([*words[:49], "y"])),
    ]
    result = remove_repeated_words(make_df_with_conflicting_columns(spark, rows))
    assert collect_as_dict(result, "doc_id", "n_removed") == {1: 0, 2: 50, 3: 0}


def test_edge_case_rows(spark):
    long_text = make_random_text(1, 60_000)
    short_text = make_random_text(2, 60)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, long_text[1000:] + "!"),
        (22, "a " * 9000),
    ]
    rows += [
        (30, f"{short_text} {short_text}"),
        (30, f"{short_text} {short_text}"),
        (None, short_text),
    ]
    rows += [(doc_id, "a " * 55) for doc_id in range(100, 400)]
    assert_same_rows(
        remove_repeated_words(make_df_with_conflicting_columns(spark, rows)),
        expected(rows, 50),
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_tables_without_text(spark, rows):
    assert_same_rows(
        remove_repeated_words(make_df_with_conflicting_columns(spark, rows)),
        expected(rows, 50),
    )


def test_job_matches_reference_sql_and_scans_input_once(spark, small_dir):
    result = repeated_words(spark, small_dir)
    assert_matches_definition(result, "repeated_words", small_dir)
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert plan.count("FileScan") == 1
