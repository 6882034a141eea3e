"""Test string sorting and byte-level substring deduplication against brute force."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm import string_sort
from martwright.llm.queries import repeated_bytes
from martwright.llm.suffix_dedup import remove_repeated_bytes
from tests.comparing import assert_same_rows, rows_of
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    Rows,
    make_df_with_conflicting_columns,
    make_overlapping_sequences,
    make_random_text,
    brute_force_duplicate_mask,
    stored,
)

RECORDS = st.lists(st.sampled_from(b"\x00\x01a\xff"), min_size=5, max_size=5).map(bytes)


def expected(rows: Rows, window: int) -> list[tuple]:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    return [
        (
            doc_id,
            len(data),
            [
                {"start": match.start(), "end": match.end()}
                for match in re.finditer(b"\1+", bytes(mask))
            ],
            bytes(byte for byte, is_duplicate in zip(data, mask) if not is_duplicate),
        )
        for (doc_id, data), mask in zip(
            encoded, brute_force_duplicate_mask(encoded, window)
        )
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(RECORDS, min_size=1, max_size=12), min_size=1, max_size=9))
def test_merging_front_coded_runs_yields_sorted_records_and_lcp_lengths(runs):
    decoded_runs = []
    for run in runs:
        records = string_sort.sort_records(
            np.frombuffer(b"".join(run), np.uint8).reshape(-1, 5)
        )
        (encoded_run,) = string_sort.front_encode(records, np.array([0, len(run)]))
        decoded_runs.append(string_sort.front_decode(encoded_run, len(run), 5))
    sorted_records = sorted(record for run in runs for record in run)
    lcp_lengths = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_records], sorted_records)
    ]
    assert list(string_sort.merge(decoded_runs, 5)) == list(
        zip(sorted_records, lcp_lengths)
    )


def test_merge_skips_known_common_prefixes():
    # Each run's second record declares a 3-byte common prefix, but comparing those bytes would reverse the order.
    runs = [[(b"aaa1", 0), (b"zzz3", 3)], [(b"aaa2", 0), (b"bbb4", 3)]]
    merged = string_sort.merge([iter(run) for run in runs], 4)
    assert [record[3:] for record, _ in merged] == [b"1", b"2", b"3", b"4"]


@pytest.mark.parametrize("direct_ranges", [string_sort.DIRECT_RANGES, 1])
def test_ranges_are_balanced_and_globally_sorted_despite_prefix_skew(
    spark, direct_ranges
):
    def collect_records(range_records: np.ndarray, _: np.ndarray) -> list[dict]:
        return [{"records": [[record.tobytes() for record in range_records]]}]

    records = np.random.default_rng(1).integers(0, 256, (6000, 12), np.uint8)
    records[::3, :8] = 7
    rows = [
        string_sort.pack_sorted_run(string_sort.sort_records(r), 300)
        for r in np.split(records, 5)
    ]
    tables = [pa.table(row, schema=string_sort.RUNS_SCHEMA) for row in rows]
    runs = spark.createDataFrame(pa.concat_tables(tables))
    schema = pa.schema({"records": pa.list_(pa.binary())})
    ranges = string_sort.merge_ranges(
        runs, 12, 12, collect_records, schema, 300, direct_ranges
    )
    first, *rest = sorted(range_records for (range_records,) in rows_of(ranges))
    assert first + [r for range_records in rest for r in range_records[1:]] == sorted(
        r.tobytes() for r in records
    )
    assert max(map(len, [first, *rest])) < 600


@pytest.mark.parametrize(
    ("window", "symbols"), [(50, "ab"), (50, "abcdé \0"), (13, "ab"), (3, "abcdefgh")]
)
def test_removes_overlapping_duplicates_across_blocks_and_ranges(
    spark, window, symbols
):
    texts = make_overlapping_sequences(window, 150, list(symbols), 3 * window)
    rows = [(i - 40, "".join(text)) for i, text in enumerate(texts)]
    result = remove_repeated_bytes(
        make_df_with_conflicting_columns(spark, rows),
        window,
        block_bytes=2000,
        range_records=100,
    )
    assert_same_rows(result, expected(rows, window))


def test_relay_routing_preserves_results(spark):
    texts = [
        "".join(text) for text in make_overlapping_sequences(7, 200, list("abé\0"), 150)
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, *[make_random_text(1, 30)] * 100]),
        (None, make_random_text(1, 30)),
    ]
    options = {
        "block_bytes": 2000,
        "range_records": 100,
        "direct_shards": 1,
        "direct_ranges": 1,
    }
    assert_same_rows(
        remove_repeated_bytes(make_df_with_conflicting_columns(spark, rows), **options),
        expected(rows, 50),
    )


def test_duplicate_requires_full_window_within_one_document(spark):
    shared_text = make_random_text(1, 20)[:50]
    rows = [
        (1, f"<{shared_text}>"),
        (2, f"[{shared_text}]"),
        (3, shared_text[:49]),
        (4, shared_text[49:] + ">"),
    ]
    assert sorted(
        rows_of(
            remove_repeated_bytes(make_df_with_conflicting_columns(spark, rows)).select(
                "doc_id", "spans"
            )
        )
    ) == [
        (1, []),
        (2, [{"start": 1, "end": 51}]),
        (3, []),
        (4, []),
    ]


def test_edge_case_rows(spark):
    long_text = make_random_text(1, 60_000)
    short_text = make_random_text(2, 30)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, long_text[1000:] + "!"),
        (22, "a" * 9000),
    ]
    rows += [
        (23, "a" * 70),
        (30, short_text * 2),
        (30, short_text * 2),
        (None, short_text),
        (-(2**63), "b" * 50),
    ]
    rows += [(doc_id, "b" * 60) for doc_id in range(100, 400)]
    assert_same_rows(
        remove_repeated_bytes(make_df_with_conflicting_columns(spark, rows)),
        expected(rows, 50),
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_tables_without_text(spark, rows):
    assert_same_rows(
        remove_repeated_bytes(make_df_with_conflicting_columns(spark, rows)),
        expected(rows, 50),
    )


def test_job_matches_brute_force_on_sample_documents(spark, tiny_dir):
    expected_rows = [
        (
            doc_id,
            num_bytes,
            num_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, num_bytes, spans, deduplicated in expected(
            stored(tiny_dir, "documents", "doc_id", "text"), 50
        )
    ]
    assert_same_rows(repeated_bytes(spark, tiny_dir), expected_rows)
