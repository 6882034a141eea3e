"""Test MinHash, the Bayesian similarity test and near-duplicate grouping against brute force."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from martwright.llm.minhash import SimilarityTest, minhash_signatures, signatures
from martwright.llm.near_dedup import near_duplicate_groups
from martwright.llm.queries import near_duplicates
from tests.comparing import assert_matches_definition, assert_same_rows, collect_as_dict
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    Rows,
    make_df_with_conflicting_columns,
    make_random_text,
)


def expected(rows: Rows, threshold: str) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    components = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(
        [r for r in shingle_sets if r[0] is not None and r[1]], 2
    ):
        if len(left & right) >= Fraction(threshold) * len(left | right):
            min_id, max_id = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: min_id if component_id == max_id else component_id
                for doc_id, component_id in components.items()
            }
    return [
        (doc_id, len(shingles), components[doc_id], components[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def make_signature_pairs(
    intersection_size: int, union_size: int, num_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.random.default_rng(intersection_size).integers(
        0, 2**64, (num_pairs, union_size), np.uint64
    )
    num_exclusive = (union_size - intersection_size) // 2
    return minhash_signatures(list(hashes[:, num_exclusive:])), minhash_signatures(
        list(hashes[:, : union_size - num_exclusive])
    )


@pytest.mark.parametrize("miss_probability", [0.05, 1e-6])
def test_false_negative_rate_at_threshold_is_within_miss_probability(miss_probability):
    similarity_test = SimilarityTest(0.85, miss_probability)
    left, right = make_signature_pairs(170, 200, 3000)
    shares_bucket = (
        similarity_test.buckets(left) == similarity_test.buckets(right)
    ).any(axis=1)
    assert 1 - shares_bucket.mean() <= 1.3 * miss_probability
    assert (
        1 - len(similarity_test.survivors(signatures(left), signatures(right))) / 3000
        <= miss_probability
    )


def test_dissimilar_pairs_are_pruned():
    left, right = map(signatures, make_signature_pairs(120, 200, 1000))
    assert len(SimilarityTest(0.85, 1e-6).survivors(left, right)) < 5


def test_threshold_is_exact_and_only_ascii_is_lowercased(spark):
    words = make_random_text(1, 104).split()
    texts = [
        words,
        [w.upper() for w in words[:89]],
        words[16:],
        ["É"],
        ["é"],
        ["a"] * 3,
        ["a"] * 4,
    ]
    groups = near_duplicate_groups(
        make_df_with_conflicting_columns(spark, enumerate(map(" ".join, texts))), 0.85
    )
    assert collect_as_dict(groups, "doc_id", "component_id") == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
        4: 4,
        5: 5,
        6: 6,
    }


@pytest.mark.parametrize("tile_weight", [8_000, 1_000_000])
def test_finds_near_duplicates_in_large_buckets_of_dissimilar_texts(spark, tile_weight):
    # All texts share most of their shingles, but only those with the same next-to-last word reach the threshold.
    rng = random.Random(5)
    prefix = make_random_text(0, 24)
    texts = [
        f"{prefix} {make_random_text(rng.randrange(120), 1)} {make_random_text(doc_id + 500, 1)}"
        for doc_id in range(260)
    ]
    rows = list(enumerate(texts))
    groups = near_duplicate_groups(
        make_df_with_conflicting_columns(spark, rows), 0.85, tile_weight=tile_weight
    )
    assert_same_rows(groups, expected(rows, "0.85"))


def test_groups_near_duplicates_transitively(spark):
    words = make_random_text(1, 500).split()
    doc_ids = random.Random(1).sample(range(60), 60)
    rows = [
        (doc_id, " ".join(words[6 * step : 6 * step + 100]))
        for step, doc_id in enumerate(doc_ids)
    ]
    groups = near_duplicate_groups(make_df_with_conflicting_columns(spark, rows))
    assert set(collect_as_dict(groups, "doc_id", "component_id").values()) == {0}


def test_edge_case_rows(spark):
    long_text = make_random_text(1, 60_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (20, long_text),
        (21, long_text[3000:]),
        (22, long_text[:100_000]),
    ]
    rows += [
        (30, make_random_text(2, 9)),
        (31, make_random_text(2, 9)),
        (31, make_random_text(3, 9)),
        (31, make_random_text(3, 9)),
    ]
    rows += [(32, make_random_text(3, 9)), (None, make_random_text(2, 9))]
    assert_same_rows(
        near_duplicate_groups(make_df_with_conflicting_columns(spark, rows)),
        expected(rows, "0.8"),
    )


def test_empty_table(spark):
    assert near_duplicate_groups(make_df_with_conflicting_columns(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, small_dir):
    assert_matches_definition(
        near_duplicates(spark, small_dir), "near_duplicates", small_dir
    )
