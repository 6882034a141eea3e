"""Test MaxScore top-k retrieval against exhaustive scoring."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright.llm.maxscore import Shard, quantise, top_matches
from martwright.llm.queries import embedding_neighbours
from tests.comparing import assert_matches_definition, assert_same_rows, rows_of
from tests.llm.texts import make_df_with_conflicting_columns

SCHEMA = "vec_id long, vector array<long>"


def expected(vectors: dict[int, list[int]], k: int) -> list[tuple]:
    rows = []
    for query_id, query in vectors.items():
        scores = {
            vec_id: sum(a * b for a, b in zip(query, v))
            for vec_id, v in vectors.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


@pytest.mark.parametrize(("low", "high"), [(-1, 2), (-90, 90), (0, 3), (-9, 0)])
def test_shard_returns_exact_top_k_with_ties_broken_by_id(low, high):
    rng = np.random.default_rng(high)
    ids = rng.permutation(500)
    vectors = rng.integers(low, high, (500, 12))
    shard = Shard(ids, vectors.astype(float))
    for query in [*rng.integers(-5, 6, (100, 12)), np.zeros(12), np.ones(12)]:
        top_indices = np.lexsort((ids, -vectors @ query))[:5]
        actual_ids, scores = shard.search(query.astype(float), 5)
        assert actual_ids.tolist() == ids[top_indices].tolist()
        assert scores.tolist() == (vectors[top_indices] @ query).tolist()


def test_skips_most_postings_when_few_terms_dominate():
    rng = np.random.default_rng(0)
    vectors = np.floor(rng.normal(size=(5000, 64)) * 300 / np.arange(1, 65))
    shard = Shard(np.arange(5000), vectors)
    for query in vectors[:20]:
        shard.search(query, 5)
    assert shard.postings_read < 0.2 * 20 * vectors.size


def test_top_k_is_exact_across_shards_and_blocks(spark):
    vectors = dict(
        enumerate(np.random.default_rng(1).integers(-2, 3, (150, 4)).tolist())
    )
    df = make_df_with_conflicting_columns(spark, vectors.items(), SCHEMA)
    assert_same_rows(top_matches(df, df, 5, tile_values=60), expected(vectors, 5))


def test_edge_case_rows(spark):
    vectors = {
        1: [1, 2, 3],
        2: [],
        3: [-4],
        4: [1] * 5000,
        5: [2**55 + 1, 1],
        6: [1, 2, 3],
    }
    invalid_rows = [(None, [9]), (7, None), (8, [9, None]), (1, [1, 2, 3]), (3, [-5])]
    df = make_df_with_conflicting_columns(
        spark, [*vectors.items(), *invalid_rows], SCHEMA
    )
    assert_same_rows(top_matches(df, df, 9), expected(vectors, 9))
    assert top_matches(
        df, make_df_with_conflicting_columns(spark, [], SCHEMA), 5
    ).isEmpty()
    assert top_matches(
        make_df_with_conflicting_columns(spark, [], SCHEMA), df, 5
    ).isEmpty()


def test_quantise_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001], [], [1.0, math.nan], [-math.inf], [None], None]
    df = spark.createDataFrame([(v,) for v in vectors], "v array<float>")
    quantised = rows_of(df.select(quantise(F.col("v"), 256)))
    assert [vector for (vector,) in quantised] == [[128, -1], [], *[None] * 4]


def test_job_matches_reference_sql(spark, medium_dir):
    result = embedding_neighbours(spark, medium_dir)
    assert_matches_definition(result, "embedding_neighbours", medium_dir)
