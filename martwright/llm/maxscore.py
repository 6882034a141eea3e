"""Exact top-k search by inner product, with MaxScore pruning (Turtle and Flood, 1995).

Each dimension is treated as a term whose postings are the candidates' values in that dimension. A
term's upper bound is its maximum contribution to any score. The terms with the smallest bounds are
*non-essential* while those bounds sum to less than the current k-th best score: they cannot put a
candidate in the top k on their own. Only the *essential* postings are scanned in full. The rest
are probed, largest bound first, for candidates that can still reach the k-th best score.

Neither side is broadcast. Candidates are partitioned into shards and queries into blocks, both of
bounded size. Every (block, shard) tile is searched, and the results are merged across shards.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from martwright.llm.runtime import materialise
from martwright.operators.aggregates import summarise
from martwright.session import ship_package

# Target number of vector components per candidate shard or query block.
TILE_VALUES = 1 << 20

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)
_INT64_INFO = np.iinfo(np.int64)


def quantise(vector: Column, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``; return null if any is null or non-finite."""
    values = vector.cast("array<double>")
    is_finite = F.forall(values, lambda x: F.abs(x) < math.inf)
    return F.when(is_finite, F.transform(values, lambda x: F.floor(x * scale)))


def top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Find each query's top ``k`` candidates by integer inner product, excluding its own id.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, with up to ``k`` rows per
    query. Ties go to the smaller id. Scores are exact, but clamped to the int64 range.

    Rows with a null id, vector or component are dropped. Shorter vectors, including empty ones,
    are zero-padded. Rows are deduplicated by id, keeping the lexicographically greatest vector.
    Other columns are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = candidates.sparkSession
    ship_package(spark)
    queries = _prepare_vectors(queries, id_column, vector_column)
    candidates = _prepare_vectors(candidates, id_column, vector_column)
    query_stats, candidate_stats = (
        summarise(df, rows="count(*)", width="max(size(vector))").first()
        for df in (queries, candidates)
    )
    tile_rows = max(
        1, tile_values // max(query_stats.width or 1, candidate_stats.width or 1)
    )
    num_shards = max(1, math.ceil(candidate_stats.rows / tile_rows))
    # Larger shards prune better, so use idle cores by splitting the queries further instead.
    min_blocks = min(
        spark.sparkContext.defaultParallelism // num_shards, query_stats.rows // 16
    )
    num_blocks = max(1, math.ceil(query_stats.rows / tile_rows), min_blocks)

    def group_by_tile(
        df: DataFrame,
        partition_key: str,
        num_partitions: int,
        replica_key: str,
        num_replicas: int,
    ):
        return df.select(
            "*",
            F.pmod(F.xxhash64("id"), F.lit(num_partitions))
            .cast("int")
            .alias(partition_key),
            F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(replica_key),
        ).groupBy("block", "shard")

    hits = (
        group_by_tile(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(group_by_tile(candidates, "shard", num_shards, "block", num_blocks))
        .applyInArrow(
            lambda block, shard: _search_tile(block, shard, k),
            from_arrow_schema(_HITS_SCHEMA),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _prepare_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    valid_df = df.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast("array<long>").alias("vector"),
    ).where("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return materialise(valid_df.groupBy("id").agg(F.max("vector").alias("vector")))


class Shard:
    """Postings matrix with one row per term and one column per candidate, sorted by id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        self.ids = ids[order]
        self.postings = np.ascontiguousarray(vectors[order].T)
        self.lowest, self.highest = self.postings.min(axis=1), self.postings.max(axis=1)
        self.lowest_at, self.highest_at = self.postings.argmin(
            axis=1
        ), self.postings.argmax(axis=1)
        self.postings_read = 0

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` candidates, by descending score."""
        k = min(k, len(self.ids))
        upper_bounds = np.maximum(
            np.maximum(query * self.lowest, query * self.highest), 0
        )
        terms = np.flatnonzero(query)
        terms = terms[np.argsort(upper_bounds[terms], kind="stable")]
        cumulative_bounds = np.cumsum(upper_bounds[terms])

        # Seed the threshold with the candidates that maximise each term, as they tend to score well.
        seeds = np.union1d(
            np.where(query > 0, self.highest_at, self.lowest_at), np.arange(k)
        )
        threshold = self._kth_score(query, seeds, k)
        first_essential = np.searchsorted(cumulative_bounds, threshold)
        essential = terms[first_essential:]
        scores = query[essential] @ self.postings[essential]
        self.postings_read += len(essential) * len(scores)
        threshold = max(
            threshold, self._kth_score(query, np.argpartition(scores, -k)[-k:], k)
        )

        active = np.arange(len(scores))
        for i in reversed(range(first_essential)):
            is_competitive = scores >= threshold - cumulative_bounds[i]
            active = active[is_competitive]
            scores = (
                scores[is_competitive]
                + query[terms[i]] * self.postings[terms[i]][active]
            )
            self.postings_read += len(active)
        active = active[scores >= threshold]
        scores = scores[scores >= threshold]
        top_k = np.argsort(-scores, kind="stable")[:k]
        return self.ids[active[top_k]], scores[top_k]

    def _kth_score(self, query: np.ndarray, candidates: np.ndarray, k: int):
        self.postings_read += len(query) * len(candidates)
        return np.sort(query @ self.postings[:, candidates])[-k]


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    if not len(queries) or not len(candidates):
        return _HITS_SCHEMA.empty_table()
    query_matrix, candidate_matrix = _to_padded_matrices(
        queries["vector"], candidates["vector"]
    )
    shard = Shard(candidates["id"].to_numpy(), candidate_matrix)
    hits = []
    for query_id, query in zip(queries["id"].to_pylist(), query_matrix):
        ids, scores = shard.search(query, k + 1)
        hits += [
            {"query_id": query_id, "vec_id": vec_id, "score": _clamp_to_int64(score)}
            for vec_id, score in zip(ids.tolist(), scores.tolist())
            if vec_id != query_id
        ][:k]
    return pa.Table.from_pylist(hits, _HITS_SCHEMA)


def _clamp_to_int64(score: float | int) -> int:
    return max(_INT64_INFO.min, min(int(score), _INT64_INFO.max))


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Build zero-padded matrices of equal width in the fastest dtype that keeps scores exact."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(1, *(row_lengths.max() for row_lengths in lengths))
    matrices = []
    for column, row_lengths in zip(columns, lengths):
        matrix = np.zeros((len(row_lengths), width), np.int64)
        matrix[np.arange(width) < row_lengths[:, None]] = pc.list_flatten(
            column
        ).to_numpy()
        matrices.append(matrix)
    score_bound = int(width) * math.prod(
        max(int(m.max()), -int(m.min()), 1) for m in matrices
    )
    return [
        matrix.astype(float if score_bound < 2**52 else object) for matrix in matrices
    ]
