"""Cluster near-duplicate documents using MinHash LSH, Bayesian pruning and exact verification.

Only the connected components are needed, so no step materialises all pairs in a bucket:

1. Documents with identical shingle sets are linked to the smallest id, which represents them.
2. Each bucket member is compared with the bucket's leader (its smallest id). This takes linear time
   and resolves any bucket of true duplicates, regardless of size.
3. If the remaining members still span several components, they are compared in tiles of bounded
   size. Pairs within the largest component are skipped, each pair is tested only in the first band
   it shares, and a tile emits only edges that merge two components. No candidate pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import (
    counts_to_offsets,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from martwright.llm.blocks import Columns, apply_per_group
from martwright.llm.minhash import (
    NUM_HASHES,
    SimilarityTest,
    minhash_signatures,
    shingle_sets,
    signatures,
)
from martwright.llm.runtime import (
    Store,
    annotate,
    materialise,
    scratch,
    select_id_and_text,
)
from martwright.operators.aggregates import summarise
from martwright.operators.components import component_roots
from martwright.operators.joins import lookup_join

# Approximate number of shingles per side of a tile. Each document counts as its shingles plus a
# fixed MEMBER_WEIGHT overhead, which also bounds the number of documents per tile.
TILE_WEIGHT = 1_000_000
MEMBER_WEIGHT = 4_000

_INT64_LIST = pa.list_(pa.int64())
_PROFILE_SCHEMA = pa.schema(
    {"n_shingles": pa.int64(), "digest": pa.binary(), "buckets": _INT64_LIST}
)
_SIGNATURE_SCHEMA = pa.schema(
    {"signature": pa.binary(), "buckets": _INT64_LIST, "shingles": _INT64_LIST}
)
_LINKS_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    *,
    shingle_words: int = 5,
    miss_probability: float = 1e-6,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Cluster documents whose word shingles have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    in the connected component) and ``kept`` (whether the two ids are equal). Every edge is verified
    on the full sets of 64-bit shingle hashes; see :class:`SimilarityTest` for false negative rates.

    Null texts and texts without words have no shingles and no edges. Long texts are not truncated.
    Rows sharing an id count as one document, which is linked if any of its texts matches. Rows with
    a null id have no edges and a null component, and are kept. Other columns are ignored; empty
    input gives empty output.
    """
    test = SimilarityTest(threshold, miss_probability)
    texts = select_id_and_text(docs, id_column, text_column)
    compute_features = partial(_describe, test, shingle_words)
    with scratch(docs.sparkSession) as store:
        profiles = store(
            annotate(texts, F.col("text"), _PROFILE_SCHEMA, compute_features).drop(
                "text"
            )
        )
        valid_profiles = profiles.where("n_shingles > 0 AND doc_id IS NOT NULL")
        canonical_ids = store(
            summarise(valid_profiles, ["digest"], first="min(doc_id)")
        )
        with_canonical_id = lookup_join(
            valid_profiles, canonical_ids, "digest", "inner"
        )
        members = store(_shared_buckets(with_canonical_id.where("doc_id = first")))
        candidates = lookup_join(
            texts, members.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        features = store(
            annotate(
                candidates, F.col("text"), _SIGNATURE_SCHEMA, compute_features
            ).drop("text")
        )

        non_leaders = members.where("doc_id <> leader")
        exact_edges = with_canonical_id.selectExpr("first AS a", "doc_id AS b")
        roots = component_roots(
            store(exact_edges.union(_link_to_leaders(non_leaders, features, test))),
            store,
        )
        labelled = store(
            _relabel_components(
                non_leaders.withColumn("component_id", F.col("doc_id")), roots
            )
        )
        tiles = _assign_tiles(labelled, features, tile_weight, store)
        tile_edges = store(
            apply_per_group(
                tiles, "tile", lambda rows: _Tile(rows, test).links(), _LINKS_SCHEMA
            )
        )

        result = profiles.selectExpr("doc_id", "n_shingles", "doc_id AS component_id")
        result = _relabel_components(
            _relabel_components(result, roots), component_roots(tile_edges, store)
        )
        return materialise(result.withColumn("kept", F.expr("doc_id <=> component_id")))


def _describe(test: SimilarityTest, shingle_words: int, texts: pa.Array) -> Columns:
    sets = shingle_sets(texts, shingle_words)
    minhashes = minhash_signatures(sets)
    row_offsets = np.arange(len(sets) + 1)
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    shingles = np.concatenate(sets).view(np.int64)
    return {
        "n_shingles": sizes,
        "digest": [
            xxhash.xxh3_128_digest(shingle_set.tobytes()) for shingle_set in sets
        ],
        "signature": pack_binary(
            signatures(minhashes).ravel(), row_offsets * NUM_HASHES
        ),
        "buckets": pa.ListArray.from_arrays(
            row_offsets * test.bands, test.buckets(minhashes).ravel()
        ),
        "shingles": pa.ListArray.from_arrays(counts_to_offsets(sizes), shingles),
    }


def _shared_buckets(profiles: DataFrame) -> DataFrame:
    """Return the members of multi-document buckets, with each bucket's minimum id as ``leader``."""
    members = profiles.selectExpr(
        "doc_id", "n_shingles", "posexplode(buckets) AS (band, bucket)"
    )
    id_ranges = summarise(members, ["bucket"], leader="min(doc_id)", last="max(doc_id)")
    return lookup_join(
        members, id_ranges.where("leader < last").drop("last"), "bucket", "inner"
    )


def _link_to_leaders(
    non_leaders: DataFrame, features: DataFrame, test: SimilarityTest
) -> DataFrame:
    """Link members to similar bucket leaders, joining shingle sets only after pruning."""

    def join_pair_features(pairs: DataFrame, column: str) -> DataFrame:
        # Join the leader side last so that its heavily replicated values are never shuffled.
        for side in ("b", "a"):
            values = features.selectExpr(
                f"doc_id AS {side}", f"{column} AS {column}_{side}"
            )
            pairs = lookup_join(pairs, values, side, "inner")
        return pairs

    def prune(concatenated: pa.Array) -> Columns:
        sig_pairs = unpack_binary(concatenated)[0].reshape(-1, 2, NUM_HASHES)
        return {
            "survives": np.isin(
                np.arange(len(sig_pairs)),
                test.survivors(sig_pairs[:, 0], sig_pairs[:, 1]),
            )
        }

    pairs = join_pair_features(
        non_leaders.selectExpr("leader AS a", "doc_id AS b").distinct(), "signature"
    )
    prune_schema = pa.schema({"survives": pa.bool_()})
    tested = annotate(
        pairs, F.concat("signature_a", "signature_b"), prune_schema, prune
    )
    pairs = join_pair_features(tested.where("survives").select("a", "b"), "shingles")
    sets = (F.array_intersect("shingles_a", "shingles_b"), "shingles_a", "shingles_b")
    return pairs.where(test.is_similar(*(F.size(s).cast("long") for s in sets))).select(
        "a", "b"
    )


def _relabel_components(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = lookup_join(
        rows, roots.withColumnRenamed("node", "component_id"), "component_id"
    )
    return joined.withColumn("component_id", F.coalesce("root", "component_id")).drop(
        "root"
    )


def _assign_tiles(
    members: DataFrame, features: DataFrame, tile_weight: int, store: Store
) -> DataFrame:
    """Assign members of unresolved buckets, with their features, to tiles (bucket, low, high).

    Each bucket is hash-partitioned, with the partitions outside its largest component numbered
    first. Every pair of partitions forms a tile unless both belong to the largest component.
    """
    component_stats = summarise(
        members,
        ["bucket", "band", "component_id"],
        weight=f"sum(n_shingles + {MEMBER_WEIGHT})",
        roster="sum(cast(xxhash64(doc_id) AS decimal(38, 0)))",
    )
    bucket_stats = summarise(
        component_stats,
        ["bucket", "band"],
        largest="max(struct(weight, component_id)).component_id",
        outer_parts=f"ceil((sum(weight) - max(weight)) / {tile_weight})",
        inner_parts=f"ceil(max(weight) / {tile_weight})",
        roster="sum(roster)",
    )
    # Deduplicate buckets with identical members: only the earliest band contributes new pairs.
    distinct_buckets = summarise(
        bucket_stats.where("outer_parts > 0"),
        ["roster", "largest", "outer_parts", "inner_parts"],
        bucket="min(struct(band, bucket)).bucket",
    )
    unresolved = lookup_join(
        members, distinct_buckets.drop("roster"), "bucket", "inner"
    ).withColumn(
        "part",
        F.expr(
            """if(component_id = largest, outer_parts + pmod(xxhash64(doc_id), inner_parts),
                  pmod(xxhash64(doc_id), outer_parts))"""
        ),
    )
    last_partner = (
        "if(component_id = largest, outer_parts, outer_parts + inner_parts) - 1"
    )
    return (
        lookup_join(store(unresolved), features, "doc_id", "inner")
        .withColumn("partner", F.expr(f"explode(sequence(0L, {last_partner}))"))
        .selectExpr(
            "struct(bucket, least(part, partner) AS low, greatest(part, partner) AS high) AS tile",
            "part <= partner AS asks",
            "part >= partner AS answers",
            "band",
            "component_id",
            *_SIGNATURE_SCHEMA.names,
        )
    )


class _Tile:
    """One or two partitions of a bucket, whose ``asks`` rows are compared with ``answers`` rows."""

    def __init__(self, rows: pa.Table, test: SimilarityTest):
        self.rows, self.test = rows, test
        self.sets = rows["shingles"].combine_chunks()
        self.offsets = self.sets.offsets.to_numpy().astype(np.int64)
        self.sizes = np.diff(self.offsets)

    def links(self) -> Iterator[Columns]:
        """Yield enough edges between component ids to connect all similar pairs in the tile."""
        rows, num_rows = self.rows, len(self.rows)
        components = rows["component_id"].to_numpy().copy()
        is_pending = rows["answers"].to_numpy().copy()
        signature_matrix = unpack_binary(rows["signature"])[0].reshape(
            num_rows, NUM_HASHES
        )
        buckets = (
            rows["buckets"].combine_chunks().flatten().to_numpy().reshape(num_rows, -1)
        )
        earlier_buckets = buckets[:, : rows["band"][0].as_py()]
        edges = {"a": [], "b": []}
        for row in np.flatnonzero(rows["asks"].to_numpy()):
            is_pending[row] = False
            candidates = np.flatnonzero(is_pending & (components != components[row]))
            candidates = candidates[
                ~(earlier_buckets[candidates] == earlier_buckets[row]).any(axis=1)
            ]
            row_signature = np.broadcast_to(
                signature_matrix[row], (len(candidates), NUM_HASHES)
            )
            candidates = candidates[
                self.test.survivors(row_signature, signature_matrix[candidates])
            ]
            if len(candidates) and len(
                matched := np.unique(components[self._similar(row, candidates)])
            ):
                edges["a"] += [components[row]] * len(matched)
                edges["b"] += matched.tolist()
                components[np.isin(components, matched)] = components[row]
        yield edges

    @cached_property
    def _codes(self) -> np.ndarray:
        return self.sets.values.dictionary_encode().indices.to_numpy()

    def _similar(self, row: int, candidates: np.ndarray) -> np.ndarray:
        in_row = np.zeros(len(self._codes), bool)
        in_row[self._codes[self.offsets[row] : self.offsets[row + 1]]] = True
        sizes = self.sizes[candidates]
        is_shared = in_row[self._codes[concat_ranges(self.offsets[candidates], sizes)]]
        intersection_sizes = np.add.reduceat(
            is_shared, counts_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return candidates[
            self.test.is_similar(intersection_sizes, self.sizes[row], sizes)
        ]
