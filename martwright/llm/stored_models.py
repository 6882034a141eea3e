"""Compute exact text scores with character n-gram models that are too large to broadcast.

Most of a text consists of frequent n-grams. Their surprisals under the full models are precomputed
and broadcast as a sorted hash array. Only the remaining n-grams are joined to the stored models.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.kneser_ney import (
    Ngrams,
    code_points,
    gram_hashes,
    compute_surprisals_by_join,
)
from martwright.llm.runtime import annotate, materialise, scratch
from martwright.operators.aggregates import summarise
from martwright.operators.joins import lookup_join, union_by_name
from martwright.operators.ranks import with_global_index

_PARTIAL_SCORES_SCHEMA = pa.schema(
    {"totals": pa.list_(pa.float64()), "rare": pa.list_(pa.string())}
)


@dataclass(frozen=True)
class FrequentNgrams:
    """Lookup table of sorted n-gram ``hashes``, with one row of surprisal ``bits`` per language."""

    order: int
    hashes: np.ndarray
    bits: np.ndarray

    def score(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Return each text's length, partial surprisal totals and n-grams not in this table."""
        ngrams = Ngrams(texts, self.order)
        query_hashes = gram_hashes(ngrams.distinct)
        indices = np.minimum(
            np.searchsorted(self.hashes, query_hashes), len(self.hashes) - 1
        )
        is_frequent = self.hashes[indices] == query_hashes
        frequent_totals = (
            ngrams.totals(bits[indices] * is_frequent) for bits in self.bits
        )
        totals = np.column_stack([ngrams.lengths(), *frequent_totals])
        offsets = np.arange(len(texts) + 1) * totals.shape[1]
        return {
            "totals": pa.ListArray.from_arrays(offsets, totals.ravel()),
            "rare": ngrams.occurrences(~is_frequent),
        }


@dataclass(frozen=True)
class StoredModels:
    """Models for all ``languages``, with their ``terms`` materialised in shared storage."""

    languages: Sequence[str]
    terms: DataFrame
    frequent: FrequentNgrams

    @classmethod
    def of(cls, terms: DataFrame, order: int, broadcast_ngrams: int) -> StoredModels:
        """Materialise ``terms`` and precompute ``broadcast_ngrams`` (language, n-gram) scores."""
        terms = materialise(terms.select("lang", "gram", "frequency", "share"))
        languages = sorted(
            terms.select("lang").distinct().toArrow()["lang"].to_pylist()
        )
        max_ngrams = max(1, broadcast_ngrams // len(languages))
        with scratch(terms.sparkSession) as store:
            highest_order_df = terms.where(F.length("gram") == order)
            ngrams_df = store(
                summarise(highest_order_df, ["gram"], frequency="max(frequency)")
            )
            top_ngrams_df = with_global_index(
                ngrams_df, F.desc("frequency"), "gram"
            ).where(F.col("position") < max_ngrams)
            surprisals = compute_surprisals_by_join(
                store(top_ngrams_df), terms, languages, order
            ).toArrow()
        hashes = gram_hashes(code_points(surprisals["gram"], order))
        bits = (
            pc.list_flatten(surprisals["bits"]).to_numpy().reshape(len(surprisals), -1)
        )
        sort_indices = np.argsort(hashes)
        return cls(
            languages,
            terms,
            FrequentNgrams(order, hashes[sort_indices], bits[sort_indices].T.copy()),
        )

    def with_totals(
        self, docs: DataFrame, text: Column, output_column: str
    ) -> DataFrame:
        """Add ``output_column``: the n-gram count followed by the total surprisal per language."""
        spark = docs.sparkSession
        hash_column = f"_{uuid.uuid4().hex}"
        frequent_bc = spark.sparkContext.broadcast(self.frequent)
        docs = docs.withColumn(
            hash_column, F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))
        )
        scored_df = annotate(
            docs,
            text,
            _PARTIAL_SCORES_SCHEMA,
            lambda texts: frequent_bc.value.score(texts),
        )
        with scratch(spark) as store:
            scored_df = store(
                scored_df.select(
                    hash_column, *_PARTIAL_SCORES_SCHEMA.names
                ).dropDuplicates([hash_column])
            )
            rare_df = scored_df.select(hash_column, F.explode("rare").alias("gram"))
            ngrams_df = store(rare_df.select("gram").distinct())
            surprisals_df = compute_surprisals_by_join(
                ngrams_df, self.terms, self.languages, self.frequent.order
            )
            rare_scores_df = lookup_join(rare_df, surprisals_df, "gram").selectExpr(
                hash_column, "array(0D) || bits AS totals"
            )
            sums = (F.sum(F.col("totals")[i]) for i in range(len(self.languages) + 1))
            partial_scores_df = union_by_name([scored_df.drop("rare"), rare_scores_df])
            totals_df = materialise(
                partial_scores_df.groupBy(hash_column).agg(
                    F.array(*sums).alias(output_column)
                )
            )
        return lookup_join(docs, totals_df, hash_column).drop(hash_column)
