"""Fuzzy string matching within edit distance 1, without pairwise comparisons.

Each string is expanded into deletion variants: every split into a prefix and a suffix with zero
or one character deleted between them. Two strings are within one edit if and only if they share a
variant, so taking the minimum rank per variant is enough.

A variant is identified by a 128-bit fingerprint: the XOR of its character hashes, indexed from the
start in the prefix and from the end in the suffix (Zobrist, 1970). Cumulative XORs produce all of
a string's fingerprints at once, so the cost is linear in its length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.aggregates import summarise
from martwright.operators.joins import lookup_join


def with_best_fuzzy_match(
    df: DataFrame, blocking_keys: Sequence[str], text_column: str, rank_column: str
) -> DataFrame:
    """Add ``best``, the minimum ``rank_column`` (a unique number) among each row's fuzzy matches.

    Rows match if they share ``blocking_keys`` and ``text_column`` is within Levenshtein distance 1.
    """
    # Append a sentinel to allow a split after the last character.
    chars = F.posexplode(F.split(F.concat(text_column, F.lit("$")), "")).alias(
        "at", "letter"
    )
    exploded = df.withColumn("size", F.length(text_column) + 1).select(
        *blocking_keys, rank_column, "size", chars
    )
    fingerprints = [
        F.struct(
            _hash_deletion_variant(rank_column, num_deleted, 0),
            _hash_deletion_variant(rank_column, num_deleted, 1),
        )
        for num_deleted in (0, 1)
    ]
    variants = exploded.withColumn("cuts", F.array(*fingerprints)).select(
        *blocking_keys, rank_column, F.explode("cuts").alias("cut")
    )
    join_keys = [*blocking_keys, "cut"]
    candidates = lookup_join(
        variants, summarise(variants, join_keys, best=f"min({rank_column})"), join_keys
    )
    return df.join(
        summarise(candidates, [rank_column], best="min(best)"), rank_column, "left"
    )


def _hash_deletion_variant(id_column: str, num_deleted: int, seed: int) -> Column:
    """Return half the fingerprint of the variant deleting ``num_deleted`` characters at ``at``."""
    text_window = Window.partitionBy(id_column)
    prefix_char_hash = F.xxhash64(F.lit(seed), "letter", "at")
    suffix_char_hash = F.xxhash64(F.lit(seed), "letter", F.col("at") - F.col("size"))

    def cumulative_xor(char_hash: Column, offset: int) -> Column:
        frame = text_window.orderBy("at").rowsBetween(Window.unboundedPreceding, offset)
        return F.coalesce(F.bit_xor(char_hash).over(frame), F.lit(0))

    suffix_hash = cumulative_xor(
        suffix_char_hash, Window.unboundedFollowing
    ).bitwiseXOR(cumulative_xor(suffix_char_hash, num_deleted - 1))
    return cumulative_xor(prefix_char_hash, -1).bitwiseXOR(suffix_hash)
