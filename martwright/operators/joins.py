"""Join helpers that tolerate skewed keys.

Adaptive query execution (AQE) splits a skewed join partition across tasks, but only if both sides
come directly from a shuffle and nothing downstream relies on the join's partitioning. A side that
was just grouped or deduplicated by the join key breaks the first condition, and a downstream
aggregation breaks the second. A null-safe comparison hashes the key differently from both, so
these joins get their own shuffles and can always be split. A side is broadcast only if Spark or
:func:`fits_broadcast` has found it to be small enough.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.session import get_conf_bytes

# Per-value overhead in a broadcast table, on top of the value's size as a string.
VALUE_OVERHEAD_BYTES = 16


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup_df``, which has few rows per key.

    Null keys match each other only if ``match_nulls`` is set.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if not match_nulls:
        lookup_df = lookup_df.where(
            " AND ".join(f"{name} IS NOT NULL" for name in join_keys)
        )
    aliases = {name: f"_other_{name}" for name in join_keys}
    condition = F.expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent a broadcast when both sides grow with the data.

    Spark estimates a stored table's size from its compressed files, and would otherwise collect
    tables that are several times larger than the session's broadcast threshold.
    """
    return df.hint("merge")


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the rows that match a row of ``keys`` on all its columns, using null-safe equality."""
    return lookup_join(df, keys, keys.columns, "left_semi", match_nulls=True)


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep the rows with no match in ``keys``; the complement of :func:`semi_join`."""
    return lookup_join(df, keys, keys.columns, "left_anti", match_nulls=True)


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to check whether its estimated size is within the broadcast threshold."""
    threshold = get_conf_bytes(df.sparkSession, "spark.sql.autoBroadcastJoinThreshold")
    size_sql = " + ".join(
        f"coalesce(octet_length(string({name})), 0)" for name in df.columns
    )
    overhead = VALUE_OVERHEAD_BYTES * len(df.columns)
    return (
        threshold > 0
        and (df.selectExpr(f"sum({size_sql} + {overhead})").first()[0] or 0)
        <= threshold
    )


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a large ``df`` by ``keys`` if they can be broadcast; otherwise return it unchanged.

    Spark cannot broadcast the preserved side of a left join, so even a tiny micro-batch would
    shuffle the whole table. A broadcast semi join filters the table during the scan instead.
    """
    return semi_join(df, F.broadcast(keys)) if fits_broadcast(keys) else df


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
