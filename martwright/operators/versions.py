"""Deduplication, averaging and change detection for keys with multiple row versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.ranks import get_top_n_per_key


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by the SQL expressions ``order_by`` (descending, nulls last).

    Null keys are grouped like any other value.
    """
    order_by_sql = ", ".join(f"{expr} DESC NULLS LAST" for expr in order_by)
    return get_top_n_per_key(df, keys, order_by_sql, 1).drop("rank")


def average_by_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Average ``columns`` per key, including duplicate rows."""
    return df.groupBy(*keys).agg(*[F.avg(name).alias(name) for name in columns])


def get_changed_versions(
    versions: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Return each key's first version and every version that changes ``tracked_columns``.

    ``versions`` has one row per key and ``order_by`` value, so a key's window is bounded by the
    number of batches. Adds ``previous``, a struct of the prior values that is null for a first
    version, and ``changed_columns``, which is empty for a first version.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    changed_columns_sql = ", ".join(
        f"CASE WHEN previous IS NOT NULL AND NOT {name} <=> previous.{name} THEN '{name}' END"
        for name in tracked_columns
    )
    return (
        versions.withColumn("previous", F.lag(F.struct(*tracked_columns)).over(window))
        .selectExpr(
            "*", f"array_compact(array({changed_columns_sql})) AS changed_columns"
        )
        .where("previous IS NULL OR size(changed_columns) > 0")
    )
