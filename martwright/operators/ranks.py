"""Exact ranks, running totals and quantiles that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.aggregates import summarise
from martwright.operators.joins import lookup_join
from martwright.session import write_through

BUCKETS_PER_LOG_UNIT = 256


def get_log_bucket(value_column: str) -> Column:
    """Map values to ordered log-scale buckets, each about 0.4% wide, without sampling the data."""
    return F.floor(
        F.signum(value_column) * F.log1p(F.abs(value_column)) * BUCKETS_PER_LOG_UNIT
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: str, weight: str, bucket: Column
) -> DataFrame:
    """Add each key's exclusive running sum (``before``) and overall sum (``total``) of ``weight``.

    ``bucket`` must be non-decreasing in ``order_by``. Rows are summed within each bucket and only
    the bucket totals are combined in one task, so a large group can use as many tasks as it has
    buckets. ``order_by`` should be unique within a key.
    """
    keys_sql = ", ".join(keys)
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    bucketed = df.withColumn("_block", bucket)
    offsets = summarise(bucketed, [*keys, "_block"], _sum=f"sum({weight})").selectExpr(
        *keys,
        "_block",
        f"sum(_sum) OVER (PARTITION BY {keys_sql} ORDER BY _block {preceding_frame}) AS _offset",
        f"sum(_sum) OVER (PARTITION BY {keys_sql}) AS total",
    )
    running_sum_sql = f"sum({weight}) OVER (PARTITION BY {keys_sql}, _block ORDER BY {order_by} {preceding_frame})"
    partial_sums = bucketed.selectExpr("*", f"{running_sum_sql} AS _within")
    return lookup_join(
        partial_sums, offsets, [*keys, "_block"], "inner", match_nulls=True
    ).selectExpr(
        *df.columns, "coalesce(_offset, 0) + coalesce(_within, 0) AS before", "total"
    )


def materialize_with_rank(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Materialize ``df`` with a unique, non-consecutive ``rank`` increasing with ``order_by``."""
    return write_through(
        df.orderBy(*order_by).withColumn("rank", F.monotonically_increasing_id())
    )


def with_global_index(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a 0-based ``position`` by a unique ``order_by``, using roughly equal range partitions."""
    # A rank holds the partition ID in its upper bits and the row offset in its lower 33 bits.
    ranked = materialize_with_rank(df, *order_by).selectExpr(
        "*", "shiftright(rank, 33) AS _task"
    )
    offsets = summarise(
        ranked, ["_task"], _before="sum(count(*)) OVER (ORDER BY _task) - count(*)"
    )
    return lookup_join(ranked, offsets, "_task", "inner").selectExpr(
        *df.columns, "_before + rank - shiftleft(_task, 33) AS position"
    )


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by`` (SQL), with a 1-based ``rank``.

    Spark applies the limit on the map side too, so even the hottest key sends only ``n`` rows
    per task through the shuffle.
    """
    rank_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    return df.selectExpr("*", f"{rank_sql} AS rank").where(f"rank <= {n}")


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return distinct non-null values per key with ``copies``, ``before`` and ``total`` counts."""
    counts = summarise(
        df.dropna(subset=[value_column]), [*keys, value_column], copies="count(*)"
    )
    return with_running_total(
        counts, keys, value_column, "copies", get_log_bucket(value_column)
    )


def value_at_position_sql(value_column: str, position: str) -> str:
    """Build a SQL aggregate for the value at a 1-based position in :func:`rank_distinct_values`."""
    return f"min({value_column}) FILTER (WHERE before + copies >= {position})"


def compute_medians(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return each key's non-null count (``total``) and ``median``, interpolated for even counts."""
    lower_sql = value_at_position_sql(value_column, "(total + 1) DIV 2")
    upper_sql = value_at_position_sql(value_column, "total DIV 2 + 1")
    return summarise(
        rank_distinct_values(df, keys, value_column),
        keys,
        total="sum(copies)",
        median=f"{lower_sql} / 2 + {upper_sql} / 2",
    )


def with_quantile_scores(
    df: DataFrame, metrics: Mapping[str, str], levels: int
) -> DataFrame:
    """Add a score from 1 to ``levels`` for each named integer metric (SQL; higher is better).

    The score is ``1 + floor(levels * p)``, where ``p`` is the fraction of rows with a strictly
    lower value, so ties score the same. Only the level thresholds are collected to the driver.
    """
    stack_args = ", ".join(
        f"'{name}', CAST({sql} AS bigint)" for name, sql in metrics.items()
    )
    values = df.selectExpr(f"stack({len(metrics)}, {stack_args}) AS (score, merit)")
    thresholds = summarise(
        rank_distinct_values(values, ["score"], "merit"),
        ["score", F.expr(f"1 + {levels} * before DIV total").alias("level")],
        lowest="min(merit)",
    )
    scores = dict.fromkeys(metrics, F.lit(1))
    for score_name, level, lower_bound in sorted(thresholds.collect()):
        scores[score_name] = F.when(
            F.expr(metrics[score_name]) >= lower_bound, level
        ).otherwise(scores[score_name])
    return df.withColumns(scores)
