"""Monetary amounts as whole cents, for exact sums and comparisons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amounts are clamped to this magnitude so that summing a hundred billion of them cannot overflow
# Spark's decimal type. The limit is far above any value that an output column can represent.
AMOUNT_LIMIT = 1e24


def cents(amount_col: str) -> Column:
    """Convert an amount to whole cents as a decimal, rounding half up."""
    value = F.col(amount_col)
    value = F.when(
        F.abs(value) > AMOUNT_LIMIT, F.signum(value) * AMOUNT_LIMIT
    ).otherwise(value)
    return (value.try_cast("decimal(27,2)") * 100).cast("decimal(27,0)")


def clamp_to_long(total: str) -> str:
    """Build a SQL expression that casts a sum of cents to bigint, clamping on overflow."""
    return f"if({total} IS NULL, NULL, bigint(least(greatest({total}, {-(2**63)}), {2**63 - 1})))"
