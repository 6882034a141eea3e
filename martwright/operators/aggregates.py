"""Aggregation helpers that take measures as ``name="SQL expression"``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def summarise(
    rows: DataFrame, by: Sequence[Column | str] = (), /, **measures: str
) -> DataFrame:
    """Group ``rows`` and compute named aggregates; without ``by`` the result is a single row."""
    return rows.groupBy(*by).agg(*_aliased_measures(measures))


def summarise_levels(
    rows: DataFrame,
    by: Sequence[str],
    levels: Mapping[str, Sequence[str]],
    /,
    **measures: str,
) -> DataFrame:
    """Aggregate ``rows`` at several named ``levels`` within ``by`` in one pass, using grouping sets.

    The ``level`` column identifies each row's level. Grouping columns outside that level are null.
    """
    level_cols = list(
        dict.fromkeys(name for columns in levels.values() for name in columns)
    )
    when_clauses = [
        " AND ".join(
            f"grouping({name}) = {int(name not in columns)}" for name in level_cols
        )
        + f" THEN '{level}'"
        for level, columns in levels.items()
    ]
    grouping_sets = [[*by, *columns] for columns in levels.values()]
    level_sql = f"CASE WHEN {' WHEN '.join(when_clauses)} END"
    return rows.groupingSets(grouping_sets, *by, *level_cols).agg(
        *_aliased_measures({"level": level_sql, **measures})
    )


def _aliased_measures(measures: Mapping[str, str]) -> list[Column]:
    return [F.expr(f"{sql} AS {name}") for name, sql in measures.items()]
