"""Parse and validate raw rows, and route them as accepted, quarantined or rejected."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.parsing import Parser

ACCEPTED = "accepted"
QUARANTINED = "quarantined"
REJECTED = "rejected"

# The column that holds the failure reasons for each route.
REASON_COLUMNS = {QUARANTINED: "failed_columns", REJECTED: "failed_rules"}


def screen(
    df: DataFrame,
    columns: Sequence[str],
    parsers: Mapping[str, Parser],
    rules: Mapping[str, str],
) -> DataFrame:
    """Annotate every row with its validation result, without filtering or shuffling.

    ``columns`` are the source's string columns, ``parsers`` convert some of them, and ``rules``
    are named SQL conditions on the parsed values. A rule that evaluates to null fails.

    The result has the parsed values under their original names, all other input columns, and:

    * ``raw``: the original text of ``columns``, as a struct;
    * ``failed_columns``: the columns whose non-null text failed to parse;
    * ``failed_rules``: the violated rules;
    * ``route``: quarantined on a parse failure, else rejected on a rule violation, else accepted;
    * ``valid``: whether the row is accepted.
    """
    parse_failures = _build_parse_failure_conditions(parsers)
    rule_violations = _build_rule_violation_conditions(rules)
    return _parse_columns(df, columns, parsers).selectExpr(
        "*",
        f"{_matching_names_sql(parse_failures)} AS failed_columns",
        f"{_matching_names_sql(rule_violations)} AS failed_rules",
        f"""CASE WHEN {_any_condition_sql(parse_failures)} THEN '{QUARANTINED}'
                 WHEN {_any_condition_sql(rule_violations)} THEN '{REJECTED}'
                 ELSE '{ACCEPTED}' END AS route""",
        f"NOT ({_any_condition_sql(parse_failures)} OR {_any_condition_sql(rule_violations)}) AS valid",
    )


def filter_valid_rows(
    df: DataFrame, parsers: Mapping[str, Parser], rules: Mapping[str, str]
) -> DataFrame:
    """Return the parsed rows that :func:`screen` accepts, without the validation results."""
    if not parsers and not rules:
        return df
    is_invalid = f"{_any_condition_sql(_build_parse_failure_conditions(parsers))} OR {_any_condition_sql(_build_rule_violation_conditions(rules))}"
    return _parse_columns(df, list(parsers), parsers).where(f"NOT ({is_invalid})")


def get_invalid_rows(
    screened: DataFrame, route: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return quarantined or rejected rows: raw values, ``extra_columns`` and failure reasons."""
    return screened.where(F.col("route") == route).select(
        "raw.*", *extra_columns, REASON_COLUMNS[route]
    )


def _parse_columns(
    df: DataFrame, columns: Sequence[str], parsers: Mapping[str, Parser]
) -> DataFrame:
    passthrough_columns = [name for name in df.columns if name not in parsers]
    parsed_columns = [_parse_once(tuple(parsers.items()))] if parsers else []
    return df.select(
        *passthrough_columns,
        F.expr(f"struct({', '.join(columns)}) AS raw"),
        *parsed_columns,
    )


@cache
def _parse_once(parsers: tuple[tuple[str, Parser], ...]) -> Column:
    """Wrap the parsers in a single-row generator so that each value is parsed only once.

    Catalyst would inline a plain projection into every filter that uses it, parsing each value
    several times. It does not push those filters through a generator.
    """
    values = [parse(F.col(name)).alias(name) for name, parse in parsers]
    return F.inline(F.array(F.struct(*values)))


def _build_parse_failure_conditions(parsers: Mapping[str, Parser]) -> dict[str, str]:
    return {name: f"(raw.{name} IS NOT NULL AND {name} IS NULL)" for name in parsers}


def _build_rule_violation_conditions(rules: Mapping[str, str]) -> dict[str, str]:
    return {name: f"NOT coalesce({rule}, false)" for name, rule in rules.items()}


def _any_condition_sql(conditions: Mapping[str, str]) -> str:
    return " OR ".join(conditions.values()) or "false"


def _matching_names_sql(conditions: Mapping[str, str]) -> str:
    cases_sql = ", ".join(
        f"CASE WHEN {sql} THEN '{name}' END" for name, sql in conditions.items()
    )
    return f"array_compact(CAST(array({cases_sql}) AS array<string>))"
