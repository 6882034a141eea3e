"""Declarative dataset definitions and the bronze-to-silver transformations they share."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.parsing import PARSERS, Parser, time_parser
from martwright.operators.screening import (
    QUARANTINED,
    REASON_COLUMNS,
    REJECTED,
    filter_valid_rows,
    screen,
)
from martwright.operators.versions import get_latest_by_key, average_by_key
from martwright.sources.lake import Table, parse_column_types

# The load metadata on every bronze row, and the columns that define batch order.
LOAD_METADATA_SCHEMA = "ingestion_timestamp timestamp_ntz, ingestion_date date, batch_id bigint, source_file string"
LOAD_METADATA_COLUMNS = tuple(parse_column_types(LOAD_METADATA_SCHEMA))
BATCH_COLUMNS = ("ingestion_date", "batch_id")


def loaded_before(cutoff_date: str) -> Column:
    """Build a filter for bronze rows loaded before ``cutoff_date`` (yyyy-MM-dd)."""
    return F.col("ingestion_date") < F.lit(cutoff_date).cast("date")


def batch_name() -> Column:
    """Format a row's batch as ``yyyy-MM-dd/id``. Filters on it prune bronze partitions."""
    return F.expr("concat_ws('/', ingestion_date, batch_id)")


@dataclass(frozen=True, eq=False)
class Dataset:
    """A dataset definition, from which its tables and cleaning steps are derived.

    Attributes:
        schema: the exported columns in file order, with their target types.
        key: the business key; silver has one row per key.
        rules: named SQL conditions that a parsed row must satisfy.
        normalise: per-column normalisation functions applied to valid rows.
        flags: SQL conditions added to silver as boolean columns.
        averaged: if set, rows are measurements and silver stores the mean of these columns per
            key; otherwise rows are versions and silver stores the latest.
        time_format: the Spark timestamp pattern; defaults to ``yyyy-MM-dd HH:mm:ss``.
        typed: the columns that are already typed in the source and need no parsing.
        bronze_name: the source table name; defaults to ``bronze_<name>``.
        width: if set, limits silver to this many leading columns; see :meth:`up_to`.
    """

    name: str
    silver_name: str
    schema: str
    key: Sequence[str]
    rules: Mapping[str, str] = field(default_factory=dict)
    normalise: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    flags: Mapping[str, str] = field(default_factory=dict)
    averaged: Sequence[str] = ()
    time_format: str | None = None
    typed: Sequence[str] = ()
    bronze_name: str | None = None
    width: int | None = None

    def up_to(self, column: str) -> Dataset:
        """Return a copy that prunes the silver columns after ``column``, always keeping the key.

        Pruned columns only break ties between versions that match on the retained ones. They are
        still validated, but not sorted or shuffled, and free-text columns among them are not read.
        """
        width = max(self.columns.index(name) for name in (*self.key, column)) + 1
        return replace(self, width=width)

    @cached_property
    def types(self) -> dict[str, str]:
        """The type of each exported column."""
        return parse_column_types(self.schema)

    @property
    def columns(self) -> list[str]:
        """The exported columns in file order."""
        return list(self.types)

    @property
    def fields(self) -> str:
        """SQL for the exported values as an array, so that different datasets can be unioned."""
        return f"array({', '.join(self.columns)})"

    @property
    def parsers(self) -> dict[str, Parser]:
        """The parser for each raw string column with a non-string target type."""
        parsers_by_type = PARSERS | {"timestamp_ntz": time_parser(self.time_format)}
        untyped_columns = (name for name in self.columns if name not in self.typed)
        return {
            name: parsers_by_type[self.types[name]]
            for name in untyped_columns
            if self.types[name] != "string"
        }

    @cached_property
    def bronze(self) -> Table:
        """The bronze table, holding all ingested rows unparsed."""
        raw_fields = (
            f"{column} {dtype if column in self.typed else 'string'}"
            for column, dtype in self.types.items()
        )
        name = self.bronze_name or f"bronze_{self.name}"
        return Table(
            name,
            ", ".join([*raw_fields, LOAD_METADATA_SCHEMA]),
            partition_by=BATCH_COLUMNS,
        )

    @cached_property
    def silver(self) -> Table:
        """The silver table, holding one typed row per key."""
        types = self.types | dict.fromkeys(self.flags, "boolean")
        if not self.averaged:
            types["ingestion_timestamp"] = "timestamp_ntz"
        columns = [f"{name} {dtype}" for name, dtype in types.items()][: self.width]
        return Table(self.silver_name, ", ".join(columns), self.clean, [self.bronze])

    @cached_property
    def set_aside(self) -> dict[str, Table]:
        """The quarantine and rejected tables by route: the bronze schema plus failure reasons."""
        table_names = {
            QUARANTINED: f"quarantine_{self.name}",
            REJECTED: f"rejected_{self.name}",
        }
        return {
            route: Table(
                name, f"{self.bronze.schema}, {REASON_COLUMNS[route]} array<string>"
            )
            for route, name in table_names.items()
        }

    @property
    def refusing_routes(self) -> list[str]:
        """The failure routes that apply to this dataset, given its parsers and rules."""
        checks_by_route = {QUARANTINED: self.parsers, REJECTED: self.rules}
        return [route for route, checks in checks_by_route.items() if checks]

    @property
    def version_order(self) -> list[str]:
        """The deduplication sort columns: batch first, then values as deterministic tiebreakers."""
        return [
            *BATCH_COLUMNS,
            *(name for name in self.silver.types if name not in self.key),
        ]

    def screen(self, bronze: DataFrame) -> DataFrame:
        """Parse and validate all rows with :func:`~martwright.operators.screening.screen`."""
        return screen(bronze, self.columns, self.parsers, self.rules)

    def standardise(self, parsed_df: DataFrame) -> DataFrame:
        """Normalise parsed rows and add the flag columns."""
        column_exprs = {
            name: normaliser(F.col(name)) for name, normaliser in self.normalise.items()
        }
        column_exprs |= {
            name: F.expr(condition) for name, condition in self.flags.items()
        }
        return parsed_df.withColumns(column_exprs) if column_exprs else parsed_df

    def accept(self, screened: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return the valid rows of ``screened`` in silver format, with their load metadata."""
        return self._silver_form(screened.where("valid"), keep)

    def valid_rows(self, bronze: DataFrame) -> DataFrame:
        """Return all valid bronze rows in silver format, including duplicates and old versions."""
        return self._silver_form(filter_valid_rows(bronze, self.parsers, self.rules))

    def latest(self, valid_df: DataFrame, per: Sequence[str] = ()) -> DataFrame:
        """Return the latest version of each key, optionally within each ``per`` group."""
        order_by = [column for column in self.version_order if column not in per]
        return get_latest_by_key(valid_df, [*self.key, *per], order_by)

    def clean(self, bronze: DataFrame) -> DataFrame:
        """Deduplicate or average bronze rows to one row per key.

        Validation runs first, so an invalid newer version does not replace the last valid one.
        """
        valid_df = self.valid_rows(bronze)
        return (
            average_by_key(valid_df, self.key, self.averaged)
            if self.averaged
            else self.latest(valid_df)
        )

    def _silver_form(self, valid_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        return self.standardise(valid_df).selectExpr(
            *self.columns, *self.flags, *LOAD_METADATA_COLUMNS, *keep
        )
