"""JDBC sink for loading tables into a SQL warehouse."""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from martwright.operators.constraints import Constraints
from martwright.session import is_local
from martwright.sources.lake import Table

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.martwright.warehouse."
JDBC_BATCH_SIZE = 100_000

# Maps Spark types to standard SQL types; the setting ``type.<Spark type>`` overrides an entry.
SQL_TYPES = {
    "string": "CLOB",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}

# Unbounded string types for dialects that do not use CLOB.
TEXT_TYPES = {
    "clickhouse": "String",
    "mariadb": "LONGTEXT",
    "mysql": "LONGTEXT",
    "postgresql": "TEXT",
    "sqlserver": "NVARCHAR(MAX)",
}

# Settings that control the physical layout of new tables; see :class:`Warehouse`.
LAYOUT_SETTINGS = ("table_options", "partition_options", "index")

# Embedded Derby's JDBC URL prefix, and the SQLSTATE it raises on a successful shutdown.
DERBY_URL_PREFIX = "jdbc:derby:"
DERBY_SHUTDOWN_SQLSTATE = "08006"


@dataclass(frozen=True)
class Warehouse:
    """A SQL warehouse, defined by a JDBC URL and connection properties such as user and password.

    Attributes:
        connections: the maximum number of tasks that write to one table concurrently.
        table_options: a clause appended to ``CREATE TABLE``, such as ``ORDER BY ({key})``.
        partition_options: a further clause for fact tables, such as ``PARTITION BY month({time})``.
        index: DDL to run after creation, such as ``CREATE INDEX {table}_key ON {table} ({key})``.
            Empty by default, because most databases cannot index unbounded string columns.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    sql_types: Mapping[str, str] = field(default_factory=SQL_TYPES.copy)
    connections: int = 32
    table_options: str = ""
    partition_options: str = ""
    index: str = ""

    def definition(self, table: Table, constraints: Constraints) -> list[str]:
        """Return a table's DDL statements, with types, nullability, range checks and layout."""
        column_defs = ", ".join(
            f"{name} {self.sql_types[dtype]} {constraints.declaration(name)}".strip()
            for name, dtype in table.types.items()
        )
        params = {
            "table": table.name,
            "key": ", ".join(table.sort_by),
            "time": table.month_of,
        }
        options = (
            f"{self.table_options} {self.partition_options if table.month_of else ''}"
        )
        create_sql = f"CREATE TABLE {table.name} ({column_defs}) {options.format(**params)}".strip()
        return [create_sql, self.index.format(**params)] if self.index else [create_sql]

    def create_missing(self, table: Table, constraints: Constraints) -> None:
        """Create a table from its :meth:`definition` if it does not exist."""
        with closing(self.connect()) as connection:
            metadata = connection.getMetaData()
            name = (
                table.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table.name
            )
            with closing(
                metadata.getTables(None, connection.getSchema(), name, None)
            ) as result:
                exists = result.next()
        if not exists:
            for statement in self.definition(table, constraints):
                self.execute(statement)

    def reload(
        self, table: Table, df: DataFrame, expected_count: int, max_attempts: int = 2
    ) -> int:
        """Truncate a table, load ``df``, then verify and return the loaded row count.

        Each task inserts in one transaction. A task that loses its executor just after committing
        is retried and inserts duplicates. The row count check detects this and retries the load.
        """
        options = {"batchsize": JDBC_BATCH_SIZE, "numPartitions": self.connections}
        for _ in range(max_attempts):
            self.execute(f"TRUNCATE TABLE {table.name}")
            df.write.options(**options).jdbc(
                self.url, table.name, "append", {**self.properties}
            )
            loaded_count = self.count(table)
            if loaded_count == expected_count:
                return loaded_count
            log.warning(
                "%s holds %d rows instead of %d",
                table.name,
                loaded_count,
                expected_count,
            )
        raise RuntimeError(
            f"{table.name} could not be loaded with exactly {expected_count} rows"
        )

    def count(self, table: Table) -> int:
        """Return a table's row count, computed in the database."""
        with closing(self.connect()) as connection:
            result = connection.createStatement().executeQuery(
                f"SELECT COUNT(*) FROM {table.name}"
            )
            result.next()
            return result.getLong(1)

    def execute(self, sql: str) -> None:
        """Run a statement that returns no rows."""
        with closing(self.connect()) as connection:
            connection.createStatement().execute(sql)

    def connect(self) -> Any:
        """Open a JDBC connection, which the caller must close."""
        java = self.spark._jvm.java
        if "driver" in self.properties:
            # A class from ``spark.jars`` is invisible to DriverManager until Spark registers it.
            registry = "org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry"
            getattr(self.spark._jvm, registry).register(self.properties["driver"])
        properties = java.util.Properties()
        properties.update(self.properties)
        return java.sql.DriverManager.getConnection(self.url, properties)


def has_warehouse(spark: SparkSession) -> bool:
    """Return whether a warehouse URL is configured for the session."""
    return bool(spark.conf.get(f"{SETTINGS_PREFIX}url", None))


@contextmanager
def configured_warehouse(spark: SparkSession) -> Iterator[Warehouse]:
    """Yield the warehouse configured by the session's ``spark.martwright.warehouse.*`` settings.

    These are ``url``, optionally ``connections``, ``type.<Spark type>`` and the layout settings,
    and any connection properties such as ``driver``, ``user`` and ``password``. Without a ``url``,
    a local session falls back to an embedded database for a test load.
    """
    settings = {
        name.removeprefix(SETTINGS_PREFIX): spark.conf.get(name)
        for name in spark.conf.getAll
        if name.startswith(SETTINGS_PREFIX)
    }
    if url := settings.pop("url", None):
        defaults = SQL_TYPES | {
            "string": TEXT_TYPES.get(url.split(":")[1], SQL_TYPES["string"])
        }
        sql_types = {
            dtype: settings.pop(f"type.{dtype}", sql) for dtype, sql in defaults.items()
        }
        connections = int(settings.pop("connections", Warehouse.connections))
        layout = {name: settings.pop(name, "") for name in LAYOUT_SETTINGS}
        yield Warehouse(spark, url, settings, sql_types, connections, **layout)
    else:
        with embedded_warehouse(spark) as warehouse:
            yield warehouse


@contextmanager
def embedded_warehouse(spark: SparkSession) -> Iterator[Warehouse]:
    """Yield a temporary in-process Derby database for local mode. Needs no server or port."""
    if not is_local(spark):
        raise RuntimeError(
            f"set {SETTINGS_PREFIX}url: executors cannot reach an embedded database"
        )
    null_log_stream = "java.io.OutputStream.nullOutputStream"
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", null_log_stream
    )
    with tempfile.TemporaryDirectory(prefix="martwright-") as temp_dir:
        url = f"{DERBY_URL_PREFIX}{temp_dir}/warehouse"
        Warehouse(spark, f"{url};create=true").connect().close()
        try:
            yield Warehouse(spark, url)
        finally:
            try:
                Warehouse(spark, f"{url};shutdown=true").connect()
            except Py4JJavaError as error:
                if error.java_exception.getSQLState() != DERBY_SHUTDOWN_SQLSTATE:
                    raise
