"""Table definitions and a data lake that stores them as plain Parquet."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import month_key
from martwright.session import (
    WRITE_OPTIONS,
    run_concurrently,
    new_scratch_path,
    get_conf_bytes,
    staged,
    write_through,
)
from martwright.sources.files import Location

# Subdirectory of a versioned table that holds one manifest file per version.
VERSIONS_DIR = "_versions"


class IncompleteTableError(RuntimeError):
    """A write to the table is in progress or was interrupted."""


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema, storage layout and, for derived tables, the transformation that builds it.

    A definition with the same name and a subset of the columns reads the same stored data, and
    can provide a cheaper transformation.

    Attributes:
        schema: the columns, as comma-separated ``name type`` pairs.
        build: computes the table from one DataFrame per entry in ``inputs``.
        sort_by: the sort order within each partition, which lets readers skip files and pages.
        partition_by: the partition columns.
        month_of: if set, the time column whose yyyyMM value is the only partition column. That
            partition column is not part of ``schema``.
    """

    name: str
    schema: str
    build: Callable[..., DataFrame] | None = None
    inputs: Sequence[Table] = ()
    sort_by: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    month_of: str | None = None

    @property
    def types(self) -> dict[str, str]:
        """The Spark type of each column, in schema order."""
        return parse_column_types(self.schema)

    @property
    def sources(self) -> set[str]:
        """The names of the source tables this table depends on, directly or transitively."""
        return {name for table in self.inputs for name in table.sources} or {self.name}

    def shape(self, df: DataFrame) -> DataFrame:
        """Select the schema's columns and cast them to their declared types."""
        return df.selectExpr(
            *[f"CAST({c} AS {dtype}) AS {c}" for c, dtype in self.types.items()]
        )

    def read_folders(
        self, spark: SparkSession, paths: Sequence[str], **options: str
    ) -> DataFrame:
        """Read zero or more of this table's directories; size estimates cover only those paths."""
        if paths:
            return spark.read.schema(self.schema).options(**options).parquet(*paths)
        return self.shape(
            spark.range(1).selectExpr(*[f"NULL AS {c}" for c in self.types]).limit(0)
        )


def parse_column_types(schema: str) -> dict[str, str]:
    """Parse a schema such as ``"id string, price double"`` into a name-to-type mapping."""
    return dict(column.split() for column in schema.split(","))


def make_table_resolver(
    lookup: Callable[[Table], DataFrame | None],
) -> Callable[[Table], DataFrame]:
    """Return a memoized resolver that gets a table from ``lookup`` or builds it from its inputs."""

    @cache
    def resolve(table: Table) -> DataFrame:
        df = lookup(table)
        return (
            table.shape(table.build(*map(resolve, table.inputs))) if df is None else df
        )

    return resolve


def derive(table: Table, upstream_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Compute ``table`` from DataFrames supplied for its direct or transitive dependencies."""
    dfs_by_name = {t.name: df for t, df in upstream_dfs.items()}
    return make_table_resolver(lambda t: dfs_by_name.get(t.name))(table)


class Lake:
    """A directory that stores each table as ``<name>.parquet``, readable by any Parquet tool.

    A table maintained by a merge or streaming job is read from that job's versioned table instead,
    from the time the job calls :meth:`serve` until the table is next replaced.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        """Open the lake at ``folder``, defaulting to a new path under the shared directory."""
        self.spark = spark
        self.root = Location(spark, folder or new_scratch_path(spark))
        self._pinned: dict[str, DataFrame] = {}

    def within(self, name: str) -> Lake:
        """Return a lake in a subdirectory, for a job's internal tables."""
        return Lake(self.spark, (self.root / name).uri)

    def location(self, table: Table) -> Location:
        """Return the storage location of ``table``."""
        return self.root / f"{table.name}.parquet"

    def has(self, table: Table) -> bool:
        """Return whether ``table`` exists in this lake, even if only partially written."""
        return self._is_stored(table) or self._marker(table).exists()

    def is_complete(self, table: Table) -> bool:
        """Return whether ``table`` is stored and its last write completed."""
        return self._is_stored(table) and not self._marker(table).exists()

    def is_current(self, table: Table) -> bool:
        """Return whether ``table`` is complete and newer than all of its inputs."""

        def mtime(target: Table) -> float:
            pointer = self._served(target)
            path = (
                self.root / pointer["folder"] / VERSIONS_DIR
                if pointer
                else self.location(target)
            )
            return max((file.modified for file in path.files()), default=0)

        return self.is_complete(table) and all(
            mtime(table) > mtime(t) for t in table.inputs
        )

    def serve(self, table: Table, folder: Location, where: str = "true") -> None:
        """Redirect reads of ``table`` to a versioned table in this lake, filtered by ``where``."""
        pointer = {"folder": folder.uri.removeprefix(f"{self.root}/"), "where": where}
        if self._served(table) != pointer or not self.is_complete(table):
            with self.writing(table, "serve"):
                self._pointer(table).write_json(pointer)

    def serves(self, table: Table, folder: Location) -> bool:
        """Return whether ``table`` is read from the versioned table in ``folder``."""
        pointer = self.is_complete(table) and self._served(table)
        return bool(pointer) and folder.uri == f"{self.root}/{pointer['folder']}"

    def read(self, table: Table, where: Column | str | None = None) -> DataFrame:
        """Read a stored table. ``where`` may reference partition columns for partition pruning."""
        if self._marker(table).exists():
            raise IncompleteTableError(
                f"{self.location(table)}: repeat the job that was writing it"
            )
        if pointer := self._served(table):
            df = read_latest_version(self.root / pointer["folder"]).where(
                pointer["where"]
            )
            df = _with_month_partition(table, df)
        else:
            month_ddl = f", {table.partition_by[0]} int" if table.month_of else ""
            df = self.spark.read.schema(table.schema + month_ddl).parquet(
                self.location(table).uri
            )
        return (df if where is None else df.where(where)).selectExpr(*table.types)

    def read_stream(self, table: Table) -> DataFrame:
        """Read an append-only table as a streaming file source."""
        return self.spark.readStream.schema(table.schema).parquet(
            self.location(table).uri
        )

    def get(self, table: Table) -> DataFrame:
        """Read ``table`` if stored, or compute it from its nearest materialized dependencies."""
        return make_table_resolver(self._stored)(table)

    def pin(self, *tables: Table) -> Lake:
        """Materialize any ``tables`` that are not stored, to avoid recomputing them on each use."""
        missing = [table for table in tables if not self.has(table)]
        writes = [partial(write_through, self.get(table)) for table in missing]
        for table, df in zip(missing, run_concurrently(self.spark, *writes)):
            self._pinned[table.name] = df
        return self

    @contextmanager
    def sharing(self, *tables: Table) -> Iterator[None]:
        """Like :meth:`pin`, but clean up on exit. Each table may depend on earlier ones."""
        with ExitStack() as stack:
            for table in tables:
                self._pinned[table.name] = stack.enter_context(
                    staged(self.compute(table))
                )
                stack.callback(self._pinned.pop, table.name)
            yield

    def compute(self, table: Table) -> DataFrame:
        """Recompute ``table`` from its nearest materialized dependencies."""
        return make_table_resolver(lambda t: None if t is table else self._stored(t))(
            table
        )

    def from_batches(self, table: Table, batch_filter: Column | str) -> DataFrame:
        """Compute ``table`` from only the source rows that match ``batch_filter``."""
        return make_table_resolver(
            lambda t: None if t.build else self.read(t, batch_filter)
        )(table)

    def replace(self, table: Table, df: DataFrame) -> int:
        """Overwrite the stored table with ``df`` and return the number of rows written."""
        observation = Observation()
        df = _repartition_for_write(table, df).observe(
            observation, F.expr("count(*) AS row_count")
        )
        with self.writing(table, "replace"):
            writer = df.write.options(**WRITE_OPTIONS, partitionOverwriteMode="STATIC")
            writer.parquet(
                self.location(table).uri, "overwrite", list(table.partition_by)
            )
            if self._pointer(table).exists():
                self._pointer(table).write_json(None)
        return observation.get["row_count"]

    def replace_partitions(
        self,
        table: Table,
        df: DataFrame,
        job: str,
        drop_partitions: Iterable[Sequence[object]] = (),
    ) -> None:
        """Overwrite the partitions present in ``df`` and leave all other files untouched.

        Partitions whose values are listed in ``drop_partitions`` are dropped, and their files are
        archived under ``retired``. If the write is interrupted, the table stays unreadable until
        the same ``job`` is rerun.
        """
        table_dir = self.location(table)
        if self._served(table):
            raise ValueError(
                f"{table.name} is kept by a merge; it can only be replaced whole"
            )
        with self.writing(table, job, alone=True):
            df = _repartition_for_write(table, df)
            writer = df.write.options(**WRITE_OPTIONS, partitionOverwriteMode="DYNAMIC")
            writer.parquet(table_dir.uri, "overwrite", list(table.partition_by))
            archive_dir = self.within(f"retired/{uuid.uuid4().hex}").location(table)
            for values in drop_partitions:
                partition = "/".join(
                    f"{c}={v}" for c, v in zip(table.partition_by, values)
                )
                if (table_dir / partition).exists():
                    (table_dir / partition).move_to(archive_dir / partition)

    def append_once(
        self, table: Table, df: DataFrame, append_id: int, *, start_over: bool = False
    ) -> None:
        """Append ``df`` to an unpartitioned table. Idempotent for a given ``append_id``.

        If ``start_over`` is set, overwrite the entire table instead.
        """
        path, df = self.location(table), table.shape(df)
        with self.writing(table, "append"):
            if start_over:
                writer = df.withColumn("addition", F.lit(append_id)).write.partitionBy(
                    "addition"
                )
                writer = writer.options(
                    **WRITE_OPTIONS, partitionOverwriteMode="STATIC"
                )
                writer.parquet(path.uri, "overwrite")
            else:
                df.write.options(**WRITE_OPTIONS).parquet(
                    f"{path}/addition={append_id}", "overwrite"
                )

    @contextmanager
    def writing(self, table: Table, job: str, *, alone: bool = False) -> Iterator[None]:
        """Mark a table as incomplete during a write; the marker is deliberately kept on failure.

        Partial writes must set ``alone``, as they cannot repair another job's incomplete write.
        """
        marker = self._marker(table)
        if alone and marker.exists() and (pending_job := marker.read_json()) != job:
            raise IncompleteTableError(
                f"{table.name}: '{pending_job}' must finish before '{job}' starts"
            )
        marker.write_json(job)
        yield
        marker.discard()

    def register_views(self, tables: Iterable[Table]) -> None:
        """Register tables as temporary views for use in ``spark.sql``."""
        for table in tables:
            self.get(table).createOrReplaceTempView(table.name)

    def _stored(self, table: Table) -> DataFrame | None:
        if not table.build or self.has(table):
            return self.read(table)
        return (
            table.shape(self._pinned[table.name])
            if table.name in self._pinned
            else None
        )

    def _marker(self, table: Table) -> Location:
        return self.root / f"_{table.name}.writing"

    def _pointer(self, table: Table) -> Location:
        return self.root / f"_{table.name}.served"

    def _served(self, table: Table) -> dict[str, str] | None:
        pointer_file = self._pointer(table)
        return (
            pointer_file.read_json() if table.build and pointer_file.exists() else None
        )

    def _is_stored(self, table: Table) -> bool:
        return self.location(table).exists() or bool(self._served(table))


def read_latest_version(folder: Location) -> DataFrame:
    """Read the latest version of a :class:`~martwright.sources.versioned.VersionedTable`."""
    latest_version = max((folder / VERSIONS_DIR).names(), key=int)
    manifest = (folder / VERSIONS_DIR / latest_version).read_json()
    paths = [f"{folder}/{path}" for path in manifest["folders"].values()]
    return Table(folder.name, manifest["schema"]).read_folders(folder.spark, paths)


def _with_month_partition(table: Table, df: DataFrame) -> DataFrame:
    if not table.month_of:
        return df
    return df.withColumn(table.partition_by[0], month_key(table.month_of))


def _repartition_for_write(table: Table, df: DataFrame) -> DataFrame:
    """Repartition and sort ``df`` so that each partition's files cover disjoint sort key ranges.

    Range partitioning requires a sampling pass, so it is skipped if the input fits in one file.
    """
    df = _with_month_partition(table, table.shape(df))
    sort_cols = [*table.partition_by, *table.sort_by]
    if not table.sort_by:
        return df
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())
    )
    if input_bytes > get_conf_bytes(
        df.sparkSession, "spark.sql.files.maxPartitionBytes"
    ):
        return df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    df = (
        df.repartition(*table.partition_by) if table.partition_by else df.repartition(1)
    )
    return df.sortWithinPartitions(*sort_cols)


def publish(
    table: Table, spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    """Compute ``table`` from ``data_dir``, overwrite it in ``out_dir`` and read it back."""
    target = Lake(spark, out_dir)
    target.replace(table, Lake(spark, data_dir).compute(table))
    return target.read(table)
