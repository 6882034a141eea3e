"""A partitioned Parquet table with copy-on-write updates and atomic commits.

Overwriting partitions in place is fine for data that can be recomputed, but a table that is its
own input would lose rows if the overwrite were interrupted. Each partition therefore has several
*slot* subdirectories. An update writes changed partitions to slots that no retained version
references, then publishes a manifest that maps each partition to its current slot. Until then,
readers and retries of the update see the previous version. Slots are reused, so old copies do not
accumulate.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from martwright.operators.joins import anti_join
from martwright.operators.key_sets import KeySet
from martwright.session import WRITE_OPTIONS, staged
from martwright.sources.lake import VERSIONS_DIR, Lake, Table

# Retain files for this many versions, for readers that started before the latest updates.
RETAINED_VERSIONS = 5

# Each small update adds a file to the partitions it touches, so compact them at this interval.
VERSIONS_PER_COMPACTION = 10

_EMPTY_MANIFEST = {"folders": {}, "changed": [], "note": None}


def month_partition_sql(time_col: str) -> str:
    """Return a SQL expression that partitions a table by the month (yyyyMM) of ``time_col``."""
    return f"year({time_col}) * 100 + month({time_col})"


def hash_partition_sql(key: str, num_buckets: int = 16) -> str:
    """Return a SQL expression that hash-partitions a table by ``key``."""
    return f"pmod(xxhash64({key}), {num_buckets})"


class _StagedUpdate(NamedTuple):
    """The staged rows of an update and the metrics observed while writing them."""

    rows: DataFrame
    row_count: int
    partitions: list[int]


class VersionedTable:
    """A table with one row per ``key`` and versions numbered from 0.

    Every update specifies the version it creates and is a no-op if that is already the latest.
    A stream that uses its micro-batch ID as the version therefore applies each batch exactly once.
    """

    def __init__(
        self,
        lake: Lake,
        name: str,
        schema: str,
        key: Sequence[str],
        partition: str | None = None,
        *,
        keys_move: bool = True,
    ):
        """``partition`` is an integer SQL expression for a row's partition, the unit of rewriting.

        Set ``keys_move`` to False if keys never change partition, so that merges can skip
        searching other partitions for a key's existing row.
        """
        self.spark = lake.spark
        self.folder = lake.root / name
        self.key = list(key)
        self._table = Table(name, schema)
        self._partition = f"CAST(coalesce({partition or 0}, 0) AS int)"
        self._is_partitioned = partition is not None
        self._keys_move = keys_move
        self._latest = max(map(int, (self.folder / VERSIONS_DIR).names()), default=-1)

    @property
    def version(self) -> int:
        """The latest version, or -1 if none has been committed."""
        while (self.folder / f"{VERSIONS_DIR}/{self._latest + 1}").exists():
            self._latest += 1
        return self._latest

    @property
    def note(self) -> Any:
        """The caller-supplied commit metadata stored with the latest version."""
        return self._describe(self.version)["note"]

    def changed_partitions(self, version: int) -> list[int]:
        """Return the partitions written or dropped by ``version``."""
        return self._describe(version)["changed"]

    def partitions_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct partition values of ``rows``."""
        return [row[0] for row in rows.selectExpr(self._partition).distinct().collect()]

    def read(
        self, version: int | None = None, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read a version (the latest by default), optionally restricted to ``partitions``."""
        slot_paths = self._describe(self.version if version is None else version)[
            "folders"
        ]
        paths = [
            f"{self.folder}/{slot_path}"
            for partition, slot_path in slot_paths.items()
            if partitions is None or int(partition) in partitions
        ]
        return self._table.read_folders(self.spark, paths)

    def merge(
        self,
        version: int,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        note: Any = None,
    ) -> None:
        """Upsert ``rows``, using ``combine`` to reduce existing and new rows to one per key.

        ``combine`` must be associative. Only partitions that contain or receive an incoming key
        are rewritten, and few rows with other keys are passed to ``combine``.
        """
        if self._is_done(version):
            return
        conform = self._table.shape
        if version == 0 or not self._is_partitioned:
            self.replace(
                version,
                combine(self.read(version - 1).unionByName(conform(rows))),
                note,
            )
            return
        # Pre-combine only if keys move, when a superseded row could force a needless rewrite.
        with self._staged(
            conform(combine(conform(rows)) if self._keys_move else rows)
        ) as incoming:
            key_set = KeySet(incoming.rows.select(*self.key), incoming.row_count)
            self._swap(
                version,
                key_set,
                incoming,
                combine,
                note,
                None if self._keys_move else (),
            )

    def replace_keys(
        self,
        version: int,
        keys: DataFrame,
        rows: DataFrame,
        note: Any = None,
        within: Collection[int] | None = None,
        key_count: int | None = None,
    ) -> None:
        """Delete the rows matching ``keys`` and insert ``rows``, whose keys must be in ``keys``.

        Pass ``within`` to restrict the search to partitions known to contain the keys, and
        ``key_count`` to avoid recounting them.
        """
        if self._is_done(version):
            return
        rows = self._table.shape(rows)
        if version == 0 or not self._is_partitioned:
            unmatched_df = anti_join(self.read(version - 1), keys)
            self.replace(version, unmatched_df.unionByName(rows), note)
            return
        with self._staged(rows) as incoming:
            self._swap(version, KeySet(keys, key_count), incoming, None, note, within)

    def replace(self, version: int, rows: DataFrame, note: Any = None) -> None:
        """Overwrite the entire table with ``rows``."""
        partitions = [
            int(partition) for partition in self._describe(version - 1)["folders"]
        ]
        self.replace_partitions(version, rows, partitions, note)

    def replace_partitions(
        self,
        version: int,
        rows: DataFrame,
        partitions: Collection[int],
        note: Any = None,
    ) -> None:
        """Overwrite ``partitions`` with ``rows``, dropping any partition that ends up empty."""
        if not self._is_done(version):
            self._commit(version, self._gathered(rows), partitions, note)

    def skip(self, version: int) -> None:
        """Commit a no-op version without reading or writing any rows."""
        if not self._is_done(version):
            self._publish(version, self._describe(version - 1) | {"changed": []})

    @contextmanager
    def _staged(self, rows: DataFrame) -> Iterator[_StagedUpdate]:
        observation = Observation()
        parts = F.expr(f"collect_set({self._partition}) AS parts")
        with staged(
            rows.observe(observation, F.expr("count(*) AS row_count"), parts)
        ) as staged_df:
            yield _StagedUpdate(
                staged_df, observation.get["row_count"], observation.get["parts"]
            )

    def _swap(
        self,
        version: int,
        key_set: KeySet,
        incoming: _StagedUpdate,
        combine: Callable[[DataFrame], DataFrame] | None,
        note: Any,
        within: Collection[int] | None,
    ) -> None:
        """Replace rows matching ``key_set`` with ``incoming``, or merge the two using ``combine``.

        Nearly all other rows in the affected partitions are copied without a shuffle.
        """
        affected = list(incoming.partitions)
        stored = map(int, self._describe(version - 1)["folders"])
        if to_scan := [
            p for p in stored if p not in affected and (within is None or p in within)
        ]:
            affected += self.partitions_of(
                key_set.matching(self.read(version - 1, to_scan))
            )
        target_df = self.read(version - 1, affected)
        if combine:
            merged_df = self._table.shape(
                combine(key_set.likely(target_df).unionByName(incoming.rows))
            )
        else:
            merged_df = key_set.mistaken(target_df).unionByName(incoming.rows)
        if version % VERSIONS_PER_COMPACTION:
            df = self._placed(key_set.ruled_out(target_df)).unionByName(
                self._gathered(merged_df)
            )
        else:
            df = self._gathered(key_set.ruled_out(target_df).unionByName(merged_df))
        self._commit(version, df, affected, note)

    def _placed(self, rows: DataFrame) -> DataFrame:
        return self._table.shape(rows).withColumn("part", F.expr(self._partition))

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by partition, splitting large partitions across multiple tasks."""
        df = self._placed(rows)
        return df.hint("rebalance", "part") if self._is_partitioned else df

    def _commit(
        self, version: int, df: DataFrame, partitions: Collection[int], note: Any
    ) -> None:
        retained_versions = range(max(version - RETAINED_VERSIONS, 0), version)
        in_use = {
            item
            for v in retained_versions
            for item in self._describe(v)["folders"].items()
        }
        free_slots = {
            p: next(n for n in count() if (p, _get_slot_path(p, n)) not in in_use)
            for p, _ in in_use
        }
        slot_map = F.map_from_arrays(
            F.lit(list(map(int, free_slots))), F.lit(list(free_slots.values()))
        )
        slot = (
            F.coalesce(F.try_element_at(slot_map, "part"), F.lit(0))
            if free_slots
            else F.lit(0)
        )

        observation = Observation()
        sorted_df = df.withColumn("slot", slot).sortWithinPartitions(
            "part", "slot", *self.key
        )
        writer = sorted_df.observe(
            observation, F.collect_set("part").alias("parts")
        ).write
        writer = writer.options(**WRITE_OPTIONS, partitionOverwriteMode="DYNAMIC")
        writer.parquet(self.folder.uri, "overwrite", ["part", "slot"])
        written = {
            p: _get_slot_path(p, free_slots.get(p, 0))
            for p in map(str, observation.get["parts"])
        }

        previous = self._describe(version - 1)["folders"]
        unchanged = {
            p: path for p, path in previous.items() if int(p) not in partitions
        }
        if conflicts := written.keys() & unchanged.keys():
            raise ValueError(
                f"rows fall into partitions that are not replaced: {sorted(conflicts)}"
            )
        changed = sorted({*partitions, *map(int, written)})
        self._publish(
            version, {"folders": unchanged | written, "changed": changed, "note": note}
        )

    def _describe(self, version: int) -> dict[str, Any]:
        return (
            _EMPTY_MANIFEST
            if version < 0
            else (self.folder / f"{VERSIONS_DIR}/{version}").read_json()
        )

    def _publish(self, version: int, manifest: dict[str, Any]) -> None:
        manifest = manifest | {"schema": self._table.schema}
        (self.folder / f"{VERSIONS_DIR}/{version}").publish_json(manifest)

    def _is_done(self, version: int) -> bool:
        latest = self.version
        if version not in (latest, latest + 1):
            raise ValueError(
                f"{self.folder} is at version {latest} and cannot take {version}"
            )
        return version == latest


def _get_slot_path(partition: str, slot: int) -> str:
    return f"part={partition}/slot={slot}"
