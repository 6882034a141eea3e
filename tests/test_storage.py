"""Tests for table storage layout and read consistency after a failed write."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martwright import session
from martwright.operators.versions import get_latest_by_key
from martwright.plans.star.jobs import fact_order_items
from martwright.sources.lake import IncompleteTableError, Table
from martwright.sources.versioned import RETAINED_VERSIONS, VersionedTable
from tests.comparing import assert_same_rows, list_data_files

NUMBERS_TABLE = Table("numbers", "id bigint")
STOCK_SCHEMA = "name string, revision int, shelf int"


def inject_failure(rows):
    return rows.where(F.raise_error("lost").isNull())


def test_reading_partially_written_table_raises(spark, lake):
    assert lake.replace(NUMBERS_TABLE, spark.range(3)) == 3
    with pytest.raises(Exception, match="lost"):
        lake.replace(NUMBERS_TABLE, inject_failure(spark.range(3)))
    assert lake.has(NUMBERS_TABLE) and not lake.is_complete(NUMBERS_TABLE)
    with pytest.raises(IncompleteTableError):
        lake.read(NUMBERS_TABLE)
    assert (
        lake.replace(NUMBERS_TABLE, spark.range(0))
        == lake.read(NUMBERS_TABLE).count()
        == 0
    )


def test_append_once_is_idempotent(spark, lake):
    for batch_id in (0, 1, 1):
        lake.append_once(NUMBERS_TABLE, spark.range(batch_id, batch_id + 1), batch_id)
    assert_same_rows(lake.read(NUMBERS_TABLE), [(0,), (1,)])
    lake.append_once(NUMBERS_TABLE, spark.range(7, 8), 2, start_over=True)
    assert_same_rows(lake.read(NUMBERS_TABLE), [(7,)])


@pytest.mark.parametrize("file_bytes", ["1k", "128m"])
def test_sorted_table_files_have_disjoint_key_ranges(
    spark, lake, configure, file_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": file_bytes})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(0, 5000, 1, 4).selectExpr("xxhash64(id) AS id")
    assert lake.replace(Table("sorted", "id bigint", sort_by=["id"]), df) == 5000
    ids_per_file = sorted(
        pq.read_table(path)["id"].to_pylist() for path in list_data_files(lake.root)
    )
    assert sum(ids_per_file, []) == sorted(sum(ids_per_file, []))


def test_random_ids_compress_well_below_raw_size(spark, lake):
    table = Table("ids", "id string")
    ids_df = spark.range(0, 20_000, 1, 1).selectExpr("md5(string(id)) AS id")
    versioned_table = VersionedTable(lake, "versions", table.schema, ["id"])
    lake.replace(table, ids_df)
    versioned_table.replace(0, ids_df)
    for stored_df in (
        lake.read(table),
        versioned_table.read(),
        session.write_through(ids_df),
    ):
        paths = [Path(uri.removeprefix("file://")) for uri in stored_df.inputFiles()]
        assert 0 < sum(path.stat().st_size for path in paths) < 20_000 * 22


def test_facts_are_partitioned_by_month_and_sorted_by_key(spark, tiny_dir, tmp_path):
    fact_order_items(spark, tiny_dir, str(tmp_path))
    assert len(list_data_files(tmp_path)) > 12
    for path in list_data_files(tmp_path):
        table = pq.ParquetFile(path).read()
        keys = [
            (r["order_id"], r["order_item_id"])
            for r in table.to_pylist()
            if r["order_item_id"]
        ]
        assert keys == sorted(keys)
        for purchased_at in filter(None, table["order_purchase_timestamp"].to_pylist()):
            assert path.parent.name == f"purchase_month={purchased_at:%Y%m}"


def test_checkpointing_and_staging_use_shared_dir(spark):
    shared_dir = Path(spark.conf.get(session.CHECKPOINT_SETTING))
    existing_checkpoints = set(shared_dir.rglob("rdd-*"))
    assert session.checkpoint(spark.range(3)).count() == 3
    assert set(shared_dir.rglob("rdd-*")) > existing_checkpoints
    with session.staged(spark.range(3)) as staged_df:
        path = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert path.exists() and shared_dir in path.parents
    assert not path.exists()


def test_cluster_requires_configured_shared_dir(spark, monkeypatch):
    monkeypatch.setattr(session, "CHECKPOINT_SETTING", "spark.martwright.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        session.get_shared_dir(spark)


def stock(lake) -> VersionedTable:
    return VersionedTable(lake, "stock", STOCK_SCHEMA, ["name"], "shelf")


def newest(rows):
    return get_latest_by_key(rows, ["name"], ["revision"])


def upsert_rows(table: VersionedTable, version: int, *rows: tuple) -> None:
    table.merge(
        version,
        table.spark.createDataFrame(list(rows), STOCK_SCHEMA),
        newest,
        note=version,
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_merge_rewrites_only_affected_partitions(lake, configure, broadcast_limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    table = stock(lake)
    upsert_rows(table, 0, (None, 1, 1), ("b", 5, 2), ("c", 1, 3))
    unaffected_files = table.read(partitions=[3]).inputFiles()
    upsert_rows(table, 1, (None, 2, 4), ("b", 4, 2))

    assert_same_rows(table.read(), [(None, 2, 4), ("b", 5, 2), ("c", 1, 3)])
    assert_same_rows(table.read(0, [1]), [(None, 1, 1)])
    assert table.changed_partitions(1) == [1, 2, 4]
    assert table.read(partitions=[3]).inputFiles() == unaffected_files


def test_version_commits_are_atomic_and_idempotent(spark, lake):
    upsert_rows(stock(lake), 0, ("a", 1, 1))
    with pytest.raises(Exception, match="lost"):
        stock(lake).replace(1, inject_failure(stock(lake).read()))
    upsert_rows(stock(lake), 0, ("a", 9, 1))
    assert_same_rows(stock(lake).read(), [("a", 1, 1)])
    with pytest.raises(ValueError, match="cannot take"):
        upsert_rows(stock(lake), 2, ("a", 2, 1))
    upsert_rows(stock(lake), 1, ("a", 2, 1))
    stock(lake).skip(2)
    assert (stock(lake).version, stock(lake).note) == (2, 1)
    assert_same_rows(stock(lake).read(), [("a", 2, 1)])


def test_old_versions_expire_across_restarts_and_retained_versions_stay_readable(
    spark, lake
):
    for version in range(30):
        stock(lake).replace(
            version, spark.createDataFrame([("a", version, 1)], STOCK_SCHEMA)
        )
    assert len(list_data_files(stock(lake).folder)) == RETAINED_VERSIONS + 1
    for version in range(30 - RETAINED_VERSIONS, 30):
        assert_same_rows(stock(lake).read(version), [("a", version, 1)])
