"""Tests that key sets match keys exactly and avoid shuffling a table's unmatched rows."""

from __future__ import annotations

import pytest

from martwright.operators.key_sets import KeySet
from martwright.operators.versions import get_latest_by_key
from martwright.sources.versioned import VersionedTable
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("broadcast_limit", ["10m", "64", "-1"])
def test_splits_matched_and_unmatched_rows_regardless_of_filter_size(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    df = spark.range(1000).selectExpr("nullif(id, 0) AS key", "id")
    key_set = KeySet(spark.range(200).selectExpr("int(nullif(id % 100, 0)) AS key"))
    assert_same_rows(key_set.matching(df), [(n or None, n) for n in range(100)])
    unmatched_df = key_set.ruled_out(df).union(key_set.mistaken(df))
    assert_same_rows(unmatched_df, [(n, n) for n in range(100, 1000)])


@pytest.mark.parametrize("count", [0, 100_000])
def test_inaccurate_key_count_does_not_affect_results(spark, count):
    key_set = KeySet(spark.range(100), count)
    df = spark.range(1000)
    assert_same_rows(key_set.matching(df), spark.range(100))
    assert_same_rows(
        key_set.ruled_out(df).union(key_set.mistaken(df)), spark.range(100, 1000)
    )


def test_merge_avoids_extra_scan_to_count_keys(spark, lake, monkeypatch):
    table = VersionedTable(lake, "stock", "id bigint, shelf int", ["id"], "shelf")
    df = spark.range(10).selectExpr("nullif(id, 0) AS id", "int(id % 2) AS shelf")
    monkeypatch.setattr(
        type(df), "count", lambda _: pytest.fail("the keys were counted")
    )
    for version, row_count in enumerate([5, 10, 0]):
        table.merge(
            version, df.limit(row_count), lambda combined_df: combined_df.distinct()
        )
    assert_same_rows(table.read(), df)


@pytest.mark.parametrize("method", ["merge", "replace_keys"])
def test_update_avoids_extra_scan_to_list_partitions(spark, lake, monkeypatch, method):
    schema = "id int, shelf int"
    table = VersionedTable(lake, "stock", schema, ["id"], "shelf", keys_move=False)
    table.replace(0, spark.createDataFrame([(1, 1), (2, 2), (None, None)], schema))
    monkeypatch.setattr(
        table, "partitions_of", lambda _: pytest.fail("the rows were read again")
    )
    updates = [([(1, 1), (3, 3), (3, 3), (None, None)], [0, 1, 3]), ([], [])]
    for version, (rows, expected_partitions) in enumerate(updates, 1):
        updates_df = spark.createDataFrame(rows, schema)
        if method == "merge":
            table.merge(version, updates_df, lambda combined_df: combined_df.distinct())
        else:
            table.replace_keys(
                version, updates_df.select("id"), updates_df.distinct(), within=()
            )
        assert table.changed_partitions(version) == expected_partitions
        assert_same_rows(table.read(), [(1, 1), (2, 2), (3, 3), (None, None)])


def test_empty_key_set_excludes_all_rows(spark):
    key_set = KeySet(spark.range(0))
    df = spark.range(10)
    assert key_set.likely(df).isEmpty() and key_set.ruled_out(df).count() == 10


def test_merge_above_broadcast_threshold_shuffles_few_unmatched_rows(
    spark, lake, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    table = VersionedTable(
        lake, "stock", "name string, revision int, shelf int", ["name"], "shelf"
    )
    original_gathered = table._gathered
    shuffled_row_counts = []

    def count_shuffled_rows(df):
        shuffled_row_counts.append(df.count())
        return original_gathered(df)

    monkeypatch.setattr(table, "_gathered", count_shuffled_rows)
    for version, row_count in enumerate([20_000, 500]):
        columns = (
            "md5(string(id)) AS name",
            f"{version} AS revision",
            "id % 4 AS shelf",
        )
        updates_df = spark.range(row_count).selectExpr(*columns)
        table.merge(
            version,
            updates_df,
            lambda combined_df: get_latest_by_key(combined_df, ["name"], ["revision"]),
        )
    assert_same_rows(table.read().groupBy("revision").count(), [(0, 19_500), (1, 500)])
    assert shuffled_row_counts[-1] < 1500
