"""Physical plan checks that ensure jobs scale to large, skewed data."""

from __future__ import annotations

import re

import pytest

from martwright.operators import baskets
from martwright.operators.aggregates import summarise
from martwright.operators.joins import lookup_join, prefilter_by_keys
from martwright.plans.dataset import loaded_before
from martwright.plans.marketplace import ITEMS
from martwright.plans.marts.tables import (
    ORDERS_WITH_ITEM_COUNT,
    MART_COHORT,
    MART_CUSTOMER,
    MART_PRODUCT,
    MART_SELLER,
    MARTS,
    SHARED_INTERMEDIATE_TABLES,
    TOTALS_BY_PRODUCT,
    TOTALS_BY_SELLER,
    ORDERS_WITH_DELIVERY,
)
from martwright.plans.star.tables import FACT_ORDER_ITEMS, FACT_ORDERS, STAR_TABLES
from martwright.sources.lake import Lake

MART_STEPS = [
    *SHARED_INTERMEDIATE_TABLES,
    ORDERS_WITH_ITEM_COUNT,
    ORDERS_WITH_DELIVERY,
    TOTALS_BY_SELLER,
    TOTALS_BY_PRODUCT,
]


@pytest.fixture
def plan_of(configure, capsys):
    """Disable automatic broadcast joins and return a helper that captures a physical plan."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "9999",
        }
    )

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("table", [*STAR_TABLES, *MARTS], ids=lambda table: table.name)
def test_plans_are_distributed_and_jvm_only(spark, tiny_dir, plan_of, table):
    plan = plan_of(Lake(spark, tiny_dir).get(table))
    assert not re.search("SinglePartition|Cartesian|Broadcast|Python|collect_", plan)
    assert "review_comment" not in plan


@pytest.mark.parametrize(
    "table", [FACT_ORDER_ITEMS, FACT_ORDERS, *MART_STEPS, *MARTS], ids=lambda t: t.name
)
def test_growing_tables_are_not_broadcast_even_when_small(
    spark, tiny_dir, capsys, table
):
    Lake(spark, tiny_dir).pin(*table.inputs).get(table).explain()
    broadcast_pattern = r"BroadcastHashJoin \[(coalesce\()?(order|customer|product)_id"
    assert not re.search(broadcast_pattern, capsys.readouterr().out)


def test_mart_scans_only_required_datasets(spark, tiny_dir, plan_of):
    plan = plan_of(Lake(spark, tiny_dir).get(MART_COHORT))
    assert sorted(re.findall(r"bronze_(\w+)\.parquet", plan)) == ["customers", "orders"]


@pytest.mark.parametrize(
    ("mart", "shuffles"), [(MART_SELLER, 12), (MART_PRODUCT, 13), (MART_CUSTOMER, 13)]
)
def test_mart_from_bronze_stays_within_shuffle_budget(
    spark, tiny_dir, plan_of, mart, shuffles
):
    mart_df = Lake(spark, tiny_dir).get(mart)
    mart_df.collect()
    final_plan = plan_of(mart_df).partition("Initial Plan")[0]
    assert final_plan.count("- Exchange ") <= shuffles


def test_cleaning_parses_once_and_deduplicates_before_shuffle(spark, tiny_dir, plan_of):
    plan = plan_of(Lake(spark, tiny_dir).get(ITEMS.silver))
    _, map_side = plan.split("Exchange")
    assert "WindowGroupLimit" in map_side and "IsNotNull(order_id)" in map_side
    assert plan.count("RLIKE(price") == 1


def test_batch_filter_prunes_partitions(spark, messy_dir, lake, plan_of):
    lake.replace(ITEMS.bronze, Lake(spark, messy_dir).read(ITEMS.bronze))
    plan = plan_of(lake.from_batches(ITEMS.silver, loaded_before("2023-02-01")))
    assert re.search(r"PartitionFilters: \[[^]]*ingestion_date#\d+ < 2023-02-01", plan)


def test_skew_join_applies_between_aggregations_on_join_key(spark, configure, plan_of):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )
    key_expr = "if(id % 3 = 0, 0, nullif(id % 999, 1)) AS key"
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        key_expr, "xxhash64(id) AS value"
    )
    joined_df = lookup_join(
        skewed_df, summarise(skewed_df, ["key"], least="min(value)"), "key"
    )
    result_df = summarise(joined_df, ["key"], greater="count_if(value > least)")
    result_df.collect()
    assert "skew=true" in plan_of(result_df)


def test_prefilter_avoids_shuffle_and_is_skipped_for_large_key_sets(
    spark, configure, plan_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    df = spark.range(10_000)
    filtered_df = prefilter_by_keys(df, spark.range(3))
    assert filtered_df.count() == 3 and "hashpartitioning" not in plan_of(filtered_df)
    assert prefilter_by_keys(df, spark.range(1000)) is df


def test_large_basket_takes_linear_time(spark, monkeypatch):
    # Self-joining this basket, or replicating it to each tile, would produce 10 billion rows.
    monkeypatch.setattr(baskets, "ITEMS_PER_TILE", 1)
    items_df = spark.range(100_002).selectExpr(
        "id DIV 100000 AS cart", "id % 100000 AS good"
    )
    memberships_df = baskets.build_memberships(items_df, "cart", "good")
    assert baskets.frequent_pairs(memberships_df).collect() == [(0, 1, 2)]
    counts_df = baskets.neighbour_counts(baskets.with_anchor_baskets(memberships_df))
    assert counts_df.groupBy("neighbours").count().collect() == [(99_999, 100_000)]


def test_overlapping_large_baskets_take_linear_time(spark):
    large_df = spark.range(200_000).selectExpr(
        "id DIV 100000 AS cart", "id % 100000 + 10 * cart"
    )
    two_item_df = spark.range(200_000).selectExpr(
        "2 + id DIV 2", "id DIV 2 + id % 2 * 500000"
    )
    memberships_df = baskets.build_memberships(
        large_df.union(two_item_df).toDF("cart", "good"), "cart", "good"
    )
    counts_df = (
        baskets.neighbour_counts(baskets.with_anchor_baskets(memberships_df))
        .groupBy("neighbours")
        .count()
    )
    assert dict(counts_df.collect()) == {
        1: 100_000,
        99_999: 10,
        100_000: 10,
        100_010: 99_990,
    }
