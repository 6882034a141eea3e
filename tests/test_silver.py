"""Example-based tests for silver-layer cleaning. The corrupted values are synthetic."""

from __future__ import annotations

import pytest

from martwright.operators.screening import QUARANTINED, REJECTED
from martwright.plans.marketplace import CUSTOMERS, ITEMS, ORDERS, DELIVERED_AT, REVIEWS
from martwright.plans.silver.jobs import RowCounts, rebuild_silver
from martwright.sources.lake import Lake
from tests.comparing import assert_same_rows, collect_as_dict
from tests.samples import LOAD_TIMESTAMPS, item, order


def test_every_row_is_kept_superseded_quarantined_or_rejected(spark, bronze, lake):
    rows = [
        item("a", "2", price="1"),
        item("a", "2.0", price="2", loaded=LOAD_TIMESTAMPS[1]),
        item("a", "2", price="0", freight_value=None, loaded=LOAD_TIMESTAMPS[2]),
        item("a", "two", price="12,90", freight_value="-1", loaded=LOAD_TIMESTAMPS[3]),
    ]
    counts = rebuild_silver(ITEMS, Lake(spark, bronze(order_items=rows)), lake)

    assert counts == RowCounts(read=4, quarantined=1, rejected=1, kept=1)
    assert (counts.dropped, counts.superseded) == (3, 1)
    assert collect_as_dict(lake.read(ITEMS.silver), "order_item_id", "price") == {
        2: 2.0
    }
    quarantined_df, rejected_df = (
        lake.read(ITEMS.set_aside[route]) for route in (QUARANTINED, REJECTED)
    )
    assert collect_as_dict(quarantined_df, "price", "failed_columns") == {
        "12,90": ["order_item_id", "price"]
    }
    assert collect_as_dict(rejected_df, "price", "failed_rules") == {
        "0": ["price", "freight_value"]
    }


def test_quarantine_is_created_for_bad_rows_and_emptied_on_clean_rebuild(
    spark, bronze, lake
):
    quarantine = ITEMS.set_aside[QUARANTINED]

    def rebuild(price: str) -> None:
        rebuild_silver(
            ITEMS, Lake(spark, bronze(order_items=[item("a", price=price)])), lake
        )

    rebuild("1")
    assert not lake.has(quarantine)
    rebuild("n/a")
    assert (lake.read(quarantine).count(), lake.read(ITEMS.silver).count()) == (1, 0)
    rebuild("1")
    assert (lake.read(quarantine).count(), lake.read(ITEMS.silver).count()) == (0, 1)


def test_missing_delivery_date_flag_is_null_without_status_and_date(spark, bronze):
    delivery_fields = {DELIVERED_AT: "2023-01-05 00:00:00"}
    rows = [
        order("a"),
        order("b", **delivery_fields),
        order("c", order_status=None),
        order("d", order_status=None, **delivery_fields),
        order("before purchase", "2023-01-06 00:00:00", **delivery_fields),
        order("never bought", None, **delivery_fields),
    ]
    orders_df = Lake(spark, bronze(orders=rows)).get(ORDERS.silver)
    flags = collect_as_dict(orders_df, "order_id", "is_delivery_date_missing")
    assert flags == {"a": True, "b": False, "c": None, "d": False}


@pytest.mark.parametrize(
    ("dataset", "column"),
    [
        (ORDERS, "order_status"),
        (CUSTOMERS, "customer_city"),
        (ITEMS, "order_id"),
        (REVIEWS, "review_score"),
    ],
)
def test_leading_column_projection_matches_full_table(
    spark, messy_dir, dataset, column
):
    lake = Lake(spark, messy_dir)
    projected_df = lake.get(dataset.up_to(column).silver)
    assert_same_rows(
        projected_df, lake.get(dataset.silver).select(projected_df.columns)
    )
