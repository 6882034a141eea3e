"""Test the marts against hand-calculated results on a small dataset."""

from __future__ import annotations

from datetime import date

import pytest

from martwright.plans.marketplace import (
    CUSTOMER_UNIQUE_ID,
    ESTIMATED_DELIVERY_AT,
    DELIVERED_AT,
)
from martwright.plans.marts import tables as marts
from martwright.plans.marts.jobs import refresh_marts
from martwright.session import get_shared_dir
from martwright.sources.lake import Lake
from tests.comparing import assert_same_rows
from tests.samples import customer, item, order, make_payment, make_review


@pytest.fixture
def shop(spark, bronze) -> Lake:
    on_time = {
        DELIVERED_AT: "2023-02-01 00:01:00",
        ESTIMATED_DELIVERY_AT: "2023-02-03 00:00:00",
    }
    late = {
        DELIVERED_AT: "2023-02-05 09:00:00",
        ESTIMATED_DELIVERY_AT: "2023-02-05 00:00:00",
    }
    data_dir = bronze(
        orders=[
            order("one seller", "2023-01-31 23:59:00", **on_time),
            order("two sellers", "2023-02-01 08:00:00", **late),
            order("canceled", "2023-02-01 09:00:00", order_status="canceled"),
            order("no items", None, order_status="created"),
            order("no customer"),
        ],
        customers=[
            customer("one seller"),
            customer("two sellers"),
            customer("canceled", "bo"),
            customer("no items", "cy", customer_city=None),
        ],
        order_items=[
            item("one seller", 1),
            item("one seller", 2, product_id="q"),
            item("two sellers", 1, price="40"),
            item("two sellers", 2, seller_id="t"),
            item("canceled", seller_id="u"),
            item("no customer"),
        ],
        order_payments=[
            make_payment("one seller", "15"),
            make_payment("one seller", "7", 2),
            make_payment("canceled", "11"),
        ],
        order_reviews=[
            make_review("one seller", 5),
            make_review("one seller", 4, review_id="again"),
            make_review("two sellers", 1),
        ],
        products=[{"product_id": "p"}],
        sellers=[{"seller_id": "s", "seller_city": "ORY", "seller_state": "AB"}],
    )
    return Lake(spark, data_dir)


def test_daily_sales_sum_payments_for_delivered_orders_only(shop):
    expected = [
        (date(2023, 1, 31), 1, 1, 22.0, 22.0, 4.5, 2.0),
        (date(2023, 2, 1), 2, 1, None, None, 1.0, 1.5),
        (None, 1, 0, None, None, None, 0.0),
    ]
    assert_same_rows(shop.get(marts.MART_SALES_DAILY), expected)


def test_seller_review_score_excludes_multi_seller_orders(shop):
    expected = [
        ("s", 3, 3, 60.0, 20.0, 4.5, 0.0, 2.0),
        ("t", 1, 1, 10.0, 10.0, None, 0.0, 4.0),
        ("u", 1, 0, 0.0, None, None, 100.0, None),
    ]
    assert_same_rows(shop.get(marts.MART_SELLER), expected)


def test_product_missing_from_catalogue_has_empty_category(shop):
    expected = [
        ("p", 4, 25.0, 60.0, 17.5, 1.0, "unknown"),
        ("q", 1, 0.0, 10.0, 10.0, None, ""),
    ]
    assert_same_rows(shop.get(marts.MART_PRODUCT), expected)


def test_customer_without_items_has_zero_item_and_seller_metrics(shop):
    columns = ["lifetime_days", "total_items", "items_per_order", "total_sellers"]
    actual_df = shop.get(marts.MART_CUSTOMER).select(
        CUSTOMER_UNIQUE_ID, *columns, "sellers_per_order"
    )
    expected = [
        ("ann", 1, 4, 2.0, 2, 1.5),
        ("bo", 0, 1, 1.0, 1, 1.0),
        ("cy", None, 0, 0.0, 0, 0.0),
    ]
    assert_same_rows(actual_df, expected)


def test_city_late_rate_uses_all_orders_as_denominator(shop):
    expected = [
        ("ory", "AB", 3, 22.0, 22.0, 2, 2.75, 2.5, 2.5, 100 / 3, 1),
        (None, "AB", 1, None, None, 1, None, None, None, 0.0, 0),
    ]
    assert_same_rows(shop.get(marts.MART_CITY), expected)


def test_cohort_offset_uses_calendar_months(shop):
    january = date(2023, 1, 1)
    february = date(2023, 2, 1)
    expected = [
        (january, 0, 1, 1, 100.0),
        (january, 1, 1, 1, 100.0),
        (february, 0, 1, 1, 100.0),
    ]
    assert_same_rows(shop.get(marts.MART_COHORT), expected)


def test_empty_input_produces_empty_marts(spark, bronze):
    summary_df = refresh_marts(spark, bronze(), first_load_before=None)
    assert_same_rows(summary_df, [(mart.name, 0, 0) for mart in marts.MARTS])
