"""Boundary tests for reports and checks, using small inputs and hand-computed expected values.

The corrupted values are synthetic.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import date

import pytest
from pyspark.sql import DataFrame

from martwright import catalog
from martwright.operators.screening import QUARANTINED, REJECTED
from martwright.plans.marketplace import (
    APPROVED_AT,
    DISPATCHED_AT,
    FOLLOWUPS,
    ESTIMATED_DELIVERY_AT,
    DELIVERED_AT,
)
from tests.comparing import assert_same_rows, collect_as_dict
from tests.samples import (
    LOAD_TIMESTAMPS,
    customer,
    item,
    order,
    make_payment,
    make_review,
)

JOBS = catalog.discover_jobs()
JANUARY = date(2023, 1, 1)
FEBRUARY = date(2023, 2, 1)
BATCH_IDS = [int(f"{ts:%Y%m%d%H%M%S}") for ts in LOAD_TIMESTAMPS]


@pytest.fixture
def result(spark, bronze) -> Callable[..., DataFrame]:
    """Return a function that runs a job on bronze rows. Orders default to customer ``ann``."""

    def run_job(job_name: str, **tables: list[dict]) -> DataFrame:
        tables.setdefault(
            "customers", [customer(row["order_id"]) for row in tables.get("orders", [])]
        )
        return JOBS[job_name](spark, bronze(**tables))

    return run_job


def seller(city: str, load_index: int, **values: str) -> dict:
    return {
        "seller_id": "s",
        "seller_city": city,
        "loaded": LOAD_TIMESTAMPS[load_index],
        **values,
    }


def test_rolling_windows_exclude_order_after_7_and_28_days(result):
    rolling_df = result(
        "rolling_sales",
        orders=[order("a", "2023-01-01 23:59:59"), order("b", "2023-01-30 00:00:00")],
        order_payments=[make_payment("a", "5")],
    )
    assert rolling_df.count() == 30
    assert_same_rows(
        rolling_df.where("day(day) IN (7, 8, 28, 29)").selectExpr(
            "day(day)", "* EXCEPT (state, day)"
        ),
        [(7, 0, 1, 5.0, 1), (8, 0, 0, 0.0, 1), (28, 0, 0, 0.0, 1), (29, 0, 0, 0.0, 0)],
    )


def test_batch_alerts_only_when_invalid_share_exceeds_10_percent_and_3x_baseline(
    result,
):
    items = [
        item(
            "a", number, price="x" if number < invalid_count else "1", loaded=loaded_at
        )
        for loaded_at, invalid_count in zip(LOAD_TIMESTAMPS, [1, 3, 7])
        for number in range(10)
    ]
    quality_df = result("batch_quality_gate", order_items=items)
    expected = [(0.1, None, False), (0.3, 0.1, False), (0.7, 0.2, True)]
    assert_same_rows(
        quality_df.select("invalid_share", "earlier_share", "alert"), expected
    )


def test_top_products_breaks_ties_by_id_and_includes_all_products_in_total(result):
    prices = dict.fromkeys("abcdefghi", "2") | {"z": "1", "Z": "0.995"}
    items = [
        item("a", n, product_id=product_id, price=prices[product_id])
        for n, product_id in enumerate(prices)
    ]
    top_products_df = result(
        "top_products_by_category", orders=[order("a")], order_items=items
    )
    assert_same_rows(
        top_products_df.where("product_rank >= 10"),
        [(JANUARY, "", 10, "Z", 1, 100, 0.05)],
    )


def test_payments_reconcile_to_the_cent_without_overflow(result):
    prices = {
        "settled": "10",
        "overpaid": "10",
        "underpaid": "1e17",
        "no_payment": "10",
    }
    paid_amounts = {
        "settled": "10.995",
        "overpaid": "11.005",
        "underpaid": "1",
        "no_items": "1",
    }
    reconciliation_df = result(
        "payment_reconciliation",
        orders=[order(order_id) for order_id in prices | paid_amounts],
        order_items=[item(order_id, price=price) for order_id, price in prices.items()],
        order_payments=[
            make_payment(order_id, amount) for order_id, amount in paid_amounts.items()
        ],
    )
    assert collect_as_dict(reconciliation_df, "order_id", "outcome") == {
        order_id: order_id for order_id in prices | paid_amounts
    }
    assert (
        collect_as_dict(reconciliation_df, "order_id", "difference_cents")["overpaid"]
        == 1
    )
    assert (
        collect_as_dict(reconciliation_df, "order_id", "due_cents")["underpaid"]
        == 2**63 - 1
    )


def test_reload_horizon_counts_late_updates_and_reverts_but_not_duplicates(result):
    prices = {0: "10", 1: "20", 2: "20", 5: "10"}
    horizon_df = result(
        "reload_horizon",
        orders=[order("a")],
        customers=[
            customer("a"),
            customer("a", customer_city="Elsewhere", loaded=LOAD_TIMESTAMPS[6]),
        ],
        order_items=[
            item("a", price=price, loaded=LOAD_TIMESTAMPS[n])
            for n, price in prices.items()
        ],
    )
    expected = [
        ("orders", 0, 1, 1.0),
        ("customers", 0, 1, 0.5),
        ("customers", 12, 1, 1.0),
    ]
    expected += [
        ("order_items", months_back, 1, n / 3)
        for n, months_back in enumerate([0, 2, 11], 1)
    ]
    assert_same_rows(horizon_df, expected)


def test_restatement_ignores_stale_stored_mart(spark, bronze, result):
    data_dir = bronze(orders=[order("a")], customers=[customer("a")])
    JOBS["mart_sales_daily"](spark, data_dir, data_dir)
    restatement_df = result(
        "sales_daily_restatement",
        orders=[order("a"), order("b", loaded=LOAD_TIMESTAMPS[4])],
    )
    assert_same_rows(restatement_df.select("orders_then", "orders_now"), [(1, 2)])


def test_address_history_starts_new_period_on_revert_but_not_on_case_change(result):
    sellers = [seller("Ory", 0), seller("ORY", 1), seller("Vale", 2), seller("Ory", 3)]
    history_df = result("seller_address_history", sellers=sellers)
    assert_same_rows(
        history_df.select("period_no", "seller_city", "valid_from", "valid_to"),
        [
            (1, "ory", LOAD_TIMESTAMPS[0], LOAD_TIMESTAMPS[2]),
            (2, "vale", LOAD_TIMESTAMPS[2], LOAD_TIMESTAMPS[3]),
            (3, "ory", LOAD_TIMESTAMPS[3], None),
        ],
    )


def test_address_is_valid_from_load_timestamp_inclusive(result):
    purchase_times = {
        "early": "2020-01-01 00:00:00",
        "before": "2023-07-01 03:59:59",
        "at": str(LOAD_TIMESTAMPS[2]),
    }
    addresses_df = result(
        "seller_address_at_purchase",
        orders=[order(*case) for case in purchase_times.items()],
        order_items=list(map(item, purchase_times)),
        sellers=[seller("old", 0), seller("new", 2)],
    )
    assert collect_as_dict(addresses_df, "order_id", "period_no") == {
        "early": 1,
        "before": 1,
        "at": 2,
    }


def test_repaired_mart_merges_city_spellings_within_edit_distance_one(result):
    cities = ["Vale", "VALE", "Valé ", "Vali", "Volo"]
    mart_df = result(
        "mart_city_repaired",
        orders=list(map(order, cities)),
        customers=[customer(city, customer_city=city) for city in cities],
    )
    assert collect_as_dict(mart_df, "city", "total_orders") == {"vale": 4, "volo": 1}


def test_row_failing_both_parsing_and_validation_counts_as_quarantined(result):
    items = [
        item("a"),
        item("a"),
        item("b", price="0"),
        item("c", price="x", product_id=None),
    ]
    counts_df = result("silver_counts", orders=[order("a")], order_items=items)
    assert_same_rows(
        counts_df.where("dataset IN ('orders', 'order_items', 'sellers')"),
        [
            ("orders", 1, 0, 0, 0, 1, 1),
            ("order_items", 4, 1, 1, 1, 1, None),
            ("sellers", 0, 0, 0, 0, 0, None),
        ],
    )


def test_order_is_stale_only_if_latest_batch_has_no_valid_row(result):
    orders = [
        order("stale"),
        *(order("stale", "bad", loaded=LOAD_TIMESTAMPS[n]) for n in (0, 1, 2)),
    ]
    orders += [order("fine"), order("fine", "bad"), order("never", "bad")]
    assert_same_rows(
        result("stale_order_versions", orders=orders),
        [
            ("stale", BATCH_IDS[2], BATCH_IDS[0], "delivered", 2),
            ("never", BATCH_IDS[0], None, None, 1),
        ],
    )


def test_orphan_check_is_case_sensitive_and_ignores_null_foreign_keys(result):
    items = [
        item("A", 1, seller_id=None),
        item("A", 2, seller_id=None),
        item("a", seller_id=None),
    ]
    orphans_df = result("orphan_keys", orders=[order("a")], order_items=items)
    assert_same_rows(
        orphans_df, [("items.order_id", "A", 2), ("items.product_id", "p", 3)]
    )


def test_change_feed_skips_duplicates_and_invalid_rows(result):
    shipped_order = order("a", order_status="shipped")
    orders = [
        shipped_order,
        shipped_order | {"loaded": LOAD_TIMESTAMPS[1]},
        order("a", "bad", loaded=LOAD_TIMESTAMPS[2]),
    ]
    changes_df = result(
        "order_change_feed", orders=[*orders, order("a", loaded=LOAD_TIMESTAMPS[3])]
    )
    assert_same_rows(
        changes_df.drop("order_id", "ingestion_date"),
        [
            (BATCH_IDS[0], "insert", [], None, "shipped"),
            (BATCH_IDS[3], "update", ["order_status"], "shipped", "delivered"),
        ],
    )


def test_rollup_counts_distinct_buyers_and_distinguishes_subtotals_from_nulls(result):
    rollup_df = result(
        "sales_rollup",
        orders=[
            order("a"),
            order("undated", None),
            order("open", order_status="Delivered"),
        ],
        order_items=[item("a"), item("a", 2), item("undated"), item("open")],
    )
    assert_same_rows(
        rollup_df.where("totalled IN (3, 7)").drop("state", "category"),
        [
            (3, JANUARY, 2, 1, 1, 20.0, 2.0),
            (3, None, 1, 1, 1, 10.0, 1.0),
            (7, None, 3, 2, 1, 30.0, 3.0),
        ],
    )


def test_payment_mix_counts_order_under_each_payment_type(result):
    payments = [make_payment("a", "10"), make_payment("a", "5", 2, payment_type="card")]
    payments += [
        make_payment("a", "25", 3, payment_type="card", payment_installments="4")
    ]
    assert_same_rows(
        result("payment_mix_monthly", orders=[order("a")], order_payments=payments),
        [
            (JANUARY, None, 1, 1, 10.0, 0.25, 1.0),
            (JANUARY, "card", 2, 1, 30.0, 0.75, 2.5),
        ],
    )


def test_cohort_revenue_includes_months_without_orders(result):
    revenue_df = result(
        "cohort_revenue",
        orders=[
            order("a", "2023-01-31 23:59:59"),
            order("b"),
            order("c", "2023-03-01 00:00:00"),
        ],
        customers=[customer("a"), customer("b", "bob"), customer("c")],
        order_payments=[make_payment("a", "10"), make_payment("c", "30")],
    )
    expected = [
        (0, 2, 10.0, 10.0, 5.0),
        (1, 2, 0.0, 10.0, 5.0),
        (2, 2, 30.0, 40.0, 20.0),
    ]
    assert_same_rows(revenue_df.drop("month"), expected)


def test_stage_quantiles_use_nearest_rank_and_skip_negative_durations(result):
    approval_times = [f"2023-01-01 10:00:{second:02}" for second in range(11)] + [
        "2023-01-01 09:59:59"
    ]
    stages_df = result(
        "delivery_stage_times",
        orders=[order(ts, **{APPROVED_AT: ts}) for ts in approval_times],
    )
    assert_same_rows(stages_df, [("AB", JANUARY, "approval", 11, 5.0, 5, 9)])


def test_lateness_counts_calendar_days_capped_at_14(result):
    delivery_times = {
        "a": "2023-01-10 23:59:59",
        "b": "2023-01-24 00:00:00",
        "c": "2023-01-25 00:00:00",
    }
    estimated_delivery = {ESTIMATED_DELIVERY_AT: "2023-01-10 00:00:00"}
    scores_df = result(
        "review_by_lateness",
        orders=[
            order(order_id, **estimated_delivery, **{DELIVERED_AT: ts})
            for order_id, ts in delivery_times.items()
        ],
        order_reviews=[make_review("b", 2), make_review("c", 3)],
    )
    assert_same_rows(scores_df, [(0, 1, 0, 0, None), (14, 2, 2, 1, 2.5)])


def test_dispatch_at_deadline_is_not_late(result):
    deadline = "2023-02-01 00:00:00"
    dispatch_times = {"at": deadline, "after": "2023-02-01 01:30:00", "never": None}
    compliance_df = result(
        "seller_dispatch_compliance",
        orders=[
            order(order_id, **{DISPATCHED_AT: ts})
            for order_id, ts in dispatch_times.items()
        ],
        order_items=[
            item(order_id, shipping_limit_date=deadline) for order_id in dispatch_times
        ],
    )
    assert_same_rows(compliance_df, [("s", FEBRUARY, 3, 2, 1, 50.0, 1.5)])


def test_order_is_overdue_after_estimated_date_and_closed_on_delivery(result):
    late_order = order(
        "a",
        **{
            ESTIMATED_DELIVERY_AT: "2023-01-02 00:00:00",
            DELIVERED_AT: "2023-01-04 23:00:00",
        },
    )
    orders = [
        late_order,
        order("b", "2023-01-05 00:00:00", order_status=None),
        order("no arrival time"),
    ]
    backlog_df = result("open_order_backlog", orders=orders)
    expected = [(1, 1, 0), (2, 1, 0), (3, 1, 1), (5, 1, 0)]
    assert_same_rows(
        backlog_df.selectExpr("day(day)", "open_orders", "overdue_orders"), expected
    )


def test_one_degree_is_111_km_and_zero_distance_has_null_freight_rate(result):
    points = [("1", "x", "0"), ("2", "x", "0.5"), ("2", "y", "1.5")]
    columns = ("geolocation_zip_code_prefix", "geolocation_city", "geolocation_lng")
    distances_df = result(
        "item_shipping_distance",
        orders=list(map(order, "123")),
        customers=[
            customer(prefix, customer_zip_code_prefix=prefix) for prefix in "123"
        ],
        order_items=list(map(item, "123")),
        sellers=[seller("x", 0, seller_zip_code_prefix="1")],
        geolocation=[
            dict(zip(columns, point), geolocation_lat="0") for point in points
        ],
    )
    km_per_degree = 6371 * math.pi / 180
    expected = [
        ("1", 0.0, None),
        ("2", km_per_degree, 1 / km_per_degree),
        ("3", None, None),
    ]
    assert_same_rows(
        distances_df.select("order_id", "distance_km", "freight_per_km"), expected
    )


def test_dashboard_reports(result):
    orders = [
        order("a", "2023-01-31 23:59:59", **{DELIVERED_AT: "2023-02-01 00:00:00"}),
        order("b", "2023-02-01 00:00:00"),
        order("c", None, order_status="canceled"),
        order("d", order_status="Canceled"),
    ]
    tables = {"orders": orders, "order_items": list(map(item, "abcd"))}
    assert_same_rows(result("report_cancel_by_category", **tables), [("", 4, 25.0)])
    assert_same_rows(result("report_delivery_by_state", **tables), [("AB", 2, 1.0)])
    expected_monthly_counts = [(JANUARY, 2), (FEBRUARY, 1), (None, 1)]
    assert_same_rows(
        result("report_orders_by_month", **tables), expected_monthly_counts
    )


def test_followups_use_custom_time_format_and_separate_quarantine(spark, bronze, lake):
    original = {
        "followup_id": "1",
        "order_id": "a",
        "sent_at": "2023/02/01 10",
        "message": "",
    }
    resent = original | {"sent_at": "01.02.2023 10:00", "loaded": LOAD_TIMESTAMPS[1]}
    data_dir = bronze(review_followups=[original, resent, {"followup_id": "2"}])
    valid_df = JOBS["clean_followups"](
        spark, data_dir, lake.root.uri, time_format="yyyy/MM/dd HH"
    )
    assert_same_rows(
        valid_df.selectExpr("string(sent_at)", "message"), [("2023-02-01 10:00:00", "")]
    )
    for route, followup_id in {QUARANTINED: 1, REJECTED: 2}.items():
        assert_same_rows(
            lake.read(FOLLOWUPS.set_aside[route]).select("followup_id"),
            [(followup_id,)],
        )
