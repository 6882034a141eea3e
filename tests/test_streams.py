"""Check that streaming results are independent of micro-batch boundaries and restarts."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from martwright.plans.marketplace import (
    ORDERS,
    PAYMENTS,
    ESTIMATED_DELIVERY_AT,
    DELIVERED_AT,
)
from martwright.plans.marts.tables import MART_SALES_DAILY
from martwright.sources.lake import Lake
from martwright.sources.versioned import RETAINED_VERSIONS
from martwright.streaming.cleaning import ItemRouting, SilverOrders
from martwright.streaming.intake import LATE_ORDERS, OrderWindows
from martwright.streaming.job import StreamJob
from martwright.streaming.marts import CohortMart, DailySales, SellerMart
from martwright.streaming.overdue import OverdueOrders
from martwright.streaming.payments import PaymentMatching
from tests.comparing import (
    assert_matches_definition,
    assert_same_rows,
    collect_as_dict,
    list_data_files,
    rows_of,
)
from tests.samples import (
    LOAD_TIMESTAMPS,
    customer,
    item,
    order,
    make_payment,
    make_review,
)

DEFINITION_NAME_BY_JOB = {
    SilverOrders: "stream_silver_orders",
    ItemRouting: "stream_item_routing",
    DailySales: "stream_sales_daily",
    SellerMart: "stream_seller_mart",
    CohortMart: "stream_cohort_mart",
    PaymentMatching: "stream_order_payment_match",
    OrderWindows: "stream_order_windows",
    OverdueOrders: "stream_overdue_orders",
}
ORDER_SENSITIVE_JOBS = (OrderWindows, OverdueOrders)


def process_source_rows(job: StreamJob, predicate: str):
    """Append source rows matching ``predicate`` to the job's inbox and run it to completion."""
    inbox = job.lake.within("inbox")
    for dataset in job.datasets:
        batch_df = job.source.read(dataset.bronze, predicate)
        batch_df.write.parquet(inbox.location(dataset.bronze).uri, "append")
    query = job.start(inbox=inbox)
    query.awaitTermination()
    return query


def load(load_index: int) -> str:
    return f"ingestion_timestamp = TIMESTAMP_NTZ '{LOAD_TIMESTAMPS[load_index]}'"


def test_stream_picks_up_partitions_appended_by_batch_loads(spark, messy_dir, lake):
    for predicate in ("year(ingestion_date) = 2023", "year(ingestion_date) = 2024"):
        batch_df = Lake(spark, messy_dir).read(ORDERS.bronze, predicate)
        lake.replace_partitions(ORDERS.bronze, batch_df, "append")
        SilverOrders(lake, lake).start().awaitTermination()
    assert_matches_definition(
        SilverOrders(lake, lake).result(), "silver_orders", messy_dir
    )


def test_order_month_change_rewrites_only_old_and_new_partitions(spark, bronze, lake):
    orders = [
        order("idle", "2022-05-01 00:00:00"),
        order("moved", "2022-06-30 23:00:00"),
        order("moved", "2022-07-01 01:00:00", loaded=LOAD_TIMESTAMPS[1]),
    ]
    source = Lake(
        spark, bronze(orders=orders, customers=[customer("idle"), customer("moved")])
    )
    process_source_rows(job := DailySales(source, lake), load(0))
    assert set(collect_as_dict(job.result(), "day", "total_orders")) == {
        date(2022, 5, 1),
        date(2022, 6, 30),
    }
    process_source_rows(job, load(1))
    assert job.mart.changed_partitions(1) == [202206, 202207]
    assert_same_rows(job.result(), source.get(MART_SALES_DAILY))


def test_second_seller_retracts_review_score_and_correction_removes_seller(
    spark, bronze, lake
):
    items = [
        item("a"),
        *(item("a", 3 - n, seller_id="t", loaded=LOAD_TIMESTAMPS[n]) for n in (1, 2)),
    ]
    other_datasets = {
        "orders": [order("a")],
        "customers": [customer("a")],
        "order_reviews": [make_review("a", 4)],
    }
    job = SellerMart(Lake(spark, bronze(order_items=items, **other_datasets)), lake)
    for load_index, expected_scores in enumerate(
        [{"s": 4}, {"s": None, "t": None}, {"t": 4}]
    ):
        process_source_rows(job, load(load_index))
        assert (
            collect_as_dict(job.result(), "seller_id", "avg_review_score")
            == expected_scores
        )


def test_state_stays_bounded_when_restarted_every_micro_batch(spark, bronze, lake):
    source = Lake(
        spark, bronze(order_payments=[make_payment("a", "1", n) for n in range(12)])
    )
    payments_df = source.read(PAYMENTS.bronze)
    dir_counts = []
    for batch_id in range(12):
        job = PaymentMatching(source, lake)
        batch_df = payments_df.where(f"payment_sequential = '{batch_id}'")
        job.update(job.transform(source.read(ORDERS.bronze), batch_df), batch_id)
        dir_counts.append(len({path.parent for path in list_data_files(lake.root)}))
    assert len(set(dir_counts[RETAINED_VERSIONS:])) == 1
    assert len(job.sightings.read().inputFiles()) <= 2
    assert rows_of(job.result().select("payments")) == [(12,)]


def test_order_windows_deduplicate_events_and_evict_expired_state(spark, bronze, lake):
    late_cutoff = LOAD_TIMESTAMPS[1] - timedelta(days=45)
    future_purchase_ts = str(LOAD_TIMESTAMPS[1] - timedelta(days=1))
    orders = [
        order("soon forgotten"),
        order("typo", "2099-01-01 00:00:00"),
        order("sent before it was bought", future_purchase_ts),
        order(
            "sent before it was bought", future_purchase_ts, loaded=LOAD_TIMESTAMPS[1]
        ),
        order("just in time", str(late_cutoff), loaded=LOAD_TIMESTAMPS[1]),
        order(
            "too late",
            str(late_cutoff - timedelta(seconds=1)),
            loaded=LOAD_TIMESTAMPS[1],
        ),
    ]
    job = OrderWindows(Lake(spark, bronze(orders=orders)), lake)
    process_source_rows(job, load(0))
    query = process_source_rows(job, load(1))
    assert rows_of(job.result().selectExpr("sum(orders)")) == [(4 * 4,)]
    assert rows_of(job.lake.read(LATE_ORDERS).select("order_id")) == [("too late",)]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 3


def test_overdue_alert_fires_without_new_event_for_order(spark, bronze, lake):
    shipped_order = order(
        "a", order_status="shipped", **{ESTIMATED_DELIVERY_AT: "2023-02-01 00:00:00"}
    )
    delivered_order = shipped_order | {
        DELIVERED_AT: "2023-06-01 00:00:00",
        "loaded": LOAD_TIMESTAMPS[2],
    }
    heartbeat_row = {"loaded": LOAD_TIMESTAMPS[1]}
    job = OverdueOrders(
        Lake(spark, bronze(orders=[shipped_order, heartbeat_row, delivered_order])),
        lake,
    )
    alert = ("a", LOAD_TIMESTAMPS[1].date(), "shipped")
    for load_index, expected_alerts in enumerate(
        [[], [(*alert, None)], [(*alert, LOAD_TIMESTAMPS[2].date())]]
    ):
        process_source_rows(job, load(load_index))
        assert rows_of(job.result()) == expected_alerts
