"""Jobs that change stored tables in part: merges, the month reload and compaction."""

from __future__ import annotations

from datetime import date

import pytest

from martwright.cli import main
from martwright.operators.screening import QUARANTINED
from martwright.plans.bronze.compaction import bronze_compaction
from martwright.plans.incremental.geolocation import merge_geolocation_means
from martwright.plans.incremental.items import (
    UNRECOVERED_ITEMS,
    merge_silver_items,
    quarantine_replay,
)
from martwright.plans.incremental.orders import merge_fact_orders, merged_orders
from martwright.plans.marketplace import CUSTOMERS, ITEMS
from martwright.plans.star.jobs import fact_month_reload, fact_order_items, load_star
from martwright.plans.star.tables import FACT_ORDER_ITEMS
from martwright.sources.lake import Lake
from martwright.sources.versioned import VersionedTable
from tests.comparing import (
    assert_matches_definition,
    assert_same_rows,
    collect_as_dict,
    list_data_files,
)
from tests.samples import (
    LOAD_TIMESTAMPS,
    customer,
    item,
    order,
    make_payment,
    make_review,
)


def test_each_batch_rewrites_only_the_months_of_its_orders(spark, bronze, lake):
    names = ["moved", "paid late", "lost", "found", "idle"]
    orders = [
        order(name, f"2022-0{month}-10 00:00:00") for month, name in enumerate(names, 1)
    ]
    folder = bronze(
        orders=[
            *orders,
            order("moved", "2022-09-10 00:00:00", loaded=LOAD_TIMESTAMPS[1]),
            orders[2] | {"customer_id": "unknown", "loaded": LOAD_TIMESTAMPS[3]},
        ],
        customers=[
            customer(name, loaded=LOAD_TIMESTAMPS[4 if name == "found" else 0])
            for name in names
        ],
        order_payments=[
            make_payment("paid late", "5"),
            make_payment("paid late", "7", 2, loaded=LOAD_TIMESTAMPS[2]),
        ],
        order_reviews=[make_review("found", 3)],
    )
    for _ in range(2):
        facts = merge_fact_orders(
            spark, folder, lake.root.uri, first_load_before="2023-02-01"
        )
        assert_matches_definition(facts, "fact_orders", folder)

    table = merged_orders(lake.within("merged_orders"))
    rewritten = [
        table.changed_partitions(version) for version in range(1, table.version + 1)
    ]
    assert rewritten == [[202201, 202209], [202202], [202203], [202204]]


def test_an_overdue_batch_of_odd_rows_is_read_once_and_beats_no_newer_row(
    spark, bronze, lake, scans_of
):
    def merge(*batches: tuple) -> list[int]:
        rows = {
            name: [row | {"loaded": time} for time, own in batches for row in own[name]]
            for name in stored
        }
        folder = bronze(**rows)
        facts = merge_fact_orders(spark, folder, lake.root.uri)
        assert_matches_definition(facts, "fact_orders", folder)
        return [scans_of(name) for name in [*(f"bronze_{n}" for n in rows), "details"]]

    stored = {
        "orders": [order("a"), order("undated", None), order("waiting")],
        "customers": [customer("a"), customer("undated"), customer("new")],
        "order_payments": [make_payment("a", "5"), make_payment("new", "2")],
        "order_reviews": [make_review("a", 3)],
    }
    overdue = {
        "orders": [order("a", "2020-05-01 00:00:00"), order("new"), order("new")],
        "customers": [customer("a", "bob"), customer("waiting"), {"customer_id": None}],
        "order_payments": [
            make_payment("a", "9"),
            *[make_payment("a", "1", 2)] * 2,
            make_payment(None, "4"),
        ],
        "order_reviews": [make_review("undated", 1)],
    }
    before = merge((LOAD_TIMESTAMPS[2], stored))
    after = merge((LOAD_TIMESTAMPS[2], stored), (LOAD_TIMESTAMPS[1], overdue))
    assert [now - then for then, now in zip(before, after)] == [1, 1, 1, 1, 3]


@pytest.mark.parametrize(
    "job", [merge_silver_items, merge_geolocation_means, merge_fact_orders]
)
def test_a_merge_that_stops_before_publishing_is_repeated(
    spark, messy_dir, lake, monkeypatch, job
):
    publish = VersionedTable._publish

    def publish_only_the_first(table, version, description):
        if version > 0:
            raise OSError("stopped")
        publish(table, version, description)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(VersionedTable, "_publish", publish_only_the_first)
        job(spark, messy_dir, lake.root.uri, first_load_before="2024-01-01")
    assert_matches_definition(
        job(spark, messy_dir, lake.root.uri), job.__name__, messy_dir
    )


def test_repaired_rows_do_not_beat_newer_ones_and_the_rest_stays_aside(
    spark, bronze, lake
):
    # The corrupted values are made up for the test.
    rows = [
        item("repaired", price="12,90", shipping_limit_date="03/02/2023 10:00:00"),
        item("outdated", price="1,50"),
        item("outdated", price="1", loaded=LOAD_TIMESTAMPS[1]),
        item("hopeless", price="1.234,50"),
        item("free", price="0,00"),
    ]
    items = quarantine_replay(spark, bronze(order_items=rows), lake.root.uri)
    expected = [("repaired", 12.9, True), ("outdated", 1.0, False)]
    assert_same_rows(items.select("order_id", "price", "repaired"), expected)
    own = lake.within("merged_items")
    assert own.read(ITEMS.set_aside[QUARANTINED]).count() == 4
    unrecovered = collect_as_dict(own.read(UNRECOVERED_ITEMS), "order_id", "price")
    assert unrecovered == {"hopeless": "1.234,50", "free": "0,00"}


def test_other_jobs_see_repaired_items_while_the_merge_keeps_its_own_result(
    spark, bronze, capsys
):
    # The corrupted price is made up for the test.
    items = [
        item("a"),
        item("a", 2, price="2,5"),
        item("a", price="7,5", loaded=LOAD_TIMESTAMPS[1]),
    ]
    folder = bronze(orders=[order("a")], customers=[customer("a")], order_items=items)
    quarantine_replay(spark, folder, folder)
    assert collect_as_dict(
        merge_silver_items(spark, folder, folder), "order_item_id", "price"
    ) == {1: 10}
    assert collect_as_dict(
        fact_order_items(spark, folder), "order_item_id", "price"
    ) == {1: 7.5, 2: 2.5}
    assert (
        collect_as_dict(load_star(spark, folder), "table_name", "row_count")[
            "fact_order_items"
        ]
        == 2
    )
    main(["sql", folder, "SELECT min(price) FROM silver_items"])
    assert "|2.5" in capsys.readouterr().out


def test_the_star_takes_stored_silver_only_while_that_is_current(spark, bronze):
    folder = bronze(customers=[customer("a")])
    lake = Lake(spark, folder)
    lake.replace(CUSTOMERS.silver, lake.compute(CUSTOMERS.silver).limit(0))
    assert (
        collect_as_dict(load_star(spark, folder, folder), "table_name", "row_count")[
            "dim_customer"
        ]
        == 0
    )
    bronze(customers=[customer("a"), customer("b", "bob")])
    assert (
        collect_as_dict(load_star(spark, folder, folder), "table_name", "row_count")[
            "dim_customer"
        ]
        == 2
    )


def test_a_reload_keeps_old_months_and_drops_an_emptied_one(spark, bronze, lake):
    def reload(bought: str, price: str) -> dict:
        folder = bronze(
            orders=[order("old"), order("undated", None), order("recent", bought)],
            customers=[customer(name) for name in ("old", "undated", "recent")],
            order_items=[
                item(name, price=price) for name in ("old", "undated", "recent")
            ],
        )
        months = fact_month_reload(spark, folder, lake.root.uri)
        return collect_as_dict(months, "purchase_month", "total_price")

    assert reload("2023-11-30 00:00:00", "1") == {202301: 1, None: 1, 202311: 1}
    old_files = {
        path for path in list_data_files(lake.root) if "202311" not in path.parent.name
    }
    assert reload("2023-12-01 00:00:00", "2") == {202301: 1, None: 1, 202312: 2}
    assert len(old_files) == 2 and old_files < list_data_files(lake.root)
    assert "202311" not in lake.location(FACT_ORDER_ITEMS).partition_values(
        "purchase_month"
    )


def test_compaction_changes_neither_silver_nor_refused_rows(spark, messy_dir, lake):
    sizes = bronze_compaction(spark, messy_dir, lake.root.uri)
    assert sizes.where("rows_after < rows_before").count() == 5
    source = Lake(spark, messy_dir)
    assert_same_rows(lake.get(ITEMS.silver), source.get(ITEMS.silver))
    refused = [
        ITEMS.screen(each.read(ITEMS.bronze)).where("NOT valid")
        for each in (lake, source)
    ]
    assert_same_rows(*refused)

    files = list_data_files(lake.root)
    bronze_compaction(spark, messy_dir, lake.root.uri)
    assert list_data_files(lake.root) == files


def test_compaction_that_stops_while_swapping_files_loses_no_row(
    spark, bronze, lake, monkeypatch
):
    def lose_old_batches(*_):
        for path in list_data_files(lake.location(ITEMS.bronze)):
            if "ingestion_date=2023" in str(path):
                path.unlink()
        raise OSError("stopped")

    rows = [
        item("a"),
        item("a", loaded=LOAD_TIMESTAMPS[-1]),
        *[item("b", loaded=LOAD_TIMESTAMPS[1])] * 2,
    ]
    folder = bronze(order_items=rows)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Lake, "replace_partitions", lose_old_batches)
        bronze_compaction(spark, folder, lake.root.uri)
    newest = list_data_files(lake.location(ITEMS.bronze))

    bronze_compaction(spark, folder, lake.root.uri)
    stored = lake.read(ITEMS.bronze).select("order_id", "ingestion_date")
    assert_same_rows(stored, [("a", date(2024, 1, 1)), ("b", date(2023, 3, 12))])
    assert len(newest) == 1 and newest < list_data_files(lake.root)
