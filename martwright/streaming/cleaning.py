"""Validate raw rows as they arrive: upsert orders, and route items to three outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.aggregates import summarise
from martwright.operators.joins import union_by_name
from martwright.operators.screening import ACCEPTED
from martwright.plans.dataset import LOAD_METADATA_SCHEMA
from martwright.plans.incremental.batches import BATCH_SCHEMA, LOAD_MONTH
from martwright.plans.marketplace import ITEMS, ORDERS
from martwright.plans.silver.jobs import append_invalid_rows
from martwright.session import run_concurrently
from martwright.sources.lake import Lake, Table
from martwright.sources.versioned import VersionedTable
from martwright.streaming.job import StreamJob, replay

ACCEPTED_ITEMS = Table(
    "accepted_order_items", f"{ITEMS.schema}, {LOAD_METADATA_SCHEMA}"
)


def get_current_orders_table(
    lake: Lake, *extra_columns: str, partition: str = LOAD_MONTH
) -> VersionedTable:
    """Return the table of each order's latest version, with the batch metadata used in upserts."""
    schema = ", ".join([ORDERS.silver.schema, BATCH_SCHEMA, *extra_columns])
    return VersionedTable(lake, "orders", schema, ORDERS.key, partition)


class SilverOrders(StreamJob):
    """Upserts silver orders, tolerating duplicate, out-of-order and arbitrarily late rows."""

    name = "streamed_silver_orders"
    datasets = (ORDERS,)

    def __init__(self, source: Lake, out: Lake):
        super().__init__(source, out)
        self.orders = get_current_orders_table(self.lake)

    def update(self, batch_df: DataFrame, epoch_id: int) -> None:
        validated_df = ORDERS.screen(batch_df)
        run_concurrently(
            self.lake.spark,
            lambda: append_invalid_rows(ORDERS, validated_df, self.lake, epoch_id),
            lambda: self.orders.merge(
                epoch_id, ORDERS.accept(validated_df), ORDERS.latest
            ),
        )
        self.out.serve(ORDERS.silver, self.orders.folder)

    def result(self) -> DataFrame:
        return ORDERS.silver.shape(self.orders.read())


class ItemRouting(StreamJob):
    """Appends each item row to exactly one output: accepted, quarantined or rejected."""

    name = "routed_items"
    datasets = (ITEMS,)

    def update(self, batch_df: DataFrame, epoch_id: int) -> None:
        validated_df = ITEMS.screen(batch_df)
        run_concurrently(
            self.lake.spark,
            lambda: append_invalid_rows(ITEMS, validated_df, self.lake, epoch_id),
            lambda: self.lake.append_once(
                ACCEPTED_ITEMS, ITEMS.accept(validated_df), epoch_id
            ),
        )

    def result(self) -> DataFrame:
        """Return row counts per batch and route, with the total price of accepted items."""
        return union_by_name(
            summarise(
                self.lake.read(table),
                ["batch_id"],
                route=f"'{route}'",
                row_count="count(*)",
                total_price="sum(price)" if route == ACCEPTED else "double(NULL)",
            )
            for route, table in {ACCEPTED: ACCEPTED_ITEMS, **ITEMS.set_aside}.items()
        )


def stream_silver_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the bronze orders into a silver table that is updated with every micro-batch."""
    return replay(SilverOrders, Lake(spark, data_dir), Lake(spark, out_dir))


def stream_item_routing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the bronze items into accepted, quarantined and rejected rows, and count them."""
    return replay(ItemRouting, Lake(spark, data_dir), Lake(spark, out_dir))
