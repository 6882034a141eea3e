"""Merge new and updated orders, customers, payments and reviews into the order fact table.

A fact row cannot be recomputed from one batch alone: an updated payment needs the order's other
payments, and a new order may reference a customer loaded much earlier. The current rows of all
four datasets are therefore stored, pruned to the columns the fact table needs. The orders table
also serves as an index from order to purchase month. Details (payments and reviews) and facts are
partitioned by that month, and only the partitions of orders affected by a batch are read.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.joins import lookup_join, force_shuffle_join, union_by_name
from martwright.operators.key_sets import KeySet
from martwright.plans import marketplace
from martwright.plans.dataset import BATCH_COLUMNS
from martwright.plans.incremental.batches import (
    BATCH_SCHEMA,
    PURCHASE_MONTH,
    PendingMerge,
    pending_merges,
)
from martwright.plans.incremental.silver import IncrementalSilverTable
from martwright.plans.star.tables import FACT_ORDERS
from martwright.session import run_concurrently, staged
from martwright.sources.lake import Lake, derive
from martwright.sources.versioned import VersionedTable

ORDERS = marketplace.ORDERS.up_to(marketplace.PURCHASED_AT)
CUSTOMERS = marketplace.CUSTOMERS.up_to("customer_state")
DETAILS = (
    marketplace.PAYMENTS.up_to("payment_value"),
    marketplace.REVIEWS.up_to("review_score"),
)

DETAILS_SCHEMA = ", ".join(
    [
        DETAILS[0].silver.schema,
        "review_id string, review_score int, dataset string, month int",
    ]
)
# Default partition for details whose order is missing or has no purchase timestamp.
UNKNOWN_MONTH = 0


def merged_orders(lake: Lake) -> VersionedTable:
    """Return the order fact table, partitioned by purchase month."""
    return VersionedTable(
        lake, "fact_orders", FACT_ORDERS.schema, ORDERS.key, PURCHASE_MONTH
    )


class OrderMerge:
    """Maintain the order fact table and its three input tables, which share version numbers."""

    def __init__(self, source: Lake, lake: Lake):
        self.source = source
        self.orders = IncrementalSilverTable(lake, ORDERS, PURCHASE_MONTH)
        self.customers = IncrementalSilverTable(lake, CUSTOMERS)
        schema = f"{DETAILS_SCHEMA}, {BATCH_SCHEMA}"
        self.details = VersionedTable(lake, "details", schema, ORDERS.key, "month")
        self.facts = merged_orders(lake)

    def apply(self, merge: PendingMerge) -> None:
        """Merge pending batches. Facts are committed last, so an interrupted merge is rerun."""
        spark, version = self.source.spark, merge.version
        bronze = {
            d: self.source.read(d.bronze, merge.batches)
            for d in (ORDERS, CUSTOMERS, *DETAILS)
        }
        silver_tables = (self.orders, self.customers)
        run_concurrently(
            spark,
            *[
                partial(silver.merge, version, bronze[silver.dataset])
                for silver in silver_tables
            ],
        )

        incoming = union_by_name(
            d.valid_rows(bronze[d]).selectExpr(
                *d.silver.types, *BATCH_COLUMNS, f"'{d.name}' AS dataset"
            )
            for d in DETAILS
        ).dropna(subset=["order_id"])
        if version == 0:
            orders, customers = (silver.table.read(0) for silver in silver_tables)
            self.details.replace(0, _get_latest_details_with_month(incoming, orders))
            self.facts.replace(
                0,
                _build_order_facts(orders, customers, self.details.read(0)),
                merge.merged,
            )
            return
        with (
            staged(incoming) as new_details,
            staged(self._affected(merge, new_details)) as affected_ids,
        ):
            self._revise(merge, affected_ids, new_details)

    def _affected(self, merge: PendingMerge, new_details: DataFrame) -> DataFrame:
        """Return the IDs of orders with new details or an upserted order or customer row."""
        customer_keys = KeySet(
            _get_upserted_rows(self.customers.table, merge).select("customer_id")
        )
        customer_orders = customer_keys.matching(self.orders.table.read(merge.version))
        affected_rows = union_by_name(
            [new_details, _get_upserted_rows(self.orders.table, merge), customer_orders]
        )
        return affected_rows.select("order_id").distinct()

    def _revise(
        self, merge: PendingMerge, affected_ids: DataFrame, new_details: DataFrame
    ) -> None:
        """Replace the details and facts of affected orders, looking up their existing rows once."""
        version = merge.version
        order_index = self.orders.table
        order_keys = KeySet(affected_ids)
        with staged(
            order_keys.matching(ORDERS.silver.shape(order_index.read(version)))
        ) as orders:
            # If an order changed month, its old partition is among those this merge just rewrote.
            months = {
                UNKNOWN_MONTH,
                *order_index.changed_partitions(version),
                *order_index.partitions_of(orders),
            }
            customer_keys = KeySet(orders.select("customer_id"), order_keys.count)
            with (
                staged(
                    order_keys.matching(self.details.read(version - 1, months))
                ) as existing_details,
                staged(
                    _get_latest_details_with_month(
                        union_by_name([existing_details, new_details]),
                        force_shuffle_join(orders),
                    )
                ) as details,
            ):
                replace_options = {"within": months, "key_count": order_keys.count}
                self.details.replace_keys(
                    version, affected_ids, details, **replace_options
                )
                facts = _build_order_facts(
                    orders,
                    customer_keys.likely(self.customers.table.read(version)),
                    details,
                )
                self.facts.replace_keys(
                    version, affected_ids, facts, merge.merged, **replace_options
                )


def _get_upserted_rows(table: VersionedTable, merge: PendingMerge) -> DataFrame:
    """Return the rows a merge upserted. Stale incoming rows are excluded as they affect no fact."""
    return table.read(merge.version, table.changed_partitions(merge.version)).where(
        merge.batches
    )


def _get_latest_details_with_month(details: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the latest version of each payment and review, with its order's purchase ``month``."""
    latest = union_by_name(
        d.latest(details.where(f"dataset = '{d.name}'")) for d in DETAILS
    )
    order_months = orders.selectExpr("order_id", f"{PURCHASE_MONTH} AS month")
    return lookup_join(latest.drop("month"), order_months, "order_id")


def _build_order_facts(
    orders: DataFrame, customers: DataFrame, details: DataFrame
) -> DataFrame:
    inputs = {d.silver: details.where(f"dataset = '{d.name}'") for d in DETAILS}
    inputs |= {ORDERS.silver: orders, CUSTOMERS.silver: customers}
    return derive(FACT_ORDERS, {table: table.shape(df) for table, df in inputs.items()})


def merge_fact_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_load_before: str | None = "2023-12-01",
) -> DataFrame:
    """Merge each new batch into the order fact table and return the result.

    Only month partitions that contain or previously contained an affected order are rewritten.
    An order moves partition when its purchase month changes, and is deleted when it is updated
    to reference an unknown customer.
    """
    source = Lake(spark, data_dir)
    target = Lake(spark, out_dir)
    job = OrderMerge(source, target.within("merged_orders"))
    datasets = [ORDERS, CUSTOMERS, *DETAILS]
    for merge in pending_merges(job.facts, source, datasets, first_load_before):
        job.apply(merge)
    target.serve(FACT_ORDERS, job.facts.folder)
    return job.facts.read()
