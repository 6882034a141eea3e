"""Incrementally maintain marts from one streaming dataset and static lookup tables.

After every micro-batch a mart equals its full rebuild over the rows seen so far. Lateness is
unbounded, so the state is the table of current rows itself: it is stored as Parquet, and only the
affected month partitions are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import month_of
from martwright.operators.aggregates import summarise
from martwright.operators.joins import (
    lookup_join,
    union_by_name,
    prefilter_by_keys,
    semi_join,
)
from martwright.operators.key_sets import KeySet
from martwright.plans.incremental.batches import BATCH_SCHEMA, PURCHASE_MONTH
from martwright.plans.marketplace import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    CUSTOMER_UNIQUE_ID,
    PURCHASED_AT,
)
from martwright.plans.marts import tables as marts
from martwright.plans.star import tables as star
from martwright.session import staged
from martwright.sources.lake import Lake, Table, parse_column_types
from martwright.sources.versioned import (
    VersionedTable,
    hash_partition_sql,
    month_partition_sql,
)
from martwright.streaming.cleaning import get_current_orders_table
from martwright.streaming.job import StreamJob, replay

OUTCOME_SCHEMA = f"{PURCHASED_AT} timestamp_ntz, order_status string, delivery_days int, review_score double"
SELLER_TOTALS_SCHEMA = """items_ordered bigint, items_sold bigint, items_canceled bigint,
    items_scored bigint, items_timed bigint, revenue double, scores double, days bigint"""

# Order counts per unique customer and month. The timestamp is truncated to the start of the month.
ACTIVITY_SCHEMA = (
    f"{CUSTOMER_UNIQUE_ID} string, {PURCHASED_AT} timestamp_ntz, orders bigint"
)
ACTIVITY_KEY = [CUSTOMER_UNIQUE_ID, PURCHASED_AT]


def _aggregate_order_totals(
    paid: DataFrame, scores: DataFrame, items: DataFrame
) -> DataFrame:
    return summarise(
        union_by_name([paid, scores, marts.count_items_per_order(items)]),
        ["order_id"],
        payment_value="max(payment_value)",
        review_score="max(review_score)",
        items="max(items)",
    )


CUSTOMER_ID_MAPPING = CUSTOMERS.up_to(CUSTOMER_UNIQUE_ID).silver
PRICED_ITEMS = ITEMS.up_to("price")

ORDER_TOTALS = Table(
    "order_totals",
    "order_id string, payment_value double, review_score double, items bigint",
    _aggregate_order_totals,
    [star.PAYMENTS_PER_ORDER, star.DIM_REVIEWS, ITEMS.up_to("order_item_id").silver],
)

ORDER_OUTCOMES = Table(
    "order_outcomes",
    f"order_id string, {OUTCOME_SCHEMA}",
    marts.order_outcomes,
    [star.FACT_ORDERS, star.DIM_DELIVERY],
)


class DailySales(StreamJob):
    """Maintains the daily sales mart as orders are inserted or updated."""

    name = "streamed_sales_daily"
    datasets = (ORDERS,)
    lookups = (CUSTOMER_ID_MAPPING, ORDER_TOTALS)

    def __init__(self, source: Lake, out: Lake):
        super().__init__(source, out)
        totals_schema = "has_customer boolean, payment_value double, review_score double, items bigint"
        self.orders = get_current_orders_table(
            self.lake, totals_schema, partition=PURCHASE_MONTH
        )
        self.mart = VersionedTable(
            self.lake,
            "mart",
            marts.MART_SALES_DAILY.schema,
            ["day"],
            month_partition_sql("day"),
        )

    def update(self, batch_df: DataFrame, epoch_id: int) -> None:
        # Keep orders with no matching customer, because they can supersede an earlier version.
        customers = self.lake.read(CUSTOMER_ID_MAPPING).selectExpr(
            "customer_id", "true AS has_customer"
        )
        valid_orders = ORDERS.valid_rows(batch_df)
        incoming_orders = lookup_join(
            valid_orders,
            prefilter_by_keys(customers, batch_df.select("customer_id")),
            "customer_id",
        )
        totals = prefilter_by_keys(
            self.lake.read(ORDER_TOTALS), batch_df.select("order_id")
        )
        self.orders.merge(
            epoch_id, lookup_join(incoming_orders, totals, "order_id"), ORDERS.latest
        )

        months = self.orders.changed_partitions(epoch_id)
        daily_sales = marts.aggregate_daily_sales(
            self.orders.read(epoch_id, months).where("has_customer")
        )
        self.mart.replace_partitions(epoch_id, daily_sales, months)
        self.out.serve(marts.MART_SALES_DAILY, self.mart.folder)

    def result(self) -> DataFrame:
        return self.mart.read()


class SellerMart(StreamJob):
    """Maintains the seller mart as items are inserted or updated.

    Seller totals are stored per purchase month and recomputed for the months that change. This
    avoids both retractions and rescanning a large seller's items from other months. The mart is
    updated only for sellers that have, or previously had, items in the micro-batch's orders.
    """

    name = "streamed_seller_mart"
    datasets = (ITEMS,)
    lookups = (ORDER_OUTCOMES,)

    def __init__(self, source: Lake, out: Lake):
        super().__init__(source, out)
        items_schema = f"{PRICED_ITEMS.silver.schema}, {BATCH_SCHEMA}, {OUTCOME_SCHEMA}"
        totals_schema = f"month int, seller_id string, {SELLER_TOTALS_SCHEMA}"
        self.items = VersionedTable(
            self.lake, "items", items_schema, ITEMS.key, PURCHASE_MONTH, keys_move=False
        )
        self.sums = VersionedTable(
            self.lake, "sums", totals_schema, ["month", "seller_id"], "month"
        )
        self.mart = VersionedTable(
            self.lake,
            "mart",
            marts.MART_SELLER.schema,
            ["seller_id"],
            hash_partition_sql("seller_id"),
        )

    def update(self, batch_df: DataFrame, epoch_id: int) -> None:
        order_keys = KeySet(batch_df.select("order_id"))
        outcomes = order_keys.likely(self.lake.read(ORDER_OUTCOMES))
        enriched_items = lookup_join(
            ITEMS.valid_rows(batch_df), outcomes, "order_id", "inner"
        )
        self.items.merge(epoch_id, enriched_items, PRICED_ITEMS.latest)

        months = self.items.changed_partitions(epoch_id)
        items = self.items.read(epoch_id, months)
        with staged(
            marts.flag_single_owner_orders(items, sole="seller_id").where("NOT sole")
        ) as multi_seller_orders:
            self.sums.replace_partitions(
                epoch_id,
                _aggregate_monthly_seller_totals(items, multi_seller_orders),
                months,
            )

        previous_items = self.items.read(epoch_id - 1, months).select(
            "order_id", "seller_id"
        )
        affected_items = union_by_name(
            [order_keys.matching(previous_items), ITEMS.valid_rows(batch_df)]
        )
        with staged(affected_items.select("seller_id").distinct()) as sellers:
            totals = summarise(
                semi_join(self.sums.read(epoch_id), sellers),
                ["seller_id"],
                **{
                    name: f"sum({name})"
                    for name in parse_column_types(SELLER_TOTALS_SCHEMA)
                },
            )
            buckets = self.mart.partitions_of(sellers)
            self.mart.replace_keys(
                epoch_id, sellers, marts.compute_seller_rates(totals), within=buckets
            )
        self.out.serve(marts.MART_SELLER, self.mart.folder)

    def result(self) -> DataFrame:
        return self.mart.read()


def _aggregate_monthly_seller_totals(
    items: DataFrame, multi_seller_orders: DataFrame
) -> DataFrame:
    """Aggregate monthly seller totals from items enriched with their order's outcome.

    Reviews of ``multi_seller_orders`` are not attributed to any seller. Only items that may belong
    to those orders go through a join.
    """
    items = items.select(
        "order_id", "seller_id", "price", *parse_column_types(OUTCOME_SCHEMA)
    )
    order_keys = KeySet(multi_seller_orders.select("order_id"))
    flagged_items = union_by_name(
        [
            order_keys.ruled_out(items),
            lookup_join(order_keys.likely(items), multi_seller_orders, "order_id"),
        ]
    )
    attributed_score = F.when(F.col("sole").isNull(), F.col("review_score"))
    scored_items = flagged_items.withColumn("review_score", attributed_score)
    return marts.aggregate_seller_totals(
        scored_items, per=[F.expr(PURCHASE_MONTH).alias("month")]
    )


class CohortMart(StreamJob):
    """Maintains cohort retention, even when a late order moves a customer to an earlier cohort.

    Orders are counted per unique customer and month. When a micro-batch changes a customer's
    counts, all their previous activity is retracted from the mart and their current activity is added.
    """

    name = "streamed_cohort_mart"
    datasets = (ORDERS,)
    lookups = (CUSTOMER_ID_MAPPING,)

    def __init__(self, source: Lake, out: Lake):
        super().__init__(source, out)
        self.orders = get_current_orders_table(
            self.lake, f"{CUSTOMER_UNIQUE_ID} string"
        )
        self.activity = VersionedTable(
            self.lake,
            "activity",
            ACTIVITY_SCHEMA,
            ACTIVITY_KEY,
            hash_partition_sql(CUSTOMER_UNIQUE_ID),
            keys_move=False,
        )
        cohort_table = marts.MART_COHORT
        self.mart = VersionedTable(
            self.lake, "mart", cohort_table.schema, cohort_table.sort_by
        )

    def update(self, batch_df: DataFrame, epoch_id: int) -> None:
        customers = prefilter_by_keys(
            self.lake.read(CUSTOMER_ID_MAPPING), batch_df.select("customer_id")
        )
        incoming_orders = lookup_join(
            ORDERS.valid_rows(batch_df), customers, "customer_id"
        )
        self.orders.merge(epoch_id, incoming_orders, ORDERS.latest)

        months = self.orders.changed_partitions(epoch_id)
        signed_orders = union_by_name(
            self.orders.read(version, months).withColumn("orders", F.lit(sign))
            for version, sign in ((epoch_id - 1, -1), (epoch_id, 1))
        )
        affected_orders = semi_join(
            signed_orders, batch_df.select("order_id").distinct()
        )
        orders_by_month = affected_orders.dropna(subset=ACTIVITY_KEY).withColumn(
            PURCHASED_AT, month_of(PURCHASED_AT)
        )
        with staged(_sum_order_deltas(orders_by_month)) as deltas:
            self.activity.merge(epoch_id, deltas, _sum_order_deltas)
            buckets = self.activity.changed_partitions(epoch_id)
            affected_customers = deltas.select(CUSTOMER_UNIQUE_ID)
            previous_counts, current_counts = (
                marts.count_cohort_active_users(
                    semi_join(self.activity.read(version, buckets), affected_customers)
                )
                for version in (epoch_id - 1, epoch_id)
            )
            retractions = previous_counts.withColumn(
                "active_users", -F.col("active_users")
            )
            combined_counts = union_by_name(
                [self.mart.read(epoch_id - 1), retractions, current_counts]
            )
            cohort_counts = summarise(
                combined_counts, self.mart.key, active_users="sum(active_users)"
            )
            self.mart.replace(
                epoch_id, marts.with_retention(cohort_counts.where("active_users > 0"))
            )
        self.out.serve(marts.MART_COHORT, self.mart.folder)

    def result(self) -> DataFrame:
        return self.mart.read()


def _sum_order_deltas(counts: DataFrame) -> DataFrame:
    return summarise(counts, ACTIVITY_KEY, orders="sum(orders)").where("orders <> 0")


def stream_sales_daily(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the bronze orders into a daily sales mart that is updated with every micro-batch."""
    return replay(DailySales, Lake(spark, data_dir), Lake(spark, out_dir))


def stream_seller_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the bronze items into a seller mart that is updated with every micro-batch."""
    return replay(SellerMart, Lake(spark, data_dir), Lake(spark, out_dir))


def stream_cohort_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the bronze orders into a cohort mart that is updated with every micro-batch."""
    return replay(CohortMart, Lake(spark, data_dir), Lake(spark, out_dir))
