"""Alert on orders that are still undelivered after their estimated delivery date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import day_of
from martwright.operators.aggregates import summarise
from martwright.operators.joins import union_by_name, semi_join, anti_join
from martwright.plans.marketplace import (
    IS_CANCELED_OR_UNAVAILABLE,
    IS_DELIVERED,
    ORDERS,
    ESTIMATED_DELIVERY_AT,
    DELIVERED_AT,
)
from martwright.session import cached, run_concurrently, staged
from martwright.sources.lake import Lake
from martwright.sources.versioned import VersionedTable, month_partition_sql
from martwright.streaming.cleaning import get_current_orders_table
from martwright.streaming.job import StreamJob, replay

IS_OPEN_ORDER = f"{DELIVERED_AT} IS NULL AND ({IS_DELIVERED} OR {IS_CANCELED_OR_UNAVAILABLE}) IS NOT TRUE"


def is_overdue_on(check_date: Column) -> Column:
    """Return a predicate for open orders past their estimated delivery date on ``check_date``."""
    return F.expr(IS_OPEN_ORDER) & (day_of(ESTIMATED_DELIVERY_AT) < check_date)


def _evaluate_overdue_status(
    versions: DataFrame, check_dates: Sequence[date]
) -> DataFrame:
    """Find the first overdue and first non-overdue check date in each version's validity interval."""
    dated_versions = versions.withColumn(
        "since", F.greatest("ingestion_date", F.lit(check_dates[0]))
    )
    valid_until_sql = (
        "lead(since, 1, DATE '9999-12-31') OVER (PARTITION BY order_id ORDER BY since)"
    )
    validity_intervals = ORDERS.latest(dated_versions, per=["since"]).selectExpr(
        "*", f"{valid_until_sql} AS until"
    )
    overdue_dates = F.filter(
        F.lit(list(check_dates)),
        lambda day: (day >= F.col("since"))
        & (day < F.col("until"))
        & is_overdue_on(day),
    )
    # Only a new version can clear an alert, so only its start date needs checking.
    return validity_intervals.withColumn(
        "alerted_on", F.array_min(overdue_dates)
    ).selectExpr(
        "order_id",
        "alerted_on",
        "order_status AS status_at_alert",
        "if(alerted_on <=> since, NULL, since) AS cleared_on",
    )


def _get_first_alerts(statuses: DataFrame) -> DataFrame:
    """Return each order's first alert and the earliest later date on which it was cleared."""
    with_first_alert = statuses.selectExpr(
        "*", "min(alerted_on) OVER (PARTITION BY order_id) AS raised"
    )
    return summarise(
        with_first_alert.where("raised IS NOT NULL"),
        ["order_id"],
        alerted_on="min(alerted_on)",
        status_at_alert="min_by(status_at_alert, alerted_on)",
        cleared_on="min(cleared_on) FILTER (WHERE cleared_on > raised)",
    )


class OverdueOrders(StreamJob):
    """Raises one alert per overdue order, even without new rows for it, and records when it clears.

    Time is driven by the data: orders are checked on every ingestion date. Rows must arrive in
    ingestion date order, but a micro-batch may span any number of days or only part of one.
    """

    name = "overdue_orders"
    datasets = (ORDERS,)

    def __init__(self, source: Lake, out: Lake):
        super().__init__(source, out)
        self.orders = get_current_orders_table(self.lake)
        schema = (
            "order_id string, alerted_on date, status_at_alert string, cleared_on date"
        )
        self.alerts = VersionedTable(
            self.lake, "alerts", schema, ORDERS.key, month_partition_sql("alerted_on")
        )

    def update(self, batch_df: DataFrame, epoch_id: int) -> None:
        check_dates = sorted(
            row[0] for row in batch_df.select("ingestion_date").distinct().collect()
        )
        with cached(ORDERS.valid_rows(batch_df)) as incoming_orders:
            run_concurrently(
                self.lake.spark,
                lambda: self._check(incoming_orders, check_dates, epoch_id),
                lambda: self.orders.merge(epoch_id, incoming_orders, ORDERS.latest),
            )

    def _check(
        self, incoming_orders: DataFrame, check_dates: Sequence[date], epoch_id: int
    ) -> None:
        if not check_dates:
            self.alerts.skip(epoch_id)
            return
        existing_orders = self.orders.read(epoch_id - 1)
        alerts = self.alerts.read(epoch_id - 1)
        first_date = F.lit(check_dates[0])
        last_date = F.lit(check_dates[-1])
        newly_overdue = anti_join(
            existing_orders.where(is_overdue_on(last_date)), alerts.select("order_id")
        )
        with staged(
            union_by_name([incoming_orders, newly_overdue])
            .select("order_id")
            .distinct()
        ) as affected_keys:
            # A day's rows can span micro-batches, so the latest day's results are re-evaluated.
            finalized_alerts = semi_join(alerts, affected_keys).where(
                F.col("alerted_on") < first_date
            )
            finalized_cleared_on = F.when(
                F.col("cleared_on") < first_date, F.col("cleared_on")
            )
            statuses = _evaluate_overdue_status(
                union_by_name(
                    [semi_join(existing_orders, affected_keys), incoming_orders]
                ),
                check_dates,
            )
            history = statuses.unionByName(
                finalized_alerts.withColumn("cleared_on", finalized_cleared_on)
            )
            self.alerts.replace_keys(
                epoch_id, affected_keys, _get_first_alerts(history)
            )

    def result(self) -> DataFrame:
        return self.alerts.read()


def stream_overdue_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the bronze orders and raise one alert per overdue order."""
    return replay(OverdueOrders, Lake(spark, data_dir), Lake(spark, out_dir))
