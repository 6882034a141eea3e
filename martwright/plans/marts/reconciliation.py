"""Reconcile mart totals against the fact tables to detect stale or partially refreshed marts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.aggregates import summarise
from martwright.operators.joins import union_by_name
from martwright.plans.marketplace import IS_DELIVERED, CUSTOMER_UNIQUE_ID, PURCHASED_AT
from martwright.plans.marts import tables as marts
from martwright.plans.star.jobs import materialize_facts
from martwright.plans.star.tables import FACT_ORDER_ITEMS, FACT_ORDERS
from martwright.sources.lake import Lake, Table

TotalsByTable = Mapping[Table, Mapping[str, str]]

FACT_TOTALS: TotalsByTable = {
    FACT_ORDERS: {
        "orders": "count(*)",
        "buyers": f"count(DISTINCT if({PURCHASED_AT} IS NULL, NULL, {CUSTOMER_UNIQUE_ID}))",
        "payments": "sum(payment_value)",
        "delivered_payments": f"sum(payment_value) FILTER (WHERE {IS_DELIVERED})",
    },
    FACT_ORDER_ITEMS: {
        "items": "count(*)",
        "revenue": f"sum(price) FILTER (WHERE {IS_DELIVERED})",
    },
}

_ORDER_TOTALS = {
    "orders": "sum(total_orders)",
    "delivered_payments": "sum(total_payments)",
}
MART_TOTALS: TotalsByTable = {
    marts.MART_SALES_DAILY: _ORDER_TOTALS,
    marts.MART_CITY: _ORDER_TOTALS,
    marts.MART_CUSTOMER: {
        "orders": "sum(total_orders)",
        "payments": "sum(total_spent)",
        "items": "sum(total_items)",
    },
    marts.MART_SELLER: {"items": "sum(items_ordered)", "revenue": "sum(total_revenue)"},
    marts.MART_PRODUCT: {"items": "sum(total_orders)", "revenue": "sum(total_revenue)"},
    marts.MART_COHORT: {"buyers": "sum(active_users) FILTER (WHERE months_passed = 0)"},
}

# Counts must match exactly. Monetary sums depend on summation order, so use a relative tolerance.
COUNT_METRICS = ("orders", "buyers", "items")
MONEY_TOLERANCE = 1e-9


def _compute_totals(lake: Lake, totals: TotalsByTable) -> DataFrame:
    def aggregate_table(table: Table, measures: Mapping[str, str]) -> DataFrame:
        agg_exprs = {
            name: f"coalesce(double({sql}), 0)" for name, sql in measures.items()
        }
        table_totals = summarise(lake.get(table), source=f"'{table.name}'", **agg_exprs)
        return table_totals.unpivot("source", list(agg_exprs), "measure", "total")

    return union_by_name(aggregate_table(*entry) for entry in totals.items())


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each mart's totals with the fact table totals before dashboards consume it."""
    lake = materialize_facts(Lake(spark, data_dir))
    mart_totals = _compute_totals(lake, MART_TOTALS).toDF(
        "mart", "measure", "mart_total"
    )
    fact_totals = _compute_totals(lake, FACT_TOTALS).toDF(
        "fact", "measure", "fact_total"
    )
    tolerance_sql = f"if(measure IN {COUNT_METRICS}, 0, {MONEY_TOLERANCE} * fact_total)"
    return mart_totals.join(fact_totals, "measure").selectExpr(
        "mart",
        "measure",
        "mart_total",
        "fact_total",
        f"abs(mart_total - fact_total) <= {tolerance_sql} AS agrees",
    )
