"""Check that sketch estimates match the exact results within their error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from martwright.plans.estimates import sketches
from martwright.plans.marketplace import CUSTOMER_UNIQUE_ID, PURCHASED_AT
from tests.comparing import run_sql_definition, rows_of


@pytest.fixture(params=["messy_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    delivery_days = {
        row["order_id"]: row["delivery_days"]
        for row in run_sql_definition("dim_delivery", data_dir)
    }
    days_by_city = defaultdict(list)
    for row in run_sql_definition("fact_orders", data_dir):
        if delivery_days.get(row["order_id"]) is not None:
            days_by_city[row["customer_city"], row["customer_state"]].append(
                delivery_days[row["order_id"]]
            )

    estimates = rows_of(sketches.approx_city_delivery_quantiles(spark, data_dir))
    assert len(estimates) == len(days_by_city)
    for city, state, order_count, *quantiles in estimates:
        sorted_days = sorted(days_by_city[city, state])
        assert order_count == len(sorted_days)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.01) * order_count), 1)
            max_rank = min(math.ceil((probability + 0.01) * order_count), order_count)
            assert sorted_days[min_rank - 1] <= estimate <= sorted_days[max_rank - 1]


def test_distinct_customer_counts_are_within_tolerance_for_every_grouping_set(
    spark, data_dir
):
    customer_ids = defaultdict(list)
    for row in run_sql_definition("fact_orders", data_dir):
        if None not in (
            row[CUSTOMER_UNIQUE_ID],
            row["customer_state"],
            row[PURCHASED_AT],
        ):
            for state in (row["customer_state"], None):
                for month in (row[PURCHASED_AT].date().replace(day=1), None):
                    customer_ids[state, month].append(row[CUSTOMER_UNIQUE_ID])

    estimates = rows_of(sketches.approx_distinct_customers(spark, data_dir))
    assert len(estimates) == len(customer_ids)
    for state, month, order_count, customer_count in estimates:
        assert order_count == len(customer_ids[state, month])
        assert customer_count == pytest.approx(
            len(set(customer_ids[state, month])), rel=0.05, abs=2
        )


def test_hot_keys_are_detected_with_exact_counts(spark, data_dir):
    expected = set()
    for dataset, columns in sketches.HOT_KEY_COLUMNS.items():
        table = pq.read_table(f"{data_dir}/{dataset.bronze.name}.parquet")
        for column in columns:
            counts = Counter(table[column].drop_null().to_pylist())
            threshold = counts.total() / 200
            expected |= {
                (column, key, count)
                for key, count in counts.items()
                if count >= threshold
            }
    assert set(rows_of(sketches.approx_hot_keys(spark, data_dir))) == expected
