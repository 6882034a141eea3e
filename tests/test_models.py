"""Test that models outperform simple baselines on holdout data."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from martwright.models.categories import impute_product_category
from martwright.models.delivery import predict_delivery_days, predict_late_delivery
from martwright.models.forecast import forecast_weeks, forecast_daily_orders
from martwright.models.recommendations import recommend, recommend_products
from martwright.models.reviews import predict_low_review, review_text_sentiment
from martwright.models.segments import RFM_COLUMNS, customer_segments
from martwright.models.topics import NO_TOPIC, followup_topics, review_complaint_topics
from martwright.models.training import CUTOFF
from martwright.plans.marketplace import (
    CUSTOMER_UNIQUE_ID,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
)
from tests.comparing import run_sql_definition


@pytest.fixture(params=["small_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def load_expected_df(name: str, data_dir: str) -> pd.DataFrame:
    return pd.DataFrame(run_sql_definition(name, data_dir))


def load_timed_deliveries(data_dir: str) -> pd.DataFrame:
    deliveries = load_expected_df("dim_delivery", data_dir).dropna(
        subset="delivery_days"
    )
    return deliveries[
        deliveries.order_id.isin(load_expected_df("fact_orders", data_dir).order_id)
    ]


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    assert scores.between(0, 1).all()
    is_positive = labels.astype(bool)
    num_positive = is_positive.sum()
    num_negative = (~is_positive).sum()
    return (
        scores.rank()[is_positive].sum() - num_positive * (num_positive + 1) / 2
    ) / (num_positive * num_negative)


def test_delivery_days_model_beats_median_baseline(spark, data_dir, tmp_path):
    predictions = predict_delivery_days(spark, data_dir, str(tmp_path)).toPandas()
    deliveries = load_timed_deliveries(data_dir)
    assert sorted(predictions.order_id) == sorted(
        deliveries[deliveries[PURCHASED_AT] >= CUTOFF].order_id
    )
    assert (
        np.isfinite(predictions.predicted_days).all()
        and (predictions.predicted_days >= 0).all()
    )

    def compute_clipped_mae(predicted) -> float:
        return (predictions.delivery_days - predicted).abs().clip(upper=30).mean()

    median = deliveries[deliveries[PURCHASED_AT] < CUTOFF].delivery_days.median()
    assert compute_clipped_mae(
        predictions.predicted_days
    ) <= 0.85 * compute_clipped_mae(median)
    assert (tmp_path / "delivery_days" / "model" / "stages").is_dir()


def test_late_delivery_model_meets_auc_threshold(spark, data_dir):
    predictions = predict_late_delivery(spark, data_dir).toPandas()
    deliveries = load_timed_deliveries(data_dir).dropna(subset=ESTIMATED_DELIVERY_AT)
    assert sorted(predictions.order_id) == sorted(
        deliveries[deliveries[PURCHASED_AT] >= CUTOFF].order_id
    )
    assert compute_roc_auc(predictions.is_late, predictions.late_risk) >= 0.72


def test_low_review_model_meets_auc_threshold(spark, data_dir):
    predictions = predict_low_review(spark, data_dir).toPandas()
    orders = load_expected_df("fact_orders", data_dir)
    assert sorted(predictions.order_id) == sorted(
        orders[orders[PURCHASED_AT] >= CUTOFF].order_id
    )
    assert predictions.low_risk.between(0, 1).all()
    reviewed = predictions.dropna(subset="is_low")
    assert compute_roc_auc(reviewed.is_low, reviewed.low_risk) >= 0.75


def test_sentiment_model_meets_auc_threshold(spark, data_dir):
    predictions = review_text_sentiment(spark, data_dir).toPandas()
    reviews = load_expected_df("silver_reviews", data_dir).dropna(
        subset="review_comment_message"
    )
    assert len(predictions) == (reviews.review_creation_date >= CUTOFF).sum()
    assert compute_roc_auc(predictions.is_complaint, predictions.complaint_score) >= 0.8


def test_topic_weights_sum_to_one_in_every_category(spark, data_dir):
    topics = review_complaint_topics(spark, data_dir).toPandas()
    assert topics.category.nunique() > 10
    assert np.allclose(topics.groupby("category").weight.sum(), 1)
    assert set(topics.topic) == {NO_TOPIC, *range(6)}
    assert topics.top_words.map(tuple).nunique() == 7


def test_followup_topics_are_coherent(spark, data_dir):
    topics = followup_topics(spark, data_dir).toPandas()
    assert np.allclose(topics.groupby("category").weight.sum(), 1)
    messages = load_expected_df("clean_followups", data_dir).message.fillna("")
    token_sets = messages.str.lower().str.findall(r"\w+").map(set)

    def compute_median_lift(top_words: list[str]) -> float:
        occurrence_masks = [
            np.array([word in tokens for tokens in token_sets]) for word in top_words
        ]
        return np.median(
            [
                (a & b).mean() / a.mean() / b.mean()
                for a, b in combinations(occurrence_masks, 2)
            ]
        )

    topic_groups = topics[topics.topic != NO_TOPIC].groupby("topic")
    is_coherent = topic_groups.top_words.first().map(compute_median_lift) > 3
    assert topic_groups.orders.sum()[is_coherent].sum() > 0.8 * topics.orders.sum()


def test_category_imputation_beats_majority_class_baseline(spark, data_dir):
    predictions = impute_product_category(spark, data_dir).toPandas()
    products = load_expected_df("dim_product", data_dir).dropna(subset="product_id")
    should_score = (products.category == "unknown") | products.product_id.str[-1].isin(
        list("012")
    )
    train_labels = products[~should_score].category
    holdout = predictions.dropna(subset="known_category")
    assert sorted(predictions.product_id) == sorted(products[should_score].product_id)
    assert set(predictions.suggested_category) <= set(train_labels)
    accuracy = (holdout.known_category == holdout.suggested_category).mean()
    assert accuracy >= 2 * (holdout.known_category == train_labels.mode()[0]).mean()


def test_recommendations_beat_popularity_baseline(spark, medium_dir):
    recommendations = recommend_products(spark, medium_dir).toPandas()
    items = load_expected_df("fact_order_items", medium_dir).dropna(
        subset=CUSTOMER_UNIQUE_ID
    )
    history = items[items[PURCHASED_AT] < CUTOFF]
    past_purchases = history.groupby(CUSTOMER_UNIQUE_ID).product_id.agg(set)
    holdout_purchases = (
        items[items[PURCHASED_AT] >= CUTOFF]
        .groupby(CUSTOMER_UNIQUE_ID)
        .product_id.agg(set)
    )
    recommended_products = recommendations.groupby(CUSTOMER_UNIQUE_ID).product_id.agg(
        set
    )

    assert list(recommended_products.index) == list(past_purchases.index)
    assert set(
        recommendations.groupby(CUSTOMER_UNIQUE_ID).product_rank.agg(frozenset)
    ) == {frozenset(range(1, 11))}
    assert all(
        len(recommended - purchased) == 10
        for recommended, purchased in zip(recommended_products, past_purchases)
    )
    assert set(recommendations.product_id) <= set(history.product_id)

    buyer_counts = history.groupby("product_id")[CUSTOMER_UNIQUE_ID].nunique()
    popular_products = list(
        buyer_counts.sort_values(ascending=False, kind="stable").index
    )
    returning_customers = holdout_purchases.index.intersection(past_purchases.index)
    baseline = {
        customer_id: [
            product_id for product_id in popular_products if product_id not in purchased
        ][:10]
        for customer_id, purchased in past_purchases[returning_customers].items()
    }

    def count_hits(products_by_customer) -> int:
        return sum(
            not holdout_purchases[customer_id].isdisjoint(
                products_by_customer[customer_id]
            )
            for customer_id in returning_customers
        )

    assert count_hits(recommended_products) >= 1.2 * count_hits(baseline)


def test_recommends_all_unpurchased_products_when_few_remain(spark):
    catalogue = [f"p{i:02}" for i in range(40)]
    rows = [(f"buyer {i}", product, None) for i, product in enumerate(catalogue)]
    rows += [("reseller", product, None) for product in catalogue[:37]]
    rows += [("regular", product, None) for product in catalogue[:25]]
    history_df = spark.createDataFrame(
        rows, f"{CUSTOMER_UNIQUE_ID} string, product_id string, seller_id string"
    )
    recommended_products = (
        recommend(history_df).toPandas().groupby(CUSTOMER_UNIQUE_ID).product_id.agg(set)
    )
    assert recommended_products["reseller"] == set(catalogue[37:])
    assert len(recommended_products["regular"]) == 10 and recommended_products[
        "regular"
    ] <= set(catalogue[25:])


def test_segments_are_compact_and_stable(spark, data_dir, tmp_path):
    customers = customer_segments(spark, data_dir, str(tmp_path)).toPandas()
    assert sorted(customers[CUSTOMER_UNIQUE_ID]) == sorted(
        load_expected_df("customer_rfm", data_dir)[CUSTOMER_UNIQUE_ID]
    )
    assert set(customers.segment) == set(range(5))

    features = np.log1p(customers[list(RFM_COLUMNS)])
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers.segment).mean().to_numpy()
    squared_distances = ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    inertia_ratio = (
        squared_distances[np.arange(len(squared_distances)), customers.segment].sum()
        / (features**2).to_numpy().sum()
    )
    assert inertia_ratio <= 0.45
    assert (squared_distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    stored_centroids = pd.read_parquet(
        tmp_path / "customer_segments" / "segment_centres.parquet"
    )
    assert stored_centroids.persons.sum() == len(customers)


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    forecast = forecast_daily_orders(spark, data_dir).toPandas()
    orders = load_expected_df("fact_orders", data_dir).dropna(
        subset=[PURCHASED_AT, "customer_state"]
    )
    days_from_cutoff = (orders[PURCHASED_AT] - pd.Timestamp(CUTOFF)).dt.days
    counts = orders.groupby([orders.customer_state, days_from_cutoff]).size()
    state_day_keys = list(
        zip(
            forecast.state,
            (pd.to_datetime(forecast.day) - pd.Timestamp(CUTOFF)).dt.days,
        )
    )

    assert sorted(state_day_keys) == [
        (state, day)
        for state in sorted(set(orders.customer_state[days_from_cutoff < 0]))
        for day in range(28)
    ]
    assert list(forecast.actual_orders) == [
        counts.get(key, 0) for key in state_day_keys
    ]
    assert (forecast.forecast_orders >= 0).all()

    def sum_squared_errors(predicted) -> float:
        return ((forecast.actual_orders - predicted) ** 2).sum()

    baseline = [counts.get((state, day % 7 - 7), 0) for state, day in state_day_keys]
    assert sum_squared_errors(forecast.forecast_orders) < sum_squared_errors(baseline)


def test_forecast_trend_is_robust_to_outlier_week():
    history = np.outer(np.arange(10, 20), np.ones(7))
    history[8] *= 5
    assert np.allclose(forecast_weeks(history, 2), np.outer([20, 21], np.ones(7)))
    assert not forecast_weeks(np.zeros((4, 7)), 1).any()
