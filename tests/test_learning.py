"""Test that models learn known patterns in small tables, handle edge cases and avoid data leakage.

All orders and review texts are synthetic.
"""

from __future__ import annotations

import random
import re
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from martwright.models import recommendations
from martwright.models.categories import impute_product_category
from martwright.models.delivery import predict_delivery_days, predict_late_delivery
from martwright.models.forecast import forecast_daily_orders
from martwright.models.recommendations import recommend, recommend_products
from martwright.models.reviews import predict_low_review, review_text_sentiment
from martwright.models.segments import segment_buyers
from martwright.models.topics import NO_TOPIC, followup_topics, review_complaint_topics
from martwright.models.training import CUTOFF
from martwright.plans.marketplace import (
    APPROVED_AT,
    DISPATCHED_AT,
    CUSTOMER_UNIQUE_ID,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    DELIVERED_AT,
)
from tests.comparing import collect_as_dict, rows_of
from tests.samples import customer, item, order, make_review

START = datetime.fromisoformat(CUTOFF)
PAST = START - timedelta(days=100)
NEAR_DAYS, PROMISED_DAYS, FAR_DAYS = 3, 10, 20


def make_delivered_order(
    order_id: str, purchased_at: datetime, delivery_days: int
) -> dict:
    day_offsets = {
        APPROVED_AT: 0,
        DISPATCHED_AT: delivery_days // 3,
        DELIVERED_AT: delivery_days,
        ESTIMATED_DELIVERY_AT: PROMISED_DAYS,
    }
    return order(
        order_id,
        str(purchased_at),
        **{k: str(purchased_at + timedelta(v)) for k, v in day_offsets.items()},
    )


@pytest.fixture
def two_states(bronze) -> str:
    """Write bronze data where far-state orders are slow, late and low-rated, with holdout exceptions."""
    state_profiles = [("near", NEAR_DAYS, 5), ("far", FAR_DAYS, 1)]
    cases = {f"past {i}": (PAST, *state_profiles[i % 2]) for i in range(200)}
    cases |= {
        "mistyped year": (PAST, "near", 30_000, 5),
        "near": (START, *state_profiles[0]),
        "far": (START, *state_profiles[1]),
        "far twin": (START, "far", NEAR_DAYS, 5),
        "far but forgiving": (START, "far", FAR_DAYS, 5),
        "bare": (START, None, 0, None),
    }
    return bronze(
        orders=[
            make_delivered_order(order_id, purchased_at, days)
            for order_id, (purchased_at, _, days, _) in cases.items()
        ],
        customers=[
            customer(order_id, customer_state=case[1])
            for order_id, case in cases.items()
        ],
        order_items=[item(order_id) for order_id in cases if order_id != "bare"],
        order_reviews=[
            make_review(order_id, case[3])
            for order_id, case in cases.items()
            if case[3]
        ],
    )


def test_predicted_delivery_days_depend_on_state_without_label_leakage(
    spark, two_states
):
    predicted_days = collect_as_dict(
        predict_delivery_days(spark, two_states), "order_id", "predicted_days"
    )
    assert [predicted_days["near"], predicted_days["far"]] == pytest.approx(
        [NEAR_DAYS, FAR_DAYS], rel=0.1
    )
    assert predicted_days["far twin"] == predicted_days["far"]
    assert len(predicted_days) == 5 and NEAR_DAYS < predicted_days["bare"] < FAR_DAYS


def test_predicts_very_long_delivery_times(spark, bronze):
    orders = [
        make_delivered_order(str(n), PAST if n else START, 140 + n % 9)
        for n in range(60)
    ]
    data_dir = bronze(orders=orders, customers=[customer(str(n)) for n in range(60)])
    assert predict_delivery_days(
        spark, data_dir
    ).first().predicted_days == pytest.approx(144, abs=2)


def test_late_risk_depends_on_state_without_label_leakage(spark, two_states):
    risks = collect_as_dict(
        predict_late_delivery(spark, two_states), "order_id", "late_risk"
    )
    assert risks["near"] < 0.1 < risks["bare"] < 0.9 < risks["far"] == risks["far twin"]


def test_low_review_risk_depends_on_lateness_without_label_leakage(spark, two_states):
    predictions_df = predict_low_review(spark, two_states)
    risks = collect_as_dict(predictions_df, "order_id", "low_risk")
    assert risks["bare"] < 0.1 and risks["far twin"] < 0.1
    assert risks["far but forgiving"] == risks["far"] > 0.9
    assert collect_as_dict(predictions_df, "order_id", "is_low")["bare"] is None


@pytest.mark.parametrize(
    "job", [predict_delivery_days, predict_late_delivery, predict_low_review]
)
@pytest.mark.parametrize("past_orders", [0, 1])
def test_scores_orders_with_little_or_no_training_data(spark, bronze, job, past_orders):
    orders = [
        make_delivered_order("new", START, 5),
        *[make_delivered_order("old", PAST, 5)] * past_orders,
    ]
    data_dir = bronze(orders=orders, customers=[customer("new"), customer("old")])
    ((order_id, _, score),) = rows_of(job(spark, data_dir))
    assert order_id == "new" and 0 <= score < FAR_DAYS


def make_review_with_comment(
    order_id: str, score: int, text: str | None, created_at: datetime = PAST
) -> dict:
    return make_review(
        order_id,
        score,
        review_comment_message=text,
        review_creation_date=str(created_at),
    )


def test_sentiment_uses_full_text_and_is_case_insensitive(spark, bronze):
    train_examples = [
        (1, "the parcel came broken"),
        (5, "the parcel came quickly"),
    ] * 30
    filler = "the parcel came " * 2000
    test_texts = [
        "Broken!",
        "BROKEN!",
        "quickly",
        "unheard of",
        "",
        filler + "broken",
        filler + "quickly",
    ]
    reviews = [
        make_review_with_comment(f"past {i}", *example)
        for i, example in enumerate(train_examples)
    ]
    reviews += [
        make_review_with_comment(str(i), 3, text, START)
        for i, text in enumerate([*test_texts, None])
    ]
    predictions_df = review_text_sentiment(
        spark, bronze(order_reviews=reviews)
    ).orderBy("order_id")
    negative, uppercase, positive, unknown, empty, long_negative, long_positive = (
        row[-1] for row in rows_of(predictions_df)
    )
    assert positive < 0.1 < unknown == empty < 0.9 < negative == uppercase
    assert long_negative > long_positive


def test_review_topics_identify_complaints_per_category(spark, bronze):
    rng = random.Random(3)
    complaint_words = {
        "glass": ["broken", "cracked", "shards"],
        "sofas": ["late", "waiting", "weeks"],
    }
    rows_by_table = defaultdict(list)
    for i in range(300):
        category, score = rng.choice(list(complaint_words)), rng.choice([1, 5])
        tokens = rng.sample(
            complaint_words[category] if score == 1 else ["lovely", "fine", "thanks"], 2
        )
        rows_by_table["order_reviews"].append(
            make_review_with_comment(str(i), score, " ".join(["it is", *tokens]))
        )
        rows_by_table["order_items"].append(item(str(i), product_id=category))
    rows_by_table["order_reviews"] += [
        make_review_with_comment("no items", 1, "broken"),
        make_review_with_comment("no words", 1, "?!"),
    ]
    products = [
        {"product_id": name, "product_category_name": name} for name in complaint_words
    ]

    topics = review_complaint_topics(
        spark, bronze(products=products, **rows_by_table)
    ).collect()
    for category, words in complaint_words.items():
        matching_weights = [
            t.weight
            for t in topics
            if t.category == category and t.top_words[0] in words
        ]
        assert sum(matching_weights) > 0.6
    assert not {"it", "lovely"} & {word for topic in topics for word in topic.top_words}


def test_review_topics_count_every_low_review_with_text(spark, bronze):
    reviews = [
        make_review_with_comment(str(n), *[(1, "broken"), (5, "lovely")][n % 2])
        for n in range(40)
    ]
    reviews += [
        make_review("title", 1, review_comment_title="Broken"),
        make_review_with_comment("vague", 2, "hm"),
    ]
    reviews += [
        make_review_with_comment("no items", 1, "broken"),
        make_review("silent", 1),
    ]
    items = [item(row["order_id"]) for row in reviews if row["order_id"] != "no items"]
    topics_df = review_complaint_topics(
        spark, bronze(order_reviews=reviews, order_items=items)
    )
    order_counts = defaultdict(float)
    for row in topics_df.collect():
        order_counts[row.category, row.topic == NO_TOPIC] += row.orders
    assert order_counts == pytest.approx(
        {("", False): 21, ("", True): 1, (None, False): 1}
    )


def test_followup_topics_identify_complaints_per_category(spark, bronze):
    rng = random.Random(3)
    complaint_words = {
        "glass": ["broken", "cracked", "shards"],
        "sofas": ["late", "waiting", "weeks"],
    }
    messages, items = [], []
    for order_id in map(str, range(200)):
        category = rng.choice(list(complaint_words))
        text = " ".join(["It is", *rng.sample(complaint_words[category], 2)])
        messages.append(
            {"followup_id": order_id, "order_id": order_id, "message": text}
        )
        items.append(item(order_id, product_id=category))
    products = [
        {"product_id": name, "product_category_name": name} for name in complaint_words
    ]

    data_dir = bronze(review_followups=messages, order_items=items, products=products)
    topics = followup_topics(spark, data_dir, topics=4).collect()
    assert all(
        topic.top_words[0] in complaint_words[topic.category] for topic in topics
    )
    assert sum(topic.orders for topic in topics) == 200


def test_followup_topics_count_every_message(spark, bronze):
    texts = [
        ("a", "late"),
        ("a", None),
        ("b", "LATE"),
        ("c", ""),
        ("d", "123 !"),
        ("e", "late"),
    ]
    messages = [
        {"followup_id": str(i), "order_id": order_id, "message": text}
        for i, (order_id, text) in enumerate(texts)
    ]
    data_dir = bronze(review_followups=messages * 2, order_items=[*map(item, "abcd")])
    topics = followup_topics(spark, data_dir).collect()
    order_counts = {(row.category, *row.top_words): row.orders for row in topics}
    assert order_counts == {("", "late"): 1.5, ("",): 2.5, (None, "late"): 1}
    assert followup_topics(spark, bronze()).isEmpty()


def test_imputes_category_from_weight_when_other_features_are_missing(spark, bronze):
    def make_product(
        product_id: str | None, category: str | None, grams: int | None
    ) -> dict:
        weight = None if grams is None else str(grams)
        return {
            "product_id": product_id,
            "product_category_name": category,
            "product_weight_g": weight,
        }

    products = [make_product(f"pen {grams}f", "pens", grams) for grams in range(10, 30)]
    products += [
        make_product(f"bed {grams}f", "beds", grams)
        for grams in range(9000, 30000, 2000)
    ]
    products += [
        make_product("light", None, 15),
        make_product("heavy", None, 20000),
        make_product(None, None, 1),
    ]
    products += [
        make_product("held out 1", "never learned", 12),
        make_product("unweighed", None, None),
    ]
    predictions_df = impute_product_category(spark, bronze(products=products))
    suggested = collect_as_dict(predictions_df, "product_id", "suggested_category")
    assert suggested.pop("unweighed") in ("pens", "beds")
    assert suggested == {"light": "pens", "heavy": "beds", "held out 1": "pens"}


def test_copurchased_product_outranks_best_seller_without_using_future_data(
    spark, bronze
):
    purchases = [(f"baker {i}", "flour") for i in range(12)]
    purchases += [
        (f"camper {i}", product_id) for i in range(8) for product_id in ("tent", "pegs")
    ]
    purchases += [("novice", "tent"), (None, "anonymous"), ("novice", "future")]
    rows_by_table = defaultdict(list)
    for i, (customer_id, product_id) in enumerate(purchases):
        rows_by_table["orders"].append(
            order(str(i), str(START if product_id == "future" else PAST))
        )
        rows_by_table["customers"].append(customer(str(i), customer_id))
        rows_by_table["order_items"].append(
            item(str(i), product_id=product_id, seller_id=None)
        )
    recommendations_df = recommend_products(spark, bronze(**rows_by_table)).where(
        f"{CUSTOMER_UNIQUE_ID} = 'novice'"
    )
    assert collect_as_dict(recommendations_df, "product_rank", "product_id") == {
        1: "pegs",
        2: "flour",
    }


def test_recommendations_link_sequential_purchases_of_less_popular_products(spark):
    purchases = [
        (f"fan {n}", product_id, 0)
        for n in range(40)
        for product_id in ("hit", "second hit")
    ]
    purchases += [
        (f"camper {n}", product_id, t)
        for n in range(20)
        for t, product_id in enumerate(["tent", "pegs"])
    ]
    purchases += [(f"camper {n}", "hit", 2) for n in range(20)] + [
        ("novice", "tent", 0)
    ]
    history_df = spark.createDataFrame(
        purchases, [CUSTOMER_UNIQUE_ID, "product_id", PURCHASED_AT]
    )
    recommendations_df = recommend(
        history_df.selectExpr("*", "string(NULL) AS seller_id"), size=2
    )
    assert {
        product_id
        for customer_id, _, product_id in rows_of(recommendations_df)
        if customer_id == "novice"
    } == {"hit", "pegs"}


def test_recommendations_avoid_per_candidate_shuffle_and_are_independent_of_tile_size(
    spark, monkeypatch, capsys
):
    rng = random.Random(1)
    # These product counts give scores that are exact in floating point, so rounding cannot break ties.
    purchases = [
        (f"buyer {i}", f"good {product_index}", f"seller {product_index % 4}")
        for i in range(30)
        for product_index in rng.sample(range(40), rng.choice([1, 2, 3, 5, 9]))
    ]
    history_df = spark.createDataFrame(
        purchases, [CUSTOMER_UNIQUE_ID, "product_id", "seller_id"]
    )
    recommendations_df = recommend(history_df)
    recommendations_df.explain()
    assert not re.search(
        rf"hashpartitioning\({CUSTOMER_UNIQUE_ID}#\d+, other#", capsys.readouterr().out
    )
    expected = sorted(rows_of(recommendations_df))
    monkeypatch.setattr(recommendations, "PURCHASES_PER_TILE", 2)
    assert len(expected) == 300 and sorted(rows_of(recommend(history_df))) == expected


def test_segments_separate_distant_clusters_with_a_constant_feature(spark, lake):
    centroids = [(0, 0), (0, 10**6), (25, 1000), (700, 0), (700, 10**6)]
    rows = [
        (cluster_id, days, 1, cents + cents * offset_pct // 100)
        for cluster_id, (days, cents) in enumerate(centroids)
        for offset_pct in range(20)
    ]
    rfm_df = spark.createDataFrame(
        rows, "kind int, recency_days int, orders int, spent_cents int"
    )
    assignments = rows_of(
        segment_buyers(rfm_df, lake).select("kind", "segment").distinct()
    )
    assert sorted(segment for _, segment in assignments) == [0, 1, 2, 3, 4]


def test_forecast_captures_weekly_seasonality_without_using_future_data(spark, bronze):
    weekly_orders = [
        (START - timedelta(weeks=weeks), "ab") for weeks in range(1, 9)
    ] * 3
    edge_cases = [
        (datetime(1999, 1, 1), "dormant"),
        (START, "new"),
        (START, "ab"),
        (PAST, None),
    ]
    cases = list(enumerate([*weekly_orders, *edge_cases]))
    data_dir = bronze(
        orders=[order(str(i), str(purchased_at)) for i, (purchased_at, _) in cases],
        customers=[customer(str(i), customer_state=state) for i, (_, state) in cases],
    )
    forecast = rows_of(forecast_daily_orders(spark, data_dir))
    assert len(forecast) == 2 * 28
    for state, day, actual, predicted in forecast:
        assert actual == (state == "AB" and day == START.date())
        assert predicted == pytest.approx(
            3 * (state == "AB" and day.weekday() == START.weekday())
        )


def test_forecast_allocates_small_share_to_state_with_only_old_orders(spark, bronze):
    cases = [
        (START - timedelta(weeks=n), "ab" if n < 40 else "cd") for n in range(1, 60)
    ]
    data_dir = bronze(
        orders=[
            order(str(purchased_at), str(purchased_at)) for purchased_at, _ in cases
        ],
        customers=[
            customer(str(purchased_at), customer_state=state)
            for purchased_at, state in cases
        ],
    )
    forecast_df = forecast_daily_orders(spark, data_dir)
    totals = dict(rows_of(forecast_df.groupBy("state").sum("forecast_orders")))
    assert 0.1 < totals["CD"] < 0.5 and sum(totals.values()) == pytest.approx(4)
