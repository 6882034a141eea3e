"""Star schema table definitions and the transformations that derive them from silver.

``customer_id`` is specific to one order, while ``customer_unique_id`` identifies the customer
across orders. Addresses belong to the order rather than the customer, so both fact tables include
the unique customer ID, city and state. The two fact tables differ in grain: payments and reviews
are per order, but an order can have many items.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from martwright.operators.aggregates import summarise
from martwright.operators.joins import lookup_join, force_shuffle_join, union_by_name
from martwright.plans.marketplace import (
    CUSTOMERS,
    IS_DELIVERED,
    ITEMS,
    ORDERS,
    PAYMENTS,
    CUSTOMER_UNIQUE_ID,
    PRODUCTS,
    PURCHASED_AT,
    REVIEWS,
    SELLERS,
)
from martwright.sources.lake import Table


def persons(customers: DataFrame) -> DataFrame:
    """Return the distinct ``customer_unique_id`` values."""
    return customers.select(CUSTOMER_UNIQUE_ID).distinct()


def product_categories(products: DataFrame) -> DataFrame:
    """Select each product's ID and category."""
    return products.selectExpr("product_id", "product_category_name AS category")


def seller_places(sellers: DataFrame) -> DataFrame:
    """Select each seller's ID, city and state."""
    return sellers.select("seller_id", "seller_city", "seller_state")


def union_locations(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Union the city and state of all customer and seller rows, keeping duplicates."""
    return customers.selectExpr(
        "customer_city AS city", "customer_state AS state"
    ).unionByName(sellers.selectExpr("seller_city AS city", "seller_state AS state"))


def locations(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return the distinct city and state pairs across customers and sellers."""
    return union_locations(customers, sellers).distinct()


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Return delivered orders with their delivery duration in calendar days."""
    return orders.where(IS_DELIVERED).selectExpr(
        "*", f"datediff(order_delivered_customer_date, {PURCHASED_AT}) AS delivery_days"
    )


def review_per_order(reviews: DataFrame) -> DataFrame:
    """Compute the mean score for each reviewed order."""
    return summarise(reviews, ["order_id"], review_score="avg(review_score)")


def payment_per_order(payments: DataFrame) -> DataFrame:
    """Sum the payments for each order."""
    return summarise(payments, ["order_id"], payment_value="sum(payment_value)")


def with_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the unique customer ID and address to orders, dropping those with no matching customer."""
    return lookup_join(
        orders,
        force_shuffle_join(customers.drop("ingestion_timestamp")),
        "customer_id",
        "inner",
    )


def with_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``category`` from the product dimension, using an empty string for unmatched products."""
    return lookup_join(df, products, "product_id").fillna({"category": ""})


def order_facts(
    orders: DataFrame, customers: DataFrame, paid: DataFrame, scores: DataFrame
) -> DataFrame:
    """Join orders of known customers to their total payment and mean review score."""
    # Run both order_id joins first so that they share one shuffle.
    with_payment = orders.join(force_shuffle_join(paid), "order_id", "left")
    return with_customer(
        with_payment.join(force_shuffle_join(scores), "order_id", "left"), customers
    )


def _build_order_facts_single_shuffle(
    orders: DataFrame, customers: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Build :func:`order_facts` with one shuffle for both measures, for consumers that need both."""
    measures = {
        "payment_value": "sum(payment_value)",
        "review_score": "avg(review_score)",
    }
    per_order = summarise(union_by_name([payments, reviews]), ["order_id"], **measures)
    return with_customer(orders.join(per_order, "order_id", "left"), customers)


def item_facts(items: DataFrame, placed_orders: DataFrame) -> DataFrame:
    """Add order time, status and location to items whose order is in the order fact table."""
    return lookup_join(items, force_shuffle_join(placed_orders), "order_id", "inner")


PAYMENTS_PER_ORDER = Table(
    "payments_per_order",
    "order_id string, payment_value double",
    payment_per_order,
    [PAYMENTS.silver],
)

ORDERS_ENRICHED = Table(
    "orders_enriched",
    f"""{ORDERS.schema}, is_delivery_date_missing boolean, customer_unique_id string,
        customer_zip_code_prefix string, customer_city string, customer_state string""",
    with_customer,
    [ORDERS.silver, CUSTOMERS.silver],
)

DIM_CUSTOMER = Table(
    "dim_customer",
    "customer_unique_id string",
    persons,
    [CUSTOMERS.up_to(CUSTOMER_UNIQUE_ID).silver],
    sort_by=[CUSTOMER_UNIQUE_ID],
)

DIM_PRODUCT = Table(
    "dim_product",
    "product_id string, category string",
    product_categories,
    [PRODUCTS.up_to("product_category_name").silver],
    sort_by=["product_id"],
)

DIM_SELLER = Table(
    "dim_seller",
    "seller_id string, seller_city string, seller_state string",
    seller_places,
    [SELLERS.silver],
    sort_by=["seller_id"],
)

DIM_LOCATION = Table(
    "dim_location",
    "city string, state string",
    locations,
    [CUSTOMERS.silver, SELLERS.silver],
    sort_by=["city", "state"],
)

DIM_DELIVERY = Table(
    "dim_delivery",
    """order_id string, order_purchase_timestamp timestamp_ntz,
       order_delivered_customer_date timestamp_ntz, order_approved_at timestamp_ntz,
       order_delivered_carrier_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz,
       is_delivery_date_missing boolean, delivery_days int""",
    delivered_orders,
    [ORDERS.silver],
    sort_by=["order_id"],
)

DIM_REVIEWS = Table(
    "dim_reviews",
    "order_id string, review_score double",
    review_per_order,
    [REVIEWS.up_to("review_score").silver],
    sort_by=["order_id"],
)

FACT_ORDER_ITEMS = Table(
    "fact_order_items",
    """order_id string, order_item_id int, order_purchase_timestamp timestamp_ntz,
       order_status string, customer_unique_id string, customer_city string,
       customer_state string, product_id string, seller_id string, price double,
       freight_value double""",
    item_facts,
    [ITEMS.silver, ORDERS_ENRICHED],
    sort_by=["order_id", "order_item_id"],
    partition_by=["purchase_month"],
    month_of=PURCHASED_AT,
)

FACT_ORDERS = Table(
    "fact_orders",
    """order_id string, order_purchase_timestamp timestamp_ntz, customer_unique_id string,
       customer_city string, customer_state string, order_status string, payment_value double,
       review_score double""",
    order_facts,
    [ORDERS.silver, CUSTOMERS.silver, PAYMENTS_PER_ORDER, DIM_REVIEWS],
    sort_by=["order_id"],
    partition_by=["purchase_month"],
    month_of=PURCHASED_AT,
)

# Item fact projection for consumers that join to the order fact anyway. If the fact table is not
# stored, it reads silver items directly, which saves a join.
ITEM_LINES = replace(
    FACT_ORDER_ITEMS,
    schema="order_id string, product_id string, seller_id string, price double",
    build=lambda items: items,
    inputs=[ITEMS.up_to("price").silver],
)

# Narrower ITEM_LINES projection for consumers that only count items per order.
ITEM_ORDER_IDS = replace(
    ITEM_LINES, schema="order_id string", inputs=[ITEMS.up_to("order_item_id").silver]
)

# Order fact projection for consumers that only need the customer and purchase timestamp.
PURCHASES = replace(
    FACT_ORDERS,
    schema=f"{PURCHASED_AT} timestamp_ntz, {CUSTOMER_UNIQUE_ID} string",
    build=with_customer,
    inputs=[
        ORDERS.up_to(PURCHASED_AT).silver,
        CUSTOMERS.up_to(CUSTOMER_UNIQUE_ID).silver,
    ],
)

# Projections of both fact tables that omit locations and delivery timestamps to reduce shuffle size.
ORDERS_WITH_CUSTOMER = replace(
    FACT_ORDERS,
    schema=f"{PURCHASES.schema}, payment_value double, review_score double",
    build=_build_order_facts_single_shuffle,
    inputs=[*PURCHASES.inputs, *PAYMENTS_PER_ORDER.inputs, *DIM_REVIEWS.inputs],
)
ITEMS_WITH_CUSTOMER = replace(
    FACT_ORDER_ITEMS,
    schema=f"order_id string, seller_id string, {CUSTOMER_UNIQUE_ID} string",
    build=lambda items, orders, customers: item_facts(
        items, with_customer(orders, customers)
    ),
    inputs=[ITEMS.up_to("seller_id").silver, *PURCHASES.inputs],
)

# Order fact projection for consumers that only need status and review score. Skips payments.
ORDERS_WITH_REVIEW = replace(
    FACT_ORDERS,
    schema="order_id string, order_status string, review_score double",
    build=lambda orders, customers, scores: with_customer(
        orders.join(scores, "order_id", "left"), customers
    ),
    inputs=[ORDERS.silver, CUSTOMERS.up_to("customer_id").silver, DIM_REVIEWS],
)

DIMENSIONS = (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SELLER,
    DIM_LOCATION,
    DIM_DELIVERY,
    DIM_REVIEWS,
)
STAR_TABLES = (*DIMENSIONS, FACT_ORDER_ITEMS, FACT_ORDERS)

# Load orders last so that a new order's items and dimensions are already visible to readers.
LOAD_ORDER = (DIMENSIONS, (FACT_ORDER_ITEMS,), (FACT_ORDERS,))
