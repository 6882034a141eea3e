"""The eight marketplace export datasets. Validation rules are named after the column they check."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions.text import lower_case, upper_case
from martwright.plans.dataset import Dataset

UNKNOWN_CATEGORY = "unknown"

# Column names for the unique customer ID and the order lifecycle timestamps.
CUSTOMER_UNIQUE_ID = "customer_unique_id"
PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
DISPATCHED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"

# Order status predicates (exact match).
IS_DELIVERED = "order_status = 'delivered'"
IS_CANCELED = "order_status = 'canceled'"
IS_CANCELED_OR_UNAVAILABLE = "order_status IN ('canceled', 'unavailable')"

LATE = f"{DELIVERED_AT} > {ESTIMATED_DELIVERY_AT}"
IS_POOR_REVIEW = "review_score <= 2"


def _category_or_unknown(category: Column) -> Column:
    return F.coalesce(category, F.lit(UNKNOWN_CATEGORY))


ORDERS = Dataset(
    name="orders",
    silver_name="silver_orders",
    schema="""
        order_id string,
        customer_id string,
        order_status string,
        order_purchase_timestamp timestamp_ntz,
        order_approved_at timestamp_ntz,
        order_delivered_carrier_date timestamp_ntz,
        order_delivered_customer_date timestamp_ntz,
        order_estimated_delivery_date timestamp_ntz
    """,
    key=["order_id"],
    rules={
        "order_id": "order_id IS NOT NULL",
        "customer_id": "customer_id IS NOT NULL",
        DELIVERED_AT: f"{DELIVERED_AT} IS NULL OR {DELIVERED_AT} >= {PURCHASED_AT}",
    },
    flags={"is_delivery_date_missing": f"{IS_DELIVERED} AND {DELIVERED_AT} IS NULL"},
)

CUSTOMERS = Dataset(
    name="customers",
    silver_name="silver_customers",
    schema="""
        customer_id string,
        customer_unique_id string,
        customer_zip_code_prefix string,
        customer_city string,
        customer_state string
    """,
    key=["customer_id"],
    normalise={"customer_city": lower_case, "customer_state": upper_case},
)

ITEMS = Dataset(
    name="order_items",
    silver_name="silver_items",
    schema="""
        order_id string,
        order_item_id int,
        product_id string,
        seller_id string,
        shipping_limit_date timestamp_ntz,
        price double,
        freight_value double
    """,
    key=["order_id", "order_item_id"],
    rules={
        "order_id": "order_id IS NOT NULL",
        "product_id": "product_id IS NOT NULL",
        "price": "price > 0",
        "freight_value": "freight_value >= 0",
    },
)

PAYMENTS = Dataset(
    name="order_payments",
    silver_name="silver_payments",
    schema="""
        order_id string,
        payment_sequential int,
        payment_type string,
        payment_installments int,
        payment_value double
    """,
    key=["order_id", "payment_sequential"],
    rules={
        "payment_installments": "payment_installments >= 1",
        "payment_value": "payment_value > 0",
    },
)

REVIEWS = Dataset(
    name="order_reviews",
    silver_name="silver_reviews",
    schema="""
        review_id string,
        order_id string,
        review_score int,
        review_comment_title string,
        review_comment_message string,
        review_creation_date timestamp_ntz,
        review_answer_timestamp timestamp_ntz
    """,
    key=["review_id", "order_id"],
    rules={
        "order_id": "order_id IS NOT NULL",
        "review_score": "review_score IS NOT NULL",
    },
)

# The "lenght" misspelling matches the column names in the source exports.
PRODUCTS = Dataset(
    name="products",
    silver_name="silver_products",
    schema="""
        product_id string,
        product_category_name string,
        product_name_lenght int,
        product_description_lenght int,
        product_photos_qty int,
        product_weight_g int,
        product_length_cm int,
        product_height_cm int,
        product_width_cm int
    """,
    key=["product_id"],
    normalise={"product_category_name": _category_or_unknown},
)

SELLERS = Dataset(
    name="sellers",
    silver_name="silver_sellers",
    schema="""
        seller_id string,
        seller_zip_code_prefix string,
        seller_city string,
        seller_state string
    """,
    key=["seller_id"],
    normalise={"seller_city": lower_case, "seller_state": upper_case},
)

GEOLOCATION = Dataset(
    name="geolocation",
    silver_name="silver_geolocation",
    schema="""
        geolocation_zip_code_prefix string,
        geolocation_lat double,
        geolocation_lng double,
        geolocation_city string,
        geolocation_state string
    """,
    key=["geolocation_zip_code_prefix", "geolocation_city", "geolocation_state"],
    rules={
        "geolocation_lat": "geolocation_lat >= -90 AND geolocation_lat <= 90",
        "geolocation_lng": "geolocation_lng >= -180 AND geolocation_lng <= 180",
    },
    normalise={"geolocation_city": lower_case, "geolocation_state": upper_case},
    averaged=["geolocation_lat", "geolocation_lng"],
)

DATASETS = (ORDERS, CUSTOMERS, ITEMS, PAYMENTS, REVIEWS, PRODUCTS, SELLERS, GEOLOCATION)

# Help desk messages from a separate source system. Not used by the star schema.
FOLLOWUPS = Dataset(
    name="review_followups",
    silver_name="silver_followups",
    bronze_name="review_followups",
    schema="followup_id bigint, order_id string, sent_at timestamp_ntz, message string",
    key=["followup_id"],
    rules={"order_id": "order_id IS NOT NULL"},
    time_format="dd.MM.yyyy HH:mm",
    typed=["followup_id"],
)
