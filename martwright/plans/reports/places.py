"""Seller-to-customer distances and city name canonicalization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.geo import distance_km
from martwright.functions.text import fold_accents
from martwright.operators.aggregates import summarise
from martwright.operators.joins import lookup_join
from martwright.operators.proximity import aggregate_within_radius
from martwright.operators.ranks import materialize_with_rank
from martwright.operators.spelling import with_best_fuzzy_match
from martwright.plans.marketplace import CUSTOMERS, GEOLOCATION, ITEMS, SELLERS
from martwright.plans.marts.tables import city_metrics, order_outcomes
from martwright.plans.star.tables import (
    DIM_DELIVERY,
    DIM_SELLER,
    FACT_ORDERS,
    ORDERS_ENRICHED,
    union_locations,
)
from martwright.session import checkpoint, write_through
from martwright.sources.lake import Lake

CUSTOMER_ZIP = "customer_zip_code_prefix"
SELLER_ZIP = "seller_zip_code_prefix"


def compute_zip_centroids(lake: Lake) -> DataFrame:
    """Compute the ``position`` of each ``zip_prefix`` as the unweighted mean over its cities.

    The result is materialized once, so that both endpoints of a route within one prefix have
    identical coordinates.
    """
    return write_through(
        summarise(
            lake.get(GEOLOCATION.silver),
            [F.col("geolocation_zip_code_prefix").alias("zip_prefix")],
            position="struct(avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng)",
        )
    )


def count_by_zip(
    df: DataFrame, zip_column: str, centroids: DataFrame, count_column: str
) -> DataFrame:
    """Count rows per ``zip_prefix`` and add its ``position``, dropping prefixes without one."""
    counts = summarise(
        df, [F.col(zip_column).alias("zip_prefix")], **{count_column: "count(*)"}
    )
    return counts.join(centroids, "zip_prefix")


def build_item_routes(
    items: DataFrame, orders: DataFrame, sellers: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Return the items of ``orders`` with each endpoint's zip prefix and state, and ``distance_km``."""
    destinations = orders.select("order_id", CUSTOMER_ZIP, "customer_state")
    destinations = lookup_join(
        destinations, centroids.toDF(CUSTOMER_ZIP, "destination"), CUSTOMER_ZIP
    )
    sellers = sellers.select("seller_id", SELLER_ZIP, "seller_state")
    sellers = lookup_join(sellers, centroids.toDF(SELLER_ZIP, "origin"), SELLER_ZIP)
    routes = lookup_join(
        lookup_join(items, destinations, "order_id", "inner"), sellers, "seller_id"
    )
    return routes.withColumn("distance_km", distance_km("origin", "destination"))


def item_shipping_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each item's great-circle shipping distance and freight cost per kilometre."""
    lake = Lake(spark, data_dir)
    tables = map(lake.get, (ITEMS.silver, ORDERS_ENRICHED, SELLERS.silver))
    return build_item_routes(*tables, compute_zip_centroids(lake)).selectExpr(
        *ITEMS.key,
        f"{SELLER_ZIP} AS seller_zip",
        f"{CUSTOMER_ZIP} AS customer_zip",
        "distance_km",
        "try_divide(freight_value, distance_km) AS freight_per_km",
    )


def compute_seller_coverage(
    customers: DataFrame, sellers: DataFrame, centroids: DataFrame, radius_km: float
) -> DataFrame:
    """Count sellers within ``radius_km`` of each customer zip prefix, with the nearest's distance."""
    customer_counts = checkpoint(
        count_by_zip(customers, CUSTOMER_ZIP, centroids, "customers")
    )
    seller_counts = count_by_zip(
        sellers.dropna(subset=["seller_id"]), SELLER_ZIP, centroids, "weight"
    )
    return aggregate_within_radius(
        customer_counts, seller_counts, radius_km
    ).selectExpr("zip_prefix", "customers", "reached AS sellers_in_reach", "nearest_km")


def sellers_within_reach(
    spark: SparkSession, data_dir: str, *, radius_km: float = 50.0
) -> DataFrame:
    """Count sellers within a radius of each customer zip prefix to identify underserved areas."""
    lake = Lake(spark, data_dir)
    customers = lake.get(CUSTOMERS.silver)
    sellers = lake.get(SELLERS.silver)
    return compute_seller_coverage(
        customers, sellers, compute_zip_centroids(lake), radius_km
    )


def canonicalize_city_names(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Map each city spelling to its most frequent fuzzy match within the same state.

    Matching ignores accents and leading or trailing spaces, and allows an edit distance of 1. Ties
    go to the lexicographically smallest spelling. The mapping is not transitive, so a chain of
    similar names does not collapse into one.
    """
    locations = union_locations(customers, sellers).dropna()
    spelling_counts = summarise(locations, ["state", "city"], uses="count(*)")
    spellings = spelling_counts.withColumn("folded", fold_accents(F.col("city")))
    ranked = materialize_with_rank(checkpoint(spellings), F.desc("uses"), "city")
    matched = with_best_fuzzy_match(ranked, ["state"], "folded", "rank")
    canonical_names = ranked.selectExpr("rank AS best", "city AS canonical_city")
    return lookup_join(matched, canonical_names, "best").select(
        *spellings.columns, "canonical_city"
    )


def city_spelling_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each city's spelling variants to a canonical name, so that reports group them together."""
    lake = Lake(spark, data_dir)
    return canonicalize_city_names(lake.get(CUSTOMERS.silver), lake.get(SELLERS.silver))


def mart_city_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the city mart using canonical city names for both customers and sellers."""
    lake = Lake(spark, data_dir).pin(CUSTOMERS.silver, SELLERS.silver)
    spellings = canonicalize_city_names(
        lake.get(CUSTOMERS.silver), lake.get(SELLERS.silver)
    )
    city_mapping = write_through(spellings.select("state", "city", "canonical_city"))

    def apply_city_mapping(
        df: DataFrame, state_column: str, city_column: str
    ) -> DataFrame:
        joined = lookup_join(
            df,
            city_mapping.toDF(state_column, city_column, "canonical"),
            [state_column, city_column],
        )
        return joined.withColumn(city_column, F.coalesce("canonical", city_column))

    orders = apply_city_mapping(
        lake.get(FACT_ORDERS), "customer_state", "customer_city"
    )
    sellers = apply_city_mapping(lake.get(DIM_SELLER), "seller_state", "seller_city")
    return city_metrics(order_outcomes(orders, lake.get(DIM_DELIVERY)), sellers)
