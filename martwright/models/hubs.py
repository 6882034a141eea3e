"""Choose delivery hub locations with k-means weighted by customer count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.aggregates import summarise
from martwright.operators.ranks import with_global_index
from martwright.plans.marketplace import CUSTOMERS
from martwright.plans.reports.places import (
    CUSTOMER_ZIP,
    count_by_zip,
    compute_zip_centroids,
)
from martwright.session import checkpoint
from martwright.sources.lake import Lake

Site = tuple[float, float]


def _initial_sites(demand: DataFrame, num_hubs: int) -> list[Site]:
    """Return the coordinates of zip prefixes sampled at even intervals in sorted order."""
    num_prefixes = demand.count()
    seed_indices = [hub * num_prefixes // num_hubs for hub in range(num_hubs)]
    indexed = with_global_index(demand, "zip_prefix")
    seed_rows = indexed.where(F.col("position").isin(seed_indices)).collect()
    sites_by_index = {row.position: (row.lat, row.lng) for row in seed_rows}
    return [sites_by_index.get(index, (0.0, 0.0)) for index in seed_indices]


def _assign_nearest_hub(demand: DataFrame, sites: Sequence[Site]) -> DataFrame:
    """Add the nearest ``hub`` (in degrees) and its coordinates; ties go to the lowest hub ID."""
    hubs_sql = ", ".join(
        f"struct({hub} AS hub, {lat!r}D AS hub_lat, {lng!r}D AS hub_lng)"
        for hub, (lat, lng) in enumerate(sites)
    )
    sq_dist = (
        "(lat - h.hub_lat) * (lat - h.hub_lat) + (lng - h.hub_lng) * (lng - h.hub_lng)"
    )
    nearest = f"array_min(transform(array({hubs_sql}), h -> struct({sq_dist} AS gap, h AS site))).site"
    return demand.selectExpr("*", f"{nearest} AS site").selectExpr(
        *demand.columns, "site.*"
    )


def place_hubs(
    demand: DataFrame, num_hubs: int = 12, max_iterations: int = 20
) -> DataFrame:
    """Cluster each ``zip_prefix`` into a hub by ``lat`` and ``lng``, weighted by ``customers``.

    Runs Lloyd's algorithm with deterministic initialisation, so results are reproducible. Only the
    centroids are collected to the driver, and iteration stops early once they no longer change.
    """
    demand = checkpoint(demand)
    sites = _initial_sites(demand, num_hubs)
    for _ in range(max_iterations):
        centroids = summarise(
            _assign_nearest_hub(demand, sites),
            ["hub"],
            lat="sum(lat * customers) / sum(customers)",
            lng="sum(lng * customers) / sum(customers)",
        )
        new_sites = {row.hub: (row.lat, row.lng) for row in centroids.collect()}
        previous_sites, sites = sites, [
            new_sites.get(hub, site) for hub, site in enumerate(sites)
        ]
        if sites == previous_sites:
            break
    return _assign_nearest_hub(demand, sites).drop("lat", "lng")


def delivery_hub_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place twelve delivery hubs based on customer locations and assign each zip prefix to one."""
    lake = Lake(spark, data_dir)
    customers = lake.get(CUSTOMERS.up_to(CUSTOMER_ZIP).silver)
    demand = count_by_zip(
        customers, CUSTOMER_ZIP, compute_zip_centroids(lake), "customers"
    )
    return place_hubs(demand.select("zip_prefix", "customers", "position.*"))
