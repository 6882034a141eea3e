"""Item-based product recommendations that scale linearly with the number of purchases.

Each product has candidate lists of related products: its co-purchases and its seller's best
sellers. A candidate's score for a customer is its mean weight across the lists of the products
they bought, plus its share of all purchases. Customers are never scored against the full catalogue.

Each purchase fans out to as many as two lists, so candidates are not shuffled as individual rows.
Products get integer IDs, and the lists are shuffled as arrays to the task that scores the customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.models.training import CUTOFF, before
from martwright.operators.aggregates import summarise
from martwright.operators.joins import lookup_join, union_by_name
from martwright.operators.ranks import with_global_index, get_top_n_per_key
from martwright.plans.marketplace import CUSTOMER_UNIQUE_ID, PURCHASED_AT
from martwright.plans.star.tables import FACT_ORDER_ITEMS
from martwright.session import checkpoint, write_through
from martwright.sources.lake import Lake, Table

# Smoothing term added to buyer counts to down-weight ratios based on very few buyers.
PRIOR_BUYERS = 10

# Weight of the same-seller signal relative to the co-purchase signal.
SELLER_WEIGHT = 0.3

# Maximum candidates kept per product and per seller. Products outside these lists can still
# be recommended based on popularity.
CANDIDATE_LIST_SIZE = 50

# Purchases per scoring task, sized so that their candidates fit in memory.
PURCHASES_PER_TASK = 20_000

# Customers with more products than this have their candidates split across tasks to limit skew.
PURCHASES_PER_TILE = 1_000

RECOMMENDATIONS = Table(
    "recommendations", "customer_unique_id string, product_rank int, product_id string"
)


def _pack_candidate_lists(candidates: DataFrame, key: str) -> DataFrame:
    """Collect candidates per ``key`` into parallel ``other``, ``buyers`` and ``weight`` arrays."""
    packed = summarise(
        candidates, [key], shelf="collect_list(struct(other, buyers, weight))"
    )
    return packed.select(key, "shelf.other", "shelf.buyers", "shelf.weight")


def _co_purchase_candidates(
    purchases: DataFrame, catalogue: DataFrame, size: int
) -> DataFrame:
    """Build a list of co-purchased candidates (``other``) for each ``product_id``.

    Each purchase is linked to the customer's next purchase and to their most popular product.
    A customer's edges share a single vote, so a reseller adds only two edges per product and no
    more total weight than any other customer.
    """
    ordered = with_global_index(
        purchases.drop("position"), CUSTOMER_UNIQUE_ID, "bought_at", "product_id"
    )
    next_purchases = ordered.selectExpr(
        CUSTOMER_UNIQUE_ID, "position - 1 AS position", "product_id AS partner"
    )
    pairs = ordered.join(
        next_purchases, [CUSTOMER_UNIQUE_ID, "position"], "left"
    ).selectExpr(
        "product_id", "products", "explode(array(partner, favourite)) AS partner"
    )
    edges = pairs.where("product_id <> partner").selectExpr(
        "stack(2, product_id, partner, partner, product_id) AS (one, other)",
        "0.5D / (products - 1) AS vote",
    )
    votes = summarise(
        edges, [F.col("one").alias("product_id"), "other"], votes="sum(vote)"
    )
    candidates = get_top_n_per_key(votes, ["product_id"], "votes DESC, other", size)
    weighted = candidates.join(catalogue, "product_id").selectExpr(
        "product_id", "other", f"votes / (buyers + {PRIOR_BUYERS}) AS weight"
    )
    buyer_counts = catalogue.selectExpr("product_id AS other", "buyers")
    return _pack_candidate_lists(
        lookup_join(weighted, buyer_counts, "other"), "product_id"
    )


def _seller_candidates(catalogue: DataFrame, size: int) -> DataFrame:
    """Build a list of best-selling candidates (``other``) for each ``seller_id``."""
    totals = summarise(catalogue, ["seller_id"], all_buyers="sum(buyers)")
    candidates = get_top_n_per_key(catalogue, ["seller_id"], "position", size).join(
        totals, "seller_id"
    )
    weight_sql = f"{SELLER_WEIGHT}D * buyers / (all_buyers + {PRIOR_BUYERS})"
    weighted = candidates.selectExpr(
        "*", "product_id AS other", f"{weight_sql} AS weight"
    )
    return _pack_candidate_lists(weighted, "seller_id")


def _popular_candidates(
    purchases: DataFrame, catalogue: DataFrame, size: int
) -> DataFrame:
    """Build lists that cover the ``size`` most popular products each customer has not bought.

    These products rank either at the very top or directly after a product the customer bought.
    """
    sentinels = purchases.where("product_id = favourite").withColumn(
        "position", F.lit(-1)
    )
    start_positions = sentinels.unionByName(
        purchases.where(f"position < products + {size}")
    )
    next_ranked = catalogue.selectExpr(
        f"explode(sequence(position - {size}, position - 1)) AS position",
        "product_id AS other",
        "buyers",
        "0D AS weight",
    )
    return lookup_join(
        start_positions,
        _pack_candidate_lists(next_ranked, "position"),
        "position",
        "inner",
    )


def _explode_candidates(candidate_lists: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition and explode the lists, co-locating all rows of a customer-candidate pair.

    To limit skew, a reseller's candidates are split into tiles by product ID. Each ``tile``
    receives its subset of every list.
    """
    array_cols = ("other", "buyers", "weight")
    num_tiles = f"ceil(products / {PURCHASES_PER_TILE})"
    tile_ids = f"array_distinct(transform(other, one -> one % {num_tiles}))"
    tiled = candidate_lists.selectExpr(
        "*", f"explode(if({num_tiles} = 1, array(0L), {tile_ids})) AS tile"
    )
    in_tile = f"(_, at) -> other[at] % {num_tiles} = tile"
    tile_arrays = (
        f"if({num_tiles} = 1, {name}, filter({name}, {in_tile})) AS {name}"
        for name in array_cols
    )
    partitioned = tiled.selectExpr(
        CUSTOMER_UNIQUE_ID, "tile", "products", *tile_arrays
    ).repartition(num_partitions, CUSTOMER_UNIQUE_ID, "tile")
    explode_sql = f"inline_outer(arrays_zip({', '.join(array_cols)}))"
    return partitioned.selectExpr(CUSTOMER_UNIQUE_ID, "tile", "products", explode_sql)


def recommend(
    history: DataFrame, size: int = 10, shelf_depth: int = CANDIDATE_LIST_SIZE
) -> DataFrame:
    """Rank the top ``size`` products in ``history`` that each customer has not bought.

    Purchases without a timestamp are ordered by product ID.
    """
    time_sql = PURCHASED_AT if PURCHASED_AT in history.columns else "0"
    measures = {"seller_id": "max(seller_id)", "bought_at": f"min({time_sql})"}
    natural_key = F.col("product_id").alias("name")
    deduplicated = write_through(
        summarise(history, [CUSTOMER_UNIQUE_ID, natural_key], **measures)
    )
    buyer_counts = summarise(
        deduplicated, ["name"], buyers="count(*)", seller_id="max(seller_id)"
    )
    # From here on, ``product_id`` is an integer surrogate key that sorts like the original ``name``.
    indexed = with_global_index(checkpoint(buyer_counts), "name").withColumnRenamed(
        "position", "product_id"
    )
    catalogue = write_through(
        with_global_index(indexed, F.desc("buyers"), "product_id")
    )

    product_lookup = catalogue.select("name", "product_id", "position")
    ranked = lookup_join(deduplicated, product_lookup, "name", match_nulls=True).drop(
        "name"
    )
    customer_stats = summarise(
        ranked,
        [CUSTOMER_UNIQUE_ID],
        products="count(*)",
        favourite="min_by(product_id, position)",
    )
    purchases = write_through(lookup_join(ranked, customer_stats, CUSTOMER_UNIQUE_ID))
    num_purchases, max_products = summarise(
        purchases, total="count(*)", most="coalesce(max(products), 0)"
    ).first()

    co_purchases = _co_purchase_candidates(
        purchases.drop("seller_id"), catalogue, shelf_depth
    )
    # Add purchased products as candidates with zero buyers, which flags them for exclusion below.
    purchased_exprs = (
        "array(product_id) AS other",
        "array(0L) AS buyers",
        "array(0D) AS weight",
    )
    candidate_lists = union_by_name(
        [
            lookup_join(purchases, co_purchases, "product_id", "inner"),
            lookup_join(
                purchases,
                _seller_candidates(catalogue, shelf_depth),
                "seller_id",
                "inner",
            ),
            _popular_candidates(
                purchases,
                catalogue.where(f"position < {max_products + 2 * size}"),
                size,
            ),
            purchases.selectExpr("*", *purchased_exprs),
        ]
    )
    shuffle_partitions = int(
        history.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    scored = summarise(
        _explode_candidates(
            candidate_lists,
            max(shuffle_partitions, num_purchases // PURCHASES_PER_TASK),
        ),
        [CUSTOMER_UNIQUE_ID, "tile", "other"],
        score=f"sum(weight / products) + min(buyers) / {max(num_purchases, 1)}",
        is_new="min(buyers) > 0",
    )
    order_by = "score DESC, other"
    top_per_tile = get_top_n_per_key(
        scored.where("is_new"), [CUSTOMER_UNIQUE_ID, "tile"], order_by, size
    ).drop("rank")
    top_per_customer = get_top_n_per_key(
        top_per_tile, [CUSTOMER_UNIQUE_ID], order_by, size
    )
    decoded = lookup_join(
        top_per_customer, catalogue.selectExpr("product_id AS other", "name"), "other"
    )
    return decoded.selectExpr(
        CUSTOMER_UNIQUE_ID, "rank AS product_rank", "name AS product_id"
    )


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: str = CUTOFF,
    shelf_depth: int = CANDIDATE_LIST_SIZE,
) -> DataFrame:
    """Write and return ten recommendations for each customer with a purchase before ``cutoff``."""
    items = Lake(spark, data_dir).get(FACT_ORDER_ITEMS)
    output_lake = Lake(spark, out_dir)
    history = items.where(before(PURCHASED_AT, cutoff)).dropna(
        subset=[CUSTOMER_UNIQUE_ID]
    )
    output_lake.replace(RECOMMENDATIONS, recommend(history, shelf_depth=shelf_depth))
    return output_lake.read(RECOMMENDATIONS)
