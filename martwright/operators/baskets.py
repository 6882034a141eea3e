"""Exact item co-occurrence in baskets, avoiding a quadratic self-join on a very large basket.

The operators take the output of :func:`build_memberships`. An item's largest basket is its
*anchor*. Items generate no pairs within their anchor; its contribution is looked up afterwards.
This is prefix filtering (Chaudhuri, Ganti and Kaushik, 2006), and it ensures that the largest
basket overall generates no pairs. PageRank does not require pair generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.aggregates import summarise
from martwright.operators.joins import lookup_join, union_by_name, semi_join, anti_join
from martwright.session import checkpoint, run_concurrently, write_through

ITEMS_PER_TILE = 500
LARGE_BASKET = 64
ITERATIONS_PER_CHECKPOINT = 4


def build_memberships(rows: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Materialise the distinct (``basket``, ``item``) pairs, each with a unique ``number``.

    The numbers serve as integer surrogate keys, which are cheaper to shuffle than the original IDs.
    """
    members = rows.selectExpr(
        f"{basket_col} AS basket", f"{item_col} AS item"
    ).distinct()
    return write_through(members.withColumn("number", F.monotonically_increasing_id()))


def with_anchor_baskets(members: DataFrame) -> DataFrame:
    """Drop single-item baskets and add basket and item statistics to the remaining members.

    ``basket`` becomes an integer key and ``size`` is its item count. Each item gets an integer
    ``node`` ID, an ``anchor`` (a struct of size and basket), a count of its ``baskets``, and a
    ``strength``, which is its total co-occurrence count (weighted degree).
    """
    sizes = summarise(members, ["basket"], size="count(*)", name="min(number)").where(
        "size > 1"
    )
    with_sizes = lookup_join(members, sizes, "basket", "inner")
    with_sizes = checkpoint(
        with_sizes.selectExpr("name AS basket", "size", "item", "number")
    )
    item_stats = summarise(
        with_sizes,
        ["item"],
        node="min(number)",
        anchor="max(struct(size, basket))",
        baskets="count(*)",
        strength="sum(size - 1)",
    )
    return write_through(
        lookup_join(with_sizes.drop("number"), item_stats, "item", "inner")
    )


def _join_basket_members(
    members: DataFrame, others: DataFrame, *columns: str
) -> DataFrame:
    """Join ``members`` to ``others`` on basket, adding their ``columns`` as the struct ``other``.

    The join is salted: ``others`` in a large basket are hashed into tiles across tasks. Only
    ``members`` are replicated to each tile, so a basket with none has a cost linear in its size.
    """
    num_tiles = f"CAST(ceil(size / {ITEMS_PER_TILE}) AS int)"
    left = members.selectExpr("*", f"explode(sequence(0, {num_tiles} - 1)) AS tile")
    right = others.selectExpr(
        "basket",
        f"pmod(hash(node), {num_tiles}) AS tile",
        f"struct({', '.join(columns)}) AS other",
    )
    # Tiles are small but expensive to process, so fix the partition count to prevent coalescing.
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return left.repartition(num_partitions, "basket", "tile").join(
        right, ["basket", "tile"]
    )


def frequent_pairs(members: DataFrame) -> DataFrame:
    """Return pairs ``first`` < ``second`` whose co-occurrence count (``together``) is at least 2.

    Of the baskets that two items share, only the largest can be an anchor, and then it is the
    smaller of their two anchors. Every frequent pair therefore co-occurs in a non-anchor basket.
    """
    members = with_anchor_baskets(members)
    non_anchor = members.where("basket <> anchor.basket")
    pairs = _join_basket_members(non_anchor, non_anchor, "item", "anchor").where(
        "item < other.item"
    )
    pair_counts = summarise(
        pairs.selectExpr(
            "item AS first",
            "other.item AS second",
            "least(anchor, other.anchor).basket AS basket",
            "if(anchor <= other.anchor, other.item, item) AS item",
        ),
        ["first", "second", "basket", "item"],
        meetings="count(*)",
    )
    in_anchor = members.selectExpr("basket", "item", "1 AS in_anchor")
    return (
        lookup_join(pair_counts, in_anchor, ["basket", "item"])
        .selectExpr("first", "second", "meetings + coalesce(in_anchor, 0) AS together")
        .where("together >= 2")
    )


def _pairs_outside_anchor(subset: DataFrame, members: DataFrame) -> DataFrame:
    """Return (``centre``, ``node``) pairs that co-occur in ``subset`` but not the centre's anchor."""
    pairs = _join_basket_members(
        subset.where("basket <> anchor.basket"), subset, "node"
    ).selectExpr("node AS centre", "anchor.basket AS basket", "other.node AS node")
    return anti_join(pairs.distinct(), members.select("basket", "node")).drop("basket")


def _group_equivalent_items(members: DataFrame) -> DataFrame:
    """Group items that belong to exactly the same baskets.

    Each ``node`` gets its group's representative (``kind``) and size (``alike``).
    """
    # Two independent hash sums fingerprint a set of baskets without collecting it.
    hashes = ", ".join(
        f"sum(CAST(xxhash64({n}, basket) AS decimal(38))) AS sum_{n}" for n in "12"
    )
    fingerprints = summarise(members, ["node"], roster=f"struct({hashes})")
    groups = summarise(fingerprints, ["roster"], kind="min(node)", alike="count(*)")
    return write_through(
        lookup_join(fingerprints, groups, "roster", "inner").drop("roster")
    )


def neighbour_counts(members: DataFrame) -> DataFrame:
    """Count the distinct items that share a basket with each ``node``.

    Expects the output of :func:`with_anchor_baskets`. Items in the same large baskets have the
    same neighbours there, so only one representative per group is paired. Small baskets then add
    the neighbours whose group was not already counted in a large basket.
    """
    large, small = (members.where(f"size {op} {LARGE_BASKET}") for op in (">", "<="))
    groups = _group_equivalent_items(large)
    representatives = semi_join(large, groups.where("node = kind").select("node"))
    group_pairs = write_through(_pairs_outside_anchor(representatives, representatives))
    group_counts = summarise(
        lookup_join(group_pairs, groups, "node"), ["centre"], found="sum(alike)"
    )
    in_large = lookup_join(
        groups, group_counts.withColumnRenamed("centre", "kind"), "kind", "inner"
    )

    pairs = _pairs_outside_anchor(small, members)
    for endpoint in ("centre", "node"):
        pairs = lookup_join(
            pairs,
            groups.selectExpr(f"node AS {endpoint}", f"kind AS {endpoint}_kind"),
            endpoint,
        )
    in_small = anti_join(pairs, group_pairs.toDF("centre_kind", "node_kind"))

    in_anchor = members.where("basket = anchor.basket").selectExpr(
        "node", "size - 1 AS found"
    )
    counts = union_by_name(
        [in_anchor, in_large, in_small.selectExpr("centre AS node", "1 AS found")]
    )
    return summarise(counts, ["node"], neighbours="sum(found)")


def page_rank(members: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute each ``node``'s PageRank, weighting edges by the number of shared baskets.

    Expects the output of :func:`with_anchor_baskets`. Scores propagate from items to baskets and
    back, which is linear in the number of members. This creates a self-loop through each of an
    item's baskets, so a per-item ``channel`` with a negative factor cancels those contributions.
    """
    items = members.where("basket = anchor.basket")
    basket_edges = members.selectExpr(
        "node", "strength", "basket AS channel", "1 AS factor"
    )
    corrections = items.selectExpr(
        "node", "strength", "-1 - node AS channel", "-baskets AS factor"
    )
    edges = write_through(basket_edges.unionByName(corrections))
    uniform_score = 1 / max(items.count(), 1)
    scores = items.select("node", "strength", F.lit(uniform_score).alias("score"))
    for iteration in range(1, iterations + 1):
        shares = scores.selectExpr("node", "score / strength AS share")
        contributions = lookup_join(edges, shares, "node", "inner")
        channel_totals = summarise(contributions, ["channel"], pool="sum(share)")
        scores = summarise(
            lookup_join(edges, channel_totals, "channel", "inner"),
            ["node", "strength"],
            score=f"{(1 - damping) * uniform_score!r}D + {damping!r}D * sum(factor * pool)",
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = checkpoint(scores)
    return scores.select("node", "score")


def centrality(members: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return the degree (``neighbours``) and PageRank ``score`` of each co-occurring ``item``."""
    members = with_anchor_baskets(members)
    counts, scores = run_concurrently(
        members.sparkSession,
        lambda: write_through(neighbour_counts(members)),
        lambda: page_rank(members, iterations, damping),
    )
    items = members.where("basket = anchor.basket")
    return (
        items.join(counts, "node")
        .join(scores, "node")
        .select("item", "neighbours", "score")
    )
