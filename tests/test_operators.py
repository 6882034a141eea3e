"""Test the generic operators against brute-force implementations on small random inputs."""

from __future__ import annotations

import csv
import io
import itertools
import math
import os
import random
import statistics
from collections import Counter, defaultdict

import pytest

from martwright.functions.geo import EARTH_RADIUS_KM
from martwright.operators import baskets
from martwright.operators.components import component_roots
from martwright.operators.joins import fits_broadcast, lookup_join, semi_join, anti_join
from martwright.operators.proximity import aggregate_within_radius
from martwright.operators.ranks import compute_medians, with_quantile_scores
from martwright.operators.spelling import with_best_fuzzy_match
from tests.comparing import assert_same_rows, rows_of
from tests.samples import to_csv_text


@pytest.fixture
def pick() -> random.Random:
    return random.Random(7)


def test_null_join_keys_match_only_in_null_safe_joins(spark):
    df = spark.createDataFrame([("a",), ("",), (None,)], "key string")
    lookup_df = spark.createDataFrame([("a", 1), (None, 2)], "key string, value int")
    assert_same_rows(
        lookup_join(df, lookup_df, "key"), [("a", 1), ("", None), (None, None)]
    )
    assert_same_rows(semi_join(df, lookup_df.select("key")), [("a",), (None,)])
    assert_same_rows(anti_join(df, lookup_df.select("key")), [("",)])


def test_fits_broadcast_uses_byte_size_not_row_count(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1KB"})
    assert fits_broadcast(spark.range(20)) and fits_broadcast(spark.range(0))
    assert not fits_broadcast(spark.range(100))
    assert not fits_broadcast(spark.range(1).selectExpr("repeat('x', 2000) AS key"))


def test_medians_are_exact(spark, pick):
    choices = [-1e9, -2.0, 0.0, 10.0, 10.001, 10.002, 11.0, 1e300]
    groups = {
        key: pick.choices(choices, k=size)
        for size, key in enumerate([*"abcdefg", None], 1)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    actual_df = compute_medians(
        spark.createDataFrame(rows, "key string, value double"), ["key"], "value"
    )
    assert_same_rows(
        actual_df, [(k, len(v), statistics.median(v)) for k, v in groups.items()]
    )


def test_tied_values_get_equal_quantile_scores(spark, pick):
    values = [1] * 45 + [pick.randrange(-500, 500) for _ in range(55)]
    df = spark.createDataFrame([(value,) for value in values], "value int")
    expected = [
        (v, 1 + 5 * sum(other < v for other in values) // len(values)) for v in values
    ]
    assert_same_rows(with_quantile_scores(df, {"score": "value"}, 5), expected)


def test_connected_components_handle_long_chains_and_hubs(spark, pick):
    chain = pick.sample(range(100), 100)
    spokes = range(100, 150)
    edges = [
        *itertools.pairwise(chain),
        *((150, spoke) for spoke in spokes),
        (7, None),
        (200, 200),
    ]
    roots_df = component_roots(spark.createDataFrame(edges * 2, "a int, b int"))
    assert_same_rows(roots_df, [(n, n // 100 * 100) for n in range(151) if n % 100])


def great_circle_distance_km(
    start: tuple[float, float], end: tuple[float, float]
) -> float:
    def to_unit_vector(lat: float, lng: float) -> tuple[float, float, float]:
        lat, lng = math.radians(lat), math.radians(lng)
        return (
            math.cos(lat) * math.cos(lng),
            math.cos(lat) * math.sin(lng),
            math.sin(lat),
        )

    return (
        2
        * EARTH_RADIUS_KM
        * math.asin(math.dist(to_unit_vector(*start), to_unit_vector(*end)) / 2)
    )


@pytest.mark.parametrize("crowded", [2, 1000])
def test_radius_search_is_exact_at_poles_date_line_and_in_dense_areas(
    spark, pick, crowded
):
    def sample_position() -> tuple[float, float]:
        pole = 90 - pick.random(), pick.uniform(-180, 180)
        date_line = pick.random(), pick.choice([-1, 1]) * (180 - pick.random() / 2)
        return pick.choice(
            [pole, date_line, (pick.gauss(-23, 0.2), pick.gauss(-46, 0.2))]
        )

    targets = [(sample_position(), pick.randint(1, 3)) for _ in range(300)]
    origins = [*(sample_position() for _ in range(40)), targets[0][0], (45.0, 45.0)]
    expected = []
    for origin_id, origin in enumerate(origins):
        in_radius = [
            (km, weight)
            for target, weight in targets
            if (km := great_circle_distance_km(origin, target)) <= 50
        ]
        expected.append(
            (
                origin_id,
                sum(w for _, w in in_radius),
                min(in_radius)[0] if in_radius else None,
            )
        )

    position_ddl = "position struct<lat: double, lng: double>"
    actual_df = aggregate_within_radius(
        spark.createDataFrame(list(enumerate(origins)), f"number int, {position_ddl}"),
        spark.createDataFrame(targets, f"{position_ddl}, weight int"),
        50,
        crowded,
    )
    assert_same_rows(actual_df.drop("position"), expected)


def within_one_edit(a: str, b: str) -> bool:
    prefix_length = len(os.path.commonprefix([a, b]))
    a, b = a[prefix_length:], b[prefix_length:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:]


def test_fuzzy_match_allows_one_edit_at_any_length_but_no_transposition(spark, pick):
    texts = [
        "".join(word) for n in range(5) for word in itertools.product("a$😠", repeat=n)
    ]
    spellings = [(pick.choice("xy"), text) for text in texts]
    long_text = "".join(pick.choices("abc", k=15_000))
    spellings += [
        ("x", f"{long_text}{middle}{long_text}")
        for middle in ("", "x", "xy", "yx", "zzzz")
    ]
    ranks = pick.sample(range(1000), len(spellings))
    rows = [(rank, *spelling) for rank, spelling in zip(ranks, spellings)]
    expected = [
        (
            *row,
            min(
                r
                for r, scope, t in rows
                if scope == row[1] and within_one_edit(t, row[2])
            ),
        )
        for row in rows
    ]
    df = spark.createDataFrame(rows, "rank int, scope string, text string")
    assert_same_rows(with_best_fuzzy_match(df, ["scope"], "text", "rank"), expected)


@pytest.fixture
def contents(pick, monkeypatch) -> list[list[int]]:
    """Return baskets of varying sizes, lowering the tile size so larger ones span several tiles."""
    monkeypatch.setattr(baskets, "ITEMS_PER_TILE", 7)
    return [
        sorted(pick.sample(range(60), size)) for size in [40, 25, 25, *[1, 2, 3] * 12]
    ]


def make_memberships_df(spark, basket_items):
    rows = [
        (basket_id, item)
        for basket_id, items in enumerate(basket_items)
        for item in items * 2
    ]
    return baskets.build_memberships(
        spark.createDataFrame(rows, "cart int, good int"), "cart", "good"
    )


def test_frequent_pairs_match_brute_force_counts(spark, contents):
    counts = Counter(
        pair for items in contents for pair in itertools.combinations(items, 2)
    )
    expected = [(*pair, count) for pair, count in counts.items() if count > 1]
    assert_same_rows(
        baskets.frequent_pairs(make_memberships_df(spark, contents)), expected
    )


@pytest.mark.parametrize("large_basket", [1, 3, baskets.LARGE_BASKET])
def test_centrality_matches_weighted_pagerank(
    spark, contents, monkeypatch, large_basket
):
    monkeypatch.setattr(baskets, "LARGE_BASKET", large_basket)
    weights = defaultdict(Counter)
    for items in contents:
        for item, other in itertools.permutations(items, 2):
            weights[item][other] += 1
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(5):
        contributions = {
            item: score / weights[item].total() for item, score in scores.items()
        }
        scores = {
            item: 0.15 / len(weights)
            + 0.85
            * sum(contributions[neighbor] * w for neighbor, w in neighbors.items())
            for item, neighbors in weights.items()
        }
    actual_df = baskets.centrality(make_memberships_df(spark, contents), 5, 0.85)
    assert_same_rows(
        actual_df, [(item, len(weights[item]), score) for item, score in scores.items()]
    )


@pytest.fixture
def records(pick) -> list[list[str]]:
    """Return a CSV header and records with varying field counts, some with multiline values."""
    values = ["plain", "a,b", 'say "x"', "two\nlines", '"\n,\n' * 6, "back\\"]
    return [
        ["a", "b"],
        *(pick.choices(values, k=pick.choice([1, 2, 2, 3])) for _ in range(60)),
    ]


def make_lines_df(spark, records):
    lines = enumerate(f"\n{to_csv_text(records)}\n".split("\n"), 1)
    rows = [("only", *line) for line in lines]
    return spark.createDataFrame(rows, "file string, line_no int, line_text string")
