"""Exact geospatial radius search that avoids pairwise comparisons in dense areas.

Targets are bucketed into a 3D grid, which is subdivided while any cell is too dense. A cell
entirely inside the radius contributes its total weight and one entirely outside is pruned, so
per-target distances are computed only near the boundary and around the nearest neighbour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.geo import EARTH_RADIUS_KM, distance_km, to_cartesian
from martwright.operators.aggregates import summarise
from martwright.operators.joins import lookup_join, union_by_name
from martwright.session import checkpoint

AXES = ("x", "y", "z")
CUBE_COLUMNS = [f"cube_{axis}" for axis in AXES]

DENSE_CUBE_THRESHOLD = 128
SUBDIVISIONS_PER_EDGE = 4
MIN_CELL_SIZE_KM = 0.001

# Allows for floating-point error, so that borderline cells are never counted or pruned as a whole.
DISTANCE_TOLERANCE_KM = 1e-6


def aggregate_within_radius(
    origins: DataFrame,
    targets: DataFrame,
    radius_km: float,
    density_threshold: int = DENSE_CUBE_THRESHOLD,
) -> DataFrame:
    """Aggregate the ``targets`` within ``radius_km`` (inclusive) of each origin's ``position``.

    Targets need ``position`` and ``weight`` columns. Adds ``reached`` (total weight, or 0 if no
    target is in range) and ``nearest_km`` (minimum distance, or null if no target is in range).
    """
    points = checkpoint(
        _with_cartesian_coordinates(
            summarise(targets, ["position"], weight="sum(weight)")
        )
    )
    cell_size_km = float(radius_km)
    probes = _with_cartesian_coordinates(origins.select("position").distinct())
    for name, index in zip(CUBE_COLUMNS, _get_grid_cell(cell_size_km)):
        probes = probes.withColumn(name, F.explode(F.sequence(index - 1, index + 1)))
    probes = probes.selectExpr("position AS origin", *CUBE_COLUMNS)

    resolved_weights = []
    while cell_size_km > MIN_CELL_SIZE_KM and _has_dense_cell(
        points, cell_size_km, density_threshold
    ):
        cells = checkpoint(_refine_grid_cells(probes, points, cell_size_km, radius_km))
        resolved_weights.append(cells.where("settled").select("origin", "weight"))
        probes = cells.where("NOT settled").select("origin", *CUBE_COLUMNS)
        cell_size_km /= SUBDIVISIONS_PER_EDGE

    candidates = lookup_join(
        probes,
        points.withColumns(dict(zip(CUBE_COLUMNS, _get_grid_cell(cell_size_km)))),
        CUBE_COLUMNS,
        "inner",
    )
    candidates = candidates.select(
        "origin", "weight", distance_km("origin", "position").alias("km")
    )
    totals = summarise(
        union_by_name([candidates.where(F.col("km") <= radius_km), *resolved_weights]),
        [F.col("origin").alias("position")],
        reached="sum(weight)",
        nearest_km="min(km)",
    )
    return lookup_join(origins, totals, "position").fillna({"reached": 0})


def _with_cartesian_coordinates(df: DataFrame) -> DataFrame:
    return df.withColumns(dict(zip(AXES, to_cartesian("position"))))


def _get_grid_cell(cell_size_km: float) -> list[Column]:
    return [F.floor(F.col(axis) / cell_size_km) for axis in AXES]


def _has_dense_cell(
    points: DataFrame, cell_size_km: float, density_threshold: int
) -> bool:
    return (
        not points.groupBy(*_get_grid_cell(cell_size_km))
        .count()
        .where(F.col("count") > density_threshold)
        .isEmpty()
    )


def _refine_grid_cells(
    probes: DataFrame, points: DataFrame, cell_size_km: float, radius_km: float
) -> DataFrame:
    """Subdivide probed cells and prune those out of range; ``settled`` cells need no refinement."""
    subcell_columns = [f"part_{axis}" for axis in AXES]
    indexes = dict(
        zip(
            [*CUBE_COLUMNS, *subcell_columns],
            [
                *_get_grid_cell(cell_size_km),
                *_get_grid_cell(cell_size_km / SUBDIVISIONS_PER_EDGE),
            ],
        )
    )
    squared_diagonal_sql = " + ".join(
        f"pow(max({axis}) - min({axis}), 2)" for axis in AXES
    )
    earth_diameter_km = 2 * EARTH_RADIUS_KM
    subcells = summarise(
        points.withColumns(indexes),
        list(indexes),
        weight="sum(weight)",
        member="min(position)",
        spread=f"{earth_diameter_km} * asin(least(sqrt({squared_diagonal_sql}) / {earth_diameter_km}, 1)) + {DISTANCE_TOLERANCE_KM}",
    )
    candidates = lookup_join(probes, subcells, CUBE_COLUMNS, "inner").withColumn(
        "km", distance_km("origin", "member")
    )
    has_closer_target = "km - spread > min(km) OVER (PARTITION BY origin)"
    return candidates.where(f"km - spread <= {radius_km}").selectExpr(
        "origin",
        "weight",
        *[
            f"{subcell_column} AS {name}"
            for subcell_column, name in zip(subcell_columns, CUBE_COLUMNS)
        ],
        f"km + spread <= {radius_km} AND {has_closer_target} AS settled",
    )
