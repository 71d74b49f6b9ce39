"""Orbit families: clusters of bodies transitively linked by nearly identical orbits.

This is exact single-linkage clustering on a grid, after Gan and Tao, "DBSCAN revisited" (2015).
Cells are small enough that all bodies in a cell are linked, so the graph's nodes are cells rather
than bodies, and identical orbits collapse into one node. Two cells are linked if any pair of their
bodies is, and each cell has at most 124 neighbours within the link distance.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    radians,
    sin,
    struct,
    xxhash64,
)

from orbitsift.operators.catalog import drop_incomplete
from orbitsift.operators.components import connected_components, relabel
from orbitsift.operators.joins import lookup
from orbitsift.operators.ordering import get_top_k_per_group
from orbitsift.operators.parsing import with_column_no_inline
from orbitsift.session import materialize

LINK_DISTANCE = 0.000325

# Cells with fewer points than this are compared point by point; denser cells are subdivided.
DENSE_CELL_THRESHOLD = 16

_AXES = ("x", "y", "z")
_NEIGHBOUR_CELL_RADIUS = 2  # maximum number of cells a link can span along an axis
_TILE_SIZE = 8  # cells per side of a tile, the unit of neighbour search
_REGION_SIZE = 64  # cells per side of a region, whose edges are merged by a single task

# A candidate edge: two nodes, the cells or subcells compared, and whether the link is confirmed.
_PAIR_COLUMNS = ("src", "dst", "region", "src_cell", "dst_cell", "sure")


def find_orbit_families(
    catalog: DataFrame,
    distance: float = LINK_DISTANCE,
    crowd: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Assign a family to each body within ``distance`` of another in (a, e, sin i) space.

    ``family_id`` is the lowest id in the family. ``crowd`` is the dense cell threshold and only
    affects performance.
    """
    if distance <= 0 or crowd < 2:
        raise ValueError(
            "The distance must be positive, and a crowd is at least two points."
        )
    cell_size = distance / math.sqrt(len(_AXES)) * (1 - 1e-6)
    coordinates = (col("a"), col("e"), sin(radians("i")))
    points = (
        drop_incomplete(catalog, ["a", "e", "i"])
        .select("id", *[value.alias(axis) for axis, value in zip(_AXES, coordinates)])
        .withColumn("cell", _cell(cell_size))
    )
    # Node ids depend on partitioning, so materialize them before use.
    cells = materialize(_aggregate_cells(points, crowd), "cells")
    pairs = materialize(
        _compare_neighbour_cells(cells, cell_size, distance), "cell-pairs"
    )
    edges = _get_confirmed_edges(pairs)
    uncertain_pairs = pairs.filter("NOT sure")
    components = connected_components(edges.repartition("region"))
    if not uncertain_pairs.isEmpty():
        # In a dense cluster, nearly all uncertain pairs are already in the same component.
        component_pairs = relabel(
            relabel(uncertain_pairs, "src", components), "dst", components
        )
        resolved_edges = _resolve_uncertain_pairs(
            component_pairs.filter("src != dst"), points, cell_size, distance
        )
        components = connected_components(
            edges.unionByName(resolved_edges).repartition("region")
        )

    family_cells = (
        cells.join(components, "node", "left")
        .filter(col("component").isNotNull() | col("shared"))
        .select("cell", coalesce("component", "node").alias("component"))
    )
    labelled = lookup(points, family_cells, "cell", spread_by="id", how="inner")
    members = materialize(labelled.select("id", "component"), "members")
    families = members.groupBy("component").agg(
        F.min("id").alias("family_id"), count("*").alias("family_size")
    )
    return lookup(members, families, "component", spread_by="id").drop("component")


def _axis_struct_sql(template: str) -> str:
    """Build SQL for a struct with one field per axis, substituting the axis name for ``{0}``."""
    fields = ", ".join(f"{template.format(axis)} AS {axis}" for axis in _AXES)
    return f"struct({fields})"


def _within_distance_sql(delta_template: str, distance: float) -> str:
    """Build a SQL predicate for a Euclidean distance of at most ``distance``.

    ``delta_template`` is the per-axis difference, with ``{0}`` as the axis placeholder.
    """
    sum_of_squares = " + ".join(
        f"({delta_template}) * ({delta_template})".format(axis) for axis in _AXES
    )
    return f"sqrt({sum_of_squares}) <= {distance!r}D"


def _cell(cell_size: float) -> Column:
    """Compute a point's grid cell indices, as doubles so that extreme orbits cannot overflow."""
    scaled = f"({{0}} / {cell_size!r}D)"
    # Equivalent to floor(scaled), but avoids the cast to bigint and never returns negative zero.
    return expr(
        _axis_struct_sql(f"rint({scaled}) + if(rint({scaled}) > {scaled}, -1D, 0D)")
    )


def _aggregate_cells(points: DataFrame, crowd: int) -> DataFrame:
    """Build one ``node`` per cell, collecting up to ``crowd`` of its points in ``known``."""
    cell_columns = [f"cell_{axis}" for axis in _AXES]
    flattened = points.select(*_AXES, "cell.*").toDF(*_AXES, *cell_columns)
    return (
        get_top_k_per_group(flattened, cell_columns, [xxhash64(*_AXES)], crowd, "place")
        .withColumn(
            "known",
            collect_list(struct(*_AXES)).over(Window.partitionBy(*cell_columns)),
        )
        .filter(col("place") == 1)
        .selectExpr(
            "monotonically_increasing_id() AS node",
            f"{_axis_struct_sql('cell_{0}')} AS cell",
            "known",
            f"size(known) = {crowd} AS crowded",
            "size(known) > 1 AS shared",
        )
    )


def _compare_neighbour_cells(
    cells: DataFrame, cell_size: float, distance: float
) -> DataFrame:
    """Compare the sampled points of neighbouring cells, joining on the lower cell's tile.

    A tile spans a fixed number of cells regardless of body count, which avoids join key skew.
    """
    src, dst = (
        cells.drop("shared").toDF(
            endpoint, f"{endpoint}_cell", f"{endpoint}_known", f"{endpoint}_crowded"
        )
        for endpoint in ("src", "dst")
    )
    tile_columns = [f"tile_{axis}" for axis in _AXES]
    for axis, tile in zip(_AXES, tile_columns):
        # Since src_cell < dst_cell, src never has the higher index on the first axis.
        max_offset = 0 if axis == _AXES[0] else _NEIGHBOUR_CELL_RADIUS
        first_tile, last_tile = (
            f"floor((dst_cell.{axis} + {offset}) / {_TILE_SIZE})"
            for offset in (-_NEIGHBOUR_CELL_RADIUS, max_offset)
        )
        src = src.withColumn(tile, expr(f"floor(src_cell.{axis} / {_TILE_SIZE})"))
        dst = dst.withColumn(
            tile, expr(f"explode(sequence({first_tile}, {last_tile}))")
        )

    region = xxhash64(expr(_axis_struct_sql(f"floor(src_cell.{{0}} / {_REGION_SIZE})")))
    cell_gap_template = "greatest(abs(src_cell.{0} - dst_cell.{0}) - 1, 0D)"
    is_candidate = f"src_cell < dst_cell AND {_within_distance_sql(cell_gap_template, distance / cell_size)}"
    is_confirmed = f"exists(src_known, p -> exists(dst_known, q -> {_within_distance_sql('p.{0} - q.{0}', distance)}))"
    tile = xxhash64(*tile_columns)
    pairs = (
        src.withColumn("tile", tile)
        .join(dst.withColumn("tile", tile), "tile")
        .filter(is_candidate)
    )
    compared = with_column_no_inline(pairs, "sure", expr(is_confirmed)).withColumn(
        "region", region
    )
    return compared.filter("sure OR src_crowded OR dst_crowded").select(*_PAIR_COLUMNS)


def _get_confirmed_edges(pairs: DataFrame) -> DataFrame:
    return pairs.filter("sure").select("region", "src", "dst")


def _resolve_uncertain_pairs(
    pairs: DataFrame, points: DataFrame, cell_size: float, distance: float
) -> DataFrame:
    """Resolve uncertain pairs by subdividing their cells, and return the confirmed edges.

    Each iteration halves both cells along every axis. A subcell pair is pruned if its bounding
    boxes are more than ``distance`` apart, and confirms the edge if its representative points are
    within ``distance``. Only points near the narrowest gap are refined, down to single points.
    """
    bbox_gap_template = (
        "greatest(src_low.{0} - dst_high.{0}, dst_low.{0} - src_high.{0}, 0D)"
    )
    is_candidate = _within_distance_sql(bbox_gap_template, distance)
    is_confirmed = _within_distance_sql("src_one.{0} - dst_one.{0}", distance)
    confirmed_edges = []
    while True:
        pairs = materialize(pairs, "cell-pairs")
        confirmed_edges.append(_get_confirmed_edges(pairs))
        pairs = pairs.filter("NOT sure").join(
            confirmed_edges[-1], ["src", "dst"], "left_anti"
        )
        if pairs.isEmpty():
            return reduce(DataFrame.unionByName, confirmed_edges)

        candidate_cells = pairs.select(
            explode(array("src_cell", "dst_cell")).alias("cell")
        ).distinct()
        candidate_points = lookup(
            points, candidate_cells, "cell", spread_by="id", how="inner"
        )
        cell_size /= 2
        subdivided = candidate_points.withColumns(
            {"parent": col("cell"), "cell": _cell(cell_size)}
        )
        points = materialize(subdivided, "cell-points")
        subcells = points.groupBy("parent", "cell").agg(
            expr(_axis_struct_sql("min({0})")),
            expr(_axis_struct_sql("max({0})")),
            F.min(struct(*_AXES)),
        )
        for endpoint in ("src", "dst"):
            endpoint_subcells = subcells.toDF(
                "parent",
                f"{endpoint}_cell",
                f"{endpoint}_low",
                f"{endpoint}_high",
                f"{endpoint}_one",
            )
            pairs = pairs.withColumnRenamed(f"{endpoint}_cell", "parent").join(
                endpoint_subcells, "parent"
            )
            pairs = pairs.drop("parent")
        pairs = (
            pairs.filter(is_candidate)
            .withColumn("sure", expr(is_confirmed))
            .select(*_PAIR_COLUMNS)
        )
