"""Exact grid-based DBSCAN clustering of geographic positions, following Gan and Tao (2015).

Cells are small enough that all points in a cell are neighbours. Every point in a dense cell is therefore a core
point without any distance checks, and only the few points in sparse cells are joined to their neighbours.
Clusters are the connected components of a graph of cells rather than of points.

Points are deduplicated into locations: distinct positions with a point count (``weight``) and a grid cell (``home``).
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geodispatch.functions import geo
from geodispatch.operators.components import connected_components
from geodispatch.operators.grid import Grid
from geodispatch.operators.lookup import lookup_join
from geodispatch.operators.regions import EDGE_ENDPOINT_COLUMNS
from geodispatch.session import run_concurrently
from geodispatch.workspace import materialize

_POSITION_COLUMNS = ["lat", "lon"]


def density_clusters(
    points: DataFrame, id_col: str, radius_m: float, min_points: int
) -> DataFrame:
    """Add ``is_core`` and ``cluster`` columns to points that have a unique id and a valid ``lat, lon``.

    A core point has at least ``min_points`` points, including itself, within ``radius_m``. The cluster id is its
    smallest core point id. A non-core point gets the smallest cluster id among its core neighbours, or null.
    """
    grid = Grid(radius_m / math.sqrt(2) * 0.99)
    points = materialize(points)
    points_with_cell = points.selectExpr("*", f"{grid.cell()} AS home")
    locations = points_with_cell.groupBy("home", *_POSITION_COLUMNS).agg(
        F.expr("count(*) AS weight"), F.expr(f"min({id_col}) AS least_id")
    )
    cells = points_with_cell.groupBy("home").agg(
        F.expr(f"count(*) >= {min_points} AS crowded")
    )
    locations = materialize(
        lookup_join(locations, cells, ["home"], "inner").selectExpr(
            "*", f"{geo.ecef_point()} AS point"
        )
    )
    dense_locations = locations.where("crowded")

    (cores, neighbour_cells), dense_links = run_concurrently(
        points.sparkSession,
        lambda: _find_cores_and_neighbour_cells(locations, radius_m, min_points),
        lambda: _find_linked_cells(dense_locations, grid, radius_m),
    )
    neighbour_cells = neighbour_cells.union(
        dense_locations.selectExpr(*_POSITION_COLUMNS, "true", "home", "home")
    )
    links = dense_links.union(neighbour_cells.where("is_core").select("home", "cell"))
    labels = (
        neighbour_cells.join(_assign_cell_clusters(links, cores, grid), "cell")
        .groupBy(*_POSITION_COLUMNS, "is_core")
        .agg(F.expr("min(cluster) AS cluster"))
    )
    return lookup_join(points, labels, _POSITION_COLUMNS).fillna(False, ["is_core"])


def _find_cores_and_neighbour_cells(
    locations: DataFrame, radius_m: float, min_points: int
) -> tuple[DataFrame, DataFrame]:
    """Return all core locations, and each sparse-cell location paired with every ``cell`` where it has a core neighbour."""
    # A location's neighbours span four cells of this grid, compared with about fifteen cells of the clustering grid.
    coarse_grid = Grid(2 * radius_m)

    def join_neighbours(probes: DataFrame, candidates: DataFrame) -> DataFrame:
        neighbour_cols = (
            "home AS other_home",
            "point AS other",
            "weight AS other_weight",
        )
        candidates = candidates.selectExpr(
            f"{coarse_grid.cell()} AS cell", *neighbour_cols
        )
        return (
            coarse_grid.cover(probes, radius_m)
            .join(candidates, "cell")
            .where(geo.is_within_radius("point", "other", radius_m))
        )

    grouped_neighbours = join_neighbours(
        locations.where("NOT crowded"), locations
    ).groupBy(*locations.drop("point").columns)
    sparse_locations = materialize(
        grouped_neighbours.agg(F.expr(f"sum(other_weight) >= {min_points} AS is_core"))
    )
    sparse_locations = sparse_locations.selectExpr("*", f"{geo.ecef_point()} AS point")
    cores = locations.where("crowded").unionByName(
        sparse_locations.where("is_core").drop("is_core")
    )
    neighbour_cells = join_neighbours(sparse_locations, cores).selectExpr(
        *_POSITION_COLUMNS, "is_core", "home", "other_home AS cell"
    )
    return cores, materialize(neighbour_cells.distinct())


def _find_linked_cells(locations: DataFrame, grid: Grid, radius_m: float) -> DataFrame:
    """Return the ``src, dst`` cell pairs that contain two ``locations`` within ``radius_m`` of each other.

    Only locations within the radius of the other cell's bounding box are candidates. The closest candidates on each
    side nearly always match. Only when they do not are the rest compared, each stopping at its first match.
    """
    bound_exprs = (
        F.expr(f"{agg}(point.{axis}) AS {agg}_{axis}")
        for axis in "xyz"
        for agg in ("min", "max")
    )
    bounding_boxes = locations.groupBy(F.expr("home AS cell")).agg(*bound_exprs)
    squared_box_distance = " + ".join(
        f"pow(greatest(min_{a} - point.{a}, point.{a} - max_{a}, 0), 2)" for a in "xyz"
    )
    pair_cols = (
        "least(home, cell) AS src",
        "greatest(home, cell) AS dst",
        "home < cell AS in_src",
    )
    candidates = materialize(
        grid.cover(locations, radius_m)
        .where("cell != home")
        .join(bounding_boxes, "cell")
        .selectExpr(*pair_cols, "point", f"{squared_box_distance} AS gap")
        .where(f"gap <= {geo.arc_to_squared_chord(radius_m)}")
    )
    closest_candidates = candidates.groupBy("src", "dst").agg(
        F.expr("min(struct(gap, point)) FILTER (WHERE in_src) AS a"),
        F.expr("min(struct(gap, point)) FILTER (WHERE NOT in_src) AS b"),
    )
    pairs = materialize(
        closest_candidates.selectExpr(
            "src",
            "dst",
            f"{geo.is_within_radius('a.point', 'b.point', radius_m)} AS linked",
        )
    )
    src_candidates = candidates.where("in_src").join(
        pairs.where("NOT linked"), ["src", "dst"]
    )
    dst_candidates = candidates.where("NOT in_src").selectExpr(
        "src AS their_src", "dst AS their_dst", "point AS other"
    )
    join_condition = f"src = their_src AND dst = their_dst AND {geo.is_within_radius('point', 'other', radius_m)}"
    fallback_matches = src_candidates.join(
        dst_candidates, F.expr(join_condition), "left_semi"
    )
    return (
        pairs.where("linked")
        .select("src", "dst")
        .union(fallback_matches.select("src", "dst"))
    )


def _assign_cell_clusters(links: DataFrame, cores: DataFrame, grid: Grid) -> DataFrame:
    """Return ``cell, cluster`` for each cell with a core location. ``links`` connects those cells and must include self-loops."""
    edges = (
        links.distinct()
        .selectExpr("src", *grid.centre("src"), "dst", *grid.centre("dst"))
        .toDF(*EDGE_ENDPOINT_COLUMNS)
    )
    components = connected_components(materialize(edges)).toDF("home", "component")
    cluster_ids = (
        cores.join(components, "home")
        .groupBy("component")
        .agg(F.expr("min(least_id) AS cluster"))
    )
    return materialize(
        lookup_join(components, cluster_ids, ["component"], "inner").selectExpr(
            "home AS cell", "cluster"
        )
    )
