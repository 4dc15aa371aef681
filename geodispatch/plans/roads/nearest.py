"""Snap points to the road network."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodispatch.functions.scalars import double
from geodispatch.operators.segments import segment_join
from geodispatch.operators.spatial import NearestSite
from geodispatch.plans.hospitals.estimate import load_hospital_sites
from geodispatch.plans.incidents.parsing import load_live_incidents
from geodispatch.plans.roads.network import (
    get_edge_endpoints,
    load_road_edges,
    get_road_nodes,
)
from geodispatch.session import run_concurrently
from geodispatch.sources.tiles import partition_by_tile, near
from geodispatch.workspace import materialize

MAX_SNAP_M = 1000.0
ON_ROAD_M = 50.0
# Treat roads that meet at a junction as equidistant from it, despite floating-point error.
_DISTANCE_TOLERANCE_M = 0.001

_SITE_COLUMNS = ("node_id", "site_lat", "site_lon")
_SNAPPED_COLUMN_RENAMES = {
    "site_lat": "node_lat",
    "site_lon": "node_lon",
    "distance_m": "snap_m",
}


@dataclass(frozen=True)
class RoadNodes:
    """Materialized road graph nodes (``node_id, lat, lon``) with a nearest-neighbor search over them."""

    table: DataFrame
    _nearest: NearestSite

    @classmethod
    def of(cls, edges: DataFrame, max_snap_m: float = MAX_SNAP_M) -> "RoadNodes":
        """Build an instance by materializing the distinct endpoints of ``edges``."""
        table = materialize(get_road_nodes(edges))
        return cls(table, NearestSite.among(table.toDF(*_SITE_COLUMNS), max_snap_m))

    def staged(self) -> "RoadNodes":
        """Return a copy partitioned by tile, for streams that snap a few points per micro-batch."""
        return self._among(
            partition_by_tile(self._nearest.sites, "site_lat", "site_lon")
        )

    def near(self, points: DataFrame) -> "RoadNodes":
        """Prune staged nodes to the candidates that ``points`` can snap to."""
        return self._among(near(self._nearest.sites, points, self._nearest.radii_m[-1]))

    def _among(self, sites: DataFrame) -> "RoadNodes":
        return replace(self, _nearest=replace(self._nearest, sites=sites))

    def snap(self, points: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add each point's nearest node as ``node_id, node_lat, node_lon, snap_m``; null if none is in range."""
        return self._nearest.attach(points, keys).withColumnsRenamed(
            _SNAPPED_COLUMN_RENAMES
        )


def snap_sparse_points(
    points: DataFrame,
    keys: Sequence[str],
    edges: DataFrame,
    max_snap_m: float = MAX_SNAP_M,
) -> DataFrame:
    """Snap like :meth:`RoadNodes.snap`, in one scan of the edges. Faster when points are much sparser than nodes."""
    search = NearestSite(get_edge_endpoints(edges).toDF(*_SITE_COLUMNS), (max_snap_m,))
    return search.attach(points, keys).withColumnsRenamed(_SNAPPED_COLUMN_RENAMES)


def find_nearest_road(
    points: DataFrame,
    keys: Sequence[str],
    segments: DataFrame,
    radius_m: float = ON_ROAD_M,
) -> DataFrame:
    """Return the points within ``radius_m`` of a road, with the nearest road's ``way_id``. ``keys`` must be unique."""
    candidates = segment_join(
        points, segments.select("way_id", "a_lat", "a_lon", "b_lat", "b_lon"), radius_m
    )
    return (
        candidates.selectExpr(
            "*", f"min(offset_m) OVER (PARTITION BY {', '.join(keys)}) AS least_m"
        )
        .where(f"offset_m <= least_m + {double(_DISTANCE_TOLERANCE_M)}")
        .groupBy(*points.columns)
        .agg(F.expr("min(way_id) AS way_id"))
    )


def snap_to_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest road node within 1 km of each incident message and each hospital.

    Routes start and end at these nodes. Points with no node in range are kept, with nulls.
    """
    incidents = load_live_incidents(spark, data_dir).selectExpr(
        "'incident'", "msg_id", "lat", "lon"
    )
    hospitals = load_hospital_sites(spark, data_dir).selectExpr(
        "'hospital'", "facility_id", "lat", "lon"
    )
    points, nodes = run_concurrently(
        spark,
        lambda: materialize(
            incidents.union(hospitals).toDF("point_kind", "point_id", "lat", "lon")
        ),
        lambda: RoadNodes.of(load_road_edges(spark, data_dir)),
    )
    return nodes.snap(points, ["point_id", "point_kind"]).select(
        "point_kind", "point_id", "node_id", "snap_m"
    )
