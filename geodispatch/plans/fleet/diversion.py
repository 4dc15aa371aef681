"""Diversion targets: the fastest available hospital for each ambulance."""

from pyspark.sql import DataFrame, SparkSession

from geodispatch.operators.lookup import lookup_join
from geodispatch.operators.ranking import first_per_key
from geodispatch.plans.capacity.current import reported_capacity
from geodispatch.plans.fleet.fixes import get_latest_fixes
from geodispatch.plans.hospitals.estimate import load_hospital_sites
from geodispatch.plans.roads.nearest import snap_sparse_points
from geodispatch.plans.roads.routing import HospitalRoutes, stored_edges
from geodispatch.plans.roads.traffic import load_traffic_adjusted_edges
from geodispatch.session import run_concurrently
from geodispatch.sources.tables import read_table
from geodispatch.workspace import materialize


def get_hospitals_with_free_beds(
    hospitals: DataFrame, capacity: DataFrame
) -> DataFrame:
    """Return hospitals with ``free_beds > 0``, using the reported count and falling back to the ICU estimate."""
    with_capacity = hospitals.join(
        capacity.selectExpr("facility_id", "icu_beds AS live_beds"),
        "facility_id",
        "left",
    )
    bed_counts = with_capacity.selectExpr(
        "facility_id", "lat", "lon", "coalesce(live_beds, icu_beds) AS free_beds"
    )
    return bed_counts.where("free_beds > 0")


def find_fastest_hospitals(
    positions: DataFrame, hospitals: DataFrame, edges: DataFrame
) -> DataFrame:
    """Find the hospital each ambulance reaches soonest over ``edges``, or nulls if none is reachable.

    ``positions`` must have one row per ambulance.
    """
    spark = positions.sparkSession
    positions, hospitals, edges = run_concurrently(
        spark,
        lambda: materialize(positions),
        lambda: materialize(hospitals),
        lambda: stored_edges(edges),
    )
    origins, routes = run_concurrently(
        spark,
        lambda: materialize(snap_sparse_points(positions, ["ambulance_id"], edges)),
        lambda: HospitalRoutes.search(edges, hospitals),
    )
    fastest_routes = first_per_key(
        routes.matrix(origins), ["node_id"], "duration_sec, facility_id"
    )
    fastest_routes = fastest_routes.join(
        hospitals.select("facility_id", "free_beds"), "facility_id"
    )
    return lookup_join(origins, fastest_routes, ["node_id"]).selectExpr(
        "ambulance_id",
        "ts AS fix_ts",
        "facility_id",
        "free_beds",
        "duration_sec",
        "distance_meters",
    )


def ambulance_diversion_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hospital with a free ICU bed that each ambulance reaches soonest from its last known position.

    Crews need this immediately when their destination fills up en route. Travel times use the latest traffic data.
    The hospital columns are null if no hospital is within twenty minutes.
    """
    return find_fastest_hospitals(
        get_latest_fixes(read_table(spark, data_dir, "ambulance_gps")),
        get_hospitals_with_free_beds(
            load_hospital_sites(spark, data_dir), reported_capacity(spark, data_dir)
        ),
        load_traffic_adjusted_edges(spark, data_dir),
    )
