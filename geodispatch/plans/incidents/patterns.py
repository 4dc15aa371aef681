"""Temporal and spatial aggregations of incidents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodispatch.functions.beds import is_severe
from geodispatch.functions.times import utc_date, utc_hour
from geodispatch.operators.density import density_clusters
from geodispatch.plans.incidents.silver import load_clean_incidents
from geodispatch.plans.roads.nearest import find_nearest_road
from geodispatch.plans.roads.network import load_road_segments
from geodispatch.workspace import materialize

HOTSPOT_RADIUS_M = 150
HOTSPOT_MIN_INCIDENTS = 10


def build_demand_cube(incidents: DataFrame) -> DataFrame:
    """Cube incident counts by year, weekday (Monday is 1) and hour; -1 marks a rolled-up dimension."""
    dimensions = {
        "start_year": f"year({utc_date('start_time')})",
        "start_weekday": f"weekday({utc_date('start_time')}) + 1",
        "start_hour": utc_hour("start_time"),
    }
    measures = {
        "n_incidents": "count(*)",
        "n_severe": f"count_if({is_severe()})",
        "n_graded": "count(severity)",
        "severities": "sum(severity)",
    }
    # Pre-aggregate at the finest grain, because the cube expands each input row into eight.
    pre_aggregated = incidents.groupBy(
        *(F.expr(expr).alias(name) for name, expr in dimensions.items())
    ).agg(*(F.expr(expr).alias(name) for name, expr in measures.items()))
    return (
        pre_aggregated.cube(*dimensions)
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in measures))
        .selectExpr(
            *(f"coalesce({name}, -1) AS {name}" for name in dimensions),
            "n_incidents",
            "n_severe",
            "try_divide(severities, n_graded) AS avg_severity",
        )
    )


def compute_road_incident_rates(incidents: DataFrame, segments: DataFrame) -> DataFrame:
    """Return each road's length, incident counts and rate, matching every incident to its nearest road."""
    matched = find_nearest_road(
        incidents.select("incident_id", "severity", "lat", "lon"),
        ["incident_id"],
        segments,
    )
    incident_rows = matched.selectExpr(
        "way_id", "0D AS length_m", "1 AS incidents", f"{is_severe()} AS severe"
    )
    segment_rows = segments.selectExpr(
        "way_id", "length_m", "0 AS incidents", "false AS severe"
    )
    return (
        segment_rows.unionByName(incident_rows)
        .groupBy("way_id")
        .agg(
            F.expr("sum(length_m) / 1000 AS length_km"),
            F.expr("sum(incidents) AS n_incidents"),
            F.expr("count_if(severe) AS n_severe"),
        )
        .selectExpr("*", "try_divide(n_incidents, length_km) AS per_km")
    )


def accident_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by year, weekday and hour with all subtotals, to show when demand peaks.

    Times are UTC, Monday is 1, and -1 marks a rolled-up dimension.
    """
    return build_demand_cube(load_clean_incidents(spark, data_dir))


def accident_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each incident to its hotspot, if any, using DBSCAN with a 150 m radius and a minimum of ten incidents.

    Clusters are density-connected, so a hotspot can follow a road. Its id is the smallest id among its core incidents.
    A border incident joins a neighbouring hotspot but never merges two.
    """
    incidents = load_clean_incidents(spark, data_dir).select(
        "incident_id", "lat", "lon"
    )
    clusters = density_clusters(
        incidents, "incident_id", HOTSPOT_RADIUS_M, HOTSPOT_MIN_INCIDENTS
    )
    return clusters.selectExpr("incident_id", "is_core", "cluster AS hotspot_id")


def accident_rate_by_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incidents per kilometre for every road, matching each incident to its nearest road within 50 m.

    Roads without incidents are included, so that rates can be compared across the whole map.
    """
    segments = load_road_segments(spark, data_dir).select(
        "way_id", "a_lat", "a_lon", "b_lat", "b_lon", "length_m"
    )
    return compute_road_incident_rates(
        load_clean_incidents(spark, data_dir), materialize(segments)
    )
