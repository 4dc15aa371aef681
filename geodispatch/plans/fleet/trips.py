"""Derive trips, hospital visits and road speeds from ambulance GPS tracks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodispatch.functions.times import seconds_between
from geodispatch.operators.nearest_index import NearestIndex
from geodispatch.operators.simplify import simplify_tracks, exceeds_tolerance
from geodispatch.operators.timeline import (
    Timeline,
    lag_scan,
    compute_value_ranks,
    running_max,
    running_sum,
)
from geodispatch.plans.fleet.fixes import (
    FIRST_RECEIVED_ORDER,
    FIX_KEY,
    STEP_M_EXPR,
    STEP_SEC_EXPR,
    MAX_SPEED_M_PER_SEC,
    TRIP_GAP_SEC,
    build_tracks,
    usable_fixes,
    with_adjacent_fixes,
    with_previous_fix,
    with_trip_numbers,
)
from geodispatch.plans.roads.nearest import find_nearest_road
from geodispatch.plans.roads.network import load_road_segments
from geodispatch.sources.tables import read_table
from geodispatch.workspace import materialize, materialize_all

HOSPITAL_GEOFENCE_M = 200
MIN_VISIT_SEC = 120
TRACK_TOLERANCE_M = 25
# Limits for speed samples: a longer step may span a turn, and a slower one means the vehicle is stationary.
MAX_SPEED_STEP_SEC = 30
MIN_SPEED_M_PER_SEC = 1


def summarize_trips(gps: DataFrame) -> DataFrame:
    """Return one row per trip with the distance driven. Implausibly fast steps are counted separately as jumps."""
    is_jump = f"step_m > {MAX_SPEED_M_PER_SEC} * {STEP_SEC_EXPR}"
    return (
        with_trip_numbers(build_tracks(gps))
        .derive(
            step_m=f"if({STEP_SEC_EXPR} <= {TRIP_GAP_SEC}, {STEP_M_EXPR}, NULL)",
            trip_no="int(trip_no)",
        )
        .rows.groupBy("ambulance_id", "trip_no")
        .agg(
            F.expr("min(ts) AS started_at"),
            F.expr("max(ts) AS ended_at"),
            F.expr("count(*) AS n_fixes"),
            F.expr(f"count_if({is_jump}) AS n_jumps"),
            F.expr(f"sum(if(NOT {is_jump}, step_m, 0)) AS distance_m"),
        )
    )


def find_visits(gps: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Sessionize an ambulance's consecutive fixes at one hospital into visits, keeping those long enough for a handover."""
    index = NearestIndex.build(
        hospitals.selectExpr("facility_id", "y AS lat", "x AS lon"),
        1,
        HOSPITAL_GEOFENCE_M,
    )
    fixes_with_facility = index.attach(usable_fixes(gps), "near").selectExpr(
        "*", "get(near, 0).site.facility_id AS facility_id"
    )
    is_same_visit = (
        f"last.facility_id = facility_id AND {STEP_SEC_EXPR} <= {TRIP_GAP_SEC}"
    )
    return (
        Timeline.of_instants(
            fixes_with_facility,
            ["ambulance_id"],
            "ts",
            FIRST_RECEIVED_ORDER,
            ["facility_id"],
            like=gps,
        )
        .scan(last=lag_scan("struct(ts, facility_id)"))
        .where("facility_id IS NOT NULL")
        .scan(arrived_at=running_max(f"if({is_same_visit}, NULL, ts)"))
        .rows.groupBy("ambulance_id", "arrived_at", "facility_id")
        .agg(
            F.expr("max(ts) AS left_at"),
            F.expr(f"{seconds_between('arrived_at', 'max(ts)')} AS dwell_sec"),
            F.expr("count(*) AS n_fixes"),
        )
        .where(f"dwell_sec >= {MIN_VISIT_SEC}")
    )


def thin_tracks(gps: DataFrame, tolerance_m: float = TRACK_TOLERANCE_M) -> DataFrame:
    """Simplify each trip to the fixes needed to reconstruct it to within ``tolerance_m``."""
    is_trip_start, is_trip_end = (
        f"({gap_expr} <= {TRIP_GAP_SEC}) IS NOT TRUE"
        for gap_expr in (STEP_SEC_EXPR, seconds_between("ts", "next.ts"))
    )
    spans = (
        with_adjacent_fixes(build_tracks(gps))
        .derive(
            opens=is_trip_start,
            fixed=f"{is_trip_start} OR {is_trip_end} OR {exceeds_tolerance(tolerance_m)}",
        )
        .scan(trip_no=running_sum("int(opens)"), span=running_sum("int(fixed)"))
    )
    simplified = simplify_tracks(
        spans.rows.drop("last", "next", "opens"),
        ["ambulance_id", "trip_no"],
        tolerance_m,
    )
    return simplified.selectExpr(*FIX_KEY, "int(trip_no) AS trip_no", "lat", "lon")


def compute_road_speeds(gps: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute the mean and exact median speed of the steps that end on each road."""
    steps = (
        with_previous_fix(build_tracks(gps))
        .rows.where(f"{STEP_SEC_EXPR} <= {MAX_SPEED_STEP_SEC}")
        .selectExpr(*FIX_KEY, "lat", "lon", f"{STEP_M_EXPR} / {STEP_SEC_EXPR} AS speed")
    )
    steps, segments = materialize_all(
        steps, segments.select("way_id", "a_lat", "a_lon", "b_lat", "b_lon")
    )
    moving_steps = steps.where(
        f"speed >= {MIN_SPEED_M_PER_SEC} AND speed <= {MAX_SPEED_M_PER_SEC}"
    )
    matched_steps = find_nearest_road(moving_steps, FIX_KEY, segments).selectExpr(
        "way_id", "ambulance_id", "speed * 3.6D AS kmh"
    )
    matched_steps = materialize(matched_steps)
    medians = (
        compute_value_ranks(matched_steps, ["way_id"], "kmh")
        .where("first_rank <= n_values div 2 + 1 AND last_rank >= (n_values + 1) div 2")
        .groupBy("way_id")
        .agg(F.expr("avg(kmh) AS median_kmh"))
    )
    road_stats = matched_steps.groupBy("way_id").agg(
        F.expr("count(*) AS n_steps"),
        F.expr("count(DISTINCT ambulance_id) AS n_ambulances"),
        F.expr("avg(kmh) AS mean_kmh"),
    )
    return road_stats.join(medians, "way_id")


def ambulance_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each ambulance's track into trips at gaps of over five minutes, and compute the distance driven.

    A step faster than 60 m/s is treated as a GPS error: it is counted as a jump and excluded from the distance.
    """
    return summarize_trips(read_table(spark, data_dir, "ambulance_gps"))


def hospital_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits in which an ambulance stayed within 200 m of a hospital for at least two minutes.

    Returns one row per visit, whose dwell time is the handover time. A visit ends when the ambulance reports a
    position elsewhere or after a gap of over five minutes.
    """
    return find_visits(
        read_table(spark, data_dir, "ambulance_gps"),
        read_table(spark, data_dir, "hospitals"),
    )


def track_simplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify ambulance tracks for storage and replay, with a position error of at most 25 m.

    Returns one row per retained fix. Trip endpoints are always retained, and a dropped fix can be reconstructed by
    interpolating in time between the adjacent retained fixes.
    """
    return thin_tracks(read_table(spark, data_dir, "ambulance_gps"))


def road_speeds_from_gps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed ambulance speeds for each road.

    Returns one row per road, based on moving steps of at most 30 seconds that end within 50 m of it. Use it to
    validate the speeds that routing assumes.
    """
    return compute_road_speeds(
        read_table(spark, data_dir, "ambulance_gps"),
        load_road_segments(spark, data_dir),
    )
