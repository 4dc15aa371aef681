"""Compare actual patient transport durations with the travel times used for ETAs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodispatch.functions.geo import is_valid_position
from geodispatch.functions.times import SECONDS_PER_DAY, period_index, seconds_between
from geodispatch.operators.ranking import first_per_key
from geodispatch.operators.spatial import radius_join
from geodispatch.plans.dispatch.travel import ZONE_EXPRS, with_zone
from geodispatch.plans.fleet.fixes import FIRST_RECEIVED_ORDER, FIX_KEY, usable_fixes
from geodispatch.plans.fleet.response import ON_SCENE_M
from geodispatch.plans.fleet.trips import HOSPITAL_GEOFENCE_M
from geodispatch.plans.incidents.parsing import (
    get_first_occurrences,
    load_live_incidents,
)
from geodispatch.sources.tables import read_table
from geodispatch.workspace import materialize


def get_reported_transports(
    incidents: DataFrame, closures: DataFrame, hospitals: DataFrame
) -> DataFrame:
    """Join each incident with a valid position to its latest complete closure report and that hospital's ``x, y``."""
    complete_closures = closures.dropna(
        subset=["ambulance_id", "facility_id", "closed_at"]
    )
    latest_closures = first_per_key(
        complete_closures, ["incident_id"], "closed_at DESC, ambulance_id, facility_id"
    )
    transports = (
        incidents.where(is_valid_position())
        .join(latest_closures, "incident_id")
        .where("start_time <= closed_at")
    )
    return transports.join(hospitals.select("facility_id", "x", "y"), "facility_id")


def compute_gps_transport_times(transports: DataFrame, gps: DataFrame) -> DataFrame:
    """Return ``incident_id, left_scene_at, arrived_at`` where GPS shows the ambulance at the scene, then the hospital.

    The radius join is keyed on ambulance and day, so each fix is only compared with nearby stops that share both.
    """
    explode_days_expr = f"explode(sequence({period_index('start_time', SECONDS_PER_DAY)}, {period_index('closed_at', SECONDS_PER_DAY)})) AS day"
    stops = transports.selectExpr(
        "incident_id",
        "ambulance_id",
        "start_time",
        "closed_at",
        "stack(2, true, lat, lon, false, y, x) AS (is_scene, site_lat, site_lon)",
    ).selectExpr("*", explode_days_expr)
    fixes = first_per_key(usable_fixes(gps), FIX_KEY, FIRST_RECEIVED_ORDER)
    fixes_with_day = fixes.withColumn(
        "day", F.expr(period_index("ts", SECONDS_PER_DAY))
    )
    is_during_incident = "ts >= start_time AND ts <= closed_at"
    return (
        radius_join(
            fixes_with_day,
            stops,
            HOSPITAL_GEOFENCE_M,
            on=["ambulance_id", "day"],
            condition=is_during_incident,
            salt=True,
        )
        .where(f"NOT is_scene OR distance_m <= {ON_SCENE_M}")
        .groupBy("incident_id", "ts")
        .agg(F.expr("any(is_scene) AS at_scene"))
        .selectExpr(
            "*",
            "max(if(at_scene, ts, NULL)) OVER (PARTITION BY incident_id ORDER BY ts) AS left_scene_at",
        )
        .where("left_scene_at < ts")
        .groupBy("incident_id")
        .agg(
            F.expr("min(left_scene_at) AS left_scene_at"),
            F.expr("min(ts) AS arrived_at"),
        )
    )


def compare_with_estimates(
    transports: DataFrame, gps: DataFrame, travel_times: DataFrame
) -> DataFrame:
    """Return the actual duration, predicted duration and error, in seconds, for the materialized ``transports``."""
    valid_travel_times = travel_times.where(
        "duration_sec >= 0 AND duration_sec < double('inf')"
    )
    with_gps_times = with_zone(transports).join(
        compute_gps_transport_times(transports, gps), "incident_id"
    )
    actual_sec_expr = seconds_between("left_scene_at", "arrived_at")
    return with_gps_times.join(
        valid_travel_times, ["facility_id", *ZONE_EXPRS], "left"
    ).selectExpr(
        "incident_id",
        "ambulance_id",
        "facility_id",
        "left_scene_at",
        "arrived_at",
        f"{actual_sec_expr} AS actual_sec",
        "duration_sec AS predicted_sec",
        f"{actual_sec_expr} - duration_sec AS error_sec",
    )


def eta_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each patient transport's GPS-measured duration with the routing service's travel time.

    Returns one row per incident whose reported ambulance was seen within 150 m of the scene and later within 200 m of
    the reported hospital. A positive error means the ambulance arrived later than the ETA given to the trauma team.
    """
    table_names = ("incident_closures", "hospitals", "ambulance_gps", "travel_times")
    closures, hospitals, gps, travel_times = (
        read_table(spark, data_dir, name) for name in table_names
    )
    transports = get_reported_transports(
        get_first_occurrences(load_live_incidents(spark, data_dir)), closures, hospitals
    )
    return compare_with_estimates(materialize(transports), gps, travel_times)
