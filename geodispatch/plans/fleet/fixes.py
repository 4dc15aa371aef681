"""Validate and deduplicate GPS fixes, and build per-ambulance tracks."""

from pyspark.sql import DataFrame

from geodispatch.functions import geo
from geodispatch.functions.times import seconds_between
from geodispatch.operators.ranking import first_per_key
from geodispatch.operators.timeline import Timeline, lead_scan, lag_scan, running_sum

FIX_SCHEMA = "ambulance_id bigint, ts timestamp, seq bigint, lat double, lon double, received_at timestamp"
FIX_KEY = ("ambulance_id", "ts")
# Deduplication order for fixes with the same timestamp: keep the first one received.
FIRST_RECEIVED_ORDER = "received_at, seq NULLS LAST, lat, lon"
LATEST_FIX_ORDER = f"ts DESC, {FIRST_RECEIVED_ORDER}"

TRIP_GAP_SEC = 300
# A step (the movement between consecutive fixes) faster than this is treated as a GPS error.
MAX_SPEED_M_PER_SEC = 60

STEP_SEC_EXPR = seconds_between("last.ts", "ts")
STEP_M_EXPR = geo.short_distance_m("last.lat", "last.lon", "lat", "lon")

_VALIDATION_RULES = {
    "missing_ambulance_id": "ambulance_id IS NOT NULL",
    "missing_time": "ts IS NOT NULL",
    "invalid_position": geo.is_valid_position(),
}
_IS_VALID_FIX = " AND ".join(_VALIDATION_RULES.values())


def usable_fixes(gps: DataFrame) -> DataFrame:
    """Return the fixes that have an ambulance id, a timestamp and a valid position."""
    return gps.where(_IS_VALID_FIX).select(*FIX_KEY, "seq", "lat", "lon", "received_at")


def rejected_fixes(gps: DataFrame) -> DataFrame:
    """Return the fixes that fail validation, with the first failed rule as ``reason``."""
    when_clauses = " ".join(
        f"WHEN NOT {condition} THEN '{reason}'"
        for reason, condition in _VALIDATION_RULES.items()
    )
    return gps.where(f"NOT ({_IS_VALID_FIX})").selectExpr(
        "*", f"CASE {when_clauses} END AS reason"
    )


def get_latest_fixes(gps: DataFrame) -> DataFrame:
    """Return the latest valid fix for each ambulance."""
    return first_per_key(usable_fixes(gps), ["ambulance_id"], LATEST_FIX_ORDER)


def build_tracks(gps: DataFrame) -> Timeline:
    """Build a timeline of valid ``ts, lat, lon`` fixes per ambulance, deduplicated by timestamp."""
    return Timeline.of_instants(
        usable_fixes(gps),
        ["ambulance_id"],
        "ts",
        FIRST_RECEIVED_ORDER,
        ["lat", "lon"],
        like=gps,
    )


def with_previous_fix(track: Timeline) -> Timeline:
    """Add the previous fix as ``last``, which :data:`STEP_SEC_EXPR` and :data:`STEP_M_EXPR` require."""
    return track.scan(last=lag_scan("struct(ts, lat, lon)"))


def with_adjacent_fixes(track: Timeline) -> Timeline:
    """Add the previous and next fixes as ``last`` and ``next``."""
    return track.scan(
        last=lag_scan("struct(ts, lat, lon)"), next=lead_scan("struct(ts, lat, lon)")
    )


def with_trip_numbers(track: Timeline) -> Timeline:
    """Add ``last`` and a 1-based ``trip_no`` that increments after each gap longer than :data:`TRIP_GAP_SEC`."""
    return with_previous_fix(track).scan(
        trip_no=running_sum(f"if({STEP_SEC_EXPR} <= {TRIP_GAP_SEC}, 0, 1)")
    )
