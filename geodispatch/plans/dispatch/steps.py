"""Each step of the dispatch rule as a separate table, for explaining and debugging decisions."""

from pyspark.sql import DataFrame, SparkSession

from geodispatch.operators.spatial import radius_join
from geodispatch.plans.dispatch.messages import (
    COMPACT_DECISION_COLUMNS,
    MESSAGE_FIELDS,
    select_decision_columns,
    with_message_columns,
)
from geodispatch.plans.dispatch.rule import (
    REACHABLE_FIRST_RULE,
    SEARCH_RADIUS_M,
    STANDARD_RULE,
    Dispatcher,
    build_zone_dispatcher,
)
from geodispatch.plans.hospitals.estimate import load_hospital_sites
from geodispatch.plans.incidents.parsing import load_live_incidents


def hospitals_in_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of incident message and hospital within 10 km of each other.

    Distances are measured on the WGS84 ellipsoid, including across the poles and the antimeridian. Invalid coordinates
    and hospitals without a bed count produce no matches.
    """
    hospitals = load_hospital_sites(spark, data_dir).selectExpr(
        "facility_id", "lat AS site_lat", "lon AS site_lon"
    )
    pairs = radius_join(
        load_live_incidents(spark, data_dir), hospitals, SEARCH_RADIUS_M
    )
    return pairs.select("msg_id", "facility_id", "distance_m")


def nearest_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's five nearest hospitals within 10 km, or a single row with rank 0 if there are none.

    These are the dispatch rule's candidates. Bed counts and status do not affect the ranking, and distance ties are
    broken by lower id.
    """
    index = Dispatcher.of(load_hospital_sites(spark, data_dir)).hospitals
    return (
        index.attach(load_live_incidents(spark, data_dir), "nearest")
        .selectExpr("msg_id", "posexplode_outer(nearest) AS (place, near)")
        .selectExpr(
            "msg_id",
            "coalesce(place + 1, 0) AS near_rank",
            "near.site.*",
            "near.distance_m",
        )
    )


def candidate_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate hospital's driving time and distance, ranked in the standard rule's travel order.

    Metrics missing from the routing service are reported as -1. The standard order is ascending duration, so -1 sorts
    first, but zero is treated as unreliable and sorts last.
    """
    return (
        build_zone_dispatcher(spark, data_dir)
        .candidates(load_live_incidents(spark, data_dir))
        .selectExpr(
            "msg_id", f"posexplode({STANDARD_RULE.in_travel_order()}) AS (place, c)"
        )
        .selectExpr(
            "msg_id",
            "c.facility_id",
            "c.near_rank",
            "c.duration_sec",
            "c.distance_meters",
            "place + 1 AS travel_rank",
        )
    )


def dispatch_routing_outage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return decisions made without travel times: the nearest candidate with enough beds, otherwise the nearest.

    One row per message. This is the fallback behavior while the routing service is down.
    """
    decisions = Dispatcher.of(load_hospital_sites(spark, data_dir)).decide(
        load_live_incidents(spark, data_dir)
    )
    return decisions.select(*COMPACT_DECISION_COLUMNS, "required_beds", "outcome")


def dispatch_reachable_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return decisions made with routed hospitals ahead of unrouted ones in travel order.

    One row per message. The outcome is ``qualified`` if the target has the ICU beds required for the severity,
    ``fallback`` if no candidate does, and ``none`` if there are no candidates.
    """
    decisions = build_zone_dispatcher(spark, data_dir, REACHABLE_FIRST_RULE).decide(
        load_live_incidents(spark, data_dir)
    )
    return decisions.select(*COMPACT_DECISION_COLUMNS, "required_beds", "outcome")


def decision_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each standard decision as a keyed JSON message for downstream services, and list its field names.

    The key is the incident id. Null fields are omitted, and timestamps are ISO 8601 in UTC, truncated to milliseconds.
    """
    decisions = select_decision_columns(
        build_zone_dispatcher(spark, data_dir).decide(
            load_live_incidents(spark, data_dir)
        )
    )
    non_null_field_names = ", ".join(
        f"nvl2({name}, '{name}', NULL)" for name in MESSAGE_FIELDS
    )
    return with_message_columns(decisions).selectExpr(
        "msg_id",
        "message_key",
        f"concat_ws(',', {non_null_field_names}) AS field_names",
        "message_value",
    )
