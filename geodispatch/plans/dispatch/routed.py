"""Dispatch using driving times computed from the road network instead of a routing service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodispatch.operators.ranking import first_per_key
from geodispatch.plans.dispatch.messages import (
    COMPACT_DECISION_COLUMNS,
    select_decision_columns,
)
from geodispatch.plans.dispatch.rule import (
    REACHABLE_FIRST_RULE,
    UNROUTED_SENTINEL,
    Dispatcher,
)
from geodispatch.plans.dispatch.travel import METRIC_COLUMNS
from geodispatch.plans.hospitals.estimate import load_hospital_sites
from geodispatch.plans.incidents.parsing import load_live_incidents
from geodispatch.plans.roads.nearest import RoadNodes
from geodispatch.plans.roads.network import load_road_edges
from geodispatch.plans.roads.routing import HospitalRoutes, route_columns, stored_edges
from geodispatch.plans.roads.traffic import load_traffic_adjusted_edges
from geodispatch.session import run_concurrently
from geodispatch.sources.tables import read_table
from geodispatch.workspace import materialize

_ORIGIN_COLUMNS = ("node_id", "node_lat", "node_lon")


def materialize_incident_candidates(
    incidents: DataFrame, dispatcher: Dispatcher
) -> DataFrame:
    """Materialize incident messages with their required beds and candidate hospitals."""
    return materialize(dispatcher.candidates(incidents))


def dispatch_by_road(
    incident_candidates: DataFrame, nodes: RoadNodes, routes: HospitalRoutes
) -> DataFrame:
    """Snap incidents to the road network and select a candidate hospital using driving times from there.

    Expects the output of :func:`materialize_incident_candidates`. Each decision includes its trip's origin
    (``node_id, node_lat, node_lon``) and destination (``root``).
    """
    snapped = nodes.snap(
        incident_candidates.select("msg_id", "lat", "lon"), ["msg_id"]
    ).select("msg_id", *_ORIGIN_COLUMNS)
    candidates_expr = "transform(candidates, c -> struct(c.facility_id, c.icu_beds, c.near_rank)) AS candidates"
    trips = snapped.join(
        incident_candidates.selectExpr(
            "msg_id", "incident_id", "required_beds", candidates_expr
        ),
        "msg_id",
    )
    candidate_trips = materialize(
        routes.aim(
            trips.selectExpr("* EXCEPT (candidates)", "inline_outer(candidates)")
        )
    )
    # Add an unrouted copy of every candidate as a fallback. It ranks after the routed row, if there is one.
    trips_with_metrics = routes.timed(candidate_trips).unionByName(
        candidate_trips.withColumns(
            dict.fromkeys(METRIC_COLUMNS, F.lit(UNROUTED_SENTINEL))
        )
    )
    ranking_input = trips_with_metrics.selectExpr(
        "*", f"struct(icu_beds, near_rank, {', '.join(METRIC_COLUMNS)}) AS c"
    )
    return first_per_key(
        ranking_input, ["msg_id"], REACHABLE_FIRST_RULE.preference
    ).selectExpr(
        "msg_id",
        "incident_id",
        "facility_id",
        "icu_beds AS available_icu_beds",
        "nvl2(facility_id, duration_sec, NULL) AS travel_duration_seconds",
        "nvl2(facility_id, distance_meters, NULL) AS travel_distance_meters",
        *_ORIGIN_COLUMNS,
        "root",
    )


def enrich_decisions(decisions: DataFrame, incident_candidates: DataFrame) -> DataFrame:
    """Join :func:`dispatch_by_road` output back to ``incident_candidates`` to add all decision message columns."""
    enriched = incident_candidates.join(
        decisions.drop("incident_id"), "msg_id"
    ).selectExpr(
        "*", "get(filter(candidates, c -> c.facility_id = facility_id), 0) AS target"
    )
    target_exprs = (
        f"target.{field} AS target_hospital_{field}" for field in ("name", "lat", "lon")
    )
    return select_decision_columns(enriched.selectExpr("*", *target_exprs))


def _prepare_routing_inputs(
    spark: SparkSession,
    data_dir: str,
    edges: DataFrame,
    relations: DataFrame | None = None,
) -> tuple[DataFrame, RoadNodes, HospitalRoutes]:
    """Build the :func:`dispatch_by_road` arguments for all incident messages in ``data_dir``."""
    edges, hospitals = stored_edges(edges), load_hospital_sites(spark, data_dir)
    incidents = load_live_incidents(spark, data_dir).select(
        "msg_id", "incident_id", "severity", "lat", "lon"
    )
    incident_candidates, nodes, routes = run_concurrently(
        spark,
        lambda: materialize_incident_candidates(
            incidents, Dispatcher.of(hospitals, REACHABLE_FIRST_RULE)
        ),
        lambda: RoadNodes.of(edges),
        lambda: HospitalRoutes.search(edges, hospitals, relations),
    )
    return incident_candidates, nodes, routes


def dispatch_with_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a decision per message, using the fastest routes under the latest traffic readings.

    Like ``dispatch_routed``, but routing and the 20-minute limit use traffic-adjusted driving times. The same readings
    apply to all messages, regardless of their timestamps.
    """
    return dispatch_by_road(
        *_prepare_routing_inputs(
            spark, data_dir, load_traffic_adjusted_edges(spark, data_dir)
        )
    ).select(*COMPACT_DECISION_COLUMNS)


def dispatch_with_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a decision per message, using the fastest routes that respect turn restrictions.

    Like ``dispatch_routed``, but travel times and distances include detours around prohibited turns.
    """
    edges = load_road_edges(spark, data_dir)
    relations = read_table(spark, data_dir, "osm_relations")
    return dispatch_by_road(
        *_prepare_routing_inputs(spark, data_dir, edges, relations)
    ).select(*COMPACT_DECISION_COLUMNS)


def route_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fastest route from each incident to its target hospital, as node ids and a GeoJSON line.

    One row per message whose target has a route, for display on the crew's map. Ties are broken by shorter distance,
    then fewer nodes, then lower node ids.
    """
    incident_candidates, nodes, routes = _prepare_routing_inputs(
        spark, data_dir, load_road_edges(spark, data_dir)
    )
    decisions = dispatch_by_road(incident_candidates, nodes, routes)
    trips = decisions.where("travel_duration_seconds >= 0").selectExpr(
        "msg_id",
        "facility_id",
        "travel_duration_seconds AS duration_sec",
        *_ORIGIN_COLUMNS,
        "root",
    )
    paths = routes.trace(materialize(trips), nodes.table)
    return paths.selectExpr(
        "msg_id", "facility_id", "duration_sec", *route_columns("route")
    )
