"""Registry of named queries. Each takes a SparkSession and a directory of raw tables, and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from geodispatch.plans.capacity.audit import capacity_feed_audit
from geodispatch.plans.capacity.current import capacity_heatmap
from geodispatch.plans.capacity.history import (
    capacity_history,
    icu_full_episodes,
    icu_hourly_availability,
)
from geodispatch.plans.dispatch.audits import (
    recommendation_adherence,
    routing_gap_audit,
)
from geodispatch.plans.dispatch.reservation import dispatch_bed_reservation
from geodispatch.plans.dispatch.routed import (
    dispatch_with_traffic,
    dispatch_with_turns,
    route_geometry,
)
from geodispatch.plans.dispatch.steps import (
    candidate_travel,
    decision_messages,
    dispatch_reachable_first,
    dispatch_routing_outage,
    hospitals_in_radius,
    nearest_hospitals,
)
from geodispatch.plans.dispatch.studies import (
    dispatch_parameter_sweep,
    dispatch_policy_comparison,
    hospital_closure_impact,
)
from geodispatch.plans.fleet.by_road import fastest_ambulance, point_to_point_routes
from geodispatch.plans.fleet.diversion import ambulance_diversion_targets
from geodispatch.plans.fleet.map_matching import gps_map_matching
from geodispatch.plans.fleet.presence import fleet_presence
from geodispatch.plans.fleet.response import nearest_ambulance, response_kpis
from geodispatch.plans.fleet.transports import eta_accuracy
from geodispatch.plans.fleet.trips import (
    ambulance_trips,
    hospital_visits,
    road_speeds_from_gps,
    track_simplification,
)
from geodispatch.plans.fleet.workload import ambulance_workload
from geodispatch.plans.hospitals.cell_index import hospital_cell_index
from geodispatch.plans.hospitals.matching import (
    duplicate_hospitals,
    provider_hospital_match,
)
from geodispatch.plans.hospitals.providers import (
    provider_incremental_load,
    silver_providers,
)
from geodispatch.plans.hospitals.registry import hospital_registry
from geodispatch.plans.hospitals.table import hospital_table_load
from geodispatch.plans.incidents.duplicates import duplicate_calls
from geodispatch.plans.incidents.parsing import parse_incidents
from geodispatch.plans.incidents.patterns import (
    accident_hotspots,
    accident_patterns,
    accident_rate_by_road,
)
from geodispatch.plans.incidents.replay import incident_bulk_publish
from geodispatch.plans.incidents.silver import silver_incidents
from geodispatch.plans.models.demand import incident_demand_forecast
from geodispatch.plans.models.score_weights import scoring_weights_fit
from geodispatch.plans.models.severity import severity_model
from geodispatch.plans.models.travel_time import travel_time_model
from geodispatch.plans.planning.coverage import coverage_gaps, new_site_selection
from geodispatch.plans.planning.specialties import specialty_coverage
from geodispatch.plans.planning.standby import standby_post_clusters
from geodispatch.plans.roads.export import (
    road_class_summary,
    road_geojson_export,
    road_tile_collections,
)
from geodispatch.plans.roads.extract import road_extract, road_nodes_used
from geodispatch.plans.roads.geometry import incomplete_ways
from geodispatch.plans.roads.nearest import snap_to_road
from geodispatch.plans.roads.network import road_junction_links, road_network_build
from geodispatch.plans.roads.routing import (
    hospital_catchments,
    hospital_service_areas,
    travel_matrix,
    travel_matrix_with_turns,
    travel_matrix_with_via_ways,
)
from geodispatch.plans.roads.topology import road_islands, road_strong_components
from geodispatch.plans.roads.traffic import traffic_edges, traffic_profiles
from geodispatch.plans.roads.turns import allowed_turns, turn_restriction_audit
from geodispatch.plans.warehouse.feed_lag import feed_lag_percentiles
from geodispatch.plans.warehouse.positions import position_validation
from geodispatch.plans.warehouse.quality import quality_checks, quality_scores
from geodispatch.plans.warehouse.refresh import daily_warehouse_refresh
from geodispatch.sources.change_events import parse_change_messages
from geodispatch.streaming.arrivals import gps_response_times
from geodispatch.streaming.capacity import live_capacity
from geodispatch.streaming.decisions import (
    decision_history,
    hospital_inbound_load,
    trauma_alerts,
)
from geodispatch.streaming.dispatch import (
    dispatch_live_capacity,
    dispatch_live_score,
    dispatch_routed,
    dispatch_routed_publish,
    dispatch_stream,
    dispatch_weighted_score,
)
from geodispatch.streaming.fleet import (
    ambulance_live_location,
    silver_gps,
    tracker_silences,
)
from geodispatch.streaming.incidents import active_incidents, incident_dedup_stream
from geodispatch.streaming.landing import bronze_landing
from geodispatch.streaming.warehouse import live_warehouse_stream

Query = Callable[[SparkSession, str], DataFrame]

AREAS: dict[str, tuple[Query, ...]] = {
    "Dispatch": (
        dispatch_stream,
        dispatch_reachable_first,
        dispatch_routing_outage,
        dispatch_live_capacity,
        dispatch_weighted_score,
        dispatch_live_score,
        dispatch_bed_reservation,
        dispatch_routed,
        dispatch_routed_publish,
        dispatch_with_traffic,
        dispatch_with_turns,
        route_geometry,
    ),
    "Steps of a decision": (
        parse_incidents,
        hospitals_in_radius,
        nearest_hospitals,
        candidate_travel,
        decision_messages,
    ),
    "After the decision": (
        decision_history,
        trauma_alerts,
        hospital_inbound_load,
        response_kpis,
        eta_accuracy,
        recommendation_adherence,
        routing_gap_audit,
    ),
    "Hospitals": (
        hospital_table_load,
        hospital_registry,
        hospital_cell_index,
        duplicate_hospitals,
        provider_incremental_load,
        silver_providers,
        provider_hospital_match,
    ),
    "ICU capacity": (
        live_capacity,
        capacity_heatmap,
        capacity_history,
        icu_hourly_availability,
        icu_full_episodes,
        capacity_feed_audit,
        parse_change_messages,
    ),
    "Incidents": (
        incident_dedup_stream,
        active_incidents,
        silver_incidents,
        duplicate_calls,
        incident_bulk_publish,
        accident_patterns,
        accident_hotspots,
        accident_rate_by_road,
    ),
    "Road map": (
        road_extract,
        road_nodes_used,
        incomplete_ways,
        road_geojson_export,
        road_tile_collections,
        road_class_summary,
        road_islands,
        road_strong_components,
        turn_restriction_audit,
    ),
    "Routing": (
        road_network_build,
        road_junction_links,
        allowed_turns,
        traffic_edges,
        traffic_profiles,
        snap_to_road,
        travel_matrix,
        travel_matrix_with_turns,
        travel_matrix_with_via_ways,
        hospital_catchments,
        hospital_service_areas,
        point_to_point_routes,
    ),
    "Fleet": (
        silver_gps,
        ambulance_live_location,
        tracker_silences,
        nearest_ambulance,
        fastest_ambulance,
        ambulance_diversion_targets,
        gps_response_times,
        ambulance_trips,
        hospital_visits,
        ambulance_workload,
        fleet_presence,
        road_speeds_from_gps,
        gps_map_matching,
        track_simplification,
    ),
    "Planning": (
        dispatch_policy_comparison,
        dispatch_parameter_sweep,
        hospital_closure_impact,
        coverage_gaps,
        specialty_coverage,
        new_site_selection,
        standby_post_clusters,
    ),
    "Models": (
        severity_model,
        travel_time_model,
        incident_demand_forecast,
        scoring_weights_fit,
    ),
    "Warehouse": (
        bronze_landing,
        live_warehouse_stream,
        daily_warehouse_refresh,
        position_validation,
        quality_checks,
        quality_scores,
        feed_lag_percentiles,
    ),
}
QUERIES = {query.__name__: query for queries in AREAS.values() for query in queries}


def get_query(name: str) -> Query:
    """Look up a query by name."""
    if name not in QUERIES:
        raise ValueError(f"There is no query named {name!r}.")
    return QUERIES[name]
