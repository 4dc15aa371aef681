"""Command-line interface. Each command maps to a library function whose parameters become its options."""

import argparse
import dataclasses
import datetime
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from geodispatch.catalog import AREAS, get_query
from geodispatch.plans.dispatch.backfill import backfill_csv
from geodispatch.plans.hospitals.cell_index import build_cell_index
from geodispatch.plans.hospitals.estimate import estimate_csv
from geodispatch.plans.hospitals.providers import load_delivery, merge_delivery
from geodispatch.plans.hospitals.registry import build_registry
from geodispatch.plans.hospitals.table import load_hospital_csv
from geodispatch.plans.incidents.replay import publish_archive, publish_csv
from geodispatch.plans.incidents.silver import build_incident_table
from geodispatch.plans.roads.export import export_roads, export_tiles
from geodispatch.plans.roads.extract import extract_roads
from geodispatch.plans.roads.network import build_network
from geodispatch.plans.roads.router import route_table
from geodispatch.plans.roads.routing import build_travel_matrix
from geodispatch.plans.warehouse.positions import validate_positions
from geodispatch.plans.warehouse.quality import check_raw_tables
from geodispatch.plans.warehouse.refresh import refresh, reprocess
from geodispatch.session import build_session
from geodispatch.sources.geojson import import_hospitals, import_road_points
from geodispatch.sources.osm_pbf import import_pbf
from geodispatch.sources.osm_xml import import_xml
from geodispatch.sources.tables import replace_table
from geodispatch.streaming.arrivals import start_response_times
from geodispatch.streaming.capacity import start_live_capacity
from geodispatch.streaming.decisions import (
    start_decision_history,
    start_inbound_load,
    start_trauma_alerts,
)
from geodispatch.streaming.dispatch import (
    start_dispatch,
    start_live_dispatch,
    start_live_scoring,
    start_routed_dispatch,
    start_weighted_dispatch,
)
from geodispatch.streaming.fleet import (
    start_live_locations,
    start_silence_watch,
    start_silver_gps,
)
from geodispatch.streaming.incidents import start_active_incidents, start_incident_dedup
from geodispatch.streaming.landing import start_landing
from geodispatch.streaming.warehouse import keep_warehouse, rebuild_warehouse
from geodispatch.workspace import scratch_scope

_CONVERTERS = {
    str: str,
    int: int,
    float: float,
    datetime.date: datetime.date.fromisoformat,
}
_PROGRESS_LOG_INTERVAL_SEC = 30

# Help text is keyed by parameter name, which has the same meaning in every job.
_OPTION_HELP = {
    "data_dir": "folder of raw tables, each a Parquet file or folder <name>.parquet",
    "source": "input: a file or folder, or for a stream also kafka://host:port/topic",
    "messages": "topic or folder of incident messages",
    "closures": "topic or folder of crew reports",
    "gps": "topic or folder of GPS fixes",
    "topic": "the feed to land: incident_messages, ambulance_gps, icu_changes, incident_closures or traffic_readings",
    "changes": "folder of ICU changes, or for the live warehouse also their topic",
    "traffic": "folder of traffic readings",
    "single_lines": "every record is one line, so that many tasks can read one large file",
    "sink": "topic or folder to append the results to",
    "output": "folder for the results",
    "location": "path or JDBC URL of the hospital table",
    "store": "folder of the raw provider store",
    "root": "folder of the warehouse's three layers",
    "history": "folder of the append-only decision history",
    "operational": "path or JDBC URL of the table of latest decisions",
    "hospital_table": "path or JDBC URL written by load-hospitals, to use in place of the raw hospitals",
    "registry": "folder written by build-registry, to use in place of the raw hospitals and providers",
    "capacity": "folder kept by live-capacity, to use in place of the raw ICU changes",
    "name": "a query that the command 'queries' lists",
    "day": "day of the delivery, as YYYY-MM-DD",
    "checkpoint": "durable folder for the stream's progress",
    "batch_limit": "most messages (broker, 100 if unset) or files (folder) in a batch",
    "follow": "keep running after catching up",
    "radius_m": "how far to look for hospitals, in metres",
    "max_candidates": "how many of the nearest hospitals to consider",
    "reachable_first": "try hospitals without a travel time last instead of first",
    "without_travel_times": "dispatch by distance alone, as when routing is down",
    "with_traffic": "stretch driving times by the latest traffic readings",
    "obey_turns": "obey the map's turn restrictions",
    "via_ways": "obey all turn restrictions, also those that run via ways",
    "max_drive_sec": "longest route to look for, in seconds",
    "travel": "weight of one over the travel seconds",
    "beds": "weight of each free ICU bed",
    "specialty": "weight of offering the needed specialty",
    "wait": "weight of one over the minutes of emergency-room wait",
    "used_nodes_only": "keep only the nodes that drivable roads use",
    "tiles_per_degree": "tiles per degree; a tile is one line, so a dense map needs more",
    "min_lat": "southern edge of the valid area",
    "max_lat": "northern edge of the valid area",
    "min_lon": "western edge of the valid area",
    "max_lon": "eastern edge of the valid area",
}

_log = logging.getLogger(__name__)


def store_query(
    spark: SparkSession, name: str, data_dir: str, output: str
) -> DataFrame:
    """Run a query listed by the ``queries`` command and write its result as a Parquet table."""
    return replace_table(get_query(name)(spark, data_dir), output)


COMMANDS = {
    "import-pbf": import_pbf,
    "import-xml": import_xml,
    "import-hospitals": import_hospitals,
    "import-road-points": import_road_points,
    "estimate-icu": estimate_csv,
    "load-hospitals": load_hospital_csv,
    "load-providers": load_delivery,
    "merge-providers": merge_delivery,
    "build-registry": build_registry,
    "build-cell-index": build_cell_index,
    "build-incidents": build_incident_table,
    "extract-roads": extract_roads,
    "export-roads": export_roads,
    "export-tiles": export_tiles,
    "build-network": build_network,
    "build-travel-matrix": build_travel_matrix,
    "route": route_table,
    "backfill": backfill_csv,
    "publish-archive": publish_archive,
    "publish-csv": publish_csv,
    "validate-positions": validate_positions,
    "check-quality": check_raw_tables,
    "refresh": refresh,
    "reprocess": reprocess,
    "query": store_query,
    "dispatch": start_dispatch,
    "dispatch-routed": start_routed_dispatch,
    "dispatch-weighted": start_weighted_dispatch,
    "dispatch-live": start_live_dispatch,
    "dispatch-live-score": start_live_scoring,
    "decision-history": start_decision_history,
    "trauma-alerts": start_trauma_alerts,
    "inbound-load": start_inbound_load,
    "land": start_landing,
    "dedup-incidents": start_incident_dedup,
    "active-incidents": start_active_incidents,
    "live-capacity": start_live_capacity,
    "clean-gps": start_silver_gps,
    "live-locations": start_live_locations,
    "watch-silences": start_silence_watch,
    "response-times": start_response_times,
    "live-warehouse": keep_warehouse,
    "rebuild-live-warehouse": rebuild_warehouse,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "geodispatch", description="Emergency dispatch analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    queries_parser = subparsers.add_parser(
        "queries", help="List the queries that the command 'query' can run."
    )
    queries_parser.add_argument(
        "names", nargs="*", help="describe these queries in full"
    )
    for name, job in COMMANDS.items():
        _add_options(
            subparsers.add_parser(
                name, help=_get_docstring_summary(job), description=inspect.getdoc(job)
            ),
            job,
        )
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "'")


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    """Add an option for each scalar parameter of ``target``. Dataclass parameters add one option per field."""
    for name, parameter in inspect.signature(target).parameters.items():
        option = f"--{name.replace('_', '-')}"
        param_type = parameter.annotation
        if type(None) in typing.get_args(param_type):
            param_type = typing.get_args(param_type)[0]
        if dataclasses.is_dataclass(param_type):
            _add_options(parser, param_type)
        elif param_type is bool:
            parser.add_argument(option, action="store_true", help=_OPTION_HELP[name])
        elif param_type in _CONVERTERS and parameter.default is parameter.empty:
            parser.add_argument(
                option,
                type=_CONVERTERS[param_type],
                required=True,
                help=_OPTION_HELP[name],
            )
        elif param_type in _CONVERTERS:
            help_text = _OPTION_HELP[name] + (
                "" if parameter.default is None else " (default: %(default)s)"
            )
            parser.add_argument(
                option,
                type=_CONVERTERS[param_type],
                default=parameter.default,
                help=help_text,
            )


def _call_with_options(target: Callable, options: dict[str, object]) -> object:
    kwargs = {}
    for name, parameter in inspect.signature(target).parameters.items():
        if dataclasses.is_dataclass(parameter.annotation):
            kwargs[name] = _call_with_options(parameter.annotation, options)
        elif name in options:
            kwargs[name] = options[name]
    return target(**kwargs)


def _describe_queries(names: Sequence[str]) -> str:
    """Return the full docstrings of the named queries, or a one-line summary of every query if none are named."""
    if names:
        return "\n\n".join(
            f"{name}: {inspect.getdoc(get_query(name))}" for name in names
        )
    sections = (
        [area, *(f"  {q.__name__}: {_get_docstring_summary(q)}" for q in queries)]
        for area, queries in AREAS.items()
    )
    return "\n\n".join(map("\n".join, sections))


def _await_stream(stream: StreamingQuery) -> None:
    """Wait for a streaming query to terminate, periodically logging its progress so that stalls are visible."""
    try:
        terminated = False
        while not terminated:
            terminated = stream.awaitTermination(_PROGRESS_LOG_INTERVAL_SEC)
            if progress := stream.lastProgress:
                _log.info(
                    "Batch %d: %d rows in %d ms",
                    progress.batchId,
                    progress.numInputRows,
                    progress.batchDuration,
                )
    finally:
        stream.stop()


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command to completion. Streaming queries stop once they have caught up, unless ``--follow`` is set."""
    options = build_parser().parse_args(argv)
    if options.command == "queries":
        print(_describe_queries(options.names))
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("geodispatch").setLevel(logging.INFO)
    spark = build_session(f"geodispatch {options.command}")
    with scratch_scope(spark):
        result = _call_with_options(
            COMMANDS[options.command], vars(options) | {"spark": spark}
        )
        if isinstance(result, StreamingQuery):
            _await_stream(result)
