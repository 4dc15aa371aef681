"""First-come, first-served ICU bed reservation that never overbooks a hospital.

Each assignment affects later ones, but only among hospitals that are candidates for the same incidents on the same
day. A hospital is guaranteed to qualify if it would still have enough beds after taking every earlier incident that
lists it. The incident's lower-ranked candidates can then be pruned, which usually leaves just one. Hospitals that
remain alternatives for the same incident are linked, and each connected component forms a district. Districts are
processed in parallel. A district's queue length is bounded by its bed capacity regardless of incident volume: once the
number of incidents with the same candidate set reaches that set's total beds, all later ones must find it full.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodispatch.functions.times import utc_date
from geodispatch.operators.components import connected_components
from geodispatch.operators.lookup import lookup_join
from geodispatch.operators.regions import EDGE_ENDPOINT_COLUMNS
from geodispatch.operators.timeline import Timeline, running_sum
from geodispatch.plans.dispatch.rule import (
    REACHABLE_FIRST_RULE,
    Dispatcher,
    build_zone_dispatcher,
)
from geodispatch.plans.incidents.parsing import (
    get_first_occurrences,
    load_live_incidents,
)
from geodispatch.session import run_concurrently, get_parallelism
from geodispatch.workspace import materialize

_REQUEST_COLUMNS = ["incident_id", "msg_id", "service_date"]
# Pruning lowers the worst-case demand on each hospital, so a further pass can prune more candidates.
_PRUNING_PASSES = 2
_RESULT_TYPE = pa.struct(
    {"facility_id": pa.int64(), "beds_left": pa.int32(), "outcome": pa.string()}
)
_RESERVATION_SCHEMA = "incident_id string, msg_id bigint, service_date date, facility_id bigint, beds_left int, outcome string"


def reserve_icu_beds(incidents: DataFrame, dispatcher: Dispatcher) -> DataFrame:
    """Allocate ICU beds to incidents in log order, resetting each hospital's available beds daily."""
    eligible_requests, unserved_requests = build_district_queues(incidents, dispatcher)
    queues = eligible_requests.repartition("district").sortWithinPartitions(
        "district", "service_date", "msg_id"
    )
    return queues.mapInArrow(_allocate_beds_in_order, _RESERVATION_SCHEMA).unionByName(
        unserved_requests, allowMissingColumns=True
    )


def build_district_queues(
    incidents: DataFrame, dispatcher: Dispatcher
) -> tuple[DataFrame, DataFrame]:
    """Split incidents into those that may get a bed (with ``choices`` and ``district``) and the rest (with ``outcome``)."""
    dated_incidents = dispatcher.candidates(incidents).selectExpr(
        "*", f"{utc_date('broker_ts')} AS service_date"
    )
    ranked = dated_incidents.selectExpr(
        "*", f"posexplode_outer({dispatcher.rule.in_travel_order()}) AS (rank, c)"
    )
    all_candidates = materialize(
        ranked.select(
            *_REQUEST_COLUMNS,
            "required_beds",
            "rank",
            "c.facility_id",
            "c.icu_beds",
            "c.lat",
            "c.lon",
        )
    )
    candidates = all_candidates.where("facility_id IS NOT NULL")
    for _ in range(_PRUNING_PASSES):
        candidates = materialize(_prune_candidates(candidates))

    node_expr = "struct(xxhash64(service_date, facility_id) AS id, lat, lon) AS node"
    hospital_expr = f"struct(rank, facility_id, icu_beds, {node_expr})"
    requests = materialize(
        candidates.groupBy(*_REQUEST_COLUMNS, "required_beds").agg(
            F.expr(f"sort_array(collect_list({hospital_expr})) AS tried")
        )
    )
    pooled_requests = requests.selectExpr(
        "* EXCEPT (tried)",
        "tried.facility_id AS choices",
        "tried.icu_beds AS capacities",
        "sort_array(tried.facility_id) AS pool",
        "tried[0].node.id AS node",
    )
    edges = (
        requests.selectExpr("tried[0].node AS a", "explode(tried.node) AS b")
        .where("a.id != b.id")
        .distinct()
    )
    queues, districts = run_concurrently(
        incidents.sparkSession,
        lambda: Timeline.of(
            pooled_requests, ["service_date", "pool"], ["msg_id"], like=pooled_requests
        ),
        lambda: connected_components(
            materialize(edges.select("a.*", "b.*").toDF(*EDGE_ENDPOINT_COLUMNS))
        ),
    )
    queued_requests = queues.scan(place=running_sum("1")).rows.drop("pool")
    within_capacity = (
        "place <= aggregate(capacities, 0L, (total, beds) -> total + beds)"
    )
    eligible_requests = lookup_join(
        queued_requests.where(within_capacity), districts, ["node"]
    ).selectExpr(
        "* EXCEPT (place, node, component)", "coalesce(component, node) AS district"
    )
    overflow_requests = queued_requests.where(f"NOT ({within_capacity})").selectExpr(
        *_REQUEST_COLUMNS, "'full' AS outcome"
    )
    return eligible_requests, overflow_requests.union(
        all_candidates.where("facility_id IS NULL").selectExpr(
            *_REQUEST_COLUMNS, "'none'"
        )
    )


def _prune_candidates(candidates: DataFrame) -> DataFrame:
    """Drop candidates ranked after one that is guaranteed to qualify, and those before it that can never qualify."""
    demand = Timeline.of(
        candidates, ["service_date", "facility_id"], ["msg_id"], like=candidates
    )
    guaranteed_rank = "min(if(icu_beds - place + 1 >= required_beds, rank, NULL)) OVER (PARTITION BY msg_id) AS certain"
    is_viable = "certain IS NULL OR rank <= certain AND icu_beds >= required_beds"
    return (
        demand.scan(place=running_sum("1"))
        .rows.selectExpr("*", guaranteed_rank)
        .where(is_viable)
        .select(*candidates.columns)
    )


def _allocate_beds_in_order(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Allocate beds to sorted requests sequentially, keeping state only for the current district and day."""
    current_key, free_beds = None, {}
    for requests in batches:
        allocations = []
        columns = ("service_date", "district", "required_beds", "choices", "capacities")
        for service_date, district, required_beds, choices, capacities in zip(
            *(requests[name].to_pylist() for name in columns)
        ):
            if current_key != (service_date, district):
                current_key, free_beds = (service_date, district), {}
            available = [
                facility_id
                for facility_id, capacity in zip(choices, capacities)
                if free_beds.setdefault(facility_id, capacity)
            ]
            qualified = [
                facility_id
                for facility_id in available
                if free_beds[facility_id] >= required_beds
            ]
            if available:
                facility_id = (qualified or available)[0]
                free_beds[facility_id] -= 1
                allocations.append(
                    (
                        facility_id,
                        free_beds[facility_id],
                        "qualified" if qualified else "fallback",
                    )
                )
            else:
                allocations.append((None, None, "full"))
        output_arrays = [
            *requests.select(_REQUEST_COLUMNS).columns,
            *pa.array(allocations, _RESULT_TYPE).flatten(),
        ]
        yield pa.record_batch(
            output_arrays, names=[*_REQUEST_COLUMNS, *_RESULT_TYPE.names]
        )


def dispatch_bed_reservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a hospital to each incident, reserving one ICU bed per patient for the rest of the day.

    One row per incident, processed in log order. Bed counts reset each UTC day. The outcome is ``qualified``
    if the hospital still had the required beds, ``fallback`` if it had at least one, ``full`` if no candidate had a
    free bed, and ``none`` if there were no candidates.
    """
    incidents = get_first_occurrences(load_live_incidents(spark, data_dir)).repartition(
        get_parallelism(spark), "msg_id"
    )
    return reserve_icu_beds(
        incidents, build_zone_dispatcher(spark, data_dir, REACHABLE_FIRST_RULE)
    )
