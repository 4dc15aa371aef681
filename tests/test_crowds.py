"""Data skew tests for a mass-casualty event: most calls, GPS fixes and hospitals are co-located, and most names are similar."""

import datetime
import random

import pytest

from geodispatch.catalog import QUERIES
from geodispatch.operators.components import strongly_connected_components
from geodispatch.operators.regions import EDGE_ENDPOINT_COLUMNS, Regions
from geodispatch.operators.spatial import radius_join
from geodispatch.plans.dispatch.reservation import build_district_queues
from geodispatch.plans.dispatch.rule import REACHABLE_FIRST_RULE, Dispatcher
from geodispatch.session import REGION_EDGES
from geodispatch.workspace import materialize
from tests.brute_force import offset_position
from tests.building import timestamp_at, make_incident_payload, write_tables
from tests.comparison import assert_matches_reference

CENTRE = (-21.2, 179.9995)


@pytest.fixture(scope="module")
def crowd(spark, tmp_path_factory):
    """Write a synthetic skewed dataset. Timestamps are multiples of 30 seconds, so ties and boundary values are common."""
    rng = random.Random(12)

    def random_position(metres):
        return offset_position(
            *CENTRE, rng.uniform(-metres, metres), rng.uniform(-metres, metres)
        )

    def random_timestamp(minutes):
        return timestamp_at(30 * rng.randrange(2 * minutes))

    def random_name():
        return (
            f"{rng.choice(['', 'St ', 'New '])}General Hospital {rng.randrange(3000)}"
        )

    hotspots = [random_position(100) for _ in range(3)]
    scenes = [
        rng.choice(
            [
                random_position(150),
                random_position(150),
                random_position(900),
                *hotspots,
            ]
        )
        for _ in range(600)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowd"),
        incident_messages=[
            (
                n,
                timestamp_at(0),
                make_incident_payload(f"A-{n}", 2, random_timestamp(25), *scene),
            )
            for n, scene in enumerate(scenes)
        ],
        ambulance_gps=[
            (
                n % 90,
                n,
                random_timestamp(70),
                *random_position(rng.choice([100, 700])),
                timestamp_at(0),
            )
            for n in range(900)
        ],
        hospitals=[
            (n, random_name(), *reversed(random_position(400)), "NY", "OPEN", 50.0)
            for n in range(120)
        ],
        providers=[
            (n, None, random_name(), "NY", None, None, None, datetime.date(2025, 3, 1))
            for n in range(200)
        ],
    )


@pytest.mark.parametrize(
    "name",
    [
        "duplicate_calls",
        "gps_response_times",
        "hospital_visits",
        "provider_hospital_match",
    ],
)
def test_query_matches_reference_on_skewed_data(strained_spark, crowd, name):
    assert_matches_reference(QUERIES[name](strained_spark, crowd), crowd, name)


@pytest.mark.parametrize(("n_sites", "crowd_size"), [(600, None), (3, 0)])
def test_salted_radius_join_spreads_hot_cell_across_partitions(
    spark, n_sites, crowd_size
):
    points = spark.range(8000, numPartitions=1).selectExpr(
        "id", "41.2D AS lat", "id / 1e10 AS lon"
    )
    sites = spark.range(n_sites).selectExpr("41.2D AS site_lat", "0D AS site_lon")
    pairs = radius_join(points, sites, 100, salt=True, crowd=crowd_size).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [size for _, size in pairs.groupBy("task").count().collect()]
    assert sum(partition_sizes) == 8000 * n_sites
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_hospital_chain_with_spare_beds_splits_into_small_districts(spark):
    hospital_exprs = (
        "id AS facility_id",
        "'H' AS name",
        "0D AS lat",
        "id / 50 AS lon",
        "if(id % 50 = 7, 3, 40) AS icu_beds",
    )
    incident_exprs = (
        "string(id) AS incident_id",
        "id AS msg_id",
        "timestamp_seconds(0) AS broker_ts",
        "1 AS severity",
    )
    incidents = spark.range(2000).selectExpr(
        *incident_exprs, "0D AS lat", "id % 200 / 50 AS lon"
    )
    queued_df, _ = build_district_queues(
        incidents,
        Dispatcher.of(
            spark.range(200).selectExpr(*hospital_exprs), REACHABLE_FIRST_RULE
        ),
    )
    queue_lengths = [
        length for _, length in queued_df.groupBy("district").count().collect()
    ]
    assert sum(queue_lengths) == 2000 and max(queue_lengths) <= 40


def test_directed_cycle_is_never_collected_into_one_region(spark, monkeypatch):
    session, edges_per_region = spark.newSession(), []
    session.conf.set(REGION_EDGES, 500)

    def balanced_spy(edges, n_edges, count, original=Regions.balanced):
        regions = original(edges, n_edges, count)
        edges_per_region.append(n_edges / regions.count)
        return regions

    monkeypatch.setattr(Regions, "balanced", balanced_spy)
    src, dst = (
        [n, f"sin({n} * pi() / 1000)", f"cos({n} * pi() / 1000)"]
        for n in ("id", "(id + 1) % 2000")
    )
    cycle_df = materialize(
        session.range(2000).selectExpr(*src, *dst).toDF(*EDGE_ENDPOINT_COLUMNS)
    )
    assert strongly_connected_components(cycle_df).groupBy(
        "component"
    ).count().collect() == [(0, 2000)]
    assert max(edges_per_region) <= 500
