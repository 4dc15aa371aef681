"""Query tests on a synthetic town, with hand-calculated expected results.

A one-way road runs east along the equator through nodes 1, 2 and 3, which are 1,113 m or 111.3 s apart. A second
road runs north from node 2 to node 4, but a turn restriction forces a detour via nodes 3 and 5.
Hospital 1 is at node 4, and hospital 3 is its duplicate with a null bed count. Hospital 2 is at node 5.
"""

import datetime

import pytest

from geodispatch.catalog import QUERIES
from tests.building import (
    timestamp_at,
    make_incident_payload,
    make_turn_restriction,
    write_tables,
)
from tests.comparison import collect_sorted_tuples

EAST_M, NORTH_M = 1113.195, 1105.743
MONDAY = datetime.date(2025, 3, 3)
BLOCK_DETOUR_COST_AND_LENGTH = ((2 * EAST_M + NORTH_M) / 10, 2 * EAST_M + NORTH_M)


@pytest.fixture(scope="module")
def town(spark, tmp_path_factory):
    node_coords = {
        1: (0, 0),
        2: (0, 0.01),
        3: (0, 0.02),
        4: (0.01, 0.01),
        5: (0.01, 0.02),
    }
    tags = {"highway": "primary", "maxspeed": "36", "oneway": "yes"}
    gps_fixes = [
        (7, 100, 1),
        (7, 200, 1),
        (7, 300, 3),
        (7, 450, 5),
        (7, 500, 5),
        (8, 0, 3),
    ]
    return write_tables(
        tmp_path_factory.mktemp("town"),
        osm_nodes=[(node_id, *coords, {}) for node_id, coords in node_coords.items()],
        osm_ways=[(1, [1, 2, 3], tags), (2, [2, 4], tags), (3, [3, 5, 4], tags)],
        osm_relations=[
            make_turn_restriction(1, "no_left_turn", 1, 2, 2),
            make_turn_restriction(2, "no_exit", 2, 2, 1),
            make_turn_restriction(3, "x", 1, 3, 3),
        ],
        hospitals=[
            (1, "St. Anne", 0.01, 0.01, "NY", "OPEN", 40.0),
            (2, "General", 0.02, 0.01, "NY", "OPEN", 200.0),
            (3, "ST ANNE", 0.01, 0.01, "NY", "OPEN", None),
        ],
        providers=[(1, 2, "General", "NY", "Burns", "5", timestamp_at(0), MONDAY)],
        travel_times=[(2, 0, 0, 300.0, 3000.0)],
        icu_changes=[(1, "c", 1, timestamp_at(0), None, (0, 2))],
        traffic_readings=[
            (1, timestamp_at(0), 1.0),
            (1, timestamp_at(60), 5.0),
            (3, timestamp_at(0), 2.0),
            (3, timestamp_at(9), -1.0),
        ],
        incident_messages=[
            (
                1,
                timestamp_at(0),
                make_incident_payload(
                    "A", 1, timestamp_at(0), 0.0, 0.0, Needed_Specialty="burns"
                ),
            ),
            (
                2,
                timestamp_at(600),
                make_incident_payload(
                    "B", 4, timestamp_at(600), 0.0, 0.0, Needed_Specialty=" BURNS"
                ),
            ),
        ],
        incident_closures=[
            ("A", timestamp_at(900), timestamp_at(100), 7, 2),
            ("B", timestamp_at(1500), None, 7, 2),
        ],
        ambulance_gps=[
            (
                ambulance_id,
                0,
                timestamp_at(offset_sec),
                *node_coords[node_id],
                timestamp_at(offset_sec),
            )
            for ambulance_id, offset_sec, node_id in gps_fixes
        ],
    )


def test_detects_duplicate_hospital(spark, town):
    assert [
        row[:2]
        for row in collect_sorted_tuples(QUERIES["duplicate_hospitals"](spark, town))
    ] == [(3, 1)]
