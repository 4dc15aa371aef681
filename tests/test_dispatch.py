"""Tests for incident parsing, hospital selection and decision encoding."""

import datetime
import json
import math

import pytest
from geodispatch.plans.dispatch.reservation import dispatch_bed_reservation
from geodispatch.plans.dispatch.rule import (
    REACHABLE_FIRST_RULE,
    STANDARD_RULE,
    Dispatcher,
)
from geodispatch.plans.incidents.parsing import decode_incidents
from geodispatch.plans.incidents.replay import incident_bulk_publish
from geodispatch.sources.tables import read_table
from geodispatch.streaming.runs import StreamRun
from tests.brute_force import geodesic_distance, group_rows
from tests.building import timestamp_at, make_dataframe
from tests.comparison import collect_sorted_tuples

HOSPITAL_SCHEMA = (
    "facility_id bigint, name string, lat double, lon double, icu_beds int"
)

# Severity; candidates A, B, ... nearest first as (ICU beds, travel seconds); expected standard and reachable-first targets.
DISPATCH_CASES = {
    "faster beats nearer": (1, [(5, 300), (5, 100)], "B", "B"),
    "the threshold is inclusive": (2, [(2, 100), (3, 200), (9, 300)], "B", "B"),
    "none qualifies": (4, [(2, 300), (9, 200)], "B", "B"),
    "a tie goes to the nearer": (1, [(5, 100), (9, 100)], "A", "A"),
    "no severity needs one bed": (None, [(0, 100), (1, 200)], "B", "B"),
    "routing is down": (3, [(1, None), (5, None), (9, math.nan)], "B", "B"),
    "only the unrouted one qualifies": (4, [(2, 100), (10, None)], "B", "B"),
    "one is unrouted": (1, [(5, 100), (5, None)], "B", "A"),
    "unrouted in the fallback": (4, [(2, 100), (3, None)], "B", "A"),
    "zero seconds": (1, [(5, 0), (5, 100)], "B", "A"),
    "an adequate sixth is never seen": (4, [(1, 100)] * 5 + [(10, 50)], "A", "A"),
    "no candidates": (2, [], None, None),
}


@pytest.mark.parametrize(
    "rule", [STANDARD_RULE, REACHABLE_FIRST_RULE], ids=["standard", "reachable-first"]
)
def test_selects_expected_hospital(spark, rule):
    incidents, hospitals, travel_times = [], [], []
    for case_index, (case, (severity, candidates, *_)) in enumerate(
        DISPATCH_CASES.items()
    ):
        incidents.append((case, severity, float(case_index), 0.0))
        for rank, (beds, seconds) in enumerate(candidates):
            hospitals.append(
                (
                    10 * case_index - rank,
                    "ABCDEF"[rank],
                    float(case_index),
                    0.01 * (rank + 1),
                    beds,
                )
            )
            travel_times.append(
                (10 * case_index - rank, 50 * case_index, 0, seconds, 1000.0)
            )
    dispatcher = Dispatcher.of(
        make_dataframe(spark, HOSPITAL_SCHEMA, hospitals),
        rule,
        make_dataframe(spark, "travel_times", travel_times),
    )
    decisions_df = dispatcher.decide(
        make_dataframe(
            spark, "label string, severity int, lat double, lon double", incidents
        )
    )
    expected = {
        case: targets[rule.reachable_first]
        for case, (_, _, *targets) in DISPATCH_CASES.items()
    }
    assert (
        dict(
            collect_sorted_tuples(decisions_df.select("label", "target_hospital_name"))
        )
        == expected
    )


def test_search_radius_uses_ellipsoidal_distance(spark):
    metres_per_degree = geodesic_distance(0, 0, 0.09, 0) / 0.09
    hospitals = [
        (1, "inside", 9999.9 / metres_per_degree, 0.0, 1),
        (2, "outside", -10000.1 / metres_per_degree, 0.0, 99),
    ]
    incident_df = make_dataframe(
        spark, "severity int, lat double, lon double", [(4, 0.0, 0.0)]
    )
    decisions_df = Dispatcher.of(
        make_dataframe(spark, HOSPITAL_SCHEMA, hospitals)
    ).decide(incident_df)
    assert collect_sorted_tuples(
        decisions_df.select("target_hospital_name", "travel_duration_seconds")
    ) == [("inside", -1.0)]


def test_invalid_field_decodes_to_null_and_malformed_payload_to_all_nulls(spark):
    # These payloads are synthetic, and most are deliberately malformed.
    all_nulls = (None, None, None, None)
    cases = {
        b' {"ID": " a\\u00e9 ", "Severity": -7, "Start_Lat": 999, "Description": ""}\n': (
            " aé ",
            -7,
            999,
            "",
        ),
        b'{"ID": -4, "Severity": 2.0, "Start_Lat": "1.5", "Description": "d"}': (
            "-4",
            None,
            None,
            "d",
        ),
        b'{"ID": 1.5, "Severity": "2", "Start_Lat": 1e1, "Description": 5}': (
            None,
            None,
            10.0,
            None,
        ),
        b'{"ID": 123456789012345678901234, "Severity": 2147483648}': (
            "123456789012345678901234",
            None,
            None,
            None,
        ),
        b'{"ID": {"a": 1}, "Severity": [3], "Start_Lat": "NaN", "Description": "d"}': (
            None,
            None,
            None,
            "d",
        ),
        b'{"id": "a", "SEVERITY": 2, "x": [1]}': all_nulls,
        b'{"ID": "a", "Severity": 2, "Sta': all_nulls,
        b'{"ID":"a","Severity":2},{}] junk': all_nulls,
        b'{"ID":"a","Severity":2},{"ID":""}] junk': all_nulls,
        b'{"ID":1.5,"x":1,"x":2,"Description":[1]}': all_nulls,
        b'{"ID":"1.5","x":1,"x":2,"Description":{"y":1,"y":2}}': (
            "1.5",
            None,
            None,
            None,
        ),
        b'{"ID": "a"}, {"ID": "b"}': all_nulls,
        b'{"ID": "a"} and more': all_nulls,
        b'{"ID": "a"}] and more': all_nulls,
        b'{"ID": "a\xff"}': all_nulls,
        b"{'ID': 'a'}": all_nulls,
        b'[{"ID": "a"}]': all_nulls,
        b"null": all_nulls,
        b"": all_nulls,
        None: all_nulls,
    }
    decoded_df = decode_incidents(
        make_dataframe(
            spark,
            "incident_messages",
            [(n, timestamp_at(0), payload) for n, payload in enumerate(cases)],
        )
    )
    rows = collect_sorted_tuples(
        decoded_df.select("msg_id", "incident_id", "severity", "lat", "description")
    )
    assert dict(zip(cases, (row[1:] for row in rows))) == cases


def test_bed_reservation_matches_sequential_reference(tables):
    candidates = group_rows(tables.stated("hospitals_by_distance"), "msg_id")
    beds = {}
    expected = []
    for incident in sorted(
        tables.stated("incident_dedup_stream"), key=lambda row: row["msg_id"]
    ):
        day, required_beds = incident["broker_ts"].date(), {2: 3, 3: 5, 4: 10}.get(
            incident["severity"], 1
        )
        ranked_candidates = sorted(
            (c for c in candidates[incident["msg_id"],] if c["near_rank"] <= 5),
            key=lambda c: (
                c["duration_sec"] < 0,
                max(c["duration_sec"], 0),
                c["near_rank"],
            ),
        )
        available_beds = {
            c["facility_id"]: beds.get((day, c["facility_id"]), c["icu_beds"])
            for c in ranked_candidates
        }
        options = [
            (hospital, n - 1, "qualified")
            for hospital, n in available_beds.items()
            if n >= required_beds
        ]
        options += [
            (hospital, n - 1, "fallback") for hospital, n in available_beds.items() if n
        ]
        hospital, beds[day, hospital], outcome = (
            options[0]
            if options
            else (None, None, "full" if ranked_candidates else "none")
        )
        expected.append(
            (
                incident["incident_id"],
                incident["msg_id"],
                day,
                hospital,
                beds[day, hospital],
                outcome,
            )
        )
    assert collect_sorted_tuples(
        dispatch_bed_reservation(tables.spark, tables.folder)
    ) == sorted(expected)


def test_bulk_publish_preserves_all_archived_rows(tables):
    def fill_missing_values(row):
        return [
            "" if value is None or value != value else value for value in row.values()
        ]

    published = tables.run(incident_bulk_publish)
    for row in published:
        fields = json.loads(row.pop("payload"))
        assert list(fields) == [
            "ID",
            "Severity",
            "Start_Time",
            "Start_Lat",
            "Start_Lng",
            "Description",
        ]
        assert list(fields.values()) == fill_missing_values(row)
        assert None not in (row["id"], row["start_time"], row["description"])
    archived = tables.raw("accidents")
    assert sorted(map(fill_missing_values, published), key=repr) == sorted(
        map(fill_missing_values, archived), key=repr
    )
