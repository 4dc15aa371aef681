"""Tests for approximate GPS jobs, checked against invariants and error bounds rather than exact results."""

import math
import random
from itertools import pairwise

import numpy as np
import pytest
from geodispatch.plans.fleet.presence import estimate_presence, fleet_presence
from geodispatch.plans.fleet.trips import thin_tracks, track_simplification
from tests.brute_force import geodesic_distance, group_rows, offset_position
from tests.building import timestamp_at, make_dataframe
from tests.comparison import collect_sorted_tuples


def interpolation_error(start, fix, end):
    fraction = (fix["ts"] - start["ts"]) / (end["ts"] - start["ts"])
    lat = start["lat"] + fraction * (end["lat"] - start["lat"])
    lon = start["lon"] + fraction * ((end["lon"] - start["lon"] + 180) % 360 - 180)
    return geodesic_distance(lat, lon, fix["lat"], fix["lon"])


def min_required_fixes(trip):
    """Return a brute-force lower bound on the fixes needed, using a planar approximation that slightly underestimates error."""
    t = np.array([(fix["ts"] - trip[0]["ts"]).total_seconds() for fix in trip])
    lat, lon = (np.array([fix[axis] for fix in trip]) for axis in ("lat", "lon"))

    def max_error(start, end):
        inner = slice(start + 1, end)
        fraction = (t[inner] - t[start]) / (t[end] - t[start])
        east = (
            lon[start]
            + fraction * ((lon[end] - lon[start] + 180) % 360 - 180)
            - lon[inner]
            + 180
        ) % 360 - 180
        north = lat[start] + fraction * (lat[end] - lat[start]) - lat[inner]
        return 110_000 * np.hypot(north, east * np.cos(np.radians(lat[inner]))).max(
            initial=0
        )

    min_counts, earliest_start = [1], 0
    for end in range(1, len(trip)):
        if end > 1 and max_error(end - 2, end) > 100:
            earliest_start = end - 1
        starts = sorted(range(earliest_start, end), key=min_counts.__getitem__)
        min_counts.append(
            1
            + min_counts[next(start for start in starts if max_error(start, end) <= 25)]
        )
    return min_counts[-1]


def assert_valid_simplification(fixes, simplified_rows):
    rows_by_key = {(row["ambulance_id"], row["ts"]): row for row in simplified_rows}
    lower_bound = 0
    for trip in group_rows(
        sorted(fixes, key=lambda fix: fix["ts"]), "ambulance_id", "trip_no"
    ).values():
        retained_indices = [
            i
            for i, fix in enumerate(trip)
            if (fix["ambulance_id"], fix["ts"]) in rows_by_key
        ]
        assert (retained_indices[0], retained_indices[-1]) == (0, len(trip) - 1)
        for start, end in pairwise(retained_indices):
            assert all(
                interpolation_error(trip[start], fix, trip[end]) <= 25
                for fix in trip[start + 1 : end]
            )
        assert all(
            rows_by_key.pop((trip[i]["ambulance_id"], trip[i]["ts"])).items()
            <= trip[i].items()
            for i in retained_indices
        )
        lower_bound += min_required_fixes(trip)
    assert not rows_by_key
    assert len(simplified_rows) <= 1.1 * lower_bound


def test_simplified_tracks_stay_within_tolerance_with_near_minimal_fixes(tables):
    assert_valid_simplification(
        tables.stated("track_steps"), tables.run(track_simplification)
    )


def test_simplification_removes_zigzag_but_preserves_stop(spark):
    zigzag = [
        offset_position(10, 179.99, 0 if n in (0, 39) else 20 * (-1) ** n, 100 * n)
        for n in range(40)
    ]
    stop = [
        offset_position(10, 20, 0, 100 * (min(n, 10) + max(n - 20, 0)))
        for n in range(30)
    ]
    rows = [
        (ambulance_id, n, timestamp_at(10 * n), *fix, timestamp_at(0))
        for ambulance_id, track in enumerate([zigzag, stop])
        for n, fix in enumerate(track)
    ]
    simplified_df = thin_tracks(make_dataframe(spark, "ambulance_gps", rows)).select(
        "ambulance_id", "ts"
    )
    assert collect_sorted_tuples(simplified_df) == [
        (0, timestamp_at(0)),
        (0, timestamp_at(390)),
        (1, timestamp_at(0)),
        (1, timestamp_at(100)),
        (1, timestamp_at(200)),
        (1, timestamp_at(290)),
    ]


def test_stationary_day_simplifies_to_few_fixes_regardless_of_partitioning(spark):
    results = []
    for n_partitions in (4, 32):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        ts_expr = "timestamp_seconds(2 * id)"
        noise_template = "hash(id, {}) / 2e13"
        gps_df = session.range(43_200).selectExpr(
            "1L",
            "0L",
            ts_expr,
            f"41 + {noise_template.format(1)}",
            noise_template.format(2),
            ts_expr,
        )
        results.append(
            collect_sorted_tuples(
                thin_tracks(
                    gps_df.toDF(
                        "ambulance_id", "seq", "ts", "lat", "lon", "received_at"
                    )
                )
            )
        )
    assert results[0] == results[1] and 2 <= len(results[0]) <= 4


def test_presence_counts_fixes_exactly_and_ambulances_approximately(tables):
    ids_by_key = {}
    for fix in tables.raw("ambulance_gps"):
        if None not in (fix["ambulance_id"], fix["ts"], fix["lat"], fix["lon"]):
            if abs(fix["lat"]) <= 90 and abs(fix["lon"]) <= 180:
                for period_label in (
                    f"{fix['ts']:%Y-%m-%d %H}",
                    f"{fix['ts']:%Y-%m-%d}",
                    "all",
                ):
                    key = (math.floor(fix["lat"]), math.floor(fix["lon"]), period_label)
                    ids_by_key.setdefault(key, []).append(fix["ambulance_id"])
    for row in tables.run(fleet_presence):
        ids = ids_by_key.pop((row["cell_lat"], row["cell_lon"], row["period_label"]))
        assert row["n_fixes"] == len(ids)
        assert row["n_ambulances"] == pytest.approx(len(set(ids)), rel=0.05, abs=2)
    assert not ids_by_key


def test_presence_estimate_is_accurate_for_large_fleet(spark):
    ts_expr = "timestamp_seconds(id % 7200)"
    gps_df = spark.range(200_000).selectExpr(
        "id % 90001", "0L", ts_expr, "1.5D", "2.5D", ts_expr
    )
    presence_df = estimate_presence(
        gps_df.toDF("ambulance_id", "seq", "ts", "lat", "lon", "received_at")
    )
    assert presence_df.where(
        "period_label = 'all'"
    ).first().n_ambulances == pytest.approx(90_001, rel=0.03)
