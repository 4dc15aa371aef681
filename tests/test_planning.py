"""Tests for new site selection and standby post clustering."""

import math
from statistics import fmean

import pytest

from geodispatch.plans.planning.coverage import new_site_selection
from geodispatch.plans.planning.standby import (
    assign_standby_posts,
    standby_post_clusters,
)
from tests.brute_force import geodesic_distance, group_rows
from tests.building import make_dataframe
from tests.comparison import collect_rows, collect_sorted_tuples


def test_new_site_selection_matches_greedy_reference(tables):
    demand_points = [
        (row["lat"], row["lon"])
        for row in tables.stated("best_beds_in_range")
        if row["beds"] is None
    ]
    coverage = {}
    for cell in sorted(
        {(math.floor(lat * 10), math.floor(lon * 10)) for lat, lon in demand_points}
    ):
        lat, lon = ((cell_index + 0.5) / 10 for cell_index in cell)
        candidate_ids = (
            n for n, point in enumerate(demand_points) if abs(point[0] - lat) < 0.1
        )
        coverage[cell] = {
            n
            for n in candidate_ids
            if geodesic_distance(lat, lon, *demand_points[n]) <= 10_000
        }
    uncovered, expected = set(range(len(demand_points))), []
    while uncovered and len(expected) < 10:
        cell = max(coverage, key=lambda site: len(coverage[site] & uncovered))
        expected.append(
            (
                len(expected) + 1,
                *cell,
                len(coverage[cell] & uncovered),
                len(uncovered - coverage[cell]),
            )
        )
        uncovered -= coverage[cell]
    assert (
        collect_sorted_tuples(new_site_selection(tables.spark, tables.folder))
        == expected
    )


def validate_and_score_placement(incidents, assignments):
    """Assert placement invariants and return the sums of squared distances to the posts and to the cell centroids."""
    positions = {
        incident["incident_id"]: (incident["lat"], incident["lon"])
        for incident in incidents
    }
    assert sorted(row["incident_id"] for row in assignments) == sorted(positions)
    post_sse = centroid_sse = 0
    for cell, rows in group_rows(assignments, "cell_lat", "cell_lon").items():
        points = [positions[row["incident_id"]] for row in rows]
        posts = group_rows(rows, "post_no", "post_lat", "post_lon")
        assert {tuple(map(math.floor, point)) for point in points} == {cell}
        assert sorted(post[0] for post in posts) == list(
            range(1, min(8, len(set(points))) + 1)
        )
        for (_, *post), members in posts.items():
            cluster_points = [positions[member["incident_id"]] for member in members]
            assert geodesic_distance(*post, *map(fmean, zip(*cluster_points))) <= 100
            for point in cluster_points:
                assert geodesic_distance(*point, *post) <= 200 + min(
                    geodesic_distance(*point, *other[1:]) for other in posts
                )
                post_sse += geodesic_distance(*point, *post) ** 2
        centroid = list(map(fmean, zip(*points)))
        centroid_sse += sum(
            geodesic_distance(*point, *centroid) ** 2 for point in points
        )
    return post_sse, centroid_sse


def test_standby_posts_converge_and_beat_single_centroid_baseline(tables):
    post_sse, centroid_sse = validate_and_score_placement(
        tables.stated("silver_incidents"), tables.run(standby_post_clusters)
    )
    assert post_sse <= centroid_sse / 2


def test_cell_gets_all_posts_when_incidents_are_within_one_metre(spark):
    dense_points = [(10.0001 + n * 1e-7, 10.0001) for n in range(17)] * 2
    low_cardinality_points = [(20.5, 20.5)] * 30 + [(20.6, 20.5), (20.7, 20.5)]
    rows = [
        (f"A-{n}", *position)
        for n, position in enumerate(
            [
                *dense_points,
                *low_cardinality_points,
                (-0.5, 180.0),
                (90.0, 5.0),
                (90.0, 5.5),
            ]
        )
    ]
    incidents_df = make_dataframe(
        spark, "incident_id string, lat double, lon double", rows
    )
    post_sse, _ = validate_and_score_placement(
        collect_rows(incidents_df), collect_rows(assign_standby_posts(incidents_df))
    )
    assert post_sse == pytest.approx(0, abs=1)
