"""Tests that compare the generic operators with brute-force reference implementations."""

import math
import random

import pytest

from geodispatch.operators.components import (
    connected_components,
    strongly_connected_components,
)
from geodispatch.operators.fuzzy import edit_distance_join
from geodispatch.operators.lookup import lookup_join
from geodispatch.operators.nearest_index import NearestIndex
from geodispatch.operators.regions import Regions
from geodispatch.operators.spatial import NearestSite, radius_join
from geodispatch.operators.timeline import (
    Timeline,
    lead_scan,
    lag_scan,
    compute_value_ranks,
    running_max,
    running_sum,
)
from geodispatch.session import MAX_GROUP_ROWS
from geodispatch.workspace import materialize
from tests.awkward import INVALID_POSITIONS
from tests.brute_force import geodesic_distance, offset_position, mutual_reach
from tests.building import make_dataframe
from tests.comparison import collect_rows, collect_sorted_tuples


def generate_random_points(seed, count, max_offset_m):
    rng = random.Random(seed)
    centres = [(0, 0), (60, 179.999), (90, 0), (-89.99, 50), (41, -74)]
    return [
        offset_position(
            *rng.choice(centres),
            *(rng.uniform(-max_offset_m, max_offset_m) for _ in "ne"),
        )
        for _ in range(count)
    ]


def add_row_ids(rows):
    return [(row_id, *row) for row_id, row in enumerate(rows)]


@pytest.mark.parametrize("radius_m", [40, 10_000])
def test_spatial_joins_match_brute_force(spark, radius_m):
    points, sites = generate_random_points(
        1, 120, 2 * radius_m
    ), generate_random_points(2, 60, 2 * radius_m)
    sites += [sites[0]] * 5
    neighbours = [
        sorted(
            (geodesic_distance(*point, *site), site_id)
            for site_id, site in enumerate(sites)
        )
        for point in points
    ]
    neighbours = [
        [site for distance_m, site in ranked if distance_m <= radius_m]
        for ranked in neighbours
    ] + [[]] * len(INVALID_POSITIONS)
    points_df = make_dataframe(
        spark,
        "point int, lat double, lon double",
        add_row_ids(points + INVALID_POSITIONS),
    )
    sites_df = make_dataframe(
        spark,
        "site int, site_lat double, site_lon double",
        add_row_ids(sites + INVALID_POSITIONS),
    )

    pairs_df = radius_join(points_df, sites_df, radius_m).select("point", "site")
    assert collect_sorted_tuples(pairs_df) == [
        (point, site)
        for point, matches in enumerate(neighbours)
        for site in sorted(matches)
    ]
    nearest_df = (
        NearestSite.among(sites_df, radius_m)
        .attach(points_df, ["point"])
        .select("point", "site")
    )
    assert collect_sorted_tuples(nearest_df) == [
        (point, matches[0] if matches else None)
        for point, matches in enumerate(neighbours)
    ]
    knn_df = NearestIndex.build(sites_df.toDF("id", "lat", "lon"), 3, radius_m).attach(
        points_df, "near"
    )
    assert collect_sorted_tuples(knn_df.select("point", "near.site.id")) == [
        (n, matches[:3]) for n, matches in enumerate(neighbours)
    ]


@pytest.mark.parametrize(
    "centre",
    [(41, -74), (-30, 179.9999), (89.9999, 20)],
    ids=["inland", "meridian", "pole"],
)
def test_nearest_search_on_dense_sites_is_exact_with_bounded_candidate_lists(
    spark, centre
):
    def sample_points(count, stddev_m):
        return [
            offset_position(*centre, rng.gauss(0, stddev_m), rng.gauss(0, stddev_m))
            for _ in range(count)
        ]

    rng = random.Random(11)
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS, "60")
    sites = (
        sample_points(300, 400) + sample_points(20, 6000) + sample_points(1, 2000) * 80
    )
    points = sample_points(60, 500) + sample_points(60, 7000)
    neighbours = [
        sorted(
            (geodesic_distance(*point, *site), site_id)
            for site_id, site in enumerate(sites)
        )
        for point in points
    ]
    neighbours = [
        [site for distance_m, site in ranked[:3] if distance_m <= 10_000]
        for ranked in neighbours
    ]
    points_df = make_dataframe(
        session, "point int, lat double, lon double", add_row_ids(points)
    )
    sites_df = make_dataframe(
        session, "site int, site_lat double, site_lon double", add_row_ids(sites)
    )

    index = NearestIndex.build(sites_df.toDF("id", "lat", "lon"), 3, 10_000)
    assert collect_sorted_tuples(
        index.attach(points_df, "near").select("point", "near.site.id")
    ) == list(enumerate(neighbours))
    assert all(
        cells_df.where("size(list.sites) > 60").isEmpty()
        for _, cells_df in index.levels
    )
    search = NearestSite.among(sites_df, 10_000)
    nearest_df = search.attach(points_df, ["point"]).select("point", "site")
    assert collect_sorted_tuples(nearest_df) == [
        (point, matches[0] if matches else None)
        for point, matches in enumerate(neighbours)
    ]
    assert len(index.levels) > 1 and len(search.radii_m) > 1


def test_lookup_join_matches_equal_keys_of_different_types(spark):
    df = make_dataframe(
        spark, "key int, place double", [(1, 0.0), (2, 0.0), (None, 0.0)]
    )
    lookup_df = make_dataframe(
        spark,
        "key bigint, place double, found string",
        [(1, -0.0, "one"), (2**32 + 2, 0.0, "too large")],
    )
    assert collect_sorted_tuples(lookup_join(df, lookup_df, ["key", "place"])) == [
        (None, 0, None),
        (1, 0, "one"),
        (2, 0, None),
    ]


def test_edit_distance_join_matches_filtered_cross_join(spark):
    rng = random.Random(3)
    words = sorted(
        {"".join(rng.choices("abé", k=rng.randint(1, 14))) for _ in range(150)}
    )
    left_df, right_df = (
        make_dataframe(spark, f"{name} string", [(word,) for word in words])
        for name in "ab"
    )
    all_pairs_df = left_df.crossJoin(right_df).selectExpr(
        "a", "b", "levenshtein(a, b) AS edits"
    )
    assert collect_sorted_tuples(
        edit_distance_join(left_df, "a", right_df, "b", 4)
    ) == collect_sorted_tuples(all_pairs_df.where("edits <= 4"))


@pytest.fixture(scope="module")
def skewed_events(strained_spark):
    rng = random.Random(4)
    rows = [
        (rng.choice([None, "hot", "hot", f"k{t % 40}"]), t, rng.randrange(100))
        for t in range(900)
    ]
    return make_dataframe(strained_spark, "key string, t bigint, value bigint", rows)


def test_scans_over_split_keys_match_native_window_functions(skewed_events):
    window = "OVER (PARTITION BY key ORDER BY t)"
    sparse_expr = "if(value > 97, t, NULL)"
    expected_df = (
        skewed_events.selectExpr(
            "*", f"lag(value) {window} AS a", f"sum(value) {window} AS b"
        )
        .where("t < 200 OR t > 700")
        .selectExpr(
            "*", f"lead(value) {window} AS c", f"max({sparse_expr}) {window} AS d"
        )
    )
    timeline = (
        Timeline.of(skewed_events, ["key"], ["t"])
        .scan(a=lag_scan("value"), b=running_sum("value"))
        .where("t < 200 OR t > 700")
        .scan(c=lead_scan("value"), d=running_max(sparse_expr))
    )
    assert collect_sorted_tuples(timeline.rows) == collect_sorted_tuples(expected_df)


def test_hot_key_is_scanned_by_multiple_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(300_000).selectExpr(
        "if(id % 2 = 0, -1, id % 1000) AS key", "id AS t"
    )
    scanned_df = Timeline.of(df, ["key"], ["t"], like=df).scan(n=running_sum("1")).rows
    task_stats_df = (
        scanned_df.selectExpr("n", "spark_partition_id() AS task")
        .groupBy("task")
        .agg({"n": "max", "*": "count"})
    )
    max_task_rows, max_running_count = task_stats_df.selectExpr(
        "max(`count(1)`)", "max(`max(n)`)"
    ).first()
    assert max_running_count == 150_000
    assert max_task_rows < 110_000


def test_compute_value_ranks_returns_rank_range_per_value(skewed_events):
    values = sorted(
        row["value"] for row in collect_rows(skewed_events.where("key = 'hot'"))
    )
    expected = [
        ("hot", v, values.index(v) + 1, values.index(v) + values.count(v), len(values))
        for v in set(values)
    ]
    assert collect_sorted_tuples(
        compute_value_ranks(skewed_events, ["key"], "value").where("key = 'hot'")
    ) == sorted(expected)


EDGE_SCHEMA = "src bigint, src_lat double, src_lon double, dst bigint, dst_lat double, dst_lon double"


def generate_random_graph(seed, n_nodes, n_edges):
    """Generate mostly short edges plus a few long-range ones, so that paths cross many regions."""
    rng = random.Random(seed)
    positions = [(node // 12 / 100, node % 12 / 100) for node in range(n_nodes)]
    node_ids = rng.sample(range(-50, 2**62), n_nodes)
    sources = [rng.randrange(n_nodes) for _ in range(n_edges)]
    edges = [
        (src, (src + rng.choice([1, -1, 12, -12] * 5 + [77])) % n_nodes)
        for src in sources
    ]
    return [
        (node_ids[src], *positions[src], node_ids[dst], *positions[dst])
        for src, dst in edges
    ]


@pytest.mark.parametrize("n_edges", [1, 220, 600])
def test_components_match_brute_force_reachability(strained_spark, n_edges):
    graph = generate_random_graph(n_edges, 240, n_edges)
    edges_df = make_dataframe(strained_spark, EDGE_SCHEMA, graph)
    pairs = [(edge[0], edge[3]) for edge in graph]
    assert collect_sorted_tuples(strongly_connected_components(edges_df)) == sorted(
        mutual_reach(pairs).items()
    )
    assert collect_sorted_tuples(connected_components(edges_df)) == sorted(
        mutual_reach(pairs + [p[::-1] for p in pairs]).items()
    )


@pytest.mark.parametrize("tier_levels", [8, 2])
def test_regions_stay_balanced_with_duplicate_coordinates(spark, tier_levels):
    skewed_coord_expr = "if(id % 3 = 0, 0, rand(1))"
    edges_df = materialize(
        spark.range(40_000).selectExpr(
            "id AS src",
            f"{skewed_coord_expr} AS src_lat",
            f"{skewed_coord_expr} * 9 AS src_lon",
        )
    )
    regions = Regions.balanced(edges_df, 40_000, 16, tier_levels)
    sizes = [
        size
        for _, size in regions.locate(edges_df, "src")
        .groupBy("region")
        .count()
        .collect()
    ]
    assert len(sizes) == 16
    assert max(sizes) < 1.8 * 40_000 / 16
