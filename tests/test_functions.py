"""Tests for scalar SQL expressions."""

import datetime
import math
import random

import pytest

from geodispatch.functions import geo
from geodispatch.functions.beds import estimated_icu_beds, required_beds
from geodispatch.functions.road_tags import speed_kmh
from geodispatch.functions.scalars import literal, bucket_index
from geodispatch.functions.times import parse_utc
from tests.brute_force import geodesic_distance, offset_position
from tests.building import make_dataframe
from tests.comparison import collect_sorted_tuples


def evaluate(spark, expression, schema, values):
    rows = [
        (row_id, *value) if isinstance(value, tuple) else (row_id, value)
        for row_id, value in enumerate(values)
    ]
    result_df = make_dataframe(spark, f"n int, {schema}", rows).selectExpr(
        "n", f"{expression} AS result"
    )
    return [result for _, result in collect_sorted_tuples(result_df)]


def test_icu_estimate_rounds_half_to_even_within_size_classes(spark):
    cases = {
        2: 1,
        10: 1,
        30: 2,
        50: 2,
        70: 4,
        99: 5,
        100: 10,
        365: 36,
        375: 38,
        495: 50,
        500: 75,
        550: 82,
        1144: 172,
    }
    cases |= {0.3: 1, 0: 0, -999: 0, None: 0, math.nan: 0, math.inf: 2**31 - 1}
    assert evaluate(spark, estimated_icu_beds(), "beds double", cases) == list(
        cases.values()
    )


def test_required_beds_defaults_to_one_for_unknown_severity(spark):
    cases = {1: 1, 2: 3, 3: 5, 4: 10, 0: 1, 5: 1, None: 1}
    assert evaluate(spark, required_beds(), "severity int", cases) == list(
        cases.values()
    )


def test_only_positive_integer_maxspeed_overrides_road_class_default(spark):
    cases = {"50": 50, "050": 50, "25 mph": 40.2336}
    cases |= dict.fromkeys(["0", "", "20mph", "32.5", "50;70", " 50", "٥٠"], 65)
    assert evaluate(
        spark, speed_kmh("'primary'"), "maxspeed string", cases
    ) == pytest.approx(list(cases.values()))


def test_parse_utc_accepts_only_one_timestamp_format(strained_spark):
    cases = {
        "2024-02-29 23:59:59": datetime.datetime(2024, 2, 29, 23, 59, 59),
        "2024-02-29 00:00:00.123456789": datetime.datetime(
            2024, 2, 29, microsecond=123456
        ),
    }
    invalid_inputs = [
        "2023-02-29 10:00:00",
        "2024-01-01",
        "2024-01-01T10:00:00",
        "2024-01-01 10:00:00\n",
        "now",
        "",
        None,
    ]
    cases |= dict.fromkeys(invalid_inputs)
    assert evaluate(strained_spark, parse_utc("text"), "text string", cases) == list(
        cases.values()
    )


def test_bucket_index_counts_boundaries_at_or_below_value(spark):
    for boundaries in ([], [5], [1, 2, 3, 5, 8], list(range(8))):
        expected = [
            sum(boundary <= value for boundary in boundaries) for value in range(10)
        ]
        assert (
            evaluate(
                spark,
                bucket_index("value", list(map(literal, boundaries))),
                "value bigint",
                range(10),
            )
            == expected
        )


def test_geodesic_matches_known_ellipsoid_distances(spark):
    cases = {
        (0, 0, 90, 0): 10001965.7293,
        (0, 0, 0, 90): 10018754.1714,
        (0, 179.5, 0, -179.5): 111319.4908,
    }
    cases |= {(90, 0, 90, 120): 0, (12, 180, 12, -180): 0}
    actual = evaluate(
        spark, geo.geodesic_m(*"abcd"), "a double, b double, c double, d double", cases
    )
    assert actual == pytest.approx(list(cases.values()), abs=1e-3)
    assert [geodesic_distance(*endpoints) for endpoints in cases] == pytest.approx(
        list(cases.values()), abs=1e-3
    )


@pytest.mark.parametrize(
    "measure, reach_m, tolerance_m",
    [
        (
            geo.distance_m(geo.ecef_point("a", "b"), geo.ecef_point("c", "d")),
            7_000,
            2e-5,
        ),
        (geo.short_distance_m(*"abcd"), 70_000, 2e-2),
        (geo.geodesic_m(*"abcd"), 30_000, 1e-3),
        (geo.geodesic_m(*"abcd"), 30_000_000, 1e-3),
    ],
    ids=["points", "short", "any-near", "any-far"],
)
def test_distances_match_numerical_integration(spark, measure, reach_m, tolerance_m):
    uniform = random.Random(1).uniform
    origins = [(uniform(-90, 90), uniform(-180, 180)) for _ in range(200)] + [
        (89.99, 0),
        (-30, 179.99),
    ] * 20
    pairs = [
        (
            *origin,
            *offset_position(
                *origin, uniform(-reach_m, reach_m), uniform(-reach_m, reach_m)
            ),
        )
        for origin in origins
    ]
    actual = evaluate(spark, measure, "a double, b double, c double, d double", pairs)
    assert actual == pytest.approx(
        [geodesic_distance(*pair) for pair in pairs], abs=tolerance_m, rel=0
    )
