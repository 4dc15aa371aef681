"""Tests for the hospital table, cell index and provider feed."""

import datetime
import math
import re
import uuid

import pytest

from geodispatch.plans.hospitals.cell_index import hospital_cell_index
from geodispatch.plans.hospitals.estimate import with_icu_estimate
from geodispatch.plans.hospitals.table import (
    to_hospital_sites,
    hospital_table_load,
    overwrite_hospital_table,
)
from tests.brute_force import geodesic_distance, group_rows, offset_position
from tests.building import timestamp_at, make_dataframe
from tests.comparison import collect_sorted_tuples


def test_hospital_table_maps_columns_by_name(tables):
    prepared_by_id = {
        row["facility_id"]: row for row in tables.stated("prepared_hospitals")
    }
    located_ids = {row["facility_id"] for row in tables.stated("located_hospitals")}
    for row in tables.run(hospital_table_load):
        source = prepared_by_id.pop(row["facility_id"])
        loaded = row | {"x": row["longitude"], "y": row["latitude"]}
        assert repr({name: loaded[name] for name in source}) == repr(
            source | {"icu_beds": float(source["icu_beds"])}
        )
        assert (
            row["located"]
            == (row["facility_id"] in located_ids)
            == (row["geom"] is not None)
        )
        if row["located"]:
            lon, lat = re.fullmatch(
                r"SRID=4326;POINT\((\S+) (\S+)\)", row["geom"]
            ).groups()
            assert (float(lon), float(lat)) == (source["x"], source["y"])
    assert not prepared_by_id


@pytest.mark.parametrize("kind", ["database", "folder"])
def test_reloading_hospitals_overwrites_existing_rows(spark, tmp_path, kind):
    location = (
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
        if kind == "database"
        else f"{tmp_path}/table"
    )
    raw_rows = [
        (2**40, 'Örn, "A"', -74.0, 41.0, "NY", "OPEN", 365.0),
        (2, None, None, 1.0, None, None, 10.0),
    ]
    overwrite_hospital_table(
        with_icu_estimate(
            make_dataframe(
                spark, "hospitals", [(9, "gone", 0.0, 0.0, "NY", "OPEN", 1.0)]
            )
        ),
        location,
    )
    for _ in range(2):
        table_df = overwrite_hospital_table(
            with_icu_estimate(make_dataframe(spark, "hospitals", raw_rows)), location
        )
    assert collect_sorted_tuples(table_df) == [
        (2, None, 1.0, None, None, None, 10.0, 1.0, False, None),
        (
            2**40,
            'Örn, "A"',
            41.0,
            -74.0,
            "NY",
            "OPEN",
            365.0,
            36.0,
            True,
            "SRID=4326;POINT(-74.0 41.0)",
        ),
    ]


def test_icu_beds_default_to_zero_when_null_and_truncate_when_fractional(spark):
    schema = "facility_id bigint, name string, latitude double, longitude double, icu_beds double"
    sites_df = to_hospital_sites(
        make_dataframe(
            spark, schema, [(1, "a", 0.0, 0.0, None), (2, "b", 0.0, 0.0, 4.9)]
        )
    )
    assert collect_sorted_tuples(sites_df.select("facility_id", "icu_beds")) == [
        (1, 0),
        (2, 4),
    ]


def test_cell_index_covers_search_radius_and_excludes_distant_cells(tables):
    index = group_rows(tables.run(hospital_cell_index), "facility_id", "icu_beds")
    for hospital in tables.stated("located_hospitals"):
        position = (hospital["lat"], hospital["lon"])
        rows = index.pop((hospital["facility_id"], hospital["icu_beds"]))
        cells = {(row["cell_lat"], row["cell_lon"]) for row in rows}
        assert len(cells) == len(rows)
        sample_points = [
            offset_position(
                *position, radius_m * math.cos(angle), radius_m * math.sin(angle)
            )
            for radius_m in (0, 5000, 9950, 10_020)
            for angle in range(44)
        ]
        for lat, lon in [
            *sample_points,
            (position[0], 180),
            (position[0], -180),
            (90, 33),
        ]:
            assert (
                math.floor(lat * 20),
                math.floor(lon * 20),
            ) in cells or geodesic_distance(*position, lat, lon) > 10_000
        for cell_lat, cell_lon in sorted(cells)[:: len(cells) // 100 + 1]:
            assert (
                geodesic_distance(
                    *position, min((cell_lat + 0.5) / 20, 90), (cell_lon + 0.5) / 20
                )
                <= 20_000
            )
    assert not index


def make_hospital_record(
    record_id, day, updated_offset, specialty="trauma", facility_id=1
):
    updated_at = None if updated_offset is None else timestamp_at(updated_offset)
    return (
        record_id,
        facility_id,
        "A",
        "NY",
        specialty,
        "5",
        updated_at,
        datetime.date(2025, 3, day),
    )
