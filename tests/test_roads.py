"""Tests for the road extract, GeoJSON exports and road graph structure."""

import json
import logging
import math

import pytest

from geodispatch.plans.roads.export import (
    export_roads,
    road_geojson_export,
    road_tile_collections,
)
from geodispatch.plans.roads.extract import extract_roads
from geodispatch.sources.osm import MapExtract
from tests.brute_force import group_rows
from tests.comparison import (
    assert_same_rows,
    run_reference_query,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def features(tables):
    """Return the expected GeoJSON Feature for each complete road, keyed by way ID."""
    entries_by_way = group_rows(
        sorted(tables.stated("way_entries"), key=lambda entry: entry["place"]), "way_id"
    )
    features = {}
    for tags in tables.stated("complete_ways"):
        way_id = tags.pop("way_id")
        geometry = {
            "type": "LineString",
            "coordinates": [
                [entry["lon"], entry["lat"]] for entry in entries_by_way[way_id,]
            ],
        }
        features[way_id] = {
            "type": "Feature",
            "geometry": geometry,
            "properties": {"@id": f"way/{way_id}", **tags},
        }
    return features


def test_exported_rows_match_expected_features(tables, features):
    exported_rows = tables.run(road_geojson_export)
    assert len(exported_rows) == len(features)
    for row in exported_rows:
        feature = features[row.pop("way_id")]
        points = [
            f"{round(lon * 1e7)} {round(lat * 1e7)}"
            for lon, lat in feature["geometry"]["coordinates"]
        ]
        assert json.loads(row.pop("feature")) == feature
        assert (row.pop("n_points"), row.pop("points")) == (
            len(points),
            ",".join(points),
        )
        assert {"@id": row.pop("feature_id"), **row} == feature["properties"]


def test_exported_files_contain_each_feature_exactly_once(
    tables, features, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "geodispatch"):
        export_roads(tables.spark, tables.folder, f"{tmp_path}/roads")
    file_contents = [
        file.read_text(encoding="utf-8") for file in tmp_path.glob("roads/part-*")
    ]
    exported_features = [
        feature for text in file_contents for feature in json.loads(text)["features"]
    ]
    assert sorted(exported_features, key=lambda f: int(f["properties"]["@id"][4:])) == [
        features[key] for key in sorted(features)
    ]
    assert not any("\\u" in text for text in file_contents)
    assert f"Exported {len(features)} roads" in caplog.text


def test_roads_are_grouped_by_tile_of_first_point(tables, features):
    expected_tiles = {}
    for way_id, feature in sorted(features.items()):
        for lon, lat in feature["geometry"]["coordinates"][:1]:
            expected_tiles.setdefault((math.floor(lat * 10), math.floor(lon * 10)), {})[
                way_id
            ] = feature
    for row in tables.run(road_tile_collections):
        roads = expected_tiles.pop((row["tile_lat"], row["tile_lon"]))
        assert json.loads(row["geojson"]) == {
            "type": "FeatureCollection",
            "features": list(roads.values()),
        }
        assert (row["n_roads"], row["way_ids"]) == (
            len(roads),
            ",".join(map(str, roads)),
        )
        assert row["n_points"] == sum(
            len(road["geometry"]["coordinates"]) for road in roads.values()
        )
    assert not expected_tiles


def test_extract_roads_is_idempotent_and_overwrites_existing_output(
    spark, awkward, tmp_path
):
    first_extract = extract_roads(spark, awkward, f"{tmp_path}/first")
    MapExtract.read(spark, awkward).write(f"{tmp_path}/second")
    second_extract = extract_roads(spark, f"{tmp_path}/first", f"{tmp_path}/second")
    assert_same_rows(
        second_extract.listing().toArrow(), first_extract.listing().toArrow()
    )
    assert (
        first_extract.listing()
        .exceptAll(MapExtract.read(spark, awkward).listing())
        .isEmpty()
    )


def test_extract_roads_can_prune_unused_nodes(spark, awkward, tmp_path):
    pruned_extract = extract_roads(spark, awkward, str(tmp_path), used_nodes_only=True)
    used_node_ids = sorted(
        (row["node_id"],) for row in run_reference_query(awkward, "road_nodes_used")
    )
    assert (
        collect_sorted_tuples(pruned_extract.nodes.select("node_id")) == used_node_ids
    )
