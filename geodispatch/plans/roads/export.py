"""Export drivable roads as GeoJSON for maps and GIS tools."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodispatch.functions.geo import geodesic_m, tile_index
from geodispatch.functions.road_tags import EXPORTED_TAGS, is_oneway
from geodispatch.plans.roads.geometry import load_roads
from geodispatch.sources.geojson import (
    feature_collection_expr,
    write_feature_collections,
)
from geodispatch.sources.tables import create_overwrite_writer
from geodispatch.workspace import materialize, new_work_dir

TILES_PER_DEGREE = 10

_log = logging.getLogger(__name__)


def with_geojson_features(roads: DataFrame) -> DataFrame:
    """Add ``feature_id`` and ``feature``, the road serialized as a GeoJSON LineString Feature."""
    feature_expr = f"""named_struct(
        'type', 'Feature',
        'geometry', named_struct('type', 'LineString', 'coordinates', transform(points, p -> array(p.lon, p.lat))),
        'properties', struct(feature_id AS `@id`, {", ".join(EXPORTED_TAGS)}))"""
    roads_with_id = roads.selectExpr("*", "concat('way/', way_id) AS feature_id")
    return roads_with_id.selectExpr("*", f"to_json({feature_expr}) AS feature")


def export_roads(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write every complete drivable road to FeatureCollection files and log the count."""
    features = materialize(with_geojson_features(load_roads(spark, data_dir)))
    count = write_feature_collections(features, "way_id", output)
    _log.info("Exported %d roads to %s", count, output)
    return features


def build_tile_collections(
    features: DataFrame, tiles_per_degree: int = TILES_PER_DEGREE
) -> DataFrame:
    """Build one FeatureCollection per map tile from the roads that start in it, sorted by way id.

    Each tile is collected into a single row, so increase ``tiles_per_degree`` for dense maps.
    """
    return (
        features.where("size(points) > 0")
        .groupBy(
            *(
                F.expr(
                    f"{tile_index(f'points[0].{axis}', tiles_per_degree)} AS tile_{axis}"
                )
                for axis in ("lat", "lon")
            )
        )
        .agg(
            F.expr("count(*) AS n_roads"),
            F.expr("sum(size(points)) AS n_points"),
            F.expr("sort_array(collect_list(struct(way_id, feature))) AS roads"),
        )
        .selectExpr(
            "* EXCEPT (roads)",
            "array_join(roads.way_id, ',') AS way_ids",
            f"{feature_collection_expr('roads.feature')} AS geojson",
        )
    )


def export_tiles(
    spark: SparkSession,
    data_dir: str,
    output: str,
    tiles_per_degree: int = TILES_PER_DEGREE,
) -> DataFrame:
    """Write the roads as UTF-8 text with one tile's FeatureCollection per line."""
    collections = materialize(
        build_tile_collections(
            with_geojson_features(load_roads(spark, data_dir)), tiles_per_degree
        )
    )
    create_overwrite_writer(collections.select("geojson"), output).text(output)
    return collections


def summarize_road_classes(roads: DataFrame) -> DataFrame:
    """Aggregate counts and kilometres by road class, with an ``all`` total row even for empty input."""
    segment_length_m = geodesic_m(
        "points[i - 1].lat", "points[i - 1].lon", "p.lat", "p.lon"
    )
    length_m = f"aggregate(transform(points, (p, i) -> if(i = 0, 0D, {segment_length_m})), 0D, (total, m) -> total + m)"
    class_stats = roads.groupBy("highway").agg(
        F.expr("count(*) AS n_roads"),
        F.expr(f"count_if({is_oneway()}) AS n_oneway"),
        F.expr("count_if(maxspeed != '') AS n_with_maxspeed"),
        F.expr(f"sum({length_m}) / 1000 AS length_km"),
    )
    totals = ", ".join(
        f"coalesce(sum({name}), 0) AS {name}" for name in class_stats.columns[1:]
    )
    rows_expr = (
        f"array_append(collect_list(struct(*)), struct('all' AS highway, {totals}))"
    )
    return class_stats.selectExpr(f"{rows_expr} AS lines").selectExpr("inline(lines)")


def road_geojson_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the roads and return each with its properties, its points in units of 1e-7 degrees, and its Feature.

    The features are written as FeatureCollection files. A road is dropped entirely if any of its nodes has no position,
    since a partial geometry would be misleading.
    """
    points_e7 = "transform(points, p -> concat(bigint(rint(p.lon * 1e7)), ' ', bigint(rint(p.lat * 1e7))))"
    return export_roads(
        spark, data_dir, new_work_dir(spark, "road-geojson")
    ).selectExpr(
        "way_id",
        "feature_id",
        *EXPORTED_TAGS,
        "size(points) AS n_points",
        f"array_join({points_e7}, ',') AS points",
        "feature",
    )


def road_tile_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the roads as one FeatureCollection per 0.1-degree tile.

    Each road is assigned, unclipped, to the tile of its first point, so that a map can load only the tiles in view.
    """
    return export_tiles(spark, data_dir, new_work_dir(spark, "road-tiles"))


def road_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize counts and lengths of the exported roads by class, to validate a map refresh.

    Returns one row per class and an ``all`` total row. A road's length counts once, whether it is one-way or two-way.
    """
    return summarize_road_classes(
        load_roads(spark, data_dir, ("highway", "maxspeed", "oneway"))
    )
