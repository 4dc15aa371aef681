"""Read and write GeoJSON FeatureCollection files (RFC 7946)."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodispatch.sources.tables import replace_table, create_overwrite_writer

FEATURES_PER_FILE = 5000


def feature_collection_expr(features: str) -> str:
    """Return a SQL expression that wraps an array of JSON-serialized features in a FeatureCollection."""
    return f"""concat('{{"type":"FeatureCollection","features":[', array_join({features}, ','), ']}}')"""


def write_feature_collections(
    features: DataFrame, key: str, path: str, features_per_file: int = FEATURES_PER_FILE
) -> int:
    """Write the JSON column ``feature`` as UTF-8 files of one FeatureCollection each, and return the feature count.

    Features are hash-partitioned by their unique ``key``, so each file holds about ``features_per_file`` features
    regardless of spatial skew. Each file is sorted by key.
    """
    count = features.count()
    n_files = max(1, math.ceil(count / features_per_file))
    collections = features.groupBy(F.expr(f"pmod(xxhash64({key}), {n_files})")).agg(
        F.expr(
            f"{feature_collection_expr(f'sort_array(collect_list(struct({key}, feature))).feature')} AS value"
        )
    )
    create_overwrite_writer(collections.select("value"), path).option(
        "maxRecordsPerFile", 1
    ).text(path)
    return count


def read_features(
    spark: SparkSession,
    path: str,
    coordinates_type: str,
    properties_schema: str,
    single_lines: bool = False,
) -> DataFrame:
    """Read one row of ``coordinates`` and ``properties`` per feature, given the SQL types of both.

    By default each file is one FeatureCollection, optionally pretty-printed, and is read by a single task. With
    ``single_lines``, each line is a Feature or a FeatureCollection, and large files are split across tasks.
    Malformed JSON fails the read instead of silently dropping features.
    """
    feature_schema = f"geometry struct<coordinates: {coordinates_type}>, properties struct<{properties_schema}>"
    schema = f"type string, features array<struct<{feature_schema}>>, {feature_schema}"
    raw = spark.read.json(path, schema, multiLine=not single_lines, mode="FAILFAST")
    features = raw.selectExpr(
        "inline(if(type = 'Feature', array(struct(geometry, properties)), features))"
    )
    return features.select("geometry.coordinates", "properties")


def read_road_points(
    spark: SparkSession, path: str, single_lines: bool = False
) -> DataFrame:
    """Read LineString roads as one row per point, numbered from 0 in line order."""
    properties_schema = "`@id`: string, highway: string, name: string, oneway: string"
    roads = read_features(
        spark, path, "array<array<double>>", properties_schema, single_lines
    )
    return roads.selectExpr(
        "properties.*", "posexplode(coordinates) AS (point_no, point)"
    ).selectExpr(
        "try_cast(substring_index(`@id`, 'way/', -1) AS bigint) AS way_id",
        "point_no",
        "get(point, 0) AS lon",
        "get(point, 1) AS lat",
        "highway",
        "name",
        "oneway",
    )


def read_hospital_points(
    spark: SparkSession, path: str, single_lines: bool = False
) -> DataFrame:
    """Read Point facilities into the raw hospital registry schema."""
    properties_schema = (
        "facility_id: bigint, name: string, state: string, status: string, beds: double"
    )
    return read_features(
        spark, path, "array<double>", properties_schema, single_lines
    ).selectExpr(
        "properties.facility_id",
        "properties.name",
        "get(coordinates, 0) AS x",
        "get(coordinates, 1) AS y",
        "properties.state",
        "properties.status",
        "properties.beds",
    )


def import_hospitals(
    spark: SparkSession, source: str, output: str, single_lines: bool = False
) -> DataFrame:
    """Import GeoJSON Point facilities into a raw hospital table."""
    return replace_table(read_hospital_points(spark, source, single_lines), output)


def import_road_points(
    spark: SparkSession, source: str, output: str, single_lines: bool = False
) -> DataFrame:
    """Import GeoJSON LineString roads into a table of ordered points."""
    return replace_table(read_road_points(spark, source, single_lines), output)
