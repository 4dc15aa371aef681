"""Build way geometries by joining node IDs to node coordinates."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodispatch.functions.geo import is_valid_position
from geodispatch.functions.road_tags import EXPORTED_TAGS, exported_tag
from geodispatch.plans.roads.extract import filter_drivable_ways
from geodispatch.sources.tables import read_table


def _filter_valid_nodes(nodes: DataFrame) -> DataFrame:
    return nodes.where(is_valid_position()).select("node_id", "lat", "lon")


def complete_ways(
    ways: DataFrame, nodes: DataFrame, tags: Iterable[str] = EXPORTED_TAGS
) -> DataFrame:
    """Return ``way_id``, one column per tag, and ``points``: an array of ``node_id, lat, lon`` in way order.

    A way is dropped if any of its nodes has no valid position. Group size is bounded by the way's node list,
    and tags are carried only on the first node's row to keep the shuffle small.
    """
    tag_exprs = ", ".join(f"{exported_tag(tag)} AS {tag}" for tag in tags)
    node_refs = ways.selectExpr(
        "way_id",
        f"struct({tag_exprs}) AS properties",
        "posexplode_outer(node_ids) AS (place, node_id)",
    ).selectExpr(
        "way_id", "place", "node_id", "if(place > 0, NULL, properties) AS properties"
    )
    return (
        node_refs.join(_filter_valid_nodes(nodes), "node_id", "left")
        .groupBy("way_id")
        .agg(
            F.expr("any_value(properties, true) AS properties"),
            F.expr(
                "sort_array(collect_list(nvl2(place, struct(place, node_id, lat, lon), NULL))) AS points"
            ),
            F.expr("count(place) = count(lat) AS complete"),
        )
        .where("complete")
        .select("way_id", "properties.*", "points")
    )


def find_unresolved_ways(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the ways :func:`complete_ways` drops, with the count and first ID of their unresolved nodes."""
    node_refs = ways.selectExpr(
        "way_id",
        "tags['highway'] AS highway",
        "size(node_ids) AS n_refs",
        "posexplode(node_ids) AS (place, node_id)",
    )
    return (
        node_refs.join(_filter_valid_nodes(nodes), "node_id", "left_anti")
        .groupBy("way_id", "highway", "n_refs")
        .agg(
            F.expr("int(count(*)) AS n_unresolved"),
            F.expr("min_by(node_id, place) AS first_node_id"),
        )
    )


def load_roads(
    spark: SparkSession, data_dir: str, tags: Iterable[str] = EXPORTED_TAGS
) -> DataFrame:
    """Load the drivable ways in ``data_dir`` that have a fully resolved geometry."""
    ways = filter_drivable_ways(
        read_table(spark, data_dir, "osm_ways", spread_by=["way_id"])
    )
    return complete_ways(ways, read_table(spark, data_dir, "osm_nodes"), tags)


def incomplete_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drivable roads excluded from export and routing because a node has no valid position.

    Each row includes the first unresolved node, which shows where the extract was clipped too tightly.
    """
    ways = filter_drivable_ways(read_table(spark, data_dir, "osm_ways"))
    return find_unresolved_ways(ways, read_table(spark, data_dir, "osm_nodes"))
